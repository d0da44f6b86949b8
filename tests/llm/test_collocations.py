import random
import re
from collections import Counter, defaultdict

import pytest

from sitrep.llm.collocations import collocations


def brute(rows, top, least, within):
    """All phrases counted, scored and compared with all longer ones."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            for k in (1, 2, 3):
                f[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= within * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in found.items()):
                continue
            score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            kept.append((lang, " ".join(p), a, counts[p[:k]], counts[p[k:]], n[lang], score))
        kept.sort(key=lambda r: (-r[6], -r[2], r[1].encode()))
        out += [(r[0], i, *r[1:]) for i, r in enumerate(kept[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Sentences of random words with set phrases among them, in two languages, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(1, 4))) for _ in range(60)]
    fixed = [rng.sample(words, rng.randint(2, 4)) for _ in range(12)]
    out = []
    for i in range(300):
        text = []
        for _ in range(rng.randint(0, 30)):
            text += rng.choice(fixed) if rng.random() < 0.3 else [rng.choice(words)]
            text[-1] += rng.choice(["", "", "", ",", ". ", "\n", "\t"])
        out.append(("xy" if i % 3 else None, " ".join(text)))
    return [*out, ("xy", None), ("xy", ""), ("z", "."), (None, "Ärger Über ÄRGER über " * 12), ("xy", out[1][1]), ("xy", "on and on " * 20_000)]


@pytest.mark.parametrize("top, least, within", [(5, 10, 50), (40, 3, 50), (10_000, 2, 80)])
def test_phrases_equal_brute_force(spark, rows, top, least, within):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, a int, phrase string").repartition(3)
    assert sorted(map(tuple, collocations(docs, top, least, within).collect())) == brute(rows, top, least, within)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
