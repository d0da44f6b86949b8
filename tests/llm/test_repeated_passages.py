import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitrep.llm import repeated_passages
from sitrep.llm.repeated_passages import RunLengthIndex, anchors, drop_repeated_passages, long_matches
from sitrep.session import checkpoint_root
from tests.llm.rows import docs_frame


def covered(texts, length):
    """Every window of every text counted."""
    times = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone[i + 1:i + 1 + length] = True
        edges = np.flatnonzero(np.diff(gone))
        out.append(list(zip(edges[::2].tolist(), edges[1::2].tolist())))
    return out


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([b"a", b"ab", b"abba" * 4, b"b" * 9]), max_size=8).map(b"".join), min_size=1, max_size=6),
       st.integers(1, 20))
def test_index_equals_brute_force(texts, length):
    single = list(dict.fromkeys(texts))
    repeated = np.array([texts.count(t) > 1 for t in single])
    want = dict(zip(texts, covered(texts, length)))
    assert long_matches(single, repeated, length) == [want[t] for t in single]


def test_repetitive_text_has_few_runs():
    rng = random.Random(1)
    base = bytes(rng.choices(b"abcdefgh", k=300))
    index = RunLengthIndex([base[i:] for i in range(50)])
    assert len(index.samples[0]) < index.size / 10


def test_equal_windows_have_equal_anchors():
    rng = random.Random(2)
    shared = bytes(rng.choices(b"abcd", k=260))
    sets = []
    for _ in range(2):
        text = bytes(rng.choices(b"abcd", k=2_097_100 + rng.randrange(40))) + shared + bytes(rng.choices(b"abcd", k=500))
        keys, first, last = anchors(text, 200)
        assert first[0] == 0 and last[-1] == len(text) - 199 and (first[1:] == last[:-1]).all()
        at = text.index(shared)
        sets.append([int(keys[np.searchsorted(last, i, "right")]) for i in range(at, at + 61)])
    assert sets[0] == sets[1]


@pytest.fixture(scope="module")
def rows():
    """Random texts with shared passages, copies, repeats inside a text, and odd rows."""
    rng = random.Random(3)
    noise = lambda k: "".join(rng.choices("abcdefgh äß", k=k))
    shared = [noise(n) for n in (199, 200, 230, 400, 900)]
    out = [(i, "".join(rng.choice(shared)[rng.randint(0, 9):] if rng.random() < 0.4 else noise(rng.randint(0, 300)) for _ in range(4)))
           for i in range(80)]
    return [*out, (80, None), (81, ""), (82, out[0][1]), (None, out[1][1]), (None, noise(500)), (83, "x" * 1000), (84, "y" * 200),
            (84, "y" * 200), (85, noise(150) * 3), (86, "z" * 200)]


@pytest.mark.parametrize("most", [2000, 3])
def test_documents_equal_brute_force(spark, rows, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "_SURROUNDINGS", most)
    monkeypatch.setattr(repeated_passages, "_INDEX", 20_000)
    texts = [(t or "").encode() for _, t in rows]
    want = []
    for (i, _), t, gone in zip(rows, texts, covered(texts, 200)):
        edges = [0, *(x for s in gone for x in s), len(t)]
        want.append((str(i), len(t), gone, b"".join(t[a:b] for a, b in zip(edges[::2], edges[1::2]))))
    found = drop_repeated_passages(docs_frame(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, [tuple(x) for x in r.removed], bytes(r.kept)) for r in found) == sorted(want)


def test_no_documents(spark):
    assert drop_repeated_passages(docs_frame(spark, [])).count() == 0


def test_short_phrases_leave_little_to_compare(spark):
    """Texts full of common phrases, none as long as a passage, take less room on the way than themselves."""
    rng = random.Random(4)
    phrases = ["".join(rng.choices("abcdefgh ", k=40)) for _ in range(20)]
    rows = [(i, "".join(rng.choice(phrases) + "".join(rng.choices("abcdefgh ", k=40)) for _ in range(250))) for i in range(100)]
    scratch = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(scratch.rglob("*.parquet"))
    found = drop_repeated_passages(docs_frame(spark, rows)).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in found} == dict(rows)
    assert sum(f.stat().st_size for f in set(scratch.rglob("*.parquet")) - before) < sum(len(t) for _, t in rows) / 4


def test_a_repeated_line_has_few_anchors(spark):
    """However often a line stands in a text, no anchor's rows grow with it."""
    line = "".join(random.Random(5).choices("abcdefgh ", k=80))
    rows = spark.createDataFrame([(i, line * 2000) for i in range(5)], "doc long, text string")
    assert repeated_passages._anchors(rows, 200).count() < 50
