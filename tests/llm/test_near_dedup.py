import random

import numpy as np
import pytest

from sitrep.llm.components import components
from sitrep.llm.near_dedup import band_rows, drop_near_duplicates, near_duplicates, shingles, signature
from tests.llm.rows import docs_frame


def sets(text, k):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def brute(rows, k, percent):
    """Components by comparing every pair."""
    found = {i: sets(t, k) for i, t in rows}
    root = {i: i for i in found}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in sorted(found):
        for j in sorted(found):
            if i < j and found[i] and 100 * len(found[i] & found[j]) >= percent * len(found[i] | found[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return sorted((i, len(found[i]), top(i), top(i) == i) for i in found)


@pytest.fixture(scope="module")
def rows():
    """A chain of small edits (neighbours are similar, ends are not), a large
    group of near copies, pairs, and odd rows."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    out, text = [], [word() for _ in range(120)]
    for i in range(60):
        out.append((i, " ".join(text)))
        text[(i * 7) % 120] = word()
    base = [word() for _ in range(150)]
    for i in range(60, 160):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(150)] = word()
        out.append((i, " ".join(copy)))
    for i in range(160, 200):
        out.append((i, " ".join(word() for _ in range(rng.randint(3, 40)))))
    return [*out, (200, None), (201, ""), (202, "two words"), (203, "Two  WORDS"), (204, "one"), (205, " \n"),
            (206, out[170][1] + " more"), (207, "a b " * 50_000)]


@pytest.mark.parametrize("k, percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, rows, k, percent):
    found = near_duplicates(docs_frame(spark, rows), k, percent).collect()
    assert sorted(map(tuple, found)) == brute(rows, k, percent)


def test_odd_ids_and_rows(spark):
    docs = docs_frame(spark, [(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (1, "A B C D")])
    found = near_duplicates(docs).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 1, True), (3, 1, 1, False), (3, 1, 1, False), (None, 1, None, True)]
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert len({r.text.lower() for r in left.collect()}) == len({r.doc_id for r in left.collect()}) == 1
    assert near_duplicates(docs_frame(spark, [])).count() == 0


def test_a_near_copy_takes_no_other_text_with_it(spark):
    """Unrelated texts under the id of a near copy, and without an id."""
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(1, text), (2, text + " end"), (2, "nothing like it at all"), (1, "nor is this one here"), (None, text + " fin"),
            (None, "a text without an id"), (3, None), (3, "")]
    left = sorted((str(r.doc_id), str(r.text)) for r in drop_near_duplicates(docs_frame(spark, rows)).collect())
    assert [r for r in left if r[1].startswith("w0")] and len(left) == 6
    assert {r[1] for r in left if not r[1].startswith("w0")} == {t or str(t) for _, t in rows if not (t or "").startswith("w0")}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    a, b = np.unique(pool[:2000]), np.unique(pool[500:2500])
    assert abs((signature(a) == signature(b)).mean() - 0.6) < 0.12
    assert band_rows(0.85) == 6 and band_rows(0.8) == 5
    assert len(shingles(b"a b a b a b", 2)) == 2


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(7, 3), (5, 5), (None, 5)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 3 for i in [7, *range(200, 260)]}
