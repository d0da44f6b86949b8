import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sitrep.llm.periodic_runs import find_runs, lyndon_groups, periodic_runs, run_digests
from tests.llm.rows import docs_frame


def brute_runs(w, times, least):
    """Every maximal stretch for every period, smallest periods first."""
    found, spans = [], {}
    for q in range(1, len(w) // times + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            length = j + q - i
            if length >= max(least, times * q) and not any(q % p == 0 and (i, length) == s for p, ss in spans.items() for s in ss):
                found.append((i, length, q))
                spans.setdefault(q, []).append((i, length))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def longest_lyndon(w, i):
    return max(n for n in range(1, len(w) - i + 1) if all(w[i:i + n] < w[k:i + n] for k in range(i + 1, i + n)))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=24))
def test_groups_are_longest_lyndon_words(w):
    lengths, groups = lyndon_groups(w)
    assert lengths.tolist() == [longest_lyndon(w, i) for i in range(len(w))]
    words = [tuple(w[i:i + n]) for i, n in enumerate(lengths)]
    assert len(set(zip(words, groups.tolist()))) == len(set(words)) == len(set(groups.tolist()))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 7)), max_size=5))
def test_runs_equal_brute_force(parts):
    w = [x for part, times in parts for x in part * times]
    for times, least in ((4, 6), (3, 3)):
        assert find_runs(np.array(w, np.int64), times, least) == brute_runs(w, times, least)


def test_long_texts_take_linear_work():
    rng = random.Random(3)
    base = [rng.randrange(50) for _ in range(40_000)]
    assert find_runs(np.array(base * 5, np.int64)) == sorted([(0, 200_000, 40_000), *brute_small(base * 5)])
    assert find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def brute_small(w):
    return [r for q in range(1, 8) for r in brute_period(w, q)]


def brute_period(w, q):
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.array(w[:-q]) == np.array(w[q:]), [0]])))
    return [(int(a), int(b - a + q), q) for a, b in zip(edges[::2], edges[1::2]) if b - a + q >= max(6, 4 * q)]


def test_documents_and_odd_rows(spark):
    loop = "so it goes " * 5
    rows = [(1, f"Well,\n{loop} on"), (2, None), (None, ""), (3, " no  run "), (3, " no  run "), (4, "ha " * 7 + "Ha")]
    found = {(r.doc_id, r.n_words): r for r in periodic_runs(docs_frame(spark, rows)).collect()}
    assert [tuple(x) for x in found[1, 17].runs] == [(1, 15, 3)] and found[1, 17].collapsed == "Well, so it goes on"
    assert found[2, 0].runs == [] and found[None, 0].collapsed == "" and found[3, 2].collapsed == "no run"
    assert [tuple(x) for x in found[4, 8].runs] == [(0, 7, 1)] and found[4, 8].collapsed == "ha Ha"
    short = {r.doc_id: r for r in run_digests(periodic_runs(docs_frame(spark, rows))).collect()}
    assert tuple(short[1])[1:6] == (1, 1, 15, 3, 5000) and tuple(short[2])[1:6] == (0, None, None, None, None)
    assert short[1].runs_sha256 == hashlib.sha256(b"1,15,3\n").hexdigest() and short[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs(docs_frame(spark, [])).count() == 0
