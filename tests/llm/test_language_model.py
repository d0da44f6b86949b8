import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sitrep.llm import language_model
from sitrep.llm.language_model import context_level, interpolated_scores, mixture_weights
from tests.llm.rows import docs_frame


def corpus(n=150, seed=3):
    """Texts of a made-up language whose words predict the next one."""
    rng = random.Random(seed)
    after = {w: rng.sample(range(300), 3) for w in range(300)}
    out = []
    for i in range(n):
        w, text = rng.randrange(300), []
        for _ in range(rng.randint(5, 80)):
            text.append(f"w{w}" if rng.random() > 0.03 else f"odd{rng.randrange(10**6)}")
            w = rng.choice(after[w])
        out.append((i, " ".join(text)))
    return out


def scored(spark, rows):
    docs = docs_frame(spark, rows)
    return {r.doc_id: r for r in interpolated_scores(docs, F.col("doc_id") % 5 != 1, F.col("doc_id") % 5 == 2).collect()}


def test_counts_and_base_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_CHUNK", 400)
    rows = [*corpus(), (501, None), (502, ""), (506, "W1 w1\tw2"), (511, "never seen")]
    found = scored(spark, rows)
    split = {i: [*(t or "").lower().split(), None] for i, t in rows}
    c = Counter(t for i, ts in split.items() if i % 5 != 1 for t in ts)
    n, v = sum(c.values()), len(c)
    for i, ts in split.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ts), sum(c[t] > 0 for t in ts), n)
        assert math.isclose(r.base_score, sum(math.log10((c[t] + .5) / (n + .5 * (v + 1))) for t in ts), rel_tol=1e-9)


def test_held_out_texts_are_likelier_than_under_single_words(spark):
    found = [r for i, r in scored(spark, corpus(400)).items() if i % 5 == 1]
    assert sum(r.score for r in found) > 0.7 * sum(r.base_score for r in found)


def test_chances_of_distinct_texts_stay_below_one(spark, monkeypatch):
    """All texts of no word or one, an unseen word among them."""
    monkeypatch.setattr(language_model, "_CHUNK", 200)
    rows = [(5 * k + (2 if k % 3 else 3), f"{w} {w}" if k % 4 else w)
            for k, w in enumerate(w for _, t in corpus(60) for w in t.split()[:9])]
    probes = [(10_001 + 5 * k, w) for k, w in enumerate(sorted({w for _, t in rows for w in t.split()} | {"", "unseen"}))]
    found = scored(spark, rows + probes)
    assert 0.05 < sum(10 ** found[i].score for i, _ in probes) <= 1


def test_mixture_is_a_distribution_and_learns_contexts():
    rng = np.random.default_rng(0)
    pairs = rng.poisson(50 * np.eye(30)[rng.permutation(30)] + 0.2, (30, 30)).astype(float)
    tune, seen = rng.poisson(pairs / 4).astype(float), pairs.sum(1)
    given, alone, level = pairs / seen[:, None], np.tile(pairs.sum(0) / pairs.sum(), (30, 1)), context_level(seen)
    weights = mixture_weights((given / alone).ravel(), np.repeat(level, 30), tune.ravel())
    chances = weights[level, :1] * given + weights[level, 1:] * alone
    assert np.allclose(chances.sum(1), 1)
    assert np.allclose(weights.sum(1), 1) and weights[3, 0] > 0.8


def test_pairs_of_rare_words_count(spark):
    """Two texts of the same rare words, one of them in an order seen before."""
    common = " ".join(f"c{k}" for k in range(2000))
    rare = [[f"r{k}x{j}" for j in range(6)] for k in range(300)]
    rows = [(5 * k + 2 + k % 2, " ".join(r)) for k, r in enumerate(rare * 3)] + [(10_000 + 5 * k, common) for k in range(9)]
    found = scored(spark, [*rows, (20_001, " ".join(rare[7])), (20_006, " ".join(rare[7][::-1]))])
    assert found[20_001].score > found[20_006].score + 5
    assert math.isclose(found[20_001].base_score, found[20_006].base_score)


def test_odd_tables(spark):
    docs = docs_frame(spark, [(2, "a b"), (2, "a b"), (None, "a"), (1, "x" * 100_000)])
    found = interpolated_scores(docs, F.col("doc_id") % 5 != 1, F.col("doc_id") % 5 == 2).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known) for r in found) == [(-1, 2, 2), (1, 2, 1), (2, 3, 3), (2, 3, 3)]
    assert all(math.isfinite(r.score) for r in found)
    assert interpolated_scores(docs_frame(spark, []), F.lit(True), F.lit(False)).count() == 0
    alone = interpolated_scores(docs_frame(spark, [(1, "a")]), F.lit(False), F.lit(False)).first()
    assert (alone.n_known, alone.train_tokens) == (0, 0) and math.isfinite(alone.score)
