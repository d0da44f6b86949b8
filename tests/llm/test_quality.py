import numpy as np
import pytest
from pyspark.sql import functions as F

from sitrep.llm.common import hash_words
from sitrep.llm.quality import Network, Vectors, _index, _rows, fold, quality_scores
from tests.llm.rows import docs_frame


def test_held_out_accuracy(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    found = quality_scores(docs, labels, fold() != 0).join(labels, "doc_id").where(fold() == 0).toPandas()
    assert ((found.score >= 0.3) == found.quality).mean() > 0.98
    sure = found.score.clip(1e-6, 1 - 1e-6)
    assert -np.mean(np.where(found.quality == 1, np.log(sure), np.log(1 - sure))) < 0.1


def test_network_learns_and_is_calibrated():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(4000, 6))
    chance = 1 / (1 + np.exp(-2 * x[:, 0] * x[:, 1]))
    net = Network.fit(x[:3000], (rng.random(4000) < chance).astype(float)[:3000])
    assert abs(net.chances(x[3000:]) - chance[3000:]).mean() < 0.1


@pytest.mark.parametrize("quality, wanted", [([], 0.5), ([1, 1], 1.0)])
def test_odd_tables(spark, quality, wanted):
    docs = docs_frame(spark, [(1, "a"), (2, None), (2, None), (None, ""), (3, "x" * 200_000)])
    labels = spark.createDataFrame([(i + 1, q) for i, q in enumerate(quality)] + [(None, 0), (3, None), (2, 0), (2, 1)], "doc_id long, quality int")
    found = quality_scores(docs, labels, F.lit(True)).collect()
    assert [r.score for r in found] == [wanted] * 5
    assert quality_scores(docs_frame(spark, []), labels, F.lit(True)).count() == 0


def test_word_vectors_sum_neighbours_over_all_texts(spark):
    texts = ["red apple pie", "red apple tart", None, "", "alone", "green " * 5] * 40
    found = Vectors.learn(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)).contexts
    index = lambda word: np.bincount(_index(hash_words(word))[0][0], _index(hash_words(word))[1][0], found.shape[1])
    want = 2 * index(b"red") + index(b"pie") + index(b"tart")
    row = lambda word: found[_rows(hash_words(word))[0]]
    assert np.allclose(row(b"apple"), want / np.linalg.norm(want), atol=1e-6)
    assert not row(b"alone").any()
