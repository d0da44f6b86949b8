"""Quality classifier: random-indexing word vectors, pooled per document, and a
small two-layer network with calibrated probabilities.

Every word's context vector sums sparse random index vectors of the words next
to it, over all documents.  Words are dealt into a fixed number of rows by hash,
so the vectors keep their size however many words a corpus has; rare words may
share a row.  A word's shape (letters, capitals, digits, marks) has an index vector of
its own, so unseen words say something too."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.llm.common import hash_words, mix, read_table, text_bytes

_SIZE = 48      # of context vectors, and of shape vectors
_ROWS = 1 << 16  # of context vectors
_PARTS = 64     # the rows travel in so many parts
_HIDDEN = 32
#: Bytes to shapes: x small letter or part of one, y capital, 0 digit, marks and white space as they are.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = ord("x")
_SHAPE[65:91] = ord("y")
_SHAPE[48:58] = ord("0")


def _index(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the four non-zeros of each hash's index vector."""
    parts = mix(hashes)[:, None] >> (np.arange(4, dtype=np.uint64) * np.uint64(16))
    return ((parts >> np.uint64(1)) % np.uint64(_SIZE)).astype(np.int64), (parts & np.uint64(1)).astype(np.float32) * 2 - 1


def _shapes(text: bytes) -> np.ndarray:
    raw = _SHAPE[np.frombuffer(text, np.uint8)]
    return hash_words(raw[np.append(True, raw[1:] != raw[:-1])[:len(raw)]].tobytes())


def _rows(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(_ROWS - 1)).astype(np.int64)


def _add_neighbours(sums: np.ndarray, words: np.ndarray, most: int = 1 << 17) -> None:
    """Add to each word's row the index vectors of the words beside it."""
    for at in range(0, len(words) - 1, most):
        piece = words[at:at + most + 1]  # its last word begins the next piece
        for here, beside in ((piece[1:], piece[:-1]), (piece[:-1], piece[1:])):
            places, signs = _index(beside)
            np.add.at(sums, (_rows(here)[:, None] * _SIZE + places).ravel(), signs.astype(np.int32).ravel())


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums over the texts of a task, in parts."""
    sums = np.zeros(_ROWS * _SIZE, np.int32)
    for batch in batches:
        for text in text_bytes(batch.column(0)):
            _add_neighbours(sums, hash_words(text))
    if sums.any():
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array([x.tobytes() for x in np.split(sums, _PARTS)])],
                                         names=["part", "sums"])


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part, however many tasks sent theirs."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = np.frombuffer(sums.as_buffer(), np.int32)
            total[part] = total[part] + found if part in total else found.astype(np.float64)
    for part, sums in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([sums.astype(np.float32).tobytes()])], names=["part", "sums"])


@dataclass
class Vectors:
    contexts: np.ndarray  # one row of length 1 for each hash of words; zeros where no word has neighbours

    @classmethod
    def learn(cls, texts: DataFrame) -> Vectors:
        """From all rows of a column of texts; Spark adds up the sums, and only
        the finished vectors (12 MB) reach the driver."""
        found = (texts.mapInArrow(_count_neighbours, "part int, sums binary").repartition("part")
                 .mapInArrow(_add_parts, "part int, sums binary").collect())
        out = np.zeros((_PARTS, _ROWS * _SIZE // _PARTS), np.float32)
        for part, sums in found:
            out[part] = np.frombuffer(sums, np.float32)
        out = out.reshape(_ROWS, _SIZE)
        return cls(out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9))

    def pool(self, text: bytes) -> np.ndarray:
        """The mean vector of a text's words and shapes, the share of words that
        repeat the one before, and the text's length; zeros for no words."""
        w = hash_words(text)
        if not len(w):
            return np.zeros(2 * _SIZE + 2)
        known, times = np.unique(_rows(w), return_counts=True)
        places, signs = _index(_shapes(text))
        return np.concatenate([times @ self.contexts[known] / len(w),
                               np.bincount(places.ravel(), signs.ravel(), _SIZE) / len(w),
                               [np.mean(w[1:] == w[:-1]) if len(w) > 1 else 0, np.log(len(w)) / 10]])


@dataclass
class Network:
    """Two layers; probabilities are sharpened or softened by a temperature."""
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh(np.clip((x - self.mean) / self.scale, -8, 8) @ a + b) @ c + d

    def chances(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, seed: int = 0) -> Network:
        """Adam on four fifths of the rows; the rest chooses the temperature."""
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(x))
        train, rest = order[len(x) // 5:], order[:len(x) // 5]
        net = cls(x.mean(0), x.std(0) + 1e-3, [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], _HIDDEN)), np.zeros(_HIDDEN),
                                             rng.normal(0, _HIDDEN ** -0.5, _HIDDEN), np.zeros(1)])
        first, second = ([np.zeros_like(p) for p in net.layers] for _ in range(2))
        z = np.clip((x - net.mean) / net.scale, -8, 8)
        for step in range(1, 1501):
            rows = rng.choice(train, min(256, len(train)))
            a, b, c, d = net.layers
            hidden = np.tanh(z[rows] @ a + b)
            error = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * c * (1 - hidden ** 2)
            for k, g in enumerate([z[rows].T @ back + 1e-4 * a, back.sum(0), hidden.T @ error + 1e-4 * c, error.sum(keepdims=True)]):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                net.layers[k] = net.layers[k] - 0.003 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        if len(rest):
            held = net.logits(x[rest])
            loss = lambda t: np.logaddexp(0, -(2 * y[rest] - 1) * held / t).mean()
            net.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
        return net


def quality_scores(docs: DataFrame, labels: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text",
                   most_rows: int = 5000, most_bytes: int = 100_000) -> DataFrame:
    """``score`` (0 to 1, higher: ``quality`` 1 is likelier) of every whole text,
    with ``doc_key``, a hash of id and text that tells texts under one id apart.

    Word vectors are learned from all texts.  The network is fitted on the driver
    on at most ``most_rows`` labelled rows where ``trains`` (over columns of
    ``docs``) holds, chosen by a hash of the id among texts of up to ``most_bytes``; labels that contradict each other or are
    NULL are left out.  With labels of one class or none, every score is the
    share of that class, or 0.5.  Ids and other columns never enter a score.
    NULL texts count as empty; NULL ids and repeated rows are scored like any."""
    given = (labels.where(F.col(id_col).isNotNull() & F.col("quality").isNotNull()).groupBy(F.col(id_col).alias("_id"))
             .agg(F.min("quality").alias("_low"), F.max("quality").alias("_high")).where("_low = _high"))
    sample = (docs.where(trains).select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
              .where(F.octet_length("_text") <= most_bytes))
    chosen = (sample.select("_id").join(given, "_id").orderBy(F.xxhash64("_id"), "_id").limit(most_rows))
    rows = sample.join(F.broadcast(chosen), "_id").select("_id", "_text", "_low").toPandas().sort_values(["_id", "_text"])
    texts, y = [t.encode() for t in rows["_text"]], rows["_low"].to_numpy(float)
    vectors = Vectors.learn(docs.select(text_col))
    network = Network.fit(np.array([vectors.pool(t) for t in texts]), y) if len(set(y)) > 1 else None
    model = docs.sparkSession.sparkContext.broadcast((vectors, network, float(y.mean()) if len(y) else 0.5))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, network, rest = model.value
        for batch in batches:
            texts = text_bytes(batch.column(1))
            found = (network.chances(np.array([vectors.pool(t) for t in texts]).reshape(len(texts), 2 * _SIZE + 2))
                     if network else np.full(len(texts), rest))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.float64())],
                                             names=["id", "doc_key", "score"])

    kind = dict(docs.dtypes)[id_col]
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("doc_key"))
            .mapInArrow(score, f"id {kind}, doc_key long, score double")
            .withColumnRenamed("id", id_col))


def fold(id_col: str = "doc_id") -> Column:
    """One of five parts of the documents, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents; a fifth of them is held out of training."""
    scores = quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"), fold() != 0)
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
