"""Near-duplicate documents by circulant MinHash.

Two permutations make all coordinates of a signature: the first scatters the
shingles, the second, shifted by one place for each further coordinate, ranks
them.  Bands of the signature give candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitrep.llm.common import bounded_broadcast, hash_words, mix, read_table, text_bytes
from sitrep.llm.components import components
from sitrep.operators.latest import materialize

_COORDINATES = 132
_SHIFTS = np.arange(_COORDINATES, dtype=np.uint32)
_FACTORS = mix(np.arange(1, 100, dtype=np.uint64)) | np.uint64(1)
#: Of 128 signature bits, those that may differ before a pair counts as unlike
#: without a look at its sets; a pair at similarity 0.8 exceeds it once in a million.
_MOST_BITS = 31


def shingles(text: bytes, words: int) -> np.ndarray:
    """Hashes of the distinct runs of ``words`` words, sorted; of a shorter
    text that has words, its whole sequence."""
    w = hash_words(text)
    size = min(words, len(w))
    if not size:
        return w
    runs = np.full(len(w) - size + 1, size, np.uint64)
    for k in range(size):
        runs += w[k:len(w) - size + 1 + k] * _FACTORS[k]
    return np.unique(mix(runs))


def signature(found: np.ndarray) -> np.ndarray:
    """The MinHash coordinates of a non-empty shingle set."""
    scattered = (found * _FACTORS[-1] >> np.uint64(32)).astype(np.uint32)
    best = np.full(_COORDINATES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(scattered), 256):
        x = scattered[at:at + 256, None] - _SHIFTS
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x7FEB352D)
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x846CA68B)
        np.minimum(best, x.min(axis=0), out=best)
    return best


def band_rows(similarity: float) -> int:
    """The widest band at which a pair at ``similarity`` shares none of the
    bands less than once in 10,000 times."""
    return max(r for r in range(1, 13) if r == 1 or (1 - similarity ** r) ** (_COORDINATES // r) < 1e-4)


def _sketches(docs: DataFrame, words: int, rows: int) -> DataFrame:
    count = _COORDINATES // rows
    numbers = mix(np.arange(count, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bits, bands = [], [], [], []
            for text in text_bytes(batch.column(1)):
                found = shingles(text, words)
                sizes.append(len(found))
                keys.append([mix(found).sum(dtype=np.uint64), mix(found ^ _FACTORS[0]).sum(dtype=np.uint64)])
                if not len(found):
                    bits.append([0, 0])
                    bands.append([])
                    continue
                coordinates = signature(found)
                bits.append(np.packbits(coordinates[:128] >> np.uint32(7) & np.uint32(1)).view(np.int64))
                band = numbers.copy()
                for column in coordinates[:count * rows].reshape(count, rows).T:
                    band = mix(band ^ column)
                bands.append(band.view(np.int64))
            keys, bits = np.array(keys, np.uint64).view(np.int64).reshape(-1, 2), np.array(bits, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *map(pa.array, (*keys.T.copy(), *bits.T.copy())),
                 pa.array(bands, pa.list_(pa.int64()))], names=["id", "n", "k1", "k2", "s1", "s2", "bands"])

    return docs.mapInArrow(sketch, "id long, n long, k1 long, k2 long, s1 long, s2 long, bands array<long>")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            for at in range(0, len(texts), 100):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:at + 100],
                     pa.array([shingles(t, words).view(np.int64) for t in texts[at:at + 100]], pa.list_(pa.int64()))],
                    names=["id", "shingles"])

    return docs.mapInArrow(full, "id long, shingles array<long>")


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether sizes, shingles that no other document has (``own``) and
    signature bits leave a chance of enough similarity."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = F.least(n - F.col(f"{a}.own"), m - F.col(f"{b}.own"))
    unlike = sum(F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in ("s1", "s2"))
    return (100 * most >= percent * (n + m - most)) & (unlike <= _MOST_BITS)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (documents a and b, labels x and y) whose full sets are similar enough, as label links."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("p")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("q")), "b"))
    shared = F.size(F.array_intersect("p", "q"))
    return (both.where(100 * shared >= percent * (F.size("p") + F.size("q") - shared))
            .select(F.col("x").alias("a"), F.col("y").alias("b")))


def _relabel(members: DataFrame, links: DataFrame) -> DataFrame:
    roots = components(links)
    return materialize(members.join(roots, members["label"] == roots["node"], "left")
                       .withColumn("label", F.coalesce("root", "label")).drop("node", "root"), "members")


def _pairs(left: str, right: str) -> list[Column]:
    a, b = F.col(f"{left}.id"), F.col(f"{right}.id")
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b"),
            F.when(a < b, F.col(f"{left}.label")).otherwise(F.col(f"{right}.label")).alias("x"),
            F.when(a < b, F.col(f"{right}.label")).otherwise(F.col(f"{left}.label")).alias("y")]


def _member() -> Column:
    return F.struct("id", "n", "s1", "s2", "own", "label")


def _hubs(members: DataFrame) -> DataFrame:
    """Of each bucket with several labels, the member with the fewest shingles of its own."""
    return (members.groupBy("bucket")
            .agg(F.min("label").alias("low"), F.max("label").alias("high"),
                 F.min_by(_member(), F.struct("own", "id")).alias("hub"))
            .where("low <> high").select("bucket", "hub"))


def _pairs_beside_hubs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket that may be linked although one of them, the outsider,
    isn't linked with the bucket's hub.

    Write D(x) for the shingles that only one of x and the hub h has, and c for
    (100 - percent) / (100 + percent).  Sets a and b are linked if they differ in
    at most c (|a| + |b|) shingles.  An outsider b differs from h in more than
    c (|b| + |h|), so a link of a and b takes over (|D(a)| + c (|h| - |a|)) / 2
    shingles that are in both D(a) and D(b).  One of these is then among the
    |D(a)| - that number shingles of D(a) that the fewest outsiders have, and
    only those are looked up.  Edits that a text shares with no other cost nothing."""
    beside = (members.join(_hubs(members), "bucket")
              .select(_member().alias("m"), F.col("hub.id").alias("hub"), F.col("hub.label").alias("main")).distinct())
    both = (beside.join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("h")), "hub")
            .join(sets.select("id", F.col("shingles").alias("s")), F.col("m.id") == F.col("id")))
    differ = F.concat(F.array_except("s", "h"), F.array_except("h", "s"))
    needed = F.expr(f"(size(d) * {100 + percent} + {100 - percent} * (size(h) - size(s))) div {2 * (100 + percent)}")
    parts = materialize(both.withColumn("d", differ)
                        .select("hub", "m", (F.col("m.label") != F.col("main")).alias("outside"),
                                F.size("d").alias("size"), (F.size("d") - needed).alias("first"), F.explode("d").alias("s")),
                        "differences")
    outsiders = parts.where("outside").select("hub", "s", F.col("m").alias("o"))
    known = outsiders.groupBy("hub", "s").agg(F.count("*").alias("c"), F.min("o.label").alias("low"), F.max("o.label").alias("high"))
    of_one = Window.partitionBy("hub", "m.id")
    rare = (parts.join(known, ["hub", "s"]).where("low <> m.label OR high <> m.label")
            .withColumn("alone", F.col("size") - F.count("*").over(of_one))
            .withColumn("place", F.row_number().over(of_one.orderBy("c", "s")))
            .where("alone + place <= first").select("hub", "s", "m"))
    return (rare.join(outsiders, ["hub", "s"])
            .where((F.col("m.label") != F.col("o.label")) & _alike("m", "o", percent))
            .select(*_pairs("m", "o")).distinct())


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The group of each document: id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is its own).

    Documents are linked if their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` % or more; a shorter text is one shingle, a text
    without words has none and is linked with nothing.  Every link is confirmed
    on full sets.

    Equal sets count once.  Documents with too many shingles of their own can't
    be similar to any and are left out.  Members of a band's bucket are first
    compared with its hub, which joins the bulk of a large group with few
    comparisons.  Those that stay outside are found by what they share with
    others and not with the hub, so no link is left out and no bucket is ever
    expanded into all its pairs.

    NULL texts count as empty; rows with NULL id are kept on their own, with a
    NULL component.  Repeated rows get equal results; different texts under one
    id count as one document's.  Other columns are not read."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(_sketches(texts, words, band_rows(percent / 100)), "sketches")
    of_set = ["k1", "k2"]
    firsts = (sketches.where("n > 0 AND id IS NOT NULL").groupBy(*of_set)
              .agg(F.min("id").alias("first"), *[F.first(c).alias(c) for c in ("n", "s1", "s2", "bands")]))
    buckets = materialize(firsts.select(F.explode("bands").alias("bucket"), F.col("first").alias("id"), "n", "s1", "s2"),
                          "buckets")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    members = materialize(buckets.join(shared, "bucket"), "members")
    wanted = materialize(members.select("id").distinct(), "wanted")
    sets = materialize(_sets(texts.join(bounded_broadcast(wanted, 500_000), "id", "left_semi"), words)
                       .dropDuplicates(["id"]), "sets")
    own = (sets.select("id", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("id").alias("id"), F.count("*").alias("c"))
           .where("c = 1").groupBy("id").agg(F.count("*").alias("own")))
    members = materialize(members.join(own, "id", "left").withColumn("own", F.coalesce("own", F.lit(0)))
                          .where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n"))
                          .withColumn("label", F.col("id")), "members")
    hubs = _hubs(members)
    pairs = (members.join(hubs, "bucket").select(_member().alias("m"), "hub")
             .where((F.col("m.label") != F.col("hub.label")) & _alike("m", "hub", percent))
             .select(*_pairs("m", "hub")).distinct())
    members = _relabel(members, _links(pairs, sets, percent))
    members = _relabel(members, _links(_pairs_beside_hubs(members, sets, percent), sets, percent))
    labels = members.groupBy(F.col("id").alias("first")).agg(F.min("label").alias("label"))
    groups = (firsts.select(*of_set, "first").join(labels, "first", "left")
              .select(*of_set, F.coalesce("label", "first").alias("component_id")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return (sketches.join(groups, of_set, "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group left, all columns as they were.

    A document is a text with its id: texts that share an id are compared and
    dropped each on its own, NULL ids included.  Repeated rows stay or go
    together.  NULL texts and those without words are like no other and stay."""
    key = F.xxhash64(F.col(id_col).isNull(), id_col, text_col)
    found = near_duplicates(docs.select(key.alias("key"), text_col), words, percent, "key", text_col)
    dropped = found.where("NOT kept").select(F.col("key").alias("_dropped")).distinct()
    return docs.join(bounded_broadcast(materialize(dropped, "dropped"), 500_000), key == F.col("_dropped"), "left_anti")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles, 85 %."""
    return near_duplicates(read_table(spark, root, "documents"), words=3, percent=85)
