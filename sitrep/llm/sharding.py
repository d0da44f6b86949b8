"""Reproducible shuffle of a corpus into shards.

Every row gets a global row number; a keyed Feistel permutation of the numbers
0 to n-1 (cycle walking keeps it inside) gives its place in the shuffled order.
Shard and slot follow from the place by division, so they can be computed for
any row number, and the row number back from them, without a table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.llm.common import mix, read_table, running_total

_ROUNDS = 6


def permute(numbers: np.ndarray, n: int, seed: int, invert: bool = False) -> np.ndarray:
    """The permutation of 0..n-1 chosen by ``seed``, at ``numbers``."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    low, bits = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 64)))

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> bits, x & low
        for key in (keys[::-1] if invert else keys):
            if invert:
                left, right = right ^ (mix(left ^ key) & low), left
            else:
                left, right = right, left ^ (mix(right ^ key) & low)
        return (left << bits) | right

    out = once(np.asarray(numbers, np.uint64))
    while (outside := out >= n).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def shuffled_shards(docs: DataFrame, shards: int = 8, seed: int = 0, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Shard and slot of every document: id, ``size`` (UTF-8 bytes of the text
    plus 1), ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... in each shard).

    Shards differ by one row at most.  The same rows and seed give the same
    result whatever the partitions.  Row numbers follow the id, NULL first;
    rows with equal ids follow their text's size and checksum, and repeated
    rows get places of their own.  NULL counts as the empty text.  Other
    columns are not read.  An empty table gives an empty result."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    numbered = running_total(rows, ["id", "size", "text_crc32"], None, "number")
    n = numbered.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n, seed))

    return (numbered.withColumn("place", place("number"))
            .select(F.col("id").alias(id_col), "size", "text_crc32",
                    (F.col("place") % shards).cast("int").alias("shard"),
                    F.floor(F.col("place") / shards).cast("long").alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 8 shards of equal row counts."""
    return (shuffled_shards(read_table(spark, root, "documents"), 8)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
