"""Helpers that the corpus operators share: text normalisation with Spark SQL
functions, vectorised hashing of words, and running totals over a total order."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitrep.operators.latest import materialize


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` below ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; NULL becomes the empty text.

    Texts without other letters take the built-in ``lower``, which is several
    times faster than ``translate`` and gives the same there."""
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def bounded_broadcast(df: DataFrame, most: int) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``most`` rows, and
    as it is otherwise, so that Spark shuffles both sides.  Counting stops
    after ``most`` rows."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def running_total(df: DataFrame, order: Sequence[str], value: str | None, into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` (or the number of rows) over all rows
    before this one in the total order of ``order``.

    The rows are dealt into ranges of the order and written once; then each
    range is summed on its own and shifted by the sum of the ranges before it.
    No task sees more than its range.  Rows equal in ``order`` must be
    interchangeable."""
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
                         "ranges")
    amount = F.col(value) if value else F.lit(1)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranged.groupBy("_range").agg(F.sum(amount).alias("_sum"))
              .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_shift")))
    within = (Window.partitionBy("_range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn(into, F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(F.broadcast(shifts), "_range")  # one row for each range
            .withColumn(into, (F.col(into) + F.col("_shift")).cast("long"))
            .drop("_range", "_shift"))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every bit over all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15 | 1
_BLOCK = 1 << 20
_POWERS = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(_BLOCK, _BASE, np.uint64))])
_INVERSE = np.concatenate([np.ones(1, np.uint64),
                           np.cumprod(np.full(_BLOCK, pow(_BASE, -1, 1 << 64), np.uint64))])


def hash_words(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, in order.

    Words are runs of anything but ASCII white space; A-Z count as a-z.  A word
    is hashed as a polynomial over its bytes, taken from running sums, so the
    cost is a few array operations per text and not one call per word.  A text
    is worked off in blocks that end between words."""
    found, at = [], 0
    while at < len(text):
        end = len(text)
        if end - at > _BLOCK:
            end = at + _BLOCK
            cut = max(text.rfind(b" ", at, end), text.rfind(b"\n", at, end))
            if cut <= at:  # one word longer than a block
                ends = [x for x in (text.find(bytes([c]), end) for c in (9, 10, 11, 12, 13, 32)) if x > 0]
                cut = min(ends, default=len(text))
            end = cut
        raw = np.frombuffer(text, np.uint8, end - at, at)
        at = end
        inside = np.concatenate([[False], ~_SPACE[raw], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, stops = edges[::2], edges[1::2]
        if not len(starts):
            continue
        if len(raw) > _BLOCK:
            found.append(np.array([_hash_long(raw[a:b]) for a, b in zip(starts, stops)], np.uint64))
            continue
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_CODE[_LOWER[raw]] * _POWERS[:len(raw)], out=sums[1:])
        found.append(mix((sums[stops] - sums[starts]) * _INVERSE[starts]))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _hash_long(word: np.ndarray) -> np.uint64:
    """The same hash for a word of any length, summed block by block."""
    total, power = 0, 1
    for at in range(0, len(word), _BLOCK):
        part = word[at:at + _BLOCK]
        total += int((_CODE[_LOWER[part]] * _POWERS[:len(part)]).sum(dtype=np.uint64)) * power
        power = power * pow(_BASE, len(part), 1 << 64) % (1 << 64)
    return mix(np.array([total % (1 << 64)], np.uint64))[0]


def text_bytes(column) -> list[bytes]:
    """The UTF-8 texts of an Arrow string column; NULL is the empty text."""
    import pyarrow as pa
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]
