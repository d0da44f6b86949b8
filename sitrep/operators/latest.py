"""Latest row per key and de-duplication.

"The current version of a record" is the question asked most often of these
registers (latest lab message per sample, latest form per facility, latest
version of a case document).  It is answered with an aggregation, not with a
``row_number`` window: ``max_by`` is combined map-side before the shuffle, so a
key that holds a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that is greatest by ``order`` (compared
    left to right; put a unique tie-breaker last).  Returns the keys followed
    by ``columns`` (default: every other column, order columns included)."""
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    picked = (df.groupBy(*keys)
                .agg(F.max_by(payload, rank).alias("_latest")))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that is least by ``order``."""
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.min_by(payload, rank).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop repeated rows that share ``keys`` (they are copies of one record).
    Planned as an aggregation, so copies are merged map-side."""
    return df.dropDuplicates(list(keys))


def materialize(df: DataFrame, name: str = "aggregate") -> DataFrame:
    """Write an aggregated frame as a table in the shared checkpoint folder
    and read it back, cutting its lineage.

    Used where a small aggregate (per group and day, per camp) feeds several
    branches of a report - its bounds, its grid, its values.  Without it each
    branch would rescan and re-aggregate the raw register; with it the raw
    data is read once, and a lost executor never forces a recompute from the
    raw files.
    """
    from sitrep.session import work_dir
    spark = df.sparkSession
    path = work_dir(spark, f"materialized/{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def latest_rows(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Every row at its key's greatest ``order`` value: the latest submission
    per unit with ties kept (use ``latest_per_key`` with a tie-breaker for
    exactly one row per key)."""
    from sitrep.operators.filters import at_group_max
    return at_group_max(df, keys, order)
