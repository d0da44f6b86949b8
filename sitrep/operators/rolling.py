"""Rolling, cumulative and growth windows over completed series.

All windows are ROWS frames, right-aligned, partitioned by the series key.
They run on series already aggregated to (key, day) and completed, so each
partition is one series of a few hundred days - small at any input size.
Sequences over raw rows, where one key may hold a large share of the data,
go through ``count_changes``, which splits a key's sequence across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _frame(keys: Sequence[str], order: Sequence[str], n: int):
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(n - 1), Window.currentRow)


def rolling(col: str | Column, keys: Sequence[str], order: Sequence[str], n: int,
            how: str = "sum", partial: float | None = None) -> Column:
    """Sum or mean of the last ``n`` rows including this one.

    Where fewer than ``n`` rows exist, or a value in the frame is NULL, the
    result is NULL, or ``partial`` when given (0 for curves that start at 0).
    """
    c = F.col(col) if isinstance(col, str) else col
    w = _frame(keys, order, n)
    agg = F.sum(c).over(w) if how == "sum" else F.avg(c).over(w)
    full = F.count(c).over(w) == n
    out = F.when(full, agg)
    if partial is not None:
        out = F.when(F.count(F.lit(1)).over(w) < n, F.lit(partial)).otherwise(out)
    return out


def cumulative(col: str | Column, keys: Sequence[str], order: Sequence[str]) -> Column:
    """Running total up to and including this row."""
    c = F.col(col) if isinstance(col, str) else col
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return F.sum(c).over(w)


def lag_rows(col: str | Column, keys: Sequence[str], order: Sequence[str], n: int) -> Column:
    """Value ``n`` rows earlier in the series (NULL when there is none)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lag(c, n).over(Window.partitionBy(*keys).orderBy(*order))


def growth_ratio(recent: Column, earlier: Column, threshold: float, strict: bool = True,
                 otherwise: float | None = 0.0) -> Column:
    """recent / earlier - 1 when both exceed (``strict``) or reach the
    threshold; else ``otherwise``."""
    if strict:
        ok = (recent > threshold) & (earlier > threshold)
    else:
        ok = (recent >= threshold) & (earlier >= threshold)
    out = F.when(ok, F.try_divide(recent, earlier) - 1)
    if otherwise is not None:
        out = F.coalesce(out, F.lit(otherwise))
    return out


def rolling_sum(col: str | Column, keys: Sequence[str], order: Sequence[str], n: int) -> Column:
    """Sum of the last ``n`` rows; NULL until ``n`` rows exist or when one of
    them is NULL."""
    return rolling(col, keys, order, n, how="sum")


def rolling_mean(col: str | Column, keys: Sequence[str], order: Sequence[str], n: int,
                 partial: float | None = None) -> Column:
    """Mean of the last ``n`` rows; NULL (or ``partial``) until ``n`` rows
    exist or when one of them is NULL."""
    return rolling(col, keys, order, n, how="avg", partial=partial)


def with_growth(df: DataFrame, col: str, keys: Sequence[str], order: Sequence[str],
                out: str = "growth", n: int = 7, lag: int = 7, threshold: float = 5.0,
                strict: bool = True, smooth: int | None = 7) -> DataFrame:
    """Growth of the ``n``-row sum against the same sum ``lag`` rows back:
    recent / earlier - 1 where both exceed (``strict``) or reach the
    threshold, else 0; then its ``smooth``-row mean when given."""
    recent = rolling_sum(col, keys, order, n)
    staged = df.withColumn("_recent", recent)
    staged = staged.withColumn("_earlier", lag_rows("_recent", keys, order, lag))
    staged = staged.withColumn(out, growth_ratio(F.col("_recent"), F.col("_earlier"),
                                                 threshold, strict=strict))
    if smooth:
        staged = staged.withColumn(out, rolling_mean(out, keys, order, smooth))
    return staged.drop("_recent", "_earlier")


def compound_growth(col: str | Column, keys: Sequence[str], order: Sequence[str],
                    lag: int = 7, base: float = 10.0) -> Column:
    """Daily compound growth over ``lag`` rows, (now / then)^(1/lag) - 1, where
    the earlier value exceeds ``base``; else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    earlier = lag_rows(c, keys, order, lag)
    return F.when(earlier > base, F.pow(c / earlier, 1.0 / lag) - 1)


def attach(df: DataFrame, name: str, agg: Column, keys: Sequence[str]) -> DataFrame:
    """Attach a group aggregate (a total, a mean) to every row of the group.

    Aggregated per group (combined map-side) and joined back with NULL keys
    matching, rather than a window over each whole group, so a hot group is
    never buffered in one task."""
    from sitrep.operators.joins import left_join
    per_group = df.groupBy(*keys).agg(agg.alias(name))
    return left_join(df, per_group, list(keys))


def count_changes(df: DataFrame, keys: Sequence[str], order: str, value: str,
                  out: str = "changes", chunks: int | None = None,
                  with_summary: bool = False, last_of: Sequence[str] = ()) -> DataFrame:
    """Per key: how many rows differ in ``value`` from the row before them in
    ``order`` (NULL equals NULL; NULL against a value is a change).  Rows must
    be distinct in (keys, order).  With ``with_summary`` also the number of
    rows (``rows``), the first and last ``order`` value (``first``, ``last``)
    and, for each column of ``last_of``, its value on the last row
    (``last_<column>``).

    A key may hold a large share of all rows, so its sequence is not handed
    to one task.  The rows are range-partitioned by (keys, order) into
    ``chunks`` contiguous pieces (a hot key spans many of them), changes are
    counted inside each piece, and the changes at the edges between a key's
    consecutive pieces are added from one summary row per piece.
    """
    keys = list(keys)
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    extra = [c for c in last_of if c not in (*keys, order, value)]
    pieces = (df.select(*keys, order, value, *extra)
              .repartitionByRange(n, *[F.col(k) for k in keys], F.col(order))
              .withColumn("_piece", F.spark_partition_id()))
    w = Window.partitionBy(*keys, "_piece").orderBy(order)
    changed = (F.row_number().over(w) > 1) & ~F.lag(value).over(w).eqNullSafe(F.col(value))
    per_piece = pieces.withColumn("_chg", changed.cast("long")).groupBy(*keys, "_piece").agg(
        F.sum("_chg").alias("_inside"), F.min(order).alias("_start"),
        F.max(order).alias("_end"), F.count(F.lit(1)).alias("_n"),
        F.min_by(value, order).alias("_first"), F.max_by(value, order).alias("_last"),
        *[F.max_by(c, order).alias(f"_last_{c}") for c in last_of])
    wp = Window.partitionBy(*keys).orderBy("_start")
    edge = (F.row_number().over(wp) > 1) & ~F.lag("_last").over(wp).eqNullSafe(F.col("_first"))
    aggs = [(F.sum("_inside") + F.sum("_edge")).alias(out)]
    if with_summary:
        aggs += [F.sum("_n").alias("rows"), F.min("_start").alias("first"),
                 F.max("_end").alias("last"),
                 *[F.max_by(f"_last_{c}", "_end").alias(f"last_{c}") for c in last_of]]
    return per_piece.withColumn("_edge", edge.cast("long")).groupBy(*keys).agg(*aggs)
