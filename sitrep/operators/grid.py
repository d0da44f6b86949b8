"""Complete grids and calendars.

Reports list every group on every day (or week) of a span, with 0 where
nothing happened.  The grid is generated per group row with ``sequence`` +
``explode`` (no join of key sets), then the measured rows and the zero rows
are stacked and aggregated in one pass: a single shuffle, combined map-side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_span(start: Column, end: Column, step_days: int = 1) -> Column:
    """Array of dates from start to end inclusive (empty when either is NULL)."""
    return F.coalesce(
        F.sequence(start, end, F.expr(f"INTERVAL {step_days} DAYS")),
        F.array().cast("array<date>"))


def explode_days(keys_df: DataFrame, date_col: str, start: Column, end: Column,
                 step_days: int = 1) -> DataFrame:
    """Each row of ``keys_df`` once per date from start to end (Columns that may
    refer to the row itself or be scalar sub-queries)."""
    return keys_df.withColumn(date_col, F.explode(day_span(start, end, step_days)))


def aggregate_on_grid(rows: DataFrame, grid: DataFrame, keys: Sequence[str],
                      sums: Mapping[str, Column], counts: Mapping[str, Column] | None = None,
                      keep_grid_only: bool = True) -> DataFrame:
    """Aggregate ``rows`` by ``keys`` onto a complete ``grid`` of keys.

    ``sums`` maps output names to per-row value expressions summed with NULLs
    skipped (0 when none); ``counts`` maps names to per-row conditions counted.
    Grid cells without rows get 0.  With ``keep_grid_only`` rows whose keys are
    not in the grid are left out.
    """
    counts = dict(counts or {})
    keys = list(keys)
    measured = rows.select(
        *keys, F.lit(0).alias("_on_grid"),
        *[v.cast("double").alias(k) for k, v in sums.items()],
        *[F.when(v, F.lit(1)).otherwise(F.lit(0)).cast("long").alias(k)
          for k, v in counts.items()])
    zeros = grid.select(
        *keys, F.lit(1).alias("_on_grid"),
        *[F.lit(None).cast("double").alias(k) for k in sums],
        *[F.lit(0).cast("long").alias(k) for k in counts])
    out = (measured.unionByName(zeros)
           .groupBy(*keys)
           .agg(F.max("_on_grid").alias("_on_grid"),
                *[F.coalesce(F.sum(k), F.lit(0.0)).alias(k) for k in sums],
                *[F.sum(k).alias(k) for k in counts]))
    if keep_grid_only:
        out = out.where(F.col("_on_grid") == 1)
    return out.drop("_on_grid")


def fill_down(df: DataFrame, col: str, keys: Sequence[str], order: Sequence[str],
              out: str | None = None) -> DataFrame:
    """Carry the last non-NULL value of ``col`` forward within each key, in
    ``order``; NULL before the first value."""
    from pyspark.sql.window import Window
    w = (Window.partitionBy(*keys).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out or col, F.last(F.col(col), ignorenulls=True).over(w))


# Values of a key that travel together in one list, roughly.
GRID_LIST_SIZE = 1_000


def complete(df: DataFrame, keys: Sequence[str], fill: Mapping[str, object] | None = None,
             list_size: int = GRID_LIST_SIZE) -> DataFrame:
    """Every combination of the values seen of each key (NULL counts as a
    value), with the rows of ``df`` placed on it; combinations without rows
    get one row of NULLs.  ``fill`` replaces NULL in the listed columns, on
    new and existing rows alike.

    The first key's values stay distributed.  Each further key's values are
    dealt into lists of about ``list_size`` by their hash; every grid row is
    joined with every list by its number and explodes it.  So a key may have
    any number of values: no task and no driver ever holds all of them.
    """
    from sitrep.operators.joins import full_join_null_safe
    keys = list(keys)
    grid = df.select(keys[0]).distinct()
    for k in keys[1:]:
        values = df.select(F.col(k).alias("_v")).distinct()
        lists = 1 + values.count() // list_size
        number = F.pmod(F.xxhash64("_v"), F.lit(lists)).cast("int").alias("_list")
        levels = values.groupBy(number).agg(F.collect_list(F.struct("_v")).alias("_values"))
        grid = (grid.withColumn("_list", F.explode(F.sequence(F.lit(0), F.lit(lists - 1)))).join(levels, "_list")
                .select(*grid.columns, F.explode("_values").alias("_value"))
                .select(*grid.columns, F.col("_value._v").alias(k)))
    out = full_join_null_safe(grid, df, keys).select(*df.columns)
    for c, v in (fill or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out


def complete_calendar(df: DataFrame, date_col: str, keys: Sequence[str] = (),
                      start=None, end=None,
                      fill: Mapping[str, object] | None = None) -> DataFrame:
    """Every day per group of ``keys``, from the group's own first to last date,
    or over one fixed span when ``start`` and ``end`` are given; the rows of
    ``df`` placed on it (rows with a NULL date kept as they are).  ``fill``
    replaces NULL in the listed columns."""
    from sitrep.operators.joins import full_join_null_safe
    keys = list(keys)
    dated = df.where(F.col(date_col).isNotNull())
    spans = dated.groupBy(*keys).agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    lo = F.col("_lo") if start is None else F.lit(start).cast("date")
    hi = F.col("_hi") if end is None else F.lit(end).cast("date")
    grid = explode_days(spans, date_col, lo, hi).select(*keys, date_col)
    out = full_join_null_safe(grid, df, [*keys, date_col]).select(*df.columns)
    for c, v in (fill or {}).items():
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return out
