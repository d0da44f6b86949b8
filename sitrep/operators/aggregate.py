"""Aggregations with explicit NULL rules, totals, summaries and checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum0(c: str | Column) -> Column:
    """Sum with NULLs skipped; 0 when every value is NULL (or no rows)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0))


def sum_strict(c: str | Column) -> Column:
    """Sum that is NULL as soon as one value is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def add_strict(*cols: Column) -> Column:
    """Row-wise sum that is NULL when any part is NULL."""
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def add_zero(*cols: Column) -> Column:
    """Row-wise sum where a NULL part counts as 0."""
    out = F.coalesce(cols[0], F.lit(0))
    for c in cols[1:]:
        out = out + F.coalesce(c, F.lit(0))
    return out


def with_total_row(df: DataFrame, label_col: str, label: str,
                   totals: Mapping[str, Column], null_cols: Sequence[str] = ()) -> DataFrame:
    """Append one total row computed over all of ``df``.

    ``totals`` maps output columns to aggregate expressions (sums, ratios of
    sums); other columns are NULL on the total row.  The total is a global
    aggregate (partial sums per task, one tiny final merge).
    """
    total = df.agg(*[expr.alias(name) for name, expr in totals.items()])
    total = total.withColumn(label_col, F.lit(label))
    for c in df.columns:
        if c not in total.columns:
            total = total.withColumn(c, F.lit(None).cast(df.schema[c].dataType))
    return df.unionByName(total.select(*df.columns))


def share_of(n: str | Column, keys: Sequence[str]) -> Column:
    """n divided by the total of n within its keys."""
    from pyspark.sql.window import Window
    col = F.col(n) if isinstance(n, str) else n
    return F.try_divide(col.cast("double"), F.sum(col).over(Window.partitionBy(*keys)))


def quantiles_exact(c: str | Column, probs: Sequence[float]) -> Column:
    """Exact percentiles with linear interpolation between order statistics at
    positions (n-1)p.  Spark keeps one counter per distinct value, so this is
    cheap for measures with few distinct values (ages, day counts)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile(col.cast("double"), F.array(*[F.lit(float(p)) for p in probs]))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per combination of keys; a NULL key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_where(df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]) -> DataFrame:
    """Rows per group meeting each condition (a NULL condition counts as not
    met), all in one pass."""
    return df.groupBy(*keys).agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                                   for name, cond in conditions.items()])


def bounds(df: DataFrame, col: str) -> DataFrame:
    """One row: the least and greatest value of ``col`` (``lo``, ``hi``).
    Use ``.scalar()`` on a selected column to use either in an expression."""
    return df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))


def count_levels(df: DataFrame, col: str, levels: Sequence, keys: Sequence[str] = (),
                 name: str = "n") -> DataFrame:
    """Rows per value of ``col`` (per group of ``keys``), every listed level
    present with 0 when it has no rows.  Values outside the levels, NULL
    included, keep their counts.  The zero rows are generated per group from
    the literal levels and merged in the same aggregation."""
    keys = list(keys)
    counted = df.select(*keys, F.col(col), F.lit(1).alias("_one"))
    groups = df.select(*keys).distinct() if keys else df.sparkSession.range(1).select()
    zeros = groups.select(*keys, F.explode(F.array(*[F.lit(v) for v in levels])).alias(col),
                          F.lit(0).alias("_one"))
    zeros = zeros.withColumn(col, F.col(col).cast(df.schema[col].dataType))
    return counted.unionByName(zeros).groupBy(*keys, col).agg(
        F.sum("_one").cast("long").alias(name))


def with_group_total(parts: DataFrame, group: str, label_col: str, label: str,
                     totals: Mapping[str, Column]) -> DataFrame:
    """Append, per value of ``group``, one total row labelled ``label`` in
    ``label_col``; ``totals`` maps columns to aggregates over the group's
    rows, other columns are NULL on the total rows."""
    total = parts.groupBy(group).agg(*[expr.alias(c) for c, expr in totals.items()])
    total = total.withColumn(label_col, F.lit(label))
    for c in parts.columns:
        if c not in total.columns:
            total = total.withColumn(c, F.lit(None).cast(parts.schema[c].dataType))
    return parts.unionByName(total.select(*parts.columns))


def collect_labels(df: DataFrame, id_col: str, label_col: str, name: str = "labels") -> DataFrame:
    """The distinct labels of each id as one sorted array (NULL labels left
    out).  Meant for a few labels per id, such as the symptoms of a case."""
    return df.groupBy(id_col).agg(F.array_sort(F.collect_set(label_col)).alias(name))


def top_combinations(df: DataFrame, id_col: str, label_col: str, n: int,
                     sep: str = "|") -> DataFrame:
    """The ``n`` most frequent label combinations over ids (ids without labels
    left out), ties broken by the combination text: rank, combination, n."""
    from pyspark.sql.window import Window
    sets = collect_labels(df.where(F.col(label_col).isNotNull()), id_col, label_col, "_s")
    combos = sets.select(F.array_join("_s", sep).alias("combination"))
    counts = combos.groupBy("combination").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("combination")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("combination")))
    return top.select(rank.cast("int").alias("rank"), "combination", "n")


def box_stats(values: DataFrame, keys: Sequence[str] | str, value: str) -> DataFrame:
    """Box plot statistics of ``value`` per group: n, quartiles (linear
    interpolation), whiskers at the most extreme values within 1.5 IQR of the
    quartiles, and the number of values beyond them.

    The values are first counted per (group, value); quartiles, whiskers and
    outliers are computed from those counts, so no group of rows is ever
    gathered in one task whatever its size.  The counts feed three branches,
    so they are written once to the checkpoint folder: the input is read and
    aggregated once, not once per branch.
    """
    from sitrep.operators.latest import materialize
    keys = [keys] if isinstance(keys, str) else list(keys)
    hist = materialize(values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_w")),
                       "box_counts")
    quart = hist.groupBy(*keys).agg(
        F.sum("_w").alias("n"),
        F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                     F.col("_w")).alias("_q"))
    quart = quart.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    whiskers = hist.join(quart, keys).groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col(value) >= lo_fence, F.col(value))).alias("lower"),
        F.max(F.when(F.col(value) <= hi_fence, F.col(value))).alias("upper"))
    outliers = hist.join(whiskers.select(*keys, "lower", "upper"), keys).groupBy(*keys).agg(
        F.sum(F.when((F.col(value) < F.col("lower")) | (F.col(value) > F.col("upper")),
                     F.col("_w")).otherwise(0)).alias("outliers"))
    return whiskers.join(outliers, keys).select(
        *keys, F.col("n").cast("long"), "q1", "median", "q3",
        F.col("lower").cast("double"), F.col("upper").cast("double"),
        F.col("outliers").cast("long"))


def sum_all(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
            count: str | None = "n") -> DataFrame:
    """Rows and the sum of every listed measure per group, in one pass; a
    measure with no value in a group sums to 0."""
    aggs = [sum0(c).alias(c) for c in columns]
    if count:
        aggs = [F.count(F.lit(1)).alias(count), *aggs]
    return df.groupBy(*keys).agg(*aggs)


def headline_figures(daily: DataFrame, keys: Sequence[str], date_col: str,
                     measures: Sequence[str], as_of=None, days: int = 7) -> DataFrame:
    """Card figures per group from a daily table: for each measure the total,
    the sum of the last ``days`` days ending ``as_of`` and the value of
    ``as_of`` itself.  ``as_of`` defaults to the last date of the table; all
    groups come out of one aggregation, no figure is fetched alone."""
    end = (daily.agg(F.max(date_col)).scalar() if as_of is None
           else F.lit(as_of).cast("date"))
    d = F.col(date_col)
    recent = (d > F.date_sub(end, days)) & (d <= end)
    aggs = []
    for m in measures:
        aggs += [sum0(m).alias(f"{m}_total"),
                 sum0(F.when(recent, F.col(m))).alias(f"{m}_last_{days}d"),
                 sum0(F.when(d == end, F.col(m))).alias(f"{m}_last_day")]
    return daily.groupBy(*keys).agg(*aggs).withColumn("as_of", end)


def positivity(tests: DataFrame, keys: Sequence[str], positive: str = "positive") -> DataFrame:
    """Tests (n), positive tests (x) and the one-sample proportion test with
    its 95 % interval per group.  ``positive`` is a boolean column; NULL
    counts as not positive."""
    from sitrep.functions.stats import prop_test_columns
    counts = tests.groupBy(*keys).agg(
        F.count_if(F.coalesce(F.col(positive), F.lit(False))).alias("x"),
        F.count(F.lit(1)).alias("n"))
    t = prop_test_columns("x", "n")
    return counts.select(*keys, "x", "n", *[t[k].alias(k) for k in
                                            ("estimate", "statistic", "p_value", "lower", "upper")])
