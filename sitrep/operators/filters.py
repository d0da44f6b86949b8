"""Predicates with the NULL rules of the registers, and filters against
aggregates.

Set membership and pattern tests never return NULL: a NULL value is not in a
set and matches no pattern, so the negated tests keep it.  Filters against a
whole-table aggregate use a scalar sub-query (one value computed from partial
aggregates), and filters against a group's own extreme aggregate per group
and join back, so no group is ever buffered whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitrep.functions._col import as_col


def in_set(c, values: Sequence) -> Column:
    """True when the value is one of ``values``; NULL gives False."""
    return F.coalesce(as_col(c).isin(list(values)), F.lit(False))


def not_in_set(c, values: Sequence) -> Column:
    """True when the value is not one of ``values``; NULL gives True."""
    return ~in_set(c, values)


def matches(c, pattern: str, ignore_case: bool = True) -> Column:
    """Regex search in the text; NULL never matches (so ``~matches`` keeps it)."""
    rx = f"(?i){pattern}" if ignore_case else pattern
    return F.coalesce(as_col(c).rlike(rx), F.lit(False))


def _date_value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v).cast("date")


def since(df: DataFrame, date_col: str, as_of, days: int, inclusive_end: bool = True) -> DataFrame:
    """Rows dated from ``as_of - days`` up to ``as_of`` (both ends included
    unless ``inclusive_end`` is False).  ``as_of`` may be a date, an ISO text
    or a Column such as a scalar sub-query."""
    end = _date_value(as_of)
    d = F.col(date_col)
    cond = d >= F.date_sub(end, days)
    cond = cond & ((d <= end) if inclusive_end else (d < end))
    return df.where(cond)


def vs_global(df: DataFrame, agg: Column, cond: Callable[[Column], Column]) -> DataFrame:
    """Filter rows against one whole-table aggregate, e.g. the latest week:
    ``vs_global(df, F.max("week_start"), lambda m: F.col("week_start") < m)``.
    The aggregate is a scalar sub-query, planned once."""
    return df.where(cond(df.agg(agg).scalar()))


def at_group_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows at their group's greatest ``col`` (all of them when tied).

    The maximum is aggregated per key (combined map-side) and joined back on
    the keys with NULL matching NULL; the join of a hot key is split by
    adaptive skew handling instead of one task buffering the whole group.
    """
    keys = list(keys)
    top = df.groupBy(*keys).agg(F.max(col).alias("_top"))
    top = top.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_top")
    cond = F.col(col) == F.col("_top")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return df.join(top, cond, "inner").drop("_top", *[f"_k_{k}" for k in keys])
