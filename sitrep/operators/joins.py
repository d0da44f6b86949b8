"""Joins with the NULL rules of the registers and size-checked broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest reference table (rows) broadcast to every task.  Above it the join
# falls back to a shuffle join chosen by Catalyst.
BROADCAST_ROW_LIMIT = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a reference table for broadcast after checking its size.

    Counts at most ``max_rows + 1`` rows; a table within the bound is
    broadcast, a larger one is returned unchanged so the planner shuffles it.
    Use it for reference sheets (population, facility list, boundaries), never
    for a register that grows with the data.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def full_join_null_safe(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on keys where NULL matches NULL; keys are coalesced."""
    la = a.select(*[F.col(c).alias(f"_l_{c}") if c in keys else F.col(c) for c in a.columns])
    rb = b.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in b.columns])
    cond = None
    for k in keys:
        e = F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}"))
        cond = e if cond is None else cond & e
    joined = la.join(rb, cond, "full")
    others = [c for c in joined.columns if not c.startswith("_l_") and not c.startswith("_r_")]
    return joined.select(*[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys],
                         *others)


def _null_safe_on(a: DataFrame, b: DataFrame, keys: Sequence[str]):
    """b with its keys renamed, and the null-safe condition joining it to a."""
    rb = b.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in b.columns])
    cond = None
    for k in keys:
        e = a[k].eqNullSafe(rb[f"_r_{k}"])
        cond = e if cond is None else cond & e
    return rb, cond


def left_join(a: DataFrame, b: DataFrame, keys: Sequence[str],
              broadcast_small: bool = False) -> DataFrame:
    """Every row of ``a`` with the matching rows of ``b`` (NULL keys match
    each other); ``b`` is broadcast when ``broadcast_small`` and its row count
    is within the broadcast bound."""
    keys = list(keys)
    if broadcast_small:
        b = small_side(b)
    rb, cond = _null_safe_on(a, b, keys)
    return a.join(rb, cond, "left").drop(*[f"_r_{k}" for k in keys])


def with_population(df: DataFrame, population: DataFrame, key: str,
                    population_key: str = "location", value: str = "population") -> DataFrame:
    """Attach the population of each row's ``key`` from the population sheet
    (rows without a match get NULL).  The sheet is broadcast after a size
    check."""
    pop = population.select(F.col(population_key).alias(key), F.col(value))
    return left_join(df, pop, [key], broadcast_small=True)


def flag_in(df: DataFrame, col: str, ids: DataFrame, id_col: str, name: str = "flag") -> DataFrame:
    """Flag rows whose ``col`` is among the ids of another register.  NULL
    values are flagged False without entering the join, so a register of
    mostly missing ids never piles them into one shuffle partition."""
    distinct_ids = ids.select(F.col(id_col).alias("_id")).where(F.col("_id").isNotNull()) \
        .distinct().withColumn("_hit", F.lit(True))
    known = df.where(F.col(col).isNotNull())
    matched = known.join(distinct_ids, known[col] == distinct_ids["_id"], "left").drop("_id")
    unknown = df.where(F.col(col).isNull()).withColumn("_hit", F.lit(None).cast("boolean"))
    out = matched.unionByName(unknown)
    return out.withColumn(name, F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def choropleth(bounds: DataFrame, metrics: DataFrame, key: str, how: str = "left",
               zero_to_null: Sequence[str] = ()) -> DataFrame:
    """Areas of a map with their figures: every area kept (``how="full"`` also
    keeps figures of unknown areas); listed counts that are 0 become NULL, so
    an area without cases is drawn empty."""
    if how == "full":
        out = full_join_null_safe(bounds, metrics, [key])
    else:
        out = left_join(bounds, metrics, [key])
    for c in zero_to_null:
        out = out.withColumn(c, F.nullif(F.col(c), F.lit(0)))
    return out


def assemble(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """One wide table from several tables sharing ``keys``: the first table's
    rows, each later table joined on the keys (NULL matching NULL)."""
    out = tables[0]
    for t in tables[1:]:
        out = left_join(out, t, keys)
    return out
