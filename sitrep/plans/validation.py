"""Validation of landed registers: repeated rows and changed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.sources import read_register

# Registers checked for repeats; the first column of each is its record key.
CHECKED_REGISTERS = ["lab_samples", "case_linelist", "case_documents", "facility_returns",
                     "household_visits", "death_reports", "quarantine_reports"]


def repeats(name: str, df: DataFrame) -> DataFrame:
    """One row: rows read, distinct rows, exact repeats, distinct keys and
    keys held by more than one distinct row (NULLs compare equal).

    Each distinct row is counted once with its multiplicity, then the
    distinct rows are counted per key: two aggregations, both combined
    map-side, and no second scan of the register.  A row takes part as its key
    and a 256-bit hash of its JSON form, which leaves out NULL fields and so
    tells them from empty ones; whole documents are never shuffled."""
    key = df.columns[0]
    times = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    content = F.sha2(F.to_json(F.struct(*df.columns), times), 256)
    copies = df.groupBy(key, content.alias("_content")).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(key).agg(F.sum("_copies").alias("_rows"),
                                      F.count(F.lit(1)).alias("_distinct"))
    out = per_key.agg(F.sum("_rows").alias("rows"), F.sum("_distinct").alias("distinct_rows"),
                      F.count(F.lit(1)).alias("keys"),
                      F.count_if(F.col("_distinct") > 1).alias("changed_keys"))
    return out.select(F.lit(name).alias("table_name"),
                      F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
                      (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0)))
                      .cast("long").alias("repeated"),
                      "keys", "changed_keys")


def repeated_rows_report(spark: SparkSession, root: str) -> DataFrame:
    out = None
    for name in CHECKED_REGISTERS:
        part = repeats(name, read_register(spark, root, name))
        out = part if out is None else out.unionByName(part)
    return out
