"""Incremental refresh of the daily incidence table.

The case linelist lands in batches.  Each batch is reduced to the cases not
seen before, and those to counts per group and day.  The daily table is the sum
of all batches' counts and the two reference sheets, so a refresh never goes
back to earlier cases: it rewrites the months of the batch's new counts, plus
the months by which the overall span grows (every group gets rows on every
date).  A batch run again counts the same cases and rewrites the same months,
so reruns are harmless.  After any sequence of batches the table equals a full
recompute.

Known case ids lie in hash buckets; a batch reads only the buckets that its
own ids fall into, and each bucket may be read and written by several tasks.
What is written per month are counts (groups x days), however many cases the
month has.  Only a batch that brings a new group rewrites every month.

Layout under the store folder:

* ``ids/batch_id=<id>/bucket=<b>``    - ids of the cases that the batch brought;
* ``counts/batch_id=<id>``            - their counts per group and date;
* ``daily/month=<m>``                 - the incidence rows of each date of the
  month, one per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.operators import aggregate_on_grid, day_span
from sitrep.plans.incidence import case_rows, sheet_rows
from sitrep.plans.linelist import unify

MEASURES = ["tests", "cases", "deaths_by_detection"]
DAILY_SCHEMA = "group string, date date, tests double, cases double, deaths_by_detection double, month date"
COUNTS_SCHEMA = "group string, date date, tests double, cases double, deaths_by_detection double, batch_id string"
IDS_SCHEMA = "case_id bigint, batch_id string, bucket int"
BUCKETS = 64


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_daily_incidence(spark: SparkSession, store: str) -> DataFrame:
    daily = spark.read.schema(DAILY_SCHEMA).parquet(f"{store}/daily")
    return daily.select("group", "date", *MEASURES)


def _of_other_batches(spark: SparkSession, path: str, schema: str, batch_id: str) -> DataFrame:
    """What all batches but this one left in a folder; nothing if there is none."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") != batch_id)


def new_cases(spark: SparkSession, cases: DataFrame, batch_id: str, store: str) -> DataFrame:
    """Cases of a batch that no other batch brought, with their ``bucket``."""
    cases = cases.withColumn("bucket", F.pmod(F.xxhash64("case_id"), F.lit(BUCKETS)).cast("int"))
    touched = [r.bucket for r in cases.select("bucket").distinct().collect()]  # at most BUCKETS values
    known = (_of_other_batches(spark, f"{store}/ids", IDS_SCHEMA, batch_id).where(F.col("bucket").isin(touched))
             .select(F.col("case_id").alias("_known")))
    return cases.join(known, F.col("case_id").eqNullSafe(F.col("_known")), "left_anti")


def _months_between(lo: dt.date, hi: dt.date) -> set[dt.date]:
    """First days of the months from lo's to hi's, both included."""
    out, m = set(), lo.replace(day=1)
    while m <= hi:
        out.add(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def _span_and_groups(rows: DataFrame):
    return rows.agg(F.min("date").alias("lo"), F.max("date").alias("hi"),
                    F.array_sort(F.collect_set("group")).alias("groups")).first()


def refresh_daily_incidence(spark: SparkSession, batch: DataFrame, batch_id: str,
                            tests_sheet: DataFrame, national: DataFrame, store: str) -> int:
    """Apply one landed batch of raw linelist rows; returns the number of
    months rewritten."""
    new = new_cases(spark, unify([batch]).select("case_id", "group", "detection_date", "is_death").persist(), batch_id, store).persist()
    counts = case_rows(new).groupBy("group", "date").agg(*[F.sum(c).alias(c) for c in MEASURES]).persist()
    sheets = sheet_rows(tests_sheet, national)

    # Span and groups before and after this batch, from the daily table
    # (groups x days) and the rows this batch and the sheets bring.
    fresh = counts.unionByName(sheets).select("group", "date")
    before = None
    if _exists(spark, f"{store}/daily"):
        stored = read_daily_incidence(spark, store).select("group", "date")
        before = _span_and_groups(stored)
        fresh = stored.unionByName(fresh)
    now = _span_and_groups(fresh)
    months: set[dt.date] = set()
    if now["lo"] is not None:
        if before is None or before["lo"] is None or list(before["groups"]) != list(now["groups"]):
            months = _months_between(now["lo"], now["hi"])
        else:
            # Bounded by the calendar, not by the number of rows: a few dozen values.
            months = {r.month for r in counts.select(F.trunc("date", "month").alias("month")).distinct().collect()}
            if now["lo"] < before["lo"]:
                months |= _months_between(now["lo"], before["lo"] - dt.timedelta(days=1))
            if now["hi"] > before["hi"]:
                months |= _months_between(before["hi"] + dt.timedelta(days=1), now["hi"])
    if months:
        of_months = F.trunc("date", "month").isin(sorted(months))
        earlier = _of_other_batches(spark, f"{store}/counts", COUNTS_SCHEMA, batch_id).drop("batch_id")
        rows = earlier.unionByName(counts).unionByName(sheets).where(of_months)
        grid = (spark.range(1).select(F.explode(day_span(F.lit(now["lo"]), F.lit(now["hi"]))).alias("date")).where(of_months)
                .select("date", F.explode(F.array(*[F.lit(g) for g in now["groups"]])).alias("group")))
        out = aggregate_on_grid(rows, grid, ["group", "date"], sums={c: F.col(c) for c in MEASURES})
        (out.select("group", "date", *MEASURES, F.trunc("date", "month").alias("month"))
         .repartition("month").write.mode("overwrite")  # groups x days: one small file a month
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{store}/daily"))
    # The ids last: a batch that stopped half-way starts again as if it were new.
    counts.coalesce(1).write.mode("overwrite").parquet(f"{store}/counts/batch_id={batch_id}")
    (new.select("case_id", "bucket").hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket")
     .parquet(f"{store}/ids/batch_id={batch_id}"))
    return len(months)
