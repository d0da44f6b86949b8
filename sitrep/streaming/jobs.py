"""Streaming jobs over landed registers.

Each job takes the folder the register files land in, keeps its current
table up to date and leaves progress in a checkpoint folder, so it can be
stopped and restarted at any time.  ``*_stream`` functions start or resume
the stream; the report functions read the resulting tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.functions import safe_ratio, to_whole_number
from sitrep.plans import documents, facilities, lab
from sitrep.session import work_dir
from sitrep.sources import schema_of, write_snapshot
from sitrep.streaming.upsert import (BATCH_COLUMN, read_current, run_to_end, start_upsert,
                                     stream_register)


@dataclass
class StreamPaths:
    """Where a streaming job keeps its tables and progress."""
    root: str

    @property
    def target(self) -> str:
        return f"{self.root}/current"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_progress"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def _landed(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Where a stream reads a register: the register's own folder of part files,
    or the folder around it and its name if it is a single file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (str(path), None) if files.getFileStatus(path).isDirectory() else (root, path.getName())


def _source(spark, folder, name, file_glob, max_files):
    return stream_register(spark, folder, schema_of(name), file_glob=file_glob,
                           max_files_per_trigger=max_files)


# ------------------------------------------------------------------ lab results

LAB_KEYS, LAB_ORDER = ["sample_id"], ["received_at"]


def lab_stream(spark: SparkSession, folder: str, paths: StreamPaths,
               file_glob: str | None = None, max_files_per_trigger: int | None = None,
               available_now: bool = True):
    """Start (or resume) the lab result stream.

    Per batch it writes the current results of the batch's samples that fail
    validation (to ``quarantine``) and the change of daily tests and positives
    per camp (to ``daily_changes``): +1 for each sample's result now, -1 for the
    one before the batch.  A replayed batch writes the same changes again.
    """
    def derived(now: DataFrame, before: DataFrame, batch_id: int) -> None:
        clean_new = lab.clean_messages(now)
        invalid = clean_new.where(~F.col("is_valid")).withColumn(
            "reason", F.concat_ws("; ",
                                  F.when(F.col("date_of_case_detection").isNull(),
                                         F.lit("missing date_of_case_detection")),
                                  F.when(~F.coalesce(F.col("result").isin(*lab.KNOWN_RESULTS),
                                                     F.lit(False)),
                                         F.lit("unknown laboratory_result"))))
        invalid.write.mode("overwrite").parquet(
            f"{paths.table('quarantine')}/{BATCH_COLUMN}={batch_id}")
        deltas = lab.counted_contributions(clean_new, 1).unionByName(
            lab.counted_contributions(lab.clean_messages(before), -1))
        per_day = deltas.groupBy("camp", "date").agg(F.sum("tests").alias("tests"),
                                                     F.sum("positives").alias("positives"))
        per_day.write.mode("overwrite").parquet(
            f"{paths.table('daily_changes')}/{BATCH_COLUMN}={batch_id}")

    source = _source(spark, folder, "lab_samples", file_glob, max_files_per_trigger)
    return start_upsert(source, LAB_KEYS, LAB_ORDER, paths.target, paths.checkpoint,
                        on_batch=derived, available_now=available_now)


def lab_current(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    latest = read_current(spark, paths.target)
    return lab.clean_messages(latest).select(*lab.CLEAN_COLUMNS)


def lab_daily(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Daily tests and positives per camp: the sum of all changes."""
    changes = spark.read.schema("camp string, date date, tests bigint, positives bigint").parquet(
        paths.table("daily_changes"))
    daily = changes.groupBy("camp", "date").agg(F.sum("tests").alias("tests"),
                                                F.sum("positives").alias("positives"))
    daily = daily.where(F.col("tests") > 0)
    return daily.select("camp", "date", F.col("tests").cast("long"),
                        F.col("positives").cast("long"),
                        safe_ratio("positives", "tests").alias("positivity"))


def _run_lab(spark: SparkSession, root: str) -> StreamPaths:
    paths = StreamPaths(work_dir(spark, "lab_results_stream"))
    folder, name = _landed(spark, root, "lab_samples")
    run_to_end(lab_stream(spark, folder, paths, file_glob=name))
    return paths


def lab_results_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Current lab results maintained from the stream of landed messages."""
    return lab_current(spark, _run_lab(spark, root))


def lab_positivity_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily tests and positives per camp maintained from the lab stream."""
    return lab_daily(spark, _run_lab(spark, root))


# ------------------------------------------------------------- facility returns

FACILITY_KEYS = ["uid", "activity_type_select"]
FACILITY_ORDER = ["date_time_submission", "submission_id"]


def facility_stream(spark: SparkSession, folder: str, paths: StreamPaths,
                    file_glob: str | None = None, max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Start (or resume) the upsert of form submissions keyed by facility and
    form type; the latest by submission time, then submission id, wins."""
    source = _source(spark, folder, "facility_returns", file_glob, max_files_per_trigger)
    source = source.withColumn("uid", to_whole_number("uid")).where(F.col("uid").isNotNull())
    return start_upsert(source, FACILITY_KEYS, FACILITY_ORDER, paths.target, paths.checkpoint,
                        available_now=available_now)


def facility_current(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    latest = read_current(spark, paths.target)
    return facilities.with_measures(latest).select(*facilities.LATEST_COLUMNS)


def facility_returns_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths(work_dir(spark, "facility_returns_stream"))
    folder, name = _landed(spark, root, "facility_returns")
    run_to_end(facility_stream(spark, folder, paths, file_glob=name))
    return facility_current(spark, paths)


# ------------------------------------------------------------- case documents

DOC_KEYS, DOC_ORDER = ["id"], ["updated_at"]
DOC_STREAM_COLUMNS = ["id", "visual_id", "updated_at", "reporting_date", "outcome_id",
                      "classification"]


def documents_stream(spark: SparkSession, folder: str, paths: StreamPaths,
                     file_glob: str | None = None, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Start (or resume) the upsert of document versions keyed by id; the
    latest ``updated_at`` wins, deletions included."""
    source = _source(spark, folder, "case_documents", file_glob, max_files_per_trigger)
    return start_upsert(source, DOC_KEYS, DOC_ORDER, paths.target, paths.checkpoint,
                        available_now=available_now)


def documents_current(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current documents: a document whose latest version is deleted is gone."""
    latest = read_current(spark, paths.target)
    live = latest.where(~F.coalesce(F.col("deleted"), F.lit(False)))
    return documents.flatten_current(live).select(*DOC_STREAM_COLUMNS)


def case_documents_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths(work_dir(spark, "case_documents_stream"))
    folder, name = _landed(spark, root, "case_documents")
    run_to_end(documents_stream(spark, folder, paths, file_glob=name))
    return documents_current(spark, paths)


# ------------------------------------------------------------------ SQL statements
# What each stream's table holds once all landed input is processed, in plain
# SQL over the registers (DuckDB dialect): the same as the batch reports.

LAB_STREAM_MERGE_SQL = lab.INGEST_SQL
LAB_STREAM_DAILY_SQL = lab.DAILY_POSITIVITY_SQL
FACILITY_STREAM_LATEST_SQL = facilities.LATEST_STATE_SQL
DOCUMENTS_STREAM_SQL = documents.LIVE_DOCUMENTS_CTE + """
SELECT id, visual_id, updated_at,
  CAST(TRY_CAST(date_of_reporting AS TIMESTAMPTZ) AS DATE) AS reporting_date,
  outcome_id, classification
FROM live
"""
