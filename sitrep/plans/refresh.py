"""One scheduled refresh of every cleaned register and report table.

A run first writes the landed registers without repeated records (every message
and version once), each dealt into buckets by the id of its record.  All tables
are then built from these, so each landed register is read once however many
reports use it, and a report that groups a register's rows by record, as nearly
all do to find the latest state, finds them together and shuffles none of them.

All tables of a run are written below a run folder; only when every table is
written is the run published, by adding its small manifest under
``published/run_id=<id>``.  Readers follow the manifest published last, so
they see either the previous run or the new one, never a mix, and there is
always a manifest to read: nothing is deleted or replaced in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.plans import (documents, facilities, household, incidence, lab, linelist,
                          mortality, quarantine, surveillance)
from sitrep.session import work_dir
from sitrep.sources import read_register
from sitrep.sources.readers import DATABASE, table_path

Job = Callable[[SparkSession, str], DataFrame]

#: What tells the records of a register apart; rows that share it are copies.
#: Reference sheets have no key and are taken as they are.
RECORD_KEYS: dict[str, list[str]] = {
    "lab_samples": ["sample_id", "received_at"],
    "case_documents": ["id", "updated_at"],
    "case_linelist": ["case_id"],
    "facility_returns": ["submission_id"],
    "household_visits": ["report_id"],
    "death_reports": ["report_id"],
    "quarantine_reports": ["report_id"],
    "facilities": [], "camp_blocks": [], "daily_tests": [], "national_series": [], "population": [],
}
#: Rows of a register in one bucket, about; a task groups a whole bucket.
BUCKET_ROWS = 1_000_000

#: Tables built from the latest state of every record.
CURRENT_TABLES: dict[str, Job] = {
    # cleaned registers
    "lab_current": lambda s, r: lab.current_samples(read_register(s, r, "lab_samples")),
    "case_linelist": lambda s, r: linelist.unified_linelist(s, r).drop("sex"),
    "case_documents_current": lambda s, r: documents.flatten_current(
        documents.current_versions(read_register(s, r, "case_documents"))),
    "facility_submissions": lambda s, r: facilities.submissions(read_register(s, r, "facility_returns")),
    "household_reports": lambda s, r: household.reports(read_register(s, r, "household_visits")),
    "death_register": lambda s, r: mortality.register([read_register(s, r, "death_reports")]),
    "quarantine_latest_by_site": quarantine.quarantine_latest_by_site,
    "camp_block_population": household.camp_block_population,
    "daily_tests_long": incidence.daily_tests_long,
    "national_series_extract": incidence.national_series_extract,
    # cases
    "daily_incidence": incidence.daily_incidence,
    "headline_table": incidence.headline_table,
    "location_table": incidence.location_table,
    "location_fatality": incidence.location_fatality,
    "group_seven_day_figures": incidence.group_seven_day_figures,
    "group_report": incidence.group_report,
    "camp_map_classes": incidence.camp_map_classes,
    "epi_curve_daily_mean": incidence.epi_curve_daily_mean,
    "national_rates_per_million": incidence.national_rates_per_million,
    "natural_camp_order": incidence.natural_camp_order,
    "cumulative_cases_by_sex": linelist.cumulative_cases_by_sex,
    "specimen_to_result_delay": linelist.specimen_to_result_delay,
    "case_profile": documents.case_profile,
    "case_age_bands": documents.case_age_bands,
    "case_summary_table": documents.case_summary_table,
    "case_documents_answers_long": documents.case_documents_answers_long,
    "symptom_combinations_top5": documents.symptom_combinations_top5,
    "cases_with_documents": documents.cases_with_documents,
    # tests
    "weekly_tests_cases": incidence.weekly_tests_cases,
    "weekly_tests_table": incidence.weekly_tests_table,
    "lab_testing_by_camp": lab.lab_testing_by_camp,
    "lab_result_shares_by_camp": lab.lab_result_shares_by_camp,
    "lab_camp_day_grid": lab.lab_camp_day_grid,
    "lab_compound_growth": lab.lab_compound_growth,
    "lab_age_box_stats_weekly": lab.lab_age_box_stats_weekly,
    "positivity_weekly_interval": lab.positivity_weekly_interval,
    "positivity_by_age_band": lab.positivity_by_age_band,
    "positivity_by_sex": lab.positivity_by_sex,
    "positivity_last90_by_group_age": lab.positivity_last90_by_group_age,
    # camps
    "camp_outbreak_alerts": surveillance.camp_outbreak_alerts,
    "camp_week_surveillance": surveillance.camp_week_surveillance,
    "register_reconciliation_weekly": surveillance.register_reconciliation_weekly,
    "household_visit_coverage": household.household_visit_coverage,
    "household_visit_shares": household.household_visit_shares,
    "household_last_week_vs_average": household.household_last_week_vs_average,
    "household_symptoms_long": household.household_symptoms_long,
    "household_total_check": household.household_total_check,
    # deaths
    "mortality_weekly": mortality.mortality_weekly,
    "mortality_by_age_group": mortality.mortality_by_age_group,
    "mortality_by_cause": mortality.mortality_by_cause,
    "mortality_by_camp_two_week_mean": mortality.mortality_by_camp_two_week_mean,
    # treatment and quarantine facilities
    "facility_latest_state": facilities.facility_latest_state,
    "facility_register_join": facilities.facility_register_join,
    "facility_summary": facilities.facility_summary,
    "facility_special_needs_flags": facilities.facility_special_needs_flags,
    "stale_facilities": facilities.stale_facilities,
    "admission_trends": facilities.admission_trends,
    "admissions_by_nationality_cumulative": facilities.admissions_by_nationality_cumulative,
    "facility_indicators_by_sex": facilities.facility_indicators_by_sex,
    "facility_admissions_running": facilities.facility_admissions_running,
    "severity_trend": facilities.severity_trend,
    "bed_occupancy": facilities.bed_occupancy,
    "facility_occupancy_weekly": facilities.facility_occupancy_weekly,
    "quarantine_totals": quarantine.quarantine_totals,
    "quarantine_headline_figures": quarantine.quarantine_headline_figures,
}

#: Tables about how records changed, built from every message.
HISTORY_TABLES: dict[str, Job] = {
    "lab_reporting_triangle": surveillance.lab_reporting_triangle,
    "lab_result_corrections": lab.lab_result_corrections,
    "lab_result_delta_audit": lab.lab_result_delta_audit,
    "lab_turnaround": lab.lab_turnaround,
    "iso_week_calendar": lab.iso_week_calendar,
    "document_version_history": documents.document_version_history,
}


def write_registers(spark: SparkSession, root: str, out_dir: str) -> str:
    """Write the landed registers without copies, with their files under
    ``out_dir``, and list them as a new database; returns the root to read them by."""
    database = f"registers_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database}")
    for name, keys in RECORD_KEYS.items():
        rows = read_register(spark, root, name)
        writer = rows.write
        if keys:
            # Dealt by the record alone, so that all its messages meet in one bucket.
            buckets = max(spark.sparkContext.defaultParallelism, rows.count() // BUCKET_ROWS + 1)
            writer = rows.repartition(buckets, keys[0]).dropDuplicates(keys).write.bucketBy(buckets, keys[0])
        writer.option("compression", "zstd").option("path", table_path(out_dir, name)).saveAsTable(f"{database}.{name}")
    return DATABASE + database


def refresh_all(spark: SparkSession, root: str, out_dir: str, current_tables: dict[str, Job] = CURRENT_TABLES,
                history_tables: dict[str, Job] = HISTORY_TABLES, at_once: int = 4) -> DataFrame:
    """Rebuild the tables from the landed registers under ``root`` and publish
    them together; returns the published manifest.  ``at_once`` tables are
    written side by side, so small reports don't leave the cluster idle."""
    run_id = uuid.uuid4().hex[:12]
    run_dir = f"{out_dir}/runs/{run_id}"
    registers = write_registers(spark, root, f"{run_dir}/registers")

    def build(name: str, job: Job) -> tuple[str, str, int]:
        path = f"{run_dir}/{name}"
        job(spark, registers).write.mode("overwrite").parquet(path)
        return name, path, spark.read.parquet(path).count()

    try:
        with ThreadPoolExecutor(at_once) as pool:
            running = [pool.submit(inheritable_thread_target(spark)(build), *job)
                       for job in [*current_tables.items(), *history_tables.items()]]
            entries = [r.result() for r in running]
    finally:  # the catalog forgets the tables; their files stay with the run
        spark.sql(f"DROP DATABASE {registers.removeprefix(DATABASE)} CASCADE")
    manifest = spark.createDataFrame(entries, "table_name string, path string, rows bigint")
    manifest = manifest.withColumn("published_at", F.current_timestamp())
    manifest.coalesce(1).write.mode("errorifexists").parquet(
        f"{out_dir}/published/run_id={run_id}")
    return _manifests(spark, out_dir).where(F.col("run_id") == run_id)


def _manifests(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(
        "table_name string, path string, rows bigint, published_at timestamp, run_id string"
    ).parquet(f"{out_dir}/published")


def read_published(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A table of the run published last."""
    manifests = _manifests(spark, out_dir)
    last = manifests.agg(F.max_by("run_id", "published_at")).scalar()
    row = manifests.where((F.col("run_id") == last) & (F.col("table_name") == name)) \
        .select("path").first()
    return spark.read.parquet(row["path"])


def headline_figures_dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_all(spark, root, work_dir(spark, "dashboard_refresh"))
