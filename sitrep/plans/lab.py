"""Laboratory results: cleaning, current results and testing reports.

A lab result message may arrive again later with a corrected result (a later
``received_at``), exactly repeated, or months late.  The current result of a
sample is its message with the latest ``received_at``; all testing reports
count current results only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.functions import (age_years, clean_token, cut_bands, iso_week, iso_year,
                              month_start, prop_test_columns, safe_ratio, per, week_start)
from sitrep.functions.classify import DECADE_BANDS, MISSING, sex_label
from sitrep.functions.dates import utc_day
from sitrep.operators import (aggregate_on_grid, box_stats, cumulative, explode_days,
                              lag_rows, latest_per_key, materialize, rolling, small_side, sum0)
from sitrep.session import work_dir
from sitrep.sources import read_register, write_snapshot

# Result values a lab may report.
KNOWN_RESULTS = ["positive", "negative", "n_a", "not_done"]
# Sample types that are not diagnostic tests of a suspected case.
EXCLUDED_SAMPLE_TYPES = ["follow_up", "humanitarian_worker"]
# Results that count as a test.
TEST_RESULTS = ["positive", "negative"]
AGE_BANDS = DECADE_BANDS
AGE_BAND_LABELS = [b for b, _ in AGE_BANDS] + [MISSING]

CLEAN_COLUMNS = ["sample_id", "date_of_case_detection", "received_at", "camp", "nationality",
                 "sample_type", "result", "age", "sex", "lab_name", "is_valid"]


def _sex_code(c) -> F.Column:
    s = F.lower(F.trim(F.col(c)))
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s.isin("m", "male"), "m")
            .when(s.isin("f", "female"), "f")
            .otherwise("other"))


# Raw columns every test report reads.
TEST_INPUTS = ["date_of_case_detection", "camp_patients_residence", "sample_type",
               "laboratory_result"]


def clean_messages(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned columns of lab messages (one output row per input row).  Only
    the columns whose raw inputs are present are produced, so a report that
    reads a few raw columns carries only those through the shuffle.  ``keep``
    columns are passed through unchanged."""
    result = clean_token("laboratory_result")
    outputs = [
        ("sample_id", F.col("sample_id"), ["sample_id"]),
        ("date_of_case_detection", F.col("date_of_case_detection"), ["date_of_case_detection"]),
        ("received_at", F.col("received_at"), ["received_at"]),
        ("camp", clean_token("camp_patients_residence"), ["camp_patients_residence"]),
        ("nationality", clean_token("nationality"), ["nationality"]),
        ("sample_type", clean_token("sample_type"), ["sample_type"]),
        ("result", result, ["laboratory_result"]),
        ("age", age_years("age"), ["age"]),
        ("sex", _sex_code("sex"), ["sex"]),
        ("lab_name", F.col("lab_name"), ["lab_name"]),
        ("is_valid", F.col("date_of_case_detection").isNotNull()
         & F.coalesce(result.isin(*KNOWN_RESULTS), F.lit(False)),
         ["date_of_case_detection", "laboratory_result"]),
    ]
    present = set(raw.columns)
    return raw.select(*[expr.alias(name) for name, expr, inputs in outputs
                        if all(i in present for i in inputs)], *keep)


def current_messages(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per sample_id the raw message with the latest received_at.  Messages
    equal in (sample_id, received_at) are copies, so any one of them will do.
    With ``columns`` only those raw columns are read and carried."""
    if columns is not None:
        raw = raw.select(*dict.fromkeys(["sample_id", "received_at", *columns]))
    return latest_per_key(raw, ["sample_id"], ["received_at"])


def current_samples(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current result of every sample, cleaned (only ``columns`` when given)."""
    return clean_messages(current_messages(raw, columns))


def tests_of(current: DataFrame, camps_only: bool = True) -> DataFrame:
    """Current samples that count as diagnostic tests: result positive or
    negative, sample type not follow-up or humanitarian worker (unknown type
    kept); with ``camps_only`` residents of camps only."""
    cond = (F.col("result").isin(*TEST_RESULTS)
            & ~F.coalesce(F.col("sample_type").isin(*EXCLUDED_SAMPLE_TYPES), F.lit(False)))
    if camps_only:
        cond = cond & F.coalesce(F.col("camp").startswith("camp_"), F.lit(False))
    return current.where(cond).withColumn("positive", F.col("result") == "positive")


def _current(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return current_samples(read_register(spark, root, "lab_samples"), [*TEST_INPUTS, *extra])


def _tests(spark: SparkSession, root: str, camps_only: bool = True,
           extra: tuple[str, ...] = ()) -> DataFrame:
    return tests_of(_current(spark, root, extra), camps_only)


# ---------------------------------------------------------------- ingest

def ingest(raw: DataFrame, out_dir: str) -> dict[str, str]:
    """Clean raw lab messages, keep the current result per sample and write:

    * ``current``    - one row per sample (all results, valid or not);
    * ``quarantine`` - current rows that fail validation, with the reason;
    * ``counts``     - one row: rows read, repeated copies, superseded
      messages and quarantined samples.

    The current table is written first and read back for the quarantine and
    the counts, so the written table, not a cache of it, cuts the lineage.
    Rows read and distinct messages come from one aggregation of the raw
    messages by (sample_id, received_at), combined map-side.
    """
    spark = raw.sparkSession
    paths = {"current": f"{out_dir}/current", "quarantine": f"{out_dir}/quarantine",
             "counts": f"{out_dir}/counts"}
    write_snapshot(current_samples(raw), paths["current"])
    current = spark.read.parquet(paths["current"])
    reason = F.concat_ws("; ",
                         F.when(F.col("date_of_case_detection").isNull(),
                                F.lit("missing date_of_case_detection")),
                         F.when(~F.coalesce(F.col("result").isin(*KNOWN_RESULTS), F.lit(False)),
                                F.lit("unknown laboratory_result")))
    write_snapshot(current.where(~F.col("is_valid")).withColumn("reason", reason),
                   paths["quarantine"])
    messages = raw.groupBy("sample_id", "received_at").agg(F.count(F.lit(1)).alias("_copies"))
    read = messages.agg(F.sum("_copies").alias("rows_read"),
                        F.count(F.lit(1)).alias("messages"))
    kept = current.agg(F.count(F.lit(1)).alias("samples"),
                       F.count_if(~F.col("is_valid")).alias("quarantined"))
    counts = read.select(
        F.coalesce("rows_read", F.lit(0)).cast("long").alias("rows_read"),
        (F.coalesce("rows_read", F.lit(0)) - F.col("messages")).cast("long").alias("repeated"),
        (F.col("messages") - kept.select("samples").scalar()).cast("long").alias("superseded"),
        kept.select("quarantined").scalar().cast("long").alias("quarantined"))
    write_snapshot(counts, paths["counts"])
    return paths


def lab_samples_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Current cleaned lab results, as written to the current-results table."""
    out_dir = out_dir or work_dir(spark, "lab_samples_ingest")
    paths = ingest(read_register(spark, root, "lab_samples"), out_dir)
    return spark.read.parquet(paths["current"]).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- reports

def daily_test_counts(current: DataFrame, keys: list, camps_only: bool = True) -> DataFrame:
    """Current samples counted per ``keys`` and detection date: all samples,
    tests and positive tests.  One pass over the samples; the result is small
    (keys x days) and written to the checkpoint folder, so reports that need
    both a reference date and per-group figures read the raw data once."""
    is_test = F.col("result").isin(*TEST_RESULTS) & ~F.coalesce(
        F.col("sample_type").isin(*EXCLUDED_SAMPLE_TYPES), F.lit(False))
    if camps_only:
        is_test = is_test & F.coalesce(F.col("camp").startswith("camp_"), F.lit(False))
    is_test = F.coalesce(is_test, F.lit(False))
    counts = current.groupBy(*keys, F.col("date_of_case_detection").alias("date")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(is_test).alias("tests"),
        F.count_if(is_test & (F.col("result") == "positive")).alias("positives"))
    return materialize(counts)


def testing_by_camp(current: DataFrame, population: DataFrame) -> DataFrame:
    """Per camp: tests, tests of the last 7 days (as_of - 7 .. as_of, eight
    dates), positives, positivity, tests per 10,000 people."""
    daily = daily_test_counts(current, ["camp"])
    as_of = daily.agg(F.max("date")).scalar()
    per_camp = daily.where(F.col("tests") > 0).groupBy("camp").agg(
        F.sum("tests").alias("tests"),
        sum0(F.when(F.col("date").between(F.date_sub(as_of, 7), as_of), F.col("tests")))
        .alias("tests_7d"),
        F.sum("positives").alias("positives"))
    pop = small_side(population.select(clean_token("location").alias("camp"),
                                       F.col("population")))
    out = per_camp.join(pop, "camp", "left")
    return out.select("camp", F.col("tests").cast("long"), F.col("tests_7d").cast("long"),
                      F.col("positives").cast("long"),
                      safe_ratio("positives", "tests").alias("positivity"),
                      "population", per("tests", "population", 10_000).alias("tests_per_10k"))


def lab_testing_by_camp(spark: SparkSession, root: str) -> DataFrame:
    return testing_by_camp(_current(spark, root), read_register(spark, root, "population"))


def lab_result_shares_by_camp(spark: SparkSession, root: str) -> DataFrame:
    """Share of each result per camp among current samples of camp residents."""
    current = current_messages(read_register(spark, root, "lab_samples"),
                               ["camp_patients_residence", "laboratory_result"]).select(
        clean_token("camp_patients_residence").alias("camp"),
        F.lower(F.trim("laboratory_result")).alias("result"))
    rows = current.where(F.coalesce(F.col("camp").startswith("camp_"), F.lit(False)))
    counts = rows.groupBy("camp", F.coalesce("result", F.lit(MISSING)).alias("result")).count()
    from pyspark.sql.window import Window
    total = F.sum("count").over(Window.partitionBy("camp"))
    return counts.select("camp", "result", F.col("count").alias("n"),
                         (F.col("count") / total).alias("share"))


def camp_day_grid(daily: DataFrame) -> DataFrame:
    """Tests and positives per (camp, date) on the grid of every camp seen
    times every date seen, with the running total of tests per camp.
    ``daily`` holds test counts per (camp, date) with at least one test."""
    daily = daily.where(F.col("date").isNotNull() & (F.col("tests") > 0))
    bounds = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    camps = daily.select("camp").distinct()
    dates_seen = daily.select("date").distinct()
    grid = (explode_days(camps, "date", bounds.select("lo").scalar(), bounds.select("hi").scalar())
            .join(dates_seen, "date", "left_semi"))
    out = aggregate_on_grid(daily, grid, ["camp", "date"],
                            sums={"tests": F.col("tests"), "positives": F.col("positives")})
    out = out.select("camp", "date", F.col("tests").cast("long"),
                     F.col("positives").cast("long"))
    return out.withColumn("cumulative_tests",
                          cumulative("tests", ["camp"], ["date"]).cast("long"))


def _camp_tests_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_test_counts(_current(spark, root), ["camp"]).where(F.col("tests") > 0)


def lab_camp_day_grid(spark: SparkSession, root: str) -> DataFrame:
    return camp_day_grid(_camp_tests_daily(spark, root))


def counted_contributions(clean: DataFrame, sign: int, day: str | None = None) -> DataFrame:
    """What each cleaned current result adds to the daily test table of camp
    residents: ``sign`` tests and, when positive, ``sign`` positives on its
    camp and detection date.  Results that are no test add nothing.  ``day``
    is carried along (the day the change happens)."""
    tests = tests_of(clean, camps_only=True).where(F.col("date_of_case_detection").isNotNull())
    return tests.select(*([F.col(day).alias("arrival_date")] if day else []), "camp",
                        F.col("date_of_case_detection").alias("date"),
                        F.lit(sign).cast("long").alias("tests"),
                        F.when(F.col("positive"), F.lit(sign)).otherwise(F.lit(0)).cast("long")
                        .alias("positives"))


def result_changes_by_arrival(raw: DataFrame) -> DataFrame:
    """Changes of daily tests and positives per camp caused by the messages
    arriving on each day.

    A sample's state at the end of an arrival day is its latest message up to
    then.  Each day-end state adds +1 on its arrival day and -1 on the next
    day a message for the same sample arrives, when it is superseded.  Summed
    over all arrival days the changes give the daily table of current
    results, so the table audits any incrementally kept positivity figures.

    Messages are first merged per (sample, arrival day) map-side, so the
    ordered sequence of one sample is at most one row per arrival day.
    """
    msgs = raw.select("sample_id", "received_at", *TEST_INPUTS).withColumn(
        "_arrival", utc_day("received_at"))
    day_end = latest_per_key(msgs, ["sample_id", "_arrival"], ["received_at"])
    from pyspark.sql.window import Window
    nxt = F.lead("_arrival").over(Window.partitionBy("sample_id").orderBy("_arrival"))
    states = clean_messages(day_end.withColumn("_superseded", nxt),
                            keep=("_arrival", "_superseded"))
    counted = tests_of(states, camps_only=True).where(
        F.col("date_of_case_detection").isNotNull())
    # Each counted state enters on its arrival day and leaves on the day it
    # is superseded: both moves come out of one pass.
    moves = F.array(F.struct(F.col("_arrival").alias("day"), F.lit(1).alias("sign")),
                    F.struct(F.col("_superseded").alias("day"), F.lit(-1).alias("sign")))
    rows = counted.select("sample_id", "camp", F.col("date_of_case_detection").alias("date"), "positive",
                          F.inline(moves)).where(F.col("day").isNotNull())
    # First per sample, whose rows are still together: what is shuffled then are counts.
    samples = rows.groupBy("sample_id", F.col("day").alias("arrival_date"), "camp", "date").agg(
        F.sum("sign").alias("tests"),
        F.sum(F.when(F.col("positive"), F.col("sign")).otherwise(0)).alias("positives"))
    return samples.groupBy("arrival_date", "camp", "date").agg(
        F.count("sample_id").alias("samples"), F.sum("tests").cast("long").alias("tests"),
        F.sum("positives").cast("long").alias("positives"))


def lab_result_delta_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day, camp and detection date: samples whose counted result
    entered or left, and the net change of tests and positives."""
    return result_changes_by_arrival(read_register(spark, root, "lab_samples"))


def compound_growth(daily: DataFrame, lag: int = 7, base: float = 10.0) -> DataFrame:
    """Per camp and day (its own first to last date, missing days 0): tests,
    cumulative tests, daily compound growth of the cumulative over ``lag``
    days when the earlier value exceeds ``base``, and its 7-row mean.
    ``daily`` holds test counts per (camp, date)."""
    daily = daily.where(F.col("date").isNotNull() & (F.col("tests") > 0))
    spans = daily.groupBy("camp").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    grid = explode_days(spans, "date", F.col("lo"), F.col("hi")).select("camp", "date")
    out = aggregate_on_grid(daily, grid, ["camp", "date"], sums={"tests": F.col("tests")})
    keys, order = ["camp"], ["date"]
    out = out.withColumn("tests", F.col("tests").cast("long"))
    out = out.withColumn("cumulative", cumulative("tests", keys, order).cast("long"))
    earlier = lag_rows("cumulative", keys, order, lag)
    out = out.withColumn(
        "growth", F.when(earlier > base,
                         F.pow(F.col("cumulative") / earlier, 1.0 / lag) - 1))
    return out.withColumn("growth_mean_7", rolling("growth", keys, order, 7, how="avg"))


def lab_compound_growth(spark: SparkSession, root: str) -> DataFrame:
    return compound_growth(_camp_tests_daily(spark, root)).select(
        "camp", "date", "tests", "cumulative", "growth", "growth_mean_7")


def lab_age_box_stats_weekly(spark: SparkSession, root: str) -> DataFrame:
    tests = _tests(spark, root, camps_only=False, extra=("age",)).where(
        F.col("date_of_case_detection").isNotNull() & F.col("age").isNotNull())
    ages = tests.select(week_start("date_of_case_detection").alias("week_start"), "age")
    return box_stats(ages, "week_start", "age")


def _prop_test(counts: DataFrame, keys: list[str], with_statistic: bool = True) -> DataFrame:
    t = prop_test_columns("x", "n")
    cols = [*keys, "x", "n", t["estimate"].alias("estimate")]
    if with_statistic:
        cols += [t["statistic"].alias("statistic"), t["p_value"].alias("p_value")]
    cols += [t["lower"].alias("lower"), t["upper"].alias("upper")]
    return counts.select(*cols)


def _xn(tests: DataFrame, keys) -> DataFrame:
    return tests.groupBy(*keys).agg(F.count_if(F.col("positive")).alias("x"),
                                    F.count(F.lit(1)).alias("n"))


def positivity_weekly_interval(spark: SparkSession, root: str) -> DataFrame:
    """Weekly positivity per nationality with the proportion test; the latest
    (incomplete) week is left out."""
    tests = _tests(spark, root, camps_only=False, extra=("nationality",)).where(
        F.col("date_of_case_detection").isNotNull())
    tests = tests.select(F.coalesce("nationality", F.lit("missing")).alias("nationality"),
                         week_start("date_of_case_detection").alias("week_start"), "positive")
    weekly = materialize(_xn(tests, ["nationality", "week_start"]))
    last_week = weekly.agg(F.max("week_start")).scalar()
    counts = weekly.where(F.col("week_start") < last_week)
    return _prop_test(counts, ["nationality", "week_start"])


def positivity_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    tests = _tests(spark, root, camps_only=False, extra=("age",))
    tests = tests.withColumn("band", cut_bands("age", AGE_BANDS, missing=MISSING))
    p = _prop_test(_xn(tests, ["band"]), ["band"], with_statistic=False)
    return p.select("band", "x", "n", "estimate", "lower", "upper")


def positivity_by_sex(spark: SparkSession, root: str) -> DataFrame:
    tests = _tests(spark, root, camps_only=False, extra=("sex",)).withColumn(
        "sex", sex_label("sex"))
    p = _prop_test(_xn(tests, ["sex"]), ["sex"])
    return p.select("sex", "x", "n", "estimate", "p_value", "lower", "upper")


def positivity_last90_by_group_age(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Positivity of the last ``days`` days per nationality and age band, on
    the full grid of both nationalities and all bands."""
    current = _current(spark, root, ("nationality", "age")).withColumn(
        "band", cut_bands("age", AGE_BANDS, missing=MISSING))
    daily = daily_test_counts(current, ["nationality", "band"], camps_only=False)
    as_of = daily.agg(F.max("date")).scalar()
    recent = daily.where(F.col("nationality").isin("fdmn", "host")
                         & F.col("date").between(F.date_sub(as_of, days), as_of))
    grid = spark.createDataFrame(
        [(g, b) for g in ("fdmn", "host") for b in AGE_BAND_LABELS],
        "nationality string, band string")
    out = aggregate_on_grid(recent, grid, ["nationality", "band"],
                            sums={"tests": F.col("tests"), "positives": F.col("positives")})
    return out.select("nationality", "band", F.col("tests").cast("long"),
                      F.col("positives").cast("long"),
                      safe_ratio("positives", "tests").alias("positivity"))


def lab_turnaround(spark: SparkSession, root: str, late_days: int = 14) -> DataFrame:
    """Days from case detection to arrival of the current result, per lab and
    detection month."""
    current = current_samples(read_register(spark, root, "lab_samples"),
                              ["date_of_case_detection", "lab_name"]).where(
        F.col("date_of_case_detection").isNotNull())
    days = F.datediff(utc_day("received_at"), F.col("date_of_case_detection"))
    rows = current.select("lab_name", month_start("date_of_case_detection").alias("month"),
                          days.alias("days"))
    return rows.groupBy("lab_name", "month").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile(F.col("days").cast("double"), F.lit(0.5)).alias("median_days"),
        F.max("days").alias("max_days"),
        F.count_if(F.col("days") > late_days).alias("late"))


def lab_result_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Samples whose result changed between messages."""
    raw = read_register(spark, root, "lab_samples").dropDuplicates(["sample_id", "received_at"])
    rows = raw.select("sample_id", "received_at",
                      F.lower(F.trim("laboratory_result")).alias("result"))
    per_sample = rows.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count_distinct("result") + F.max(F.col("result").isNull().cast("int")))
        .alias("_values"),
        F.min_by("result", "received_at").alias("first_result"),
        F.max_by("result", "received_at").alias("current_result"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return per_sample.where(F.col("_values") >= 2).drop("_values")


def iso_week_calendar(spark: SparkSession, root: str) -> DataFrame:
    """ISO year, week, Monday, label and weekday of every detection date."""
    dates = (read_register(spark, root, "lab_samples").select("date_of_case_detection")
             .where(F.col("date_of_case_detection").isNotNull()).distinct()
             .withColumnRenamed("date_of_case_detection", "date"))
    from sitrep.functions import week_label
    return dates.select(
        "date", iso_year("date").alias("iso_year"), iso_week("date").alias("iso_week"),
        week_start("date").alias("week_start"), week_label("date").alias("week_label"),
        (F.weekday("date") + 1).cast("int").alias("day_of_week"))


def approx_distinct_samples_by_camp_week(spark: SparkSession, root: str,
                                         rsd: float = 0.01) -> DataFrame:
    """Approximate distinct samples per camp and ISO week (HyperLogLog++, one
    small sketch per group, merged map-side)."""
    raw = read_register(spark, root, "lab_samples").select(
        "sample_id", "date_of_case_detection", clean_token("camp_patients_residence").alias("camp"))
    rows = raw.where(F.col("date_of_case_detection").isNotNull()
                     & F.coalesce(F.col("camp").startswith("camp_"), F.lit(False)))
    return rows.groupBy("camp", week_start("date_of_case_detection").alias("week_start")).agg(
        F.approx_count_distinct("sample_id", rsd).alias("samples"))


def approx_age_quantiles_by_camp(spark: SparkSession, root: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate age quantiles per camp (Greenwald-Khanna sketch per group)."""
    tests = _tests(spark, root, extra=("age",)).where(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = tests.groupBy("camp").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("camp", "n", *[F.col("_q")[i].cast("double").alias(name)
                                     for i, name in enumerate(["p25", "p50", "p75", "p90"])])


# ---------------------------------------------------------------- SQL statements
# The same reports stated in plain SQL over the registers (DuckDB dialect);
# the tests compare the Spark jobs with them.

_CURRENT_TESTS_SQL = """
WITH cur AS (
  SELECT arg_max(s, s.received_at) AS r FROM lab_samples s GROUP BY s.sample_id
), clean AS (
  SELECT r.sample_id AS sample_id, r.date_of_case_detection AS d,
    nullif(regexp_replace(regexp_replace(lower(trim(r.camp_patients_residence)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '') AS camp,
    nullif(regexp_replace(regexp_replace(lower(trim(r.nationality)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '') AS nationality,
    nullif(regexp_replace(regexp_replace(lower(trim(r.sample_type)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '') AS sample_type,
    nullif(regexp_replace(regexp_replace(lower(trim(r.laboratory_result)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '') AS result,
    r.sex AS sex, r.age AS age
  FROM cur
), tests AS (
  SELECT *, result = 'positive' AS positive FROM clean
  WHERE result IN ('positive', 'negative')
    AND NOT coalesce(sample_type IN ('follow_up', 'humanitarian_worker'), false)
)
"""

TESTING_BY_CAMP_SQL = _CURRENT_TESTS_SQL + """
, as_of AS (SELECT max(d) AS a FROM clean)
, per_camp AS (
  SELECT camp, count(*) AS tests,
         count(*) FILTER (WHERE d BETWEEN (SELECT a FROM as_of) - 7 AND (SELECT a FROM as_of)) AS tests_7d,
         count(*) FILTER (WHERE positive) AS positives
  FROM tests WHERE camp LIKE 'camp\\_%' ESCAPE '\\' GROUP BY camp
), pop AS (
  SELECT nullif(regexp_replace(regexp_replace(lower(trim(location)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '') AS camp,
         population FROM population
)
SELECT c.camp, c.tests, c.tests_7d, c.positives, c.positives / c.tests AS positivity,
       p.population, CASE WHEN p.population <> 0 THEN c.tests * 10000.0 / p.population END AS tests_per_10k
FROM per_camp c LEFT JOIN pop p USING (camp)
"""

POSITIVITY_BY_SEX_SQL = _CURRENT_TESTS_SQL + """
, labelled AS (
  SELECT CASE WHEN sex IS NULL THEN '(missing)'
              WHEN lower(trim(sex)) IN ('m', 'male') THEN 'male'
              WHEN lower(trim(sex)) IN ('f', 'female') THEN 'female' ELSE 'other' END AS sex,
         positive FROM tests
), xn AS (
  SELECT sex, count(*) FILTER (WHERE positive) AS x, count(*) AS n FROM labelled GROUP BY sex
), t AS (
  SELECT sex, x, n, x / n AS est, least(0.5, abs(x - n / 2)) AS y,
         1.959963984540054 AS z FROM xn
), s AS (
  SELECT *, 2 * pow(abs(x - n / 2) - y, 2) / (n / 2) AS statistic,
         z * z / (2 * n) AS h, est + y / n AS pu, est - y / n AS pl FROM t
), e AS (
  SELECT *, sqrt(statistic / 2) AS q, 1.0 / (1.0 + 0.5 * sqrt(statistic / 2)) AS tt FROM s
)
SELECT sex, x, n, est AS estimate,
  least(1.0, tt * exp(-q * q - 1.26551223 + tt * (1.00002368 + tt * (0.37409196 + tt * (0.09678418 +
    tt * (-0.18628806 + tt * (0.27886807 + tt * (-1.13520398 + tt * (1.48851587 +
    tt * (-0.82215223 + tt * 0.17087277)))))))))) AS p_value,
  CASE WHEN pl <= 0 THEN 0 ELSE (pl + h - z * sqrt(pl * (1 - pl) / n + h / (2 * n))) / (1 + 2 * h) END AS lower,
  CASE WHEN pu >= 1 THEN 1 ELSE (pu + h + z * sqrt(pu * (1 - pu) / n + h / (2 * n))) / (1 + 2 * h) END AS upper
FROM e
"""

CAMP_DAY_GRID_SQL = _CURRENT_TESTS_SQL + """
, rows AS (SELECT camp, d AS date, positive FROM tests WHERE camp LIKE 'camp\\_%' ESCAPE '\\' AND d IS NOT NULL)
, grid AS (SELECT c.camp, t.date FROM (SELECT DISTINCT camp FROM rows) c, (SELECT DISTINCT date FROM rows) t)
, counts AS (SELECT camp, date, count(*) AS tests, count(*) FILTER (WHERE positive) AS positives FROM rows GROUP BY ALL)
SELECT g.camp, g.date, coalesce(c.tests, 0) AS tests, coalesce(c.positives, 0) AS positives,
       sum(coalesce(c.tests, 0)) OVER (PARTITION BY g.camp ORDER BY g.date)::BIGINT AS cumulative_tests
FROM grid g LEFT JOIN counts c USING (camp, date)
"""

RESULT_CORRECTIONS_SQL = """
WITH m AS (SELECT DISTINCT ON (sample_id, received_at) sample_id, received_at,
                  lower(trim(laboratory_result)) AS result FROM lab_samples)
SELECT sample_id, count(*) AS messages, arg_min_null(result, received_at) AS first_result,
       arg_max_null(result, received_at) AS current_result, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM m GROUP BY sample_id
HAVING count(DISTINCT result) + max(CASE WHEN result IS NULL THEN 1 ELSE 0 END) >= 2
"""

_PROP_TEST_SQL = """
, t AS (SELECT *, x / n AS est, least(0.5, abs(x - n / 2)) AS y, 1.959963984540054 AS z FROM xn)
, s AS (SELECT *, 2 * pow(abs(x - n / 2) - y, 2) / (n / 2) AS statistic, z * z / (2 * n) AS h,
               est + y / n AS pu, est - y / n AS pl FROM t)
, e AS (SELECT *, sqrt(statistic / 2) AS q, 1.0 / (1.0 + 0.5 * sqrt(statistic / 2)) AS tt FROM s)
, pt AS (
  SELECT *, est AS estimate,
    least(1.0, tt * exp(-q * q - 1.26551223 + tt * (1.00002368 + tt * (0.37409196 + tt * (0.09678418 +
      tt * (-0.18628806 + tt * (0.27886807 + tt * (-1.13520398 + tt * (1.48851587 +
      tt * (-0.82215223 + tt * 0.17087277)))))))))) AS p_value,
    CASE WHEN pl <= 0 THEN 0 ELSE (pl + h - z * sqrt(pl * (1 - pl) / n + h / (2 * n))) / (1 + 2 * h) END AS lower,
    CASE WHEN pu >= 1 THEN 1 ELSE (pu + h + z * sqrt(pu * (1 - pu) / n + h / (2 * n))) / (1 + 2 * h) END AS upper
  FROM e)
"""

POSITIVITY_WEEKLY_SQL = _CURRENT_TESTS_SQL + """
, w AS (SELECT coalesce(nationality, 'missing') AS nationality, date_trunc('week', d)::DATE AS week_start,
               positive FROM tests WHERE d IS NOT NULL)
, xn AS (SELECT nationality, week_start, count(*) FILTER (WHERE positive) AS x, count(*) AS n
         FROM w WHERE week_start < (SELECT max(week_start) FROM w) GROUP BY ALL)
""" + _PROP_TEST_SQL + """
SELECT nationality, week_start, x, n, estimate, statistic, p_value, lower, upper FROM pt
"""

_AGE_SQL = """CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND CAST(trim(age) AS DOUBLE) BETWEEN 0 AND 120 THEN CAST(trim(age) AS DOUBLE) END"""
_BAND_SQL = """CASE WHEN a IS NULL THEN '(missing)' WHEN a >= 50 THEN '50+' WHEN a >= 40 THEN '40-49'
          WHEN a >= 30 THEN '30-39' WHEN a >= 20 THEN '20-29' WHEN a >= 10 THEN '10-19' ELSE '0-9' END"""

POSITIVITY_BY_AGE_BAND_SQL = _CURRENT_TESTS_SQL + f"""
, b AS (SELECT {_BAND_SQL} AS band, positive FROM (SELECT *, {_AGE_SQL} AS a FROM tests))
, xn AS (SELECT band, count(*) FILTER (WHERE positive) AS x, count(*) AS n FROM b GROUP BY band)
""" + _PROP_TEST_SQL + """
SELECT band, x, n, estimate, lower, upper FROM pt
"""

COMPOUND_GROWTH_SQL = _CURRENT_TESTS_SQL + """
, rows AS (SELECT camp, d AS date FROM tests WHERE camp LIKE 'camp\\_%' ESCAPE '\\' AND d IS NOT NULL)
, spans AS (SELECT camp, min(date) AS lo, max(date) AS hi FROM rows GROUP BY camp)
, grid AS (SELECT camp, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM spans)
, counts AS (SELECT camp, date, count(*) AS n FROM rows GROUP BY ALL)
, daily AS (SELECT g.camp, g.date, coalesce(c.n, 0) AS tests FROM grid g LEFT JOIN counts c USING (camp, date))
, cum AS (SELECT *, sum(tests) OVER (PARTITION BY camp ORDER BY date)::BIGINT AS cumulative FROM daily)
, gr AS (SELECT *, CASE WHEN lag(cumulative, 7) OVER (PARTITION BY camp ORDER BY date) > 10
            THEN pow(cumulative / lag(cumulative, 7) OVER (PARTITION BY camp ORDER BY date), 1.0 / 7) - 1 END AS growth
         FROM cum)
SELECT camp, date, tests, cumulative, growth,
  CASE WHEN count(growth) OVER (PARTITION BY camp ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
       THEN avg(growth) OVER (PARTITION BY camp ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS growth_mean_7
FROM gr
"""

TURNAROUND_SQL = """
WITH cur AS (SELECT arg_max(s, s.received_at) AS r FROM lab_samples s GROUP BY s.sample_id),
x AS (SELECT r.lab_name AS lab_name, date_trunc('month', r.date_of_case_detection)::DATE AS month,
             datediff('day', r.date_of_case_detection, CAST(r.received_at AS DATE))::INTEGER AS days
      FROM cur WHERE r.date_of_case_detection IS NOT NULL)
SELECT lab_name, month, count(*) AS samples, quantile_cont(days, 0.5) AS median_days,
       max(days) AS max_days, count(*) FILTER (WHERE days > 14) AS late
FROM x GROUP BY ALL
"""

RESULT_SHARES_SQL = """
WITH cur AS (SELECT arg_max(s, s.received_at) AS r FROM lab_samples s GROUP BY s.sample_id),
c AS (SELECT nullif(regexp_replace(regexp_replace(lower(trim(r.camp_patients_residence)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '') AS camp,
             coalesce(lower(trim(r.laboratory_result)), '(missing)') AS result
      FROM cur)
SELECT camp, result, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY camp) AS share
FROM c WHERE camp LIKE 'camp\\_%' ESCAPE '\\' GROUP BY camp, result
"""

LAST90_SQL = _CURRENT_TESTS_SQL + f"""
, as_of AS (SELECT max(d) AS a FROM clean)
, b AS (SELECT nationality, {_BAND_SQL} AS band, positive
        FROM (SELECT *, {_AGE_SQL} AS a FROM tests)
        WHERE nationality IN ('fdmn', 'host') AND d BETWEEN (SELECT a FROM as_of) - 90 AND (SELECT a FROM as_of))
, n AS (SELECT nationality, band, count(*) AS tests, count(*) FILTER (WHERE positive) AS positives FROM b GROUP BY ALL)
, grid AS (SELECT * FROM (VALUES ('fdmn'), ('host')) g(nationality),
           (VALUES ('0-9'), ('10-19'), ('20-29'), ('30-39'), ('40-49'), ('50+'), ('(missing)')) x(band))
SELECT grid.nationality, grid.band, coalesce(tests, 0) AS tests, coalesce(positives, 0) AS positives,
       CASE WHEN coalesce(tests, 0) <> 0 THEN positives / tests END AS positivity
FROM grid LEFT JOIN n USING (nationality, band)
"""

ISO_WEEK_CALENDAR_SQL = """
SELECT DISTINCT date_of_case_detection AS date, CAST(isoyear(date_of_case_detection) AS INTEGER) AS iso_year,
  CAST(week(date_of_case_detection) AS INTEGER) AS iso_week,
  date_trunc('week', date_of_case_detection)::DATE AS week_start,
  strftime(date_of_case_detection, '%G') || ' W' || strftime(date_of_case_detection, '%V') AS week_label,
  CAST(isodow(date_of_case_detection) AS INTEGER) AS day_of_week
FROM lab_samples WHERE date_of_case_detection IS NOT NULL
"""

AGE_BOX_STATS_SQL = _CURRENT_TESTS_SQL + f"""
, a AS (SELECT date_trunc('week', d)::DATE AS week_start, {_AGE_SQL} AS age FROM tests WHERE d IS NOT NULL)
, v AS (SELECT * FROM a WHERE age IS NOT NULL)
, q AS (SELECT week_start, count(*) AS n, quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.5) AS median,
               quantile_cont(age, 0.75) AS q3 FROM v GROUP BY week_start)
, wk AS (SELECT q.*, min(age) FILTER (WHERE age >= q1 - 1.5 * (q3 - q1)) AS lower,
                max(age) FILTER (WHERE age <= q3 + 1.5 * (q3 - q1)) AS upper
         FROM q JOIN v USING (week_start) GROUP BY ALL)
SELECT wk.week_start, n, q1, median, q3, lower, upper,
       count(*) FILTER (WHERE v.age < lower OR v.age > upper) AS outliers
FROM wk JOIN v USING (week_start) GROUP BY ALL
"""

DELTA_AUDIT_SQL = """
WITH days AS (
  SELECT arg_max(s, s.received_at) AS r, s.sample_id AS sid, CAST(s.received_at AS DATE) AS arrival
  FROM lab_samples s GROUP BY s.sample_id, CAST(s.received_at AS DATE)
), seq AS (
  SELECT sid, arrival, lead(arrival) OVER (PARTITION BY sid ORDER BY arrival) AS superseded,
    r.date_of_case_detection AS d,
    nullif(regexp_replace(regexp_replace(lower(trim(r.camp_patients_residence)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '') AS camp,
    nullif(regexp_replace(regexp_replace(lower(trim(r.sample_type)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '') AS sample_type,
    nullif(regexp_replace(regexp_replace(lower(trim(r.laboratory_result)), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '') AS result
  FROM days
), counted AS (
  SELECT *, result = 'positive' AS positive FROM seq
  WHERE result IN ('positive', 'negative')
    AND NOT coalesce(sample_type IN ('follow_up', 'humanitarian_worker'), false)
    AND camp LIKE 'camp\\_%' ESCAPE '\\' AND d IS NOT NULL
), moves AS (
  SELECT sid, arrival AS arrival_date, camp, d AS date, 1 AS t, CASE WHEN positive THEN 1 ELSE 0 END AS p
  FROM counted
  UNION ALL
  SELECT sid, superseded, camp, d, -1, CASE WHEN positive THEN -1 ELSE 0 END
  FROM counted WHERE superseded IS NOT NULL
)
SELECT arrival_date, camp, date, count(DISTINCT sid) AS samples, sum(t) AS tests, sum(p) AS positives
FROM moves GROUP BY arrival_date, camp, date
"""

_TOKEN_SQL = "nullif(regexp_replace(regexp_replace(lower(trim({c})), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '')"

INGEST_SQL = f"""
WITH cur AS (
  SELECT arg_max(s, s.received_at) AS r FROM lab_samples s GROUP BY s.sample_id
), c AS (
  SELECT r.sample_id AS sample_id, r.date_of_case_detection AS date_of_case_detection,
    r.received_at AS received_at,
    {_TOKEN_SQL.format(c="r.camp_patients_residence")} AS camp,
    {_TOKEN_SQL.format(c="r.nationality")} AS nationality,
    {_TOKEN_SQL.format(c="r.sample_type")} AS sample_type,
    {_TOKEN_SQL.format(c="r.laboratory_result")} AS result,
    r.age AS age, r.sex AS sex, r.lab_name AS lab_name
  FROM cur
)
SELECT sample_id, date_of_case_detection, received_at, camp, nationality, sample_type, result,
  {_AGE_SQL} AS age,
  CASE WHEN sex IS NULL THEN NULL WHEN lower(trim(sex)) IN ('m', 'male') THEN 'm'
       WHEN lower(trim(sex)) IN ('f', 'female') THEN 'f' ELSE 'other' END AS sex,
  lab_name,
  date_of_case_detection IS NOT NULL
    AND coalesce(result IN ('positive', 'negative', 'n_a', 'not_done'), false) AS is_valid
FROM c
"""

DAILY_POSITIVITY_SQL = _CURRENT_TESTS_SQL + """
, rows AS (SELECT camp, d AS date, positive FROM tests WHERE camp LIKE 'camp\\_%' ESCAPE '\\' AND d IS NOT NULL)
SELECT camp, date, count(*) AS tests, count(*) FILTER (WHERE positive) AS positives,
       count(*) FILTER (WHERE positive) / count(*) AS positivity
FROM rows GROUP BY camp, date
"""
