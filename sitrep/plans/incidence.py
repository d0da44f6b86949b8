"""Daily incidence and the headline, location and group reports.

Cases come from the unified linelist, daily test totals from the wide test
sheet and a national comparison series from the public national data.  All
series are first aggregated to (group, day) and completed on a day grid, so
every window that follows runs over one short series per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitrep.functions import (excel_date, first_number, is_whole_number_text, normalised,
                              per, rate, safe_ratio, week_label, week_start)
from sitrep.operators import (aggregate_on_grid, explode_days, growth_ratio, lag_rows,
                              materialize, natural_key, rolling, small_side, sum0, with_rank, with_total_row)
from sitrep.plans.linelist import UNIFIED_CASES_SQL, unified_linelist
from sitrep.sources import read_register, write_delimited
from sitrep.session import work_dir

DEFAULT_ISO = "XKA"
# Case-rate classes of the camp maps: (label, lower bound of cases per 10,000).
MAP_CLASSES = [("0-9", 0), ("10-49", 10), ("50-99", 50), ("100+", 100)]
# Population rows that are totals of other rows.
TOTAL_LOCATIONS = ["FDMN", "Host", "District Total"]
# Test sheet columns per group: (group, tests column, positives column).
TEST_COLUMNS = [("FDMN", "fdmn", "fdmn_positive"), ("Host", "host", "host_positive")]


def sheet_days(tests_sheet: DataFrame) -> DataFrame:
    """Rows of the daily test sheet whose date is a spreadsheet day number,
    with the date; 'NULL', 'Total' and other text rows are left out."""
    return (tests_sheet.where(is_whole_number_text("date"))
            .withColumn("date", excel_date(F.trim(F.col("date")))))


def case_rows(cases: DataFrame) -> DataFrame:
    """(group, date, tests, cases, deaths) rows of dated cases, one for each."""
    return cases.where(F.col("detection_date").isNotNull()).select(
        "group", F.col("detection_date").alias("date"), F.lit(None).cast("double").alias("tests"),
        F.lit(1.0).alias("cases"), F.col("is_death").cast("double").alias("deaths_by_detection"))


def sheet_rows(tests_sheet: DataFrame, national: DataFrame) -> DataFrame:
    """The same rows from the daily test sheet and the national series."""
    days = sheet_days(tests_sheet)
    out = national.select(F.lit("National").alias("group"),
                          F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
                          F.col("new_tests").alias("tests"),
                          F.col("new_cases").alias("cases"),
                          F.col("new_deaths").alias("deaths_by_detection"))
    for g, c, _ in TEST_COLUMNS:
        out = out.unionByName(days.select(F.lit(g).alias("group"), "date", F.col(c).alias("tests"),
                                          F.lit(None).cast("double").alias("cases"),
                                          F.lit(None).cast("double").alias("deaths_by_detection")))
    return out.where(F.col("date").isNotNull())


def daily_rows(cases: DataFrame, tests_sheet: DataFrame, national: DataFrame) -> DataFrame:
    """(group, date, tests, cases, deaths) rows from the three sources, before
    aggregation; values may be NULL."""
    return case_rows(cases).unionByName(sheet_rows(tests_sheet, national))


def incidence(rows: DataFrame) -> DataFrame:
    """Complete (group, date) grid over the overall first to last date, with
    tests, cases and deaths summed (0 where missing)."""
    daily = materialize(rows.groupBy("group", "date").agg(
        *[F.sum(c).alias(c) for c in ("tests", "cases", "deaths_by_detection")]), "incidence")
    span = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    groups = daily.select("group").distinct()
    grid = explode_days(groups, "date", span.select("lo").scalar(), span.select("hi").scalar())
    return aggregate_on_grid(daily, grid, ["group", "date"],
                             sums={"tests": F.col("tests"), "cases": F.col("cases"),
                                   "deaths_by_detection": F.col("deaths_by_detection")})


def national_rows(spark: SparkSession, root: str, iso: str) -> DataFrame:
    return read_register(spark, root, "national_series").where(F.col("iso_code") == iso)


def daily_incidence(spark: SparkSession, root: str, iso: str = DEFAULT_ISO) -> DataFrame:
    rows = daily_rows(unified_linelist(spark, root), read_register(spark, root, "daily_tests"),
                      national_rows(spark, root, iso))
    return incidence(rows).select("group", "date", "tests", "cases", "deaths_by_detection")


def group_population(population: DataFrame, national: DataFrame) -> DataFrame:
    """Population of each group: as listed, for the nation that of its latest date."""
    return (population.select(F.col("location").alias("group"),
                              F.col("population").cast("double").alias("population"))
            .unionByName(national.groupBy().agg(
                F.max_by("population", "date").alias("population"))
                .select(F.lit("National").alias("group"), "population")))


def headline(daily: DataFrame, population: DataFrame, national: DataFrame,
             min_count: float = 5.0) -> DataFrame:
    """Headline figures per group from the completed daily table."""
    as_of = daily.agg(F.max("date")).scalar()
    keys, order = ["group"], ["date"]
    r = rolling("cases", keys, order, 7)
    with_growth = daily.withColumn("_r", r).withColumn("_l", lag_rows("_r", keys, order, 7))
    with_growth = with_growth.withColumn(
        "_g", growth_ratio(F.col("_r"), F.col("_l"), min_count, strict=True))
    last7 = F.col("date") > F.date_sub(as_of, 7)
    per_group = with_growth.groupBy("group").agg(
        F.sum("cases").alias("total_cases"), F.sum("tests").alias("total_tests"),
        F.sum("deaths_by_detection").alias("total_deaths"),
        sum0(F.when(last7, F.col("cases"))).cast("double").alias("cases_7d"),
        F.avg(F.when(last7, F.col("_g"))).alias("growth"))
    out = per_group.join(small_side(group_population(population, national)), "group", "left")
    return out.select(
        "group", "total_cases", "total_tests", "total_deaths", "population",
        per("total_cases", "population", 1_000_000).alias("cases_per_million"),
        per("total_tests", "population", 1_000_000).alias("tests_per_million"),
        per("total_deaths", "population", 1_000_000).alias("deaths_per_million"),
        "cases_7d", "growth",
        safe_ratio("total_cases", "total_tests").alias("positivity"),
        safe_ratio("total_deaths", "total_cases").alias("cfr"))


def headline_table(spark: SparkSession, root: str, iso: str = DEFAULT_ISO) -> DataFrame:
    national = national_rows(spark, root, iso)
    daily = incidence(daily_rows(unified_linelist(spark, root),
                                 read_register(spark, root, "daily_tests"), national))
    return headline(daily, read_register(spark, root, "population"), national)


def seven_day_figures(daily: DataFrame, population: DataFrame, national: DataFrame,
                      max_positivity: float = 0.5) -> DataFrame:
    """Tests, cases and deaths of each group's last 7 days, per million people,
    and the positivity of those days.

    Tests are entered later than cases, so a positivity above
    ``max_positivity`` says that tests are missing and is NULL.  A table of
    fewer than 7 days has no 7-day sums."""
    as_of = daily.agg(F.max("date")).scalar()
    sums = {"tests": "tests", "cases": "cases", "deaths": "deaths_by_detection"}
    week = (daily.where(F.col("date") > F.date_sub(as_of, 7)).groupBy("group")
            .agg(F.count("date").alias("_days"), *[F.sum(c).alias(k) for k, c in sums.items()]))
    out = week.join(small_side(group_population(population, national)), "group", "left")
    for k in sums:
        out = out.withColumn(f"{k}_7d", F.when(F.col("_days") == 7, F.col(k).cast("double")))
    return out.select(
        "group", *[f"{k}_7d" for k in sums],
        *[per(f"{k}_7d", "population", 1_000_000).alias(f"{k}_per_million_7d") for k in sums],
        rate("cases_7d", "tests_7d", max_value=max_positivity).alias("positivity_7d"))


def group_seven_day_figures(spark: SparkSession, root: str, iso: str = DEFAULT_ISO) -> DataFrame:
    return seven_day_figures(daily_incidence(spark, root, iso),
                             read_register(spark, root, "population"), national_rows(spark, root, iso))


def population_key(location: F.Column) -> F.Column:
    """Population location as a linelist location key: lower-case, trimmed,
    a leading 'camp ' removed."""
    return F.regexp_replace(normalised(location), r"^camp\s+", "")


def location_population(population: DataFrame) -> DataFrame:
    return small_side(population.select(population_key(F.col("location")).alias("location"),
                                        "population"))


def locations(cases: DataFrame, population: DataFrame, min_count: float = 5.0) -> DataFrame:
    """Per (group, location): cases, deaths, cases of the last ISO week, cases
    of the 7 days ending the location's last date, growth against the 7 days
    before (0 for a location with under 14 days from first to last date),
    population and cases per 10,000."""
    all_days = materialize(
        cases.groupBy("group", "location", F.col("detection_date").alias("date")).agg(
            F.count(F.lit(1)).alias("cases"),
            F.count_if("is_death").alias("deaths")),
        "locations")
    as_of = all_days.agg(F.max("date")).scalar()
    daily = all_days.where(F.col("date").isNotNull() & F.col("location").isNotNull())
    last = F.max("date").over(Window.partitionBy("group", "location"))
    daily = daily.withColumn("_last", last)
    monday = F.trunc(as_of, "week")
    recent = F.col("date") > F.date_sub(F.col("_last"), 7)
    before = (F.col("date") > F.date_sub(F.col("_last"), 14)) & ~recent
    per_loc = daily.groupBy("group", "location").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
        sum0(F.when(F.col("date").between(monday, F.date_add(monday, 6)), F.col("cases")))
        .alias("cases_last_week"),
        sum0(F.when(recent, F.col("cases"))).alias("cases_7d"),
        sum0(F.when(before, F.col("cases"))).alias("_l"),
        (F.datediff(F.max("date"), F.min("date")) + 1).alias("_days"))
    growth = growth_ratio(F.col("cases_7d"), F.col("_l"), min_count, strict=False)
    per_loc = per_loc.withColumn("growth", F.when(F.col("_days") >= 14, growth).otherwise(0.0))
    out = per_loc.join(location_population(population), "location", "left")
    return out.select("group", "location", F.col("cases").cast("long"),
                      F.col("deaths").cast("long"), F.col("cases_last_week").cast("long"),
                      F.col("cases_7d").cast("long"), "growth", "population",
                      per("cases", "population", 10_000).alias("cases_per_10k"))


def location_table(spark: SparkSession, root: str) -> DataFrame:
    return locations(unified_linelist(spark, root), read_register(spark, root, "population"))


def location_deaths(cases: DataFrame, population: DataFrame) -> DataFrame:
    """Per (group, location): cases, deaths, deaths dated in the last full ISO
    week, both per million people, and the case fatality ratio.

    The last full week is the one before the week of the latest detection date
    over all cases.  Cases without detection date or location are left out."""
    weekly = materialize(
        cases.where(F.col("detection_date").isNotNull())
        .groupBy("group", "location", F.when(F.col("is_death"), week_start("death_date")).alias("_week"))
        .agg(F.count(F.lit(1)).alias("cases"), F.count_if("is_death").alias("deaths"),
             F.max("detection_date").alias("_last")), "location_deaths")
    full_week = F.date_sub(F.trunc(weekly.agg(F.max("_last")).scalar(), "week"), 7)
    per_loc = weekly.where(F.col("location").isNotNull()).groupBy("group", "location").agg(
        F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
        sum0(F.when(F.col("_week") == full_week, F.col("deaths"))).cast("long").alias("deaths_last_full_week"))
    out = per_loc.join(location_population(population), "location", "left")
    return out.select(
        "group", "location", "cases", "deaths", "deaths_last_full_week",
        per("deaths", "population", 1_000_000).alias("deaths_per_million"),
        per("deaths_last_full_week", "population", 1_000_000).alias("deaths_per_million_last_full_week"),
        safe_ratio("deaths", "cases").alias("cfr"))


def location_fatality(spark: SparkSession, root: str) -> DataFrame:
    return location_deaths(unified_linelist(spark, root), read_register(spark, root, "population"))


def map_class(rate: F.Column) -> F.Column:
    """Case-rate class of a map; NULL rate gives NULL."""
    out = None
    for label, low in MAP_CLASSES:
        out = F.when(rate >= low, F.lit(label)) if out is None else \
            F.when(rate >= low, F.lit(label)).otherwise(out)
    return F.when(rate.isNotNull(), out)


def report_for_group(loc: DataFrame, group: str) -> DataFrame:
    """Locations of one group with a total row, natural order and map classes.
    Locations are typed by hand, so a large register has many of them."""
    rows = loc.where(F.col("group") == group).drop("group", "growth")
    with_total = with_total_row(
        rows, "location", "Total",
        {"cases": F.sum("cases"), "deaths": F.sum("deaths"),
         "cases_last_week": F.sum("cases_last_week"), "cases_7d": F.sum("cases_7d"),
         "population": F.sum("population"),
         "cases_per_10k": per(F.sum("cases"), F.sum("population"), 10_000)})
    is_total = F.col("location") == "Total"
    ranked = with_rank(with_total, is_total.asc(), *natural_key("location"))
    return ranked.select(
        "location", "rank", "cases", "deaths", "cases_last_week", "cases_7d", "population",
        "cases_per_10k", F.when(~is_total, map_class(F.col("cases_per_10k"))).alias("map_class"))


def group_report(spark: SparkSession, root: str, group: str = "FDMN") -> DataFrame:
    return report_for_group(location_table(spark, root), group)


def camp_map_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every camp of the population table with its case rate class; camps
    without cases keep their row with empty counts."""
    population = read_register(spark, root, "population")
    camps = population.where(F.col("location").startswith("Camp ")
                             | F.col("location").endswith(" RC"))
    camps = camps.withColumn("_key", population_key(F.col("location")))
    loc = location_table(spark, root).where(F.col("group") == "FDMN").select(
        F.col("location").alias("_key"), F.col("cases").alias("_cases"))
    out = small_side(camps).join(loc, "_key", "left")
    cases = F.when(F.col("_cases") != 0, F.col("_cases"))
    rate = per(cases, "population", 10_000)
    return out.select("location", "population", cases.alias("cases"),
                      rate.alias("cases_per_10k"), map_class(rate).alias("map_class"))


def epi_curve(cases: DataFrame) -> DataFrame:
    """Daily cases per group on the overall day span with the 7-day mean; the
    first 6 days of the span get 0."""
    rows = materialize(cases.where(F.col("detection_date").isNotNull()).groupBy(
        "group", F.col("detection_date").alias("date")).agg(F.count(F.lit(1)).alias("cases")),
        "epi_curve")
    span = rows.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    grid = explode_days(rows.select("group").distinct(), "date",
                        span.select("lo").scalar(), span.select("hi").scalar())
    daily = aggregate_on_grid(rows, grid, ["group", "date"], sums={"cases": F.col("cases")})
    daily = daily.withColumn("cases", F.col("cases").cast("long"))
    return daily.withColumn("mean_7d", rolling("cases", ["group"], ["date"], 7, how="avg",
                                               partial=0.0))


def epi_curve_daily_mean(spark: SparkSession, root: str) -> DataFrame:
    return epi_curve(unified_linelist(spark, root)).select("group", "date", "cases", "mean_7d")


def weekly_tests(tests_sheet: DataFrame) -> DataFrame:
    """Weekly tests and positives per group from the daily test sheet."""
    days = sheet_days(tests_sheet)
    long = None
    for g, tcol, pcol in TEST_COLUMNS:
        part = days.select(F.lit(g).alias("group"), "date", F.col(tcol).alias("t"),
                           F.col(pcol).alias("p"))
        long = part if long is None else long.unionByName(part)
    weekly = long.groupBy("group", week_start("date").alias("week_start")).agg(
        sum0("t").cast("double").alias("tests"), sum0("p").cast("double").alias("positives"))
    return weekly.select("group", "week_start", week_label("week_start").alias("week_label"),
                         "tests", "positives",
                         safe_ratio("positives", "tests").alias("positivity"))


def weekly_tests_cases(spark: SparkSession, root: str) -> DataFrame:
    return weekly_tests(read_register(spark, root, "daily_tests"))


def weekly_table(weekly: DataFrame) -> DataFrame:
    """One row per week with both groups side by side and totals."""
    def pick(col, g):
        return sum0(F.when(F.col("group") == g, F.col(col))).cast("double")
    wide = weekly.groupBy("week_start", "week_label").agg(
        pick("tests", "FDMN").alias("tests_fdmn"), pick("tests", "Host").alias("tests_host"),
        pick("positives", "FDMN").alias("positive_fdmn"),
        pick("positives", "Host").alias("positive_host"))
    return wide.select(
        "week_start", "week_label", "tests_fdmn", "tests_host",
        (F.col("tests_fdmn") + F.col("tests_host")).alias("tests_total"),
        "positive_fdmn", "positive_host",
        (F.col("positive_fdmn") + F.col("positive_host")).alias("positive_total"),
        safe_ratio(F.col("positive_fdmn") + F.col("positive_host"),
                   F.col("tests_fdmn") + F.col("tests_host")).alias("positivity_total"))


def weekly_tests_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The wide weekly table, exported as delimited text with a header."""
    table = weekly_table(weekly_tests(read_register(spark, root, "daily_tests")))
    out_dir = out_dir or work_dir(spark, "weekly_tests_table")
    write_delimited(table.orderBy("week_start"), f"{out_dir}/weekly_tests.csv")
    return table


def daily_tests_long(spark: SparkSession, root: str) -> DataFrame:
    """The daily test sheet as (date, group, kind, value) rows, NULLs kept."""
    days = sheet_days(read_register(spark, root, "daily_tests"))
    long = days.unpivot(["date"], ["fdmn", "host", "fdmn_positive", "host_positive"],
                        "measure", "value")
    return long.select(
        "date",
        F.when(F.col("measure").startswith("fdmn"), "FDMN").otherwise("Host").alias("group"),
        F.when(F.col("measure").endswith("_positive"), "positive").otherwise("tested")
        .alias("kind"),
        "value")


def national_series_extract(spark: SparkSession, root: str, iso: str = DEFAULT_ISO) -> DataFrame:
    rows = national_rows(spark, root, iso)
    return rows.select(F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
                       "new_tests", "new_cases", "new_deaths", "population")


def national_rates_per_million(spark: SparkSession, root: str) -> DataFrame:
    """Per country: totals, rates per million and the 7-day case mean at the
    last date (NULL unless all 7 dates are present with a value)."""
    rows = read_register(spark, root, "national_series").withColumn(
        "date", F.try_to_date(F.col("date"), "yyyy-MM-dd"))
    per_iso = rows.groupBy("iso_code").agg(
        F.max("date").alias("last_date"),
        sum0("new_tests").cast("double").alias("tests"),
        sum0("new_cases").cast("double").alias("cases"),
        sum0("new_deaths").cast("double").alias("deaths"),
        F.max_by("population", "date").alias("population"))
    last = per_iso.select("iso_code", F.col("last_date").alias("_last"))
    window = rows.join(last, "iso_code").where(
        F.col("date").between(F.date_sub(F.col("_last"), 6), F.col("_last")))
    mean7 = window.groupBy("iso_code").agg(
        F.when((F.count("new_cases") == 7) & (F.count_distinct("date") == 7),
               F.avg("new_cases")).alias("cases_mean_7d"))
    out = per_iso.join(mean7, "iso_code", "left")
    return out.select(
        "iso_code", "last_date", "tests", "cases", "deaths", "population",
        per("tests", "population", 1_000_000).alias("tests_per_million"),
        per("cases", "population", 1_000_000).alias("cases_per_million"),
        per("deaths", "population", 1_000_000).alias("deaths_per_million"),
        "cases_mean_7d")


def natural_camp_order(spark: SparkSession, root: str) -> DataFrame:
    """Population locations in natural order, total rows flagged and last."""
    pop = read_register(spark, root, "population")
    is_total = F.col("location").isin(*TOTAL_LOCATIONS)
    out = pop.select("location", "population", first_number("location").alias("number"),
                     is_total.alias("is_total"))
    return with_rank(out, F.col("is_total").asc(), *natural_key("location"))


# ---------------------------------------------------------------- SQL statements
# The same reports in plain SQL over the registers (DuckDB dialect).

WEEKLY_TESTS_CASES_SQL = """
WITH days AS (
  SELECT DATE '1899-12-30' + CAST(trim(date) AS INTEGER) AS d, * FROM daily_tests
  WHERE regexp_full_match(trim(date), '[0-9]+')
), long AS (
  SELECT 'FDMN' AS "group", d, fdmn AS t, fdmn_positive AS p FROM days
  UNION ALL SELECT 'Host', d, host, host_positive FROM days
)
SELECT "group", date_trunc('week', d)::DATE AS week_start,
       strftime(date_trunc('week', d), '%G') || ' W' || strftime(date_trunc('week', d), '%V') AS week_label,
       coalesce(sum(t), 0)::DOUBLE AS tests, coalesce(sum(p), 0)::DOUBLE AS positives,
       CASE WHEN coalesce(sum(t), 0) <> 0 THEN coalesce(sum(p), 0) / coalesce(sum(t), 0) END AS positivity
FROM long GROUP BY ALL
"""

DAILY_TESTS_LONG_SQL = """
WITH days AS (
  SELECT DATE '1899-12-30' + CAST(trim(date) AS INTEGER) AS d, * FROM daily_tests
  WHERE regexp_full_match(trim(date), '[0-9]+')
)
SELECT d AS date, 'FDMN' AS "group", 'tested' AS kind, fdmn AS value FROM days
UNION ALL SELECT d, 'Host', 'tested', host FROM days
UNION ALL SELECT d, 'FDMN', 'positive', fdmn_positive FROM days
UNION ALL SELECT d, 'Host', 'positive', host_positive FROM days
"""

NATIONAL_RATES_SQL = """
WITH r AS (SELECT iso_code, CAST(date AS DATE) AS date, new_tests, new_cases, new_deaths, population
           FROM national_series),
per_iso AS (
  SELECT iso_code, max(date) AS last_date, coalesce(sum(new_tests), 0) AS tests,
         coalesce(sum(new_cases), 0) AS cases, coalesce(sum(new_deaths), 0) AS deaths,
         arg_max(population, date) AS population FROM r GROUP BY iso_code
), m AS (
  SELECT r.iso_code, CASE WHEN count(r.new_cases) = 7 AND count(DISTINCT r.date) = 7
                          THEN avg(r.new_cases) END AS cases_mean_7d
  FROM r JOIN per_iso p ON r.iso_code = p.iso_code AND r.date BETWEEN p.last_date - 6 AND p.last_date
  GROUP BY r.iso_code
)
SELECT p.iso_code, last_date, tests, cases, deaths, population,
       CASE WHEN population <> 0 THEN tests * 1000000 / population END AS tests_per_million,
       CASE WHEN population <> 0 THEN cases * 1000000 / population END AS cases_per_million,
       CASE WHEN population <> 0 THEN deaths * 1000000 / population END AS deaths_per_million,
       cases_mean_7d
FROM per_iso p LEFT JOIN m USING (iso_code)
"""

NATURAL_CAMP_ORDER_SQL = """
SELECT location, population,
       CAST(nullif(regexp_extract(location, '[0-9]+'), '') AS INTEGER) AS number,
       location IN ('FDMN', 'Host', 'District Total') AS is_total,
       CAST(row_number() OVER (ORDER BY location IN ('FDMN', 'Host', 'District Total'),
             CAST(nullif(regexp_extract(location, '[0-9]+'), '') AS INTEGER) NULLS LAST,
             location) AS INTEGER) AS rank
FROM population
"""

NATIONAL_SERIES_EXTRACT_SQL = """
SELECT CAST(date AS DATE) AS date, new_tests, new_cases, new_deaths, population
FROM national_series WHERE iso_code = 'XKA'
"""

DAILY_INCIDENCE_SQL = """
WITH cases AS (SELECT * FROM ({unified}) WHERE detection_date IS NOT NULL),
days AS (SELECT DATE '1899-12-30' + CAST(trim(date) AS INTEGER) AS d, * FROM daily_tests
         WHERE regexp_full_match(trim(date), '[0-9]+')),
rows AS (
  SELECT "group", detection_date AS date, NULL::DOUBLE AS tests, 1.0 AS cases,
         CAST(is_death AS DOUBLE) AS deaths FROM cases
  UNION ALL SELECT 'FDMN', d, fdmn, NULL, NULL FROM days
  UNION ALL SELECT 'Host', d, host, NULL, NULL FROM days
  UNION ALL SELECT 'National', TRY_CAST(date AS DATE), new_tests, new_cases, new_deaths
            FROM national_series WHERE iso_code = 'XKA'
),
r AS (SELECT * FROM rows WHERE date IS NOT NULL),
grid AS (
  SELECT g."group", unnest(generate_series((SELECT min(date) FROM r), (SELECT max(date) FROM r),
                                           INTERVAL 1 DAY))::DATE AS date
  FROM (SELECT DISTINCT "group" FROM r) g
),
agg AS (SELECT "group", date, sum(tests) AS tests, sum(cases) AS cases, sum(deaths) AS deaths
        FROM r GROUP BY ALL)
SELECT grid."group", grid.date, coalesce(agg.tests, 0)::DOUBLE AS tests,
       coalesce(agg.cases, 0)::DOUBLE AS cases, coalesce(agg.deaths, 0)::DOUBLE AS deaths_by_detection
FROM grid LEFT JOIN agg USING ("group", date)
"""

HEADLINE_TABLE_SQL = """
WITH daily AS ({daily}),
as_of AS (SELECT max(date) AS a FROM daily),
w AS (
  SELECT *,
    CASE WHEN count(*) OVER (PARTITION BY "group" ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
         THEN sum(cases) OVER (PARTITION BY "group" ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS r
  FROM daily
), g AS (
  SELECT *, lag(r, 7) OVER (PARTITION BY "group" ORDER BY date) AS l FROM w
), gg AS (
  SELECT *, CASE WHEN r > 5 AND l > 5 THEN r / l - 1 ELSE 0 END AS gr FROM g
), per AS (
  SELECT "group", sum(cases) AS total_cases, sum(tests) AS total_tests,
         sum(deaths_by_detection) AS total_deaths,
         coalesce(sum(cases) FILTER (WHERE date > (SELECT a FROM as_of) - 7), 0) AS cases_7d,
         avg(gr) FILTER (WHERE date > (SELECT a FROM as_of) - 7) AS growth
  FROM gg GROUP BY "group"
), pops AS (
  SELECT location AS "group", population::DOUBLE AS population FROM population
  UNION ALL
  SELECT 'National', arg_max(population, CAST(date AS DATE)) FROM national_series WHERE iso_code = 'XKA'
)
SELECT per."group", total_cases, total_tests, total_deaths, population,
  CASE WHEN population <> 0 THEN total_cases * 1000000 / population END AS cases_per_million,
  CASE WHEN population <> 0 THEN total_tests * 1000000 / population END AS tests_per_million,
  CASE WHEN population <> 0 THEN total_deaths * 1000000 / population END AS deaths_per_million,
  cases_7d, growth,
  CASE WHEN total_tests <> 0 THEN total_cases / total_tests END AS positivity,
  CASE WHEN total_cases <> 0 THEN total_deaths / total_cases END AS cfr
FROM per LEFT JOIN pops USING ("group")
"""

LOCATION_TABLE_SQL = """
WITH u AS ({unified}),
as_of AS (SELECT max(detection_date) AS a FROM u),
daily AS (
  SELECT "group", location, detection_date AS date, count(*) AS cases,
         count(*) FILTER (WHERE is_death) AS deaths
  FROM u WHERE detection_date IS NOT NULL AND location IS NOT NULL GROUP BY ALL
), l AS (SELECT *, max(date) OVER (PARTITION BY "group", location) AS last FROM daily),
per AS (
  SELECT "group", location, sum(cases) AS cases, sum(deaths) AS deaths,
    coalesce(sum(cases) FILTER (WHERE date BETWEEN date_trunc('week', (SELECT a FROM as_of))::DATE
                                 AND date_trunc('week', (SELECT a FROM as_of))::DATE + 6), 0) AS cases_last_week,
    coalesce(sum(cases) FILTER (WHERE date > last - 7), 0) AS cases_7d,
    coalesce(sum(cases) FILTER (WHERE date > last - 14 AND date <= last - 7), 0) AS prev_7d,
    max(date) - min(date) + 1 AS days
  FROM l GROUP BY ALL
), pop AS (
  SELECT regexp_replace(lower(trim(regexp_replace(location, '\\s+', ' ', 'g'))), '^camp\\s+', '') AS location,
         population FROM population
)
SELECT "group", per.location, cases::BIGINT AS cases, deaths::BIGINT AS deaths,
  cases_last_week::BIGINT AS cases_last_week, cases_7d::BIGINT AS cases_7d,
  CASE WHEN days >= 14 AND cases_7d >= 5 AND prev_7d >= 5 THEN cases_7d / prev_7d - 1 ELSE 0 END AS growth,
  population, CASE WHEN population <> 0 THEN cases * 10000.0 / population END AS cases_per_10k
FROM per LEFT JOIN pop USING (location)
"""

DAILY_INCIDENCE_SQL = DAILY_INCIDENCE_SQL.format(unified=UNIFIED_CASES_SQL)
HEADLINE_TABLE_SQL = HEADLINE_TABLE_SQL.format(daily=DAILY_INCIDENCE_SQL)
LOCATION_TABLE_SQL = LOCATION_TABLE_SQL.format(unified=UNIFIED_CASES_SQL)

GROUP_REPORT_SQL = """
WITH l AS (SELECT * EXCLUDE ("group", growth) FROM ({location}) WHERE "group" = 'FDMN'),
t AS (
  SELECT * FROM l
  UNION ALL
  SELECT 'Total', sum(cases), sum(deaths), sum(cases_last_week), sum(cases_7d), sum(population),
         CASE WHEN sum(population) <> 0 THEN sum(cases) * 10000.0 / sum(population) END FROM l
)
SELECT location,
  CAST(row_number() OVER (ORDER BY location = 'Total',
       CAST(nullif(regexp_extract(location, '[0-9]+'), '') AS INTEGER) NULLS LAST, location) AS INTEGER) AS rank,
  cases, deaths, cases_last_week, cases_7d, population, cases_per_10k,
  CASE WHEN location = 'Total' OR cases_per_10k IS NULL THEN NULL WHEN cases_per_10k >= 100 THEN '100+'
       WHEN cases_per_10k >= 50 THEN '50-99' WHEN cases_per_10k >= 10 THEN '10-49' ELSE '0-9' END AS map_class
FROM t
"""

EPI_CURVE_SQL = """
WITH c AS (SELECT "group", detection_date AS date FROM ({unified}) WHERE detection_date IS NOT NULL),
grid AS (SELECT g."group", unnest(generate_series((SELECT min(date) FROM c), (SELECT max(date) FROM c),
                                                  INTERVAL 1 DAY))::DATE AS date
         FROM (SELECT DISTINCT "group" FROM c) g),
n AS (SELECT "group", date, count(*) AS cases FROM c GROUP BY ALL),
d AS (SELECT grid."group", grid.date, coalesce(n.cases, 0) AS cases FROM grid LEFT JOIN n USING ("group", date))
SELECT "group", date, cases,
  CASE WHEN count(*) OVER (PARTITION BY "group" ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) < 7 THEN 0.0
       ELSE avg(cases) OVER (PARTITION BY "group" ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS mean_7d
FROM d
"""
GROUP_REPORT_SQL = GROUP_REPORT_SQL.format(location=LOCATION_TABLE_SQL)
EPI_CURVE_SQL = EPI_CURVE_SQL.format(unified=UNIFIED_CASES_SQL)

CAMP_MAP_CLASSES_SQL = """
WITH camps AS (
  SELECT location, population,
         regexp_replace(lower(trim(regexp_replace(location, '\\s+', ' ', 'g'))), '^camp\\s+', '') AS key
  FROM population WHERE location LIKE 'Camp %' OR location LIKE '% RC'
), l AS (SELECT location AS key, cases FROM ({location}) WHERE "group" = 'FDMN'),
j AS (SELECT camps.location, population, CASE WHEN l.cases <> 0 THEN l.cases END AS cases
      FROM camps LEFT JOIN l USING (key)),
r AS (SELECT *, CASE WHEN population <> 0 THEN cases * 10000.0 / population END AS rate FROM j)
SELECT location, population, cases, rate AS cases_per_10k,
  CASE WHEN rate IS NULL THEN NULL WHEN rate >= 100 THEN '100+' WHEN rate >= 50 THEN '50-99'
       WHEN rate >= 10 THEN '10-49' ELSE '0-9' END AS map_class
FROM r
"""
CAMP_MAP_CLASSES_SQL = CAMP_MAP_CLASSES_SQL.format(location=LOCATION_TABLE_SQL)

WEEKLY_TESTS_TABLE_SQL = f"""
WITH w AS ({WEEKLY_TESTS_CASES_SQL}), wide AS (
  SELECT week_start, week_label,
    coalesce(sum(tests) FILTER (WHERE "group" = 'FDMN'), 0)::DOUBLE AS tests_fdmn,
    coalesce(sum(tests) FILTER (WHERE "group" = 'Host'), 0)::DOUBLE AS tests_host,
    coalesce(sum(positives) FILTER (WHERE "group" = 'FDMN'), 0)::DOUBLE AS positive_fdmn,
    coalesce(sum(positives) FILTER (WHERE "group" = 'Host'), 0)::DOUBLE AS positive_host
  FROM w GROUP BY week_start, week_label
)
SELECT week_start, week_label, tests_fdmn, tests_host, tests_fdmn + tests_host AS tests_total,
  positive_fdmn, positive_host, positive_fdmn + positive_host AS positive_total,
  CASE WHEN tests_fdmn + tests_host <> 0
       THEN (positive_fdmn + positive_host) / (tests_fdmn + tests_host) END AS positivity_total
FROM wide
"""
