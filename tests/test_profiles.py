"""Case profile, seven-day figures, deaths per location and facility indicators
by sex, on small tables that the tests make up."""

import datetime as dt

from pyspark.sql import functions as F

from sitrep.plans import  incidence, validation

CASES = "group string, location string, detection_date date, is_death boolean, death_date date"
POPULATION = "location string, population long"


def day(n):
    return dt.date(2021, 3, 1) + dt.timedelta(n)  # day 0 is a Monday


def test_seven_day_figures(spark):
    daily = spark.createDataFrame(
        [("FDMN", day(n), 10.0, 2.0, 1.0) for n in range(8)] + [("Host", day(n), 1.0, 1.0, 0.0) for n in range(8)],
        "group string, date date, tests double, cases double, deaths_by_detection double")
    population = spark.createDataFrame([("FDMN", 1000), ("Host", 0)], POPULATION)
    national = spark.createDataFrame([], "date string, population double")
    got = {r.group: tuple(r)[1:] for r in incidence.seven_day_figures(daily, population, national).collect()}
    assert got == {"FDMN": (70, 14, 7, 70_000, 14_000, 7_000, 0.2), "Host": (7, 7, 0, None, None, None, None)}
    short = incidence.seven_day_figures(daily.where(F.col("date") < day(6)), population, national)
    assert {tuple(r)[1:] for r in short.collect()} == {(None,) * 7}


def test_location_growth_needs_fourteen_days(spark):
    rows = [("Host", place, day(n), False, None) for place, days in (("short", 10), ("long", 14))
            for n in range(days) for _ in range(2 + (n >= days - 7))]
    population = spark.createDataFrame([], POPULATION)
    got = {r.location: r.growth for r in incidence.locations(spark.createDataFrame(rows, CASES), population).collect()}
    assert got == {"short": 0.0, "long": 0.5}


def test_location_deaths_of_the_last_full_week(spark):
    rows = [("FDMN", "4", day(0), True, day(8)), ("FDMN", "4", day(1), True, day(14)), ("FDMN", "4", day(1), True, None),
            ("FDMN", "4", day(2), False, None), ("FDMN", "4", None, True, day(8)), ("Host", None, day(15), True, day(8))]
    population = spark.createDataFrame([("Camp 4", 1000)], POPULATION)
    got = incidence.location_deaths(spark.createDataFrame(rows, CASES), population).collect()
    assert [tuple(r) for r in got] == [("FDMN", "4", 4, 3, 1, 3000.0, 1000.0, 0.75)]


def test_repeats_tell_null_from_empty_and_moments_apart(spark):
    at = dt.datetime(2021, 3, 1, 12, 0, 0, 1)
    rows = [(1, None, at), (1, "", at), (1, "", at), (2, "x", at), (2, "x", at + dt.timedelta(microseconds=1)), (None, None, None)]
    got = validation.repeats("t", spark.createDataFrame(rows, "id int, note string, at timestamp")).first()
    assert tuple(got) == ("t", 6, 5, 1, 3, 2)
