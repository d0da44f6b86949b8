"""Column functions on small frames built here, odd values first."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitrep.functions import (age_years, clean_token, excel_date, iso_week_start, parse_mixed_date,
                              to_number, to_whole_number, valid_iso_week,
                              week_label, week_start)
from sitrep.functions.text import squish


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_clean_token(spark):
    df = one_col(spark, ["CAMP_13 ", "Camp 4 Ext", "ARI/ILI", "  ", None, "__x__"])
    got = [r[0] for r in df.select(clean_token("v")).collect()]
    assert got == ["camp_13", "camp_4_ext", "ari_ili", None, None, "x"]


def test_squish_treats_no_break_space_as_blank(spark):
    df = one_col(spark, ["camp 1w ", "  a   b "])
    assert [r[0] for r in df.select(squish("v")).collect()] == ["camp 1w", "a b"]


def test_to_number_is_soft(spark):
    df = one_col(spark, ["1,204", " 12 ", "n/a", "", "-", "NULL", "NaN", "1e3", None])
    got = [r[0] for r in df.select(to_number("v")).collect()]
    assert got == [1204.0, 12.0, None, None, None, None, None, 1000.0, None]


def test_whole_numbers(spark):
    df = one_col(spark, [" 1007", "1007.0", "1007.5", "99999", "abc", None])
    got = [r[0] for r in df.select(to_whole_number("v")).collect()]
    assert got == [1007, 1007, None, 99999, None, None]


def test_age_years_range(spark):
    df = one_col(spark, [" 34", "0.5", "150", "-1", "unknown", "", "120"])
    got = [r[0] for r in df.select(age_years("v")).collect()]
    assert got == [34.0, 0.5, None, None, None, None, 120.0]


def test_mixed_dates(spark):
    df = one_col(spark, ["2021-05-03", "03/05/2021", "3-May-21", "3-MAY-21", "44319",
                         "2021-05-03 10:00:00", "31/02/2021", "unknown", "", None,
                         "2021-05-03 junk"])
    got = [r[0] for r in df.select(parse_mixed_date("v")).collect()]
    d = dt.date(2021, 5, 3)
    assert got == [d, d, d, d, d, d, None, None, None, None, None]


def test_excel_date(spark):
    df = one_col(spark, [0.0, 44319.0, 44319.9, None], "v double")
    got = [r[0] for r in df.select(excel_date(F.col("v"))).collect()]
    assert got == [dt.date(1899, 12, 30), dt.date(2021, 5, 3), dt.date(2021, 5, 3), None]


@pytest.mark.parametrize("day,label,monday", [
    (dt.date(2021, 1, 1), "2020 W53", dt.date(2020, 12, 28)),
    (dt.date(2021, 1, 4), "2021 W01", dt.date(2021, 1, 4)),
    (dt.date(2019, 12, 30), "2020 W01", dt.date(2019, 12, 30)),
])
def test_iso_weeks_across_year_ends(spark, day, label, monday):
    df = spark.createDataFrame([(day,)], "d date")
    row = df.select(week_label("d"), week_start("d")).first()
    assert tuple(row) == (label, monday)


def test_iso_week_start_and_validity(spark):
    df = spark.createDataFrame([(2020, 53), (2021, 53), (2021, 0), (2021, 54), (2021, 1)],
                               "y int, w int")
    rows = df.select(iso_week_start("y", "w"), valid_iso_week(F.col("y"), F.col("w"))).collect()
    assert rows[0][0] == dt.date(2020, 12, 28) and rows[0][1]
    assert [r[1] for r in rows[1:]] == [False, False, False, True]
    assert rows[4][0] == dt.date(2021, 1, 4)
