"""Operators on small frames built here: NULL rules and identities."""

import datetime as dt

from pyspark.sql import functions as F

from sitrep.operators import (aggregate_on_grid, cumulative, explode_days, fill_down,
                              full_join_null_safe, latest_per_key, rolling,
                               with_total_row)
from sitrep.operators import box_stats
from sitrep.plans.validation import repeats


def d(n):
    return dt.date(2021, 1, 1) + dt.timedelta(days=n)


def test_latest_per_key_breaks_ties_and_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(1, 10, 1, "a"), (1, 10, 2, "b"), (1, 5, 9, "c"), (2, 1, 1, None), (None, 1, 1, "n")],
        "k int, t int, id int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["t", "id"]).collect()
                 if r.k is not None)
    assert got == [(1, 10, 2, "b"), (2, 1, 1, None)]
    assert latest_per_key(df, ["k"], ["t", "id"]).where(F.col("k").isNull()).count() == 1


def test_grid_fills_zero_and_rolls(spark):
    rows = spark.createDataFrame([("a", d(0)), ("a", d(0)), ("a", d(3)), ("b", d(1))],
                                 "g string, date date")
    keys = rows.select("g").distinct()
    grid = explode_days(keys, "date", F.lit(d(0)), F.lit(d(3)))
    out = aggregate_on_grid(rows, grid, ["g", "date"], sums={}, counts={"n": F.lit(True)})
    out = out.withColumn("cum", cumulative("n", ["g"], ["date"]))
    out = out.withColumn("r2", rolling("n", ["g"], ["date"], 2))
    got = {(r.g, r.date): (r.n, r.cum, r.r2) for r in out.collect()}
    assert len(got) == 8
    assert got[("a", d(0))] == (2, 2, None)
    assert got[("a", d(1))] == (0, 2, 2)
    assert got[("a", d(3))] == (1, 3, 1)
    assert got[("b", d(3))] == (0, 1, 0)


def test_rolling_partial_gives_zero(spark):
    df = spark.createDataFrame([("a", d(i), float(i)) for i in range(4)],
                               "g string, date date, v double")
    out = df.select(rolling("v", ["g"], ["date"], 3, how="avg", partial=0.0).alias("m"))
    assert [r.m for r in out.collect()] == [0.0, 0.0, 1.0, 2.0]


def test_fill_down(spark):
    df = spark.createDataFrame([(1, d(0), None), (1, d(1), 5.0), (1, d(2), None), (1, d(3), 7.0)],
                               "u int, date date, b double")
    got = [r.b for r in fill_down(df, "b", ["u"], ["date"]).orderBy("date").collect()]
    assert got == [None, 5.0, 5.0, 7.0]


def test_full_join_matches_null_keys(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    b = spark.createDataFrame([(None, 10), ("y", 20)], "k string, b int")
    got = sorted((r.k or "", r.a, r.b) for r in full_join_null_safe(a, b, ["k"]).collect())
    assert got == [("", 1, 10), ("x", 2, None), ("y", None, 20)]


def test_total_row_is_ratio_of_sums(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("b", 3.0, 4.0)], "name string, x double, y double")
    out = with_total_row(df, "name", "Total", {"x": F.sum("x"), "y": F.try_divide(F.sum("x"),
                                                                                   F.sum("y"))})
    total = out.where(F.col("name") == "Total").first()
    assert total.x == 4.0 and total.y == 4.0 / 6.0


def test_box_stats_matches_hand_worked(spark):
    ages = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("w", a) for a in ages], "k string, age double")
    r = box_stats(df, "k", "age").first()
    assert (r.n, r.q1, r.median, r.q3) == (5, 2.0, 3.0, 4.0)
    assert (r.lower, r.upper, r.outliers) == (1.0, 4.0, 1)


def test_repeats_counts_copies_and_changed_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (None, "z")],
                               "k int, v string")
    r = repeats("t", df).first()
    assert (r.rows, r.distinct_rows, r.repeated, r.keys, r.changed_keys) == (6, 4, 2, 3, 1)
