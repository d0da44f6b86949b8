"""Registers as they lie at scale (folders of part files), sessions in other
time zones, and reports on small made-up tables worked out by hand."""

import datetime as dt

import pytest
from sitrep.plans import lab
from tests.helpers import spark_rows


def test_turnaround_does_not_depend_on_the_session_time_zone(spark, data_dir):
    _, want = spark_rows(lab.lab_turnaround(spark, f"{data_dir}/sf0.001"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Dhaka")
        _, got = spark_rows(lab.lab_turnaround(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want


def test_result_shares_by_hand(spark, tmp_path):
    at = dt.datetime(2021, 3, 1)
    rows = [(1, at, "camp_13", "negative"), (1, at + dt.timedelta(1), "Camp 13 ", " N/A"), (2, at, "CAMP_13", None),
            (3, at, "camp_13", ""), (4, at, "camp_13", "n/a "), (5, at, "outside", "positive")]
    spark.createDataFrame(rows, "sample_id long, received_at timestamp, camp_patients_residence string, laboratory_result string"
                          ).write.parquet(f"{tmp_path}/lab_samples.parquet")
    found = {(r.camp, r.result): (r.n, r.share) for r in lab.lab_result_shares_by_camp(spark, str(tmp_path)).collect()}
    assert found == {("camp_13", "n/a"): (2, 0.5), ("camp_13", "(missing)"): (1, 0.25), ("camp_13", ""): (1, 0.25)}
