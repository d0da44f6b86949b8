"""Reports beyond the standard set, checked by identities and brute force."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sitrep.plans import lab
from sitrep.sources import read_register


def t(day, hour=0):
    return dt.datetime(2021, 3, day, hour)


def test_changes_by_arrival_follow_corrections(spark):
    # Made-up lab messages: sample 1 is corrected two days later, sample 2 is
    # re-sent the same day, sample 3 moves from a test to 'not done', sample 4
    # lives outside the camps.
    cols = ("sample_id long, date_of_case_detection date, received_at timestamp, "
            "camp_patients_residence string, nationality string, sample_type string, "
            "laboratory_result string, age string, sex string, lab_name string")
    day = dt.date(2021, 3, 1)
    rows = [(1, day, t(1), "camp_13", "fdmn", "ari_ili", "negative", "30", "m", "L"),
            (1, day, t(3), "camp_13", "fdmn", "ari_ili", "Positive ", "30", "m", "L"),
            (2, day, t(1, 1), "Camp 12", "fdmn", "ari_ili", "negative", "30", "m", "L"),
            (2, day, t(1, 5), "Camp 12", "fdmn", "ari_ili", "positive", "30", "m", "L"),
            (2, day, t(1, 5), "Camp 12", "fdmn", "ari_ili", "positive", "30", "m", "L"),
            (3, day, t(1), "camp_13", "fdmn", "ari_ili", "negative", "30", "m", "L"),
            (3, day, t(2), "camp_13", "fdmn", "ari_ili", "not_done", "30", "m", "L"),
            (4, day, t(1), "outside", "host", "ari_ili", "positive", "30", "m", "L")]
    raw = spark.createDataFrame(rows, cols)
    got = {(r.arrival_date.day, r.camp): (r.samples, r.tests, r.positives)
           for r in lab.result_changes_by_arrival(raw).collect()}
    assert got == {(1, "camp_13"): (2, 2, 0), (1, "camp_12"): (1, 1, 1),
                   (2, "camp_13"): (1, -1, 0), (3, "camp_13"): (1, 0, 1)}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_changes_by_arrival_sum_to_current_counts(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    changes = lab.lab_result_delta_audit(spark, root)
    summed = changes.groupBy("camp", "date").agg(F.sum("tests").alias("tests"),
                                                 F.sum("positives").alias("positives"))
    summed = {(r.camp, r.date): (r.tests, r.positives) for r in summed.collect()
              if r.tests or r.positives}
    current = lab.current_samples(read_register(spark, root, "lab_samples"), lab.TEST_INPUTS)
    daily = lab.daily_test_counts(current, ["camp"])
    want = {(r.camp, r.date): (r.tests, r.positives) for r in daily.collect()
            if r.tests and r.date is not None}
    assert summed == want
    assert changes.where(F.col("tests") < 0).count() > 0


def test_refresh_reads_each_landed_register_once(spark, data_dir, tmp_path, monkeypatch):
    from sitrep.plans import refresh
    read = []
    monkeypatch.setattr(refresh, "read_register", lambda s, r, name: read.append((r, name)) or read_register(s, r, name))
    root = f"{data_dir}/sf0.001"
    refresh.write_registers(spark, root, str(tmp_path))
    assert sorted(n for r, n in read if r == root) == sorted(refresh.RECORD_KEYS)


def test_refresh_finds_the_messages_of_a_sample_together(spark, tmp_path, monkeypatch):
    """Neither the latest result nor the corrections of a sample need a shuffle."""
    from sitrep.plans import refresh
    # Samples made up for the test: 1 was corrected, and its correction sent twice; 2 has one message.
    spark.sql("""SELECT * FROM VALUES (1L, timestamp'2021-03-01 08:00:00', 'negative'), (1L, timestamp'2021-03-02 08:00:00', 'positive'),
        (1L, timestamp'2021-03-02 08:00:00', 'positive'), (2L, timestamp'2021-03-01 09:00:00', 'negative')
        AS t(sample_id, received_at, laboratory_result)""").write.parquet(f"{tmp_path}/landed/lab_samples.parquet")
    monkeypatch.setattr(refresh, "RECORD_KEYS", {"lab_samples": ["sample_id", "received_at"]})
    registers = refresh.write_registers(spark, f"{tmp_path}/landed", f"{tmp_path}/registers")
    assert read_register(spark, registers, "lab_samples").count() == 3
    latest = refresh.CURRENT_TABLES["lab_current"](spark, registers)
    corrected = refresh.HISTORY_TABLES["lab_result_corrections"](spark, registers)
    for table in (latest, corrected):
        assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.sample_id, r.result) for r in latest.collect()) == [(1, "positive"), (2, "negative")]
    assert [(r.sample_id, r.messages, r.first_result) for r in corrected.collect()] == [(1, 2, "negative")]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_ingest_counts_and_quarantine(spark, data_dir, sf, tmp_path):
    import pandas as pd
    root = f"{data_dir}/{sf}"
    paths = lab.ingest(read_register(spark, root, "lab_samples"), str(tmp_path / "ingest"))
    raw = pd.read_parquet(f"{root}/lab_samples.parquet")
    messages = len(raw[["sample_id", "received_at"]].drop_duplicates())
    samples = raw["sample_id"].nunique()
    current = spark.read.parquet(paths["current"])
    invalid = current.where(~F.col("is_valid"))
    counts = spark.read.parquet(paths["counts"]).first()
    assert (counts.rows_read, counts.repeated, counts.superseded) == (
        len(raw), len(raw) - messages, messages - samples)
    assert counts.quarantined == invalid.count() == \
        spark.read.parquet(paths["quarantine"]).count()
    assert current.count() == samples
    reasons = {r.reason for r in spark.read.parquet(paths["quarantine"]).select("reason")
               .distinct().collect()}
    assert reasons and all(r for r in reasons)
