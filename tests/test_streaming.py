"""Streams over landed files give the batch results, whatever the split into
files, the arrival order and stops and restarts."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sitrep.plans import  lab
from sitrep.streaming import jobs
from sitrep.streaming.upsert import _create, read_current, run_to_end, upsert
from tests.helpers import spark_rows


def _land_in_parts(src: str, folder: str, parts: int, seed: int = 7) -> list[str]:
    """Shuffle the register's rows and write them as ``parts`` files, newest
    messages not necessarily last (late arrivals)."""
    table = pq.read_table(src)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(pa.array(order))
    os.makedirs(folder, exist_ok=True)
    names = []
    size = -(-table.num_rows // parts)
    for i in range(parts):
        name = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def _staged(tmp_path, data_dir, name, parts=3):
    """Land the first files, leave the rest in a holding folder."""
    landing, holding = tmp_path / "landing", tmp_path / "holding"
    files = _land_in_parts(f"{data_dir}/odd/{name}.parquet", str(holding), parts)
    os.makedirs(landing, exist_ok=True)
    return str(landing), files


def _land(files, landing):
    for f in files:
        os.replace(f, os.path.join(landing, os.path.basename(f)))


@pytest.mark.parametrize("register,start,read,batch", [
    ("lab_samples", jobs.lab_stream, jobs.lab_current,
     lambda s, r: lab.lab_samples_ingest(s, r)),
])
def test_stream_with_restart_equals_batch(spark, data_dir, tmp_path, register, start, read, batch):
    landing, files = _staged(tmp_path, data_dir, register)
    paths = jobs.StreamPaths(str(tmp_path / "store"))
    _land(files[:2], landing)
    run_to_end(start(spark, landing, paths, max_files_per_trigger=1))
    # stop, more files land, restart from the saved progress
    _land(files[2:], landing)
    run_to_end(start(spark, landing, paths, max_files_per_trigger=1))
    _, got = spark_rows(read(spark, paths))
    _, want = spark_rows(batch(spark, f"{data_dir}/odd"))
    assert got == want


def test_lab_daily_counts_follow_corrections(spark, data_dir, tmp_path):
    landing, files = _staged(tmp_path, data_dir, "lab_samples", parts=4)
    paths = jobs.StreamPaths(str(tmp_path / "store"))
    _land(files, landing)
    run_to_end(jobs.lab_stream(spark, landing, paths, max_files_per_trigger=1))
    # a rerun over the same landed files changes nothing
    run_to_end(jobs.lab_stream(spark, landing, paths, max_files_per_trigger=1))
    _, got = spark_rows(jobs.lab_daily(spark, paths))
    grid = lab.lab_camp_day_grid(spark, f"{data_dir}/odd")
    from pyspark.sql import functions as F
    want_df = grid.where(F.col("tests") > 0).select(
        "camp", "date", "tests", "positives",
        (F.col("positives") / F.col("tests")).alias("positivity"))
    _, want = spark_rows(want_df)
    assert got == want


def test_a_batch_reads_and_writes_only_its_buckets(spark, tmp_path):
    target, schema = str(tmp_path / "table"), "k long, at int, v string"
    rows = lambda *r: spark.createDataFrame(r, schema)
    assert _create(spark, target, rows().schema, 16) == 16 and read_current(spark, target).count() == 0
    upsert(rows(*[(k, 1, "first") for k in range(500)]), 0, ["k"], ["at"], target, 16)
    seen = []
    late = rows((7, 0, "late"), (8, 2, "newer"), (8, 2, "newer"), (None, 1, "no key"))
    for _ in range(2):  # the batch is replayed after a crash
        upsert(late, 1, ["k"], ["at"], target, 16, lambda now, before, n: seen.append(
            (sorted(map(tuple, now.collect()), key=str), sorted(map(tuple, before.collect())), len(before.inputFiles()))))
    written = {d for d in os.listdir(f"{target}/data/batch_id=1") if d.startswith("bucket=")}
    assert 1 < len(written) <= 3 and seen[0] == seen[1]
    assert seen[0][:2] == ([(7, 1, "first"), (8, 2, "newer"), (None, 1, "no key")], [(7, 1, "first"), (8, 1, "first")])
    assert seen[0][2] < len(read_current(spark, target).inputFiles()) / 2
    now = {r.k: r.v for r in read_current(spark, target).collect()}
    assert len(now) == 501 and now[8] == "newer" and now[7] == "first" and now[None] == "no key"
    # A batch that came to an end too early is not published yet.
    assert {r.k: r.v for r in read_current(spark, target, before_batch=1).collect()}[8] == "first"
    assert _create(spark, target, rows().schema, 99) == 16
