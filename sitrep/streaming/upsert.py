"""Keyed upsert of a stream into a current table kept in hash buckets.

The table has one row per key, dealt into a fixed number of buckets by a hash
of the key.  A micro-batch reads the buckets its keys fall into, keeps the
newest row of each key and writes these buckets anew, as their version of this
batch; all other buckets are neither read nor written.  A small log says which
batch wrote which buckets, so a reader finds the last version of each.

Versions are never changed in place: a replayed batch starts from the versions
before it and writes its own again, and readers see a batch whole or not at all.
The stream itself keeps no state but its progress.

    <target>/data/batch_id=<n>/bucket=<b>    rows of a bucket after batch n
    <target>/versions/batch_id=<n>           the buckets that batch n wrote
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sitrep.operators import latest_per_key

BATCH_COLUMN = "batch_id"
BUCKETS = 64


def stream_register(spark: SparkSession, folder: str, schema: StructType,
                    file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed Parquet files of a register as a stream, with a declared schema.
    ``file_glob`` limits the files picked up in the folder."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _create(spark: SparkSession, target: str, schema: StructType, buckets: int) -> int:
    """Start an empty table unless there is one; returns its number of buckets,
    which holds for good."""
    first = f"{BATCH_COLUMN}=-1"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{target}/data/{first}/bucket=0")
    spark.createDataFrame([(0, buckets)], "bucket int, buckets int").write.mode("ignore").parquet(f"{target}/versions/{first}")
    return spark.read.parquet(f"{target}/versions/{first}").first()["buckets"]


def read_current(spark: SparkSession, target: str, buckets: Sequence[int] | None = None,
                 before_batch: int | None = None) -> DataFrame:
    """The current table, or only some of its buckets, or as it was before a
    batch.  Only the last version of each bucket is read."""
    log = spark.read.schema(f"bucket int, buckets int, {BATCH_COLUMN} bigint").parquet(f"{target}/versions")
    if before_batch is not None:
        log = log.where(F.col(BATCH_COLUMN) < before_batch)
    last = {r.bucket: r.version for r in log.groupBy("bucket").agg(F.max(BATCH_COLUMN).alias("version")).collect()}
    wanted = last if buckets is None else last.keys() & set(buckets)
    schema = spark.read.parquet(f"{target}/data/{BATCH_COLUMN}=-1/bucket=0").schema
    paths = [f"{target}/data/{BATCH_COLUMN}={last[b]}/bucket={b}" for b in sorted(wanted)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert(batch: DataFrame, batch_id: int, keys: Sequence[str], order: Sequence[str], target: str, buckets: int,
           on_batch: Callable[[DataFrame, DataFrame, int], None] | None = None) -> None:
    """Merge the rows of one batch into the table."""
    spark, keys = batch.sparkSession, list(keys)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")
    incoming = latest_per_key(batch, keys, order).persist()  # several actions read it
    touched = [r.bucket for r in incoming.select(bucket).distinct().collect()]  # at most one row a bucket
    before = read_current(spark, target, touched, batch_id)
    merged = latest_per_key(before.unionByName(incoming), keys, order).select("*", bucket)
    path = f"{target}/data/{BATCH_COLUMN}={batch_id}"
    # Spark merges small buckets into one task and splits large ones.
    merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
    if on_batch is not None and touched:
        ids = incoming.select(*[F.col(k).alias(f"_{k}") for k in keys])

        def same(rows: DataFrame) -> DataFrame:
            return rows.join(ids, [rows[k].eqNullSafe(ids[f"_{k}"]) for k in keys], "left_semi")
        on_batch(same(spark.read.schema(merged.schema).parquet(path).drop("bucket")), same(before), batch_id)
    (spark.createDataFrame([(b, buckets) for b in touched], "bucket int, buckets int").coalesce(1)
     .write.mode("overwrite").parquet(f"{target}/versions/{BATCH_COLUMN}={batch_id}"))
    incoming.unpersist()


def start_upsert(source: DataFrame, keys: Sequence[str], order: Sequence[str], target: str,
                 checkpoint: str,
                 on_batch: Callable[[DataFrame, DataFrame, int], None] | None = None,
                 available_now: bool = True, processing_time: str | None = None,
                 query_name: str | None = None, buckets: int = BUCKETS) -> StreamingQuery:
    """Start the upsert stream.  ``on_batch(now, before, batch_id)`` runs before a
    batch is published, with the rows of its keys after and before it (for
    derived tables).  Choose ``buckets`` so that one holds some 100 MB in the
    end; a table keeps the number it was started with."""
    buckets = _create(source.sparkSession, target, source.schema, buckets)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id, keys, order, target, buckets, on_batch)

    writer = source.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now stream has processed all landed input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
