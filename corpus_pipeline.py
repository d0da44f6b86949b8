"""Cleaning pipeline of a training corpus.

Each stage takes (spark, docs, root) and returns what it keeps, with the
columns of ``docs``; it is written as Parquet and read again as the next
stage's ``docs``.  The last stage returns the encoded documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.llm.common import bounded_broadcast, read_table
from sitrep.llm.decontamination import drop_contaminated
from sitrep.llm.exact_dedup import drop_exact_copies
from sitrep.llm.near_dedup import drop_near_duplicates
from sitrep.llm.pieces import encode_pieces, model_path
from sitrep.llm.quality import quality_scores
from sitrep.operators.latest import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents whose chance of good quality is below 0.3."""
    scores = quality_scores(docs, read_table(spark, root, "labels"), F.lit(True))
    poor = materialize(scores.where("score < 0.3").select(F.col("doc_id").alias("_id"), F.col("doc_key").alias("_key")).distinct(), "poor")
    return docs.join(bounded_broadcast(poor, 500_000),
                     (F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_key")) & docs["doc_id"].eqNullSafe(F.col("_id")), "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Without documents that hold a benchmark item."""
    return drop_contaminated(docs, read_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(docs, model_path())


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in a row over the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"corpus/{name.replace(' ', '-')}")
    return docs
