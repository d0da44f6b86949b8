"""Exact de-duplication: group by a 128-bit content hash, compare the texts'
bytes inside each group, keep one stable id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.llm.common import lower_ascii, read_table


def _hash128(normal: Column) -> Column:
    return F.unhex(F.md5(normal))


def _groups(docs: DataFrame, id_col: str, text_col: str, keep: str) -> DataFrame:
    """One row for each distinct normalised text.

    The text stands beside its hash among the grouping keys: Spark compares the
    bytes of keys with equal hashes, so texts that merely collide stay apart.
    Copies are merged before the shuffle, so a text that a third of all rows
    repeat reaches its task as one row from each map task."""
    pick = {"smallest": F.min, "largest": F.max}[keep]
    normal = lower_ascii(F.col(text_col))
    return (docs.select(F.col(id_col).alias("id"), normal.alias("normal"))
            .groupBy(_hash128(F.col("normal")).alias("hash"), "normal")
            .agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .select("hash", F.sha2("normal", 256).alias("text_sha256"), "keep_id", "group_size"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """What becomes of each document: its id, ``keep_id`` (the id that stays of
    its group), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are the same bytes after lower-casing A-Z.  NULL
    counts as the empty text.  NULL ids lose to any other id.  A repeated row
    (same id, same text) counts in ``group_size`` and gets its own, equal row.
    Other columns of ``docs`` are not read.  An empty table gives none."""
    normal = lower_ascii(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), normal.alias("normal")).select(
        "id", _hash128(F.col("normal")).alias("hash"), F.sha2("normal", 256).alias("text_sha256"))
    return (rows.join(_groups(docs, id_col, text_col, keep), ["hash", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "smallest") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns as
    they were; of repeated rows with the id that stays, one remains."""
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col(f"row.{id_col}").alias("keep_id"),
        _hash128(lower_ascii(F.col(f"row.{text_col}"))).alias("hash"))
    stays = _groups(docs, id_col, text_col, keep).select("keep_id", F.col("hash").alias("group"))
    return (rows.join(stays.withColumnRenamed("keep_id", "stay"),
                      F.col("keep_id").eqNullSafe(F.col("stay")) & (F.col("hash") == F.col("group")),
                      "left_semi")
            .dropDuplicates(["keep_id", "hash"]).select("row.*"))


#: What exact_copies returns with keep="largest", for databases with SQL.
EXACT_COPIES_SQL = """
WITH rows AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS normal
  FROM documents)
SELECT doc_id, max(doc_id) OVER (PARTITION BY normal) AS keep_id,
       count(*) OVER (PARTITION BY normal) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY normal) AS kept,
       sha256(normal) AS text_sha256
FROM rows
"""


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Copies among all documents; the largest doc_id of equal texts stays."""
    return exact_copies(read_table(spark, root, "documents"), keep="largest")
