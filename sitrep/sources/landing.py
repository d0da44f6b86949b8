"""Landing of API payloads.

The case-management service returns case documents page by page, each page a
JSON array of documents.  Landing writes the pages of one pull as JSON lines
into a sub-folder of the raw document folder, so the number of files follows
the amount of data and not the number of pages; landing a pull again replaces
only that pull.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sitrep.sources.readers import read_documents_json
from sitrep.sources.schemas import schema_of


def land_document_pages(pages: DataFrame, folder: str, pull: str) -> str:
    """Land the pages of one pull (a name such as its day), given as rows
    (page, payload) where payload is the JSON text of one page.  Documents
    that do not match the declared schema are kept as NULL fields rather than
    failing the page."""
    docs = pages.select("page", F.explode(F.from_json(
        "payload", ArrayType(schema_of("case_documents")))).alias("doc"))
    docs.select("page", "doc.*").write.mode("overwrite").json(f"{folder}/pull={pull}")
    return folder


def read_landed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All landed documents, with the declared schema."""
    return read_documents_json(spark, folder)
