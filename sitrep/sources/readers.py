"""Readers of landed registers.

Registers are landed as Parquet (one file or folder per register), nested case
documents also as JSON lines, sheets as delimited text.  Readers always pass a
declared schema; filters and column choices made later reach the scan through
Catalyst (pushed filters, pruned read schema).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sitrep.operators.latest import materialize
from sitrep.sources.schemas import schema_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


#: A root that begins so names a database of the session's catalog, not a folder.
DATABASE = "database:"


def read_register(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed register by name, with its declared schema.

    ``root`` is the folder it lies in, or ``database:NAME`` for the tables of a
    database.  Only the catalog knows into which buckets a table's rows are
    dealt; grouping such a table by its record needs no shuffle."""
    if root.startswith(DATABASE):
        return spark.table(f"{root.removeprefix(DATABASE)}.{name}")
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def read_delimited(spark: SparkSession, path: str, schema: StructType | str,
                   header: bool = True, null_value: str = "NA",
                   skip_lines: int = 0, sep: str = ",") -> DataFrame:
    """Delimited text with a header.  ``skip_lines`` drops a preamble of that
    many lines before the header of each file (a title line above a sheet);
    values of such a sheet can't hold line breaks."""
    return _delimited(spark, path, schema, header, null_value, skip_lines, sep).drop("_file")


def _delimited(spark: SparkSession, path: str, schema: StructType | str, header: bool = True,
               null_value: str = "NA", skip_lines: int = 0, sep: str = ",") -> DataFrame:
    """The rows with ``_file``, the name of the file that each stands in."""
    options = {"sep": sep, "nullValue": null_value, "mode": "PERMISSIVE"}
    if not skip_lines:
        return (spark.read.schema(schema).options(header=header, **options).csv(path)
                .withColumn("_file", F.col("_metadata.file_name")))
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    lines = _lines_below(spark, path, skip_lines + bool(header)).where(F.trim("value") != "")
    return lines.select(F.from_csv("value", ddl, options).alias("row"), "_file").select("row.*", "_file")


def _lines_below(spark: SparkSession, path: str, skip: int) -> DataFrame:
    """Lines of text files without the first ``skip`` of each, with ``_file``, its name.

    The lines are numbered as they are read and written once; the least number
    in a file's first block is that of its first line."""
    lines = materialize(spark.read.text(path).select(
        "value", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_path").alias("_path"),
        (F.col("_metadata.file_block_start") == 0).alias("_top"), F.monotonically_increasing_id().alias("_number")), "lines")
    firsts = lines.where("_top").groupBy("_path").agg(F.min("_number").alias("_first"))
    below = ~F.col("_top") | (F.col("_number") >= F.col("_first") + skip)
    return lines.join(firsts, "_path").where(below).select("value", "_file")


def read_delimited_checked(spark: SparkSession, path: str, schema: StructType | str,
                           **options) -> tuple[DataFrame, DataFrame]:
    """Delimited text as (rows, bad lines).

    A line with too many or too few fields, or with a value that its column's
    type can't hold, is not a row with NULLs but a bad line: its whole text is
    kept as ``line``, with the ``file`` it stands in, for someone to mend.  The
    text is parsed once and written, so both frames tell of the same reading.
    ``options`` are those of ``read_delimited``."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsed = _delimited(spark, path, StructType([*fields, StructField("_corrupt_record", StringType())]), **options)
    written = materialize(parsed, "delimited")
    bad = F.col("_corrupt_record").isNotNull()
    return (written.where(~bad).select(*fields.names),
            written.where(bad).select(F.col("_file").alias("file"), F.col("_corrupt_record").alias("line")))


def read_documents_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Nested case documents landed as JSON (one document per line, or whole
    arrays with ``multi_line``), read with the declared document schema."""
    return (spark.read.schema(schema_of("case_documents"))
            .option("multiLine", multi_line).json(path))


def read_country_series(spark: SparkSession, root: str, iso: str) -> DataFrame:
    """One country's rows of the wide public national series; the equality
    filter on iso_code is pushed into the scan."""
    return read_register(spark, root, "national_series").where(F.col("iso_code") == iso)


def stack_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; columns one frame lacks are NULL."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out


def read_sheets(spark: SparkSession, path: str, years: Sequence[int] | None = None,
                year_col: str = "edition_year") -> DataFrame:
    """A register snapshot written partitioned by year (one folder per yearly
    edition, as ``write_snapshot(..., partition_by=[year_col])`` lays it out),
    optionally only some years.  The year filter prunes whole folders before
    any file is opened."""
    df = spark.read.option("basePath", path).parquet(path)
    if years is not None:
        df = df.where(F.col(year_col).isin([int(y) for y in years]))
    return df


def read_boundaries(spark: SparkSession, path: str, code_col: str,
                    recode: dict[str, str] | None = None,
                    drop_codes: Sequence[str] = ()) -> DataFrame:
    """Administrative boundaries from GeoJSON feature collections as a table:
    one row per feature with its properties as columns and the geometry kept
    as JSON text (for a map layer to draw).  ``recode`` renames area codes of
    ``code_col``; areas whose code is in ``drop_codes`` are left out."""
    raw = spark.read.option("multiLine", True).json(path)
    features = raw.select(F.explode("features").alias("f"))
    props = features.select("f.properties.*", F.to_json("f.geometry").alias("geometry"))
    code = F.col(code_col)
    if recode:
        lookup = F.create_map(*[F.lit(v) for pair in recode.items() for v in pair])
        code = F.coalesce(lookup[code], code)
    props = props.withColumn(code_col, code)
    if drop_codes:
        props = props.where(~F.coalesce(F.col(code_col).isin(list(drop_codes)), F.lit(False)))
    return props
