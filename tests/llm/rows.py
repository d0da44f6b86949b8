"""Small tables that the tests build, with odd rows: NULLs, empty and long
texts, repeated rows, columns whose names the operators use themselves."""

DOCS = "doc_id long, text string, lang string, hash string, id long, kept boolean"


def docs_frame(spark, rows):
    """Documents from (doc_id, text) pairs, with extra columns of clashing names."""
    return spark.createDataFrame([(i, t, None, "x", 7, None) for i, t in rows], DOCS)
