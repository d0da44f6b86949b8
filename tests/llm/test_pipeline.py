import corpus_pipeline
from tests.llm.rows import docs_frame


def test_stages_keep_clean_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    good = corpus_pipeline.keep_good_quality(spark, docs, root)
    assert good.columns == docs.columns
    kept = good.join(labels, "doc_id").groupBy("quality").count().collect()
    assert {r.quality: r["count"] for r in kept}.get(0, 0) <= 1
    assert {r.quality: r["count"] for r in kept}[1] >= 0.99 * labels.where("quality = 1").count()
    found = corpus_pipeline.run(spark, root)
    assert 0.5 * docs.count() < found.count() < docs.count()
    assert found.where("NOT lossless").count() == 0


def test_columns_and_odd_rows_pass_through(spark, data_dir):
    docs = docs_frame(spark, [(1, "a clean text"), (2, None), (None, "x"), (1, "a clean text")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{data_dir}/sf0.001").columns == docs.columns
        assert stage(spark, docs.limit(0), f"{data_dir}/sf0.001").count() == 0


def test_a_poor_text_takes_no_other_text_with_it(spark, data_dir):
    """A clean and a poor document without an id, and two under one id."""
    root = f"{data_dir}/sf0.01"
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    texts = {q: [r.text for r in docs.join(labels.where(f"quality = {q}"), "doc_id").orderBy("doc_id").limit(2).collect()] for q in (0, 1)}
    rows = docs.limit(1).drop("doc_id", "text").crossJoin(spark.createDataFrame(
        [(i, texts[q][k]) for k, i in enumerate((None, -1)) for q in (0, 1)], "doc_id long, text string")).select(docs.columns)
    kept = corpus_pipeline.keep_good_quality(spark, docs.unionByName(rows), root).where("doc_id IS NULL OR doc_id = -1").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, texts[1][0]), (-1, texts[1][1])}
