import json

from sitrep.sources.landing import land_document_pages, read_landed_documents


def pages(spark, *ids_of_page):
    return spark.createDataFrame([(n, json.dumps([{"id": i, "visual_id": f"C-{i}"} for i in ids]))
                                  for n, ids in enumerate(ids_of_page)], "page long, payload string")


def test_a_pull_landed_again_replaces_only_itself(spark, tmp_path):
    folder = str(tmp_path / "raw")
    land_document_pages(pages(spark, ["a", "b"], ["c"], []), folder, "2021-05-03")
    land_document_pages(pages(spark, ["d"]), folder, "2021-05-04")
    land_document_pages(pages(spark, ["a"], ["e"]), folder, "2021-05-03")
    found = read_landed_documents(spark, folder).select("id", "visual_id").collect()
    assert sorted(map(tuple, found)) == [("a", "C-a"), ("d", "C-d"), ("e", "C-e")]


def test_files_do_not_grow_with_pages(spark, tmp_path):
    many = pages(spark, *[[f"{n}"] for n in range(200)]).coalesce(2)
    land_document_pages(many, str(tmp_path / "raw"), "one")
    assert len(list(tmp_path.rglob("*.json"))) <= 2
    assert read_landed_documents(spark, str(tmp_path / "raw")).count() == 200
