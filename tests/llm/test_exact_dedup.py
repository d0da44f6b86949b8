import hashlib

import duckdb
import pytest

from sitrep.llm.exact_dedup import (EXACT_COPIES_SQL, drop_exact_copies, exact_copies)
from tests.llm.rows import docs_frame

ROWS = [(1, "Same text"), (2, "SAME TEXT"), (3, "same text "), (4, None), (5, ""), (6, "É"), (7, "é"),
        (8, "x" * 300_000), (9, "X" * 300_000), (10, "alone"), (10, "alone"), (None, "alone"), (None, "No id")]


def brute(rows, pick):
    groups = {}
    for i, t in rows:
        groups.setdefault("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""), []).append(i)
    out = []
    for text, ids in groups.items():
        keep = pick([i for i in ids if i is not None], default=None)
        out += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str)


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_groups_equal_brute_force(spark, keep, pick):
    found = exact_copies(docs_frame(spark, ROWS), keep=keep).collect()
    assert sorted(map(tuple, found), key=str) == brute(ROWS, pick)


def test_one_row_stays_with_all_its_columns(spark):
    docs = docs_frame(spark, ROWS)
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text[:9] if r.text else r.text) for r in left.collect() if r.doc_id) == [
        (1, "Same text"), (3, "same text"), (4, None), (6, "É"), (7, "é"), (8, "x" * 9), (10, "alone")]
    assert left.where("doc_id IS NULL").count() == 1


def test_empty_table(spark):
    assert exact_copies(docs_frame(spark, [])).count() == 0
    assert drop_exact_copies(docs_frame(spark, [])).count() == 0


def test_equals_sql(spark, data_dir):
    path = f"{data_dir}/sf0.01/documents.parquet"
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
        wanted = db.execute(EXACT_COPIES_SQL).fetchall()
    found = exact_copies(spark.read.parquet(path), keep="largest").collect()
    assert sorted(map(tuple, found)) == sorted(wanted)
