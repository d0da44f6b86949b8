import zlib

import numpy as np
import pytest

from sitrep.llm.sharding import permute, shuffled_shards
from tests.llm.rows import docs_frame


@pytest.mark.parametrize("n", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_onto_and_invertible(n):
    places = permute(np.arange(n), n, seed=5)
    assert sorted(places) == list(range(n))
    assert (permute(places, n, seed=5, invert=True) == np.arange(n)).all()


def test_seeds_differ():
    assert (permute(np.arange(1000), 1000, 1) != permute(np.arange(1000), 1000, 2)).mean() > 0.9


def test_shards_are_even_gapless_and_computable(spark):
    rows = [(i * 3, f"text é {i % 5}") for i in range(99)] + [(None, None), (6, ""), (6, ""), (6, None)]
    found = shuffled_shards(docs_frame(spark, rows).repartition(5), shards=8, seed=3).collect()
    assert len(found) == len(rows)
    counts = [sorted(r.slot for r in found if r.shard == s) for s in range(8)]
    assert max(map(len, counts)) - min(map(len, counts)) <= 1
    assert all(c == list(range(len(c))) for c in counts)
    places = permute(np.arange(len(rows)), len(rows), seed=3)
    number = sorted(i for i, _ in rows if i is not None).index(30) + 1  # NULL ids come first
    r = next(r for r in found if r.doc_id == 30)
    assert (r.shard, r.slot) == (places[number] % 8, places[number] // 8)
    assert (r.size, r.text_crc32) == (len("text é 0".encode()) + 1, zlib.crc32("text é 0".encode()))


def test_same_result_for_other_partitions(spark):
    docs = docs_frame(spark, [(i, str(i)) for i in range(200)])
    one, two = (sorted(map(tuple, shuffled_shards(docs.repartition(n)).collect())) for n in (2, 9))
    assert one == two


def test_empty_table(spark):
    assert shuffled_shards(docs_frame(spark, [])).count() == 0
