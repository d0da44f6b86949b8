import random

from pyspark.sql import functions as F

from sitrep.llm.decontamination import RADIUS, _blocks, _cut, _near_blocks, benchmark_passages, drop_contaminated
from tests.llm.rows import docs_frame


def shingles(words, k=5):
    return [tuple(words[i:i + k]) for i in range(len(words) - k + 1)]


def brute(docs, items, similarity=0.8):
    """Best similarity of every window as long as the item."""
    out = {}
    for i, text in docs:
        words = (text or "").lower().split()
        for item, passage in items:
            want = shingles((passage or "").lower().split())
            size = len(want) + 4
            for at in range(max(1, len(words) - size + 1)) if want else ():
                got, left = shingles(words[at:at + size]), list(want)
                both = sum(s in left and (left.remove(s) or True) for s in got)
                if both >= similarity * (len(got) + len(want) - both):
                    out[i, item] = max(out.get((i, item), 0), round(both / (len(got) + len(want) - both), 6))
    return out


def rows():
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=3))
    text = lambda n: [word() for _ in range(n)]
    items = [(k, " ".join(text(rng.randint(16, 60)))) for k in range(12)]
    items += [(50, items[3][1]), (51, None), (52, ""), (53, "too short here"), (54, "ha " * 30)]
    docs = []
    for i in range(80):
        passage = items[i % 12][1].split()
        edits = i // 20
        if edits == 1:
            passage[len(passage) // 2] = "changed"
        elif edits == 2:
            passage = passage[2:] if i % 2 else passage[:5] + ["more"] + passage[5:]
        elif edits == 3:
            passage = passage[: len(passage) // 2]
        docs.append((i, " ".join([*text(rng.randint(0, 90)), *passage, *text(rng.randint(0, 90))]).title()))
    return [*docs, (100, None), (101, ""), (102, "ha " * 28), (103, "ha ha"), (104, items[0][1]), (105, "b " * 300)], items


def test_equals_brute_force(spark):
    docs, items = rows()
    found = benchmark_passages(docs_frame(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) > 40
    assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in found} == brute(docs, items)


def test_documents_with_items_go(spark):
    docs, items = rows()
    items = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, n_words string")
    frame = docs_frame(spark, [*docs, (None, docs[0][1]), (None, "clean"), (None, "clean"), (106, "b " * 50_000)])
    left = drop_contaminated(frame, items)
    assert left.columns == frame.columns
    gone = {i for i, _ in brute(docs, rows()[1])}
    assert sorted(r.doc_id for r in left.collect() if r.doc_id is not None) == sorted({i for i, _ in docs} - gone | {106})
    assert [r.text for r in left.where("doc_id IS NULL").collect()] == ["clean", "clean"]
    assert drop_contaminated(docs_frame(spark, docs[:3]), items.limit(0)).count() == 3
    assert benchmark_passages(docs_frame(spark, []), items).count() == 0


def test_repeated_passage_gives_few_windows(spark):
    """The windows that are compared don't grow with how often a text repeats a passage."""
    passage = " ".join(f"w{k}" for k in range(20))
    windows = lambda n: spark.createDataFrame([(1, i, 20) for i in range(20 * (n - 1))], "id long, start int, n_words int")
    for n in (300, 600):
        rows = spark.createDataFrame([(1, " ".join([passage] * n))], "id long, text string")
        key = rows.select(F.xxhash64("id", "text")).first()[0]
        found = _cut(rows, windows(n).withColumn("key", F.lit(key))).collect()
        assert sorted(r.start for r in found) == list(range(20))
        assert all(len(r.w) == 20 for r in found)


def test_blocks_find_all_within_the_radius(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(500):
        a, b = rng.getrandbits(64), 0
        for bit in rng.sample(range(64), RADIUS):
            b |= 1 << bit
        pairs.append(tuple(x - (1 << 64) if x >> 63 else x for x in (a, a ^ b)))
    df = spark.createDataFrame(pairs, "a long, b long")
    assert df.where(F.arrays_overlap(_blocks("a"), _near_blocks("b"))).count() == len(pairs)
