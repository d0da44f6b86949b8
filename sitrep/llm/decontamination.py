"""Find benchmark items inside documents.

Windows as long as an item get a SimHash fingerprint; a multi-index over its
blocks finds every item within the Hamming radius, and the exact similarity of
weighted word shingles decides.  All of it is Spark SQL functions.

Only windows that share a shingle with an item are fingerprinted: others have a
similarity of 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.llm.common import bounded_broadcast, lower_ascii, read_table
from sitrep.operators.latest import materialize

#: Fingerprints are cut into eight blocks of eight bits.  Of two that differ in
#: fewer than 16 bits, one block at least differs in one bit or none.
_BLOCKS = 8
RADIUS = 2 * _BLOCKS - 1
#: Words of a text that one row holds when windows are cut out of it.
_CHUNK = 4096


def _words(text: Column) -> Column:
    """Hashes of the words, in order."""
    return F.transform(F.array_remove(F.split(lower_ascii(text), r"[ \t-\r]+"), ""), lambda w: F.xxhash64(w))


def _shingles(words: str, size: int) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(size))
    return F.expr(f"CASE WHEN size({words}) >= {size} THEN "
                  f"transform(sequence(0, size({words}) - {size}), i -> xxhash64({parts})) END")


def _fingerprint(words: str) -> Column:
    """64 bits, each the majority of that bit in the words' hashes."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (bits, b) ->
        bits | CASE WHEN 2 * aggregate({words}, 0, (n, x) -> n + int(shiftrightunsigned(x, b) & 1)) > size({words})
                    THEN shiftleft(1L, b) ELSE 0L END)""")


def _blocks(bits: str) -> Column:
    return F.expr(f"transform(sequence(0, {_BLOCKS - 1}), k -> int(256 * k + (shiftrightunsigned({bits}, 8 * k) & 255)))")


def _near_blocks(bits: str) -> Column:
    """The blocks, and each with any one of its bits turned."""
    turned = F.array(F.lit(0), *[F.lit(1 << b) for b in range(8)])
    return F.flatten(F.transform(_blocks(bits), lambda x: F.transform(turned, lambda t: x.bitwiseXOR(t))))


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity of two lists, an element's weight being its count."""
    both = F.expr(f"""aggregate(array_intersect({a}, {b}), 0, (n, x) ->
        n + least(size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))""")
    return both / (F.size(a) + F.size(b) - both)


def _cut(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """``w``, the word hashes of each window, with ``id``, ``doc_key``, ``start`` and
    ``n_words``; of equal windows of a text only the first.

    A text is split once and dealt into chunks that reach into the next one by
    the longest window; each chunk then gives the windows that start in it."""
    longest = windows.agg(F.coalesce(F.max("n_words"), F.lit(0))).first()[0]
    places = (windows.groupBy("id", "key", F.expr(f"int(start div {_CHUNK})").alias("chunk"))
              .agg(F.collect_list(F.struct("start", "n_words")).alias("places"))
              .select(F.col("id").alias("doc"), F.col("key").alias("doc_key"), F.col("chunk").alias("at"), "places"))
    texts = bounded_broadcast(places.select("doc", "doc_key").distinct(), 500_000)
    chunks = (rows.withColumn("key", F.xxhash64("id", "text"))
              .join(texts, (F.col("key") == F.col("doc_key")) & F.col("id").eqNullSafe(F.col("doc")), "left_semi")
              .select("id", "key", _words(F.col("text")).alias("all"))
              .select("id", "key", F.posexplode(F.expr(
                  f"transform(sequence(0, (size(all) - 1) div {_CHUNK}), c -> slice(all, int(c * {_CHUNK} + 1), {_CHUNK + longest}))"))
                      .alias("chunk", "part")))
    cut = (chunks.join(places, (F.col("key") == F.col("doc_key")) & (F.col("chunk") == F.col("at")) & F.col("id").eqNullSafe(F.col("doc")))
           .select("id", "doc_key", F.expr(
               f"inline(transform(places, p -> struct(p.start, p.n_words, slice(part, int(p.start - chunk * {_CHUNK} + 1), p.n_words) AS w)))")))
    return (cut.groupBy("id", "doc_key", "n_words", F.xxhash64("w").alias("content")).agg(F.min(F.struct("start", "w")).alias("first"))
            .select("id", "doc_key", "n_words", "first.*"))


def benchmark_passages(docs: DataFrame, items: DataFrame, words: int = 5, similarity: float = 0.8,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every item that stands in a document: the document's id, ``item_id``,
    ``start`` (word, from 0), ``n_words``, ``bits`` (that differ between the
    fingerprints) and ``similarity`` of the best window (of equal ones the first),
    and ``doc_key``.  Equal windows of a text are looked at once, so texts that
    repeat a passage over and over cost no more than others.

    A-Z count as a-z.  Items of fewer than ``words`` words are common phrases and
    are not searched for; so are NULL and empty ones.  Documents that are NULL or
    shorter hold none.  Items that repeat under another id are all reported;
    repeated documents are reported once.  Other columns are not read."""
    given = materialize(items.select("item_id", _words(F.col("text")).alias("w")).distinct()
                        .where(F.size("w") >= words).withColumn("s", _shingles("w", words))
                        .select("item_id", "s", F.size("w").alias("n_words"), _fingerprint("w").alias("bits")), "items")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key = F.xxhash64("id", "text").alias("key")
    anchors = given.select("n_words", F.posexplode("s").alias("at", "shingle")).distinct()
    # The outer form: for the plain one Spark would filter on the shingles below the split into words and so
    # split each text anew for every shingle.
    found = (rows.select("id", key, _words(F.col("text")).alias("w"))
             .select("id", "key", F.size("w").alias("size"), _shingles("w", words).alias("s"))
             .select("id", "key", "size", F.posexplode_outer("s").alias("pos", "shingle"))
             .join(bounded_broadcast(anchors, 1_000_000), "shingle"))
    start = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("at"), F.col("size") - F.col("n_words")))
    windows = materialize(found.select("id", "key", start.alias("start"), "n_words").distinct(), "windows")
    cut = materialize(_cut(rows, windows).withColumn("ws", _shingles("w", words)).withColumn("wbits", _fingerprint("w")).drop("w"),
                      "fingerprints")
    blocks = given.select("item_id", "n_words", "bits", F.explode(_near_blocks("bits")).alias("block"))
    bits = F.bit_count(F.col("bits").bitwiseXOR(F.col("wbits")))
    pairs = (cut.select("id", "doc_key", "start", "n_words", "wbits", F.explode(_blocks("wbits")).alias("block"))
             .join(bounded_broadcast(blocks, 1_000_000), ["n_words", "block"])
             .where(bits <= RADIUS).select("id", "doc_key", "start", "n_words", "item_id", bits.alias("bits")).distinct())
    best = F.max_by(F.struct("start", "n_words", "bits", "similarity"), F.struct("similarity", -F.col("start")))
    return (pairs.join(cut.select("doc_key", "start", "n_words", "ws").dropDuplicates(["doc_key", "start", "n_words"]),
                       ["doc_key", "start", "n_words"])
            .join(bounded_broadcast(given.select("item_id", F.col("n_words"), "s"), 100_000), ["item_id", "n_words"])
            .withColumn("similarity", _similarity("ws", "s")).where(F.col("similarity") >= similarity)
            .groupBy("id", "doc_key", "item_id").agg(best.alias("best"))
            .select(F.col("id").alias(id_col), "item_id", "best.*", "doc_key"))


def drop_contaminated(docs: DataFrame, items: DataFrame, words: int = 5, similarity: float = 0.8,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold an item, all columns as they were."""
    found = benchmark_passages(docs, items, words, similarity, id_col, text_col)
    keys = materialize(found.select(F.col(id_col).alias("_id"), F.col("doc_key").alias("_key")).distinct(), "contaminated")
    return docs.join(bounded_broadcast(keys, 500_000),
                     (F.xxhash64(docs[id_col], docs[text_col]) == F.col("_key")) & docs[id_col].eqNullSafe(F.col("_id")), "left_anti")


def document_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in all documents."""
    return benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("doc_key")
