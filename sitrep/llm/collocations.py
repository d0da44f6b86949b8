"""Words that belong together: phrases that occur far more often than their
parts would by chance, found by best-first branch and bound.

Phrases grow word by word.  What a phrase's beginning was counted bounds the
score of everything that starts with it, so only the most promising beginnings
are grown (the frontier).  It is widened until, in every language, the last
phrase to report is settled: nothing outside the frontier can reach its score.

Each counting pass leaves out what earlier counts rule out.  Which words and
phrases are still open is told to the tasks as bit maps of a fixed size; a word
that shares its bit with another is counted for nothing, but counted right."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitrep.llm.common import bounded_broadcast, read_table, text_bytes
from sitrep.operators.latest import materialize

_BITS = 1 << 24       # of a bit map
_TOKENS = 1_000_000   # counted at once in a task, a single longer text aside
_WORDS = 250_000      # distinct ones, likewise
_PART = 50_000        # phrases handed on at once
_END = b"\xff"        # between pieces; stands in no UTF-8 text
#: Marks that end a piece become line ends, tabs become blanks.
_PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
_ONE = 1_000_000      # the score of words that never occur apart


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """One bit for each checksum of ``lang`` and ``phrase`` (its last 24 bits)."""
    place = F.crc32(F.concat_ws(" ", "lang", "phrase")) % _BITS
    parts = (phrases.select(place.alias("p")).groupBy(F.floor(F.col("p") / 32768).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("p") % 32768).alias("bits")).collect())  # 512 rows of 4 kB at most
    bits = np.zeros(_BITS // 8, np.uint8)
    for row in parts:
        bits[row.part * 4096:(row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def _known(bits: np.ndarray, lang: bytes, phrases: list[bytes]) -> np.ndarray:
    place = np.fromiter((crc32(lang + b" " + p) for p in phrases), np.int64, len(phrases)) % _BITS
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


class _Chunk:
    """Words of several texts of one language as numbers."""

    def __init__(self):
        self.numbers, self.texts, self.size = defaultdict(count(1).__next__, {_END: 0}), [], 0

    def add(self, text: bytes) -> None:
        words = text.lower().translate(_PIECES).replace(b"\n", b" \xff ").split()
        words.append(_END)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        self.size += len(words)

    def phrases(self, size: int, lang: bytes, open_: dict[str, np.ndarray]) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """The phrases of ``size`` words that are still open and how often they occur, part by part."""
        ids, words = np.concatenate(self.texts), list(self.numbers)
        if size == 1:
            times = np.bincount(ids, minlength=len(words))
            yield from ((words[k:k + _PART], times[k:k + _PART]) for k in range(1, len(words), _PART))
            return
        known = _known(open_["words"], lang, words)
        known[0] = False
        at = np.flatnonzero(known[ids[:-1]] & known[ids[1:]])
        pairs, place, times = np.unique(ids[at] * len(words) + ids[at + 1], return_inverse=True, return_counts=True)

        def names(k: int) -> list[bytes]:
            return [words[p // len(words)] + b" " + words[p % len(words)] for p in pairs[k:k + _PART].tolist()]
        if size == 2:
            yield from ((names(k), times[k:k + _PART]) for k in range(0, len(pairs), _PART))
            return
        frequent, grows, asks = flags = np.zeros((3, len(pairs)), bool)
        for k in range(0, len(pairs), _PART):
            part = names(k)
            for flag, bits in zip(flags, ("pairs", "prefixes", "suffixes")):
                flag[k:k + _PART] = _known(open_[bits], lang, part)
        near = np.flatnonzero(np.diff(at) == 1)  # pairs that overlap in a word
        a, b = place[near], place[near + 1]
        chosen = frequent[a] & frequent[b] & (grows[a] | asks[b])
        triples, times = np.unique(a[chosen] * len(words) + ids[at[near[chosen]] + 2], return_counts=True)
        for k in range(0, len(triples), _PART):
            first, last = np.divmod(triples[k:k + _PART], len(words))
            yield [b" ".join((words[p // len(words)], words[p % len(words)], words[z]))
                   for p, z in zip(pairs[first].tolist(), last.tolist())], times[k:k + _PART]


def _counts(texts: DataFrame, size: int, least: int = 1, **bit_maps: np.ndarray) -> DataFrame:
    """``lang``, ``phrase`` and ``a``, its occurrences, if at least ``least``."""
    open_ = texts.sparkSession.sparkContext.broadcast(bit_maps)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: dict[bytes, _Chunk] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, chunk in chunks.items():
                for names, times in chunk.phrases(size, lang, open_.value):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.decode()] * len(names), pa.string()), pa.array(names, pa.binary()).cast(pa.string()),
                         pa.array(times, pa.int64())], names=["lang", "phrase", "a"])
            chunks.clear()
        for batch in batches:
            for lang, text in zip(text_bytes(batch.column(0)), text_bytes(batch.column(1))):
                chunks.setdefault(lang, _Chunk()).add(text)
                if len(text) > 1 << 20 or len(chunks[lang].texts) % 64 == 0:
                    if (sum(c.size for c in chunks.values()) > _TOKENS
                            or sum(len(c.numbers) for c in chunks.values()) > _WORDS):
                        yield from flush()
        yield from flush()

    found = texts.mapInArrow(counted, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return materialize(found.where(F.col("a") >= least), f"phrases-{size}")


def _score(l: str, r: str) -> Column:
    """Exact: products of counts below 10^15 fit in 38 digits."""
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("a", l, r))
    return F.call_function("div", F.lit(_ONE).cast("decimal(7,0)") * (a * a), l * r)


def _words(first: int, last: int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, last - first + 1), " ")


def _joined(phrases: DataFrame, counts: DataFrame, part: Column, into: str) -> DataFrame:
    """With the count of a part of each phrase."""
    return (phrases.withColumn("_part", part)
            .join(counts.select("lang", F.col("phrase").alias("_part"), F.col("a").alias(into)), ["lang", "_part"]).drop("_part"))


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, within: int = 50, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two and three words in each language: ``lang``,
    ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of its
    parts), ``n`` (words of the language) and ``score``, 1,000,000 a² / (l r).

    A phrase is cut where that gives the lowest score, at the first of equal
    ones.  Phrases seen less than ``least`` times don't count, nor do those that
    stand inside a longer one at ``within`` % of their occurrences or more.
    Equal scores are ranked by ``a``, then by the phrase's bytes.

    A-Z count as a-z.  Phrases don't reach over ``.,;:!?`` or line ends.  A NULL
    language is ``und``; NULL and empty texts have no words.  Repeated rows count
    as often as they stand there.  Other columns are not read."""
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    words = _counts(texts, 1)
    sizes = materialize(words.groupBy("lang").agg(F.sum("a").alias("n")), "languages")
    ones = words.where(F.col("a") >= least)
    frequent = _bit_map(ones)
    counted = _counts(texts, 2, least, words=frequent)
    pairs = _joined(_joined(counted, ones, _words(1, 1), "l"), ones, _words(2, 2), "r").withColumn("score", _score("l", "r"))
    pairs = materialize(pairs.withColumn("bound", F.expr(f"{_ONE} * a div l")), "pairs")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"))
    ranks = pairs.groupBy("lang", "score").count().withColumn("count", F.sum("count").over(by_score))  # a row for each score at most
    widest = top
    while True:
        widest *= 4
        enough = ranks.where(F.col("count") >= widest).groupBy("lang").agg(F.max("score").alias("limit"))
        limits = materialize(sizes.join(enough, "lang", "left").select("lang", "n", F.coalesce("limit", F.lit(0)).alias("limit")), "limits")
        near = pairs.join(bounded_broadcast(limits, 10_000), "lang")
        triples = _counts(texts, 3, least, words=frequent, pairs=_bit_map(pairs), prefixes=_bit_map(near.where("bound >= limit")),
                          suffixes=_bit_map(near.where("score >= limit")))
        longer = (triples.select("lang", "a", F.explode(F.array(_words(1, 2), _words(2, 3))).alias("phrase"))
                  .groupBy("lang", "phrase").agg(F.max("a").alias("longest")))
        short = (near.where("score >= limit").join(longer, ["lang", "phrase"], "left")
                 .where(F.col("longest").isNull() | (100 * F.col("longest") < within * F.col("a"))))
        cuts = triples
        for part, counts, into in ((_words(1, 1), ones, "l1"), (_words(2, 3), counted, "r1"), (_words(1, 2), counted, "l2"), (_words(3, 3), ones, "r2")):
            cuts = _joined(cuts, counts, part, into)
        cut = F.least(*[F.struct(_score(f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
                        for k in (1, 2)])
        long = cuts.withColumn("cut", cut).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").join(bounded_broadcast(limits, 10_000), "lang")
        columns = ["lang", "phrase", "a", "l", "r", "n", "score"]
        found = materialize(short.select(columns).union(long.where("score >= limit").select(columns)), "collocations")
        open_ = limits.where("limit > 0").join(found.groupBy("lang").count(), "lang", "left")
        if open_.where(F.coalesce("count", F.lit(0)) < top).isEmpty():
            break
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), *columns[1:]))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The first 2,000 phrases of each language in all documents."""
    return collocations(read_table(spark, root, "documents"))
