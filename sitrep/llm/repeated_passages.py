"""Long passages that stand in a corpus more than once.

A run-length index finds them: the Burrows-Wheeler transform of repetitive text
has few runs, and what can match for longest starts at their ends.  Only these
places are sampled; going through the text once gives the matching statistics of
all others.

No index could hold the whole corpus, so passages meet by content.  Of every
window as long as a match, the word with the smallest hash is its anchor.  Equal
windows have equal anchors; so each index gets all surroundings of its anchors.
Surroundings that stand more than once as a whole are repeated passages already,
and anchors with only one kind of surroundings need no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitrep.llm.common import bounded_broadcast, mix, read_table, text_bytes
from sitrep.operators.latest import materialize

_WORD = 64             # bytes of an anchor at most, a power of two; short ones meet by chance
_BLOCK = 1 << 20       # bytes worked off at once
_INDEX = 2_000_000     # bytes of an index, roughly
_SURROUNDINGS = 8_000  # of one anchor in an index
_FEW = 4_000_000       # documents whose hashes every executor can hold
_PLACES = "array<struct<start: bigint, end: bigint>>"


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the anchors of a text's windows, in order, and the first and
    (exclusive) last window of each."""
    found, word = [], min(_WORD, max(8, 1 << (length // 3).bit_length() - 1))
    for at in range(0, len(text) - length + 1, _BLOCK):
        raw = np.frombuffer(text, np.uint8, min(len(text) - at, _BLOCK + length - 1), at)
        eight = np.lib.stride_tricks.sliding_window_view(raw, 8).copy().view(np.uint64).ravel()
        words, width = mix(eight), 8
        while width < word:
            words = mix(words[:-width] + mix(words[width:]))
            width *= 2
        # The smallest of each ``wide`` neighbours: from minima up to and from the borders of blocks as wide.
        wide, windows = length - word + 1, len(raw) - length + 1
        places = np.uint64((1 << 21) - 1)
        ranked = np.concatenate([words & ~places | np.arange(len(words), dtype=np.uint64),
                                 np.full(-len(words) % wide, ~np.uint64(0))]).reshape(-1, wide)
        after = np.minimum.accumulate(ranked[:, ::-1], 1)[:, ::-1].ravel()
        before = np.minimum.accumulate(ranked, 1).ravel()
        best = (np.minimum(after[:windows], before[wide - 1:wide - 1 + windows]) & places).astype(np.int64)
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(best)) + 1, [windows]])
        found.append((words[best[cuts[:-1]]], cuts[:-1] + at, cuts[1:] + at))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))


class RunLengthIndex:
    """The run-compressed Burrows-Wheeler transform of short texts, with the
    places at the ends of its runs.  ``starts`` and ``ends`` are the texts' places."""

    def __init__(self, texts: list[bytes]):
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1) - 1
        self.end_of = np.repeat(self.ends, sizes + 1).astype(np.int32)
        self.starts = self.ends - sizes
        joined = b"\xff".join([*texts, b"\xff" * 8])  # stands in no UTF-8 text
        n = self.size = int(self.ends[-1]) + 1
        self.eight = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), 8)[:n].copy().view(">u8").ravel().astype(np.uint64)
        order, self.ranks = self._sort(int(sizes.max()))
        before = np.frombuffer(joined, np.uint8)[order - 1]
        last = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 255))
        self.samples = order[last], order[last + 1]

    def _sort(self, longest: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Suffixes in order, and their ranks by the first 8, 16, 32, ... bytes;
        only those still equal to others are sorted again."""
        n, width, ranks = self.size, 8, []
        order = np.argsort(self.eight).astype(np.int32)
        key, open_, rank = self.eight[order], np.arange(n, dtype=np.int32), np.full(n + 1, -1, np.int32)
        while True:
            new = np.concatenate([[True], key[1:] != key[:-1]])
            rank[order[open_]] = np.maximum.accumulate(np.where(new, open_, 0))
            ranks.append(rank.copy())
            equal = ~(new & np.append(new[1:], True))
            open_ = open_[equal]
            if width > longest or not len(open_):
                return order, ranks
            places = order[open_]
            key = rank[places].astype(np.int64) << 32 | rank[np.minimum(places + width, n)] + 1
            by = np.argsort(key)
            order[open_], key = places[by], key[by]
            width *= 2

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` have in common before their texts end."""
        most = np.minimum(self.end_of[a] - a, self.end_of[b] - b)
        same = np.zeros(len(a), np.int32)
        for k in reversed(range(len(self.ranks))):
            x, y = np.minimum(a + same, self.size), np.minimum(b + same, self.size)
            same += (self.ranks[k][x] == self.ranks[k][y]) * np.int32(8 << k)
        x, y = (self.eight[np.minimum(p + same, self.size - 1)] for p in (a, b))
        for k in range(1, 8):
            same += x >> np.uint64(64 - 8 * k) == y >> np.uint64(64 - 8 * k)
        return np.minimum(same, most)

    def matching_statistics(self, repeated: np.ndarray) -> np.ndarray:
        """For each place, how long what starts there matches another place;
        all of a text does if it is ``repeated``."""
        a, b = self.samples
        reach = np.zeros(self.size, np.int64)
        common = self._common(a, b)
        for place in (a, b):
            np.maximum.at(reach, place, common)
        reach[self.starts[repeated]] = (self.ends - self.starts)[repeated]
        at = np.arange(self.size)
        return np.maximum.accumulate(at + reach) - at


def long_matches(texts: list[bytes], repeated: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """For each text the stretches covered by strings of ``length`` bytes that
    start at another place, too."""
    index = RunLengthIndex(texts)
    match = index.matching_statistics(repeated)
    at = np.flatnonzero(match >= length)
    borders = np.bincount(at, minlength=index.size + 1) - np.bincount(at + match[at], minlength=index.size + 1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(borders) > 0, [0]])))
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    for start, end, k in zip(edges[::2].tolist(), edges[1::2].tolist(), np.searchsorted(index.ends, edges[::2]).tolist()):
        found[k].append((start - int(index.starts[k]), end - int(index.starts[k])))
    return found


def _anchors(rows: DataFrame, length: int) -> DataFrame:
    """``doc``, ``start`` (of its surroundings), ``size``, ``anchor``, ``around``
    (a hash of the surroundings) and ``again``, if the document has them more than
    once.  Only the first of these is a row; the others are merged where they
    overlap, under an anchor of their own, so a text of one repeated line has few rows."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                keys, start, last = anchors(text, length)
                end = last + length - 1
                around = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(start.tolist(), end.tolist())], np.uint64)
                _, first, kind, count = np.unique(around, return_index=True, return_inverse=True, return_counts=True)
                later = first[kind] != np.arange(len(kind))
                a, b = start[later], end[later]
                new = np.concatenate([[True], a[1:] > b[:-1]])[:len(a)]
                a, b = a[new], b[np.append(new[1:], True)[:len(b)]]
                own = mix(a.astype(np.uint64) + np.uint64(doc % (1 << 64)))
                start, end = np.concatenate([start[~later], a]), np.concatenate([end[~later], b])
                keys, around = np.concatenate([keys[~later], own]), np.concatenate([around[~later], own])
                again = np.concatenate([(count[kind] > 1)[~later], np.full(len(a), True)])
                for k in range(0, len(keys), 100_000):
                    part = slice(k, k + 100_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(keys[part]), doc)), pa.array(start[part]), pa.array((end - start)[part]),
                         pa.array(keys[part].view(np.int64)), pa.array(around[part].view(np.int64)), pa.array(again[part])],
                        names=["doc", "start", "size", "anchor", "around", "again"])

    return rows.mapInArrow(find, "doc long, start long, size long, anchor long, around long, again boolean")


def _compared(found: DataFrame) -> DataFrame:
    """Surroundings that may share a passage with others: ``repeated`` if all of
    them stands elsewhere, ``first`` of its copies or not, and ``kinds``, how many
    different surroundings the anchor has.  The rows are shuffled once."""
    copies = Window.partitionBy("anchor", "around").orderBy("doc", "start")
    kinds = F.count_if("first").over(Window.partitionBy("anchor"))
    return (found.repartition("anchor")
            .withColumn("first", F.lag("size").over(copies).isNull())
            .withColumn("repeated", F.col("again") | ~F.col("first") | F.lead("size").over(copies).isNotNull())
            .withColumn("kinds", kinds).where("repeated OR kinds > 1").drop("around", "again"))


def _cut(rows: DataFrame, length: int) -> DataFrame:
    """The chosen surroundings of each text: their bytes, or hashes of their windows where an anchor has too many."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, wanted in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), batch.column(2)):
                wanted = wanted.as_py()
                for k in range(0, len(wanted), 1000):
                    part = wanted[k:k + 1000]
                    texts = [text[w["start"]:w["start"] + w["size"]] for w in part]
                    windows = [[xxhash.xxh3_64_intdigest(t[i:i + length]) - (1 << 63) for i in range(len(t) - length + 1)] if w["many"] else None
                               for w, t in zip(part, texts)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc] * len(part), pa.int64()), pa.array([w["start"] for w in part], pa.int64()),
                         pa.array([w["anchor"] for w in part], pa.int64()), pa.array([w["repeated"] for w in part], pa.bool_()),
                         pa.array([None if w["many"] else t for w, t in zip(part, texts)], pa.binary()), pa.array(windows, pa.list_(pa.int64()))],
                        names=["doc", "start", "anchor", "repeated", "text", "windows"])

    return rows.mapInArrow(cut, "doc long, start long, anchor long, repeated boolean, text binary, windows array<long>")


def _indexed(pieces: DataFrame, indexes: int, length: int) -> DataFrame:
    """``doc``, ``start`` and ``end`` of what surroundings that stand only once share with others."""
    def match(table: pa.Table) -> pa.Table:
        repeated = table["repeated"].to_numpy()
        found = long_matches(table["text"].to_pylist(), repeated, length)
        places = [(doc, start + a, start + b) for doc, start, known, f in zip(table["doc"].to_pylist(), table["start"].to_pylist(), repeated, found)
                  if not known for a, b in f]
        return pa.table([pa.array([p[k] for p in places], pa.int64()) for k in range(3)], names=["doc", "start", "end"])

    return (pieces.where("text IS NOT NULL").select("doc", "start", "repeated", "text", F.pmod("anchor", F.lit(indexes)).alias("index"))
            .groupBy("index").applyInArrow(match, "doc long, start long, end long"))


def _by_hash(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with more surroundings than an index takes: their windows are counted by hash."""
    windows = pieces.where("windows IS NOT NULL").select("doc", "start", "anchor", "repeated", F.posexplode("windows").alias("at", "window"))
    again = (windows.groupBy("anchor", "window").agg(F.count("*").alias("c"), F.max("repeated").alias("r"))
             .where("c > 1 OR r").select("anchor", "window"))
    # Neighbours differ from their number by the same, and make one place.
    number = F.row_number().over(Window.partitionBy("doc", "start", "anchor").orderBy("at"))
    return (windows.where("NOT repeated").join(again, ["anchor", "window"]).withColumn("from", F.col("at") - number)
            .groupBy("doc", "start", "anchor", "from").agg(F.min("at").alias("a"), F.max("at").alias("b"))
            .select("doc", (F.col("start") + F.col("a")).alias("start"), (F.col("start") + F.col("b") + length).alias("end")))


def _merged(spans: DataFrame) -> DataFrame:
    """``doc`` and its ``spans`` in order, those that overlap or touch as one."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            start, end = (x.to_numpy() for x in lists.flatten().flatten())
            # Each document's places lie behind those of the one before it.
            wide = int(end.max(initial=0)) + 1
            shift = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()) * wide
            by = np.argsort(start + shift)
            start, reach = (start + shift)[by], np.maximum.accumulate((end + shift)[by])
            first = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]])[:len(start)])
            start, end = start[first], reach[np.append(first[1:], len(reach))[:len(first)] - 1]
            places = pa.StructArray.from_arrays([pa.array(start % wide), pa.array(end - start + start % wide)], ["start", "end"])
            offsets = np.searchsorted(start, np.arange(len(lists) + 1) * wide)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), places)], names=["doc", "spans"])

    return spans.mapInArrow(merge, f"doc long, spans {_PLACES}")


def drop_repeated_passages(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the bytes covered by a string of ``length`` bytes
    that also starts anywhere else: id, ``n_bytes``, ``removed`` (stretches of
    bytes, start to end) and ``kept``, the other bytes (a character may be cut).

    All occurrences count and go, the first one too; overlapping ones count, and
    strings are judged on the text as it is given.  Matches don't reach over
    documents.  NULL texts count as empty.  Rows with NULL ids are documents like
    any, and so are repeated rows, whose texts go if long enough.  Other columns
    are not read."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    doc = F.xxhash64(F.col("id").cast("string"), "text").alias("doc")
    found = materialize(_compared(_anchors(rows.where(F.octet_length("text") >= length).select(doc, "text"), length)), "surroundings")
    shared = found.where("first AND kinds > 1")
    wanted = materialize(shared.groupBy("doc").agg(F.collect_list(F.struct("start", "size", "anchor", "repeated", (F.col("kinds") > _SURROUNDINGS).alias("many")))
                                                   .alias("wanted")), "wanted")
    # Only texts with such surroundings are moved.
    texts = rows.select(doc, "text").join(bounded_broadcast(wanted.select("doc"), _FEW), "doc", "semi").dropDuplicates(["doc"])
    pieces = materialize(_cut(texts.join(wanted, "doc").select("doc", "text", "wanted"), length), "pieces")
    indexes = 1 + (shared.agg(F.sum("size")).first()[0] or 0) // _INDEX
    whole = found.where("repeated").select("doc", "start", (F.col("start") + F.col("size")).alias("end"))
    spans = materialize(_merged(whole.union(_indexed(pieces, indexes, length)).union(_by_hash(pieces, length))
                                .groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))), "spans")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(text_bytes(batch.column(1)), batch.column(2)):
                spans = spans.as_py() or []
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
                removed.append(spans)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, text_bytes(batch.column(1))), pa.int64()),
                 pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "removed", "kept"])

    joined = rows.select("id", "text", doc).join(bounded_broadcast(spans, 200_000), "doc", "left").select("id", "text", "spans")
    kind = rows.schema["id"].dataType.simpleString()
    return joined.mapInArrow(drop, f"id {kind}, n_bytes long, removed {_PLACES}, kept binary").withColumnRenamed("id", id_col)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages of 200 bytes take from every document."""
    found = drop_repeated_passages(read_table(spark, root, "documents"))
    lost = F.expr("aggregate(removed, 0L, (n, r) -> n + r.end - r.start)")
    return found.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
