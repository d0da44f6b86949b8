"""Language model by deleted interpolation.

The estimates of a word given the previous word and of the word alone are mixed;
the mixture's weights depend on how often the previous word was seen and are
learned by expectation-maximisation on held-out documents.  The share of words
seen 0, 1, 2, ... times is what held-out documents had of such words.

All words and all pairs of words are counted.  Documents are worked off in
chunks: a chunk asks for the totals of its distinct words and pairs, which are
added up by ranges of their 64-bit keys.  So no task needs a table of all words,
and a common word or pair is asked for once a chunk, not once an occurrence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.llm.common import hash_words, mix, read_table, text_bytes
from sitrep.operators.latest import materialize

END = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 800_000    # tokens of a chunk, a single longer text aside
_RANGES = 512       # of keys at least; more if one would have over _MOST keys
_MOST = 4_000_000
_STEPS = 8          # of an octave, in which the mixture's weights see ratios
_REQUEST = "chunk long, range long, keys binary, learn binary, tune binary, context binary"


def tokens(text: bytes) -> np.ndarray:
    """Hashes of a text's words and its end."""
    return np.append(hash_words(text), END)


def _pack(values: np.ndarray) -> bytes:
    """Compressed: all first bytes, then all second bytes, and so on."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd")
    planes = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def count_level(count: np.ndarray) -> np.ndarray:
    """Counts up to 5 on their own, larger ones by powers of two."""
    return np.where(count <= 5, count, np.log2(np.maximum(count, 1)).astype(np.int64) + 4)


def context_level(count: np.ndarray) -> np.ndarray:
    """0 for contexts never seen, others by powers of four."""
    return np.where(count > 0, np.log2(np.maximum(count, 1)).astype(np.int64) // 2 + 1, 0)


def mixture_weights(ratio: np.ndarray, level: np.ndarray, times: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Weights of the estimates by pair and by single word for each context level,
    which expectation-maximisation learns from held-out tokens: ``ratio`` of the
    first estimate to the second, the context's level, and how many there are."""
    weights = np.full((33, 2), 0.5)
    for _ in range(rounds):
        pair = weights[level, 0] * ratio
        pair = pair / (pair + weights[level, 1])
        sums = np.array([np.bincount(level, times * p, 33) for p in (pair, 1 - pair)]).T + 0.01 * weights
        weights = sums / sums.sum(1, keepdims=True)
    weights[:, 1] = np.maximum(weights[:, 1], 1e-6)
    weights[0] = [0, 1]  # nothing follows an unseen context
    return weights / weights.sum(1, keepdims=True)


def _single(mass: np.ndarray, held: np.ndarray) -> np.ndarray:
    """By count level: the chance that one occurrence in training gives a word
    (level 0: of all unseen words).  ``mass``: held-out tokens of words of that
    level; ``held``: occurrences of all words of that level."""
    held = np.append(1, held[1:])
    share = np.where(held > 0, mass + 0.5, 0)
    return share / share.sum() / np.maximum(held, 1)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in chunks: ids, lengths, use (1 learns, 2 tunes), distinct words
    and the places of all tokens among these, the most frequent first."""
    chunk, size, parts = TaskContext.get().partitionId() << 33, 0, []

    def row() -> pa.RecordBatch:
        ids = pa.concat_arrays([p[0] for p in parts])
        words, at, times = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True, return_counts=True)
        order = np.argsort(-times, kind="stable")
        rank = np.empty(len(words), np.int32)
        rank[order] = np.arange(len(words), dtype=np.int32)
        packed = [np.array([len(p[1]) for p in parts]), np.array([p[2] for p in parts], np.int8), words[order], rank[at]]
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk]), pa.array([size]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
             *[pa.array([_pack(x)], pa.binary()) for x in packed]], names=["chunk", "size", "ids", "lengths", "use", "words", "tokens"])

    for batch in batches:
        for k, (text, use) in enumerate(zip(text_bytes(batch.column(1)), batch.column(2).to_pylist())):
            parts.append((batch.column(0).slice(k, 1), tokens(text), use))
            size += len(parts[-1][1])
            if size >= _CHUNK:
                yield row()
                chunk, size, parts = chunk + 1, 0, []
    if parts:
        yield row()


class _Chunk:
    """A chunk read back, with its distinct pairs."""

    def __init__(self, row: dict):
        self.number, self.words, self.tokens = row["chunk"], _unpack(row["words"], np.uint64), _unpack(row["tokens"], np.int32)
        self.lengths, use = _unpack(row["lengths"], np.int64), _unpack(row["use"], np.int8)
        self.ends = np.cumsum(self.lengths)
        self.use = np.repeat(use, self.lengths)

    def find_pairs(self) -> None:
        before = np.append(0, self.tokens[:-1]).astype(np.int64)
        before[self.ends - self.lengths] = self.tokens[self.ends - 1]  # a text begins after an end
        pairs, self.at = np.unique(before * len(self.words) + self.tokens, return_inverse=True)
        self.first, self.second = pairs // len(self.words), pairs % len(self.words)
        self.pairs = mix(mix(self.words[self.first]) + self.words[self.second])

    def ask(self, keys: np.ndarray, at: np.ndarray, ranges: int, context: np.ndarray | None = None) -> pa.RecordBatch:
        """Requests for the totals of ``keys``, by range, with their counts here."""
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        learn, tune = (np.bincount(at[self.use == u], minlength=len(keys)).astype(np.uint32)[order] for u in (1, 2))
        context = np.zeros(len(keys), np.int32) if context is None else np.where(tune > 0, context[order], 0).astype(np.int32)
        part = (((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        spans = list(zip(starts, [*starts[1:], len(keys)]))
        steps = np.diff(keys, prepend=np.uint64(0))  # from key to key; a range begins with the key itself
        steps[starts] = keys[starts]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(starts), self.number, np.int64)), pa.array(part[starts]),
             *[pa.array([_pack(x[a:b]) for a, b in spans], pa.binary()) for x in (steps, learn, tune, context)]],
            names=["chunk", "range", "keys", "learn", "tune", "context"])

    @staticmethod
    def told(keys: np.ndarray, answers: list[dict], column: str) -> np.ndarray:
        """Totals in the order of ``keys``."""
        out = np.empty(len(keys), np.int64)
        out[np.argsort(keys, kind="stable")] = np.concatenate([_unpack(a[column], np.int64) for a in answers])
        return out


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, pa.RecordBatch]]:
    for batch in batches:
        for k in range(batch.num_rows):
            one = batch.slice(k, 1)
            yield {name: one.column(name)[0].as_py() for name in one.schema.names if name != "ids"}, one


def _totals(requests: DataFrame, figures, name: str, columns: list[str]) -> tuple[DataFrame, dict[int, int]]:
    """Totals for every request (``learn``: in learning documents, ``total``: in
    all training documents), and the sums of ``figures`` (codes and amounts
    from totals to learn and tune from, and for each request its key's place,
    tuning count and context)."""
    def add(table: pa.Table) -> pa.Table:
        keys, learn, tune, context = ([_unpack(x, kind) for x in table[c].to_pylist()] for c, kind in (
            ("keys", np.uint64), ("learn", np.uint32), ("tune", np.uint32), ("context", np.int32)))
        edges = np.cumsum([0, *map(len, keys)])
        found, at = np.unique(np.concatenate(list(map(np.cumsum, keys))), return_inverse=True)
        tune = np.concatenate(tune)
        sums = [np.bincount(at, x, len(found)).astype(np.int64) for x in (np.concatenate(learn), tune)]
        codes, amounts = figures(*sums, at, tune, np.concatenate(context))
        codes, place = np.unique(codes, return_inverse=True)
        amounts = np.bincount(place, amounts, len(codes)).astype(np.int64)
        sums = {"learn": sums[0], "total": sums[0] + sums[1]}
        answers = {c: pa.array([_pack(sums[c][at[a:b]]) for a, b in zip(edges, edges[1:])], pa.binary()) for c in columns}
        rest = [[]] * (len(keys) - 1)
        return pa.table({"chunk": table["chunk"], "range": table["range"], **answers, "codes": pa.array([codes.tolist(), *rest], pa.list_(pa.int64())),
                         "amounts": pa.array([amounts.tolist(), *rest], pa.list_(pa.int64()))})

    totals = materialize(requests.groupBy("range").applyInArrow(
        add, f"chunk long, range long, {' binary, '.join(columns)} binary, codes array<long>, amounts array<long>"), name)
    sums = totals.select(F.explode(F.arrays_zip("codes", "amounts")).alias("f")).groupBy("f.codes").agg(F.sum("f.amounts").alias("n"))
    return totals, {r.codes: r.n for r in sums.collect()}


def _answers(totals: DataFrame, name: str, *columns: str) -> DataFrame:
    return totals.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("range", *columns))).alias(name))


def _word_figures(learn, tune, *_):
    """Held-out tokens by level in learning documents, occurrences by level in
    these and in all, tokens and distinct words in all."""
    total = learn + tune
    return (np.concatenate([count_level(learn), 100 + count_level(learn), 200 + count_level(total), np.full(len(total), 300),
                            np.full(len(total), 301)]), np.concatenate([tune, learn, total, total, total > 0]))


def _pair_figures(learn, tune, at, here, context):
    """Held-out tokens by context level and ratio of the two estimates."""
    some = here > 0
    seen, level, single = learn[at[some]], context[some] & 63, context[some] >> 6
    ratio = np.round(_STEPS * np.log2(np.maximum(seen, 1))).astype(np.int64) - single
    return np.where(seen > 0, ((ratio + (1 << 20)) << 6) | level, level), here[some]


def interpolated_scores(docs: DataFrame, trains: Column, tunes: Column, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Score every document by a model of those where ``trains`` holds, of
    which those where ``tunes`` holds too tune the mixture.

    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-half unigram) and
    ``score``, both log10 probabilities of the whole text.

    NULL texts are empty: one end.  NULL ids and repeated rows are scored like
    any other row.  Other columns are not read.  Without a single training
    document every token is unseen."""
    kind = dict(docs.dtypes)[id_col]
    use = F.when(trains & tunes, 2).when(trains, 1).otherwise(0)
    chunks = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), use.alias("use")).mapInArrow(
        _chunks, f"chunk long, size long, ids array<{kind}>, lengths binary, use binary, words binary, tokens binary"), "chunks")
    size = chunks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    ranges = max(_RANGES, size // _MOST)

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _ in _rows(batches):
            chunk = _Chunk(row)
            yield chunk.ask(chunk.words, chunk.tokens, ranges)

    words, figures = _totals(chunks.drop("ids").mapInArrow(ask_words, _REQUEST), _word_figures, "word-totals", ["learn", "total"])
    mass, held_learn, held = (np.array([figures.get(k + level, 0) for level in range(70)], float) for k in (0, 100, 200))
    single_learn, single = _single(mass, held_learn), _single(mass, held)
    n, v = figures.get(300, 0), figures.get(301, 0)

    def ask_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, _ in _rows(batches):
            chunk = _Chunk(row)
            chunk.find_pairs()
            seen = chunk.told(chunk.words, row["word_totals"], "learn")
            alone = np.log2(single_learn[count_level(seen)] * np.maximum(seen, 1))
            expected = np.round(_STEPS * (np.log2(np.maximum(seen, 1))[chunk.first] + alone[chunk.second])).astype(np.int64)
            yield chunk.ask(chunk.pairs, chunk.at, ranges, (expected << 6) | context_level(seen)[chunk.first])

    pairs, figures = _totals(chunks.drop("ids").join(_answers(words, "word_totals", "learn"), "chunk").mapInArrow(ask_pairs, _REQUEST),
                             _pair_figures, "pair-totals", ["total"])
    codes, times = np.array(list(figures), np.int64), np.array(list(figures.values()), float)
    ratio = np.where(codes >> 6 > 0, 2.0 ** (((codes >> 6) - (1 << 20)) / _STEPS), 0)
    weights = mixture_weights(ratio, codes & 63, times)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, one in _rows(batches):
            chunk = _Chunk(row)
            chunk.find_pairs()
            seen, both = chunk.told(chunk.words, row["word_totals"], "total"), chunk.told(chunk.pairs, row["pair_totals"], "total")
            alone, mixed = single[count_level(seen)] * np.maximum(seen, 1), weights[context_level(seen)][chunk.first]
            chance = np.log10(mixed[:, 0] * both / np.maximum(seen, 1)[chunk.first] + mixed[:, 1] * alone[chunk.second])
            base = np.log10((seen + 0.5) / (n + 0.5 * (v + 1)))
            by_text = [np.add.reduceat(x, chunk.ends - chunk.lengths) for x in (
                (seen > 0).astype(np.int64)[chunk.tokens], base[chunk.tokens], chance[chunk.at])]
            yield pa.RecordBatch.from_arrays([one.column("ids").flatten(), *map(pa.array, [chunk.lengths, *by_text])],
                                             names=["id", "n_tokens", "n_known", "base_score", "score"])

    return (chunks.join(_answers(words, "word_totals", "total"), "chunk").join(_answers(pairs, "pair_totals", "total"), "chunk")
            .mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
            .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; every fifth, by a checksum of its id, is held
    out of training, and as many tune the mixture."""
    docs = read_table(spark, root, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    scores = interpolated_scores(docs, fold != 1, fold == 2)
    return scores.select("doc_id", (fold == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
