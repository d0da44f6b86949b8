"""SentencePiece encoding with seeded merge-dropout, and decoding.

Text is segmented by byte-pair merges of a given vocabulary.  Each merge that a
word would make is refused by chance; the draw's key is the seed, the document
and the word's position in it, so a run can be repeated exactly while every
occurrence of a word is cut on its own.  Whatever is refused, the pieces spell
the text.

What a word becomes once certain merges are refused doesn't depend on the draw.
These outcomes are kept as a tree: a node lists the merges made if no more are
refused, and has a child for each of them, where that one is refused."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.llm.common import mix, read_table, text_bytes
from sitrep.llm.token_files import _Places, held_bytes

#: Bytes that a worker keeps of words seen before.
_MOST_BYTES = 64 << 20
#: Characters of the longest words with a tree; longer ones are segmented at each occurrence.
_LONGEST = 64
#: Pieces never cross the start of a run of spaces or a line's end.
_UNIT = re.compile(r" *[^ \n]+| +|\n")


class _Grown:
    """An array with room for more values at its end."""

    def __init__(self, kind: type):
        self.all, self.size = np.empty(1024, kind), 0

    def add(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.all):
            self.all = np.concatenate([self.all[:self.size], np.empty(2 * end - self.size, self.all.dtype)])
        self.all[self.size:end] = values
        self.size = end


class _Finder:
    """Finds numbers among ``keys`` by hash; what shares a slot goes to the next table."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.tables, self.shift = keys, [], np.uint64(61 - len(keys).bit_length())
        left = np.arange(len(keys), dtype=np.int32)
        while len(left) or not self.tables:
            table, slots = np.zeros(1 << (64 - int(self.shift)), np.int32), self._slots(keys[left], len(self.tables))
            table[slots] = left
            self.tables.append(table)
            left = left[table[slots] != left]

    def _slots(self, numbers: np.ndarray, level: int) -> np.ndarray:
        return (numbers.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 0x5851F42D4C957F2E * level & 0xFFFFFFFFFFFFFFFF)) >> self.shift

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number in ``keys``, any place for those not there."""
        found = self.tables[0][self._slots(numbers, 0)]
        for level, table in enumerate(self.tables[1:], 1):
            other = np.flatnonzero(self.keys[found] != numbers)
            found[other] = table[self._slots(numbers[other], level)]
        return found


class Pieces:
    """A vocabulary and the segmentations found so far."""

    def __init__(self, model: bytes, dropout: float, seed: int):
        from sentencepiece import SentencePieceProcessor
        given = SentencePieceProcessor(model_proto=model)
        self.size, self.dropout = given.get_piece_size(), dropout
        self.seed = mix(np.array([seed % (1 << 64)], np.uint64))
        names = [given.id_to_piece(i) for i in range(self.size)]
        plain = {p: i for i, p in enumerate(names)
                 if not (given.is_byte(i) or given.is_control(i) or given.is_unknown(i) or given.is_unused(i))}
        self.bytes = np.zeros(256, np.int64)
        self.spelled = [b""] * self.size
        for i, p in enumerate(names):
            if given.is_byte(i):
                self.bytes[int(p[3:5], 16)] = i
                self.spelled[i] = bytes([int(p[3:5], 16)])
            elif p in plain:
                self.spelled[i] = p.replace("▁", " ").encode()
        self.of_char = np.full(0x110000, -1, np.int64)
        for p, i in plain.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        self.of_char[32], self.of_char[0x2581] = self.of_char[0x2581], -1  # that sign in a text is spelled in bytes
        merges = {plain[p[:k]] * self.size + plain[p[k:]]: i for p, i in plain.items() for k in range(1, len(p))
                  if p[:k] in plain and p[k:] in plain}
        self.keys = np.array(sorted(merges), np.int64)
        self.finder = _Finder(self.keys)
        self.merged = np.array([merges[k] for k in self.keys.tolist()], np.int64)
        self.rank = np.unique([-given.get_score(i) for i in range(self.size)], return_inverse=True)[1]
        self.clear()

    def clear(self) -> None:
        self.places, self.words = _Places(), []
        self.roots = _Grown(np.int64)  # by word: its node without refusals, -1 for long words
        self.ids = _Grown(np.int32)
        self.merges, self.children = _Grown(np.int64), _Grown(np.int64)  # of all nodes in a row
        # By node: its ids, its merges after the last refusal, the merges before that, its word, parent and refused merge.
        self.starts, self.counts, self.first, self.turns, self.before, self.word, self.parents, self.refused = (
            _Grown(np.int64) for _ in range(8))

    def held(self) -> int:
        """Bytes of all words and nodes, roughly."""
        return held_bytes(self.places) + sum(x.all.nbytes for x in vars(self).values() if isinstance(x, _Grown))

    def segment(self, units: list[str], refused: np.ndarray | None = None, keys: np.ndarray | None = None):
        """The pieces of all units in a row, the count of each, the merges made in
        a row, and their count.

        The agenda of every unit is worked off side by side: in each turn each
        unit makes its best merge, the leftmost of equals.  ``refused`` has
        sorted merges that are not made; with ``keys`` (one a unit), merges are
        refused by chance."""
        chars = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        first = np.cumsum(lengths) - lengths
        at, unit, piece = np.arange(len(chars)), np.repeat(np.arange(len(units)), lengths), self.of_char[chars]
        inside = at - first[unit]
        done, made = [], []
        while len(at):
            pair = piece[:-1] * self.size + piece[1:]
            found = self.finder.places(pair)
            can = np.flatnonzero((self.keys[found] == pair) & (unit[:-1] == unit[1:]) & (piece[:-1] >= 0) & (piece[1:] >= 0))
            result = self.merged[found[can]]
            if keys is not None:
                drawn = mix(keys[unit[can]] + inside[can].astype(np.uint64) * np.uint64(0x9E3779B1)
                            + (inside[can + 1].astype(np.uint64) << np.uint64(24)) + (result.astype(np.uint64) << np.uint64(44)))
                stays = (drawn >> np.uint64(11)) * 2.0 ** -53 >= self.dropout
                can, result = can[stays], result[stays]
            elif refused is not None:
                merge = self._merge(unit[can], inside[can], inside[can + 1], result)
                stays = refused[np.minimum(np.searchsorted(refused, merge), len(refused) - 1)] != merge
                can, result = can[stays], result[stays]
            open_ = np.zeros(len(units), bool)
            open_[unit[can]] = True
            left = np.ones(len(at), bool)
            if len(can):
                starts = np.flatnonzero(np.append(True, np.diff(unit[can]) > 0))
                best = np.minimum.reduceat((self.rank[result] << 32) | np.arange(len(can)), starts) & 0xFFFFFFFF
                if keys is None:
                    made.append(self._merge(unit[can[best]], inside[can[best]], inside[can[best] + 1], result[best]))
                piece[can[best]] = result[best]
                left[can[best] + 1] = False
            going = open_[unit]
            done.append((at[left & ~going], piece[left & ~going], unit[left & ~going]))
            at, piece, unit, inside = (x[left & going] for x in (at, piece, unit, inside))
        at, piece, unit = map(np.concatenate, zip(*done))
        order = np.argsort(at)
        at, piece, unit = at[order], piece[order], unit[order]
        if len(odd := np.flatnonzero(piece < 0)):  # characters outside the vocabulary
            spelled = [chr(c).encode() for c in chars[at[odd]].tolist()]
            times = np.ones(len(piece), np.int64)
            times[odd] = list(map(len, spelled))
            wide = np.repeat(piece < 0, times)
            piece, unit = np.repeat(piece, times), np.repeat(unit, times)
            piece[wide] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
        made = np.concatenate([np.empty(0, np.int64), *made])
        by = made >> 32
        return (piece.astype(np.int32), np.bincount(unit, minlength=len(units)),
                made[np.argsort(by, kind="stable")] & 0xFFFFFFFF, np.bincount(by, minlength=len(units)))

    @staticmethod
    def _merge(unit: np.ndarray, left: np.ndarray, right: np.ndarray, result: np.ndarray) -> np.ndarray:
        """One number for a merge in a unit of up to _LONGEST characters."""
        return (unit << 32) | (left << 26) | (right << 20) | result

    def _grow(self, words: np.ndarray, parents: np.ndarray, refused: np.ndarray, before: np.ndarray) -> np.ndarray:
        """New nodes of these words, below ``parents`` (-1: none)."""
        barred, unit, node, merge = [np.empty(0, np.int64)], np.arange(len(words)), parents, refused
        while len(unit := unit[some := node >= 0]):  # what the line of parents refused holds on
            barred.append((unit << 32) | merge[some])
            node = node[some]
            merge, node = self.refused.all[node], self.parents.all[node]
        barred = np.sort(np.concatenate(barred))
        ids, counts, merges, turns = self.segment([self.words[w] for w in words.tolist()], barred if len(barred) else None)
        begin = np.cumsum(turns) - turns
        later = np.arange(len(merges)) - np.repeat(begin, turns) >= np.repeat(before, turns)
        turns = turns - before
        nodes = self.counts.size + np.arange(len(words))
        for column, values in ((self.starts, self.ids.size + np.cumsum(counts) - counts), (self.counts, counts),
                               (self.first, self.merges.size + np.cumsum(turns) - turns), (self.turns, turns), (self.before, before),
                               (self.word, words), (self.parents, parents), (self.refused, refused), (self.ids, ids),
                               (self.merges, merges[later]), (self.children, np.full(later.sum(), -1))):
            column.add(values)
        return nodes

    def _below(self, merges: np.ndarray) -> np.ndarray:
        """The nodes where these merges (places in ``merges``) are refused."""
        new = np.unique(merges[self.children.all[merges] < 0])
        if len(new):
            parents = np.searchsorted(self.first.all[:self.first.size], new, "right") - 1
            self.children.all[new] = self._grow(self.word.all[parents], parents, self.merges.all[new],
                                                self.before.all[parents] + new - self.first.all[parents])
        return self.children.all[merges]

    def encode_all(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """The pieces of each text, cut by its key; what is new is segmented together."""
        if self.held() > _MOST_BYTES:
            self.clear()
        units = [_UNIT.findall(" " + t) if t else [] for t in texts]
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        units = list(chain.from_iterable(units))
        words = np.fromiter(map(self.places.__getitem__, units), np.int64, len(units))
        if new := self.places.new:
            self.words += new
            short = np.fromiter(map(len, new), np.int64, len(new)) <= _LONGEST
            roots, some = np.full(len(new), -1), self.roots.size + np.flatnonzero(short)
            none = np.full(len(some), -1)
            if len(some):
                roots[short] = self._grow(some, none, none, np.zeros(len(some), np.int64))
            self.roots.add(roots)
            self.places.new = []
        node, ends = self.roots.all[words], np.cumsum(lengths)
        draws = mix(np.repeat(mix(np.array([k % (1 << 64) for k in keys], np.uint64) ^ self.seed), lengths)
                    + (np.arange(len(words)) - np.repeat(ends - lengths, lengths)).astype(np.uint64))
        long = np.flatnonzero(node < 0)
        at, draw = np.flatnonzero(node >= 0), draws[node >= 0]
        while self.dropout and len(at):
            draw = mix(draw + np.uint64(0x9E3779B97F4A7C15))
            with np.errstate(divide="ignore"):  # the number of merges made until one is refused
                made = np.floor(np.log(((draw >> np.uint64(12)) + 0.5) * 2.0 ** -52) / np.log1p(-self.dropout))
            hit = made < self.turns.all[node[at]]
            at, draw, made = at[hit], draw[hit], made[hit].astype(np.int64)
            if len(at):
                node[at] = self._below(self.first.all[node[at]] + made)
        counts, starts, ids = self.counts.all[node], self.starts.all[node], self.ids.all
        if len(long):
            more, times, *_ = self.segment([units[k] for k in long.tolist()], keys=draws[long])
            counts[long], starts[long] = times, self.ids.size + np.cumsum(times) - times
            ids = np.concatenate([ids[:self.ids.size], more])
        flat = ids[np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
        return np.split(flat, np.concatenate([[0], np.cumsum(counts)])[ends[:-1]])

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        return self.encode_all([text], [key])[0]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=1)
def pieces(model: bytes, dropout: float, seed: int) -> Pieces:
    """The vocabulary of this Python worker; Spark uses a worker for many tasks."""
    return Pieces(model, dropout, seed)


def encode_pieces(docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id, ``ids`` (pieces of the whole text), ``n_pieces`` and ``lossless``
    (whether they decode to the very text) of every document.

    NULL and empty texts have no pieces.  Rows with equal id and text are cut
    alike, all others on their own; NULL ids are encoded like any other.  Other
    columns are not read."""
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model.value, dropout, seed)
        for batch in batches:
            texts = [t.decode() for t in text_bytes(batch.column(1))]
            for at in range(0, len(texts), 500):
                ids = vocabulary.encode_all(texts[at:at + 500], batch.column(2)[at:at + 500].to_pylist())
                same = [vocabulary.decode(i) == t for i, t in zip(ids, texts[at:at + 500])]
                ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:at + 500], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                     pa.array(np.diff(ends)), pa.array(same)], names=["id", "ids", "n_pieces", "lossless"])

    key = F.xxhash64(id_col, text_col)
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), key.alias("key"))
            .mapInArrow(encode, f"id {dict(docs.dtypes)[id_col]}, ids array<int>, n_pieces int, lossless boolean")
            .withColumnRenamed("id", id_col))


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id") -> DataFrame:
    """The id and ``text`` of every row of ``ids``."""
    with open(model_file, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model.value, 0.0, 0)
        for batch in batches:
            texts = [vocabulary.decode(np.array(i or [], np.int64)) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return (encoded.select(F.col(id_col).alias("id"), "ids").mapInArrow(decode, f"id {dict(encoded.dtypes)[id_col]}, text string")
            .withColumnRenamed("id", id_col))


def model_path() -> str:
    """The vocabulary used where none is named."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents."""
    return encode_pieces(read_table(spark, root, "documents"), model_path())
