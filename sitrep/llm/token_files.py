"""Token ids of a corpus in ORC files.

ORC stores the ids in stripes with integer run-length encoding; row indexes
and Bloom filters on the document id let a reader skip stripes, and stripes
are read in parallel."""

from __future__ import annotations

import os
import sys
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitrep.llm.common import read_table, running_total, text_bytes
from sitrep.operators.latest import materialize
from sitrep.session import work_dir

#: Bytes that a worker keeps of words seen before.
_MOST_BYTES = 128 << 20
_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class _Places(dict):
    """Gives each new word the next place and notes it."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        self.new.append(word)
        return place


def held_bytes(places: dict) -> int:
    """Bytes of a table of words, each taken as long as most are."""
    return sys.getsizeof(places) + 96 * len(places)


class WordCache:
    """Token ids of words, kept between batches.

    The vocabulary drops white space and never joins across it, so the ids of a
    text are those of its words in a row; each distinct word goes through the
    tokenizer once.  Texts that may hold an added token, which is found before
    words are split, go through the tokenizer whole."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.places = _Places()
        self.ids, self.starts, self.counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _learn(self) -> None:
        """Find the ids of new words.  The vocabulary splits letters from the marks
        after them, so "word," is "word" and "," in a row and needs no call itself."""
        new, first, plain, marked = self.places.new, len(self.counts), [], []
        for place, word in enumerate(new, first):  # parts of marked words join the list on the way
            stem = word.rstrip(_MARKS)
            if len(stem) == len(word) or not stem[-1:].isalpha():
                plain.append(place)
            else:
                marked.append((place, self.places[stem], self.places[word[len(stem):]]))
        more = np.zeros(len(new), np.int64)
        self.starts, self.counts = np.concatenate([self.starts, more]), np.concatenate([self.counts, more])
        found = self.tokenizer.encode_batch_fast([new[p - first].decode() for p in plain], add_special_tokens=False)
        self._put(np.array(plain, np.int64), np.fromiter(chain.from_iterable(x.ids for x in found), np.int32),
                  np.fromiter(map(len, found), np.int64, len(found)))
        marked = np.array(marked, np.int64).reshape(-1, 3)
        parts = marked[:, 1:].ravel()
        self._put(marked[:, 0], self._flat(parts), self.counts[parts].reshape(-1, 2).sum(1))
        self.places.new = []

    def _put(self, places: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        self.starts[places] = len(self.ids) + np.cumsum(counts) - counts
        self.counts[places] = counts
        self.ids = np.concatenate([self.ids, ids])

    def _flat(self, places: np.ndarray) -> np.ndarray:
        """The ids of these words in a row."""
        counts = self.counts[places]
        done = np.cumsum(counts)
        return self.ids[np.repeat(self.starts[places] - done + counts, counts) + np.arange(counts.sum())]

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, ``end_id`` after each text, and the count of each text."""
        if held_bytes(self.places) + self.ids.nbytes + self.starts.nbytes + self.counts.nbytes > _MOST_BYTES:
            self.clear()
        lower = [x.lower() for x in texts]  # the vocabulary has lower case only
        whole = [k for k, x in enumerate(lower) if any(t in x for t in self.added)]
        for k in whole:
            lower[k] = b""
        words = [x.split() for x in lower]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        words = list(chain.from_iterable(words))
        places = np.array(list(map(self.places.__getitem__, words)), np.int64)
        if self.places.new:
            self._learn()
        ends = np.cumsum(lengths)
        done = np.concatenate([[0], np.cumsum(self.counts[places])])
        ids, counts = np.insert(self._flat(places), done[ends], end_id), done[ends] - done[ends - lengths] + 1
        if whole:
            found = self.tokenizer.encode_batch_fast([texts[k].decode() for k in whole], add_special_tokens=False)
            more = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.insert(ids, np.repeat(np.cumsum(counts)[whole] - 1, more),
                            np.fromiter(chain.from_iterable(x.ids for x in found), np.int32))
            counts[whole] += more
        return ids, counts


@lru_cache(maxsize=1)
def word_cache(tokenizer: str) -> WordCache:
    """The cache of this Python worker; Spark uses a worker for many tasks."""
    return WordCache(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``doc_id``, ``n_tokens`` and ``ids`` of every document to ORC files
    below ``path``, which must not exist yet.

    Files hold ascending ranges of the id, each sorted by id.  NULL texts count
    as empty: they have the end id alone.  NULL ids come first.  Repeated rows
    are written as often as they occur.  Texts are encoded whole; the texts in
    work at once are bounded by Arrow's batch size in bytes, a single longer
    text aside.  Other columns are not read."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_cache(tokenizer.value)
        for batch in batches:
            texts = text_bytes(batch.column(1))
            at = 0
            while at < len(texts):
                stop, size = at, 0
                while stop < len(texts) and (stop == at or size + len(texts[stop]) <= 4_000_000):
                    size += len(texts[stop])
                    stop += 1
                ids, counts = cache.encode(texts[at:stop], end_id)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:stop], pa.array(counts),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))],
                    names=["doc_id", "n_tokens", "ids"])
                at = stop

    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
     .option("orc.create.index", "true").option("orc.row.index.stride", "1000")
     .option("compression", "zstd").orc(path))


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: per document ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian
    32-bit integers)."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1)
            flat, ends = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy() - ids.offsets[0].as_py()
            crc = [zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())],
                names=["doc_id", "n_tokens", "ids_crc32"])

    rows = (spark.read.orc(path).select("doc_id", "ids")
            .mapInArrow(digest, "doc_id long, n_tokens long, ids_crc32 long"))
    return running_total(materialize(rows, "digests"), ["doc_id", "n_tokens", "ids_crc32"], "n_tokens", "start").select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Digests of all documents' token ids, read from the files written."""
    path = f"{work_dir(spark, 'token-files')}/ids"
    write_token_files(read_table(spark, root, "documents"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return token_digests(spark, path)
