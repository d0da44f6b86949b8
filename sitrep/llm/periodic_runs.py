"""Stretches of text that repeat themselves at once: "a b c a b c a b c a b c".

Baier's grouping, the first phase of a linear suffix sorter, sorts suffixes only
by the longest Lyndon word that each starts with.  Done under an order of the
words and under the reverse one, its groups hold the roots of all repetitions:
equal roots side by side are extended to both ends while the period holds."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitrep.llm.common import text_bytes

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_FAR = np.int64(1) << 60


def lyndon_groups(ranks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place the length of the longest Lyndon word that starts there,
    and a number that places share if these words are equal.

    The text is tiled by one word for each place not yet settled.  The highest
    group is settled first: its tiles are appended to the tile on their left,
    which moves to a group of its own, just above the one it came from."""
    n, letters = len(ranks), sorted(set(ranks))
    number = {letter: k for k, letter in enumerate(letters)}
    group = [number[r] for r in ranks]
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group):
        members[g].append(i)
    size, above, below = [1] * len(letters), list(range(1, len(letters) + 1)), list(range(-1, len(letters) - 1))
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    now = len(letters) - 1
    if letters:
        above[now] = -1
    while now >= 0:
        moved: dict[tuple[int, int], list[int]] = {}
        for i in [i for i in members[now] if group[i] == now and (left[i] < 0 or group[left[i]] != now)]:
            before, after, times = left[i], i, 0
            while after < n and group[after] == now:
                after, times = right[after], times + 1
            if after < n:
                left[after] = before
            if before >= 0:
                right[before] = after
                moved.setdefault((times, group[before]), []).append(before)
        for times, old in sorted(moved, reverse=True):
            new = len(size)
            size.append(size[old] + times * size[now])
            members.append(moved[times, old])
            for i in members[new]:
                group[i] = new
            above.append(above[old])
            below.append(old)
            below[above[old]] = new  # old is below the settled group, so one is above it
            above[old] = new
        members[now] = []
        now = below[now]
    found = np.array(group, np.int64)
    return np.array(size, np.int64)[found], found


def _repetitive(words: np.ndarray, times: int) -> Iterator[tuple[int, int]]:
    """Stretches outside which no run can be.

    All but the last period of a run are words that come again within a period,
    so within a fixed share of that part's length."""
    order = np.argsort(words, kind="stable")
    ahead = np.full(len(words), _FAR)
    same = words[order[1:]] == words[order[:-1]]
    ahead[order[:-1][same]] = (order[1:] - order[:-1])[same]
    inside = ahead < _FAR
    for _ in range(4):  # further turns would only make the stretches shorter
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        starts, ends = edges[::2], edges[1::2]
        sizes = np.zeros(len(words), np.int64)
        sizes[inside] = np.repeat(ends - starts, ends - starts)
        inside &= ahead * (times - 1) <= sizes
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        yield start, min(len(words), end + (end - start) // (times - 1) + 1)


def _periodic_until(words: np.ndarray, at: int, q: int) -> int:
    """The first place from ``at`` on whose word isn't the one ``q`` before it."""
    while at < len(words):
        unlike = words[at:at + q] != words[at - q:at][:len(words) - at]
        if unlike.any():
            return at + int(unlike.argmax())
        at += len(unlike)
    return at


def find_runs(words: np.ndarray, times: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """``start``, ``length`` and ``period`` of every run in a sequence of
    numbers, ordered by start, then period.

    A run is a stretch with smallest period q, of ``least`` or more elements and
    ``times`` periods (3 or more), that can't be extended with the same period."""
    found = set()
    for start, end in _repetitive(words, times):
        if end - start < least:
            continue
        part = words[start:end].tolist()
        for ranks in (part, [-x for x in part]):
            periods, groups = lyndon_groups(ranks)
            at = np.arange(len(part))
            chained = np.zeros(len(part), bool)  # followed by an equal root
            near = at + periods < len(part)
            chained[near] = groups[at[near]] == groups[(at + periods)[near]]
            first = chained.copy()
            first[(at + periods)[chained]] = False
            for head in np.flatnonzero(first).tolist():
                q, tail = int(periods[head]), head
                while chained[tail]:
                    tail += q
                if tail - head < (times - 2) * q:
                    continue
                a, b = start + head, start + tail + q
                a = len(words) - _periodic_until(words[::-1], len(words) - a, q)
                b = _periodic_until(words, b, q)
                if b - a >= max(least, times * q):
                    found.add((a, b - a, q))
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, times: int = 4, least: int = 6, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The runs of every document: id, ``n_words``, ``runs`` (start, length and
    period in words, by start, then period) and ``collapsed``, the text with one
    period left of each run and words joined by one space.

    Words are separated by ASCII white space and compared as they are.  NULL and
    empty texts have no words and no runs.  NULL ids and repeated rows are worked
    off like any, a row each; other columns are not read.  A text is worked off
    whole by one task, in time that grows with its length."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, texts = [], [], []
            for text in text_bytes(batch.column(1)):
                words = text.split()
                numbers = defaultdict(count().__next__)
                found = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), times, least)
                if found:
                    kept = np.ones(len(words), bool)
                    for start, length, period in found:
                        kept[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept).tolist()]
                    sizes.append(len(kept))
                else:
                    sizes.append(len(words))
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                 pa.array(texts, pa.binary()).cast(pa.string())], names=["id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(find, f"id {kind}, n_words long, runs {RUNS}, collapsed string")
            .withColumnRenamed("id", id_col))


def run_digests(found: DataFrame) -> DataFrame:
    """``periodic_runs`` in short: how many runs, the longest one, and checksums
    of all runs and of the collapsed text."""
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))")
    listed = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    others = [c for c in found.columns if c not in ("n_words", "runs", "collapsed")]
    length, period = F.col("longest.length"), -F.col("longest.period")
    return (found.withColumn("longest", longest)
            .select(*others, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                    length.alias("length"), period.alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
