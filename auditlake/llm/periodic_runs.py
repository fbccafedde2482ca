"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words whose smallest period fits in it several times and that can't
be made longer on either side.  All runs of a text are found from its sorted suffixes:
suffixes that share the most words are united first, and every set of united suffixes is
kept in text order.  Two positions that become neighbours in a set, and are no further apart
than the words they share, start a run.  That takes near-linear time for each text, however
long its runs are.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.batches import map_batches

MIN_WORDS = 6
MIN_TIMES = 4
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _has_repeats(codes: np.ndarray, size: int) -> bool:
    """Whether a stretch of ``size`` words may occur twice; never False if one does."""
    last = len(codes) - size + 1
    if last < 2:
        return False
    spread = (codes.astype(np.uint64) + np.uint64(1)) * _ODD[0]
    spread ^= spread >> np.uint64(29)
    hashes = np.zeros(last, np.uint64)
    for i in range(size):
        hashes = hashes * _ODD[1] + spread[i : i + last]
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def _sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and ranks by their first 1, 2, 4... words: equal ranks, equal words."""
    n, size, levels = len(codes), 1, [codes.astype(np.int32)]
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - size, 0)] = levels[-1][size:] + 1
        keys = levels[-1] * np.int64(n + 1) + after
        order = np.argsort(keys, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(keys[order]) != 0)))
        if new[-1] == n - 1:
            return order, levels
        ranks = np.empty(n, np.int32)
        ranks[order] = new
        levels.append(ranks)
        size *= 2


def _shared_words(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of equal words from the positions ``left`` and ``right`` on."""
    n, shared = len(levels[0]), np.zeros(len(left), np.int64)
    for level in reversed(range(len(levels))):
        a, b = left + shared, right + shared
        same = np.maximum(a, b) < n
        same[same] = levels[level][a[same]] == levels[level][b[same]]
        shared[same] += 1 << level
    return shared


def text_runs(codes: np.ndarray, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a sequence of word numbers, in order.

    A run has ``min_words`` words at least and holds its period ``min_times`` times.
    """
    # The first words of two neighbouring periods share all of the run but one period.
    least = min(max(min_words, min_times * period) - period for period in range(1, min_words + 1))
    if not _has_repeats(codes, least):
        return []
    order, levels = _sorted_suffixes(codes)
    shared = _shared_words(levels, order[:-1], order[1:])
    pairs = np.flatnonzero(shared >= least)
    pairs = pairs[np.argsort(-shared[pairs], kind="stable")]
    united: dict[int, list[int]] = {}
    seeds: dict[tuple[int, int], int] = {}
    for a, b, words in zip(order[pairs].tolist(), order[pairs + 1].tolist(), shared[pairs].tolist(), strict=True):
        few, many = sorted((united.get(a) or [a], united.get(b) or [b]), key=len)
        furthest = words // (min_times - 1)
        if len(many) == 1:
            united[many[0]] = many
        for position in few:
            at = bisect(many, position)
            if at and position - many[at - 1] <= furthest:
                seeds.setdefault((many[at - 1], position - many[at - 1]), words)
            if at < len(many) and many[at] - position <= furthest:
                seeds.setdefault((position, many[at] - position), words)
            many.insert(at, position)
            united[position] = many
    found: dict[tuple[int, int], int] = {}
    for (start, period), words in seeds.items():
        longer = start and codes[start - 1] == codes[start + period - 1]
        if not longer and words + period >= min_words:
            key = (start, words + period)
            found[key] = min(period, found.get(key, period))
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with the first period of every run, but not its repeats."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> DataFrame:
    """``doc_id``, ``n_words``, all ``runs`` and the text ``collapsed`` for every document.

    ``docs`` has ``doc_id, text``; other columns are ignored.  Words are parted by ASCII
    white space and compared exactly.  ``runs`` lists start, length and period in words, by
    start, then period.  ``collapsed`` has the kept words joined by single spaces.  Null and
    empty texts have no words, no runs and an empty ``collapsed``; a row delivered twice gives
    two rows.  Each text is worked on alone, so no document affects another one's time.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ends, found, texts = [], [0], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode().split()
                numbers: dict[bytes, int] = {}
                codes = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
                runs = text_runs(codes, min_words, min_times)
                found += runs
                counts.append(len(words))
                ends.append(len(found))
                texts.append(b" ".join(collapse(words, runs)).decode())
            columns = np.array(found, np.int64).reshape(-1, 3).T
            runs_column = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN))
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), runs_column, pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_batches(rows, run, schema)


def run_summary(runs: DataFrame) -> DataFrame:
    """One row per document of ``periodic_runs``: its most repeated run and fingerprints.

    The run that holds its period the most times comes first; of ties, the earliest, then
    the one with the smallest period.
    """
    times = F.transform(
        "runs", lambda r: F.struct((r.length / r.period).alias("times"), (-r.start).alias("s"), (-r.period).alias("p"), r.length.alias("n"))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    most = F.col("most")
    return runs.withColumn("most", F.array_max(times)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-most.s).alias("start"),
        most.n.alias("length"),
        (-most.p).alias("period"),
        F.expr("1000 * most.n div -most.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
