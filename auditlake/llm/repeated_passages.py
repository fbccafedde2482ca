"""Passages repeated across documents, found by content-defined chunks.

A gear hash rolls over each text's words.  Of every run of ``min_words`` words, the place
where the hash is smallest begins a chunk half as long.  The place depends on those words
alone, so documents that share the run share its chunk too, whatever stands around it.
Equal chunks are only candidates: all ``min_words`` words of a run are compared before it
counts as repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.llm.batches import map_batches
from auditlake.llm.words import NOT_SPACE, _powers, mix, text_groups, words
from auditlake.sources.tables import read_table
from auditlake.sources.workspace import materialize

#: Words that the gear hash looks at, if a chunk has as many.
REACH = 16
#: Places up to this number (some 30 MB) are sent to every task, so that the texts needn't
#: be shuffled; more are joined by shuffle.
SMALL = 500_000

_LOW = np.uint64((1 << 32) - 1)


def gear_hashes(hashes: np.ndarray, reach: int) -> np.ndarray:
    """For each run of ``reach`` words (a power of two), the gear hash h = (h << 1) + word."""
    rolled, step = hashes, 1
    while step < reach:
        rolled = rolled[step:] + (rolled[:-step] << np.uint64(step))
        step *= 2
    return rolled


def smallest_places(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the smallest value (the last of equal ones) in each run of ``size`` values."""
    least, step = (values & ~_LOW) | (_LOW - np.arange(len(values), dtype=np.uint64)), 1
    while 2 * step <= size:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    rest = size - step
    least = np.minimum(least[: len(least) - rest], least[rest:])
    return (_LOW - (least & _LOW)).astype(np.int64)


def run_hashes(hashes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the hash of the words from ``begin`` to before ``end``."""
    up, down = _powers(1 << max(20, len(hashes).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)))
    return lambda begin, end: mix((sums[end] - sums[begin]) * down[begin])


def chunks(data: np.ndarray, starts: np.ndarray, min_words: int = 50) -> tuple[np.ndarray, ...]:
    """Neighbouring runs of ``min_words`` words that have the same chunk, as one block.

    Text number, first word, number of runs, digest of all the block's words, and digest of
    the chunk.  Equal blocks that follow each other, as in a word said over and over, are one.
    """
    first, _, hashes = words(data, NOT_SPACE)
    if len(first) < min_words:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    text = np.searchsorted(starts, first, "right") - 1
    text_word = np.searchsorted(first, starts[:-1])
    size = (min_words + 1) // 2
    reach = 1 << (min(REACH, size).bit_length() - 1)
    gear = gear_hashes(hashes, reach)[: len(first) - size + 1]
    run = np.flatnonzero(text[: len(first) - min_words + 1] == text[min_words - 1 :])
    chunk = smallest_places(gear, min_words - size + 1)[run]
    begin = np.flatnonzero(np.diff(chunk, prepend=-1))
    end = np.append(begin[1:], len(run))[: len(begin)]
    digest = run_hashes(hashes)
    block = digest(run[begin], run[end - 1] + min_words)
    new = np.ones(len(begin), bool)
    new[1:] = (block[1:] != block[:-1]) | (text[run[begin[1:]]] != text[run[begin[:-1]]])
    begin, block = begin[new], block[new]
    at, chunk = run[begin], chunk[begin]
    n_runs = np.diff(np.append(begin, len(run)))
    return text[at], at - text_word[text[at]], n_runs, block, digest(chunk, chunk + size)


def chunk_table(docs: DataFrame, min_words: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in text_groups(batches):
            text, first_word, n_runs, block, chunk = chunks(data, starts, min_words)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()).take(pa.array(text)),
                    pa.array(first_word.astype(np.int32)),
                    pa.array(n_runs.astype(np.int32)),
                    pa.array(block.view(np.int64)),
                    pa.array(chunk.view(np.int64)),
                ],
                names=["doc_id", "first_word", "n_runs", "block", "chunk"],
            )

    schema = "doc_id long, first_word int, n_runs int, block long, chunk long"
    return map_batches(docs.select("doc_id", "text"), run, schema)


def with_places(docs: DataFrame, places: DataFrame, size: str, how: str) -> DataFrame:
    """``docs`` with a column ``_places``: the document's ``first_word`` and ``size`` pairs."""
    listed = places.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", size)).alias("_places"))
    listed, counted = materialize(listed, "places", n=F.sum(F.size("_places")))
    return docs.join(F.broadcast(listed) if (counted["n"] or 0) <= SMALL else listed, "doc_id", how)


def run_table(docs: DataFrame, blocks: DataFrame, min_words: int) -> DataFrame:
    """Hash of every run of ``min_words`` words in the given blocks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in text_groups(batches):
            first, _, hashes = words(data, NOT_SPACE)
            places = batch.column("_places")
            row = np.repeat(np.arange(len(places)), places.value_lengths().to_numpy(zero_copy_only=False))
            begin, n_runs = (column.to_numpy(zero_copy_only=False).astype(np.int64) for column in places.flatten().flatten())
            row, begin = np.repeat(row, n_runs), np.repeat(begin, n_runs)
            begin += np.arange(len(begin)) - np.repeat(np.cumsum(n_runs) - n_runs, n_runs)
            at = begin + np.searchsorted(first, starts[:-1])[row]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()).take(pa.array(row)),
                    pa.array(begin.astype(np.int32)),
                    pa.array(run_hashes(hashes)(at, at + min_words).view(np.int64)),
                ],
                names=["doc_id", "first_word", "run"],
            )

    placed = with_places(docs.select("doc_id", "text"), blocks, "n_runs", "inner")
    return map_batches(placed, run, "doc_id long, first_word int, run long")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document (by doc_id) has too.

    Every ``min_words`` words in a row that an earlier document holds are part of a passage,
    and no other words are.  Where the source changes, passages overlap.  Repeats inside one
    document, and null or empty texts, give none.  Words are runs of anything but white
    space; A-Z count as a-z.  Other columns are ignored.

    Returns ``doc_id, first_word`` (from 0), ``n_words, source_doc_id`` (an earlier document
    that holds every ``min_words`` words in a row of the passage).
    """
    table = materialize(chunk_table(docs, min_words), "chunks")
    spread = table.groupBy("chunk").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("block") < F.max("block")).alias("varied")
    )
    repeated = materialize(spread.where("first < last").select("chunk", "varied"), "repeated-chunks")
    found = materialize(table.join(repeated, "chunk").drop("chunk"), "repeated-blocks")
    found = found.join(found.groupBy("block").agg(F.min("doc_id").alias("source_doc_id")), "block")
    found = materialize(found.drop("block"), "placed-blocks")
    # The first document with a block may share a part of it with other blocks of that chunk.
    runs = materialize(run_table(docs, found.where("doc_id = source_doc_id and varied"), min_words), "runs")
    shared = runs.groupBy("run").agg(F.min("doc_id").alias("source_doc_id"), F.max("doc_id").alias("last"))
    parts = runs.join(shared.where("source_doc_id < last"), "run").withColumn("n_runs", F.lit(1))
    columns = ["doc_id", "first_word", "n_runs", "source_doc_id"]
    both = found.select(columns).union(parts.select(columns)).where("doc_id > source_doc_id")
    in_order = Window.partitionBy("doc_id", "source_doc_id").orderBy("first_word")
    begins = F.col("first_word") > F.lag(F.expr("first_word + n_runs"), 1, -1).over(in_order)
    return (
        both.withColumn("begins", begins.cast("int"))
        .withColumn("passage", F.sum("begins").over(in_order))
        .groupBy("doc_id", "source_doc_id", "passage")
        .agg(F.min("first_word").alias("first_word"), (F.sum("n_runs") + min_words - 1).cast("int").alias("n_words"))
        .select("doc_id", "first_word", "n_words", "source_doc_id")
    )


def without_words(text: str, passages: Iterable[tuple[int, int]]) -> str:
    """``text`` without the given runs (first word, number of words), which may overlap."""
    data = text.encode()
    first, after, _ = words(np.frombuffer(data, np.uint8), NOT_SPACE)
    kept, at = [], 0
    for start, size in sorted(passages):
        kept.append(data[at : first[start]])
        at = max(at, int(after[start + size - 1]))
    return b"".join([*kept, data[at:]]).decode()


def drop_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with every repeated passage cut out of all documents but the first.

    Columns stay as they are; ``n_chars``, if there, is set anew for changed texts.
    """
    placed = with_places(docs, repeated_passages(docs, min_words), "n_words", "left")

    @F.pandas_udf("string")
    def cut(texts, spans):
        return texts.combine(
            spans, lambda text, s: text if s is None else without_words(text, [(p["first_word"], p["n_words"]) for p in s])
        )

    joined = placed.withColumn("text", cut("text", "_places"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("n_chars", F.when(F.col("_places").isNull(), F.col("n_chars")).otherwise(length))
    return joined.select(docs.columns)


def document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of all documents that an earlier document has too."""
    return repeated_passages(read_table(spark, source_dir, "documents"))
