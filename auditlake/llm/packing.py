"""Pack documents' token ids into as few fixed-size sequences as possible.

Minimum bin slack: a sequence begins with the longest piece left, and a subset-sum over
all lengths left, kept as the bits of one integer, finds what fills the rest best.  That
combination is taken as often as its lengths last.  The plan needs only the number of
pieces of each length, so it is as small for a large corpus as for a small one; tasks then
look up the place of each piece by its rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.llm.batches import map_batches
from auditlake.llm.tokens import Encoder, tokenizer_path
from auditlake.sources.tables import read_table
from auditlake.sources.workspace import materialize

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; long ones are preferred."""
    reach, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, some = min(counts[length], room // length), 1
        while left:
            some = min(some, left)
            steps.append((reach, length, some))
            reach |= (reach << length * some) & ((1 << room + 1) - 1)
            left, some = left - some, 2 * some
        if reach >> room:
            break
    at, taken = reach.bit_length() - 1, {}
    for before, length, some in reversed(steps):
        if not before >> at & 1:
            taken[length] = taken.get(length, 0) + some
            at -= length * some
    return taken


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go.

    Each row holds: length, rank of its first piece, pieces per sequence, first sequence,
    offset there.  Pieces of one length follow each other, ``pieces per sequence`` at a
    time, through the sequences from the first on.
    """
    left, used, rows, sequence = dict(sorted(counts.items())), dict.fromkeys(counts, 0), [], 0
    while left:
        longest = next(reversed(left))
        others = left | {longest: left[longest] - 1}
        taken = fullest({k: n for k, n in others.items() if n}, capacity - longest)
        taken[longest] = taken.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in taken.items()), 0
        for length, n in taken.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int = 0) -> DataFrame:
    """Each document's ids, cut after every ``capacity`` ids; ``part, rank`` number the
    pieces of one length within a task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = Encoder.of(tokenizer), TaskContext.get().partitionId(), {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids = encoder.encode_with_end(text, end).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    seen[len(own)] = rank = seen.get(len(own), -1) + 1
                    rows.append((doc_id, piece, start, len(own), zlib.crc32(own), part, rank))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()), strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"],
            )

    return map_batches(docs.select("doc_id", "text"), run, f"{PIECES}, part int, rank long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Place every document, cut only if longer than ``capacity``, in a sequence.

    ``tokenizer`` is the path of a vocabulary file, the same on all machines.  A document's
    ids are those of its text and an end id 0; null and empty texts are that one id.
    Repeated rows are packed as often as they occur.  Other columns are ignored.

    Returns per piece ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    """
    cut = materialize(pieces(docs, tokenizer, capacity), "pieces")
    per_part = materialize(cut.groupBy("part", "length").count(), "piece-counts")
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    placed = plan(counts, capacity)
    lengths = np.array(sorted(counts), np.int64)
    firsts = np.cumsum([0] + [counts[x] for x in sorted(counts)])
    keys = firsts[np.searchsorted(lengths, placed[:, 0])] + placed[:, 1]

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = cut.join(materialize(before, "piece-ranks"), ["part", "length"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank, before = (batch.column(c).to_numpy() for c in ("length", "rank", "before"))
            key = firsts[np.searchsorted(lengths, length)] + rank + before
            row = np.searchsorted(keys, key, "right") - 1
            _, _, per_sequence, sequence, offset = placed[row].T
            turn, place = np.divmod(key - keys[row], per_sequence)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + turn), pa.array(offset + place * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank", "before")
    return map_batches(ranked, run, f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 token ids."""
    return pack(read_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
