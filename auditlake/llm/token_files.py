"""Token ids of documents in compressed files.

A file holds blocks of whole documents.  Each block starts with a blank model and carries
a checksum, so it can be read alone.  Its ids are dealt to lanes that are coded side by
side, one array operation for all of them, and share one model.  For the next id the model
mixes three predictions: how often each id has occurred (order 0), what followed the last
id (order 1) and the last two (order 2); the latter two weigh as much as they have proved
right so far.  The mixed probability drives a range coder.

Blocks are rows of Parquet files, so that Spark writes them whole or not at all to any
file system.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.batches import map_batches
from auditlake.llm.tokens import Encoder, tokenizer_path
from auditlake.sources.tables import read_table
from auditlake.sources.workspace import scratch_path

LANES, STEPS = 8192, 256
#: Contexts of two ids, by hash.
PAIRS = 1 << 18
#: Sum of the order-0 frequencies, besides one for every id.
WEIGHT = 1 << 17
SURE = 15

U64 = np.uint64
_HALF, _LOW = U64(32), U64((1 << 32) - 1)


class Model:
    """Predictions for all lanes of a block; coder and decoder keep equal ones."""

    def __init__(self, lanes: int, vocabulary: int):
        self.vocabulary = vocabulary
        self.seen = np.zeros(vocabulary, np.int64)
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        # What followed a context, times 16, and how far to trust it, from 0 to SURE.
        self.follows = [np.zeros(vocabulary, np.int64), np.zeros(PAIRS, np.int64)]
        self.right = np.ones((2, SURE + 1))
        self.wrong = np.full((2, SURE + 1), 3.0)
        self.history: list = []
        self.step, self.next_update = 0, 1
        self.update()

    def update(self) -> None:
        """Take what was coded since the last update into frequencies and weights."""
        if self.history:
            ids, *orders = (np.concatenate(column) for column in zip(*self.history, strict=True))
            self.seen += np.bincount(ids, minlength=self.vocabulary)
            for order, outcomes in enumerate(orders):
                wrong, right = np.bincount(outcomes, minlength=2 * SURE + 2).reshape(2, SURE + 1)
                self.wrong[order] += wrong
                self.right[order] += right
        self.history = []
        often = 1 + self.seen * WEIGHT // max(1, int(self.seen.sum()))
        self.below = np.concatenate(([0], np.cumsum(often)))
        self.total = int(self.below[-1])
        self.id_at = np.repeat(np.arange(self.vocabulary), often)
        self.weight = (self.total * np.minimum(self.right / self.wrong, 30)).astype(np.int64)

    def predict(self) -> None:
        self.contexts = [self.last, (self.before * 40503 ^ self.last * 2049) & (PAIRS - 1)]
        self.known = [f.take(c, mode="clip") for f, c in zip(self.follows, self.contexts, strict=True)]
        self.guess = [known >> 4 for known in self.known]
        self.sure = [known & SURE for known in self.known]
        one, two = (w.take(sure, mode="clip") for w, sure in zip(self.weight, self.sure, strict=True))
        self.whole = one + two + self.total
        self.extra = [one, two]

    def span(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and width of each lane's id on the scale from 0 to ``whole``."""
        begin = self.below.take(ids, mode="clip")
        width = self.below.take(ids + 1, mode="clip") - begin
        self.hit = [guess == ids for guess in self.guess]
        for guess, extra, hit in zip(self.guess, self.extra, self.hit, strict=True):
            begin += extra * (guess < ids)
            width += extra * hit
        return begin, width

    def find(self, at: np.ndarray) -> np.ndarray:
        """The id on whose span ``at`` lies: take the guesses' extra widths out of the scale."""
        (one, two), (more_one, more_two) = self.guess, self.extra
        end_one, end_two = (self.below.take(guess + 1, mode="clip") - 1 for guess in self.guess)
        at = at - np.minimum(np.maximum(at - end_one - more_two * (two < one), 0), more_one)
        at -= np.minimum(np.maximum(at - end_two, 0), more_two)
        return self.id_at.take(at, mode="clip")

    def learn(self, ids: np.ndarray) -> None:
        seen = [ids]
        for follows, context, known, sure, hit in zip(
            self.follows, self.contexts, self.known, self.sure, self.hit, strict=True
        ):
            # A right guess gains trust; a wrong one loses half of it, or its place.
            missed = np.where(sure > 1, known - ((sure + 1) >> 1), ids << 4)
            follows[context] = np.where(hit, known + (sure < SURE), missed)
            seen.append(sure + hit * (SURE + 1))
        self.history.append(seen)
        self.before, self.last = self.last, ids
        self.step += 1
        if self.step == self.next_update:
            self.update()
            self.next_update += min(self.step, 32)


def settle(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Move the higher half out of all lanes whose span fits the lower one: lanes and halves.

    A span that reaches over the end of the lower half is cut there, so the higher one is settled.
    """
    lanes = np.flatnonzero(span <= _LOW)
    own = low[lanes]
    rest = own & _LOW
    low[lanes] = rest << _HALF
    span[lanes] = np.minimum(span[lanes], _LOW - rest + U64(1)) << _HALF
    return lanes, own >> _HALF


def lanes_for(size: int) -> int:
    return max(1, min(LANES, -(-size // STEPS)))


def compress(ids: np.ndarray) -> bytes:
    """Code one block of unsigned ids."""
    lanes = lanes_for(len(ids))
    steps = -(-len(ids) // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = Model(lanes, vocabulary := int(table.max(initial=0)) + 1)
    low, span = np.zeros(lanes, U64), np.full(lanes, ~U64(0))
    moved = []
    for row in table:
        model.predict()
        begin, width = model.span(row)
        share = span // model.whole.view(U64)
        low += share * begin.view(U64)
        span = share * width.view(U64)
        moved.append(settle(low, span))
        model.learn(row)
    moved += [(np.arange(lanes), low >> _HALF), (np.arange(lanes), low & _LOW)]
    lane, word = (np.concatenate(column) for column in zip(*moved, strict=True))
    sizes = np.bincount(lane, minlength=lanes).astype("<u4")
    head = np.array([len(ids), vocabulary], "<u4")
    return head.tobytes() + sizes.tobytes() + word[np.argsort(lane, kind="stable")].astype("<u4").tobytes()


def decompress(block: bytes) -> np.ndarray:
    """The ids of a block."""
    size, vocabulary = np.frombuffer(block, "<u4", 2).tolist()
    lanes = lanes_for(size)
    ends = np.cumsum(np.frombuffer(block, "<u4", lanes, 8), dtype=np.int64)
    word = np.frombuffer(block, "<u4", offset=8 + 4 * lanes).astype(U64)
    at = np.concatenate(([0], ends[:-1]))
    code = word[at] << _HALF | word[at + 1]
    at += 2
    steps = -(-size // lanes)
    model, table = Model(lanes, vocabulary), np.zeros((steps, lanes), np.uint32)
    low, span = np.zeros(lanes, U64), np.full(lanes, ~U64(0))
    for row in range(steps):
        model.predict()
        whole = model.whole.view(U64)
        share = span // whole
        ids = model.find(np.minimum((code - low) // share, whole - U64(1)).view(np.int64))
        begin, width = model.span(ids)
        low += share * begin.view(U64)
        span = share * width.view(U64)
        lanes_moved, _ = settle(low, span)
        code[lanes_moved] = code[lanes_moved] << _HALF | word[at[lanes_moved]]
        at[lanes_moved] += 1
        model.learn(ids)
        table[row] = ids
    return table.T.reshape(-1)[:size]


BLOCKS = "part int, start long, doc_ids array<long>, sizes array<long>, ids_crc32 long, block binary"


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end: int = 0) -> None:
    """Write the ids of all documents, each followed by the id ``end``, to ``path``.

    Documents stand in ascending order of doc_id.  Null and empty texts are the end id
    alone; repeated rows are kept.  Other columns are ignored.  ``tokenizer`` is the path of
    a vocabulary file, the same on all machines.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = Encoder.of(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        texts: list = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(texts).astype("<u4")
            row = (part, start, doc_ids, [len(x) for x in texts], zlib.crc32(ids), compress(ids))
            types = (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary())
            names = ["part", "start", "doc_ids", "sizes", "ids_crc32", "block"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

        held = 0
        for batch in batches:
            ids, sizes = encoder.encode_all(batch.column("text").to_pylist())
            ends = np.cumsum(sizes)
            ids = np.split(np.insert(ids, ends, end), ends + np.arange(1, len(ends) + 1))
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), ids[:-1], strict=True):
                doc_ids.append(doc_id)
                texts.append(own)
                held += len(texts[-1])
                if held >= LANES * STEPS:
                    yield block()
                    doc_ids, texts, start, held = [], [], start + held, 0
        if texts:
            yield block()

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(in_order, run, BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``part, start`` (within the part), ``doc_id, ids`` (binary,
    little-endian unsigned 32-bit).  A block that fails its checksum raises an error."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decompress(row["block"]).astype("<u4")
                if zlib.crc32(ids) != row["ids_crc32"]:
                    raise ValueError(f"damaged block: part {row['part']}, token {row['start']}")
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["part"]] * len(ends), pa.int32()),
                        pa.array(starts + row["start"]),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    names=["part", "start", "doc_id", "ids"],
                )

    return map_batches(spark.read.parquet(path), run, "part int, start long, doc_id long, ids binary")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the token ids of all documents and list what the files hold.

    ``start`` counts the ids of all documents before; ``ids_crc32`` is over a document's ids.
    """
    path = scratch_path(spark, "token-files")
    write_tokens(read_table(spark, source_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    sizes = spark.read.parquet(path).groupBy("part").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)")).alias("n"))
    first, at = {}, 0
    for row in sizes.orderBy("part").collect():
        first[row.part], at = at, at + row.n
    before = spark.createDataFrame(list(first.items()), "part int, before long")
    return (
        read_tokens(spark, path)
        .withColumns({"n_tokens": F.octet_length("ids").cast("long") / 4, "ids_crc32": F.crc32("ids")})
        .drop("ids")
        .join(before, "part")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), F.col("n_tokens").cast("long"), "ids_crc32")
    )
