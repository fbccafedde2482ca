"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

1. Every text becomes a set of word shingles, a 128-bit digest of that set and a MinHash
   signature.  Equal sets collapse to their smallest document.
2. Bands of the signature propose groups of possible partners.  Within a group the packed
   low bits of the minima are compared by counting equal ones; the estimate is corrected
   for chance collisions.  Only enough links to hold a cluster together leave a task.
3. In every cluster of promising documents, intersection sizes of the whole sets decide.

Groups are cut into blocks by number of rows and shingles, and pairs of blocks are
compared, so that no task holds a whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.batches import map_batches
from auditlake.llm.words import NOT_SPACE, shingles, text_groups, words
from auditlake.operators.graph import connected_components
from auditlake.sources.tables import read_table
from auditlake.sources.workspace import materialize

BANDS, ROWS = 28, 4
#: Low bits kept of each minimum, one byte each.
BITS = 8
#: How far below the wanted similarity an estimate may lie: four standard deviations.
SLACK = 0.15
#: Rows, and shingles, in a block of a group.
BLOCK_ROWS, BLOCK_SHINGLES = 512, 1_000_000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS, np.uint32)


def shingle_sets(batch: pa.RecordBatch, data: np.ndarray, starts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a group."""
    first, _, hashes = words(data, NOT_SPACE)
    bounds = np.searchsorted(first, starts)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(shingles(hashes[a:b], size)) if b > a else np.empty(0, np.uint64)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of BANDS * ROWS minima for every non-empty set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((len(sets), BANDS * ROWS), np.uint32)
    for k in range(BANDS * ROWS):
        hashed = values * _FACTORS[k]
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x2C1B3C6D)
        hashed += _OFFSETS[k]
        out[:, k] = np.minimum.reduceat(hashed, starts)
    return out


SIGNATURES = "doc_id long, n_shingles long, digest binary, bands array<long>, packed binary"


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Shingle count, set digest, band keys and packed low bits of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in text_groups(batches):
            sets = list(shingle_sets(batch, data, starts, size))
            full = [i for i, s in enumerate(sets) if len(s)]
            bands: list = [[]] * len(sets)
            packed: list = [b""] * len(sets)
            if full:
                least = minima([sets[i] for i in full])
                keys = np.zeros((len(full), BANDS), np.uint64)
                for row in range(ROWS):
                    keys = keys * np.uint64(0x9E3779B97F4A7C15) + least[:, row::ROWS]
                keys = (keys ^ (keys >> np.uint64(29))) + np.arange(BANDS, dtype=np.uint64)
                low = (least & np.uint32((1 << BITS) - 1)).astype(np.uint8)
                for at, i in enumerate(full):
                    bands[i], packed[i] = keys[at].view(np.int64), low[at].tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(packed, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "digest", "bands", "packed"],
            )

    return map_batches(docs.select("doc_id", "text"), run, SIGNATURES)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of every row of ``a`` to every row of ``b`` from packed low bits.

    Unequal sets still agree on a minimum's low bits once in 2**BITS, so that share is
    taken out of the counted agreement.
    """
    same = np.zeros((len(a), len(b)), np.float32)
    for k in range(a.shape[1]):
        same += a[:, k, None] == b[None, :, k]
    chance = 0.5**BITS
    return (same / a.shape[1] - chance) / (1 - chance)


def intersections(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of every set in ``a`` with every set in ``b``."""
    if len(a) * len(b) <= 16:
        return np.array([[len(np.intersect1d(x, y, assume_unique=True)) for y in b] for x in a], np.float64)
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    out = np.zeros((len(a), len(b)))
    for start in range(0, len(shared), 4096):
        part = shared[start : start + 4096]

        def table(sets: list[np.ndarray], part: np.ndarray = part) -> np.ndarray:
            found = np.zeros((len(sets), len(part)), np.float32)
            for row, s in enumerate(sets):
                s = s[np.searchsorted(s, part[0]) : np.searchsorted(s, part[-1], "right")]
                found[row, np.searchsorted(part, np.intersect1d(s, part, assume_unique=True))] = 1
            return found

        out += table(a) @ table(b).T
    return out


def spanning_links(linked: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> list[tuple[int, int]]:
    """A few links (smallest id, other id) with the same components as the matrix of links."""
    ids, at = np.unique(np.concatenate((rows, cols)), return_inverse=True)
    label = np.arange(len(ids))
    i, j = np.nonzero(linked)
    i, j = at[i], at[len(rows) + j]
    while len(i):
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, label[i], low)
        np.minimum.at(new, label[j], low)
        new = new[new[label]]
        if (new == label).all():
            break
        label = new
    others = np.flatnonzero(label != np.arange(len(ids)))
    return [(int(ids[label[k]]), int(ids[k])) for k in others]


def block_counts(members: DataFrame, shingles: Column) -> DataFrame:
    """Number of blocks (``cut``) of every ``group`` with more than one member.

    Written out, so that Spark sees its size and can split the large groups of a join."""
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum(shingles).alias("w")).where("n > 1")
    cut = F.greatest(F.ceil(F.col("n") / BLOCK_ROWS), F.ceil(F.col("w") / BLOCK_SHINGLES)).cast("int")
    return materialize(sizes.select("group", cut.alias("cut")), "block-counts")


def compare_blocks(members: DataFrame, payload: str, compare: Callable) -> DataFrame:
    """Links between members of the same group; columns ``a, b``.

    ``members`` has ``group, cut, doc_id`` and the binary column ``payload``.
    ``compare(payloads, payloads)`` says which pairs are linked.  Large groups are cut into
    blocks by a hash of the document; each pair of blocks meets in one place.
    """
    dealt = (
        members.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("cut")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cut") - 1)))
        .select(
            F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("place"),
            F.signum(F.col("other") - F.col("own")).cast("int").alias("side"),
            "doc_id",
            payload,
        )
    )

    def links(rows: list[tuple]) -> list[tuple[int, int]]:
        left = [r for r in rows if r[0] >= 0]
        right = [r for r in rows if r[0] < 0] or left
        if len(rows) < 2 or not left:
            return []
        linked = compare([r[2] for r in left], [r[2] for r in right])
        return spanning_links(linked, np.array([r[1] for r in left]), np.array([r[1] for r in right]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, rows, found = None, [], []
        for batch in batches:
            for at, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != place:
                    found += links(rows)
                    place, rows = at, []
                rows.append(row)
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], LINK)
            found = []
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links(rows)], LINK)

    return map_batches(dealt.repartition("place").sortWithinPartitions("place"), run, "a long, b long")


LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def near_duplicates(docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """Group documents whose shingle sets have at least ``similarity`` in common.

    Words are runs of anything but white space, A-Z counting as a-z.  A text with fewer
    than ``size`` words is one shingle; null, empty and blank texts have none and stay
    alone.  Similarity is intersection size over union size, compared exactly; links carry
    over from document to document.  Repeated rows of a document count once.  Other
    columns are ignored.

    Returns ``doc_id, n_shingles, component_id`` (smallest document in reach) and ``kept``
    (whether the document is that one).
    """
    percent = round(similarity * 10000)
    docs = docs.select("doc_id", "text")
    signed = materialize(signatures(docs, size), "signatures")
    distinct = materialize(
        signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")), "distinct-sets"
    )
    firsts = signed.join(distinct.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    def promising(a: list[bytes], b: list[bytes]) -> np.ndarray:
        low = [np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (a, b)]
        return estimated_similarity(*low) >= similarity - SLACK

    firsts = materialize(firsts.select("doc_id", "bands", "packed"), "first-signatures")
    banded = firsts.select(F.explode("bands").alias("group"), "doc_id")
    shared = banded.join(block_counts(banded, F.lit(0)), "group")
    members = shared.join(firsts.select("doc_id", "packed"), "doc_id")
    clusters = connected_components(compare_blocks(members, "packed", promising))
    clusters = materialize(clusters.select(F.col("component").alias("group"), F.col("node").alias("doc_id")), "clusters")

    def whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in text_groups(batches):
            sets = list(shingle_sets(batch, data, starts, size))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("group"),
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                names=["group", "doc_id", "n_shingles", "shingles"],
            )

    def linked(a: list[bytes], b: list[bytes]) -> np.ndarray:
        a, b = ([np.frombuffer(s, np.uint64) for s in x] for x in (a, b))
        both = intersections(a, b)
        union = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None, :] - both
        return 10000 * both >= percent * union

    close = docs.join(clusters, "doc_id").dropDuplicates(["doc_id"]).select("group", "doc_id", "text")
    sets = materialize(
        map_batches(close, whole_sets, "group long, doc_id long, n_shingles long, shingles binary"), "shingle-sets"
    )
    members = sets.join(block_counts(sets, F.col("n_shingles")), "group")
    components = connected_components(compare_blocks(members, "shingles", linked))
    by_set = distinct.join(components.withColumnRenamed("node", "first"), "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component_id")
    )
    found = signed.select("doc_id", "n_shingles", "digest").dropDuplicates(["doc_id"]).join(by_set, "digest", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def keep_distinct(docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """``docs`` with the smallest document of each near-duplicate group, columns unchanged."""
    copies = near_duplicates(docs, similarity, size).where("not kept").select("doc_id")
    return docs.join(materialize(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, linked by four-word shingles."""
    return near_duplicates(read_table(spark, source_dir, "documents"), size=4)
