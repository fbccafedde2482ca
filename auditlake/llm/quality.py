"""Quality scores of documents from gradient-boosted trees over text statistics.

Trees are grown on histograms: every statistic is cut into BINS ranges once, and splits
are chosen from sums per range.  Fitted trees are flat arrays that a whole batch of
documents walks through at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.batches import map_batches
from auditlake.llm.words import NOT_SPACE, text_groups, words
from auditlake.sources.tables import read_table
from auditlake.sources.workspace import materialize

#: Labelled documents that a model is fitted on at most, taken by a hash of their id.
SAMPLE = 20_000
TREES, DEPTH, BINS, RATE, LEAST, DAMPING = 80, 3, 64, 0.2, 10, 1.0

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"\n", b" \t", b"!", b"|", b"$%&*#", b".,;:?"]
_CLASS_OF = np.array([[value in group for group in _CLASSES] for value in range(256)], np.float64)


def statistics(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row per text: length, shares of byte classes, and how long and how varied its
    words are.  All are 0 for an empty text."""
    first, after, hashes = words(data, NOT_SPACE)
    bounds = np.searchsorted(first, starts)
    rows = np.zeros((len(starts) - 1, len(_CLASSES) + 5))
    for i, (a, b) in enumerate(zip(starts[:-1], starts[1:] - 1, strict=True)):
        if b > a:
            rows[i, : len(_CLASSES)] = np.bincount(data[a:b], minlength=256) @ _CLASS_OF / (b - a)
            own = hashes[bounds[i] : bounds[i + 1]]
            if n := len(own):
                sizes = after[bounds[i] : bounds[i + 1]] - first[bounds[i] : bounds[i + 1]]
                distinct = len(np.unique(own))
                rows[i, -5:] = np.log1p(n), sizes.mean(), sizes.max(), distinct / n, (own[1:] == own[:-1]).mean() if n > 1 else 0
    return rows


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node k of a tree has the children 2k + 1 and 2k + 2."""

    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a good document for each row of statistics."""
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        tree, row = np.arange(len(self.feature)), np.arange(len(rows))[:, None]
        for _ in range(DEPTH if len(tree) else 0):
            node = 2 * node + 1 + (rows[row, self.feature[tree, node]] > self.limit[tree, node])
        total = self.base + self.value[tree, node - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosted trees for 0/1 ``labels``; without any label, or with one kind only, a constant."""
    inner = 2**DEPTH - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    count = TREES if 0 < labels.sum() < len(labels) else 0
    trees = Trees(base, np.zeros((count, inner), np.int64), np.full((count, inner), np.inf), np.zeros((count, inner + 1)))
    if not count:
        return trees
    edges = [np.unique(np.quantile(column, np.arange(1, BINS) / BINS)) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T, strict=True)])
    total = np.full(len(rows), base)
    for t in range(count):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for k in range(inner):
            here = np.flatnonzero(node == k)
            best = (1e-9, 0, 0)
            for f, column in enumerate(binned[:, here]):
                n, g, h = (np.bincount(column, w, BINS).cumsum() for w in (None, slope[here], bend[here]))
                gain = g**2 / (h + DAMPING) + (g[-1] - g) ** 2 / (h[-1] - h + DAMPING) - g[-1] ** 2 / (h[-1] + DAMPING)
                gain[(n < LEAST) | (n[-1] - n < LEAST)] = 0
                at = int(gain.argmax())
                best = max(best, (float(gain[at]), f, at))
            right = np.zeros(len(here), bool)
            if best[0] > 1e-9:
                trees.feature[t, k], trees.limit[t, k] = best[1], edges[best[1]][best[2]]
                right = binned[best[1], here] > best[2]
            node[here] = 2 * k + 1 + right
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, bend))
        trees.value[t] = RATE * g / (h + DAMPING)
        total += trees.value[t][leaf]
    return trees


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learnt."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame) -> Trees:
    """Fit on at most SAMPLE labelled documents outside the held-out quarter."""
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    sample = materialize(usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(SAMPLE), "quality-sample")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in text_groups(batches):
            rows = statistics(data, starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(list(rows), pa.list_(pa.float64()))],
                names=["doc_id", "quality", "row"],
            )

    found = docs.select("doc_id", "text").join(sample.select("doc_id", F.col("quality").cast("int").alias("quality")), "doc_id")
    found = sorted(map_batches(found, run, "doc_id long, quality int, row array<double>").collect())
    return fit(np.array([r.row for r in found]), np.array([r.quality for r in found], np.float64))


def quality_scores(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id, score`` (0 to 1) of every document; null and empty texts score alike."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, starts in text_groups(batches):
            scores = trees.scores(statistics(data, starts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with a score of ``least`` or more, columns unchanged."""
    scores = quality_scores(docs, train(docs, labels))
    poor = materialize(scores.where(F.col("score") < least).select("doc_id").distinct(), "poor-documents")
    return docs.join(poor, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones that aren't held out."""
    docs = read_table(spark, source_dir, "documents")
    scores = quality_scores(docs, train(docs, read_table(spark, source_dir, "labels")))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
