"""Exact best matches of query vectors by inner product, from KD-trees over shards.

Vectors are dealt to shards of bounded size and queries to blocks; each pair of shard and
block meets in one task, so no task holds all of either.  A tree halves its shard at the
median of the widest dimension and keeps a tight box around every part.  A query visits the
part whose box promises most first and stops when no box can reach its worst kept score.
The worst kept score of a query's first shard goes with it to all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.llm.batches import map_batches
from auditlake.sources.tables import read_table
from auditlake.sources.workspace import materialize

SHARD, BLOCK, LEAF = 16_384, 2_048, 512


class Tree:
    """Parts of a shard: node k has the parts 2k + 1 and 2k + 2."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.parts: dict[int, tuple] = {}
        todo = [(0, np.argsort(ids, kind="stable"))]
        while todo:
            node, own = todo.pop()
            part = rows[own]
            low, high = part.min(axis=0), part.max(axis=0)
            leaf = len(own) <= LEAF or (low == high).all()
            self.parts[node] = (low, high, ids[own] if leaf else None, part if leaf else None)
            if not leaf:
                half = len(own) // 2
                order = np.argpartition(part[:, int((high - low).argmax())], half)
                todo += [(2 * node + 1, own[np.sort(order[:half])]), (2 * node + 2, own[np.sort(order[half:])])]

    def best(self, query_id: int, query: np.ndarray, k: int, least: float) -> list[tuple[int, int]]:
        """The k best (score, id) but for the query's own row, none below ``least``."""

        def promise(node: int) -> float:
            low, high = self.parts[node][:2]
            return np.maximum(query * low, query * high).sum()

        kept: list[tuple] = []
        heap = [(-promise(0), 0)]
        while heap and -heap[0][0] >= least:
            node = heappop(heap)[1]
            ids, rows = self.parts[node][2:]
            if ids is None:
                for child in (2 * node + 1, 2 * node + 2):
                    heappush(heap, (-promise(child), child))
                continue
            scores = rows @ query
            near = np.flatnonzero((scores >= least) & (ids != query_id))
            if len(near) > k:  # ids ascend, so a stable sort keeps the smallest of equal scores
                near = near[np.argsort(-scores[near], kind="stable")[:k]]
            kept = sorted(kept + [(-scores[i], int(ids[i])) for i in near])[:k]
            if len(kept) == k:
                least = max(least, -kept[-1][0])
        return [(int(-score), i) for score, i in kept]


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component; null if any is null, infinite or not a number."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best matches in each shard; ``queries`` has ``vec_id, vector, shard, block, least``."""
    blocks = queries.select("shard", "block").distinct()
    columns = ["shard", "block", "least", "vec_id", "vector"]
    cells = vectors.join(materialize(blocks, "blocks"), "shard").withColumn("least", F.lit(None).cast("double"))
    dealt = cells.select(columns).unionByName(queries.select(columns)).repartition("shard", "block")

    def matches(cell: list[dict]) -> list[dict]:
        rows = [r for r in cell if r["least"] is None]
        asked = [r for r in cell if r["least"] is not None]
        found = []
        for size in {len(r["vector"]) for r in asked}:
            own = [r for r in rows if len(r["vector"]) == size]
            if not own:
                continue
            table = np.array([r["vector"] for r in own], np.int64)
            most = max(abs(x) for r in cell for x in r["vector"]) if size else 0
            kind = np.float64 if most**2 * size < 2**53 else object  # both are exact
            tree = Tree(np.array([r["vec_id"] for r in own], np.int64), table.astype(kind))
            for r in asked:
                if len(r["vector"]) == size:
                    best = tree.best(r["vec_id"], np.array(r["vector"], np.int64).astype(kind), k, r["least"])
                    found += [{"query_id": r["vec_id"], "vec_id": i, "score": score} for score, i in best]
        return found

    schema = pa.schema([(name, pa.int64()) for name in ("query_id", "vec_id", "score")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, cell = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if (row["shard"], row["block"]) != place:
                    yield pa.RecordBatch.from_pylist(matches(cell), schema)
                    place, cell = (row["shard"], row["block"]), []
                cell.append(row)
        yield pa.RecordBatch.from_pylist(matches(cell), schema)

    return map_batches(dealt.sortWithinPartitions("shard", "block"), run, "query_id long, vec_id long, score long")


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The k rows with the highest inner product for every row that ``is_query`` picks.

    ``vectors`` has ``vec_id, embedding``; components become floor(scale * x).  A query's own
    row is no match, ties go to the smaller vec_id, and fewer rows give fewer matches.
    Vectors that are null or hold a null, infinite or undefined component take no part;
    only vectors of one length are compared.  Repeated rows are taken once.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``.
    """
    whole = vectors.select("vec_id", is_query.alias("asks"), scaled(F.col("embedding"), scale).alias("vector"))
    whole = materialize(whole.where("vec_id is not null and vector is not null").dropDuplicates(["vec_id"]), "vectors")
    count = whole.agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("q")).first()
    shards, blocks = -(-count.n // SHARD) or 1, -(-count.q // BLOCK) or 1
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    whole = whole.withColumn("shard", home)
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int")
    asked = whole.where("asks").withColumn("block", block).withColumn("least", F.lit(float("-inf")))
    found = materialize(search(whole, asked, k), "first-matches")
    if shards > 1:
        worst = found.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("worst"))
        others = (
            asked.join(worst.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
            .withColumn("least", F.coalesce(F.col("worst").cast("double"), "least"))
            .withColumnRenamed("shard", "first")
            .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .where("shard <> first")
        )
        found = found.unionByName(search(whole, others, k))
    in_order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best matches for every fiftieth vector among all others."""
    return top_scores(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)
