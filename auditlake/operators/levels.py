"""Walks over parent-pointer trees.

Trees are stored as rows ``(id, parent_id)``.  Walks proceed in steps, each an equi-join, so every step is a distributed join and no tree is gathered in one place.
Each new level is written as Parquet under the session's checkpoint folder: the lineage
stays short whatever the depth, a lost executor recomputes at most one level, and the
optimizer knows the size of the result (small trees are broadcast by size later).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.sources.workspace import materialize


class CycleError(RuntimeError):
    """A parent chain returns to a node it already visited."""


def _cut_counting(df: DataFrame, **metrics):
    return materialize(df, "tree_level", n=F.count(F.lit(1)), **metrics)


def walk_down(
    children: DataFrame,
    roots: DataFrame,
    step: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Breadth-first expansion from ``roots`` down ``children``.

    ``children`` has ``parent_id``; ``roots`` is the first level with an ``id`` column.
    ``step`` receives children joined to the previous level, whose columns are prefixed
    ``p_``, and returns the next level with the same columns as ``roots``.  Nodes never
    reached from a root (orphans, nodes under a missing parent, cycles) are not visited.
    Returns the union of all levels.  Trees may be of any depth; more levels than nodes
    mean that an id is its own descendant, which raises ``CycleError``.
    """
    level = roots
    levels = [level]
    while True:
        parents = level.select([F.col(c).alias(f"p_{c}") for c in level.columns])
        joined = children.join(parents, children["parent_id"] == parents["p_id"], "inner")
        level, stats = _cut_counting(step(joined).select(*roots.columns))
        if not stats["n"]:
            break
        levels.append(level)
        if len(levels) % 100 == 0 and len(levels) > children.count() + 1:
            raise CycleError("more levels than nodes: an id repeats below itself")
    out = levels[0]
    for nxt in levels[1:]:
        out = out.unionByName(nxt)
    return out


def valid_edges(nodes: DataFrame) -> DataFrame:
    """``(id, parent_id)`` pairs whose parent is an existing node id."""
    ids = nodes.select(F.col("id").alias("_pid")).distinct()
    return (
        nodes.select("id", "parent_id")
        .where(F.col("parent_id").isNotNull())
        .join(ids, F.col("parent_id") == F.col("_pid"), "left_semi")
    )


def ancestor_closure(nodes: DataFrame) -> DataFrame:
    """Every node with itself (distance 0) and each ancestor by following ``parent_id``.

    Following stops at a NULL parent or at a parent id that is no node's id.  Every round
    doubles the distance covered, so a tree of depth d takes about log2(d) rounds.  Raises
    ``CycleError`` when a parent chain comes back to its start node.
    """
    edges = valid_edges(nodes).select(F.col("parent_id").alias("ancestor_id"), F.col("id").alias("node_id")).distinct()
    parts = [nodes.select(F.col("id").alias("ancestor_id"), F.col("id").alias("node_id"), F.lit(0).alias("distance")).distinct()]
    jumps, reach = edges, 1
    while True:
        known = parts[0]
        for part in parts[1:]:
            known = known.unionByName(part)
        step = jumps.select(F.col("ancestor_id").alias("_top"), F.col("node_id").alias("_from"))
        further = known.join(step, F.col("ancestor_id") == F.col("_from")).select(
            F.col("_top").alias("ancestor_id"), "node_id", (F.col("distance") + reach).alias("distance")
        )
        further, stats = _cut_counting(further, n_cycles=F.count_if(F.col("ancestor_id") == F.col("node_id")))
        if stats["n_cycles"]:
            raise CycleError("parent chain revisits a node: the tree has a cycle")
        if stats["n"] == 0:
            return known
        parts.append(further)
        reach *= 2
        # The longest way found so far and one edge more make the next jump.
        longest = further.where(F.col("distance") == reach - 1).select(F.col("ancestor_id").alias("_via"), "node_id")
        jumps = longest.join(edges.withColumnRenamed("node_id", "_at"), F.col("_via") == F.col("_at")).select("ancestor_id", "node_id")
