"""Hierarchy dimensions: the audit manual tree and the organisation tree.

The audit manual (``guideline``) is a three-level tree: manual, chapter, procedure.
The organisation (``audit_universe``) is a tree of divisions, business units and
planning units, and also carries a fixed-width path key ``cc_sort_order``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.levels import ancestor_closure, walk_down

MANUAL_LABEL_SEPARATOR = " > "


def manual_tree_nodes(guideline: DataFrame) -> DataFrame:
    """Every node reachable from a manual root, with its path and labels.

    Columns: id, parent_id, root_id, depth (1 at a root), code, title, sort_order (codes
    from the root down, concatenated as stored), sort_order_a (the root's code) and
    cascated_audit_manual (titles trimmed of spaces, NULL as '', joined by ' > ').
    """
    nodes = guideline.select("id", "parent_id", "code", "title")
    label = F.coalesce(F.trim(F.col("title")), F.lit(""))
    roots = nodes.where(F.col("parent_id").isNull()).select(
        "id",
        "parent_id",
        F.col("id").alias("root_id"),
        F.lit(1).alias("depth"),
        "code",
        "title",
        F.col("code").alias("sort_order"),
        F.col("code").alias("sort_order_a"),
        label.alias("cascated_audit_manual"),
    )
    children = nodes.where(F.col("parent_id").isNotNull())

    def step(j: DataFrame) -> DataFrame:
        return j.select(
            "id",
            "parent_id",
            F.col("p_root_id").alias("root_id"),
            (F.col("p_depth") + 1).alias("depth"),
            "code",
            "title",
            F.concat(F.col("p_sort_order"), F.col("code")).alias("sort_order"),
            F.col("p_sort_order_a").alias("sort_order_a"),
            F.concat_ws(MANUAL_LABEL_SEPARATOR, F.col("p_cascated_audit_manual"), label).alias(
                "cascated_audit_manual"
            ),
        )

    return walk_down(children, roots, step)


def manual_tree(guideline: DataFrame) -> DataFrame:
    return manual_tree_nodes(guideline).select(
        "id", "depth", "sort_order", "sort_order_a", "cascated_audit_manual"
    )


def level_slicer(tree: DataFrame, depth: int) -> DataFrame:
    """Distinct path keys and labels of the manual tree at one depth."""
    return (
        tree.where(F.col("depth") == depth)
        .select("sort_order", "cascated_audit_manual")
        .distinct()
    )


def audit_manual(tree_nodes: DataFrame, guideline: DataFrame) -> DataFrame:
    """One row per procedure (depth 3) with its chapter and manual, as stored."""
    g = guideline.select("id", "parent_id", "code", "title")
    procedures = tree_nodes.where(F.col("depth") == 3).select(
        F.col("id").alias("procedure_id"), F.col("parent_id").alias("chapter_id")
    )
    chapters = tree_nodes.where(F.col("depth") == 2).select(
        F.col("id").alias("chapter_id"), F.col("parent_id").alias("manual_id")
    )
    return (
        procedures.join(chapters, "chapter_id")
        .join(g.select(F.col("id").alias("procedure_id"), F.col("title").alias("procedure_title")), "procedure_id")
        .join(g.select(F.col("id").alias("chapter_id"), F.col("title").alias("chapter_title")), "chapter_id")
        .join(
            g.select(
                F.col("id").alias("manual_id"),
                F.col("code").alias("manual_code"),
                F.col("title").alias("manual_title"),
            ),
            "manual_id",
        )
        .select(
            "procedure_id", "procedure_title", "chapter_id", "chapter_title",
            "manual_id", "manual_code", "manual_title",
        )
    )


def finding_manual_codes(tree_nodes: DataFrame) -> DataFrame:
    """Map from a manual node id to its root manual's code: ``(guideline_id, manual_code)``."""
    return tree_nodes.select(F.col("id").alias("guideline_id"), F.col("sort_order_a").alias("manual_code"))


def finding_chapters(tree_nodes: DataFrame) -> DataFrame:
    """Map from a manual node id to its chapter: a procedure's parent or a chapter itself."""
    return tree_nodes.where(F.col("depth").isin(2, 3)).select(
        F.col("id").alias("guideline_id"),
        F.when(F.col("depth") == 3, F.col("parent_id")).otherwise(F.col("id")).alias("chapter_id"),
    )


def entity_master_list(universe: DataFrame) -> DataFrame:
    """One row per (cc_sort_order, au_type), NULL a value; the lowest id names the group."""
    return universe.groupBy("cc_sort_order", "au_type").agg(
        F.min_by("entity_name", "id").alias("entity_name"),
        F.min("id").alias("entity_id"),
    )


def entity_tree(universe: DataFrame) -> DataFrame:
    """Closure of the organisation tree: ``ancestor_id, node_id, distance`` (self at 0)."""
    return ancestor_closure(universe.select("id", "parent_id"))


def entity_tree_flat(universe: DataFrame, max_level: int = 4) -> DataFrame:
    """Each rooted node with the names of its ancestors by level (1 = root)."""
    nodes = universe.select("id", "parent_id", "entity_name")
    level_cols = [f"level_{k}" for k in range(1, max_level + 1)]
    roots = nodes.where(F.col("parent_id").isNull()).select(
        "id",
        F.lit(1).alias("depth"),
        *[
            (F.col("entity_name") if k == 1 else F.lit(None).cast("string")).alias(c)
            for k, c in enumerate(level_cols, start=1)
        ],
    )
    children = nodes.where(F.col("parent_id").isNotNull())

    def step(j: DataFrame) -> DataFrame:
        depth = F.col("p_depth") + 1
        return j.select(
            "id",
            depth.alias("depth"),
            *[
                F.when(depth == k, F.col("entity_name")).otherwise(F.col(f"p_{c}")).alias(c)
                for k, c in enumerate(level_cols, start=1)
            ],
        )

    return walk_down(children, roots, step)


def unrooted_nodes(nodes: DataFrame, tree_name: str) -> DataFrame:
    """Nodes whose parent chain never reaches a root, with the reason.

    ``dangling``: the chain ends at a parent id that is no node.  ``cycle``: the chain
    loops (the node is on a cycle or below one).
    """
    n = nodes.select("id", "parent_id")
    rooted = walk_down(
        n.where(F.col("parent_id").isNotNull()),
        n.where(F.col("parent_id").isNull()).select("id"),
        lambda j: j.select("id"),
    )
    unrooted = n.join(rooted, "id", "left_anti")
    ids = n.select(F.col("id").alias("_pid")).distinct()
    dangling = unrooted.join(ids, unrooted["parent_id"] == ids["_pid"], "left_anti").select("id")
    below_dangling = walk_down(
        unrooted.where(F.col("parent_id").isNotNull()),
        dangling,
        lambda j: j.select("id"),
    ).withColumn("problem", F.lit("dangling"))
    return (
        unrooted.join(below_dangling, "id", "left")
        .select(
            F.lit(tree_name).alias("table_name"),
            "id",
            F.coalesce(F.col("problem"), F.lit("cycle")).alias("problem"),
        )
    )


def manual_slicer(tree: DataFrame) -> DataFrame:
    """Manual codes and labels for the report slicer, with codes merged or renumbered.

    Duplicates are removed before the codes are rewritten and not again after, so two
    codes merged into one with the same label stay two identical rows.
    """
    from auditlake.functions.codes import remap_manual_code

    return (
        tree.select("sort_order_a", "cascated_audit_manual")
        .distinct()
        .orderBy(F.col("sort_order_a").asc_nulls_last())
        .select(remap_manual_code("sort_order_a").alias("sort_order_a"), "cascated_audit_manual")
    )
