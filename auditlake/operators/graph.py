"""Connected components, and audits linked through shared planning units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node id in reach of every linked node; columns ``node, component``.

    ``links`` has the columns ``a`` and ``b``, in any order and repeated at will; rows with
    a null are left out.  Each round ties every node's neighbours to the smallest of them,
    first the larger neighbours and then the smaller ones.  Chains fold onto themselves, so
    rounds grow with the logarithm of the longest chain and need no limit.  Only minima are
    gathered per node, so a node with very many links costs no more than others.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    metrics = {"n": F.count(F.lit(1)), "total": F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))}
    edges, before = materialize(pairs.distinct(), "components", **metrics)
    while before["n"]:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        larger = both.join(smallest, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = materialize(larger.distinct(), "components")
        smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
        smaller = edges.join(smallest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        tied = smaller.unionByName(smallest.withColumnRenamed("least", "low")).distinct()
        edges, after = materialize(tied, "components", **metrics)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)


def audit_overlap_groups(auditing: DataFrame, contains_pu: DataFrame) -> DataFrame:
    """Each audit with the smallest audit id of its overlap group and the group size.

    All audits of a planning unit belong together, so each is linked to the unit's smallest
    audit only: one link per row of the bridge, however many audits share a unit.
    """
    audits = auditing.select(F.col("id").alias("auditing_id")).distinct()
    members = (
        contains_pu.where(F.col("planning_unit_id").isNotNull())
        .select("auditing_id", "planning_unit_id")
        .join(audits, "auditing_id", "left_semi")
    )
    firsts = materialize(members.groupBy("planning_unit_id").agg(F.min("auditing_id").alias("a")), "unit-firsts")
    links = members.join(firsts, "planning_unit_id").select("a", F.col("auditing_id").alias("b"))
    found = connected_components(links).withColumnRenamed("node", "auditing_id")
    groups = audits.join(found, "auditing_id", "left").select(
        "auditing_id", F.coalesce("component", "auditing_id").alias("group_id")
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("auditing_id", "group_id", "group_size")
