"""Organisation lookups: divisions, business units and the audit-to-division bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.codes import NO_DIVISION, business_unit_prefix, decode_division

BUSINESS_UNIT = "Business Unit"


def entities_of_type(universe: DataFrame, au_type: str) -> DataFrame:
    """Rows of one exact entity type (case and spaces matter)."""
    return universe.where(F.col("au_type") == au_type)


def business_units(universe: DataFrame) -> DataFrame:
    return entities_of_type(universe, BUSINESS_UNIT).select("id", "entity_name", "cc_sort_order")


def division_of_entity(universe: DataFrame) -> DataFrame:
    return universe.select("id", "cc_sort_order", decode_division("cc_sort_order").alias("division"))


def division_tree(master_list: DataFrame) -> DataFrame:
    """Every master-list entry with its division and business unit (by 9-character prefix).

    An equi-join on the prefix; entries without a matching unit keep one row with a NULL
    unit, and repeated unit keys fan out (the unit-key gate guards against that).
    """
    units = entities_of_type(master_list, BUSINESS_UNIT).select(
        F.col("cc_sort_order").alias("unit_key"), F.col("entity_name").alias("business_unit")
    )
    entries = master_list.select("cc_sort_order").withColumn(
        "prefix", business_unit_prefix("cc_sort_order")
    )
    return entries.join(units, entries["prefix"] == units["unit_key"], "left").select(
        "cc_sort_order", decode_division("cc_sort_order").alias("division"), "business_unit"
    )


def audit_unit_links(contains_pu: DataFrame, universe: DataFrame) -> DataFrame:
    """Distinct ``(auditing_id, cc_sort_order)`` of the units linked to each audit.

    Unknown unit ids and units without a key give a NULL key.  Repeated links collapse
    in a partial aggregation before any other shuffle.
    """
    units = universe.select(F.col("id").alias("planning_unit_id"), "cc_sort_order")
    return (
        contains_pu.select("auditing_id", "planning_unit_id")
        .join(units, "planning_unit_id", "left")
        .select("auditing_id", "cc_sort_order")
        .distinct()
    )


def audit_division_bridge(auditing: DataFrame, contains_pu: DataFrame, universe: DataFrame) -> DataFrame:
    """Which hierarchy keys and divisions each audit covers; every audit has a row.

    Columns: auditing_id, cc_sort_order (NULL without a known unit), division.
    """
    audits = auditing.select(F.col("id").alias("auditing_id"))
    links = audit_unit_links(contains_pu, universe)
    return (
        audits.join(links, "auditing_id", "left")
        .select("auditing_id", "cc_sort_order", decode_division("cc_sort_order").alias("division"))
        .distinct()
    )


def audit_divisions(bridge: DataFrame) -> DataFrame:
    """Distinct ``(auditing_id, division)`` pairs of the bridge."""
    return bridge.select("auditing_id", "division").distinct()


def finding_divisions(findings: DataFrame, bridge: DataFrame, split_null_keys: bool = True) -> DataFrame:
    """Attach to each finding every division of its audit.

    Findings whose ``auditing_id`` is NULL or unknown get ``no_division``.  With
    ``split_null_keys`` findings with a NULL audit skip the join, so a mass of NULL keys
    never lands in one task; inputs already aggregated per audit do not need that.
    """
    divisions = audit_divisions(bridge)
    if not split_null_keys:
        return findings.join(divisions, "auditing_id", "left").withColumn(
            "division", F.coalesce(F.col("division"), F.lit(NO_DIVISION))
        )
    keyed = findings.where(F.col("auditing_id").isNotNull())
    unkeyed = findings.where(F.col("auditing_id").isNull()).withColumn("division", F.lit(NO_DIVISION))
    joined = keyed.join(divisions, "auditing_id", "left").withColumn(
        "division", F.coalesce(F.col("division"), F.lit(NO_DIVISION))
    )
    return joined.unionByName(unkeyed)
