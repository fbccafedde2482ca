"""Organisation and audit-manual dimensions (the hourly dimension rebuild's tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.operators import hierarchy, organisation
from auditlake.plans.sql import bridge_cte, division_case, manual_tree_cte
from auditlake.sources.tables import SourceTables


def audit_division_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which hierarchy keys and divisions each audit covers (every audit at least once)."""
    t = SourceTables(spark, source_dir)
    return organisation.audit_division_bridge(t.auditing, t.contains_pu, t.audit_universe)


AUDIT_DIVISION_BRIDGE_SQL = f"""
WITH {bridge_cte()}
SELECT auditing_id, cc_sort_order, division FROM bridge
"""


def business_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business units of the organisation tree with key and name."""
    return organisation.business_units(SourceTables(spark, source_dir).audit_universe)


BUSINESS_UNITS_SQL = """
SELECT id, entity_name, cc_sort_order FROM audit_universe WHERE au_type = 'Business Unit'
"""


def division_of_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Division of every organisation node, decoded from its hierarchy key."""
    return organisation.division_of_entity(SourceTables(spark, source_dir).audit_universe)


DIVISION_OF_ENTITY_SQL = f"""
SELECT id, cc_sort_order, {division_case('cc_sort_order')} AS division FROM audit_universe
"""


def entity_master_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per hierarchy key and entity type; the lowest id names it."""
    return hierarchy.entity_master_list(SourceTables(spark, source_dir).audit_universe)


ENTITY_MASTER_LIST_SQL = """
SELECT cc_sort_order, au_type, arg_min(entity_name, id) AS entity_name, min(id) AS entity_id
FROM audit_universe GROUP BY cc_sort_order, au_type
"""


def division_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every master-list entry with its division and business unit."""
    master = hierarchy.entity_master_list(SourceTables(spark, source_dir).audit_universe)
    return organisation.division_tree(master)


DIVISION_TREE_SQL = f"""
WITH ml AS ({ENTITY_MASTER_LIST_SQL}),
bu AS (SELECT entity_name AS business_unit, cc_sort_order FROM ml WHERE au_type = 'Business Unit')
SELECT ml.cc_sort_order, {division_case('ml.cc_sort_order')} AS division, bu.business_unit
FROM ml LEFT JOIN bu ON bu.cc_sort_order = left(ml.cc_sort_order, 9)
"""


def manual_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit manual tree with depth, path key, manual code and label."""
    return hierarchy.manual_tree(SourceTables(spark, source_dir).guideline)


MANUAL_TREE_SQL = f"""
WITH {manual_tree_cte()}
SELECT id, depth, sort_order, sort_order_a, cascated_audit_manual FROM mt
"""


def manual_chapter_slicer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct chapter path keys and labels (depth 2)."""
    return hierarchy.level_slicer(manual_tree(spark, source_dir), 2)


MANUAL_CHAPTER_SLICER_SQL = f"""
WITH {manual_tree_cte()}
SELECT DISTINCT sort_order, cascated_audit_manual FROM mt WHERE depth = 2
"""


def manual_procedure_slicer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct procedure path keys and labels (depth 3)."""
    return hierarchy.level_slicer(manual_tree(spark, source_dir), 3)


MANUAL_PROCEDURE_SLICER_SQL = f"""
WITH {manual_tree_cte()}
SELECT DISTINCT sort_order, cascated_audit_manual FROM mt WHERE depth = 3
"""


def audit_manual(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per audit procedure with its chapter and manual."""
    g = SourceTables(spark, source_dir).guideline
    return hierarchy.audit_manual(hierarchy.manual_tree_nodes(g), g)


AUDIT_MANUAL_SQL = f"""
WITH {manual_tree_cte()}
SELECT p.id AS procedure_id, gp.title AS procedure_title, c.id AS chapter_id, gc.title AS chapter_title,
       m.id AS manual_id, gm.code AS manual_code, gm.title AS manual_title
FROM mt p JOIN mt c ON p.parent_id = c.id AND c.depth = 2
JOIN mt m ON c.parent_id = m.id AND m.depth = 1
JOIN guideline gp ON gp.id = p.id JOIN guideline gc ON gc.id = c.id JOIN guideline gm ON gm.id = m.id
WHERE p.depth = 3
"""


def entity_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closure of the organisation tree (fails on a parent cycle)."""
    return hierarchy.entity_tree(SourceTables(spark, source_dir).audit_universe)


ENTITY_TREE_SQL = """
WITH RECURSIVE edges AS (
  SELECT u.id, u.parent_id FROM audit_universe u WHERE u.parent_id IN (SELECT id FROM audit_universe)
),
c(ancestor_id, node_id, distance) AS (
  SELECT id, id, 0 FROM audit_universe
  UNION ALL
  SELECT e.parent_id, c.node_id, c.distance + 1 FROM c JOIN edges e ON e.id = c.ancestor_id
)
SELECT DISTINCT ancestor_id, node_id, distance FROM c
"""


def entity_tree_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rooted organisation nodes with ancestor names by level 1-4."""
    return hierarchy.entity_tree_flat(SourceTables(spark, source_dir).audit_universe)


ENTITY_TREE_FLAT_SQL = """
WITH RECURSIVE t(id, depth, level_1, level_2, level_3, level_4) AS (
  SELECT id, 1, entity_name, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
  FROM audit_universe WHERE parent_id IS NULL
  UNION ALL
  SELECT u.id, t.depth + 1, t.level_1,
         CASE WHEN t.depth + 1 = 2 THEN u.entity_name ELSE t.level_2 END,
         CASE WHEN t.depth + 1 = 3 THEN u.entity_name ELSE t.level_3 END,
         CASE WHEN t.depth + 1 = 4 THEN u.entity_name ELSE t.level_4 END
  FROM audit_universe u JOIN t ON u.parent_id = t.id
)
SELECT * FROM t
"""


def tree_cycle_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nodes of both trees that never reach a root: below a missing parent or on a cycle."""
    t = SourceTables(spark, source_dir)
    return hierarchy.unrooted_nodes(t.guideline, "guideline").unionByName(
        hierarchy.unrooted_nodes(t.audit_universe, "audit_universe")
    )


def _unrooted_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, n.id,
       CASE WHEN n.id IN (SELECT id FROM {table}_dangling) THEN 'dangling' ELSE 'cycle' END AS problem
FROM {table} n WHERE n.id NOT IN (SELECT id FROM {table}_rooted)"""


TREE_CYCLE_CHECK_SQL = f"""
WITH RECURSIVE guideline_rooted(id) AS (
  SELECT id FROM guideline WHERE parent_id IS NULL
  UNION ALL SELECT g.id FROM guideline g JOIN guideline_rooted r ON g.parent_id = r.id
),
guideline_dangling(id) AS (
  SELECT id FROM guideline WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM guideline)
  UNION ALL SELECT g.id FROM guideline g JOIN guideline_dangling d ON g.parent_id = d.id
),
audit_universe_rooted(id) AS (
  SELECT id FROM audit_universe WHERE parent_id IS NULL
  UNION ALL SELECT g.id FROM audit_universe g JOIN audit_universe_rooted r ON g.parent_id = r.id
),
audit_universe_dangling(id) AS (
  SELECT id FROM audit_universe WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM audit_universe)
  UNION ALL SELECT g.id FROM audit_universe g JOIN audit_universe_dangling d ON g.parent_id = d.id
)
{_unrooted_sql('guideline')}
UNION ALL
{_unrooted_sql('audit_universe')}
"""
