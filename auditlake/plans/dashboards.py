"""Hourly refresh jobs: dimension rebuild and the three dashboards.

Each job publishes its tables in dependency order (a table with several consumers is
written once and read back), runs its checks, and returns one summary row per table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import checks, findings, hierarchy, organisation, status
from auditlake.plans import reports
from auditlake.sources import publish
from auditlake.sources.tables import SourceTables
from auditlake.sources.workspace import materialize, warehouse_root

AS_OF = dt.date(2024, 12, 31)


class _Publisher:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.rows: list[tuple] = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        result = publish.publish(df, f"{self.root}/{name}")
        self.rows.append((name, result.n_rows))
        return self.spark.read.parquet(result.version_path)


def rebuild_audit_dimensions(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Manual tree, gate, organisation tables, gate, bridge and division tree.

    A failed gate stops only the builds after it; their previous copies stay.  What every
    check found is published as ``gate_outcomes``.
    Columns: table_name, n_rows (NULL when not published), published.
    """
    t = SourceTables(spark, source_dir)
    root = target_root or f"{warehouse_root(spark)}/dimensions"
    out = _Publisher(spark, root)
    planned = [
        "manual_tree", "entity_tree", "entity_master_list", "audit_manual",
        "entity_tree_flat", "audit_division_bridge", "division_tree",
    ]
    nodes = out.write("manual_tree_nodes", hierarchy.manual_tree_nodes(t.guideline))
    out.rows.pop()
    tree = out.write("manual_tree", nodes.select("id", "depth", "sort_order", "sort_order_a", "cascated_audit_manual"))
    gate1 = checks.check_summary(
        "manual_tree_unique", tree, checks.manual_tree_repeats(tree), F.col("sort_order").isNotNull()
    )
    outcomes = gate1.collect()
    if outcomes[0]["passed"]:
        out.write("entity_tree", hierarchy.entity_tree(t.audit_universe))
        master = out.write("entity_master_list", hierarchy.entity_master_list(t.audit_universe))
        out.write("audit_manual", hierarchy.audit_manual(nodes, t.guideline))
        out.write("entity_tree_flat", hierarchy.entity_tree_flat(t.audit_universe))
        units = checks.business_unit_rows(master)
        gate2 = checks.union_all(
            [
                checks.check_summary(
                    "business_unit_key_length",
                    units,
                    checks.business_unit_key_length_violations(units, "entity_id"),
                    F.col("cc_sort_order").isNotNull(),
                ),
                checks.check_summary("business_unit_key_unique", units, checks.business_unit_key_repeats(units)),
            ]
        ).collect()
        outcomes += gate2
        if all(r["passed"] for r in gate2):
            out.write(
                "audit_division_bridge",
                organisation.audit_division_bridge(t.auditing, t.contains_pu, t.audit_universe),
            )
            out.write("division_tree", organisation.division_tree(master))
    publish.publish(spark.createDataFrame(outcomes, gate1.schema), f"{root}/gate_outcomes")
    done = dict(out.rows)
    rows = [(name, done.get(name), name in done) for name in planned]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, published boolean")


def refresh_assurance_dashboard(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Manual slicers and the findings fact, then the advisory lead-auditor fan-out."""
    t = SourceTables(spark, source_dir)
    out = _Publisher(spark, target_root or f"{warehouse_root(spark)}/assurance")
    nodes = hierarchy.manual_tree_nodes(t.guideline)
    tree = nodes.select("id", "depth", "sort_order", "sort_order_a", "cascated_audit_manual")
    out.write("manual_slicer", hierarchy.manual_slicer(tree))
    out.write("manual_chapter_slicer", hierarchy.level_slicer(tree, 2))
    out.write("manual_procedure_slicer", hierarchy.level_slicer(tree, 3))
    bridge = organisation.audit_division_bridge(t.auditing, t.contains_pu, t.audit_universe)
    out.write("assurance_fact", findings.assurance_fact(bridge, t.issue, nodes))
    fanout = findings.max_fanout(findings.lead_auditor_counts(t.auditing, t.auditor)).first()["max_rowcount"]
    rows = out.rows + [("max_fanout", fanout)]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def refresh_audit_timing_dashboard(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Transitions, durations, monthly aggregates and moving averages, then two
    non-blocking checks reported as violating-group counts."""
    t = SourceTables(spark, source_dir)
    out = _Publisher(spark, target_root or f"{warehouse_root(spark)}/timing")
    intervals = materialize(status.status_intervals(t.wal_state_log, t.wal_state), "status_intervals")
    transitions = out.write("status_transitions", intervals.drop("next_change_date", "next_id"))
    durations = out.write("status_durations", status.status_durations(intervals))
    aggregated = out.write("status_aggregation", status.status_aggregation(durations))
    out.write("status_moving_average", status.status_moving_average(aggregated))
    n_entity = checks.entity_key_repeats(t.audit_universe).count()
    n_dupes = checks.repeated_groups(transitions, transitions.columns).count()
    rows = out.rows + [("entity_key_unique", n_entity), ("transition_duplicates", n_dupes)]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint")


def refresh_audit_timing_input(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Publish the timing input table, then check that no row of it repeats.

    Columns: n_rows, n_repeats, max_rowcount (size of the largest group of equal rows), passed.
    The repeated rows with their count, worst first, are published as
    ``audit_status_timing_input_repeats``.  A failed check doesn't undo the refresh.
    """
    root = target_root or f"{warehouse_root(spark)}/timing"
    table = publish.publish_and_read(reports.audit_status_timing_input(spark, source_dir), f"{root}/audit_status_timing_input")
    return timing_input_report(table, root)


def timing_input_report(table: DataFrame, root: str) -> DataFrame:
    """Publish the repeated rows of a timing input table under ``root`` and sum them up."""
    groups = materialize(table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("rowcount")), "timing_input_groups")
    repeats = groups.where("rowcount > 1")
    publish.publish(repeats.orderBy(F.desc("rowcount")), f"{root}/audit_status_timing_input_repeats")
    n_repeats = F.count_if(F.col("rowcount") > 1)
    return groups.agg(
        F.coalesce(F.sum("rowcount"), F.lit(0)).cast("bigint").alias("n_rows"),
        n_repeats.alias("n_repeats"),
        F.max("rowcount").alias("max_rowcount"),
        (n_repeats == 0).alias("passed"),
    )


def run_timing_input_gate(spark: SparkSession, source_dir: str, target_root: str | None = None) -> list:
    """Refresh the timing input table and raise ``GateFailed`` after the report if rows repeat."""
    report = refresh_audit_timing_input(spark, source_dir, target_root).collect()
    if not report[0]["passed"]:
        raise checks.GateFailed(f"{report[0]['n_repeats']} rows of the timing input repeat", report)
    return report


def refresh_audit_status_dashboard(
    spark: SparkSession, source_dir: str, target_root: str | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Status input first; the status fact and due-date table only after it succeeded."""
    t = SourceTables(spark, source_dir)
    out = _Publisher(spark, target_root or f"{warehouse_root(spark)}/status")
    status_input = out.write("audit_status_input", status.audit_status_input(t.auditing, t.wal_state_log, t.wal_state))
    bridge = organisation.audit_division_bridge(t.auditing, t.contains_pu, t.audit_universe)
    out.write("audit_status_fact", status.audit_status_fact(bridge, status_input))
    out.write("due_date_table", findings.due_date_table(t.issue, as_of))
    return spark.createDataFrame(out.rows, "table_name string, n_rows bigint")


# Report models refreshed in order by ``refresh_models_in_order``: Spark SQL where
# ``{name}`` stands for a source table or an earlier model.
REPORT_MODELS = (
    (
        "open_issue",
        "SELECT id, auditing_id, guideline_id, lower(trim(severity)) AS severity, due_date "
        "FROM {issue} WHERE is_open IS NOT NULL AND is_open <> 0",
    ),
    (
        "open_issue_by_audit",
        "SELECT auditing_id, count(*) AS n_open FROM {open_issue} GROUP BY auditing_id",
    ),
    (
        "audit_open_load",
        "SELECT a.id AS auditing_id, a.a_number, a.leading_auditor_id, coalesce(o.n_open, 0) AS n_open "
        "FROM {auditing} a LEFT JOIN {open_issue_by_audit} o ON o.auditing_id = a.id",
    ),
)


def refresh_models(
    spark: SparkSession, source_dir: str, models=REPORT_MODELS, target_root: str | None = None
) -> DataFrame:
    """Refresh each ``(name, sql)`` model in order and publish it; later models read
    earlier published ones.  Returns ``step, table_name, n_rows``."""
    t = SourceTables(spark, source_dir)
    root = target_root or f"{warehouse_root(spark)}/models"
    views = {}
    for name in ("auditing", "auditor", "audit_universe", "contains_pu", "guideline", "issue", "wal_state", "wal_state_log"):
        views[name] = t[name]
    rows = []
    for step, (name, sql) in enumerate(models, start=1):
        frame = spark.sql(sql, **{k: v for k, v in views.items() if "{" + k + "}" in sql})
        result = publish.publish(frame, f"{root}/{name}")
        views[name] = spark.read.parquet(result.version_path)
        rows.append((step, name, result.n_rows))
    return spark.createDataFrame(rows, "step int, table_name string, n_rows bigint")


def refresh_models_in_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the report models in order (see ``REPORT_MODELS``)."""
    return refresh_models(spark, source_dir)


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


def _dashboard_sql():
    from auditlake.plans import dimensions as d
    from auditlake.plans import quality as q
    from auditlake.plans import reports as r
    from auditlake.plans.sql import manual_tree_cte

    master_bu = f"(SELECT * FROM ({d.ENTITY_MASTER_LIST_SQL}) WHERE au_type = 'Business Unit')"
    gates = f"""
WITH {manual_tree_cte()},
g AS (
  SELECT {_count(q.CHECK_MANUAL_TREE_UNIQUE_SQL.replace('WITH ' + manual_tree_cte(), ''))} = 0
         AND (SELECT count(sort_order) FROM mt) > 0 AS ok1,
         (SELECT count(*) FROM {master_bu} WHERE cc_sort_order IS NOT NULL AND length(cc_sort_order) <> 9) = 0
         AND (SELECT count(cc_sort_order) FROM {master_bu}) > 0
         AND (SELECT count(*) FROM (SELECT cc_sort_order FROM {master_bu} GROUP BY 1 HAVING count(*) > 1)) = 0 AS ok2
)"""
    after1 = [
        ("entity_tree", d.ENTITY_TREE_SQL),
        ("entity_master_list", d.ENTITY_MASTER_LIST_SQL),
        ("audit_manual", d.AUDIT_MANUAL_SQL),
        ("entity_tree_flat", d.ENTITY_TREE_FLAT_SQL),
    ]
    after2 = [("audit_division_bridge", d.AUDIT_DIVISION_BRIDGE_SQL), ("division_tree", d.DIVISION_TREE_SQL)]
    parts = ["SELECT 'manual_tree' AS table_name, (SELECT count(*) FROM mt) AS n_rows, TRUE AS published"]
    parts += [f"SELECT '{n}', CASE WHEN ok1 THEN {_count(s)} END, ok1 FROM g" for n, s in after1]
    parts += [f"SELECT '{n}', CASE WHEN ok1 AND ok2 THEN {_count(s)} END, ok1 AND ok2 FROM g" for n, s in after2]
    rebuild = gates + "\n" + "\nUNION ALL\n".join(parts)

    timing = "\nUNION ALL\n".join(
        [
            f"SELECT 'status_transitions' AS table_name, {_count(r.STATUS_TRANSITIONS_SQL)} AS n_rows",
            f"SELECT 'status_durations', {_count(r.STATUS_DURATIONS_SQL)}",
            f"SELECT 'status_aggregation', {_count(r.STATUS_AGGREGATION_SQL)}",
            f"SELECT 'status_moving_average', {_count(r.STATUS_MOVING_AVERAGE_SQL)}",
            f"SELECT 'entity_key_unique', {_count(q.CHECK_ENTITY_KEY_UNIQUE_SQL)}",
            f"SELECT 'transition_duplicates', {_count('SELECT * FROM (' + r.STATUS_TRANSITIONS_SQL + ') GROUP BY ALL HAVING count(*) > 1')}",
        ]
    )
    status_sql = "\nUNION ALL\n".join(
        [
            f"SELECT 'audit_status_input' AS table_name, {_count(r.AUDIT_STATUS_INPUT_SQL)} AS n_rows",
            f"SELECT 'audit_status_fact', {_count(r.AUDIT_STATUS_FACT_SQL)}",
            f"SELECT 'due_date_table', {_count(r.DUE_DATE_TABLE_SQL)}",
        ]
    )
    models = """
SELECT 1 AS step, 'open_issue' AS table_name, count(*) AS n_rows FROM issue WHERE is_open IS NOT NULL AND is_open <> 0
UNION ALL
SELECT 2, 'open_issue_by_audit', count(DISTINCT auditing_id) + max(CASE WHEN auditing_id IS NULL THEN 1 ELSE 0 END)
FROM issue WHERE is_open IS NOT NULL AND is_open <> 0
UNION ALL
SELECT 3, 'audit_open_load', count(*) FROM auditing
"""
    return rebuild, timing, status_sql, models


(
    REBUILD_AUDIT_DIMENSIONS_SQL,
    REFRESH_AUDIT_TIMING_DASHBOARD_SQL,
    REFRESH_AUDIT_STATUS_DASHBOARD_SQL,
    REFRESH_MODELS_IN_ORDER_SQL,
) = _dashboard_sql()
