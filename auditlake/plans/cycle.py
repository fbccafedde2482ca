"""The whole hourly cycle as one job: reload, dimensions, then every dashboard.

The source tables are reloaded first.  Everything after that is built from the copies that
this run published, never from the extract, so all tables of an hour agree with each other.
A table that can't be built stops only the tables that need it, and keeps its previous copy.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.operators import checks, findings, hierarchy, organisation, status
from auditlake.plans import dashboards, dimensions, quality, reload, reports
from auditlake.sources import publish
from auditlake.sources.tables import SourceTables
from auditlake.sources.workspace import materialize, warehouse_root

PUBLISHED, BLOCKED, FAILED = "published", "blocked", "failed"

log = logging.getLogger(__name__)


def as_delivered(name: str, published: DataFrame) -> DataFrame:
    """A published source table with the flags and references of its source.

    Publishing turns flags into booleans and missing references into 0.  Here flags are 1 and
    0 again, and a reference of 0 is NULL.
    """
    references = {column for _, child, column, _, _ in quality.REFERENCES if child == name}
    columns = {}
    for field in published.schema.fields:
        if isinstance(field.dataType, T.BooleanType):
            columns[field.name] = F.col(field.name).cast("smallint")
        elif field.name in references:
            columns[field.name] = F.nullif(F.col(field.name), F.lit(0))
    return published.withColumns(columns) if columns else published


class CycleTables(SourceTables):
    """The tables that this run has published so far, by name."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, "")

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def add(self, name: str, table: DataFrame) -> None:
        self._frames[name] = table

    @cached_property
    def manual_nodes(self) -> DataFrame:
        return materialize(hierarchy.manual_tree_nodes(self["guideline"]), "manual_nodes")

    @cached_property
    def intervals(self) -> DataFrame:
        return materialize(status.status_intervals(self["wal_state_log"], self["wal_state"]), "status_intervals")

    @cached_property
    def business_units(self) -> DataFrame:
        return checks.business_unit_rows(self["entity_master_list"])


@dataclass(frozen=True)
class Build:
    """A table: where it is published, the tables and gates it needs, and its rows."""

    folder: str
    name: str
    needs: str
    rows: Callable[[CycleTables], DataFrame]


@dataclass(frozen=True)
class Gate:
    """A check that the tables naming it in ``needs`` wait for."""

    name: str
    needs: str
    summary: Callable[[CycleTables], DataFrame]


STEPS: tuple[Build | Gate, ...] = (
    Build("dimensions", "manual_tree", "guideline",
          lambda t: t.manual_nodes.select("id", "depth", "sort_order", "sort_order_a", "cascated_audit_manual")),
    Gate("manual_tree_unique", "manual_tree",
         lambda t: checks.check_summary("manual_tree_unique", t.manual_tree, checks.manual_tree_repeats(t.manual_tree),
                                        F.col("sort_order").isNotNull())),
    Build("dimensions", "entity_tree", "manual_tree_unique audit_universe",
          lambda t: hierarchy.entity_tree(t.audit_universe)),
    Build("dimensions", "entity_master_list", "manual_tree_unique audit_universe",
          lambda t: hierarchy.entity_master_list(t.audit_universe)),
    Build("dimensions", "audit_manual", "manual_tree_unique manual_tree guideline",
          lambda t: hierarchy.audit_manual(t.manual_nodes, t.guideline)),
    Build("dimensions", "entity_tree_flat", "manual_tree_unique audit_universe",
          lambda t: hierarchy.entity_tree_flat(t.audit_universe)),
    Gate("business_unit_key_length", "entity_master_list",
         lambda t: checks.check_summary("business_unit_key_length", t.business_units,
                                        checks.business_unit_key_length_violations(t.business_units, "entity_id"),
                                        F.col("cc_sort_order").isNotNull())),
    Gate("business_unit_key_unique", "entity_master_list",
         lambda t: checks.check_summary("business_unit_key_unique", t.business_units,
                                        checks.business_unit_key_repeats(t.business_units))),
    Build("dimensions", "audit_division_bridge",
          "business_unit_key_length business_unit_key_unique auditing contains_pu audit_universe",
          lambda t: organisation.audit_division_bridge(t.auditing, t.contains_pu, t.audit_universe)),
    Build("dimensions", "division_tree", "business_unit_key_length business_unit_key_unique entity_master_list",
          lambda t: organisation.division_tree(t.entity_master_list)),
    Build("assurance", "manual_slicer", "manual_tree", lambda t: hierarchy.manual_slicer(t.manual_tree)),
    Build("assurance", "manual_chapter_slicer", "manual_tree", lambda t: hierarchy.level_slicer(t.manual_tree, 2)),
    Build("assurance", "manual_procedure_slicer", "manual_tree", lambda t: hierarchy.level_slicer(t.manual_tree, 3)),
    Build("assurance", "assurance_fact", "audit_division_bridge issue manual_tree",
          lambda t: findings.assurance_fact(t.audit_division_bridge, t.issue, t.manual_nodes)),
    Build("timing", "status_transitions", "wal_state_log wal_state",
          lambda t: t.intervals.drop("next_change_date", "next_id")),
    Build("timing", "status_durations", "status_transitions", lambda t: status.status_durations(t.intervals)),
    Build("timing", "status_aggregation", "status_durations", lambda t: status.status_aggregation(t.status_durations)),
    Build("timing", "status_moving_average", "status_aggregation",
          lambda t: status.status_moving_average(t.status_aggregation)),
    Build("status", "audit_status_input", "auditing wal_state_log wal_state",
          lambda t: status.audit_status_input(t.auditing, t.wal_state_log, t.wal_state)),
    Build("status", "audit_status_fact", "audit_division_bridge audit_status_input",
          lambda t: status.audit_status_fact(t.audit_division_bridge, t.audit_status_input)),
    Build("status", "due_date_table", "audit_status_input issue",
          lambda t: findings.due_date_table(t.issue, dashboards.AS_OF)),
    Build("timing", "audit_status_timing_input",
          "wal_state_log wal_state auditing auditor contains_pu audit_universe wal_user", reports.timing_input),
)


def _advisory_checks(t: CycleTables, root: str) -> dict[str, tuple[str, Callable[[], int | None]]]:
    """Checks that stop nothing: the tables each needs, and the figure it reports."""
    return {
        "lead_auditor_max_fanout": (
            "auditing auditor",
            lambda: findings.max_fanout(findings.lead_auditor_counts(t.auditing, t.auditor)).first()["max_rowcount"],
        ),
        "entity_key_unique": ("audit_universe", lambda: checks.entity_key_repeats(t.audit_universe).count()),
        "transition_duplicates": (
            "status_transitions",
            lambda: checks.repeated_groups(t.status_transitions, t.status_transitions.columns).count(),
        ),
        "timing_input_repeats": (
            "audit_status_timing_input",
            lambda: dashboards.timing_input_report(t.audit_status_timing_input, f"{root}/timing").first()["n_repeats"],
        ),
    }


def run_cycle(
    spark: SparkSession, source_dir: str, target_root: str, run_key: str | None = None
) -> list[reload.TableResult]:
    """Reload the source tables and build all others from them; one result per table.

    A table is ``published``, ``failed`` (its own build failed) or ``blocked`` (a gate or a
    table that it needs didn't come through).  What every check found is published as
    ``check_outcomes``: its figure, whether it passed (NULL for a plain figure or a check that
    couldn't run), and whether it is a gate.  With the ``run_key`` of a run that was stopped,
    source tables which that run published are kept and not loaded again.
    """
    resume, run_key = run_key is not None, run_key or publish.new_run_key()
    results = reload.replicate_tables(spark, source_dir, f"{target_root}/replica", run_key, resume=resume)
    t = CycleTables(spark)
    ready = set()
    for result in results:
        if result.status == PUBLISHED:
            copy = publish.read_published_version(spark, f"{target_root}/replica/{result.table_name}", run_key)
            t.add(result.table_name, as_delivered(result.table_name, copy))
            ready.add(result.table_name)

    outcomes = []
    for step in STEPS:
        may_run = ready.issuperset(step.needs.split())
        try:
            if isinstance(step, Gate):
                found = step.summary(t).first() if may_run else None
                outcomes.append((step.name, found and found["n_violations"], found and found["passed"], True))
                if found and found["passed"]:
                    ready.add(step.name)
            elif may_run:
                done = publish.publish(step.rows(t), f"{target_root}/{step.folder}/{step.name}", run_key)
                t.add(step.name, spark.read.parquet(done.version_path))
                ready.add(step.name)
                results.append(reload.TableResult(step.name, done.n_rows, PUBLISHED))
            else:
                results.append(reload.TableResult(step.name, None, BLOCKED))
        except Exception:
            # What needs this step is blocked; everything else goes on.
            log.exception("%s failed", step.name)
            if isinstance(step, Gate):
                outcomes.append((step.name, None, None, True))
            else:
                results.append(reload.TableResult(step.name, None, FAILED))

    for name, (needs, figure) in _advisory_checks(t, target_root).items():
        value = None
        if ready.issuperset(needs.split()):
            try:
                value = figure()
            except Exception:
                log.exception("check %s failed", name)
        passed = None if value is None or name == "lead_auditor_max_fanout" else value == 0
        outcomes.append((name, value, passed, False))
    schema = "check_name string, figure bigint, passed boolean, is_gate boolean"
    publish.publish(spark.createDataFrame(outcomes, schema), f"{target_root}/check_outcomes", run_key)
    return results


def run_hourly_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload, dimensions and all dashboards in one run: rows and status of every table."""
    return reload.results_frame(spark, run_cycle(spark, source_dir, warehouse_root(spark)))


RUN_HOURLY_CYCLE_SQL = f"""
WITH dimensions AS ({dashboards.REBUILD_AUDIT_DIMENSIONS_SQL}),
bridge AS (SELECT published FROM dimensions WHERE table_name = 'audit_division_bridge'),
dashboard AS (
  SELECT 'manual_slicer' AS table_name, (SELECT count(*) FROM ({reports.MANUAL_SLICER_SQL})) AS n_rows
  UNION ALL
  SELECT 'manual_chapter_slicer', (SELECT count(*) FROM ({dimensions.MANUAL_CHAPTER_SLICER_SQL}))
  UNION ALL
  SELECT 'manual_procedure_slicer', (SELECT count(*) FROM ({dimensions.MANUAL_PROCEDURE_SLICER_SQL}))
  UNION ALL
  SELECT 'assurance_fact', (SELECT count(*) FROM ({reports.ASSURANCE_FACT_SQL}))
  UNION ALL
  SELECT 'audit_status_timing_input', (SELECT count(*) FROM ({reports.AUDIT_STATUS_TIMING_INPUT_SQL}))
  UNION ALL
  SELECT * FROM ({dashboards.REFRESH_AUDIT_TIMING_DASHBOARD_SQL})
  WHERE table_name NOT IN ('entity_key_unique', 'transition_duplicates')
  UNION ALL
  SELECT * FROM ({dashboards.REFRESH_AUDIT_STATUS_DASHBOARD_SQL})
),
judged AS (
  SELECT table_name, n_rows,
         table_name NOT IN ('assurance_fact', 'audit_status_fact') OR (SELECT published FROM bridge) AS published
  FROM dashboard
  UNION ALL
  SELECT table_name, n_rows, published FROM dimensions
)
SELECT table_name, CASE WHEN published THEN n_rows END AS n_rows,
       CASE WHEN published THEN 'published' ELSE 'blocked' END AS status
FROM judged
UNION ALL
{reload.REPLICATE_SOURCE_TABLES_SQL}
"""
