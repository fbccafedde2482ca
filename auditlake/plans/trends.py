"""Reports over time: month-end figures, empty reports, and what changed between reloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from auditlake.operators import findings, hierarchy, organisation, tasks, trends
from auditlake.plans.reports import STATUS_TRANSITIONS_SQL
from auditlake.plans.sql import bridge_cte, date_text
from auditlake.sources.tables import SourceTables


def _bridge(t: SourceTables) -> DataFrame:
    return organisation.audit_division_bridge(t.auditing, t.contains_pu, t.audit_universe)


def audit_status_by_month_end(
    spark: SparkSession, source_dir: str, first_month: dt.date = trends.FIRST_MONTH, last_month: dt.date = trends.LAST_MONTH
) -> DataFrame:
    """Audits per division and workflow status at every month end, past ones included."""
    t = SourceTables(spark, source_dir)
    return trends.audit_status_by_month_end(t.wal_state_log, t.wal_state, _bridge(t), first_month, last_month)


MONTHS_SQL = "SELECT CAST(unnest(generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month"
AUDIT_STATUS_BY_MONTH_END_SQL = f"""
WITH {bridge_cte()}, t AS ({STATUS_TRANSITIONS_SQL}), m AS ({MONTHS_SQL}),
ad AS (SELECT DISTINCT auditing_id, division FROM bridge),
s AS (SELECT last_day(m.month) AS month_end, t.auditing_id, arg_max(struct_pack(s := t.to_status), (t.change_date, t.id)).s AS status
      FROM m JOIN t ON t.change_date <= last_day(m.month) GROUP BY 1, 2)
SELECT s.month_end, ad.division, s.status, count(DISTINCT s.auditing_id) AS n_audits
FROM s JOIN ad ON ad.auditing_id = s.auditing_id GROUP BY 1, 2, 3
"""


def finding_backlog_by_month(
    spark: SparkSession, source_dir: str, first_month: dt.date = trends.FIRST_MONTH, last_month: dt.date = trends.LAST_MONTH
) -> DataFrame:
    """Findings opened, closed and still open at month end, per division and month."""
    t = SourceTables(spark, source_dir)
    return trends.finding_backlog_by_month(t.issue, _bridge(t), first_month, last_month)


FINDING_BACKLOG_BY_MONTH_SQL = f"""
WITH {bridge_cte()}, m AS ({MONTHS_SQL}),
ad AS (SELECT DISTINCT auditing_id, division FROM bridge),
d AS (SELECT auditing_id, is_open, {date_text('created_when')} AS c, {date_text('closed_date')} AS e FROM issue),
f AS (SELECT coalesce(ad.division, 'no_division') AS division, d.c, d.e FROM d LEFT JOIN ad ON ad.auditing_id = d.auditing_id
      WHERE d.c IS NOT NULL AND NOT (d.e IS NULL AND d.is_open IS NOT NULL AND d.is_open = 0))
SELECT f.division, m.month, count(*) FILTER (WHERE date_trunc('month', f.c) = m.month) AS n_opened,
       count(*) FILTER (WHERE date_trunc('month', f.e) = m.month) AS n_closed,
       count(*) FILTER (WHERE f.c <= last_day(m.month) AND (f.e IS NULL OR f.e > last_day(m.month))) AS n_open
FROM f, m GROUP BY 1, 2
"""


def empty_report_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which a report table stood empty, from its delete task to its insert task."""
    return tasks.empty_report_windows(SourceTables(spark, source_dir).task_history)


EMPTY_REPORT_WINDOWS_SQL = """
WITH r AS (SELECT DISTINCT left(name, length(name) - 7) AS report, completed_time AS done_at, ends_with(name, '_INSERT') AS filled
           FROM task_history WHERE state = 'SUCCEEDED' AND completed_time IS NOT NULL
             AND (ends_with(name, '_DELETE') OR ends_with(name, '_INSERT'))),
s AS (SELECT *, lag(filled, 1, TRUE) OVER w AS was_filled,
             min(CASE WHEN filled THEN done_at END) OVER (PARTITION BY report ORDER BY done_at, filled
                                                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_insert
      FROM r WINDOW w AS (PARTITION BY report ORDER BY done_at, filled))
SELECT report, done_at AS empty_from, next_insert AS empty_to FROM s WHERE was_filled AND NOT filled
"""


def control_findings_by_unit(spark: SparkSession, source_dir: str, controls: DataFrame) -> DataFrame:
    """Controls, ineffective controls and open findings of every business unit.

    ``controls`` are the records of the control register that ``loading.load_control_feed`` gives.
    """
    t = SourceTables(spark, source_dir)
    closure = hierarchy.entity_tree(t.audit_universe)
    return findings.control_findings_by_unit(controls, closure, t.audit_universe, t.contains_pu, t.issue)
