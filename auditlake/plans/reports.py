"""Report tables of the assurance, audit-status and audit-timing dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import access, findings, hierarchy, organisation, status
from auditlake.plans.dimensions import ENTITY_TREE_SQL
from auditlake.plans.sql import bridge_cte, date_text, division_case, manual_tree_cte
from auditlake.sources.tables import SourceTables

AS_OF = dt.date(2024, 12, 31)


def _bridge(t: SourceTables) -> DataFrame:
    return organisation.audit_division_bridge(t.auditing, t.contains_pu, t.audit_universe)


def _open(alias: str = "") -> str:
    p = f"{alias}." if alias else ""
    return f"{p}is_open IS NOT NULL AND {p}is_open <> 0"


# ---------------------------------------------------------------- assurance dashboard


def manual_slicer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manual codes and labels of the assurance report, five codes merged or renumbered."""
    return hierarchy.manual_slicer(hierarchy.manual_tree(SourceTables(spark, source_dir).guideline))


MANUAL_SLICER_SQL = f"""
WITH {manual_tree_cte()},
d AS (SELECT DISTINCT sort_order_a, cascated_audit_manual FROM mt)
SELECT CASE sort_order_a WHEN ' 243' THEN ' 043' WHEN ' 251' THEN ' 051' WHEN ' 252' THEN ' 252'
            WHEN ' 452' THEN ' 252' WHEN ' 272' THEN ' 072' ELSE sort_order_a END AS sort_order_a,
       cascated_audit_manual
FROM d ORDER BY d.sort_order_a
"""


def assurance_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finding count per audit, division and manual; audits without findings keep 0."""
    t = SourceTables(spark, source_dir)
    return findings.assurance_fact(_bridge(t), t.issue, hierarchy.manual_tree_nodes(t.guideline))


ASSURANCE_FACT_SQL = f"""
WITH {manual_tree_cte()}, {bridge_cte()},
ad AS (SELECT DISTINCT auditing_id, division FROM bridge),
c AS (SELECT i.auditing_id, mt.sort_order_a AS manual_code, count(*) AS n
      FROM issue i LEFT JOIN mt ON mt.id = i.guideline_id WHERE i.auditing_id IS NOT NULL GROUP BY 1, 2)
SELECT ad.auditing_id, ad.division, c.manual_code, coalesce(c.n, 0) AS n_findings
FROM ad LEFT JOIN c ON c.auditing_id = ad.auditing_id
"""


def lead_auditor_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit rows per audit number and lead-auditor name, largest first."""
    t = SourceTables(spark, source_dir)
    return findings.lead_auditor_counts(t.auditing, t.auditor)


def lead_auditor_max_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest group of ``lead_auditor_counts`` (advisory)."""
    return findings.max_fanout(lead_auditor_counts(spark, source_dir))


def findings_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Findings and distinct audits per manual chapter."""
    t = SourceTables(spark, source_dir)
    return findings.findings_by_category(t.issue, hierarchy.manual_tree_nodes(t.guideline))


FINDINGS_BY_CATEGORY_SQL = f"""
WITH {manual_tree_cte()},
ch AS (SELECT id AS guideline_id, CASE WHEN depth = 3 THEN parent_id ELSE id END AS chapter_id
       FROM mt WHERE depth IN (2, 3)),
f AS (SELECT i.auditing_id, ch.chapter_id FROM issue i LEFT JOIN ch ON ch.guideline_id = i.guideline_id),
g AS (SELECT chapter_id, count(*) AS n_findings, count(DISTINCT auditing_id) AS n_audits FROM f GROUP BY chapter_id)
SELECT g.chapter_id, m.sort_order_a AS manual_code, g.n_findings, g.n_audits
FROM g LEFT JOIN mt m ON m.id = g.chapter_id AND m.depth = 2
"""


def open_findings_by_division(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open findings per division and severity."""
    t = SourceTables(spark, source_dir)
    return findings.open_findings_by_division(t.issue, _bridge(t))


OPEN_FINDINGS_BY_DIVISION_SQL = f"""
WITH {bridge_cte()},
ad AS (SELECT DISTINCT auditing_id, division FROM bridge),
o AS (SELECT auditing_id, coalesce(lower(trim(severity)), 'unknown') AS severity FROM issue WHERE {_open()})
SELECT coalesce(ad.division, 'no_division') AS division, o.severity, count(*) AS n_open
FROM o LEFT JOIN ad ON ad.auditing_id = o.auditing_id GROUP BY 1, 2
"""


def finding_closure_rate_by_manual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of closed findings closed by their due date, per manual."""
    t = SourceTables(spark, source_dir)
    return findings.closure_rate_by_manual(t.issue, hierarchy.manual_tree_nodes(t.guideline))


FINDING_CLOSURE_RATE_BY_MANUAL_SQL = f"""
WITH {manual_tree_cte()},
r AS (SELECT mt.sort_order_a AS manual_code, {date_text('i.closed_date')} AS c, {date_text('i.due_date')} AS d
      FROM issue i LEFT JOIN mt ON mt.id = i.guideline_id)
SELECT manual_code, count(*) AS n_closed, count(*) FILTER (WHERE d IS NOT NULL AND c <= d) AS n_on_time,
       count(*) FILTER (WHERE d IS NOT NULL AND c <= d) / count(*) AS on_time_rate
FROM r WHERE c IS NOT NULL GROUP BY manual_code
"""


def repeat_findings_per_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Procedures with findings in two or more audits of the same planning unit."""
    t = SourceTables(spark, source_dir)
    return findings.repeat_findings_per_unit(t.issue, t.contains_pu)


REPEAT_FINDINGS_PER_UNIT_SQL = """
WITH ap AS (SELECT DISTINCT auditing_id, guideline_id FROM issue
            WHERE auditing_id IS NOT NULL AND guideline_id IS NOT NULL),
l AS (SELECT DISTINCT auditing_id, planning_unit_id FROM contains_pu WHERE planning_unit_id IS NOT NULL)
SELECT l.planning_unit_id, ap.guideline_id, count(*) AS n_audits
FROM ap JOIN l ON ap.auditing_id = l.auditing_id GROUP BY 1, 2 HAVING count(*) >= 2
"""


def sample_findings_for_review(spark: SparkSession, source_dir: str, k: int = 25, seed: int = 20240101) -> DataFrame:
    """A seeded random sample of up to ``k`` findings per division."""
    t = SourceTables(spark, source_dir)
    return findings.sample_findings(t.issue, _bridge(t), k, seed)


# ---------------------------------------------------------------- audit status dashboard


def audit_status_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each audit with its current status and the date it was reached."""
    t = SourceTables(spark, source_dir)
    return status.audit_status_input(t.auditing, t.wal_state_log, t.wal_state)


AUDIT_STATUS_INPUT_SQL = """
WITH l AS (SELECT auditing_id, wal_state_id, change_date,
                  row_number() OVER (PARTITION BY auditing_id ORDER BY change_date DESC, id DESC) AS rn
           FROM wal_state_log WHERE wal_state_id IS NOT NULL)
SELECT a.id AS auditing_id, a.a_number, s.name AS status, l.change_date AS status_date
FROM auditing a LEFT JOIN l ON l.auditing_id = a.id AND l.rn = 1 LEFT JOIN wal_state s ON s.id = l.wal_state_id
"""


def audit_status_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct audits per division and current status."""
    t = SourceTables(spark, source_dir)
    return status.audit_status_fact(_bridge(t), status.audit_status_input(t.auditing, t.wal_state_log, t.wal_state))


AUDIT_STATUS_FACT_SQL = f"""
WITH {bridge_cte()}, si AS ({AUDIT_STATUS_INPUT_SQL})
SELECT b.division, si.status, count(DISTINCT b.auditing_id) AS n_audits
FROM bridge b JOIN si ON si.auditing_id = b.auditing_id GROUP BY 1, 2
"""


def due_date_table(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Open findings per due date with days overdue and band."""
    return findings.due_date_table(SourceTables(spark, source_dir).issue, as_of)


DUE_DATE_TABLE_SQL = f"""
WITH o AS (SELECT {date_text('due_date')} AS due_date FROM issue WHERE {_open()}),
g AS (SELECT due_date, count(*) AS n_open, CAST(date_diff('day', due_date, DATE '2024-12-31') AS INTEGER) AS d
      FROM o GROUP BY due_date)
SELECT due_date, n_open, d AS days_overdue,
       CASE WHEN d IS NULL THEN 'no date' WHEN d <= 0 THEN 'not due' WHEN d <= 30 THEN '1-30'
            WHEN d <= 90 THEN '31-90' ELSE 'over 90' END AS band
FROM g
"""


def overdue_findings_by_auditor(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Overdue open findings per lead auditor with the worst delay."""
    t = SourceTables(spark, source_dir)
    return findings.overdue_findings_by_auditor(t.issue, t.auditing, t.auditor, as_of)


OVERDUE_FINDINGS_BY_AUDITOR_SQL = f"""
WITH o AS (SELECT auditing_id, {date_text('due_date')} AS due FROM issue WHERE {_open()}),
od AS (SELECT * FROM o WHERE due < DATE '2024-12-31'),
ld AS (SELECT a.id, CASE WHEN a.leading_auditor_id IN (SELECT id FROM auditor) THEN a.leading_auditor_id END AS auditor_id
       FROM auditing a)
SELECT ld.auditor_id, count(*) AS n_overdue,
       max(CAST(date_diff('day', od.due, DATE '2024-12-31') AS INTEGER)) AS max_days_overdue
FROM od LEFT JOIN ld ON ld.id = od.auditing_id GROUP BY 1
"""


def auditor_workload_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audits led and budgeted hours per lead auditor and month of planned start."""
    return findings.auditor_workload_by_month(SourceTables(spark, source_dir).auditing)


AUDITOR_WORKLOAD_BY_MONTH_SQL = f"""
SELECT leading_auditor_id AS auditor_id, CAST(date_trunc('month', {date_text('planned_start_date')}) AS DATE) AS month,
       count(*) AS n_audits, sum(budget_hours) AS total_budget_hours
FROM auditing WHERE {date_text('planned_start_date')} IS NOT NULL GROUP BY 1, 2
"""


def unaudited_planning_units(spark: SparkSession, source_dir: str, since: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """Planning units (entities and processes) without an audit planned since the cut-off."""
    t = SourceTables(spark, source_dir)
    return findings.unaudited_planning_units(t.audit_universe, t.contains_pu, t.auditing, since)


UNAUDITED_PLANNING_UNITS_SQL = f"""
WITH s AS (SELECT c.planning_unit_id, max({date_text('a.planned_start_date')}) AS last_audit_start
           FROM contains_pu c JOIN auditing a ON a.id = c.auditing_id GROUP BY 1)
SELECT u.id, u.cc_sort_order, u.entity_name, s.last_audit_start
FROM audit_universe u LEFT JOIN s ON s.planning_unit_id = u.id
WHERE u.au_type IN ('Entity', 'Process') AND (s.last_audit_start IS NULL OR s.last_audit_start < DATE '2022-01-01')
"""

# ---------------------------------------------------------------- audit timing dashboard


def _transitions(t: SourceTables) -> DataFrame:
    return status.status_transitions(t.wal_state_log, t.wal_state)


def _intervals(t: SourceTables) -> DataFrame:
    return status.status_intervals(t.wal_state_log, t.wal_state)


def status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per real status change of an audit, with the previous status."""
    return _transitions(SourceTables(spark, source_dir))


STATUS_TRANSITIONS_SQL = """
WITH r AS (SELECT id, auditing_id, wal_state_id, change_date,
                  lag(wal_state_id) OVER (PARTITION BY auditing_id ORDER BY change_date, id) AS prev
           FROM wal_state_log WHERE wal_state_id IS NOT NULL)
SELECT r.id, r.auditing_id, pf.name AS from_status, pt.name AS to_status, r.change_date
FROM r LEFT JOIN wal_state pt ON pt.id = r.wal_state_id LEFT JOIN wal_state pf ON pf.id = r.prev
WHERE r.prev IS NULL OR r.prev <> r.wal_state_id
"""


def status_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole days each audit spent in each status (NULL for the current one)."""
    return status.status_durations(_intervals(SourceTables(spark, source_dir)))


STATUS_DURATIONS_SQL = f"""
WITH t AS ({STATUS_TRANSITIONS_SQL})
SELECT id, auditing_id, to_status AS status, change_date,
       CAST(date_diff('day', change_date, lead(change_date) OVER (PARTITION BY auditing_id ORDER BY change_date, id))
            AS INTEGER) AS days_in_status
FROM t
"""


def status_aggregation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed-duration statistics per status and calendar month."""
    return status.status_aggregation(status.status_durations(_intervals(SourceTables(spark, source_dir))))


STATUS_AGGREGATION_SQL = f"""
WITH d AS ({STATUS_DURATIONS_SQL})
SELECT status, CAST(date_trunc('month', change_date) AS DATE) AS period, count(*) AS n_closed,
       CAST(sum(days_in_status) AS BIGINT) AS total_days, min(days_in_status) AS min_days,
       max(days_in_status) AS max_days, sum(days_in_status) / count(*) AS mean_days
FROM d WHERE days_in_status IS NOT NULL GROUP BY 1, 2
"""


def status_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing three-month mean duration per status, weighted by count."""
    return status.status_moving_average(status_aggregation(spark, source_dir))


STATUS_MOVING_AVERAGE_SQL = f"""
WITH a AS ({STATUS_AGGREGATION_SQL})
SELECT status, period, sum(total_days) OVER w / sum(n_closed) OVER w AS moving_avg_days
FROM a WINDOW w AS (PARTITION BY status ORDER BY year(period) * 12 + month(period)
                    RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def audit_cycle_time_by_division(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from first status to closing, per division and closing year."""
    t = SourceTables(spark, source_dir)
    return status.audit_cycle_time(_transitions(t), _bridge(t))


AUDIT_CYCLE_TIME_BY_DIVISION_SQL = f"""
WITH {bridge_cte()}, t AS ({STATUS_TRANSITIONS_SQL}),
p AS (SELECT auditing_id, min(change_date) AS s, min(change_date) FILTER (WHERE to_status = 'Closed') AS c
      FROM t GROUP BY auditing_id),
cl AS (SELECT auditing_id, CAST(date_diff('day', s, c) AS INTEGER) AS cycle_days, CAST(year(c) AS INTEGER) AS close_year
       FROM p WHERE c IS NOT NULL),
d AS (SELECT DISTINCT auditing_id, division FROM bridge)
SELECT d.division, cl.close_year, count(*) AS n_audits, CAST(median(cl.cycle_days) AS DOUBLE) AS median_days,
       avg(cl.cycle_days) AS mean_days
FROM cl JOIN d ON d.auditing_id = cl.auditing_id GROUP BY 1, 2
"""


def audit_status_timing_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide timing input: every status change with audit, location, hierarchy key,
    status rank, lead auditor and the user who entered it (one row per linked unit)."""
    return timing_input(SourceTables(spark, source_dir))


def timing_input(t: SourceTables) -> DataFrame:
    """Rows of the timing input from the tables that ``t`` gives access to."""
    log = t.wal_state_log.select(
        F.col("id").alias("log_id"), "wal_state_id", "changed_by", F.date_format("entered_at", "yyyy-MM-dd HH:mm:ss").alias("metatime")
    )
    trans = _transitions(t).join(log, F.col("id") == F.col("log_id"), "left")
    ranks = t.wal_state.select(F.col("id").alias("wal_state_id"), "ws_sort_order", "ws_status_rank")
    current = status.audit_status_input(t.auditing, t.wal_state_log, t.wal_state).select(
        "auditing_id", F.col("status").alias("audit_status")
    )
    audits = t.auditing.select(
        F.col("id").alias("auditing_id"),
        F.col("a_number").alias("audit_number"),
        F.col("title").alias("audit_title"),
        "leading_auditor_id",
    )
    leads = t.auditor.select(
        F.col("id").alias("leading_auditor_id"),
        F.concat_ws(" ", "firstname", "lastname").alias("lead_auditor"),
    )
    users = t.wal_user.select(
        F.col("id").alias("changed_by"), F.concat_ws(" ", "firstname", "lastname").alias("auditor")
    )
    units = t.audit_universe.select(
        F.col("id").alias("planning_unit_id"), "city", "postal_code", "country", "country_code", "cc_sort_order"
    )
    locations = t.contains_pu.select("auditing_id", "planning_unit_id").distinct().join(units, "planning_unit_id")
    return (
        trans.join(audits, "auditing_id", "left")
        .join(leads, "leading_auditor_id", "left")
        .join(users, "changed_by", "left")
        .join(ranks, "wal_state_id", "left")
        .join(current, "auditing_id", "left")
        .join(locations, "auditing_id", "left")
        .select(
            "city", "postal_code", "country", "country_code", "cc_sort_order", "audit_number", "audit_title",
            "audit_status", "ws_sort_order", "lead_auditor", "auditor", "metatime", "from_status", "to_status",
            "ws_status_rank", "change_date",
        )
    )


# ---------------------------------------------------------------- security


def security_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Organisation nodes each user may see: granted subtrees plus all nodes for global users."""
    t = SourceTables(spark, source_dir)
    closure = hierarchy.entity_tree(t.audit_universe)
    return access.security_map(access.default_grants(t.wal_user), closure, t.audit_universe)


SECURITY_MAP_SQL = f"""
WITH closure AS ({ENTITY_TREE_SQL}),
g AS (SELECT id AS user_id, 101 + id % 78 AS node, coalesce(department = 'Audit', FALSE) AS is_global
      FROM wal_user WHERE is_active = 1)
SELECT g.user_id, c.node_id FROM g JOIN closure c ON c.ancestor_id = g.node
UNION
SELECT g.user_id, u.id AS node_id FROM g JOIN audit_universe u ON g.is_global
"""


# ---------------------------------------------------------------- process views


def status_transition_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How audits move through the workflow: changes and audits per status pair."""
    return status.transition_matrix(_transitions(SourceTables(spark, source_dir)))


STATUS_TRANSITION_MATRIX_SQL = f"""
WITH t AS ({STATUS_TRANSITIONS_SQL})
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT auditing_id) AS n_audits
FROM t GROUP BY from_status, to_status
"""


def reopened_audits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audits that left a final status for a non-final one, with count and last date."""
    t = SourceTables(spark, source_dir)
    return status.reopened_audits(_transitions(t), t.wal_state)


REOPENED_AUDITS_SQL = f"""
WITH t AS ({STATUS_TRANSITIONS_SQL}),
f AS (SELECT name, bool_or(is_final = 1) AS final FROM wal_state GROUP BY name)
SELECT t.auditing_id, count(*) AS n_reopens, max(t.change_date) AS last_reopened
FROM t LEFT JOIN f ff ON ff.name = t.from_status LEFT JOIN f ft ON ft.name = t.to_status
WHERE coalesce(ff.final, FALSE) AND NOT coalesce(ft.final, FALSE)
GROUP BY t.auditing_id
"""


def open_finding_aging(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Open findings per severity and age band since creation, as of a reporting date."""
    return findings.open_finding_aging(SourceTables(spark, source_dir).issue, as_of)


OPEN_FINDING_AGING_SQL = f"""
WITH o AS (SELECT coalesce(lower(trim(severity)), 'unknown') AS severity,
                  CAST(date_diff('day', {date_text('created_when')}, DATE '2024-12-31') AS INTEGER) AS age
           FROM issue WHERE {_open()})
SELECT severity,
       CASE WHEN age IS NULL THEN 'no date' WHEN age <= 90 THEN '0-90' WHEN age <= 180 THEN '91-180'
            WHEN age <= 365 THEN '181-365' ELSE 'over 365' END AS age_band,
       count(*) AS n_open, max(age) AS max_age_days
FROM o GROUP BY 1, 2
"""


def planning_unit_coverage_by_division(
    spark: SparkSession, source_dir: str, since: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Audit-universe coverage: planning units per division with an audit planned since the cut-off."""
    t = SourceTables(spark, source_dir)
    return findings.planning_unit_coverage(t.audit_universe, t.contains_pu, t.auditing, since)


PLANNING_UNIT_COVERAGE_BY_DIVISION_SQL = f"""
WITH c AS (SELECT DISTINCT cp.planning_unit_id AS id FROM contains_pu cp JOIN auditing a ON a.id = cp.auditing_id
           WHERE {date_text('a.planned_start_date')} >= DATE '2024-01-01'),
u AS (SELECT id, {division_case('cc_sort_order')} AS division FROM audit_universe WHERE au_type IN ('Entity', 'Process'))
SELECT u.division, count(*) AS n_units, count(c.id) AS n_covered, count(c.id) / count(*) AS coverage
FROM u LEFT JOIN c ON c.id = u.id GROUP BY u.division
"""


AUDIT_STATUS_TIMING_INPUT_SQL = f"""
WITH t AS ({STATUS_TRANSITIONS_SQL}),
si AS ({AUDIT_STATUS_INPUT_SQL}),
loc AS (SELECT d.auditing_id, u.city, u.postal_code, u.country, u.country_code, u.cc_sort_order
        FROM (SELECT DISTINCT auditing_id, planning_unit_id FROM contains_pu) d
        JOIN audit_universe u ON u.id = d.planning_unit_id)
SELECT u.city, u.postal_code, u.country, u.country_code, u.cc_sort_order, a.a_number AS audit_number,
       a.title AS audit_title, si.status AS audit_status, ws.ws_sort_order,
       CASE WHEN b.id IS NULL THEN NULL ELSE concat_ws(' ', b.firstname, b.lastname) END AS lead_auditor,
       CASE WHEN wu.id IS NULL THEN NULL ELSE concat_ws(' ', wu.firstname, wu.lastname) END AS auditor,
       strftime(l.entered_at, '%Y-%m-%d %H:%M:%S') AS metatime, t.from_status, t.to_status, ws.ws_status_rank,
       t.change_date
FROM t
LEFT JOIN wal_state_log l ON l.id = t.id
LEFT JOIN auditing a ON a.id = t.auditing_id
LEFT JOIN auditor b ON b.id = a.leading_auditor_id
LEFT JOIN wal_user wu ON wu.id = l.changed_by
LEFT JOIN wal_state ws ON ws.id = l.wal_state_id
LEFT JOIN si ON si.auditing_id = t.auditing_id
LEFT JOIN loc u ON u.auditing_id = t.auditing_id
"""


def visible_findings_by_user(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Open and overdue findings in the part of the organisation that each user may see."""
    t = SourceTables(spark, source_dir)
    closure = hierarchy.entity_tree(t.audit_universe)
    return access.visible_findings(access.default_grants(t.wal_user), closure, t.audit_universe, t.contains_pu, t.issue, as_of)


VISIBLE_FINDINGS_BY_USER_SQL = f"""
WITH s AS ({SECURITY_MAP_SQL}),
v AS (SELECT DISTINCT s.user_id, c.auditing_id FROM s JOIN contains_pu c ON c.planning_unit_id = s.node_id),
o AS (SELECT auditing_id, count(*) AS n, count(*) FILTER (WHERE {date_text('due_date')} < DATE '2024-12-31') AS late
      FROM issue WHERE {_open()} GROUP BY auditing_id)
SELECT u.user_id, CAST(coalesce(sum(o.n), 0) AS BIGINT) AS n_open, CAST(coalesce(sum(o.late), 0) AS BIGINT) AS n_overdue
FROM (SELECT DISTINCT user_id FROM s) u LEFT JOIN v ON v.user_id = u.user_id LEFT JOIN o ON o.auditing_id = v.auditing_id
GROUP BY u.user_id
"""

# ---------------------------------------------------------------- planning


def overbooked_auditor_periods(spark: SparkSession, source_dir: str, max_parallel: int = 1) -> DataFrame:
    """Periods in which a lead auditor is planned on more audits at once than allowed."""
    return findings.overbooked_periods(SourceTables(spark, source_dir).auditing, max_parallel)


OVERBOOKED_AUDITOR_PERIODS_SQL = f"""
WITH a AS (SELECT id, leading_auditor_id AS auditor_id, {date_text('planned_start_date')} AS s, {date_text('planned_end_date')} AS e
           FROM auditing WHERE leading_auditor_id IS NOT NULL),
d AS (SELECT auditor_id, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day FROM a WHERE s <= e),
o AS (SELECT auditor_id, day, count(*) AS n FROM d GROUP BY 1, 2 HAVING count(*) > 1),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY auditor_id ORDER BY day) AS INTEGER) AS run FROM o),
r AS (SELECT auditor_id, min(day) AS from_date, max(day) AS to_date, max(n) AS peak_audits FROM g GROUP BY auditor_id, run)
SELECT r.*, (SELECT count(*) FROM a WHERE a.auditor_id = r.auditor_id AND a.s <= a.e AND a.s <= r.to_date AND a.e >= r.from_date) AS n_audits
FROM r
"""
