"""Data-quality jobs: key gates, link duplicates, task freshness, profiles and scans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.dates import parse_date_text
from auditlake.operators import checks, hierarchy, profiling, tasks
from auditlake.operators.profiling import Reference
from auditlake.plans.sql import date_text, manual_tree_cte
from auditlake.sources import publish
from auditlake.sources.tables import ALL_SOURCE_TABLES, SourceTables
from auditlake.sources.workspace import warehouse_root

# ---------------------------------------------------------------- key checks


def check_manual_tree_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate: non-NULL manual path keys that repeat (none may)."""
    tree = hierarchy.manual_tree(SourceTables(spark, source_dir).guideline)
    return checks.manual_tree_repeats(tree)


CHECK_MANUAL_TREE_UNIQUE_SQL = f"""
WITH {manual_tree_cte()}
SELECT sort_order, count(*) AS rowcount FROM mt WHERE sort_order IS NOT NULL
GROUP BY sort_order HAVING count(*) > 1
"""


def check_entity_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Organisation entries whose (hierarchy key, type) pair repeats."""
    return checks.entity_key_repeats(SourceTables(spark, source_dir).audit_universe)


CHECK_ENTITY_KEY_UNIQUE_SQL = """
SELECT cc_sort_order, au_type, count(*) AS rowcount FROM audit_universe
GROUP BY cc_sort_order, au_type HAVING count(*) > 1
"""


def check_duplicate_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit-to-unit link rows delivered more than once, worst first."""
    return checks.duplicate_links(SourceTables(spark, source_dir).contains_pu)


CHECK_DUPLICATE_LINKS_SQL = """
SELECT auditing_id, planning_unit_id, linked_when, count(*) AS rowcount FROM contains_pu
GROUP BY auditing_id, planning_unit_id, linked_when HAVING count(*) > 1 ORDER BY rowcount DESC
"""


def check_business_unit_key_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate: business units whose key is not nine characters long."""
    units = checks.business_unit_rows(SourceTables(spark, source_dir).audit_universe)
    return checks.business_unit_key_length_violations(units)


CHECK_BUSINESS_UNIT_KEY_LENGTH_SQL = """
SELECT id, cc_sort_order, CAST(length(cc_sort_order) AS INTEGER) AS key_length FROM audit_universe
WHERE au_type = 'Business Unit' AND cc_sort_order IS NOT NULL AND length(cc_sort_order) <> 9
"""


def check_business_unit_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate: business-unit keys shared by several units (NULL counts as a key)."""
    units = checks.business_unit_rows(SourceTables(spark, source_dir).audit_universe)
    return checks.business_unit_key_repeats(units)


CHECK_BUSINESS_UNIT_KEY_UNIQUE_SQL = """
SELECT cc_sort_order, count(*) AS rowcount FROM audit_universe WHERE au_type = 'Business Unit'
GROUP BY cc_sort_order HAVING count(*) > 1
"""

# ---------------------------------------------------------------- task runs


def latest_run_per_task(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest start and number of distinct started runs per task name."""
    return tasks.latest_run_per_task(SourceTables(spark, source_dir).task_history)


LATEST_RUN_PER_TASK_SQL = """
WITH d AS (SELECT DISTINCT * FROM task_history)
SELECT name, max(query_start_time) AS last_start, count(query_start_time) AS n_starts FROM d GROUP BY name
"""


def check_task_freshness(spark: SparkSession, source_dir: str, as_of: dt.date = tasks.DEFAULT_AS_OF) -> DataFrame:
    """Summary of the monitored tasks: last start date and whether it is the as-of date."""
    return tasks.task_freshness(SourceTables(spark, source_dir).task_history, as_of)


def run_task_freshness_gate(spark: SparkSession, source_dir: str, as_of: dt.date = tasks.DEFAULT_AS_OF) -> list:
    """Report every monitored task, then raise if any of them is not fresh."""
    summary = check_task_freshness(spark, source_dir, as_of).collect()
    stale = [r["task_name"] for r in summary if not r["passed"]]
    if stale:
        raise checks.GateFailed(f"stale tasks: {', '.join(stale)}", summary)
    return summary


def _expected_values() -> str:
    return ", ".join(f"('{n}')" for n in tasks.MONITORED_TASKS)


CHECK_TASK_FRESHNESS_SQL = f"""
WITH expected(task_name) AS (VALUES {_expected_values()}),
latest AS (SELECT name, max(query_start_time) AS last_start FROM task_history GROUP BY name)
SELECT e.task_name, coalesce(strftime(l.last_start, '%Y-%m-%d'), '') AS last_run_date,
       coalesce(strftime(l.last_start, '%Y-%m-%d'), '') = '2024-12-31' AS passed
FROM expected e LEFT JOIN latest l ON e.task_name = l.name
"""


def task_failure_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily run, success, failure, skip and cancel counts per task (runs counted once)."""
    return tasks.task_failure_summary(SourceTables(spark, source_dir).task_history)


TASK_FAILURE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM task_history)
SELECT name, CAST(scheduled_time AS DATE) AS run_date, count(*) AS n_runs,
       count(*) FILTER (WHERE state = 'FAILED') AS n_failed,
       count(*) FILTER (WHERE state = 'SKIPPED') AS n_skipped
FROM d GROUP BY name, CAST(scheduled_time AS DATE)
"""


def task_run_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run-time statistics in seconds per task, with the exact 95th percentile."""
    return tasks.task_run_duration_stats(SourceTables(spark, source_dir).task_history)


TASK_RUN_DURATION_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM task_history),
r AS (SELECT name, date_diff('second', query_start_time, completed_time) AS seconds
      FROM d WHERE query_start_time IS NOT NULL AND completed_time IS NOT NULL)
SELECT name, count(*) AS n_runs, min(seconds) AS min_s, max(seconds) AS max_s,
       avg(seconds) AS mean_s, quantile_disc(seconds, 0.95) AS p95_s
FROM r GROUP BY name
"""

# ---------------------------------------------------------------- quality report


def quality_summaries(spark: SparkSession, source_dir: str, as_of: dt.date = tasks.DEFAULT_AS_OF) -> DataFrame:
    """One summary row per data-quality check (see ``checks.check_summary``)."""
    t = SourceTables(spark, source_dir)
    tree = hierarchy.manual_tree(t.guideline)
    units = checks.business_unit_rows(t.audit_universe)
    freshness = tasks.task_freshness(t.task_history, as_of)
    return checks.union_all(
        [
            checks.check_summary(
                "manual_tree_unique", tree, checks.manual_tree_repeats(tree), F.col("sort_order").isNotNull()
            ),
            checks.check_summary("entity_key_unique", t.audit_universe, checks.entity_key_repeats(t.audit_universe)),
            checks.check_summary(
                "business_unit_key_length",
                units,
                checks.business_unit_key_length_violations(units),
                F.col("cc_sort_order").isNotNull(),
            ),
            checks.check_summary("business_unit_key_unique", units, checks.business_unit_key_repeats(units)),
            checks.check_summary("duplicate_links", t.contains_pu, checks.duplicate_links(t.contains_pu)),
            checks.check_summary("task_freshness", freshness, freshness.where(~F.col("passed"))),
        ]
    )


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of every data-quality check in one table, failing ones included."""
    return quality_summaries(spark, source_dir)


BLOCKING_CHECKS = {"manual_tree_unique", "business_unit_key_length", "business_unit_key_unique", "task_freshness"}


def run_quality_gate(spark: SparkSession, source_dir: str) -> list:
    """Run all checks, report them, then raise if a blocking check failed."""
    return checks.enforce(quality_summaries(spark, source_dir), BLOCKING_CHECKS)


DATA_QUALITY_REPORT_SQL = f"""
WITH {manual_tree_cte()},
bu AS (SELECT * FROM audit_universe WHERE au_type = 'Business Unit'),
fresh AS ({CHECK_TASK_FRESHNESS_SQL}),
r AS (
  SELECT 'manual_tree_unique' AS check_name, (SELECT count(*) FROM mt) AS n_rows,
         (SELECT count(*) FROM ({CHECK_MANUAL_TREE_UNIQUE_SQL.replace('WITH ' + manual_tree_cte(), '')})) AS n_violations,
         (SELECT count(sort_order) FROM mt) AS n_witness, TRUE AS needs_witness
  UNION ALL
  SELECT 'entity_key_unique', (SELECT count(*) FROM audit_universe),
         (SELECT count(*) FROM ({CHECK_ENTITY_KEY_UNIQUE_SQL})), 0, FALSE
  UNION ALL
  SELECT 'business_unit_key_length', (SELECT count(*) FROM bu),
         (SELECT count(*) FROM ({CHECK_BUSINESS_UNIT_KEY_LENGTH_SQL})), (SELECT count(cc_sort_order) FROM bu), TRUE
  UNION ALL
  SELECT 'business_unit_key_unique', (SELECT count(*) FROM bu),
         (SELECT count(*) FROM ({CHECK_BUSINESS_UNIT_KEY_UNIQUE_SQL})), 0, FALSE
  UNION ALL
  SELECT 'duplicate_links', (SELECT count(*) FROM contains_pu),
         (SELECT count(*) FROM ({CHECK_DUPLICATE_LINKS_SQL})), 0, FALSE
  UNION ALL
  SELECT 'task_freshness', (SELECT count(*) FROM fresh), (SELECT count(*) FROM fresh WHERE NOT passed), 0, FALSE
)
SELECT check_name, n_rows, n_violations,
       n_violations = 0 AND (NOT needs_witness OR n_witness > 0) AS passed
FROM r
"""

# ---------------------------------------------------------------- profiles and scans

SLASHED_SCAN_TABLES = ("auditing", "issue", "audit_universe", "guideline", "auditor", "wal_user", "contains_pu")


def scan_slashed_date_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advisory: text columns still holding values that are exactly yyyy/mm/dd."""
    t = SourceTables(spark, source_dir)
    return profiling.slashed_date_columns({n: t[n] for n in SLASHED_SCAN_TABLES})


def _string_columns_sql(source_dir: str, table: str) -> list[str]:
    import duckdb

    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    rows = duckdb.connect().execute(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()
    return [r[0] for r in rows if r[1] == "VARCHAR"]


def scan_slashed_date_columns_sql(source_dir: str) -> str:
    """Expected-result SQL for ``scan_slashed_date_columns`` (columns depend on the tables)."""
    parts = []
    for table in SLASHED_SCAN_TABLES:
        for col in _string_columns_sql(source_dir, table):
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
                f"count(*) FILTER (WHERE regexp_full_match({col}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')) AS n_values "
                f"FROM {table}"
            )
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE n_values > 0"


def sample_slashed_date_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Advisory: three rows (smallest id) per text column containing a slashed date."""
    t = SourceTables(spark, source_dir)
    return profiling.slashed_date_samples({"auditing": t.auditing, "issue": t.issue})


def sample_slashed_date_values_sql(source_dir: str) -> str:
    parts = []
    for table in ("auditing", "issue"):
        for col in _string_columns_sql(source_dir, table):
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, id, {col} AS value FROM {table} "
                f"WHERE regexp_matches({col}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')"
            )
    union = " UNION ALL ".join(parts)
    return f"""
SELECT table_name, column_name, id, value FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY id) AS rn FROM ({union})
) WHERE rn <= 3
"""


def null_profile_by_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and NULL counts for every column of every source table."""
    t = SourceTables(spark, source_dir)
    return profiling.null_profile({n: t[n] for n in ALL_SOURCE_TABLES})


def null_profile_by_column_sql(source_dir: str) -> str:
    import duckdb

    parts = []
    con = duckdb.connect()
    for table in ALL_SOURCE_TABLES:
        path = f"{source_dir.rstrip('/')}/{table}.parquet"
        for (col, *_rest) in con.execute(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall():
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS n_rows, "
                f"count(*) FILTER (WHERE \"{col}\" IS NULL) AS n_nulls FROM {table}"
            )
    return " UNION ALL ".join(parts)


# Foreign-key references checked by the integrity report: (name, child, column, parent, column).
REFERENCES = (
    ("issue.auditing_id", "issue", "auditing_id", "auditing", "id"),
    ("contains_pu.auditing_id", "contains_pu", "auditing_id", "auditing", "id"),
    ("wal_state_log.auditing_id", "wal_state_log", "auditing_id", "auditing", "id"),
    ("issue.guideline_id", "issue", "guideline_id", "guideline", "id"),
    ("guideline.parent_id", "guideline", "parent_id", "guideline", "id"),
    ("contains_pu.planning_unit_id", "contains_pu", "planning_unit_id", "audit_universe", "id"),
    ("audit_universe.parent_id", "audit_universe", "parent_id", "audit_universe", "id"),
    ("auditing.leading_auditor_id", "auditing", "leading_auditor_id", "auditor", "id"),
    ("wal_user.auditor_id", "wal_user", "auditor_id", "auditor", "id"),
    ("auditing.wal_state_id", "auditing", "wal_state_id", "wal_state", "id"),
    ("wal_state_log.wal_state_id", "wal_state_log", "wal_state_id", "wal_state", "id"),
    ("wal_state_log.changed_by", "wal_state_log", "changed_by", "wal_user", "id"),
)


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per foreign-key column: non-NULL values and values pointing to no parent row."""
    t = SourceTables(spark, source_dir)
    return profiling.orphan_references(
        [Reference(name, t[child], ccol, t[parent], pcol) for name, child, ccol, parent, pcol in REFERENCES]
    )


ORPHAN_REFERENCE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS reference, count(c.{ccol}) AS n_values, "
    f"count(c.{ccol}) FILTER (WHERE c.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS n_orphans "
    f"FROM {child} c"
    for name, child, ccol, parent, pcol in REFERENCES
)

# Date text columns checked for values a load would turn into NULL.
DATE_TEXT_COLUMNS = {
    "auditing": ("planned_start_date", "planned_end_date", "actual_end_when", "suggested_next_au"),
    "issue": ("created_when", "due_date", "closed_date"),
}


def quarantine_bad_dates(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Date text that cannot be read as a date, per table, row id and column.

    The list is published as ``date_quarantine``.  The tables themselves are published with
    real dates in these columns, NULL where the text is on the list, so no row is lost.
    """
    t = SourceTables(spark, source_dir)
    root = target_root or f"{warehouse_root(spark)}/dated"
    bad = checks.union_all(
        [profiling.bad_date_values(name, t[name], list(cols)) for name, cols in DATE_TEXT_COLUMNS.items()]
    )
    quarantine = publish.publish_and_read(bad, f"{root}/date_quarantine")
    for name, cols in DATE_TEXT_COLUMNS.items():
        publish.publish(t[name].withColumns({c: parse_date_text(c) for c in cols}), f"{root}/{name}")
    return quarantine


QUARANTINE_BAD_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, id, '{col}' AS column_name, {col} AS raw_value FROM {table} "
    f"WHERE {col} IS NOT NULL AND {col} <> '' AND ({date_text(col)}) IS NULL"
    for table, cols in DATE_TEXT_COLUMNS.items()
    for col in cols
)


def invalid_directory_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directory users whose e-mail is missing, malformed or shared."""
    return profiling.invalid_emails(SourceTables(spark, source_dir).wal_user)


INVALID_DIRECTORY_EMAILS_SQL = r"""
WITH u AS (SELECT id, email, trim(email) AS t, lower(trim(email)) AS n FROM wal_user),
s AS (SELECT n FROM u WHERE n IS NOT NULL GROUP BY n HAVING count(*) > 1)
SELECT id, email, 'missing' AS reason FROM u WHERE t IS NULL OR t = ''
UNION ALL
SELECT id, email, 'malformed' FROM u
WHERE t IS NOT NULL AND t <> ''
  AND NOT regexp_full_match(t, '[^@ \t\n\x0B\f\r]+@[^@ \t\n\x0B\f\r]+\.[^@ \t\n\x0B\f\r]+')
UNION ALL
SELECT id, email, 'shared' FROM u WHERE n IN (SELECT n FROM s)
"""


def late_status_entries(spark: SparkSession, source_dir: str, max_lag_days: int = 7) -> DataFrame:
    """Status-log rows entered more than a week after the change date they claim."""
    return profiling.late_entries(SourceTables(spark, source_dir).wal_state_log, max_lag_days)


LATE_STATUS_ENTRIES_SQL = """
SELECT id, auditing_id, change_date, entered_at,
       CAST(date_diff('day', change_date, CAST(entered_at AS DATE)) AS INTEGER) AS lag_days
FROM wal_state_log WHERE date_diff('day', change_date, CAST(entered_at AS DATE)) > 7
"""
