"""Loading and publishing steps: staging, keyed corrections, file loads, JDBC extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.operators import masking
from auditlake.operators.checks import union_all
from auditlake.plans.reload import patch_status_log
from auditlake.sources import feeds, jdbc, publish, staging
from auditlake.sources.tables import SourceTables
from auditlake.sources.workspace import scratch_path, warehouse_root


def stage_records_as_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status log staged as UTF-8 JSON and read back with its own schema."""
    log = SourceTables(spark, source_dir).wal_state_log
    return staging.stage_json(log, scratch_path(spark, "json_stage", "wal_state_log"))


STAGE_RECORDS_AS_JSON_SQL = "SELECT * FROM wal_state_log"


def stage_table_as_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audits staged as Parquet (replacing the staged copy) and read back."""
    auditing = SourceTables(spark, source_dir).auditing
    return staging.stage_parquet(auditing, f"{warehouse_root(spark)}/staging/auditing")


STAGE_TABLE_AS_PARQUET_SQL = "SELECT * FROM auditing"


def apply_manual_adjustment(spark: SparkSession, source_dir: str, patches=None) -> DataFrame:
    """Status log with the fixed change_date correction, published and read back."""
    log = SourceTables(spark, source_dir).wal_state_log
    patched = patch_status_log(log) if patches is None else patch_status_log(log, patches)
    return publish.publish_and_read(patched, f"{warehouse_root(spark)}/adjusted/wal_state_log")


APPLY_MANUAL_ADJUSTMENT_SQL = """
SELECT id, auditing_id, wal_state_id, CASE WHEN id = 109612 THEN DATE '2023-05-15' ELSE change_date END AS change_date,
       changed_by, change_comment, entered_at
FROM wal_state_log
"""


def publish_full_refresh(df: DataFrame, target_root: str) -> DataFrame:
    """Replace all rows of a published table with ``df``; returns the new rows."""
    return publish.publish_and_read(df, target_root)


MASKED_TABLES = ("auditor", "wal_user", "account_snapshot", "issue")


def publish_masked_copy(spark: SparkSession, source_dir: str, secret: str, target_root: str | None = None) -> DataFrame:
    """Publish the tables about people and findings without personal data.

    Returns one row per row of the copies: table_name, id (NULL for accounts) and person, the
    pseudonym of the row's email.  The secret is written nowhere.
    """
    root = target_root or f"{warehouse_root(spark)}/masked"
    t = SourceTables(spark, source_dir)
    people = []
    for name in MASKED_TABLES:
        copy = publish.publish_and_read(masking.mask(t[name], secret), f"{root}/{name}")
        row_id = F.col("id") if "id" in copy.columns else F.lit(None)
        email = next(c for c in copy.columns if c.lower() in masking.EMAIL_COLUMNS)
        people.append(copy.select(F.lit(name).alias("table_name"), row_id.cast("bigint").alias("id"), F.col(email).alias("person")))
    return union_all(people)


def load_staged_parquet(spark: SparkSession, folder: str, name_pattern: str, target: T.StructType, target_root: str) -> DataFrame:
    """Load the staged files matching ``name_pattern`` and replace the target table."""
    return publish.publish_and_read(staging.load_parquet_by_name(spark, folder, name_pattern, target), target_root)


def load_control_feed(spark: SparkSession, folder: str, target_root: str, name_pattern: str = feeds.CONTROL_FEED_PATTERN) -> DataFrame:
    """Load the control-register feed files, quarantine bad records, replace the target."""
    load = feeds.load_csv_feed(spark, folder, name_pattern)
    publish.publish(load.quarantine, f"{target_root}_quarantine")
    return publish.publish_and_read(load.records, target_root)


def extract_table(
    spark: SparkSession, url: str, table: str, columns: list[str], target: T.StructType, num_partitions: int = 8
) -> DataFrame:
    """Full extract of a database table by parallel id ranges, typed like the source."""
    return jdbc.jdbc_extract(spark, url, table, columns, partition_column="id", num_partitions=num_partitions, target=target)
