"""Access to the raw source tables of the audit warehouse.

Each source table is a Parquet dataset ``<source_dir>/<name>.parquet`` holding a full
extract with source types.  Readers get lazy DataFrames; Spark prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the audit application database, as the hourly reload copies them.
AUDIT_SOURCE_TABLES = (
    "auditing",
    "auditor",
    "audit_universe",
    "contains_pu",
    "guideline",
    "issue",
    "wal_state",
    "wal_state_log",
    "wal_user",
)

# Warehouse-side tables: the account listing, task run history and the control feed.
WAREHOUSE_SIDE_TABLES = ("account_snapshot", "task_history", "feed_files")

ALL_SOURCE_TABLES = AUDIT_SOURCE_TABLES + WAREHOUSE_SIDE_TABLES


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


class SourceTables:
    """Lazy, cached-by-name access to the source tables of one extract folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
