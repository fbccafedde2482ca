"""Hourly full reload of the audit source tables into the warehouse.

Per table: read the whole source, conform it to the target the reload derives from the
source schema (flags to BOOLEAN, NULL integers to 0, date text to DATE, CJK ideographs
removed from finding and comment text, binary to ''), apply the fixed status-log
correction, and publish the result as a new complete version.  Each table is one scan,
one projection and one write - no shuffle.  Tables succeed or fail independently and a
failed table keeps its previous published copy.

A run has a run key.  Restarting with the same key after a stop skips tables that run
already published and republishes the rest; partial writes of the stopped run are
never visible because only complete versions are read.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.checks import union_all
from auditlake.operators.conform import conform_to_target, reload_target
from auditlake.operators.patch import keyed_patch
from auditlake.sources import publish, staging
from auditlake.sources.tables import AUDIT_SOURCE_TABLES, SourceTables
from auditlake.sources.workspace import warehouse_root

# Fixed correction applied to the status log after every load: (log row id, change_date).
STATUS_LOG_PATCHES = ((109612, dt.date(2023, 5, 15)),)

REPORT_SCHEMA = "table_name string, n_rows bigint, status string"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableResult:
    table_name: str
    n_rows: int | None
    status: str


def patch_status_log(log: DataFrame, patches=STATUS_LOG_PATCHES) -> DataFrame:
    spark = log.sparkSession
    p = spark.createDataFrame(list(patches), "id bigint, change_date date")
    return keyed_patch(log, p, "id", ["change_date"], n_patches=len(patches))


def cleaned_table(t: SourceTables, name: str, patches=STATUS_LOG_PATCHES) -> DataFrame:
    """The warehouse copy of one source table, before publishing."""
    src = t[name]
    out = conform_to_target(src, reload_target(src.schema))
    if name == "wal_state_log":
        out = patch_status_log(out, patches)
    return out


def _reload_one(spark, t: SourceTables, name: str, target_root: str, run_key: str, resume: bool, patches) -> TableResult:
    root = f"{target_root}/{name}"
    try:
        if resume and run_key in publish.published_run_keys(spark, root):
            n = publish.read_published_version(spark, root, run_key).count()
            return TableResult(name, n, "published")
        result = publish.publish(cleaned_table(t, name, patches), root, run_key)
        return TableResult(name, result.n_rows, "published")
    except Exception:
        # A failed table keeps its previous published copy; the other tables go on.
        log.exception("reload of %s failed", name)
        return TableResult(name, None, "failed")


def replicate_tables(
    spark: SparkSession,
    source_dir: str,
    target_root: str,
    run_key: str | None = None,
    tables=AUDIT_SOURCE_TABLES,
    patches=STATUS_LOG_PATCHES,
    resume: bool = False,
    parallel_tables: int = 4,
) -> list[TableResult]:
    """Reload ``tables``; returns one result per table.  Tables run concurrently as
    independent Spark jobs."""
    run_key = run_key or publish.new_run_key()
    t = SourceTables(spark, source_dir)
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        futures = [pool.submit(_reload_one, spark, t, n, target_root, run_key, resume, patches) for n in tables]
        return [f.result() for f in futures]


def load_into_target(spark: SparkSession, stage_root: str, target_root: str, name: str, patches=STATUS_LOG_PATCHES) -> int | None:
    """Replace the rows of an existing target table with the staged copy of ``name``.

    The target alone says which columns there are, in which order and of which types; staged
    columns bind to them by case-insensitive name.  Returns the number of rows loaded.
    """
    target = publish.read_published(spark, f"{target_root}/{name}").schema
    rows = conform_to_target(staging.staged_rows(spark, stage_root, rf"{name}\.parquet.*"), target)
    if name == "wal_state_log":
        rows = patch_status_log(rows, patches)
    return publish.publish(rows, f"{target_root}/{name}").n_rows


def reload_into_targets(
    spark: SparkSession, source_dir: str, target_root: str, stage_root: str,
    tables=AUDIT_SOURCE_TABLES, patches=STATUS_LOG_PATCHES, parallel_tables: int = 4,
) -> list[TableResult]:
    """Stage every table as it is, then load it into its existing target table.

    A table that fails, also because nothing is staged for it or it has no target, keeps its
    old rows, and the others go on.  Afterwards the staged files are deleted, and so are
    copies of a target that this process wrote and has now replaced.
    """
    t = SourceTables(spark, source_dir)

    def one(name: str) -> TableResult:
        staged = None
        try:
            staged = publish.publish(t[name], f"{stage_root}/{name}.parquet")
            n_rows = load_into_target(spark, stage_root, target_root, name, patches)
            publish.remove_superseded(spark, f"{target_root}/{name}")
            return TableResult(name, n_rows, "published")
        except Exception:
            log.exception("reload of %s into its target failed", name)
            return TableResult(name, None, "failed")
        finally:
            if staged:
                publish.remove_published(spark, staged)

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        return list(pool.map(one, tables))


def target_columns(spark: SparkSession, target_root: str, tables=AUDIT_SOURCE_TABLES) -> DataFrame:
    """One row per column of each target table: position, type, rows and NULL values."""
    frames = []
    for name in tables:
        table = publish.read_published(spark, f"{target_root}/{name}")
        fields = [
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count_if(F.col(f"`{f.name}`").isNull()).alias("n_nulls"),
            )
            for i, f in enumerate(table.schema.fields, start=1)
        ]
        counted = table.agg(F.count(F.lit(1)).alias("n_rows"), F.array(*fields).alias("fields"))
        frames.append(counted.select(F.lit(name).alias("table_name"), "n_rows", F.inline("fields")))
    return union_all(frames).select("table_name", "position", "column_name", "data_type", "n_rows", "n_nulls")


def results_frame(spark: SparkSession, results: list[TableResult]) -> DataFrame:
    return spark.createDataFrame([(r.table_name, r.n_rows, r.status) for r in results], REPORT_SCHEMA)


def replicate_source_tables(spark: SparkSession, source_dir: str, run_key: str | None = None) -> DataFrame:
    """Run the hourly reload into the session's warehouse and report per table.

    Pass the schedule's run key (for example ``20250101T10``) to make a rerun of the
    same hour resume: tables that run already published are kept, the rest reloaded.
    """
    root = f"{warehouse_root(spark)}/replica"
    results = replicate_tables(spark, source_dir, root, run_key, resume=run_key is not None)
    return results_frame(spark, results)


REPLICATE_SOURCE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, 'published' AS status FROM {t}" for t in AUDIT_SOURCE_TABLES
)
