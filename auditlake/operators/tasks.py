"""Scheduled warehouse task monitoring over the task run history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.intervals import state_changes

# Warehouse tasks whose hourly runs feed the report tables; each must have started today.
MONITORED_TASKS = (
    "RPT_TIMING_FACT_DELETE",
    "RPT_TIMING_FACT_INSERT",
    "RPT_TIMING_FACT_TRANSFORM",
    "RPT_TIMING_AGG_DELETE",
    "RPT_TIMING_AGG_INSERT",
    "RPT_TIMING_MAVG_DELETE",
    "RPT_TIMING_MAVG_INSERT",
    "RPT_FINDINGS_CATEGORY_DELETE",
    "RPT_FINDINGS_CATEGORY_INSERT",
    "SEC_TREE_MAP_DELETE",
    "SEC_TREE_MAP_INSERT",
    "SEC_TREE_MAP_INSERT_GLOBAL",
)
DEFAULT_AS_OF = dt.date(2024, 12, 31)


def distinct_runs(history: DataFrame) -> DataFrame:
    """Run rows once each: rows delivered twice are the same run."""
    return history.distinct()


def latest_run_per_task(history: DataFrame) -> DataFrame:
    """Per task name: latest non-NULL start and number of distinct started runs."""
    return (
        distinct_runs(history)
        .groupBy("name")
        .agg(
            F.max("query_start_time").alias("last_start"),
            F.count("query_start_time").alias("n_starts"),
        )
    )


def expected_names(spark: SparkSession, names=MONITORED_TASKS) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "task_name string")


def task_freshness(history: DataFrame, as_of: dt.date = DEFAULT_AS_OF, names=MONITORED_TASKS) -> DataFrame:
    """One row per expected task: date of its latest start ('' if never) and pass flag.

    Only the expected names are scanned (the filter reaches the Parquet reader), and
    the aggregated side (one row per expected name) is broadcast by its size.
    """
    spark = history.sparkSession
    latest = (
        history.where(F.col("name").isin(list(names)) & F.col("query_start_time").isNotNull())
        .groupBy("name")
        .agg(F.max("query_start_time").alias("last_start"))
    )
    expected = expected_names(spark, names)
    last_date = F.coalesce(F.date_format("last_start", "yyyy-MM-dd"), F.lit(""))
    return (
        expected.join(latest, expected["task_name"] == latest["name"], "left")
        .select("task_name", last_date.alias("last_run_date"))
        .withColumn("passed", F.col("last_run_date") == F.lit(as_of.isoformat()))
    )


def task_failure_summary(history: DataFrame) -> DataFrame:
    """Per task and scheduled day: runs, failures and skips."""
    runs = distinct_runs(history).withColumn("run_date", F.to_date("scheduled_time"))
    return runs.groupBy("name", "run_date").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if(F.col("state") == "FAILED").alias("n_failed"),
        F.count_if(F.col("state") == "SKIPPED").alias("n_skipped"),
    )


def task_run_duration_stats(history: DataFrame) -> DataFrame:
    """Per task: count, min, max, mean and 95th percentile of whole run seconds.

    The percentile is the smallest duration that at least 95% of the runs don't exceed.  It
    keeps one counter per distinct duration, which is bounded by the run-time range.
    """
    secs = F.timestamp_diff("SECOND", F.col("query_start_time"), F.col("completed_time"))
    runs = (
        distinct_runs(history)
        .where(F.col("query_start_time").isNotNull() & F.col("completed_time").isNotNull())
        .select("name", secs.alias("seconds"))
    )
    return runs.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.min("seconds").alias("min_s"),
        F.max("seconds").alias("max_s"),
        F.avg("seconds").alias("mean_s"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY seconds)").cast("bigint").alias("p95_s"),
    )


def empty_report_windows(history: DataFrame) -> DataFrame:
    """Periods in which a report table stood empty, between its delete and its insert task.

    A successful run of ``<report>_DELETE`` empties a report and one of ``<report>_INSERT``
    fills it; of runs completed at the same time, deletes come first.  Further deletes of an
    empty report and inserts into a filled one change nothing.  ``empty_to`` is NULL while no
    insert has followed.  Runs are compared day by day, so a report with most of the runs is
    spread over many tasks.
    """
    runs = (
        history.where((F.col("state") == "SUCCEEDED") & F.col("completed_time").isNotNull() & F.col("name").rlike(r"(?s)^.*_(DELETE|INSERT)\z"))
        .select(
            F.expr("substring(name, 1, length(name) - 7)").alias("report"),
            "completed_time",
            F.col("name").endswith("_INSERT").alias("filled"),
        )
        .distinct()
    )
    changes = state_changes(runs, "report", "filled", ["completed_time", "filled"], F.to_date("completed_time"))
    return changes.where(~F.col("filled")).select(
        "report", F.col("completed_time").alias("empty_from"), F.col("next.completed_time").alias("empty_to")
    )
