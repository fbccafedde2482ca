"""Incremental history tables fed by batches that may overlap, repeat or arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.operators.status import status_intervals
from auditlake.sources import publish

SCD2_SCHEMA = "source_id bigint, auditing_id bigint, status string, valid_from date, valid_to date, is_current boolean"


def append_distinct(batch: DataFrame, table_root: str, batch_key: str, prune_on: str | None = None) -> int | None:
    """Append the rows of ``batch`` not yet in the table, each distinct row once.

    Rows compare with NULLs equal (set difference).  Re-running a batch, or rerunning
    it after a stop mid-write, leaves the table unchanged.  With ``prune_on`` (a column
    such as the scheduled time) only existing rows inside the batch's range of that
    column are compared - equal rows share its value - and the range filter reaches the
    Parquet reader, so a batch does not read the whole history.
    """
    spark = batch.sparkSession
    existing = publish.read_parts(spark, table_root, batch.schema)
    if prune_on is not None:
        c = F.col(prune_on)
        # Bounds travel as numbers or text: Python's own times would shift with its time zone.
        kind = batch.schema[prune_on].dataType
        instant = isinstance(kind, T.TimestampType)
        out = F.unix_micros if instant else lambda bound: bound.cast("string")
        back = F.timestamp_micros if instant else lambda bound: bound.cast(kind)
        lo, hi, n_null = batch.agg(out(F.min(c)), out(F.max(c)), F.count_if(c.isNull())).first()
        keep = c.between(back(F.lit(lo)), back(F.lit(hi))) if lo is not None else F.lit(False)
        if n_null:
            keep = keep | c.isNull()
        existing = existing.where(keep)
    return publish.append_part(batch.subtract(existing), table_root, batch_key)


def read_appended(spark: SparkSession, table_root: str, schema) -> DataFrame:
    return publish.read_parts(spark, table_root, schema)


def scd2_rows(intervals: DataFrame) -> DataFrame:
    """Type-2 rows: each status is valid until the audit's next change."""
    return intervals.select(
        F.col("id").alias("source_id"),
        "auditing_id",
        F.col("to_status").alias("status"),
        F.col("change_date").alias("valid_from"),
        F.col("next_change_date").alias("valid_to"),
        F.col("next_id").isNull().alias("is_current"),
    )


def merge_status_batch(batch: DataFrame, store_root: str, wal_state: DataFrame, batch_key: str) -> None:
    """Merge a batch of status-log rows into the type-2 status history.

    The raw rows are kept in an append-only log.  Every audit touched by the batch is
    recomputed from its full log (so a late back-dated entry splits or shifts the
    intervals it falls into) and its new rows are appended as one part, stamped with a
    merge sequence.  Readers take, per audit, the rows of its latest part; writing
    costs only the touched audits, whatever the size of the history.  Merging the same
    batch again changes nothing, and a merge stopped half-way is completed by merging
    the batch again.
    """
    spark = batch.sparkSession
    log_root, parts_root = f"{store_root}/log", f"{store_root}/history_parts"
    append_distinct(batch, log_root, batch_key)
    if batch_key in publish.part_keys(spark, parts_root):
        return
    log = publish.read_parts(spark, log_root, batch.schema)
    affected = batch.select("auditing_id").distinct()
    recomputed = scd2_rows(status_intervals(log.join(affected, "auditing_id", "left_semi"), wal_state))
    publish.append_part(recomputed.withColumn("_seq", F.lit(publish.new_run_key())), parts_root, batch_key)


def _history_with_seq(spark: SparkSession, store_root: str) -> DataFrame:
    schema = SCD2_SCHEMA + ", _seq string"
    base_root = f"{store_root}/history_base"
    watermark = None
    frames = []
    if publish.is_published(spark, base_root):
        watermark = publish.latest_run_key(spark, base_root)
        frames.append(publish.read_published_version(spark, base_root, watermark))
    parts = publish.read_parts(spark, f"{store_root}/history_parts", schema)
    if watermark is not None:
        parts = parts.where(F.col("_seq") > F.lit(watermark))
    frames.append(parts)
    rows = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    newest = rows.groupBy("auditing_id").agg(F.max("_seq").alias("_seq"))
    return rows.join(newest, ["auditing_id", "_seq"])


def read_status_history(spark: SparkSession, store_root: str) -> DataFrame:
    """The current type-2 history: per audit, the rows of its latest merge."""
    return _history_with_seq(spark, store_root).select(
        "source_id", "auditing_id", "status", "valid_from", "valid_to", "is_current"
    )


def compact_status_history(spark: SparkSession, store_root: str) -> None:
    """Publish the merged history as a base snapshot; later reads skip older parts."""
    merged = _history_with_seq(spark, store_root)
    top = merged.agg(F.max("_seq")).first()[0]
    if top is not None:
        publish.publish(merged, f"{store_root}/history_base", top)


# ---------------------------------------------------------------- single-row changes


def _newest(events: DataFrame) -> DataFrame:
    return events.groupBy("id").agg(F.max("version").alias("version"), F.max_by("row", "version").alias("row"))


def merge_changes(events: DataFrame, table_root: str, batch_key: str) -> None:
    """Merge a batch of single-row changes into a table.

    ``events`` has ``id, version, row``; a null ``row`` deletes the id.  For each id the highest
    version counts, in whatever batch and order it arrives, so a late older version changes
    nothing.  A batch is one part of the table, written whole or not at all; merging it again
    changes nothing, and a merge stopped half-way is completed by merging the batch again.
    """
    publish.append_part(_newest(events.select("id", "version", "row")), f"{table_root}/changes", batch_key)


def _merged_changes(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame:
    events = T.StructType([T.StructField("id", schema["id"].dataType), T.StructField("version", T.LongType()), T.StructField("row", schema)])
    base_root, held = f"{table_root}/base", set()
    frames = []
    if publish.is_published(spark, base_root):
        run = publish.latest_run_key(spark, base_root)
        held = {r.part for r in publish.read_published_version(spark, f"{table_root}/base_parts", run).collect()}
        frames.append(publish.read_published_version(spark, base_root, run))
    frames.append(publish.read_parts(spark, f"{table_root}/changes", events, without=held))
    return _newest(frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1]))


def read_changed_table(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame:
    """Current rows of a table kept by ``merge_changes``, with the columns of ``schema``."""
    return _merged_changes(spark, table_root, schema).where("row is not null").select("row.*")


def compact_changes(spark: SparkSession, table_root: str, schema: T.StructType) -> None:
    """Write all changes so far as one base, so that later reads skip their parts.

    Deletions stay in it, for older versions may still arrive.  The list of parts in the base
    is written first, under the same run key: readers take both or neither.
    """
    run, parts = publish.new_run_key(), sorted(publish.part_keys(spark, f"{table_root}/changes"))
    merged = _merged_changes(spark, table_root, schema)
    publish.publish(spark.createDataFrame([(part,) for part in parts], "part string"), f"{table_root}/base_parts", run)
    publish.publish(merged, f"{table_root}/base", run)
