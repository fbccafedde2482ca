"""Streaming variants of the current-status, freshness, findings-per-day and feed jobs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from auditlake.functions.dates import parse_date_text
from auditlake.operators.tasks import DEFAULT_AS_OF, MONITORED_TASKS, expected_names
from auditlake.sources import feeds, files, publish
from auditlake.sources.workspace import materialize


def _batch_key(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Key of one micro-batch of one stream.

    Batches of a stream with a new checkpoint count from 0 again, so their number alone would
    make them look like batches that an earlier stream has already written.
    """
    stream = json.loads(files.read_text_file(spark, f"{checkpoint}/metadata"))["id"]
    return f"{stream.replace('-', '')}.{batch_id:012d}"


def _publish_batch(table_root: str, checkpoint: str):
    """foreachBatch writer publishing each micro-batch's full result as a version."""

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        key = _batch_key(spark, checkpoint, batch_id)
        if key not in publish.published_run_keys(spark, table_root):
            publish.publish(df, table_root, key)

    return write


def _start(
    df: DataFrame, writer, checkpoint: str, mode: str, available_now: bool, every: str = "1 minute"
) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=every)
    return w.start()


# ---------------------------------------------------------------- current audit status


def current_status_stream(
    spark: SparkSession, folder: str, schema: T.StructType, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep one row per audit with its latest status (latest change_date, then id).

    Spark's state store keeps the running latest row per audit; each micro-batch's
    changed audits are appended as one part keyed by the batch id, so a write costs
    only the changes.  Readers merge the parts (``read_current_status``).  No
    watermark: late, back-dated rows are never dropped, and an older row never replaces
    a later status because the latest is chosen by (change_date, id).
    """
    log = spark.readStream.schema(schema).parquet(folder)
    latest = (
        log.where(F.col("wal_state_id").isNotNull())
        .groupBy("auditing_id")
        .agg(F.max_by(F.struct("wal_state_id", "change_date", "id"), F.struct("change_date", "id")).alias("l"))
        .select(
            "auditing_id",
            F.col("l.wal_state_id").alias("wal_state_id"),
            F.col("l.change_date").alias("change_date"),
            F.col("l.id").alias("id"),
        )
    )

    def append_changes(changed: DataFrame, batch_id: int) -> None:
        publish.append_part(changed, f"{table_root}/parts", _batch_key(changed.sparkSession, checkpoint, batch_id))

    return _start(latest, append_changes, checkpoint, "update", available_now)


CURRENT_STATUS_SCHEMA = "auditing_id bigint, wal_state_id int, change_date date, id bigint"


def _current_status_rows(spark: SparkSession, table_root: str) -> DataFrame:
    base_root, parts_root = f"{table_root}/base", f"{table_root}/parts"
    frames, merged_parts = [], set()
    if publish.is_published(spark, base_root):
        newest = dict(key.split(".") for key in publish.latest_run_key(spark, base_root).split("_"))
        keys = [key.split(".") for key in publish.part_keys(spark, parts_root)]
        merged_parts = {f"{stream}.{batch}" for stream, batch in keys if batch <= newest.get(stream, "")}
        frames.append(publish.read_published(spark, base_root))
    frames.append(publish.read_parts(spark, parts_root, CURRENT_STATUS_SCHEMA, without=merged_parts))
    rows = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    merged = rows.groupBy("auditing_id").agg(
        F.max_by(F.struct("wal_state_id", "change_date", "id"), F.struct("change_date", "id")).alias("l")
    )
    return merged.select(
        "auditing_id",
        F.col("l.wal_state_id").alias("wal_state_id"),
        F.col("l.change_date").alias("change_date"),
        F.col("l.id").alias("id"),
    )


def read_current_status(spark: SparkSession, table_root: str) -> DataFrame:
    """Current status per audit, merged from the base snapshot and later parts."""
    return _current_status_rows(spark, table_root).drop("id")


def compact_current_status(spark: SparkSession, table_root: str) -> None:
    """Publish the merged current status as a base; later reads skip the parts it holds.

    The base's run key names the last batch of every stream that it holds.
    """
    newest = dict(key.split(".") for key in sorted(publish.part_keys(spark, f"{table_root}/parts")))
    if newest:
        held = "_".join(f"{stream}.{batch}" for stream, batch in newest.items())
        publish.publish(_current_status_rows(spark, table_root), f"{table_root}/base", held)


# ---------------------------------------------------------------- task freshness


def task_freshness_stream(
    spark: SparkSession, folder: str, schema: T.StructType, table_root: str, checkpoint: str,
    names=MONITORED_TASKS, available_now: bool = True,
) -> StreamingQuery:
    """Latest start per monitored task, kept as streaming state (at most one row per name)."""
    runs = spark.readStream.schema(schema).parquet(folder)
    latest = (
        runs.where(F.col("name").isin(list(names)) & F.col("query_start_time").isNotNull())
        .groupBy("name")
        .agg(F.max("query_start_time").alias("last_start"))
    )
    return _start(latest, _publish_batch(table_root, checkpoint), checkpoint, "complete", available_now)


def freshness_from_latest(
    spark: SparkSession, table_root: str, as_of: dt.date = DEFAULT_AS_OF, names=MONITORED_TASKS
) -> DataFrame:
    """Freshness summary from the streamed latest starts."""
    latest = (
        publish.read_published(spark, table_root)
        if publish.is_published(spark, table_root)
        else spark.createDataFrame([], "name string, last_start timestamp_ntz")
    )
    expected = expected_names(spark, names)
    last_date = F.coalesce(F.date_format("last_start", "yyyy-MM-dd"), F.lit(""))
    return (
        expected.join(latest, expected["task_name"] == latest["name"], "left")
        .select("task_name", last_date.alias("last_run_date"))
        .withColumn("passed", F.col("last_run_date") == F.lit(as_of.isoformat()))
    )


# ---------------------------------------------------------------- findings per day


def findings_by_day_stream(
    spark: SparkSession, folder: str, schema: T.StructType, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Findings per creation date; state is one counter per date, late rows included."""
    issue = spark.readStream.schema(schema).parquet(folder)
    counts = (
        issue.select(parse_date_text("created_when").alias("created_date"))
        .groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("n_findings"))
    )
    return _start(counts, _publish_batch(table_root, checkpoint), checkpoint, "complete", available_now)


# ---------------------------------------------------------------- control feed files


def feed_file_stream(
    spark: SparkSession, folder: str, records_root: str, quarantine_root: str, checkpoint: str,
    name_pattern: str = feeds.CONTROL_FEED_PATTERN, available_now: bool = True, every: str = "1 minute",
) -> StreamingQuery:
    """Ingest feed files as they land: each file once (the file source remembers what it
    read), records parsed by position, wrong field counts quarantined; each micro-batch
    appended once under its batch id.

    The stream itself carries only the names of new files, so that a large one can be split.
    """
    landed = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .load(folder)
        .select("path")
        .where(F.element_at(F.split("path", "/"), -1).rlike(f"^(?:{name_pattern})\\z"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in batch.collect()]
        load = feeds.split_records(materialize(feeds.parse_feed_files(spark, paths), "feed_records"))
        key = _batch_key(spark, checkpoint, batch_id)
        publish.append_part(load.quarantine, quarantine_root, key)
        publish.append_part(load.records, records_root, key)

    return _start(landed, write, checkpoint, "append", available_now, every)


FEED_RECORD_SCHEMA = ", ".join(f"{c} string" for c in feeds.CONTROL_FEED_COLUMNS)


def read_feed_records(spark: SparkSession, records_root: str) -> DataFrame:
    return publish.read_parts(spark, records_root, FEED_RECORD_SCHEMA)
