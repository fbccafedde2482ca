"""Recommended Spark settings for running the jobs over very large extracts.

Apart from the size of Arrow batches, jobs set no session options; a deployment applies these (or its own)
when it builds the session.  ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1024 * 1024


def shuffle_partitions_for(input_bytes: int, total_cores: int, target_bytes: int = 256 * MB) -> int:
    """Enough shuffle partitions for ``target_bytes`` each, and at least two per core."""
    return max(2 * total_cores, -(-input_bytes // target_bytes))


def recommended_conf(total_cores: int, input_bytes: int) -> dict[str, str]:
    """Settings sized for the data: partition sizes that fit executor memory, adaptive
    execution (runtime broadcast, partition coalescing, skew splitting) and retries."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(256 * MB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.autoBroadcastJoinThreshold": str(32 * MB),
        "spark.sql.shuffle.partitions": str(shuffle_partitions_for(input_bytes, total_cores)),
        "spark.sql.files.maxPartitionBytes": str(256 * MB),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
        "spark.task.maxFailures": "8",
        "spark.speculation": "true",
        "spark.ui.enabled": "false",
    }


def build_session(
    app_name: str, checkpoint_dir: str, warehouse: str, total_cores: int, input_bytes: int, master: str | None = None
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in recommended_conf(total_cores, input_bytes).items():
        builder = builder.config(key, value)
    return (
        builder.config("spark.checkpoint.dir", checkpoint_dir)
        .config("spark.auditlake.warehouse", warehouse)
        .getOrCreate()
    )
