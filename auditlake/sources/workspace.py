"""Shared folders a job may write to: the checkpoint folder and the published warehouse.

On a cluster the checkpoint folder is the shared location named by
``spark.checkpoint.dir``.  Only a local session without that setting (a test or a
laptop run) gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.auditlake.warehouse"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext.

    Uses the folder the SparkContext already has, else ``spark.checkpoint.dir``; only a
    local session with neither gets a private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; a cluster job needs a shared checkpoint folder"
            )
        root = tempfile.mkdtemp(prefix="auditlake-checkpoint-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def _session_key(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId.replace("/", "_")


def warehouse_root(spark: SparkSession) -> str:
    """Folder of published tables: ``spark.auditlake.warehouse`` or one per application."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_root(spark)}/auditlake/warehouse-{_session_key(spark)}"


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used folder path for one run of one step."""
    name = "/".join(parts) if parts else "scratch"
    return f"{checkpoint_root(spark)}/auditlake/scratch/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str, **metrics):
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Cuts the lineage (a lost executor recomputes from the written files) and gives the
    optimizer real size statistics, so small results can be broadcast by size.  With
    ``metrics`` (name -> aggregate Column) the aggregates are computed while writing and
    returned as a dict, so no extra pass over the data is needed.
    """
    from pyspark.sql import Observation

    path = scratch_path(df.sparkSession, "materialized", name)
    if not metrics:
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    observation = Observation(f"materialize_{uuid.uuid4().hex[:8]}")
    df.observe(observation, *[col.alias(key) for key, col in metrics.items()]).write.parquet(path)
    values = observation.get
    return df.sparkSession.read.parquet(path), {k: values.get(k) for k in metrics}
