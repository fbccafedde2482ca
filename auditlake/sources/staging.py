"""Staging copies of tables as JSON or Parquet, and loading staged Parquet by file name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from auditlake.sources import files, publish

#: Timestamps keep their microseconds.
JSON_OPTIONS = {
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def stage_json(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as UTF-8 JSON records into a new ``folder`` and read it back.

    The read uses the frame's own schema, not an inferred one, so types, dates,
    timestamps, NULLs and Unicode text come back unchanged.
    """
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(folder)
    return df.sparkSession.read.schema(df.schema).options(**JSON_OPTIONS).json(folder)


def stage_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Stage ``df`` as Parquet under ``folder``, replacing the staged copy for readers.

    Each staging run writes a complete new version; readers of the folder (through
    ``read_staged``) see only the newest complete one.  An earlier copy of the same process
    is deleted once the new one is complete, so frames still reading it have to be done.
    """
    result = publish.publish(df, folder)
    publish.remove_superseded(df.sparkSession, folder)
    return df.sparkSession.read.parquet(result.version_path)


def read_staged(spark: SparkSession, folder: str) -> DataFrame:
    return publish.read_published(spark, folder)


def matching_files(spark: SparkSession, folder: str, name_pattern: str) -> list[str]:
    """Files directly in ``folder`` whose whole name matches the regular expression."""
    rx = re.compile(name_pattern)
    return sorted(
        e.path
        for e in files.list_dir(spark, folder)
        if not e.is_dir and not e.name.startswith((".", "_")) and rx.fullmatch(e.name)
    )


def staged_rows(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Rows of all staged copies in ``folder`` whose whole name matches ``name_pattern``.

    A copy is a Parquet file, or a folder written by ``stage_parquet``, of which the newest
    complete version counts.  Columns keep their staged names and types.  Raises
    ``FileNotFoundError`` when nothing matches.
    """
    rx = re.compile(name_pattern)
    folders = [e.path for e in files.list_dir(spark, folder) if e.is_dir and rx.fullmatch(e.name)]
    versions = [publish.latest_version(spark, path) for path in sorted(folders)]
    paths = [path for path in versions if path] + matching_files(spark, folder, name_pattern)
    if not paths:
        raise FileNotFoundError(f"nothing staged in {folder} matches {name_pattern}")
    return spark.read.parquet(*paths)


def load_parquet_by_name(spark: SparkSession, folder: str, name_pattern: str, target: T.StructType) -> DataFrame:
    """Rows of the Parquet files whose name matches ``name_pattern``, in the shape of ``target``.

    Columns bind to the target by case-insensitive name (Spark resolves the requested
    schema against each file's own column names and order).
    """
    if spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true":
        raise ValueError("binding staged columns by name needs spark.sql.caseSensitive=false")
    paths = matching_files(spark, folder, name_pattern)
    if not paths:
        raise FileNotFoundError(f"no file in {folder} matches {name_pattern}")
    return spark.read.schema(target).parquet(*paths)
