"""Safe full-refresh publishing of tables.

A published table is a folder of versions.  Each refresh writes a complete new version
into a folder of its own; Spark's job commit marks the version complete (``_SUCCESS``)
only after every task committed.  Readers always take the newest complete version, so
they see the old rows or the new rows, never a mix and never an empty table, and a
failed or stopped write leaves the previous version in place.  Nothing is overwritten.
A job may remove versions that its own process wrote and has since replaced; all others are
left to the storage lifecycle policy.

Version folders are named ``v-<time>-<run key>-<attempt>``.  Versions are ordered by the time
they were written.  The run key only says which run wrote one: a job that reruns under the
same key (after a stop) can ask whether that run already published a table and skip it.
"""

from __future__ import annotations

import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from auditlake.sources import files

COMPLETE_MARKER = "_SUCCESS"
_VERSION_RE = re.compile(r"^v-((?P<time>[0-9]{8}T[0-9]{12})-)?(?P<run>[0-9A-Za-z_.]+)-(?P<attempt>[0-9a-f]{12})$")

# Names of the version folders that this process wrote; each holds a random part.
_written_here: set[str] = set()


def new_run_key() -> str:
    """Sortable run key from the wall clock, e.g. ``20250101T000000123456``."""
    now = time.time_ns()
    secs, nanos = divmod(now, 1_000_000_000)
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(secs)) + f"{nanos // 1000:06d}"


@dataclass(frozen=True)
class Published:
    table_root: str
    version_path: str
    run_key: str
    n_rows: int | None


@dataclass(frozen=True)
class _Version:
    path: str
    name: str
    time: str
    run_key: str
    attempt: str


def _complete_versions(spark: SparkSession, table_root: str) -> list[_Version]:
    out = []
    for entry in files.list_dir(spark, table_root):
        m = _VERSION_RE.match(entry.name)
        if entry.is_dir and m and files.exists(spark, f"{entry.path}/{COMPLETE_MARKER}"):
            out.append(_Version(entry.path, entry.name, m.group("time") or "", m.group("run"), m.group("attempt")))
    return sorted(out, key=lambda v: (v.time, v.run_key, v.attempt))


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    versions = _complete_versions(spark, table_root)
    return versions[-1].path if versions else None


def latest_run_key(spark: SparkSession, table_root: str) -> str | None:
    """Run key of the version that readers see."""
    versions = _complete_versions(spark, table_root)
    return versions[-1].run_key if versions else None


def published_run_keys(spark: SparkSession, table_root: str) -> set[str]:
    return {v.run_key for v in _complete_versions(spark, table_root)}


def is_published(spark: SparkSession, table_root: str) -> bool:
    return latest_version(spark, table_root) is not None


def read_published(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest complete version of a published table."""
    path = latest_version(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    return spark.read.parquet(path)


def read_published_version(spark: SparkSession, table_root: str, run_key: str) -> DataFrame:
    for v in reversed(_complete_versions(spark, table_root)):
        if v.run_key == run_key:
            return spark.read.parquet(v.path)
    raise FileNotFoundError(f"run {run_key} did not publish {table_root}")


def publish(df: DataFrame, table_root: str, run_key: str | None = None) -> Published:
    """Write ``df`` as a new complete version of the table and return its row count.

    The row count is observed while writing, so the data is read once.
    """
    run_key = run_key or new_run_key()
    if not re.fullmatch(r"[0-9A-Za-z_.]+", run_key):
        raise ValueError(f"run key {run_key!r} must be letters, digits, '_' or '.'")
    name = f"v-{new_run_key()}-{run_key}-{uuid.uuid4().hex[:12]}"
    path = f"{table_root.rstrip('/')}/{name}"
    _written_here.add(name)
    observation = Observation(f"publish_{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("n_rows"))
    observed.write.mode("errorifexists").parquet(path)
    n_rows = observation.get.get("n_rows")
    return Published(table_root, path, run_key, None if n_rows is None else int(n_rows))


def remove_superseded(spark: SparkSession, table_root: str) -> int:
    """Delete the versions this process wrote that a newer complete one has replaced.

    Versions of other processes stay.  Don't call it while jobs still read the old rows.
    """
    old = [v for v in _complete_versions(spark, table_root)[:-1] if v.name in _written_here]
    for version in old:
        files.delete(spark, version.path)
    return len(old)


def remove_published(spark: SparkSession, result: Published) -> None:
    """Delete a version that this process wrote, once nobody needs it any more."""
    if result.version_path.rsplit("/", 1)[-1] in _written_here:
        files.delete(spark, result.version_path)


def publish_and_read(df: DataFrame, table_root: str, run_key: str | None = None) -> DataFrame:
    result = publish(df, table_root, run_key)
    return df.sparkSession.read.parquet(result.version_path)


# ---------------------------------------------------------------- append-only tables
#
# An append-only table is a folder of parts ``p-<part key>-<attempt>``.  A part is
# written once per key: appending a key that already has a complete part does nothing,
# and an incomplete part (a stopped write) is ignored and written again under a new
# attempt.  Readers take one complete attempt per key.

_PART_RE = re.compile(r"^p-(?P<run>[0-9A-Za-z_.]+)-(?P<attempt>[0-9a-f]{12})$")


def _complete_parts(spark: SparkSession, table_root: str) -> dict[str, str]:
    parts: dict[str, str] = {}
    for entry in files.list_dir(spark, table_root):
        m = _PART_RE.match(entry.name)
        if entry.is_dir and m and files.exists(spark, f"{entry.path}/{COMPLETE_MARKER}"):
            key = m.group("run")
            parts[key] = min(parts.get(key, entry.path), entry.path)
    return parts


def part_keys(spark: SparkSession, table_root: str) -> set[str]:
    return set(_complete_parts(spark, table_root))


def append_part(df: DataFrame, table_root: str, part_key: str) -> int | None:
    """Append ``df`` as part ``part_key`` unless that part is already complete.

    Returns the rows written, or None when the part already existed.
    """
    spark = df.sparkSession
    if part_key in _complete_parts(spark, table_root):
        return None
    path = f"{table_root.rstrip('/')}/p-{part_key}-{uuid.uuid4().hex[:12]}"
    observation = Observation(f"append_{uuid.uuid4().hex[:8]}")
    df.observe(observation, F.count(F.lit(1)).alias("n_rows")).write.mode("errorifexists").parquet(path)
    return int(observation.get.get("n_rows") or 0)


def read_parts(spark: SparkSession, table_root: str, schema, without=frozenset()) -> DataFrame:
    """Complete parts of an append-only table (empty with ``schema`` if none), but for
    those whose key is in ``without``."""
    parts = _complete_parts(spark, table_root)
    paths = sorted(p for k, p in parts.items() if k not in without)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def snapshot_table(df: DataFrame, columns: list[str], table_root: str, run_key: str | None = None) -> DataFrame:
    """Save chosen columns of a result as a published table for later steps, and return
    the saved rows (later steps read the snapshot, not the changing source)."""
    result = publish(df.select(*columns), table_root, run_key)
    return df.sparkSession.read.parquet(result.version_path)


def register_view(spark: SparkSession, table_root: str, view_name: str) -> DataFrame:
    """Expose the newest complete version of a published table as a temporary view, so
    report SQL can read it by name (``SELECT ... FROM view_name``)."""
    df = read_published(spark, table_root)
    df.createOrReplaceTempView(view_name)
    return df
