"""Source schema inventory and drift against the warehouse targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from auditlake.sources import catalog
from auditlake.sources.tables import ALL_SOURCE_TABLES, SourceTables

# Catalog relations besides the source tables: system tables and a view, which the
# inventory must leave out.
SYSTEM_RELATIONS = (
    ("pg_catalog", "pg_class", "BASE TABLE", "oid bigint, relname string"),
    ("information_schema", "columns", "BASE TABLE", "column_name string"),
    ("public", "v_open_issue", "VIEW", "id bigint, due_date string"),
)


def discover_source_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of every base table of the source database, system schemas and views excluded."""
    t = SourceTables(spark, source_dir)
    relations = [("public", name, "BASE TABLE", t[name].schema) for name in ALL_SOURCE_TABLES]
    relations += [(s, n, k, spark.createDataFrame([], ddl).schema) for s, n, k, ddl in SYSTEM_RELATIONS]
    return catalog.catalog_inventory(*catalog.catalog_rows(spark, relations))


# Columns the warehouse targets leave out, and the target-only column they add.
DRIFT_DROPPED = ("audit_type", "responsible_email")
DRIFT_ADDED = "LOAD_NOTE"


def drift_target(source: T.StructType) -> T.StructType:
    fields = [T.StructField(f.name.upper(), f.dataType) for f in source.fields if f.name.lower() not in DRIFT_DROPPED]
    return T.StructType(fields + [T.StructField(DRIFT_ADDED, T.StringType())])


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and column: copied, binary, missing or source-only, with target class."""
    t = SourceTables(spark, source_dir)
    pairs = {name: (t[name].schema, drift_target(t[name].schema)) for name in ("auditing", "issue")}
    return catalog.schema_drift(spark, pairs)


# Spark SQL type names of the DuckDB types found in the source Parquet files.
_SPARK_TYPE_OF_DUCKDB = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "SMALLINT": "smallint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def _duck_columns(source_dir: str, table: str) -> list[tuple[str, str]]:
    import duckdb

    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    return [(r[0], r[1]) for r in duckdb.connect().execute(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()]


def discover_source_schema_sql(source_dir: str) -> str:
    """Expected-result SQL for ``discover_source_schema`` built from the files' columns."""
    rows = []
    for table in ALL_SOURCE_TABLES:
        for pos, (col, typ) in enumerate(_duck_columns(source_dir, table), start=1):
            rows.append(f"('public', '{table}', '{col}', '{_SPARK_TYPE_OF_DUCKDB[typ]}', {pos})")
    return (
        "SELECT col0 AS table_schema, col1 AS table_name, col2 AS column_name, col3 AS data_type, "
        f"CAST(col4 AS INTEGER) AS ordinal_position FROM (VALUES {', '.join(rows)}) "
        "ORDER BY table_schema, table_name, ordinal_position"
    )


def schema_drift_report_sql(source_dir: str) -> str:
    """Expected-result SQL for ``schema_drift_report`` built from the files' columns."""
    rows = []
    for table in ("auditing", "issue"):
        for col, typ in _duck_columns(source_dir, table):
            name = col.lower()
            if name in DRIFT_DROPPED:
                rows.append(f"('{table}', '{name}', 'source_only', NULL)")
                continue
            label = "binary" if typ == "BLOB" else "copied"
            if name.startswith("is_"):
                klass = "boolean"
            elif name.endswith("_date") or name.endswith("_when") or name == "suggested_next_au":
                klass = "date"
            elif typ in ("BIGINT", "INTEGER", "SMALLINT"):
                klass = "numeric"
            else:
                klass = "other"
            rows.append(f"('{table}', '{name}', '{label}', '{klass}')")
        rows.append(f"('{table}', '{DRIFT_ADDED.lower()}', 'missing', 'other')")
    return (
        "SELECT col0 AS table_name, col1 AS column_name, col2 AS label, CAST(col3 AS VARCHAR) AS target_class "
        f"FROM (VALUES {', '.join(rows)})"
    )
