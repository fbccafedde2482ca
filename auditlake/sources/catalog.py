"""Schema inventory and drift between source tables and warehouse targets.

Catalog rows (schemata, tables, columns) are small metadata DataFrames; the inventory
and drift are joins over them, so the same code serves a real database catalog read
over JDBC and schemas taken from DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.operators.conform import target_class

SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")
BASE_TABLE = "BASE TABLE"


def type_name(data_type: T.DataType) -> str:
    """Lower-case Spark SQL type name, e.g. ``bigint``, ``string``, ``timestamp_ntz``."""
    return data_type.simpleString().lower()


def catalog_rows(spark: SparkSession, relations: list[tuple[str, str, str, T.StructType]]):
    """Catalog DataFrames ``(schemata, tables, columns)`` from ``(schema, table, table_type, schema)``."""
    schemata = spark.createDataFrame(sorted({(s,) for s, _, _, _ in relations}), "schema_name string")
    tables = spark.createDataFrame(
        [(s, t, kind) for s, t, kind, _ in relations], "table_schema string, table_name string, table_type string"
    )
    columns = spark.createDataFrame(
        [
            (s, t, f.name, type_name(f.dataType), i)
            for s, t, _, st in relations
            for i, f in enumerate(st.fields, start=1)
        ],
        "table_schema string, table_name string, column_name string, data_type string, ordinal_position int",
    )
    return schemata, tables, columns


def catalog_inventory(schemata: DataFrame, tables: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per column of every base table outside the system schemas, in name order."""
    user_schemas = schemata.where(~F.col("schema_name").isin(*SYSTEM_SCHEMAS)).select(
        F.col("schema_name").alias("table_schema")
    )
    base = tables.where(F.col("table_type") == BASE_TABLE).select("table_schema", "table_name")
    return (
        columns.join(base, ["table_schema", "table_name"])
        .join(user_schemas, "table_schema")
        .select("table_schema", "table_name", "column_name", "data_type", "ordinal_position")
        .orderBy("table_schema", "table_name", "ordinal_position")
    )


def schema_drift(spark: SparkSession, pairs: dict[str, tuple[T.StructType, T.StructType]]) -> DataFrame:
    """Label each column of each table as copied, binary, missing or source_only.

    ``pairs`` maps a table name to ``(source schema, target schema)``; names match
    case-insensitively.  ``target_class`` is how the reload treats the target column.
    """
    src_rows, tgt_rows = [], []
    for table, (source, target) in pairs.items():
        for f in source.fields:
            src_rows.append((table, f.name.lower(), isinstance(f.dataType, T.BinaryType), target_class(f.name, f.dataType)))
        for f in target.fields:
            tgt_rows.append((table, f.name.lower()))
    src = spark.createDataFrame(src_rows, "table_name string, column_name string, is_binary boolean, s_class string")
    tgt = spark.createDataFrame(tgt_rows, "table_name string, column_name string").withColumn("in_target", F.lit(True))
    both = src.withColumn("in_source", F.lit(True)).join(tgt, ["table_name", "column_name"], "full_outer")
    label = (
        F.when(F.col("in_source").isNull(), "missing")
        .when(F.col("in_target").isNull(), "source_only")
        .when(F.col("is_binary"), "binary")
        .otherwise("copied")
    )
    klass = (
        F.when(F.col("in_target").isNull(), F.lit(None).cast("string"))
        .when(F.col("in_source").isNull(), _class_of_target_only(F.col("column_name")))
        .otherwise(F.col("s_class"))
    )
    return both.select("table_name", "column_name", label.alias("label"), klass.alias("target_class"))


def _class_of_target_only(name: F.Column) -> F.Column:
    return (
        F.when(name.startswith("is_"), "boolean")
        .when(name.endswith("_date") | name.endswith("_when") | (name == "suggested_next_au"), "date")
        .otherwise("other")
    )
