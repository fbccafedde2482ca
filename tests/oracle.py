"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), str(x)) for x in row)


def normalized_rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, source_dir: str) -> None:
    con = duck_connection(source_dir)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = normalized_rows(rel.fetchall())
    assert df.columns == duck_cols, f"columns differ: {df.columns} vs {duck_cols}"
    spark_rows = normalized_rows(tuple(r) for r in df.collect())
    if spark_rows != duck_rows:
        only_spark = [r for r in spark_rows if r not in set(duck_rows)][:5]
        only_duck = [r for r in duck_rows if r not in set(spark_rows)][:5]
        raise AssertionError(
            f"{len(spark_rows)} Spark rows vs {len(duck_rows)} DuckDB rows; "
            f"only in Spark: {only_spark}; only in DuckDB: {only_duck}"
        )
