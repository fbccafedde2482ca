"""Source-quality profiling: NULL profile, dangling references, bad date text,
slashed-date scans and directory e-mail problems.  Each profile reads a table once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlake.functions.dates import is_bad_date_text
from auditlake.functions.text import is_plausible_email, normalize_email
from auditlake.operators.checks import union_all
from auditlake.operators.ranking import top_n_per_group

# A slashed date, yyyy/mm/dd with ASCII digits.
SLASHED_DATE = r"[0-9]{4}/[0-9]{2}/[0-9]{2}"
SLASHED_DATE_EXACT = rf"^{SLASHED_DATE}\z"


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _long_unpivot(wide: DataFrame, table: str, values: list[str], value_name: str) -> DataFrame:
    return wide.unpivot([], values, "column_name", value_name).select(
        F.lit(table).alias("table_name"), "column_name", F.col(value_name).cast("bigint").alias(value_name)
    )


def slashed_date_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Text columns holding values that are exactly a slashed date, with their count."""
    frames = []
    for name, df in tables.items():
        cols = string_columns(df)
        if not cols:
            continue
        wide = df.agg(*[F.count_if(F.col(c).rlike(SLASHED_DATE_EXACT)).alias(c) for c in cols])
        frames.append(_long_unpivot(wide, name, cols, "n_values"))
    return union_all(frames).where(F.col("n_values") > 0)


def slashed_date_samples(tables: dict[str, DataFrame], id_col: str = "id", n: int = 3) -> DataFrame:
    """Up to ``n`` rows (smallest id) per text column containing a slashed date anywhere."""
    frames = []
    for name, df in tables.items():
        cols = [c for c in string_columns(df) if c != id_col]
        long = df.select(id_col, *cols).unpivot([id_col], cols, "column_name", "value")
        hits = long.where(F.col("value").rlike(SLASHED_DATE)).select(
            F.lit(name).alias("table_name"), "column_name", F.col(id_col).alias("id"), "value"
        )
        frames.append(hits)
    return top_n_per_group(union_all(frames), ["table_name", "column_name"], [F.col("id")], n)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: the table's row count and the column's NULL count."""
    frames = []
    for name, df in tables.items():
        wide = df.agg(
            F.count(F.lit(1)).alias("__n_rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns],
        )
        long = wide.unpivot(["__n_rows"], df.columns, "column_name", "n_nulls").select(
            F.lit(name).alias("table_name"),
            "column_name",
            F.col("__n_rows").cast("bigint").alias("n_rows"),
            F.col("n_nulls").cast("bigint").alias("n_nulls"),
        )
        frames.append(long)
    return union_all(frames)


@dataclass(frozen=True)
class Reference:
    name: str
    child: DataFrame
    child_col: str
    parent: DataFrame
    parent_col: str


def orphan_references(refs: list[Reference]) -> DataFrame:
    """Per reference: non-NULL child values and how many point to no parent row.

    Child values are counted per distinct value first (a partial aggregation), so a
    value repeated in a third of the rows becomes one row before the join.
    """
    frames = []
    for ref in refs:
        counts = (
            ref.child.where(F.col(ref.child_col).isNotNull())
            .groupBy(F.col(ref.child_col).alias("v"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        parents = ref.parent.select(F.col(ref.parent_col).alias("v")).distinct().withColumn("found", F.lit(True))
        frames.append(
            counts.join(parents, "v", "left").agg(
                F.lit(ref.name).alias("reference"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_values"),
                F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0))
                .cast("bigint")
                .alias("n_orphans"),
            )
        )
    return union_all(frames)


def bad_date_values(table: str, df: DataFrame, columns: list[str], id_col: str = "id") -> DataFrame:
    """Non-empty date text that is not a date: ``table_name, id, column_name, raw_value``."""
    long = df.select(id_col, *columns).unpivot([id_col], columns, "column_name", "raw_value")
    return long.where(is_bad_date_text("raw_value")).select(
        F.lit(table).alias("table_name"), F.col(id_col).alias("id"), "column_name", "raw_value"
    )


def invalid_emails(users: DataFrame) -> DataFrame:
    """Directory users whose e-mail is missing, malformed or shared: ``id, email, reason``."""
    trimmed = F.trim(F.col("email"))
    base = users.select("id", "email", trimmed.alias("_t"), normalize_email("email").alias("_norm"))
    missing = base.where(F.col("_t").isNull() | (F.col("_t") == "")).select(
        "id", "email", F.lit("missing").alias("reason")
    )
    malformed = base.where(F.col("_t").isNotNull() & (F.col("_t") != "") & ~is_plausible_email("_t")).select(
        "id", "email", F.lit("malformed").alias("reason")
    )
    shared_keys = (
        base.where(F.col("_norm").isNotNull()).groupBy("_norm").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    )
    shared = base.join(shared_keys, "_norm", "left_semi").select("id", "email", F.lit("shared").alias("reason"))
    return missing.unionByName(malformed).unionByName(shared)


def late_entries(log: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Status-log rows entered more than ``max_lag_days`` after the date they claim."""
    lag = F.datediff(F.to_date("entered_at"), F.col("change_date"))
    return log.select("id", "auditing_id", "change_date", "entered_at", lag.alias("lag_days")).where(
        F.col("lag_days") > max_lag_days
    )
