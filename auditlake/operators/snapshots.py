"""What changed between two copies of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.sources.workspace import materialize


def row_prints(table: DataFrame, key: str) -> DataFrame:
    """``key`` and a hash of the whole row.  Of rows that share a key, the one with the smallest
    hash counts, so their order doesn't matter."""
    # The hash function skips NULLs; the list of them keeps NULL apart from other values.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in table.columns])
    return table.groupBy(key).agg(F.min(F.xxhash64(nulls, *table.columns)).alias("print"))


def change_report(earlier: DataFrame, later: DataFrame, key: str = "id") -> DataFrame:
    """Rows inserted, deleted and changed between two copies with the same columns.

    Columns: the key, ``change`` (inserted, deleted or changed), ``column_name``, ``old_value``
    and ``new_value``.  A changed row gives one row per column whose value differs; values
    compare exactly, and NULL equals only NULL.  Only keys and hashes of all rows are joined;
    whole rows are only read again for keys whose hashes differ.
    """
    old, new = row_prints(earlier, key), row_prints(later, key)
    both = old.withColumnRenamed("print", "old").join(new.withColumnRenamed("print", "new"), key, "full_outer")
    differing = materialize(both.where(~F.col("old").eqNullSafe(F.col("new"))), "differing-rows")
    one_sided = differing.where(F.col("old").isNull() | F.col("new").isNull()).select(
        key, F.when(F.col("old").isNull(), "inserted").otherwise("deleted").alias("change"),
        *[F.lit(None).cast("string").alias(c) for c in ("column_name", "old_value", "new_value")],
    )
    changed = differing.where(F.col("old").isNotNull() & F.col("new").isNotNull())
    columns = [c for c in earlier.columns if c != key]

    def rows(table: DataFrame, side: str) -> DataFrame:
        nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in table.columns])
        own = table.select(key, F.xxhash64(nulls, *table.columns).alias(side), F.struct(*columns).alias(f"{side}_row"))
        return own.join(changed.select(key, side), [key, side], "left_semi").dropDuplicates([key]).drop(side)

    values = [
        F.when(
            ~F.col(f"old_row.{c}").eqNullSafe(F.col(f"new_row.{c}")),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"old_row.{c}").cast("string").alias("old_value"),
                F.col(f"new_row.{c}").cast("string").alias("new_value"),
            ),
        )
        for c in columns
    ]
    pairs = rows(earlier, "old").join(rows(later, "new"), key)
    per_column = pairs.select(key, F.lit("changed").alias("change"), F.inline(F.array_compact(F.array(*values))))
    return one_sided.unionByName(per_column)
