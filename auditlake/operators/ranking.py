"""Per-group top-n and seeded sampling.

``row_number() <= n`` over a partitioned window lets Spark keep only the first n rows
of each group inside every map task before the shuffle (a partial window group
limit), so even a group holding a third of all rows ships at most n rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (which must break all ties)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def seeded_sample_per_group(
    df: DataFrame, group_cols: list[str], id_col: str, k: int, seed: int
) -> DataFrame:
    """``min(k, group size)`` distinct rows per group, uniformly at random.

    Each row gets a pseudo-random 64-bit key from a hash of the seed and its id; the k
    smallest keys form the sample.  The same seed and input give the same sample, on
    any partitioning and after any task retry.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col))
    return top_n_per_group(df, group_cols, [key, F.col(id_col)], k)
