"""Keyed corrections applied after each load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Patch lists are written by people; above this size they are joined without a broadcast.
BROADCAST_PATCH_LIMIT = 100_000


def keyed_patch(df: DataFrame, patches: DataFrame, key: str, columns: list[str], n_patches: int | None = None) -> DataFrame:
    """Override ``columns`` of rows whose ``key`` has a patch; a patch may set NULL.

    Patch keys must be unique.  Applying the same patches again gives the same rows.
    """
    p = patches.select(
        F.col(key).alias("_patch_key"), F.lit(True).alias("_patched"), *[F.col(c).alias(f"_patch_{c}") for c in columns]
    )
    if n_patches is not None and n_patches <= BROADCAST_PATCH_LIMIT:
        p = F.broadcast(p)
    joined = df.join(p, df[key] == p["_patch_key"], "left")
    out = []
    patched = {c.lower() for c in columns}
    for c in df.columns:
        if c.lower() in patched:
            out.append(F.when(F.col("_patched"), F.col(f"_patch_{c}")).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c))
        else:
            out.append(df[c])
    return joined.select(*out)
