"""From a log of states to the changes between them, safe for very long histories.

A window over all rows of a key would send a long history to one task.  Here the log is cut
into fixed slices of time, and each slice of a key is a group of its own: one shuffle deals
them out.  What a slice has to know of the others, the state before it and the first change
after it, comes from a small table with the first and last row of every state in every slice,
which is aggregated before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _edges(rows: DataFrame, key: str, state: str, order: Column) -> DataFrame:
    """Per key and slice: the state before it, and the row that first changes it after.

    A key has at most one entry for each slice and state, so its list stays short.
    """
    ends = rows.groupBy(key, "_slice", state).agg(F.min(order).alias("first"), F.max(order).alias("last"))
    entry = F.struct(F.col("_slice").alias("at"), F.col(state).alias("state"), "first", "last")
    lists = ends.groupBy(key).agg(F.collect_list(entry).alias("seen"))
    slices = lists.select(key, "seen", F.explode(F.array_distinct(F.transform("seen", lambda e: e["at"]))).alias("_slice"))

    def last_state(keep) -> Column:
        return F.array_max(F.transform(F.filter("seen", keep), lambda e: F.struct(e["last"], e["state"])))["state"]

    own = slices.withColumns(
        {"_before": last_state(lambda e: e["at"] < F.col("_slice")), "_own": last_state(lambda e: e["at"] == F.col("_slice"))}
    )
    later = F.filter("seen", lambda e: (e["at"] > F.col("_slice")) & (e["state"] != F.col("_own")))
    return own.select(
        F.struct(key, "_slice").alias("_group"), "_before", F.array_min(F.transform(later, lambda e: e["first"])).alias("_after")
    )


def state_changes(rows: DataFrame, key: str, state: str, order: list[str], time_slice: Column) -> DataFrame:
    """Rows whose ``state`` differs from that of the row before, with what comes next.

    Rows of a key are ordered by ``order``, which must break ties and start with the column
    that ``time_slice`` (such as its month) is made from.  ``state`` must not be null; a null
    key is a key like others.  Adds ``previous``, the state left (null for the first row), and
    ``next``, the ``order`` columns of the row that ends the state (null if none does).
    """
    place = F.struct(*order)
    sliced = rows.withColumn("_slice", time_slice)
    # Structs are equal where their fields are both null, so null keys find their edges too.
    grouped = sliced.withColumn("_group", F.struct(key, "_slice")).join(_edges(sliced, key, state, place), "_group")
    in_slice = Window.partitionBy("_group").orderBy(*order)
    changes = grouped.withColumn("previous", F.coalesce(F.lag(state).over(in_slice), "_before")).where(
        F.col("previous").isNull() | (F.col("previous") != F.col(state))
    )
    return changes.select(*rows.columns, "previous", F.coalesce(F.lead(place).over(in_slice), "_after").alias("next"))
