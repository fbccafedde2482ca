"""Audit workflow status history: transitions, durations, aggregates and current status.

The status log (``wal_state_log``) may hold consecutive repeats of a status, several
changes on one day and entries back-dated long after the fact.  Order within an audit
is always ``change_date`` then ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.operators.intervals import state_changes


def status_names(wal_state: DataFrame) -> DataFrame:
    """Lookup ``wal_state_id -> status``.  The workflow-state table is small, so Spark
    broadcasts it by its measured size; no hint is forced."""
    return wal_state.select(F.col("id").alias("wal_state_id"), F.col("name").alias("status"))


def _name_of(states: DataFrame, df: DataFrame, id_col: str, out: str) -> DataFrame:
    lookup = states.select(F.col("wal_state_id").alias(f"_{out}_id"), F.col("status").alias(out))
    return df.join(lookup, df[id_col] == lookup[f"_{out}_id"], "left").drop(f"_{out}_id")


def status_intervals(log: DataFrame, wal_state: DataFrame) -> DataFrame:
    """One row per real status change of an audit, up to its next one.

    Columns: those of ``status_transitions``, ``next_change_date`` and ``next_id`` (NULL for the
    current status).  Consecutive repeats of a status within an audit are dropped.
    """
    rows = log.where(F.col("wal_state_id").isNotNull()).select("id", "auditing_id", "wal_state_id", "change_date")
    kept = state_changes(rows, "auditing_id", "wal_state_id", ["change_date", "id"], F.trunc("change_date", "month"))
    states = status_names(wal_state)
    named = _name_of(states, _name_of(states, kept, "wal_state_id", "to_status"), "previous", "from_status")
    return named.select(
        "id", "auditing_id", "from_status", "to_status", "change_date",
        F.col("next.change_date").alias("next_change_date"), F.col("next.id").alias("next_id"),
    )


def status_transitions(log: DataFrame, wal_state: DataFrame) -> DataFrame:
    """One row per real status change: consecutive repeats within an audit are dropped."""
    return status_intervals(log, wal_state).drop("next_change_date", "next_id")


def status_durations(intervals: DataFrame) -> DataFrame:
    """Whole days from each change to the audit's next one; NULL for the current status."""
    return intervals.select(
        "id",
        "auditing_id",
        F.col("to_status").alias("status"),
        "change_date",
        F.datediff("next_change_date", "change_date").alias("days_in_status"),
    )


def status_aggregation(durations: DataFrame) -> DataFrame:
    """Count, sum, min, max and mean of closed durations per status and month."""
    closed = durations.where(F.col("days_in_status").isNotNull())
    return (
        closed.groupBy("status", F.trunc("change_date", "month").alias("period"))
        .agg(
            F.count(F.lit(1)).alias("n_closed"),
            F.sum("days_in_status").cast("bigint").alias("total_days"),
            F.min("days_in_status").alias("min_days"),
            F.max("days_in_status").alias("max_days"),
        )
        .withColumn("mean_days", F.col("total_days") / F.col("n_closed"))
        .select("status", "period", "n_closed", "total_days", "min_days", "max_days", "mean_days")
    )


def status_moving_average(aggregated: DataFrame, months: int = 3) -> DataFrame:
    """Trailing mean over this and the previous ``months - 1`` calendar months,
    weighted by the number of closed durations.  Input is one row per status and
    month, so each status partition is small (statuses x months)."""
    month_no = F.year("period") * 12 + F.month("period")
    w = Window.partitionBy("status").orderBy(month_no).rangeBetween(1 - months, 0)
    return aggregated.select(
        "status",
        "period",
        (F.sum("total_days").over(w) / F.sum("n_closed").over(w)).alias("moving_avg_days"),
    )


def latest_status(log: DataFrame) -> DataFrame:
    """Per audit, the latest log row with a status (latest change_date, then highest id).

    An aggregation, so rows are combined inside each task before the shuffle and a
    very long history costs no more than a short one.
    """
    latest = (
        log.where(F.col("wal_state_id").isNotNull())
        .groupBy("auditing_id")
        .agg(F.max_by(F.struct("wal_state_id", "change_date"), F.struct("change_date", "id")).alias("_l"))
    )
    return latest.select("auditing_id", F.col("_l.wal_state_id").alias("wal_state_id"), F.col("_l.change_date").alias("change_date"))


def audit_status_input(auditing: DataFrame, log: DataFrame, wal_state: DataFrame) -> DataFrame:
    """Each audit with its current status name and the date it was reached."""
    latest = _name_of(status_names(wal_state), latest_status(log), "wal_state_id", "status")
    audits = auditing.select(F.col("id").alias("auditing_id"), "a_number")
    return audits.join(latest, "auditing_id", "left").select(
        "auditing_id", "a_number", "status", F.col("change_date").alias("status_date")
    )


def audit_status_fact(bridge: DataFrame, status_input: DataFrame) -> DataFrame:
    """Distinct audits per division and current status."""
    pairs = (
        bridge.select("auditing_id", "division")
        .join(status_input.select("auditing_id", "status"), "auditing_id", "inner")
        .distinct()
    )
    return pairs.groupBy("division", "status").agg(F.count(F.lit(1)).alias("n_audits"))


def audit_cycle_time(transitions: DataFrame, bridge: DataFrame, closed_status: str = "Closed") -> DataFrame:
    """Days from an audit's first transition to its first 'Closed' transition, per
    division and closing year: count, exact median and mean."""
    per_audit = transitions.groupBy("auditing_id").agg(
        F.min("change_date").alias("start"),
        F.min(F.when(F.col("to_status") == closed_status, F.struct("change_date", "id"))).alias("_close"),
    ).withColumn("close", F.col("_close.change_date"))
    closed = per_audit.where(F.col("close").isNotNull()).select(
        "auditing_id",
        F.datediff("close", "start").alias("cycle_days"),
        F.year("close").alias("close_year"),
    )
    divisions = bridge.select("auditing_id", "division").distinct()
    return (
        closed.join(divisions, "auditing_id")
        .groupBy("division", "close_year")
        .agg(
            F.count(F.lit(1)).alias("n_audits"),
            F.median("cycle_days").cast("double").alias("median_days"),
            F.avg("cycle_days").alias("mean_days"),
        )
    )


def transition_matrix(transitions: DataFrame) -> DataFrame:
    """Number of changes and of distinct audits per (from_status, to_status) pair."""
    per_audit = transitions.groupBy("from_status", "to_status", "auditing_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_audit.groupBy("from_status", "to_status").agg(
        F.sum("_n").cast("bigint").alias("n_transitions"), F.count(F.lit(1)).alias("n_audits")
    )


def reopened_audits(transitions: DataFrame, wal_state: DataFrame) -> DataFrame:
    """Audits that left a final status (closed, cancelled) for a non-final one.

    Per audit: the number of such reopenings and the date of the last one.
    """
    final = wal_state.select(F.col("name").alias("_status"), (F.col("is_final") == 1).alias("_final")).dropDuplicates(
        ["_status"]
    )
    flagged = (
        transitions.join(
            final.select(F.col("_status").alias("from_status"), F.col("_final").alias("_from_final")), "from_status", "left"
        ).join(final.select(F.col("_status").alias("to_status"), F.col("_final").alias("_to_final")), "to_status", "left")
    )
    reopen = flagged.where(F.coalesce(F.col("_from_final"), F.lit(False)) & ~F.coalesce(F.col("_to_final"), F.lit(False)))
    return reopen.groupBy("auditing_id").agg(
        F.count(F.lit(1)).alias("n_reopens"), F.max("change_date").alias("last_reopened")
    )
