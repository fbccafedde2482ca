"""Figures for every month, rebuilt from what changed.

Each change is counted once, in its month, and a running total over the months gives the
stock at every month's end.  So no row is repeated for the months it lasts, and changes are
added up per audit before they meet the audit's divisions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.dates import parse_date_text
from auditlake.operators.organisation import audit_divisions, finding_divisions
from auditlake.operators.status import status_names

FIRST_MONTH = dt.date(2019, 1, 1)
LAST_MONTH = dt.date(2024, 12, 1)


def month_totals(changes: DataFrame, keys: list[str], first: dt.date, last: dt.date, running: dict[str, str]) -> DataFrame:
    """Sums per ``keys`` and ``month``, with a row for every month from ``first`` to ``last``.

    ``running`` maps new columns to those whose total since the beginning they hold, earlier
    months than ``first`` included.  All columns but ``keys`` and ``month`` are summed.
    """
    sums = [c for c in changes.columns if c not in (*keys, "month")]
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("month")
    empty = changes.select(*keys).distinct().select(*keys, months, *[F.lit(0).alias(c) for c in sums])
    totals = changes.unionByName(empty).groupBy(*keys, "month").agg(*[F.sum(c).alias(c) for c in sums])
    so_far = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return totals.withColumns({new: F.sum(c).over(so_far) for new, c in running.items()}).where(
        F.col("month").between(F.lit(first), F.lit(last))
    )


def audit_status_by_month_end(
    log: DataFrame, wal_state: DataFrame, bridge: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH
) -> DataFrame:
    """Audits per division and workflow status at the end of every month.

    An audit's status is that of its latest log row by change date, then id, so entries made
    long after count from the date they claim.  An audit has at most one row per month after
    the first aggregation, however long its history is.
    """
    latest = (
        log.where(F.col("wal_state_id").isNotNull() & (F.col("change_date") <= F.last_day(F.lit(last))))
        .groupBy("auditing_id", F.trunc("change_date", "month").alias("month"))
        .agg(F.max_by("wal_state_id", F.struct("change_date", "id")).alias("now"))
    )
    before = F.lag("now").over(Window.partitionBy("auditing_id").orderBy("month"))
    moves = latest.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("now")))
    entered = F.struct(F.col("now").alias("wal_state_id"), F.lit(1).alias("n"))
    left = F.struct(F.col("before").alias("wal_state_id"), F.lit(-1).alias("n"))
    both = moves.select("auditing_id", "month", F.inline(F.array(entered, left))).where("wal_state_id is not null")
    changes = (
        both.join(audit_divisions(bridge), "auditing_id")
        .groupBy("division", "wal_state_id", "month")
        .agg(F.sum("n").alias("n"))
        .join(status_names(wal_state), "wal_state_id", "left")
        .select("division", "status", "month", "n")
    )
    totals = month_totals(changes, ["division", "status"], first, last, {"n_audits": "n"})
    return totals.where("n_audits > 0").select(F.last_day("month").alias("month_end"), "division", "status", "n_audits")


def finding_backlog_by_month(
    issue: DataFrame, bridge: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH
) -> DataFrame:
    """Findings opened, closed and still open at month end, per division and month.

    Findings without a creation date are left out, and so are closed ones without a closing
    date.  A finding closed before its creation date never counts as open.
    """
    dated = issue.select(
        "auditing_id", "is_open", F.trunc(parse_date_text("created_when"), "month").alias("created"),
        F.trunc(parse_date_text("closed_date"), "month").alias("closed"),
    ).where(F.col("created").isNotNull() & (F.col("closed").isNotNull() | F.coalesce(F.col("is_open") != 0, F.lit(True))))

    def change(month, n_opened: int, n_closed: int, stock: int) -> F.Column:
        return F.struct(month.alias("month"), F.lit(n_opened).alias("n_opened"), F.lit(n_closed).alias("n_closed"), F.lit(stock).alias("stock"))

    created, closed = F.col("created"), F.col("closed")
    changes = F.array(change(created, 1, 0, 1), change(closed, 0, 1, 0), change(F.when(closed.isNotNull(), F.greatest(created, closed)), 0, 0, -1))
    per_audit = (
        dated.select("auditing_id", F.inline(changes))
        .where("month is not null")
        .groupBy("auditing_id", "month")
        .agg(*[F.sum(c).alias(c) for c in ("n_opened", "n_closed", "stock")])
    )
    per_division = finding_divisions(per_audit, bridge, split_null_keys=False).drop("auditing_id")
    totals = month_totals(per_division, ["division"], first, last, {"n_open": "stock"})
    return totals.select("division", "month", "n_opened", "n_closed", "n_open")
