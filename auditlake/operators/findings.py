"""Audit findings (``issue``) reports.

``issue`` is the largest table and one audit may hold a tenth or more of its rows.
Reports therefore aggregate findings per audit (a partial, map-side aggregation) before
joining them to the audit's divisions or auditor, so no join ever sees the hot audit's
individual findings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.dates import parse_date_text
from auditlake.functions.flags import is_open_flag
from auditlake.operators.hierarchy import finding_chapters, finding_manual_codes
from auditlake.operators.organisation import audit_divisions, business_units, finding_divisions
from auditlake.operators.ranking import seeded_sample_per_group

DEFAULT_AS_OF = dt.date(2024, 12, 31)
OVERDUE_BANDS = ((0, "not due"), (30, "1-30"), (90, "31-90"))


def open_findings(issue: DataFrame) -> DataFrame:
    return issue.where(is_open_flag("is_open"))


def with_manual_code(issue: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Attach the code of the finding's root manual (NULL when not in the manual tree)."""
    return issue.join(finding_manual_codes(tree_nodes), "guideline_id", "left")


def assurance_fact(bridge: DataFrame, issue: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Finding count per (audit, division, manual); audits without findings get a 0 row."""
    counts = (
        with_manual_code(issue.where(F.col("auditing_id").isNotNull()), tree_nodes)
        .groupBy("auditing_id", "manual_code")
        .agg(F.count(F.lit(1)).alias("n_findings"))
    )
    return (
        audit_divisions(bridge)
        .join(counts, "auditing_id", "left")
        .select(
            "auditing_id",
            "division",
            "manual_code",
            F.coalesce(F.col("n_findings"), F.lit(0)).cast("bigint").alias("n_findings"),
        )
    )


def findings_by_category(issue: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Findings and distinct audits per manual chapter (NULL chapter a group)."""
    chapter_codes = tree_nodes.where(F.col("depth") == 2).select(
        F.col("id").alias("chapter_id"), F.col("sort_order_a").alias("manual_code")
    )
    per_chapter = (
        issue.select("auditing_id", "guideline_id")
        .join(finding_chapters(tree_nodes), "guideline_id", "left")
        .groupBy("chapter_id")
        .agg(F.count(F.lit(1)).alias("n_findings"), F.count_distinct("auditing_id").alias("n_audits"))
    )
    return per_chapter.join(chapter_codes, "chapter_id", "left").select(
        "chapter_id", "manual_code", "n_findings", "n_audits"
    )


def overdue_band(days: F.Column) -> F.Column:
    expr = F.when(days.isNull(), F.lit("no date"))
    for upper, label in OVERDUE_BANDS:
        expr = expr.when(days <= upper, F.lit(label))
    return expr.otherwise(F.lit("over 90"))


def due_date_table(issue: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open findings per due date with days overdue and an overdue band."""
    per_date = (
        open_findings(issue)
        .select(parse_date_text("due_date").alias("due_date"))
        .groupBy("due_date")
        .agg(F.count(F.lit(1)).alias("n_open"))
    )
    days = F.datediff(F.lit(as_of), F.col("due_date"))
    return per_date.select("due_date", "n_open", days.alias("days_overdue"), overdue_band(days).alias("band"))


def normalized_severity(c: str = "severity") -> F.Column:
    return F.coalesce(F.lower(F.trim(F.col(c))), F.lit("unknown"))


def open_findings_by_division(issue: DataFrame, bridge: DataFrame) -> DataFrame:
    """Open findings per division and normalised severity (once per division)."""
    per_audit = (
        open_findings(issue)
        .select("auditing_id", normalized_severity().alias("severity"))
        .groupBy("auditing_id", "severity")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        finding_divisions(per_audit, bridge, split_null_keys=False)
        .groupBy("division", "severity")
        .agg(F.sum("n").cast("bigint").alias("n_open"))
    )


def overdue_findings_by_auditor(
    issue: DataFrame, auditing: DataFrame, auditor: DataFrame, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Overdue open findings per lead auditor (NULL for none or unknown) with the worst delay."""
    due = parse_date_text("due_date")
    per_audit = (
        open_findings(issue)
        .select("auditing_id", due.alias("due"))
        .where(F.col("due") < F.lit(as_of))
        .groupBy("auditing_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.datediff(F.lit(as_of), F.col("due"))).alias("worst"))
    )
    leads = auditing.select(F.col("id").alias("auditing_id"), F.col("leading_auditor_id").alias("auditor_id")).join(
        auditor.select(F.col("id").alias("auditor_id")).distinct(), "auditor_id", "left_semi"
    )
    return (
        per_audit.join(leads, "auditing_id", "left")
        .groupBy("auditor_id")
        .agg(F.sum("n").cast("bigint").alias("n_overdue"), F.max("worst").alias("max_days_overdue"))
    )


def control_findings_by_unit(
    controls: DataFrame, closure: DataFrame, universe: DataFrame, contains_pu: DataFrame, issue: DataFrame
) -> DataFrame:
    """Controls, ineffective controls and open findings of every business unit.

    ``controls`` are records of the control register, all text; one belongs to the unit whose
    id is its ``unit_id``.  A finding belongs to a unit if its audit is linked to the unit or to
    a node below it (``closure``), and counts once however many links there are.  Findings are
    added up per audit first, so an audit with most of them is one row in every join.
    """
    units = business_units(universe).select(F.col("id").alias("business_unit_id"), "entity_name")
    unit_id = F.trim("unit_id")
    register = (
        controls.where(F.col("control_id").isNotNull() & unit_id.rlike(r"^[0-9]+\z"))
        .select(unit_id.try_cast("bigint").alias("business_unit_id"), "control_id", (F.lower(F.trim("status")) == "ineffective").alias("bad"))
        .groupBy("business_unit_id", "control_id")
        .agg(F.coalesce(F.max("bad"), F.lit(False)).alias("bad"))
        .groupBy("business_unit_id")
        .agg(F.count(F.lit(1)).alias("n_controls"), F.count_if("bad").alias("n_ineffective"))
    )
    below = closure.join(units.select(F.col("business_unit_id").alias("ancestor_id")), "ancestor_id", "left_semi")
    audits = (
        contains_pu.join(below, F.col("planning_unit_id") == F.col("node_id"))
        .select("auditing_id", F.col("ancestor_id").alias("business_unit_id"))
        .distinct()
    )
    per_audit = open_findings(issue).groupBy("auditing_id").agg(F.count(F.lit(1)).alias("n"))
    found = audits.join(per_audit, "auditing_id").groupBy("business_unit_id").agg(F.sum("n").alias("n_open_findings"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_controls", "n_ineffective", "n_open_findings")]
    return (
        units.join(register, "business_unit_id", "left")
        .join(found, "business_unit_id", "left")
        .select("business_unit_id", "entity_name", *counts)
    )


def closure_rate_by_manual(issue: DataFrame, tree_nodes: DataFrame) -> DataFrame:
    """Share of closed findings closed on or before their due date, per manual."""
    closed = parse_date_text("closed_date")
    due = parse_date_text("due_date")
    rows = with_manual_code(issue.select("guideline_id", "closed_date", "due_date"), tree_nodes).where(
        closed.isNotNull()
    )
    return (
        rows.groupBy("manual_code")
        .agg(
            F.count(F.lit(1)).alias("n_closed"),
            F.count_if(due.isNotNull() & (closed <= due)).alias("n_on_time"),
        )
        .withColumn("on_time_rate", F.col("n_on_time") / F.col("n_closed"))
    )


def repeat_findings_per_unit(issue: DataFrame, contains_pu: DataFrame) -> DataFrame:
    """(planning unit, procedure) pairs with findings in two or more distinct audits."""
    audit_procedures = (
        issue.where(F.col("auditing_id").isNotNull() & F.col("guideline_id").isNotNull())
        .select("auditing_id", "guideline_id")
        .distinct()
    )
    links = contains_pu.where(F.col("planning_unit_id").isNotNull()).select("auditing_id", "planning_unit_id").distinct()
    return (
        audit_procedures.join(links, "auditing_id")
        .groupBy("planning_unit_id", "guideline_id")
        .agg(F.count(F.lit(1)).alias("n_audits"))
        .where(F.col("n_audits") >= 2)
    )


def sample_findings(issue: DataFrame, bridge: DataFrame, k: int = 25, seed: int = 20240101) -> DataFrame:
    """``min(k, n)`` findings per division, uniformly at random for a given seed."""
    per_division = finding_divisions(issue.select(F.col("id").alias("finding_id"), "auditing_id"), bridge)
    return seeded_sample_per_group(per_division, ["division"], "finding_id", k, seed).select(
        "division", "finding_id"
    )


def lead_auditor_counts(auditing: DataFrame, auditor: DataFrame) -> DataFrame:
    """Audit rows per (audit number, lead auditor first and last name), largest first."""
    names = auditor.select(F.col("id").alias("leading_auditor_id"), "firstname", "lastname")
    return (
        auditing.select("a_number", "leading_auditor_id")
        .join(names, "leading_auditor_id", "left")
        .groupBy("a_number", "firstname", "lastname")
        .agg(F.count(F.lit(1)).alias("rowcount"))
        .orderBy(F.col("rowcount").desc())
    )


def max_fanout(counts: DataFrame) -> DataFrame:
    """Largest group count (NULL on empty input); advisory only."""
    return counts.agg(F.max("rowcount").alias("max_rowcount"))


def auditor_workload_by_month(auditing: DataFrame) -> DataFrame:
    """Audits and budgeted hours per lead auditor and month of planned start."""
    start = parse_date_text("planned_start_date")
    return (
        auditing.where(start.isNotNull())
        .groupBy(F.col("leading_auditor_id").alias("auditor_id"), F.trunc(start, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_audits"), F.sum("budget_hours").alias("total_budget_hours"))
    )


def unaudited_planning_units(
    universe: DataFrame,
    contains_pu: DataFrame,
    auditing: DataFrame,
    since: dt.date = dt.date(2022, 1, 1),
    unit_types: tuple[str, ...] = ("Entity", "Process"),
) -> DataFrame:
    """Planning units with no linked audit planned to start on or after ``since``.

    Each unit carries the latest planned start of any linked audit (NULL if never).
    """
    starts = auditing.select(
        F.col("id").alias("auditing_id"), parse_date_text("planned_start_date").alias("start")
    )
    per_unit = (
        contains_pu.select("auditing_id", "planning_unit_id")
        .join(starts, "auditing_id")
        .groupBy("planning_unit_id")
        .agg(F.max("start").alias("last_audit_start"))
    )
    units = universe.where(F.col("au_type").isin(list(unit_types))).select(
        "id", "cc_sort_order", "entity_name", "au_type"
    )
    return (
        units.join(per_unit, units["id"] == per_unit["planning_unit_id"], "left")
        .where(F.col("last_audit_start").isNull() | (F.col("last_audit_start") < F.lit(since)))
        .select("id", "cc_sort_order", "entity_name", "last_audit_start")
    )



# Age bands of open findings in days since creation: (upper bound, label).
AGE_BANDS = ((90, "0-90"), (180, "91-180"), (365, "181-365"))


def open_finding_aging(issue: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Open findings per normalised severity and age band (days since creation)."""
    age = F.datediff(F.lit(as_of), parse_date_text("created_when"))
    band = F.when(age.isNull(), F.lit("no date"))
    for upper, label in AGE_BANDS:
        band = band.when(age <= upper, F.lit(label))
    band = band.otherwise(F.lit("over 365"))
    return (
        open_findings(issue)
        .select(normalized_severity().alias("severity"), band.alias("age_band"), age.alias("age_days"))
        .groupBy("severity", "age_band")
        .agg(F.count(F.lit(1)).alias("n_open"), F.max("age_days").alias("max_age_days"))
    )


def planning_unit_coverage(
    universe: DataFrame,
    contains_pu: DataFrame,
    auditing: DataFrame,
    since: dt.date = dt.date(2022, 1, 1),
    unit_types: tuple[str, ...] = ("Entity", "Process"),
) -> DataFrame:
    """Per division: planning units, units linked to an audit planned to start on or
    after ``since``, and the covered share."""
    from auditlake.functions.codes import decode_division

    starts = auditing.select(F.col("id").alias("auditing_id"), parse_date_text("planned_start_date").alias("start"))
    covered = (
        contains_pu.select("auditing_id", "planning_unit_id")
        .join(starts.where(F.col("start") >= F.lit(since)), "auditing_id")
        .select(F.col("planning_unit_id").alias("id"))
        .distinct()
        .withColumn("covered", F.lit(True))
    )
    units = universe.where(F.col("au_type").isin(list(unit_types))).select(
        "id", decode_division("cc_sort_order").alias("division")
    )
    return (
        units.join(covered, "id", "left")
        .groupBy("division")
        .agg(F.count(F.lit(1)).alias("n_units"), F.count_if(F.col("covered").isNotNull()).alias("n_covered"))
        .withColumn("coverage", F.col("n_covered") / F.col("n_units"))
    )


def overbooked_periods(auditing: DataFrame, max_parallel: int = 1) -> DataFrame:
    """Unbroken periods in which a lead auditor is planned on more than ``max_parallel`` audits.

    An audit occupies its lead auditor from its planned start to its planned end, both days
    included.  Starts and ends are added up per day and followed in order, so no audit is
    repeated for its days and an auditor has at most one row per day.
    """
    planned = auditing.select(
        F.col("leading_auditor_id").alias("auditor_id"),
        parse_date_text("planned_start_date").alias("start"),
        parse_date_text("planned_end_date").alias("end"),
    ).where(F.col("auditor_id").isNotNull() & (F.col("start") <= F.col("end")))

    def event(day: F.Column, change: int, started: int) -> F.Column:
        return F.struct(day.alias("day"), F.lit(change).alias("change"), F.lit(started).alias("started"))

    events = planned.select("auditor_id", F.inline(F.array(event(F.col("start"), 1, 1), event(F.date_add("end", 1), -1, 0))))
    in_order = Window.partitionBy("auditor_id").orderBy("day")
    days = (
        events.groupBy("auditor_id", "day")
        .agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
        .withColumns({"active": F.sum("change").over(in_order), "until": F.lead("day").over(in_order)})
        .withColumn("over", F.col("active") > max_parallel)
        .withColumn("opens", (F.col("over") & ~F.lag("over", 1, False).over(in_order)).cast("int"))
        .withColumn("period", F.sum("opens").over(in_order))
    )
    # Audits in a period: those of its first day, and all that start later in it.
    later = F.sum("started") - F.min_by("started", "day")
    return days.where("over").groupBy("auditor_id", "period").agg(
        F.min("day").alias("from_date"),
        F.date_sub(F.max("until"), 1).alias("to_date"),
        F.max("active").alias("peak_audits"),
        (F.min_by("active", "day") + later).alias("n_audits"),
    ).drop("period")
