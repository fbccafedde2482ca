"""Data-quality checks.  Each check returns its violations as a DataFrame; a summary
row per check (rows examined, violations, passed) lets a job report every outcome
before a gate stops dependent work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.codes import BUSINESS_UNIT_KEY_WIDTH
from auditlake.operators.organisation import BUSINESS_UNIT, entities_of_type


class GateFailed(RuntimeError):
    """A blocking check failed; the summary of all checks is attached."""

    def __init__(self, message: str, summary: list | None = None):
        super().__init__(message)
        self.summary = summary or []


def repeated_groups(df: DataFrame, keys: list[str], count_name: str = "rowcount") -> DataFrame:
    """Groups of ``keys`` (NULLs grouping together) occurring more than once."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def manual_tree_repeats(tree: DataFrame) -> DataFrame:
    """Non-NULL manual path keys that repeat."""
    return repeated_groups(tree.where(F.col("sort_order").isNotNull()), ["sort_order"])


def entity_key_repeats(universe: DataFrame) -> DataFrame:
    """``(cc_sort_order, au_type)`` pairs held by more than one row."""
    return repeated_groups(universe, ["cc_sort_order", "au_type"])


def duplicate_links(contains_pu: DataFrame) -> DataFrame:
    """Link rows delivered more than once, worst first."""
    return repeated_groups(contains_pu, ["auditing_id", "planning_unit_id", "linked_when"]).orderBy(
        F.col("rowcount").desc()
    )


def business_unit_key_length_violations(units: DataFrame, id_col: str = "id") -> DataFrame:
    """Business units whose non-NULL key is not exactly nine characters."""
    return (
        units.where(F.col("cc_sort_order").isNotNull())
        .select(F.col(id_col).alias("id"), "cc_sort_order", F.length("cc_sort_order").alias("key_length"))
        .where(F.col("key_length") != BUSINESS_UNIT_KEY_WIDTH)
    )


def business_unit_key_repeats(units: DataFrame) -> DataFrame:
    """Business-unit keys held by more than one unit; two NULL keys count as a repeat."""
    return repeated_groups(units.select("cc_sort_order"), ["cc_sort_order"])


def business_unit_rows(universe_or_master: DataFrame) -> DataFrame:
    return entities_of_type(universe_or_master, BUSINESS_UNIT)


def check_summary(
    name: str,
    examined: DataFrame,
    violations: DataFrame,
    needs_rows_where: Column | None = None,
) -> DataFrame:
    """One row ``check_name, n_rows, n_violations, passed``.

    The check passes when there are no violations and, if ``needs_rows_where`` is given,
    at least one examined row satisfies it (checks that must not pass on empty input).
    Both inputs are aggregated separately and combined by a union, so the summary is
    one small distributed aggregation per input.
    """
    witness = F.lit(True) if needs_rows_where is None else needs_rows_where
    e = examined.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(witness).alias("n_witness"),
        F.lit(0).cast("bigint").alias("n_violations"),
    )
    v = violations.agg(
        F.lit(0).cast("bigint").alias("n_rows"),
        F.lit(0).cast("bigint").alias("n_witness"),
        F.count(F.lit(1)).alias("n_violations"),
    )
    total = e.unionByName(v).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_witness").alias("n_witness"),
        F.sum("n_violations").alias("n_violations"),
    )
    passed = F.col("n_violations") == 0
    if needs_rows_where is not None:
        passed = passed & (F.col("n_witness") > 0)
    return total.select(
        F.lit(name).alias("check_name"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_violations").cast("bigint").alias("n_violations"),
        passed.alias("passed"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def enforce(summary: DataFrame, blocking: set[str] | None = None) -> list:
    """Collect the (small) summary and raise ``GateFailed`` if a blocking check failed."""
    rows = summary.collect()
    failed = [r["check_name"] for r in rows if not r["passed"] and (blocking is None or r["check_name"] in blocking)]
    if failed:
        raise GateFailed(f"blocking checks failed: {', '.join(sorted(failed))}", rows)
    return rows
