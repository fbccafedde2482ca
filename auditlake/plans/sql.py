"""SQL building blocks shared by the expected-result SQL of the jobs (DuckDB dialect)."""

from __future__ import annotations

from auditlake.functions.codes import DIVISION_LABELS, NO_DIVISION


def division_case(key: str) -> str:
    """CASE expression decoding a hierarchy key's division, as ``decode_division`` does."""
    prefix = f"trim(left({key}, 4))"
    arms = " ".join(f"WHEN {code} THEN '{label}'" for code, label in DIVISION_LABELS.items())
    return (
        f"CASE WHEN regexp_full_match({prefix}, '[0-9]+') "
        f"THEN CASE CAST({prefix} AS INTEGER) {arms} ELSE '{NO_DIVISION}' END "
        f"ELSE '{NO_DIVISION}' END"
    )


def date_text(col: str) -> str:
    """DATE of typed date text, as ``parse_date_text`` does; NULL when not a date."""
    prefix = f"left(replace({col}, '/', '-'), 10)"
    return (
        f"CASE WHEN regexp_full_match({prefix}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({prefix} AS DATE) END"
    )


def manual_tree_cte() -> str:
    """Recursive CTE ``mt`` with the manual tree nodes (id, parent_id, depth, paths)."""
    return """
mt AS (
  WITH RECURSIVE t(id, parent_id, root_id, depth, code, sort_order, sort_order_a, cascated_audit_manual) AS (
    SELECT id, parent_id, id, 1, code, code, code, coalesce(trim(title), '')
    FROM guideline WHERE parent_id IS NULL
    UNION ALL
    SELECT g.id, g.parent_id, t.root_id, t.depth + 1, g.code, t.sort_order || g.code, t.sort_order_a,
           t.cascated_audit_manual || ' > ' || coalesce(trim(g.title), '')
    FROM guideline g JOIN t ON g.parent_id = t.id
  )
  SELECT * FROM t
)"""


def bridge_cte() -> str:
    """CTE ``bridge`` with the audit-to-division bridge."""
    return f"""
links AS (
  SELECT DISTINCT c.auditing_id, u.cc_sort_order
  FROM contains_pu c LEFT JOIN audit_universe u ON c.planning_unit_id = u.id
),
bridge AS (
  SELECT DISTINCT a.id AS auditing_id, l.cc_sort_order, {division_case('l.cc_sort_order')} AS division
  FROM auditing a LEFT JOIN links l ON a.id = l.auditing_id
)"""
