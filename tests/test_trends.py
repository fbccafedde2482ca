"""Reports over time and reload comparisons, on rows built here."""

import datetime as dt

from auditlake.operators import access, findings, snapshots, tasks, trends

D = dt.date
BRIDGE = "auditing_id long, cc_sort_order string, division string"


def bridge(spark, rows):
    return spark.createDataFrame([(a, None, d) for a, d in rows], BRIDGE)


def test_month_end_status_counts_back_dated_rows_from_their_date(spark):
    states = spark.createDataFrame([(10, "Planned"), (20, "Closed")], "id int, name string")
    log = [
        (1, 7, 10, D(2018, 5, 1)),  # long before the first month
        (9, 7, 20, D(2024, 2, 29)), (8, 7, 10, D(2024, 2, 29)),  # one day: the higher id counts
        (2, 8, 99, D(2024, 3, 31)),  # a status without a name
        (3, 5, 10, D(2024, 1, 1)),  # an audit that doesn't exist
        (4, 8, None, D(2024, 1, 1)), (5, 7, 10, D(2024, 4, 1)),
    ]
    rows = spark.createDataFrame(log, "id long, auditing_id long, wal_state_id int, change_date date")
    pairs = bridge(spark, [(7, "A"), (7, "A"), (7, "B"), (8, "A")])
    got = trends.audit_status_by_month_end(rows, states, pairs, D(2024, 1, 1), D(2024, 3, 1))
    expected = [(D(2024, 1, 31), "Planned"), (D(2024, 2, 29), "Closed"), (D(2024, 3, 31), "Closed")]
    want = {(day, d, status, 1) for day, status in expected for d in "AB"} | {(D(2024, 3, 31), "A", None, 1)}
    assert {tuple(r) for r in got.collect()} == want
    entered_late = rows.union(spark.createDataFrame([(99, 7, 10, D(2024, 2, 29))], rows.schema))
    later = trends.audit_status_by_month_end(entered_late, states, pairs, D(2024, 1, 1), D(2024, 3, 1))
    assert {r.status for r in later.where("division = 'B'").collect()} == {"Planned"}


def test_backlog_carries_over_and_fills_quiet_months(spark):
    rows = [
        (7, 1, "2017/01/05 10:00", None),  # open since long ago
        (7, 0, "2024-01-31", "2024-02-01"), (7, 1, "2024-01-02", "2024-01-30"),
        (7, 0, "2024-01-02", None),  # closed without a date
        (None, None, "2024-03-01", "bad"), (99, 2, "2024-03-05", "2024-02-01"),  # closed before it was created
        (7, 1, None, None), (8, 1, "2025-06-01", None),
    ]
    issue = spark.createDataFrame(rows, "auditing_id long, is_open short, created_when string, closed_date string")
    got = trends.finding_backlog_by_month(issue, bridge(spark, [(7, "A"), (8, "B")]), D(2024, 1, 1), D(2024, 4, 1))
    assert {(r.division, r.month.month): tuple(r)[2:] for r in got.collect()} == {
        ("A", 1): (2, 1, 2), ("A", 2): (0, 1, 1), ("A", 3): (0, 0, 1), ("A", 4): (0, 0, 1),
        ("B", 1): (0, 0, 0), ("B", 2): (0, 0, 0), ("B", 3): (0, 0, 0), ("B", 4): (0, 0, 0),
        ("no_division", 1): (0, 0, 0), ("no_division", 2): (0, 1, 0), ("no_division", 3): (2, 0, 1), ("no_division", 4): (0, 0, 1),
    }


def test_empty_reports_over_many_days(spark):
    at = lambda day, hour=0: dt.datetime(2024, 12, day, hour)
    runs = [
        ("R_INSERT", "SUCCEEDED", at(1)), ("R_DELETE", "SUCCEEDED", at(2)), ("R_DELETE", "SUCCEEDED", at(2)),
        ("R_DELETE", "SUCCEEDED", at(4)), ("R_INSERT", "FAILED", at(5)), ("R_INSERT", "SUCCEEDED", at(9)),
        ("R_INSERT", "SUCCEEDED", at(10)), ("R_DELETE", "SUCCEEDED", at(10)),  # at one time: empty for no time
        ("R_INSERT", "SUCCEEDED", at(11)), ("r_DELETE", "SUCCEEDED", at(12)), ("R_DELETE_NOW", "SUCCEEDED", at(12)),
        ("_DELETE", "SUCCEEDED", at(1, 5)), ("_INSERT", "SUCCEEDED", at(1, 6)), ("R_DELETE", "SUCCEEDED", None),
    ]
    history = spark.createDataFrame(runs, "name string, state string, completed_time timestamp_ntz")
    assert {tuple(r) for r in tasks.empty_report_windows(history).collect()} == {
        ("R", at(2), at(9)), ("R", at(10), at(10)), ("r", at(12), None), ("", at(1, 5), at(1, 6)),
    }


def test_controls_and_findings_count_once_per_unit(spark):
    universe = spark.createDataFrame(
        [(1, "Business Unit", "One"), (2, "Business Unit", "Two"), (3, "Entity", "Three"), (4, "business unit", "Four")],
        "id long, au_type string, entity_name string",
    ).selectExpr("*", "'x' as cc_sort_order")
    closure = spark.createDataFrame([(i, i, 0) for i in range(1, 5)] + [(1, 3, 1)], "ancestor_id long, node_id long, distance int")
    # made-up control records for the test
    controls = [
        ("C1", " 1 ", "Ineffective "), ("C1", "01", "ok"), ("c1", "1", None), (None, "1", "ineffective"),
        ("C2", "1.0", "ineffective"), ("C2", "9" * 30, "ineffective"), ("C3", None, "ok"), ("C4", "4", "ok"),
    ]
    links = spark.createDataFrame([(7, 3), (7, 3), (7, 1), (8, 4), (9, 99), (7, None)], "auditing_id long, planning_unit_id long")
    issue = spark.createDataFrame([(7, 1), (7, 2), (7, 0), (7, None), (8, 1), (None, 1)], "auditing_id long, is_open short")
    register = spark.createDataFrame(controls, "control_id string, unit_id string, status string")
    got = findings.control_findings_by_unit(register, closure, universe, links, issue)
    assert {tuple(r) for r in got.collect()} == {(1, "One", 2, 1, 2), (2, "Two", 0, 0, 0)}


def test_change_report_tells_null_from_empty(spark):
    ddl = "id long, a string, b string, n double"
    old = spark.createDataFrame([(1, None, "x", 1.0), (2, "", "x ", None), (3, "k", "k", 0.5), (4, "same", None, 2.0), (4, "same", None, 2.0)], ddl)
    new = spark.createDataFrame([(4, "same", None, 2.0), (1, "x", None, 1.0), (2, None, "x", None), (5, None, None, None)], ddl)
    got = {tuple(r) for r in snapshots.change_report(old, new).collect()}
    assert got == {
        (1, "changed", "a", None, "x"), (1, "changed", "b", "x", None), (2, "changed", "a", "", None),
        (2, "changed", "b", "x ", "x"), (3, "deleted", None, None, None), (5, "inserted", None, None, None),
    }
    assert snapshots.change_report(old, old.repartition(3)).count() == 0


def test_overbooked_periods_touch_nothing(spark):
    rows = [
        (1, "2024/01/01", "2024-01-10"), (1, "2024-01-05", "2024-01-06"), (1, "2024-01-07", "2024-01-08"),  # one period of two audits
        (1, "2024-01-10", "2024-01-12"), (1, "2024-01-12", "2024-01-12"),
        (2, "2024-01-01", "2024-01-02"), (2, "2024-01-03", "2024-01-04"),  # one after the other
        (2, "2024-02-02", "2024-02-01"), (2, None, "2024-01-02"), (None, "2024-01-01", "2024-01-02"),
    ]
    auditing = spark.createDataFrame(rows, "leading_auditor_id long, planned_start_date string, planned_end_date string")
    assert {tuple(r) for r in findings.overbooked_periods(auditing).collect()} == {
        (1, D(2024, 1, 5), D(2024, 1, 8), 2, 3), (1, D(2024, 1, 10), D(2024, 1, 10), 2, 2), (1, D(2024, 1, 12), D(2024, 1, 12), 2, 2),
    }
    assert findings.overbooked_periods(auditing, 2).count() == 0


def test_users_see_findings_below_their_grants_once(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    closure = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (1, 2)], "ancestor_id long, node_id long")
    grants = [(10, 1, False), (10, 2, False), (11, 3, False), (12, 99, False), (13, 99, True), (14, 2, False)]
    links = spark.createDataFrame([(7, 1), (7, 2), (7, 2), (8, 3), (9, 99)], "auditing_id long, planning_unit_id long")
    issue = spark.createDataFrame(
        [(7, 1, "2024/01/01"), (7, 1, None), (8, 0, None), (9, 1, None), (None, 1, None)], "auditing_id long, is_open short, due_date string"
    )
    got = access.visible_findings(spark.createDataFrame(grants, "user_id long, granted_node long, is_global boolean"), closure, nodes, links, issue)
    assert {tuple(r) for r in got.collect()} == {(10, 2, 1), (11, 0, 0), (13, 2, 1), (14, 2, 1)}
