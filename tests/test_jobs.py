"""Publishing jobs: row counts, laws and read-back equality on the sf0.01 tables."""

from pyspark.sql import functions as F

from auditlake.plans import dashboards, loading, quality, reload, reports
from auditlake.sources import publish
from auditlake.sources.tables import AUDIT_SOURCE_TABLES, read_table
from tests.oracle import assert_same_rows


def test_replicate_publishes_every_table_whole(spark, sf001):
    report = {r["table_name"]: r for r in reload.replicate_source_tables(spark, sf001).collect()}
    assert sorted(report) == sorted(AUDIT_SOURCE_TABLES)
    for name, row in report.items():
        assert row["status"] == "published"
        assert row["n_rows"] == read_table(spark, sf001, name).count()


def test_stage_json_round_trip(spark, sf001):
    assert_same_rows(loading.stage_records_as_json(spark, sf001), loading.STAGE_RECORDS_AS_JSON_SQL, sf001)


def test_stage_parquet_round_trip(spark, sf001):
    assert_same_rows(loading.stage_table_as_parquet(spark, sf001), loading.STAGE_TABLE_AS_PARQUET_SQL, sf001)


def test_manual_adjustment(spark, sf001):
    assert_same_rows(loading.apply_manual_adjustment(spark, sf001), loading.APPLY_MANUAL_ADJUSTMENT_SQL, sf001)


def test_rebuild_dimensions_reports_seven_tables(spark, sf001, tmp_path):
    rows = {r["table_name"]: r for r in dashboards.rebuild_audit_dimensions(spark, sf001, str(tmp_path)).collect()}
    assert len(rows) == 7
    assert rows["manual_tree"]["published"]
    for name, r in rows.items():
        assert r["published"] == (r["n_rows"] is not None)
    outcomes = {r["check_name"]: r["passed"] for r in publish.read_published(spark, f"{tmp_path}/gate_outcomes").collect()}
    assert outcomes["manual_tree_unique"]
    assert all(outcomes.values()) == rows["division_tree"]["published"]


def test_rows_with_bad_dates_are_kept_without_them(spark, sf001, tmp_path):
    listed = quality.quarantine_bad_dates(spark, sf001, str(tmp_path))
    assert publish.read_published(spark, f"{tmp_path}/date_quarantine").count() == listed.count()
    for table, columns in quality.DATE_TEXT_COLUMNS.items():
        source, loaded = read_table(spark, sf001, table), publish.read_published(spark, f"{tmp_path}/{table}")
        assert loaded.count() == source.count() and loaded.columns == source.columns
        for column in columns:
            empty = source.where(f"{column} is null or {column} = ''").count()
            bad = listed.where(f"table_name = '{table}' and column_name = '{column}'").count()
            assert loaded.schema[column].dataType.typeName() == "date"
            assert loaded.where(f"{column} is null").count() == empty + bad


def test_timing_dashboard_counts(spark, sf001, tmp_path):
    rows = {r["table_name"]: r["n_rows"] for r in dashboards.refresh_audit_timing_dashboard(spark, sf001, str(tmp_path)).collect()}
    assert rows["status_transitions"] == reports.status_transitions(spark, sf001).count()
    assert rows["transition_duplicates"] == 0
    assert set(rows) == {
        "status_transitions", "status_durations", "status_aggregation", "status_moving_average",
        "entity_key_unique", "transition_duplicates",
    }


def test_status_and_assurance_dashboards(spark, sf001, tmp_path):
    s = {r["table_name"]: r["n_rows"] for r in dashboards.refresh_audit_status_dashboard(spark, sf001, str(tmp_path / "s")).collect()}
    assert s["audit_status_input"] == read_table(spark, sf001, "auditing").count()
    a = {r["table_name"]: r["n_rows"] for r in dashboards.refresh_assurance_dashboard(spark, sf001, str(tmp_path / "a")).collect()}
    assert a["max_fanout"] == reports.lead_auditor_max_fanout(spark, sf001).first()[0]
    assert a["assurance_fact"] == reports.assurance_fact(spark, sf001).count()


def test_models_refresh_in_order(spark, sf001, tmp_path):
    rows = dashboards.refresh_models(spark, sf001, target_root=str(tmp_path)).orderBy("step").collect()
    assert [r["table_name"] for r in rows] == ["open_issue", "open_issue_by_audit", "audit_open_load"]
    assert rows[2]["n_rows"] == read_table(spark, sf001, "auditing").count()
    assert rows[0]["n_rows"] == read_table(spark, sf001, "issue").where(F.col("is_open") != 0).count()


def test_quality_gate_reports_all_then_raises(spark, sf001):
    import pytest

    from auditlake.operators.checks import GateFailed
    from auditlake.plans import quality

    summary = {r["check_name"]: r for r in quality.data_quality_report(spark, sf001).collect()}
    assert len(summary) == 6
    failing_blocking = [n for n, r in summary.items() if not r["passed"] and n in quality.BLOCKING_CHECKS]
    if failing_blocking:
        with pytest.raises(GateFailed) as err:
            quality.run_quality_gate(spark, sf001)
        assert len(err.value.summary) == 6
    else:
        assert len(quality.run_quality_gate(spark, sf001)) == 6


def test_freshness_gate_raises_after_summary(spark, sf001):
    import datetime as dt

    import pytest

    from auditlake.operators.checks import GateFailed
    from auditlake.plans import quality

    with pytest.raises(GateFailed) as err:
        quality.run_task_freshness_gate(spark, sf001, dt.date(1990, 1, 1))
    assert len(err.value.summary) == 12


def test_failed_table_keeps_previous_copy(spark, sf001, tmp_path):
    from auditlake.sources import publish

    root = str(tmp_path / "replica")
    first = {r.table_name: r for r in reload.replicate_tables(spark, sf001, root, tables=("wal_state",))}
    assert first["wal_state"].status == "published"
    missing = str(tmp_path / "no_such_extract")
    again = {r.table_name: r for r in reload.replicate_tables(spark, missing, root, tables=("wal_state",))}
    assert again["wal_state"].status == "failed" and again["wal_state"].n_rows is None
    assert publish.read_published(spark, f"{root}/wal_state").count() == first["wal_state"].n_rows


def test_reload_with_run_key_resumes(spark, sf001):
    first = {r["table_name"]: r["n_rows"] for r in reload.replicate_source_tables(spark, sf001, "20250101T10").collect()}
    again = {r["table_name"]: (r["n_rows"], r["status"]) for r in reload.replicate_source_tables(spark, sf001, "20250101T10").collect()}
    assert again == {k: (v, "published") for k, v in first.items()}


def _write_tables(spark, folder, tables):
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")


def test_failed_gate_keeps_previous_copies(spark, tmp_path):
    from auditlake.sources import publish

    uni_ddl = "id long, parent_id long, cc_sort_order string, entity_name string, au_type string"
    g_ddl = "id long, parent_id long, code string, title string"
    common = {
        "auditing": ([(1,), (2,)], "id long"),
        "contains_pu": ([(1, 30), (2, 31)], "auditing_id long, planning_unit_id long"),
    }
    clean = dict(common)
    clean["guideline"] = ([(1, None, " 001", "M"), (2, 1, " 001", "C"), (3, 2, " 001", "P")], g_ddl)
    clean["audit_universe"] = (
        [(10, None, "   1", "D", "Division"), (20, 10, "   1    1", "B", "Business Unit"),
         (30, 20, "   1    1    1", "E", "Entity"), (31, 20, "   1    1    2", "F", "Entity")],
        uni_ddl,
    )
    dirty = dict(clean)
    dirty["audit_universe"] = (clean["audit_universe"][0] + [(21, 10, "   1   9", "B9", "Business Unit")], uni_ddl)
    src_clean, src_dirty, root = str(tmp_path / "clean"), str(tmp_path / "dirty"), str(tmp_path / "dims")
    _write_tables(spark, src_clean, clean)
    _write_tables(spark, src_dirty, dirty)

    first = {r["table_name"]: r for r in dashboards.rebuild_audit_dimensions(spark, src_clean, root).collect()}
    assert all(r["published"] for r in first.values())
    second = {r["table_name"]: r for r in dashboards.rebuild_audit_dimensions(spark, src_dirty, root).collect()}
    assert second["entity_master_list"]["published"] and second["entity_master_list"]["n_rows"] == 5
    assert not second["division_tree"]["published"] and second["division_tree"]["n_rows"] is None
    assert not second["audit_division_bridge"]["published"]
    kept = publish.read_published(spark, f"{root}/division_tree").count()
    assert kept == first["division_tree"]["n_rows"]

    repeated = dict(clean)
    repeated["guideline"] = ([(1, None, " 001", "M"), (2, 1, " 001", "C"), (3, 1, " 001", "C2")], g_ddl)
    src_rep = str(tmp_path / "repeated")
    _write_tables(spark, src_rep, repeated)
    third = {r["table_name"]: r for r in dashboards.rebuild_audit_dimensions(spark, src_rep, root).collect()}
    assert third["manual_tree"]["published"]
    assert [n for n, r in third.items() if r["published"]] == ["manual_tree"]
