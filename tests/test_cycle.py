"""The hourly cycle: its report, what a failure blocks, and that it reads only fresh copies."""

import shutil

import pytest

from auditlake.operators import status
from auditlake.plans import cycle, reload, reports
from auditlake.sources import publish
from auditlake.sources.tables import AUDIT_SOURCE_TABLES
from tests.oracle import assert_same_rows, duck_connection, normalized_rows


@pytest.fixture(scope="module")
def whole_run(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("cycle"))
    return root, cycle.run_cycle(spark, sf0001, root)


def test_report_names_every_table_with_its_rows(spark, sf0001, whole_run):
    root, results = whole_run
    assert len(results) == 28
    assert_same_rows(reload.results_frame(spark, results), cycle.RUN_HOURLY_CYCLE_SQL, sf0001)


@pytest.mark.parametrize(
    "table, sql",
    [
        ("timing/status_transitions", reports.STATUS_TRANSITIONS_SQL),
        ("timing/audit_status_timing_input", reports.AUDIT_STATUS_TIMING_INPUT_SQL),
        ("status/audit_status_input", reports.AUDIT_STATUS_INPUT_SQL),
        ("status/due_date_table", reports.DUE_DATE_TABLE_SQL),
    ],
)
def test_tables_built_from_copies_equal_those_of_the_source(spark, sf0001, whole_run, table, sql):
    assert_same_rows(publish.read_published(spark, f"{whole_run[0]}/{table}"), sql, sf0001)


def test_every_check_is_reported(spark, whole_run):
    rows = publish.read_published(spark, f"{whole_run[0]}/check_outcomes").collect()
    assert {r["check_name"] for r in rows if r["is_gate"]} == {
        "manual_tree_unique", "business_unit_key_length", "business_unit_key_unique",
    }
    assert {r["check_name"] for r in rows if not r["is_gate"]} == {
        "lead_auditor_max_fanout", "entity_key_unique", "transition_duplicates", "timing_input_repeats",
    }


def _extract_without(folder, source_dir, *missing):
    for name in AUDIT_SOURCE_TABLES:
        if name not in missing:
            shutil.copy(f"{source_dir}/{name}.parquet", folder)
    return str(folder)


@pytest.fixture(scope="module")
def extract_with_sound_keys(sf0001, tmp_path_factory):
    """The extract without the business units whose keys the gates reject."""
    folder = tmp_path_factory.mktemp("sound")
    _extract_without(folder, sf0001, "audit_universe")
    duck_connection(sf0001).execute(f"""
        COPY (SELECT * FROM audit_universe
              QUALIFY au_type IS DISTINCT FROM 'Business Unit'
                 OR length(cc_sort_order) = 9 AND row_number() OVER (PARTITION BY au_type, cc_sort_order ORDER BY id) = 1)
        TO '{folder}/audit_universe.parquet' (FORMAT parquet)""")
    return str(folder)


def test_facts_by_division_follow_passed_gates(spark, extract_with_sound_keys, tmp_path):
    results = cycle.run_cycle(spark, extract_with_sound_keys, str(tmp_path))
    assert {r.status for r in results} == {"published"}
    for table, sql in (
        ("assurance/assurance_fact", reports.ASSURANCE_FACT_SQL),
        ("status/audit_status_fact", reports.AUDIT_STATUS_FACT_SQL),
    ):
        assert_same_rows(publish.read_published(spark, f"{tmp_path}/{table}"), sql, extract_with_sound_keys)


def test_missing_table_blocks_only_what_needs_it(spark, extract_with_sound_keys, tmp_path, monkeypatch):
    def broken(*_):
        raise ValueError("no durations today")

    monkeypatch.setattr(status, "status_durations", broken)
    (tmp_path / "extract").mkdir()
    extract = _extract_without(tmp_path / "extract", extract_with_sound_keys, "contains_pu")
    got = {r.table_name: r.status for r in cycle.run_cycle(spark, extract, str(tmp_path / "out"))}
    assert {n for n, s in got.items() if s == "failed"} == {"contains_pu", "status_durations"}
    assert {n for n, s in got.items() if s == "blocked"} == {
        "audit_division_bridge", "assurance_fact", "audit_status_fact", "audit_status_timing_input",
        "status_aggregation", "status_moving_average",
    }


def test_failed_gate_keeps_the_previous_copy(spark, sf0001, tmp_path):
    (tmp_path / "extract").mkdir()
    extract = _extract_without(tmp_path / "extract", sf0001, "guideline")
    rows = [(1, None, " 001", "M", 1), (2, 1, " 001", "C", 1), (3, 1, " 001", "C again", 0)]
    ddl = "id long, parent_id long, code string, title string, is_active short"
    spark.createDataFrame(rows, ddl).write.parquet(f"{extract}/guideline.parquet")
    root = str(tmp_path / "out")
    publish.publish(spark.range(7), f"{root}/dimensions/division_tree")
    got = {r.table_name: r for r in cycle.run_cycle(spark, extract, root)}
    assert got["manual_tree"].status == got["manual_slicer"].status == got["due_date_table"].status == "published"
    assert got["division_tree"].status == got["entity_tree"].status == got["assurance_fact"].status == "blocked"
    assert got["division_tree"].n_rows is None
    assert publish.read_published(spark, f"{root}/dimensions/division_tree").count() == 7


def test_copies_get_their_flags_and_missing_references_back(spark):
    published = spark.createDataFrame([(1, 0, True, 0), (2, 1, False, 5)], "id long, parent_id long, is_active boolean, sort_no int")
    got = cycle.as_delivered("guideline", published)
    assert normalized_rows(map(tuple, got.collect())) == normalized_rows([(1, None, 1, 0), (2, 1, 0, 5)])
