"""Edge cases on small rows built here, including NULLs, repeats and odd values."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from auditlake.functions.codes import decode_division, remap_manual_code
from auditlake.functions.dates import normalize_date_text, parse_date_text
from auditlake.functions.flags import flag_to_boolean, text_flag_to_boolean
from auditlake.operators import checks, hierarchy, status, tasks
from auditlake.operators.access import default_grants, security_map
from auditlake.operators.conform import conform_to_target
from auditlake.operators.levels import CycleError, ancestor_closure
from auditlake.operators.patch import keyed_patch
from auditlake.operators.intervals import state_changes
from auditlake.sources import feeds, publish


def _values(spark, rows, ddl, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_date_text(spark):
    rows = [("2024/03/05 10:11",), ("2024/3/5",), ("----/--/--",), (None,), ("2024-02-30",), ("",), ("2024-03-05x",)]
    got = _values(spark, rows, "s string", parse_date_text("s"))
    assert got == [dt.date(2024, 3, 5), None, None, None, None, None, dt.date(2024, 3, 5)]


def test_normalize_date_text(spark):
    rows = [("2024/03/05 10:11",), ("----/--/--",), ("2024/3/5 10:00",), ("",), (None,), ("---x",)]
    got = _values(spark, rows, "s string", normalize_date_text("s"))
    assert got == ["2024-03-05", "", "2024-3-5 1", "", None, "-x"]


def test_decode_division(spark):
    rows = [("  11xxxxx",), ("  16",), (None,), ("abcd",), ("  01",), ("   1    2",), ("7",), ("  15",)]
    got = _values(spark, rows, "k string", decode_division("k"))
    assert got == ["GFPS[IT]", "no_division", "no_division", "no_division", "GFPS", "GFPS", "no_division", "NonStandard[IT]"]


def test_remap_manual_code(spark):
    rows = [(" 243",), (" 452",), ("243",), (None,), (" 999",)]
    assert _values(spark, rows, "c string", remap_manual_code("c")) == [" 043", " 252", "243", None, " 999"]


def test_flag_to_boolean(spark):
    rows = [(None,), (0.0,), (0.5,), (-1.0,), (2.0,)]
    assert _values(spark, rows, "f double", flag_to_boolean("f")) == [False, False, False, True, True]
    assert _values(spark, [("2",), ("0",), (" 0.5 ",), (None,)], "f string", text_flag_to_boolean("f")) == [
        True, False, False, False
    ]
    with pytest.raises(Exception):
        spark.createDataFrame([("true",)], "f string").select(text_flag_to_boolean("f")).collect()


def test_key_checks_null_rules(spark):
    tree = spark.createDataFrame([("a",), (None,), (None,), ("b",)], "sort_order string")
    s = checks.check_summary("t", tree, checks.manual_tree_repeats(tree), F.col("sort_order").isNotNull()).first()
    assert s["passed"] and s["n_violations"] == 0
    units = spark.createDataFrame([(1, None), (2, None), (3, "   1    2")], "id long, cc_sort_order string")
    assert checks.business_unit_key_repeats(units).collect()[0]["rowcount"] == 2
    empty = spark.createDataFrame([], "sort_order string")
    assert not checks.check_summary("t", empty, checks.manual_tree_repeats(empty), F.col("sort_order").isNotNull()).first()["passed"]
    e2 = spark.createDataFrame([], "cc_sort_order string, au_type string")
    assert checks.check_summary("e", e2, checks.entity_key_repeats(e2)).first()["passed"]


def test_gate_raises_after_collecting(spark):
    frames = [
        spark.createDataFrame([("ok", 1, 0, True)], "check_name string, n_rows long, n_violations long, passed boolean"),
        spark.createDataFrame([("bad", 1, 1, False)], "check_name string, n_rows long, n_violations long, passed boolean"),
    ]
    with pytest.raises(checks.GateFailed) as err:
        checks.enforce(checks.union_all(frames), {"bad"})
    assert len(err.value.summary) == 2
    assert len(checks.enforce(checks.union_all(frames), {"ok"})) == 2


def test_freshness_rules(spark):
    as_of = dt.date(2024, 1, 30)
    rows = [
        ("T_TODAY", dt.datetime(2024, 1, 30, 5)), ("T_TODAY", dt.datetime(2024, 1, 29, 5)),
        ("T_YESTERDAY", dt.datetime(2024, 1, 29, 23)), ("T_TOMORROW", dt.datetime(2024, 1, 31, 1)),
        ("t_today", dt.datetime(2024, 1, 30, 1)), ("T_SKIPPED", None),
    ]
    history = spark.createDataFrame(rows, "name string, query_start_time timestamp_ntz")
    names = ("T_TODAY", "T_YESTERDAY", "T_TOMORROW", "T_NEVER", "T_SKIPPED")
    got = {r["task_name"]: (r["last_run_date"], r["passed"]) for r in tasks.task_freshness(history, as_of, names).collect()}
    assert got == {
        "T_TODAY": ("2024-01-30", True), "T_YESTERDAY": ("2024-01-29", False),
        "T_TOMORROW": ("2024-01-31", False), "T_NEVER": ("", False), "T_SKIPPED": ("", False),
    }


def test_keyed_patch_sets_null_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (2, dt.date(2020, 1, 2)), (2, dt.date(2020, 1, 3))], "id long, d date")
    patches = spark.createDataFrame([(2, None), (9, dt.date(1999, 1, 1))], "id long, d date")
    once = keyed_patch(df, patches, "id", ["d"], n_patches=2)
    twice = keyed_patch(once, patches, "id", ["d"], n_patches=2)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted((r["id"], r["d"]) for r in once.collect()) == [(1, dt.date(2020, 1, 1)), (2, None), (2, None)]


def test_conform_missing_and_binary_columns(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1, bytearray(b"x"), None), (None, None, 3)], "ID long, blob binary, n smallint")
    target = T.StructType(
        [
            T.StructField("id", T.LongType()), T.StructField("blob", T.StringType()),
            T.StructField("note", T.StringType()), T.StructField("is_x", T.BooleanType()),
            T.StructField("n", T.ShortType()), T.StructField("missing_int", T.IntegerType()),
            T.StructField("f", T.DoubleType()),
        ]
    )
    rows = [tuple(r) for r in conform_to_target(df, target).collect()]
    assert rows == [(1, "", "", False, 0, 0, None), (0, "", "", False, 3, 0, None)]


def test_publish_keeps_old_rows_on_failure(spark, tmp_path):
    root = str(tmp_path / "t")
    good = spark.createDataFrame([(i,) for i in range(10)], "id long")
    publish.publish(good, root)
    failing = spark.range(100).repartition(4).select(
        F.when(F.spark_partition_id() == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception):
        publish.publish(failing, root)
    assert sorted(r[0] for r in publish.read_published(spark, root).collect()) == list(range(10))
    publish.publish(good, root)
    assert publish.read_published(spark, root).count() == 10


def test_append_parts_skip_existing_keys(spark, tmp_path):
    root = str(tmp_path / "parts")
    df = spark.createDataFrame([(1,), (2,)], "id long")
    assert publish.append_part(df, root, "a") == 2
    assert publish.append_part(df, root, "a") is None
    assert publish.read_parts(spark, root, "id long").count() == 2


def changes_by_window(df, key, state, order):
    """What ``state_changes`` returns, from plain windows over whole keys."""
    w = Window.partitionBy(key).orderBy(*order)
    kept = df.withColumn("previous", F.lag(state).over(w)).where("previous is null or previous != " + state)
    return kept.withColumn("next", F.lead(F.struct(*order)).over(w))


def test_state_changes_split_hot_key_like_a_window(spark):
    hot = [(1, i % 97, i, i // 7 % 3) for i in range(3000)]
    cold = [(k, 0, 10_000 + k, 1) for k in range(2, 40)] + [(None, 1, 20_000, 5), (None, 2, 20_001, 5), (None, 30, 20_002, 6)]
    df = spark.createDataFrame(hot + cold, "k long, d int, id long, s int")
    got = state_changes(df, "k", "s", ["d", "id"], F.floor(F.col("d") / 10))
    assert sorted(got.collect(), key=repr) == sorted(changes_by_window(df, "k", "s", ["d", "id"]).collect(), key=repr)


def test_state_changes_deal_a_hot_key_out_by_slices(spark):
    df = spark.range(5000).selectExpr("1L as k", "cast(id as int) as d", "id", "id % 2 as s")
    got = state_changes(df, "k", "s", ["d", "id"], F.floor(F.col("d") / 100))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_group" in plan or "BroadcastHashJoin" in plan
    assert "hashpartitioning(k" not in plan.split("ObjectHashAggregate")[0]


def test_status_transitions_rules(spark):
    states = spark.createDataFrame([(10, "Planned"), (20, "Fieldwork"), (80, "Closed")], "id int, name string")
    d = dt.date
    log = spark.createDataFrame(
        [
            (1, 7, 10, d(2024, 1, 1)), (2, 7, 10, d(2024, 1, 2)), (3, 7, 20, d(2024, 1, 5)),
            (4, 7, 10, d(2024, 1, 9)), (6, 7, 80, d(2024, 1, 9)), (5, 7, 20, d(2024, 1, 3)),
            (7, 7, None, d(2024, 1, 4)), (8, 8, 99, d(2024, 2, 1)),
        ],
        "id long, auditing_id long, wal_state_id int, change_date date",
    )
    got = [tuple(r) for r in status.status_transitions(log, states).orderBy("auditing_id", "change_date", "id").collect()]
    assert got == [
        (1, 7, None, "Planned", d(2024, 1, 1)),
        (5, 7, "Planned", "Fieldwork", d(2024, 1, 3)),
        (4, 7, "Fieldwork", "Planned", d(2024, 1, 9)),
        (6, 7, "Planned", "Closed", d(2024, 1, 9)),
        (8, 8, None, None, d(2024, 2, 1)),
    ]
    durations = {r["id"]: r["days_in_status"] for r in status.status_durations(status.status_intervals(log, states)).collect()}
    assert durations == {1: 2, 5: 6, 4: 0, 6: None, 8: None}


def test_closure_fails_on_cycle(spark):
    nodes = spark.createDataFrame([(1, None), (2, 3), (3, 2), (4, 1)], "id long, parent_id long")
    with pytest.raises(CycleError):
        ancestor_closure(nodes)


@pytest.mark.slow
def test_closure_of_a_long_chain_takes_few_rounds(spark):
    nodes = spark.range(2000).selectExpr("id", "case when id > 0 then id - 1 end as parent_id")
    got = ancestor_closure(nodes)
    assert tuple(got.selectExpr("count(*)", "count(distinct ancestor_id, node_id)", "sum(node_id - ancestor_id - distance)").first()) == (
        2001000, 2001000, 0,
    )


def test_closure_stops_at_missing_parent(spark):
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 99)], "id long, parent_id long")
    got = sorted(tuple(r) for r in ancestor_closure(nodes).collect())
    assert got == [(1, 1, 0), (1, 2, 1), (1, 3, 2), (2, 2, 0), (2, 3, 1), (3, 3, 0), (4, 4, 0)]


def test_manual_tree_leaves_out_orphans_and_cycles(spark):
    g = spark.createDataFrame(
        [
            (1, None, " 243", " Manual "), (2, 1, " 001", None), (3, 2, " 002", "Proc"),
            (4, 99, " 003", "orphan"), (5, 6, " 004", "c1"), (6, 5, " 005", "c2"),
        ],
        "id long, parent_id long, code string, title string",
    )
    got = sorted(tuple(r) for r in hierarchy.manual_tree(g).collect())
    assert got == [
        (1, 1, " 243", " 243", "Manual"),
        (2, 2, " 243 001", " 243", "Manual > "),
        (3, 3, " 243 001 002", " 243", "Manual >  > Proc"),
    ]
    reasons = {r["id"]: r["problem"] for r in hierarchy.unrooted_nodes(g, "g").collect()}
    assert reasons == {4: "dangling", 5: "cycle", 6: "cycle"}


def test_security_map_global_and_inactive(spark):
    users = spark.createDataFrame(
        [(1, 1, "Audit"), (2, 1, "Finance"), (3, 0, "Audit"), (4, None, "Audit")], "id long, is_active smallint, department string"
    )
    nodes = spark.createDataFrame([(101, None), (102, 101), (103, 102), (104, None)], "id long, parent_id long")
    grants = default_grants(users, first_node=101, n_nodes=2)
    got = sorted(tuple(r) for r in security_map(grants, ancestor_closure(nodes), nodes).collect())
    assert got == [(1, 101), (1, 102), (1, 103), (1, 104), (2, 101), (2, 102), (2, 103)]
    both = spark.createDataFrame([(5, 102, False), (5, 104, True), (6, 102, False), (6, 103, False)], grants.schema)
    got = sorted(tuple(r) for r in security_map(both, ancestor_closure(nodes), nodes).collect())
    assert got == [(5, 101), (5, 102), (5, 103), (5, 104), (6, 102), (6, 103)]


def test_csv_parser_rules():
    # made-up feed text for the test
    text = 'control_id,title\r\nC1,"a, ""b""\nc",,""\n'
    assert list(feeds.parse_csv_text(text)) == [["control_id", "title"], ["C1", 'a, "b"\nc', None, ""]]


def test_recommended_partitions_scale_with_input():
    from auditlake.session import recommended_conf, shuffle_partitions_for

    assert shuffle_partitions_for(100 * 1024**4, 4000) == 409600
    assert shuffle_partitions_for(1024, 8) == 16
    assert recommended_conf(8, 1024)["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_register_view_reads_latest_version(spark, tmp_path):
    root = str(tmp_path / "v")
    publish.publish(spark.createDataFrame([(1,)], "k long"), root)
    publish.publish(spark.createDataFrame([(2,), (3,)], "k long"), root)
    publish.register_view(spark, root, "published_k")
    assert sorted(r[0] for r in spark.sql("SELECT k FROM published_k").collect()) == [2, 3]


def test_state_changes_over_shuffled_input_agree_with_window(spark):
    base = spark.range(0, 20000).select(
        (F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 50)).alias("k"),
        (F.col("id") % 997).cast("int").alias("d"),
        F.col("id"),
        (F.col("id") % 5).alias("s"),
    )
    shuffled = base.repartition(13).where(F.col("id") % 7 != 5)
    got = state_changes(shuffled, "k", "s", ["d", "id"], F.floor(F.col("d") / 50))
    assert sorted(got.collect(), key=repr) == sorted(changes_by_window(shuffled, "k", "s", ["d", "id"]).collect(), key=repr)
