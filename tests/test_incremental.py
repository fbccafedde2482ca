"""Streams and batch histories: late rows, restarts and repeated batches (rows built here)."""

import datetime as dt
import os

from auditlake.operators import history
from auditlake.sources import files, publish
from auditlake.streaming import jobs as streams

D = dt.date
LOG_DDL = "id long, auditing_id long, wal_state_id int, change_date date, changed_by long, change_comment string, entered_at timestamp_ntz"


def _drop(spark, rows, ddl, folder, name):
    tmp = folder + "_tmp_" + name
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(tmp)
    files.make_dirs(spark, folder)
    for e in files.list_dir(spark, tmp):
        if e.name.startswith("part-"):
            files.rename(spark, e.path, f"{folder}/{name}.parquet")


def _log(i, audit, state, day):
    return (i, audit, state, day, None, None, dt.datetime(2024, 6, 1))


def test_current_status_stream_with_late_rows_and_restart(spark, tmp_path):
    folder, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = spark.createDataFrame([], LOG_DDL).schema
    _drop(spark, [_log(1, 7, 10, D(2024, 1, 1)), _log(2, 7, 20, D(2024, 2, 1)), _log(3, 8, None, D(2024, 1, 1))], LOG_DDL, folder, "a")
    streams.current_status_stream(spark, folder, schema, out, ckpt).awaitTermination()
    # a back-dated row (earlier date) and a same-day row with a higher id arrive later
    _drop(spark, [_log(4, 7, 30, D(2024, 1, 15)), _log(5, 8, 40, D(2024, 3, 1)), _log(9, 7, 50, D(2024, 2, 1))], LOG_DDL, folder, "b")
    streams.current_status_stream(spark, folder, schema, out, ckpt).awaitTermination()
    streams.current_status_stream(spark, folder, schema, out, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in streams.read_current_status(spark, out).collect())
    assert got == [(7, 50, D(2024, 2, 1)), (8, 40, D(2024, 3, 1))]
    streams.compact_current_status(spark, out)
    _drop(spark, [_log(6, 8, 10, D(2024, 1, 1))], LOG_DDL, folder, "c")
    streams.current_status_stream(spark, folder, schema, out, ckpt).awaitTermination()
    assert sorted(tuple(r) for r in streams.read_current_status(spark, out).collect()) == got


def test_findings_by_day_counts_once_across_restarts(spark, tmp_path):
    ddl = "id long, created_when string"
    folder, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    schema = spark.createDataFrame([], ddl).schema
    _drop(spark, [(1, "2024/01/05 10:00"), (2, "2024-01-05"), (3, None)], ddl, folder, "a")
    streams.findings_by_day_stream(spark, folder, schema, out, ckpt).awaitTermination()
    _drop(spark, [(4, "2023-12-31"), (5, "bad"), (6, "2024-01-05")], ddl, folder, "b")
    streams.findings_by_day_stream(spark, folder, schema, out, ckpt).awaitTermination()
    streams.findings_by_day_stream(spark, folder, schema, out, ckpt).awaitTermination()
    got = {r[0]: r[1] for r in publish.read_published(spark, out).collect()}
    assert got == {D(2024, 1, 5): 3, None: 2, D(2023, 12, 31): 1}


def test_feed_stream_picks_each_matching_file_once(spark, tmp_path):
    folder = str(tmp_path / "feed")
    records, quarantine, ckpt = str(tmp_path / "r"), str(tmp_path / "q"), str(tmp_path / "c")
    os.makedirs(folder)
    # made-up control records for the test
    files.write_text_file(spark, f"{folder}/controls.csv.1", 'C1,t,o,u,s,d,r,"c1"\nC2,t,o,u,s,d,r\n')
    files.write_text_file(spark, f"{folder}/Controls.CSV.2", "X1,t,o,u,s,d,r,c\n")
    streams.feed_file_stream(spark, folder, records, quarantine, ckpt).awaitTermination()
    files.write_text_file(spark, f"{folder}/controls.csv.3", 'C3,"",,u,s,d,r,c\r\n')
    streams.feed_file_stream(spark, folder, records, quarantine, ckpt).awaitTermination()
    streams.feed_file_stream(spark, folder, records, quarantine, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in streams.read_feed_records(spark, records).collect())
    assert got == [("C1", "t", "o", "u", "s", "d", "r", "c1"), ("C3", "", None, "u", "s", "d", "r", "c")]
    q = publish.read_parts(spark, quarantine, "file_name string, record_no long, n_fields int, raw_fields string")
    assert [(r["file_name"], r["n_fields"]) for r in q.collect()] == [("controls.csv.1", 7)]


def test_scd2_merge_handles_back_dated_rows_and_repeats(spark, tmp_path):
    states = spark.createDataFrame([(10, "A"), (20, "B"), (30, "C")], "id int, name string")
    store = str(tmp_path / "scd2")
    b1 = spark.createDataFrame([_log(1, 7, 10, D(2024, 1, 1)), _log(2, 7, 10, D(2024, 3, 1))], LOG_DDL)
    history.merge_status_batch(b1, store, states, "b1")
    assert history.read_status_history(spark, store).count() == 1
    # back-dated change between the two rows: the repeat of A becomes a real change again
    b2 = spark.createDataFrame([_log(3, 7, 20, D(2024, 2, 1))], LOG_DDL)
    for _ in range(2):
        history.merge_status_batch(b2, store, states, "b2")
    history.compact_status_history(spark, store)
    got = sorted(tuple(r) for r in history.read_status_history(spark, store).collect())
    assert got == [
        (1, 7, "A", D(2024, 1, 1), D(2024, 2, 1), False),
        (2, 7, "A", D(2024, 3, 1), None, True),
        (3, 7, "B", D(2024, 2, 1), D(2024, 3, 1), False),
    ]
    b3 = spark.createDataFrame([_log(4, 7, 30, D(2024, 4, 1)), _log(5, 9, 10, D(2024, 1, 1))], LOG_DDL)
    history.merge_status_batch(b3, store, states, "b3")
    after = sorted(tuple(r) for r in history.read_status_history(spark, store).collect())
    assert len(after) == 5 and (2, 7, "A", D(2024, 3, 1), D(2024, 4, 1), False) in after


def test_append_distinct_treats_nulls_as_equal(spark, tmp_path):
    root = str(tmp_path / "hist")
    ddl = "name string, query_id string, n int"
    b1 = spark.createDataFrame([("T", None, 1), ("T", None, 1), ("U", "q", None)], ddl)
    b2 = spark.createDataFrame([("T", None, 1), ("V", None, None), ("U", "q", None)], ddl)
    history.append_distinct(b1, root, "b1")
    history.append_distinct(b2, root, "b2")
    history.append_distinct(b2, root, "b2")
    got = sorted((tuple(r) for r in history.read_appended(spark, root, ddl).collect()), key=repr)
    assert got == sorted([("T", None, 1), ("U", "q", None), ("V", None, None)], key=repr)
    pruned = str(tmp_path / "pruned")
    for key, b in (("b1", b1), ("b2", b2), ("b2x", b2)):
        history.append_distinct(b, pruned, key, prune_on="n")
    got = sorted((tuple(r) for r in history.read_appended(spark, pruned, ddl).collect()), key=repr)
    assert got == sorted([("T", None, 1), ("U", "q", None), ("V", None, None)], key=repr)


def test_the_highest_version_of_a_row_counts_in_any_order(spark, tmp_path):
    root = str(tmp_path / "t")
    schema = spark.createDataFrame([], "id long, a string").schema

    def merge(key, *events):
        history.merge_changes(spark.createDataFrame(events, "id long, version long, row struct<id: long, a: string>"), root, key)

    def rows():
        return {tuple(r) for r in history.read_changed_table(spark, root, schema).collect()}

    assert rows() == set()
    merge("b1", (1, 2, (1, "new")), (1, 1, (1, "old")), (2, 3, None), (3, 1, (3, None)), (3, 1, (3, None)))
    merge("b1", (1, 9, (1, "not read again")))
    assert rows() == {(1, "new"), (3, None)}
    history.compact_changes(spark, root, schema)
    merge("b0", (1, 1, (1, "old")), (2, 2, (2, "deleted later")), (3, 2, None), (4, 1, (4, "x")))
    assert rows() == {(1, "new"), (4, "x")}
    history.compact_changes(spark, root, schema)
    merge("b2", (3, 1, (3, "late")), (2, 4, (2, "back")))
    assert rows() == {(1, "new"), (4, "x"), (2, "back")}
