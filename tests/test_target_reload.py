"""Reloading into existing target tables, and which published copies stay."""

import os

from pyspark.sql import functions as F

from auditlake.plans import loading, reload
from auditlake.sources import publish, staging


def versions(root):
    return [name for name in os.listdir(root) if name.startswith("v-")]


def test_targets_decide_columns_and_keep_one_copy(spark, sf0001, tmp_path):
    targets, stage = str(tmp_path / "targets"), str(tmp_path / "stage")
    tables = ["wal_state_log", "auditor", "wal_state"]
    log = "LOAD_NOTE string, CHANGE_DATE date, ENTERED_AT date, ID bigint, Is_New boolean"
    publish.publish(spark.createDataFrame([("old", None, None, 1, True)], log), f"{targets}/wal_state_log")
    publish.publish(spark.createDataFrame([("x",)], "HIRE_DATE string"), f"{targets}/auditor")
    results = reload.reload_into_targets(spark, sf0001, targets, stage, tables)
    assert [(r.table_name, r.status) for r in results] == [("wal_state_log", "published"), ("auditor", "published"), ("wal_state", "failed")]
    loaded = publish.read_published(spark, f"{targets}/wal_state_log")
    assert loaded.dtypes == [("LOAD_NOTE", "string"), ("CHANGE_DATE", "date"), ("ENTERED_AT", "date"), ("ID", "bigint"), ("Is_New", "boolean")]
    source = spark.read.parquet(f"{sf0001}/wal_state_log.parquet")
    assert loaded.count() == source.count()
    assert loaded.select("LOAD_NOTE", "Is_New").distinct().collect() == [("", False)]
    patched = dict(reload.STATUS_LOG_PATCHES)
    changed = loaded.join(source.select("id", F.col("change_date").alias("was")), "id").where("change_date != was").collect()
    assert {r.id for r in changed} <= set(patched)
    assert len(versions(f"{targets}/wal_state_log")) == len(versions(f"{targets}/auditor")) == 1
    assert not [v for name in tables if os.path.isdir(f"{stage}/{name}.parquet") for v in versions(f"{stage}/{name}.parquet")]


def test_a_table_that_fails_keeps_its_rows(spark, sf0001, tmp_path):
    targets = str(tmp_path / "targets")
    # text can't become a flag, so the load fails after staging
    publish.publish(spark.createDataFrame([(True,)], "EMAIL boolean"), f"{targets}/auditor")
    (result,) = reload.reload_into_targets(spark, sf0001, targets, str(tmp_path / "stage"), ["auditor"])
    assert result.status == "failed"
    assert publish.read_published(spark, f"{targets}/auditor").collect() == [(True,)]


def test_readers_see_the_last_copy_whatever_its_run_key(spark, tmp_path):
    root = str(tmp_path / "t")
    publish.publish(spark.range(3), root, "20250102T00")
    publish.publish(spark.range(7), root, "20250101T00")
    assert publish.read_published(spark, root).count() == 7
    assert publish.read_published_version(spark, root, "20250102T00").count() == 3


def test_only_copies_of_this_process_are_removed(spark, tmp_path):
    root = str(tmp_path / "t")
    spark.range(1).write.parquet(f"{root}/v-20200101T000000000000-a-0123456789ab")
    for n in (2, 3):
        staging.stage_parquet(spark.range(n), root)
    assert len(versions(root)) == 2 and staging.read_staged(spark, root).count() == 3


def test_staged_copies_are_found_by_name(spark, tmp_path):
    folder = str(tmp_path)
    staging.stage_parquet(spark.range(4), f"{folder}/users.parquet")
    staging.stage_parquet(spark.range(9), f"{folder}/old_users.parquet")
    assert staging.staged_rows(spark, folder, r"users\.parquet.*").count() == 4


def test_a_table_staged_twice_leaves_one_copy(spark, sf0001, tmp_path):
    spark.conf.set("spark.auditlake.warehouse", str(tmp_path))
    try:
        for _ in range(2):
            loading.stage_table_as_parquet(spark, sf0001).count()
    finally:
        spark.conf.unset("spark.auditlake.warehouse")
    assert len(versions(tmp_path / "staging" / "auditing")) == 1
