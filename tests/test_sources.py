"""Sources on small rows built here: JDBC range extract, CSV feed folder, staging."""

import datetime as dt
import uuid

from pyspark.sql import types as T

from auditlake.plans import reports
from auditlake.sources import feeds, files, staging

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_csv_feed_folder_selects_by_pattern_and_quarantines(spark, tmp_path):
    folder = str(tmp_path / "drop")
    files.make_dirs(spark, folder)
    # made-up control register records for the test
    files.write_text_file(spark, f"{folder}/controls.csv.a", 'control_id,title,owner_email,unit_id,status,last_tested_date,rating,comment\r\nC1,"t, ""x""",,"",s,2024/01/01,n/a,"multi\nline"\n')
    files.write_text_file(spark, f"{folder}/controls.csv.b", "C2,t,o,u,s,d,r,c,extra\nC3,t,o,u,s,d,r,c")
    files.write_text_file(spark, f"{folder}/controls_old.csv.c", "C9,t,o,u,s,d,r,c\n")
    files.write_text_file(spark, f"{folder}/Controls.CSV.d", "C8,t,o,u,s,d,r,c\n")
    load = feeds.load_csv_feed(spark, folder)
    got = sorted(tuple(r) for r in load.records.collect())
    assert got == sorted(
        [
            ("C1", 't, "x"', None, "", "s", "2024/01/01", "n/a", "multi\nline"),
            ("C3", "t", "o", "u", "s", "d", "r", "c"),
            ("control_id", "title", "owner_email", "unit_id", "status", "last_tested_date", "rating", "comment"),
        ]
    )
    assert [(r["file_name"], r["record_no"], r["n_fields"]) for r in load.quarantine.collect()] == [("controls.csv.b", 1, 9)]


def test_stage_parquet_replaces_for_readers(spark, tmp_path):
    folder = str(tmp_path / "stage")
    staging.stage_parquet(spark.createDataFrame([(1, "a")], "k long, v string"), folder)
    staging.stage_parquet(spark.createDataFrame([(2,)], "other long"), folder)
    assert [tuple(r) for r in staging.read_staged(spark, folder).collect()] == [(2,)]


def test_load_parquet_by_name_binds_case_insensitively(spark, tmp_path):
    folder = str(tmp_path / "files")
    for name, df in [
        ("t.parquet", spark.createDataFrame([(1, "a")], "ID long, NAME string")),
        ("t.parquet.1", spark.createDataFrame([("b", 2)], "Name string, Id long")),
        ("old_t.parquet", spark.createDataFrame([(3, "c")], "id long, name string")),
    ]:
        tmp = str(tmp_path / f"tmp_{name}")
        df.coalesce(1).write.parquet(tmp)
        part = [e.path for e in files.list_dir(spark, tmp) if e.name.startswith("part-")][0]
        files.rename(spark, part, f"{folder}/{name}")
    target = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    got = sorted(tuple(r) for r in staging.load_parquet_by_name(spark, folder, r"t\.parquet.*", target).collect())
    assert got == [(1, "a"), (2, "b")]


def test_timing_input_covers_every_transition(spark, sf001):
    wide = reports.audit_status_timing_input(spark, sf001)
    assert wide.columns == [
        "city", "postal_code", "country", "country_code", "cc_sort_order", "audit_number", "audit_title",
        "audit_status", "ws_sort_order", "lead_auditor", "auditor", "metatime", "from_status", "to_status",
        "ws_status_rank", "change_date",
    ]
    transitions = reports.status_transitions(spark, sf001)
    assert wide.count() >= transitions.count()
    keys = ["to_status", "change_date"]
    assert transitions.select(*keys).subtract(wide.select(*keys)).count() == 0
