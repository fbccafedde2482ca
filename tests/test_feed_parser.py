import random
from urllib.parse import unquote

import pytest

from auditlake.operators import findings, history
from auditlake.sources import feeds, staging


@pytest.mark.parametrize(
    "text, records",
    [
        ("", []),
        ("a,b\r\nc,\n", [["a", "b"], ["c", None]]),
        ("a\rb,c\n", [["a\rb", "c"]]),
        ('"x\r\ny","",z"q\n\n"a""b"', [["x\r\ny", "", 'z"q'], [], ['a"b']]),
        ("a,", [["a", None]]),
        ("x" * 1_000_000 + ",y", [["x" * 1_000_000, "y"]]),
    ],
)
def test_only_line_feeds_end_records(text, records):
    assert list(feeds.parse_csv_text(text)) == records


# Made-up feeds with quotes in odd places: inside plain text, doubled, across lines, never closed.
ODD_PARTS = ['"', '""', ",", "\n", "\r\n", "\r", "a", 'b"c', "é", '"x\ny"', "\n\n"]


def test_files_cut_anywhere_give_the_records_of_the_whole_text(spark, tmp_path):
    rng = random.Random(11)
    texts = ["", "a", "\n", "a\r", "\ufeffa,b\r\n", '\ufeff"a\n"', 'a,"b\nc,d\ne,f\n', '"a""b\nc']
    texts += ["".join(rng.choices(ODD_PARTS, k=rng.randrange(1, 60))) for _ in range(24)]
    for i, text in enumerate(texts):
        (tmp_path / f"feed [{i:03d}]").write_bytes(text.encode())
    expected = {
        (f"feed [{i:03d}]", n, len(record), tuple(record))
        for i, text in enumerate(texts)
        for n, record in enumerate(feeds.parse_csv_text(text), start=1)
    }
    paths = [str(path) for path in sorted(tmp_path.iterdir())]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30b")
    try:
        lines = feeds.feed_lines(spark, paths)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert lines.where("block > 0").select("file").distinct().count() > 10
    rows = feeds.parse_lines(lines).collect()
    got = {(unquote(r["file_name"]), r["record_no"], r["n_fields"], tuple(r["fields"])) for r in rows}
    assert got == expected and len(rows) == len(expected)


def test_missing_files_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        feeds.load_csv_feed(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        staging.load_parquet_by_name(spark, str(tmp_path), "t.*", spark.range(1).schema)


def test_staged_json_keeps_microseconds(spark, tmp_path):
    table = spark.sql("select timestamp'2024-05-01 10:00:00.123456' a, timestamp_ntz'2024-05-01 10:00:00.000001' b")
    assert staging.stage_json(table, str(tmp_path / "json")).collect() == table.collect()


def test_repeated_rows_append_once_in_any_time_zone(spark, tmp_path):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for kind in ("timestamp", "timestamp_ntz"):
            batch = spark.sql(f"select 'T' name, {kind}'2024-11-03 01:30:00.5' at")
            for key in ("first", "second"):
                history.append_distinct(batch, str(tmp_path / kind), key, prune_on="at")
            assert history.read_appended(spark, str(tmp_path / kind), batch.schema).count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_lead_auditors_are_counted_by_name(spark):
    # Made-up people: two share a name, and one audit has no auditor.
    auditors = spark.createDataFrame([(1, "Ann", "Lee"), (2, "Ann", "Lee"), (3, "Bo", None)], "id long, firstname string, lastname string")
    audits = [(10, "A1", 1), (11, "A1", 2), (12, "A1", 3), (13, "A2", None), (14, "A2", 99)]
    audits = spark.createDataFrame(audits, "id long, a_number string, leading_auditor_id long")
    found = findings.lead_auditor_counts(audits, auditors)
    assert {tuple(r) for r in found.collect()} == {("A1", "Ann", "Lee", 2), ("A1", "Bo", None, 1), ("A2", None, None, 2)}
    assert findings.max_fanout(found).first()[0] == 2
