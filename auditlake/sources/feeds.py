"""Positional CSV feeds dropped as files in a folder (the control register feed).

Records end at LF or CRLF outside quotes; fields are comma-separated and may be
double-quoted, with commas and line breaks inside quotes kept and a doubled quote
meaning one quote.  An unquoted empty field is NULL, a quoted empty field is ''.
No line is skipped.  Records with the wrong number of fields go to a quarantine.

A large file is read by many tasks, although a task can't tell whether its part of the file
begins inside a quoted field.  So each part is read under both assumptions, which gives two
possible counts of records, and the parts before it then decide between them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.sources.staging import matching_files
from auditlake.sources.workspace import materialize

# Fields of the control register, in feed order.
CONTROL_FEED_COLUMNS = (
    "control_id", "title", "owner_email", "unit_id", "status", "last_tested_date", "rating", "comment",
)
CONTROL_FEED_PATTERN = r"controls\.csv.*"

PARSED_SCHEMA = "file_name string, record_no long, n_fields int, fields array<string>"


# A quoted field with what follows it, or a plain one; then a comma, line feed or the end.
FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"([^,\n]*)|([^,\n]*))(,|\n|\Z)')


def parse_csv_text(text: str) -> Iterator[list[str | None]]:
    """Records of one CSV document, NULL for unquoted empty fields.

    Only LF and CRLF end a record; a CR alone belongs to its field.  Fields may have any
    length, and an empty line is a record without fields.
    """
    at, record = 0, []
    while at < len(text) or record:
        match = FIELD.match(text, at)
        quoted, rest, plain, end = match.groups()
        value = plain if quoted is None else rest
        value = value.removesuffix("\r") if end == "\n" else value
        record.append(value or None if quoted is None else quoted.replace('""', '"') + value)
        at = match.end()
        if end != ",":
            yield [] if record == [None] else record
            record = []


# Plain fields up to the quote that opens the next quoted one.
OPENING = re.compile(r'(?:(?:[^",][^,]*+)?+,)*+"')
# The rest of a quoted field, with what follows its closing quote up to the next comma.
CLOSING = re.compile(r'[^"]*+(?:""[^"]*+)*+"[^,]*+,?+')


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether ``line`` ends inside a quoted field, given whether it begins inside one."""
    at = 0
    while True:
        if not quoted:
            opening = OPENING.match(line, at)
            if not opening:
                return False
            at = opening.end()
        closing = CLOSING.match(line, at)
        if not closing:
            return True
        at, quoted = closing.end(), False


LINE_SCHEMA = """file string, file_name string, block long, file_size long, value string, n_bytes long, line_no long,
    n_plain long, n_quoted long, plain_ends_quoted boolean, quoted_ends_quoted boolean"""


def _number_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the lines of each block and count the records begun so far, once as if the
    block began between records (``plain``) and once as if it began inside quotes."""
    place = None
    for batch in batches:
        rows = []
        for file, block, value in zip(batch["file"], batch["block"], batch["value"]):
            if place != (file, block):
                place, line_no, begun, quoted = (file, block), 0, [0, 0], [False, True]
            line_no += 1
            for i in (0, 1):
                begun[i] += not quoted[i]
            if '"' in value:
                quoted = [ends_quoted(value, q) for q in quoted]
            rows.append((line_no, *begun, *quoted))
        names = ["line_no", "n_plain", "n_quoted", "plain_ends_quoted", "quoted_ends_quoted"]
        yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(rows, columns=names)], axis=1)


def _block_starts(lines: DataFrame) -> DataFrame:
    """Per block: whether it begins inside quotes, and the records begun before it."""
    last = F.max_by(F.struct("n_plain", "n_quoted", "plain_ends_quoted", "quoted_ends_quoted"), "line_no")
    blocks = lines.groupBy("file", "block").agg(
        last.alias("last"), F.max("file_size").alias("file_size"), F.sum(F.col("n_bytes") + 1).alias("n_bytes")
    ).select("file", "block", "file_size", "n_bytes", "last.*")
    in_order = Window.partitionBy("file").orderBy("block")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # A block settles the state after it, or leaves it as it was, or turns it round.
    settles = F.col("plain_ends_quoted") == F.col("quoted_ends_quoted")
    turns = F.when(~settles & F.col("plain_ends_quoted"), 1).otherwise(0)
    blocks = blocks.withColumn("n_turns", F.sum(turns).over(in_order))
    settled = F.last(F.when(settles, F.col("plain_ends_quoted").cast("int") + F.col("n_turns")), ignorenulls=True)
    quoted = (F.coalesce(settled.over(before), F.lit(0)) + F.coalesce(F.max("n_turns").over(before), F.lit(0))) % 2 == 1
    blocks = blocks.withColumn("begins_quoted", quoted)
    begun = F.sum(F.when(F.col("begins_quoted"), F.col("n_quoted")).otherwise(F.col("n_plain")))
    whole_file = Window.partitionBy("file")
    return blocks.select(
        "file", "block", "begins_quoted",
        F.coalesce(begun.over(before), F.lit(0)).alias("n_before"),
        begun.over(whole_file).alias("n_records"),
        # Lines come without their line feeds, and the first one without a byte order mark.
        # So the bytes left over tell whether there is a mark (3) and no last line feed (-1).
        (F.col("file_size") - F.sum("n_bytes").over(whole_file)).alias("left_over"),
    )


def _parse_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (name, number + i, len(fields), fields)
            for name, number, text in zip(batch["file_name"], batch["record_no"], batch["text"])
            for i, fields in enumerate(parse_csv_text(text))
        ]
        yield pd.DataFrame(rows, columns=["file_name", "record_no", "n_fields", "fields"])


def feed_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The numbered lines of feed files, written once, so that later steps see the same blocks."""
    plain_paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths]
    lines = spark.read.option("lineSep", "\n").text(plain_paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"),
        "value",
        F.octet_length("value").cast("bigint").alias("n_bytes"),
    )
    return materialize(lines.mapInPandas(_number_lines, LINE_SCHEMA), "feed_lines")


def parse_feed_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per record of the given files: file name, record number and fields.

    Files are uncompressed UTF-8.  Where a quote is never closed, the rest of that file is
    read by one task, because the opening quote then counts as text.
    """
    return parse_lines(feed_lines(spark, paths)) if paths else spark.createDataFrame([], PARSED_SCHEMA)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Join numbered lines to records and parse these (see ``parse_feed_files``)."""
    is_first = (F.col("block") == 0) & (F.col("line_no") == 1)
    mark = F.when(is_first & (F.col("left_over") >= 2), "\ufeff").otherwise("")
    n_begun = F.when(F.col("begins_quoted"), F.col("n_quoted")).otherwise(F.col("n_plain"))
    records = (
        lines.select("file", "file_name", "block", "line_no", "value", "n_plain", "n_quoted")
        .join(_block_starts(lines), ["file", "block"])
        .withColumn("record_no", F.col("n_before") + n_begun)
        .groupBy("file", "file_name", "record_no", "n_records", "left_over")
        .agg(F.array_sort(F.collect_list(F.struct("block", "line_no", F.concat(mark, "value").alias("text")))).alias("lines"))
    )
    unended = (F.col("record_no") == F.col("n_records")) & F.col("left_over").isin(-1, 2)
    text = F.concat(F.array_join("lines.text", "\n"), F.when(unended, "").otherwise("\n"))
    return records.select("file_name", "record_no", text.alias("text")).mapInPandas(_parse_records, PARSED_SCHEMA)


@dataclass
class FeedLoad:
    records: DataFrame
    quarantine: DataFrame


def split_records(parsed: DataFrame, columns=CONTROL_FEED_COLUMNS) -> FeedLoad:
    """Records with the expected field count bound by position; the rest quarantined."""
    n = len(columns)
    good = parsed.where(F.col("n_fields") == n).select(
        *[F.col("fields").getItem(i).alias(c) for i, c in enumerate(columns)]
    )
    bad = parsed.where(F.col("n_fields") != n).select(
        "file_name", "record_no", "n_fields", F.concat_ws(",", "fields").alias("raw_fields")
    )
    return FeedLoad(good, bad)


def load_csv_feed(
    spark: SparkSession, folder: str, name_pattern: str = CONTROL_FEED_PATTERN, columns=CONTROL_FEED_COLUMNS
) -> FeedLoad:
    """Load the feed files of ``folder`` whose whole name matches ``name_pattern``.

    Files are parsed once; good and quarantined records both come from the written result.
    """
    paths = matching_files(spark, folder, name_pattern)
    if not paths:
        raise FileNotFoundError(f"no file in {folder} matches {name_pattern}")
    return split_records(materialize(parse_feed_files(spark, paths), "feed_records"), columns)
