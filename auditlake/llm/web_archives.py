"""Web archives (WARC 1.1) in which equal payloads are stored once.

Only the headers are shuffled by payload digest.  Of equal payloads the page with the
largest id stays a response; the others become revisit records that refer to it.  Spark's
text writer makes the files, so they are whole on any file system.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.batches import map_batches
from auditlake.sources.tables import read_table
from auditlake.sources.workspace import materialize, scratch_path

VERSION = "WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every five hexadecimal digits make four characters."""
    digits = F.sha1(payload)
    parts = [F.conv(F.substring(digits, at, 5), 16, 10).cast("int") for at in range(1, 41, 5)]
    letters = [F.substr(F.lit(BASE32), F.shiftright(part, shift).bitwiseAND(31) + 1, F.lit(1)) for part in parts for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def header(name: str, value: Column) -> Column:
    """One header line; none for a null value.  Line breaks in it are percent-encoded."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write a record for every page to gzip-compressed archives under ``path``.

    ``pages`` has ``page_id, url, html``; the payload is the html in UTF-8, empty if null.
    Payloads under ``min_bytes`` are always stored.  Pages without url get no target header;
    pages without id are left out.  Of repeated ids, all rows are written.  Other columns
    are ignored.
    """
    whole = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    whole = whole.withColumns({"digest": base32_sha1(F.col("html")), "size": F.octet_length("html").cast("long")})
    headers = whole.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("original"), F.max_by("url", "page_id").alias("original_url"), F.count(F.lit(1)).alias("n")
    )
    originals = materialize(headers.where("n > 1").drop("n"), "archive-originals")
    joined = whole.join(originals, "digest", "left")
    revisits = F.col("original") != F.col("page_id")
    body = F.when(revisits, F.lit("")).otherwise(F.col("html"))
    record = F.concat(
        F.lit(VERSION),
        header("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(F.col("page_id"))),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Profile", F.when(revisits, PROFILE)),
        header("WARC-Refers-To", F.when(revisits, record_id(F.col("original")))),
        header("WARC-Refers-To-Target-URI", F.when(revisits, F.col("original_url"))),
        header("Payload-Length", F.col("size")),
        header("Content-Length", F.octet_length(body)),
        F.lit("\r\n"),
        body,
    )
    joined.select(record.alias("value")).write.text(path, compression="gzip", lineSep="\r\n\r\n")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives under ``path``: ``headers`` (a map) and ``payload``.

    Compressed files are read by one task each, from start to end and record by record.
    The text reader parts them at the version line; where a payload holds that line itself,
    its length says that the record goes on.
    """
    schema = pa.schema([("headers", pa.map_(pa.string(), pa.string())), ("payload", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, length, held = None, 0, []
        for batch in batches:
            found = []
            for part in batch.column(0).to_pylist():
                if record is None:
                    if not part:
                        continue  # what stands before the first version line of a file
                    head, _, part = part.partition("\r\n\r\n")
                    record = [tuple(line.split(": ", 1)) for line in head.split("\r\n")]
                    length, held = int(dict(record)["Content-Length"]) + 4, []
                else:
                    held.append(VERSION)
                    length -= len(VERSION)
                held.append(part)
                length -= len(part.encode())
                if length < 0:
                    raise ValueError(f"damaged record {dict(record).get('WARC-Record-ID')}")
                if not length:
                    found.append((record, "".join(held)[:-4]))
                    record = None
            heads, payloads = zip(*found, strict=True) if found else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(heads, schema.field(0).type), pa.array(payloads, pa.string())], schema=schema)
        if record is not None:
            raise ValueError(f"record {dict(record).get('WARC-Record-ID')} is cut off")

    parts = spark.read.text(path, lineSep=VERSION)
    return map_batches(parts, run, "headers map<string, string>, payload string")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    path = scratch_path(spark, "archives")
    write_archives(read_table(spark, source_dir, "pages"), path)
    value = lambda name: F.col("headers")[name]
    return read_archives(spark, path).select(
        F.regexp_extract(value("WARC-Record-ID"), r"(-?\d+)>", 1).cast("long").alias("page_id"),
        value("Payload-Length").cast("long").alias("payload_bytes"),
        F.substring(value("WARC-Payload-Digest"), 6, 32).alias("payload_digest"),
        value("WARC-Type").alias("record_type"),
        F.expr("try_cast(regexp_extract(headers['WARC-Refers-To'], '(-?[0-9]+)>', 1) as long)").alias("refers_to"),
    )
