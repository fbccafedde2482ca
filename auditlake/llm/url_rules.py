"""Judge urls by host and path rules kept as a sorted array of 64-bit digests.

The array is one file that every machine maps into memory.  A url is cut into the hosts and
path beginnings that a rule could have; their digests are looked up by binary search, and
the stored text of a hit is compared, so that colliding digests mislead nobody.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.batches import map_batches
from auditlake.sources.files import write_file
from auditlake.sources.tables import read_table
from auditlake.sources.workspace import scratch_path

#: Verdict, host and beginning of the path.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def pack_rules(rules: Sequence[tuple[str, str, str]]) -> bytes:
    """The index: number of rules, digests in order, ends of the texts, and the texts.

    A text is the rule (host and path) and its verdict's first letter.  Of equal rules the
    last counts.
    """
    texts = {host + path: verdict[0] for verdict, host, path in rules}
    keys = sorted((xxhash.xxh64_intdigest(text.encode()), text.encode() + verdict.encode()) for text, verdict in texts.items())
    digests = np.array([key for key, _ in keys], "<u8")
    ends = np.cumsum([len(text) for _, text in keys], dtype="<u8")
    return np.array([len(keys)], "<u8").tobytes() + digests.tobytes() + ends.tobytes() + b"".join(text for _, text in keys)


class Index:
    """A packed index, mapped into memory."""

    def __init__(self, path: str):
        size = int(np.fromfile(path, "<u8", 1)[0])
        self.digests = np.memmap(path, "<u8", "r", 8, (size,)) if size else np.empty(0, "<u8")
        self.ends = np.memmap(path, "<u8", "r", 8 + 8 * size, (size,)) if size else self.digests
        self.texts = np.memmap(path, np.uint8, "r") if size else self.digests
        self.first = 8 + 16 * size

    def look_up(self, texts: list[bytes]) -> list[str | None]:
        """The verdict on each text that is a rule, else None."""
        digests = np.fromiter(map(xxhash.xxh64_intdigest, texts), np.uint64, len(texts))
        found: list[str | None] = [None] * len(texts)
        places = np.searchsorted(self.digests, digests)
        known = np.flatnonzero(places < len(self.digests))
        for i in known[self.digests[places[known]] == digests[known]]:
            place = int(places[i])
            while place < len(self.digests) and self.digests[place] == digests[i]:
                begin = int(self.ends[place - 1]) if place else 0
                stored = self.texts[self.first + begin : self.first + int(self.ends[place])].tobytes()
                if stored[:-1] == texts[i]:
                    found[i] = {"a": "allow", "b": "block"}[chr(stored[-1])]
                place += 1
        return found


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for urls without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, group), F.lit("")) for group in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, default: str = "allow") -> DataFrame:
    """The longest rule that fits each url, and its verdict.

    ``rules`` are (``allow`` or ``block``, host, beginning of the path).  A rule fits its host
    and all subdomains if the url's path begins with the rule's.  Urls that no rule fits,
    null and empty ones too, get the verdict ``default``.  ``pages`` has ``page_id, url``;
    other columns are ignored and repeated rows are judged alike.

    Returns ``page_id, host, path, rule`` (null if none fits) and ``verdict``.
    """
    spark = pages.sparkSession
    shared = scratch_path(spark, "url-rules")
    write_file(spark, shared, pack_rules(rules))
    spark.sparkContext.addFile(shared)
    name = os.path.basename(shared)
    lengths = sorted({len(path) for _, _, path in rules})
    longest = max((len(host) for _, host, _ in rules), default=0)

    def candidates(host: str, path: str) -> Iterator[str]:
        # Parents of a host that are longer than any rule's can't be one.
        if len(host) > longest:
            host = host[len(host) - longest - 1 :].partition(".")[2]
        while host:
            yield from (host + path[:n] for n in lengths if n <= len(path))
            host = host.partition(".")[2]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(SparkFiles.get(name))
        for batch in batches:
            texts, owner = [], []
            for row, (host, path) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("host", "path")), strict=True)):
                for text in candidates(host, path):
                    texts.append(text)
                    owner.append(row)
            rule: list = [None] * batch.num_rows
            verdict = [default] * batch.num_rows
            for row, text, found in zip(owner, texts, index.look_up([t.encode() for t in texts]), strict=True):
                if found and (rule[row] is None or len(text) > len(rule[row])):
                    rule[row], verdict[row] = text, found
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
    return map_batches(parts, run, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """A verdict on the url of every page."""
    return judge(read_table(spark, source_dir, "pages"))
