"""Prepare training sequences from raw documents, stage by stage.

Poor documents go, one of each group of near-duplicates stays, repeated passages are cut
out, documents with benchmark questions go, and the rest is packed into sequences.  Every
stage is written as Parquet and read again by the next, so a lost machine costs one stage
at most.

In every stage null texts count as empty, repeated rows of a document stay or go together, and an
empty table gives an empty result.  Up to packing, other columns stay as they are; only
``n_chars`` follows a text that was cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.llm import benchmark_leaks, near_duplicates, packing, quality, repeated_passages
from auditlake.llm.tokens import tokenizer_path
from auditlake.sources.tables import read_table
from auditlake.sources.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    Empty texts are scored like any other.  A repeated row counts twice in training.
    """
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id.

    Texts without words are nobody's duplicates, so all of them stay.
    """
    return near_duplicates.keep_distinct(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of at least 50 words that a document with a smaller id has too.

    A document that is nothing but such passages stays, with what is left of its text.
    """
    return repeated_passages.drop_repeated_passages(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question; empty texts and questions match nothing."""
    return benchmark_leaks.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' token ids in sequences of 2048.

    An empty text is its end id alone, and a repeated row is packed as often as it occurs.
    """
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_distinct),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
