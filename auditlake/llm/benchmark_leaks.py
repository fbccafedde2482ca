"""Benchmark questions inside documents, also with other numbers, names or units.

Texts become templates: each whole number, unit after a number, and run of capitalised
words turns into one typed placeholder, however many words its value has.  Windows of template words are joined by hash.  Of
the documents that share most windows of a question, those stay in which every slot value
of the question was replaced by one value throughout.  All of it is built-in column
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.sources.tables import read_table
from auditlake.sources.workspace import materialize

#: Units of measure and money that take part as typed slots when they follow a number.
UNITS = (
    "mm cm m km mg g kg ml l s min h hours minutes seconds days weeks months years "
    "percent dollars euros pounds inches feet miles metres meters litres liters grams degrees"
).split()
#: Benchmark windows up to this number are sent to every task; more are joined by shuffle.
SMALL = 1_000_000


def marked_words(text: Column) -> Column:
    """The text's words in lower case without punctuation; #, ~ and @ lead slot values.

    A slot value is one word: 1,250 gives #1_250 and New York gives @new_york.
    """
    text = F.translate(F.coalesce(text, F.lit("")), "#~@_", "    ")
    text = F.regexp_replace(text, r"(?<=\p{N})[.,](?=\p{N})", "_")
    text = F.regexp_replace(text, r"(\p{Lu}\p{Ll}\p{L}*)[\s'’-]+(?=\p{Lu}\p{Ll})", "$1_")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}_])(?=\p{Lu}\p{Ll})", "@")
    text = F.regexp_replace(text, r"(?<![\p{L}\p{N}_])(?=\p{N})", "#")
    text = F.trim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}#@_]+", " ")))
    text = F.regexp_replace(text, rf"(?<=\p{{N}} )(?=(?:{'|'.join(UNITS)})(?: |$))", "~")
    return F.split(text, " ")


def forms(text: Column) -> Column:
    """A question's marked words as it stands, in small letters, and without punctuation.

    Names show by their capitals and end at punctuation, so a copy that lost either has
    another template.
    """
    bare = F.regexp_replace(text, r"[^\p{L}\p{N}\s](?!\p{N})", " ")
    return F.array(marked_words(text), marked_words(F.lower(text)), marked_words(bare))


def template(marked: Column) -> Column:
    """Words with every slot value cut to its type."""
    joined = F.regexp_replace(F.array_join(marked, " "), r"([#~@])[^ ]+", "$1")
    return F.split(joined, " ")


def windows(words: Column, size: int) -> Column:
    """Position and hash of every run of ``size`` words, or of all words if fewer."""

    def of(hashes: Column) -> Column:
        size_here = F.least(F.lit(size), F.size(hashes))
        return F.transform(
            F.sequence(F.lit(1), F.size(hashes) - size_here + 1),
            lambda at: F.struct(at.alias("at"), F.xxhash64(F.slice(hashes, at, size_here)).alias("hash")),
        )

    # A lambda's argument is computed once; a plain column would be for every window.
    return F.transform(F.array(F.transform(words, lambda word: F.xxhash64(word))), of)[0]


def consistent(question: Column, document: Column) -> Column:
    """Whether slot values of aligned words map one to one.

    A name at either end may have run together with a name beside the question, so it
    doesn't count.
    """
    pairs = F.zip_with(question, document, lambda q, d: F.struct(q.alias("q"), d.alias("d")))
    inner = F.filter(pairs, lambda p, at: ~p["q"].startswith("@") | (at > 0) & (at < F.size(question) - 1))
    slots = F.array_distinct(F.filter(inner, lambda p: p["q"].rlike("^[#~@]") & p["d"].rlike("^[#~@]")))
    values = [F.size(F.array_distinct(slots.getField(side))) for side in ("q", "d")]
    return (F.size(slots) == values[0]) & (F.size(slots) == values[1])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, size: int = 5) -> DataFrame:
    """Documents that hold a benchmark question, word for word or with other slot values.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``; other columns are
    ignored.  A question leaks if at least ``share`` of its windows of ``size`` template
    words stand in the document at the same distances and its slot values are exchanged
    consistently.  Punctuation and white space don't matter, nor does it if all is in capitals or
    in small letters.  Null and empty texts,
    and questions without words, leak nowhere.

    Returns ``doc_id, item_id, share`` (of the question's windows).
    """
    questions = (
        benchmark.where("item_id is not null")
        .select("item_id", F.explode(forms(F.col("text"))).alias("question"))
        .where("question[0] <> ''")
        .dropDuplicates(["item_id", "question"])
        .withColumn("form", F.xxhash64("question"))
    )
    listed = questions.select("item_id", "form", "question", F.explode(windows(template(F.col("question")), size)).alias("w"))
    listed = listed.select("item_id", "form", F.size("question").alias("n"), "w.hash", F.col("w.at").alias("q_at"))
    listed = materialize(listed, "questions")
    known = listed.select("hash").distinct()
    known = F.broadcast(known) if listed.count() <= SMALL else known
    # Questions shorter than a window are looked up by windows of their own length.
    short = [row.n for row in listed.where(F.col("n") < size).select("n").distinct().collect()]

    docs = docs.select("doc_id", "text")
    texts = docs.select("doc_id", template(marked_words(F.col("text"))).alias("words"))
    places = F.flatten(F.array(*[windows(F.col("words"), length) for length in (size, *short)])) if short else windows(F.col("words"), size)
    seen = texts.select("doc_id", F.explode(places).alias("w"))
    seen = seen.select("doc_id", "w.hash", F.col("w.at").alias("at")).join(known, "hash", "left_semi")
    placed = seen.join(listed, "hash").groupBy("doc_id", "item_id", "form", "n", (F.col("at") - F.col("q_at")).alias("offset"))
    matched = placed.agg(F.count_distinct("q_at").alias("matched"))
    total = F.greatest(F.col("n") - size + 1, F.lit(1))
    near = materialize(
        matched.withColumn("share", F.col("matched") / total).where(F.col("share") >= share), "possible-leaks"
    )
    aligned = (
        docs.join(near, "doc_id")
        .select("doc_id", "item_id", "form", "offset", "n", "share", marked_words(F.col("text")).alias("words"))
        .join(questions, ["item_id", "form"])
    )
    # The offset is negative where the document begins inside the question.
    start, missing = (F.greatest(at, F.lit(0)) + 1 for at in (F.col("offset"), -F.col("offset")))
    same = consistent(F.slice("question", missing, F.col("n")), F.slice("words", start, F.col("n") - missing + 1))
    return aligned.where(same).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark question."""
    leaks = materialize(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark questions found in all documents."""
    return benchmark_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
