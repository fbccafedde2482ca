"""Empty tables, rows delivered twice and columns named like those inside the operators."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from auditlake.llm import licences, quality, token_files, url_rules, web_archives
from auditlake.llm.tokens import tokenizer_path

#: Names that the operators give to columns of their own.
CLASHING = ("n", "score", "share", "form", "item_id", "offset", "digest", "size", "original", "host", "rule",
            "component_id", "kept", "part", "start", "block", "word", "hash")


def with_clashing_columns(table):
    return table.withColumns({name: F.lit("clash") for name in CLASHING})


@pytest.fixture(scope="module")
def documents(spark, sf0001):
    """Real documents, made odd for the test: every tenth row comes twice."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    return docs.unionByName(docs.where("doc_id % 10 = 0"))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, documents, sf0001, name, stage):
    empty = stage(spark, documents.limit(0), sf0001)
    assert empty.count() == 0
    assert name == "packing" or empty.columns == documents.columns


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_ignore_other_columns_and_repeated_rows(spark, documents, sf0001, name, stage):
    # A repeated row counts twice where a classifier learns from it.
    plain = documents if stage is corpus_pipeline.keep_good else documents.dropDuplicates(["doc_id"])
    expected = stage(spark, plain, sf0001).select("doc_id")
    odd = stage(spark, with_clashing_columns(documents), sf0001)
    assert odd.columns == [*documents.columns, *CLASHING]
    assert odd.where("share <> 'clash' or n <> 'clash'").count() == 0
    assert set(odd.select("doc_id").distinct().collect()) == set(expected.collect())


def test_files_and_scans_take_empty_tables(spark, documents, tmp_path):
    none = documents.limit(0)
    token_files.write_tokens(none, tokenizer_path("byte_bpe_50k.json"), str(tmp_path / "tokens"))
    assert token_files.read_tokens(spark, str(tmp_path / "tokens")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    web_archives.write_archives(pages, str(tmp_path / "archives"))
    assert web_archives.read_archives(spark, str(tmp_path / "archives")).count() == 0
    assert url_rules.judge(pages).count() == 0


def test_scans_ignore_other_columns_and_judge_repeated_rows_alike(spark, documents, tmp_path):
    def rows(table):
        return sorted(map(tuple, table.distinct().collect()), key=repr)

    odd = with_clashing_columns(documents)
    assert rows(licences.scan(odd)) == rows(licences.scan(documents))
    pages = spark.createDataFrame([(1, "http://a.net/x", "one"), (2, None, None), (2, None, None)], "page_id long, url string, html string")
    assert rows(url_rules.judge(with_clashing_columns(pages))) == rows(url_rules.judge(pages))
    web_archives.write_archives(with_clashing_columns(pages), str(tmp_path / "archives"))
    assert web_archives.read_archives(spark, str(tmp_path / "archives")).count() == 3


def test_urls_are_judged_like_rule_by_rule(spark):
    rng = random.Random(3)
    hosts = ["net", "a.net", "b.a.net", "xa.net", "org", "a.org", "", ".net", "a..net"]
    paths = ["", "/", "/x", "/x/", "/x/y", "/X/"]
    rules = [(rng.choice(["allow", "block"]), host, path) for host in hosts[:6] for path in rng.sample(paths[1:], 3)]
    urls = [f"http://{host}{path}{end}" for host in hosts for path in paths for end in ("", "?q=/x", "#/x/y")]

    def judge(host, path):
        fits = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
        verdict, host, path = max(fits, key=lambda r: len(r[1] + r[2]), default=("allow", None, None))
        return host and host + path, verdict

    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in url_rules.judge(table, rules).collect():
        assert (row.rule, row.verdict) == judge(row.host, row.path), urls[row.page_id]


def test_quality_ranks_documents_that_were_held_out(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").distinct()
    scored = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").where("quality is not null")
    rows = scored.select("score", "quality", "predicted").collect()
    good, poor = ([r.score for r in rows if r.quality == label] for label in (1, 0))
    assert min(len(good), len(poor)) > 20
    above = sum((g > p) + 0.5 * (g == p) for g in good for p in poor) / (len(good) * len(poor))
    assert above >= 0.9
    assert sum(r.predicted == r.quality for r in rows) >= 0.85 * len(rows)
