"""Operators compared with plain-Python versions on small rows that hold odd cases.

All texts, ids and addresses here are made up for the tests.
"""

import base64
import hashlib
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditlake.llm import (
    benchmark_leaks,
    licences,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    token_files,
    top_scores,
    url_rules,
    web_archives,
)
from auditlake.llm.tokens import Encoder, tokenizer_path

SCHEMA = "doc_id long, text string, group string, part int, length int"


def prose(seed, size):
    chosen = random.Random(seed)
    return ["".join(chosen.choice("abcdefgé") for _ in range(chosen.randint(2, 7))) for _ in range(size)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd texts, and columns named like those inside the operators."""
    base = prose(1, 120)
    texts = [None, "", " \n\t ", "one", "one two three", "One  TWO three", "a" * 5000, "\x00 x", " ".join(prose(9, 30000))]
    texts += [" ".join(base)] * 3 + [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in (5, 40, 100)]
    texts += [" ".join(prose(seed, 60) + base[20:90] + prose(seed + 50, 60)) for seed in (2, 3)]
    rows = [(i, text, "x", 1, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text for row in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text, size):
    words = (text or "").lower().split()
    size = min(size, len(words)) or 1
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    sets = {i: shingle_set(text, 5) for i, text in texts.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    root[b] = root[a] = min(root[a], root[b])
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }
    kept = near_duplicates.keep_distinct(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root.values()))
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    base = prose(4, 80)
    rows = [(i, " ".join(base[:i] + [f"w{i}"] + base[i + 1 :])) for i in range(30)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_repeated_passages_are_found_and_cut(docs, texts, empty):
    found = repeated_passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == set(range(10, 17))
    assert all(r.source_doc_id < r.doc_id for r in found)
    cut = {r.doc_id: r.text for r in repeated_passages.drop_repeated_passages(docs).collect()}
    assert {i for i in texts if cut[i] != texts[i]} == set(range(10, 17))
    assert not cut[10].split()
    assert cut[16].split()[:50] == texts[16].split()[:50] and len(cut[16].split()) < 150
    assert repeated_passages.repeated_passages(empty).count() == 0


def covered_words(texts, size):
    """Words of each text that lie in ``size`` words in a row of an earlier text."""
    seen, covered = set(), {}
    for i, text in sorted(texts.items()):
        said = text.lower().split()
        runs = [tuple(said[k : k + size]) for k in range(len(said) - size + 1)]
        covered[i] = {k + j for k, run in enumerate(runs) if run in seen for j in range(size)}
        seen |= set(runs)
    return covered


def reported_words(spark, texts, size):
    found = repeated_passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), size)
    reported = {i: set() for i in texts}
    for r in found.collect():
        said, source = texts[r.doc_id].lower().split(), texts[r.source_doc_id].lower().split()
        held = {tuple(source[k : k + size]) for k in range(len(source) - size + 1)}
        assert r.source_doc_id < r.doc_id and r.n_words >= size
        assert all(tuple(said[k : k + size]) in held for k in range(r.first_word, r.first_word + r.n_words - size + 1))
        reported[r.doc_id] |= set(range(r.first_word, r.first_word + r.n_words))
    return reported


def test_passages_are_exact_wherever_lines_break(spark):
    texts = {}
    for i in range(0, 120, 2):
        passage = prose(1000 + i, 49 + i % 3)
        broken = " ".join(passage[:3]) + "\n" + " ".join(passage[3:]) + "\n"
        for k in (i, i + 1):
            texts[k] = " ".join(prose(2000 + k, 30)) + " " + (broken if i % 4 else " ".join(passage).upper() + " ") + " ".join(prose(3000 + k, 30))
    expected = covered_words(texts, 50)
    assert sum(map(bool, expected.values())) == 40
    assert reported_words(spark, texts, 50) == expected


@pytest.mark.parametrize("size", [1, 2, 7, 12])
def test_passages_are_exact_in_texts_of_few_words(spark, size):
    chosen = random.Random(size)
    texts = {i: " ".join(chosen.choices("ab" if i % 3 else "abcdef", k=chosen.randint(0, 60))) for i in range(40)}
    texts |= {40: "a " * 90, 41: "b " + "a " * 70, 42: "a b " * 40}
    assert reported_words(spark, texts, size) == covered_words(texts, size)


def test_parts_from_different_documents_are_no_passage(spark):
    parts = [prose(seed, 30) for seed in range(4)]
    texts = {i: " ".join(part) for i, part in enumerate(parts)} | {9: "\n".join(" ".join(part) for part in parts)}
    assert not any(reported_words(spark, texts, 50).values())


def test_an_insertion_shifts_no_later_chunk():
    words = prose(6, 400)

    def digests(text):
        data = np.frombuffer((text + "\n").encode(), np.uint8)
        return set(repeated_passages.chunks(data, np.array([0, len(data)]))[4].tolist())

    before, after = digests(" ".join(words)), digests(" ".join(words[:100] + ["more", "words"] + words[100:]))
    assert len(before - after) <= 3


def test_questions_leak_also_with_other_slot_values(spark, empty):
    question = "A train from Anton leaves at 9 and rides 120 km before it meets the train from Berta that rides 80 km"
    other = question.replace("120", "300").replace("80", "95").replace("Anton", "Carla")
    mixed = question.replace("120 km", "80 km")
    filler = " ".join(prose(3, 40))
    rows = [(1, f"{filler} {question.upper()}! {filler}"), (2, f"{filler}. {other}"), (3, filler), (4, None), (5, ""), (6, mixed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, question), (8, None), (9, ""), (7, question)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(docs, items).collect()} >= {(2, 7)}
    assert {r.doc_id for r in benchmark_leaks.benchmark_leaks(docs, items).collect()} <= {1, 2}
    assert benchmark_leaks.drop_leaks(docs, items).where("doc_id in (3, 4, 5, 6)").count() == 4
    assert benchmark_leaks.benchmark_leaks(empty, items).count() == 0


def test_short_questions_leak_in_longer_texts_with_any_columns(spark):
    filler = "some words before it and after it"
    texts = [f"{filler}: Who wrote Hamlet? {filler}", "Who wrote Hamlet?", f"{filler} who wrote that {filler}", "Who wrote", None]
    docs = spark.createDataFrame([(i, t, 0.5, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, share double, item_id long, form string")
    items = spark.createDataFrame([(7, "Who wrote Hamlet?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(docs, items).collect()} == {(0, 7), (1, 7)}
    assert benchmark_leaks.drop_leaks(docs, items).columns == docs.columns


def test_questions_leak_with_values_of_other_lengths(spark):
    question = (
        "Boston sells 1,250 pens at 3.50 dollars and 75 books. Anna rides from Boston to Rome. "
        "Berta pays 12.25 dollars for the ride from Rome and gives Anna 1,250 pens. What is left for Berta"
    )
    other = question
    for old, new in {"Boston": "New York", "1,250": "900", "3.50": "4", "75": "1,000,000", "Anna": "Jean-Luc", "Berta": "Carla Maria"}.items():
        other = other.replace(old, new)
    filler = " ".join(prose(3, 40))
    leaks = [other, question, question.lower(), question.upper(), question.replace(".", "").replace("350", "3.50"), question.split(" ", 2)[2]]
    leaks.append(f"{filler} Dora {other} Dora {filler}")
    clean = [other.replace("900 pens at", "4 pens at"), question.replace("to Rome", "to Boston"), filler]
    docs = spark.createDataFrame(list(enumerate(leaks + clean)), "doc_id long, text string")
    items = spark.createDataFrame([(7, question)], "item_id long, text string")
    assert {r.doc_id for r in benchmark_leaks.benchmark_leaks(docs, items).collect()} == set(range(len(leaks)))


def test_quality_is_learnt_and_odd_tables_score(spark, docs, empty):
    good = [(i, " ".join(prose(i, 50)), 1) for i in range(150)]
    poor = [(i, " ".join(word + "$$$" for word in prose(i, 50)), 0) for i in range(150, 300)]
    table = spark.createDataFrame(good + poor, "doc_id long, text string, quality int")
    trees = quality.train(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    scored = quality.quality_scores(table, trees).join(table, "doc_id").where(quality.held_out(F.col("doc_id"))).collect()
    assert len(scored) > 40 and all((r.score > 0.5) == bool(r.quality) for r in scored)
    none = quality.train(table, table.where("false"))
    assert {r.score for r in quality.quality_scores(docs, none).collect()} == {0.5}
    assert quality.quality_scores(empty, trees).count() == 0


def test_trees_agree_with_walking_node_by_node():
    chosen = np.random.default_rng(1)
    rows = chosen.normal(size=(300, 4))
    trees = quality.fit(rows, (rows[:, 0] * rows[:, 1] > 0).astype(float))
    for row, score in zip(rows[:20], trees.scores(rows), strict=False):
        total = trees.base
        for feature, limit, value in zip(trees.feature, trees.limit, trees.value, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + (row[feature[node]] > limit[node])
            total += value[node - len(feature)]
        assert math.isclose(score, 1 / (1 + math.exp(-total)))


def test_packing_places_every_piece_without_gaps(docs, texts, empty):
    path = tokenizer_path("word_bpe_49k.json")
    found = packing.pack(docs, path, capacity=100).collect()
    encoder = Encoder(path)
    expected = {
        (i, k, a, len(ids[a : a + 100]), zlib.crc32(ids[a : a + 100].astype("<u4")))
        for i, text in texts.items()
        for ids in [encoder.encode_with_end(text)]
        for k, a in enumerate(range(0, len(ids), 100))
    }
    assert {tuple(r)[:5] for r in found} == expected and len(found) == len(expected)
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [offset for offset, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 100
    assert packing.pack(empty, path).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_fullest_is_the_best_subset_sum(seed):
    chosen = random.Random(seed)
    counts = {chosen.randint(3, 40): chosen.randint(1, 3) for _ in range(5)}
    sums = {0}
    for length, n in counts.items():
        sums = {s + k * length for s in sums for k in range(n + 1)}
    taken = packing.fullest(counts, 61)
    assert all(n <= counts[length] for length, n in taken.items())
    assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= 61)


@pytest.mark.parametrize("size, most", [(0, 1), (1, 1), (700, 3), (5000, 60000), (90000, 9)])
def test_token_blocks_round_trip(size, most):
    ids = np.random.default_rng(size).integers(0, most, size).astype(np.uint32)
    assert (token_files.decompress(token_files.compress(ids)) == ids).all()


def test_token_files_hold_all_documents_in_order(spark, docs, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "STEPS", 1)
    path, tokenizer = str(tmp_path / "tokens"), tokenizer_path("byte_bpe_50k.json")
    token_files.write_tokens(docs, tokenizer, path)
    rows = token_files.read_tokens(spark, path).orderBy("part", "start").collect()
    assert [r.doc_id for r in rows] == sorted(texts)
    encoder = Encoder(tokenizer)
    assert all(r.ids == encoder.encode_with_end(texts[r.doc_id]).astype("<u4").tobytes() for r in rows)
    block = spark.read.parquet(path).withColumn("ids_crc32", F.col("ids_crc32") + 1)
    block.write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(Exception, match="damaged block"):
        token_files.read_tokens(spark, str(tmp_path / "damaged")).collect()


def test_pieces_have_the_ids_of_running_text():
    from tokenizers import Tokenizer

    parts = ["a", "B", " ", "  ", "\n", "é", "'s", "12", "!", "$$", "\x1c", "\x85", "Σ", "İ", "\u0301", "<|endoftext|>", "中"]
    chosen = random.Random(5)
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        whole = Tokenizer.from_file(tokenizer_path(name))
        whole.encode_special_tokens = True
        encoder = Encoder(tokenizer_path(name))
        for _ in range(500):
            text = "".join(chosen.choices(parts, k=chosen.randint(0, 20)))
            assert encoder.encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_texts_encoded_together_have_the_ids_of_running_text(monkeypatch):
    from tokenizers import Tokenizer

    # Texts made up for this test: letters, marks and white space of many kinds side by side.
    parts = ["a", "the", " ", "  ", "\n", "\r\n", "\u00a0", "\u2003", "\u3000", "é", "ł", "д", "İ", "\u0301", "×", "'s", "12", ".", ",", "?"]
    parts += ["(", "“", "|", "\0", "\x1c", "中", "か", "😀", "<|endoftext|>"]
    chosen = random.Random(6)
    texts = [None, "", *("".join(chosen.choices(parts, k=chosen.randint(0, 12))) for _ in range(3000)), " ", ""]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        whole, encoder = Tokenizer.from_file(tokenizer_path(name)), Encoder(tokenizer_path(name))
        whole.encode_special_tokens = True
        expected = [whole.encode(text or "", add_special_tokens=False).ids for text in texts]
        ids, sizes = encoder.encode_all(texts)
        assert sizes.tolist() == [len(own) for own in expected]
        assert ids.tolist() == [i for own in expected for i in own]
        assert [len(part) for part in encoder.encode_all([])] == [0, 0]
        # Each distinct piece is looked up once for all texts, however often it stands in them.
        looked_up = []
        monkeypatch.setattr(Encoder, "__getitem__", lambda self, piece: looked_up.append(piece) or dict.__getitem__(self, piece))
        again, _ = encoder.encode_all(texts * 3)
        assert again.tolist() == ids.tolist() * 3 and len(looked_up) == len(set(looked_up))
        monkeypatch.undo()


def test_top_scores_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "SHARD", 40)
    monkeypatch.setattr(top_scores, "BLOCK", 5)
    monkeypatch.setattr(top_scores, "LEAF", 4)
    chosen = random.Random(2)
    rows = [(i, [chosen.uniform(-1, 1) for _ in range(6)]) for i in range(90)] + [(i, [0.5] * 6) for i in range(90, 130)]
    rows += [(200, None), (201, [None] * 6), (202, [math.nan] * 6), (203, [math.inf] * 6), (204, [1.0]), (205, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.where("vec_id < 200 or vec_id > 203").collect()}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in top_scores.top_scores(table, F.col("vec_id") % 10 == 0).collect()} == expected
    assert top_scores.top_scores(table.where("false"), F.lit(True)).count() == 0


def test_archives_keep_equal_payloads_once(spark, tmp_path):
    tricky = "WARC/1.1\r\nWARC-Type: x\r\n\r\nWARC/1.1\r\n\r\n"
    pages = [(1, "http://a/", "same é"), (2, None, "same é"), (3, "http://a/\r\nX: y", tricky), (4, "u", None), (5, "u", ""), (9, "u", "same é"), (-7, "u", "own")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    web_archives.write_archives(table, str(tmp_path / "all"))
    records = {r.headers["WARC-Record-ID"]: r for r in web_archives.read_archives(spark, str(tmp_path / "all")).collect()}
    assert len(records) == len(pages)
    for page_id, _, html in pages:
        record = records[f"<urn:page:{page_id}>"]
        original = max(i for i, _, other in pages if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        assert record.headers["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert record.payload == ((html or "") if original == page_id else "")
        assert record.headers.get("WARC-Refers-To") == (None if original == page_id else f"<urn:page:{original}>")


def test_the_longest_rule_judges(spark):
    urls = {
        "http://Example.NET/en/x?q": ("example.net/en/", "allow"),
        "https://a.b.net/": ("net/", "block"),
        "https://a.b.net": (None, "allow"),
        "x://example.com/de/": ("example.com/de/", "block"),
        "http://notexample.com/de/": (None, "allow"),
        "http://org/fr/#a": ("org/fr/", "allow"),
        "example.net/en/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    table = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(table).collect()}
    assert found == dict(enumerate(urls.values()))
    assert {r.verdict for r in url_rules.judge(table, rules=(), default="block").collect()} == {"block"}


def test_very_long_hosts_are_judged_by_their_end(spark):
    hosts = {"a." * 300_000 + "example.net": "allow", "x" * 600_000 + ".net": "block", "y" * 600_000: "allow", "example.net": "allow"}
    table = spark.createDataFrame([(i, f"http://{host}/en/") for i, host in enumerate(hosts)], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_rules.judge(table, default="allow").collect()} == dict(enumerate(hosts.values()))


def test_colliding_digests_are_told_apart(tmp_path, monkeypatch):
    monkeypatch.setattr(url_rules.xxhash, "xxh64_intdigest", lambda text: 5)
    (tmp_path / "index").write_bytes(url_rules.pack_rules(url_rules.RULES))
    index = url_rules.Index(str(tmp_path / "index"))
    assert index.look_up([b"net/", b"org/fr/", b"com/"]) == ["block", "allow", None]


def test_licences_are_found_by_phrase_and_notice(spark, empty):
    notice = licences.NOTICES[0][1].replace("charge", "charge,").replace("copy", "COPY")
    rows = [
        (1, "Under the MIT-License, under the mit license"),
        (2, f"x y {notice}"),
        (3, notice.replace("any person obtaining", "some people getting")),
        (4, notice.replace("hereby", "")),
        (5, None),
        (6, "CC BY-NC 4.0 Apache License, Version 2.0"),
        (7, "by nc cc"),
    ]
    found = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(found[1])[1:7] == (8, 2, 0, 4, "mit", "mit")
    assert (found[2].base_labels, found[2].labels, found[2].score) == ("", "mit", 1.0)
    assert (found[3].labels, found[4].labels, found[4].score) == ("mit", "", 0.0)
    assert tuple(found[5])[1:] == (0, 0, None, None, "", "", 0.0)
    assert (found[6].n_base, found[6].labels) == (2, "apache-2,cc-by-nc")
    assert found[7].n_base == 0
    assert licences.scan(empty).count() == 0


def test_licences_equal_a_search_at_every_word(spark):
    """Made-up mixtures of notices with changed, missing and foreign words."""
    rng = random.Random(5)
    listed = [(label, text, text) for label, text in licences.PHRASES] + list(licences.NOTICES)
    texts = []
    for _, text, _ in listed * 12:
        words = text.split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(["x", "the", "license", "software"])
        texts.append(" ".join(prose(len(texts), rng.randrange(4)) + words + rng.choice(listed)[1].split()))

    def search(text):
        words, labels, n_base, best = text.lower().split(), set(), 0, 0.0
        for number, (label, template, key) in enumerate(listed):
            template, key = template.split(), key.split()
            offset = next(i for i in range(len(template)) if template[i : i + len(key)] == key)
            for at in range(len(words)):
                if words[at : at + len(key)] == key:
                    begin = at - offset
                    fits = [0 <= begin + i < len(words) and words[begin + i] == w for i, w in enumerate(template)]
                    share = sum(fits) / len(fits)
                    n_base += number < len(licences.PHRASES)
                    labels |= {label} if share >= licences.SHARE else set()
                    best = max(best, share)
        return n_base, ",".join(sorted(labels)), round(best, 9)

    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_base, r.labels, round(r.score, 9)) for r in licences.scan(rows).collect()}
    assert found == {i: search(text) for i, text in enumerate(texts)}


def test_rare_words_are_counted_once_a_document(spark):
    rows = [("mit MIT license",), ("the license",), (None,), ("",)]
    counts = licences.documents_with_words(spark.createDataFrame(rows, "text string"))
    hashes = licences.word_hashes("mit license the commons", licences.ALPHANUMERIC).tolist()
    assert [counts[h] for h in hashes] == [1, 2, 1, 0]
