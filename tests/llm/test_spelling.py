import random

import pytest

from auditlake.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts, times=10):
    rows = {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form = best if best and counts[best] >= times * n else None
        rows[word] = [form, word, n, len(others), counts.get(form)]
    for word, row in rows.items():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {word: tuple(row) for word, row in rows.items()}


def found(spark, counts):
    rows = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    return {row.word: tuple(row)[1:] for row in rows}


@pytest.mark.parametrize(("letters", "cell"), [("ab", 10_000), ("abcdefgé", 60), ("eéa", 20)])
def test_variants_match_brute_force(spark, monkeypatch, letters, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", 5)
    rng = random.Random(len(letters))
    counts = {}
    for _ in range(150):
        word = "".join(rng.choices(letters, k=rng.randint(1, 9)))
        counts[word] = rng.choice([2, 3, 30, 400, 5000])
        for _ in range(3):
            at = rng.randrange(len(word))
            counts[word[:at] + rng.choice(["", rng.choice(letters), word[at] * 2]) + word[at + 1 :] or "a"] = rng.choice([2, 3, 30, 400])
    assert found(spark, counts) == brute_force(counts)


def test_roots_follow_long_chains_of_forms(spark):
    # made-up words, each ten times as frequent as the next
    words = ["letters", "lettersa", "lettersab", "lettersabc", "lettersabcd", "lettersabcde"]
    counts = {word: 2 * 10 ** (len(words) - i) for i, word in enumerate(words)}
    assert {row[1] for row in found(spark, counts).values()} == {"letters"}


def test_very_long_words_are_compared_whole(spark):
    long = "x" * 300_000
    counts = {long: 50, long + "y": 2, long[:-1] + "z": 2, "y" + long[:-1] + "z": 2}
    assert found(spark, counts) == brute_force(counts)


def test_words_are_runs_of_letters(spark):
    texts = ["Étrange ÉTRANGE étrange's", "straßen_straßen", None, "", "short Words1longerWORDS", "naïveté" * 2]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    runs = spelling.letter_runs(docs)
    assert sorted(r.word for r in runs.collect()) == sorted(
        ["Étrange", "ÉtrangE".lower().replace("é", "É"), "étrange", "straßen", "straßen", "longerwords", "naïveté" * 2]
    )
    assert {tuple(r) for r in spelling.word_counts(runs).collect()} == {("straßen", 2), ("Étrange", 2)}


def test_an_empty_table_gives_no_rows(spark):
    assert found(spark, {}) == {}
