import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from auditlake.llm import periodic_runs


def brute_force(words, min_words=6, min_times=4):
    """Try every period at every start."""
    found = {}
    for period in range(1, len(words) // min_times + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(min_words, min_times * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.tuples(st.text("ab", min_size=1, max_size=5), st.integers(1, 9)), max_size=9))
def test_runs_match_brute_force(parts):
    words = [letter for part, times in parts for letter in part * times]
    codes = np.array([ord(word) for word in words], np.int64) - 97
    assert periodic_runs.text_runs(codes) == brute_force(words)
    assert periodic_runs.text_runs(codes, 2, 2) == brute_force(words, 2, 2)


def test_a_long_run_is_one_run():
    codes = np.arange(600_000) % 3
    assert periodic_runs.text_runs(codes) == [(0, 600_000, 3)]


def test_runs_and_collapsed_texts(spark):
    texts = {
        1: "x ha ha ha\tha ha\n\nha y",
        2: "no run here",
        3: "",
        4: None,
        5: "Ha ha " * 4 + "Ha",
        6: "a\u00a0b " * 6,  # a no-break space is part of a word
        7: "one two " * 50_000 + "end",
    }
    rows = [(i, t, "clash") for i, t in texts.items()] + [(1, texts[1], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.periodic_runs(docs)
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed, r.n_words) for r in found.collect()}
    assert got == {
        1: ([(1, 6, 1)], "x ha y", 8),
        2: ([], "no run here", 3),
        3: ([], "", 0),
        4: ([], "", 0),
        5: ([(0, 9, 2)], "Ha ha", 9),
        6: ([(0, 6, 1)], "a\u00a0b", 6),
        7: ([(0, 100_000, 2)], "one two end", 100_001),
    }
    assert found.count() == 8
    summary = {r.doc_id: r for r in periodic_runs.run_summary(found).collect()}
    assert tuple(summary[5])[1:6] == (1, 0, 9, 2, 4500)
    assert summary[5].runs_sha256 == hashlib.sha256(b"0,9,2\n").hexdigest()
    assert tuple(summary[4])[1:6] == (0, None, None, None, None)
    assert summary[4].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_the_most_repeated_run_comes_first(spark):
    # periods 1 (4 words are too few), 2 five times, then 1 six times
    docs = spark.createDataFrame([(1, "a b a b a b a b a b c d d d d d d")], "doc_id long, text string")
    row = periodic_runs.run_summary(periodic_runs.periodic_runs(docs)).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 11, 6, 1, 6000)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_summary(periodic_runs.periodic_runs(docs)).count() == 0
