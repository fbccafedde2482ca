"""Column functions against plain-Python statements of the same rules, on generated text."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from auditlake.functions.codes import DIVISION_LABELS, decode_division
from auditlake.functions.dates import normalize_date_text, parse_date_text

PIECES = ["2024", "1999", "/", "-", "--", "0", "1", "3", "12", "31", "29", "02", " ", "10:11", "x", "审", "ü"]
date_like = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
texts = st.text(alphabet=st.sampled_from(list("aZ09 _-.@@éöñ审計かな，。豈㐀\t")), max_size=20)
keys = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(" 0123456789ab")), max_size=12))

SETTINGS = settings(max_examples=6, deadline=None)


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr("s")).collect()]


def py_normalize(s):
    return None if s is None else s.replace("/", "-")[:10].replace("--", "")


def py_parse(s):
    if s is None:
        return None
    p = s.replace("/", "-")[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", p):
        return None
    try:
        return dt.date.fromisoformat(p)
    except ValueError:
        return None


def py_strip_cjk(s):
    return None if s is None else re.sub(r"[\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF]", "", s)


def py_username(s):
    if s is None:
        return None
    m = re.match(r"^(.+)@", s)
    if not m:
        return None
    kept = "".join(ch for ch in m.group(1) if ch.isalnum() or ch == "_").upper()
    return kept or None


def py_division(k):
    if k is None:
        return "no_division"
    p = k[:4].strip(" ")
    if not re.fullmatch(r"[0-9]+", p):
        return "no_division"
    return DIVISION_LABELS.get(int(p), "no_division")


@SETTINGS
@given(st.lists(st.one_of(st.none(), date_like), min_size=1, max_size=150))
def test_date_text_rules(spark, values):
    assert _apply(spark, values, normalize_date_text) == [py_normalize(v) for v in values]
    assert _apply(spark, values, parse_date_text) == [py_parse(v) for v in values]


@SETTINGS
@given(st.lists(keys, min_size=1, max_size=150))
def test_division_rule(spark, values):
    assert _apply(spark, values, decode_division) == [py_division(v) for v in values]
