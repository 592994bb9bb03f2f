"""The sentiment rules: worked examples, properties, and agreement of the
JVM plan, the Python scorer and the per-row column."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmur.functions import sentiment as snt
from murmur.functions import text as tx
from murmur.operators import scoring

# Worked examples of the rules with the test lists.
GOLDEN = [
    ("good", 0.4588), ("bad", -0.5423), (":)", 0.3612), ("very good", 0.5095), ("very bad", -0.5849),
    ("very much good", 0.5070), ("slightly good", 0.4033), ("not good", -0.3570), ("not very good", -0.4013),
    ("that was GOOD", 0.5766), ("GOOD", 0.4588), ("good!", 0.5093), ("good!!!!!", 0.6331), ("good??", 0.5204),
    ("good but bad", -0.5789), ("long!", 0.0), ("", 0.0), (None, None),
]

VALENCES = {"good": 2.0, "great": 3.0, "fun": 2.25, "love": 3.25, ":)": 1.5, "bad": -2.5, "boring": -1.25, "awful": -3.0}
ROLES = {"very": "booster", "slightly": "dampener", "not": "negator", "never": "negator", "but": "contrast"}

# Odd texts: every kind of white space, outer punctuation, emoticons, capitals.
ODD_TEXTS = [
    "  good  bad  ", "good great", "GOOD bad", "GOOD BAD", "!!!good!!!", "ok!", ":) :) :)", "<3",
    "not\tvery\ngood", "good but but bad", "but good", "good but", "?? good ????", "never slightly awful",
    "​good", "Good", "gOOD job", "café good", "good　awful", "a b c not good", "bad!?!?!?",
]


def _rule_scorer():
    return snt.RuleScorer(VALENCES, ROLES)


@pytest.mark.parametrize("text,expected", GOLDEN)
def test_python_scorer_worked_examples(text, expected):
    got = _rule_scorer()(text)
    if expected is None:
        assert got is None
    else:
        assert abs(got - expected) <= 1e-4


def test_jvm_plan_and_udf_column_worked_examples(spark, fixture_lists):
    lex, mods = fixture_lists
    df = spark.createDataFrame(GOLDEN, "message string, expected double")
    distinct = {r.message: r.sentiment_score for r in scoring.sentiment_score(df, lex, mods).collect()}
    rows = scoring.add_sentiment_column(df, lex, mods).collect()
    assert len(rows) == len(GOLDEN)
    for r in rows:
        if r.expected is None:
            assert r.sentiment_score is None and r.message not in distinct
        else:
            assert abs(r.sentiment_score - r.expected) <= 1e-4
            assert abs(distinct[r.message] - r.expected) <= 1e-4


def test_implementations_agree_on_odd_texts(spark, fixture_lists):
    lex, mods = fixture_lists
    df = spark.createDataFrame([(t,) for t in ODD_TEXTS], "message string")
    jvm = {r.message: r.sentiment_score for r in scoring.sentiment_score(df, lex, mods).collect()}
    col = {r.message: r.sentiment_score for r in scoring.add_sentiment_column(df, lex, mods).collect()}
    py = _rule_scorer()
    for t in ODD_TEXTS:
        assert abs(jvm[t] - col[t]) <= 1e-6, t
        assert abs(py(t) - jvm[t]) <= 1e-4, t


def test_join_method_equals_udf_method_on_real_rows(spark, odd_dir):
    from murmur import catalog

    raw = catalog.raw(spark, odd_dir)
    lex, mods = catalog.lists(spark, odd_dir)
    def key(r):
        return (r.message is None, r.message or "", -2.0 if r.sentiment_score is None else r.sentiment_score)

    a = scoring.add_sentiment_column(raw, lex, mods)
    by_udf = sorted(((r.message, r.sentiment_score) for r in a.collect()), key=lambda p: key(_Row(*p)))
    b = scoring.add_sentiment_column(raw, lex, mods, method="join")
    by_join = sorted(((r.message, r.sentiment_score) for r in b.collect()), key=lambda p: key(_Row(*p)))
    assert len(by_udf) == len(by_join) == raw.count()
    for (m1, s1), (m2, s2) in zip(by_udf, by_join):
        assert m1 == m2
        assert (s1 is None and s2 is None) or abs(s1 - s2) <= 1e-6


class _Row:
    def __init__(self, message, sentiment_score):
        self.message = message
        self.sentiment_score = sentiment_score


def test_scorer_errors_give_null_not_failure(spark):
    def fragile(text):
        if "boom" in text:
            raise ValueError("made-up failure for the test")
        return 0.5

    df = spark.createDataFrame([("fine",), ("boom",), (None,)], "message string")
    out = {r.message: r.sentiment_score for r in scoring.add_sentiment_column(df, scorer=fragile).collect()}
    assert out == {"fine": 0.5, "boom": None, None: None}


def test_labels_follow_threshold(spark):
    df = spark.createDataFrame([(0.05,), (0.0499,), (-0.05,), (-0.0499,), (None,)], "sentiment_score float")
    labels = [r.label for r in scoring.sentiment_labels(df).collect()]
    assert labels == ["positive", "neutral", "negative", "neutral", None]


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("goodbadverynotbut !?:)GOD \t\n ")), max_size=60))
def test_scores_stay_in_range(text):
    s = _rule_scorer()(text)
    assert -1.0 <= s <= 1.0
    assert not math.isnan(s)


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=40))
def test_python_tokens_never_empty_and_never_hold_white_space(text):
    for t in tx.py_tokens(text):
        assert t
        assert not any(ord(ch) in tx.WHITE_SPACE_CODE_POINTS for ch in t)


def test_round_half_up_matches_spark_rounding(spark):
    values = [0.03125, 0.00005, -0.00005, 0.12345, 2.5e-5, 0.99995]
    got = spark.createDataFrame([(v,) for v in values], "v double").select(F.round("v", 4).alias("r")).collect()
    assert [r.r for r in got] == [snt.round_half_up(v, 4) for v in values]
