"""Phrases learnt from ratings, against plain Python."""

import math
import random
import re

from murmur.functions import sentiment as snt
from murmur.operators import phrases
from murmur.session import scratch_path

WORDS = ["not", "BAD", "bad", "very", "good", "but", "game", "Game", "played"]


def _text(least, most):
    return " ".join(random.choices(WORDS, k=random.randint(least, most)))


def test_learnt_valences_equal_a_count_over_all_messages(spark):
    random.seed(3)
    rated = [(_text(0, 6), random.choice(["positive", "neutral", "negative"])) for _ in range(1500)]
    sides = {}
    for text, side in rated:
        tokens = text.lower().split()
        for phrase in {" ".join(tokens[i : i + n]) for n in (2, 3) for i in range(len(tokens) - n + 1)}:
            sides.setdefault(phrase, []).append({"positive": 1, "neutral": 0, "negative": -1}[side])
    away = lambda x: math.copysign(math.floor(abs(x) + 0.5), x)
    want = {(p, len(own), away(4 * sum(own) / len(own))) for p, own in sides.items() if len(own) >= 5}
    found = phrases.learn_phrases(spark.createDataFrame([*rated, (None, "positive")], "message string, majority string"))
    assert {tuple(r) for r in found.collect()} == want and {len(p.split()) for p, *_ in want} == {2, 3}


def test_a_phrase_counts_as_one_lexicon_token():
    random.seed(4)
    valences, roles = {"good": 2.0, "bad": -2.5}, {"not": "negator", "very": "booster", "but": "contrast"}
    learnt = {"not bad": 2.0, "bad game": -3.0, "not bad game": 1.0, "very good": 0.0, "but very": -1.0}
    scorer, words = phrases.PhraseScorer(valences, roles, learnt), snt.RuleScorer(valences, roles)
    as_words = snt.RuleScorer({**valences, **{p.replace(" ", "_"): v for p, v in learnt.items()}}, roles)
    either = "|".join(sorted(learnt, key=len, reverse=True))
    changed = 0
    for _ in range(2000):
        text = _text(0, 9) + random.choice(["", " !", " ??"])
        one_word = re.sub(rf"(?i)(?<!\S)({either})(?!\S)", lambda m: m[0].replace(" ", "_"), text)
        assert scorer(text) == as_words(one_word), text
        changed += scorer(text) != words(text)
        assert phrases.PhraseScorer(valences, roles, {})(text) == words(text)
    assert changed > 200 and scorer(None) is None


def test_the_job_scores_every_row_and_reports_agreement(spark, fixture_lists):
    # Made-up ratings: people find "not awful" good, which its words don't tell.
    texts = [f"not awful {'x' * i}" for i in range(1, 31)]
    rated = spark.createDataFrame([("a", t, "positive", i) for i, t in enumerate(texts)], "channel string, message string, label string, rater_id long")
    raw = spark.createDataFrame([("a", "so not awful", None), ("a", "so not awful", None), (None, "fun", None), ("b", None, None), ("b", "", None)], "channel string, message string, timestamp timestamp")
    path = scratch_path(spark, "phrases")
    out = phrases.phrase_sentiment_job(raw, rated, *fixture_lists, path)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("not awful", 24, 4.0)]
    assert (out.held_out, out.agreement) == (6, 1.0)
    found = out.scores.collect()
    assert len(found) == 5
    assert {(r.message, r.phrase_score is None) for r in found} == {("so not awful", False), ("fun", False), (None, True), ("", False)}
    assert all(r.phrase_score == r.sentiment_score for r in found if r.message != "so not awful")
    assert {round(r.phrase_score, 4) for r in found if r.message == "so not awful"} == {0.7184}
    none = phrases.phrase_sentiment_job(raw, rated.where("false"), *fixture_lists, scratch_path(spark, "phrases"))
    assert none.held_out == 0 and all(r.phrase_score == r.sentiment_score for r in none.scores.collect())
