"""Learn the sentiment of phrases from human ratings and score chat with them.

Words of a phrase can mean something else together ("not bad", "well played"). Runs of
two or three tokens that occur in enough rated messages take their valence from the
labels of these messages. In a text, a known phrase then counts as one lexicon token.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions import sentiment as snt
from murmur.functions import text as tx
from murmur.operators.ratings import majority_rated
from murmur.operators.scoring import add_sentiment_column, label_column
from murmur.sources import tables

LENGTHS = (3, 2)
LEAST_MESSAGES = 5


def _runs(tokens: Column, length: int) -> Column:
    """All ``length`` neighbouring tokens, joined by a blank."""
    run = lambda i: F.array_join(F.slice(tokens, i + 1, length), " ")
    runs = F.transform(F.sequence(F.lit(0), F.size(tokens) - length), run)
    return F.when(F.size(tokens) >= length, runs).otherwise(F.array().cast("array<string>"))


def learn_phrases(rated: DataFrame, least_messages: int = LEAST_MESSAGES) -> DataFrame:
    """phrase, messages and valence of each phrase found in at least ``least_messages``
    of ``rated`` (message, majority). The valence is a whole number from -4 (all
    messages are negative) to 4, halves rounded away from zero."""
    texts = rated.select("majority", tx.lower_tokens(F.col("message")).alias("tokens"))
    runs = F.array_distinct(F.concat(*[_runs(F.col("tokens"), n) for n in LENGTHS]))
    side = F.when(F.col("majority") == "positive", 1).when(F.col("majority") == "negative", -1).otherwise(0)
    found = texts.select(F.explode(runs).alias("phrase"), side.alias("side")).groupBy("phrase")
    counted = found.agg(F.count(F.lit(1)).alias("messages"), F.sum("side").alias("_sides"))
    valence = F.round(4 * F.col("_sides") / F.col("messages"))
    return counted.where(F.col("messages") >= least_messages).select("phrase", "messages", valence.alias("valence"))


class PhraseScorer(snt.RuleScorer):
    """The rule scorer, with ``phrases`` (text to valence) as lexicon tokens of their own.

    They are taken from left to right, the longest first. The words in them have no
    effect of their own, neither a valence nor as a modifier."""

    def __init__(self, valences: dict, roles: dict, phrases: dict, rules: snt.ScoringRules = snt.DEFAULT_RULES):
        super().__init__({**valences, **phrases}, {t: role for t, role in roles.items() if t not in phrases}, rules)
        self.phrases = frozenset(phrases)

    def tokens(self, text: str) -> list[str]:
        typed = super().tokens(text)
        lower = [t.lower() for t in typed]
        out, at = [], 0
        while at < len(typed):
            length = next((n for n in LENGTHS if " ".join(lower[at : at + n]) in self.phrases), 1)
            out.append(" ".join(typed[at : at + length]))
            at += length
        return out


@dataclass(frozen=True)
class PhraseScores:
    """Chat with both scores, and how often the label from either equals the human one
    on held-out messages."""

    scores: DataFrame
    held_out: int
    agreement: float | None
    word_agreement: float | None


def phrase_sentiment_job(raw: DataFrame, rated: DataFrame, lexicon: DataFrame, modifiers: DataFrame, phrases_path: str) -> PhraseScores:
    """Learn phrases from the rated messages whose length isn't divisible by 5, write
    them to ``phrases_path``, and score every row of ``raw`` from single words
    (sentiment_score) and with phrases (phrase_score).

    The phrases go to every scoring task. They number less than the words that people
    have rated, so they stay small however much chat there is."""
    known = majority_rated(rated).select("message", "majority")
    held_out = F.length("message") % 5 == 0
    tables.parquet_write(learn_phrases(known.where(~held_out)), phrases_path)
    phrases = {r.phrase: r.valence for r in tables.parquet_scan(raw.sparkSession, phrases_path).collect()}
    valences, roles = snt.collect_lookup(snt.lookup_table(lexicon, modifiers))

    def scored(df: DataFrame) -> DataFrame:
        words = add_sentiment_column(df, scorer=snt.RuleScorer(valences, roles))
        return add_sentiment_column(words, scorer=PhraseScorer(valences, roles, phrases), out_col="phrase_score")

    equal = lambda score: F.avg((label_column(F.col(score)) == F.col("majority")).cast("int"))
    figures = scored(known.where(held_out)).agg(F.count(F.lit(1)), equal("phrase_score"), equal("sentiment_score")).first()
    return PhraseScores(scored(raw.select("channel", "message", "timestamp")), *figures)
