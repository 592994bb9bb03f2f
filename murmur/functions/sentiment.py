"""Lexicon-and-rule sentiment scoring.

The score of a text follows the published lexicon-and-rules method for
social-media text (Hutto and Gilbert, ICWSM 2014): lexicon valences in
[-4, 4], adjusted for capitals, degree modifiers and negation within three
tokens, a contrastive conjunction, and ``!``/``?`` emphasis, then normalised
to [-1, 1]:

1. Null text gives null. Tokens follow :mod:`murmur.functions.text`; they are
   looked up in lower case. A lexicon token starts at its valence ``v``.
2. A token in capitals, in a text where some token is not, adds
   ``caps_boost * sign(v)``.
3. The tokens 1, 2 and 3 places back, in that order, with weights
   ``window_weights``: a booster adds ``booster * w * sign(v)`` to the current
   ``v``, a dampener subtracts it, a negator multiplies ``v`` by ``negation``.
4. Tokens before the first contrast token count ``before_contrast`` times,
   tokens after it ``after_contrast`` times.
5. ``S`` is the sum, rounded to 9 places so that summation order cannot change
   the sign of a zero. Emphasis adds ``sign(S) * e`` where ``e`` is
   ``exclamation`` per ``!`` (at most ``max_exclamations``) plus ``question``
   per ``?`` when there are two or three, or ``question_cap`` for more.
6. The score is ``S / sqrt(S*S + alpha)`` rounded half up to 4 places, as a
   32-bit float; a text without lexicon tokens scores 0.

Two implementations share these rules: :func:`score_texts` is a JVM-only plan
(tokens joined to the lists, their neighbours' roles taken with ``lag``, summed
back per text) and
:class:`RuleScorer` is plain Python for Arrow-batched UDFs and streams.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions import text as tx

BOOSTER = "booster"
DAMPENER = "dampener"
NEGATOR = "negator"
CONTRAST = "contrast"
MODIFIER_ROLES = (BOOSTER, DAMPENER, NEGATOR, CONTRAST)


@dataclass(frozen=True)
class ScoringRules:
    """Constants of the scoring method, as commonly published for it."""

    caps_boost: float = 0.733
    booster: float = 0.293
    negation: float = -0.74
    window_weights: tuple = (1.0, 0.95, 0.9)
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclamation: float = 0.292
    max_exclamations: int = 4
    question: float = 0.18
    question_cap: float = 0.96
    alpha: float = 15.0


DEFAULT_RULES = ScoringRules()


# --------------------------------------------------------------------------
# Lookup table
# --------------------------------------------------------------------------


def lookup_table(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """One row per lower-cased token: its valence (lexicon) and role
    (modifiers). Repeated lexicon tokens take their mean valence."""
    lex = lexicon.select(
        F.lower("token").alias("token"),
        F.col("valence").cast("double").alias("valence"),
        F.lit(None).cast("string").alias("role"),
    )
    mods = modifiers.select(
        F.lower("token").alias("token"),
        F.lit(None).cast("double").alias("valence"),
        F.lower(F.trim("role")).alias("role"),
    ).where(F.col("role").isin(*MODIFIER_ROLES))
    return (
        lex.unionByName(mods)
        .where(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.avg("valence").alias("valence"), F.max("role").alias("role"))
    )


def collect_lookup(lookup: DataFrame):
    """The lookup table as two dicts. Hand-rated lists are small next to memory."""
    rows = lookup.collect()
    valences = {r["token"]: r["valence"] for r in rows if r["valence"] is not None}
    roles = {r["token"]: r["role"] for r in rows if r["role"] is not None}
    return valences, roles


# --------------------------------------------------------------------------
# Python scorer
# --------------------------------------------------------------------------


def round_half_up(x: float, places: int) -> float:
    """Round the shortest decimal form of ``x`` half up, as Spark's round does."""
    q = Decimal(1).scaleb(-places)
    return float(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP))


def _sign(x: float) -> float:
    return (x > 0) - (x < 0)


class RuleScorer:
    """Callable ``str -> float`` implementing the module's rules in Python."""

    def __init__(self, valences: dict, roles: dict, rules: ScoringRules = DEFAULT_RULES):
        self.valences = valences
        self.roles = roles
        self.rules = rules

    def tokens(self, text: str) -> list[str]:
        """What counts as one token of ``text``, as typed."""
        return tx.py_tokens(text)

    def __call__(self, text):
        if text is None:
            return None
        r = self.rules
        toks = self.tokens(text)
        if not toks:
            return 0.0
        lows = [t.lower() for t in toks]
        caps = [tx.py_is_all_caps(t) for t in toks]
        mixed = not all(caps)
        roles = [self.roles.get(t) for t in lows]
        contrast_at = next((i for i, role in enumerate(roles) if role == CONTRAST), None)
        total = 0.0
        found = False
        for i, low in enumerate(lows):
            v = self.valences.get(low)
            if v is None:
                continue
            found = True
            if caps[i] and mixed:
                v += r.caps_boost * _sign(v)
            for k, w in enumerate(r.window_weights, start=1):
                if i - k < 0:
                    break
                role = roles[i - k]
                if role == BOOSTER:
                    v += r.booster * w * _sign(v)
                elif role == DAMPENER:
                    v -= r.booster * w * _sign(v)
                elif role == NEGATOR:
                    v *= r.negation
            if contrast_at is not None:
                if i < contrast_at:
                    v *= r.before_contrast
                elif i > contrast_at:
                    v *= r.after_contrast
            total += v
        if not found:
            return 0.0
        s = round_half_up(total, 9)
        s += _sign(s) * self._emphasis(text)
        return round_half_up(s / math.sqrt(s * s + r.alpha), 4)

    def _emphasis(self, text: str) -> float:
        r = self.rules
        bangs = min(text.count("!"), r.max_exclamations)
        qs = text.count("?")
        if qs > 3:
            q = r.question_cap
        elif qs >= 2:
            q = qs * r.question
        else:
            q = 0.0
        return bangs * r.exclamation + q


# --------------------------------------------------------------------------
# JVM scorer
# --------------------------------------------------------------------------


def _emphasis_col(text: Column, r: ScoringRules) -> Column:
    bangs = F.least(tx.count_char(text, "!"), F.lit(r.max_exclamations))
    qs = tx.count_char(text, "?")
    q = F.when(qs > 3, F.lit(r.question_cap)).when(qs >= 2, qs * F.lit(r.question)).otherwise(F.lit(0.0))
    return bangs * F.lit(r.exclamation) + q


def final_score(raw_sum: Column, text: Column, r: ScoringRules = DEFAULT_RULES) -> Column:
    """Steps 5 and 6 of the rules from the summed token valences."""
    s0 = F.round(raw_sum, 9)
    s = s0 + F.signum(s0) * _emphasis_col(text, r)
    return F.round(s / F.sqrt(s * s + F.lit(r.alpha)), 4)


def _adjust(v: Column, role: Column, w: float, r: ScoringRules) -> Column:
    shift = F.when(role == BOOSTER, F.lit(r.booster * w)).when(role == DAMPENER, F.lit(-r.booster * w))
    return F.when(role == NEGATOR, v * F.lit(r.negation)).otherwise(v + F.signum(v) * F.coalesce(shift, F.lit(0.0)))


def score_texts(texts: DataFrame, lookup: DataFrame, rules: ScoringRules = DEFAULT_RULES, text_col: str = "message") -> DataFrame:
    """Score each distinct non-null text of ``texts[text_col]``.

    Returns ``(text_col, sentiment_score FLOAT)``, one row per distinct text.

    Tokens are joined to the lookup table, and a window over each text gives the
    roles of the tokens before. While the lookup table is small enough for Spark
    to broadcast, the only shuffle is the distinct: token rows stay partitioned
    by text through the join, the window and the regrouping.
    """
    r = rules
    distinct = texts.select(F.col(text_col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    toks = distinct.select("_text", F.posexplode_outer(tx.tokens(F.col("_text"))).alias("_pos", "_tok"))
    toks = toks.select("_text", "_pos", F.lower("_tok").alias("_low"), tx.is_all_caps(F.col("_tok")).alias("_caps"))
    joined = toks.join(lookup.select(F.col("token").alias("_low"), "valence", "role"), "_low", "left")

    by_text = Window.partitionBy("_text")
    ordered = by_text.orderBy("_pos")
    back = range(1, len(r.window_weights) + 1)
    around = joined.select(
        "_text",
        "_pos",
        "_caps",
        "valence",
        F.max(~F.col("_caps")).over(by_text).alias("_mixed"),
        F.min(F.when(F.col("role") == CONTRAST, F.col("_pos"))).over(by_text).alias("_contrast_at"),
        *[F.lag("role", k).over(ordered).alias(f"_r{k}") for k in back],
    )
    in_capitals = F.when(F.col("_caps") & F.col("_mixed"), F.signum("valence") * F.lit(r.caps_boost)).otherwise(F.lit(0.0))
    adjusted = around.withColumn("_v", F.col("valence") + in_capitals)
    for k, w in zip(back, r.window_weights):
        adjusted = adjusted.withColumn("_v", _adjust(F.col("_v"), F.col(f"_r{k}"), w, r))
    at = F.col("_contrast_at")
    factor = F.when(F.col("_pos") < at, F.lit(r.before_contrast)).when(F.col("_pos") > at, F.lit(r.after_contrast)).otherwise(F.lit(1.0))
    summed = adjusted.groupBy("_text").agg(F.sum(F.col("_v") * factor).alias("_sum"), F.count("_v").alias("_found"))
    score = F.when(F.col("_found") == 0, F.lit(0.0)).otherwise(final_score(F.col("_sum"), F.col("_text"), r))
    return summed.select(F.col("_text").alias(text_col), score.cast("float").alias("sentiment_score"))
