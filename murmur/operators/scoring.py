"""Adding sentiment scores and labels to message tables.

``sentiment_score`` scores each distinct text with the JVM plan of
:func:`murmur.functions.sentiment.score_texts`. ``add_sentiment_column``
scores every row through a pluggable ``str -> float`` scorer run in
Arrow-batched pandas UDFs: a narrow, shuffle-free step that works the same in
batch and streaming plans. With the default scorer both give equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from murmur.functions import sentiment as snt
from murmur.session import ship_package

DEFAULT_THRESHOLD = 0.05
LABELS = ("positive", "neutral", "negative")


def sentiment_score(
    messages: DataFrame, lexicon: DataFrame, modifiers: DataFrame, rules: snt.ScoringRules = snt.DEFAULT_RULES
) -> DataFrame:
    """One row per distinct non-null ``message``: ``message, sentiment_score``."""
    return snt.score_texts(messages, snt.lookup_table(lexicon, modifiers), rules)


def default_scorer(lexicon: DataFrame, modifiers: DataFrame, rules: snt.ScoringRules = snt.DEFAULT_RULES):
    """The rule scorer over the given lists."""
    valences, roles = snt.collect_lookup(snt.lookup_table(lexicon, modifiers))
    return snt.RuleScorer(valences, roles, rules)


def scorer_udf(scorer: Callable[[str], float]):
    """A float pandas UDF calling ``scorer`` on each non-null text. A scorer
    error gives a null score for that row instead of failing the task. Each
    distinct text of a batch is scored once, as chat repeats itself."""
    if not callable(scorer):
        raise ValueError("a scorer is required")

    def safe(text):
        if text is None:
            return None
        try:
            out = scorer(text)
        except Exception:
            return None
        return None if out is None else float(out)

    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)

    @pandas_udf("float")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map({text: safe(text) for text in texts.dropna().unique()}).astype("float64")

    return score


def add_sentiment_column(
    df: DataFrame,
    lexicon: DataFrame | None = None,
    modifiers: DataFrame | None = None,
    scorer: Callable[[str], float] | None = None,
    text_col: str = "message",
    out_col: str = "sentiment_score",
    method: str = "udf",
) -> DataFrame:
    """Append ``out_col`` (FLOAT) to every row of ``df``, rows and columns kept.

    ``scorer`` is any ``str -> float``; by default the rule scorer over
    ``lexicon`` and ``modifiers``. ``method="join"`` instead scores the
    distinct texts on the JVM and joins the scores back on the text.
    """
    if scorer is None and method == "udf":
        scorer = default_scorer(lexicon, modifiers)
    if scorer is None:
        if lexicon is None or modifiers is None:
            raise ValueError("a scorer or both lexicon and modifiers are required")
        scores = snt.score_texts(df, snt.lookup_table(lexicon, modifiers), text_col=text_col)
        return df.join(scores.withColumnRenamed("sentiment_score", out_col), text_col, "left").select(
            *df.columns, out_col
        )
    return df.withColumn(out_col, scorer_udf(scorer)(F.col(text_col)))


def label_column(score, threshold: float = DEFAULT_THRESHOLD):
    """'positive' at or above ``threshold``, 'negative' at or below its
    negation, else 'neutral'; null for a null score."""
    return (
        F.when(score.isNull(), F.lit(None).cast("string"))
        .when(score >= F.lit(threshold), F.lit("positive"))
        .when(score <= F.lit(-threshold), F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def sentiment_labels(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``label`` from ``sentiment_score``."""
    return scored.withColumn("label", label_column(F.col("sentiment_score"), threshold))


def preview(df: DataFrame, n: int = 20, show: bool = True) -> DataFrame:
    """``n`` rows of ``df`` in no defined order, printed untruncated."""
    head = df.limit(n)
    if show:
        head.show(n, truncate=False)
    return head
