"""Human sentiment ratings: majority labels, rater agreement and how the
lexicon scorer compares with people.

A rated message is a distinct ``(channel, message)`` pair. Labels are
normalised (trimmed, lower case); only 'positive', 'neutral' and 'negative'
count as votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.operators.scoring import LABELS, label_column

KEY = ["channel", "message"]


def normalized_label(col="label") -> F.Column:
    lab = F.lower(F.trim(F.col(col)))
    return F.when(lab.isin(*LABELS), lab)


def rater_majority_label(rated: DataFrame) -> DataFrame:
    """Per rated message: rows, valid votes, the label with strictly more votes
    than each other label (null on a tie or without votes) and its vote share."""
    votes = rated.withColumn("_lab", normalized_label())
    counts = votes.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("_lab").alias("votes"),
        *[F.sum((F.col("_lab") == lab).cast("int")).cast("long").alias(f"_{lab}") for lab in LABELS],
    )
    p, u, n = (F.coalesce(F.col(f"_{lab}"), F.lit(0)) for lab in LABELS)
    majority = (
        F.when((p > u) & (p > n), F.lit("positive"))
        .when((u > p) & (u > n), F.lit("neutral"))
        .when((n > p) & (n > u), F.lit("negative"))
    )
    top = F.greatest(p, u, n)
    return counts.select(
        *KEY,
        "ratings",
        "votes",
        majority.alias("majority"),
        F.when(majority.isNotNull(), top / F.col("votes")).alias("agreement"),
    )


def rater_agreement(rated: DataFrame) -> DataFrame:
    """Per rater: rows, valid labels, pairs with valid ratings of the same
    message by other raters, agreeing pairs and the agreement rate.

    Pairs are counted, not enumerated: for a rating with label ``l`` of message
    ``m`` by rater ``a``, its pairs are the valid votes on ``m`` minus ``a``'s
    own, and its agreements the votes for ``l`` on ``m`` minus ``a``'s own."""
    votes = rated.withColumn("_lab", normalized_label())
    valid = votes.where(F.col("_lab").isNotNull())
    per_msg = valid.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_m_all"))
    per_msg_label = valid.groupBy(*KEY, "_lab").agg(F.count(F.lit(1)).alias("_m_lab"))
    per_rater_msg = valid.groupBy(*KEY, "rater_id").agg(F.count(F.lit(1)).alias("_r_all"))
    per_rater_msg_label = valid.groupBy(*KEY, "rater_id", "_lab").agg(F.count(F.lit(1)).alias("_r_lab"))
    scored = (
        per_rater_msg_label.join(per_msg, KEY)
        .join(per_msg_label, [*KEY, "_lab"])
        .join(per_rater_msg, [*KEY, "rater_id"])
        .select(
            "rater_id",
            (F.col("_r_lab") * (F.col("_m_all") - F.col("_r_all"))).alias("pairs"),
            (F.col("_r_lab") * (F.col("_m_lab") - F.col("_r_lab"))).alias("agreements"),
        )
        .groupBy("rater_id")
        .agg(F.sum("pairs").cast("long").alias("pairs"), F.sum("agreements").cast("long").alias("agreements"))
    )
    base = votes.groupBy("rater_id").agg(F.count(F.lit(1)).alias("ratings"), F.count("_lab").alias("valid"))
    out = base.join(scored, "rater_id", "left")
    pairs = F.coalesce(F.col("pairs"), F.lit(0)).cast("long")
    agreements = F.coalesce(F.col("agreements"), F.lit(0)).cast("long")
    return out.select(
        "rater_id",
        "ratings",
        "valid",
        pairs.alias("pairs"),
        agreements.alias("agreements"),
        F.when(pairs > 0, agreements / pairs).alias("rate"),
    )


def majority_rated(rated: DataFrame) -> DataFrame:
    """Rated messages that have a majority label."""
    return rater_majority_label(rated).where(F.col("majority").isNotNull())


def scorer_label_agreement(rated: DataFrame, scores: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Confusion matrix of human majority label against the scorer's label.
    ``scores`` maps ``message`` to ``sentiment_score`` (one row per text)."""
    labelled = majority_rated(rated).join(scores, "message", "left")
    return (
        labelled.select(F.col("majority").alias("human"), label_column(F.col("sentiment_score"), threshold).alias("predicted"))
        .groupBy("human", "predicted")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def lexicon_calibration(rated: DataFrame, lexicon: DataFrame, min_messages: int = 30) -> DataFrame:
    """Per lexicon token found in at least ``min_messages`` majority-labelled
    messages: the messages by majority label, the current valence and a
    proposed one, ``4 * (pos - neg) / messages``."""
    msgs = majority_rated(rated).select(
        "majority", F.explode(F.array_distinct(tx.lower_tokens(F.col("message")))).alias("token")
    )
    lex = lexicon.select(F.lower("token").alias("token"), F.col("valence").alias("old_valence"))
    per_token = msgs.join(lex, "token").groupBy("token", "old_valence").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.sum((F.col("majority") == lab).cast("int")).cast("long").alias(a) for lab, a in zip(LABELS, ["pos", "neu", "neg"])],
    )
    return per_token.where(F.col("messages") >= min_messages).select(
        "token",
        "messages",
        "pos",
        "neu",
        "neg",
        "old_valence",
        (F.lit(4.0) * (F.col("pos") - F.col("neg")) / F.col("messages")).alias("new_valence"),
    )
