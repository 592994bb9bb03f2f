"""Sentiment summaries over scored messages.

Inputs are message rows with a ``sentiment_score`` column, as produced by
:func:`murmur.operators.scoring.add_sentiment_column`. Rollups aggregate per
channel and hour first; trends, extremes and moving averages then work on
those hourly or daily aggregates, which are bounded by the calendar rather
than by chat volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions import timebuckets as tb
from murmur.operators.scoring import DEFAULT_THRESHOLD


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def channel_hourly_sentiment(scored: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per channel and UTC hour: rows, scored rows, mean score and the
    positive / negative / neutral split at ``threshold``."""
    s = F.col("sentiment_score")
    return (
        scored.where(F.col("channel").isNotNull())
        .groupBy("channel", tb.hour_start(F.col("timestamp")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(s).alias("scored"),
            F.avg(s.cast("double")).alias("avg_score"),
            _count_if(s >= threshold).alias("positive"),
            _count_if(s <= -threshold).alias("negative"),
            _count_if((s > -threshold) & (s < threshold)).alias("neutral"),
        )
    )


def hourly_volume(scored: DataFrame) -> DataFrame:
    """Per UTC hour over all channels: rows, rows without a channel, distinct
    channels and mean score."""
    per_channel = scored.groupBy(tb.hour_start(F.col("timestamp")).alias("hour"), "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("sentiment_score").cast("double")).alias("s"),
        F.count("sentiment_score").alias("k"),
    )
    return per_channel.groupBy("hour").agg(
        F.sum("n").cast("long").alias("messages"),
        F.sum(F.when(F.col("channel").isNull(), F.col("n")).otherwise(0)).cast("long").alias("unparsed"),
        F.count("channel").alias("channels"),
        (F.sum("s") / F.sum("k")).alias("avg_score"),
    )


def sentiment_moving_average(scored: DataFrame, span_hours: int = 3) -> DataFrame:
    """Per channel and active UTC hour: the hour's mean score and the mean of
    all scores of the trailing ``span_hours`` calendar hours (every message
    weighted equally; empty hours add nothing)."""
    hourly = (
        scored.where(F.col("channel").isNotNull())
        .groupBy("channel", tb.hour_start(F.col("timestamp")).alias("hour"))
        .agg(F.sum(F.col("sentiment_score").cast("double")).alias("s"), F.count("sentiment_score").alias("k"))
    )
    trailing = (
        Window.partitionBy("channel")
        .orderBy(F.unix_seconds("hour"))
        .rangeBetween(-(span_hours - 1) * 3600, 0)
    )
    out = hourly.withColumn("_ws", F.sum("s").over(trailing)).withColumn("window_scored", F.sum("k").over(trailing))
    return out.select(
        "channel",
        "hour",
        F.when(F.col("k") > 0, F.col("s") / F.col("k")).alias("avg_score"),
        F.when(F.col("window_scored") > 0, F.col("_ws") / F.col("window_scored")).alias("moving_avg"),
        F.col("window_scored").cast("long").alias("window_scored"),
    )


def channel_hour_extremes(hourly: DataFrame, min_scored: int = 20) -> DataFrame:
    """From :func:`channel_hourly_sentiment`: per channel, the hours with the
    highest and lowest mean score among hours with at least ``min_scored``
    scores; ties go to the earliest hour."""
    q = hourly.where(F.col("scored") >= min_scored)
    t = F.unix_micros("hour")
    return q.groupBy("channel").agg(
        F.max_by("hour", F.struct(F.col("avg_score"), (-t).alias("t"))).alias("best_hour"),
        F.max("avg_score").alias("best_avg"),
        F.min_by("hour", F.struct(F.col("avg_score"), t.alias("t"))).alias("worst_hour"),
        F.min("avg_score").alias("worst_avg"),
        F.count(F.lit(1)).alias("hours"),
    )


def channel_sentiment_trend(
    scored: DataFrame, origin: dt.date = dt.date(2024, 5, 1), min_scores: int = 10, min_days: int = 5
) -> DataFrame:
    """Per channel, the least-squares line of daily mean score against the day
    number since ``origin``, over days with at least ``min_scores`` scores, for
    channels with at least ``min_days`` such days."""
    daily = (
        scored.where(F.col("channel").isNotNull())
        .groupBy("channel", tb.utc_date(F.col("timestamp")).alias("day"))
        .agg(F.avg(F.col("sentiment_score").cast("double")).alias("y"), F.count("sentiment_score").alias("k"))
        .where(F.col("k") >= min_scores)
        .withColumn("x", F.datediff(F.col("day"), F.lit(origin)).cast("double"))
    )
    return (
        daily.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
        )
        .where(F.col("days") >= min_days)
    )


def approx_score_quantiles(scored: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per channel, approximate 10th, 50th and 90th percentile scores (rank
    error about ``1/accuracy`` of the channel's scores) and the exact count."""
    s = F.col("sentiment_score").cast("double")
    q = (
        scored.where(F.col("channel").isNotNull() & F.col("sentiment_score").isNotNull())
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("scored"), F.percentile_approx(s, [0.1, 0.5, 0.9], accuracy).alias("_q"))
    )
    return q.select("channel", "scored", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p10", "p50", "p90"])])
