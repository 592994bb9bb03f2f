"""Chat activity over the landed table: volumes, ranks, spans, bursts and
sessions.

Counts are computed per small key first (channel and hour, channel and
minute) with map-side partial aggregation, and only those aggregates are
regrouped, ranked or windowed. A busy channel therefore never sends its raw
rows to a single task; what reaches a per-channel window is at most one row
per hour of the period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.functions import timebuckets as tb
from murmur.operators.records import normalize_channel, watched_channels


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def _with_channel(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("channel").isNotNull())


def hourly_counts(raw: DataFrame) -> DataFrame:
    """``channel, hour, messages`` for every channel and UTC hour with rows."""
    return (
        _with_channel(raw)
        .groupBy("channel", tb.hour_start(F.col("timestamp")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def channel_daily_volume(raw: DataFrame) -> DataFrame:
    """Per channel and UTC day: rows, distinct texts, missing and empty
    messages, and characters (code points)."""
    per_text = (
        _with_channel(raw)
        .groupBy("channel", tb.utc_date(F.col("timestamp")).alias("day"), "message")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_text.groupBy("channel", "day").agg(
        F.sum("n").cast("long").alias("messages"),
        F.count("message").alias("distinct_messages"),
        F.sum(F.when(F.col("message").isNull(), F.col("n")).otherwise(0)).cast("long").alias("missing"),
        F.sum(F.when(F.col("message") == "", F.col("n")).otherwise(0)).cast("long").alias("empty"),
        F.sum(F.coalesce(F.char_length("message"), F.lit(0)) * F.col("n")).cast("long").alias("chars"),
    )


def top_channels_by_volume(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` channels with most rows (ties by name), with rank and share of
    all rows that have a channel."""
    per_channel = _with_channel(raw).groupBy("channel").agg(F.count(F.lit(1)).alias("messages"))
    total = _with_channel(raw).agg(F.count(F.lit(1))).scalar()
    top = per_channel.orderBy(F.col("messages").desc(), F.col("channel").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("channel").asc())).alias("rank"),
        "channel",
        "messages",
        (F.col("messages") / total).alias("share"),
    )


def channel_daily_rank(raw: DataFrame, n: int = 10) -> DataFrame:
    """Per UTC day, channels whose rank (1 + channels with more rows that day)
    is at most ``n``; ties may give more than ``n`` rows."""
    daily = (
        _with_channel(raw)
        .groupBy(tb.utc_date(F.col("timestamp")).alias("day"), "channel")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    ranked = daily.withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.col("messages").desc())))
    return ranked.where(F.col("rank") <= n)


def channel_first_last_seen(raw: DataFrame) -> DataFrame:
    """Per channel: first and last message time, active hours and days, rows."""
    hourly = (
        _with_channel(raw)
        .groupBy("channel", tb.hour_start(F.col("timestamp")).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("timestamp").alias("t0"),
            F.max("timestamp").alias("t1"),
        )
    )
    return hourly.groupBy("channel").agg(
        F.min("t0").alias("first_seen"),
        F.max("t1").alias("last_seen"),
        F.count(F.lit(1)).alias("active_hours"),
        F.count_distinct(tb.utc_date(F.col("hour"))).alias("active_days"),
        F.sum("n").cast("long").alias("messages"),
    )


def hour_over_hour_change(raw: DataFrame) -> DataFrame:
    """Per channel and active UTC hour: rows, rows of the calendar hour before
    (0 if none), their difference and ratio."""
    hourly = hourly_counts(raw)
    prev_hour = F.lag("hour").over(Window.partitionBy("channel").orderBy("hour"))
    prev_count = F.lag("messages").over(Window.partitionBy("channel").orderBy("hour"))
    adjacent = (F.unix_micros("hour") - F.unix_micros(prev_hour)) == F.lit(tb.HOUR_US)
    out = hourly.withColumn("prev_messages", F.when(adjacent, prev_count).otherwise(F.lit(0)).cast("long"))
    return out.select(
        "channel",
        "hour",
        "messages",
        "prev_messages",
        (F.col("messages") - F.col("prev_messages")).alias("change"),
        F.when(F.col("prev_messages") > 0, F.col("messages") / F.col("prev_messages")).alias("ratio"),
    )


def watchlist_coverage(watchlist: DataFrame, raw: DataFrame) -> DataFrame:
    """Every normalised watchlist entry with its entries, rows, first and last
    message time, and whether it stayed silent."""
    entries = (
        watchlist.select(normalize_channel(F.col("channel")).alias("channel"))
        .where(F.col("channel").isNotNull() & (F.col("channel") != ""))
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("entries"))
    )
    watched = watched_channels(watchlist)
    activity = (
        raw.join(watched, "channel", "left_semi")
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    )
    out = entries.join(activity, "channel", "left")
    messages = F.coalesce(F.col("messages"), F.lit(0)).cast("long")
    return out.select("channel", "entries", messages.alias("messages"), "first_seen", "last_seen", (messages == 0).alias("silent"))


def message_length_profile(raw: DataFrame) -> DataFrame:
    """Per UTC day of non-null messages: count, mean, median and maximum length
    in code points, and blank messages. The median comes from the day's exact
    length histogram, which has at most one row per distinct length."""
    hist = (
        raw.where(F.col("message").isNotNull())
        .groupBy(
            tb.utc_date(F.col("timestamp")).alias("day"),
            F.char_length("message").alias("len"),
        )
        .agg(F.count(F.lit(1)).alias("n"), _count_if(tx.is_blank(F.col("message"))).alias("blank"))
    )
    w_day = Window.partitionBy("day")
    cum = hist.withColumn("_cum", F.sum("n").over(w_day.orderBy("len"))).withColumn(
        "_total", F.sum("n").over(w_day)
    )
    return cum.groupBy("day").agg(
        F.sum("n").cast("long").alias("messages"),
        (F.sum(F.col("len") * F.col("n")) / F.sum("n")).alias("avg_chars"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), F.col("len"))).cast("int").alias("median_chars"),
        F.max("len").cast("int").alias("max_chars"),
        F.sum("blank").cast("long").alias("blank"),
    )


def volume_anomaly_detection(raw: DataFrame, min_hours: int = 48, sigmas: float = 4.0) -> DataFrame:
    """Active hours whose count is at least ``sigmas`` population standard
    deviations above the channel's mean hourly count, where silent hours between
    its first and last active hour count as 0. Channels spanning fewer than
    ``min_hours`` hours are skipped. Silent hours never need to be generated:
    they add nothing to the sums, only to the span."""
    hourly = hourly_counts(raw)
    stats = hourly.groupBy("channel").agg(
        F.sum("messages").alias("_s"),
        F.sum(F.col("messages").cast("double") * F.col("messages")).alias("_ss"),
        ((F.unix_micros(F.max("hour")) - F.unix_micros(F.min("hour"))) / F.lit(tb.HOUR_US) + 1).alias("_n"),
    ).where(F.col("_n") >= min_hours)
    stats = stats.select(
        "channel",
        (F.col("_s") / F.col("_n")).alias("mean"),
        F.sqrt(F.greatest(F.col("_ss") / F.col("_n") - (F.col("_s") / F.col("_n")) ** 2, F.lit(0.0))).alias("sd"),
    )
    out = hourly.join(stats, "channel")
    return out.where(
        (F.col("messages") >= F.col("mean") + F.lit(sigmas) * F.col("sd")) & (F.col("messages") > 0)
    ).select(
        "channel",
        "hour",
        "messages",
        "mean",
        "sd",
        F.when(F.col("sd") > 0, (F.col("messages") - F.col("mean")) / F.col("sd")).alias("z"),
    )


def spam_burst_detection(raw: DataFrame, factor: float = 10.0, floor: int = 30) -> DataFrame:
    """Minutes in which a channel's rows reach ``factor`` times its mean rows
    per active minute and at least ``floor``, with that minute's most frequent
    message (ties by smallest text)."""
    rows = _with_channel(raw).withColumn("minute", tb.minute_start(F.col("timestamp")))
    per_minute = rows.groupBy("channel", "minute").agg(F.count(F.lit(1)).alias("messages"))
    base = per_minute.groupBy("channel").agg((F.sum("messages") / F.count(F.lit(1))).alias("base"))
    bursts = per_minute.join(base, "channel").where(
        (F.col("messages") >= F.lit(factor) * F.col("base")) & (F.col("messages") >= floor)
    )
    texts = (
        rows.where(F.col("message").isNotNull())
        .join(bursts.select("channel", "minute"), ["channel", "minute"], "left_semi")
        .groupBy("channel", "minute", "message")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("channel", "minute")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("message").alias("message"))).alias("_top"))
    )
    return bursts.join(texts, ["channel", "minute"], "left").select(
        "channel", "minute", "messages", "base", F.col("_top.message").alias("top_message")
    )


def chat_sessions(raw: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each channel's rows into sessions: a new session starts when the
    time since the channel's previous row exceeds the gap (exactly the gap
    stays in the session). One row per session with its first and last time
    and its rows.

    Rows of one minute always share a session, so each channel is first summed
    up by minute. What is left to order has a row per active minute, however
    busy the channel is. ``gap_minutes`` is at least 1."""
    minutes = (
        _with_channel(raw)
        .groupBy("channel", tb.minute_start(F.col("timestamp")).alias("_minute"))
        .agg(F.min("timestamp").alias("_from"), F.max("timestamp").alias("_to"), F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("channel").orderBy("_minute")
    silence = F.unix_micros("_from") - F.unix_micros(F.lag("_to").over(w))
    starts = minutes.withColumn("_new", F.coalesce(silence > gap_minutes * tb.MINUTE_US, F.lit(True)).cast("long"))
    return (
        starts.withColumn("_session", F.sum("_new").over(w))
        .groupBy("channel", "_session")
        .agg(F.min("_from").alias("session_start"), F.max("_to").alias("session_end"), F.sum("_n").alias("messages"))
        .drop("_session")
    )
