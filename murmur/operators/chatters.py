"""Where chatters come back to and where they go next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import timebuckets as tb
from murmur.operators.ordered import previous_value


def _named(events: DataFrame) -> DataFrame:
    named = events.select(F.col("channel.name").alias("channel"), F.col("author.name").alias("chatter"), "sent_at", "message_id")
    return named.where("channel is not null and chatter is not null and sent_at is not null")


def chatter_retention(events: DataFrame) -> DataFrame:
    """Per channel, week in which chatters first wrote there (first_week, a Monday in
    UTC) and weeks since: those newcomers, how many of them wrote in that later week
    (chatters) and their share. Weeks in which none of them wrote have no row."""
    day = tb.utc_date(F.col("sent_at"))
    weeks = _named(events).select("channel", "chatter", F.date_sub(day, F.weekday(day)).alias("week")).distinct()
    seen = weeks.groupBy("channel", "chatter").agg(F.min("week").alias("first_week"), F.collect_set("week").alias("weeks"))
    later = seen.select("channel", "first_week", F.explode("weeks").alias("week"))
    counts = later.groupBy("channel", "first_week", (F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")).agg(F.count(F.lit(1)).alias("chatters"))
    newcomers = counts.where("weeks_later = 0").select("channel", "first_week", F.col("chatters").alias("newcomers"))
    joined = counts.join(newcomers, ["channel", "first_week"])
    return joined.select("channel", "first_week", "weeks_later", "newcomers", "chatters", (F.col("chatters") / F.col("newcomers")).alias("share"))


def audience_flow(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Per pair of channels, how often a chatter's next message after one in ``source``
    was in ``target``, at most ``gap`` later: moves, the chatters who made them, and the
    share of all moves out of the source.

    A chatter's messages are compared a day at a time, so a bot that writes everywhere
    doesn't fill one task."""
    order = F.struct("sent_at", "message_id")
    named = _named(events).select("channel", "chatter", order.alias("at"), F.struct("channel", "sent_at").alias("here"))
    day = F.floor(F.unix_seconds(F.col("at.sent_at")) / 86400)
    steps = previous_value(named, ["chatter"], "at", "here", day, "before")
    moved = (F.col("before.channel") != F.col("channel")) & (F.col("at.sent_at") <= F.col("before.sent_at") + F.expr(f"interval {gap}"))
    per_chatter = steps.where(moved).groupBy(F.col("before.channel").alias("source"), F.col("channel").alias("target"), "chatter").agg(F.count(F.lit(1)).alias("n"))
    moves = per_chatter.groupBy("source", "target").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("chatters"))
    out = moves.groupBy("source").agg(F.sum("moves").alias("_all"))
    return moves.join(out, "source").select("source", "target", "moves", "chatters", (F.col("moves") / F.col("_all")).alias("share"))
