"""Which channels share their chatters.

The search for the most similar audiences starts with high overlaps and goes lower only
for channels that have too few neighbours so far. Two audiences can overlap by a share
``t`` only if neither is smaller than ``t`` times the other, and if they share a chatter
among the rarest of each: all but the last ``ceil(t * size) - 1``. Chatters seen in
many channels, who would pair most channels with each other, are therefore only looked
at for channels that have no better neighbours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import materialise, settings

LEAST_CHATTERS = 10
# A task holds its pairs in memory, so their number decides how many tasks there are. Spark
# would go by the size of what it reads, which is small beside the pairs made from it.
PAIRS_PER_TASK = 1_000_000
CHANNELS_PER_PART = 200


def audiences(events: DataFrame, least_chatters: int = LEAST_CHATTERS) -> DataFrame:
    """``channel`` and ``chatter`` with the audience's size (chatters), the number of
    channels the chatter is in (spread), and how many of the audience are in fewer
    channels (rarer). Channels with fewer than ``least_chatters`` are left out."""
    pairs = events.select(F.col("channel.name").alias("channel"), F.col("author.name").alias("chatter"))
    pairs = materialise(pairs.where("channel is not null and chatter is not null").distinct(), "chatters")
    sizes = pairs.groupBy("channel").agg(F.count(F.lit(1)).alias("chatters")).where(F.col("chatters") >= least_chatters)
    members = pairs.join(sizes, "channel")
    spread = members.groupBy("chatter").agg(F.count(F.lit(1)).alias("spread"))
    members = materialise(members.join(spread, "chatter"), "audiences")
    # Counted by spread first, so no audience is sorted whole.
    steps = members.groupBy("channel", "spread").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("channel").orderBy("spread").rowsBetween(Window.unboundedPreceding, -1))
    steps = steps.select("channel", "spread", F.coalesce(before, F.lit(0)).alias("rarer"))
    return members.join(steps, ["channel", "spread"])


def rarest_members(members: DataFrame, least_overlap: float) -> DataFrame:
    """The chatters of each audience of whom it shares one with every other audience that
    it overlaps by ``least_overlap`` or more."""
    return members.where((F.col("spread") > 1) & (F.col("rarer") <= F.col("chatters") - F.ceil(F.col("chatters") * least_overlap)))


def tasks_for_pairs(members: DataFrame, searching: DataFrame, least_overlap: float) -> int:
    """Among how many tasks to deal the pairs that :func:`candidate_pairs` compares."""
    found = rarest_members(members, least_overlap).join(searching.withColumn("_searches", F.lit(1)), "channel", "left")
    meetings = found.groupBy("chatter").agg((F.count("_searches") * F.count(F.lit(1))).alias("n"))
    return 1 + (meetings.agg(F.sum("n")).first()[0] or 0) // PAIRS_PER_TASK


def candidate_pairs(members: DataFrame, searching: DataFrame, least_overlap: float) -> DataFrame:
    """Pairs of channels (a, b), ``a`` having the smaller audience, that may overlap by
    ``least_overlap`` or more; one of each is in ``searching`` (channel)."""
    channel = F.struct(F.col("chatters").alias("size"), "channel")
    # The channels of a chatter seen in many are dealt into parts, each paired with all.
    parts = F.ceil(F.col("spread") / CHANNELS_PER_PART)
    rarest = rarest_members(members, least_overlap)
    one = rarest.join(searching, "channel", "left_semi").select("chatter", F.pmod(F.xxhash64("channel"), parts).alias("part"), channel.alias("one"))
    other = rarest.select("chatter", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), channel.alias("other"))
    pairs = one.repartition("chatter", "part").join(other, ["chatter", "part"]).where("one.channel <> other.channel")
    pairs = pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"))
    return pairs.where(F.col("a.size") >= F.col("b.size") * least_overlap).distinct()


def overlaps(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with the number of chatters in both audiences (shared) and their share
    of all chatters of the two (overlap)."""
    often = members.where("spread > 1")
    of_a = pairs.join(often.select(F.col("channel").alias("_a"), "chatter"), F.col("a.channel") == F.col("_a"))
    of_b = often.select(F.col("channel").alias("_b"), F.col("chatter").alias("_chatter"))
    both = of_a.join(of_b, (F.col("b.channel") == F.col("_b")) & (F.col("chatter") == F.col("_chatter")))
    counted = both.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    return counted.withColumn("overlap", F.col("shared") / (F.col("a.size") + F.col("b.size") - F.col("shared")))


def channel_audience_overlap(events: DataFrame, k: int = 10, least_chatters: int = LEAST_CHATTERS) -> DataFrame:
    """For each channel the ``k`` others with the highest overlap, if above 0: channel,
    neighbour, rank, chatters, shared, overlap. Of equal overlaps the one with more
    shared chatters comes first, then the smaller name."""
    members = materialise(audiences(events, least_chatters), "audience-members")
    searching = members.select("channel").distinct()
    found, least = [], 0.5
    order = Window.partitionBy("channel").orderBy(F.desc("overlap"), F.desc("shared"), "neighbour")
    while True:
        near = overlaps(members, candidate_pairs(members, searching, least)).where(F.col("overlap") >= least)
        sides = F.explode(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("other")), F.struct(F.col("b").alias("own"), F.col("a").alias("other"))))
        near = near.select(sides.alias("side"), "shared", "overlap").select(
            F.col("side.own.channel").alias("channel"), F.col("side.other.channel").alias("neighbour"), F.col("side.own.size").alias("chatters"), "shared", "overlap"
        )
        best = near.join(searching, "channel", "left_semi").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        tasks = tasks_for_pairs(members, searching, least)
        with settings(events.sparkSession, {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            best = materialise(best.select("channel", "neighbour", "rank", "chatters", "shared", "overlap"), "neighbours")
        if not least:
            return reduce(DataFrame.union, found, best)
        done = best.where(F.col("rank") == k).select("channel")
        found.append(best.join(done, "channel", "left_semi"))
        searching = materialise(searching.join(done, "channel", "left_anti"), "searching")
        least = least / 4 if least > 0.01 else 0.0
