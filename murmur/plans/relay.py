"""Relaying chat events of watched channels to the chat topic.

Events are flattened to ``channel, message``, kept when their channel is on
the watchlist (trimmed, case-insensitive), encoded as UTF-8 JSON and published
as unkeyed records acknowledged by all in-sync replicas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.records import channel_filter, chat_record, json_encode
from murmur.sources.topics import Topic


def relay_records(events: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``channel, message, value`` for every event of a watched channel."""
    records = chat_record(events).where(F.col("channel").isNotNull())
    return json_encode(channel_filter(records, watchlist)).select("channel", "message", "value")


def chat_relay_job(spark: SparkSession, events: DataFrame, watchlist: DataFrame, topic: Topic) -> DataFrame:
    """Publish the watched channels' events to ``topic``; returns the records
    as published (``topic, channel, message, value``)."""
    records = relay_records(events, watchlist)
    topic.publish(records.select("value"))
    return records.select(F.lit(topic.name).alias("topic"), "channel", "message", "value")
