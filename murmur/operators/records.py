"""Record-level steps of the pipeline, from chat event to landed row.

Producer side: :func:`chat_record` flattens a chat event, :func:`channel_filter`
keeps watched channels, :func:`json_encode` builds the topic value.
Consumer side: :func:`envelope_decode`, :func:`json_parse` /
:func:`parse_messages` and :func:`tumbling_window` turn envelope rows into
parsed, hour-tagged messages. All are narrow projections or broadcast semi
joins: none of them shuffles the message rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import payload as pl
from murmur.functions import timebuckets as tb


def normalize_channel(col):
    """Channel names compare trimmed and in lower case."""
    return F.lower(F.trim(col))


def watched_channels(watchlist: DataFrame, col: str = "channel") -> DataFrame:
    """Distinct normalised, non-empty entries of a watchlist, as ``channel``."""
    return (
        watchlist.select(normalize_channel(F.col(col)).alias("channel"))
        .where(F.col("channel").isNotNull() & (F.col("channel") != ""))
        .distinct()
    )


def channel_filter(messages: DataFrame, watchlist: DataFrame, channel_col: str = "channel") -> DataFrame:
    """Rows of ``messages`` whose channel matches a watchlist entry, unchanged
    and as often as they occur. Null channels never match."""
    watched = watched_channels(watchlist).withColumnRenamed("channel", "_watched")
    key = normalize_channel(F.col(channel_col))
    return messages.join(watched, key == F.col("_watched"), "left_semi")


def chat_record(events: DataFrame) -> DataFrame:
    """Flatten chat events to ``message_id, channel, message``; text unchanged."""
    return events.select(
        "message_id",
        F.col("channel.name").alias("channel"),
        F.col("content").alias("message"),
    )


def json_encode(records: DataFrame) -> DataFrame:
    """Add ``value``: UTF-8 JSON of ``channel`` and ``message``, nulls kept."""
    return records.withColumn("value", pl.encode_record(F.col("channel"), F.col("message")))


def envelope_decode(envelopes: DataFrame) -> DataFrame:
    """Payload as text and the record time; other envelope columns dropped."""
    return envelopes.select(pl.decode_value(F.col("value")).alias("value"), F.col("timestamp"))


def json_parse(envelopes: DataFrame, keep=("topic", "partition", "offset")) -> DataFrame:
    """Parse each payload leniently into ``channel`` and ``message``; a payload
    that is not a JSON object gives nulls, and the row stays."""
    parsed = pl.parse_payload(pl.decode_value(F.col("value")))
    return envelopes.select(*keep, parsed["channel"].alias("channel"), parsed["message"].alias("message"))


def parse_messages(envelopes: DataFrame) -> DataFrame:
    """Envelope rows to ``channel, message, timestamp`` (decode, parse, flatten)."""
    parsed = pl.parse_payload(pl.decode_value(F.col("value")))
    return envelopes.select(
        parsed["channel"].alias("channel"), parsed["message"].alias("message"), F.col("timestamp")
    )


def tumbling_window(df: DataFrame, width: str = "1 hour", ts_col: str = "timestamp") -> DataFrame:
    """Add ``window``, the epoch-aligned window of ``width`` holding ``ts_col``.
    Rows with a null time are dropped."""
    return df.where(F.col(ts_col).isNotNull()).withColumn("window", tb.tumbling_window(F.col(ts_col), width))


def landed_rows(envelopes: DataFrame) -> DataFrame:
    """Parsed messages with their UTC hour window and partition keys, in the
    layout of the landed table: ``channel, message, timestamp, window, dt, hr``."""
    hour = tumbling_window(parse_messages(envelopes))
    start = F.col("window.start")
    return hour.withColumn("dt", tb.utc_date(start)).withColumn("hr", tb.utc_hour_of_day(start))
