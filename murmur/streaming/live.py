"""Continuous queries over the chat topic.

Every query takes a streaming DataFrame of envelope rows (see
:class:`murmur.sources.topics.Topic`) and returns a streaming DataFrame, to
be started with :func:`murmur.plans.ingest.start_file_sink` or published with
:meth:`Topic.publish_stream`.

* Scoring is a narrow, stateless step (an Arrow-batched UDF per micro-batch).
* On the landing, scoring and publishing streams, re-deliveries are dropped
  with state bounded by a processing-time watermark, so records of any event
  time pass. A Kafka source reads each offset once; the dedup exists for
  replayed mirrors of a topic and can be turned off with ``dedupe=False``.
* Windowed counts, sentiment, sessions and alerts use an event-time watermark
  (default 4 days behind the latest record time), dedup within it, and append
  mode, so each window or session is written exactly once, when it can no
  longer change. Records without a time are left out of these.

Large state belongs in the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), as set by
:func:`murmur.session.build_session`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import payload as pl
from murmur.operators.records import landed_rows, parse_messages
from murmur.operators.scoring import scorer_udf
from murmur.plans.ingest import drop_redeliveries
from murmur.sources.topics import KEY_COLUMNS

EVENT_TIME_DELAY = "4 days"
NO_TIME_TYPE = -1


def timed_messages(envelopes: DataFrame, delay: str = EVENT_TIME_DELAY) -> DataFrame:
    """Distinct records that carry a time and a channel, parsed to
    ``channel, message, timestamp``, with an event-time watermark ``delay``
    behind the latest record time. Re-delivered copies are dropped with state
    bounded by that same watermark."""
    env = envelopes.where(F.col("timestampType") != NO_TIME_TYPE).withWatermark("timestamp", delay)
    env = env.dropDuplicatesWithinWatermark(list(KEY_COLUMNS))
    return parse_messages(env).where(F.col("channel").isNotNull())


def scored_landed_stream(envelopes: DataFrame, scorer: Callable[[str], float], dedupe: bool = True) -> DataFrame:
    """The ingest rows (``channel, message, timestamp, window``) with
    ``sentiment_score``; no state besides re-delivery."""
    rows = landed_rows(drop_redeliveries(envelopes) if dedupe else envelopes)
    return rows.select(
        "channel", "message", "timestamp", "window", scorer_udf(scorer)(F.col("message")).alias("sentiment_score")
    )


def dedup_redelivery(envelopes: DataFrame) -> DataFrame:
    """Every record once, envelope columns unchanged."""
    return drop_redeliveries(envelopes)


def channel_minute_counts(envelopes: DataFrame, delay: str = EVENT_TIME_DELAY) -> DataFrame:
    """Per channel and UTC minute: records, emitted once the minute is final."""
    msgs = timed_messages(envelopes, delay)
    counts = msgs.groupBy(F.window("timestamp", "1 minute").alias("w"), "channel").agg(
        F.count(F.lit(1)).alias("messages")
    )
    return counts.select("channel", F.col("w.start").alias("minute_start"), F.col("w.end").alias("minute_end"), "messages")


def hourly_sentiment(envelopes: DataFrame, scorer: Callable[[str], float], delay: str = EVENT_TIME_DELAY) -> DataFrame:
    """Per channel and UTC hour: records, scored records and mean score,
    emitted once the hour is final."""
    msgs = timed_messages(envelopes, delay).withColumn("_s", scorer_udf(scorer)(F.col("message")))
    agg = msgs.groupBy(F.window("timestamp", "1 hour").alias("w"), "channel").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("_s").alias("scored"),
        F.avg(F.col("_s").cast("double")).alias("avg_score"),
    )
    return agg.select("channel", F.col("w.start").alias("hour"), "messages", "scored", "avg_score")


def chat_sessions(envelopes: DataFrame, gap: str = "30 minutes", delay: str = EVENT_TIME_DELAY) -> DataFrame:
    """Per channel, bursts of records whose neighbouring times differ by at most
    ``gap``; each session is emitted once it is closed."""
    # Spark merges a record into a session when it starts at or before the
    # session's end (last time + gap), so a neighbour exactly ``gap`` later
    # stays in the session.
    msgs = timed_messages(envelopes, delay)
    sessions = msgs.groupBy(F.session_window("timestamp", gap).alias("s"), "channel").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
    )
    return sessions.select("channel", "session_start", "session_end", "messages")


def negative_alerts(
    envelopes: DataFrame,
    scorer: Callable[[str], float],
    window: str = "5 minutes",
    min_scored: int = 20,
    threshold: float = -0.3,
    delay: str = EVENT_TIME_DELAY,
) -> DataFrame:
    """Per channel and tumbling ``window``: an alert when at least
    ``min_scored`` records are scored and their mean is at most ``threshold``."""
    msgs = timed_messages(envelopes, delay).withColumn("_s", scorer_udf(scorer)(F.col("message")))
    agg = msgs.groupBy(F.window("timestamp", window).alias("w"), "channel").agg(
        F.count("_s").alias("scored"), F.avg(F.col("_s").cast("double")).alias("avg_score")
    )
    return agg.where((F.col("scored") >= min_scored) & (F.col("avg_score") <= threshold)).select(
        "channel", F.col("w.start").alias("window_start"), "scored", "avg_score"
    )


def score_records(envelopes: DataFrame, scorer: Callable[[str], float], dedupe: bool = True) -> DataFrame:
    """One output record per distinct input record: ``value`` is UTF-8 JSON of
    ``channel, message, timestamp`` (ISO 8601, UTC) and ``sentiment_score``."""
    env = drop_redeliveries(envelopes) if dedupe else envelopes
    msgs = parse_messages(env).withColumn("sentiment_score", scorer_udf(scorer)(F.col("message")))
    body = F.struct("channel", "message", "timestamp", "sentiment_score")
    return msgs.select(F.lit(None).cast("binary").alias("key"), pl.encode_json(body).alias("value"))


PUBLISHED_SCORE_SCHEMA = "channel STRING, message STRING, timestamp STRING, sentiment_score FLOAT"


def read_published_scores(records: DataFrame) -> DataFrame:
    """Parse records written by :func:`score_records` back into columns."""
    parsed = F.from_json(F.col("value").cast("string"), PUBLISHED_SCORE_SCHEMA)
    return records.select(
        parsed["channel"].alias("channel"),
        parsed["message"].alias("message"),
        F.to_timestamp(parsed["timestamp"]).alias("timestamp"),
        parsed["sentiment_score"].alias("sentiment_score"),
    )


__all__ = [
    "channel_minute_counts",
    "chat_sessions",
    "dedup_redelivery",
    "hourly_sentiment",
    "negative_alerts",
    "read_published_scores",
    "score_records",
    "scored_landed_stream",
    "timed_messages",
]
