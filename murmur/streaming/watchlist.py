"""Follow the channels of a watchlist that grows while the job runs.

Events and entries are both streams. An entry covers the events of its channel from the
moment it was added. Either may arrive first: an event waits for entries only until the
watermark has passed its time, as later entries can't cover it. The entries themselves,
a list kept by hand, stay in the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.operators.records import json_encode, normalize_channel
from murmur.plans.ingest import start_file_sink
from murmur.sources.topics import Topic
from murmur.streaming.live import EVENT_TIME_DELAY


def followed_events(events: DataFrame, watchlist: DataFrame, delay: str = EVENT_TIME_DELAY) -> DataFrame:
    """``message_id, channel, message, sent_at`` of each event whose channel had been
    added to the watchlist by then, once however many entries fit. Names compare
    trimmed and in lower case. ``delay`` is how late events and entries may arrive."""
    chat = events.select("message_id", F.col("channel.name").alias("channel"), F.col("content").alias("message"), "sent_at")
    chat = chat.withColumn("_followed", normalize_channel(F.col("channel"))).where(F.col("_followed") != "").withWatermark("sent_at", delay)
    entries = watchlist.select(normalize_channel(F.col("channel")).alias("_entry"), "added_at").withWatermark("added_at", delay)
    matched = chat.join(entries, (F.col("_followed") == F.col("_entry")) & (F.col("added_at") <= F.col("sent_at")))
    return matched.select("message_id", "channel", "message", "sent_at").dropDuplicatesWithinWatermark(["message_id"])


def live_watchlist_job(
    events: DataFrame, watchlist: DataFrame, relayed_path: str, topic: Topic, checkpoint: str, trigger: dict | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start two streams: one appends the followed events to the table at
    ``relayed_path``, the other publishes that table's new rows to ``topic``."""
    followed = followed_events(events, watchlist)
    relay = start_file_sink(followed, relayed_path, f"{checkpoint}/relay", trigger)
    if trigger and "availableNow" in trigger:
        relay.awaitTermination()  # else there may be nothing to publish yet
    rows = events.sparkSession.readStream.schema(followed.schema).parquet(relayed_path)
    return relay, topic.publish_stream(json_encode(rows.select("channel", "message")), f"{checkpoint}/publish", trigger)
