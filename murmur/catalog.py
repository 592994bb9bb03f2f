"""Ready-to-run jobs over a folder of the standard tables.

Each function takes a session and a folder holding one Parquet dataset per
table (``chat_envelopes``, ``chat_events``, ``raw_messages``,
``sentiment_lexicon``, ``sentiment_modifiers``, ``channel_watchlist``,
``rated_messages``) and returns the job's result as a DataFrame. Jobs that
write tables or run streams put their output in a new folder under the
session's checkpoint directory and return it as read back.

In this folder the topic is the ``chat_envelopes`` dataset: the retained
content of the chat topic in Kafka's envelope schema, read as a batch or as a
file stream.
"""

from __future__ import annotations

from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import payload as pl
from murmur.operators import (
    activity,
    approx,
    audiences,
    calibration,
    chatters,
    checks,
    lexicon,
    payload_fields,
    phrases,
    ratings,
    records,
    scoring,
    sentiment_rollups,
    tokens,
    topic_reports,
)
from murmur.plans import ingest, maintenance, refresh, relay
from murmur.plans import scoring as scoring_jobs
from murmur.session import scratch_path
from murmur.sources import objectstore, tables
from murmur.sources.topics import DEFAULT_TOPIC, Topic, distinct_records
from murmur.sources.versions import VersionedTable
from murmur.streaming import live

ENVELOPES = "chat_envelopes"


# --------------------------------------------------------------------------
# Inputs
# --------------------------------------------------------------------------


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, data_dir, name)


def envelope_topic(data_dir: str, name: str | None = DEFAULT_TOPIC) -> Topic:
    """The folder's envelope dataset as a topic (``name=None``: all topics)."""
    return Topic(name=name, path=tables.stream_path(data_dir, ENVELOPES))


def raw(spark, data_dir):
    """The landed raw message table."""
    return _t(spark, data_dir, "raw_messages")


def lists(spark, data_dir):
    """The lexicon and modifier tables."""
    return _t(spark, data_dir, "sentiment_lexicon"), _t(spark, data_dir, "sentiment_modifiers")


def scored_raw(spark, data_dir) -> DataFrame:
    """Every raw row with its sentiment score."""
    lex, mods = lists(spark, data_dir)
    return scoring.add_sentiment_column(raw(spark, data_dir), lex, mods)


def default_scorer(spark, data_dir):
    """The rule scorer over the folder's lexicon and modifier lists."""
    lex, mods = lists(spark, data_dir)
    return scoring.default_scorer(lex, mods)


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


AVAILABLE_NOW = {"availableNow": True}
# A replay touches many hours at once, so its rows are routed by hour.
REPLAY_WRITERS = 2
# Each micro-batch of a replay writes files for nearly every hour and saves its state,
# however few its rows. A larger topic gets larger batches, not more of them.
REPLAY_BATCHES = 4


# --------------------------------------------------------------------------
# Topic side
# --------------------------------------------------------------------------


def topic_source(spark, data_dir):
    """Every retained live_chat record once, envelope columns unchanged."""
    return distinct_records(envelope_topic(data_dir).read(spark))


def topic_publish(spark, data_dir):
    """Publish every raw row as an unkeyed JSON record, read the topic back."""
    out = Topic(name="chat_republish", path=scratch_path(spark, "topic"))
    rows = raw(spark, data_dir)
    out.publish(rows.select(pl.encode_record(F.col("channel"), F.col("message")).alias("value")))
    back = out.read(spark)
    return records.json_parse(back, keep=()).select("channel", "message")


def envelope_decode(spark, data_dir):
    """Payload bytes as text with the record time."""
    return records.envelope_decode(_t(spark, data_dir, ENVELOPES))


def json_parse(spark, data_dir):
    """Each record's payload parsed into channel and message; bad payloads give nulls."""
    return records.json_parse(_t(spark, data_dir, ENVELOPES))


def payload_flatten(spark, data_dir):
    """Each record as parsed channel, message and record time."""
    return records.parse_messages(_t(spark, data_dir, ENVELOPES))


def tumbling_window(spark, data_dir):
    """Each record tagged with its epoch-aligned UTC hour window."""
    env = _t(spark, data_dir, ENVELOPES).select("topic", "partition", "offset", "timestamp")
    return records.tumbling_window(env)


def topic_profile(spark, data_dir):
    """Per topic partition: records, rows, offset range, payload bytes and time range."""
    return topic_reports.topic_profile(_t(spark, data_dir, ENVELOPES))


def payload_quality_report(spark, data_dir):
    """Per UTC hour: live_chat records by payload condition."""
    return topic_reports.payload_quality_report(_t(spark, data_dir, ENVELOPES))


def payload_field_types(spark, data_dir):
    """Per UTC hour: the fields of live_chat payloads with their JSON types."""
    return payload_fields.payload_field_types(_t(spark, data_dir, ENVELOPES))


def late_arrival_report(spark, data_dir):
    """Per topic partition: records older than an earlier offset, and by how much."""
    return topic_reports.late_arrival_report(_t(spark, data_dir, ENVELOPES))


def offset_gap_report(spark, data_dir):
    """Holes in each partition's offsets."""
    return topic_reports.offset_gap_report(_t(spark, data_dir, ENVELOPES))


def redelivery_report(spark, data_dir):
    """Records delivered more than once and whether the copies agree."""
    return topic_reports.redelivery_report(_t(spark, data_dir, ENVELOPES))


def parse_quarantine(spark, data_dir):
    """Land good records and quarantine bad ones; return the quarantine."""
    raw_path, bad_path = scratch_path(spark, "raw"), scratch_path(spark, "quarantine")
    ingest.quarantine_job(spark, envelope_topic(data_dir), raw_path, bad_path)
    return tables.parquet_scan(spark, bad_path)


# --------------------------------------------------------------------------
# Producer side
# --------------------------------------------------------------------------


def chat_record(spark, data_dir):
    """Chat events flattened to message_id, channel and message."""
    return records.chat_record(_t(spark, data_dir, "chat_events"))


def json_encode(spark, data_dir):
    """Chat records with their UTF-8 JSON topic value."""
    return records.json_encode(records.chat_record(_t(spark, data_dir, "chat_events")))


def channel_filter(spark, data_dir):
    """Raw rows of channels on the watchlist."""
    return records.channel_filter(raw(spark, data_dir), _t(spark, data_dir, "channel_watchlist"))


def channel_audience_overlap(spark, data_dir):
    """For each channel the ten others that share most of its chatters."""
    return audiences.channel_audience_overlap(_t(spark, data_dir, "chat_events"))


def chatter_retention(spark, data_dir):
    """Per channel and first week: how many newcomers come back in later weeks."""
    return chatters.chatter_retention(_t(spark, data_dir, "chat_events"))


def audience_flow(spark, data_dir):
    """How often chatters go from one channel to another within half an hour."""
    return chatters.audience_flow(_t(spark, data_dir, "chat_events"))


def chat_relay_job(spark, data_dir):
    """Publish the watched channels' events to a topic; return them as read back."""
    topic = Topic(name=DEFAULT_TOPIC, path=scratch_path(spark, "relay-topic"))
    relay.chat_relay_job(spark, _t(spark, data_dir, "chat_events"), _t(spark, data_dir, "channel_watchlist"), topic)
    return _read_relayed(topic.read(spark))


def _read_relayed(back: DataFrame) -> DataFrame:
    parsed = pl.parse_payload(pl.decode_value(F.col("value")))
    return back.select("topic", parsed["channel"].alias("channel"), parsed["message"].alias("message"), "value")


# --------------------------------------------------------------------------
# Jobs and storage
# --------------------------------------------------------------------------


def ingest_job(spark, data_dir):
    """Run the landing stream over the whole topic and read the table back."""
    out, ck = scratch_path(spark, "raw"), scratch_path(spark, "ingest-ck")
    _run_to_end(ingest.ingest_job(spark, envelope_topic(data_dir), out, ck, AVAILABLE_NOW, writers_per_hour=REPLAY_WRITERS))
    return tables.parquet_scan(spark, out)


def micro_batch_trigger(spark, data_dir):
    """Run the landing stream on a processing-time trigger (a quarter of the
    topic's files per trigger, so several micro-batches), wait until all
    available input is processed, stop it and read the table back."""
    topic = envelope_topic(data_dir)
    files = len(topic.read(spark).inputFiles())
    topic = replace(topic, max_files_per_trigger=ceil(files / REPLAY_BATCHES))
    out, ck = scratch_path(spark, "raw"), scratch_path(spark, "ingest-ck")
    query = ingest.ingest_job(spark, topic, out, ck, {"processingTime": "1 second"}, writers_per_hour=REPLAY_WRITERS)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return tables.parquet_scan(spark, out)


def ingest_backfill(spark, data_dir):
    """Rebuild the hour-partitioned raw table from the whole topic in one batch."""
    out = scratch_path(spark, "raw")
    ingest.ingest_backfill(spark, envelope_topic(data_dir), out)
    return tables.parquet_scan(spark, out)


def scoring_job(spark, data_dir):
    """Score the whole raw table into a new processed table and read it back."""
    lex, mods = lists(spark, data_dir)
    raw_path = tables.table_path(data_dir, "raw_messages")
    return scoring_jobs.scoring_job(spark, raw_path, scratch_path(spark, "processed"), lex, mods)


def parquet_write(spark, data_dir):
    """Write the raw table unpartitioned and read it back."""
    out = scratch_path(spark, "table")
    tables.parquet_write(raw(spark, data_dir), out)
    return tables.parquet_scan(spark, out)


def hour_partitioned_write(spark, data_dir):
    """Write the raw table as one directory per UTC date and hour; read it back."""
    out = scratch_path(spark, "hours")
    tables.hour_partitioned_write(raw(spark, data_dir), out)
    return tables.parquet_scan(spark, out)


def parquet_stream_sink(spark, data_dir):
    """Append the raw table, read as a file stream, to a Parquet sink."""
    src = spark.readStream.schema(raw(spark, data_dir).schema).parquet(tables.stream_path(data_dir, "raw_messages"))
    out, ck = scratch_path(spark, "sink"), scratch_path(spark, "sink-ck")
    _run_to_end(ingest.start_file_sink(src, out, ck, AVAILABLE_NOW))
    return tables.parquet_scan(spark, out)


def object_store_io(spark, data_dir):
    """Write the raw table to a storage URI with object-store settings and read
    it back. The settings come from the session (``spark.hadoop.fs.s3a.*``)."""
    conf = spark.sparkContext.getConf()
    store = objectstore.ObjectStore(
        endpoint=conf.get("spark.hadoop.fs.s3a.endpoint", None),
        access_key=conf.get("spark.hadoop.fs.s3a.access.key", None),
        secret_key=conf.get("spark.hadoop.fs.s3a.secret.key", None),
    )
    uri = scratch_path(spark, "store")
    objectstore.write_parquet(raw(spark, data_dir), uri, store)
    return objectstore.read_parquet(spark, uri, store)


def legacy_layout_migration(spark, data_dir):
    """Move the raw table from the text hour key to typed dt/hr partitions."""
    return maintenance.migrate_legacy_table(
        spark, tables.table_path(data_dir, "raw_messages"), scratch_path(spark, "typed")
    )


# --------------------------------------------------------------------------
# Streams without event-time state
# --------------------------------------------------------------------------


def stream_scoring(spark, data_dir):
    """Score the topic as it arrives into a processed stream table; read it back."""
    scorer = default_scorer(spark, data_dir)
    rows = live.scored_landed_stream(envelope_topic(data_dir).read_stream(spark), scorer)
    out, ck = scratch_path(spark, "scored"), scratch_path(spark, "scored-ck")
    _run_to_end(ingest.start_file_sink(rows, out, ck, AVAILABLE_NOW))
    return tables.parquet_scan(spark, out)


def stream_dedup_redelivery(spark, data_dir):
    """Drop re-delivered records of every topic on the stream; read the result back."""
    rows = live.dedup_redelivery(envelope_topic(data_dir, name=None).read_stream(spark))
    out, ck = scratch_path(spark, "dedup"), scratch_path(spark, "dedup-ck")
    _run_to_end(ingest.start_file_sink(rows, out, ck, AVAILABLE_NOW))
    return tables.parquet_scan(spark, out)


def stream_publish_scores(spark, data_dir):
    """Publish scored messages as JSON to an output topic; read them back."""
    scorer = default_scorer(spark, data_dir)
    recs = live.score_records(envelope_topic(data_dir).read_stream(spark), scorer)
    out = Topic(name="chat_scores", path=scratch_path(spark, "scores-topic"))
    _run_to_end(out.publish_stream(recs, scratch_path(spark, "scores-ck"), AVAILABLE_NOW))
    return live.read_published_scores(out.read(spark))


# --------------------------------------------------------------------------
# Landed-table analytics
# --------------------------------------------------------------------------


def message_length_profile(spark, data_dir):
    """Per UTC day: message count, mean, median and maximum length, blanks."""
    return activity.message_length_profile(raw(spark, data_dir))


def token_frequency(spark, data_dir):
    """Per token: uses, rows containing it and channels using it."""
    return tokens.token_frequency(raw(spark, data_dir))


def mention_counts(spark, data_dir):
    """Per @-mentioned user: mentions, rows, channels and first mention."""
    return tokens.mention_counts(raw(spark, data_dir))


def copypasta_detection(spark, data_dir):
    """Long texts pasted many times across several channels."""
    return tokens.copypasta_detection(raw(spark, data_dir))


def copypasta_communities(spark, data_dir):
    """Channels connected through shared long pasted texts."""
    return tokens.copypasta_communities(raw(spark, data_dir))


def spam_burst_detection(spark, data_dir):
    """Minutes in which a channel's rate jumps far above its usual rate."""
    return activity.spam_burst_detection(raw(spark, data_dir))


def chat_sessions(spark, data_dir):
    """Each channel's chat split into sessions by 30-minute gaps."""
    return activity.chat_sessions(raw(spark, data_dir))


def volume_anomaly_detection(spark, data_dir):
    """Hours far above a channel's usual hourly volume."""
    return activity.volume_anomaly_detection(raw(spark, data_dir))


def channel_daily_volume(spark, data_dir):
    """Per channel and UTC day: rows, distinct texts, missing, empty, characters."""
    return activity.channel_daily_volume(raw(spark, data_dir))


def top_channels_by_volume(spark, data_dir):
    """The 20 busiest channels with rank and share."""
    return activity.top_channels_by_volume(raw(spark, data_dir))


def hour_over_hour_change(spark, data_dir):
    """Each channel's hourly rows against the calendar hour before."""
    return activity.hour_over_hour_change(raw(spark, data_dir))


def channel_daily_rank(spark, data_dir):
    """Each day's busiest channels with tie-aware ranks."""
    return activity.channel_daily_rank(raw(spark, data_dir))


def channel_first_last_seen(spark, data_dir):
    """Per channel: first and last message, active hours and days, rows."""
    return activity.channel_first_last_seen(raw(spark, data_dir))


def watchlist_coverage(spark, data_dir):
    """Every watched channel with its chat volume, silent ones included."""
    return activity.watchlist_coverage(_t(spark, data_dir, "channel_watchlist"), raw(spark, data_dir))


def window_consistency_check(spark, data_dir):
    """Per UTC hour: rows whose window text disagrees with their time."""
    return checks.window_consistency_check(raw(spark, data_dir))


def approx_distinct_messages(spark, data_dir):
    """Per channel and UTC day: rows and estimated distinct texts."""
    return approx.approx_distinct_messages(raw(spark, data_dir))


def approx_channel_cardinality(spark, data_dir):
    """Per UTC hour: rows and estimated distinct channels."""
    return approx.approx_channel_cardinality(raw(spark, data_dir))


def approx_heavy_tokens(spark, data_dir):
    """Tokens used in about 0.1% of all token uses or more, with estimated counts."""
    return tokens.approx_heavy_tokens(raw(spark, data_dir))


def sampled_messages(spark, data_dir):
    """A reproducible 1% Bernoulli sample of raw rows."""
    return approx.sampled_messages(raw(spark, data_dir))


# --------------------------------------------------------------------------
# Sentiment
# --------------------------------------------------------------------------


def sentiment_score(spark, data_dir):
    """The score of each distinct raw message."""
    lex, mods = lists(spark, data_dir)
    return scoring.sentiment_score(raw(spark, data_dir), lex, mods)


def sentiment_udf_column(spark, data_dir):
    """Every raw row with its sentiment score."""
    return scored_raw(spark, data_dir)


def preview(spark, data_dir):
    """Twenty scored rows, printed untruncated."""
    return scoring.preview(scored_raw(spark, data_dir))


def sentiment_labels(spark, data_dir):
    """Every raw row labelled positive, neutral or negative from its score."""
    return scoring.sentiment_labels(scored_raw(spark, data_dir)).drop("window")


def channel_hourly_sentiment(spark, data_dir):
    """Per channel and UTC hour: rows, scores, mean and label split."""
    return sentiment_rollups.channel_hourly_sentiment(scored_raw(spark, data_dir))


def hourly_volume(spark, data_dir):
    """Per UTC hour: rows, unparsable rows, channels and mean score."""
    return sentiment_rollups.hourly_volume(scored_raw(spark, data_dir))


def sentiment_moving_average(spark, data_dir):
    """Per channel and hour: mean score and the trailing three-hour mean."""
    return sentiment_rollups.sentiment_moving_average(scored_raw(spark, data_dir))


def channel_hour_extremes(spark, data_dir):
    """Per channel: its most positive and most negative busy hour."""
    return sentiment_rollups.channel_hour_extremes(channel_hourly_sentiment(spark, data_dir))


def channel_sentiment_trend(spark, data_dir):
    """Per channel: least-squares trend of daily mean sentiment."""
    return sentiment_rollups.channel_sentiment_trend(scored_raw(spark, data_dir))


def approx_score_quantiles(spark, data_dir):
    """Per channel: approximate 10th, 50th and 90th percentile scores."""
    return sentiment_rollups.approx_score_quantiles(scored_raw(spark, data_dir))


def lexicon_coverage(spark, data_dir):
    """Per channel: how many message tokens the lexicon and modifiers know."""
    lex, mods = lists(spark, data_dir)
    return tokens.lexicon_coverage(raw(spark, data_dir), lex, mods)


def channel_lexicon_drift(spark, data_dir):
    """Per channel and UTC week: the share of tokens the lexicon knows and its change."""
    lex, mods = lists(spark, data_dir)
    return tokens.channel_lexicon_drift(raw(spark, data_dir), lex, mods)


def unknown_token_top_k(spark, data_dir):
    """The 100 most used tokens the lexicon does not know."""
    lex, mods = lists(spark, data_dir)
    return tokens.unknown_token_top_k(raw(spark, data_dir), lex, mods)


def sentiment_shift_drivers(spark, data_dir):
    """The words that moved each channel's mood most from one busy day to the next."""
    return tokens.sentiment_shift_drivers(raw(spark, data_dir), lists(spark, data_dir)[0])


def lexicon_validation(spark, data_dir):
    """Every problem found in the lexicon and modifier lists."""
    lex, mods = lists(spark, data_dir)
    return lexicon.lexicon_validation(lex, mods)


def lexicon_propagation(spark, data_dir):
    """Valences for frequent unknown tokens spread over co-occurrence."""
    lex, _ = lists(spark, data_dir)
    return lexicon.lexicon_propagation(raw(spark, data_dir), lex)


# --------------------------------------------------------------------------
# Human ratings
# --------------------------------------------------------------------------


def rater_majority_label(spark, data_dir):
    """Majority human label of each rated message and its vote share."""
    return ratings.rater_majority_label(_t(spark, data_dir, "rated_messages"))


def rater_agreement(spark, data_dir):
    """Per rater: agreement with other raters of the same message."""
    return ratings.rater_agreement(_t(spark, data_dir, "rated_messages"))


def scorer_label_agreement(spark, data_dir):
    """Confusion matrix of human majority labels against scorer labels."""
    lex, mods = lists(spark, data_dir)
    rated = _t(spark, data_dir, "rated_messages")
    scores = scoring.sentiment_score(rated, lex, mods)
    return ratings.scorer_label_agreement(rated, scores)


def scorer_calibrated_labels(spark, data_dir):
    """Every raw row labelled at its channel's fitted threshold and at 0.05; prints how
    often both labels agree with people on held-out messages."""
    lex, mods = lists(spark, data_dir)
    out = calibration.scorer_calibrated_labels(scored_raw(spark, data_dir), _t(spark, data_dir, "rated_messages"), lambda df: scoring.add_sentiment_column(df, lex, mods))
    print(f"calibrated labels: agreement {out.agreement} at fitted thresholds, {out.fixed_agreement} at 0.05, on {out.held_out} held-out messages")
    return out.labels


def lexicon_refresh_job(spark, data_dir):
    """Refresh the lexicon from human ratings, rescore all chat and report per channel
    what changes."""
    lex, mods = lists(spark, data_dir)
    table = VersionedTable(spark, scratch_path(spark, "processed"))
    return refresh.lexicon_refresh_job(raw(spark, data_dir), _t(spark, data_dir, "rated_messages"), lex, mods, scratch_path(spark, "lexicon"), table)


def phrase_sentiment_job(spark, data_dir):
    """Every raw row scored from single words and with phrases learnt from ratings;
    prints how often either agrees with people on held-out messages."""
    lex, mods = lists(spark, data_dir)
    out = phrases.phrase_sentiment_job(raw(spark, data_dir), _t(spark, data_dir, "rated_messages"), lex, mods, scratch_path(spark, "phrases"))
    print(f"phrase sentiment: agreement {out.agreement} with phrases, {out.word_agreement} from words, on {out.held_out} held-out messages")
    return out.scores


def lexicon_calibration(spark, data_dir):
    """Proposed valences for lexicon tokens from human labels."""
    lex, _ = lists(spark, data_dir)
    return ratings.lexicon_calibration(_t(spark, data_dir, "rated_messages"), lex)


# --------------------------------------------------------------------------
# Learnt models
# --------------------------------------------------------------------------


def sentiment_classifier(spark, data_dir):
    """Train on rated chat (held-out split by text length), save the model,
    print the held-out accuracy, and label every distinct raw message."""
    from murmur.operators import learning

    result = learning.train_sentiment_classifier(
        _t(spark, data_dir, "rated_messages"), raw(spark, data_dir), model_path=scratch_path(spark, "classifier")
    )
    print(
        f"sentiment classifier: trained on {result.train_messages} messages; held-out accuracy "
        f"{result.held_out_accuracy:.4f} on {result.held_out_messages} (most common label share "
        f"{result.held_out_majority_share:.4f}); model saved to {result.model_path}"
    )
    return result.labels


def message_topic_clusters(spark, data_dir):
    """Per channel and LDA topic: messages, share and top terms."""
    from murmur.operators import learning

    return learning.message_topics(raw(spark, data_dir))
