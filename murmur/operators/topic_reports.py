"""Health reports over the topic's envelope rows.

These answer operational questions about the topic itself: how much is in
each partition, which payloads are malformed, which records arrived out of
time order, where offsets are missing and which records were delivered more
than once. All aggregate with map-side partial aggregation first, so a hot
partition costs no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import payload as pl
from murmur.functions import timebuckets as tb
from murmur.operators import ordered
from murmur.session import materialise
from murmur.sources.topics import KEY_COLUMNS, distinct_records

# Offsets per ordered chunk when scanning a partition in offset order.
OFFSET_CHUNK = 1 << 20
NO_TIME_TYPE = -1


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def topic_profile(envelopes: DataFrame) -> DataFrame:
    """Per ``(topic, partition)``: distinct records, rows, offset range, payload
    bytes and null values of distinct records, and the time range."""
    per_record = envelopes.groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.coalesce(F.octet_length("value"), F.lit(0))).alias("bytes"),
        F.max(F.col("value").isNull().cast("int")).alias("is_null"),
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"),
    )
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("copies").cast("long").alias("rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("bytes").cast("long").alias("payload_bytes"),
        F.sum("is_null").cast("long").alias("null_values"),
        F.min("t0").alias("min_time"),
        F.max("t1").alias("max_time"),
    )


def classify_payloads(records: DataFrame) -> DataFrame:
    """Add ``payload_class`` (first matching class of
    :data:`murmur.functions.payload.PAYLOAD_CLASSES`) and the parsed fields."""
    parsed = pl.parse_payload(pl.decode_value(F.col("value")))
    return records.withColumn("_parsed", parsed).select(
        "*",
        pl.payload_class(F.col("value"), F.col("_parsed")).alias("payload_class"),
        F.col("_parsed.channel").alias("channel"),
        F.col("_parsed.message").alias("message"),
    ).drop("_parsed")


def payload_quality_report(envelopes: DataFrame, topic: str = "live_chat") -> DataFrame:
    """Per UTC hour of record time, distinct records of ``topic`` by payload class."""
    # Classes are found where the payloads lie; copies have equal ones.
    classed = classify_payloads(envelopes.where(F.col("topic") == topic))
    cls = F.col("payload_class")
    records = classed.select(*KEY_COLUMNS, tb.hour_start(F.col("timestamp")).alias("hour"), cls).dropDuplicates(list(KEY_COLUMNS))
    return records.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        *[_count_if(cls == c).alias(c) for c in (pl.OK, *pl.PAYLOAD_CLASSES[:-1])],
    ).select("hour", "records", pl.OK, *pl.PAYLOAD_CLASSES[:-1])


QUARANTINE_REASONS = {pl.NULL_VALUE: "null", pl.BAD_ENCODING: "encoding", pl.BAD_SYNTAX: "syntax"}


def split_quarantine(envelopes: DataFrame, topic: str = "live_chat"):
    """Split distinct records of ``topic`` into ``(good, bad)``.

    ``good`` holds the envelope rows whose payload is one JSON object (a null
    message included); ``bad`` holds ``partition, offset, timestamp, value,
    reason`` for null, non-UTF-8 and unparsable payloads. Every record lands
    in exactly one of them. The topic is read once: the classified records are
    written down, and both parts are read from there.
    """
    records = materialise(classify_payloads(distinct_records(envelopes.where(F.col("topic") == topic))), "classified-records")
    is_bad = F.col("payload_class").isin(*QUARANTINE_REASONS)
    reason = F.create_map(*[x for k, v in QUARANTINE_REASONS.items() for x in (F.lit(k), F.lit(v))])[
        F.col("payload_class")
    ]
    bad = records.where(is_bad).select("partition", "offset", "timestamp", "value", reason.alias("reason"))
    good = records.where(~is_bad).select(*envelopes.columns)
    return good, bad


def late_arrival_report(envelopes: DataFrame, chunk_width: int = OFFSET_CHUNK) -> DataFrame:
    """Per ``(topic, partition)``: records, how many carry a time earlier than
    some record with a smaller offset, how many by over an hour, and the
    largest such lateness in seconds. Records without a time are skipped."""
    records = distinct_records(envelopes.where(F.col("timestampType") != NO_TIME_TYPE)).select(
        *KEY_COLUMNS, "timestamp"
    )
    with_prev = ordered.running_max_before(
        records,
        ["topic", "partition"],
        "offset",
        "timestamp",
        F.floor(F.col("offset") / F.lit(chunk_width)),
        "_before",
    )
    lateness = F.when(
        F.col("timestamp") < F.col("_before"),
        (F.unix_micros("_before") - F.unix_micros("timestamp")) / F.lit(1e6),
    )
    return (
        with_prev.withColumn("_late_s", lateness)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("_late_s").alias("late"),
            _count_if(F.col("_late_s") > 3600).alias("late_over_hour"),
            F.coalesce(F.max("_late_s"), F.lit(0.0)).alias("max_lateness_s"),
        )
    )


def offset_gap_report(envelopes: DataFrame, chunk_width: int = OFFSET_CHUNK) -> DataFrame:
    """One row per hole in a partition's offsets: ``after_offset``,
    ``next_offset`` and the number of ``missing`` offsets between them."""
    offsets = envelopes.select(*KEY_COLUMNS).distinct()
    with_prev = ordered.previous_value(
        offsets,
        ["topic", "partition"],
        "offset",
        "offset",
        F.floor(F.col("offset") / F.lit(chunk_width)),
        "after_offset",
    )
    return with_prev.where(F.col("offset") - F.col("after_offset") > 1).select(
        "topic",
        "partition",
        "after_offset",
        F.col("offset").alias("next_offset"),
        (F.col("offset") - F.col("after_offset") - 1).alias("missing"),
    )


def redelivery_report(envelopes: DataFrame) -> DataFrame:
    """Records delivered more than once: ``copies`` and whether the copies
    differ in any column (nulls compare equal)."""
    content = F.struct("key", "value", "timestamp", "timestampType")
    repeated = envelopes.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    return (
        envelopes.join(repeated, list(KEY_COLUMNS), "left_semi")
        .groupBy(*KEY_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(content).alias("_lo"), F.max(content).alias("_hi"))
        .select(*KEY_COLUMNS, "copies", (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"))
    )
