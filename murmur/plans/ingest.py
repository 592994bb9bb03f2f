"""Landing the chat topic into the raw table.

The streaming job reads the topic, drops exact re-deliveries, parses each
payload, tags it with its UTC hour and appends it to Parquet partitioned by
``dt``/``hr``. The file sink's commit log (``_spark_metadata``) makes a read of
the table root see only committed files, and the writer's checkpoint makes a
restart continue exactly where the last committed batch ended. The query is
stateless apart from the bounded re-delivery state, so no hour is ever final:
a late record is appended to its own, older hour.

The batch backfill rebuilds the same layout from the whole retained topic,
replacing only the hours it writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.operators.records import landed_rows
from murmur.operators.topic_reports import split_quarantine
from murmur.sources import tables
from murmur.sources.topics import KEY_COLUMNS, Topic, distinct_records

# Processing-time trigger of the continuous job.
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
# How long re-delivered copies are remembered, in processing time.
REDELIVERY_RETENTION = "4 days"


def drop_redeliveries(envelopes: DataFrame, retention: str = REDELIVERY_RETENTION) -> DataFrame:
    """Drop re-delivered copies of a record on a stream.

    Copies share ``(topic, partition, offset)``. The state is bounded by a
    watermark on arrival (processing) time, so it holds only keys seen within
    ``retention``; records of any event time, including ones that carry no
    time at all, pass through untouched.
    """
    return (
        envelopes.withColumn("_arrival", F.current_timestamp())
        .withWatermark("_arrival", retention)
        .dropDuplicatesWithinWatermark(list(KEY_COLUMNS))
        .drop("_arrival")
    )


def landed_stream(envelopes: DataFrame, dedupe: bool = True) -> DataFrame:
    """Streaming envelope rows to rows of the raw table."""
    return landed_rows(drop_redeliveries(envelopes) if dedupe else envelopes)


def spread_by_hour(rows: DataFrame, writers_per_hour: int) -> DataFrame:
    """Route each hour's rows to ``writers_per_hour`` tasks before a
    partitioned sink, so a micro-batch writes about that many files per hour
    it touches instead of one per task and hour."""
    salt = F.pmod(F.xxhash64("channel", "message", "timestamp"), F.lit(writers_per_hour))
    return rows.repartition(*tables.HOUR_KEYS, salt)


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    partition_by=None,
    output_mode: str = "append",
    options: dict | None = None,
) -> StreamingQuery:
    """Start an append-only Parquet sink with a checkpoint; returns the query
    (the caller decides whether to wait for it)."""
    writer = (
        df.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .options(**(options or {}))
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def ingest_job(
    spark: SparkSession,
    topic: Topic,
    raw_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    dedupe: bool | None = None,
    sink_options: dict | None = None,
    writers_per_hour: int | None = None,
) -> StreamingQuery:
    """Start the topic-to-raw-table stream. ``trigger={"availableNow": True}``
    processes what is available and stops; the default runs every 10 seconds.

    A live micro-batch holds little but the current hour, so every task writes
    its own rows and nothing is shuffled. Set ``writers_per_hour`` for replays,
    whose batches hold many hours. Re-delivered copies are dropped only from
    mirrors of a topic by default, as Kafka yields each offset once.
    Bound the size of each micro-batch with the topic's
    ``max_offsets_per_trigger`` (or ``max_files_per_trigger``)."""
    rows = landed_stream(topic.read_stream(spark), not topic.brokers if dedupe is None else dedupe)
    if writers_per_hour:
        rows = spread_by_hour(rows, writers_per_hour)
    return start_file_sink(rows, raw_path, checkpoint, trigger, tables.HOUR_KEYS, options=sink_options)


def ingest_backfill(spark: SparkSession, topic: Topic, raw_path: str, dedupe: bool | None = None) -> None:
    """Rebuild the raw table in one batch from the whole retained topic.
    Hours present in the topic are replaced whole; reruns are idempotent.

    A Kafka topic yields each offset once, so re-delivered copies only occur
    in mirrors of a topic; by default they are dropped (a shuffle on the
    record key) only when reading a mirror."""
    if dedupe is None:
        dedupe = not topic.brokers
    envelopes = topic.read(spark)
    rows = landed_rows(distinct_records(envelopes) if dedupe else envelopes)
    tables.hour_partitioned_write(rows, raw_path, mode="overwrite", add_keys=False)


def quarantine_job(spark: SparkSession, topic: Topic, raw_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Land good records in the raw table and unreadable payloads in a
    quarantine table; every distinct record goes to exactly one of them."""
    good, bad = split_quarantine(topic.read(spark), topic.name)
    tables.hour_partitioned_write(landed_rows(good), raw_path, mode=mode, add_keys=False)
    tables.parquet_write(bad, quarantine_path, mode=mode)
