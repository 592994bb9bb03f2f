"""Land the chat topic and keep a log of what every micro-batch delivered.

A batch's rows and its log entry lie in folders named after the batch. If a run dies in
between, the restarted one writes both anew, so neither is lost or repeated. Metrics
sent to a listener would be lost if the run died before they were written down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.operators.records import landed_rows
from murmur.plans.ingest import DEFAULT_TRIGGER, drop_redeliveries, spread_by_hour
from murmur.sources import tables
from murmur.sources.topics import Topic


def delivered(records: DataFrame) -> DataFrame:
    """Per topic partition of ``records`` (each once): records, payload_bytes (none for
    a null value) and latest_offset."""
    return records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).alias("payload_bytes"),
        F.max("offset").alias("latest_offset"),
    )


def logged_ingest_job(
    spark: SparkSession,
    topic: Topic,
    raw_path: str,
    log_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    dedupe: bool | None = None,
    writers_per_hour: int | None = None,
) -> StreamingQuery:
    """Start landing ``topic`` in ``raw_path``, partitioned by ``batch``, ``dt`` and
    ``hr``, and log each micro-batch in ``log_path`` when it has landed: ``batch`` and
    the columns of :func:`delivered`. Batches without records leave no row.

    Both can be read while the stream runs. They belong to one checkpoint, since another
    one numbers its batches from the start and would replace them.

    Every task writes its own rows, which suits live batches of little but the current
    hour. Set ``writers_per_hour`` for replays: their batches hold many hours, and each
    task would write a small file for every one."""

    def land(batch: DataFrame, number: int) -> None:
        batch.persist()
        try:
            rows = landed_rows(batch)
            if writers_per_hour:
                rows = spread_by_hour(rows, writers_per_hour)
            tables.parquet_write(rows, f"{raw_path}/batch={number}", "overwrite", tables.HOUR_KEYS)
            tables.parquet_write(delivered(batch), f"{log_path}/batch={number}", "overwrite")
        finally:
            batch.unpersist()

    envelopes = topic.read_stream(spark)
    records = drop_redeliveries(envelopes) if (not topic.brokers if dedupe is None else dedupe) else envelopes
    return records.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()
