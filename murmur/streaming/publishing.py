"""Publish a stream to a topic so that a killed run repeats and loses nothing.

A topic has no transactions that span a micro-batch and the checkpoint. A ledger notes
when each micro-batch began and that it ended. A batch that began but didn't end may be
in the topic in part: the restarted run reads what has been published since the batch
began, and adds only what is missing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.functions import payload as pl
from murmur.operators.records import json_parse
from murmur.operators.scoring import scorer_udf
from murmur.plans.ingest import DEFAULT_TRIGGER, drop_redeliveries
from murmur.sources.topics import Topic

RECORD = "partition INT, offset LONG, channel STRING, message STRING, timestamp TIMESTAMP, sentiment_score FLOAT"
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
#: How far the clocks of the ledger's store and the topic may differ.
CLOCKS = timedelta(minutes=10)


class Ledger:
    """Begun and finished micro-batches, as empty files in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = lambda name: spark._jvm.org.apache.hadoop.fs.Path(folder, name)
        self._files = self._path("x").getFileSystem(spark._jsc.hadoopConfiguration())

    def begin(self, batch: int) -> datetime | None:
        """Note that ``batch`` begins; if it did before, the time of that."""
        path = self._path(f"begun-{batch}")
        if self._files.exists(path):
            return datetime.fromtimestamp(self._files.getFileStatus(path).getModificationTime() / 1000, timezone.utc)
        self._files.create(path).close()
        return None

    def is_finished(self, batch: int) -> bool:
        return self._files.exists(self._path(f"finished-{batch}"))

    def finish(self, batch: int) -> None:
        self._files.create(self._path(f"finished-{batch}")).close()


def read_records(published: DataFrame) -> DataFrame:
    """The columns of the records that :func:`publish_once` writes."""
    return published.select(F.from_json(F.col("value").cast("string"), RECORD, _TIMES).alias("record")).select("record.*")


def scored_records(envelopes: DataFrame, scorer: Callable[[str], float]) -> DataFrame:
    """Envelope rows with their parsed message and its sentiment score."""
    return json_parse(envelopes, keep=("partition", "offset", "timestamp")).withColumn("sentiment_score", scorer_udf(scorer)(F.col("message")))


def publish_once(
    envelopes: DataFrame, scorer: Callable[[str], float], output: Topic, ledger: Ledger, checkpoint: str, trigger: dict | None = None, dedupe: bool = True
) -> StreamingQuery:
    """Start publishing the scored messages of a stream of one topic's envelope rows.

    Records are known by their partition and offset. One run at a time may use a
    checkpoint and its ledger."""

    def publish(batch: DataFrame, number: int) -> None:
        if ledger.is_finished(number):
            return
        begun = ledger.begin(number)
        if begun:
            there = read_records(output.read_since(batch.sparkSession, begun - CLOCKS)).select("partition", "offset")
            batch = batch.join(there, ["partition", "offset"], "left_anti")
        record = F.struct(*[f.split()[0] for f in RECORD.split(", ")])
        output.publish(scored_records(batch, scorer).select(pl.encode_json(record).alias("value")))
        ledger.finish(number)

    rows = drop_redeliveries(envelopes) if dedupe else envelopes
    return rows.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()
