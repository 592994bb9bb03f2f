"""The chat topic: reading envelopes and publishing records.

A :class:`Topic` names a topic and where it lives. With ``brokers`` set it is a
Kafka topic read and written through Spark's Kafka connector; with ``path`` set
it is a Parquet copy of the topic in the envelope schema (an archive or mirror
of the topic), read as a batch or as a file stream. Either way the rows have
the envelope schema, so every downstream step is the same.

Consumers start from the earliest offsets and tolerate lost offsets by
default. Producers write unkeyed records acknowledged by all in-sync replicas.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.schemas import ENVELOPE_SCHEMA

DEFAULT_TOPIC = "live_chat"
KEY_COLUMNS = ("topic", "partition", "offset")


@dataclass(frozen=True)
class Topic:
    """A topic by name, on brokers or as a Parquet envelope folder."""

    name: str | None = DEFAULT_TOPIC
    brokers: str | None = None
    path: str | None = None
    path_glob: str | None = None
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = False
    max_offsets_per_trigger: int | None = None
    max_files_per_trigger: int | None = None
    kafka_options: dict = field(default_factory=dict)

    def __post_init__(self):
        if not self.brokers and not self.path:
            raise ValueError("a topic needs brokers or a path")
        if self.brokers and not self.name:
            raise ValueError("a Kafka topic needs a name")

    # ----------------------------------------------------------- consumer side

    def consumer_options(self) -> dict:
        opts = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(self.max_offsets_per_trigger)
        opts.update(self.kafka_options)
        return opts

    def _file_options(self) -> dict:
        opts = {}
        if self.path_glob:
            opts["pathGlobFilter"] = self.path_glob
        return opts

    def read(self, spark: SparkSession) -> DataFrame:
        """The topic's retained records as a batch of envelope rows."""
        if self.brokers:
            opts = self.consumer_options()
            opts.pop("maxOffsetsPerTrigger", None)
            return spark.read.format("kafka").options(**opts).load()
        df = spark.read.schema(ENVELOPE_SCHEMA).options(**self._file_options()).parquet(self.path)
        return self._only_this_topic(df)

    def read_since(self, spark: SparkSession, time: datetime) -> DataFrame:
        """The records published at ``time`` or later, and maybe some earlier ones of
        the same files."""
        if self.brokers:
            since = {"startingTimestamp": str(int(time.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
            return replace(self, kafka_options={**self.kafka_options, **since}).read(spark)
        return self._only_this_topic(spark.read.schema(ENVELOPE_SCHEMA).options(**self._file_options(), modifiedAfter=time.strftime("%Y-%m-%dT%H:%M:%S"), timeZone="UTC").parquet(self.path))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """The topic as an unbounded stream of envelope rows."""
        if self.brokers:
            return spark.readStream.format("kafka").options(**self.consumer_options()).load()
        reader = spark.readStream.schema(ENVELOPE_SCHEMA).options(**self._file_options())
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return self._only_this_topic(reader.parquet(self.path))

    def _only_this_topic(self, df: DataFrame) -> DataFrame:
        # A folder may mirror several topics; ``name=None`` keeps them all.
        return df if self.name is None else df.where(F.col("topic") == F.lit(self.name))

    # ----------------------------------------------------------- producer side

    def producer_options(self) -> dict:
        opts = {"kafka.bootstrap.servers": self.brokers, "topic": self.name, "kafka.acks": "all"}
        opts.update(self.kafka_options)
        return opts

    def _records(self, records: DataFrame) -> DataFrame:
        key = records["key"] if "key" in records.columns else F.lit(None).cast("binary")
        return records.select(key.cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))

    def publish(self, records: DataFrame) -> None:
        """Append ``records`` (a ``value`` column, optional ``key``) to the topic."""
        out = self._records(records)
        if self.brokers:
            out.write.format("kafka").options(**self.producer_options()).save()
        else:
            out.withColumn("topic", F.lit(self.name)).write.mode("append").parquet(self.path)

    def publish_stream(self, records: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Continuously append a stream of records; returns the running query."""
        out = self._records(records)
        if self.brokers:
            writer = out.writeStream.format("kafka").options(**self.producer_options())
        else:
            writer = out.withColumn("topic", F.lit(self.name)).writeStream.format("parquet").option(
                "path", self.path
            )
        writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"}))
        return writer.start()


def distinct_records(envelopes: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``: re-delivered copies, which are
    exact copies, count once."""
    return envelopes.dropDuplicates(list(KEY_COLUMNS))


def topic_source(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every retained record of ``topic`` once, envelope columns unchanged."""
    return distinct_records(topic.read(spark))
