"""Reading and writing tables on S3-compatible object stores.

Settings are passed as Hadoop options of each read or write (``fs.s3a.*``), or
as ``spark.hadoop.*`` session settings, never through private handles. Any
Hadoop URI works (``s3a://``, ``gs://``, ``abfss://``, ``hdfs://``,
``file://``); the S3A settings simply do not apply to other schemes.
Credentials are never printed: the settings object masks them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Upload part size used by the streaming landing job: 100 MiB.
STREAM_MULTIPART_SIZE = 100 * 1024 * 1024


@dataclass(frozen=True)
class ObjectStore:
    """Endpoint and static keys of an S3-compatible store."""

    endpoint: str | None = None
    access_key: str | None = None
    secret_key: str | None = None
    path_style: bool = True
    multipart_size: int | None = None

    def __repr__(self) -> str:
        masked = "***" if self.access_key or self.secret_key else None
        return (
            f"ObjectStore(endpoint={self.endpoint!r}, access_key={masked!r}, secret_key={masked!r}, "
            f"path_style={self.path_style}, multipart_size={self.multipart_size})"
        )

    __str__ = __repr__

    def for_stream(self) -> ObjectStore:
        """The same store with the upload part size of the streaming job."""
        return ObjectStore(self.endpoint, self.access_key, self.secret_key, self.path_style, STREAM_MULTIPART_SIZE)

    def hadoop_options(self) -> dict:
        """``fs.s3a.*`` options for one read or write."""
        opts = {"fs.s3a.path.style.access": str(self.path_style).lower()}
        if self.endpoint:
            opts["fs.s3a.endpoint"] = self.endpoint
        if self.access_key:
            opts["fs.s3a.access.key"] = self.access_key
        if self.secret_key:
            opts["fs.s3a.secret.key"] = self.secret_key
        if self.multipart_size:
            opts["fs.s3a.multipart.size"] = str(self.multipart_size)
        return opts

    def session_conf(self) -> dict:
        """The same settings as ``spark.hadoop.*`` entries for a session builder."""
        return {f"spark.hadoop.{k}": v for k, v in self.hadoop_options().items()}


def read_parquet(spark: SparkSession, uri: str, store: ObjectStore | None = None) -> DataFrame:
    reader = spark.read
    if store is not None:
        reader = reader.options(**store.hadoop_options())
    return reader.parquet(uri)


def write_parquet(
    df: DataFrame, uri: str, store: ObjectStore | None = None, mode: str = "errorifexists", partition_by=None
) -> None:
    writer = df.write.mode(mode)
    if store is not None:
        writer = writer.options(**store.hadoop_options())
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)
