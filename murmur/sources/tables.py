"""Parquet tables: scans, writes and the hour-partitioned layout.

The landed table is laid out as one directory per UTC hour, ``dt=<date>/hr=<h>``,
with typed partition keys so that filters on time prune whole directories.
Reading a streaming sink from its root honours the sink's commit log, so files
of unfinished or failed batches are never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import timebuckets as tb

HOUR_KEYS = ("dt", "hr")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet dataset per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The location to give a file stream. A pattern that fits only the table's
    own name reads it whether it is one file or a folder of files."""
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def parquet_scan(spark: SparkSession, root: str, schema=None, options: dict | None = None) -> DataFrame:
    """Read a whole Parquet dataset from its root: the schema is taken from the
    files (or given), partitions are discovered, and a streaming sink's commit
    log limits the scan to committed files."""
    reader = spark.read.options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def parquet_write(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by=None,
    options: dict | None = None,
) -> None:
    """Write ``df`` as Parquet. The default mode fails if ``path`` exists, so a
    finished table is never overwritten by accident."""
    writer = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def with_hour_keys(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add the partition keys ``dt DATE`` and ``hr INT``: the UTC date and hour
    of the hour holding ``ts_col``."""
    ts = F.col(ts_col)
    return df.withColumn("dt", tb.utc_date(ts)).withColumn("hr", tb.utc_hour_of_day(ts))


def hour_partitioned_write(
    df: DataFrame, path: str, mode: str = "errorifexists", ts_col: str = "timestamp", add_keys: bool = True
) -> None:
    """Write ``df`` as one directory per UTC date and hour.

    Rows are rebalanced on the hour keys before the write: adaptive execution
    splits a heavy hour over several tasks and merges light ones, so each task
    writes a few full files instead of one small file per hour it touched.
    ``mode="overwrite"`` replaces only the hours present in ``df``.
    """
    out = with_hour_keys(df, ts_col) if add_keys else df
    out = out.hint("rebalance", *HOUR_KEYS)
    writer = out.write.mode(mode).partitionBy(*HOUR_KEYS)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Write ``df`` beside the table at ``path``, then put it in its place.

    The old table stays readable until the new one is complete, and is kept
    under the location returned here; a failed write changes nothing."""
    new = beside(path, "new")
    parquet_write(df, new, partition_by=partition_by)
    return swap(df.sparkSession, new, path)


def beside(path: str, purpose: str) -> str:
    """An unused location next to ``path``."""
    return f"{path.rstrip('/')}.{purpose}-{uuid.uuid4().hex[:12]}"


def swap(spark: SparkSession, new: str, path: str, old: str | None = None) -> str:
    """Move what is at ``path``, if anything, to ``old`` and ``new`` to ``path``."""
    old = old or beside(path, "replaced")
    at = {p: spark._jvm.org.apache.hadoop.fs.Path(p) for p in (new, path, old)}
    files = at[path].getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(at[old].getParent())
    had = files.exists(at[path])
    if had and not files.rename(at[path], at[old]):
        raise OSError(f"can't move {path}")
    if not files.rename(at[new], at[path]):
        if had:
            files.rename(at[old], at[path])
        raise OSError(f"can't move {new}")
    return old
