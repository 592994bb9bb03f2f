"""Table maintenance: moving to the typed hour layout and compacting hours.

No job removes old files: the migration writes a new table, and compaction keeps the
hours it replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import timebuckets as tb
from murmur.sources import tables
from murmur.sources.versions import VersionedTable

TARGET_FILE_BYTES = 128 * 1024 * 1024


def legacy_layout_migration(legacy: DataFrame) -> DataFrame:
    """Rows of a table whose hour struct was its partition key (and so reads
    back as ``{start, end}`` text) in the typed layout: ``window`` as a struct
    and ``dt``/``hr`` from its start. Text that does not parse gives null
    ``window``, ``dt`` and ``hr``; the row stays."""
    w = tb.parse_window_text(F.col("window"))
    out = legacy.withColumn("window", w)
    start = F.col("window.start")
    return out.select(
        "channel",
        "message",
        "timestamp",
        "window",
        tb.utc_date(start).alias("dt"),
        tb.utc_hour_of_day(start).alias("hr"),
    )


def migrate_legacy_table(spark: SparkSession, legacy_path: str, new_path: str) -> DataFrame:
    """Write the typed layout of a legacy table to ``new_path``, partitioned by
    ``dt`` and ``hr``; returns the new table as read back."""
    migrated = legacy_layout_migration(tables.parquet_scan(spark, legacy_path))
    tables.hour_partitioned_write(migrated, new_path, add_keys=False)
    return tables.parquet_scan(spark, new_path)


def hour_sizes(spark: SparkSession, *folders: str) -> DataFrame:
    """``dt, hr, bytes, files`` of the data files under ``folders``, which lie in or
    are a ``dt``/``hr`` layout, from a distributed file listing (contents not read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(list(folders))
    dt, hr = (F.regexp_extract("path", f"/{key}=([^/]*)/", 1).alias(key) for key in tables.HOUR_KEYS)
    return files.groupBy(dt.cast("date").alias("dt"), hr.cast("int").alias("hr")).agg(F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files"))


def _compacted(table: DataFrame, sizes: DataFrame, target_bytes: int) -> tuple[list[str], DataFrame | None]:
    """The hours with more files than ``ceil(bytes / target_bytes)``, and their rows
    dealt to as many tasks as they are to have files."""
    wanted = F.greatest(F.ceil(F.col("bytes") / F.lit(target_bytes)), F.lit(1))
    hours = sizes.where(F.col("files") > wanted).select(*tables.HOUR_KEYS, wanted.alias("wanted")).collect()  # the calendar bounds them
    if not hours:
        return [], None
    loose = F.broadcast(table.sparkSession.createDataFrame(hours, "dt date, hr int, _wanted long"))
    share = F.pmod(F.xxhash64(*[c for c in table.columns if c not in tables.HOUR_KEYS]), F.col("_wanted"))
    rows = table.join(loose, list(tables.HOUR_KEYS)).repartition(*tables.HOUR_KEYS, share)
    return [f"dt={h.dt}/hr={h.hr}" for h in hours], rows.select(*table.columns)


def compact_table(table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the hours of ``table`` that have more files than
    ``ceil(hour bytes / target_bytes)``, with the same rows. Readers go over to all
    new files in one step. Hours that are compact are neither read nor written."""
    hours, rows = _compacted(table.read(), hour_sizes(table.spark, *table.folders()), target_bytes)
    if hours:
        table.replace_partitions(rows, hours)
    return table.read()


def compact_hours(spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """As :func:`compact_table`, for plain ``dt``/``hr`` folders under ``root``.

    The hours are first written beside the table, so a failed write changes nothing.
    Then each takes its old folder's place; a reader that lists the hour between the
    two moves doesn't find it, which a versioned table avoids. The old folders are
    kept beside the table. The table of a streaming sink is refused, because the
    sink's log names its files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root, "_spark_metadata")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise ValueError(f"{root} belongs to a streaming sink")
    hours, rows = _compacted(tables.parquet_scan(spark, root), hour_sizes(spark, root), target_bytes)
    if hours:
        new, old = tables.beside(root, "compacted"), tables.beside(root, "replaced")
        tables.parquet_write(rows, new, partition_by=tables.HOUR_KEYS)
        for folder in hours:
            tables.swap(spark, f"{new}/{folder}", f"{root}/{folder}", f"{old}/{folder}")
    return tables.parquet_scan(spark, root)
