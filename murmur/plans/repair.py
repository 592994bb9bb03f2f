"""Repair the landed table from the topic.

Both hold the same messages if nothing went wrong. Rows are compared as a multiset of
channel, message and time, since messages carry no id. Hours that differ, and folders
that hold rows of other hours, are written anew from the topic in one step; all other
hours stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import timebuckets as tb
from murmur.operators.records import landed_rows
from murmur.session import materialise
from murmur.sources import tables
from murmur.sources.topics import Topic, distinct_records
from murmur.sources.versions import VersionedTable


def _misfiled() -> Column:
    time = F.col("timestamp")
    return ~(F.col("dt").eqNullSafe(tb.utc_date(time)) & F.col("hr").eqNullSafe(tb.utc_hour_of_day(time)))


def compare_landed(wanted: DataFrame, landed: DataFrame) -> DataFrame:
    """Per UTC hour of ``timestamp`` in either table: topic_records, landed_rows,
    lost (records without a row), extra (rows without a record) and misfiled (rows
    in another hour's folder)."""
    side = lambda df, record, misfiled: df.select("channel", "message", "timestamp", F.lit(record).alias("record"), F.lit(1 - record).alias("row"), misfiled.cast("int").alias("misfiled"))
    both = side(wanted, 1, F.lit(0)).union(side(landed, 0, _misfiled()))
    matched = both.groupBy("channel", "message", "timestamp").agg(*[F.sum(c).alias(c) for c in ("record", "row", "misfiled")])
    over = F.col("record") - F.col("row")
    return matched.groupBy(tb.hour_start(F.col("timestamp")).alias("hour")).agg(
        F.sum("record").alias("topic_records"),
        F.sum("row").alias("landed_rows"),
        F.sum(F.greatest(over, F.lit(0))).alias("lost"),
        F.sum(F.greatest(-over, F.lit(0))).alias("extra"),
        F.sum("misfiled").alias("misfiled"),
    )


def landing_repair_job(spark: SparkSession, topic: Topic, table: VersionedTable) -> DataFrame:
    """Bring ``table``, partitioned by ``dt`` and ``hr``, in line with ``topic``.
    Returns what :func:`compare_landed` found, with the rows of each hour afterwards
    (repaired_rows). If nothing differs, the table keeps its version."""
    records = topic.read(spark)
    wanted = landed_rows(records if topic.brokers else distinct_records(records))
    landed = table.read()
    report = materialise(compare_landed(wanted, landed), "landing-report")
    hour = F.col("hour")
    differing = report.where("lost + extra + misfiled > 0").select(tb.utc_date(hour).alias("dt"), tb.utc_hour_of_day(hour).alias("hr"))
    damaged = materialise(differing.union(landed.where(_misfiled()).select("dt", "hr")).distinct(), "damaged-hours")
    hours = damaged.collect()  # the calendar bounds them
    if hours:
        rows = wanted.join(damaged, list(tables.HOUR_KEYS), "left_semi").select(*landed.columns)
        table.replace_partitions(rows.hint("rebalance", *tables.HOUR_KEYS), [f"dt={h.dt}/hr={h.hr}" for h in hours])
    after = table.read().groupBy(tb.hour_start(F.col("timestamp")).alias("_hour")).agg(F.count(F.lit(1)).alias("rows"))
    return report.join(after, hour == F.col("_hour"), "left").select(*report.columns, F.coalesce("rows", F.lit(0)).alias("repaired_rows"))
