"""Order-dependent steps that stay parallel inside one huge group.

A running maximum or a previous-row lookup along an ordered key is naturally a
window over the whole group, which puts the group into one task. A single
topic partition or a busy channel can hold a large share of all rows, so these
helpers split each group into ordered chunks instead:

1. each chunk is summarised (its maximum, or its last value),
2. the summaries, one row per chunk, are combined along the chunk order,
3. each chunk is processed in its own task with the carried-in value.

The result equals the one-task window exactly; no group is ever held by a
single task, only a chunk of bounded width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _chunked(df: DataFrame, chunk: Column) -> DataFrame:
    return df.withColumn("_chunk", chunk)


def previous_value(
    df: DataFrame,
    groups: list[str],
    order_col: str,
    value_col: str,
    chunk: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row in ``order_col`` order
    within ``groups`` (null for the first row). ``chunk`` must be a
    non-decreasing function of ``order_col`` (e.g. ``floor(order / width)``).
    Rows tied in ``order_col`` get the value of some other tied row or of the
    row before the tie, so use it where ties are equal or absent."""
    c = _chunked(df, chunk)
    last = c.groupBy(*groups, "_chunk").agg(F.max_by(value_col, order_col).alias("_last"))
    carry = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*groups).orderBy("_chunk"))
    ).drop("_last")
    w = Window.partitionBy(*groups, "_chunk").orderBy(order_col)
    out = c.join(carry, [*groups, "_chunk"], "left").withColumn(
        out_col, F.coalesce(F.lag(value_col).over(w), F.col("_carry"))
    )
    return out.drop("_chunk", "_carry")


def running_max_before(
    df: DataFrame,
    groups: list[str],
    order_col: str,
    value_col: str,
    chunk: Column,
    out_col: str,
) -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among rows with a smaller
    ``order_col`` in the same group (null when there is none). ``order_col``
    must be unique within a group."""
    c = _chunked(df, chunk)
    tops = c.groupBy(*groups, "_chunk").agg(F.max(value_col).alias("_top"))
    carry = tops.withColumn(
        "_carry",
        F.max("_top").over(
            Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_top")
    w = Window.partitionBy(*groups, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = c.join(carry, [*groups, "_chunk"], "left").withColumn(
        out_col, F.greatest(F.max(value_col).over(w), F.col("_carry"))
    )
    return out.drop("_chunk", "_carry")
