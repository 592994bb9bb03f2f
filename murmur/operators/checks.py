"""Consistency checks between the landed, processed and scored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions import timebuckets as tb
from murmur.operators.scoring import scorer_udf

ROW_KEY = ["channel", "message", "timestamp", "window"]
SCORE_TOLERANCE = 1e-4


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def window_consistency_check(raw: DataFrame) -> DataFrame:
    """Per UTC hour of record time: rows, rows not in the hour their window
    text names (or whose text does not parse, or is not one hour wide), and
    unparsable texts."""
    w = tb.parse_window_text(F.col("window"))
    rows = raw.select("timestamp", w.alias("_w"))
    start, end = F.col("_w.start"), F.col("_w.end")
    bad = (
        F.col("_w").isNull()
        | ((F.unix_micros(end) - F.unix_micros(start)) != F.lit(tb.HOUR_US))
        | (F.col("timestamp") < start)
        | (F.col("timestamp") >= end)
    )
    return rows.groupBy(tb.hour_start(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(bad).alias("inconsistent"),
        _count_if(F.col("_w").isNull()).alias("unparsable"),
    )


def scoring_reconciliation(
    raw: DataFrame, processed: DataFrame, scorer: Callable[[str], float], tolerance: float = SCORE_TOLERANCE
) -> DataFrame:
    """Per raw window text: raw rows, processed rows, raw rows without a
    processed match, processed rows without a raw match (rows match on
    ``channel, message, timestamp, window`` as multisets) and processed rows
    whose score is out of [-1, 1] or differs from ``scorer`` by more than
    ``tolerance``.

    Matching needs no join: both sides are counted per row key in one
    grouping (which compares nulls as equal), and per key the surplus on
    either side is what is missing or extra."""
    expected = scorer_udf(scorer)(F.col("message"))
    s = F.col("sentiment_score")
    bad = (
        (s.isNotNull() & ((s < -1) | (s > 1)))
        | (s.isNull() != F.col("_expected").isNull())
        | (F.abs(s - F.col("_expected")) > tolerance)
    )
    proc = processed.withColumn("_expected", expected).select(
        *ROW_KEY, F.lit(0).alias("_r"), F.lit(1).alias("_p"), F.coalesce(bad, F.lit(False)).cast("int").alias("_bad")
    )
    both = raw.select(*ROW_KEY, F.lit(1).alias("_r"), F.lit(0).alias("_p"), F.lit(0).alias("_bad")).unionByName(proc)
    per_key = both.groupBy(*ROW_KEY).agg(F.sum("_r").alias("r"), F.sum("_p").alias("p"), F.sum("_bad").alias("b"))
    per_window = per_key.groupBy("window").agg(
        F.sum("r").cast("long").alias("raw_rows"),
        F.sum("p").cast("long").alias("processed_rows"),
        F.sum(F.greatest(F.col("r") - F.col("p"), F.lit(0))).cast("long").alias("missing"),
        F.sum(F.greatest(F.col("p") - F.col("r"), F.lit(0))).cast("long").alias("extra"),
        F.sum("b").cast("long").alias("bad_scores"),
    )
    return per_window.where(F.col("raw_rows") > 0)
