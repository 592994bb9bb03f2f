"""Scoring the raw table into the processed table.

* :func:`scoring_job` rescores all history into a new table (an existing
  target is an error unless an overwrite mode is given).
* :func:`rescoring_job` replaces an existing processed table, e.g. after a
  lexicon change; :func:`rescore_table` does so in one step.
* :func:`incremental_scoring` scores only raw hours that are missing or
  incomplete in a processed table partitioned by hour, replacing those hours
  whole and leaving complete hours untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.scoring import add_sentiment_column, preview
from murmur.session import materialise
from murmur.sources import tables
from murmur.sources.versions import VersionedTable

OUTPUT_COLUMNS = ["channel", "message", "timestamp", "window", "sentiment_score"]


def score_table(
    raw: DataFrame,
    lexicon: DataFrame | None,
    modifiers: DataFrame | None,
    scorer: Callable[[str], float] | None = None,
) -> DataFrame:
    """Every raw row, columns unchanged, plus ``sentiment_score``."""
    return add_sentiment_column(raw, lexicon, modifiers, scorer)


def scoring_job(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    lexicon: DataFrame | None,
    modifiers: DataFrame | None,
    mode: str = "errorifexists",
    scorer: Callable[[str], float] | None = None,
    preview_rows: int = 20,
) -> DataFrame:
    """Read the raw table from its root, score every row, write the processed
    table and print a preview of the written rows. Returns the processed table
    as read back.

    A landed table's hour keys stay partition keys, which later incremental runs
    need. ``mode="overwrite"`` writes a complete new table before it takes the
    old one's place."""
    raw = tables.parquet_scan(spark, raw_path)
    scored = score_table(raw, lexicon, modifiers, scorer)
    keys = tables.HOUR_KEYS if set(tables.HOUR_KEYS) <= set(raw.columns) else None
    if mode == "overwrite":
        tables.replace_table(scored, processed_path, keys)
    else:
        tables.parquet_write(scored, processed_path, mode, keys)
    out = tables.parquet_scan(spark, processed_path)
    if preview_rows:
        preview(out, preview_rows)
    return out


def rescoring_job(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    lexicon: DataFrame | None,
    modifiers: DataFrame | None,
    scorer: Callable[[str], float] | None = None,
    preview_rows: int = 20,
) -> DataFrame:
    """Replace the processed table with a fresh scoring of all raw history."""
    return scoring_job(spark, raw_path, processed_path, lexicon, modifiers, "overwrite", scorer, preview_rows)


def rescore_table(
    spark: SparkSession,
    raw_path: str,
    table: VersionedTable,
    lexicon: DataFrame | None,
    modifiers: DataFrame | None,
    scorer: Callable[[str], float] | None = None,
) -> DataFrame:
    """Replace a versioned processed table with a fresh scoring of all raw history.
    Readers see the old scores until all new ones are there."""
    raw = tables.parquet_scan(spark, raw_path)
    keys = tables.HOUR_KEYS if set(tables.HOUR_KEYS) <= set(raw.columns) else ()
    table.write(score_table(raw, lexicon, modifiers, scorer), keys)
    return table.read()


def incremental_scoring(
    spark: SparkSession,
    raw_path: str,
    processed_path: str,
    lexicon: DataFrame | None,
    modifiers: DataFrame | None,
    scorer: Callable[[str], float] | None = None,
) -> DataFrame:
    """Bring a processed table partitioned by hour up to date. The keys are
    ``dt`` and ``hr`` if the raw table has them, else the text ``window``; a
    table that isn't partitioned by them is refused before anything is written.

    A raw hour is rescored when the processed table lacks it or holds a
    different number of rows for it; those hours are replaced whole (dynamic
    partition overwrite). The set of stale hours, one row per hour, is
    written down first so the plan never reads the folder it overwrites."""
    raw = tables.parquet_scan(spark, raw_path)
    processed = tables.parquet_scan(spark, processed_path)
    keys = list(tables.HOUR_KEYS) if set(tables.HOUR_KEYS) <= set(raw.columns) else ["window"]
    if not all(f"/{key}=" in file for file in processed.inputFiles()[:1] for key in keys):
        raise ValueError(f"{processed_path} is not partitioned by {', '.join(keys)}")
    raw_counts = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("_raw"))
    done_counts = processed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_done"))
    stale = raw_counts.join(done_counts, keys, "left").where(F.col("_done").isNull() | (F.col("_done") != F.col("_raw")))
    todo = raw.join(materialise(stale.select(*keys), "stale-hours"), keys, "left_semi")
    scored = score_table(todo, lexicon, modifiers, scorer).hint("rebalance", *keys)
    (
        scored.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(processed_path)
    )
    return tables.parquet_scan(spark, processed_path).select(*OUTPUT_COLUMNS)
