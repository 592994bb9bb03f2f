"""Keep hourly figures of chat as a table, and sum them up over trailing days.

Each new row is read and scored once. Its hour's counts, score sum and a sketch of its
distinct texts are merged into what is stored for that hour, however late it comes.
Longer periods are then added up from the stored hours, never from chat.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.functions import timebuckets as tb
from murmur.operators.scoring import scorer_udf
from murmur.plans.ingest import DEFAULT_TRIGGER
from murmur.sources.versions import VersionedTable

#: Size of the sketches of distinct texts (log2 of their slots): a standard error of about 0.8%.
SKETCH = 14
_SUMS = {"messages": F.sum, "scored": F.sum, "score_sum": F.sum, "texts": F.hll_union_agg}


def _merged(figures: DataFrame, *keys) -> DataFrame:
    return figures.groupBy(*keys).agg(*[merge(c).alias(c) for c, merge in _SUMS.items()])


def hourly_figures(scored: DataFrame) -> DataFrame:
    """Per channel and UTC hour of ``scored`` (channel, message, timestamp,
    sentiment_score), null channels left out: dt, messages, scored, score_sum and texts,
    a sketch of the distinct messages. Rows of one hour can be added up."""
    text = F.when(F.col("message").isNotNull(), F.xxhash64("message"))  # sketches skip empty texts
    hour = tb.hour_start(F.col("timestamp"))
    return (
        scored.where(F.col("channel").isNotNull())
        .groupBy("channel", hour.alias("hour"), tb.utc_date(hour).alias("dt"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("sentiment_score").alias("scored"),
            F.coalesce(F.sum(F.col("sentiment_score").cast("double")), F.lit(0.0)).alias("score_sum"),
            F.hll_sketch_agg(text, SKETCH).alias("texts"),
        )
    )


def add_figures(table: VersionedTable, new: DataFrame, batch: int) -> None:
    """Merge ``new`` hourly figures into ``table``, reading and writing only the days
    that they fall on. A batch that the table already holds changes nothing."""
    if not table.version():
        table.write(new.where("false"), ["dt"])
    if batch <= int(table.note() or -1):
        return
    days = [r.dt for r in new.select("dt").distinct().collect()]  # the calendar bounds them
    if days:
        stored = table.read().where(F.col("dt").isin(days))
        merged = _merged(stored.unionByName(new), "channel", "hour", "dt")
        table.replace_partitions(merged.hint("rebalance", "dt"), [f"dt={day}" for day in days], note=str(batch))


def rollup_job(chat: DataFrame, scorer: Callable[[str], float], root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start adding a stream of messages (channel, message, timestamp) to the hourly
    figures in the versioned table at ``root``.

    The table notes the micro-batch with its figures in one step, so a batch that is
    repeated after a crash isn't added twice. A table belongs to one checkpoint."""

    def add(batch: DataFrame, number: int) -> None:
        new = hourly_figures(batch).persist()
        try:
            add_figures(VersionedTable(batch.sparkSession, root), new, number)
        finally:
            new.unpersist()

    scored = chat.withColumn("sentiment_score", scorer_udf(scorer)(F.col("message")))
    return scored.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def trailing_figures(hourly: DataFrame, days: int = 7) -> DataFrame:
    """Per channel and day on which it has a row, over the ``days`` dates that end with
    it: messages, scored, avg_score and est_texts, the estimated distinct messages.

    Every day is added to the days it counts for, so a channel's history isn't one group."""
    daily = _merged(hourly, "channel", "dt")
    counted = daily.select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"))
    counted = counted.withColumn("day", F.date_add("dt", F.col("later")))
    sums = [merge(c).alias(c) for c, merge in _SUMS.items()]
    trailing = counted.groupBy("channel", "day").agg(*sums, F.min("later").alias("later")).where("later = 0")
    return trailing.select(
        "channel",
        "day",
        "messages",
        "scored",
        F.when(F.col("scored") > 0, F.col("score_sum") / F.col("scored")).alias("avg_score"),
        F.hll_sketch_estimate("texts").alias("est_texts"),
    )
