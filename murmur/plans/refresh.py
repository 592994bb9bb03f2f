"""Take valences learnt from human ratings into the lexicon and rescore all chat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.ratings import lexicon_calibration
from murmur.operators.scoring import add_sentiment_column, label_column
from murmur.sources import tables
from murmur.sources.versions import VersionedTable

LEAST_MESSAGES = 5


def refreshed_lexicon(rated: DataFrame, lexicon: DataFrame, least_messages: int = LEAST_MESSAGES) -> DataFrame:
    """``lexicon`` with the valence that people's labels suggest for each token found in
    at least ``least_messages`` rated messages; everything else as it is."""
    learnt = lexicon_calibration(rated, lexicon, least_messages).select(F.col("token").alias("_token"), "new_valence").distinct()
    valence = F.coalesce("new_valence", "valence").cast(lexicon.schema["valence"].dataType)
    return lexicon.join(learnt, F.lower("token") == F.col("_token"), "left").withColumn("valence", valence).select(*lexicon.columns)


def lexicon_refresh_job(raw: DataFrame, rated: DataFrame, lexicon: DataFrame, modifiers: DataFrame, lexicon_path: str, table: VersionedTable) -> DataFrame:
    """Write the refreshed lexicon to ``lexicon_path`` and every row of ``raw`` with its
    new score and the one before (previous_score) to ``table``, whose readers see the
    last version until all rows are there.

    Returns for each channel with messages: scored, the mean under either lexicon
    (old_avg, new_avg) and how many messages change their label (relabelled)."""
    tables.parquet_write(refreshed_lexicon(rated, lexicon), lexicon_path)
    refreshed = tables.parquet_scan(raw.sparkSession, lexicon_path)
    before = add_sentiment_column(raw, lexicon, modifiers, out_col="previous_score")
    table.write(add_sentiment_column(before, refreshed, modifiers))
    old, new = F.col("previous_score"), F.col("sentiment_score")
    return table.read().where("channel is not null and message is not null").groupBy("channel").agg(
        F.count(F.lit(1)).alias("scored"),
        F.avg(old.cast("double")).alias("old_avg"),
        F.avg(new.cast("double")).alias("new_avg"),
        F.sum((label_column(old) != label_column(new)).cast("int")).alias("relabelled"),
    )
