"""Label chat from its lexicon score with thresholds fitted to human ratings.

Scores are whole numbers of ten-thousandths here, so that a score of 0.07 reaches the
threshold 0.07. Which thresholds give a message its human label depends only on how
many whole hundredths its score has. Channels are therefore reduced to counts by
hundredth, and a running sum over these gives the hits at every threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.operators.ratings import majority_rated
from murmur.operators.scoring import LABELS
from murmur.session import materialise

STEPS = 100  # thresholds are 0.01, 0.02 and so on up to 1
USUAL = 5  # the fixed threshold, in hundredths
LEAST_MESSAGES = 20


def label_at(score: Column, step: Column) -> Column:
    """The label of a score at a threshold of ``step`` hundredths."""
    units = F.round(score.cast("double") * 10_000).cast("int")
    positive, neutral, negative = LABELS
    return F.when(units >= 100 * step, positive).when(units <= -100 * step, negative).when(score.isNotNull(), neutral)


def best_steps(rated: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``, the threshold (step) at which most of ``rated`` (sentiment_score,
    majority) get their label, and the number of messages. Of equally good ones the
    nearest to the usual threshold is taken, then the smaller."""
    units = F.round(F.col("sentiment_score").cast("double") * 10_000).cast("int")
    positive, neutral, negative = LABELS
    own_side = F.when(F.col("majority") == positive, units).when(F.col("majority") == negative, -units)
    # A rated side is hit up to its own hundredth, neutral from the next one on.
    change = F.when(F.col("majority") == neutral, 1).otherwise(-1)
    last = F.floor(F.greatest(F.coalesce(own_side, F.abs(units)), F.lit(0)) / 100)
    changes = rated.groupBy(*keys, (F.least(last, F.lit(STEPS)) + 1).alias("step")).agg(F.sum(change).alias("change"), F.count(F.lit(1)).alias("n"))
    groups = changes.groupBy(*keys).agg(F.sum("n").alias("messages"))
    steps = groups.select("*", F.explode(F.expr(f"sequence(1L, {STEPS}L)")).alias("step"))
    so_far = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy(*keys).orderBy("step"))
    hits = steps.join(changes.drop("n"), [*keys, "step"], "left").withColumn("hits", so_far)
    order = F.struct(-F.col("hits"), F.abs(F.col("step") - USUAL), "step")
    return hits.groupBy(*keys).agg(F.min_by("step", order).alias("step"), F.first("messages").alias("messages"))


@dataclass(frozen=True)
class Calibrated:
    """Labelled chat, and how often both labels equal the human one on held-out messages."""

    labels: DataFrame
    held_out: int
    agreement: float | None
    fixed_agreement: float | None


def scorer_calibrated_labels(scored: DataFrame, rated: DataFrame, score, least_messages: int = LEAST_MESSAGES) -> Calibrated:
    """Every row of ``scored`` (channel, message, timestamp, sentiment_score) with the
    threshold of its channel, the label there and the label at 0.05 (fixed_label).

    ``score`` adds sentiment_score to a table of messages. Thresholds are fitted to
    rated messages whose length isn't divisible by 5; the others are held out. Null
    channels, and those with fewer than ``least_messages``, have the threshold that
    suits all training messages best, or 0.05 if there are none."""
    known = materialise(score(majority_rated(rated)).select("channel", "message", "majority", "sentiment_score"), "scored-ratings")
    training = known.where(F.length("message") % 5 != 0)
    common = best_steps(training.withColumn("all", F.lit(1)), "all").first()
    own = best_steps(training, "channel").where(F.col("messages") >= least_messages)
    own = materialise(own.select(F.col("channel").alias("_channel"), "step"), "thresholds")

    def labelled(df: DataFrame) -> DataFrame:
        step = F.coalesce("step", F.lit(common.step if common else USUAL))
        found = df.join(own, F.col("channel") == F.col("_channel"), "left").withColumn("step", step)
        fixed = label_at(F.col("sentiment_score"), F.lit(USUAL))
        return found.select(*df.columns, (F.col("step") / 100).alias("threshold"), label_at(F.col("sentiment_score"), F.col("step")).alias("label"), fixed.alias("fixed_label"))

    share = lambda c: F.avg((F.col(c) == F.col("majority")).cast("int"))
    held = labelled(known.where(F.length("message") % 5 == 0)).agg(F.count(F.lit(1)), share("label"), share("fixed_label")).first()
    return Calibrated(labelled(scored.select("channel", "message", "timestamp", "sentiment_score")), *held)
