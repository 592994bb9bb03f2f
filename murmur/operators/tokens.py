"""Token, mention and copypasta reports over message text.

Each message is tokenised once on the JVM (split, punctuation rule, lower
case). Per row, a token's uses are folded into one ``(token, uses)`` entry
before exploding, so "rows containing the token" needs no row id. Counts are
then aggregated per ``(token, channel)`` before per ``token``: partial
aggregation keeps a very common token or a busy channel from landing whole
in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.functions import timebuckets as tb
from murmur.operators.components import component_roots


def token_uses(raw: DataFrame, tokens_col=None) -> DataFrame:
    """One row per (message row, distinct token): ``channel, timestamp, token, uses``."""
    toks = tokens_col if tokens_col is not None else tx.lower_tokens(F.col("message"))
    rows = raw.where(F.col("message").isNotNull()).select("channel", "timestamp", toks.alias("_toks"))
    per_row = rows.select(
        "channel",
        "timestamp",
        F.explode(
            F.transform(
                F.array_distinct("_toks"),
                lambda t: F.struct(t.alias("token"), F.size(F.filter("_toks", lambda x: x == t)).alias("uses")),
            )
        ).alias("_u"),
    )
    return per_row.select("channel", "timestamp", "_u.token", "_u.uses")


def _token_counts(uses: DataFrame, extra=()) -> DataFrame:
    per_channel = uses.groupBy("token", "channel").agg(
        F.sum("uses").cast("long").alias("occ"), F.count(F.lit(1)).alias("rows"), *extra
    )
    return per_channel.groupBy("token").agg(
        F.sum("occ").cast("long").alias("occurrences"),
        F.sum("rows").cast("long").alias("messages"),
        F.count("channel").alias("channels"),
    )


def token_frequency(raw: DataFrame) -> DataFrame:
    """Per lower-cased token over all non-null messages: uses, rows containing
    it and distinct channels using it."""
    return _token_counts(token_uses(raw))


def mention_counts(raw: DataFrame) -> DataFrame:
    """Per mentioned user ('@name', lower-cased): mentions, rows with a mention,
    distinct channels and first mention time."""
    uses = token_uses(raw, tx.mentions(F.col("message"))).withColumnRenamed("token", "user")
    per_channel = uses.groupBy("user", "channel").agg(
        F.sum("uses").cast("long").alias("m"), F.count(F.lit(1)).alias("r"), F.min("timestamp").alias("t")
    )
    return per_channel.groupBy("user").agg(
        F.sum("m").cast("long").alias("mentions"),
        F.sum("r").cast("long").alias("messages"),
        F.count("channel").alias("channels"),
        F.min("t").alias("first_seen"),
    )


def _vocabulary(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    lex = lexicon.select(F.lower("token").alias("token"), F.lit(True).alias("in_lexicon"), F.lit(False).alias("in_modifiers"))
    mods = modifiers.select(F.lower("token").alias("token"), F.lit(False).alias("in_lexicon"), F.lit(True).alias("in_modifiers"))
    return (
        lex.unionByName(mods)
        .groupBy("token")
        .agg(F.max("in_lexicon").alias("in_lexicon"), F.max("in_modifiers").alias("in_modifiers"))
    )


def lexicon_coverage(raw: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Per channel: rows, tokens, tokens known to the lexicon and to the
    modifier list, rows with a lexicon token, and the lexicon share of tokens.

    Rows are first collapsed to distinct ``(channel, message)`` with their
    multiplicity (partial aggregation folds repeated copypasta map-side).
    Each distinct text is tokenised and looked up in the broadcast vocabulary
    and summed back without a further shuffle, since its rows stay in the
    partition of their ``(channel, message)`` key."""
    vocab = _vocabulary(lexicon, modifiers)
    texts = (
        raw.where(F.col("channel").isNotNull() & F.col("message").isNotNull())
        .groupBy("channel", "message")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_token = texts.select(
        "channel", "message", "n", F.explode_outer(tx.lower_tokens(F.col("message"))).alias("token")
    ).join(vocab, "token", "left")
    per_text = per_token.groupBy("channel", "message", "n").agg(
        F.count("token").alias("t"),
        F.sum(F.coalesce(F.col("in_lexicon"), F.lit(False)).cast("int")).alias("lx"),
        F.sum(F.coalesce(F.col("in_modifiers"), F.lit(False)).cast("int")).alias("md"),
    )
    n = F.col("n")
    out = per_text.groupBy("channel").agg(
        F.sum(n).cast("long").alias("messages"),
        F.sum(F.col("t") * n).cast("long").alias("tokens"),
        F.sum(F.col("lx") * n).cast("long").alias("lexicon_tokens"),
        F.sum(F.col("md") * n).cast("long").alias("modifier_tokens"),
        F.sum(F.when(F.col("lx") > 0, n).otherwise(0)).cast("long").alias("scored_messages"),
    )
    return out.withColumn("coverage", F.when(F.col("tokens") > 0, F.col("lexicon_tokens") / F.col("tokens")))


def unknown_token_top_k(raw: DataFrame, lexicon: DataFrame, modifiers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most used tokens that are neither lexicon nor modifier tokens,
    contain a letter and do not start with '@' or '!' (ties by token)."""
    vocab = _vocabulary(lexicon, modifiers).select("token")
    uses = token_uses(raw).where(
        F.regexp_like(F.col("token"), F.lit(r"\p{L}")) & ~F.col("token").startswith("@") & ~F.col("token").startswith("!")
    ).join(vocab, "token", "left_anti")
    counts = _token_counts(uses)
    order = [F.col("occurrences").desc(), F.col("token").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "token", "occurrences", "messages", "channels")


def approx_heavy_tokens(raw: DataFrame, report_share: float = 0.001) -> DataFrame:
    """Tokens used in about ``report_share`` of all token uses or more, with
    estimated counts.

    Each task keeps a frequent-items sketch of bounded size, and the sketches are
    merged. With ``20 / report_share`` tokens tracked, a count is off by less than
    a fifth of ``report_share`` of all uses."""
    tokens = raw.where(F.col("message").isNotNull()).select(F.explode(tx.lower_tokens(F.col("message"))).alias("token"))
    most, tracked = math.ceil(2 / report_share), math.ceil(20 / report_share)
    found = tokens.agg(F.count(F.lit(1)).alias("uses"), F.expr(f"approx_top_k(token, {most}, {tracked})").alias("top"))
    counts = found.select("uses", F.inline("top").alias("token", "est_count"))
    return counts.where(F.col("est_count") >= F.col("uses") * report_share).select("token", "est_count")


def copypasta_detection(raw: DataFrame, min_chars: int = 40, min_rows: int = 10, min_channels: int = 3) -> DataFrame:
    """Long texts (trimmed, at least ``min_chars`` code points) pasted in at
    least ``min_rows`` rows across at least ``min_channels`` channels."""
    rows = raw.where(F.col("channel").isNotNull() & F.col("message").isNotNull()).select(
        "channel", "timestamp", tx.trim_white_space(F.col("message")).alias("text")
    ).where(F.char_length("text") >= min_chars)
    per_channel = rows.groupBy("text", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    return (
        per_channel.groupBy("text")
        .agg(
            F.sum("n").cast("long").alias("occurrences"),
            F.count(F.lit(1)).alias("channels"),
            F.min("t0").alias("first_seen"),
            F.max("t1").alias("last_seen"),
        )
        .where((F.col("occurrences") >= min_rows) & (F.col("channels") >= min_channels))
    )


def copypasta_communities(raw: DataFrame, min_chars: int = 40) -> DataFrame:
    """Communities of channels joined through shared copypasta: two channels
    belong together if both pasted the same long text (trimmed, at least
    ``min_chars`` code points). One row per channel that shares a text with
    another: ``component`` is the smallest channel name in its community,
    ``size`` the number of channels.

    Each text links its channels to the smallest of them, so a text pasted
    everywhere gives one link per channel and no pairs are listed."""
    rows = raw.where(F.col("channel").isNotNull() & F.col("message").isNotNull()).select(
        "channel", tx.trim_white_space(F.col("message")).alias("text")
    ).where(F.char_length("text") >= min_chars)
    pasted = rows.distinct()
    first = pasted.groupBy("text").agg(F.min("channel").alias("first"), F.max("channel").alias("last")).where("first <> last")
    hung = component_roots(pasted.join(first, "text").select(F.col("first").alias("a"), F.col("channel").alias("b")))
    members = hung.union(hung.select("root", "root").distinct())
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "root").select(F.col("node").alias("channel"), F.col("root").alias("component"), "size")


def channel_lexicon_drift(raw: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Per channel and UTC week (starting Monday): tokens, tokens the lexicon
    knows, their share, and the change in share from the channel's previous
    active week. A falling share shows a community's vocabulary leaving the
    lexicon behind.

    As in :func:`lexicon_coverage`, rows are first collapsed to distinct texts
    per channel and week with their multiplicity, so repeated copypasta is
    tokenised once; the per-channel window runs over weekly aggregates."""
    from murmur.functions import timebuckets as tb

    vocab = _vocabulary(lexicon, modifiers)
    day = tb.utc_date(F.col("timestamp"))
    texts = (
        raw.where(F.col("channel").isNotNull() & F.col("message").isNotNull())
        .withColumn("week", F.next_day(F.date_sub(day, 7), "Mon"))
        .groupBy("channel", "week", "message")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_token = texts.select(
        "channel", "week", "message", "n", F.explode_outer(tx.lower_tokens(F.col("message"))).alias("token")
    ).join(vocab, "token", "left")
    per_text = per_token.groupBy("channel", "week", "message", "n").agg(
        F.count("token").alias("t"),
        F.sum(F.coalesce(F.col("in_lexicon"), F.lit(False)).cast("int")).alias("lx"),
    )
    weekly = per_text.groupBy("channel", "week").agg(
        F.sum(F.col("t") * F.col("n")).cast("long").alias("tokens"),
        F.sum(F.col("lx") * F.col("n")).cast("long").alias("lexicon_tokens"),
    ).withColumn("share", F.when(F.col("tokens") > 0, F.col("lexicon_tokens") / F.col("tokens")))
    prev = F.lag("share").over(Window.partitionBy("channel").orderBy("week"))
    return weekly.withColumn("change", F.col("share") - prev)


def sentiment_shift_drivers(raw: DataFrame, lexicon: DataFrame, k: int = 5, min_rows: int = 10) -> DataFrame:
    """Per channel and busy day, the ``k`` lexicon tokens that moved its mood most
    since its previous busy day.

    A day is busy with at least ``min_rows`` messages. A token weighs its valence
    times its uses per message. Each day's uses are counted once and serve both
    that day and the next busy one."""
    day = tb.utc_date(F.col("timestamp"))
    rows = raw.where(F.col("channel").isNotNull() & F.col("message").isNotNull())
    w = Window.partitionBy("channel").orderBy("day")
    days = rows.groupBy("channel", day.alias("day")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
    days = days.select("*", F.lead("day").over(w).alias("next_day"), F.lag("day").over(w).alias("previous_day"), F.lag("n").over(w).alias("previous_n"))
    valences = lexicon.groupBy(F.lower("token").alias("token")).agg(F.avg("valence").alias("valence"))
    uses = rows.select("channel", day.alias("day"), F.explode(tx.lower_tokens(F.col("message"))).alias("token"))
    uses = uses.join(valences, "token").groupBy("channel", "day", "token", "valence").agg(F.count(F.lit(1)).alias("n_uses"))
    none = F.lit(0).cast("long")
    either = F.array(
        F.struct(F.col("day"), F.col("n_uses").alias("uses"), none.alias("previous_uses")),
        F.struct(F.col("next_day").alias("day"), none.alias("uses"), F.col("n_uses").alias("previous_uses")),
    )
    both = uses.join(days.select("channel", "day", "next_day"), ["channel", "day"]).select("channel", "token", "valence", F.inline(either))
    both = both.groupBy("channel", "day", "token", "valence").agg(F.sum("uses").alias("uses"), F.sum("previous_uses").alias("previous_uses"))
    shift = F.round(F.col("valence") * F.col("uses") / F.col("n") - F.col("valence") * F.col("previous_uses") / F.col("previous_n"), 6)
    moved = both.join(days.where("previous_day is not null").drop("next_day"), ["channel", "day"]).withColumn("shift", shift).where("shift <> 0")
    order = Window.partitionBy("channel", "day").orderBy(F.abs("shift").desc(), "token")  # no more rows than the lexicon
    ranked = moved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("channel", "day", "token", "rank", "previous_day", "shift", "uses", "previous_uses")
