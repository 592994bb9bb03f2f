"""Maintaining the sentiment lexicon: validating user-supplied lists and
estimating valences for tokens the lexicon does not know."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions import text as tx
from murmur.functions.sentiment import MODIFIER_ROLES
from murmur.session import checkpoint_root, materialise


def lexicon_validation(
    lexicon: DataFrame,
    modifiers: DataFrame,
    lexicon_name: str = "sentiment_lexicon",
    modifiers_name: str = "sentiment_modifiers",
    mean_tolerance: float = 0.06,
) -> DataFrame:
    """Every problem found in the lists, one row per ``(source, token,
    problem)``. An empty result means the lists are fit for scoring."""

    def common(df: DataFrame, source: str) -> DataFrame:
        tok = F.col("token")
        low = F.lower(tok)
        df = df.withColumn("_same", F.count(F.lit(1)).over(Window.partitionBy(low)))
        checks = [
            ("not_lower", tok != low),
            ("blank", tok.isNull() | (tok == "") | F.regexp_like(tok, F.lit(tx.WS_CLASS))),
            ("duplicate", F.col("_same") > 1),
        ]
        return df.select(
            F.lit(source).alias("source"),
            tok.alias("token"),
            F.explode(F.array(*[F.when(c, F.lit(name)) for name, c in checks])).alias("problem"),
        )

    # An entry without ratings has no mean that its valence could equal.
    ratings_mean = F.try_divide(F.aggregate("ratings", F.lit(0.0), lambda acc, x: acc + x), F.size("ratings"))
    off = F.coalesce(F.abs(F.col("valence") - ratings_mean) > mean_tolerance, F.size("ratings") == 0)
    lex_checks = lexicon.select(
        F.lit(lexicon_name).alias("source"),
        F.col("token"),
        F.explode(
            F.array(
                F.when((F.col("valence") < -4) | (F.col("valence") > 4), F.lit("out_of_range")),
                F.when(off, F.lit("mean_mismatch")),
            )
        ).alias("problem"),
    )
    mod_checks = modifiers.select(
        F.lit(modifiers_name).alias("source"),
        F.col("token"),
        F.when(~F.coalesce(F.col("role").isin(*MODIFIER_ROLES), F.lit(False)), F.lit("bad_role")).alias("problem"),
    )
    lex_low = lexicon.select(F.lower("token").alias("_low")).distinct()
    mod_low = modifiers.select(F.lower("token").alias("_low")).distinct()
    both = lex_low.join(mod_low, "_low")
    overlap = lexicon.select(F.lit(lexicon_name).alias("source"), "token").unionByName(
        modifiers.select(F.lit(modifiers_name).alias("source"), "token")
    )
    overlap = overlap.join(both, F.lower(overlap["token"]) == both["_low"], "left_semi").withColumn(
        "problem", F.lit("overlap")
    )
    found = (
        common(lexicon, lexicon_name)
        .unionByName(common(modifiers, modifiers_name))
        .unionByName(lex_checks)
        .unionByName(mod_checks)
        .unionByName(overlap)
    )
    return found.where(F.col("problem").isNotNull()).distinct()


def lexicon_propagation(
    raw: DataFrame,
    lexicon: DataFrame,
    min_uses: int = 20,
    rounds: int = 20,
    checkpoint_every: int = 5,
) -> DataFrame:
    """Valences for frequent unknown tokens, spread from the lexicon over the
    token co-occurrence graph.

    Nodes are tokens with a letter used at least ``min_uses`` times; an edge
    joins two tokens by the number of rows containing both. Lexicon tokens
    stay at ``valence / 4``; every unknown token starts at 0 and, in each of
    ``rounds`` rounds, takes the edge-weighted mean of its neighbours' previous
    values (0 without neighbours). Returns ``token, value, degree`` for the
    unknown tokens.

    Equal messages are taken once, with their number, and rare tokens go before
    tokens are paired. Pairs are formed only inside a message, so its length
    bounds them. The edge table is checkpointed once and the values every
    ``checkpoint_every`` rounds, keeping lineage short under lost executors.
    """
    checkpoint_root(raw.sparkSession)
    with_letter = F.filter(tx.lower_tokens(F.col("message")), lambda t: F.regexp_like(t, F.lit(r"\p{L}")))
    texts = raw.where(F.col("message").isNotNull()).groupBy("message").agg(F.count(F.lit(1)).alias("n"))
    texts = materialise(texts.select(F.monotonically_increasing_id().alias("text"), "n", with_letter.alias("tokens")), "texts")
    uses = texts.select("n", F.explode("tokens").alias("token")).groupBy("token").agg(F.sum("n").alias("uses"))
    nodes = materialise(uses.where(F.col("uses") >= min_uses).select("token"), "frequent-tokens")

    frequent = texts.select("text", "n", F.explode(F.array_distinct("tokens")).alias("token")).join(nodes, "token", "left_semi")
    together = frequent.groupBy("text", "n").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    pairs = together.select("n", "tokens", F.posexplode("tokens").alias("i", "a"))
    pairs = pairs.select("n", "a", F.explode(F.slice("tokens", F.col("i") + 2, F.size("tokens"))).alias("b"))
    edges = pairs.groupBy("a", "b").agg(F.sum("n").alias("w"))
    directed = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )
    lex = lexicon.select(F.lower("token").alias("token"), (F.col("valence") / 4.0).alias("fixed"))
    lex = lex.groupBy("token").agg(F.avg("fixed").alias("fixed"))
    unknown = nodes.join(lex, "token", "left_anti")
    # Only edges into unknown tokens matter; fixed values join in as constants.
    into_unknown = directed.join(unknown.withColumnRenamed("token", "src"), "src", "left_semi").checkpoint()
    fixed_in = (
        into_unknown.join(lex.withColumnRenamed("token", "dst"), "dst")
        .groupBy("src")
        .agg(F.sum(F.col("w") * F.col("fixed")).alias("fixed_sum"))
    )
    stats = into_unknown.groupBy("src").agg(F.sum("w").alias("wsum"), F.count(F.lit(1)).alias("degree"))
    stats = stats.join(fixed_in, "src", "left").select(
        "src", "wsum", "degree", F.coalesce(F.col("fixed_sum"), F.lit(0.0)).alias("fixed_sum")
    )
    unknown_edges = into_unknown.join(unknown.withColumnRenamed("token", "dst"), "dst", "left_semi")
    unknown_edges = unknown_edges.checkpoint()
    stats = stats.checkpoint()

    values = unknown.select("token", F.lit(0.0).alias("value"))
    for r in range(1, rounds + 1):
        spread = (
            unknown_edges.join(values.withColumnRenamed("token", "dst"), "dst")
            .groupBy("src")
            .agg(F.sum(F.col("w") * F.col("value")).alias("unknown_sum"))
        )
        step = stats.join(spread, "src", "left").select(
            F.col("src").alias("token"),
            ((F.col("fixed_sum") + F.coalesce(F.col("unknown_sum"), F.lit(0.0))) / F.col("wsum")).alias("value"),
        )
        values = unknown.join(step, "token", "left").select("token", F.coalesce(F.col("value"), F.lit(0.0)).alias("value"))
        if r % checkpoint_every == 0 and r < rounds:
            values = values.checkpoint()
    return values.join(stats.select(F.col("src").alias("token"), "degree"), "token", "left").select(
        "token", "value", F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree")
    )
