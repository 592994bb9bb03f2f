"""Quality rules on documents, and verdicts on the hosts they come from.

Each document is measured and fails or passes the rules by itself. A host's
failure rate is then shrunk towards the rate of all hosts: a beta prior is
fitted to the hosts' rates by their mean and variance, so a host with few
documents stays near the mean and one with many is judged by its own record.
Documents of a host whose shrunk rate is over the limit are dropped as well.

A null or empty text has no words and fails. Documents without a host are
judged together, as one host. Everything runs in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.frames import words
from murmur.session import materialise

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
#: Hosts are dropped when more than this share of their documents fails.
MAX_HOST_RATE = 0.5


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(tokens: Column, width: int = WINDOW) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or
    more in the array. Windows are compared by 64-bit hashes."""

    def covered(hashes: Column) -> Column:
        def between(s: Column) -> Column:
            same = lambda x, j: (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"])
            starts = F.sort_array(F.transform(F.filter(s, lambda x, j: F.coalesce(same(x, j), F.get(s, j + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"]))
            step = lambda p: lambda x, j: F.least(F.lit(width), F.coalesce(F.get(p, j + 1) - x, F.lit(width)))
            return let(starts, lambda p: F.aggregate(F.transform(p, step(p)), F.lit(0), lambda a, x: a + x))

        return let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), between)

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - width)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)]))

    windows = let(F.transform(tokens, lambda t: F.xxhash64(t)), hashed)
    unless_distinct = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0))
    return F.when(F.size(tokens) <= width, F.lit(0)).otherwise(let(windows, unless_distinct)).cast("long")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per document: doc_id, host, the measures and ``base_failed``, with the
    columns in ``keep`` as the struct ``row``."""
    row = [F.struct(*[F.col(c) for c in keep]).alias("row")] if keep else []
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *row)
    own = own.withColumn("tokens", words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \t-\r]"))
    measured = own.select(
        "doc_id",
        "host",
        *(["row"] if keep else []),
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"),
    )
    too_repetitive = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive)


def _outcomes() -> list[Column]:
    return [F.count(F.lit(1)).alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")]


def shrink(hosts: DataFrame) -> DataFrame:
    """``hosts`` (host, documents, failures) with ``host_rate``: the failure rate
    shrunk by a beta prior with the mean and variance of the hosts' own rates."""
    rate = F.col("failures") / F.col("documents")
    found = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("documents")).alias("inverse")).first()
    mean = found["mean"] or 0.0
    by_chance = (found["inverse"] or 0.0) * mean * (1 - mean)
    real = max((found["variance"] or 0.0) - by_chance, 1e-4)
    strength = max(mean * (1 - mean) / real - 1, 1.0)
    return hosts.withColumn("host_rate", (F.col("failures") + mean * strength) / (F.col("documents") + strength))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The measures of every document with its host's rate and ``kept``.

    The measures are written once and the hosts' rates too, so the optimizer
    knows the size of either side of the join that brings them together."""
    measured = materialise(measure(docs, id_col, text_col, host_col), "measures")
    hosts = materialise(measured.groupBy("host").agg(*_outcomes()), "host-outcomes")
    rates = materialise(shrink(hosts).select(F.col("host").alias("rated_host"), "host_rate"), "host-rates")
    judged = measured.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left").drop("rated_host")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= MAX_HOST_RATE))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they are.

    Texts are measured once for the hosts' rates and once more where they are
    filtered, which is cheaper than shuffling them. Only hosts over the limit
    are joined."""
    outcomes = materialise(measure(docs, id_col, text_col, host_col).groupBy("host").agg(*_outcomes()), "host-outcomes")
    bad = materialise(shrink(outcomes).where(F.col("host_rate") > MAX_HOST_RATE).select(F.col("host").alias("bad_host")), "bad-hosts")
    good = measure(docs, id_col, text_col, host_col, keep=tuple(docs.columns)).where("not base_failed")
    return good.join(bad, F.col("host").eqNullSafe(F.col("bad_host")), "left_anti").select("row.*")
