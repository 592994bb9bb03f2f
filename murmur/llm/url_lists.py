"""Filter web captures by the URL lists that were in force when they were fetched.

List entries are dated: a pattern is added, dropped, perhaps added again. Each
addition becomes an interval that ends with the pattern's next event. A capture
is blocked if an entry that fits its URL was active at its fetch time.

A pattern is a domain, which also covers its subdomains, or a host followed by a
path, which covers everything below it. A capture therefore has a few possible
patterns, and each is looked up by equality. Intervals are cut by month, and
months are part of the key, so that captures of one large host spread out and
meet only entries of their own time.

Captures without URL or fetch time aren't blocked; list events without pattern
or time don't count. Of several events of a pattern at one time, an addition wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.session import materialise


def _month(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def intervals(events: DataFrame, until: Column) -> DataFrame:
    """Per month and active entry: pattern, month, since and before (null: still
    active). ``events`` has pattern, listed_at and active."""
    own = events.where("pattern is not null and listed_at is not null")
    own = own.groupBy(F.lower(F.rtrim("pattern", F.lit("/"))).alias("pattern"), F.col("listed_at").alias("since")).agg(F.max(F.coalesce("active", F.lit(False))).alias("active"))
    history = own.groupBy("pattern").agg(F.sort_array(F.collect_list(F.struct("since", "active"))).alias("h"))  # one list's edits of one pattern
    spans = F.transform("h", lambda e, i: F.struct(e["since"].alias("since"), F.get("h", i + 1)["since"].alias("before"), e["active"].alias("active")))
    active = history.select("pattern", F.inline(F.filter(spans, lambda s: s["active"]))).drop("active")
    last = F.least(_month(F.coalesce("before", until)), _month(until))
    months = F.when(_month(F.col("since")) <= last, F.sequence(_month(F.col("since")), last))
    return active.withColumn("month", F.explode(months))


def patterns(url: Column, deepest: int) -> Column:
    """All patterns that cover ``url``: its host's domains and its paths of at most ``deepest`` segments."""
    rest = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^?#]*)", 1)
    host = F.regexp_extract(rest, r"^[^/:]*", 0)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))
    segments = F.filter(F.split(F.regexp_replace(rest, r"^[^/]*", ""), "/"), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(0), F.least(F.size(segments), F.lit(deepest))), lambda n: F.concat_ws("/", host, F.slice(segments, 1, n)))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def block(captures: DataFrame, events: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Per row of ``captures``: page_id, url, fetched_at, blocked, and the longest
    pattern that was active (entry) with the time it was listed."""
    own = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at"))
    latest = own.agg(F.max("fetched_at").alias("latest")).first()["latest"]
    listed = materialise(intervals(events, F.lit(latest).cast("timestamp")), "listed")
    deepest = listed.agg(F.max(F.size(F.split("pattern", "/")) - 1).alias("deepest")).first()["deepest"] or 0
    wanted = own.where("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    asked = wanted.select("url", "fetched_at", _month(F.col("fetched_at")).alias("month"), F.explode(patterns(F.col("url"), deepest)).alias("pattern"))
    active = (F.col("since") <= F.col("fetched_at")) & (F.col("before").isNull() | (F.col("fetched_at") < F.col("before")))
    hits = asked.join(listed, ["pattern", "month"]).where(active)
    found = hits.groupBy("url", "fetched_at").agg(F.max(F.struct(F.length("pattern").alias("n"), "pattern", "since")).alias("entry"))
    return own.join(found, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("entry").isNotNull().alias("blocked"), F.col("entry.pattern").alias("entry"), F.col("entry.since").alias("listed_at")
    )
