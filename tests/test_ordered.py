"""Chunked ordered scans equal a plain window over the whole group."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from murmur.operators import ordered


def _rows(n=400, groups=3, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.6 else f"g{rnd.randrange(groups)}"
        out.append((g, i * 7 + rnd.randrange(5), rnd.randrange(1000)))
    return out


def test_running_max_before_matches_window(spark):
    df = spark.createDataFrame(_rows(), "g string, o long, v long")
    got = ordered.running_max_before(df, ["g"], "o", "v", F.floor(F.col("o") / 50), "m")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_previous_value_matches_lag(spark):
    df = spark.createDataFrame(_rows(), "g string, o long, v long")
    got = ordered.previous_value(df, ["g"], "o", "o", F.floor(F.col("o") / 37), "p")
    want = df.withColumn("p", F.lag("o").over(Window.partitionBy("g").orderBy("o")))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_sessions_equal_a_walk_over_all_rows(spark):
    import datetime as dt

    from murmur.operators import activity

    base = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        ch = "hot" if i % 2 else f"c{rnd.randrange(4)}"
        rows.append((ch, base + dt.timedelta(minutes=rnd.randrange(0, 6 * 60 * 24))))
    rows += [("hot", base), ("hot", base + dt.timedelta(minutes=30)), (None, base)]
    df = spark.createDataFrame(rows, "channel string, timestamp timestamp")
    expected = []
    for channel, at in sorted(r for r in rows if r[0]):
        if expected and expected[-1][0] == channel and at - expected[-1][2] <= dt.timedelta(minutes=30):
            expected[-1][2:] = [at, expected[-1][3] + 1]
        else:
            expected.append([channel, at, at, 1])
    found = activity.chat_sessions(df).select("channel", F.unix_micros("session_start"), F.unix_micros("session_end"), "messages").collect()
    micros = lambda t: int(t.timestamp()) * 1_000_000
    assert sorted(map(tuple, found)) == [(c, micros(a), micros(b), n) for c, a, b, n in expected]
