"""Streaming scenarios over a file-backed topic: restarts, late rows,
re-deliveries, bad payloads, and windows that close once."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from murmur.operators import scoring
from murmur.plans import ingest
from murmur.schemas import ENVELOPE_SCHEMA
from murmur.session import scratch_path
from murmur.sources import tables
from murmur.sources.topics import Topic
from murmur.streaming import live

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 5, 1, 0, 0, tzinfo=UTC)
NOW = {"availableNow": True}


def _rec(offset, channel, message, ts, partition=0, topic="live_chat", ts_type=0, raw=None):
    value = raw if raw is not None else json.dumps({"channel": channel, "message": message}).encode()
    return (None, None if value is False else bytearray(value), topic, partition, offset, ts, ts_type)


def _deliver(spark, folder, rows, name):
    stage = scratch_path(spark, "stage")
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(stage)
    local = stage[5:] if stage.startswith("file:") else stage
    dest = folder[5:] if folder.startswith("file:") else folder
    os.makedirs(dest, exist_ok=True)
    for f in os.listdir(local):
        if f.endswith(".parquet"):
            os.rename(os.path.join(local, f), os.path.join(dest, f"{name}-{f}"))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_ingest_restarts_lose_and_repeat_nothing(spark):
    src, out, ck = scratch_path(spark, "topic"), scratch_path(spark, "raw"), scratch_path(spark, "ck")
    topic = Topic(path=src)
    first = [
        _rec(1, "a", "hi", T0 + dt.timedelta(minutes=5)),
        _rec(1, "a", "hi", T0 + dt.timedelta(minutes=5)),  # re-delivered copy
        _rec(2, "a", "hi", T0 + dt.timedelta(minutes=6)),  # same text, new offset: kept
        _rec(3, "b", "yo", T0 + dt.timedelta(hours=2)),
        _rec(9, "x", "other topic", T0, topic="live_chat_replay"),
    ]
    _deliver(spark, src, first, "a1")
    _run(ingest.ingest_job(spark, topic, out, ck, NOW))
    assert tables.parquet_scan(spark, out).count() == 3
    _run(ingest.ingest_job(spark, topic, out, ck, NOW))
    assert tables.parquet_scan(spark, out).count() == 3
    second = [
        _rec(1, "a", "hi", T0 + dt.timedelta(minutes=5)),  # copy arriving in a later batch
        _rec(4, "c", "late", T0 + dt.timedelta(minutes=30)),  # late: belongs to hour 0
        _rec(5, None, None, T0 + dt.timedelta(hours=3), raw=b"oops"),  # made-up bad payload
        _rec(6, None, None, dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC), ts_type=-1),
    ]
    _deliver(spark, src, second, "a2")
    _run(ingest.ingest_job(spark, topic, out, ck, NOW))
    back = tables.parquet_scan(spark, out)
    rows = back.collect()
    assert len(rows) == 6
    late = [r for r in rows if r.message == "late"][0]
    assert (late.dt, late.hr) == (dt.date(2024, 5, 1), 0)
    bad = [r for r in rows if r.channel is None and r.message is None and r.hr == 3]
    assert len(bad) == 1
    marker = [r for r in rows if r.dt == dt.date(1969, 12, 31)]
    assert len(marker) == 1 and marker[0].hr == 23


def _heartbeat():
    return _rec(10**9, "~heartbeat~", None, dt.datetime(2100, 1, 1, tzinfo=UTC), partition=99)


def _run_windows(spark, rows, build):
    src = scratch_path(spark, "topic")
    _deliver(spark, src, rows + [_heartbeat()], "a")
    stream = build(Topic(path=src).read_stream(spark))
    out, ck = scratch_path(spark, "out"), scratch_path(spark, "ck")
    _run(ingest.start_file_sink(stream, out, ck, NOW))
    return [r for r in tables.parquet_scan(spark, out).collect() if r.channel != "~heartbeat~"]


def test_minute_counts_emit_each_minute_once(spark):
    rows = [_rec(i, "a", "m", T0 + dt.timedelta(seconds=10 * i)) for i in range(12)]
    rows += [_rec(3, "a", "m", T0 + dt.timedelta(seconds=30))]  # re-delivered copy
    rows += [_rec(100, None, None, T0, raw=b"{}")]  # no channel: skipped
    got = sorted((r.minute_start, r.messages) for r in _run_windows(spark, rows, live.channel_minute_counts))
    assert got == [(T0.replace(tzinfo=None), 6), ((T0 + dt.timedelta(minutes=1)).replace(tzinfo=None), 6)]


def test_sessions_keep_a_gap_of_exactly_the_limit(spark):
    g = dt.timedelta(minutes=30)
    rows = [
        _rec(1, "a", "m", T0),
        _rec(2, "a", "m", T0 + g),
        _rec(3, "a", "m", T0 + 2 * g + dt.timedelta(microseconds=1)),
    ]
    got = sorted((r.session_start, r.session_end, r.messages) for r in _run_windows(spark, rows, live.chat_sessions))
    naive = [t.replace(tzinfo=None) for t in (T0, T0 + g, T0 + 2 * g + dt.timedelta(microseconds=1))]
    assert got == [(naive[0], naive[1], 2), (naive[2], naive[2], 1)]


def test_negative_alerts_and_hourly_sentiment(spark):
    def scorer(text):
        return -0.5 if "bad" in text else 0.1

    rows = [_rec(i, "a", "bad", T0 + dt.timedelta(seconds=i)) for i in range(25)]
    rows += [_rec(100 + i, "b", "bad", T0 + dt.timedelta(seconds=i)) for i in range(5)]
    alerts = _run_windows(spark, rows, lambda s: live.negative_alerts(s, scorer))
    assert [(r.channel, r.scored, r.avg_score) for r in alerts] == [("a", 25, -0.5)]
    hourly = _run_windows(spark, rows, lambda s: live.hourly_sentiment(s, scorer))
    assert sorted((r.channel, r.messages, r.scored) for r in hourly) == [("a", 25, 25), ("b", 5, 5)]


def test_published_scores_parse_back(spark):
    src = scratch_path(spark, "topic")
    rows = [_rec(1, "a", "good", T0 + dt.timedelta(minutes=1)), _rec(2, "a", None, T0)]
    _deliver(spark, src, rows, "a")
    def scorer(text):
        return 0.25

    out = Topic(name="scores", path=scratch_path(spark, "scores"))
    _run(out.publish_stream(live.score_records(Topic(path=src).read_stream(spark), scorer), scratch_path(spark, "ck"), NOW))
    back = sorted(live.read_published_scores(out.read(spark)).collect(), key=lambda r: r.timestamp)
    assert [(r.channel, r.message, r.sentiment_score) for r in back] == [("a", None, None), ("a", "good", 0.25)]
    assert back[1].timestamp == (T0 + dt.timedelta(minutes=1)).replace(tzinfo=None)
    raw = out.read(spark).select(F.col("value").cast("string")).first()[0]
    assert "+00:00" in raw or "Z" in raw


def test_scored_stream_keeps_null_messages(spark, fixture_lists):
    lex, mods = fixture_lists
    src = scratch_path(spark, "topic")
    _deliver(spark, src, [_rec(1, "a", "good", T0), _rec(2, "a", None, T0), _rec(3, "a", "", T0)], "a")
    scorer = scoring.default_scorer(lex, mods)
    stream = live.scored_landed_stream(Topic(path=src).read_stream(spark), scorer)
    out, ck = scratch_path(spark, "out"), scratch_path(spark, "ck")
    _run(ingest.start_file_sink(stream, out, ck, NOW))
    got = {r.message: r.sentiment_score for r in tables.parquet_scan(spark, out).collect()}
    assert got[None] is None and got[""] == 0.0 and abs(got["good"] - 0.4588) < 1e-4


def test_processing_time_trigger_lands_several_batches(spark):
    src = scratch_path(spark, "topic")
    for k in range(3):
        rows = [_rec(10 * k + i, "a", f"m{k}", T0 + dt.timedelta(hours=k, minutes=i)) for i in range(4)]
        _deliver(spark, src, rows, f"f{k}")
    topic = Topic(path=src, max_files_per_trigger=1)
    out, ck = scratch_path(spark, "raw"), scratch_path(spark, "ck")
    q = ingest.ingest_job(spark, topic, out, ck, {"processingTime": "1 second"})
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    batches = [p for p in q.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == 3
    once_out, once_ck = scratch_path(spark, "raw"), scratch_path(spark, "ck")
    _run(ingest.ingest_job(spark, Topic(path=src), once_out, once_ck, NOW))
    got = sorted(map(repr, tables.parquet_scan(spark, out).collect()))
    assert got == sorted(map(repr, tables.parquet_scan(spark, once_out).collect()))
    assert len(got) == 12


def test_hours_with_late_records_are_written_once(spark):
    """Offsets arrive in order over three runs; copies come again with a later one."""
    from murmur.session import RECOMMENDED_CONF
    from murmur.streaming import lateness

    src, out, ck = scratch_path(spark, "topic"), scratch_path(spark, "late"), scratch_path(spark, "ck")
    minutes = [0, 50, 10, 50, 70, 65, 20, 200, 199, 200]  # of the records, by offset
    rows = [_rec(i, "a", "hi", T0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows += [_rec(10, "a", "no time", T0, ts_type=-1)]
    store = "spark.sql.streaming.stateStore.providerClass"
    spark.conf.set(store, RECOMMENDED_CONF[store])
    try:
        closing = [_rec(0, "z", None, T0 + dt.timedelta(days=30), partition=9)]
        for name, part in (("a", rows[4::-1]), ("b", rows[3:]), ("c", closing)):
            _deliver(spark, src, part, name)
            _run(ingest.start_file_sink(lateness.late_arrival_monitor(Topic(path=src).read_stream(spark)), out, ck, NOW))
            if name == "b":
                assert tables.parquet_scan(spark, out).count() == 0  # all hours can still change
    finally:
        spark.conf.unset(store)
    found = {(r.partition, r.hour.hour): (r.records, r.late) for r in tables.parquet_scan(spark, out).collect()}
    assert found == {(0, 0): (5, 2), (0, 1): (2, 1), (0, 3): (3, 1)}


def test_channels_are_followed_from_when_they_were_added(spark):
    from murmur.streaming.watchlist import live_watchlist_job

    chat, listed, out, ck = (scratch_path(spark, name) for name in ("events", "watchlist", "relayed", "ck"))
    topic = Topic(path=scratch_path(spark, "topic"))
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    event = lambda i, name, hours: (f"m{i}", (name,), f"text {i}", at(hours))
    steps = [  # entries come before and after the events that they cover
        ([event(0, "Anna", 0), event(1, "Anna", 5), event(2, "bob", 5), event(3, None, 5)], [(" anna ", at(2)), ("", at(0))]),
        ([event(4, "bob", 20), event(5, "anna", 21)], [("BOB", at(4)), ("anna", at(3))]),
    ]
    for events, entries in steps:
        spark.createDataFrame(events, "message_id string, channel struct<name:string>, content string, sent_at timestamp").write.mode("append").parquet(chat)
        spark.createDataFrame(entries, "channel string, added_at timestamp").write.mode("append").parquet(listed)
        streams = (spark.readStream.schema(spark.read.parquet(p).schema).parquet(p) for p in (chat, listed))
        for query in live_watchlist_job(*streams, out, topic, ck, NOW):
            _run(query)
    found = tables.parquet_scan(spark, out).collect()
    assert sorted((r.message_id, r.channel) for r in found) == [("m1", "Anna"), ("m2", "bob"), ("m4", "bob"), ("m5", "anna")]
    sent = [json.loads(bytes(r.value)) for r in topic.read(spark).collect()]
    assert sorted(map(str, sent)) == sorted(str({"channel": r.channel, "message": r.message}) for r in found)
