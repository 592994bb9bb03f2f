"""Batch jobs: scoring modes, incremental scoring, relay, reconciliation and
the settings-driven entry point."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from murmur.operators import checks, scoring
from murmur.plans import entry_point, relay
from murmur.plans import scoring as jobs
from murmur.schemas import CHAT_EVENT_SCHEMA
from murmur.session import scratch_path
from murmur.sources import tables
from murmur.sources.topics import Topic

UTC = dt.timezone.utc


def _w(h):
    a = dt.datetime(2024, 5, 1, h, tzinfo=UTC)
    return a, "{" + a.strftime("%Y-%m-%d %H:%M:%S") + ", " + (a + dt.timedelta(hours=1)).strftime("%Y-%m-%d %H:%M:%S") + "}"


def _raw_table(spark):
    rows = []
    for h in range(4):
        start, text = _w(h)
        for i in range(3):
            rows.append(("a", ["good", "bad", None][i], start + dt.timedelta(minutes=i), text))
    rows.append(rows[0])  # an identical row: kept
    path = scratch_path(spark, "raw")
    spark.createDataFrame(rows, "channel string, message string, timestamp timestamp, window string").write.parquet(path)
    return path


def test_scoring_job_modes(spark, fixture_lists):
    lex, mods = fixture_lists
    raw = _raw_table(spark)
    out = scratch_path(spark, "processed")
    first = jobs.scoring_job(spark, raw, out, lex, mods, preview_rows=0)
    assert first.count() == 13 and first.columns[-1] == "sentiment_score"
    with pytest.raises(AnalysisException):
        jobs.scoring_job(spark, raw, out, lex, mods, preview_rows=0)
    assert tables.parquet_scan(spark, out).count() == 13
    halved = lex.withColumn("valence", F.col("valence") * 0.5)
    jobs.rescoring_job(spark, raw, out, halved, mods, preview_rows=0)
    again = jobs.rescoring_job(spark, raw, out, lex, mods, preview_rows=0)
    got = sorted((r.message or "", r.sentiment_score) for r in again.collect() if r.message)
    assert got[0][0] == "bad" and abs(got[0][1] - -0.5423) < 1e-4
    assert again.count() == 13


def test_incremental_scoring_replaces_only_stale_hours(spark, fixture_lists):
    lex, mods = fixture_lists
    raw_path = _raw_table(spark)
    raw = tables.parquet_scan(spark, raw_path)
    processed = scratch_path(spark, "processed")
    done = raw.where(F.col("window").isin(_w(0)[1], _w(1)[1]))
    stale = raw.where((F.col("window") == _w(2)[1]) & (F.col("message") == "good"))
    scoring.add_sentiment_column(done.unionByName(stale), lex, mods).withColumn(
        "sentiment_score", F.when(F.col("window") == _w(0)[1], F.lit(0.99).cast("float")).otherwise(F.col("sentiment_score"))
    ).write.partitionBy("window").parquet(processed)
    out = jobs.incremental_scoring(spark, raw_path, processed, lex, mods)
    rows = out.collect()
    assert len(rows) == 13
    # Complete hours keep their rows (the 0.99 marks were left untouched).
    assert {round(r.sentiment_score, 4) for r in rows if r.window == _w(0)[1]} == {0.99}
    assert sorted(r.message or "" for r in rows if r.window == _w(2)[1]) == ["", "bad", "good"]


def test_reconciliation_finds_missing_extra_and_bad(spark, fixture_lists):
    lex, mods = fixture_lists
    raw = tables.parquet_scan(spark, _raw_table(spark))
    scored = scoring.add_sentiment_column(raw, lex, mods)
    dropped = scored.where(~((F.col("window") == _w(1)[1]) & F.col("message").eqNullSafe("bad")))
    extra = scored.where((F.col("window") == _w(2)[1]) & (F.col("message") == "good"))
    broken = dropped.unionByName(extra).withColumn(
        "sentiment_score",
        F.when(F.col("window") == _w(3)[1], F.lit(2.0).cast("float")).otherwise(F.col("sentiment_score")),
    )
    out = {r.window: r for r in checks.scoring_reconciliation(raw, broken, scoring.default_scorer(lex, mods)).collect()}
    assert (out[_w(0)[1]].raw_rows, out[_w(0)[1]].missing, out[_w(0)[1]].extra, out[_w(0)[1]].bad_scores) == (4, 0, 0, 0)
    assert out[_w(1)[1]].missing == 1 and out[_w(1)[1]].extra == 0
    assert out[_w(2)[1]].extra == 1 and out[_w(2)[1]].processed_rows == 4
    assert out[_w(3)[1]].bad_scores == 3


def test_relay_keeps_watched_channels_only(spark):
    events = spark.createDataFrame(
        [
            ("1", {"name": "Alpha"}, {"name": "u", "display_name": "U"}, "hi \"there\"\n", dt.datetime(2024, 5, 1, tzinfo=UTC)),
            ("2", {"name": "beta"}, None, None, dt.datetime(2024, 5, 1, tzinfo=UTC)),
            ("3", None, None, "whisper", dt.datetime(2024, 5, 1, tzinfo=UTC)),
            ("4", {"name": None}, None, "x", dt.datetime(2024, 5, 1, tzinfo=UTC)),
            ("5", {"name": "gamma"}, None, "", dt.datetime(2024, 5, 1, tzinfo=UTC)),
        ],
        CHAT_EVENT_SCHEMA,
    )
    watch = spark.createDataFrame([(" ALPHA ",), ("alpha",), ("beta",), ("",), ("delta",)], "channel string")
    topic = Topic(name="live_chat", path=scratch_path(spark, "topic"))
    out = relay.chat_relay_job(spark, events, watch, topic).collect()
    assert sorted((r.channel, r.message) for r in out) == [("Alpha", 'hi "there"\n'), ("beta", None)]
    values = [json.loads(bytes(r.value).decode()) for r in topic.read(spark).collect()]
    assert sorted(v["channel"] for v in values) == ["Alpha", "beta"]
    assert all(set(v) == {"channel", "message"} for v in values)


def test_entry_point_fails_fast_and_hides_keys(spark, tmp_path, capsys):
    # Made-up settings; no job below reaches any data.
    settings = {"kafka": {"bootstrap_servers": "broker.invalid:9092", "topic": "live_chat"},
                "storage": {"raw": "/nonexistent/raw", "access_key": "made-up-access", "secret_key": "made-up-secret"}}
    path = os.path.join(tmp_path, "settings.json")
    with open(path, "w") as fh:
        json.dump(settings, fh)
    s = entry_point.Settings.load(path)
    with pytest.raises(entry_point.SettingsError, match="unknown job"):
        entry_point.run_job(spark, "nope", s)
    with pytest.raises(entry_point.SettingsError, match="storage.processed"):
        entry_point.run_job(spark, "scoring", s)
    assert "made-up" not in repr(s) and "made-up" not in repr(s.store())
    with pytest.raises(entry_point.SettingsError):
        entry_point.main(["nope", path])
    assert "made-up" not in capsys.readouterr().out


def test_entry_point_relay_uses_the_shared_topic_and_channel_list(spark, tmp_path):
    events = spark.createDataFrame(
        [("1", {"name": "alpha"}, None, "hi", dt.datetime(2024, 5, 1, tzinfo=UTC)),
         ("2", {"name": "omega"}, None, "no", dt.datetime(2024, 5, 1, tzinfo=UTC))],
        CHAT_EVENT_SCHEMA,
    )
    events_path = scratch_path(spark, "events")
    events.write.parquet(events_path)
    # Made-up broker address; the topic is replaced by a local folder below.
    settings = entry_point.Settings({"kafka": {"bootstrap_servers": "broker.invalid:9092", "topic": "live_chat"},
                                     "storage": {"events": events_path}, "channels": [" Alpha "]})
    settings.require("relay")
    with pytest.raises(entry_point.SettingsError, match="channels"):
        entry_point.Settings({"kafka": settings.raw["kafka"], "storage": settings.raw["storage"]}).require("relay")
    assert settings.topic().name == "live_chat" and settings.topic().producer_options()["kafka.acks"] == "all"
    local = Topic(name="live_chat", path=scratch_path(spark, "topic"))
    out = relay.chat_relay_job(spark, spark.read.parquet(events_path),
                               spark.createDataFrame([(c,) for c in settings.channels()], "channel STRING"), local)
    assert [(r.channel, r.message) for r in out.collect()] == [("alpha", "hi")]
