"""Payload JSON, envelope decoding and time buckets."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmur.functions import payload as pl
from murmur.functions import timebuckets as tb
from murmur.operators import records, topic_reports
from murmur.schemas import ENVELOPE_SCHEMA

UTC = dt.timezone.utc

# Payloads and their parsed (channel, message); escapes are JSON escapes.
PAYLOADS = [
    ('{"channel":"a","message":"hi"}', "a", "hi", "ok"),
    ('{"channel":"a"}', "a", None, "no_message"),
    ('{"channel":"a","message":null}', "a", None, "no_message"),
    ('{"channel":"a","message":""}', "a", "", "empty_message"),
    ('{"channel":"a","message":"hi","x":1}', "a", "hi", "ok"),
    ('{"channel":7,"message":true}', "7", "true", "ok"),
    ('{"channel":"a","message":{"k": [1, 2]}}', "a", '{"k":[1,2]}', "ok"),
    ('{"Channel":"a","message":"hi"}', None, "hi", "no_channel"),
    ('{"channel":"a","message":"\\u00e9\\ud83d\\ude00"}', "a", "é\U0001F600", "ok"),
    ('{"channel":"a","message":', None, None, "bad_syntax"),
    ('[{"channel":"a","message":"hi"}]', None, None, "bad_syntax"),
    ("oops", None, None, "bad_syntax"),
    ("null", None, None, "bad_syntax"),
    ("{}", None, None, "no_channel"),
    ("", None, None, "bad_syntax"),
    ("{'channel':'a','message':'hi'}", "a", "hi", "ok"),
    ('{"channel":"a","message":"hi"} tail', "a", "hi", "ok"),
    ('{"channel":"a","channel":"b","message":"hi"}', "b", "hi", "ok"),
]


def _envelopes(spark, values):
    rows = [
        (None, None if v is None else bytearray(v if isinstance(v, bytes) else v.encode("utf-8")), "live_chat", 0, i,
         dt.datetime(2024, 5, 1, tzinfo=UTC), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_json_parse_cases(spark):
    env = _envelopes(spark, [p[0] for p in PAYLOADS])
    got = {r.offset: (r.channel, r.message) for r in records.json_parse(env).collect()}
    for i, (_, ch, msg, _) in enumerate(PAYLOADS):
        assert got[i] == (ch, msg), PAYLOADS[i][0]


def test_payload_classes(spark):
    # Made-up bad inputs: invalid UTF-8 bytes and a null value.
    env = _envelopes(spark, [p[0] for p in PAYLOADS] + [b'{"channel":"a","message":"\xff"}', None])
    got = {r.offset: r.payload_class for r in topic_reports.classify_payloads(env).collect()}
    expected = [p[3] for p in PAYLOADS] + ["bad_encoding", "null_value"]
    assert [got[i] for i in range(len(expected))] == expected


def test_quarantine_splits_every_record_once(spark):
    env = _envelopes(spark, [p[0] for p in PAYLOADS] + [b"\xfe\xff", None])
    good, bad = topic_reports.split_quarantine(env)
    g = {r.offset for r in good.collect()}
    b = {r.offset: r.reason for r in bad.collect()}
    assert g.isdisjoint(b) and len(g) + len(b) == len(PAYLOADS) + 2
    assert b[len(PAYLOADS)] == "encoding" and b[len(PAYLOADS) + 1] == "null"
    assert all(v == "syntax" for k, v in b.items() if k < len(PAYLOADS))


def test_envelope_decode_passes_bytes_through(spark):
    env = _envelopes(spark, [" {\"channel\": \"x\"}\n", b"\xff\xfe", None])
    out = records.envelope_decode(env).collect()
    assert out[0].value == ' {"channel": "x"}\n'
    assert out[2].value is None
    assert out[1].value is not None


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=12)), st.one_of(st.none(), st.text(max_size=30))), min_size=1, max_size=8))
def test_encode_then_parse_gives_the_record_back(spark_session_for_hypothesis, pairs):
    spark = spark_session_for_hypothesis
    df = spark.createDataFrame(pairs, "channel string, message string")
    enc = records.json_encode(df)
    back = enc.select(pl.parse_payload(pl.decode_value(F.col("value"))).alias("p")).select("p.channel", "p.message")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(pairs, key=repr)


@pytest.fixture(scope="module")
def spark_session_for_hypothesis(spark):
    return spark


def test_window_bounds_and_time_zone_independence(spark):
    times = [
        dt.datetime(2024, 1, 1, 0, 59, 59, 999999, tzinfo=UTC),
        dt.datetime(2024, 1, 1, 1, 0, 0, tzinfo=UTC),
        dt.datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
        dt.datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC),
    ]
    expected = [
        (dt.datetime(2024, 1, 1, 0, tzinfo=UTC), dt.datetime(2024, 1, 1, 1, tzinfo=UTC)),
        (dt.datetime(2024, 1, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 1, 2, tzinfo=UTC)),
        (dt.datetime(1969, 12, 31, 23, tzinfo=UTC), dt.datetime(1970, 1, 1, tzinfo=UTC)),
        (dt.datetime(1969, 12, 31, 23, tzinfo=UTC), dt.datetime(1970, 1, 1, tzinfo=UTC)),
    ]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Kolkata", "America/St_Johns"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(t,) for t in times] + [(None,)], "timestamp timestamp")
            out = records.tumbling_window(df).select(
                F.unix_micros("window.start").alias("s"), F.unix_micros("window.end").alias("e"),
                F.unix_micros(tb.hour_start(F.col("timestamp"))).alias("h"),
                tb.utc_date(F.col("timestamp")).alias("d"), tb.utc_hour_of_day(F.col("timestamp")).alias("hr"),
            ).collect()
            assert len(out) == len(times)
            for r, (s, e), t in zip(out, expected, times):
                assert r.s == int(s.timestamp() * 1e6) and r.e == int(e.timestamp() * 1e6)
                assert r.h == r.s
                assert r.d == s.date() and r.hr == s.hour
            text = spark.createDataFrame([("{2024-05-01 13:00:00, 2024-05-01 14:00:00}",), ("{bad}",)], "w string")
            parsed = text.select(F.unix_micros(tb.parse_window_text(F.col("w"))["start"]).alias("s")).collect()
            assert parsed[0].s == int(dt.datetime(2024, 5, 1, 13, tzinfo=UTC).timestamp() * 1e6)
            assert parsed[1].s is None
            back = text.limit(1).select(tb.format_window_text(tb.parse_window_text(F.col("w"))).alias("t")).first().t
            assert back == "{2024-05-01 13:00:00, 2024-05-01 14:00:00}"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_quality_classes_and_quarantine_cover_every_record(spark, mid_dir):
    from murmur import catalog
    from murmur.sources.topics import distinct_records

    env = catalog._t(spark, mid_dir, "chat_envelopes")
    live = distinct_records(env.where(F.col("topic") == "live_chat"))
    n = live.count()
    report = topic_reports.payload_quality_report(env)
    classes = [c for c in report.columns if c not in ("hour", "records")]
    bad_rows = report.where(sum(F.col(c) for c in classes) != F.col("records")).count()
    assert bad_rows == 0
    assert report.agg(F.sum("records")).first()[0] == n
    good, bad = topic_reports.split_quarantine(env)
    assert good.count() + bad.count() == n
    assert good.join(bad, ["partition", "offset"], "inner").count() == 0
