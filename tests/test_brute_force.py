"""Whole-table checks against plain Python for queries without reference SQL."""

import datetime as dt
import json

from pyspark.sql import functions as F

from murmur import catalog
from murmur.operators import scoring

UTC = dt.timezone.utc


def _py_field(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _strict_object(raw):
    """The payload as a dict when it is strict JSON of one object with unique keys."""
    repeated = []

    def unique(kv):
        if len({k for k, _ in kv}) != len(kv):
            repeated.append(kv)
        return dict(kv)

    try:
        obj = json.loads(raw.decode("utf-8"), object_pairs_hook=unique)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) and not repeated else None


def test_parse_and_decode_match_python_on_strict_payloads(spark, mid_dir):
    env = catalog._t(spark, mid_dir, "chat_envelopes")
    parsed = {(r.topic, r.partition, r.offset): (r.channel, r.message) for r in catalog.json_parse(spark, mid_dir).collect()}
    decoded = catalog.envelope_decode(spark, mid_dir).collect()
    checked = 0
    for r, d in zip(env.select("topic", "partition", "offset", "value").collect(), decoded):
        if r.value is None:
            assert parsed[(r.topic, r.partition, r.offset)] == (None, None)
            continue
        raw = bytes(r.value)
        obj = _strict_object(raw)
        if obj is None:
            continue
        checked += 1
        assert parsed[(r.topic, r.partition, r.offset)] == (_py_field(obj.get("channel")), _py_field(obj.get("message"))), raw
    assert checked > 0.9 * env.count()
    values = [None if r.value is None else bytes(r.value) for r in env.select("value").collect()]
    for raw, d in zip(values, [r.value for r in decoded]):
        if raw is None:
            assert d is None
            continue
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            continue
        assert d == text


def test_windows_match_integer_arithmetic(spark, mid_dir):
    out = catalog.tumbling_window(spark, mid_dir).select(
        F.unix_micros("timestamp").alias("t"), F.unix_micros("window.start").alias("s"), F.unix_micros("window.end").alias("e")
    ).collect()
    hour = 3_600_000_000
    for r in out:
        assert r.s == (r.t // hour) * hour and r.e == r.s + hour


def test_preview_rows_are_scored_rows(spark, small_dir, capsys):
    scored = {repr(tuple(r)) for r in catalog.sentiment_udf_column(spark, small_dir).collect()}
    shown = scoring.preview(catalog.sentiment_udf_column(spark, small_dir)).collect()
    assert len(shown) == 20
    assert all(repr(tuple(r)) in scored for r in shown)
    assert "..." not in capsys.readouterr().out.split("\n")[0]
