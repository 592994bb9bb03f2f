"""The delivery log neither loses nor repeats a batch when a run dies."""

import datetime as dt
import glob
import json
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from murmur.plans import delivery
from murmur.schemas import ENVELOPE_SCHEMA
from murmur.session import scratch_path
from murmur.sources.topics import Topic

NOW = {"availableNow": True}
T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _deliver(spark, path, offsets):
    value = lambda i: bytearray(json.dumps({"channel": "a", "message": str(i)}).encode()) if i % 7 else None
    rows = [(None, value(i), "live_chat", i % 2, i, T0 + dt.timedelta(minutes=i), 0) for i in offsets]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(path)
    return {(p, len(own), sum(len(value(i) or b"") for i in own), max(own)) for p in (0, 1) if (own := {i for i in offsets if i % 2 == p})}


def test_log_and_table_survive_a_run_that_dies_between_them(spark, monkeypatch):
    source, raw, log, ck = (scratch_path(spark, name) for name in ("source", "raw", "log", "ck"))
    land = lambda: delivery.logged_ingest_job(spark, Topic(path=source), raw, log, ck, NOW).awaitTermination()
    logged = lambda: sorted((r.partition, r.records, r.payload_bytes, r.latest_offset) for r in spark.read.parquet(log).collect())
    first = _deliver(spark, source, [*range(100), 3, 4, 4])
    land()
    assert logged() == sorted(first)
    second = _deliver(spark, source, range(100, 130, 2))
    with monkeypatch.context() as dying, pytest.raises(StreamingQueryException, match="killed"):
        dying.setattr(delivery, "delivered", lambda records: (_ for _ in ()).throw(RuntimeError("killed")))
        land()
    assert logged() == sorted(first)
    land()
    land()
    assert logged() == sorted([*first, *second])
    assert spark.read.parquet(raw).count() == 115


def test_a_replay_writes_few_files_an_hour(spark):
    source, raw, log, ck = (scratch_path(spark, name) for name in ("source", "raw", "log", "ck"))
    _deliver(spark, source, range(600))
    delivery.logged_ingest_job(spark, Topic(path=source), raw, log, ck, NOW, writers_per_hour=1).awaitTermination()
    files = Counter(f.rpartition("/")[0] for f in glob.glob(f"{raw.removeprefix('file:')}/batch=*/dt=*/hr=*/*.parquet"))
    assert len(files) == 10 and set(files.values()) == {1}
    assert spark.read.parquet(raw).count() == 600
