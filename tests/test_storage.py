"""Tables on disk: default write mode, hour layout, commit log, migration,
compaction and object-store settings."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from murmur.plans import ingest, maintenance
from murmur.session import scratch_path
from murmur.sources import objectstore, tables

UTC = dt.timezone.utc


def _local(p):
    return p[5:] if p.startswith("file:") else p


def _raw(spark):
    rows = [
        ("a", "hi", dt.datetime(2024, 5, 1, 0, 10, tzinfo=UTC), "{2024-05-01 00:00:00, 2024-05-01 01:00:00}"),
        ("a", "hi", dt.datetime(2024, 5, 1, 0, 10, tzinfo=UTC), "{2024-05-01 00:00:00, 2024-05-01 01:00:00}"),
        ("b", None, dt.datetime(2024, 5, 1, 23, 59, 59, tzinfo=UTC), "{2024-05-01 23:00:00, 2024-05-02 00:00:00}"),
        (None, "", dt.datetime(2024, 5, 2, 0, 0, tzinfo=UTC), "{2024-05-02 00:00:00, 2024-05-02 01:00:00}"),
        ("c", "x", dt.datetime(2024, 5, 2, 1, 0, tzinfo=UTC), "not a window"),
    ]
    return spark.createDataFrame(rows, "channel string, message string, timestamp timestamp, window string")


def test_default_write_fails_on_existing_target(spark):
    out = scratch_path(spark, "t")
    os.makedirs(_local(out))
    with pytest.raises(AnalysisException):
        tables.parquet_write(_raw(spark), out)
    tables.parquet_write(_raw(spark), out, mode="overwrite")
    assert tables.parquet_scan(spark, out).count() == 5


def test_hour_partitioned_write_round_trip(spark):
    out = scratch_path(spark, "hours")
    tables.hour_partitioned_write(_raw(spark), out)
    back = tables.parquet_scan(spark, out)
    assert dict(back.dtypes)["dt"] == "date" and dict(back.dtypes)["hr"] == "int"
    assert back.count() == 5
    check = back.where((F.col("dt") != F.to_date("timestamp")) | (F.col("hr") != F.hour("timestamp")))
    assert check.count() == 0
    dirs = sorted(os.path.relpath(p, _local(out)) for p in glob.glob(os.path.join(_local(out), "dt=*", "hr=*")))
    assert dirs == ["dt=2024-05-01/hr=0", "dt=2024-05-01/hr=23", "dt=2024-05-02/hr=0", "dt=2024-05-02/hr=1"]


def test_overwrite_replaces_only_present_hours(spark):
    out = scratch_path(spark, "hours")
    raw = _raw(spark)
    tables.hour_partitioned_write(raw, out)
    one_hour = raw.where(F.col("channel") == "b")
    tables.hour_partitioned_write(one_hour, out, mode="overwrite")
    tables.hour_partitioned_write(one_hour, out, mode="overwrite")
    assert tables.parquet_scan(spark, out).count() == 5


def test_scan_of_stream_sink_ignores_orphan_files(spark):
    src_dir = scratch_path(spark, "src")
    _raw(spark).write.parquet(src_dir)
    stream = spark.readStream.schema(_raw(spark).schema).parquet(src_dir)
    out, ck = scratch_path(spark, "sink"), scratch_path(spark, "ck")
    q = ingest.start_file_sink(tables.with_hour_keys(stream), out, ck, {"availableNow": True}, tables.HOUR_KEYS)
    q.awaitTermination()
    f = sorted(glob.glob(os.path.join(_local(out), "dt=*", "hr=*", "*.parquet")))[0]
    shutil.copy(f, os.path.join(os.path.dirname(f), "orphan.parquet"))
    assert tables.parquet_scan(spark, out).count() == 5
    assert spark.read.option("basePath", out).parquet(os.path.join(out, "dt=*")).count() > 5


def test_legacy_migration_parses_window_text(spark):
    out = maintenance.legacy_layout_migration(_raw(spark)).collect()
    assert len(out) == 5
    bad = [r for r in out if r.channel == "c"][0]
    assert bad.window is None and bad.dt is None and bad.hr is None
    for r in out:
        if r.window is not None:
            assert r.window.start <= r.timestamp.replace(tzinfo=None) < r.window.end
            assert r.dt == r.window.start.date() and r.hr == r.window.start.hour


def test_compaction_keeps_rows_and_bounds_files(spark):
    raw = tables.with_hour_keys(_raw(spark).drop("window"))
    root = scratch_path(spark, "small")
    raw.unionByName(raw).unionByName(raw).repartition(6).write.partitionBy("dt", "hr").parquet(root)
    before = sorted(map(repr, tables.parquet_scan(spark, root).collect()))
    out = maintenance.compact_hours(spark, root, target_bytes=1 << 20)
    assert sorted(map(repr, out.collect())) == before
    files = glob.glob(os.path.join(_local(root), "dt=*", "hr=*", "*.parquet"))
    assert len(files) == len({os.path.dirname(f) for f in files})
    maintenance.compact_hours(spark, root, target_bytes=1 << 20)  # nothing is left to do
    assert sorted(glob.glob(os.path.join(_local(root), "dt=*", "hr=*", "*.parquet"))) == sorted(files)


def test_a_failed_replacement_leaves_the_old_table(spark):
    path = scratch_path(spark, "table")
    tables.parquet_write(spark.range(5), path)
    with pytest.raises(Exception, match="stop here"):
        tables.replace_table(spark.range(9).withColumn("id", F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop here")))), path)
    assert tables.parquet_scan(spark, path).count() == 5
    old = tables.replace_table(spark.range(7), path)
    assert tables.parquet_scan(spark, path).count() == 7 and tables.parquet_scan(spark, old).count() == 5


def test_object_store_settings_mask_keys_and_round_trip(spark):
    # Made-up endpoint and keys; the write goes to a local URI.
    store = objectstore.ObjectStore("http://store.invalid:9000", "made-up-access", "made-up-secret")
    assert "made-up" not in repr(store) and "made-up" not in str(store)
    opts = store.for_stream().hadoop_options()
    assert opts["fs.s3a.multipart.size"] == str(100 * 1024 * 1024)
    assert opts["fs.s3a.path.style.access"] == "true"
    uri = scratch_path(spark, "store")
    objectstore.write_parquet(_raw(spark), uri, store)
    assert objectstore.read_parquet(spark, uri, store).count() == 5


def test_topic_options_follow_the_landing_rules():
    from murmur.sources.topics import Topic

    t = Topic("live_chat", brokers="broker.invalid:9092", max_offsets_per_trigger=1000)
    c = t.consumer_options()
    assert c["subscribe"] == "live_chat" and c["startingOffsets"] == "earliest"
    assert c["failOnDataLoss"] == "false" and c["maxOffsetsPerTrigger"] == "1000"
    p = t.producer_options()
    assert p["topic"] == "live_chat" and p["kafka.acks"] == "all"
    with pytest.raises(ValueError):
        Topic(None, brokers="broker.invalid:9092")


def test_published_records_have_no_key(spark):
    from murmur.sources.topics import Topic

    t = Topic("chat", path=scratch_path(spark, "topic"))
    t.publish(spark.createDataFrame([(bytearray(b'{"channel":"a","message":null}'),)], "value binary"))
    rows = t.read(spark).collect()
    assert len(rows) == 1 and rows[0].key is None and rows[0].topic == "chat"
