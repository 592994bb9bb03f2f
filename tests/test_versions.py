"""Versioned tables: readers at work during a change see one whole version."""

import datetime as dt
import json
import threading

import pytest
from pyspark.sql import functions as F

from murmur.operators.records import landed_rows
from murmur.plans import maintenance, repair
from murmur.plans import scoring as scoring_jobs
from murmur.schemas import ENVELOPE_SCHEMA
from murmur.session import scratch_path
from murmur.sources import tables
from murmur.sources.topics import Topic, distinct_records
from murmur.sources.versions import VersionedTable

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def _topic(spark):
    """Six hours of made-up chat, ten messages an hour, one of them delivered twice."""
    value = lambda i: bytearray(json.dumps({"channel": "abc"[i % 3], "message": None if i % 7 == 0 else f"text {i % 4}"}).encode())
    rows = [(None, value(i), "live_chat", 0, i, T0 + dt.timedelta(minutes=6 * i), 0) for i in range(60)]
    topic = Topic(path=scratch_path(spark, "topic"))
    spark.createDataFrame(rows + rows[:1], ENVELOPE_SCHEMA).write.parquet(topic.path)
    return topic, landed_rows(distinct_records(topic.read(spark)))


def _seen_during(change, table, summary):
    """What a reader finds that reads the table again and again during ``change``."""
    seen, stop = [], threading.Event()

    def read():
        while not stop.is_set():
            seen.append(summary(table.read()))

    reader = threading.Thread(target=read)
    reader.start()
    try:
        out = change()
    finally:
        stop.set()
        reader.join()
    return out, seen


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_repair_finds_faults_and_rewrites_only_their_hours(spark):
    topic, wanted = _topic(spark)
    hour = F.hour("timestamp")
    moved = wanted.where(hour == 3).withColumn("hr", F.lit(4))
    damaged = wanted.where(~hour.isin(0, 3)).union(wanted.where(hour == 1)).union(moved)
    table = VersionedTable(spark, scratch_path(spark, "landed"))
    table.write(damaged.repartition(1), tables.HOUR_KEYS)
    before, damaged_rows = set(table.folders()), _rows(table.read())
    report, seen = _seen_during(lambda: repair.landing_repair_job(spark, topic, table).collect(), table, _rows)
    found = {r.hour.hour: tuple(r)[1:] for r in report}
    assert found == {0: (10, 0, 10, 0, 0, 10), 1: (10, 20, 0, 10, 0, 10), 2: (10, 10, 0, 0, 0, 10), 3: (10, 10, 0, 0, 10, 10), 4: (10, 10, 0, 0, 0, 10), 5: (10, 10, 0, 0, 0, 10)}
    assert _rows(table.read().select(*wanted.columns)) == _rows(wanted)
    assert seen and all(rows in (damaged_rows, _rows(table.read())) for rows in seen)
    hours = lambda folders: {f.rsplit("hr=")[1] for f in folders}
    assert hours(before & set(table.folders())) == {"2", "5"}  # 4 held rows of 3
    repair.landing_repair_job(spark, topic, table)
    assert table.version() == 2  # nothing was left to do


def test_readers_find_every_hour_during_compaction_and_rescoring(spark, fixture_lists):
    _, wanted = _topic(spark)
    table = VersionedTable(spark, scratch_path(spark, "small"))
    table.write(wanted.repartition(5), tables.HOUR_KEYS)
    rows = _rows(table.read())
    _, seen = _seen_during(lambda: maintenance.compact_table(table, target_bytes=1 << 20), table, _rows)
    assert all(found == rows for found in [*seen, _rows(table.read())])
    assert len(table.read().inputFiles()) == 6

    raw = scratch_path(spark, "raw")
    wanted.write.partitionBy(*tables.HOUR_KEYS).parquet(raw)
    scored = VersionedTable(spark, scratch_path(spark, "scored"))
    lexicon, modifiers = fixture_lists
    score = lambda words: scoring_jobs.rescore_table(spark, raw, scored, words, modifiers)
    score(lexicon)
    _, seen = _seen_during(lambda: score(lexicon.withColumn("valence", -F.col("valence"))), scored, lambda df: df.count())
    assert set(seen) == {60} and scored.version() == 2


def test_one_of_two_writers_fails(spark):
    table = VersionedTable(spark, scratch_path(spark, "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.write(spark.range(3)) == 1
    other = VersionedTable(spark, table.root)
    other.version = lambda: 0  # it began before the first write
    with pytest.raises(Exception, match="exist"):
        other.write(spark.range(9))
    assert table.read().count() == 3
    table.write(spark.range(0))
    assert table.read().count() == 0 and table.read(1).count() == 3


def test_only_named_partitions_are_replaced(spark):
    table = VersionedTable(spark, scratch_path(spark, "table"))
    rows = spark.range(6).select("id", (F.col("id") % 3).cast("int").alias("part"))
    table.write(rows, ["part"])
    with pytest.raises(ValueError, match="part=2"):
        table.replace_partitions(rows.where("part = 2"), ["part=1"])
    table.replace_partitions(rows.where("id = 1"), ["part=0", "part=1"])
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 5]
