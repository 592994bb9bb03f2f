"""Jobs give the same rows whether a table is one file or a folder of files,
and the submitted jobs work one after the other."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from murmur import catalog
from murmur.operators import activity, lexicon, scoring
from murmur.plans import ingest
from murmur.plans.entry_point import Settings, run_job
from murmur.schemas import ENVELOPE_SCHEMA
from murmur.session import scratch_path
from murmur.sources import tables
from murmur.sources.topics import Topic

START = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)
NOW = {"availableNow": True}


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir):
    """The small tables again, each as a folder of several files."""
    out = scratch_path(spark, "folders")
    for name in ("chat_envelopes", "raw_messages", "sentiment_lexicon", "sentiment_modifiers"):
        tables.read_table(spark, small_dir, name).repartition(3).write.parquet(tables.table_path(out, name))
    return out


@pytest.mark.parametrize("name", ["topic_source", "ingest_job", "ingest_backfill", "micro_batch_trigger", "parquet_stream_sink", "parse_quarantine", "stream_scoring", "stream_dedup_redelivery", "stream_publish_scores"])
def test_one_file_or_a_folder(spark, small_dir, folder_dir, name):
    job = getattr(catalog, name)
    one, many = ([repr(r) for r in job(spark, d).collect()] for d in (small_dir, folder_dir))
    assert one and sorted(one) == sorted(many)


def envelopes(spark, first, n, hours=1):
    """Made-up chat records from offset ``first`` on."""
    rows = [(None, json.dumps({"channel": f"c{i % 3}", "message": f"good {i}"}).encode(), "live_chat", 0, i, START + dt.timedelta(hours=i % hours, seconds=i % 3000), 0) for i in range(first, first + n)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_several_tasks_write_one_hour(spark):
    source, out = scratch_path(spark, "topic"), scratch_path(spark, "raw")
    envelopes(spark, 0, 400).repartition(4).write.parquet(source)
    # A broker's records aren't shuffled at all; copies are dropped only from mirrors.
    stream = ingest.landed_stream(Topic(path=source).read_stream(spark), dedupe=False)
    assert "Repartition" not in stream._jdf.queryExecution().toString() and "Deduplicate" not in stream._jdf.queryExecution().toString()
    spark.conf.set("spark.sql.files.openCostInBytes", str(64 << 20))
    try:
        ingest.ingest_job(spark, Topic(path=source), out, scratch_path(spark, "ck"), NOW, dedupe=False).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(glob.glob(os.path.join(out.removeprefix("file:"), "dt=*", "hr=12", "*.parquet"))) > 1
    assert tables.parquet_scan(spark, out).count() == 400


def test_a_topic_of_many_files_lands_in_few_micro_batches(spark, monkeypatch):
    folder, started, start = scratch_path(spark, "tables"), [], ingest.ingest_job
    envelopes(spark, 0, 90).repartition(9).write.parquet(tables.table_path(folder, "chat_envelopes"))
    monkeypatch.setattr(ingest, "ingest_job", lambda *a, **b: started.append(start(*a, **b)) or started[-1])
    assert sorted(r.message for r in catalog.micro_batch_trigger(spark, folder).collect()) == sorted(f"good {i}" for i in range(90))
    assert 1 < sum(p.numInputRows > 0 for p in started[0].recentProgress) <= 4


def test_land_score_land_and_score_the_rest(spark, fixture_lists):
    source, raw, processed = (scratch_path(spark, name) for name in ("topic", "raw", "processed"))
    places = {"lexicon": scratch_path(spark, "lexicon"), "modifiers": scratch_path(spark, "modifiers")}
    for df, path in zip(fixture_lists, places.values()):
        df.write.parquet(path)
    settings = Settings({"storage": {"raw": raw, "processed": processed}, "lexicon": places})
    checkpoint = scratch_path(spark, "ck")
    for first, job in ((0, "scoring"), (100, "incremental")):
        envelopes(spark, first, 100, hours=1 + first // 50).write.mode("append").parquet(source)
        ingest.ingest_job(spark, Topic(path=source), raw, checkpoint, NOW).awaitTermination()
        scored = run_job(spark, job, settings)
    assert sorted(r.message for r in scored.collect()) == sorted(f"good {i}" for i in range(200))
    flat = scratch_path(spark, "flat")
    tables.parquet_scan(spark, processed).write.parquet(flat)
    with pytest.raises(ValueError, match="not partitioned"):
        run_job(spark, "incremental", Settings({"storage": {"raw": raw, "processed": flat}, "lexicon": places}))


def test_large_lexicons_still_score(spark, fixture_lists):
    words, modifiers = fixture_lists
    many = spark.range(250_000).select(F.concat(F.lit("w"), "id").alias("token"), F.lit(1.0).alias("valence"))
    scorer = scoring.default_scorer(many.union(words), modifiers)
    assert scorer("good") == scoring.default_scorer(words, modifiers)("good") > 0
    with pytest.raises(ValueError, match="scorer"):
        scoring.scorer_udf(None)


def test_large_hourly_counts_do_not_overflow(spark, monkeypatch):
    hours = spark.range(100).select(F.lit("c").alias("channel"), F.timestamp_seconds(F.col("id") * 3600).alias("hour"), F.lit(400_000_000).cast("long").alias("messages"))
    monkeypatch.setattr(activity, "hourly_counts", lambda raw: hours)
    assert activity.volume_anomaly_detection(None).select("mean").distinct().first()["mean"] == 4e8


def test_entries_without_ratings_are_reported(spark, fixture_lists):
    words = spark.createDataFrame([("fine", 1.0, [1, 1]), ("unrated", 1.0, [])], "token string, valence double, ratings array<int>")
    assert [(r.token, r.problem) for r in lexicon.lexicon_validation(words, fixture_lists[1]).collect()] == [("unrated", "mean_mismatch")]
