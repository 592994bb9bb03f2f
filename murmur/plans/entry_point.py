"""One submit command for every job, driven by a settings file.

    spark-submit --py-files murmur.zip murmur/plans/entry_point.py <job> <settings.json>

The settings file holds the brokers and topic, the raw and processed table
locations, the lexicon and modifier locations, the object-store endpoint and
keys, and the watched channels (the relay job publishes their events, read
from ``storage.events``, to the same topic the ingest job consumes)::

    {"kafka": {"bootstrap_servers": "broker:9092", "topic": "live_chat", "max_offsets_per_trigger": 5000000},
     "storage": {"raw": "s3a://raw/", "processed": "s3a://processed/", "events": "s3a://events/",
                 "checkpoints": "s3a://raw/_checkpoints",
                 "endpoint": "http://store:9000", "access_key": "...", "secret_key": "..."},
     "lexicon": {"lexicon": "s3a://ref/lexicon", "modifiers": "s3a://ref/modifiers"},
     "channels": ["somechannel"]}

``kafka.mirror`` names a Parquet copy of the topic to read in place of the brokers.
The same topic setting serves producer and consumer. An unknown job or a
missing setting fails before any data is read or written. Settings are never
logged; the object-store keys are masked wherever the settings are shown.
"""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass

from pyspark.sql import SparkSession

from murmur.plans import ingest, relay, scoring
from murmur.session import build_session
from murmur.sources.objectstore import ObjectStore
from murmur.sources.topics import Topic

# Settings each job needs, as (section, key).
REQUIRED = {
    "ingest": [("kafka", "bootstrap_servers"), ("kafka", "topic"), ("storage", "raw"), ("storage", "checkpoints")],
    "backfill": [("kafka", "bootstrap_servers"), ("kafka", "topic"), ("storage", "raw")],
    "scoring": [("storage", "raw"), ("storage", "processed"), ("lexicon", "lexicon"), ("lexicon", "modifiers")],
    "rescoring": [("storage", "raw"), ("storage", "processed"), ("lexicon", "lexicon"), ("lexicon", "modifiers")],
    "incremental": [("storage", "raw"), ("storage", "processed"), ("lexicon", "lexicon"), ("lexicon", "modifiers")],
    "relay": [("kafka", "bootstrap_servers"), ("kafka", "topic"), ("storage", "events"), ("channels", None)],
}
JOBS = tuple(REQUIRED)


class SettingsError(ValueError):
    """A job name or setting is missing or unknown."""


@dataclass(frozen=True)
class Settings:
    raw: dict

    def __repr__(self) -> str:
        return f"Settings(sections={sorted(self.raw)})"

    __str__ = __repr__

    @classmethod
    def load(cls, path: str) -> Settings:
        with open(path, encoding="utf-8") as fh:
            return cls(json.load(fh))

    def get(self, section: str, key: str, default=None):
        return (self.raw.get(section) or {}).get(key, default)

    def require(self, job: str) -> None:
        if job not in REQUIRED:
            raise SettingsError(f"unknown job {job!r}; known jobs: {', '.join(JOBS)}")
        missing = [
            s if k is None else f"{s}.{k}"
            for s, k in REQUIRED[job]
            if (not self.raw.get(s) if k is None else self.get(s, k) in (None, ""))
            and not (k == "bootstrap_servers" and self.get(s, "mirror"))
        ]
        if missing:
            raise SettingsError(f"job {job!r} is missing settings: {', '.join(missing)}")

    def store(self) -> ObjectStore:
        s = self.raw.get("storage") or {}
        return ObjectStore(s.get("endpoint"), s.get("access_key"), s.get("secret_key"))

    def topic(self) -> Topic:
        if self.get("kafka", "mirror"):
            return Topic(name=self.get("kafka", "topic"), path=self.get("kafka", "mirror"))
        return Topic(name=self.get("kafka", "topic"), brokers=self.get("kafka", "bootstrap_servers"), max_offsets_per_trigger=self.get("kafka", "max_offsets_per_trigger"))

    def channels(self) -> list[str]:
        return list(self.raw.get("channels") or [])


def session_for(settings: Settings, app_name: str, master: str | None = None, streaming: bool = False) -> SparkSession:
    """A session carrying the object-store settings as ``spark.hadoop.*``;
    the streaming landing job also uploads in 100 MiB parts."""
    store = settings.store().for_stream() if streaming else settings.store()
    return build_session(app_name, master, store.session_conf())


def run_job(spark: SparkSession, job: str, settings: Settings, trigger: dict | None = None):
    """Run ``job``. Batch jobs return the written table as a DataFrame; the
    ingest job returns its running ``StreamingQuery`` without blocking."""
    settings.require(job)
    if job == "ingest":
        return ingest.ingest_job(
            spark, settings.topic(), settings.get("storage", "raw"), settings.get("storage", "checkpoints"), trigger,
            writers_per_hour=settings.get("kafka", "writers_per_hour"),
        )
    if job == "relay":
        events = spark.read.parquet(settings.get("storage", "events"))
        watchlist = spark.createDataFrame([(c,) for c in settings.channels()], "channel STRING")
        return relay.chat_relay_job(spark, events, watchlist, settings.topic())
    if job == "backfill":
        ingest.ingest_backfill(spark, settings.topic(), settings.get("storage", "raw"))
        return spark.read.parquet(settings.get("storage", "raw"))
    lexicon = spark.read.parquet(settings.get("lexicon", "lexicon"))
    modifiers = spark.read.parquet(settings.get("lexicon", "modifiers"))
    raw, processed = settings.get("storage", "raw"), settings.get("storage", "processed")
    if job == "scoring":
        return scoring.scoring_job(spark, raw, processed, lexicon, modifiers)
    if job == "rescoring":
        return scoring.rescoring_job(spark, raw, processed, lexicon, modifiers)
    return scoring.incremental_scoring(spark, raw, processed, lexicon, modifiers)


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print("usage: entry_point <job> <settings.json>; jobs: " + ", ".join(JOBS), file=sys.stderr)
        return 2
    job, path = args
    settings = Settings.load(path)
    settings.require(job)
    spark = session_for(settings, f"murmur-{job}", streaming=(job == "ingest"))
    result = run_job(spark, job, settings)
    if job == "ingest":
        result.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
