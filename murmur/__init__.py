"""murmur: live-chat analytics on Apache Spark.

Chat messages travel as JSON records on a topic, are landed by a Structured
Streaming job into hour-partitioned Parquet, and are scored for sentiment by a
batch job. Every step is a small ``DataFrame -> DataFrame`` function so the
same logic serves batch backfills, streams and ad-hoc analysis.

Subpackages:

* ``murmur.functions``  column-level building blocks (JSON, time buckets,
  tokens, the sentiment scorer).
* ``murmur.sources``    tables, topics and object stores.
* ``murmur.operators``  analytics over the landed and scored tables.
* ``murmur.plans``      the end-to-end jobs (ingest, scoring, maintenance).
* ``murmur.streaming``  continuous queries over the topic.
"""

__version__ = "0.1.0"
