"""Publishing survives a run that dies between publishing and noting it."""

import datetime as dt
import json

import pytest
from pyspark.errors import StreamingQueryException

from murmur.schemas import ENVELOPE_SCHEMA
from murmur.session import scratch_path
from murmur.sources.topics import Topic
from murmur.streaming import publishing

NOW = {"availableNow": True}
T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


class Dying(publishing.Ledger):
    def finish(self, batch):
        raise RuntimeError("killed")


def _deliver(spark, path, offsets):
    value = lambda i: bytearray(json.dumps({"channel": "a", "message": f"good {i}" if i % 5 else None}).encode())
    rows = [(None, value(i) if i % 7 else None, "live_chat", i % 2, i, T0 + dt.timedelta(seconds=i), 0) for i in offsets]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(path)


@pytest.mark.parametrize("written", ["all", "half"])
def test_a_killed_run_repeats_and_loses_nothing(spark, written):
    source, output = scratch_path(spark, "source"), Topic(name="scores", path=scratch_path(spark, "out"))
    folder, ck = scratch_path(spark, "ledger"), scratch_path(spark, "ck")
    if written == "half":  # a topic keeps what was sent before a batch failed
        whole = output.publish

        def cut(records):
            whole(records.limit(9))
            raise RuntimeError("killed")

        first = type("Cut", (), {"publish": staticmethod(cut), "read_since": output.read_since})
    else:
        first = output
    publish = lambda to, ledger: publishing.publish_once(Topic(path=source).read_stream(spark), len, to, ledger, ck, NOW).awaitTermination()
    _deliver(spark, source, [*range(40), 3, 4])
    with pytest.raises(StreamingQueryException, match="killed"):
        publish(first, Dying(spark, folder))
    assert output.read(spark).count() == (9 if written == "half" else 40)
    _deliver(spark, source, [*range(40, 60), 5])
    publish(output, publishing.Ledger(spark, folder))
    found = publishing.read_records(output.read(spark)).collect()
    assert sorted(r.offset for r in found) == list(range(60))
    for r in found:
        text = f"good {r.offset}" if r.offset % 5 and r.offset % 7 else None
        assert (r.partition, r.message, r.sentiment_score) == (r.offset % 2, text, text and len(text))
        assert r.timestamp == (T0 + dt.timedelta(seconds=r.offset)).replace(tzinfo=None)
