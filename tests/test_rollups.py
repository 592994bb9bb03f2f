"""Stored hourly figures, against sums over all chat."""

import datetime as dt
import random

from murmur.plans import rollups
from murmur.session import scratch_path
from murmur.sources.versions import VersionedTable

NOW = {"availableNow": True}
T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def test_trailing_figures_equal_sums_over_all_chat(spark):
    random.seed(6)
    chat = [(random.choice(["a", "b", None]), random.choice([None, "", *(f"text {i}" for i in range(40))]), T0 + dt.timedelta(hours=random.randint(0, 400))) for _ in range(600)]
    chat.append(("c", None, T0))
    source, root, ck = (scratch_path(spark, name) for name in ("source", "hourly", "ck"))
    schema, versions = "channel string, message string, timestamp timestamp", []
    for part in (chat[:400], chat[400:], None):  # the second part is late for most hours
        if part:
            spark.createDataFrame(part, schema).write.mode("append").parquet(source)
        rollups.rollup_job(spark.readStream.schema(schema).parquet(source), len, root, ck, NOW).awaitTermination()
        versions.append(VersionedTable(spark, root).version())
    assert versions[0] < versions[1] == versions[2]
    found = {(r.channel, r.day): r for r in rollups.trailing_figures(VersionedTable(spark, root).read()).collect()}
    assert set(found) == {(c, t.date()) for c, _, t in chat if c}
    for (channel, day), r in found.items():
        own = [m for c, m, t in chat if c == channel and 0 <= (day - t.date()).days < 7]
        texts = [m for m in own if m is not None]
        assert (r.messages, r.scored) == (len(own), len(texts))
        assert abs(r.est_texts - len(set(texts))) <= 2
        assert r.avg_score is None if not texts else abs(r.avg_score - sum(map(len, texts)) / len(texts)) < 1e-9


def test_a_repeated_batch_is_added_once_and_other_days_stay(spark):
    rows = lambda day: rollups.hourly_figures(spark.createDataFrame([("a", "x", T0 + dt.timedelta(days=day), 0.5)], "channel string, message string, timestamp timestamp, sentiment_score float"))
    table = VersionedTable(spark, scratch_path(spark, "hourly"))
    rollups.add_figures(table, rows(0), 0)
    before = set(table.folders())
    rollups.add_figures(table, rows(0), 0)
    assert set(table.folders()) == before
    rollups.add_figures(table, rows(1), 1)
    assert before < set(table.folders()) and table.note() == "1"
    rollups.add_figures(table, rows(0), 2)
    assert sorted((str(r.dt), r.messages, r.score_sum) for r in table.read().collect()) == [("2024-05-01", 2, 1.0), ("2024-05-02", 1, 0.5)]
