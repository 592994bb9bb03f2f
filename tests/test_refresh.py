"""The refreshed lexicon and what it changes, against plain Python."""

import random

from murmur.functions import sentiment as snt
from murmur.plans import refresh
from murmur.session import scratch_path
from murmur.sources.versions import VersionedTable


def test_channels_change_as_their_messages_do(spark, fixture_lists):
    random.seed(9)
    lexicon, modifiers = fixture_lists
    words, sides = ["good", "bad", "very", "not", "GREAT", "chat", "fun"], ["positive", "neutral", "negative"]
    text = lambda pool: " ".join(random.choices(pool, k=random.randint(0, 5)))
    # Made-up ratings, which call "bad" good more often than not.
    rated = [("a", f"{t} {i}", "positive" if "bad" in t and i % 3 else random.choice(sides), i) for i, t in enumerate(text(words[:4]) for _ in range(60))]
    raw = [(random.choice(["a", "b", "c", None]), random.choice([None, text(words)])) for _ in range(300)] + [("calm", "fun chat"), ("mute", None)]
    old = {r.token: r.valence for r in lexicon.collect()}
    roles = {r.token: r.role for r in modifiers.collect()}
    new = dict(old)
    for token in old:
        own = [side for _, t, side, _ in rated if token in t.lower().split()]
        if len(own) >= 5:
            new[token] = 4 * (own.count("positive") - own.count("negative")) / len(own)
    assert {t for t in old if new[t] != old[t]} == {"good", "bad"}

    path, table = scratch_path(spark, "lexicon"), VersionedTable(spark, scratch_path(spark, "processed"))
    chat = spark.createDataFrame(raw, "channel string, message string")
    table.write(chat)
    out = refresh.lexicon_refresh_job(chat, spark.createDataFrame(rated, "channel string, message string, label string, rater_id long"), *fixture_lists, path, table)
    assert {r.token: r.valence for r in spark.read.parquet(path).collect()} == new
    assert table.version() == 2 and table.read(1).columns == chat.columns and table.read().count() == len(raw)
    scorers = snt.RuleScorer(old, roles), snt.RuleScorer(new, roles)
    label = lambda score: (score >= 0.05) - (score <= -0.05)
    found = {r.channel: r for r in out.collect()}
    assert set(found) == {"a", "b", "c", "calm"}
    for channel, r in found.items():
        scores = [[scorer(m) for scorer in scorers] for c, m in raw if c == channel and m is not None]
        assert r.scored == len(scores) and r.relabelled == sum(label(a) != label(b) for a, b in scores)
        assert abs(r.old_avg - sum(a for a, _ in scores) / len(scores)) < 1e-6 and abs(r.new_avg - sum(b for _, b in scores) / len(scores)) < 1e-6
    assert found["calm"].relabelled == 0 and found["calm"].old_avg == found["calm"].new_avg
