"""The search for similar audiences against a comparison of all pairs, on made-up chat."""

import random
from math import ceil

from murmur.operators import audiences


def _events(spark):
    random.seed(4)
    crowd = [f"u{i}" for i in range(300)]
    sets = {f"c{i:02}": {"bot", *random.sample(crowd[:: 1 + i % 3][:60], random.randint(8, 40))} for i in range(40)}
    sets |= {"twin": sets["c00"], "lonely": {f"x{i}" for i in range(12)}, "few": {"bot", "u1"}}
    rows = [((c,), (a,)) for c, own in sets.items() for a in own] * 2 + [(None, ("u1",)), ((None,), ("u1",)), (("c00",), None)]
    return spark.createDataFrame(rows, "channel struct<name:string>, author struct<name:string>"), {c: s for c, s in sets.items() if len(s) >= 10}


def test_neighbours_equal_a_comparison_of_all_pairs(spark):
    events, sets = _events(spark)
    for k in (3, 10):
        want = set()
        for a, own in sets.items():
            near = [(len(own & s) / len(own | s), len(own & s), b) for b, s in sets.items() if b != a and own & s]
            for rank, (overlap, shared, b) in enumerate(sorted(near, key=lambda x: (-x[0], -x[1], x[2]))[:k], 1):
                want.add((a, b, rank, len(own), shared, overlap))
        found = audiences.channel_audience_overlap(events, k).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert audiences.channel_audience_overlap(events.where("false")).collect() == []


def test_only_pairs_that_pass_both_filters_are_compared(spark):
    events, sets = _events(spark)
    members = audiences.audiences(events)
    spread = {}
    for own in sets.values():
        for chatter in own:
            spread[chatter] = spread.get(chatter, 0) + 1
    searching = members.select("channel").distinct()
    for least in (0.5, 0.125):
        pairs = {(r.a.channel, r.b.channel) for r in audiences.candidate_pairs(members, searching, least).collect()}
        rarest = {}
        for c, own in sets.items():
            cut = sorted(spread[u] for u in own)[len(own) - ceil(least * len(own))]
            rarest[c] = {u for u in own if spread[u] <= cut}
        for a, b in pairs:
            assert least * len(sets[b]) <= len(sets[a]) <= len(sets[b]) and rarest[a] & rarest[b]
        similar = {(a, b) for a in sets for b in sets if a != b and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])}
        assert similar <= pairs | {(b, a) for a, b in pairs}
        assert len(pairs) < len(sets) * (len(sets) - 1) / 2


def test_tasks_grow_with_the_pairs_that_they_hold(spark, monkeypatch):
    events, sets = _events(spark)
    members = audiences.audiences(events)
    searching = members.select("channel").distinct()
    whole = {tuple(r) for r in audiences.candidate_pairs(members, searching, 0.0).collect()}
    monkeypatch.setattr(audiences, "PAIRS_PER_TASK", 100)
    monkeypatch.setattr(audiences, "CHANNELS_PER_PART", 5)
    spread = [sum(u in own for own in sets.values()) for u in set().union(*sets.values())]
    assert audiences.tasks_for_pairs(members, searching, 0.0) == 1 + sum(n * n for n in spread if n > 1) // 100 > 10
    assert {tuple(r) for r in audiences.candidate_pairs(members, searching, 0.0).collect()} == whole
