"""Approximate and sampled results against exact brute-force answers, and
iterative propagation against a plain Python computation."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from murmur import catalog
from murmur.functions import text as tx
from murmur.operators import lexicon, sentiment_rollups, tokens


def _python_tokens(message):
    return [t.lower() for t in tx.py_tokens(message)]


def test_heavy_tokens_meet_the_error_bounds(spark, mid_dir):
    raw = catalog.raw(spark, mid_dir)
    counts = Counter()
    for r in raw.select("message").collect():
        if r.message is not None:
            counts.update(_python_tokens(r.message))
    n = sum(counts.values())
    got = {r.token: r.est_count for r in tokens.approx_heavy_tokens(raw).collect()}
    for tok, c in counts.items():
        if c >= 0.002 * n:
            assert tok in got, tok
    for tok, est in got.items():
        assert counts[tok] >= 0.0005 * n
        assert abs(est - counts[tok]) <= 0.0005 * n


def test_score_quantiles_are_occurring_scores_of_the_right_rank(spark, mid_dir):
    scored = catalog.scored_raw(spark, mid_dir)
    per_channel = defaultdict(list)
    for r in scored.where(F.col("channel").isNotNull() & F.col("sentiment_score").isNotNull()).collect():
        per_channel[r.channel].append(float(r.sentiment_score))
    out = sentiment_rollups.approx_score_quantiles(scored).collect()
    assert len(out) == len(per_channel)
    for r in out:
        values = sorted(per_channel[r.channel])
        n = len(values)
        assert r.scored == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert v in values
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            tol = 0.01 * n + 1
            assert lo - tol <= q * n <= hi + tol


def test_propagation_matches_plain_python(spark):
    # Made-up chat lines over a tiny vocabulary.
    lines = (["good vibes today"] * 3 + ["vibes today maybe"] * 2 + ["bad mood today"] * 2 + ["lonely word"] * 2
             + ["maybe maybe vibes"])
    raw = spark.createDataFrame([(m,) for m in lines] + [(None,)], "message string")
    lex = spark.createDataFrame([("good", 2.0), ("bad", -2.0)], "token string, valence double")
    got = {r.token: (r.value, r.degree) for r in lexicon.lexicon_propagation(raw, lex, min_uses=2, rounds=20).collect()}

    uses = Counter(t for m in lines for t in _python_tokens(m))
    nodes = {t for t, c in uses.items() if c >= 2}
    w = Counter()
    for m in lines:
        d = sorted(set(_python_tokens(m)) & nodes)
        for i, a in enumerate(d):
            for b in d[i + 1:]:
                w[(a, b)] += 1
                w[(b, a)] += 1
    fixed = {"good": 0.5, "bad": -0.5}
    unknown = sorted(nodes - set(fixed))
    val = {t: 0.0 for t in unknown}
    for _ in range(20):
        nxt = {}
        for u in unknown:
            nb = [(b, c) for (a, b), c in w.items() if a == u]
            tot = sum(c for _, c in nb)
            nxt[u] = sum(c * fixed.get(b, val.get(b, 0.0)) for b, c in nb) / tot if tot else 0.0
        val = nxt
    assert set(got) == set(unknown)
    for u in unknown:
        degree = sum(1 for (a, _b) in w if a == u)
        assert got[u][1] == degree
        assert abs(got[u][0] - val[u]) < 1e-9, u


def test_copypasta_communities_match_union_find(spark, mid_dir):
    raw = catalog.raw(spark, mid_dir)
    got = {r.channel: (r.component, r.size) for r in tokens.copypasta_communities(raw).collect()}
    texts = defaultdict(set)
    for r in raw.where(F.col("channel").isNotNull() & F.col("message").isNotNull()).collect():
        t = r.message.strip("".join(chr(c) for c in tx.WHITE_SPACE_CODE_POINTS))
        if len(t) >= 40:
            texts[t].add(r.channel)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for chans in texts.values():
        if len(chans) >= 2:
            first, *rest = sorted(chans)
            for c in rest:
                parent[find(c)] = find(first)
    groups = defaultdict(set)
    for c in list(parent):
        groups[find(c)].add(c)
    want = {c: (min(g), len(g)) for g in groups.values() for c in g}
    assert got == want


def test_copypasta_communities_join_through_a_chain(spark):
    # Made-up long pasted lines: a-b share one, b-c share another, d alone.
    long1, long2, long3 = "x" * 41, "y" * 45, "z" * 50
    rows = [("a", long1), ("b", long1), ("b", " " + long2 + " "), ("c", long2), ("d", long3), ("d", long3), ("e", "short")]
    df = spark.createDataFrame(rows, "channel string, message string")
    got = sorted(map(tuple, tokens.copypasta_communities(df).collect()))
    assert got == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3)]


def test_propagation_matches_plain_python_on_real_rows(spark, small_dir):
    import re

    raw = catalog.raw(spark, small_dir)
    lex_df = catalog.lists(spark, small_dir)[0]
    got = {r.token: (r.value, r.degree) for r in lexicon.lexicon_propagation(raw, lex_df).collect()}
    letter = re.compile(r"[^\W\d_]")
    rows = [[t for t in _python_tokens(r.message) if letter.search(t)] for r in raw.select("message").collect()
            if r.message is not None]
    uses = Counter(t for toks in rows for t in toks)
    nodes = {t for t, c in uses.items() if c >= 20}
    w = defaultdict(Counter)
    for toks in rows:
        d = sorted(set(toks) & nodes)
        for i, a in enumerate(d):
            for b in d[i + 1:]:
                w[a][b] += 1
                w[b][a] += 1
    fixed = {}
    for r in lex_df.collect():
        fixed.setdefault(r.token.lower(), []).append(r.valence / 4.0)
    fixed = {k: sum(v) / len(v) for k, v in fixed.items()}
    unknown = sorted(nodes - set(fixed))
    val = {t: 0.0 for t in unknown}
    for _ in range(20):
        nxt = {}
        for u in unknown:
            tot = sum(w[u].values())
            nxt[u] = sum(c * fixed.get(b, val.get(b, 0.0)) for b, c in w[u].items()) / tot if tot else 0.0
        val = nxt
    assert set(got) == set(unknown)
    for u in unknown:
        assert got[u][1] == len(w[u])
        assert abs(got[u][0] - val[u]) < 1e-9, u


def test_lexicon_drift_adds_up_to_coverage(spark, small_dir):
    import datetime as dt

    raw = catalog.raw(spark, small_dir)
    lex, mods = catalog.lists(spark, small_dir)
    drift = tokens.channel_lexicon_drift(raw, lex, mods).collect()
    cover = {r.channel: r for r in tokens.lexicon_coverage(raw, lex, mods).collect()}
    per_channel = defaultdict(lambda: [0, 0])
    for r in drift:
        assert r.week.weekday() == 0 and isinstance(r.week, dt.date)
        per_channel[r.channel][0] += r.tokens
        per_channel[r.channel][1] += r.lexicon_tokens
    assert set(per_channel) == set(cover)
    for ch, (t, lx) in per_channel.items():
        assert (t, lx) == (cover[ch].tokens, cover[ch].lexicon_tokens)
    weeks = defaultdict(list)
    for r in drift:
        weeks[r.channel].append(r)
    for rows in weeks.values():
        rows.sort(key=lambda r: r.week)
        assert rows[0].change is None
        for a, b in zip(rows, rows[1:]):
            if a.share is not None and b.share is not None:
                assert abs(b.change - (b.share - a.share)) < 1e-12
