"""Near-duplicate groups, repeated passages, leaks and quality rules against
plain Python on small texts made up for these tests."""

import itertools
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from murmur.llm import decontamination, host_rules, repeated_passages, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, fp long, tokens int"


def documents(spark, texts):
    """Documents whose extra columns have names that operations use themselves."""
    rows = [(i, t, "en", f"s{k % 3}", len(t or ""), "x", k, None) for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


ODD = [(None, None), (None, "lonely words"), (7, ""), (7, ""), (8, " \n\t "), (9, "é" * 5000), (9, "é" * 5000), (9, "other text of the same id")]


def removed_by_hand(rows, length):
    seen, kept = set(), {}
    for key, text in sorted(rows):
        raw = text.encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if raw[i : i + length] in seen:
                gone[i : i + length] = [True] * length
            seen.add(raw[i : i + length])
        kept[key] = bytes(b for b, g in zip(raw, gone) if not g), sum(g and not p for g, p in zip(gone, [False, *gone]))
    return kept


@pytest.mark.parametrize("length", [100, 9])
def test_repeated_passages_equal_a_scan_of_all_windows(spark, length):
    random.seed(length)
    shared = ["".join(random.choices("abé ", k=400)) for _ in range(4)]
    texts = []
    for i in range(120):
        text = "".join(random.choices("abcdefgh ", k=random.randint(0, 60)))
        for _ in range(random.randint(0, 3)):
            own, start = random.choice(shared), random.randint(0, 300)
            text += own[start : start + random.randint(1, 300)] + random.choice(["x", "a" * 250, ""])
        texts.append((i, text))
    found = repeated_passages.remove_repeats(documents(spark, texts), length=length).collect()
    assert {r.doc_id: (bytes(r.kept), len(r.spans)) for r in found} == removed_by_hand(texts, length)


def test_repeated_passages_of_odd_rows(spark):
    found = repeated_passages.remove_repeats(documents(spark, ODD), keep=("row", "fp"), whole_characters=True).collect()
    assert len(found) == len(ODD)
    long_texts = [r.kept for r in found if r.doc_id == 9 and r.n_bytes == 10000]
    assert len(long_texts) == 2 and long_texts[0] == long_texts[1] and long_texts[0].decode()
    assert repeated_passages.remove_repeats(documents(spark, ODD).limit(0)).count() == 0


def components_by_hand(rows):
    prints = {}
    for key, text in rows:
        words = text.encode().lower().split()
        runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints[key] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    least = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {k: (f"{prints[k]:016x}", least[k]) for k in prints}


def test_simhash_groups_equal_all_pairs(spark):
    random.seed(2)
    words = [f"w{i}" for i in range(400)]
    texts = [(0, ""), (1, " "), (2, "one"), (3, "ONE"), (4, "one two")]
    while len(texts) < 150:
        text = random.choices(words, k=random.randint(60, 300))
        for _ in range(random.randint(1, 5)):
            texts.append((len(texts), " ".join(text)))
            text[random.randrange(len(text))] = random.choice(words)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    expected = components_by_hand(texts)
    assert found == expected
    assert len({c for _, c in expected.values()}) < len(texts) - 20
    kept = simhash.one_of_each_group(documents(spark, texts))
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in expected.values()})


def test_spanning_links_connect_what_all_pairs_connect():
    found = np.unique(np.random.default_rng(4).integers(0, 1 << 14, 300, dtype=np.uint64))

    def roots(links):
        root = {int(x): int(x) for x in found}
        for a, b in links:
            old, new = root[a], root[b]
            root = {x: min(old, new) if r in (old, new) else r for x, r in root.items()}
        return root

    every_pair = [(int(a), int(b)) for a in found for b in found if a < b and int(a ^ b).bit_count() <= 3]
    assert roots(simhash.spanning_links(found)) == roots(every_pair)


def test_simhash_of_odd_rows(spark):
    docs = documents(spark, ODD)
    assert simhash.near_duplicates(docs).count() == len(ODD)
    # Empty texts have one fingerprint; the two equal rows count once.
    kept = sorted((r.doc_id, r.text) for r in simhash.one_of_each_group(docs).where("doc_id is not null").collect())
    assert kept == [(7, ""), (9, "other text of the same id"), (9, "é" * 5000)]
    assert simhash.one_of_each_group(docs.limit(0)).count() == 0


def test_leaks_with_up_to_two_substitutions_are_found(spark):
    random.seed(5)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(random.choices(words, k=random.choice([8, 9, 12, 20, 40])))) for i in range(60)]
    texts, expected = [], set()
    for k in range(300):
        text = random.choices(words, k=random.randint(0, 80))
        if k % 3 == 0:
            item, passage = random.choice(items)
            passage = passage.split()
            if len(passage) >= 12:
                start = random.randint(0, len(passage) - 12)
                passage = passage[start : start + 12]
                for i in random.sample(range(12), random.randint(0, 2)):
                    passage[i] = "changed"
            at = random.randint(0, len(text))
            text[at:at] = passage
            expected.add((k, item))
        texts.append((k, " ".join(text)))
    benchmark = spark.createDataFrame([*items, (None, "one two"), (99, None)], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    clean = decontamination.without_leaks(documents(spark, [*texts, *((i and i + 1000, t) for i, t in ODD)]), benchmark)
    assert clean.count() == len(texts) + len(ODD) - len({k for k, _ in expected})
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_equal_a_scan_of_all_stretches(spark):
    random.seed(8)
    vocabulary = ["which", "of", "the", "following", "is", "Is"]
    draw = lambda least, most: " ".join(random.choices(vocabulary, k=random.randint(least, most)))
    items = [(i, draw(1, 7)) for i in range(40)]
    texts = [(k, draw(0, 60 if k % 2 else 3)) for k in range(200)]
    texts += [(200 + i, f"{draw(0, 9)} {item} {draw(0, 9)}") for i, item in items]
    expected = set()
    for (k, text), (i, item) in itertools.product(texts, items):
        ours, theirs = text.lower().split(), item.lower().split()
        quoted = any(ours[at : at + len(theirs)] == theirs for at in range(len(ours) - len(theirs) + 1))
        if quoted if len(theirs) >= decontamination.LEAST_QUOTED else ours == theirs:
            expected.add((k, i, len(theirs)))
    found = decontamination.find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == expected and {n for *_, n in expected} == {*range(1, 8)}


def test_quality_measures_equal_plain_python(spark):
    random.seed(6)
    texts = [(i, "".join(random.choices(["a ", "b ", "ab", "\n", "# ", "é\t", "$"], k=random.randint(0, 90)))) for i in range(150)]
    found = {r.doc_id: r for r in host_rules.judge(documents(spark, [*texts, (None, None)])).collect()}
    assert found[None].n_words == 0 and found[None].base_failed and not found[None].kept
    for key, text in texts:
        words = text.encode().split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        measures = (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        own = found[key]
        assert measures == (own.n_words, own.word_chars, own.n_symbols, own.n_dup_lines, own.n_repeat_words), text
        assert own.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_hosts_are_judged_by_their_shrunk_failure_rate(spark):
    good, bad = " ".join(f"word{i}" for i in range(30)), "too short"
    texts = [(i, bad if i < 190 else good) for i in range(200)] + [(i, good) for i in range(200, 600)] + [(600, bad), (601, good)]
    docs = documents(spark, texts).withColumn("source", F.when(F.col("doc_id") < 200, "poor").when(F.col("doc_id") < 600, "fine"))
    kept = {r.doc_id for r in host_rules.judge(docs).where("kept").collect()}
    assert kept == {*range(200, 600), 601}  # no good document of the poor host; too little is known of the last
    again = host_rules.keep_good(docs)
    assert again.columns == docs.columns and {r.doc_id for r in again.collect()} == kept
    assert host_rules.keep_good(docs.limit(0)).count() == 0


def test_a_seed_survives_all_tolerated_substitutions():
    for n in range(decontamination.SPAN, decontamination.STRETCH + 1):
        item = np.arange(1, n + 1, dtype=np.uint64)
        tolerated = n - int(np.ceil(decontamination.LEAST_EQUAL * n))
        for places in itertools.combinations(range(n), tolerated):
            changed = item.copy()
            changed[list(places)] += np.uint64(1000)
            seeds = range(len(decontamination.SEEDS))
            assert any((decontamination.seed_hashes(item, i) == decontamination.seed_hashes(changed, i)).any() for i in seeds), (n, places)
