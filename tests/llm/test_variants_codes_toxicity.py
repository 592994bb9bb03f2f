"""Spelling variants, vector codes and toxicity against plain Python on small rows
made up for these tests."""

import random
import zlib
from collections import Counter
from hashlib import sha256
from math import floor, inf, nan

import numpy as np
import pytest

from murmur.llm import spelling_variants, toxicity, vector_codes


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "BLOCK", 8)  # several blocks in a cell
    random.seed(3)
    letters = "abeéÀ"
    stems = ["".join(random.choices(letters, k=random.randint(7, 9))) for _ in range(60)]
    edit = lambda w, i: random.choice([w[:i] + w[i + 1 :], w[:i] + random.choice(letters) + w[i:], w[:i] + random.choice(letters) + w[i + 1 :]])
    texts = [" ".join(edit(w, random.randrange(7)) if random.random() < 0.3 else w for w in random.choices(stems, range(60, 0, -1), k=40)) for _ in range(200)]
    texts += [None, "", "1 -- 2", "Aaaaaab, AAAAAAB; aaaaaab" + 30 * " aaaaaabc", "z" * 5000, "z" * 5000, "z" * 4999 + " " + "z" * 4999]
    counts = Counter(w for t in texts for w in spelling_variants._RUN.findall((t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if abs(len(x) - len(w)) < 2 and one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = spelling_variants.group_variants(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)).collect()
    assert {tuple(r) for r in found} == {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    assert len(found) == len(counts) and any(form.values())


def test_forms_lead_to_the_most_frequent_word(spark):
    rows = [("aaaaaaab", 1), ("aaaaaabb", 10), ("aaaaabbb", 100), ("aaaabbbb", 1000)]
    forms = spark.createDataFrame([(a, b) for (a, _), (b, _) in zip(rows, rows[1:])], "word string, form string")
    assert {r.word: r.root for r in spelling_variants.roots(forms).collect()} == {word: "aaaabbbb" for word, _ in rows[:3]}


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """The codes, errors and codebooks by trying every entry."""
    cut = {i: np.array([floor(256 * x) for x in v]).reshape(parts, -1) for i, v, _ in rows}
    codebook = np.stack([cut[i] for i in sorted(cut)[:entries]], 1)
    apart = lambda v: ((codebook - v[:, None]) ** 2).sum(-1)
    for _ in range(rounds):
        chosen = {i: apart(v).argmin(1) for i, v in cut.items()}
        codebook = codebook.copy()
        for p in range(parts):
            for e in range(codebook.shape[1]):
                own = [v[p] for i, v in cut.items() if chosen[i][p] == e]
                if own:
                    codebook[p, e] = np.sum(own, axis=0) // len(own)
    return {i: ("".join(f"{e:02x}" for e in apart(v).argmin(1)), int(apart(v).min(1).sum())) for i, v in cut.items()}, codebook


@pytest.mark.parametrize("spread", [0.004, 0.3])  # nearly all components equal, or few
def test_codes_equal_a_search_of_all_entries(spark, spread):
    rng = np.random.default_rng(5)
    rows = [(i * 3, [float(x) for x in rng.normal(0, spread, 32).astype(np.float32)], int(rng.integers(3)) or None) for i in range(300)]
    odd = [(1, None, 1), (2, [nan] * 32, 1), (4, [inf] * 32, 1), (5, [None] * 32, 1), (7, [], 1), (901, [1.0], 1)]
    found = vector_codes.compress(spark.createDataFrame(odd + rows, "vec_id long, embedding array<float>, label int").repartition(3)).collect()
    codes, codebook = plain_codes(rows)
    by_label = Counter()
    for i, _, label in rows:
        by_label[label] += codes[i][1]
    digest = sha256(",".join(str(x) for x in codebook.ravel()).encode()).hexdigest()
    assert {tuple(r) for r in found} == {(i, *codes[i], by_label[label], digest) for i, _, label in rows}
    assert len(found) == len(rows)


def test_toxic_words_are_learnt_in_parts(spark):
    random.seed(6)
    syllables = ["la", "mo", "ti", "re", "su", "ne", "ko", "vi"]
    word = lambda: "".join(random.choices(syllables, k=random.randint(1, 4)))
    # Made-up insults: a stem with endings, most of them unseen in training.
    insult = lambda: "grobz" + word()
    texts = {i: [word() for _ in range(random.randint(5, 80))] for i in range(1500)}
    toxic = {i: i % 5 == 0 for i in texts}
    rows = [(i, " ".join(words + [insult()] * toxic[i])) for i, words in texts.items()] + [(9001, None), (9002, ""), (None, "no id")]
    labels = [(i, int(t)) for i, t in toxic.items()] + [(9001, None), (None, 1)]
    found = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(rows)
    for row in found:
        held_out = row.doc_id is not None and zlib.crc32(str(row.doc_id).encode()) % 4 == 2
        assert row.held_out == held_out and 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        if held_out and row.doc_id in toxic:
            assert row.predicted == toxic[row.doc_id]


def test_n_grams_stay_within_their_texts():
    import pyarrow as pa

    def plain(text):
        kept = "".join(c if c.isalpha() else " " for c in f" {text.lower()} ")
        while "  " in kept:
            kept = kept.replace("  ", " ")
        return {kept.encode()[i : i + n] for n in toxicity.LENGTHS for i in range(len(kept.encode()) - n + 1)}

    texts = ["One two3 THREE", "", "é", "two three", "x" * 50]
    rows = [Counter() for _ in texts]
    for hashes, row in toxicity.n_grams(pa.array(texts)):
        hashes, row = toxicity.distinct_in_text(hashes, row)
        for h, r in zip(hashes.tolist(), row.tolist()):
            rows[r][h] += 1
    assert [len(r) for r in rows] == [len(plain(t)) for t in texts]
    assert len(rows[0].keys() & rows[3].keys()) == len(plain(texts[0]) & plain(texts[3]))
