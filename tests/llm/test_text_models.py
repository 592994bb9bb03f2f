"""Language model, language identification, tokens, dialogues and URL lists on
small rows made up for these tests."""

import os
import random
import zlib
from collections import Counter
from datetime import datetime, timedelta
from hashlib import sha256
from math import log10

import pyarrow as pa
import pytest

from murmur.llm import byte_bpe, chat_perspectives, language_id, language_model, token_counts, url_lists

ODD_TEXTS = [None, "", " ", "a  b\n\n c", "It's <|endoftext|> 2²٣ naïve wörds", "中文 and 😀😀", "x" * 3000, ("long text " * 30000) + "end"]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "en") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None), (3, "a  b\n\n c", "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_token_ids_equal_the_library_s(spark, texts, tokenizer_dir):
    import tiktoken

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    encoded = byte_bpe.encode(texts, path)
    for row in encoded.where("doc_id is not null").collect():
        text = ODD_TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        if len(text) < 100:
            whole = text.encode()
            done = 0
            for i, start in zip(row.ids, row.starts):
                assert start == sum(b & 0xC0 != 0x80 for b in whole[: done + 1]) - 1
                done += len(library.decode_single_token_bytes(i))
    decoded = {r.doc_id: r.text for r in byte_bpe.decode(encoded, path).collect()}
    assert decoded == {None: "no id", **{i: t or "" for i, t in enumerate(ODD_TEXTS)}}
    digests = {r.doc_id: r for r in byte_bpe.round_trip_digests(texts, path).collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert digests[i].decoded_sha256 == sha256((text or "").encode()).hexdigest()


def test_token_counts_equal_the_library_s(spark, texts, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = token_counts.count_tokens(texts, path).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    for row in found:
        text = "no id" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 512)


def test_language_model_beats_word_counts_on_unseen_texts(spark):
    random.seed(8)
    kinds = [[f"{s}{i}{e}" for i in range(40) for e in ends] for s, ends in (("a", ("ing", "ed")), ("b", ("keit", "lich")))]
    rows = [(i, " ".join(random.choices(kinds[i % 2], k=random.randint(0, 60)))) for i in range(700)]
    rows += [(None, "Null IDs train"), (700, None), (701, ""), (701, "")]
    found = language_model.score(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert len(found) == len(rows)
    words = {i: (t or "").lower().encode().split() + [None] for i, t in rows}
    unseen = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not unseen(i) for w in (t or "").lower().encode().split() + [None])
    total = sum(counts.values())
    for row in found:
        own = words[row.doc_id]
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (unseen(row.doc_id), len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(base)
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.2 * sum(r.n_tokens for r in held_out)
    assert language_model.score(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_language_model_tells_words_of_one_class_apart(spark):
    # Made-up words: both first words end alike, and so do both second words.
    pairs, swapped = ("aaing baren", "ccing doren"), ("aaing doren", "ccing baren")
    rows = [(i, " ".join([pairs[i % 2]] * 20)) for i in range(400)]
    unseen = [i for i in range(1000, 1100) if zlib.crc32(str(i).encode()) % 7 == 2][:4]
    rows += zip(unseen, (*pairs, *swapped))
    found = {r.doc_id: r.score for r in language_model.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert min(found[i] for i in unseen[:2]) > max(found[i] for i in unseen[2:]) + 1


def test_language_model_scores_equal_a_plain_sum(spark):
    """With the learnt weights, words are predicted one by one in plain Python, from
    the logits of all groups and places."""
    import numpy as np

    random.seed(12)
    words = [f"{a}{b}{c}" for a in "kmpt" for b in "aeiou" for c in ("", "ng", "rs", "x", "ly", "ty", "st")]
    texts = {i: " ".join(random.choices(words, range(len(words), 0, -1), k=random.randint(0, 30))) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    training = language_model.is_held_out(docs, 7, 2).where("not held_out").select("text")
    vocabulary, model, total, distinct = language_model.learn(training, language_model.word_counts(training))
    seen = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in [*t.split(), None])
    assert (total, distinct) == (seen.total(), len(seen))

    by_word = {}
    for word in {*words, "unseen"}:
        hashes, tails, _ = language_model.tokens(pa.array([word]))
        for name, at in ((word, 0), (None, 1)):
            _, symbol, is_class = vocabulary.look_up(hashes[at : at + 1], tails[at : at + 1])
            by_word[name] = int(symbol[0]), int(is_class[0])
    shared = Counter()
    for word, n in seen.items():
        shared[by_word[word][1]] += n + 1

    def chance(far, near, word):
        context = np.array([far * len(model.class_of_symbol) + near])
        softmax = lambda rows: np.exp(w := sum(model.weights[r].astype(float) for r in rows)) / np.exp(w).sum()
        group, place = divmod(by_word[word][1], 16)
        share = (seen[word] + 1) / (shared[by_word[word][1]] + (group * 16 + place in range(language_model.OWN, language_model.END)))
        return softmax(model.feature_rows(context)[0])[group] * softmax(model.feature_rows(context, np.array([group]))[0])[place] * share

    found = {r.doc_id: r.score for r in language_model.score(docs).collect()}
    for i, text in list(texts.items())[:60]:
        before, expected = [language_model.END] * 2, 0.0
        for word in [*text.split(), None]:
            expected += log10(chance(*before[-2:], word))
            before.append(by_word[word][0])
        assert found[i] == pytest.approx(expected, rel=2e-3, abs=2e-3)  # weights are sent in half precision
    assert sum(chance(3, 100, word) for word in seen) <= 1.0001


def test_class_probabilities_add_up_to_one():
    import numpy as np

    model = language_model.Model(np.random.default_rng(0).normal(size=(1 << 12, language_model.GROUPS)), np.append(np.arange(256), [3, 7]))
    contexts = np.array([0, 7, 258 * 257 + 256])
    scores = model.class_scores(contexts)
    assert np.allclose(np.exp(scores).sum(axis=1), 1)
    assert np.allclose(model.score(contexts, np.array([5, 255, 16])), scores[[0, 1, 2], [5, 255, 16]])


def test_languages_of_pages_with_little_text_come_from_other_evidence(spark):
    random.seed(9)
    words = {"en": ["the", "thing", "and", "nation"], "de": ["und", "der", "zeitung", "heiterkeit"]}
    say = lambda lang, n: " ".join(random.choices(words[lang], k=n))
    labelled = spark.createDataFrame([(lang, say(lang, 30)) for lang in words for _ in range(30)] + [(None, "x"), ("en", None)], "lang string, text string")
    page = lambda lang, n: f'<html lang="{lang}"><script>und der</script><p>{say(lang, n)}</p></html>'
    rows = [(i, f"http://www.{lang}.example.{'org' if lang == 'en' else 'de'}/{i}", page(lang, 20)) for i, lang in enumerate(["en", "de"] * 60)]
    rows += [(200, "http://www.de.example.de/x", "<p></p>"), (201, "http://new.example.org/", ""), (202, None, page("de", 20)), (None, None, None)]
    found = {r.page_id: r for r in language_id.identify(spark.createDataFrame(rows, "page_id long, url string, html string"), labelled).collect()}
    assert all(found[i].lang == ["en", "de"][i % 2] for i in range(120))
    assert (found[200].lang, found[201].lang, found[202].lang) == ("de", "en", "de")
    assert found[None].text_lang is None and 0 < found[None].probability < 1 and len(found) == len(rows)


def test_each_speaker_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, "cy", None), (1, 4, "bob", "Bye"), (1, 70, "ann", "Late")]
    rows += [(None, 1, "ann", "No dialogue"), (2, None, None, "No number"), (3, 0, "system", "Nobody speaks")]
    found = chat_perspectives.render(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), part=64).collect()
    own = {(r.conv_id, r.part, r.assistant): r for r in found}
    assert set(own) == {*((1, part, who) for part in (0, 1) for who in ("ann", "bob", "cy")), (None, 0, "ann"), (2, None, "unknown")}
    bob = own[1, 0, "bob"]
    assert bob.text == (
        "<|system|>\nBe kind.<|end|>\n<|user name=ann|>\nHi < |end| ><|end|>\n<|assistant|>\nHello<|end|>\n"
        "<|user name=cy|>\n<|end|>\n<|assistant|>\nBye<|end|>\n"
    )
    assert [bob.text[s.start : s.end] for s in bob.trained] == ["Hello", "Bye"]


def test_long_dialogues_are_one_row_for_each_participant(spark):
    # Made-up turns: two speakers alternate, and one speaks only once.
    rows = [(0, "system", "Be kind."), (1, "cy", "Hi"), *((i, ("ann", "bob")[i % 2], f"Turn {i}") for i in range(2, 200))]
    found = chat_perspectives.render(spark.createDataFrame([(1, *r) for r in rows], "conv_id long, turn int, role string, text string")).collect()
    assert sorted(r.assistant for r in found) == ["ann", "bob", "cy"]
    for r in found:
        opening = {"system": "<|system|>", r.assistant: "<|assistant|>"}
        assert r.text == "".join(f"{opening.get(s, f'<|user name={s}|>')}\n{t}<|end|>\n" for _, s, t in rows)
        assert [r.text[s.start : s.end] for s in r.trained] == [t for _, s, t in rows if s == r.assistant]


def test_parts_of_long_dialogues_are_whole_for_silent_speakers_too(spark):
    # Made-up turns: cy speaks once, and the third part has only system turns.
    rows = [(0, "system", "Be kind."), (1, "cy", "Hi"), *((i, ("ann", "bob")[i % 2], f"Turn {i}") for i in range(2, 128)), (130, "system", "Time is up.")]
    found = chat_perspectives.render(spark.createDataFrame([(1, *r) for r in rows], "conv_id long, turn int, role string, text string"), part=64).collect()
    assert len(found) == 9
    for who in ("ann", "bob", "cy"):
        parts = sorted((r for r in found if r.assistant == who), key=lambda r: r.part)
        opening = {"system": "<|system|>", who: "<|assistant|>"}
        whole = "".join(r.text for r in parts)
        assert whole == "".join(f"{opening.get(s, f'<|user name={s}|>')}\n{t}<|end|>\n" for _, s, t in rows)
        assert [whole[r.start + s.start : r.start + s.end] for r in parts for s in r.trained] == [t for _, s, t in rows if s == who]


def test_captures_meet_the_lists_of_their_time(spark):
    random.seed(10)
    begin = datetime(2024, 1, 1)
    day = lambda n: begin + timedelta(days=n)
    patterns = ["bad.example", "sub.bad.example", "shop.example/a", "shop.example/a/b", "example"]
    events = [(random.choice(patterns), day(random.randint(0, 400)), random.random() < 0.6) for _ in range(25)]
    urls = ["http://bad.example/", "https://x.sub.bad.example:80/q?a=1", "http://shop.example/a/b/c", "http://shop.example/ab", "http://fine.test/bad.example", "HTTP://Bad.Example", "nonsense", None]
    captures = [(i, random.choice(urls), day(random.randint(0, 420)) if i % 40 else None) for i in range(400)]
    covers = {0: {"bad.example", "example"}, 1: {"sub.bad.example", "bad.example", "example"}, 2: {"shop.example/a", "shop.example/a/b", "example"}, 3: {"example"}, 5: {"bad.example", "example"}}

    def active(pattern, at):
        past = [(t, on) for p, t, on in events if p == pattern and t <= at]
        return bool(past) and max(past)[1]

    found = url_lists.block(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame([*events, (None, day(1), True), ("fine.test", None, True)], "pattern string, listed_at timestamp, active boolean"),
    ).collect()
    assert len(found) == len(captures)
    for row in found:
        fitting = [p for p in covers.get(urls.index(row.url), ()) if row.fetched_at and active(p, row.fetched_at)]
        assert row.blocked == bool(fitting) and row.entry == max(fitting, key=len, default=None), row


def test_entries_of_any_depth_block(spark):
    deep = "shop.example/" + "/".join("abcdefghijkl")
    captures = [(1, f"http://{deep}/x", datetime(2024, 2, 1)), (2, f"http://{deep[:-2]}", datetime(2024, 2, 1))]
    found = url_lists.block(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame([(deep, datetime(2024, 1, 1), True)], "pattern string, listed_at timestamp, active boolean"),
    )
    assert {r.page_id: r.entry for r in found.collect()} == {1: deep, 2: None}
