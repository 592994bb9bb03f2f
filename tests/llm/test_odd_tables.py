"""Every corpus operation and pipeline stage on empty tables and on odd rows:
nulls in all columns, empty and long texts, repeated rows, one id with two
texts, and further columns named like those that the operations add."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from murmur.llm import (
    byte_bpe,
    chat_perspectives,
    decontamination,
    host_rules,
    language_id,
    language_model,
    repeated_passages,
    simhash,
    spelling_variants,
    token_counts,
    toxicity,
    url_lists,
    vector_codes,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
CLASHING = ["row", "key", "row_key", "fp", "host", "tokens", "bad_host", "kept", "places", "tie", "_leaked", "held_out", "seed", "ids", "n_words"]
PROSE = " ".join(f"word{i % 977} and{i % 31}" for i in range(40_000))
QUESTION = "which of these seven rivers flows north through the old town before it meets the sea"
ROWS = [
    (None, None, None, None, None),
    (None, "a text without an id " * 3, "en", None, 1),
    (1, None, "en", "a.example", None),
    (2, "", None, "a.example", 0),
    (2, "", None, "a.example", 0),
    (3, " \n\t ", "en", "b.example", 4),
    (4, PROSE, "en", "b.example", len(PROSE)),
    (5, "one of two texts that share an id", "de", "b.example", 1),
    (5, "the other text of this id, é and 漢字", "de", "b.example", 1),
    (6, f"he asked {QUESTION} and left", "en", None, 1),
]


def _with_clashes(df):
    return df.select("*", *[F.lit("x").alias(c) for c in CLASHING])


@pytest.fixture(scope="module")
def odd(spark):
    return _with_clashes(spark.createDataFrame(ROWS, COLUMNS))


@pytest.fixture(scope="module")
def none(spark):
    return _with_clashes(spark.createDataFrame([], COLUMNS))


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, QUESTION), (2, None), (None, "")], "item_id long, text string")


def _per_document(tokenizer_dir):
    ranks, described = (os.path.join(tokenizer_dir, f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json"))
    return {
        "digests": lambda docs: byte_bpe.round_trip_digests(docs, ranks),
        "encode": lambda docs: byte_bpe.encode(docs, ranks),
        "count": lambda docs: token_counts.count_tokens(docs, described),
        "score": language_model.score,
        "judge": host_rules.judge,
        "groups": simhash.near_duplicates,
        "cut": repeated_passages.remove_repeats,
    }


@pytest.mark.parametrize("name", ["digests", "encode", "count", "score", "judge", "groups", "cut"])
def test_each_row_of_odd_documents_has_one_result(odd, none, tokenizer_dir, name):
    operation = _per_document(tokenizer_dir)[name]
    ids = [r.doc_id for r in operation(odd).collect()]
    assert sorted(ids, key=str) == sorted((r[0] for r in ROWS), key=str)
    assert operation(none).collect() == []


def test_leaks_in_odd_documents(odd, none, benchmark):
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(odd, benchmark).collect()] == [(6, 1)]
    assert decontamination.find_leaks(none, benchmark).collect() == []
    assert decontamination.find_leaks(odd, benchmark.where("false")).collect() == []


def test_pipeline_stages_keep_the_columns_of_odd_documents(spark, odd, none, benchmark, tokenizer_dir, tmp_path):
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, odd, str(tmp_path))
        kept[name] = sorted((r.doc_id for r in found.select("doc_id").collect()), key=str)
        if name != "token_ids":
            assert found.columns == odd.columns
            assert [f.dataType for f in found.schema] == [f.dataType for f in odd.schema]
        assert stage(spark, none, str(tmp_path)).collect() == []
    assert kept["benchmark_passages"] == [1, 2, 2, 3, 4, 5, 5, None, None]
    assert kept["token_ids"] == [1, 2, 2, 3, 4, 5, 5, 6, None, None]
    assert len(kept["near_duplicates"]) == 6  # the five rows without words are one group


def test_languages_of_odd_pages(spark, odd, none):
    rows = [(None, None, None), (1, "", ""), (1, "", ""), (2, "no address", "<p>and word5"), (3, "http://a.example/", "<html lang=de>" + PROSE)]
    pages = _with_clashes(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert sorted((r.page_id for r in language_id.identify(pages, odd).collect()), key=str) == [1, 1, 2, 3, None]
    assert {r.lang for r in language_id.identify(pages, none).collect()} == {"und"}
    assert language_id.identify(pages.where("false"), odd).collect() == []


def test_odd_turns(spark):
    # Made-up chat turns.
    rows = [(None, None, None, None), (1, 0, "ann", None), (1, 0, "ann", None), (1, 1, None, "hello"), (2, None, "bob", ""), (3, 1, "system", "alone")]
    turns = _with_clashes(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = chat_perspectives.render(turns)
    assert sorted(((r.conv_id, r.assistant) for r in found.collect()), key=str) == [(1, "ann"), (1, "unknown"), (2, "bob"), (None, "unknown")]
    assert chat_perspectives.render(turns.where("false")).collect() == []


def test_odd_captures_and_list_events(spark):
    rows = [(None, None, None), (1, "http://a.example/x", None), (2, "http://a.example/x", "2024-03-01"), (2, "http://a.example/x", "2024-03-01"), (3, "", "2024-03-01")]
    captures = _with_clashes(spark.createDataFrame(rows, "page_id long, url string, day string").withColumn("fetched_at", F.to_timestamp("day")))
    events = spark.createDataFrame([("a.example", "2024-01-01", True), (None, "2024-01-01", True), ("b.example", None, None)], "pattern string, day string, active boolean")
    events = events.withColumn("listed_at", F.to_timestamp("day"))
    found = url_lists.block(captures, events).collect()
    assert sorted(((r.page_id, r.blocked) for r in found), key=str) == [(1, False), (2, True), (2, True), (3, False), (None, False)]
    assert url_lists.block(captures.where("false"), events).collect() == []
    assert not any(r.blocked for r in url_lists.block(captures, events.where("false")).collect())


def test_words_and_toxicity_of_odd_documents(spark, odd, none):
    assert spelling_variants.group_variants(odd).count() == len({w for r in ROWS for w in spelling_variants._RUN.findall((r[1] or "").lower()) if len(w) >= 7 and sum((x[1] or "").lower().count(w) for x in ROWS) > 1})
    assert spelling_variants.group_variants(none).collect() == []
    labels = _with_clashes(spark.createDataFrame([(1, 1), (2, 0), (2, 0), (4, None), (5, 7), (None, 1)], "doc_id long, toxic int"))
    for known in (labels, labels.where("false")):
        assert sorted((r.doc_id for r in toxicity.score(odd, known).collect()), key=str) == sorted((r[0] for r in ROWS), key=str)
        assert toxicity.score(none, known).collect() == []


def test_odd_vectors(spark):
    rows = [(1, [0.5, -0.5, 1e30], "a"), (1, [0.5, -0.5, 1e30], "a"), (None, [0.0, 0.0, 0.0], None), (2, None, "a")]
    vectors = _with_clashes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string"))
    found = vector_codes.compress(vectors).collect()
    assert sorted(((r.vec_id, r.error) for r in found), key=str) == [(1, 0), (1, 0), (None, 0)]
    assert vector_codes.compress(vectors.where("false")).collect() == []
