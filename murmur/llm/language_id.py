"""The language of web pages, from all evidence that a page comes with.

Four sources speak for each language, and Bayes' rule adds their logarithms:

* the page's words and their endings, by counts from texts of known language;
* the language that the markup declares;
* the suffix of the address, such as a country's;
* the language of other pages of the host. A host's shares are smoothed towards
  those of its domain, and the domain's towards those of all pages.

What a declaration or suffix is worth and what a host writes in is counted on the
pages themselves, by the language that their words speak for. Neighbouring words
aren't independent, so a long text counts as ``MOST_WORDS`` words.

A page without words, or with null or broken fields, is judged by what is left.
If no text has a known language, all pages are "und" (undetermined).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.frames import id_and_text, map_batches, slices
from murmur.llm.word_hashes import words_and_tails
from murmur.session import materialise

SLOTS = 1 << 14  # words and endings are each hashed to so many features
MOST_WORDS = 50
PRIOR_PAGES = 5.0  # the next wider level counts as so many pages
_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two features for each word, and where each text's words start."""
    words, begins, tails = words_and_tails(texts)
    return np.stack([(words % np.uint64(SLOTS)).astype(np.int64), SLOTS + tails * 40503 % SLOTS], 1), begins


def learn_words(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages in ``labelled``, and the logarithm of each feature's share
    in each (features by languages). All texts are counted; the driver gets one
    number for each feature and language."""

    def run(batches):
        for batch in slices(batches):
            codes = batch.column("doc_id").dictionary_encode()
            found, begins = _features(batch.column("text"))
            language = np.repeat(codes.indices.to_numpy(), np.diff(begins))
            keys, n = np.unique(language[:, None] * 2 * SLOTS + found, return_counts=True)
            yield pa.RecordBatch.from_arrays([codes.dictionary.take(pa.array(keys // (2 * SLOTS))), pa.array(keys % (2 * SLOTS)), pa.array(n)], ["lang", "feature", "n"])

    source = id_and_text(labelled, language_col, text_col).where("doc_id is not null")
    counted = map_batches(source, run, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted["lang"].to_pylist())) or ["und"]
    counts = np.full((2 * SLOTS, len(languages)), 0.5)
    at = pa.compute.index_in(counted["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[counted["feature"].to_numpy(), at] += counted["n"].to_numpy()
    for half in (counts[:SLOTS], counts[SLOTS:]):
        half /= half.sum(axis=0)
    return languages, np.log(counts)


def _text_evidence(pages: DataFrame, known: np.ndarray) -> DataFrame:
    """``pages`` with the text replaced by each language's log-likelihood."""

    def run(batches):
        for batch in slices(batches):
            found, begins = _features(batch.column("text"))
            sums = np.cumsum(np.concatenate([np.zeros((1, known.shape[1])), known[found].mean(axis=1)]), axis=0)
            n = np.diff(begins)
            scores = (sums[begins[1:]] - sums[begins[:-1]]) * np.minimum(1, MOST_WORDS / np.maximum(n, 1))[:, None]
            columns = {c: batch.column(c) for c in batch.schema.names if c != "text"}
            yield pa.RecordBatch.from_pydict({**columns, "n_words": n, "of_text": pa.array(list(scores), pa.list_(pa.float64()))})

    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "text"]
    return map_batches(pages, run, ", ".join([*others, "n_words long", "of_text array<double>"]))


def _shares(counts: Column, prior: Column) -> Column:
    """``counts`` as shares, with ``PRIOR_PAGES`` pages distributed like ``prior``."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + PRIOR_PAGES
    return F.transform(F.zip_with(counts, prior, lambda n, p: n + PRIOR_PAGES * p), lambda x: x / total)


def identify(pages: DataFrame, labelled: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: page_id, lang, its probability, n_words, the
    language by words alone (text_lang) and the declared one."""
    languages, known = learn_words(labelled)
    html, url = F.coalesce(F.col(html_col), F.lit("")), F.lower(F.coalesce(F.col(url_col), F.lit("")))
    host = F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    parts = pages.select(
        F.col(id_col).alias("page_id"),
        host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
        F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1)).alias("declared"),
        F.regexp_replace(html, _HIDDEN, " ").alias("text"),
    )
    seen = materialise(_text_evidence(parts, known), "text-evidence")
    best = F.array_position("of_text", F.array_max("of_text"))
    names = F.array(*[F.lit(x) for x in languages])
    each = [F.sum(((best == i + 1) & (F.col("n_words") > 0)).cast("double")).alias(f"n{i}") for i in range(len(languages))]
    grouped = materialise(seen.groupBy("host", "domain", "suffix", "declared").agg(*each), "pages-by-language")

    def counts(*keys: str) -> DataFrame:
        sums = grouped.groupBy(*keys).agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(len(languages))])
        return sums.select(*keys, F.array(*[f"n{i}" for i in range(len(languages))]).alias("counts"))

    totals = [(n or 0.0) + 1.0 for n in (counts().first() or [[]])["counts"]]
    everywhere = F.array(*[F.lit(n / sum(totals)) for n in totals])
    domains = counts("domain").select("domain", _shares(F.col("counts"), everywhere).alias("of_domain"))
    hosts = counts("host", "domain").join(domains, "domain").select("host", _shares(F.col("counts"), F.col("of_domain")).alias("of_host"))

    def worth(key: str) -> DataFrame:
        # How much more often pages in a language have this value than all pages do.
        ratio = F.transform(F.zip_with(_shares(F.col("counts"), everywhere), everywhere, lambda a, b: a / b), F.ln)
        return counts(key).where(F.col(key) != "").select(key, ratio.alias(f"of_{key}"))

    joined = seen.join(materialise(hosts, "hosts"), "host", "left")
    for key in ("suffix", "declared"):
        joined = joined.join(materialise(worth(key), key), key, "left")
    nothing = F.array_repeat(F.lit(0.0), len(languages))
    evidence = [F.col("of_text"), F.transform(F.coalesce("of_host", everywhere), F.ln), F.coalesce("of_suffix", nothing), F.coalesce("of_declared", nothing)]
    added = evidence[0]
    for other in evidence[1:]:
        added = F.zip_with(added, other, lambda a, b: a + b)
    judged = joined.withColumn("added", added)
    most = F.array_max("added")
    return judged.select(
        "page_id",
        F.get(names, F.array_position("added", most).cast("int") - 1).alias("lang"),
        (1 / F.aggregate("added", F.lit(0.0), lambda a, x: a + F.exp(x - most))).alias("probability"),
        "n_words",
        F.when(F.col("n_words") > 0, F.get(names, best.cast("int") - 1)).alias("text_lang"),
        F.when(F.col("declared") != "", F.col("declared")).alias("declared"),
    )
