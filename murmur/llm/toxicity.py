"""Score texts for toxicity with a linear classifier of character n-grams.

Features are the n-grams of four to seven bytes that a text contains, however often.
Before they are compared, A-Z count as a-z, and what isn't a letter as one space, so
that n-grams can tell where words begin and end. Each feature is scaled by its naive
Bayes log-count ratio: how much more often it stands in toxic texts than in others.
Only features whose ratio is well beyond its standard error take part; logistic
regression then weighs them.

It learns from at most ``texts`` labelled texts, drawn by a hash of their ids. All
texts are scored whole. Labels serve learning alone.

Null and empty texts have no features, and their score is the classifier's constant.
Labels other than 0 and 1, and those of null ids, teach nothing. Without any texts to
learn from every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.frames import id_and_text, map_batches, slices
from murmur.session import materialise

TEXTS = 20_000
LENGTHS = (4, 5, 6, 7)
LEAST_TEXTS = 3
STANDARD_ERRORS = 3.0
THRESHOLD = 0.3
_FILTER = 22  # bits of a hash that tell most n-grams apart from the features
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _plain_bytes() -> np.ndarray:
    plain = np.full(256, 0x20, np.uint8)
    plain[0x61:0x7B] = plain[0x41:0x5B] = np.arange(0x61, 0x7B)
    plain[0x80:] = np.arange(0x80, 0x100)
    return plain


_PLAIN = _plain_bytes()


def n_grams(texts: pa.Array):
    """For each length, the hashes of all n-grams in ``texts`` and the texts that
    they stand in. Every text begins and ends with a space."""
    raw = _PLAIN[np.frombuffer(b" ".join([b"", *(t.encode() for t in texts.to_pylist()), b""]), np.uint8)]
    sizes = pa.compute.binary_length(texts).to_numpy()
    row = np.repeat(np.arange(len(texts) + 1), np.append(sizes + 1, 1))
    kept = np.append(True, (raw[1:] != 0x20) | (raw[:-1] != 0x20) | (row[1:] != row[:-1]))
    values, row = raw[kept].astype(np.uint64), row[kept]
    hashes = values
    for length in range(2, max(LENGTHS) + 1):
        hashes = hashes[:-1] * _ODD + values[length - 1 :]
        if length in LENGTHS:
            # The space after a text opens the next one, so a last letter may end an n-gram there.
            first, last = row[: len(hashes)], row[length - 2 : length - 2 + len(hashes)]
            whole = first == last
            yield (hashes ^ (hashes >> np.uint64(31)))[whole] * _ODD, first[whole]


def distinct_in_text(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once for every text that it stands in."""
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    first = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[: len(hashes)]
    return hashes[first], row[first]


def log_count_ratios(labelled: DataFrame, least_texts: int = LEAST_TEXTS, standard_errors: float = STANDARD_ERRORS) -> DataFrame:
    """``feature`` and ``ratio`` for each n-gram of ``labelled`` (text, toxic) that
    toxic texts have clearly more or less often than others."""

    def count(batches):
        for batch in slices(batches, most=1 << 20):
            toxic = batch.column("toxic").to_numpy().astype(np.int64)
            for hashes, row in n_grams(batch.column("text")):
                hashes, row = distinct_in_text(hashes, row)
                found, where = np.unique(hashes, return_inverse=True)
                n, bad = np.bincount(where), np.bincount(where, toxic[row]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n), pa.array(bad)], ["feature", "n", "bad"])

    counts = map_batches(labelled, count, "feature long, n long, bad long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    counts = materialise(counts.where(F.col("n") >= least_texts), "n-gram-counts")
    totals = counts.agg(F.sum("bad").alias("bad"), (F.sum("n") - F.sum("bad")).alias("good"), F.count(F.lit(1)).alias("features")).first()
    good = F.col("n") - F.col("bad") + 1
    share = lambda n, total: n / ((total or 0) + totals.features + 1)
    ratio = F.log(share(F.col("bad") + 1, totals.bad) / share(good, totals.good))
    error = F.sqrt(1 / (F.col("bad") + 1) + 1 / good)
    return counts.select("feature", ratio.alias("ratio")).where(F.abs("ratio") >= standard_errors * error)


class Features:
    """Chosen n-grams in order of their hashes, with a number for each."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order]

    def searcher(self):
        """A function from texts to the features in them: each feature's number and
        the text's, once for every text."""
        may_be = np.zeros(1 << _FILTER, bool)
        may_be[self.hashes >> np.uint64(64 - _FILTER)] = True

        def search(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            numbers, rows = [], []
            for hashes, row in n_grams(texts):
                maybe = may_be[hashes >> np.uint64(64 - _FILTER)]
                hashes, row = distinct_in_text(hashes[maybe], row[maybe])
                at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                found = self.hashes[at] == hashes if len(self.hashes) else np.zeros(0, bool)
                numbers.append(at[found])
                rows.append(row[found])
            return np.concatenate(numbers), np.concatenate(rows)

        return search


def learn(labelled: DataFrame) -> tuple[Features, float]:
    """The classifier for ``labelled`` (text, toxic): its features with their weights,
    and its constant."""
    chosen = log_count_ratios(labelled).toPandas()  # of a bounded number of texts
    ratios = Features(chosen["feature"].to_numpy(np.int64).view(np.uint64), chosen["ratio"].to_numpy(np.float64))

    def describe(batches):
        search = ratios.searcher()
        for batch in slices(batches, most=1 << 20):
            numbers, rows = search(batch.column("text"))
            order = np.lexsort((numbers, rows))
            ends = np.searchsorted(rows[order], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.ListArray.from_arrays(ends, pa.array(numbers[order].astype(np.int32)))], ["toxic", "features"])

    described = materialise(map_batches(labelled, describe, "toxic double, features array<int>"), "described-texts")
    shares = described.agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad")).first()
    if not shares.n:
        return Features(np.empty(0, np.uint64), np.empty(0)), 0.0
    if not len(ratios.hashes) or shares.bad in (0, shares.n):
        return Features(np.empty(0, np.uint64), np.empty(0)), float(np.log((shares.bad + 1) / (shares.n - shares.bad + 1)))
    size, values = len(ratios.hashes), ratios.values
    scaled = F.udf(lambda found: Vectors.sparse(size, found, values[found]), VectorUDT())
    rows = described.select(F.col("toxic").alias("label"), scaled("features").alias("features"))
    model = LogisticRegression(regParam=1e-4, standardization=False, maxIter=50).fit(rows)
    return Features(ratios.hashes, values * model.coefficients.toArray()), float(model.intercept)


def is_held_out(doc_id: Column, folds: int, held_out: int) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == held_out, F.lit(False))


def score(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    texts: int = TEXTS,
    folds: int = 4,
    held_out: int = 2,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (1 if the
    score is at least ``threshold``).

    The labels of texts for whose id the CRC-32 leaves ``held_out`` when divided by
    ``folds`` aren't learnt from."""
    own = id_and_text(docs, id_col, text_col)
    usable = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("toxic"))
    usable = usable.where(F.col("toxic").isin(0.0, 1.0) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"), folds, held_out))
    drawn = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    labelled = own.join(F.broadcast(materialise(drawn, "drawn-labels")), "doc_id").select("text", "toxic")  # at most ``texts`` ids and labels
    features, constant = learn(materialise(labelled.repartition(16), "labelled-texts"))
    kind = own.schema["doc_id"].dataType.simpleString()

    def run(batches):
        search = features.searcher()
        for batch in slices(batches, most=1 << 20):
            numbers, rows = search(batch.column("text"))
            sums = constant + np.bincount(rows, features.values[numbers], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))))], ["doc_id", "score"])

    scored = map_batches(own, run, f"doc_id {kind}, score double")
    return scored.select("doc_id", is_held_out(F.col("doc_id"), folds, held_out).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
