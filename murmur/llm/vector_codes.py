"""Compress vectors to short codes: one codebook entry for each part of a vector.

A vector's components become integers, and it is cut into equal consecutive parts.
Each part position has a codebook, which starts as the parts of the first vectors.
Every round assigns all parts to their nearest entries and moves the entries to the
means of their parts. All arithmetic is on integers, so results don't depend on how
rows are spread.

Nearest entries are found by Orchard's search. Every entry has a list of the others,
nearest first. A search walks the list of the best entry so far and jumps to the list
of any better one it meets, skipping entries already seen. It ends when the next entry
is more than twice as far from the best one as the part is, since nothing beyond can
be nearer. Searches of many parts advance together, a step at a time.

Vectors that are null or hold null or non-finite components are dropped, and so are
those of another length than the first one. Lengths that the parts don't divide are
filled up with zeros. Components beyond 2^18 count as that. Repeated rows are coded each.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.frames import map_batches
from murmur.session import materialise

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
_LARGEST = 1 << 26  # keeps all sums of squares within 63 bits
_TOGETHER = 1 << 12  # vectors searched for at once


def integers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Rows of components as integers: rows by parts by components of a part."""
    whole = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -_LARGEST, _LARGEST).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(whole), parts, -1)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def sorted_neighbours(codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part position and entry, the entries nearest first, itself included,
    and their squared distances."""
    apart = squared(codebook[:, :, None], codebook[:, None])
    order = np.argsort(apart, axis=-1, kind="stable")
    return order, np.take_along_axis(apart, order, -1)


def nearest(parts: np.ndarray, codebook: np.ndarray, neighbours: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (rows by positions) and its squared distance;
    of equally near ones the first."""
    order, apart = neighbours
    rows, positions = parts.shape[:2]
    position = np.tile(np.arange(positions), rows)
    parts = parts.reshape(rows * positions, -1)
    best = np.zeros(len(parts), np.int64)
    least = squared(parts, codebook[position, 0])
    seen = np.zeros((len(parts), codebook.shape[1]), bool)
    seen[:, 0] = True
    at = np.ones(len(parts), np.int64)  # the place in the best entry's list
    going = np.arange(len(parts)) if codebook.shape[1] > 1 else np.arange(0)
    while len(going):
        where, now = position[going], best[going]
        going = going[apart[where, now, at[going]] <= 4 * least[going]]  # twice the distance, squared
        where, now = position[going], best[going]
        entry = order[where, now, at[going]]
        at[going] += 1
        new = ~seen[going, entry]
        tried, entry = going[new], entry[new]
        seen[tried, entry] = True
        found = squared(parts[tried], codebook[position[tried], entry])
        better = (found < least[tried]) | ((found == least[tried]) & (entry < best[tried]))
        tried = tried[better]
        best[tried], least[tried], at[tried] = entry[better], found[better], 0
        going = going[at[going] < codebook.shape[1]]
    return best.reshape(rows, positions), least.reshape(rows, positions)


def _usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    vector = F.col(vector_col)
    own = vectors.select(F.col(id_col).alias("vec_id"), F.transform(vector, lambda x: x.cast("double")).alias("vector"), F.col(label_col).alias("label"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return own.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", odd))


def _matrices(batches, parts: int):
    """Each batch with its vectors' integers, a bounded number of rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TOGETHER):
            own = batch.slice(start, _TOGETHER)
            yield own, integers(own.column("vector").flatten().to_numpy().reshape(own.num_rows, -1), parts)


def refined(vectors: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """``codebook`` with every used entry moved to the mean of its parts, rounded down."""
    positions, entries, width = codebook.shape
    neighbours = sorted_neighbours(codebook)
    names = ["entry", "n", *(f"c{i}" for i in range(width))]

    def run(batches):
        totals = np.zeros((positions * entries, width + 1), np.int64)
        for _, parts in _matrices(batches, positions):
            at = (nearest(parts, codebook, neighbours)[0] + np.arange(positions) * entries).ravel()
            order = np.argsort(at, kind="stable")
            first = np.flatnonzero(np.diff(at[order], prepend=-1))
            ones = np.ones((len(at), 1), np.int64)
            totals[at[order][first]] += np.add.reduceat(np.hstack([ones, parts.reshape(len(at), width)])[order], first)
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[used].T)], names)

    sums = map_batches(vectors.select("vector"), run, ", ".join(f"{n} long" for n in names)).groupBy("entry").agg(*[F.sum(n).alias(n) for n in names[1:]])
    found = np.array([list(row) for row in sums.collect()], np.int64).reshape(-1, width + 2)  # a row for each entry at most
    moved = codebook.reshape(-1, width).copy()
    moved[found[:, 0]] = found[:, 2:] // found[:, 1:2]
    return moved.reshape(codebook.shape)


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of ``vectors`` (vec_id, vector): positions by entries by components.
    They start from the vectors of the smallest ids."""
    first = [row.vector for row in vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()]
    codebook = integers(np.array([v for v in first if len(v) == len(first[0])]), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        codebook = refined(vectors, codebook)
    return codebook


def digest(codebook: np.ndarray) -> str:
    """The SHA-256 of all components as decimal numbers, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebook.ravel().tolist())).encode()).hexdigest()


def encode(vectors: DataFrame, codebook: np.ndarray) -> DataFrame:
    """vec_id, label, ``code`` (two hexadecimal digits for each part's entry) and
    ``error``, the squared distance between a vector and what its code stands for."""
    neighbours = sorted_neighbours(codebook)
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}

    def run(batches):
        for batch, parts in _matrices(batches, len(codebook)):
            entry, apart = nearest(parts, codebook, neighbours)
            code = [bytes(row).hex() for row in entry.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(code), pa.array(apart.sum(1))], ["vec_id", "label", "code", "error"])

    return map_batches(vectors, run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> DataFrame:
    """Per usable row: vec_id, code, error, label_error (the errors of all rows with
    its label, null being one) and the codebooks' digest (codebooks_sha256).
    ``entries`` is at most 256."""
    own = _usable(vectors, id_col, vector_col, label_col)
    first = own.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector").alias("n")).first()
    own = own.where(F.size("vector") == (first.n if first else 0))
    if first is None:
        return own.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    codebook = learn(own, parts, entries, rounds)
    coded = materialise(encode(own, codebook), "codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select("vec_id", "code", "error", "label_error", F.lit(digest(codebook)).alias("codebooks_sha256"))
