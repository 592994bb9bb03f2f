"""Near-duplicates by SimHash: fingerprints, links between them, groups.

A fingerprint has 64 bits in eight positional bytes. If two differ in at most
three bits, at least five of their bytes are equal at the same positions. The
inverted index therefore has a posting list for every choice of five positions
and the bytes found there; fingerprints that share a list have reached the
guaranteed number of matches, and only those are compared bit by bit. All that
can differ inside a list are three bytes, so it holds at most 2^24 distinct
fingerprints, and a list is searched by growing groups, never by listing pairs.

Equal fingerprints are one entry, however many documents have them. A null or
empty text has fingerprint zero, which links like any other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.frames import id_and_text, map_batches, slices
from murmur.operators.components import component_roots
from murmur.session import materialise

MAX_BITS = 3
SHINGLE = 3
BYTES = 8


def fingerprint(text: str, width: int = SHINGLE) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's word
    shingles; texts of fewer words have one shingle, texts of none give 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(width))) if len(words) > width else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(shingle, 42) for shingle in map(b" ".join, runs)), "<u8")
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE) -> DataFrame:
    """Per row of ``docs``: doc_id, its fingerprint as a signed long (fp), and a
    hash of both id and text (row_key)."""

    def run(batches):
        for batch in slices(batches):
            found = np.array([fingerprint(text, width) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(found.view(np.int64))], ["doc_id", "row_key", "fp"])

    source = id_and_text(docs, id_col, text_col)
    source = source.withColumn("row_key", row_key(F.col("doc_id"), F.col("text")))
    kind = source.schema["row_key"].dataType.simpleString()
    return map_batches(source, run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, row_key {kind}, fp long")


def row_key(doc_id: Column, text: Column) -> Column:
    """96 bits that tell rows apart unless they are equal in id and text."""
    return F.struct(F.xxhash64(doc_id, text).alias("a"), F.hash(text, doc_id).alias("b"))


def spanning_links(found: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links that connect the distinct fingerprints ``found`` (unsigned) exactly
    as all links of at most ``max_bits`` bits would, at most one for each.

    Groups grow from their smallest member. Each member is compared once with
    those that no group has yet."""
    left, links = np.sort(found), []
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                reached, left = left[near], left[~near]
                links += [(int(at), int(x)) for x in reached]
                frontier += list(reached)
    return links


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect the fingerprints in ``distinct.fp`` as all
    pairs of at most ``max_bits`` differing bits do."""
    shared = BYTES - max_bits  # so many positional bytes must be equal
    masks = [sum(0xFF << (8 * i) for i in at) for at in combinations(range(BYTES), shared)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    postings = distinct.select("fp", F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("positions", "mask"))
    postings = postings.select("fp", "positions", F.col("fp").bitwiseAND(F.col("mask")).alias("shared"))
    by_list = postings.repartition("positions", "shared").sortWithinPartitions("positions", "shared")

    def run(batches):
        held_at, held_shared, held = None, None, []
        for batch in batches:
            at = batch.column("positions").to_numpy()
            same = batch.column("shared").to_numpy()
            fp = batch.column("fp").to_numpy().view(np.uint64)
            cuts = np.flatnonzero((at[1:] != at[:-1]) | (same[1:] != same[:-1])) + 1
            starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(at)]])
            out = []
            if (held_at, held_shared) == (at[0], same[0]):
                held.append(fp[: ends[0]])
                starts, ends = starts[1:], ends[1:]
            if len(starts):
                if sum(map(len, held)) > 1:
                    out += spanning_links(np.concatenate(held), max_bits)
                for k in np.flatnonzero(ends[:-1] - starts[:-1] > 1):
                    out += spanning_links(fp[starts[k] : ends[k]], max_bits)
                held_at, held_shared, held = at[-1], same[-1], [fp[starts[-1] :].copy()]
            if out:
                yield _as_links(out)
        if sum(map(len, held)) > 1 and (out := spanning_links(np.concatenate(held), max_bits)):
            yield _as_links(out)

    return map_batches(by_list, run, "a long, b long").distinct()


def _as_links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(found, np.uint64).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])


def _grouped(found: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint in ``found`` (``of``) with its group's smallest doc_id
    (component_id) and smallest fingerprint (root)."""
    distinct = materialise(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(links(distinct, max_bits))  # only of linked fingerprints
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    rooted = materialise(rooted, "rooted-fingerprints")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return materialise(rooted.join(smallest, "root").select(F.col("fp").alias("of"), "component_id", "root"), "groups")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that links lead to."""
    found = materialise(fingerprints(docs, id_col, text_col, width), "fingerprints")
    groups = _grouped(found, max_bits)
    return found.join(groups, found["fp"] == groups["of"], "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, columns as they
    are: the one with the smallest id (null last), then the least hash of its text."""
    found = materialise(fingerprints(docs, id_col, text_col, width), "fingerprints")
    groups = _grouped(found, max_bits)
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_key")
    first = found.join(groups, found["fp"] == groups["of"]).groupBy("root").agg(F.min(order).alias("first"))
    first = materialise(first.select("first.row_key"), "kept")
    rows = docs.select(F.struct("*").alias("row"), row_key(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).alias("row_key"))
    return rows.join(first, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
