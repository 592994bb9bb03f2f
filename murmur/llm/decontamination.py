"""Find documents that contain benchmark passages, also slightly changed ones.

A spaced seed hashes five words of a stretch and ignores those between them, so
a substituted word there changes nothing. Of any 12 words with at most two
substitutions, and of 8 to 11 words with one, at least one of the three seeds has a
hash in common with the original.

The seeds of the benchmark go into a bitmap of fixed size, which documents are
tried against where they lie. Only words around a possible hit are joined with
the benchmark's seeds. Around each common seed, the words of both texts are then
compared: a leak is a stretch of 12 words, or the whole item if it is shorter,
of which at least ten (five in six) are equal at the same places.

Items of fewer than eight words are hashed whole, and only an exact copy of all their
words is a leak. One or two words are everyday language, so an item of that length is
found only in documents that consist of it.

Null and empty texts contain nothing. Rows that share an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.frames import id_and_text, map_batches, slices, words
from murmur.llm.word_hashes import word_hashes
from murmur.session import materialise

SEEDS = ((0, 1, 2, 3, 4), (0, 1, 2, 5, 6), (3, 4, 5, 6, 7))
SPAN = 8
STRETCH = 12
LEAST_EQUAL = 5 / 6
#: Shorter items are leaks only where a document has no other words.
LEAST_QUOTED = 3
#: Bits in the bitmap, as a power of two. A fuller one lets more words through to the join, never fewer.
BITMAP = 26
_REACH = STRETCH  # words on each side, enough for any stretch around a seed


def _hashes(words: np.ndarray, places: Iterable[int], span: int, salt: int) -> np.ndarray:
    """A hash of the words at ``places`` after each word that has ``span`` words from it on."""
    n = max(0, len(words) - span + 1)
    found = np.full(n, salt, np.uint64)
    for i in places:
        found = (found ^ words[i : i + n]) * np.uint64(0xFF51AFD7ED558CCD)
        found ^= found >> np.uint64(33)
    return found


def seed_hashes(words: np.ndarray, seed: int) -> np.ndarray:
    """The seed's hash at each word that has the whole span after it."""
    return _hashes(words, SEEDS[seed], SPAN, seed + 1)


def whole_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each ``length`` neighbouring words, as of a short item."""
    return _hashes(words, range(length), length, len(SEEDS) + length)


def _context(words: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """32 bits of each word from ``_REACH`` before to ``_REACH`` after the words
    ``at``, zero outside the text from ``first`` to ``last``."""
    index = at[:, None] + np.arange(-_REACH, _REACH + 1)
    inside = (index >= first[:, None]) & (index < last[:, None])
    return np.where(inside, words[np.clip(index, 0, len(words) - 1)] | np.uint64(1), np.uint64(0)).astype(np.uint32)


def _seeded(texts: DataFrame, lengths: list[int], bitmap: np.ndarray | None) -> DataFrame:
    """Per seed in ``texts`` (doc_id, text), and per stretch of one of the short
    ``lengths``: doc_id, hash and the words around. With a bitmap, only of hashes that
    it has; without one, short stretches are only those that are a whole text."""

    def run(batches):
        for batch in slices(batches, most=2 << 20):
            words, begins = word_hashes(batch.column("text"))
            kinds = [(SPAN, seed_hashes, seed) for seed in range(len(SEEDS))] + [(length, whole_hashes, length) for length in lengths]
            for span, hashed, kind in kinds:
                hashes = hashed(words, kind)
                at = np.arange(len(hashes))
                if bitmap is not None:
                    slot = hashes >> np.uint64(64 - BITMAP)
                    at = np.flatnonzero(bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                row = np.searchsorted(begins, at, "right") - 1
                whole = at + span <= begins[row + 1]  # not into the next text
                if bitmap is None and span < SPAN:
                    whole &= begins[row + 1] - begins[row] == span
                at, row = at[whole], row[whole]
                around = _context(words, at, begins[row], begins[row + 1])
                for part in range(0, len(at), 1 << 16):
                    own = slice(part, part + (1 << 16))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row[own])), pa.array(hashes[at[own]].view(np.int64)), pa.array(list(map(bytes, around[own])), pa.binary())],
                        ["doc_id", "seed", "around"],
                    )

    return map_batches(texts, run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, seed long, around binary")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """One bit for each hash's first bits; at most 2**BITMAP / 32 rows reach the driver."""
    slot = F.shiftrightunsigned("seed", 64 - BITMAP)
    bits = seeds.groupBy(F.shiftright(slot, 5).alias("part")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - BITMAP}) & 31 as int))")).alias("bits"))
    found = bits.toPandas()
    out = np.zeros(1 << (BITMAP - 5), "<u4")
    out[found["part"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).astype(np.uint32)
    return out.view(np.uint8)


def equal_words(ours: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """For pairs of contexts, how many words are equal in the best stretch that
    takes in the seed; 0 if none has enough."""
    both = (ours != 0) & (theirs != 0)
    equal = np.cumsum(np.pad(both & (ours == theirs), ((0, 0), (1, 0))), axis=1)
    item = theirs != 0
    short = np.minimum(item.sum(axis=1), STRETCH)  # an item's own length if it is shorter
    best = np.zeros(len(ours), np.int64)
    for width in range(1, SPAN):
        copied = (short == width) & (equal[:, _REACH + width] - equal[:, _REACH] == width)
        if width < LEAST_QUOTED:
            copied &= (ours[:, _REACH - 1] == 0) & (ours[:, _REACH + width] == 0)
        best[copied] = width
    for width in range(SPAN, STRETCH + 1):
        own = short == width
        if own.any():
            starts = np.arange(_REACH + SPAN - width, _REACH + 1)
            best[own] = (equal[own][:, starts + width] - equal[own][:, starts]).max(axis=1)
    return np.where(best >= np.ceil(LEAST_EQUAL * short), best, 0)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """doc_id, item_id and the most equal words in one stretch (n_equal), for
    each document and benchmark item that have a passage in common."""
    texts = id_and_text(benchmark, item_id_col, item_text_col)
    length = F.size(words(F.col("text"))).alias("length")
    lengths = sorted(r.length for r in texts.select(length).where(f"length > 0 and length < {SPAN}").distinct().collect())
    items = _seeded(texts, lengths, None)
    items = materialise(items.select(F.col("doc_id").alias("item_id"), "seed", F.col("around").alias("item_around")).distinct(), "benchmark-seeds")
    hits = _seeded(id_and_text(docs, id_col, text_col), lengths, _bitmap(items))

    def verify(batches):
        for batch in batches:
            if batch.num_rows:
                ours, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in ("around", "item_around"))
                n = equal_words(ours, theirs)
                found = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), pa.array(n)], ["doc_id", "item_id", "n_equal"])
                yield found.filter(pa.array(n > 0))

    pairs = hits.join(items, "seed").select("doc_id", "item_id", "around", "item_around")
    kinds = {f.name: f.dataType.simpleString() for f in pairs.schema}
    verified = map_batches(pairs, verify, f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, n_equal long")
    return verified.groupBy("doc_id", "item_id").agg(F.max("n_equal").alias("n_equal"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark passage, columns as they are."""
    leaked = materialise(find_leaks(docs, benchmark, id_col, text_col).select(F.col("doc_id").alias("_leaked")).distinct(), "leaked")
    return docs.join(leaked, docs[id_col].eqNullSafe(leaked["_leaked"]), "left_anti")
