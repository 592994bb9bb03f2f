"""Remove byte strings of a given length that already stand earlier in a corpus.

Every place in a text begins a suffix. Two places repeat each other when their
suffixes agree through ``length`` bytes, so the suffixes are ordered by radix
passes that stop at this depth; equal groups are exactly the repeated strings.

* Neighbouring suffixes are first ordered together. Of the short strings inside
  a window of ``length`` bytes, the one with the least hash is its anchor, and
  equal windows have equal anchors. The windows of one anchor form a run.
* The first pass orders runs by the anchor's hash, the second by the hash of the
  whole run. All but the first of equal runs are repeats in every window. A run
  that is alone under its anchor has none.
* Different runs under one anchor may agree in some windows. Only those go
  through the last pass, which orders single windows by their full depth.

Texts are taken as UTF-8 bytes, null as empty, and matches never cross rows.
"Earlier" means a smaller integer id (null first), then, among different texts
of one id, an order by hash, then an earlier start. Rows equal in id and text
count as one and get the same result. Overlaps count, and all strings are
judged on the input as it was given.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.frames import map_batches, slices
from murmur.session import materialise

LENGTH = 100
_NO_ID = -(1 << 63)
_ODD = 0x9E3779B97F4A7C15  # the multiplier of the rolling hashes
_SCHEMA = "anchor long, run long, key long, place long"
_BITS = np.random.default_rng(20).integers(0, 1 << 64, (2, 256), dtype=np.uint64)  # a random word for each byte


def rolling(raw: np.ndarray, width: int, table: int = 0) -> np.ndarray:
    """A 64-bit hash of each ``width`` bytes of ``raw``, by doubling."""
    if len(raw) < width:
        return np.empty(0, np.uint64)
    n, size, done, total, own = len(raw) - width + 1, 1, 0, np.uint64(0), _BITS[table][raw]
    while True:
        if width & size:
            total = total * np.uint64(pow(_ODD, size, 1 << 64)) + own[done : done + n]
            done += size
        if 2 * size > width:
            return total
        own = own[:-size] * np.uint64(pow(_ODD, size, 1 << 64)) + own[size:]
        size *= 2


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, by doubling."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of windows with a common anchor: hash of the anchor, hash of the
    run, first start and number of windows."""
    gram = length // 2
    hashes = rolling(np.frombuffer(text, np.uint8), gram)
    ranked = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)  # of equal ones the first
    anchor = window_minima(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    ends = np.append(starts[1:], len(anchor))
    digest = xxhash.xxh3_64_intdigest
    whole = np.fromiter((digest(text[a:b]) for a, b in zip(starts.tolist(), (ends + (length - 1)).tolist())), np.uint64, len(starts))
    return hashes[anchor[starts].astype(np.int64)], whole, starts, ends - starts


# A place holds 24 bits of the text's hash, 32 of the start and 7 of the number
# of windows. It is inverted once the run is known to repeat an earlier one.
def _places(tie: int, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    return (tie << 39) | (starts.astype(np.int64) << 7) | windows


def _combine(anchor: np.ndarray, run: np.ndarray, key: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Rows for a pass. Equal runs of one batch are compared at once and only the
    first goes on, so a passage in many texts never loads one task. The others
    travel as settled, under hashes of their own."""
    order = np.lexsort((place, key, run, anchor))
    anchor, run, key, place = anchor[order], run[order], key[order], place[order]
    first = _firsts(anchor, run)
    again = _repeats(first, key, place)
    spread = (key.astype(np.uint64) + place.astype(np.uint64)) * np.uint64(_ODD)
    columns = [np.where(again, spread, anchor).view(np.int64), np.where(again, np.uint64(0), run).view(np.int64), key, np.where(again, ~place, place)]
    kept = again | first
    return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns], ["anchor", "run", "key", "place"])


def _firsts(anchor: np.ndarray, run: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (run[1:] != run[:-1])])[: len(anchor)]


def _repeats(first: np.ndarray, key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which rows differ from the first of their group in text or start."""
    at = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
    return (key != key[at]) | (place != place[at])


def _ordered(rows: DataFrame) -> DataFrame:
    """Compare neighbours in ordered rows. Returns key and place of the repeats
    (inverted) and of first runs that aren't alone under their anchor."""

    def run(batches):
        held = None  # the first row of the group that the last batch ended in
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(4)]
            settled = columns[3] < 0
            if held is not None:
                columns, settled = [np.append(h, c) for h, c in zip(held, columns)], np.append(False, settled)
            open_rows = [c[~settled] for c in columns]
            anchor, whole, key, place = open_rows
            again = np.zeros(len(key), bool)
            shared = again
            if len(key):
                first = _firsts(anchor, whole)
                again = _repeats(first, key, place)
                at = np.flatnonzero(first)
                same = np.concatenate([[True], anchor[at[1:]] == anchor[at[:-1]], [True]])  # unknown at the ends: look closer
                shared = np.zeros(len(key), bool)
                shared[at] = same[1:] | same[:-1]
                held = [c[at[-1] : at[-1] + 1] for c in open_rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([columns[2][settled], key[again], key[shared]])), pa.array(np.concatenate([columns[3][settled], ~place[again], place[shared]]))],
                ["key", "place"],
            )

    return map_batches(rows, run, "key long, place long")


def _by_text(marks: DataFrame) -> DataFrame:
    """All places of each text in one array; it is no longer than the text."""
    start = F.when(F.col("place") < 0, F.bitwise_not("place")).otherwise(F.col("place"))
    return marks.groupBy("key", F.shiftright(start, 39).alias("tie")).agg(F.collect_list("place").alias("places"))


def _spans(places: np.ndarray, length: int) -> np.ndarray:
    """The maximal removed runs of bytes, as rows of start and end."""
    found = np.unique(~places[places < 0])
    if not len(found):
        return np.empty((0, 2), np.int64)
    starts = (found >> 7) & 0xFFFFFFFF
    ends = np.maximum.accumulate(starts + (found & 127) + length - 1)
    opens = np.concatenate([[True], starts[1:] > ends[:-1]])
    return np.stack([starts[opens], ends[np.append(np.flatnonzero(opens)[1:] - 1, len(ends) - 1)]], axis=1)


def _to_characters(spans: np.ndarray, raw: bytes) -> np.ndarray:
    """``spans`` without the parts of characters at their ends."""
    inner = []
    for start, end in spans.tolist():
        while start < end and raw[start] & 0xC0 == 0x80:
            start += 1
        while end < len(raw) and end > start and raw[end] & 0xC0 == 0x80:
            end -= 1
        if start < end:
            inner.append((start, end))
    return np.array(inner, np.int64).reshape(-1, 2)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, keep: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Per row of ``docs``: doc_id, ``row`` (a struct of the columns in ``keep``,
    if any), ``spans`` (start and end of each removed run of bytes), n_bytes, and
    ``kept``, the remaining bytes. ``length`` is from 2 to 128. With
    ``whole_characters``, a character that is only partly covered stays."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("key"),
        F.xxhash64(text).bitwiseAND(F.lit((1 << 24) - 1)).alias("tie"),
        text.alias("text"),
        *([F.struct(*[F.col(c) for c in keep]).alias("row")] if keep else []),
    )

    def order_runs(batches):
        for batch in slices(batches):
            found = []
            for key, tie, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if len(raw := text.encode()) >= length:
                    anchor, whole, starts, windows = runs(raw, length)
                    found.append((anchor, whole, np.full(len(starts), key), _places(tie, starts, windows)))
            if found:
                yield _combine(*map(np.concatenate, zip(*found)))

    # By range: runs under a very common anchor spread over tasks.
    first_passes = map_batches(source.select("key", "tie", "text"), order_runs, _SCHEMA).repartitionByRange("anchor", "run")
    marks = materialise(_ordered(first_passes.sortWithinPartitions("anchor", "run", "key", "place")), "runs")

    def order_windows(batches):
        for batch in slices(batches):
            found = []
            for key, tie, text, places in zip(*(batch.column(c).to_pylist() for c in ("key", "tie", "text", "places"))):
                places = np.array(places)
                if len(places := np.unique(places[places >= 0])):
                    raw = np.frombuffer(text.encode(), np.uint8)
                    starts, windows = (places >> 7) & 0xFFFFFFFF, places & 127
                    for a, n in zip(starts.tolist(), windows.tolist()):
                        part = raw[a : a + n + length - 1]
                        found.append((rolling(part, length), rolling(part, length, 1), np.full(n, key), _places(tie, np.arange(a, a + n), np.int64(1))))
            if found:
                yield _combine(*map(np.concatenate, zip(*found)))

    texts = source.repartition("key", "tie")  # shuffled once, read by both joins
    close = texts.select("key", "tie", "text").join(_by_text(marks), ["key", "tie"])
    last_pass = map_batches(close, order_windows, _SCHEMA).repartition("anchor").sortWithinPartitions("anchor", "run", "key", "place")
    repeats = marks.where("place < 0").union(_ordered(last_pass).where("place < 0"))

    def cut(batches):
        for batch in slices(batches):
            spans, kept, sizes = [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist()):
                raw = text.encode()
                own = _spans(np.array(places or (), np.int64), length)
                if whole_characters:
                    own = _to_characters(own, raw)
                edges = [0, *own.ravel().tolist(), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in own.tolist()])
                sizes.append(len(raw))
            ids = batch.column("key")
            out = [ids, *([batch.column("row")] if keep else []), pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(out, ["key", *(["row"] if keep else []), "spans", "n_bytes", "kept"])

    row = f"row {source.schema['row'].dataType.simpleString()}, " if keep else ""
    schema = f"key long, {row}spans array<struct<start: long, end: long>>, n_bytes long, kept binary"
    done = map_batches(texts.join(_by_text(repeats), ["key", "tie"], "left"), cut, schema)
    return done.withColumn("key", F.when(F.col("key") != _NO_ID, F.col("key")).cast(docs.schema[id_col].dataType)).withColumnRenamed("key", "doc_id")
