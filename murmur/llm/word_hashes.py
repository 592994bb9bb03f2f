"""Hashes of all words of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = [0x20, *range(0x09, 0x0E)]
_ODD = 0xD6E8FEB86659FD93


def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte: letters count as lower case, white space as nothing."""
    values = np.random.default_rng(7).integers(1, 1 << 64, 256, dtype=np.uint64)
    values[0x41:0x5B] = values[0x61:0x7B]
    values[_SPACE] = 0
    return values


_VALUES = _byte_values()
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of ``texts`` (no nulls), and for each text the
    index of its first word, followed by the number of words."""
    return words_and_tails(texts)[:2]


def words_and_tails(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`word_hashes`, and each word's last two bytes as a number.

    Words are runs of bytes other than ASCII white space, A-Z taken as a-z."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    values = _VALUES[raw]
    inside = values != 0
    before = np.concatenate([[False], inside[:-1]])[: len(raw)]
    before[ends[:-1][ends[:-1] < len(raw)]] = False  # a text begins
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(ends), np.int64), np.empty(0, np.int64)
    own_start = np.zeros(len(raw), np.int64)
    own_start[starts] = starts
    at = np.arange(len(raw)) - np.maximum.accumulate(own_start)
    powers = np.cumprod(np.full(at.max() + 1, _ODD, np.uint64))
    hashes = np.add.reduceat(values * powers[at], starts)
    hashes ^= hashes >> np.uint64(32)
    last = np.flatnonzero(inside & ~np.append(inside[1:] & before[1:], False))  # the next byte begins a text or is white space
    lower = _LOWER[raw[last]].astype(np.int64)
    second = np.where(last > starts, _LOWER[raw[last - 1]], 0).astype(np.int64)
    return hashes * np.uint64(_ODD), np.searchsorted(starts, ends), second * 256 + lower
