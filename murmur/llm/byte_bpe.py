"""Byte-level BPE: texts to token ids with offsets, and ids back to bytes.

A rank file lists byte strings with their merge order. The tokenizers library
wants merges over characters, so every byte gets a printable character, and
each entry's merge is found by merging its bytes with the earlier entries.
Decoding reverses the character table. A token may end inside a character;
decoding therefore works on bytes, and text comes out of whole characters.

Null and empty texts have no tokens. Ids that the vocabulary lacks raise an
error. Texts are encoded whole; very long ones in parts cut where a token
always begins.
"""

from __future__ import annotations

import base64
import codecs
import functools
import hashlib
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from murmur.llm.frames import id_and_text, map_batches, pieces, slices

#: Texts are first split into these pieces; merges never cross them.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> list[str]:
    """The character standing for each byte: itself if it is printable Latin-1,
    else the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """The entries of a rank file: a Base64 byte string and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two parts that merge into ``token`` when its bytes are merged by
    the entries ranked before it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        i = joined.index(min(joined))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def description(ranks_path: str) -> str:
    """Vocabulary and merges of a rank file as JSON, in printable characters."""
    ranks, chars = read_ranks(ranks_path), byte_characters()
    shown = {token: "".join(chars[b] for b in token) for token in ranks}
    merged = sorted((token for token in ranks if len(token) > 1), key=ranks.get)
    merges = [[shown[part] for part in last_merge(token, ranks)] for token in merged]
    return json.dumps({"vocab": {shown[token]: rank for token, rank in ranks.items()}, "merges": merges})


class Remembered(dict):
    """Results of ``work`` by piece of text; ``known`` ones are never forgotten.

    Others are remembered up to a number and a length, so memory is bounded."""

    MOST, LONGEST = 1 << 19, 64

    def __init__(self, work, known: dict | None = None):
        super().__init__(known or {})
        self.work, self.first = work, known or {}

    def __missing__(self, piece: str):
        found = self.work(piece)
        if len(piece) <= self.LONGEST:
            if len(self) >= self.MOST + len(self.first):
                self.clear()
                self.update(self.first)
            self[piece] = found
        return found


class Codec:
    """Encodes and decodes by a vocabulary from :func:`description`."""

    def __init__(self, text: str):
        from tokenizers.models import BPE

        own = json.loads(text)
        self.model = BPE(own["vocab"], [tuple(pair) for pair in own["merges"]])
        self.split = regex.compile(PATTERN).findall
        self.characters = byte_characters()
        to_byte = {c: b for b, c in enumerate(self.characters)}
        self.bytes_of = {i: bytes(map(to_byte.__getitem__, token)) for token, i in own["vocab"].items()}
        self.lengths = np.zeros(max(self.bytes_of, default=0) + 1, np.int64)
        self.lengths[list(self.bytes_of)] = [len(b) for b in self.bytes_of.values()]
        self.merged = Remembered(self.merge)

    def merge(self, piece: str) -> bytes:
        """The ids of one piece of text as little-endian unsigned 32-bit integers."""
        shown = piece.encode().decode("latin-1").translate(self.characters)
        return np.array([token.id for token in self.model.tokenize(shown)], "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The token ids of ``text``."""
        parts = (b"".join(map(self.merged.__getitem__, self.split(part))) for part in pieces(text))
        return np.frombuffer(b"".join(parts), "<u4")

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each token the index of the character that holds its first byte."""
        raw = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[ids])
        return character[ends - self.lengths[ids]].astype(np.int32)

    def decode(self, ids) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode_each(self, ids) -> list[str]:
        """The text that each token completes: a character split over several
        tokens appears with the last of them."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        return [decoder.decode(self.bytes_of[i]) for i in ids]


@functools.lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    """One codec for all tasks of a worker."""
    return Codec(vocabulary)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, ``ids`` and ``starts`` (each token's first
    character in the text)."""
    vocabulary = description(ranks_path)

    def run(batches):
        own = codec(vocabulary)
        for batch in slices(batches, most=1 << 20):
            texts = batch.column("text").to_pylist()
            ids = [own.encode(text) for text in texts]
            starts = [own.offsets(text, i) for text, i in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())), pa.array(starts, pa.list_(pa.int32()))],
                ["doc_id", "ids", "starts"],
            )

    source = id_and_text(docs, id_col, text_col)
    return map_batches(source, run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids array<int>, starts array<int>")


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Per row of ``tokens`` (doc_id, ids): doc_id and ``text``; bytes that are
    no whole character become U+FFFD. Null ids give an empty text."""
    vocabulary = description(ranks_path)

    def run(batches):
        own = codec(vocabulary)
        for batch in batches:
            texts = [own.decode(ids or ()).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    source = tokens.select("doc_id", "ids")
    return map_batches(source, run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text string")


def round_trip_digests(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text and decode its ids again: doc_id, n_tokens, and the
    SHA-256 of the ids (little-endian unsigned 32-bit) and of the decoded bytes."""
    vocabulary = description(ranks_path)

    def run(batches):
        own = codec(vocabulary)
        for batch in slices(batches, most=1 << 20):
            ids = [own.encode(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(own.decode(i.tolist())).hexdigest() for i in ids], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    source = id_and_text(docs, id_col, text_col)
    doc_id = source.schema["doc_id"].dataType.simpleString()
    return map_batches(source, run, f"doc_id {doc_id}, n_tokens long, ids_sha256 string, decoded_sha256 string")
