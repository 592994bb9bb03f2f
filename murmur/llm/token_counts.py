"""Token counts under a byte-level BPE tokenizer, mostly without merging.

Texts are split into pieces that merges never cross. Many pieces are entries
of the vocabulary, and nearly all of those encode to just that one token. Which
ones do is proved beforehand by encoding every entry alone; such pieces then
count as one token by a set lookup, and only the others are merged.

Null and empty texts have no tokens. Special strings inside a text count as
the one token that the tokenizer makes of them.
"""

from __future__ import annotations

import functools
import json

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.byte_bpe import PATTERN, Remembered, byte_characters
from murmur.llm.frames import id_and_text, map_batches, pieces, slices


def whole_tokens(description: str) -> list[str]:
    """The vocabulary's strings that encode alone as exactly one token."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(description)
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    strings = []
    for token in tokenizer.get_vocab(with_added_tokens=False):
        try:
            strings.append(bytes(map(to_byte.__getitem__, token)).decode())
        except (KeyError, UnicodeDecodeError):
            continue  # part of a character, so never a whole piece
    split = regex.compile(PATTERN).fullmatch
    strings = [s for s in strings if split(s)]
    return [s for s, e in zip(strings, tokenizer.encode_batch_fast(strings, add_special_tokens=False)) if len(e.ids) == 1]


def read_description(path: str) -> str:
    """A tokenizer file's text; raises ``ValueError`` unless it is byte-level
    BPE of the kind that this module counts."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    own = json.loads(text)
    split = own.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    strips = any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in own["added_tokens"])
    if own["model"]["type"] != "BPE" or own.get("normalizer") or not plain or strips:
        raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
    return text


class Counter:
    """Counts tokens; ``whole`` comes from :func:`whole_tokens`."""

    def __init__(self, description: str, whole: tuple[str, ...]):
        from tokenizers import Tokenizer

        self.model, self.characters = Tokenizer.from_str(description).model, byte_characters()
        self.counts = Remembered(self.merge, dict.fromkeys(whole, 1))
        self.split = regex.compile(PATTERN).findall
        added = sorted((t["content"] for t in json.loads(description)["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None

    def merge(self, piece: str) -> int:
        """How many tokens the merges leave of ``piece``."""
        return len(self.model.tokenize(piece.encode().decode("latin-1").translate(self.characters)))

    def count(self, text: str) -> int:
        between = self.special.split(text) if self.special else [text]
        found = (self.split(part) for own in between for part in pieces(own))
        return len(between) - 1 + sum(sum(map(self.counts.__getitem__, part)) for part in found)


@functools.lru_cache(maxsize=2)
def counter(description: str, whole: tuple[str, ...]) -> Counter:
    """One counter for all tasks of a worker."""
    return Counter(description, whole)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and whether they
    are more than ``limit``."""
    description = read_description(tokenizer_path)
    whole = tuple(whole_tokens(description))

    def run(batches):
        own = counter(description, whole)
        for batch in slices(batches):
            n_bytes = pa.compute.binary_length(batch.column("text")).cast(pa.int64())
            n_tokens = pa.array(map(own.count, batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    source = id_and_text(docs, id_col, text_col)
    counted = map_batches(source, run, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
