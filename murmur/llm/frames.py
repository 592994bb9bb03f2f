"""Helpers shared by the corpus operations: inputs and Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.session import ship_package

# A place where every tokenizer here starts a new piece: one space between
# characters that are not white space.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, so that no other column can clash with
    what an operation adds. A null text counts as empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package available on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``most`` bytes of ``column``
    (a longer value gets a slice of its own), to bound a step's memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        yield batch.slice(start)


def pieces(text: str, least: int = 1 << 16) -> Iterator[str]:
    """``text`` in parts of about ``least`` characters that tokenize separately
    to the same tokens as the whole."""
    start = 0
    while len(text) - start > 2 * least:
        cut = _CUT.search(text, start + least)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def keep_ids(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids.doc_id``, with their columns as
    they are. The ids form the hash table, so texts are shuffled but not sorted."""
    wanted = ids.select(F.col("doc_id").alias("_kept_id")).hint("shuffle_hash")
    return docs.join(wanted, docs[id_col].eqNullSafe(wanted["_kept_id"]), "left_semi")


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, as an array."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))
