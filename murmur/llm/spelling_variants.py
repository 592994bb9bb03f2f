"""Group spelling variants: words one edit apart, the rarer hung on the more frequent.

An edit changes a word's letter counts by at most two in squared distance: a
replaced letter takes one from one count and adds one to another, an inserted or
deleted letter changes one count. Blocks of words of equal or adjacent length are
therefore multiplied as matrices of letter counts; the products give all squared
distances, and only pairs at most two apart are compared letter by letter.

Not all blocks of such lengths can have near words. Letters are dealt into a few
classes, and the words of a cell have equally many letters of each class. An edit
leads to the same cell or to one of its neighbours, so only those are multiplied.
There are more classes for larger vocabularies. Full cells are cut into several
blocks, each pair of which is a row of its own.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z as a-z. Null
and empty texts have none, and repeated rows count each time.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.frames import map_batches, slices
from murmur.session import materialise

LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A form is at least so many times as frequent as its variant.
RATIO = 10
BLOCK = 1 << 9  # words of ordinary length in a block
_RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LETTERS = [chr(c) for c in (*range(0x61, 0x7B), *range(0xC0, 0x100))]


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts."""

    def run(batches):
        for batch in slices(batches):
            found = Counter()
            for text in batch.column("text").to_pylist():
                found.update(_RUN.findall(text.encode().lower().decode()))  # of bytes, only A-Z change
            found = {word: n for word, n in found.items() if len(word) >= least_length}
            yield pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_batches(texts, run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_classes(words: int) -> int:
    """How many letter classes keep the cells of so many words small."""
    return max(2, round((np.log2(words + 1) - 3) / 3))


def cell(word: Column, classes: int) -> list[Column]:
    """How many letters of each class ``word`` has."""
    return [F.length(word) - F.length(F.translate(word, "".join(_LETTERS[i::classes]), "")) for i in range(classes)]


def next_cells(counts: Column, classes: int) -> Column:
    """The cells that one edit leads to, of each two neighbours from one side only."""

    def moved(more: int, fewer: int | None = None) -> Column:
        return F.array(*[counts[i] + int(i == more) - int(i == fewer) for i in range(classes)])

    inserted = [moved(i) for i in range(classes)]
    replaced = [moved(i, j) for i, j in combinations(range(classes), 2)]
    return F.array(counts, *inserted, *replaced)


def as_letters(words: list[str]) -> np.ndarray:
    """Words of equal length as rows of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray, place: np.ndarray) -> np.ndarray:
    wide = int(place.max()) + 1
    at = np.arange(len(letters))[:, None] * wide + place[letters]
    # Products of counts are exact below 2^24, or 2^53 for very long words.
    return np.bincount(at.ravel(), minlength=len(letters) * wide).reshape(-1, wide).astype(np.float32 if letters.shape[1] < 4096 else np.float64)


def near_pairs(ours: np.ndarray, theirs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of both blocks that are one edit apart. The words of ``theirs`` are as
    long as those of ``ours`` or one letter longer."""
    used = np.zeros(256, bool)
    used[ours.ravel()] = used[theirs.ravel()] = True
    place = np.cumsum(used) - 1
    a, b = letter_counts(ours, place), letter_counts(theirs, place)
    one = np.ones((1, 1), a.dtype)
    # One product of |a|^2, 1 and -2a with 1, |b|^2 and b.
    a = np.hstack([(a * a).sum(1, keepdims=True), np.repeat(one, len(a), 0), -2 * a])
    b = np.hstack([np.repeat(one, len(b), 0), (b * b).sum(1, keepdims=True), b])
    i, j = np.divmod(np.flatnonzero(a @ b.T <= 2), len(b))
    length = ours.shape[1]
    near = np.zeros(len(i), bool)
    step = max(1, (1 << 22) // length)
    for start in range(0, len(i), step):
        part = slice(start, start + step)
        one, other = ours[i[part]], theirs[j[part]]
        if theirs.shape[1] == length:
            near[part] = (one != other).sum(1) == 1
        else:  # the letters before the inserted one are equal, and so are those after it
            head = np.logical_and.accumulate(one == other[:, :-1], axis=1).sum(1)
            tail = np.logical_and.accumulate((one == other[:, 1:])[:, ::-1], axis=1).sum(1)
            near[part] = head + tail >= length
    return i[near], j[near]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``other`` and ``other_n`` for each two words of ``words`` (word, n)
    that are one edit apart, from both sides."""
    classes = letter_classes(words.count())
    placed = words.withColumn("cell", F.array(*cell(F.col("word"), classes)))
    room = F.ceil(F.count(F.lit(1)) * F.greatest(F.max(F.length("word")) / 64, F.lit(1)) / BLOCK)
    dealt = placed.join(placed.groupBy("cell").agg(room.alias("parts")), "cell")
    part = F.pmod(F.xxhash64("word"), F.col("parts")).alias("part")
    blocks = materialise(dealt.groupBy("cell", part).agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("ns")), "word-blocks")
    cells = blocks.groupBy("cell").agg((F.max("part") + 1).alias("parts"))
    own = [F.col(c).alias(f"own_{c}") for c in blocks.columns]
    ours = blocks.select(*own, F.explode(next_cells(F.col("cell"), classes)).alias("cell")).join(cells, "cell")
    ours = ours.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    itself = F.col("own_cell") == F.col("cell")
    # The rows are few and small, but each is a matrix product: they keep all their tasks.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    deal = lambda df: df.repartition(tasks, "cell", "part")
    pairs = deal(ours.where(~itself | (F.col("own_part") <= F.col("part")))).join(deal(blocks), ["cell", "part"])

    def run(batches):
        for batch in batches:
            found = []
            for row in range(batch.num_rows):
                own, words, own_n, n = (batch.column(c).slice(row, 1).flatten() for c in ("own_words", "words", "own_ns", "ns"))
                i, j = near_pairs(as_letters(own.to_pylist()), as_letters(words.to_pylist()))
                if batch.column("same")[row].as_py():
                    i, j = i[i < j], j[i < j]
                if len(i):
                    one, other, one_n, other_n = own.take(pa.array(i)), words.take(pa.array(j)), own_n.take(pa.array(i)), n.take(pa.array(j))
                    found += [pa.RecordBatch.from_arrays(own, names) for own in ([one, other, other_n], [other, one, one_n])]
            if found:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    names = ["word", "other", "other_n"]
    pairs = pairs.select("own_words", "own_ns", "words", "ns", (itself & (F.col("own_part") == F.col("part"))).alias("same"))
    return map_batches(pairs, run, "word string, other string, other_n long")


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the forms in ``forms`` (word, form) lead in the
    end. Each round doubles the steps taken, and each step multiplies the count."""
    now = materialise(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = materialise(now.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        now = after.select("word", "root")
        if after.where("moved").isEmpty():
            return now


def group_variants(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """Every word of at least ``least_length`` letters that occurs ``least_count``
    times: word, form, root, n, n_near and form_n.

    n_near counts the words one edit apart. form is the most frequent of them
    (of equal ones the first in code-point order) if it is at least ``ratio``
    times as frequent, else null. root is where forms lead in the end, the word
    itself if it has none."""
    words = materialise(word_counts(docs, text_col, least_length, least_count), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("minus_n"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    often = -F.col("best.minus_n") >= ratio * F.col("n")
    found = materialise(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.minus_n")).alias("form_n")),
        "forms",
    )
    rooted = found.join(roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
