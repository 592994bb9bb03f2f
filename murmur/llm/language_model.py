"""Score texts with a maximum-entropy language model of the corpus.

The model predicts a word's class from the two words before it, then the word by its
share in the class. The most frequent words are classes of their own; the others are
classed by their last two letters. Classes form 16 groups of 16, and a class has two
factors: its group, then its place in the group.

Features are the near word, the skipped word before it, the endings of both, and the
two words as an n-gram. Frequent words stand for themselves in them, and others for
their class. Features are hashed to the rows of a weight table. The words that stand
for themselves, and with them the rows, grow with the cube root of the training
tokens: at 10^13 tokens the rows in use are some hundred megabytes in half precision.

Every training text is counted. Equal contexts are added up first, and each round of
training sums the gradient over them in parallel. The driver keeps the weights and
at most ``_FREQUENT`` frequent words; counts of the rarer ones are joined.

Words are runs of characters other than ASCII white space, A-Z as a-z; each text
has one more token, its end. Null and empty texts have only that. Unknown words
share one count in each class, so all probabilities add up to one. Texts with a
null id are training texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.frames import id_and_text, map_batches, slices
from murmur.llm.word_hashes import words_and_tails
from murmur.session import materialise

GROUPS = 16
CLASSES = GROUPS * GROUPS
END = CLASSES - 1  # the class of the end of a text, and of what stands before one
OWN = 96  # classes of single words
SHARED = 32  # classes for rare endings
ROUNDS = 7
PRIOR = 2  # how strongly weights are held near zero
_END_WORD, _END_TAIL = 1, 1 << 16
_FREQUENT = 1 << 18  # words seen more often than one in so many tokens are known to all tasks
_TOGETHER = 1 << 12  # contexts at once


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of all tokens, and where each text's tokens start."""
    words, begins, tails = words_and_tails(texts)
    words = np.insert(words, begins[1:], np.uint64(_END_WORD))
    return words.view(np.int64), np.insert(tails, begins[1:], _END_TAIL), begins + np.arange(len(begins))


@dataclass
class Vocabulary:
    """Frequent words by hash, each with its count, its symbol as a feature and its
    class; the class of every ending; and what a class's words share."""

    hashes: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    classes: np.ndarray
    endings: np.ndarray
    in_class: np.ndarray
    class_of_symbol: np.ndarray

    def look_up(self, words: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count (0 unless frequent), symbol and class of each word."""
        found, first, where = np.unique(words, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, found)  # the last hash is larger than any
        known, ending = self.hashes[at] == found, self.endings[tails[first]]
        each = (0, self.counts), (ending, self.symbols), (ending, self.classes)
        return tuple(np.where(known, of[at], other)[where] for other, of in each)


def vocabulary(frequent: np.ndarray, endings: np.ndarray, symbols: int) -> Vocabulary:
    """From the frequent words (hash, n, ending) and all endings (ending, n, words)."""
    frequent = frequent[np.lexsort((frequent[:, 0], -frequent[:, 1]))]
    is_end = frequent[:, 2] == _END_TAIL
    frequent = np.concatenate([frequent[is_end], frequent[~is_end]])  # the end comes first, if there is one
    rank = np.arange(len(frequent)) - is_end.sum()
    single = rank < OWN
    n, words = np.zeros((2, _END_TAIL + 1), np.int64)
    n[endings[:, 0]], words[endings[:, 0]] = endings[:, 1], endings[:, 2]
    np.subtract.at(n, frequent[single, 2], frequent[single, 1])
    np.subtract.at(words, frequent[single, 2], 1)
    of_ending = END - SHARED + np.arange(_END_TAIL + 1) % SHARED
    often = np.argsort(-n, kind="stable")[: END - SHARED - OWN]
    of_ending[often] = OWN + np.arange(len(often))
    classes = np.where(rank < 0, END, of_ending[frequent[:, 2]])
    kin = classes.copy()  # the class of words that end alike
    alone = np.flatnonzero(single & (rank >= 0))
    classes[alone[np.lexsort((alone, kin[alone]))]] = np.arange(len(alone))  # words that end alike get neighbouring classes
    in_class = np.bincount(of_ending, n + words, CLASSES) + 1
    in_class[classes[single]] = frequent[single, 1] + 1
    own = (rank >= 0) & (rank < symbols)
    symbol = np.where(own, CLASSES + rank, classes)
    class_of_symbol = np.append(np.arange(CLASSES), kin[own])
    class_of_symbol[classes[alone]] = kin[alone]
    order = np.argsort(frequent[:, 0])
    last = lambda values, end: np.append(values[order], end)
    return Vocabulary(
        last(frequent[:, 0], np.iinfo(np.int64).max), last(frequent[:, 1], 0), last(symbol, 0), last(classes, 0), of_ending, in_class, class_of_symbol
    )


def contexts(symbols: np.ndarray, begins: np.ndarray, kinds: int) -> np.ndarray:
    """The two symbols before each token, as one number."""
    one = np.append(END, symbols[:-1])[: len(symbols)]
    one[begins[:-1]] = END
    two = np.append(END, one[:-1])[: len(symbols)]
    two[begins[:-1]] = END
    return two * kinds + one


@dataclass
class Model:
    """Weights by hashed feature, and for each symbol the class of words that end alike."""

    weights: np.ndarray
    class_of_symbol: np.ndarray

    def feature_rows(self, context: np.ndarray, group: np.ndarray | int = -1) -> np.ndarray:
        """The weight rows of each context's features: for the group to come, or,
        without the n-gram, for the place in ``group``."""
        kinds = len(self.class_of_symbol)
        near, far = context % kinds, context // kinds
        values = [np.full_like(near, -1), near, kinds + far, 2 * kinds + self.class_of_symbol[near], 3 * kinds + self.class_of_symbol[far]]
        values = np.stack(values + ([4 * kinds + context] if np.isscalar(group) else []), -1).astype(np.uint64)
        mixed = (values * np.uint64(32) + np.asarray(group + 1, np.uint64)[..., None]) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - len(self.weights).bit_length())).astype(np.int64)

    def logits(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.weights[rows[..., i]] for i in range(rows.shape[-1]))

    def class_scores(self, context: np.ndarray) -> np.ndarray:
        """The natural logarithm of each class's probability after each context."""
        group = log_softmax(self.logits(self.feature_rows(context)))
        place = log_softmax(self.logits(self.feature_rows(context[:, None], np.arange(GROUPS))))
        return (group[:, :, None] + place).reshape(len(context), CLASSES)

    def score(self, context: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """The natural logarithm of one class's probability after each context."""
        out = np.empty(len(context))
        for start in range(0, len(context), _TOGETHER):
            own, group, place = context[start : start + _TOGETHER], *np.divmod(classes[start : start + _TOGETHER], GROUPS)
            at = np.arange(len(own))
            out[start : start + _TOGETHER] = log_softmax(self.logits(self.feature_rows(own)))[at, group] + log_softmax(self.logits(self.feature_rows(own, group)))[at, place]
        return out


def log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=-1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))


def add_gradient(model: Model, context: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> None:
    """Add to ``sums``, for each weight row, the gradient and the curvature of the
    likelihood of ``counts`` (contexts by classes)."""
    chance = np.exp(model.class_scores(context)).reshape(-1, GROUPS, GROUPS)
    seen = counts.reshape(chance.shape)
    by_group = chance.sum(2)
    places = model.feature_rows(context[:, None], np.arange(GROUPS))
    factors = (model.feature_rows(context), seen.sum(2), by_group), (places.reshape(-1, places.shape[-1]), seen.reshape(-1, GROUPS), (chance / by_group[..., None]).reshape(-1, GROUPS))
    for rows, observed, expected in factors:
        total = observed.sum(1, keepdims=True)
        both = np.concatenate([observed - total * expected, total * expected * (1 - expected)], 1)
        used = total[:, 0] > 0
        for feature in rows[used].T:
            order = np.argsort(feature, kind="stable")
            at = np.flatnonzero(np.diff(feature[order], prepend=-1))
            if len(at):
                sums[feature[order][at]] += np.add.reduceat(both[used][order], at)


def packed(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The rows in use, in half precision: what is sent to the tasks."""
    rows = np.flatnonzero(weights.any(axis=1))
    return rows.astype(np.int32), weights[rows].astype(np.float16), len(weights)


def unpacked(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    weights = np.zeros((size, GROUPS), np.float32)
    weights[rows] = values
    return weights


def train(followed: DataFrame, class_of_symbol: np.ndarray, rows: int, rounds: int = ROUNDS) -> Model:
    """A model of ``followed`` (context, class, n) by damped diagonal Newton steps."""
    weights = np.zeros((rows, GROUPS), np.float32)
    by_context = materialise(followed.groupBy("context").agg(F.collect_list(F.struct("class", "n")).alias("next")), "contexts")  # at most 256 each
    by_context = by_context.repartition(by_context.count() // 100_000 + 1)
    for _ in range(rounds):

        def run(batches, sent=packed(weights)):
            model, sums = Model(unpacked(*sent), class_of_symbol), np.zeros((rows, 2 * GROUPS), np.float32)
            for batch in batches:
                for start in range(0, batch.num_rows, 2048):
                    part = batch.slice(start, 2048)
                    following = part.column("next")
                    at = np.repeat(np.arange(part.num_rows), pa.compute.list_value_length(following).to_numpy())
                    flat = following.flatten()
                    counts = np.zeros((part.num_rows, CLASSES))
                    counts[at, flat.field("class").to_numpy()] = flat.field("n").to_numpy()
                    add_gradient(model, part.column("context").to_numpy(), counts, sums)
            used = np.flatnonzero(sums.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(v) for v in sums[used].T)], names)

        names = ["row", *(f"v{i}" for i in range(2 * GROUPS))]
        sums = map_batches(by_context, run, ", ".join(["row long", *(f"{n} float" for n in names[1:])])).groupBy("row").agg(*[F.sum(n).alias(n) for n in names[1:]])
        found = np.stack([c.to_numpy() for c in sums.toArrow().columns], 1)  # no more than the table has
        if len(found):
            row, step, curve = found[:, 0].astype(np.int64), found[:, 1 : GROUPS + 1], found[:, GROUPS + 1 :]
            weights[row] += np.clip((step - PRIOR * weights[row]) / (curve + PRIOR), -4, 4) / 6  # so many features share each step
    return Model(weights, class_of_symbol)


def weight_rows(symbols: int) -> int:
    """A power of two, some hundred rows for each word that stands for itself."""
    return 1 << int(np.ceil(np.log2(256 * (symbols + 1))))


def learn(training: DataFrame, counts: DataFrame) -> tuple[Vocabulary, Model, int, int]:
    """The vocabulary and model of the texts in ``training``, whose words have
    ``counts`` (value, n, tail); and the numbers of all tokens and distinct ones."""
    endings = counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas().to_numpy(np.int64)
    total, distinct = int(endings[:, 1].sum()), int(endings[:, 2].sum())
    frequent = counts.where(F.col("n") * _FREQUENT > total).select("value", "n", "tail").toPandas().to_numpy(np.int64)
    symbols = round(total ** (1 / 3))
    words = vocabulary(frequent, endings, symbols)
    kinds = len(words.class_of_symbol)

    def count(batches):
        for batch in slices(batches, most=2 << 20):
            hashes, tails, begins = tokens(batch.column("text"))
            _, symbol, is_class = words.look_up(hashes, tails)
            found, n = np.unique(contexts(symbol, begins, kinds) * CLASSES + is_class, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["value", "n"])

    followed = map_batches(training, count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
    followed = followed.select(F.shiftright("value", 8).alias("context"), (F.col("value") % CLASSES).alias("class"), "n")
    return words, train(followed, words.class_of_symbol, weight_rows(symbols)), total, distinct


def is_held_out(docs: DataFrame, folds: int, held_out: int) -> DataFrame:
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out, F.lit(False))
    return docs.withColumn("held_out", fold)


def word_counts(training: DataFrame) -> DataFrame:
    """Each token's hash (value), count and ending (tail)."""

    def count(batches):
        for batch in slices(batches, most=2 << 20):
            words, tails, _ = tokens(batch.column("text"))
            found, first, n = np.unique(words, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n), pa.array(tails[first])], ["value", "n", "tail"])

    return map_batches(training, count, "value long, n long, tail long").groupBy("value").agg(F.sum("n").alias("n"), F.min("tail").alias("tail"))


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7, held_out: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score and score.

    A text is held out of training if the CRC-32 of its id, as text, leaves
    ``held_out`` when divided by ``folds``. base_score is the add-one unigram
    model's log10 probability of the text, score this model's."""
    own = is_held_out(id_and_text(docs, id_col, text_col), folds, held_out)
    training = own.where("not held_out").select("text")
    counts = materialise(word_counts(training), "word-counts")
    vocabulary, model, total, distinct = learn(training, counts)
    sent, class_of_symbol = packed(model.weights), model.class_of_symbol

    def score_texts(batches):
        model = Model(unpacked(*sent), class_of_symbol)
        for batch in slices(batches, most=2 << 20):
            words, tails, begins = tokens(batch.column("text"))
            n, symbol, is_class = vocabulary.look_up(words, tails)
            found, where = np.unique(contexts(symbol, begins, len(class_of_symbol)) * CLASSES + is_class, return_inverse=True)
            chance = model.score(found // CLASSES, found % CLASSES)[where] / np.log(10) - np.log10(vocabulary.in_class[is_class])
            rare = n == 0
            rare_begins = np.append(0, np.cumsum(rare))[begins].astype(np.int32)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "held_out": batch.column("held_out"),
                    "n_tokens": np.diff(begins),
                    "n_frequent": np.diff(begins) - np.diff(rare_begins),
                    "of_counts": np.add.reduceat(np.log10(n + 1.0), begins[:-1]),
                    "of_classes": np.add.reduceat(chance, begins[:-1]),
                    "rare": pa.ListArray.from_arrays(rare_begins, words[rare]),
                }
            )

    kind = own.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_frequent long, of_counts double, of_classes double, rare array<long>"
    scored = materialise(map_batches(own, score_texts, schema).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("value")).join(counts, "value")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("of_rare"))
    of_counts = F.col("of_counts") + F.coalesce("of_rare", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (of_counts - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (of_counts + F.col("of_classes")).alias("score"),
    )
