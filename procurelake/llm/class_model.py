"""Text scores from a class-based word bigram model.

Words belong to classes; the chance of a text is the product, over its words and
a final end mark, of the chance of the word's class after the class before it
and of the word within its class.  Exchange clustering builds the classes: each
word moves to the class whose neighbours fit its own neighbours best, until few
words move.  Frequent words move on their own; all other words move together
with the words that share their ending, so every word has a class, unseen ones
too.

Counts cover the whole training corpus.  The counts of the most frequent words
are sent to every task; all others are looked up by a join.

Null and empty texts are their end mark alone; repeated rows are scored one by
one; very long texts are read whole; without training text all words are unseen;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import arrays
from procurelake.llm.tables import fold, read_documents, tally, written

FOLDS, HELD_OUT = 7, 2

CLASSES = 32
SHARED_WORDS = 250_000  # words whose counts are sent to every task
MOVED_WORDS = 8_192     # of these, words that choose a class on their own
ENDING_BYTES, ENDING_BITS = 3, 11
ROUNDS, STEPS = 2, 15   # passes over the corpus; moves of all words in each
SMOOTHING = 20.0        # weight of a class's overall chance against its chance after another class
END = np.uint64(0)      # stands for the hash of the end mark


@dataclass
class Vocabulary:
    """Counts of frequent words by sorted hash. A unit is a word that moves on
    its own, or (from ``MOVED_WORDS`` on) all other words with one ending."""

    word: np.ndarray
    count: np.ndarray
    unit: np.ndarray  # -1: by its ending
    total: int = 0
    distinct: int = 0

    def read(self, texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(bounds by text, hash, count, unit) of all tokens; count -1 if not shared."""
        word, ending, bounds = tokens(texts)
        if not len(self.word):
            return bounds, word, np.full(len(word), -1), ending + MOVED_WORDS
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        held = self.word[at] == word
        unit = np.where(held, self.unit[at], -1)
        return bounds, word, np.where(held, self.count[at], -1), np.where(unit < 0, ending + MOVED_WORDS, unit)


def tokens(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending numbers of all words, with an end mark after each text,
    and the bounds of each text's tokens."""
    words = texts.words()
    bounds = words.bounds + np.arange(len(texts) + 1)
    place = np.arange(len(words)) + words.text
    word, ending = np.full(bounds[-1], END), np.zeros(bounds[-1], np.int64)
    word[place] = words.hash
    last = texts.hashes(np.maximum(words.start, words.end - ENDING_BYTES), words.end)
    ending[place] = (last >> np.uint64(64 - ENDING_BITS)).astype(np.int64)
    return word, ending, bounds


def count_words(docs: DataFrame, text: str) -> DataFrame:
    """(word, ending, n) over all texts; words are 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(part)[:2] for part in arrays.texts(batch.column(0), lower=True)]
            if found:
                word, at, n = np.unique(np.concatenate([f[0] for f in found]), return_index=True, return_counts=True)
                ending = np.concatenate([f[1] for f in found])[at]
                yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending.astype(np.int32)), pa.array(n)],
                                                 ["word", "ending", "n"])

    return docs.select(text).mapInArrow(run, "word bigint, ending int, n bigint").groupBy("word").agg(
        F.max("ending").alias("ending"), F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, limit: int) -> pd.DataFrame:
    """At most ``limit`` of the most frequent words, most frequent first: all
    words from the lowest count on that keeps within the limit."""
    step = F.floor(F.log2("n") * 16)
    bins = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).toPandas().sort_values("step", ascending=False)
    within = bins["step"][bins["words"].cumsum() <= limit]  # some hundred bins at most
    if not len(within):
        return counts.limit(0).toPandas()
    return counts.where(step >= int(within.min())).toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def exchange(context: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Move every unit to the class whose summed contexts make its own contexts
    likeliest; ``context`` counts neighbours by unit."""
    for _ in range(STEPS):
        sums = np.zeros((CLASSES, context.shape[1]))
        np.add.at(sums, classes, context)
        chance = np.log((sums + 0.1) / (sums + 0.1).sum(1, keepdims=True))
        size = np.log((sums.sum(1) + 1) / (sums.sum() + CLASSES))
        best = (context @ chance.T + size * (context.sum(1, keepdims=True) > 0)).argmax(1)
        moved = (best != classes).mean()
        classes = best
        if moved < 0.001:
            break
    return classes


@dataclass
class ClassModel:
    vocabulary: Vocabulary
    classes: np.ndarray      # by unit
    after: np.ndarray        # log10 chance of a class (column) after another (row)
    class_size: np.ndarray   # log10 of a class's tokens plus words plus one


def train(docs: DataFrame, text: str = "text") -> tuple[ClassModel, DataFrame]:
    """The model, and the counts of all words (word, ending, n)."""
    spark = docs.sparkSession
    counts = written(count_words(docs, text), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = most_frequent(counts, SHARED_WORDS)
    word = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    rank = np.arange(len(word))
    vocabulary = Vocabulary(word[order], top["n"].to_numpy(np.int64)[order],
                            np.where(rank < MOVED_WORDS, rank, -1)[order], total, distinct)
    shared = spark.sparkContext.broadcast(vocabulary)
    units = MOVED_WORDS + (1 << ENDING_BITS)
    # To begin with, the most frequent words are the classes that neighbours are counted by.
    classes = np.minimum(np.arange(units), CLASSES - 1)

    for _ in range(ROUNDS):
        def neighbours(part: arrays.Texts, classes: np.ndarray = classes) -> np.ndarray:
            unit = shared.value.read(part)[3]
            kind = classes[unit]
            return np.concatenate([unit[1:] * 2 * CLASSES + kind[:-1], unit[:-1] * 2 * CLASSES + CLASSES + kind[1:]])

        context = tally(docs, text, units * 2 * CLASSES, neighbours).reshape(units, 2 * CLASSES)
        lift = np.log((context + 0.5) / (context.sum(1, keepdims=True) + 1)) - np.log((context.sum(0) + 0.5) / (context.sum() + 1))
        start = lift[:, :CLASSES].argmax(1) if classes[CLASSES:].min() == CLASSES - 1 else classes
        classes = exchange(context, start)

    def transitions(part: arrays.Texts) -> np.ndarray:
        bounds, _, _, unit = shared.value.read(part)
        kind = classes[unit]
        before = np.empty_like(kind)
        before[1:] = kind[:-1]
        before[bounds[:-1]] = classes[end_unit]
        return before * CLASSES + kind

    end_unit = unit_of_end(vocabulary)
    pairs = tally(docs, text, CLASSES * CLASSES, transitions).reshape(CLASSES, CLASSES)
    overall = (pairs.sum(0) + 1) / (pairs.sum() + CLASSES)
    after = np.log10((pairs + SMOOTHING * overall) / (pairs.sum(1, keepdims=True) + SMOOTHING))

    # Tokens and distinct words of each class: moved words one by one, the rest by ending.
    moved = vocabulary.unit >= 0
    own = classes[vocabulary.unit[moved]]
    size = np.zeros(CLASSES) + np.bincount(own, vocabulary.count[moved] + 1.0, CLASSES)
    by_ending = counts.groupBy("ending").agg((F.sum("n") + F.count("*")).alias("n")).toPandas()  # at most 2,048 rows
    rest = np.zeros(1 << ENDING_BITS)
    rest[by_ending["ending"].astype(int)] = by_ending["n"]
    ending = top["ending"].to_numpy(np.int64)[:MOVED_WORDS]
    rest = rest - np.bincount(ending, top["n"].to_numpy(float)[:MOVED_WORDS] + 1, 1 << ENDING_BITS)
    size += np.bincount(classes[MOVED_WORDS:], rest, CLASSES)
    return ClassModel(vocabulary, classes, after, np.log10(size + 1)), counts


def unit_of_end(vocabulary: Vocabulary) -> int:
    at = np.searchsorted(vocabulary.word, END)
    held = at < len(vocabulary.word) and vocabulary.word[at] == END and vocabulary.unit[at] >= 0
    return int(vocabulary.unit[at]) if held else MOVED_WORDS


def score_texts(docs: DataFrame, model: ClassModel, counts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: ``n_tokens``, ``n_known`` (seen in training), ``base_score``
    (words drawn independently, add-one smoothing), ``score`` (the class model)
    and ``perplexity`` per token; scores are log10 chances of the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["row", key, "n_tokens", "n_shared", "count_part", "class_part", "others"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, row = shared.value, TaskContext.get().partitionId() << 40
        end_class = m.classes[unit_of_end(m.vocabulary)]
        for batch in batches:
            for part in arrays.texts(batch.column(1), lower=True):
                bounds, word, count, unit = m.vocabulary.read(part)
                kind = m.classes[unit]
                before = np.empty_like(kind)
                before[1:] = kind[:-1]
                before[bounds[:-1]] = end_class
                other = count < 0
                firsts = np.concatenate([[0], np.cumsum(other)])[bounds]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + np.arange(len(part))), batch.column(0).slice(part.first_row, len(part)),
                    pa.array(np.diff(bounds)), pa.array(arrays.total_by(bounds, ~other)),
                    pa.array(arrays.total_by(bounds, np.log10(np.maximum(count, 0) + 1.0))),
                    pa.array(arrays.total_by(bounds, m.after[before, kind] - m.class_size[kind])),
                    pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(word[other].view(np.int64)))], names)
                row += len(part)

    kind = dict(docs.dtypes)[key]
    rows = written(docs.select(key, text).mapInArrow(
        run, f"row bigint, `{key}` {kind}, n_tokens bigint, n_shared bigint, count_part double, class_part double, "
             "others array<bigint>"), "text-scores")
    looked_up = rows.select("row", F.explode("others").alias("word")).join(counts.select("word", "n"), "word").select(
        "row", F.lit(None).cast(kind).alias(key), F.lit(None).cast("bigint").alias("n_tokens"), F.lit(1).cast("bigint").alias("n_shared"),
        F.log10(F.col("n") + 1.0).alias("count_part"), F.lit(0.0).alias("class_part"))
    summed = rows.drop("others").union(looked_up).groupBy("row").agg(
        F.max(key).alias(key), F.max("n_tokens").alias("n_tokens"), F.sum("n_shared").alias("n_known"),
        F.sum("count_part").alias("counted"), F.sum("class_part").alias("classed"))
    spread = float(np.log10(model.vocabulary.total + model.vocabulary.distinct + 1))
    score = F.col("counted") + F.col("classed")
    return summed.select(key, "n_tokens", "n_known", F.lit(model.vocabulary.total).cast("bigint").alias("train_tokens"),
                         (F.col("counted") - F.col("n_tokens") * spread).alias("base_score"), score.alias("score"),
                         F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Class-model score of every document; one key in seven is held out from
    training."""
    docs = read_documents(spark, folder)
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    model, counts = train(docs.where(~held_out))
    return score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
