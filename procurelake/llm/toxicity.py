"""Toxicity scores learned from confirmed toxic texts plus unlabelled text.

Positive-unlabelled learning: besides confirmed examples there is only a sample
of all texts, toxic ones among them.  The classifiers minimise the non-negative
risk estimate

    prior * loss(toxic as toxic)
      + max(0, loss(sample as clean) - prior * loss(toxic as clean)),

where ``prior`` is the share of toxic texts.  Features are words and word
beginnings that confirmed examples use more often than the sample does, each
counted once per text, so neither length nor repetition of a text matters.
Several linear classifiers are trained in parallel, each in one task on a
bounded share of the rows, and their weights are averaged.

Null and empty texts get the score of a text without any telling word; repeated
rows are scored one by one; very long texts are read whole.  Without confirmed
examples every score is 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import arrays
from procurelake.llm.tables import fold, read_documents
from procurelake.sources.logs import read_table

FOLDS = 5

# Training reads at most MEMBERS * POSITIVES confirmed and MEMBERS * UNLABELLED
# other texts, chosen evenly by a hash of the key.
MEMBERS = 8
POSITIVES = 2_000
UNLABELLED = 6_000

BUCKET_BITS = 20
SELECTED = 4_096       # features per classifier
LEAST_EXAMPLES = 3     # confirmed examples that must hold a feature
PREFIXES = (4, 5, 6, 7)
STEPS = 150
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


@dataclass
class ToxicityModel:
    weights: np.ndarray | None  # by feature bucket
    bias: float = 0.0

    def scores(self, texts: arrays.Texts) -> np.ndarray:
        if self.weights is None:
            return np.zeros(len(texts))
        owner, bucket = features(texts)
        used = self.weights[bucket] != 0
        pair = np.unique(owner[used] << BUCKET_BITS | bucket[used])
        margin = self.bias + np.bincount(pair >> BUCKET_BITS, self.weights[pair & (1 << BUCKET_BITS) - 1], len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def features(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word and of its first few bytes."""
    words = texts.words(LETTERS)
    owners, hashes = [words.text], [words.hash ^ np.uint64(0xA5A5A5A5A5A5A5A5)]
    for n in PREFIXES:
        longer = words.end - words.start > n
        start = words.start[longer]
        owners.append(words.text[longer])
        hashes.append(texts.hashes(start, start + n))
    return np.concatenate(owners), (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def nonnegative_pu_fit(rows: np.ndarray, cols: np.ndarray, positive: np.ndarray, prior: float,
                       n_cols: int, steps: int = STEPS, rate: float = 0.1, decay: float = 1e-3) -> np.ndarray:
    """Weights (the last one is the bias) that minimise the non-negative risk
    with logistic loss, by Adam over all rows; ``rows`` and ``cols`` list the
    features present."""
    n = len(positive)
    share = np.where(positive, 1 / max(positive.sum(), 1), 1 / max((~positive).sum(), 1))
    w = np.zeros(n_cols + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        margin = w[-1] + np.bincount(rows, w[cols], n)
        p = 1 / (1 + np.exp(-np.clip(margin, -40, 40)))
        as_clean = np.logaddexp(0, margin)
        clean_risk = share[~positive] @ as_clean[~positive] - prior * (share[positive] @ as_clean[positive])
        slope = np.where(positive, -prior * share * p, share * p)  # of the clean part
        if clean_risk < 0:  # over-fitted: step back instead of below zero
            slope = -slope
        else:
            slope = slope + np.where(positive, -prior * share * (1 - p), 0)
        grad = np.append(np.bincount(cols, slope[rows], n_cols), slope.sum()) + decay * np.append(w[:-1], 0)
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad * grad
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w


def train_member(texts: pd.Series, positive: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray, float]:
    """One classifier: its feature buckets, their weights and the bias."""
    owners, buckets = [], []
    for part in arrays.texts(pa.array(texts, pa.large_string()), lower=True):
        owner, bucket = features(part)
        pair = np.unique(owner << BUCKET_BITS | bucket)
        owners.append((pair >> BUCKET_BITS) + part.first_row)
        buckets.append(pair & (1 << BUCKET_BITS) - 1)
    owner, bucket = np.concatenate(owners), np.concatenate(buckets)
    size = 1 << BUCKET_BITS
    n_pos, n_all = max(positive.sum(), 1), max((~positive).sum(), 1)
    seen = np.bincount(bucket[positive[owner]], minlength=size)
    p, u = seen / n_pos, np.bincount(bucket[~positive[owner]], minlength=size) / n_all
    surplus = (p - u) / np.sqrt((p * (1 - p) + 1 / n_pos) / n_pos + (u * (1 - u) + 1 / n_all) / n_all)
    # A toxic feature is 1 / prior times as frequent among confirmed examples; a third of that is telling.
    surplus[(seen < LEAST_EXAMPLES) | (p * prior * 3 < u) | (surplus < 3)] = 0
    chosen = np.argsort(-surplus, kind="stable")[:SELECTED]
    chosen = np.sort(chosen[surplus[chosen] > 0])
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    keep = place[bucket] >= 0
    w = nonnegative_pu_fit(owner[keep], place[bucket[keep]], positive, prior, len(chosen))
    return chosen, w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit the classifiers; ``labels`` has ``key`` and ``toxic`` (1: confirmed).
    A key labelled both ways counts as confirmed."""
    known = labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull()).groupBy(key).agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    n_known, n_toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not n_toxic:
        return ToxicityModel(None)
    n_docs = docs.count()
    prior = min(max(n_toxic / n_known, 0.001), 0.9)
    members = min(MEMBERS, 1 + n_toxic // POSITIVES)
    draw = F.pmod(F.xxhash64(F.lit("draw"), F.col(key)), F.lit(1_000_000)) / 1_000_000
    confirmed = known.where((F.col("toxic") == 1) & (draw < members * POSITIVES / n_toxic)).select(key)
    sampled = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(key, text)
    # At most about MEMBERS * POSITIVES keys are broadcast.
    rows = sampled.join(F.broadcast(confirmed), key).withColumn("positive", F.lit(True)).unionByName(
        sampled.where(draw < members * UNLABELLED / max(n_docs, 1)).withColumn("positive", F.lit(False)))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values([key, "positive"], kind="stable").reset_index(drop=True)
        bucket, weight, bias = train_member(part[text], part["positive"].to_numpy(bool), prior)
        return pd.DataFrame({"bucket": [bucket], "weight": [weight], "bias": [bias]})

    found = rows.withColumn("member", F.pmod(F.xxhash64(F.lit("member"), F.col(key)), F.lit(members))).groupBy(
        "member").applyInPandas(fit, "bucket array<bigint>, weight array<double>, bias double").collect()
    if not found:
        return ToxicityModel(None)
    weights = np.zeros(1 << BUCKET_BITS)
    for row in found:
        weights[row.bucket] += np.asarray(row.weight) / len(found)
    return ToxicityModel(weights, float(np.mean([row.bias for row in found])))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on) of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.texts(batch.column(1), lower=True):
                score = shared.value.scores(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first_row, len(part)), pa.array(score),
                     pa.array((score >= 0.5).astype(np.int32))], [key, "score", "predicted"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {dict(docs.dtypes)[key]}, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one key in five is held out from training."""
    docs = read_documents(spark, folder)
    seen = fold("doc_id", FOLDS) != 0
    model = train(docs.where(seen), read_table(spark, folder, "labels").where(seen))
    return toxicity_scores(docs, model).select(
        "doc_id", (fold("doc_id", FOLDS) == 0).alias("held_out"), "score", "predicted")
