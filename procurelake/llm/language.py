"""Language identification as a mixture of languages.

Each text is seen as drawn from a mix of known languages.  Per language, the
corpus gives a distribution of letter trigrams; expectation-maximisation finds
the proportions that explain a text's trigrams best.  A language stays in a
text's set only if it raises the likelihood by more than a penalty, so noise
and loan words do not add languages.  The prediction is the language with the
largest proportion, the score that proportion.

Null texts and texts without a letter are ``und`` with score 0, as is
everything when no labelled text exists; of equal proportions the language first
in alphabetical order wins; repeated rows are judged one by one; very long texts
are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import arrays
from procurelake.llm.tables import fold, read_documents

FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
GRAM_BITS = 16
SMOOTHING = 0.5
STEPS = 12            # of expectation-maximisation
PENALTY = 4.0         # log-likelihood that a further language must add, times log(1 + trigrams)
LEAST_SHARE = 0.03    # proportions below this never form a set

# Letters a to z, then the bytes of all other letters; everything else separates words.
_CODE = np.zeros(256, np.uint32)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[128:] = 27 + (np.arange(128, 256) & 63)


def trigrams(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, trigram number) of all letter trigrams; a word's edges count."""
    code = np.zeros(len(texts.data) + 2, np.uint32)
    code[1:-1] = _CODE[texts.data]
    at = np.flatnonzero(code[1:-1])
    number = (code[at] * np.uint32(91) + code[at + 1]) * np.uint32(91) + code[at + 2]
    number = (number * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, texts.offsets)))
    return owner, number.astype(np.int64)


@dataclass
class LanguageModel:
    languages: list[str]
    chance: np.ndarray  # by trigram and language

    def mixtures(self, texts: arrays.Texts) -> np.ndarray:
        """Proportions by text and language; languages outside a text's set are
        0, and a text without letters has only zeros."""
        owner, gram = trigrams(texts)
        pair, count = np.unique(owner << GRAM_BITS | gram, return_counts=True)
        owner, chance, count = pair >> GRAM_BITS, self.chance[pair & (1 << GRAM_BITS) - 1], count.astype(float)
        out = np.zeros((len(texts), len(self.languages)))
        held, first, row = np.unique(owner, return_index=True, return_inverse=True)
        if not len(held):
            return out
        size = np.add.reduceat(count, first)

        alone = np.add.reduceat(np.log(chance) * count[:, None], first)
        best = alone.argmax(1)
        share = np.zeros_like(alone)
        share[np.arange(len(held)), best] = 1
        value = alone.max(1)
        mix, _ = _proportions(np.full_like(alone, 1 / alone.shape[1]), row, first, chance, count)
        order = np.argsort(-mix, axis=1, kind="stable")
        for n in range(2, alone.shape[1] + 1):
            last = np.take_along_axis(mix, order[:, n - 1:n], 1)[:, 0]
            tried = np.flatnonzero(last >= LEAST_SHARE)
            if not len(tried):
                break
            start = np.zeros((len(tried), alone.shape[1]))
            np.put_along_axis(start, order[tried, :n], 1 / n, 1)
            inside = np.isin(row, tried)
            sub_row = np.searchsorted(tried, row[inside])
            sub_first = np.flatnonzero(np.diff(sub_row, prepend=-1))
            found, reached = _proportions(start, sub_row, sub_first, chance[inside], count[inside])
            gain = reached - (n - 1) * PENALTY * np.log1p(size[tried])
            better = gain > value[tried]
            share[tried[better]], value[tried[better]] = found[better], gain[better]
        out[held] = share
        return out


def _proportions(share: np.ndarray, row: np.ndarray, first: np.ndarray, chance: np.ndarray,
                 count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many texts at once; also the log-likelihoods."""
    total = np.add.reduceat(count, first)[:, None]
    for _ in range(STEPS):
        joint = share[row] * chance
        joint *= (count / joint.sum(1))[:, None]
        share = np.add.reduceat(joint, first) / total
    return share, np.add.reduceat(np.log((share[row] * chance).sum(1)) * count, first)


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Trigram distributions from all texts with a known language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            codes = names.indices.to_numpy(zero_copy_only=False)
            for part in arrays.texts(batch.column(0), chunk_bytes=arrays.SMALL_CHUNK_BYTES):
                owner, gram = trigrams(part)
                code = codes[part.first_row:part.first_row + len(part)][owner]
                for k in np.unique(code):
                    name = names.dictionary[int(k)].as_py()
                    totals[name] = totals.get(name, 0) + np.bincount(gram[code == k], minlength=1 << GRAM_BITS)
        for name, total in totals.items():
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(held), pa.string()), pa.array(held.astype(np.int32)), pa.array(total[held])],
                ["language", "gram", "n"])

    known = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(text, language)
    # A bounded result: at most 65,536 rows for each language.
    counts = known.mapInArrow(count, "language string, gram int, n bigint").groupBy("language", "gram").agg(
        F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["language"].unique())
    table = np.full((1 << GRAM_BITS, len(languages)), SMOOTHING)
    table[counts["gram"], np.searchsorted(languages, counts["language"])] += counts["n"]
    return LanguageModel(languages, table / table.sum(0))


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred``, ``score`` and ``mixture`` (language to proportion)
    of each row; all other columns of ``docs`` are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array(shared.value.languages, object)
        for batch in batches:
            has_letter = batch.column(2).to_numpy(zero_copy_only=False)
            for part in arrays.texts(batch.column(1), chunk_bytes=arrays.SMALL_CHUNK_BYTES):
                rows = slice(part.first_row, part.first_row + len(part))
                if len(languages):
                    share = shared.value.mixtures(part)
                    share[~has_letter[rows]] = 0
                    top = share.max(1)
                    name = np.where(top > 0, languages[share.argmax(1)], UNKNOWN)
                    mixture = [[(languages[k], float(s[k])) for k in np.flatnonzero(s)] for s in share]
                else:
                    top, name, mixture = np.zeros(len(part)), np.full(len(part), UNKNOWN, object), [[]] * len(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(name, pa.string()), pa.array(np.minimum(top, 1.0)),
                     pa.array(mixture, pa.map_(pa.string(), pa.float64()))], [key, "lang_pred", "score", "mixture"])

    return docs.select(key, text, lettered.alias("lettered")).mapInArrow(
        run, f"`{key}` {dict(docs.dtypes)[key]}, lang_pred string, score double, mixture map<string, double>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one key in four is held out from training."""
    docs = read_documents(spark, folder)
    held_out = fold("doc_id", FOLDS) == HELD_OUT
    found = identify_languages(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.map_entries("mixture").alias("mixture"))
