"""Repetition rules: how much of a text lies inside word runs and lines that
the text itself repeats.

For several run lengths, rolling hashes over whole texts find every run of
words that occurs more than once in its text; the share of characters covered
by such runs is compared with a limit per length.  Short runs repeat by chance
in ordinary prose, the more the longer it is, so their limits are higher and
only repeats within one stretch of the text count; the stretches cover it all.  Characters in repeated lines
and the density of symbol characters are limited in the same way.

Null and empty texts have no words and fail; repeated rows are judged one by
one; very long texts are read whole; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from procurelake.llm import arrays
from procurelake.llm.tables import read_documents

# Largest share of word characters inside repeated runs of so many words.
RUN_LIMITS = {2: 0.6, 3: 0.45, 5: 0.3, 10: 0.25}
STRETCH, SHORT_RUN = 5_000, 3  # words in a stretch; longest run that is compared within stretches
LINE_LIMIT = 0.3      # share of word characters inside lines that repeat an earlier one
SYMBOL_LIMIT = 0.05   # symbol characters per word character
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20  # words inside repeated runs of five
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def repeated_words(words: arrays.Words, n: int) -> np.ndarray:
    """Whether each word lies in a run of n words found twice or more in its
    text, or for short runs in its stretch of the text."""
    at, gram = words.grams(n)
    part = words.text[at] + 1
    if n <= SHORT_RUN:
        part += (at - words.bounds[part - 1]) // STRETCH << 32
    key = gram ^ arrays.mix(part.astype(np.uint64))
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    steps = np.zeros(len(words) + 1, np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, key), len(twice) - 1)
        hit = at[twice[place] == key]
        steps[hit] += 1
        steps[hit + n] -= 1
    return np.cumsum(steps[:-1]) > 0


def measure(texts: arrays.Texts) -> dict[str, np.ndarray]:
    """The measures of each text, and the verdict."""
    words = texts.words()
    points = texts.code_points
    length = points[words.end] - points[words.start]
    chars = arrays.total_by(words.bounds, length)
    scale = np.maximum(chars, 1)
    out = {"n_words": words.counts, "word_chars": chars}
    out["n_symbols"] = arrays.total_by(texts.offsets, _IS_SYMBOL[texts.data])

    start, end = texts.lines()
    held = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end = start[held], end[held]
    owner = texts.text_of(end)
    key = texts.hashes(start, end) ^ arrays.mix(owner.astype(np.uint64) + np.uint64(1))
    again = np.ones(len(key), bool)
    again[np.unique(key, return_index=True)[1]] = False
    out["n_dup_lines"] = np.bincount(owner[again], minlength=len(texts))
    in_words = np.zeros(len(words) + 1, np.int64)
    np.cumsum(length, out=in_words[1:])
    line_chars = in_words[np.searchsorted(words.start, end)] - in_words[np.searchsorted(words.start, start)]
    out["dup_line_share"] = np.bincount(owner[again], line_chars[again], len(texts)) / scale

    passed = (out["dup_line_share"] <= LINE_LIMIT) & (out["n_symbols"] <= SYMBOL_LIMIT * scale)
    for n, limit in RUN_LIMITS.items():
        inside = repeated_words(words, n)
        out[f"dup_{n}gram_share"] = arrays.total_by(words.bounds, length * inside) / scale
        passed &= out[f"dup_{n}gram_share"] <= limit
        if n == 5:
            out["n_repeat_words"] = arrays.total_by(words.bounds, inside)
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
        100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    out["kept"] = passed & ~out["base_failed"]
    return out


COLUMNS = {"n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
           "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean", "dup_line_share": "double",
           **{f"dup_{n}gram_share": "double" for n in RUN_LIMITS}}


def repetition_measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the measures of each row's text; one row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.texts(batch.column(1)):
                found = measure(part)
                ids = batch.column(0).slice(part.first_row, len(part))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(found[c]) for c in COLUMNS)], [key, *COLUMNS])

    kind = dict(docs.dtypes)[key]
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, " + ", ".join(f"{c} {t}" for c, t in COLUMNS.items()))


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and the keep decision of every document."""
    return repetition_measures(read_documents(spark, folder))
