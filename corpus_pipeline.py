"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), works on every row that the stage before
it kept, and returns a DataFrame; ``run`` writes each stage's result to the
shared scratch folder before the next one reads it.  All stages but the last
return the columns they were given.

Rows are told apart by document id and text, so ids may repeat or be null, and
further columns may have any name.  Documents with null or empty text go at the
first stage.  An empty table passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import decontamination, language, near_duplicates, packing, personal_data
from procurelake.llm.tables import read_documents, written
from procurelake.operators.joins import bounded_broadcast
from procurelake.sources.logs import read_table

LEAST_LANGUAGE_SHARE = 0.5  # of a text in its main language
BROADCAST_KEYS = 500_000    # that may be sent to all executors, so that no texts are shuffled


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows as one column beside a narrow key and the text, free of name clashes."""
    return docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["text"].alias("text"),
                       F.struct(docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("content")).alias("key"))


def _without(rows: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """The whole rows whose key is not among those found."""
    keys = written(found.select("key").distinct(), name)
    return rows.select("key", "row").join(bounded_broadcast(keys, BROADCAST_KEYS), "key", "left_anti").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts without a main language."""
    rows = _keyed(docs)
    # Only keys come back from Python, so that no task holds its texts several times.
    found = language.identify_languages(rows, language.train(docs), key="key")
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SHARE)
    return _without(rows, found.where(~known), "texts-without-language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    rows = _keyed(docs)
    groups = near_duplicates.near_duplicate_groups(rows, key="key").groupBy("key", "component_id").agg(F.count("*").alias("met"))
    others = written(groups.where("key != component_id or met > 1"), "repeated-texts")
    alone = rows.select("key", "row").join(bounded_broadcast(others.select("key"), BROADCAST_KEYS), "key", "left_anti")
    # Of repeated rows that are the first of their group, one stays.
    repeated = others.where("key = component_id").select("key")
    once = rows.select("key", "row").join(bounded_broadcast(repeated, BROADCAST_KEYS), "key", "left_semi").dropDuplicates(["key"])
    return alone.union(once).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage of ten words with a benchmark item, or
    that consist for the most part of shorter items."""
    rows, items = _keyed(docs), read_table(spark, folder, "benchmark")
    words = F.size(decontamination.word_hashes(F.col("text")))
    passages = decontamination.find_contamination(rows, items.where(words >= decontamination.WINDOW), key="key").where("n_hit > 0")
    short = items.where(words.between(1, decontamination.WINDOW - 1))
    if not short.isEmpty():
        passages = passages.union(decontamination.find_contamination(rows, short, key="key").where("2 * n_hit > n_words"))
    return _without(rows, passages, "contaminated-texts")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    rows = _keyed(docs)
    found = personal_data.with_personal_data(rows, personal_data.train(docs))
    clean = found.select("row", personal_data.redacted(F.col("text"), F.col("personal_data")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("bigint")}
    return clean.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns the packed pieces."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), f"stage-{name}")
    return STAGES[-1][1](spark, docs, folder)
