"""Benchmark passages in training texts, by winnowed fingerprints.

Texts are hashed in short word runs; of every few neighbouring runs only the
smallest hash is kept as a fingerprint.  Two texts that share a window of ten
words keep the same fingerprint inside it, so joining fingerprints finds every
shared window, and comparing the words around each hit confirms it exactly.
Items shorter than a window are looked up whole.

Null and empty texts have no words and no hits; repeated rows each get their
result; of repeated items every id counts; items without an id count but are
not listed; very long texts are read whole;
without items nothing is contaminated; an empty table gives an empty result.
All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.tables import read_documents
from procurelake.operators.joins import bounded_broadcast
from procurelake.sources.logs import read_table

WINDOW = 10  # words that must be shared
RUN = 5      # words in a fingerprint
# Digits, lower-case letters and everything beyond ASCII make words.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_FINGERPRINTS = 100_000  # benchmark rows that may be sent to all executors

HIT = "struct<fingerprint:bigint,width:int,at:int,words:array<bigint>>"


def word_hashes(text: Column) -> Column:
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))
    return F.transform(F.coalesce(found, F.array().cast("array<string>")), lambda w: F.xxhash64(w))


def first_of(values: Column, count: Column) -> Column:
    return F.slice(values, F.lit(1), F.greatest(count, F.lit(0)))


def every_run(words: Column, width: int) -> Column:
    """All runs of ``width`` words, each as its own fingerprint."""
    return F.transform(first_of(words, F.size(words) - width + 1), lambda w, i: F.struct(
        F.xxhash64(F.slice(words, i + 1, width)).alias("fingerprint"), F.lit(width).alias("width"), i.alias("at"),
        F.slice(words, i + 1, width).alias("words"))).cast(f"array<{HIT}>")


def with_fingerprints(rows: DataFrame, window: int, run: int, short: tuple[int, ...] = ()) -> DataFrame:
    """Add ``hits``: for each fingerprint of the array column ``words``, the
    words of all windows it stands for.  ``short`` lists widths below
    ``window`` for which every run of words is its own fingerprint."""
    n, spread = F.size("words"), window - run + 1
    runs = F.transform(first_of(F.col("words"), n - run + 1), lambda w, i: F.xxhash64(
        w, *(F.get(F.col("words"), i + j) for j in range(1, run))))
    rows = rows.withColumn("_runs", runs)
    least = F.transform(first_of(F.col("_runs"), n - window + 1), lambda r, i: F.least(
        r, *(F.get(F.col("_runs"), i + j) for j in range(1, spread))))
    rows = rows.withColumn("_least", least)
    # Neighbouring windows with one smallest run share a fingerprint.
    changes = F.filter(F.transform("_least", lambda m, i: F.when(
        (i == 0) | (m != F.get(F.col("_least"), i - 1)), i)), lambda i: i.isNotNull())
    rows = rows.withColumn("_starts", changes)
    hits = F.transform("_starts", lambda at, k: F.struct(
        F.get(F.col("_least"), at).alias("fingerprint"), F.lit(window).alias("width"), at.alias("at"),
        F.slice("words", at + 1, F.coalesce(F.get(F.col("_starts"), k + 1), n - window + 1) - at + window - 1).alias("words")))
    parts = [hits.cast(f"array<{HIT}>")]
    parts += [every_run(F.col("words"), width) for width in short]
    return rows.withColumn("hits", F.concat(*parts)).drop("_runs", "_least", "_starts")


def windows_of(words: Column, width: Column) -> Column:
    """Hashes of all windows of ``width`` words."""
    return F.transform(first_of(words, F.size(words) - width + 1), lambda w, i: F.xxhash64(F.slice(words, i + 1, width)))


def item_fingerprints(items: DataFrame, window: int, run: int, item: str, text: str) -> tuple[DataFrame, tuple[int, ...]]:
    """(item, fingerprint, width, hashes of its windows), and the widths below
    ``window`` that occur."""
    words = items.select(F.col(item).cast("string").alias("item"), word_hashes(F.col(text)).alias("words"))
    short = tuple(sorted(r.n for r in words.where(F.size("words").between(1, window - 1)).select(
        F.size("words").alias("n")).distinct().collect()))  # fewer than ``window`` rows
    whole = F.array(F.struct(F.xxhash64("words").alias("fingerprint"), F.size("words").alias("width"),
                             F.lit(0).alias("at"), F.col("words"))).cast(f"array<{HIT}>")
    hits = F.when(F.size("words").between(1, window - 1), whole).otherwise(F.col("hits"))
    table = with_fingerprints(words, window, run).select("item", F.inline(hits)).select(
        "item", "fingerprint", "width", windows_of(F.col("words"), F.col("width")).alias("item_windows"))
    return table.distinct(), short


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, run: int = RUN, key: str = "doc_id",
                       text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """For each row: ``n_words``, ``n_hit`` (words inside a shared window) and
    ``items`` (ids, as sorted text, of the items it shares a window with)."""
    table, short = item_fingerprints(items, window, run, item, item_text)
    # Rows that agree in key and text share one result and are told apart again below.
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), word_hashes(F.col(text)).alias("words"))
    summary = F.array(F.struct(F.lit(None).cast("bigint").alias("fingerprint"), F.lit(0).alias("width"),
                               F.size("words").alias("at"), F.lit(None).cast("array<bigint>").alias("words"))).cast(f"array<{HIT}>")
    marks = with_fingerprints(rows, window, run, short).select("key", "content", F.inline(F.concat(summary, "hits")))
    met = marks.join(bounded_broadcast(table, BROADCAST_FINGERPRINTS), ["fingerprint", "width"], "left").where(
        F.col("item_windows").isNotNull() | (F.col("width") == 0))
    own = windows_of(F.col("words"), F.col("width"))
    shared = F.filter(F.transform(own, lambda w, i: F.when(F.array_contains("item_windows", w), F.col("at") + i)),
                      lambda at: at.isNotNull())
    met = met.withColumn("shared", F.when(F.col("width") > 0, shared)).where((F.col("width") == 0) | (F.size("shared") > 0))
    places = F.flatten(F.transform("shared", lambda at: F.sequence(at, at + F.col("width") - 1)))
    found = met.select("key", "content", "item", F.when(F.col("width") == 0, F.col("at")).alias("n"), places.alias("places")).groupBy(
        "key", "content").agg(
        F.max("n").cast("bigint").alias("n_words"), F.count("n").cast("int").alias("copies"),
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("bigint").alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"))
    return found.select(F.col("key").alias(key), "n_words", "n_hit", "items",
                        F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy")).drop("_copy")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items."""
    found = find_contamination(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
