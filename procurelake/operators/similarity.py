"""Nearest neighbours among sets of words, exactly and without comparing all pairs.

Words are ordered from rare to common.  Two sets that overlap in at least a given
share of their union have one of their first few words in common, so only sets that
meet on such a word are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def word_set(text: Column) -> Column:
    """The distinct runs of letters and digits of a text, in lower case and sorted."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    return F.array_sort(F.array_distinct(F.coalesce(words, F.array().cast("array<string>"))))


def _by_first_words(sets: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """(word, words) for the words that a similar set must share one of."""
    ordered = sets.select("words", F.explode("words").alias("word")).join(counts, "word").groupBy("words").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ordered"))
    needed = F.ceil(F.size("words") * F.lit(percent) / 100)
    return ordered.select("words", F.explode(F.slice("ordered", F.lit(1), (F.size("words") - needed + 1).cast("int"))).alias("first")).select(
        F.col("first.word").alias("word"), "words")


def most_similar_sets(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """(words, nearest, similarity): for each distinct set ``words`` of ``left`` all
    sets of ``right`` at the highest similarity (shared words by all words), if that
    is at least ``percent`` hundredths."""
    left, right = (side.select("words").filter(F.size("words") > 0).distinct() for side in (left, right))
    counts = left.union(right).select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    size, other = F.size("words"), F.size("nearest")
    shared = F.size(F.array_intersect("words", "nearest"))
    pairs = _by_first_words(left, counts, percent).join(
        _by_first_words(right, counts, percent).withColumnRenamed("words", "nearest"), "word").filter(
        (100 * size >= percent * other) & (100 * other >= percent * size)).select("words", "nearest", shared.alias("shared")).filter(
        100 * F.col("shared") >= percent * (size + other - F.col("shared"))).distinct()
    scored = pairs.select("words", "nearest", (F.col("shared") / (size + other - F.col("shared"))).alias("similarity"))
    best = F.rank().over(Window.partitionBy("words").orderBy(F.desc("similarity")))
    return scored.withColumn("_place", best).filter("_place = 1").drop("_place")
