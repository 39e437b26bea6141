"""Periods of time: merging, and looking up days in them without comparing all pairs.

A day lookup works on blocks of 1, 2, 4, ... days.  Every period is a few dozen such
blocks at most, and every day lies in one block of each size, so the days that a
period holds are found by an equal key.  What is looked up can be reduced per block
first, however many periods share a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZES = 23            # powers of two that span the years 1 to 9999
FIRST_DAY = 1 << 20         # added to day numbers, so that none is negative


def _day_number(day: Column) -> Column:
    return (F.unix_date(day) + FIRST_DAY).cast("bigint")


def _block(size: Column | int, place: Column) -> Column:
    return F.struct(F.lit(size).cast("int").alias("size"), place.cast("bigint").alias("place"))


def blocks_of_period(first: Column, last: Column) -> Column:
    """The fewest blocks that make up the days from ``first`` to ``last``; none for
    an empty or unknown period."""
    start, stop = _day_number(first), _day_number(last) + 1
    blocks = []
    for size in range(BLOCK_SIZES):
        low, high = -F.floor(-start / (1 << size)), F.floor(stop / (1 << size))
        blocks += [F.when((low < high) & (low % 2 == 1), _block(size, low)),
                   F.when((low < high) & (high % 2 == 1), _block(size, high - 1))]
    return F.array_compact(F.array(*blocks))


def blocks_with_day(day: Column) -> Column:
    """The block of each size that a day lies in."""
    return F.array(*(_block(size, F.floor(_day_number(day) / (1 << size))) for size in range(BLOCK_SIZES)))


def merge_periods(periods: DataFrame, key: list[str], values: list[str], start: str = "valid_from", end: str = "valid_to") -> DataFrame:
    """Join periods of a key that follow each other without a gap and have equal
    values (NULL equal to NULL).  Periods are [start, end), do not overlap within a
    key, and stay open where ``end`` is NULL."""
    order = Window.partitionBy(*key).orderBy(start)
    same = F.lag(end).over(order).eqNullSafe(F.col(start))
    for value in values:
        same = same & F.lag(value).over(order).eqNullSafe(F.col(value))
    numbered = periods.withColumn("_begins", F.when(same, 0).otherwise(1)).withColumn("_period", F.sum("_begins").over(order))
    return numbered.groupBy(*key, "_period").agg(
        F.min(start).alias(start), F.max_by(end, start).alias(end), *(F.min_by(v, start).alias(v) for v in values)).drop("_period")
