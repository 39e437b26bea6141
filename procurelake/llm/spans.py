"""Spans of a text as columns: where patterns match, and how spans are written.

A span is a struct of ``kind``, ``start`` and ``stop`` (characters from 0, the
stop not included).  Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,stop:int>"
NO_SPANS = f"array<{SPAN}>"


def found(text: Column, pattern: str, needs: str = "") -> Column:
    """All leftmost, non-overlapping matches as structs (start, stop, value);
    the text between matches gives their places.  Null without a match.

    ``needs`` is a cheap pattern that every text with a match contains; it
    spares other texts the full search."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), values.alias("value"))
    empty = F.lit(None).cast("array<struct<start:int,stop:int,value:string>>")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int,value:string>>").alias("out"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        stop = begin + F.coalesce(F.length(pair["value"]), F.lit(0))
        span = F.struct(begin.alias("start"), stop.alias("stop"), pair["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    located = F.aggregate(pairs, start, step, lambda s: F.filter(s["out"], lambda m: m["value"].isNotNull()))
    held = text.rlike(needs) & text.rlike(pattern) if needs else text.rlike(pattern)
    return F.when(held, located).otherwise(empty)


def spans(matches: Column, kind: str) -> Column:
    """Matches as spans of one kind; null gives an empty array."""
    named = F.transform(matches, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))
    return F.coalesce(named, F.array()).cast(NO_SPANS)


def ordered(all_spans: Column, kinds: tuple[str, ...]) -> Column:
    """Distinct spans by start, then by the order of ``kinds``."""
    place = F.array(*(F.lit(k) for k in kinds))
    keyed = F.transform(all_spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["stop"].alias("stop"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(F.array_distinct(keyed)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))).cast(NO_SPANS)


def written_out(all_spans: Column) -> Column:
    """``kind:start:stop`` of each span, joined by commas."""
    return F.array_join(F.transform(all_spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def count_of(all_spans: Column, kind: str) -> Column:
    return F.size(F.filter(all_spans, lambda s: s["kind"] == kind)).cast("bigint")
