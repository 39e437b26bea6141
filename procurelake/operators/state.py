"""Last-good state of the lake.

The lake is an append-only attempt log.  A file key ``(dataset, file_name)``
"currently holds" its latest successful attempt (by ``fetched_at``, then
``attempt_id``); a file never fetched successfully holds its latest failure,
except in ``temp_contratos`` whose writer never overwrites with a failure, so
there the earliest failure stays.

Selection is one ``groupBy(dataset, file_name)`` with ``max_by`` over a ranking
struct.  ``max_by`` aggregates partially on the map side, so a file with a
huge number of retries collapses to one row per task before the shuffle;
re-delivered copies of an attempt (same ``attempt_id``) give the same winner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions import timestamps as TS

NEVER_OVERWRITE_WITH_FAILURE = ("temp_contratos",)
FILE_KEY = ["dataset", "file_name"]


def rank(ok: Column) -> Column:
    """Ordering for the current attempt: successes above failures, later above
    earlier; for datasets that keep the first failure, earlier failures rank higher."""
    keep_first = F.col("dataset").isin(*NEVER_OVERWRITE_WITH_FAILURE) & ~ok
    micros = TS.epoch_micros(F.col("fetched_at"))
    return F.struct(
        ok.alias("ok"),
        F.when(keep_first, -micros).otherwise(micros).alias("t"),
        F.when(keep_first, -F.col("attempt_id")).otherwise(F.col("attempt_id")).alias("id"),
    )


def current_attempts(parsed: DataFrame, payload: list[str] | None = None, count_attempts: bool = False) -> DataFrame:
    """One row per file key with its current attempt: ``attempt_id``,
    ``fetched_at``, ``status``, ``ok`` and the ``payload`` columns of that attempt.

    ``parsed`` is an attempt log passed through ``parse_attempts``.  With
    ``count_attempts`` an ``attempts`` column counts distinct attempt ids.
    """
    payload = payload or []
    carried = ["attempt_id", "fetched_at", "status", "ok", *payload]
    aggs = [F.max_by(F.struct(*carried), rank(F.col("ok"))).alias("cur")]
    if count_attempts:
        aggs.append(F.count_distinct("attempt_id").alias("attempts"))
    out = parsed.groupBy(*FILE_KEY).agg(*aggs)
    cols = [*FILE_KEY, *[F.col(f"cur.{c}").alias(c) for c in carried]]
    if count_attempts:
        cols.append("attempts")
    return out.select(*cols)


def current_pages(parsed: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """The current *successful* page of every file that has one: ``dataset``,
    ``file_name``, ``attempt_id``, ``fetched_at`` and the payload (by default
    the parsed document ``doc``).  Failures are dropped before the shuffle."""
    payload = payload or ["doc"]
    carried = ["attempt_id", "fetched_at", *payload]
    best = (
        parsed.filter(F.col("ok"))
        .groupBy(*FILE_KEY)
        .agg(F.max_by(F.struct(*carried), F.struct("fetched_at", "attempt_id")).alias("cur"))
    )
    return best.select(*FILE_KEY, *[F.col(f"cur.{c}").alias(c) for c in carried])


def distinct_attempts(df: DataFrame) -> DataFrame:
    """Drop re-delivered copies of an attempt.  Copies share ``attempt_id`` and
    are identical, so any one stands for all; project narrow columns first so
    the shuffle does not carry content."""
    return df.dropDuplicates(["attempt_id"])
