"""Shared lake entry points for the table builders: parsed logs, current pages
and their records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.operators import envelopes as E
from procurelake.operators import state as S
from procurelake.sources import logs


def current_pages(log: DataFrame, datasets: tuple[str, ...] | None = None) -> DataFrame:
    """Current successful page per file of a raw attempt log, optionally only
    some datasets (the filter reaches the Parquet scan)."""
    if datasets:
        log = log.filter(F.col("dataset").isin(*datasets))
    return S.current_pages(E.parse_attempts(log))


def page_records(pages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per record of the given pages: dataset, file_name, attempt_id,
    fetched_at, pos, record, plus the page URL.  ``record`` is a variant, or with
    ``fields`` a struct of these."""
    return pages.select(
        "dataset", "file_name", "attempt_id", "fetched_at",
        E.metadata_url("doc").alias("url"),
        F.posexplode(E.records_array("doc", fields)).alias("pos", "record"),
    )
