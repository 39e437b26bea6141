"""The full history of golden purchases: which values held from when to when.

A page holds from its successful fetch to the next one, and so does every record
in it.  Successive equal records of a purchase are joined first.  At every moment at
which anything about a purchase changes, the best record that holds then (feed
priority, then record order, as in the golden purchases) gives the watched values.
No table is rebuilt per moment: the work grows with the number of changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.functions import timestamps as TS
from procurelake.operators import envelopes as E
from procurelake.operators import fusion as FU
from procurelake.operators.periods import merge_periods
from procurelake.operators.sequence import with_previous
from procurelake.plans import lake, purchases
from procurelake.sources import logs

WATCHED = ["origem_master", "situacao", "valor_estimado", "valor_homologado"]


def page_periods(parsed: DataFrame) -> DataFrame:
    """(attempt_id, valid_from, valid_to) of every successful fetch that its page
    held for a time; ``valid_to`` is NULL for the current one.  Of fetches stamped
    with the same time the one with the highest id counts."""
    fetches = parsed.filter("ok").groupBy("dataset", "file_name", "fetched_at").agg(F.max("attempt_id").alias("attempt_id"))
    later_first = fetches.withColumn("_order", -TS.epoch_micros(F.col("fetched_at")))
    return with_previous(later_first, ["dataset", "file_name"], ["_order"], ["fetched_at"]).select(
        "attempt_id", F.col("fetched_at").alias("valid_from"), F.col("prev_fetched_at").alias("valid_to"))


def feed_priority(feed: Column) -> Column:
    return F.coalesce(*(F.when(feed == F.lit(s), F.lit(i)) for i, s in enumerate(purchases.PURCHASE_SOURCES)))


def watched_records(parsed: DataFrame) -> DataFrame:
    """Per fetch and purchase its last record: the watched values it would give as
    the master, and ``place``, greater for a record that goes before others."""
    priority = feed_priority(F.col("origem_master"))
    records = lake.page_records(parsed.filter("ok")).select(
        "attempt_id", "dataset", "file_name", "pos", purchases.purchase_key("record").alias("id_compra"),
        purchases.purchase_feed("file_name").alias("origem_master"),
        FU.project_fields("record", purchases.PURCHASE_FIELDS).alias("m"),
    ).filter("id_compra is not null")
    chains = purchases.purchase_chains()
    values = FU.resolve_chains(records, {c: chains[c] for c in ("_situacao", "_vest", "_vhom")}).select(
        "attempt_id", "id_compra", "pos",
        F.struct((-priority).alias("feed"), FU.source_rank("dataset").alias("dataset"), "file_name").alias("place"),
        "origem_master", purchases.descriptive_columns()["situacao"].alias("situacao"),
        purchases.amount("_vest").alias("valor_estimado"), purchases.amount("_vhom").alias("valor_homologado"))
    return values.groupBy("attempt_id", "id_compra").agg(F.max_by(F.struct("place", *WATCHED), "pos").alias("last")).select(
        "attempt_id", "id_compra", "last.*")


def purchase_versions_of(purchase_log: DataFrame) -> DataFrame:
    """One row per purchase and unbroken period with equal watched values."""
    parsed = E.parse_attempts(purchase_log)
    held = merge_periods(watched_records(parsed).join(page_periods(parsed), "attempt_id"), ["id_compra", "place"], WATCHED)

    moments = held.select("id_compra", F.explode(F.array("valid_from", "valid_to")).alias("moment")).filter(
        "moment is not null").distinct()
    moments = moments.withColumn("next", F.lead("moment").over(Window.partitionBy("id_compra").orderBy("moment")))
    holding = (F.col("valid_from") <= F.col("moment")) & (F.col("valid_to").isNull() | (F.col("moment") < F.col("valid_to")))
    best = moments.join(held, "id_compra").filter(holding).groupBy("id_compra", "moment").agg(
        F.max_by(F.struct("next", *WATCHED), "place").alias("best"))
    periods = best.select("id_compra", F.col("moment").alias("valid_from"), F.col("best.next").alias("valid_to"),
                          *(f"best.{c}" for c in WATCHED))
    return merge_periods(periods, ["id_compra"], WATCHED).select("id_compra", "valid_from", "valid_to", *WATCHED)


def purchase_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Situation, values and master feed of every purchase, with the period in which they held."""
    return purchase_versions_of(logs.read_log(spark, folder, "purchase_log"))
