"""History of the lake across successive fetches: record-level change capture
per page and state transitions of PNCP purchases.

Records are compared by their parsed JSON value: the variant encoding sorts
object keys and normalises number spelling, so its compact JSON is a
canonical form, of which only a digest is kept.  Multiset differences are
computed by adding up records per (fetch, digest), those of the previous fetch
as negative counts, never by gathering a page's records into one list or by
joining their texts.  The previous fetch of a page (or
observation of a purchase) comes from a range-partitioned lag, so a page
fetched very many times does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions import json_values as J
from procurelake.operators import envelopes as E
from procurelake.operators.sequence import with_previous
from procurelake.sources import logs

PNCP_PURCHASES = "temp_compras_14133"
# Numbers written with an exponent keep another JSON form; pages that may hold one are told by this.
EXPONENT = "[0-9][eE][-+]?[0-9]"


def successful_attempt_records(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(successful attempts, their records).  Attempts are distinct by id with
    ``dataset, file_name, fetched_at``; records are ``attempt_id, pos, record``
    (variant) and whether the page may hold numbers with exponents."""
    # Looked for once per page, before its records are listed.
    parsed = E.parse_attempts(log).filter(F.col("ok")).withColumn("exponents", F.col("content").rlike(EXPONENT))
    attempts = parsed.select("attempt_id", "dataset", "file_name", "fetched_at").dropDuplicates(["attempt_id"])
    records = parsed.select(
        "attempt_id", "dataset", "file_name", "fetched_at",
        "exponents", F.posexplode(E.records_array("doc")).alias("pos", "record"),
    )
    return attempts, records


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def record_changes_of(log: DataFrame) -> DataFrame:
    """For each successful fetch after the first of a page: records added and
    removed (as multisets) since the previous successful fetch."""
    attempts, records = successful_attempt_records(log)
    pairs = with_previous(attempts, ["dataset", "file_name"], ["fetched_at", "attempt_id"], ["attempt_id"]).filter(
        "has_prev").select("dataset", "file_name", "attempt_id", F.col("prev_attempt_id").alias("previous_attempt_id"))
    text = F.to_json("record")
    digests = (
        # The text itself goes only where its numbers are still to be rewritten.
        records.select("attempt_id", "pos", F.when(~F.col("exponents"), _digest(text)).alias("digest"),
                       F.when(F.col("exponents"), text).alias("text"))
        .dropDuplicates(["attempt_id", "pos"])
        # After the shuffle, so that parsing stays in generated code.
        .select("attempt_id", F.coalesce("digest", _digest(J.plain_numbers(F.col("text")))).alias("digest"))
    )
    # A fetch counts for itself, and against the next fetch of its page.
    sides = pairs.select(F.col("attempt_id").alias("compared"), "attempt_id", F.lit(1).alias("n")).unionByName(
        pairs.select(F.col("attempt_id").alias("compared"), F.col("previous_attempt_id").alias("attempt_id"), F.lit(-1).alias("n")))
    # Merged: taken for small, the digests would be sent to every task through the driver.
    diff = digests.hint("merge").join(sides, "attempt_id").groupBy("compared", "digest").agg(F.sum("n").alias("n")).groupBy(
        F.col("compared").alias("attempt_id")).agg(
        F.sum(F.greatest("n", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"))
    return pairs.join(diff, "attempt_id").filter((F.col("added") + F.col("removed")) > 0).select(
        "dataset", "file_name", "attempt_id", "previous_attempt_id", "added", "removed")


def record_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change capture between successive successful fetches of the same page."""
    return record_changes_of(logs.read_logs(spark, folder))


def pncp_status_transitions_of(purchase_log: DataFrame) -> DataFrame:
    """Counts of consecutive situation-state changes of PNCP purchases across
    all successful fetches, per (from_state, to_state); NULL is a state."""
    _, records = successful_attempt_records(purchase_log.filter(F.col("dataset") == F.lit(PNCP_PURCHASES)))
    rid = J.as_text(J.first_truthy(J.field("record", "idCompra"), J.field("record", "id_compra")))
    obs = records.select(
        rid.alias("id"), "fetched_at", "attempt_id", "file_name", "pos",
        J.whole_number(J.field("record", "situacaoCompraIdPncp")).alias("state"),
    ).filter(F.col("id").isNotNull()).dropDuplicates(["attempt_id", "pos"])
    ordered = with_previous(obs, ["id"], ["fetched_at", "attempt_id", "file_name", "pos"], ["state"])
    steps = ordered.select("id", F.col("prev_state").alias("from_state"), F.col("state").alias("to_state"), "has_prev").filter(
        F.col("has_prev") & ~F.col("from_state").eqNullSafe(F.col("to_state")))
    return steps.groupBy("from_state", "to_state").agg(
        F.count("*").alias("transitions"), F.count_distinct("id").alias("purchases"))


def pncp_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How PNCP purchases move between situation states across successive fetches."""
    return pncp_status_transitions_of(logs.read_log(spark, folder, "purchase_log"))
