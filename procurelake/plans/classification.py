"""Material classes for purchased items, taken from the agreement items with the
most similar description, so that purchases can be budgeted by expense account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions import text as T
from procurelake.operators.similarity import most_similar_sets, word_set
from procurelake.plans import agreements, items
from procurelake.sources import logs

LEAST_SIMILARITY = 60  # percent of the words of both descriptions


def classify_items(item_table: DataFrame, agreement_items: DataFrame, percent: int = LEAST_SIMILARITY) -> DataFrame:
    """``codigo_pdm`` and ``similaridade`` of every item that is not a service.  Among
    equally similar examples the class with the most rows wins, then the smallest
    number.  Both are NULL if nothing is similar enough."""
    code = T.trim_ws(F.col("codigo_pdm"))
    examples = agreement_items.filter(code.rlike("^[0-9]*[1-9][0-9]*$")).groupBy(
        word_set(F.col("material_nome")).alias("nearest"), F.ltrim(code, F.lit("0")).alias("codigo_pdm")).agg(F.count("*").alias("n"))
    wanted = item_table.filter("tipo_de_item != 'Serviço'").select("id_item", word_set(F.col("descricao")).alias("words"))
    votes = most_similar_sets(wanted, examples.select(F.col("nearest").alias("words")), percent).join(examples, "nearest").groupBy(
        "words", "similarity", "codigo_pdm").agg(F.sum("n").alias("n"))
    chosen = votes.groupBy("words", "similarity").agg(
        F.min(F.struct(-F.col("n"), F.length("codigo_pdm"), "codigo_pdm")).alias("first"))
    return wanted.join(chosen, "words", "left").select("id_item", "first.codigo_pdm", F.col("similarity").alias("similaridade"))


def classify_purchase_items(spark: SparkSession, folder: str) -> DataFrame:
    """Material class of every purchased item, by its most similar agreement item."""
    return classify_items(items.items_from_log(logs.read_log(spark, folder, "item_log")),
                          agreements.agreement_items_from_log(logs.read_log(spark, folder, "agreement_log")))
