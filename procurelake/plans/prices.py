"""Purchase items set against the registered agreements in force on their day.

For every catalogue code and block of days only the two cheapest offers from
different purchases are kept: an item may not be compared with offers of its own
purchase, so one of the two always serves.  Codes that very many items and offers
share cost no more per row than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.functions import json_values as J
from procurelake.operators import periods
from procurelake.plans import agreements, items, purchases
from procurelake.sources import logs

CATALOGUE = ["codigo", "tipo"]


def real_date(text: Column) -> Column:
    """``yyyy-MM-dd`` as a date; NULL for anything else."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def publication_day(text: Column) -> Column:
    """The date in the first ten characters, written yyyy-MM-dd or dd/MM/yyyy."""
    day = F.substring(text, 1, 10)
    return F.coalesce(real_date(day), real_date(F.regexp_replace(day, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1")))


def bought_items(item_log: DataFrame, purchase_log: DataFrame) -> DataFrame:
    """Items with a price, a quantity, a catalogue code and a day of publication."""
    material, service = (F.col("LEG_E2")[c] for c in ("codigoItemMaterial", "codigoItemServico"))
    table = items.golden_items(items.fused_items_from_log(item_log), {
        "codigo": J.as_text(J.first_truthy(material, service)),
        "tipo": F.when(J.truthy(material), F.lit("Material")).otherwise(F.lit("Serviço"))})
    days = purchases.resolve_purchases(purchases.fused_purchases_from_logs(purchase_log)).select(
        "id_compra", publication_day(purchases.descriptive_columns()["data_publicacao"]).alias("day")).filter("day is not null")
    return table.filter("quantidade > 0 and valor_homologado > 0 and codigo is not null").join(days, "id_compra").select(
        "id_item", "id_compra", *CATALOGUE, "day", "quantidade", "valor_homologado")


def two_cheapest(offers: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` the best ``offer`` of each of the two purchases (``owner``) that offer best."""
    each = offers.groupBy(*keys, "owner").agg(F.min("offer").alias("offer"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("offer", "owner"))
    return each.withColumn("_place", place).filter("_place <= 2").drop("_place")


def missed_agreement_prices_of(bought: DataFrame, agreement_items: DataFrame) -> DataFrame:
    """Items dearer than the cheapest offer in force for the same catalogue item
    outside their own purchase.  Of equally cheap offers the first agreement is named."""
    first, last = (real_date(F.col(f"data_vigencia_{c}")) for c in ("inicio", "fim"))
    offers = agreement_items.filter("valor_unitario > 0").select(
        F.col("material_cod").alias("codigo"), F.col("tipo_de_item").alias("tipo"), F.coalesce("id_compra", F.lit("")).alias("owner"),
        F.struct("valor_unitario", F.col("id_ata_pncp").isNull().alias("unnamed"), "id_ata_pncp").alias("offer"),
        F.explode(periods.blocks_of_period(first, last)).alias("block"))
    days = bought.select(*CATALOGUE, "day").distinct().withColumn("block", F.explode(periods.blocks_with_day(F.col("day"))))
    by_day = two_cheapest(days.join(two_cheapest(offers, [*CATALOGUE, "block"]), [*CATALOGUE, "block"]), [*CATALOGUE, "day"])
    lowest = bought.join(by_day, [*CATALOGUE, "day"]).filter("owner != id_compra").groupBy(
        "id_item", "id_compra", "codigo", "day", "quantidade", "valor_homologado").agg(F.min("offer").alias("offer"))
    price = F.col("offer.valor_unitario")
    return lowest.filter(price < F.col("valor_homologado")).select(
        "id_item", "id_compra", "codigo", "day", "valor_homologado", price.alias("menor_preco"), "offer.id_ata_pncp",
        ((F.col("valor_homologado") - price) * F.col("quantidade")).cast("decimal(38,6)").alias("economia"))


def missed_agreement_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase items bought dearer than an agreement in force offered them, with the saving missed."""
    return missed_agreement_prices_of(
        bought_items(logs.read_log(spark, folder, "item_log"), logs.read_log(spark, folder, "purchase_log")),
        agreements.agreement_items_from_log(logs.read_log(spark, folder, "agreement_log")))
