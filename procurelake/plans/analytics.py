"""Business analytics over the built tables: reconciliations, portfolios,
price references, expiry watches, supplier views and referential audits.

Each ``*_of`` function takes built tables as DataFrames; the ``(spark,
folder)`` jobs build those tables from the lake first.  Aggregations combine
map-side before shuffling, so a hot key (one purchase with a huge item list,
one very common catalogue code) never gathers its raw rows in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.functions import json_values as J
from procurelake.functions import text as T
from procurelake.operators import envelopes as E
from procurelake.operators.joins import bounded_broadcast
from procurelake.operators.sequence import with_running_total
from procurelake.plans import accounts, agreements, contracts, items, planning, purchases
from procurelake.sources import logs

DEC = "decimal(38,6)"
EXPIRY_AS_OF = dt.date(2026, 3, 31)
EXPIRY_HORIZON_DAYS = 180
QUANTILE_ACCURACY = 10_000
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _zero() -> Column:
    return F.lit(0).cast(DEC)


def exact_total(quantity: str, price: str) -> Column:
    """Sum of products with all their twelve places, rounded once at the end.  Only
    factors of a trillion or more are rounded before."""
    a, b = F.col(quantity), F.col(price)
    product = F.coalesce((a.try_cast("decimal(18,6)") * b.try_cast("decimal(19,6)")).cast("decimal(38,12)"), (a * b).try_cast("decimal(38,12)"))
    return F.sum(product).cast(DEC)


def _exact_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text naming a real date, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


# ---------------------------------------------------------------- built tables from the lake

def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    return purchases.build_purchases(spark, folder)


def _items(spark: SparkSession, folder: str) -> DataFrame:
    return items.build_purchase_items(spark, folder)


# ---------------------------------------------------------------- purchases and items

def purchase_item_reconciliation_of(purchase_table: DataFrame, item_table: DataFrame) -> DataFrame:
    """Per purchase id in either table: item count and awarded total against
    the purchase's own awarded value."""
    per_purchase = (
        item_table.filter(F.col("id_compra").isNotNull() & (F.col("id_compra") != F.lit("")))
        .groupBy("id_compra")
        .agg(F.count("*").alias("items"),
             exact_total("quantidade", "valor_homologado").alias("items_total"))
    )
    heads = purchase_table.select("id_compra", F.col("valor_homologado").alias("purchase_value"), F.lit(True).alias("_in"))
    joined = heads.join(per_purchase, "id_compra", "full")
    total = F.coalesce(F.col("items_total"), _zero())
    return joined.select(
        "id_compra",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        total.alias("items_total"),
        F.col("purchase_value").cast(DEC).alias("purchase_value"),
        (F.col("purchase_value") - total).cast(DEC).alias("difference"),
        F.coalesce("_in", F.lit(False)).alias("in_purchases"),
    )


def purchase_item_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Item counts and awarded totals set against each purchase's awarded value."""
    return purchase_item_reconciliation_of(_purchases(spark, folder), _items(spark, folder))


def purchase_items_enriched_of(purchase_table: DataFrame, item_table: DataFrame) -> DataFrame:
    heads = purchase_table.select("id_compra", "uasg", "sigla_campus", "origem_master")
    return item_table.join(heads, "id_compra", "left").select(
        "id_item", "id_compra", "uasg", "sigla_campus", "origem_master", "quantidade", "valor_homologado",
        (F.col("quantidade") * F.col("valor_homologado")).cast(DEC).alias("valor_total"),
    )


def purchase_items_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase items with their purchase's unit and winning source, and the awarded total."""
    return purchase_items_enriched_of(_purchases(spark, folder), _items(spark, folder))


def unit_purchase_summary_of(purchase_table: DataFrame) -> DataFrame:
    return purchase_table.groupBy("uasg", "sigla_campus", "origem_master").agg(
        F.count("*").alias("purchases"),
        F.coalesce(F.sum("valor_estimado"), _zero()).cast(DEC).alias("valor_estimado"),
        F.coalesce(F.sum("valor_homologado"), _zero()).cast(DEC).alias("valor_homologado"),
    )


def unit_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase count and estimated and awarded totals per unit and master source."""
    return unit_purchase_summary_of(_purchases(spark, folder))


def supplier_awards_of(item_table: DataFrame) -> DataFrame:
    return item_table.filter(F.col("fornecedor_cnpj") != F.lit("")).groupBy("fornecedor_cnpj").agg(
        F.count("*").alias("items"),
        F.count_distinct("id_compra").alias("purchases"),
        F.coalesce(exact_total("quantidade", "valor_homologado"), _zero()).alias("total_homologado"),
    )


def supplier_awards(spark: SparkSession, folder: str) -> DataFrame:
    """Items, purchases and awarded total won by each supplier."""
    return supplier_awards_of(_items(spark, folder))


def supplier_directory_of(item_table: DataFrame, agreement_item_table: DataFrame) -> DataFrame:
    """One row per supplier id: its most frequent normalised name (ties to the
    smallest) and how many pairs each source contributed."""
    pairs = item_table.select("fornecedor_cnpj", "fornecedor_nome", F.lit(1).alias("_i"), F.lit(0).alias("_a")).unionByName(
        agreement_item_table.select("fornecedor_cnpj", "fornecedor_nome", F.lit(0).alias("_i"), F.lit(1).alias("_a")))
    norm = pairs.select(
        T.trim_ws(F.col("fornecedor_cnpj")).alias("fornecedor_cnpj"),
        F.upper(T.collapse_ws(F.col("fornecedor_nome"))).alias("name"), "_i", "_a",
    ).filter(F.col("fornecedor_cnpj").isNotNull() & (F.col("fornecedor_cnpj") != F.lit("")))
    by_name = norm.groupBy("fornecedor_cnpj", "name").agg(
        F.count("*").alias("n"), F.sum("_i").alias("_i"), F.sum("_a").alias("_a"))
    named = F.when(F.col("name").isNotNull() & (F.col("name") != F.lit("")), F.struct((-F.col("n")).alias("n"), F.col("name").alias("s")))
    return by_name.groupBy("fornecedor_cnpj").agg(
        F.min_by("name", named).alias("nome"),
        F.sum("_i").cast("bigint").alias("item_rows"),
        F.sum("_a").cast("bigint").alias("agreement_rows"),
    )


def supplier_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One supplier directory from purchase items and agreement items."""
    return supplier_directory_of(_items(spark, folder), agreements.build_agreement_items(spark, folder))


def purchase_source_overlap_of(fused: DataFrame) -> DataFrame:
    feeds = F.concat_ws(",", *[F.when(F.col(s).isNotNull(), F.lit(s)) for s in purchases.PURCHASE_SOURCES])
    return fused.groupBy(feeds.alias("feeds")).agg(F.count("*").alias("purchases"))


def purchase_source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Number of purchases carried by each combination of feeds."""
    return purchase_source_overlap_of(purchases.fused_purchases_from_logs(logs.read_log(spark, folder, "purchase_log")))


ESTIMATE_FIELD = {"PNCP": "valorTotalEstimado", "LEG_E3": "valorEstimadoTotal", "LEG_E5": "vr_estimado"}
PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?$"


def _plain_number(v: Column) -> Column:
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(J.is_number(v), F.try_variant_get(v, "$", DEC))
        .when(J.is_string(v) & text.rlike(PLAIN_DECIMAL), text.try_cast(DEC))
    )


def purchase_field_conflicts_of(fused: DataFrame) -> DataFrame:
    """Per purchase whose feeds disagree on the estimated value, each feed's value."""
    values = fused.select("id_compra", F.explode(F.array(*[
        F.struct(F.lit(feed).alias("feed"), _plain_number(F.col(feed)[field]).alias("valor"))
        for feed, field in ESTIMATE_FIELD.items()
    ])).alias("v")).select("id_compra", "v.feed", "v.valor").filter(F.col("valor").isNotNull())
    return values.withColumn(
        "_distinct", F.size(F.collect_set("valor").over(Window.partitionBy("id_compra")))
    ).filter(F.col("_distinct") > 1).drop("_distinct")


def purchase_field_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases whose feeds disagree on the estimated value."""
    return purchase_field_conflicts_of(purchases.fused_purchases_from_logs(logs.read_log(spark, folder, "purchase_log")))


# ---------------------------------------------------------------- agreements

def _priced(agreement_item_table: DataFrame) -> DataFrame:
    return agreement_item_table.filter(F.col("material_cod").isNotNull() & F.col("valor_unitario").isNotNull())


def agreement_price_reference_of(agreement_item_table: DataFrame) -> DataFrame:
    """Exact count, min, lower median and max unit price per catalogue code.
    Prices are first counted per (code, price); the running count that locates
    the median is taken over range partitions, so a very common code is
    spread over many tasks instead of sorted in one."""
    counts = _priced(agreement_item_table).groupBy("material_cod", "valor_unitario").agg(F.count("*").alias("c"))
    cum = with_running_total(counts, ["material_cod"], ["valor_unitario"], "c", name="cum")
    target = F.ceil(F.col("key_total") / F.lit(2))
    return cum.groupBy("material_cod").agg(
        F.max("key_total").cast("bigint").alias("n"),
        F.min("valor_unitario").alias("min_price"),
        F.min(F.when(F.col("cum") >= target, F.col("valor_unitario"))).alias("median_price"),
        F.max("valor_unitario").alias("max_price"),
    )


def agreement_price_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Reference unit prices per catalogue item: count, minimum, lower median, maximum."""
    return agreement_price_reference_of(agreements.build_agreement_items(spark, folder))


OUTLIER_FACTOR = 3


def agreement_price_outliers_of(agreement_item_table: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Agreement items whose unit price is more than ``factor`` times their
    catalogue code's lower median, or less than the median divided by
    ``factor`` (codes with at least two priced rows and a positive median).
    The reference is joined back by code: one row per code, so the join is a
    plain shuffle join that AQE can broadcast when small."""
    reference = agreement_price_reference_of(agreement_item_table).filter(
        (F.col("n") >= 2) & (F.col("median_price") > 0)).select("material_cod", "n", "median_price")
    priced = _priced(agreement_item_table).select(
        "id_ata_pncp", "numero_item", "material_cod", "material_nome", "fornecedor_cnpj", "valor_unitario")
    joined = priced.join(reference, "material_cod")
    ratio = (F.col("valor_unitario").cast("double") / F.col("median_price").cast("double"))
    return joined.withColumn("ratio", ratio).filter(
        (F.col("ratio") > F.lit(float(factor))) | (F.col("ratio") < F.lit(1.0 / factor))).select(
        "id_ata_pncp", "numero_item", "material_cod", "material_nome", "fornecedor_cnpj", "valor_unitario",
        "median_price", F.col("n").alias("code_rows"), "ratio")


def agreement_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement items priced far above or below their catalogue code's median."""
    return agreement_price_outliers_of(agreements.build_agreement_items(spark, folder))


def approx_agreement_price_quantiles_of(agreement_item_table: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile per catalogue code from mergeable
    quantile summaries (returned values are actual prices; rank error at most
    n / accuracy); count, min and max exact."""
    q = F.percentile_approx("valor_unitario", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return _priced(agreement_item_table).groupBy("material_cod").agg(
        F.count("*").alias("n"), F.min("valor_unitario").alias("min_price"), q.alias("_q"),
        F.max("valor_unitario").alias("max_price"),
    ).select("material_cod", "n", "min_price", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "max_price")


def approx_agreement_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th-percentile reference prices per catalogue item."""
    return approx_agreement_price_quantiles_of(agreements.build_agreement_items(spark, folder))


def agreement_expiry_watch_of(agreement_table: DataFrame, agreement_item_table: DataFrame,
                              as_of: dt.date = EXPIRY_AS_OF, horizon_days: int = EXPIRY_HORIZON_DAYS) -> DataFrame:
    end = _exact_date(F.col("data_vigencia_fim"))
    start = F.lit(as_of)
    due = agreement_table.withColumn("_end", end).filter(
        (F.col("_end") >= start) & (F.col("_end") <= F.date_add(start, horizon_days)))
    counts = agreement_item_table.filter(F.col("id_ata_pncp").isNotNull()).groupBy(
        F.col("id_ata_pncp").alias("numero_controle_pncp_ata")).agg(F.count("*").alias("items"))
    return due.join(counts, "numero_controle_pncp_ata", "left").select(
        "numero_controle_pncp_ata", "numero_ata", "codigo_uasg", F.col("_end").alias("data_vigencia_fim"),
        F.datediff("_end", start).cast("int").alias("days_left"), "valor_total_ata",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
    )


def agreement_expiry_watch(spark: SparkSession, folder: str, as_of: dt.date = EXPIRY_AS_OF,
                           horizon_days: int = EXPIRY_HORIZON_DAYS) -> DataFrame:
    """Agreements whose validity ends within the horizon, with their item counts."""
    agreement_log = logs.read_log(spark, folder, "agreement_log")
    return agreement_expiry_watch_of(
        agreements.agreements(agreements.agreement_records(agreement_log, agreements.HEADERS)),
        agreements.agreement_items_from_log(agreement_log), as_of, horizon_days)


def _balance_sums() -> list[Column]:
    return [F.sum(c).cast(DEC).alias(c) for c in ("qtd_reservada", "qtd_empenhada", "saldo_empenho")]


def unit_balance_position_of(balance_table: DataFrame, units: DataFrame) -> DataFrame:
    both = F.col("numero_ata").isNotNull() & F.col("numero_item").isNotNull()
    per_unit = balance_table.groupBy("codigo_unidade").agg(
        F.count_distinct("numero_ata").alias("agreements"),
        F.count_distinct(F.when(both, F.struct("numero_ata", "numero_item"))).alias("items"),
        *_balance_sums(),
    )
    dim = bounded_broadcast(units.select(F.col("codigo").alias("codigo_unidade"), F.col("sigla").alias("_sigla")))
    return per_unit.join(dim, "codigo_unidade", "left").select(
        "codigo_unidade", F.coalesce("_sigla", F.lit("")).alias("sigla"), "agreements", "items",
        "qtd_reservada", "qtd_empenhada", "saldo_empenho")


def unit_balance_position(spark: SparkSession, folder: str) -> DataFrame:
    """Reserved, committed and remaining quantities per participating unit."""
    return unit_balance_position_of(agreements.build_agreement_balances(spark, folder), logs.read_units(spark, folder))


MIXED_GROUP = "misto"


def agreement_item_terms_of(agreement_item_table: DataFrame, account_table: DataFrame) -> DataFrame:
    """One row per (numero_ata, numero_item): the unit price when every agreement
    item under that number carries the same non-null price (else null), and the
    expense group of their material classes: the single group when one,
    ``misto`` when several, ``""`` when none is known."""
    pairs = account_table.filter(F.col("grupo") != F.lit("")).select("codigo_pdm", "grupo").distinct()
    priced = agreement_item_table.filter(F.col("numero_ata").isNotNull() & F.col("numero_item").isNotNull())
    joined = priced.select("numero_ata", "numero_item", "codigo_pdm", "valor_unitario").join(
        bounded_broadcast(pairs), "codigo_pdm", "left")
    per_key = joined.groupBy("numero_ata", "numero_item").agg(
        F.count_distinct("grupo").alias("_groups"), F.min("grupo").alias("_group"),
        F.count_distinct("valor_unitario").alias("_prices"), F.count_if(F.col("valor_unitario").isNull()).alias("_nulls"),
        F.min("valor_unitario").alias("_price"))
    group = (F.when(F.col("_groups") == 0, F.lit("")).when(F.col("_groups") == 1, F.col("_group"))
             .otherwise(F.lit(MIXED_GROUP)))
    price = F.when((F.col("_prices") == 1) & (F.col("_nulls") == 0), F.col("_price"))
    return per_key.select("numero_ata", "numero_item", price.alias("valor_unitario"), group.alias("grupo"))


def _value_sum(quantity: str) -> Column:
    """Sum of quantity times unit price, each product rounded to six places."""
    return F.sum((F.col(quantity) * F.col("valor_unitario")).cast(DEC)).cast(DEC)


def unit_spend_by_expense_group_of(balance_table: DataFrame, agreement_item_table: DataFrame,
                                   account_table: DataFrame) -> DataFrame:
    """Reserved and committed value (quantity times unit price) per participating
    unit and expense group.  Balance rows whose item has no single price are
    kept and counted in ``unpriced_rows``; rows with no known group fall under
    ``""``.  Terms are one row per item number, so the balance join cannot
    multiply rows; adaptive execution splits a hot item number."""
    terms = agreement_item_terms_of(agreement_item_table, account_table)
    joined = balance_table.join(terms, ["numero_ata", "numero_item"], "left")
    both = F.col("numero_ata").isNotNull() & F.col("numero_item").isNotNull()
    return joined.withColumn("grupo", F.coalesce("grupo", F.lit(""))).groupBy("codigo_unidade", "grupo").agg(
        F.count("*").alias("balance_rows"),
        F.count_distinct(F.when(both, F.struct("numero_ata", "numero_item"))).alias("items"),
        F.count_if(F.col("valor_unitario").isNull()).alias("unpriced_rows"),
        _value_sum("qtd_reservada").alias("valor_reservado"),
        _value_sum("qtd_empenhada").alias("valor_empenhado"),
    )


def unit_spend_by_expense_group(spark: SparkSession, folder: str) -> DataFrame:
    """Value reserved and committed under price-registration agreements per
    participating unit and expense group (permanente, consumo), for budget
    planning by expense nature."""
    return unit_spend_by_expense_group_of(agreements.build_agreement_balances(spark, folder),
                                          agreements.build_agreement_items(spark, folder),
                                          accounts.build_expense_accounts(spark, folder))


def agreement_item_balance_summary_of(balance_table: DataFrame) -> DataFrame:
    out = balance_table.groupBy("numero_ata", "numero_item").agg(
        F.count_distinct("codigo_unidade").alias("units"), *_balance_sums())
    ratio = F.when(F.col("qtd_reservada") != F.lit(0),
                   F.col("qtd_empenhada").cast("double") / F.col("qtd_reservada").cast("double"))
    return out.withColumn("utilizacao", ratio)


def agreement_item_balance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per agreement item: units, reserved, committed and remaining quantities, share committed."""
    return agreement_item_balance_summary_of(agreements.build_agreement_balances(spark, folder))


def agreement_items_with_accounts_of(agreement_item_table: DataFrame, account_table: DataFrame) -> DataFrame:
    left = agreement_item_table.filter(F.col("codigo_pdm").isNotNull() & (F.col("codigo_pdm") != F.lit(""))).select(
        "id_ata_pncp", "numero_item", "codigo_pdm")
    right = account_table.select("codigo_pdm", "codigo_natureza", "grupo", "status_natureza")
    return left.join(right, "codigo_pdm").select(
        "id_ata_pncp", "numero_item", "codigo_pdm", "codigo_natureza", "grupo", "status_natureza").distinct()


def agreement_items_with_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement items linked to the expense accounts of their material class."""
    return agreement_items_with_accounts_of(agreements.build_agreement_items(spark, folder),
                                            accounts.build_expense_accounts(spark, folder))


def pdm_without_accounts_of(agreement_log: DataFrame, account_log: DataFrame) -> DataFrame:
    """Material classes used in agreement items with no stored expense account:
    never requested (missing), only failed (failed), or empty latest success."""
    codes = planning.expense_account_requests(agreement_log).select("codigo_pdm", "file_name")
    parsed = E.parse_attempts(account_log.filter(F.col("dataset") == F.lit("temp_itens_natureza_despesa")))
    per_file = parsed.groupBy("file_name").agg(
        F.max_by(E.result_count("doc"), F.when(F.col("ok"), F.struct("fetched_at", "attempt_id"))).alias("n_latest_ok"),
        F.count_if("ok").alias("successes"),
    )
    joined = codes.join(per_file, "file_name", "left")
    reason = (
        F.when(F.col("successes").isNull(), F.lit("missing"))
        .when(F.col("successes") == 0, F.lit("failed"))
        .when(F.col("n_latest_ok") == 0, F.lit("empty"))
    )
    return joined.select("codigo_pdm", reason.alias("reason")).filter(F.col("reason").isNotNull())


def pdm_without_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Material classes of agreement items for which no expense account is stored."""
    return pdm_without_accounts_of(logs.read_log(spark, folder, "agreement_log"), logs.read_log(spark, folder, "account_log"))


# ---------------------------------------------------------------- contracts

def contract_children_coverage_of(contract_table: DataFrame, officer_table: DataFrame, item_table: DataFrame) -> DataFrame:
    base = contract_table.filter(F.col("id_contrato").isNotNull()).groupBy("id_contrato").agg(
        F.count_distinct("origem_sigla").alias("units"))
    off = officer_table.groupBy("id_contrato").agg(F.count("*").alias("officer_rows"))
    its = item_table.groupBy("id_contrato").agg(F.count("*").alias("item_rows"))
    out = base.join(off, "id_contrato", "left").join(its, "id_contrato", "left")
    return out.select(
        "id_contrato", "units",
        F.coalesce("officer_rows", F.lit(0)).cast("bigint").alias("officer_rows"),
        F.coalesce("item_rows", F.lit(0)).cast("bigint").alias("item_rows"),
    ).withColumns({"has_officers": F.col("officer_rows") > 0, "has_items": F.col("item_rows") > 0})


def contract_children_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Officer and item rows collected per contract, flagging missing children."""
    log = logs.read_log(spark, folder, "contract_log")
    return contract_children_coverage_of(contracts.contracts_from_log(log), contracts.officers_from_log(log),
                                         contracts.contract_items_from_log(log))


def contract_portfolio_by_unit_of(contract_table: DataFrame, officer_table: DataFrame, item_table: DataFrame) -> DataFrame:
    per_unit = contract_table.groupBy("origem_sigla").agg(
        F.count("*").alias("listings"),
        F.count_distinct("id_contrato").alias("contracts"),
        F.count_distinct(F.when(F.col("fornecedor_nome") != F.lit(""), F.col("fornecedor_nome"))).alias("suppliers"),
    )
    off = officer_table.groupBy("id_contrato").agg(F.count("*").alias("o"))
    its = item_table.groupBy("id_contrato").agg(F.count("*").alias("i"))
    unit_contracts = contract_table.filter(F.col("id_contrato").isNotNull()).select("origem_sigla", "id_contrato").distinct()
    children = unit_contracts.join(off, "id_contrato", "left").join(its, "id_contrato", "left").groupBy("origem_sigla").agg(
        F.coalesce(F.sum("o"), F.lit(0)).alias("officer_rows"), F.coalesce(F.sum("i"), F.lit(0)).alias("item_rows"))
    joined = per_unit.join(children, per_unit["origem_sigla"].eqNullSafe(children["origem_sigla"]), "left")
    return joined.select(
        per_unit["origem_sigla"], "listings", "contracts", "suppliers",
        F.coalesce(children["officer_rows"], F.lit(0)).cast("bigint").alias("officer_rows"),
        F.coalesce(children["item_rows"], F.lit(0)).cast("bigint").alias("item_rows"),
    )


def contract_portfolio_by_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts, suppliers, officer assignments and items per listing unit."""
    log = logs.read_log(spark, folder, "contract_log")
    return contract_portfolio_by_unit_of(contracts.contracts_from_log(log), contracts.officers_from_log(log),
                                         contracts.contract_items_from_log(log))


def contract_expiry_watch_of(contract_table: DataFrame, as_of: dt.date = EXPIRY_AS_OF,
                             horizon_days: int = EXPIRY_HORIZON_DAYS) -> DataFrame:
    start = F.lit(as_of)
    end = _exact_date(F.col("vigencia_fim"))
    return contract_table.withColumn("_end", end).filter(
        (F.col("_end") >= start) & (F.col("_end") <= F.date_add(start, horizon_days))).select(
        "id_contrato", "origem_sigla", "numero", "fornecedor_nome", "prorrogavel",
        F.col("_end").alias("vigencia_fim"), F.datediff("_end", start).cast("int").alias("days_left"))


def contract_expiry_watch(spark: SparkSession, folder: str, as_of: dt.date = EXPIRY_AS_OF,
                          horizon_days: int = EXPIRY_HORIZON_DAYS) -> DataFrame:
    """Contracts whose term ends within the horizon, with supplier and renewal flag."""
    return contract_expiry_watch_of(contracts.build_contracts(spark, folder), as_of, horizon_days)


# ---------------------------------------------------------------- referential audit

def orphan_links_of(tables: dict[str, DataFrame]) -> DataFrame:
    """References between built tables that point to no row of the referenced
    table.  Each link is an anti join on the referencing values (rows with a
    null or empty part are not checked), counted per unresolved key."""
    links = [
        ("item_purchase", "build_purchase_items", ["id_compra"], "build_purchases", ["id_compra"]),
        ("agreement_item_header", "build_agreement_items", ["id_ata_pncp"], "build_agreements", ["numero_controle_pncp_ata"]),
        ("balance_item", "build_agreement_balances", ["numero_ata", "numero_item"], "build_agreement_items", ["numero_ata", "numero_item"]),
        ("agreement_item_account", "build_agreement_items", ["codigo_pdm"], "build_expense_accounts", ["codigo_pdm"]),
        ("officer_contract", "build_contract_officers", ["id_contrato"], "build_contracts", ["id_contrato"]),
        ("contract_item_contract", "build_contract_items", ["id_contrato"], "build_contracts", ["id_contrato"]),
    ]
    out = None
    for name, src, src_cols, dst, dst_cols in links:
        keys = [f"_k{i}" for i in range(len(src_cols))]
        refs = tables[src].select(*[F.col(c).alias(k) for c, k in zip(src_cols, keys)])
        for k in keys:
            refs = refs.filter(F.col(k).isNotNull() & (F.col(k) != F.lit("")))
        targets = tables[dst].select(*[F.col(c).alias(k) for c, k in zip(dst_cols, keys)]).distinct()
        missing = refs.join(targets, keys, "left_anti").groupBy(*keys).agg(F.count("*").alias("rows"))
        part = missing.select(F.lit(name).alias("link"), F.concat_ws("|", *keys).alias("ref_key"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    """Referential audit of the built business tables."""
    agreement_log = logs.read_log(spark, folder, "agreement_log")
    contract_log = logs.read_log(spark, folder, "contract_log")
    tables = {
        "build_purchases": _purchases(spark, folder),
        "build_purchase_items": _items(spark, folder),
        "build_agreements": agreements.agreements(agreements.agreement_records(agreement_log, agreements.HEADERS)),
        "build_agreement_items": agreements.agreement_items_from_log(agreement_log),
        "build_agreement_balances": agreements.balances_from_log(agreement_log),
        "build_expense_accounts": accounts.accounts_from_log(logs.read_log(spark, folder, "account_log")),
        "build_contracts": contracts.contracts_from_log(contract_log),
        "build_contract_officers": contracts.officers_from_log(contract_log),
        "build_contract_items": contracts.contract_items_from_log(contract_log),
    }
    return orphan_links_of(tables)

