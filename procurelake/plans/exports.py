"""The nine business tables as BI files.

Each job builds one table, writes it as a ``;``-separated UTF-8 CSV with header
and byte-order mark into ``out_folder`` (by default a new folder under the
session's shared checkpoint folder), and returns the rows it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from procurelake.plans import accounts, agreements, contracts, items, purchases
from procurelake.sources import files


def export(build: Callable[[SparkSession, str], DataFrame], spark: SparkSession, folder: str,
           out_folder: str | None, table: str) -> DataFrame:
    """Build once, keep the rows as Parquet, and write ``<table>.csv`` from them."""
    staging = files.scratch_folder(spark, build.__name__)
    build(spark, folder).write.parquet(staging)
    rows = spark.read.parquet(staging)
    files.write_bi_csv(rows, files.join(out_folder or files.scratch_folder(spark, "bi-files"), f"{table}.csv"))
    return rows


def export_purchases(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """One golden purchase per id."""
    return export(purchases.build_purchases, spark, folder, out_folder, "banco_compras")


def export_purchase_items(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """One golden item per purchase item."""
    return export(items.build_purchase_items, spark, folder, out_folder, "banco_compras_itens")


def export_agreements(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Price agreements."""
    return export(agreements.build_agreements, spark, folder, out_folder, "banco_atas")


def export_agreement_items(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Items of price agreements."""
    return export(agreements.build_agreement_items, spark, folder, out_folder, "banco_atas_itens")


def export_agreement_balances(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Balances and participating units of agreement items."""
    return export(agreements.build_agreement_balances, spark, folder, out_folder, "banco_atas_saldos_unidadesParticipantes")


def export_expense_accounts(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Expense accounts by material class."""
    return export(accounts.build_expense_accounts, spark, folder, out_folder, "banco_naturezas_despesa")


def export_contracts(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Contracts."""
    return export(contracts.build_contracts, spark, folder, out_folder, "banco_contratos")


def export_contract_officers(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Officers responsible for contracts."""
    return export(contracts.build_contract_officers, spark, folder, out_folder, "banco_contratos_responsaveis")


def export_contract_items(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Items of contracts."""
    return export(contracts.build_contract_items, spark, folder, out_folder, "banco_contratos_itens")
