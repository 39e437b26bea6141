"""Readers for the lake's append-only attempt logs and its dimension tables.

Every stored API response page ("envelope") is one row of an attempt log:
``attempt_id, dataset, file_name, fetched_at, content``.  Five logs split the
lake by feed family.  Paths are always arguments; nothing here names a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_TABLES = ("purchase_log", "item_log", "agreement_log", "contract_log", "account_log")
LOG_COLUMNS = ("attempt_id", "dataset", "file_name", "fetched_at", "content")
LOG_SCHEMA = "attempt_id bigint, dataset string, file_name string, fetched_at timestamp_ntz, content string"

# Lake folders (datasets) and the log that holds them.
DATASETS = {
    "purchase_log": ("temp_compras_legado", "temp_compras_14133"),
    "item_log": ("temp_itens_legado_id", "temp_itens_14133_id"),
    "agreement_log": ("temp_atas_arp", "temp_atas_itens_id", "temp_atas_saldos_id", "temp_atas_unidades_id"),
    "contract_log": ("temp_contratos",),
    "account_log": ("temp_itens_natureza_despesa",),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One attempt log with its five columns."""
    if name not in LOG_TABLES:
        raise ValueError(f"unknown attempt log {name!r}")
    return read_table(spark, folder, name).select(*LOG_COLUMNS)


def read_logs(spark: SparkSession, folder: str, names: tuple[str, ...] = LOG_TABLES) -> DataFrame:
    """Several attempt logs as one DataFrame (bag union; datasets never overlap)."""
    frames = [read_log(spark, folder, n) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_units(spark: SparkSession, folder: str) -> DataFrame:
    """Purchasing units: ``codigo`` (6-digit text), ``sigla``, ``nome``."""
    return read_table(spark, folder, "purchasing_units").select(
        F.col("codigo").cast("string").alias("codigo"), "sigla", "nome"
    )


def read_modality_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Modality code table: ``codigo`` int, ``nome``."""
    return read_table(spark, folder, "modality_codes").select("codigo", "nome")
