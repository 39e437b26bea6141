"""Builders of tiny attempt logs for tests.  All contents are made up for the
tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "attempt_id bigint, dataset string, file_name string, fetched_at timestamp_ntz, content string"


def envelope(records=None, status="SUCESSO", url="https://api.example/x?pagina=1", when="2026-03-30 10:00:00",
             pages_left=0, respostas=None) -> str:
    """An envelope as the lake stores it (made up for tests)."""
    body = respostas if respostas is not None else {"resultado": records if records is not None else [],
                                                    "paginasRestantes": pages_left}
    return json.dumps({"metadata": {"url_consultada": url, "data_extracao": when, "status": status},
                       "respostas": body})


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (attempt_id, dataset, file_name, fetched_at text, content text)."""
    return spark.createDataFrame([(a, d, f, ts(t), c) for a, d, f, t, c in rows], LOG_SCHEMA)


def write_lake(spark: SparkSession, folder: str, logs: dict[str, list[tuple]], units=None, codes=None) -> str:
    """Write a lake folder with the given logs (others empty) and dimensions."""
    names = ("purchase_log", "item_log", "agreement_log", "contract_log", "account_log")
    for name in names:
        log(spark, logs.get(name, [])).write.parquet(f"{folder}/{name}.parquet")
    units = units if units is not None else [("900000", "RT", "REITORIA"), ("900001", "NA", "CAMPUS NA")]
    spark.createDataFrame(units, "codigo string, sigla string, nome string").write.parquet(
        f"{folder}/purchasing_units.parquet")
    codes = codes if codes is not None else [(1, "CONVITE"), (5, "PREGÃO"), (6, "DISPENSA DE LICITAÇÃO")]
    spark.createDataFrame(codes, "codigo int, nome string").write.parquet(f"{folder}/modality_codes.parquet")
    return folder
