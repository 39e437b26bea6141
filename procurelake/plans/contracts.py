"""Contracts (``banco_contratos``), their officers
(``banco_contratos_responsaveis``) and items (``banco_contratos_itens``).

All three come from one lake folder, routed by file-name prefix: contract
lists per unit (``contratos_uasg_``), officers (``responsaveis_``) and items
(``itens_``) per contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions import json_values as J
from procurelake.functions import text as T
from procurelake.plans import lake
from procurelake.sources import logs

CONTRACTS_DATASET = "temp_contratos"
CONTRACT_LIST_PREFIX = "contratos_uasg_"
OFFICERS_PREFIX = "responsaveis_"
ITEMS_PREFIX = "itens_"
CONTRACTS_API = "https://contratos.compras.example"

# Every record field any output column reads.
RECORD_FIELDS = [
    "numero_contrato", "id", "origem_sigla", "tipo", "modalidade", "processo", "numero", "unidade_compra",
    "codigo_modalidade", "licitacao_numero", "prorrogavel", "valor_parcela", "vigencia_inicio", "vigencia_fim",
    "id_contrato_origem", "usuario", "funcao_id", "portaria", "data_inicio", "data_fim", "situacao", "tipo_id",
    "catmatseritem_id", "descricao_complementar", "quantidade", "valorunitario", "valortotal", "numero_item_compra",
    "fornecedor",
]
CONTRACT_COLUMNS = [
    "id_contrato", "origem_sigla", "tipo", "modalidade", "processo", "numero", "unidade_compra",
    "codigo_modalidade", "licitacao_numero", "fornecedor_nome", "link_responsaveis", "prorrogavel",
    "valor_parcela", "vigencia_inicio", "vigencia_fim",
]
OFFICER_COLUMNS = ["id_responsavel", "id_contrato", "usuario", "funcao_id", "portaria", "data_inicio", "data_fim", "situacao"]
CONTRACT_ITEM_COLUMNS = [
    "id_contrato", "item_id", "tipo_material", "descricao", "descricao_detalhada", "quantidade", "valor_unitario",
    "valor_total", "numero_item_compra",
]


def _txt(name: str) -> Column:
    return J.as_text(F.col(f"record.{name}"))


def routed_records(contract_log: DataFrame, prefix: str) -> DataFrame:
    """Records of current successful contract pages whose file name starts with ``prefix``."""
    pages = lake.current_pages(
        contract_log.filter(F.col("file_name").startswith(prefix)), (CONTRACTS_DATASET,)
    )
    return lake.page_records(pages, RECORD_FIELDS)


def contracts(records: DataFrame, api_base: str = CONTRACTS_API) -> DataFrame:
    """Distinct contracts; one listed under two units stays twice."""
    numero_contrato = F.col("record.numero_contrato")
    id_text = _txt("id")
    return records.select(
        id_text.alias("id_contrato"),
        _txt("origem_sigla").alias("origem_sigla"),
        _txt("tipo").alias("tipo"),
        _txt("modalidade").alias("modalidade"),
        _txt("processo").alias("processo"),
        F.when(J.truthy(numero_contrato), J.as_text(numero_contrato)).otherwise(_txt("numero")).alias("numero"),
        _txt("unidade_compra").alias("unidade_compra"),
        _txt("codigo_modalidade").alias("codigo_modalidade"),
        _txt("licitacao_numero").alias("licitacao_numero"),
        F.coalesce(J.as_text(J.field("record.fornecedor", "nome")), F.lit("")).alias("fornecedor_nome"),
        F.concat(F.lit(f"{api_base}/api/contrato/"), id_text, F.lit("/responsaveis")).alias("link_responsaveis"),
        _txt("prorrogavel").alias("prorrogavel"),
        _txt("valor_parcela").alias("valor_parcela"),
        _txt("vigencia_inicio").alias("vigencia_inicio"),
        _txt("vigencia_fim").alias("vigencia_fim"),
    ).distinct()


def officers(records: DataFrame) -> DataFrame:
    """Distinct officer assignments with the person name from the masked user field."""
    return records.select(
        _txt("id").alias("id_responsavel"),
        _txt("id_contrato_origem").alias("id_contrato"),
        T.person_name(F.col("record.usuario")).alias("usuario"),
        _txt("funcao_id").alias("funcao_id"),
        _txt("portaria").alias("portaria"),
        _txt("data_inicio").alias("data_inicio"),
        _txt("data_fim").alias("data_fim"),
        _txt("situacao").alias("situacao"),
    ).distinct()


def _sentence(v: Column) -> Column:
    return F.when(J.truthy(v), T.sentence_case(T.trim_ws(J.as_text(v)))).otherwise(F.lit(""))


def contract_items(records: DataFrame) -> DataFrame:
    """Distinct contract items with sentence-cased descriptions."""
    return records.select(
        _txt("id_contrato_origem").alias("id_contrato"),
        _txt("id").alias("item_id"),
        _txt("tipo_id").alias("tipo_material"),
        _sentence(F.col("record.catmatseritem_id")).alias("descricao"),
        _sentence(F.col("record.descricao_complementar")).alias("descricao_detalhada"),
        _txt("quantidade").alias("quantidade"),
        _txt("valorunitario").alias("valor_unitario"),
        _txt("valortotal").alias("valor_total"),
        _txt("numero_item_compra").alias("numero_item_compra"),
    ).distinct()


def contracts_from_log(contract_log: DataFrame) -> DataFrame:
    return contracts(routed_records(contract_log, CONTRACT_LIST_PREFIX))


def officers_from_log(contract_log: DataFrame) -> DataFrame:
    return officers(routed_records(contract_log, OFFICERS_PREFIX))


def contract_items_from_log(contract_log: DataFrame) -> DataFrame:
    return contract_items(routed_records(contract_log, ITEMS_PREFIX))


# ---------------------------------------------------------------- jobs

def build_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct contracts from the per-unit contract lists."""
    return contracts_from_log(logs.read_log(spark, folder, "contract_log"))


def build_contract_officers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct officer assignments of contracts."""
    return officers_from_log(logs.read_log(spark, folder, "contract_log"))


def build_contract_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct contract items with sentence-cased descriptions."""
    return contract_items_from_log(logs.read_log(spark, folder, "contract_log"))
