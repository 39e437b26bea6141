"""Price-registration agreements: headers (``banco_atas``), items
(``banco_atas_itens``) and reserved-versus-committed balances per unit
(``banco_atas_saldos_unidadesParticipantes``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions import json_values as J
from procurelake.functions import text as T
from procurelake.operators.joins import bounded_broadcast, full_outer_null_safe
from procurelake.plans import lake
from procurelake.sources import logs

HEADERS = "temp_atas_arp"
ITEMS = "temp_atas_itens_id"
BALANCES = "temp_atas_saldos_id"
PARTICIPANTS = "temp_atas_unidades_id"

# Agreement headers with more rows than this are joined by shuffle, not broadcast.
HEADER_LOOKUP_BROADCAST_ROWS = 1_000_000

AGREEMENT_COLUMNS = [
    "id_compra", "numero_controle_pncp", "numero_controle_pncp_ata", "numero_ata", "codigo_uasg", "nome_uasg",
    "data_assinatura", "data_vigencia_inicio", "data_vigencia_fim", "valor_total_ata", "objeto", "modalidade",
    "linkAtaPNCP", "linkCompraPNCP",
]
AGREEMENT_ITEM_COLUMNS = [
    "id_compra", "id_licitacao_pncp", "id_ata_pncp", "numero_ata", "numero_item", "material_cod", "tipo_de_item",
    "codigo_pdm", "data_assinatura", "data_vigencia_inicio", "data_vigencia_fim", "fornecedor_cnpj",
    "fornecedor_nome", "valor_unitario", "qtd_homologada", "valor_total_item", "material_nome",
]
BALANCE_COLUMNS = [
    "numero_ata", "numero_item", "codigo_unidade", "nome_unidade", "tipo_participacao", "qtd_reservada",
    "saldo_remanejamento", "qtd_empenhada", "saldo_empenho", "data_atualizacao_saldo",
]
# Every record field any output column reads.
RECORD_FIELDS = [
    "idCompra", "numeroControlePncpCompra", "numeroControlePncpAta", "numeroAtaRegistroPreco",
    "codigoUnidadeGerenciadora", "nomeUnidadeGerenciadora", "dataAssinatura", "dataVigenciaInicial",
    "dataVigenciaFinal", "valorTotal", "objeto", "nomeModalidadeCompra", "linkAtaPNCP", "linkCompraPNCP",
    "numeroItem", "codigoItem", "tipoItem", "codigoPdm", "niFornecedor", "nomeRazaoSocialFornecedor", "valorUnitario",
    "quantidadeHomologadaItem", "descricaoItem", "numeroAta", "codigoUnidade", "nomeUnidade", "tipoUnidade",
    "quantidadeRegistrada", "saldoRemanejamentoEmpenho", "unidade", "tipo", "quantidadeEmpenhada", "saldoEmpenho",
    "dataHoraAtualizacao",
]
BALANCE_KEY = ["numero_ata", "numero_item", "codigo_unidade"]
SHARED_BALANCE_COLUMNS = ["nome_unidade", "tipo_participacao", "qtd_reservada"]


def _txt(name: str) -> Column:
    return J.as_text(F.col(f"record.{name}"))


def _num(name: str) -> Column:
    return J.as_decimal(F.col(f"record.{name}"))


def agreement_records(agreement_log: DataFrame, dataset: str) -> DataFrame:
    return lake.page_records(lake.current_pages(agreement_log, (dataset,)), RECORD_FIELDS)


def agreements(headers: DataFrame) -> DataFrame:
    """Distinct cleaned agreement headers from header records."""
    return headers.select(
        _txt("idCompra").alias("id_compra"),
        _txt("numeroControlePncpCompra").alias("numero_controle_pncp"),
        _txt("numeroControlePncpAta").alias("numero_controle_pncp_ata"),
        _txt("numeroAtaRegistroPreco").alias("numero_ata"),
        _txt("codigoUnidadeGerenciadora").alias("codigo_uasg"),
        _txt("nomeUnidadeGerenciadora").alias("nome_uasg"),
        _txt("dataAssinatura").alias("data_assinatura"),
        _txt("dataVigenciaInicial").alias("data_vigencia_inicio"),
        _txt("dataVigenciaFinal").alias("data_vigencia_fim"),
        _num("valorTotal").alias("valor_total_ata"),
        T.clean_value(F.col("record.objeto"), "delimiter").alias("objeto"),
        _txt("nomeModalidadeCompra").alias("modalidade"),
        _txt("linkAtaPNCP").alias("linkAtaPNCP"),
        _txt("linkCompraPNCP").alias("linkCompraPNCP"),
    ).distinct()


def purchase_id_lookup(headers: DataFrame) -> DataFrame:
    """Agreement control number -> purchase id, from headers where both are
    filled; for a number with several ids the last by (file_name, position) wins."""
    ctrl = F.col("record.numeroControlePncpAta")
    pid = F.col("record.idCompra")
    return (
        headers.filter(J.truthy(ctrl) & J.truthy(pid))
        .select(J.as_text(ctrl).alias("_ctrl"), J.as_text(pid).alias("_lookup_id"),
                F.struct("file_name", "pos").alias("_ord"))
        .groupBy("_ctrl").agg(F.max_by("_lookup_id", "_ord").alias("_lookup_id"))
    )


def agreement_items(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct agreement items with purchase ids repaired from the headers."""
    lookup = bounded_broadcast(purchase_id_lookup(headers), HEADER_LOOKUP_BROADCAST_ROWS)
    own = F.col("record.idCompra")
    joined = items.withColumn("_ctrl", _txt("numeroControlePncpAta")).join(lookup, "_ctrl", "left")
    return joined.select(
        F.when(J.truthy(own), J.as_text(own)).otherwise(F.coalesce(F.col("_lookup_id"), J.as_text(own))).alias("id_compra"),
        _txt("numeroControlePncpCompra").alias("id_licitacao_pncp"),
        F.col("_ctrl").alias("id_ata_pncp"),
        _txt("numeroAtaRegistroPreco").alias("numero_ata"),
        _txt("numeroItem").alias("numero_item"),
        _txt("codigoItem").alias("material_cod"),
        _txt("tipoItem").alias("tipo_de_item"),
        _txt("codigoPdm").alias("codigo_pdm"),
        _txt("dataAssinatura").alias("data_assinatura"),
        _txt("dataVigenciaInicial").alias("data_vigencia_inicio"),
        _txt("dataVigenciaFinal").alias("data_vigencia_fim"),
        _txt("niFornecedor").alias("fornecedor_cnpj"),
        T.clean_value(F.col("record.nomeRazaoSocialFornecedor"), "delimiter").alias("fornecedor_nome"),
        _num("valorUnitario").alias("valor_unitario"),
        _num("quantidadeHomologadaItem").alias("qtd_homologada"),
        _num("valorTotal").alias("valor_total_item"),
        T.clean_value(F.col("record.descricaoItem"), "delimiter").alias("material_nome"),
    ).distinct()


def participant_rows(participants: DataFrame) -> DataFrame:
    """Left side of the balance reconciliation: distinct participant rows."""
    return participants.select(
        _txt("numeroAta").alias("numero_ata"),
        _txt("numeroItem").alias("numero_item"),
        T.trim_ws(_txt("codigoUnidade")).alias("codigo_unidade"),
        _txt("nomeUnidade").alias("nome_unidade"),
        _txt("tipoUnidade").alias("tipo_participacao"),
        _num("quantidadeRegistrada").alias("qtd_reservada"),
        _num("saldoRemanejamentoEmpenho").alias("saldo_remanejamento"),
    ).distinct()


def balance_rows(balances: DataFrame) -> DataFrame:
    """Right side: distinct balance rows; the agreement number comes from the
    page URL, the unit from its ``code - name`` text."""
    code, name = T.split_code_label(_txt("unidade"))
    return balances.select(
        T.url_param("url", "numeroAta").alias("numero_ata"),
        _txt("numeroItem").alias("numero_item"),
        code.alias("codigo_unidade"),
        name.alias("nome_unidade"),
        _txt("tipo").alias("tipo_participacao"),
        _num("quantidadeRegistrada").alias("qtd_reservada"),
        _num("quantidadeEmpenhada").alias("qtd_empenhada"),
        _num("saldoEmpenho").alias("saldo_empenho"),
        _txt("dataHoraAtualizacao").alias("data_atualizacao_saldo"),
    ).distinct()


def reconcile_balances(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer match on (agreement, item, unit) with NULL equal to NULL;
    repeated keys multiply.  Shared columns prefer the left value unless NULL.
    Null-safe equality keeps every part a sort-merge join, not a nested loop,
    and the split form lets adaptive execution divide a hot key."""
    joined = full_outer_null_safe(left, right, BALANCE_KEY)
    out = {}
    for c in BALANCE_KEY + SHARED_BALANCE_COLUMNS:
        out[c] = F.coalesce(F.col(f"l_{c}"), F.col(f"r_{c}"))
    out["saldo_remanejamento"] = F.col("l_saldo_remanejamento")
    for c in ["qtd_empenhada", "saldo_empenho", "data_atualizacao_saldo"]:
        out[c] = F.col(f"r_{c}")
    return joined.select(*[out[c].alias(c) for c in BALANCE_COLUMNS])


# ---------------------------------------------------------------- jobs

def build_agreements(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cleaned price-registration agreement headers."""
    return agreements(agreement_records(logs.read_log(spark, folder, "agreement_log"), HEADERS))


def agreement_items_from_log(agreement_log: DataFrame) -> DataFrame:
    return agreement_items(agreement_records(agreement_log, ITEMS), agreement_records(agreement_log, HEADERS))


def build_agreement_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct agreement items with missing purchase ids repaired from headers."""
    return agreement_items_from_log(logs.read_log(spark, folder, "agreement_log"))


def balances_from_log(agreement_log: DataFrame) -> DataFrame:
    return reconcile_balances(
        participant_rows(agreement_records(agreement_log, PARTICIPANTS)),
        balance_rows(agreement_records(agreement_log, BALANCES)),
    )


def build_agreement_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Reserved against committed quantity per agreement, item and unit."""
    return balances_from_log(logs.read_log(spark, folder, "agreement_log"))
