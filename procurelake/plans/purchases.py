"""Golden purchase records (``banco_compras``).

A purchase is published by up to four feeds: the current-regime PNCP list and
three legacy lists (auctions E3, waivers E5, other modalities E1), with
different field names and conflicting values.  The build:

1. takes the records of every file's current successful page;
2. tags each record with its feed from the file name and keys it by purchase id;
3. in one ``groupBy(id)`` keeps the last record per feed and elects the master
   (first present of PNCP, E3, E5, E1);
4. derives every column from the master or from an ordered list of feeds;
5. rescues missing modality names from the legacy item files, then from the
   modality code table, and adds the unit's abbreviation and name.

Dimension tables are joined by broadcast only after a bounded row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions import json_values as J
from procurelake.functions import text as T
from procurelake.operators import fusion as FU
from procurelake.operators.joins import bounded_broadcast
from procurelake.plans import lake
from procurelake.sources import logs

# Master priority of the purchase feeds; OUTRO holds files no rule recognises.
PURCHASE_SOURCES = ["PNCP", "LEG_E3", "LEG_E5", "LEG_E1", "OUTRO"]

# Every record field any output column reads, from any feed.
PURCHASE_FIELDS = [
    "idCompra", "id_compra", "numeroControlePNCP", "processo", "nu_processo", "numero_processo", "co_processo",
    "pertence14133", "co_uasg", "uasg", "unidadeOrgaoCodigoUnidade", "modalidadeNome", "nome_modalidade",
    "co_modalidade_licitacao", "objetoCompra", "tx_objeto", "objeto", "ds_objeto_licitacao", "ds_justificativa",
    "no_responsavel_decl_disp", "nome_responsavel", "no_cargo_resp_decl_disp", "funcao_responsavel",
    "no_responsavel_ratificacao", "no_cargo_resp_ratificacao", "valorTotalEstimado", "valorEstimadoTotal",
    "vr_estimado", "valorTotalHomologado", "valorHomologadoTotal", "situacaoCompraNomePncp",
    "ds_situacao_pregao", "situacao_aviso", "dataPublicacaoPncp", "dt_data_edital", "data_publicacao",
    "dtDeclaracaoDispensa", "amparoLegalNome", "ds_fundamento_legal",
]

# Fields of legacy item records that name the modality of their purchase.
RESCUE_FIELDS = ["idCompra", "nomeModalidade", "noModalidadeLicitacao"]

GENERIC_MODALITY = "Outras"

PURCHASE_COLUMNS = [
    "id_compra", "numero_controle_pncp", "numero_processo", "lei_14133", "uasg", "sigla_campus", "unidade_nome",
    "modalidade", "objeto", "responsavel_declaracao", "cargo_declaracao", "responsavel_ratificacao",
    "cargo_ratificacao", "valor_estimado", "valor_homologado", "situacao", "data_publicacao", "amparo_legal_nome",
    "origem_master",
]


def purchase_feed(file_name: Column | str) -> Column:
    """Feed of a purchase-list file, by the first matching name rule."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return (
        F.when(col.startswith("pncp"), F.lit("PNCP"))
        .when(col.contains("pregao"), F.lit("LEG_E3"))
        .when(col.contains("dispensa") | col.contains("inexigibilidade"), F.lit("LEG_E5"))
        .when(col.contains("outrasmodalidades"), F.lit("LEG_E1"))
        .otherwise(F.lit("OUTRO"))
    )


def purchase_key(record: Column | str) -> Column:
    """Purchase id of a record: first filled of idCompra, id_compra, as text."""
    return J.as_text(J.first_truthy(J.field(record, "idCompra"), J.field(record, "id_compra")))


def keyed_purchase_records(recs: DataFrame) -> DataFrame:
    """Keyed purchase records from ``dataset, file_name, pos, record`` rows, where
    ``record`` is a struct of ``PURCHASE_FIELDS``:
    ``id_compra`` (records without one are dropped), ``feed``, ``ord`` and
    ``rec`` (struct of the fields the build reads)."""
    return recs.select(
        J.as_text(J.first_truthy(F.col("record.idCompra"), F.col("record.id_compra"))).alias("id_compra"),
        purchase_feed("file_name").alias("feed"),
        FU.record_order().alias("ord"),
        F.col("record").alias("rec"),
    ).filter(F.col("id_compra").isNotNull())


def purchase_records(purchase_pages: DataFrame) -> DataFrame:
    """Keyed records of current purchase-list pages."""
    return keyed_purchase_records(lake.page_records(purchase_pages, PURCHASE_FIELDS))


def fuse_purchases(records: DataFrame) -> DataFrame:
    """One row per purchase id: a column per feed with its last record, the
    master record ``m`` and its feed ``origem_master``."""
    fused = FU.fuse_by_source(records, "id_compra", "feed", "ord", "rec", PURCHASE_SOURCES)
    master, origin = FU.master_of(PURCHASE_SOURCES)
    return fused.withColumns({"m": master, "origem_master": origin})


def rescue_candidates(item_pages: DataFrame) -> DataFrame:
    """Per legacy item file, the modality its first qualifying record names:
    the first record with a filled ``idCompra`` and a filled ``nomeModalidade``
    (else ``noModalidadeLicitacao``), upper-cased.  Pages arrive hash
    partitioned by file from the current-page selection, so the per-file
    ``min_by`` adds no shuffle; only qualifying records are kept."""
    legacy = item_pages.filter(~F.col("file_name").contains("_pncp_"))
    purchase, *names = (F.col(f"record.{f}") for f in RESCUE_FIELDS)
    qualifies = J.truthy(purchase) & (J.truthy(names[0]) | J.truthy(names[1]))
    found = lake.page_records(legacy, RESCUE_FIELDS).filter(qualifies).select(
        "dataset", "file_name", "pos",
        J.as_text(purchase).alias("id_compra"),
        F.upper(J.as_text(J.first_truthy(*names))).alias("modalidade"),
    )
    first = found.groupBy("dataset", "file_name").agg(F.min_by(F.struct("id_compra", "modalidade"), "pos").alias("f"))
    return first.select("dataset", "file_name", "f.id_compra", "f.modalidade")


def rescue_by_purchase(candidates: DataFrame) -> DataFrame:
    """Per purchase id the rescued modality of the last file in (dataset, file_name) order."""
    return candidates.groupBy("id_compra").agg(
        F.max_by("modalidade", F.struct("dataset", "file_name")).alias("modalidade_resgatada")
    )


def modality_rescue(item_pages: DataFrame) -> DataFrame:
    """Modality names found in legacy item files, per purchase id."""
    return rescue_by_purchase(rescue_candidates(item_pages))


def _m(name: str) -> Column:
    return F.col("m")[name]


def _src(source: str, name: str) -> Column:
    return F.col(source)[name]


def purchase_chains() -> dict[str, list[Column]]:
    """Per-column priority lists over the master ``m`` and the legacy records."""
    return {
        "_proc": [_m("processo"), _m("nu_processo"), _m("numero_processo"), _m("co_processo"),
                  _src("LEG_E3", "nu_processo"), _src("LEG_E5", "numero_processo")],
        "_decl": [_src("LEG_E5", "no_responsavel_decl_disp"), _src("LEG_E1", "no_responsavel_decl_disp"),
                  _src("LEG_E1", "nome_responsavel"), _m("no_responsavel_decl_disp")],
        "_cargo": [_src("LEG_E5", "no_cargo_resp_decl_disp"), _src("LEG_E1", "no_cargo_resp_decl_disp"),
                   _src("LEG_E1", "funcao_responsavel"), _m("no_cargo_resp_decl_disp")],
        "_ratif": [_src("LEG_E5", "no_responsavel_ratificacao"), _src("LEG_E1", "no_responsavel_ratificacao"),
                   _m("no_responsavel_ratificacao")],
        "_cargo_ratif": [_src("LEG_E5", "no_cargo_resp_ratificacao"), _src("LEG_E1", "no_cargo_resp_ratificacao"),
                         _m("no_cargo_resp_ratificacao")],
        "_ctrl": [_m("numeroControlePNCP")],
        "_objeto": [_m("objetoCompra"), _m("tx_objeto"), _m("objeto"), _m("ds_objeto_licitacao"),
                    _m("ds_justificativa")],
        "_situacao": [_m("situacaoCompraNomePncp"), _m("ds_situacao_pregao"), _m("situacao_aviso")],
        "_datapub": [_m("dataPublicacaoPncp"), _m("dt_data_edital"), _m("data_publicacao"),
                     _m("dtDeclaracaoDispensa")],
        "_amparo": [_m("amparoLegalNome"), _m("ds_fundamento_legal")],
        "_uasg": [_m("co_uasg"), _m("uasg"), _m("unidadeOrgaoCodigoUnidade")],
        "_modname": [_m("modalidadeNome"), _m("nome_modalidade")],
        "_modcode": [_m("co_modalidade_licitacao")],
        "_vest": [_m("valorTotalEstimado"), _m("valorEstimadoTotal"), _m("vr_estimado")],
        "_vhom": [_m("valorTotalHomologado"), _m("valorHomologadoTotal")],
    }


def resolve_purchases(fused: DataFrame) -> DataFrame:
    """Fused purchases with every field chain resolved to a variant column."""
    return FU.resolve_chains(fused, purchase_chains())


def _text_or_empty(v: Column) -> Column:
    return F.coalesce(J.as_text(v), F.lit(""))


def process_number_expr() -> Column:
    return T.format_process_number(_text_or_empty(F.col("_proc")))


def officer_columns() -> dict[str, Column]:
    return {
        "responsavel_declaracao": _text_or_empty(F.col("_decl")),
        "cargo_declaracao": T.clean_value(F.col("_cargo"), "collapse"),
        "responsavel_ratificacao": T.clean_value(F.col("_ratif"), "collapse"),
        "cargo_ratificacao": T.clean_value(F.col("_cargo_ratif"), "collapse"),
    }


def descriptive_columns() -> dict[str, Column]:
    return {
        "numero_controle_pncp": _text_or_empty(F.col("_ctrl")),
        "objeto": T.clean_value(F.col("_objeto"), "collapse"),
        "situacao": _text_or_empty(F.col("_situacao")),
        "data_publicacao": _text_or_empty(F.col("_datapub")),
        "amparo_legal_nome": T.clean_value(F.col("_amparo"), "collapse"),
    }


def amount(name: str) -> Column:
    chosen = F.col(name)
    return F.when(chosen.isNull(), F.lit(0).cast("decimal(38,6)")).otherwise(J.as_decimal(chosen))


def with_modality(resolved: DataFrame, rescue: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``modalidade``: the master's name unless missing or generic, then the
    rescued item-file name, then the code table, then ``Outras``."""
    code_table = bounded_broadcast(codes.select(F.col("codigo").cast("string").alias("_code"), F.col("nome").alias("_code_name")))
    joined = (
        resolved.withColumns({"_name": J.as_text(F.col("_modname")), "_code": J.as_text(F.col("_modcode"))})
        .join(rescue, "id_compra", "left")
        .join(code_table, "_code", "left")
    )
    keep_name = F.col("_name").isNotNull() & (F.col("_name") != F.lit(GENERIC_MODALITY))
    return joined.withColumn(
        "modalidade",
        F.when(keep_name, F.col("_name"))
        .otherwise(F.coalesce(F.col("modalidade_resgatada"), F.col("_code_name"), F.lit(GENERIC_MODALITY))),
    ).drop("_name", "_code", "_code_name", "modalidade_resgatada")


def golden_purchases(fused: DataFrame, rescue: DataFrame, units: DataFrame, codes: DataFrame) -> DataFrame:
    """The 19 columns of ``banco_compras`` from the fused purchases."""
    base = resolve_purchases(fused).withColumns({
        **descriptive_columns(),
        **officer_columns(),
        "numero_processo": process_number_expr(),
        "lei_14133": J.truthy(_m("pertence14133")) | (F.col("origem_master") == F.lit("PNCP")),
        "uasg": T.trim_ws(_text_or_empty(F.col("_uasg"))),
        "valor_estimado": amount("_vest"),
        "valor_homologado": amount("_vhom"),
    })
    with_mod = with_modality(base, rescue, codes)
    unit_dim = bounded_broadcast(units.select(F.col("codigo").alias("uasg"), F.col("sigla").alias("_sigla"), F.col("nome").alias("_nome")))
    enriched = with_mod.join(unit_dim, "uasg", "left").withColumns({
        "sigla_campus": F.coalesce(F.col("_sigla"), F.lit("")),
        "unidade_nome": F.coalesce(F.col("_nome"), F.lit("")),
    })
    return enriched.select(*PURCHASE_COLUMNS)


def fused_purchases_from_logs(purchase_log: DataFrame) -> DataFrame:
    pages = lake.current_pages(purchase_log)
    return fuse_purchases(purchase_records(pages))


def purchases_from_logs(purchase_log: DataFrame, item_log: DataFrame, units: DataFrame, codes: DataFrame) -> DataFrame:
    """``banco_compras`` from raw purchase and item attempt logs."""
    fused = fused_purchases_from_logs(purchase_log)
    rescue = modality_rescue(lake.current_pages(item_log))
    return golden_purchases(fused, rescue, units, codes)


# ---------------------------------------------------------------- jobs

def build_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: one golden purchase per id fused from the four purchase feeds."""
    return purchases_from_logs(
        logs.read_log(spark, folder, "purchase_log"),
        logs.read_log(spark, folder, "item_log"),
        logs.read_units(spark, folder),
        logs.read_modality_codes(spark, folder),
    )


def purchase_modality(spark: SparkSession, folder: str) -> DataFrame:
    """Modality of every golden purchase, with the rescue from item files and codes."""
    fused = resolve_purchases(fused_purchases_from_logs(logs.read_log(spark, folder, "purchase_log")))
    rescue = modality_rescue(lake.current_pages(logs.read_log(spark, folder, "item_log")))
    return with_modality(fused, rescue, logs.read_modality_codes(spark, folder)).select("id_compra", "modalidade")


def purchase_process_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Process number of every golden purchase in the institution's layout."""
    fused = resolve_purchases(fused_purchases_from_logs(logs.read_log(spark, folder, "purchase_log")))
    return fused.select("id_compra", process_number_expr().alias("numero_processo"))


def purchase_officers(spark: SparkSession, folder: str) -> DataFrame:
    """Declaring and ratifying officers of every golden purchase."""
    fused = resolve_purchases(fused_purchases_from_logs(logs.read_log(spark, folder, "purchase_log")))
    cols = officer_columns()
    return fused.select("id_compra", *[c.alias(n) for n, c in cols.items()])


def purchase_descriptive_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Control number, object, situation, publication date and legal basis, from the master."""
    fused = resolve_purchases(fused_purchases_from_logs(logs.read_log(spark, folder, "purchase_log")))
    cols = descriptive_columns()
    return fused.select("id_compra", *[cols[n].alias(n) for n in
                                       ["numero_controle_pncp", "objeto", "situacao", "data_publicacao", "amparo_legal_nome"]])
