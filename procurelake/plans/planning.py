"""Incremental ingestion planning.

A run plans requests in three waves (lists; then items, balances and contract
children found in stored lists; then participating units and expense
accounts found in stored items), and fetches only what is not stored fresh.
Everything here is derived from the stored lake state, so a run restarted
after a stop plans only what the stopped run had not yet stored.

Grids are generated with ``explode`` over literal arrays (no cross joins);
request keys and URLs are built with native string functions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.functions import json_values as J
from procurelake.functions import timestamps as TS
from procurelake.operators import envelopes as E
from procurelake.operators import state as S
from procurelake.plans import lake
from procurelake.plans.audits import attempt_facts
from procurelake.sources import logs

API = "https://dados.compras.example"
PAGE_SIZE = 500
AS_OF = dt.datetime(2026, 3, 31, 12, 0, 0)
MAIN_UNIT = "RT"
LEGACY_YEARS = (2016, 2026)
PNCP_YEARS = (2021, 2026)
AGREEMENT_YEARS = (2023, 2026)

# Legacy purchase-list feeds: file prefix, API path and its parameter names
# (unit, start date, end date; the waiver feed takes the bare year instead).
LEGACY_FEEDS = [
    ("outrasmodalidades", "/modulo-legado/1_consultarLicitacao", "uasg", "data_publicacao_inicial", "data_publicacao_final"),
    ("pregao", "/modulo-legado/3_consultarPregoes", "co_uasg", "dt_data_edital_inicial", "dt_data_edital_final"),
    ("dispensa", "/modulo-legado/5_consultarComprasSemLicitacao", "co_uasg", "dt_ano_aviso", None),
]
# Current-regime purchase modalities: name in the file key and API code.
PNCP_MODALITIES = [("concorrencia", 3), ("pregao", 5), ("dispensa", 6), ("inexigibilidade", 7)]
PNCP_LIST_PATH = "/modulo-contratacoes/1_consultarContratacoes_PNCP_14133"
AGREEMENT_HEADERS_PATH = "/modulo-arp/1_consultarARP"
EXPENSE_ACCOUNTS_PATH = "/modulo-material/5_consultarMaterialNaturezaDespesa"
AGREEMENT_ITEMS_PATH = "/modulo-arp/2_consultarARPItem"
BALANCES_PATH = "/modulo-arp/4_consultarEmpenhosSaldoItem"
PARTICIPANTS_PATH = "/modulo-arp/3_consultarUnidadesItem"

# Final PNCP purchase states: pages holding only these need no re-check.
FINAL_PNCP_STATES = (3, 4, 5)
VOLATILE_DAYS = 7
# Datasets whose pages carry no page number in their key.
UNPAGED_DATASETS = ("temp_itens_legado_id", "temp_contratos", "temp_itens_natureza_despesa")


def _page_params() -> str:
    return f"&pagina=1&tamanhoPagina={PAGE_SIZE}"


def _years(span: tuple[int, int]) -> Column:
    return F.explode(F.sequence(F.lit(span[0]), F.lit(span[1]))).alias("year")


def _y(suffix: str) -> Column:
    return F.concat(F.col("year").cast("string"), F.lit(suffix))


def _f(name: str) -> Column:
    return J.field("record", name)


def _t(name: str) -> Column:
    return J.as_text(J.field("record", name))


def purchase_list_requests(units: DataFrame, api: str = API) -> DataFrame:
    """First-page requests of the purchase lists: every unit and year for the
    three legacy feeds; the main unit by year and modality for PNCP."""
    feeds = F.array(*[
        F.struct(F.lit(prefix).alias("prefix"), F.lit(path).alias("path"), F.lit(unit_p).alias("unit_p"),
                 F.lit(start_p).alias("start_p"), F.lit(end_p).cast("string").alias("end_p"))
        for prefix, path, unit_p, start_p, end_p in LEGACY_FEEDS
    ])
    legacy = units.select("codigo", "sigla", _years(LEGACY_YEARS)).select(
        "codigo", "sigla", "year", F.explode(feeds).alias("f"))
    bare_year = F.col("f.end_p").isNull()
    legacy_url = F.concat(
        F.lit(api), F.col("f.path"), F.lit("?"), F.col("f.unit_p"), F.lit("="), F.col("codigo"), F.lit("&"),
        F.col("f.start_p"), F.lit("="),
        F.when(bare_year, F.col("year").cast("string"))
        .otherwise(F.concat(_y("-01-01"), F.lit("&"), F.col("f.end_p"), F.lit("="), _y("-12-31"))),
        F.lit(_page_params()),
    )
    legacy_rows = legacy.select(
        F.lit("temp_compras_legado").alias("dataset"),
        F.concat_ws("_", F.col("f.prefix"), F.col("sigla"), F.col("year").cast("string")).alias("_key"),
        legacy_url.alias("url"),
    )
    modalities = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(c).alias("code")) for n, c in PNCP_MODALITIES])
    pncp = units.filter(F.col("sigla") == F.lit(MAIN_UNIT)).select(
        "codigo", "sigla", _years(PNCP_YEARS)).select("codigo", "sigla", "year", F.explode(modalities).alias("mod"))
    pncp_rows = pncp.select(
        F.lit("temp_compras_14133").alias("dataset"),
        F.concat_ws("_", F.lit("pncp"), F.col("sigla"), F.col("mod.name"), F.col("year").cast("string")).alias("_key"),
        F.concat(
            F.lit(f"{api}{PNCP_LIST_PATH}?unidadeOrgaoCodigoUnidade="), F.col("codigo"),
            F.lit("&dataPublicacaoPncpInicial="), _y("-01-01"), F.lit("&dataPublicacaoPncpFinal="), _y("-12-31"),
            F.lit("&codigoModalidade="), F.col("mod.code").cast("string"), F.lit(_page_params()),
        ).alias("url"),
    )
    return legacy_rows.unionByName(pncp_rows).select(
        "dataset", F.concat("_key", F.lit("_p1.json")).alias("file_name"), "url")


def agreement_header_requests(units: DataFrame, api: str = API) -> DataFrame:
    """First-page agreement-header requests of the main unit, one per year."""
    main = units.filter(F.col("sigla") == F.lit(MAIN_UNIT)).select("codigo", "sigla", _years(AGREEMENT_YEARS))
    return main.select(
        F.lit("temp_atas_arp").alias("dataset"),
        F.concat(F.lit("atas_"), F.col("sigla"), F.lit("_"), F.col("year").cast("string"), F.lit("_p1.json")).alias("file_name"),
        F.concat(
            F.lit(f"{api}{AGREEMENT_HEADERS_PATH}?codigoUnidadeGerenciadora="), F.col("codigo"),
            F.lit("&dataVigenciaInicialMin="), _y("-01-01"), F.lit("&dataVigenciaInicialMax="), _y("-12-31"),
            F.lit(_page_params()),
        ).alias("url"),
    )


def purchase_item_requests(purchase_log: DataFrame) -> DataFrame:
    """Item-list requests for every stored purchase: E2 for each legacy
    purchase, E4 also for auctions, one paged PNCP list per PNCP purchase."""
    recs = lake.page_records(lake.current_pages(purchase_log))
    f = _f
    legacy_id = J.as_text(J.first_truthy(f("id_compra"), f("idCompra")))
    pncp_id = J.as_text(J.first_truthy(f("idCompra"), f("id_compra")))
    is_legacy = F.col("dataset") == F.lit("temp_compras_legado")
    is_pncp = F.col("dataset") == F.lit("temp_compras_14133")
    auction = F.coalesce(F.col("url").contains("3_consultarPregoes"), F.lit(False))
    feeds = F.array_compact(F.array(
        F.when(is_legacy, F.lit("E2")),
        F.when(is_legacy & auction, F.lit("E4")),
        F.when(is_pncp, F.lit("PNCP")),
    ))
    planned = recs.select(
        F.when(is_legacy, legacy_id).when(is_pncp, pncp_id).alias("id_compra"),
        F.explode(feeds).alias("feed"),
    ).filter(F.col("id_compra").isNotNull())
    return planned.select(
        F.when(F.col("feed") == F.lit("PNCP"), F.lit("temp_itens_14133_id")).otherwise(F.lit("temp_itens_legado_id")).alias("dataset"),
        F.concat(F.lit("itens_"), F.col("id_compra"), F.lit("_"),
                 F.when(F.col("feed") == F.lit("PNCP"), F.lit("pncp")).otherwise(F.col("feed")), F.lit("_p1.json")).alias("file_name"),
        "id_compra", "feed",
    ).distinct()


def _q(name: str) -> Column:
    """A record value URL-encoded for a query string."""
    return F.url_encode(_t(name))


def agreement_detail_requests(agreement_log: DataFrame, api: str = API) -> DataFrame:
    """Item searches and balance requests from stored headers; participating
    unit requests from stored agreement items.  One row per (dataset, file_name)
    with the request URL."""
    pages = lake.current_pages(agreement_log, ("temp_atas_arp", "temp_atas_itens_id"))
    recs = lake.page_records(pages)
    f, t = _f, _t
    headers = recs.filter((F.col("dataset") == F.lit("temp_atas_arp"))
                          & J.truthy(f("numeroControlePncpAta")) & J.truthy(f("dataVigenciaInicial")))
    searches = headers.select(
        F.lit("temp_atas_itens_id").alias("dataset"),
        F.concat(F.lit("busca_itens_"), t("codigoUnidadeGerenciadora"), F.lit("_"),
                 t("dataVigenciaInicial"), F.lit("_p1.json")).alias("file_name"),
        F.concat(F.lit(f"{api}{AGREEMENT_ITEMS_PATH}?codigoUnidadeGerenciadora="), _q("codigoUnidadeGerenciadora"),
                 F.lit("&dataVigenciaInicialMin="), _q("dataVigenciaInicial"),
                 F.lit("&dataVigenciaInicialMax="), _q("dataVigenciaInicial"), F.lit(_page_params())).alias("url"))
    balances = headers.select(
        F.lit("temp_atas_saldos_id").alias("dataset"),
        F.concat(F.lit("saldo_ata_"), F.translate(t("numeroControlePncpAta"), "/-", "__"), F.lit("_p1.json")).alias("file_name"),
        F.concat(F.lit(f"{api}{BALANCES_PATH}?numeroAta="), _q("numeroAtaRegistroPreco"),
                 F.lit("&unidadeGerenciadora="), _q("codigoUnidadeGerenciadora"), F.lit(_page_params())).alias("url"))
    items = recs.filter((F.col("dataset") == F.lit("temp_atas_itens_id")) & J.truthy(f("numeroAtaRegistroPreco"))
                        & J.truthy(f("codigoUnidadeGerenciadora")) & J.truthy(f("numeroItem")))
    units = items.select(
        F.lit("temp_atas_unidades_id").alias("dataset"),
        F.concat(F.lit("unidade_"), F.translate(t("numeroAtaRegistroPreco"), "/", "_"), F.lit("_"),
                 t("codigoUnidadeGerenciadora"), F.lit("_"), t("numeroItem"), F.lit("_p1.json")).alias("file_name"),
        F.concat(F.lit(f"{api}{PARTICIPANTS_PATH}?numeroAta="), _q("numeroAtaRegistroPreco"),
                 F.lit("&unidadeGerenciadora="), _q("codigoUnidadeGerenciadora"),
                 F.lit("&numeroItem="), _q("numeroItem"), F.lit(_page_params())).alias("url"))
    planned = searches.unionByName(balances).unionByName(units).filter(F.col("file_name").isNotNull())
    return planned.groupBy("dataset", "file_name").agg(F.min("url").alias("url"))


def contract_child_requests(contract_log: DataFrame) -> DataFrame:
    """Officer and item requests per distinct contract of the stored lists;
    for a contract listed twice the first record in (file, position) order counts."""
    pages = lake.current_pages(contract_log.filter(F.col("file_name").startswith("contratos_uasg_")), ("temp_contratos",))
    recs = lake.page_records(pages)
    cid = J.field("record", "id")
    numero = J.field("record", "numero_contrato")
    keyed = recs.filter(J.truthy(cid)).select(
        J.as_text(cid).alias("contract_id"),
        F.when(numero.isNull(), F.lit("S/N")).otherwise(J.as_text(numero)).alias("numero_contrato"),
        F.struct("file_name", "pos").alias("_ord"),
    )
    first = keyed.groupBy("contract_id").agg(F.min_by("numero_contrato", "_ord").alias("numero_contrato"))
    kinds = F.array(F.lit("responsaveis"), F.lit("itens"))
    return first.select("contract_id", F.explode(kinds).alias("kind"), "numero_contrato").select(
        "contract_id", "kind", F.concat("kind", F.lit("_"), "contract_id", F.lit(".json")).alias("file_name"),
        "numero_contrato")


def expense_account_requests(agreement_log: DataFrame, api: str = API) -> DataFrame:
    """Distinct material-class codes of stored agreement items, ascending."""
    recs = lake.page_records(lake.current_pages(agreement_log, ("temp_atas_itens_id",)))
    pdm = J.field("record", "codigoPdm")
    code = F.when(J.truthy(pdm) & (F.lower(F.trim(J.as_text(pdm))) != F.lit("none")), J.as_integer_text(pdm))
    codes = recs.select(code.alias("codigo_pdm")).filter(F.col("codigo_pdm").isNotNull()).distinct()
    return codes.select(
        "codigo_pdm",
        F.concat(F.lit("natureza_pdm_"), F.col("codigo_pdm").cast("string"), F.lit(".json")).alias("file_name"),
        F.concat(F.lit(f"{api}{EXPENSE_ACCOUNTS_PATH}?pagina=1&codigoPdm="), F.col("codigo_pdm").cast("string")).alias("url"),
    ).orderBy("codigo_pdm")


def _open_state(r: Column) -> Column:
    state = J.whole_number(F.try_variant_get(r, "$.situacaoCompraIdPncp", "variant"))
    return ~F.coalesce(state.isin(*FINAL_PNCP_STATES), F.lit(False))


@dataclass(frozen=True)
class FreshnessRule:
    """When a stored successful page of a feed may be reused.

    ``kind``: ``any`` (at any age), ``same_day`` (fetched on the planning
    date), ``max_age`` (age below ``days``, or up to ``days`` when
    ``inclusive``) or ``settled`` (no records, every purchase in a final state,
    or age below ``days``).  ``prefix`` limits the rule to file names starting
    with it.  An unparseable extraction time makes an age rule stale."""

    dataset: str
    kind: str
    days: int | None = None
    inclusive: bool = False
    prefix: str | None = None


# Reuse rules per lake folder (the first matching rule applies; no rule: refetch).
FRESHNESS_RULES = [
    FreshnessRule("temp_atas_arp", "same_day"),
    FreshnessRule("temp_atas_saldos_id", "max_age", 3),
    FreshnessRule("temp_compras_14133", "settled", VOLATILE_DAYS),
    FreshnessRule("temp_contratos", "max_age", 1, inclusive=True, prefix="contratos_uasg_"),
    FreshnessRule("temp_contratos", "max_age", 1, inclusive=True, prefix="responsaveis_"),
    FreshnessRule("temp_contratos", "max_age", 99, inclusive=True, prefix="itens_"),
    FreshnessRule("temp_atas_itens_id", "any"),
    FreshnessRule("temp_atas_unidades_id", "any"),
    FreshnessRule("temp_compras_legado", "any"),
    FreshnessRule("temp_itens_legado_id", "any"),
    FreshnessRule("temp_itens_14133_id", "any"),
    FreshnessRule("temp_itens_natureza_despesa", "any"),
]


def _rule_test(rule: FreshnessRule, age: Column, as_of_ts: Column) -> Column:
    if rule.kind == "any":
        return F.lit(True)
    if rule.kind == "same_day":
        return F.to_date("fetched_at") == F.to_date(as_of_ts)
    young = (age <= rule.days) if rule.inclusive else (age < rule.days)
    if rule.kind == "max_age":
        return young
    if rule.kind == "settled":
        return (F.col("n") == 0) | F.coalesce(F.col("all_final"), F.lit(False)) | young
    raise ValueError(f"unknown freshness rule {rule.kind!r}")


def page_facts(log: DataFrame, rules: list[FreshnessRule] | None = None) -> DataFrame:
    """What planning needs to know of each attempt, without its content: state,
    extraction time, number of records, whether these are final (only for
    folders with a rule that asks), pages left and the URL."""
    settled = [r.dataset for r in (FRESHNESS_RULES if rules is None else rules) if r.kind == "settled"]
    return attempt_facts(log, {
        "extracted": E.extraction_time("doc"),
        "n": E.result_count("doc"),
        "all_final": F.when(F.col("dataset").isin(*settled) if settled else F.lit(False),
                            F.forall(E.records_array("doc"), lambda r: ~_open_state(r))),
        "left": F.coalesce(E.pages_left("doc"), F.lit(0)),
        "url": E.metadata_url("doc"),
    })


def flag_fresh(log: DataFrame, as_of: dt.datetime = AS_OF, rules: list[FreshnessRule] | None = None) -> DataFrame:
    """Per file: age of its current attempt in whole days and whether it can be
    reused as of ``as_of`` under the first matching rule of its folder."""
    return fresh_pages(page_facts(log, rules), as_of, rules)


def fresh_pages(facts: DataFrame, as_of: dt.datetime = AS_OF, rules: list[FreshnessRule] | None = None) -> DataFrame:
    """``flag_fresh`` from the facts of the attempts."""
    rules = FRESHNESS_RULES if rules is None else rules
    as_of_ts = TS.ntz_literal(as_of)
    cur = S.current_attempts(facts, ["extracted", "n", "all_final"])
    age = TS.whole_days_between(F.col("extracted"), as_of_ts)
    verdict = None
    for rule in rules:
        applies = F.col("dataset") == F.lit(rule.dataset)
        if rule.prefix:
            applies = applies & F.col("file_name").startswith(rule.prefix)
        test = _rule_test(rule, age, as_of_ts)
        verdict = F.when(applies, test) if verdict is None else verdict.when(applies, test)
    verdict = verdict.otherwise(F.lit(False)) if verdict is not None else F.lit(False)
    return cur.select(
        "dataset", "file_name", age.alias("age_days"),
        (F.col("ok") & F.coalesce(verdict, F.lit(False))).alias("fresh"),
    )


def volatile_pages(purchase_log: DataFrame, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Current PNCP purchase-list pages holding open purchases and old enough to re-check."""
    pages = lake.current_pages(purchase_log, ("temp_compras_14133",))
    recs = E.records_array("doc")
    age = TS.whole_days_between(E.extraction_time("doc"), TS.ntz_literal(as_of))
    out = pages.select(
        "file_name",
        F.size(recs).cast("bigint").alias("n_records"),
        F.size(F.filter(recs, _open_state)).cast("bigint").alias("open_records"),
        age.alias("age_days"),
    )
    return out.withColumn(
        "due", (F.col("n_records") > 0) & (F.col("open_records") > 0) & F.coalesce(F.col("age_days") >= VOLATILE_DAYS, F.lit(False)))


def next_pages(log: DataFrame) -> DataFrame:
    """The request for the following page of each current page with records
    and pages remaining."""
    return following_pages(page_facts(log)).drop("url")


def following_pages(facts: DataFrame) -> DataFrame:
    """``next_pages`` from the facts of the attempts, with the current page's ``url``."""
    pages = S.current_pages(facts.filter(~F.col("dataset").isin(*UNPAGED_DATASETS)), ["left", "n", "url"])
    number = E.page_number("file_name")
    nxt = (number + 1).cast("int")
    return pages.filter((F.col("left") > 0) & (F.col("n") > 0) & number.isNotNull()).select(
        "dataset", "file_name", "url", nxt.alias("next_page"),
        F.regexp_replace("file_name", r"_p\d+(\.json)?$", F.concat(F.lit("_p"), nxt.cast("string"), F.lit(".json"))).alias("next_file_name"),
    )


def pending(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Every planned request of the three waves labelled SKIP (stored fresh),
    UPDATE (stored but failed, stale or unreadable) or NEW (never stored)."""
    units = logs.read_units(spark, folder)
    all_logs = logs.read_logs(spark, folder)
    contract_log = logs.read_log(spark, folder, "contract_log")
    agreement_log = logs.read_log(spark, folder, "agreement_log")
    tasks = (
        purchase_list_requests(units).select("dataset", "file_name")
        .unionByName(agreement_header_requests(units).select("dataset", "file_name"))
        .unionByName(purchase_item_requests(logs.read_log(spark, folder, "purchase_log")).select("dataset", "file_name"))
        .unionByName(agreement_detail_requests(agreement_log).select("dataset", "file_name"))
        .unionByName(contract_child_requests(contract_log).select(F.lit("temp_contratos").alias("dataset"), "file_name"))
        .unionByName(expense_account_requests(agreement_log).select(
            F.lit("temp_itens_natureza_despesa").alias("dataset"), "file_name"))
        .unionByName(next_pages(all_logs).select("dataset", F.col("next_file_name").alias("file_name")))
        .distinct()
    )
    fresh = flag_fresh(all_logs, as_of).select("dataset", "file_name", "fresh")
    labelled = tasks.join(fresh, ["dataset", "file_name"], "left")
    return labelled.select(
        "dataset", "file_name",
        F.when(F.col("fresh").isNull(), F.lit("NEW")).when(F.col("fresh"), F.lit("SKIP")).otherwise(F.lit("UPDATE")).alias("label"),
    )


# ---------------------------------------------------------------- jobs

def plan_purchase_list_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Grid of first-page purchase-list requests."""
    return purchase_list_requests(logs.read_units(spark, folder))


def plan_agreement_header_requests(spark: SparkSession, folder: str) -> DataFrame:
    """First-page agreement-header requests of the main unit per year."""
    return agreement_header_requests(logs.read_units(spark, folder))


def plan_purchase_item_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Item-list requests for every stored purchase."""
    return purchase_item_requests(logs.read_log(spark, folder, "purchase_log"))


def plan_agreement_detail_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement item searches, balances and participating-unit requests."""
    return agreement_detail_requests(logs.read_log(spark, folder, "agreement_log")).select("dataset", "file_name")


def plan_contract_child_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Officer and item requests for every distinct stored contract."""
    return contract_child_requests(logs.read_log(spark, folder, "contract_log"))


def plan_expense_account_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct material-class codes that drive the expense-account requests."""
    return expense_account_requests(logs.read_log(spark, folder, "agreement_log"))


def flag_fresh_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored page can be reused as of the planning time."""
    return flag_fresh(logs.read_logs(spark, folder))


def flag_volatile_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored PNCP purchase pages with open purchases due for a re-check."""
    return volatile_pages(logs.read_log(spark, folder, "purchase_log"))


def next_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for the following page where more pages remain."""
    return next_pages(logs.read_logs(spark, folder))


def pending_requests(spark: SparkSession, folder: str) -> DataFrame:
    """What a run, or a restart after a stop, must still fetch."""
    return pending(spark, folder)
