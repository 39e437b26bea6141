"""Ingestion: three waves of API requests planned from the stored lake.

1. Lists: agreement headers, purchase lists, contract lists per unit.
2. Details found in stored lists: agreement item searches and balances,
   purchase items, contract officers and items.
3. Details found in stored items: participating units, expense accounts.

Every wave plans its requests from the lake as it stands (the given logs plus
what earlier waves appended), skips pages stored fresh, fetches the rest with
``fetch_pages``, appends the attempts with new ids to an output log folder,
and follows further pages in rounds until none remain.  Attempts are written
once and read back, so a recomputation never repeats a request.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.operators import envelopes as E
from procurelake.plans import contracts, planning
from procurelake.sources import api, files, logs

ITEM_PATHS = {
    "E2": "/modulo-legado/2.1_consultarItemLicitacao_Id?id_compra=",
    "E4": "/modulo-legado/4.1_consultarItensPregoes_Id?id_compra=",
    "PNCP": "/modulo-contratacoes/2.1_consultarItensContratacoes_PNCP_14133_Id?tipo=idCompra&codigo=",
}
Prepare = Callable[[DataFrame], DataFrame]


def with_appended(stored: DataFrame, out_log: str) -> DataFrame:
    """The stored attempts plus everything appended to ``out_log`` so far, as one
    source; nothing is copied."""
    if not files.exists(out_log):
        return stored
    return stored.unionByName(stored.sparkSession.read.schema(logs.LOG_SCHEMA).parquet(out_log).select(*logs.LOG_COLUMNS))


def next_page_tasks(facts: DataFrame) -> DataFrame:
    """Requests for the page that follows each current page (``after``) with
    records and pages remaining (``pagina=N`` becomes ``N + 1`` in the URL), from
    the facts of the attempts."""
    return planning.following_pages(facts).select(
        "dataset", F.col("file_name").alias("after"), F.col("next_file_name").alias("file_name"),
        F.regexp_replace("url", r"([?&]pagina=)\d+", F.concat(F.lit("$1"), F.col("next_page").cast("string"))).alias("url"),
    ).dropDuplicates(["dataset", "file_name"])


def append_attempts(spark: SparkSession, fetched: DataFrame, out_log: str, base_id: int) -> DataFrame:
    """Give fetched rows attempt ids above ``base_id``, write them once as a new
    round folder of ``out_log`` (partitioned by dataset, so reads of one
    folder prune the rest) and return what was written."""
    round_dir = files.join(out_log, f"round={uuid.uuid4().hex}")
    fetched.withColumn("attempt_id", F.lit(base_id + 1) + F.monotonically_increasing_id()).select(
        *logs.LOG_COLUMNS).write.partitionBy("dataset").parquet(round_dir)
    return spark.read.schema(logs.LOG_SCHEMA).parquet(round_dir).select(*logs.LOG_COLUMNS)


def stored_chains(fresh: DataFrame, following: DataFrame) -> DataFrame:
    """The requests that follow fresh stored pages, numbered by ``page``, where
    pages that follow each other without a gap have the same ``family`` and ``chain``."""
    number = E.page_number("after")
    family = F.regexp_replace("after", r"_p\d+(\.json)?$", "")
    numbered = following.join(fresh.withColumnRenamed("file_name", "after"), ["dataset", "after"], "left_semi").withColumns(
        {"family": family, "page": number})
    place = F.row_number().over(Window.partitionBy("dataset", "family").orderBy("page"))
    return numbered.withColumn("chain", F.col("page") - place)


def behind_stored_pages(planned: DataFrame, chains: DataFrame) -> DataFrame:
    """All requests that follow from planned pages over fresh stored ones, in one step."""
    chain = ["dataset", "family", "chain"]
    starts = planned.select("dataset", F.col("file_name").alias("after")).join(chains, ["dataset", "after"]).groupBy(*chain).agg(
        F.min("page").alias("first"))
    return chains.join(starts, chain).filter("page >= first").select("dataset", "file_name", "url")


def run_requests(spark: SparkSession, lake: DataFrame, tasks: DataFrame, transport: Callable[[dict], tuple],
                 out_log: str, as_of: dt.datetime, prepare: Prepare | None = None, requests_log: str | None = None,
                 facts: DataFrame | None = None, **fetch_options) -> DataFrame:
    """Fetch the requests whose stored page is not fresh, and follow all further
    pages, of fetched pages as well as of fresh stored ones, until none remains.
    Every file is planned once; with ``requests_log`` each planned file is noted
    there, and whether its stored page was reused.  ``facts`` are the lake's
    ``planning.page_facts``, where these are at hand."""
    page = ["dataset", "file_name"]
    scratch = files.scratch_folder(spark, "requests")
    requests_log = requests_log or files.join(scratch, "planned")

    def kept(df: DataFrame, name: str) -> DataFrame:
        return files.kept(df, files.join(scratch, f"{name}-{uuid.uuid4().hex}"))

    facts = kept(planning.page_facts(lake), "facts") if facts is None else facts
    fresh = kept(planning.fresh_pages(facts, as_of).filter("fresh").select(*page), "fresh")
    chains = kept(stored_chains(fresh, next_page_tasks(facts)), "chains")
    base_id = facts.agg(F.max("attempt_id")).first()[0] or 0
    written_all, planned = None, tasks
    while True:
        everything = planned.unionByName(behind_stored_pages(planned, chains), allowMissingColumns=True).dropDuplicates(page)
        if written_all is not None:
            everything = everything.join(spark.read.parquet(requests_log).select(*page), page, "left_anti")
        everything = kept(everything.join(fresh.withColumn("reused", F.lit(True)), page, "left").na.fill(False, ["reused"]), "round")
        everything.select(*page, "reused").write.mode("append").parquet(requests_log)
        pending = everything.filter("not reused").drop("reused")
        batch = prepare(pending) if prepare else pending
        written = append_attempts(spark, api.fetch_pages(batch, transport, **fetch_options), out_log, base_id)
        written_all = written if written_all is None else written_all.unionByName(written)
        base_id = max(base_id, written.agg(F.max("attempt_id")).first()[0] or base_id)
        planned = kept(next_page_tasks(planning.page_facts(written)).drop("after"), "next")
        if planned.isEmpty():
            return written_all


# ---------------------------------------------------------------- request tables per feed

def purchase_item_tasks(purchase_log: DataFrame, api_base: str = planning.API) -> DataFrame:
    planned = planning.purchase_item_requests(purchase_log)
    path = F.coalesce(*[F.when(F.col("feed") == F.lit(feed), F.lit(f"{api_base}{p}")) for feed, p in ITEM_PATHS.items()])
    paged = F.when(F.col("feed") == F.lit("PNCP"), F.lit(f"&pagina=1&tamanhoPagina={planning.PAGE_SIZE}")).otherwise(F.lit(""))
    return planned.select("dataset", "file_name", F.concat(path, F.url_encode("id_compra"), paged).alias("url"))


def contract_list_tasks(units: DataFrame, api_base: str = contracts.CONTRACTS_API) -> DataFrame:
    """Contract lists per unit; each record is stamped with the listing unit."""
    return units.select(
        F.lit("temp_contratos").alias("dataset"),
        F.concat(F.lit("contratos_uasg_"), F.col("codigo"), F.lit(".json")).alias("file_name"),
        F.concat(F.lit(f"{api_base}/api/contrato/ug/"), F.col("codigo")).alias("url"),
        F.to_json(F.struct(F.col("sigla").alias("origem_sigla"), F.col("codigo").alias("origem_uasg"))).alias("stamp"),
    )


def contract_child_tasks(contract_log: DataFrame, api_base: str = contracts.CONTRACTS_API) -> DataFrame:
    """Officer and item lists per contract; records are stamped with their
    contract (a numeric id stays a JSON number)."""
    planned = planning.contract_child_requests(contract_log)
    numeric = F.col("contract_id").try_cast("bigint")
    stamp = F.when(
        numeric.isNotNull(),
        F.to_json(F.struct(numeric.alias("id_contrato_origem"), F.col("numero_contrato").alias("numero_contrato_origem"))),
    ).otherwise(
        F.to_json(F.struct(F.col("contract_id").alias("id_contrato_origem"),
                           F.col("numero_contrato").alias("numero_contrato_origem")))
    )
    return planned.select(
        F.lit("temp_contratos").alias("dataset"), "file_name",
        F.concat(F.lit(f"{api_base}/api/contrato/"), F.col("contract_id"), F.lit("/"), F.col("kind")).alias("url"),
        stamp.alias("stamp"),
    )


def wave_tasks(spark: SparkSession, lake: DataFrame, units: DataFrame, wave: int) -> DataFrame:
    """All requests of a wave, planned from the current lake."""
    by_log = {name: lake.filter(F.col("dataset").isin(*logs.DATASETS[name])) for name in logs.LOG_TABLES}
    cols = ["dataset", "file_name", "url", "stamp"]

    def std(df: DataFrame) -> DataFrame:
        if "stamp" not in df.columns:
            df = df.withColumn("stamp", F.lit(None).cast("string"))
        return df.select(*cols)

    if wave == 1:
        parts = [planning.agreement_header_requests(units), planning.purchase_list_requests(units),
                 contract_list_tasks(units)]
    elif wave == 2:
        details = planning.agreement_detail_requests(by_log["agreement_log"])
        parts = [details.filter(F.col("dataset") != F.lit("temp_atas_unidades_id")),
                 purchase_item_tasks(by_log["purchase_log"]), contract_child_tasks(by_log["contract_log"])]
    elif wave == 3:
        details = planning.agreement_detail_requests(by_log["agreement_log"])
        accounts = planning.expense_account_requests(by_log["agreement_log"]).select(
            F.lit("temp_itens_natureza_despesa").alias("dataset"), "file_name", "url")
        parts = [details.filter(F.col("dataset") == F.lit("temp_atas_unidades_id")), accounts]
    else:
        raise ValueError(f"no wave {wave}")
    out = std(parts[0])
    for p in parts[1:]:
        out = out.unionByName(std(p))
    return out


def run_waves(spark: SparkSession, stored: DataFrame, units: DataFrame, transport: Callable[[dict], tuple], out_log: str,
              as_of: dt.datetime, waves: tuple[int, ...] = (1, 2, 3), datasets: tuple[str, ...] | None = None,
              **options) -> DataFrame:
    """Run ingestion waves in order over the ``stored`` attempts, each planned from
    the lake as left by the previous one; ``datasets`` restricts the requests to
    some lake folders.  Returns the attempts appended."""
    def page_facts(attempts: DataFrame) -> DataFrame:
        return files.kept(planning.page_facts(attempts), files.scratch_folder(spark, "page-facts"))

    # Stored pages are read once for all waves; later ones add what was appended.
    facts = page_facts(with_appended(stored, out_log))
    appended = None
    for wave in waves:
        lake = with_appended(stored, out_log)
        tasks = wave_tasks(spark, lake, units, wave)
        if datasets:
            tasks = tasks.filter(F.col("dataset").isin(*datasets))
        written = run_requests(spark, lake, tasks, transport, out_log, as_of, facts=facts, **options)
        facts = facts.unionByName(page_facts(written))
        appended = written if appended is None else appended.unionByName(written)
    return appended


def run_report(requests: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per dataset of a run: files planned, skipped because their stored page was
    fresh, fetched and failed, and the records fetched.  ``requests`` is what the run
    noted in its ``requests_log``, ``attempts`` what it appended."""
    answers = E.parse_attempts(attempts).filter("ok").select("dataset", "file_name", E.result_count("doc").alias("n"))
    return requests.join(answers, ["dataset", "file_name"], "left").groupBy("dataset").agg(
        F.count("*").alias("planned"), F.count_if("reused").alias("skipped"), F.count("n").alias("fetched"),
        F.count_if(~F.col("reused") & F.col("n").isNull()).alias("failed"), F.coalesce(F.sum("n"), F.lit(0)).alias("records"))


def fetch_summary(attempts: DataFrame) -> DataFrame:
    """Per dataset: requests stored, successes, failures, records fetched and a failure flag."""
    facts = E.parse_attempts(attempts).select("dataset", "ok", E.result_count("doc").alias("n"))
    return facts.groupBy("dataset").agg(
        F.count("*").alias("stored"), F.count_if("ok").alias("successes"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.sum(F.when(F.col("ok"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("records"),
    ).withColumn("any_failure", F.col("failures") > 0)
