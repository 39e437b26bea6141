"""Lake-level jobs: scanning, current state, record explosion and integrity
audits over the five attempt logs.

Every job first reduces each attempt to a few narrow facts computed from its
parsed document (status, counts, times), so shuffles never carry the JSON
content; re-delivered copies of an attempt are dropped by ``attempt_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procurelake.functions import json_values as J
from procurelake.operators import envelopes as E
from procurelake.operators import state as S
from procurelake.plans import lake
from procurelake.sources import files, logs

UNKNOWN_STATUS = "DESCONHECIDO"
NO_URL = "URL não registrada"
SAMPLE_PAGES = 2
PROFILE_PAGES = 5
PROFILE_VALUE_CHARS = 120


def attempt_facts(log: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Narrow per-attempt facts: key columns, ``status``, ``ok``, ``is_object``
    and the ``extra`` expressions (which may read the parsed ``doc``)."""
    parsed = E.parse_attempts(log)
    cols = ["attempt_id", "dataset", "file_name", "fetched_at", "status", "ok", "is_object"]
    return parsed.select(*cols, *[c.alias(n) for n, c in (extra or {}).items()])


def current_attempt_facts(log: DataFrame, extra: dict[str, Column] | None = None,
                          count_attempts: bool = False) -> DataFrame:
    """Current attempt per file (success first, see ``state``) with its facts."""
    facts = attempt_facts(log, extra)
    return S.current_attempts(facts, ["is_object", *(extra or {}).keys()], count_attempts=count_attempts)


# ---------------------------------------------------------------- scan and state

def scan_envelopes_of(log: DataFrame) -> DataFrame:
    """Every distinct attempt with its envelope metadata parsed; corrupt
    contents (not a JSON object) are flagged and carry no metadata."""
    parsed = E.parse_attempts(log)
    readable = F.col("is_object")
    out = parsed.select(
        "attempt_id", "dataset", "file_name",
        E.page_number("file_name").alias("page"),
        "fetched_at",
        F.when(readable, E.metadata_url("doc")).alias("url"),
        F.when(readable, E.extraction_time("doc")).alias("extracted_at"),
        F.when(readable, F.col("status")).alias("status"),
        F.when(readable, E.pages_left("doc")).alias("pages_left"),
        F.when(readable, E.envelope_record_count("doc")).otherwise(F.lit(0)).cast("bigint").alias("n_records"),
        (~readable).alias("is_corrupt"),
    )
    return S.distinct_attempts(out)


def scan_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Read every stored attempt with its envelope metadata parsed and corrupt files flagged."""
    return scan_envelopes_of(logs.read_logs(spark, folder))


def lake_state_of(log: DataFrame) -> DataFrame:
    """Last good state: per file its current attempt and the number of attempts."""
    cur = current_attempt_facts(log, count_attempts=True)
    return cur.select("dataset", "file_name", "attempt_id", "fetched_at", "status", "ok", "attempts")


def current_lake_state(spark: SparkSession, folder: str) -> DataFrame:
    """Last good state of the lake, never replacing a success with a failure."""
    return lake_state_of(logs.read_logs(spark, folder))


def explode_records_of(log: DataFrame) -> DataFrame:
    pages = S.current_pages(E.parse_attempts(log))
    recs = pages.select("dataset", "file_name", "attempt_id",
                        F.posexplode(E.records_array("doc")).alias("pos", "record"))
    as_map = F.try_variant_get("record", "$", "map<string,variant>")
    return recs.select(
        "dataset", "file_name", "attempt_id", F.col("pos").cast("int").alias("pos"),
        F.to_json("record").alias("record"),
        F.when(as_map.isNotNull(), F.size(as_map)).cast("int").alias("n_fields"),
    )


def explode_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every current successful page, with its position."""
    return explode_records_of(logs.read_logs(spark, folder))


# ---------------------------------------------------------------- audits

def non_empty_pages_of(log: DataFrame) -> DataFrame:
    cur = current_attempt_facts(log, {"n_records": E.data_record_count("doc")})
    return cur.filter(F.col("n_records") > 0).select("dataset", "file_name", "attempt_id", "n_records")


def non_empty_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages that actually hold data, with their record counts."""
    return non_empty_pages_of(logs.read_logs(spark, folder))


def lake_health_of(log: DataFrame) -> DataFrame:
    cur = current_attempt_facts(log)
    readable = F.col("is_object")
    return cur.groupBy("dataset").agg(
        F.count_if(readable).alias("total"),
        F.count_if(readable & F.col("ok")).alias("success"),
        F.count_if(readable & ~F.col("ok")).alias("failure"),
        F.count_if(~readable).alias("unreadable"),
    )


def lake_health(spark: SparkSession, folder: str) -> DataFrame:
    """Integrity report: per dataset, current pages that succeeded, failed or cannot be read."""
    return lake_health_of(logs.read_logs(spark, folder))


def failed_requests_of(log: DataFrame) -> DataFrame:
    url = J.path("doc", "$.metadata.url_consultada")
    endpoint = F.when(url.isNull(), F.lit(NO_URL)).otherwise(F.substring_index(J.as_text(url), "?", 1))
    cur = current_attempt_facts(log, {"endpoint": endpoint})
    return cur.filter(F.col("is_object") & ~F.col("ok")).select(
        "dataset", "file_name", F.coalesce("status", F.lit(UNKNOWN_STATUS)).alias("status"), "endpoint"
    )


def failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages whose current attempt failed, with the endpoint that failed."""
    return failed_requests_of(logs.read_logs(spark, folder))


def sample_pages_of(log: DataFrame, k: int = SAMPLE_PAGES) -> DataFrame:
    """First ``k`` current pages with data per dataset, by file name.  The rank
    filter plans as a window group limit, so each task keeps only its top k
    before the shuffle."""
    cur = current_attempt_facts(log, {"n_records": E.data_record_count("doc", root_result=False)}).filter(
        F.col("n_records") > 0)
    ranked = cur.withColumn("rank", F.row_number().over(Window.partitionBy("dataset").orderBy("file_name")))
    return ranked.filter(F.col("rank") <= k).select(
        "dataset", F.col("rank").cast("int").alias("rank"), "file_name", "attempt_id",
        F.concat(F.upper("dataset"), F.lit("_"), F.col("file_name")).alias("label"),
    )


def sample_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pick the first stored pages with data from every dataset as labelled samples."""
    return sample_pages_of(logs.read_logs(spark, folder))


def _record_list(doc: str) -> Column:
    """``respostas.resultado`` (an object as a one-element list), else
    ``respostas`` when it is itself a list."""
    respostas = J.path(doc, "$.respostas")
    return F.when(J.is_object(respostas), E.records_array(doc)).otherwise(
        F.try_variant_get(respostas, "$", "array<variant>")
    )


def profile_fields_of(log: DataFrame, k: int | None = PROFILE_PAGES) -> DataFrame:
    """Per dataset the first ``k`` current pages with data (every such page
    when ``k`` is None): record count and every field of the first record with
    its value as JSON, cut to 120 characters plus ``...``.  A dataset without
    such pages gives one empty row."""
    first_record = F.get(_record_list("doc"), 0)
    facts = {
        "n_records": E.data_record_count("doc", root_result=False),
        "first": F.try_variant_get(first_record, "$", "map<string,variant>"),
        "n_list": F.size(_record_list("doc")),
    }
    cur = current_attempt_facts(log, facts).filter(F.col("n_records") > 0)
    if k is None:
        chosen = cur
    else:
        ranked = cur.withColumn("_rank", F.row_number().over(Window.partitionBy("dataset").orderBy("file_name")))
        chosen = ranked.filter(F.col("_rank") <= k)
    fields = chosen.select(
        "dataset", "file_name", F.col("n_list").cast("bigint").alias("n_records"),
        F.explode("first").alias("field", "v"),
    )
    text = F.to_json("v")
    profiled = fields.select(
        "dataset", "file_name", "n_records", "field",
        F.when(F.length(text) > PROFILE_VALUE_CHARS, F.concat(F.substring(text, 1, PROFILE_VALUE_CHARS), F.lit("...")))
        .otherwise(text).alias("value"),
    )
    datasets = log.select("dataset").distinct()
    empty = datasets.join(chosen.select("dataset").distinct(), "dataset", "left_anti").select(
        "dataset", F.lit(None).cast("string").alias("file_name"), F.lit(0).cast("bigint").alias("n_records"),
        F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value"),
    )
    return profiled.unionByName(empty)


def profile_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Field profile of sampled pages per dataset."""
    return profile_fields_of(logs.read_logs(spark, folder))


def quarantine_reasons(log: DataFrame) -> DataFrame:
    """Per distinct attempt, the array of reasons it fails the envelope schema
    (empty for a valid attempt)."""
    parsed = E.parse_attempts(log)
    doc = F.col("doc")
    is_json = F.when(doc.isNull(), F.try_parse_json("content").isNotNull()).otherwise(F.lit(True))
    meta_status = J.path("doc", "$.metadata.status")
    meta_url = J.path("doc", "$.metadata.url_consultada")
    meta_time = F.try_variant_get("doc", "$.metadata.data_extracao", "string")
    respostas = J.path("doc", "$.respostas")
    result = E.result_value("doc")
    result_list = F.try_variant_get(result, "$", "array<variant>")
    result_is_object = J.is_object(result)
    bad_shape = ~F.coalesce(J.is_object(respostas) & (result_list.isNotNull() | result_is_object), F.lit(False))
    empty_with_pages = F.coalesce((E.pages_left("doc") > 0) & (F.size(result_list) == 0), F.lit(False))
    obj = F.col("is_object")

    def reason(cond: Column, name: str) -> Column:
        return F.when(cond, F.lit(name))

    reasons = F.array_compact(F.array(
        reason(~is_json, "unparseable"),
        reason(is_json & ~obj, "not_object"),
        reason(obj & J.is_json_null(meta_status), "no_status"),
        reason(obj & J.is_json_null(meta_url), "no_url"),
        reason(obj & E.extraction_time("doc").isNull(), "bad_time"),
        reason(F.col("ok") & bad_shape, "bad_shape"),
        reason(F.col("ok") & empty_with_pages, "empty_with_pages_left"),
    ))
    return parsed.select("attempt_id", "dataset", "file_name", E.once(reasons).alias("reasons"))


def split_valid_attempts(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid attempts unchanged, quarantined ``(attempt_id, reason, dataset, file_name)``)."""
    reasons = quarantine_reasons(log)
    bad = S.distinct_attempts(reasons.filter(F.size("reasons") > 0).select("attempt_id", "dataset", "file_name", "reasons"))
    quarantined = bad.select("attempt_id", F.explode("reasons").alias("reason"), "dataset", "file_name")
    return without_attempts(log, bad), quarantined


def without_attempts(log: DataFrame, bad: DataFrame) -> DataFrame:
    return log.join(bad.select("attempt_id"), "attempt_id", "left_anti")


def write_quarantine(log: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid attempts and quarantined reasons as two Parquet tables."""
    _, quarantined = split_valid_attempts(log)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    # Read back, so that no attempt is parsed twice.
    written = log.sparkSession.read.schema(quarantined.schema).parquet(quarantine_path)
    without_attempts(log, written).write.mode("overwrite").parquet(valid_path)


def quarantine_bad_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Split the logs into two new tables, the valid attempts and those failing
    the envelope schema, and return the latter, one row per reason."""
    out = files.scratch_folder(spark, "quarantine")
    write_quarantine(logs.read_logs(spark, folder), files.join(out, "valid"), files.join(out, "quarantined"))
    return spark.read.parquet(files.join(out, "quarantined"))


def attempt_history_of(log: DataFrame) -> DataFrame:
    """Retry profile per file.  Failures after the last success are counted by
    joining pre-aggregated failure counts per (file, time) to the per-file
    last success, so a file with many retries is combined map-side first."""
    facts = S.distinct_attempts(attempt_facts(log).select("attempt_id", "dataset", "file_name", "fetched_at", "ok"))
    per_file = facts.groupBy("dataset", "file_name").agg(
        F.count("*").alias("attempts"),
        F.count_if("ok").alias("successes"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max(F.when(F.col("ok"), F.col("fetched_at"))).alias("last_success_at"),
    ).withColumn("failures", F.col("attempts") - F.col("successes"))
    fail_times = facts.filter(~F.col("ok")).groupBy("dataset", "file_name", "fetched_at").agg(F.count("*").alias("n"))
    after = (
        fail_times.join(per_file.select("dataset", "file_name", "last_success_at"), ["dataset", "file_name"])
        .filter(F.col("last_success_at").isNull() | (F.col("fetched_at") > F.col("last_success_at")))
        .groupBy("dataset", "file_name").agg(F.sum("n").alias("failures_after_success"))
    )
    return per_file.join(after, ["dataset", "file_name"], "left").select(
        "dataset", "file_name", "attempts", "successes", "failures", "first_fetched_at", "last_success_at",
        F.coalesce("failures_after_success", F.lit(0)).cast("bigint").alias("failures_after_success"),
    )


def attempt_history(spark: SparkSession, folder: str) -> DataFrame:
    """Retry profile of every stored page."""
    return attempt_history_of(logs.read_logs(spark, folder))


def page_gaps_of(log: DataFrame) -> DataFrame:
    """Pages 1..expected of each paged request with no current successful page.
    Expected pages are generated per request and matched by an anti join on
    (dataset, request, page), so no request's page list is gathered in one place."""
    pages = S.current_pages(E.parse_attempts(log.filter(F.col("file_name").rlike(r"_p\d+\.json$"))),
                            payload=["doc"])
    stored = pages.select(
        "dataset",
        F.regexp_replace("file_name", r"_p\d+\.json$", "").alias("request_key"),
        E.page_number("file_name").alias("page"),
        F.coalesce(E.pages_left("doc"), F.lit(0)).alias("left"),
    )
    expected = stored.groupBy("dataset", "request_key").agg(F.max(F.col("page") + F.col("left")).alias("expected"))
    wanted = expected.where("expected >= 1").select("dataset", "request_key", F.explode(F.sequence(F.lit(1), F.col("expected"))).alias("page"))
    return wanted.join(stored.select("dataset", "request_key", "page"), ["dataset", "request_key", "page"], "left_anti")


def page_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness audit of paged requests: missing successful pages."""
    return page_gaps_of(logs.read_logs(spark, folder))


def run_summary_of(log: DataFrame) -> DataFrame:
    facts = S.distinct_attempts(attempt_facts(log, {"n": E.result_count("doc")}))
    return facts.groupBy("dataset", F.to_date("fetched_at").alias("run_date")).agg(
        F.count("*").alias("attempts"),
        F.count_if("ok").alias("successes"),
        F.sum(F.when(F.col("ok"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("records"),
    ).select(
        "dataset", "run_date", "attempts", "successes",
        (F.col("attempts") - F.col("successes")).alias("failures"), "records",
        (F.col("attempts") > F.col("successes")).alias("any_failure"),
    )


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and run day: attempts, successes, failures, records, failure flag."""
    return run_summary_of(logs.read_logs(spark, folder))


def approx_field_cardinality_of(log: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Per dataset and top-level record field: exact fill count and a theta-sketch
    distinct estimate of the values' compact JSON.  A theta sketch is exact
    below its nominal size (2^lg_entries values) and has a relative error near
    1/sqrt(2^lg_entries) above it; sketches merge map-side, so no value list
    is shuffled."""
    recs = lake.page_records(S.current_pages(E.parse_attempts(log)))
    fields = recs.select("dataset", F.explode(F.try_variant_get("record", "$", "map<string,variant>")).alias("field", "v"))
    value = F.when(~F.is_variant_null("v"), F.to_json("v"))
    return fields.groupBy("dataset", "field").agg(
        F.count(value).alias("filled"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_entries)), F.lit(0)).cast("double")
        .alias("approx_distinct"),
    )


def approx_field_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-lake field profile: fill counts and approximate distinct values."""
    return approx_field_cardinality_of(logs.read_logs(spark, folder))


# ---------------------------------------------------------------- reference SQL (DuckDB) for tests

# Every attempt of the five logs with its readability, status and result count,
# in DuckDB SQL over views named like the logs.
ATTEMPT_FACTS_SQL = """
WITH raw AS (
  SELECT * FROM purchase_log UNION ALL SELECT * FROM item_log UNION ALL SELECT * FROM agreement_log
  UNION ALL SELECT * FROM contract_log UNION ALL SELECT * FROM account_log
), parsed AS (
  SELECT attempt_id, dataset, file_name, fetched_at, content,
         CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' ELSE false END AS readable
  FROM raw
), facts AS (
  SELECT *,
         CASE WHEN readable THEN json_extract_string(content, '$.metadata.status') END AS status,
         CASE WHEN readable THEN CASE json_type(content, '$.respostas.resultado')
              WHEN 'ARRAY' THEN json_array_length(content, '$.respostas.resultado') WHEN 'OBJECT' THEN 1 ELSE 0 END
              ELSE 0 END AS n_records
  FROM parsed
), attempts AS (
  SELECT *, coalesce(status = 'SUCESSO', false) AS ok FROM facts
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY dataset, file_name
    ORDER BY ok DESC,
      CASE WHEN NOT ok AND dataset = 'temp_contratos' THEN -epoch_us(fetched_at) ELSE epoch_us(fetched_at) END DESC,
      CASE WHEN NOT ok AND dataset = 'temp_contratos' THEN -attempt_id ELSE attempt_id END DESC) AS rn
  FROM attempts
)
"""

CURRENT_LAKE_STATE_SQL = ATTEMPT_FACTS_SQL + """
, counts AS (SELECT dataset, file_name, count(DISTINCT attempt_id) AS attempts FROM raw GROUP BY dataset, file_name)
SELECT r.dataset, r.file_name, r.attempt_id, r.fetched_at, r.status, r.ok, c.attempts
FROM ranked r JOIN counts c USING (dataset, file_name) WHERE r.rn = 1
"""

LAKE_HEALTH_SQL = ATTEMPT_FACTS_SQL + """
SELECT dataset, count(*) FILTER (WHERE readable) AS total, count(*) FILTER (WHERE ok) AS success,
       count(*) FILTER (WHERE readable AND NOT ok) AS failure, count(*) FILTER (WHERE NOT readable) AS unreadable
FROM ranked WHERE rn = 1 GROUP BY dataset
"""

FAILED_REQUESTS_SQL = ATTEMPT_FACTS_SQL + """
SELECT dataset, file_name, coalesce(status, 'DESCONHECIDO') AS status,
       CASE WHEN json_exists(content, '$.metadata.url_consultada')
            THEN split_part(json_extract_string(content, '$.metadata.url_consultada'), '?', 1)
            ELSE 'URL não registrada' END AS endpoint
FROM ranked WHERE rn = 1 AND readable AND NOT ok
"""

RUN_SUMMARY_SQL = ATTEMPT_FACTS_SQL + """
, once AS (SELECT DISTINCT ON (attempt_id) * FROM attempts)
SELECT dataset, CAST(fetched_at AS DATE) AS run_date, count(*) AS attempts, count(*) FILTER (WHERE ok) AS successes,
       count(*) FILTER (WHERE NOT ok) AS failures, sum(CASE WHEN ok THEN n_records ELSE 0 END) AS records,
       count(*) FILTER (WHERE NOT ok) > 0 AS any_failure
FROM once GROUP BY dataset, CAST(fetched_at AS DATE)
"""

NON_EMPTY_PAGES_SQL = ATTEMPT_FACTS_SQL + """
, counted AS (
  SELECT *, CASE WHEN NOT readable THEN 0
    WHEN json_type(content, '$.respostas') = 'OBJECT' THEN n_records
    WHEN json_type(content, '$.respostas') = 'ARRAY' THEN json_array_length(content, '$.respostas')
    WHEN json_exists(content, '$.respostas') THEN CASE json_type(content, '$.resultado')
         WHEN 'ARRAY' THEN json_array_length(content, '$.resultado') WHEN 'OBJECT' THEN 1 ELSE 0 END
    ELSE 0 END AS data_records
  FROM ranked WHERE rn = 1
)
SELECT dataset, file_name, attempt_id, data_records AS n_records FROM counted WHERE data_records > 0
"""

ATTEMPT_HISTORY_SQL = ATTEMPT_FACTS_SQL + """
, once AS (SELECT DISTINCT ON (attempt_id) * FROM attempts),
per_file AS (
  SELECT dataset, file_name, count(*) AS attempts, count(*) FILTER (WHERE ok) AS successes,
         count(*) FILTER (WHERE NOT ok) AS failures, min(fetched_at) AS first_fetched_at,
         max(fetched_at) FILTER (WHERE ok) AS last_success_at
  FROM once GROUP BY dataset, file_name
)
SELECT p.dataset, p.file_name, p.attempts, p.successes, p.failures, p.first_fetched_at, p.last_success_at,
       (SELECT count(*) FROM once o WHERE o.dataset = p.dataset AND o.file_name = p.file_name AND NOT o.ok
          AND (p.last_success_at IS NULL OR o.fetched_at > p.last_success_at)) AS failures_after_success
FROM per_file p
"""
