"""Round trips through files, streaming restarts and replays, incremental
upserts, and ingestion against an in-process fake API."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil

from pyspark.sql import functions as F

from helpers import as_multiset
from lakes import envelope, log, write_lake
from procurelake.plans import  ingest
from procurelake.sources import api, files, logs


def test_bi_csv_round_trip_with_awkward_text(spark, scratch_dir):
    # Made-up values with the characters that break naive CSV writers.
    rows = [("1", 'a;b "q"\nline', True, None), ("2", "", False, "  padded  "), ("3", None, None, "ç ã ñ")]
    df = spark.createDataFrame(rows, "id string, texto string, flag boolean, outro string")
    path = os.path.join(scratch_dir, "t.csv")
    files.write_bi_csv(df, path)
    back = files.read_bi_csv(spark, path, df.schema)
    assert as_multiset(back.collect()) == as_multiset(df.collect())
    first_part = sorted(glob.glob(os.path.join(path, "part-*.csv")))[0]
    with open(first_part, "rb") as handle:
        head = handle.read(40)
    assert head.startswith("﻿".encode()) and b"id;texto;flag;outro" in head


def fake_api():
    """In-process stand-in for a paged list API: unit 1 has two pages, any
    other unit fails.  All answers are made up for the test."""

    def answer(task):
        import json as js

        url = task["url"]
        if "unit=1" in url:
            page = 1 if "pagina=1" in url else 2
            body = {"resultado": [{"id_compra": f"{page}{i}"} for i in range(2)], "paginasRestantes": 2 - page}
            return 200, js.dumps(body), None
        return 500, None, None

    return answer


def test_fetch_follows_pages_and_stores_failures(spark, scratch_dir):
    folder = write_lake(spark, os.path.join(scratch_dir, "lake"), {})
    tasks = spark.createDataFrame(
        [("temp_compras_legado", "pregao_A_2024_p1.json", "https://api.example/l?unit=1&pagina=1", None),
         ("temp_compras_legado", "pregao_C_2024_p1.json", "https://api.example/l?unit=3&pagina=1", None)],
        "dataset string, file_name string, url string, stamp string")
    out = os.path.join(scratch_dir, "out")
    lake = logs.read_logs(spark, folder)
    written = ingest.run_requests(spark, lake, tasks, fake_api(), out, dt.datetime(2026, 3, 31),
                                  clock="2026-03-31T12:00:00", sleep=False)
    facts = {r.file_name: (r.status, r.n) for r in written.select(
        "file_name", F.get_json_object("content", "$.metadata.status").alias("status"),
        F.json_array_length(F.get_json_object("content", "$.respostas.resultado")).alias("n")).collect()}
    assert facts == {"pregao_A_2024_p1.json": ("SUCESSO", 2), "pregao_A_2024_p2.json": ("SUCESSO", 2),
                     "pregao_C_2024_p1.json": ("FALHA", None)}
    ids = [r.attempt_id for r in written.collect()]
    assert len(set(ids)) == 3 and min(ids) > 0


def test_stored_pages_are_read_once_for_all_waves(spark, scratch_dir, monkeypatch):
    stored = log(spark, [(7, "temp_compras_legado", "pregao_A_2024_p1.json", "2026-03-01 00:00:00", envelope([{"a": 1}]))])
    seen, page_facts = [], ingest.planning.page_facts

    def noted(attempts, *rules):
        seen.extend(r.attempt_id for r in attempts.select("attempt_id").collect())
        return page_facts(attempts, *rules)

    monkeypatch.setattr(ingest.planning, "page_facts", noted)
    units = spark.createDataFrame([("900001", "NA", "CAMPUS NA")], "codigo string, sigla string, nome string")
    ingest.run_waves(spark, stored, units, lambda task: (404, None, None), os.path.join(scratch_dir, "appended"),
                     dt.datetime(2026, 3, 31), waves=(2, 3), clock="2026-03-31T12:00:00", sleep=False)
    assert seen.count(7) == 1


def test_run_report_and_a_repeated_run(spark, scratch_dir):
    page = [("temp_itens_14133_id", f"itens_1_pncp_p{i}.json", "2026-03-01 00:00:00",
             envelope([{"a": i}], url=f"https://api.example/l?unit=1&pagina={i}", pages_left=5 - i)) for i in (1, 2, 4)]
    lake = log(spark, [(i, *p) for i, p in enumerate(page)])
    tasks = spark.createDataFrame([("temp_itens_14133_id", f"itens_{i}_pncp_p1.json", f"https://api.example/l?unit={i}&pagina=1", None)
                                   for i in (1, 3)], "dataset string, file_name string, url string, stamp string")

    def five_pages(task):
        number = int(task["url"].split("pagina=")[1])
        body = {"resultado": [{"a": number}], "paginasRestantes": 5 - number}
        return (200, json.dumps(body), None) if "unit=1" in task["url"] else (500, None, None)

    def run(stored, name):
        noted = os.path.join(scratch_dir, name)
        appended = ingest.run_requests(spark, stored, tasks, five_pages, noted + "-log", dt.datetime(2026, 3, 31), requests_log=noted,
                                       clock="2026-03-31T12:00:00", sleep=False)
        return appended, [tuple(r) for r in ingest.run_report(spark.read.parquet(noted), appended).collect()]

    appended, report = run(lake, "first")  # pages 1, 2 and 4 are stored, 3 and 5 are not, and unit 3 fails
    assert report == [("temp_itens_14133_id", 6, 3, 2, 1, 2)]
    assert run(lake.unionByName(appended), "second")[1] == [("temp_itens_14133_id", 6, 5, 0, 1, 0)]


def test_requests_keep_to_the_limit_of_their_feed(spark):
    tasks = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "temp_compras_14133").when(F.col("id") % 3 == 1, "temp_contratos")
                                     .otherwise("other").alias("dataset"), F.concat(F.when(F.col("id") % 2 == 0, "contratos_uasg_").otherwise(
                                         "itens_"), "id").alias("file_name"))
    parts = api.within_feed_limits(tasks).withColumn("part", F.spark_partition_id()).groupBy(
        "dataset", F.when(F.col("dataset") == "temp_contratos", F.col("file_name").startswith("contratos")).alias("lists")).agg(
        F.collect_set("part").alias("parts")).collect()
    assert {(r.dataset, r.lists): len(r.parts) for r in parts} == {
        ("temp_compras_14133", None): 2, ("temp_contratos", True): 5, ("temp_contratos", False): 15, ("other", None): 1}
    assert sum(len(r.parts) for r in parts) == len({p for r in parts for p in r.parts})


def test_fetch_retries_on_rate_limit(spark):
    calls = []

    def api_with_limit(task):
        calls.append(task["url"])
        return (429, None, None) if len(calls) < 3 else (200, json.dumps({"resultado": [{"a": 1}]}), None)

    tasks = spark.createDataFrame([("temp_atas_saldos_id", "saldo_x_p1.json", "https://api.example/s", None)],
                                  "dataset string, file_name string, url string, stamp string")
    rows = api.fetch_pages(tasks, api_with_limit, partitions=1, clock="2026-03-31T12:00:00", sleep=False).collect()
    assert len(rows) == 1 and json.loads(rows[0].content)["metadata"]["status"] == "SUCESSO"


def test_contract_responses_are_normalised_and_stamped(spark):
    def shapes(task):
        bodies = {"a": [{"id": 1}], "b": {"data": [{"id": 2}]}, "c": {"_embedded": {"contratos": [{"id": 3}]}},
                  "d": {"id": 4}}
        return 200, json.dumps(bodies[task["url"][-1]]), None

    tasks = spark.createDataFrame(
        [("temp_contratos", f"contratos_uasg_{k}.json", f"https://api.example/{k}", json.dumps({"origem_sigla": "RT"}))
         for k in "abcd"], "dataset string, file_name string, url string, stamp string")
    rows = api.fetch_pages(tasks, shapes, partitions=1, clock="2026-03-31T12:00:00", sleep=False).collect()
    got = {r.file_name: json.loads(r.content) for r in rows}
    for k, cid in zip("abcd", [1, 2, 3, 4]):
        doc = got[f"contratos_uasg_{k}.json"]
        assert doc["respostas"]["resultado"] == [{"id": cid, "origem_sigla": "RT"}]
        assert doc["metadata"]["data_extracao"] == "31/03/2026 12:00:00"
