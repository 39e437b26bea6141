"""Golden cases of envelope parsing, purchase states, page gaps, contract
replies, page chains and file exports.  All envelopes are made up."""

import datetime as dt
import json
from decimal import Decimal

import pytest

import lakes
from procurelake.operators import envelopes
from procurelake.plans import analytics, audits, exports, history, ingest, planning
from procurelake.sources import api, files, logs

NOW = dt.datetime(2026, 1, 2, 3, 4, 5)


def envelope(records, left=0, status="SUCESSO", url="http://x/?pagina=1"):
    return json.dumps({"metadata": {"url_consultada": url, "data_extracao": "2026-01-02 03:04:05", "status": status},
                       "respostas": {"resultado": records, "paginasRestantes": left}})


def log(spark, rows):
    return spark.createDataFrame([(i, d, n, NOW, c) for i, (d, n, c) in enumerate(rows, 1)], logs.LOG_SCHEMA)


def test_only_one_whole_document_counts(spark):
    good = envelope([{"a": 1}])
    cases = {good: True, f"  {good}\n": True, good + " xyz": False, good + good: False, good + "}": False, good[:-1]: False,
             "null": False, '{"metadata": {"status": "x", "status": "SUCESSO"}}': True}
    rows = envelopes.parse_attempts(log(spark, [("d", str(i), c) for i, c in enumerate(cases)])).orderBy("attempt_id").collect()
    assert [r.is_object for r in rows] == list(cases.values())


def test_only_whole_final_states_close_a_purchase(spark):
    page = envelope([{"situacaoCompraIdPncp": s} for s in (3, 4, 5, 3.7, "3", None, 1)])
    row = planning.volatile_pages(log(spark, [("temp_compras_14133", "pncp_X_5_2025_p1.json", page)])).first()
    assert (row.n_records, row.open_records) == (7, 4)


def test_page_zero_expects_nothing(spark):
    rows = [("temp_atas_arp", "atas_X_2025_p0.json", envelope([{}])), ("temp_atas_arp", "atas_Y_2025_p2.json", envelope([{}], 1))]
    assert {(r.request_key, r.page) for r in audits.page_gaps_of(log(spark, rows)).collect()} == {("atas_Y_2025", 1), ("atas_Y_2025", 3)}


@pytest.mark.parametrize("reply, is_list, records", [
    ([{"id": 1}], True, [{"id": 1, "s": 2}]), ({"data": [{"id": 1}]}, True, [{"id": 1, "s": 2}]),
    ({"_embedded": {"contratos": [{"id": 1}]}}, True, [{"id": 1, "s": 2}]), ({"_embedded": {}}, True, []),
    ({"data": "2026"}, False, [{"data": "2026", "s": 2}]), ({"id": 1}, True, [{"id": 1, "s": 2}]),
])
def test_contract_records(reply, is_list, records):
    assert api.contract_records(reply, {"s": 2}, is_list) == records


def test_pages_behind_fresh_pages_are_followed(spark, scratch_dir):
    name, url = "itens_9_pncp_p{}.json", "http://x/?pagina={}"
    lake = log(spark, [("temp_itens_14133_id", name.format(1), envelope([{}], 3, url=url.format(1))),
                       ("temp_itens_14133_id", name.format(2), envelope([], status="FALHA", url=url.format(2))),
                       ("temp_itens_14133_id", name.format(3), envelope([{}], 1, url=url.format(3)))])

    def transport(task):
        page = int(task["url"].rpartition("=")[2])
        return 200, json.dumps({"resultado": [{}], "paginasRestantes": 4 - page}), None

    tasks = lake.limit(1).selectExpr("dataset", f"'{name.format(1)}' as file_name", f"'{url.format(1)}' as url")
    got = ingest.run_requests(spark, lake, tasks, transport, scratch_dir + "/log", NOW, partitions=1, clock=NOW.isoformat(), sleep=False)
    # Page 1 and page 3 are stored and fresh; page 2 had failed and page 4 is new.
    assert {r.file_name for r in got.collect()} == {name.format(2), name.format(4)}


def test_number_spelling_is_no_change(spark):
    content = '{"metadata": {"status": "SUCESSO"}, "respostas": {"resultado": [{"a": %s, "b": "1e2 \\" 5", "c": [%s]}]}}'
    values = [("100", "-0.5"), ("1e2", "-5E-1"), ("100.0", "-0.50"), ("1.01e2", "-0.5")]
    pages = [(i, "temp_atas_arp", "a_p1.json", f"2026-01-0{i + 1} 00:00:00", content % v) for i, v in enumerate(values)]
    rows = history.record_changes_of(lakes.log(spark, pages)).collect()
    assert [(r.attempt_id, r.added, r.removed) for r in rows] == [(3, 1, 1)]


def test_totals_are_rounded_once(spark):
    items = spark.createDataFrame([("s", "p", Decimal("0.000001"), Decimal("0.4"))] * 5 + [("s", "p", Decimal(10) ** 13, Decimal(2))],
                                  "fornecedor_cnpj string, id_compra string, quantidade decimal(38,6), valor_homologado decimal(38,6)")
    assert analytics.supplier_awards_of(items).first().total_homologado == Decimal("20000000000000.000002")


def test_export_writes_what_it_returns(spark, data_dir, scratch_dir):
    rows = exports.export_expense_accounts(spark, f"{data_dir}/odd", scratch_dir)
    back = files.read_bi_csv(spark, f"{scratch_dir}/banco_naturezas_despesa.csv", rows.schema)
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
