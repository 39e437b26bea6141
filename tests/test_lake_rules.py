"""Golden cases on tiny made-up lakes: last-good state, freshness rules,
multi-source fusion, key repair and the balance reconciliation."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from lakes import envelope, log, write_lake
from procurelake.operators import envelopes as E
from procurelake.operators import state as S
from procurelake.plans import agreements, analytics, audits, contracts, lake, planning, purchases
from procurelake.streaming import incremental


def current(spark, rows):
    return {r.file_name: (r.attempt_id, r.status) for r in
            S.current_attempts(E.parse_attempts(log(spark, rows))).collect()}


def test_success_never_replaced_by_failure(spark):
    ok, bad = envelope([{"a": 1}]), envelope(status="FALHA", respostas=None)
    rows = [
        (1, "temp_atas_arp", "f1", "2025-01-01 00:00:00", ok), (2, "temp_atas_arp", "f1", "2025-01-02 00:00:00", bad),
        (3, "temp_atas_arp", "f2", "2025-01-01 00:00:00", bad), (4, "temp_atas_arp", "f2", "2025-01-02 00:00:00", ok),
        (5, "temp_atas_arp", "f3", "2025-01-01 00:00:00", bad), (6, "temp_atas_arp", "f3", "2025-01-02 00:00:00", bad),
        (7, "temp_contratos", "c3", "2025-01-01 00:00:00", bad), (8, "temp_contratos", "c3", "2025-01-02 00:00:00", bad),
    ]
    got = current(spark, rows)
    assert got["f1"][0] == 1 and got["f2"][0] == 4 and got["f3"][0] == 6
    assert got["c3"][0] == 7  # contract lists keep the first failure


def test_late_rows_count_by_fetch_time_and_copies_once(spark):
    ok = envelope([{"a": 1}])
    rows = [
        (9, "temp_atas_arp", "f", "2025-01-01 00:00:00", ok),   # appended late, fetched first
        (5, "temp_atas_arp", "f", "2025-01-05 00:00:00", ok),
        (5, "temp_atas_arp", "f", "2025-01-05 00:00:00", ok),   # re-delivered copy
    ]
    cur = S.current_attempts(E.parse_attempts(log(spark, rows)), count_attempts=True).first()
    assert (cur.attempt_id, cur.attempts) == (5, 2)


def test_truncated_success_is_not_a_success(spark):
    text = envelope([{"a": 1}])[:-5]  # made-up truncated file
    got = current(spark, [(1, "temp_atas_arp", "f", "2025-01-01 00:00:00", text)])
    assert got["f"] == (1, None)


def test_freshness_boundaries(spark):
    as_of = dt.datetime(2026, 3, 31, 12, 0, 0)
    rows = [
        (1, "temp_atas_saldos_id", "saldo_p1.json", "2026-03-28 12:00:00", envelope([{"x": 1}], when="2026-03-28 12:00:00")),
        (2, "temp_contratos", "contratos_uasg_1.json", "2026-03-30 12:00:00",
         envelope([{"id": 1}], when="30/03/2026 12:00:00")),
        (3, "temp_compras_14133", "pncp_a_p1.json", "2026-03-24 12:00:00",
         envelope([{"situacaoCompraIdPncp": 3}, {"situacaoCompraIdPncp": 4}], when="2026-03-24 12:00:00")),
        (4, "temp_compras_14133", "pncp_b_p1.json", "2026-03-24 12:00:00",
         envelope([{"situacaoCompraIdPncp": 3}, {"situacaoCompraIdPncp": None}], when="2026-03-24 12:00:00")),
        (5, "temp_compras_14133", "pncp_c_p1.json", "2026-03-24 12:00:00", envelope([], when="2026-03-24 12:00:00")),
        (6, "temp_atas_arp", "atas_p1.json", "2026-03-31 01:00:00", envelope([{"x": 1}])),
    ]
    got = {r.file_name: (r.age_days, r.fresh) for r in planning.flag_fresh(log(spark, rows), as_of).collect()}
    assert got["saldo_p1.json"] == (3, False)          # balances: under 3 days only
    assert got["contratos_uasg_1.json"] == (1, True)  # contract lists: up to 1 day
    assert got["pncp_a_p1.json"][1] is True            # all purchases final
    assert got["pncp_b_p1.json"][1] is False           # an open (null) state at 7 days
    assert got["pncp_c_p1.json"][1] is True            # empty page
    assert got["atas_p1.json"][1] is True              # same calendar day


def test_next_pages(spark):
    rows = [
        (1, "temp_compras_legado", "pregao_RT_2020_p1.json", "2025-01-01 00:00:00", envelope([{"a": 1}], pages_left=2)),
        (2, "temp_compras_legado", "pregao_RT_2021_p1.json", "2025-01-01 00:00:00", envelope([], pages_left=2)),
        (3, "temp_itens_legado_id", "itens_1_E2_p1.json", "2025-01-01 00:00:00", envelope([{"a": 1}], pages_left=2)),
    ]
    got = [(r.file_name, r.next_page, r.next_file_name) for r in planning.next_pages(log(spark, rows)).collect()]
    assert got == [("pregao_RT_2020_p1.json", 2, "pregao_RT_2020_p2.json")]


def test_records_as_structs_of_some_fields(spark):
    mixed = envelope([{"a": 0, "b": "x", "c": 1}, 5, None, {"c": 2}])
    rows = [(1, "temp_atas_arp", "f1", "2025-01-01 00:00:00", mixed),
            (2, "temp_atas_arp", "f2", "2025-01-01 00:00:00", envelope(respostas={"resultado": {"b": "alone"}})),
            (3, "temp_atas_arp", "f3", "2025-01-01 00:00:00", envelope(respostas={"resultado": "text"}))]
    records = lake.page_records(lake.current_pages(log(spark, rows)), ["b", "a"])
    got = records.select("file_name", "pos", F.to_json("record.b").alias("b"), F.to_json("record.a").alias("a")).collect()
    assert sorted(got, key=lambda r: r[:2]) == [("f1", 0, '"x"', "0"), ("f1", 1, None, None), ("f1", 2, None, None),
                                                ("f1", 3, None, None), ("f2", 0, '"alone"', None)]


def _purchase_lake(spark, tmp, purchase_rows, item_rows=()):
    rows = [(i + 1, ds, fn, "2025-01-01 00:00:00", envelope(recs)) for i, (ds, fn, recs) in enumerate(purchase_rows)]
    irows = [(100 + i, ds, fn, "2025-01-01 00:00:00", envelope(recs)) for i, (ds, fn, recs) in enumerate(item_rows)]
    return write_lake(spark, tmp, {"purchase_log": rows, "item_log": irows})


def test_master_and_survivorship(spark, scratch_dir):
    # Made-up purchase records of one purchase in two feeds.
    folder = _purchase_lake(spark, scratch_dir, [
        ("temp_compras_14133", "pncp_RT_pregao_2024_p1.json",
         [{"idCompra": "7", "valorTotalEstimado": 0, "unidadeOrgaoCodigoUnidade": " 900000 ", "modalidadeNome": "Outras"}]),
        ("temp_compras_legado", "dispensa_RT_2024_p1.json",
         [{"id_compra": "7", "vr_estimado": 50, "no_responsavel_decl_disp": "Ana", "co_modalidade_licitacao": 6}]),
    ])
    row = purchases.build_purchases(spark, folder).first()
    assert row.origem_master == "PNCP" and row.valor_estimado == Decimal("0")
    assert row.responsavel_declaracao == "Ana" and row.lei_14133 is True
    assert (row.uasg, row.sigla_campus) == ("900000", "RT")
    assert row.modalidade == "Outras"  # code read from the master only, and PNCP has none


def test_modality_rescue_and_code_table(spark, scratch_dir):
    folder = _purchase_lake(spark, scratch_dir, [
        ("temp_compras_legado", "outrasmodalidades_RT_2020_p1.json",
         [{"id_compra": "1", "nome_modalidade": "Outras"}, {"id_compra": "2"}, {"id_compra": "3"}]),
        ("temp_compras_legado", "dispensa_RT_2020_p1.json",
         [{"id_compra": "2", "co_modalidade_licitacao": 6}, {"id_compra": "3", "co_modalidade_licitacao": 4}]),
    ], item_rows=[("temp_itens_legado_id", "itens_1_E2_p1.json",
                   [{"idCompra": "", "nomeModalidade": "x"}, {"idCompra": "1", "noModalidadeLicitacao": "pregão"}])])
    got = {r.id_compra: r.modalidade for r in purchases.build_purchases(spark, folder).collect()}
    assert got == {"1": "PREGÃO", "2": "DISPENSA DE LICITAÇÃO", "3": "Outras"}


def test_agreement_items_repair_purchase_ids(spark, scratch_dir):
    rows = [
        (1, "temp_atas_arp", "atas_RT_2024_p1.json", "2025-01-01 00:00:00",
         envelope([{"numeroControlePncpAta": "A-1", "idCompra": "7"}])),
        (2, "temp_atas_itens_id", "busca_itens_1_p1.json", "2025-01-01 00:00:00",
         envelope([{"numeroControlePncpAta": "A-1", "idCompra": "", "numeroItem": "1"},
                   {"numeroControlePncpAta": "A-1", "idCompra": "8", "numeroItem": "2"}])),
    ]
    folder = write_lake(spark, scratch_dir, {"agreement_log": rows})
    got = {r.numero_item: r.id_compra for r in agreements.build_agreement_items(spark, folder).collect()}
    assert got == {"1": "7", "2": "8"}


def test_balance_reconciliation(spark):
    left = spark.createDataFrame(
        [("1/2024", "1", "100", "A", "P", Decimal("0"), None), ("1/2024", None, "100", "A", "P", Decimal(1), None),
         ("1/2024", None, "100", "B", "P", Decimal(2), None), ("2/2024", "1", "100", None, "P", None, None)],
        "numero_ata string, numero_item string, codigo_unidade string, nome_unidade string, tipo_participacao string, "
        "qtd_reservada decimal(38,6), saldo_remanejamento decimal(38,6)")
    right = spark.createDataFrame(
        [("1/2024", "1", "100", "Z", "P", Decimal(9), Decimal(1), Decimal(8), "t"),
         ("1/2024", None, "100", "Z", "P", Decimal(3), None, None, "t"),
         ("1/2024", None, "100", "Y", "P", Decimal(4), None, None, "t"),
         ("2/2024", "1", "100", "W", "P", Decimal(9), None, None, "t")],
        "numero_ata string, numero_item string, codigo_unidade string, nome_unidade string, tipo_participacao string, "
        "qtd_reservada decimal(38,6), qtd_empenhada decimal(38,6), saldo_empenho decimal(38,6), data_atualizacao_saldo string")
    out = agreements.reconcile_balances(left, right).collect()
    first = [r for r in out if r.numero_item == "1" and r.numero_ata == "1/2024"][0]
    assert first.qtd_reservada == Decimal("0") and first.nome_unidade == "A"   # 0 survives, left preferred
    assert len([r for r in out if r.numero_item is None]) == 4                    # null keys match, 2 x 2
    second = [r for r in out if r.numero_ata == "2/2024"][0]
    assert (second.nome_unidade, second.qtd_reservada) == ("W", Decimal("9"))     # null falls back to right
    empty_left = agreements.reconcile_balances(left.limit(0), right).count()
    assert empty_left == 4


def test_contract_without_supplier_is_kept(spark, scratch_dir):
    rows = [(1, "temp_contratos", "contratos_uasg_900000.json", "2025-01-01 00:00:00",
             envelope([{"id": 10, "fornecedor": None, "numero": "1/2024", "origem_sigla": "RT"},
                       {"id": 11, "fornecedor": {"nome": "ACME"}, "numero_contrato": "", "numero": "2/2024"}],
                      when="01/01/2025 00:00:00"))]
    folder = write_lake(spark, scratch_dir, {"contract_log": rows})
    got = {r.id_contrato: r for r in contracts.build_contracts(spark, folder).collect()}
    assert got["10"].fornecedor_nome == "" and got["11"].fornecedor_nome == "ACME"
    assert got["11"].numero == "2/2024"
    assert got["10"].link_responsaveis.endswith("/api/contrato/10/responsaveis")


def test_envelope_shapes(spark):
    docs = [json.dumps({"respostas": {"resultado": {"a": 1}}}), json.dumps({"respostas": [{"a": 1}, {"b": 2}]}),
            json.dumps({"respostas": None, "resultado": [{"a": 1}]}), json.dumps({"respostas": {"resultado": "x"}})]
    doc = F.parse_json("c")
    df = spark.createDataFrame([(d,) for d in docs], "c string").select(
        E.result_count(doc).alias("n"), E.data_record_count(doc).alias("d"))
    got = [(r.n, r.d) for r in df.collect()]
    # Records for builders come only from respostas.resultado; a list-shaped
    # respostas or a root resultado still counts as data for the audits.
    assert got == [(1, 1), (0, 2), (0, 1), (0, 0)]


def test_unit_spend_by_expense_group(spark):
    # Made-up agreement numbers, units and material classes.
    dec = "decimal(38,6)"
    balances = spark.createDataFrame(
        [("1/2024", "1", "100", Decimal("2"), Decimal("1")),      # one price, one group
         ("1/2024", "2", "100", Decimal("3"), None),              # two prices under one number
         ("2/2024", "1", "100", Decimal("1"), Decimal("1")),      # classes in two groups
         ("3/2024", "1", "200", Decimal("5"), Decimal("5")),      # no agreement item at all
         (None, "1", "200", Decimal("7"), None),                  # null agreement number
         ("1/2024", "1", "200", Decimal("0.5"), Decimal("0.25"))],
        f"numero_ata string, numero_item string, codigo_unidade string, qtd_reservada {dec}, qtd_empenhada {dec}")
    agreement_items = spark.createDataFrame(
        [("1/2024", "1", "P1", Decimal("10.000001")),
         ("1/2024", "2", "P1", Decimal("4")), ("1/2024", "2", "P1", Decimal("5")),
         ("2/2024", "1", "P1", Decimal("6")), ("2/2024", "1", "P2", Decimal("6")),
         ("9/2024", "1", None, None)],
        f"numero_ata string, numero_item string, codigo_pdm string, valor_unitario {dec}")
    account_rows = spark.createDataFrame(
        [("P1", "339030", "consumo"), ("P1", "339031", "consumo"), ("P2", "449052", "permanente"), ("P3", "1", "")],
        "codigo_pdm string, codigo_natureza string, grupo string")
    out = {(r.codigo_unidade, r.grupo): r for r in
           analytics.unit_spend_by_expense_group_of(balances, agreement_items, account_rows).collect()}
    assert set(out) == {("100", "consumo"), ("100", "misto"), ("200", ""), ("200", "consumo")}
    c = out[("100", "consumo")]
    assert (c.balance_rows, c.items, c.unpriced_rows) == (2, 2, 1)
    assert (c.valor_reservado, c.valor_empenhado) == (Decimal("20.000002"), Decimal("10.000001"))
    m = out[("100", "misto")]
    assert (m.valor_reservado, m.valor_empenhado, m.unpriced_rows) == (Decimal("6"), Decimal("6"), 0)
    none = out[("200", "")]
    assert (none.balance_rows, none.items, none.unpriced_rows, none.valor_reservado) == (2, 1, 2, None)
    half = out[("200", "consumo")]
    assert (half.valor_reservado, half.valor_empenhado) == (Decimal("5.000001"), Decimal("2.500000"))


def test_envelope_checks_describe_no_nested_values(spark):
    plan = audits.quarantine_reasons(log(spark, []))._jdf.queryExecution().analyzed().toString()
    assert "try_variant_get" in plan and "schema_of_variant" not in plan


def test_refresh_parses_only_records_of_touched_keys(spark):
    # Made-up records; the one of an untouched key cannot be parsed.
    records = spark.createDataFrame([("d", "f", 0, "1", '{"a": 1}'), ("d", "f", 1, "2", "{")], incremental.RECORD_SCHEMA)
    touched = spark.createDataFrame([("1",), ("1",)], incremental.KEY_SCHEMA)
    assert [r.pos for r in incremental._parsed(records, touched).collect()] == [0]
