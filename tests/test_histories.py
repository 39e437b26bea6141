"""Purchase versions, table changes, price comparisons and classified items against
plain loops."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from procurelake.operators import periods
from procurelake.plans import changes, classification, history, prices, versions
from procurelake.sources import logs


def test_days_in_periods(spark):
    day = dt.date(2024, 2, 1)
    spans = [(day + dt.timedelta(a), day + dt.timedelta(b)) for a in range(-9, 9) for b in range(-9, 9)]
    spans += [(dt.date(1, 1, 1), dt.date(9999, 12, 31)), (None, day), (day, day)]
    days = [(day + dt.timedelta(i),) for i in range(-12, 13)] + [(dt.date(1, 1, 1),), (dt.date(9999, 12, 31),)]
    left = spark.createDataFrame(spans, "a date, b date").select("a", "b", F.explode(periods.blocks_of_period(F.col("a"), F.col("b"))).alias("block"))
    right = spark.createDataFrame(days, "d date").select("d", F.explode(periods.blocks_with_day(F.col("d"))).alias("block"))
    expected = Counter((a, b, d) for a, b in spans for (d,) in days if a and a <= d <= b)
    assert Counter(map(tuple, left.join(right, "block").select("a", "b", "d").collect())) == expected


def date_of(text, patterns=("%Y-%m-%d",)):
    for pattern in patterns:
        try:
            if text and len(text) == 10:
                return dt.datetime.strptime(text, pattern).date()
        except ValueError:
            pass
    return None


def test_offers_with_ties_and_of_the_own_purchase(spark):
    bought = spark.createDataFrame(
        [("i1", "p1", "7", "Material", dt.date(2024, 5, 1), Decimal(2), Decimal(10)), ("i2", "p2", "7", "Material", dt.date(2024, 5, 1), Decimal(1), Decimal(4))],
        "id_item string, id_compra string, codigo string, tipo string, day date, quantidade decimal(38,6), valor_homologado decimal(38,6)")
    offers = [("p1", "a0", 3), ("p2", "a2", 4), (None, "a1", 4), ("", None, 4), ("p3", "a9", 4), ("p3", "a9", 4)]
    table = spark.createDataFrame([(o, a, "7", "Material", "2024-05-01", "2024-05-01", Decimal(p)) for o, a, p in offers],
                                  "id_compra string, id_ata_pncp string, material_cod string, tipo_de_item string, data_vigencia_inicio string, "
                                  "data_vigencia_fim string, valor_unitario decimal(38,6)")
    rows = prices.missed_agreement_prices_of(bought, table).collect()
    assert sorted((r.id_item, r.menor_preco, r.id_ata_pncp, r.economia) for r in rows) == [("i1", 4, "a1", 12), ("i2", 3, "a0", 1)]


def classified(item_rows, example_rows):
    """(id, text) and (class, text) rows compared one by one."""
    def words(text):
        return frozenset(re.findall(r"[^\W_]+", (text or "").lower()))

    examples = Counter((words(text), int(code)) for code, text in example_rows if code and re.fullmatch("[0-9]+", code.strip()) and int(code))
    memory, out = {}, []
    for key, text in item_rows:
        own = words(text)
        if own not in memory:
            near = [(len(own & w) / len(own | w), code, n) for (w, code), n in examples.items() if own & w]
            top = max((s for s, _, _ in near), default=0)
            votes = Counter()
            for s, code, n in near:
                votes[code] += n * (s == top)
            memory[own] = (str(min(votes, key=lambda c: (-votes[c], c))), top) if top >= 0.6 else (None, None)
        out.append((key, *memory[own]))
    return out


def test_classes_by_votes_and_ties(spark):
    items = [("a", "Papel A4, branco"), ("b", "branco papel PAPEL a4!"), ("c", "caneta azul fina nova"), ("d", ""), ("e", "é só"), ("f", "e so")]
    examples = [("0012", "papel a4 branco"), (" 12 ", "PAPEL branco a4"), ("9", "papel branco a4"), ("x", "é só"), ("0", "é só"),
                ("30", "caneta azul fina"), ("4", "caneta azul nova"), (None, "e so")]
    got = classification.classify_items(
        spark.createDataFrame([(k, t, "Material") for k, t in items], "id_item string, descricao string, tipo_de_item string"),
        spark.createDataFrame(examples, "codigo_pdm string, material_nome string"))
    assert sorted(map(tuple, got.collect())) == sorted(classified(items, examples)) == [
        ("a", "12", 1.0), ("b", "12", 1.0), ("c", "4", 0.75), ("d", None, None), ("e", None, None), ("f", None, None)]


def test_record_changes_join_no_record_texts(spark):
    log = spark.createDataFrame([], logs.LOG_SCHEMA)
    nodes, texts = [history.record_changes_of(log)._jdf.queryExecution().analyzed()], set()
    while nodes:
        node = nodes.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Join":
            sides = [T.StructType.fromJson(json.loads(c.schema().json())) for c in children]
            texts |= {f.name for side in sides for f in side if f.dataType == T.StringType()}
        nodes += children
    assert texts <= {"dataset", "file_name"}
