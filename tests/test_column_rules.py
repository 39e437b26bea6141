"""Golden cases of the column rules: JSON truthiness and text, cleaning modes,
sentence case, process numbers, URL parameters, code/label split, person
names, extraction times."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from procurelake.functions import json_values as J
from procurelake.functions import text as T
from procurelake.functions import timestamps as TS


def one(spark, expr, json_text):
    return spark.createDataFrame([(json_text,)], "j string").select(expr(F.parse_json("j")).alias("v")).first()["v"]


@pytest.mark.parametrize("json_text,expected", [
    ("0", False), ("0.0", False), ('""', False), ("false", False), ("[]", False), ("{}", False), ("null", False),
    ('"0"', True), ('" "', True), ('"null"', True), ("5", True), ("true", True), ("[0]", True), ('{"a": null}', True),
    ("-0.0", False), ("0e5", False), ("0.5", True), ('"-0"', True), ('"false"', True), ('"[]"', True), ('"{}"', True),
])
def test_truthiness(spark, json_text, expected):
    assert one(spark, J.truthy, json_text) is expected


@pytest.mark.parametrize("json_text,expected", [
    ("250.0", "250"), ("12.50", "12.5"), ("1e5", "100000"), ("17", "17"), ('"x y"', "x y"), ("true", "true"),
    ("null", None), ('{"b":1,"a":2}', '{"a":2,"b":1}'),
])
def test_text_of_json_values(spark, json_text, expected):
    assert one(spark, J.as_text, json_text) == expected


@pytest.mark.parametrize("json_text,expected", [
    ('"12.50"', Decimal("12.5")), ('"1,5"', None), ("3", Decimal("3")), ("true", None), ('" 7 "', Decimal("7")),
])
def test_numbers(spark, json_text, expected):
    assert one(spark, J.as_decimal, json_text) == expected


def test_first_truthy_skips_empty_values(spark):
    df = spark.createDataFrame([("0", "5"), ('"0"', "5"), ('" "', '"x"')], "a string, b string")
    out = df.select(J.as_text(J.first_truthy(F.parse_json("a"), F.parse_json("b"))).alias("v")).collect()
    assert [r.v for r in out] == ["5", "0", " "]


@pytest.mark.parametrize("mode,expected", [
    ("delimiter", "a,b  c  d"), ("collapse", "a;b c d"), ("both", "a,b c d"),
])
def test_cleaning_modes(spark, mode, expected):
    assert one(spark, lambda v: T.clean_value(v, mode), '" a;b\\r\\nc  d "') == expected


@pytest.mark.parametrize("json_text,expected", [('"NULL"', ""), ('" null "', "null"), ("0", ""), ('"a\\t\\u00a0b"', "a b")])
def test_cleaning_empty_and_null_text(spark, json_text, expected):
    assert one(spark, lambda v: T.clean_value(v, "collapse"), json_text) == expected


def test_sentence_case(spark):
    row = spark.createDataFrame([("EM ANDAMENTO",)], "s string").select(T.sentence_case("s").alias("v")).first()
    assert row.v == "Em andamento"


@pytest.mark.parametrize("raw,expected", [
    ("23347.001234/2024-56", "23347.001234.2024-56"), ("99999.001234/2024-56", "99999.001234/2024-56"), ("", ""),
    ("23347001234202456", "23347.001234.2024-56"), ("23347 001234 2024 56", "23347.001234.2024-56"),
    ("23347.1234/2024-56", "23347.1234/2024-56"), ("Processo 12/2024", "Processo 12/2024"),
])
def test_process_number(spark, raw, expected):
    row = spark.createDataFrame([(raw,)], "s string").select(T.format_process_number("s").alias("v")).first()
    assert row.v == expected


@pytest.mark.parametrize("url,expected", [
    ("https://x/saldo?numeroAta=00012%2F2024&x=1", "00012/2024"), ("https://x/?numeroAta=a+b", "a+b"),
    ("https://x/?numeroAta=5%zz%2", "5%zz%2"), ("https://x/?numeroAta=100%25%2F1", "100%/1"), ("https://x/?x=1", None), ("https://x/?numeroAta=&numeroAta=7", "7"),
])
def test_url_parameter(spark, url, expected):
    row = spark.createDataFrame([(url,)], "u string").select(T.url_param("u", "numeroAta").alias("v")).first()
    assert row.v == expected


@pytest.mark.parametrize("text,code,name", [("1 - A - B", "1", "A - B"), ("1", "1", ""), (" 2 -  X ", "2", "X")])
def test_code_label_split(spark, text, code, name):
    c, n = T.split_code_label(F.col("s"))
    row = spark.createDataFrame([(text,)], "s string").select(c.alias("c"), n.alias("n")).first()
    assert (row.c, row.n) == (code, name)


def test_person_name_after_last_hyphen(spark):
    # Masked officer user fields, made up for the test.
    assert one(spark, T.person_name, '"***.1-** - ANA-MARIA"') == "MARIA"
    assert one(spark, T.person_name, '"  JOAO  "') == "JOAO"
    assert one(spark, T.person_name, "null") == ""


@pytest.mark.parametrize("text,expected", [
    ("2024-01-10 08:00:00", dt.datetime(2024, 1, 10, 8, 0, 0)),
    ("10/01/2024 08:00:00", dt.datetime(2024, 1, 10, 8, 0, 0)),
    ("2024-02-30 08:00:00", None), ("2024-01-10T08:00:00", None), ("2024-01-10 08:00:60", None),
])
def test_extraction_times(spark, text, expected):
    row = spark.createDataFrame([(text,)], "s string").select(TS.parse_extraction_time("s").alias("v")).first()
    assert row.v == expected


def test_whole_days_round_down(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 28, 12, 0, 1), dt.datetime(2026, 3, 31, 12, 0, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(TS.whole_days_between(F.col("a"), F.col("b")).alias("d")).first().d == 2
