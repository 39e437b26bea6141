"""Envelope parsing and record extraction.

An envelope is ``{"metadata": {url_consultada, data_extracao, status},
"respostas": {"resultado": [records], "paginasRestantes", ...}}``.  Payloads
are parsed once into a ``VARIANT`` column (``doc``); every later step reads
typed values out of it with native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelake.functions import json_values as J
from procurelake.functions import timestamps as TS

SUCCESS = "SUCESSO"
# A JSON document is an object when, after JSON white space, it opens with "{".
OBJECT_START = r"^[ \t\n\r]*\{"


def once(value: Column) -> Column:
    """``value``, generated, so that later filters and columns read it and do not
    compute it again."""
    return F.explode(F.array(value))


def parse_attempts(log: DataFrame) -> DataFrame:
    """Add ``doc`` (variant, NULL unless the content is a JSON object),
    ``is_object``, ``status`` (``metadata.status`` as text) and ``ok`` (status
    exactly ``SUCESSO``) to an attempt log.  Narrow: no shuffle."""
    # The parser stops after the first document. As the only element of an array
    # that ends with the content, the document cannot be followed by anything.
    log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("content"), F.lit("]"))), "$", "array<variant>")
    # Most pages have no white space around the document, so few are scanned for it.
    content = F.col("content")
    opened = content.startswith("{") | content.rlike(OBJECT_START)
    closed = content.endswith("}") | F.rtrim(content, F.lit(" \t\n\r")).endswith("}")
    parsed = log.select("*", once(elements).alias("_parsed"))
    document = F.when(opened & closed & (F.size("_parsed") == 1), F.get("_parsed", 0))
    with_doc = parsed.select("*", once(document).alias("doc")).drop("_parsed")
    return with_doc.withColumns(
        {
            "is_object": F.col("doc").isNotNull(),
            "status": F.try_variant_get("doc", "$.metadata.status", "string"),
        }
    ).withColumn("ok", F.coalesce(F.col("status") == F.lit(SUCCESS), F.lit(False)))


RESULT = "$.respostas.resultado"


def result_value(doc: Column | str) -> Column:
    return F.try_variant_get(doc, RESULT, "variant")


def records_array(doc: Column | str, fields: list[str] | None = None) -> Column:
    """The records of a page as ``array<variant>``: the elements of
    ``respostas.resultado``; a bare object is one record; anything else none.
    With ``fields``, each record is a struct of these (see ``json_values.struct_of``)."""
    record = "variant" if fields is None else J.struct_of(fields)
    return F.coalesce(
        F.try_variant_get(doc, RESULT, f"array<{record}>"),
        F.when(J.is_object(doc, RESULT), F.array(F.try_variant_get(doc, RESULT, record))),
        F.array().cast(f"array<{record}>"),
    )


def result_count(doc: Column | str) -> Column:
    """Length of ``respostas.resultado`` (1 for an object, 0 otherwise)."""
    return F.coalesce(_list_len(doc, RESULT), F.when(J.is_object(doc, RESULT), F.lit(1)), F.lit(0)).cast("bigint")


def _list_len(v: Column | str, json_path: str = "$") -> Column:
    """Length of a JSON list, NULL for anything else.  As booleans, its elements
    are not copied; most are NULL then, but they still count."""
    values = F.try_variant_get(v, json_path, "array<boolean>")
    return F.when(values.isNotNull(), F.size(values))


def envelope_record_count(doc: Column | str) -> Column:
    """Records of an envelope in any known shape: ``respostas.resultado`` as a
    list (its length) or an object (1), else ``respostas`` itself as a list."""
    respostas = J.path(doc, "$.respostas")
    return F.coalesce(
        F.when(J.is_object(respostas), result_count(doc)),
        _list_len(respostas),
        F.lit(0),
    ).cast("bigint")


def data_record_count(doc: Column | str, root_result: bool = True) -> Column:
    """Records that make a page count as holding data: ``respostas.resultado``
    (non-empty list, or an object = 1), else ``respostas`` itself as a list,
    else (with ``root_result``) a ``resultado`` at the document root when
    ``respostas`` is present but neither an object nor a list."""
    respostas = J.path(doc, "$.respostas")
    root = J.path(doc, "$.resultado")
    root_count = F.coalesce(
        _list_len(root), F.when(J.is_object(root), F.lit(1)), F.lit(0)
    )
    # A missing key gives SQL NULL; a key holding JSON null gives a variant null.
    respostas_present = respostas.isNotNull()
    return (
        F.when(J.is_object(respostas), result_count(doc))
        .when(_list_len(respostas).isNotNull(), _list_len(respostas))
        .when(respostas_present & F.lit(root_result), root_count)
        .otherwise(F.lit(0))
        .cast("bigint")
    )


def pages_left(doc: Column | str) -> Column:
    """``paginasRestantes`` at the document root, else under ``respostas``."""
    return F.coalesce(
        F.try_variant_get(doc, "$.paginasRestantes", "int"),
        F.try_variant_get(doc, "$.respostas.paginasRestantes", "int"),
    )


def page_number(file_name: Column | str) -> Column:
    """The integer N of a trailing ``_pN`` (before ``.json``), else NULL."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(col, r"_p(\d+)(\.json)?$", 1).try_cast("int")


def metadata_url(doc: Column | str) -> Column:
    return F.try_variant_get(doc, "$.metadata.url_consultada", "string")


def extraction_time(doc: Column | str) -> Column:
    return TS.parse_extraction_time(F.try_variant_get(doc, "$.metadata.data_extracao", "string"))