"""Column expressions over JSON values held as Spark ``VARIANT``.

API payloads are schemaless: a field may be absent, JSON null, a number, a
number written as text, a boolean or a nested value.  Parsing once into a
variant keeps the original JSON type, which the business rules need: the
number ``0`` is "empty" while the text ``"0"`` is a value.  Every helper here
is a native Catalyst expression, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compact JSON of values that count as not filled.
EMPTY_JSON = r'^(?:""|null|false|\[\]|\{\}|-?0(?:\.0*)?(?:[eE][-+]?[0-9]+)?)$'
NUMBER_TYPE_PATTERN = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def field(v: Column | str, name: str) -> Column:
    """The value of key ``name`` of a variant object, as a variant (NULL if absent)."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def struct_of(fields: list[str]) -> str:
    """The type of a JSON object read as a struct of these fields, each a variant.
    An absent field is NULL, and so is the struct for a value that is no object.
    One pass over the object gives all fields; ``field`` searches it for each."""
    return "struct<" + ", ".join(f"`{f}`: variant" for f in fields) + ">"


def path(v: Column | str, json_path: str) -> Column:
    """The value at a JSON path such as ``$.metadata.status``, as a variant."""
    return F.try_variant_get(v, json_path, "variant")


def json_type(v: Column | str) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(v)


def is_object(v: Column | str, json_path: str = "$") -> Column:
    """Whether the value, or the one at a path in it, is a JSON object.  Unlike
    ``json_type``, which describes everything inside, this looks at no nested value."""
    return F.try_variant_get(v, json_path, "struct<>").isNotNull()


def is_number(v: Column | str) -> Column:
    return json_type(v).rlike(NUMBER_TYPE_PATTERN)


def is_string(v: Column | str) -> Column:
    return json_type(v) == F.lit("STRING")


def is_json_null(v: Column | str) -> Column:
    """True for a missing value and for JSON null."""
    col = F.col(v) if isinstance(v, str) else v
    return col.isNull() | F.is_variant_null(col)


def truthy(v: Column | str) -> Column:
    """Whether a JSON value counts as filled.

    Empty are: missing, null, ``""``, numeric zero, ``false``, ``[]`` and ``{}``.
    The texts ``"0"``, ``" "`` and ``"null"`` are values.  Only a value that reads
    like an empty one is looked at as JSON, to tell ``0`` from ``"0"``.
    """
    col = F.col(v) if isinstance(v, str) else v
    text = F.try_variant_get(col, "$", "string")
    doubtful = text.startswith("0") | text.startswith("-0") | text.isin("false", "[]", "{}")
    return F.when(text.isNull() | (text == F.lit("")), F.lit(False)).when(~doubtful, F.lit(True)).otherwise(
        ~F.to_json(col).rlike(EMPTY_JSON))


def is_json_true(v: Column | str) -> Column:
    """Whether the value is the JSON boolean ``true`` (not ``1`` nor ``"true"``)."""
    col = F.col(v) if isinstance(v, str) else v
    return F.coalesce(
        (json_type(col) == F.lit("BOOLEAN")) & (F.try_variant_get(col, "$", "string") == F.lit("true")),
        F.lit(False),
    )


def _strip_decimal_zeros(text: Column) -> Column:
    """``"100000.000"`` -> ``"100000"``, ``"0.150"`` -> ``"0.15"``."""
    no_zeros = F.regexp_replace(text, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(no_zeros, r"\.$", "")


# Tokens of compact JSON: a string, or anything between strings, commas and brackets.
JSON_TOKEN = r'("(?:[^"\\]|\\.)*"|[-+.0-9A-Za-z]+|[^"])'


def plain_numbers(json: Column) -> Column:
    """Compact JSON with every number in its shortest decimal form (``1.0E2`` -> ``100``)."""
    def plain(token: Column) -> Column:
        return F.when(token.rlike("^-?[0-9]"), F.coalesce(_strip_decimal_zeros(token.try_cast("decimal(38,18)").cast("string")), token)).otherwise(token)

    return F.array_join(F.transform(F.regexp_extract_all(json, F.lit(JSON_TOKEN), 1), plain), "")


def as_text(v: Column | str) -> Column:
    """A JSON value as text: strings unchanged, numbers in their shortest decimal
    form (``250.0`` -> ``250``, ``12.50`` -> ``12.5``), booleans as ``true`` /
    ``false``, objects and arrays as compact JSON, null as NULL."""
    col = F.col(v) if isinstance(v, str) else v
    text = F.try_variant_get(col, "$", "string")
    dbl = F.try_variant_get(col, "$", "double")
    dec_text = _strip_decimal_zeros(dbl.try_cast("decimal(38,18)").cast("string"))
    # Floating-point numbers have a point and begin with a digit or "-"; few other values need the test of the type.
    may_be_double = ((text < F.lit(":")) & text.contains(".")) | text.endswith("Infinity")
    return F.when(may_be_double & (json_type(col) == F.lit("DOUBLE")), F.coalesce(dec_text, dbl.cast("string"))).otherwise(text)


def as_decimal(v: Column | str, dtype: str = "decimal(38,6)") -> Column:
    """A JSON number, or text holding a number, as a decimal; NULL otherwise
    (``"1,5"`` is not a number)."""
    col = F.col(v) if isinstance(v, str) else v
    return (
        F.when(is_number(col), F.try_variant_get(col, "$", dtype))
        .when(is_string(col), F.try_variant_get(col, "$", "string").try_cast(dtype))
    )


def as_integer_text(v: Column | str) -> Column:
    """A JSON integer, or text of an optional sign and digits (surrounding white
    space allowed), as a bigint; NULL for anything else."""
    col = F.col(v) if isinstance(v, str) else v
    text = F.trim(F.try_variant_get(col, "$", "string"))
    return (
        F.when(json_type(col) == F.lit("BIGINT"), F.try_variant_get(col, "$", "bigint"))
        .when(is_string(col) & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    )


def first_truthy(*candidates: Column) -> Column:
    """The first candidate that is truthy, as a variant; NULL if none is."""
    return F.coalesce(*[F.when(truthy(c), c) for c in candidates])


def whole_number(v: Column) -> Column:
    """The value of a JSON whole number; NULL for text, fractions and all else."""
    return F.when(json_type(v) == F.lit("BIGINT"), F.try_variant_get(v, "$", "int"))
