"""Whole-column text standardization for business tables.

All functions are native Spark expressions (``regexp_replace``, ``translate``,
``substring_index`` ...), never Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from procurelake.functions import json_values as J

# Unicode white space as Python's str.isspace() defines it: tab, LF, VT, FF, CR,
# the file/group/record/unit separators U+001C..U+001F, space, NEL, NBSP,
# U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim Unicode white space (tabs and NBSP included) from both ends."""
    return F.regexp_replace(_col(c), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def collapse_ws(c: Column | str) -> Column:
    """Every run of Unicode white space becomes one space; both ends trimmed."""
    return trim_ws(F.regexp_replace(_col(c), f"{WHITESPACE_CLASS}+", " "))


def clean_value(v: Column | str, mode: str) -> Column:
    """Clean a JSON value for a delimited export.

    An empty value (see ``json_values.truthy``) or the text ``null`` in any case
    (tested before trimming) gives ``""``.  Modes:

    * ``delimiter``: each CR or LF becomes a space, ``;`` becomes ``,``; trimmed,
      inner white space kept.
    * ``collapse``: white space runs become one space; trimmed; ``;`` kept.
    * ``both``: collapse, and ``;`` becomes ``,``.
    """
    col = _col(v)
    text = J.as_text(col)
    if mode == "delimiter":
        cleaned = trim_ws(F.translate(text, "\r\n;", "  ,"))
    elif mode == "collapse":
        cleaned = collapse_ws(text)
    elif mode == "both":
        cleaned = collapse_ws(F.translate(text, ";", ","))
    else:
        raise ValueError(f"unknown cleaning mode {mode!r}")
    return F.when(~J.truthy(col) | (F.lower(text) == F.lit("null")), F.lit("")).otherwise(cleaned)


def sentence_case(c: Column | str) -> Column:
    """First character upper case, all others lower case."""
    col = _col(c)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def format_process_number(c: Column | str, prefix: str = "23347") -> Column:
    """Write a 17-digit process number of the institution as
    ``NNNNN.NNNNNN.NNNN-NN``; any other value is returned unchanged."""
    col = _col(c)
    digits = F.regexp_replace(col, r"[^0-9]", "")
    formatted = F.regexp_replace(digits, r"^(\d{5})(\d{6})(\d{4})(\d{2})$", "$1.$2.$3-$4")
    return F.when((F.length(digits) == 17) & digits.startswith(prefix), formatted).otherwise(col)


def url_param(url: Column | str, name: str) -> Column:
    """First non-empty value of query parameter ``name``, percent-decoded with
    ``+`` and malformed escapes kept as they are; NULL when there is none."""
    col = _col(url)
    values = F.regexp_extract_all(col, F.lit(f"[?&]{name}=([^&#]*)"), 1)
    first = F.get(F.filter(values, lambda x: x != F.lit("")), 0)
    literal = F.regexp_replace(F.replace(first, F.lit("+"), F.lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(literal)


def split_code_label(c: Column | str) -> tuple[Column, Column]:
    """Split ``code - name`` at the first `` - ``; both parts trimmed, the name
    is ``""`` when there is no separator."""
    parts = F.split(_col(c), " - ", 2)
    return trim_ws(F.get(parts, 0)), F.coalesce(trim_ws(F.get(parts, 1)), F.when(_col(c).isNotNull(), F.lit("")))


def person_name(v: Column | str) -> Column:
    """Trimmed text after the last ``-`` of a masked user field; empty values give ``""``."""
    col = _col(v)
    return F.when(J.truthy(col), trim_ws(F.substring_index(J.as_text(col), "-", -1))).otherwise(F.lit(""))
