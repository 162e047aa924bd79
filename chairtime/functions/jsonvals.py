"""Typed access to JSON text through Spark's VARIANT type (parsed once per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES_RE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
DECIMAL_TEXT_RE = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse(c) -> Column:
    """JSON text -> VARIANT, null when the text is not valid JSON."""
    return F.try_parse_json(F.col(c) if isinstance(c, str) else c)


def kind(v: Column) -> Column:
    """Type name of a VARIANT value ('OBJECT<...>', 'STRING', 'BIGINT', ...)."""
    return F.call_function("schema_of_variant", v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, key: str) -> Column:
    """The VARIANT at top-level ``key``: SQL null when absent, a variant null when
    the key holds JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def present(v: Column, key: str) -> Column:
    return field(v, key).isNotNull()


def is_json_null(x: Column) -> Column:
    return F.coalesce(F.call_function("is_variant_null", x), F.lit(False))


def as_number(v: Column, key: str) -> Column:
    """Double when the key holds a JSON number (20 and 20.0 alike), else null."""
    x = field(v, key)
    return F.when(kind(x).rlike(NUMBER_TYPES_RE), F.try_variant_get(x, "$", "double"))


def as_string(v: Column, key: str) -> Column:
    """The text when the key holds a JSON string, else null."""
    x = field(v, key)
    return F.when(kind(x) == "STRING", F.try_variant_get(x, "$", "string"))


def as_amount(v: Column, key: str) -> Column:
    """A JSON number, or text that reads as a decimal number, as double."""
    text = as_string(v, key)
    return F.coalesce(as_number(v, key),
                      F.when(text.rlike(DECIMAL_TEXT_RE), F.trim(text).try_cast("double")))
