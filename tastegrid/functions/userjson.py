"""Typed field extraction from raw JSON user lines.

Lines are parsed into Spark's VARIANT type, which keeps each value's JSON
type, so a field is returned only when its JSON type is the declared one
(a quoted number is not a number, a numeric id is not a string).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_line(value: str | Column) -> Column:
    """VARIANT of the trimmed line, null when it is not valid JSON."""
    value = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(F.trim(value))


def json_type(v: Column, path: str | None = None) -> Column:
    target = v if path is None else F.try_variant_get(v, path, "variant")
    return F.schema_of_variant(target)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def string_field(v: Column, key: str) -> Column:
    path = f"$.{key}"
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def number_field(v: Column, key: str) -> Column:
    path = f"$.{key}"
    return F.when(json_type(v, path).rlike(_NUMBER_TYPES), F.try_variant_get(v, path, "double"))


def long_field(v: Column, key: str) -> Column:
    path = f"$.{key}"
    return F.when(json_type(v, path).rlike(_NUMBER_TYPES), F.try_variant_get(v, path, "bigint"))


def array_length(v: Column, key: str) -> Column:
    path = f"$.{key}"
    return F.when(json_type(v, path).startswith("ARRAY"),
                  F.size(F.try_variant_get(v, path, "array<variant>")))


def long_array(v: Column, key: str) -> Column:
    path = f"$.{key}"
    return F.when(json_type(v, path).startswith("ARRAY"), F.try_variant_get(v, path, "array<bigint>"))


def array_items(v: Column, key: str) -> Column:
    """The elements of an array field as VARIANT values, null when the field is no array."""
    path = f"$.{key}"
    return F.when(json_type(v, path).startswith("ARRAY"), F.try_variant_get(v, path, "array<variant>"))


def string_value(v: Column) -> Column:
    """The text of a JSON string, null for any other value."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))
