"""JSON parsing that is strict about syntax and lenient about types.

Spark's JSON functions stop after the first value, so they accept trailing content such as ``{"a": 1} junk``. To detect
this, each parser wraps the input in an array and appends a sentinel, which is the second of two elements only if the
input is exactly one value. The sentinel is random so that input data cannot spoof it.
"""

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    json_array_length,
    lit,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from pulselake.functions.columns import ColumnOrName, as_column

_SENTINEL_VALUE = secrets.randbits(62)
_SENTINEL_JSON = f'{{"_end":{_SENTINEL_VALUE}}}'
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def _struct_fields_ddl(fields: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}`: {data_type}" for name, data_type in fields.items())


def _wrap_text(prefix: str, text: ColumnOrName, suffix: str) -> Column:
    return concat(lit(prefix), text, lit(suffix))


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Catalyst inlines a regular column's expression into every filter on it, but cannot do so across a generator.
    """
    # JSON allows duplicate keys, and the last value is used. Spark only reads this setting at execution time.
    if rows.sparkSession.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        rows.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return rows.withColumn(name, explode(array(expr)))


def with_object(
    rows: DataFrame, name: str, text: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse column ``text`` into the struct column ``name``, null unless the input is exactly one valid JSON object.

    Missing fields and type mismatches become null without affecting other fields. The exception is a string field
    with a non-string value, which holds that value's JSON text.
    """
    schema = (
        f"list array<struct<{_struct_fields_ddl(fields)}, _end: bigint>>, _error string"
    )
    parsed = from_json(
        _wrap_text('{"list":[', text, f",{_SENTINEL_JSON}]}}"),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    elements = col(f"{name}.list")
    # The parser continues after a field error, even past invalid syntax, so revalidate those few rows.
    is_valid_json = col(f"{name}._error").isNull() | (
        json_array_length(_wrap_text("[", text, "]")) == 1
    )
    value = when(
        (get(elements, 1)["_end"] == _SENTINEL_VALUE) & is_valid_json,
        get(elements, 0).dropFields("_end"),
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(rows, name, parsed), name, value
    )


def with_object_list(
    rows: DataFrame, name: str, text: str, fields: Mapping[str, str]
) -> DataFrame:
    """Parse column ``text`` into the struct array ``name``, null unless the input is exactly one valid JSON array.

    Fields are parsed as in :func:`with_object`. A non-object element has all fields null.
    """
    element_schema = f"struct<{_struct_fields_ddl(fields)}, _end: bigint>"
    schema = f"list array<array<{element_schema}>>, _error string"
    parsed = from_json(
        _wrap_text('{"list":[', text, f",[{_SENTINEL_JSON}]]}}"),
        schema,
        _STRICT_JSON_OPTIONS,
    )
    arrays = col(f"{name}.list")
    # One mismatched element fails the typed parse of the whole array, so fall back to parsing each element.
    fallback = transform(
        json_list(parse_variant(text), "$"),
        lambda e: from_json(to_json(e), element_schema),
    )
    has_sentinel = get(get(arrays, 1), 0)["_end"] == _SENTINEL_VALUE
    value = when(col(f"{name}._error").isNotNull(), fallback).when(
        has_sentinel, get(arrays, 0)
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(rows, name, parsed),
        name,
        transform(value, lambda e: e.dropFields("_end")),
    )


def restore_json_quotes(value: Column, text: str, key: str) -> Column:
    """Convert ``value``, the field ``key`` parsed as a string from column ``text``, back to JSON text.

    Only JSON strings are affected, since parsing strips their quotes. Only rows that may hold one are reparsed.
    """
    field = json_field(try_parse_json(text), f"$.{key}")
    was_string = col(text).rlike(rf'"{key}"\s*:\s*"') & (
        schema_of_variant(field) == "STRING"
    )
    return when(was_string, to_json(field)).otherwise(value)


def parse_variant(text: ColumnOrName) -> Column:
    """Parse ``text`` as a variant, which distinguishes missing fields from nulls.

    Returns null unless the input is exactly one valid JSON value.
    """
    parsed = array(try_parse_json(_wrap_text("[", text, f",{_SENTINEL_JSON}]")))

    def unwrap_if_valid(wrapped: Column) -> Column:
        has_sentinel = (
            try_variant_get(wrapped, "$[1]._end", "bigint") == _SENTINEL_VALUE
        )
        return when(has_sentinel, variant_get(wrapped, "$[0]", "variant"))

    return get(transform(parsed, unwrap_if_valid), 0)


def json_field(variant: ColumnOrName, path: str) -> Column:
    """Extract the variant at ``path``. Return SQL null for a missing field and variant null for a JSON ``null``."""
    return try_variant_get(variant, path, "variant")


def json_fields(variant: ColumnOrName, keys: Sequence[str]) -> Column:
    """Extract ``keys`` into a struct in one pass, as in :func:`json_field`. Return null for a non-object variant."""
    return as_column(variant).try_cast(
        f"struct<{_struct_fields_ddl(dict.fromkeys(keys, 'variant'))}>"
    )


def as_scalar(variant: ColumnOrName, data_type: str) -> Column:
    """Cast a variant to ``string``, ``bigint`` or ``boolean``. Return null if its type is not ``data_type``."""
    return when(
        schema_of_variant(variant) == data_type.upper(),
        as_column(variant).try_cast(data_type),
    )


def json_scalar(variant: ColumnOrName, path: str, data_type: str) -> Column:
    """Return the scalar at ``path`` if its type is exactly ``data_type``, otherwise null."""
    return as_scalar(json_field(variant, path), data_type)


def json_list(variant: ColumnOrName, path: str) -> Column:
    """Return the value at ``path`` as an array of variants, or null if it is missing or not an array."""
    return try_variant_get(variant, path, "array<variant>")
