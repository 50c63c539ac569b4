"""Order-preserving binary sort keys, so external systems can compare rows without reimplementing the sort rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, lpad, replace, unhex

from pulselake.functions.times import epoch_micros

_NULL, _PRESENT = b"\x00", b"\x01"
_SIGN_BIT = -(1 << 63)


def sortable_bytes(column_types: Mapping[str, str]) -> Column:
    """Encode columns as a binary sort key that compares left to right, with nulls first and strings by code point."""
    values = (
        concat(lit(_PRESENT), _encode_sortable_value(name, data_type))
        for name, data_type in column_types.items()
    )
    return concat(*(coalesce(value, lit(_NULL)) for value in values))


def _encode_sortable_value(name: str, data_type: str) -> Column:
    if data_type == "string":
        # Terminate with two zero bytes so a prefix sorts before longer strings. Embedded zero bytes are escaped.
        return concat(
            replace(name, lit("\x00"), lit("\x00\x01")), lit("\x00\x00")
        ).cast("binary")
    if data_type not in ("int", "bigint", "timestamp_ntz"):
        raise ValueError(f"{name} is of type {data_type}, which has no sortable form")
    long_value = (
        epoch_micros(name) if data_type == "timestamp_ntz" else col(name).cast("bigint")
    )
    return unhex(lpad(F.hex(long_value.bitwiseXOR(_SIGN_BIT)), 16, "0"))
