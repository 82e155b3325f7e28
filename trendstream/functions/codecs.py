"""Encoders and decoders for record keys and values. Decoders return null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    decode,
    lpad,
    octet_length,
    struct,
    transform,
    transform_values,
    try_validate_utf8,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StructType

from trendstream.functions.columns import ColumnOrName, as_column


def encode_utf8(value: ColumnOrName) -> Column:
    """Cast a value to string and encode it as UTF-8 bytes."""
    return as_column(value).cast("string").cast("binary")


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode UTF-8. Invalid input yields null rather than replacement characters or an error."""
    return try_validate_utf8(as_column(data).cast("string"))


def decode_latin1(data: ColumnOrName) -> Column:
    """Decode ISO-8859-1. Each byte maps to one character, so any input decodes losslessly."""
    return decode(data, "ISO-8859-1")


def encode_int64(number: ColumnOrName) -> Column:
    """Encode a signed integer as 8 big-endian bytes."""
    return unhex(lpad(F.hex(as_column(number).cast("bigint")), 16, "0"))


def decode_int64(data: ColumnOrName) -> Column:
    """Decode 8 big-endian bytes to a signed decimal string. Return null for other lengths."""
    return when(octet_length(data) == 8, conv(F.hex(data), 16, -10))


def decode_binary_fields(value: Column, data_type: DataType) -> Column:
    """Recursively decode the binary fields in ``value``, of type ``data_type``, as ISO-8859-1."""
    if isinstance(data_type, BinaryType):
        return decode_latin1(value)
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: decode_binary_fields(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            value, lambda _, item: decode_binary_fields(item, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = [
            decode_binary_fields(value[f.name], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value
