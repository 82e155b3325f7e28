"""Strict JSON parsing and lossless JSON serialization."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    encode,
    from_json,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from trendstream.functions.columns import ColumnOrName, as_column, let
from trendstream.functions.text import replace_matches

# Keep null fields and write microsecond-precision timestamps, regardless of the session time zone.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Randomized so that input data cannot spoof the key.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one strict JSON object.

    ``from_json`` alone ignores trailing content after the first value. To detect it, the text
    is parsed as the first element of an array that ends with a sentinel: the text is exactly
    one value only if the sentinel is the second element.

    A field with a mismatched type becomes null without invalidating the object. Distinguishing
    this from a syntax error takes a second parse, which only runs on rows with either problem.
    """
    text = as_column(text)

    def unwrap_if_valid(envelope: Column) -> Column:
        is_valid = _is_valid_envelope(envelope) | is_object(text)
        return when(is_valid, get(envelope[_SENTINEL_KEY], 0).dropFields(_SENTINEL_KEY))

    return let(_parse_with_sentinel(text, schema), unwrap_if_valid)


def is_object(text: ColumnOrName) -> Column:
    """Return whether ``text`` is exactly one strict JSON object (false for null)."""
    return let(_parse_with_sentinel(as_column(text), StructType()), _is_valid_envelope)


def escape_non_ascii(json: ColumnOrName) -> Column:
    r"""Escape every non-ASCII character as ``\uXXXX``, preserving the JSON value."""

    def escape_match(match: Column) -> Column:
        return regexp_replace(F.hex(encode(match, "UTF-16BE")), "....", r"\\u$0")

    json = as_column(json)
    is_ascii = octet_length(json) == length(json)
    return when(is_ascii, json).otherwise(
        replace_matches(json, r"[^\x00-\x7f]++", escape_match)
    )


def _parse_with_sentinel(text: Column, schema: StructType) -> Column:
    element_schema = StructType([*schema, StructField(_SENTINEL_KEY, BooleanType())])
    envelope_schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(element_schema))
        .add("unparsed", StringType())
    )
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    return from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)


def _is_valid_envelope(envelope: Column) -> Column:
    value, sentinel = (get(envelope[_SENTINEL_KEY], index) for index in range(2))
    return (
        envelope["unparsed"].isNull()
        & value.isNotNull()
        & sentinel[_SENTINEL_KEY].isNotNull()
    )
