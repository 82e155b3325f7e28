"""HTML entity decoding for post text."""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql.functions import btrim, conv, lit, str_to_map, try_element_at, when

from trendstream.functions.columns import ColumnOrName, as_column, let
from trendstream.functions.text import code_point_to_char, replace_matches

_NAMED_ENTITY = "&[A-Za-z][A-Za-z0-9]{1,7};"
_NUMERIC_ENTITY = "&#0*[0-9]{1,7};|&#[xX]0*[0-9A-Fa-f]{1,6};"
_HTML4_NAMES = " ".join(
    f"&{name};={chr(code)}" for name, code in name2codepoint.items()
)


def decode_entities(text: ColumnOrName, numeric: bool = True) -> Column:
    """Decode HTML 4 named entities and, if ``numeric``, references like ``&#39;`` and ``&#x27;``.

    Decoding is single-pass, so ``&amp;lt;`` becomes ``&lt;``. Unknown names and invalid code
    points are left unchanged.
    """
    text = as_column(text)
    pattern = f"{_NAMED_ENTITY}|{_NUMERIC_ENTITY}" if numeric else _NAMED_ENTITY
    return when(text.contains("&"), replace_matches(text, pattern, _decoded)).otherwise(
        text
    )


def _decoded(entity: Column) -> Column:
    entity_map = str_to_map(lit(_HTML4_NAMES), lit(" "), lit("="))
    digits = btrim(entity, lit("&#xX;"))
    code_point = (
        when(entity.rlike("^&#[xX]"), conv(digits, 16, 10))
        .otherwise(digits)
        .cast("int")
    )
    char = let(code_point, lambda code: when(code > 0, code_point_to_char(code)))
    return when(entity.startswith("&#"), char).otherwise(
        try_element_at(entity_map, entity)
    )
