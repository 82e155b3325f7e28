"""Tokenization, trimming, span extraction and chunking of post text. Lengths are in code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    decode,
    element_at,
    format_string,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from trendstream.functions.columns import ColumnOrName, as_column, let

# Unicode whitespace and the separators U+001C to U+001F. Java's \s matches only 6 of these 29.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
# Any non-whitespace character. Printable ASCII is listed first only as a fast path.
NON_SPACE = r"[!-~[^\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}]]"

LINE_BREAK = r"\r\n|[\n\x0b\f\r\x1c\x1d\x1e\x85\u2028\u2029]"
NAME_CHARACTER = "[A-Za-z0-9_]"


def find_matches(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def tokens(text: ColumnOrName) -> Column:
    """Split ``text`` on whitespace into lowercase tokens, keeping punctuation and duplicates."""
    return find_matches(lower(text), f"{NON_SPACE}+")


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether ``text`` is empty or contains only whitespace."""
    return ~as_column(text).rlike(NON_SPACE)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def replace_literals(text: ColumnOrName, *replacements: tuple[str, str]) -> Column:
    """Apply literal ``(old, new)`` replacements to ``text`` in the order given."""
    result = as_column(text)
    for old, new in replacements:
        result = replace(result, lit(old), lit(new))
    return result


def escape_newlines(text: ColumnOrName) -> Column:
    r"""Escape LF as ``\n`` and CR as ``\r``. Backslashes are not escaped."""
    return replace_literals(text, ("\n", r"\n"), ("\r", r"\r"))


def split_lines(text: ColumnOrName) -> Column:
    """Split ``text`` into lines. A trailing line break does not add an empty line."""

    def drop_trailing_empty(lines: Column) -> Column:
        trailing_empty_count = (element_at(lines, -1) == "").cast("int")
        return F.slice(lines, 1, size(lines) - trailing_empty_count)

    return let(split(text, LINE_BREAK), drop_trailing_empty)


def replace_matches(
    text: ColumnOrName, pattern: str, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each match with ``replacement(match)`` in one pass. A null result keeps the match."""
    replaced = transform(
        find_matches(text, pattern), lambda match: coalesce(replacement(match), match)
    )
    segments = zip_with(
        split(text, pattern),
        replaced,
        lambda prefix, new: concat(prefix, null_to_empty(new)),
    )
    return array_join(segments, "")


def code_point_to_char(code_point: Column) -> Column:
    """Convert a code point to a character, or to null for surrogates and out-of-range values."""
    is_valid = code_point.between(0, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    # Prepend a byte-order mark for the decoder to consume, so that U+FEFF itself is preserved.
    encoded = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
    return when(is_valid, decode(encoded, "UTF-32"))


def spans(text: ColumnOrName, prefix: str) -> Column:
    """Extract the spans that start with ``prefix`` (``#`` or ``@``) and extend up to whitespace."""
    return find_matches(text, f"{prefix}{NON_SPACE}+")


def mark_spans(
    text: ColumnOrName, prefix: str, start_marker: str, end_marker: str
) -> Column:
    """Wrap each of the ``spans`` in ``text`` in literal start and end markers."""
    start_marker, end_marker = (
        marker.replace("\\", r"\\").replace("$", r"\$")
        for marker in (start_marker, end_marker)
    )
    return regexp_replace(
        text, f"{prefix}{NON_SPACE}+", f"{start_marker}$0{end_marker}"
    )


def extract_mentioned_names(text: ColumnOrName) -> Column:
    """Extract mentioned screen names verbatim, ignoring any ``@`` inside a word."""
    return find_matches(text, f"@(?<!{NAME_CHARACTER}@)({NAME_CHARACTER}+)", 1)


def chunk_text(text: ColumnOrName, limit: int = 140) -> Column:
    """Split ``text`` into chunks no longer than ``limit``, each prefixed with its leading mentions.

    Each split occurs at the last space that fits and drops that space. Oversized words are split
    at the limit. Mentions that would fill a chunk on their own are treated as ordinary text.
    """
    text = as_column(text)
    mentions = regexp_extract(text, f"^(?:@{NAME_CHARACTER}++ )*+", 0)

    def split_with_prefix(prefix: Column) -> Column:
        body = substr(text, length(prefix) + 1)
        pattern = format_string(
            r"(?s)(.{1,%1$d}(?= |\z)|.{%1$d}) ?", limit - length(prefix)
        )
        chunks = regexp_extract_all(body, pattern, 1)
        return transform(chunks, lambda chunk: concat(prefix, chunk))

    prefix = when(length(mentions) < limit, mentions).otherwise("")
    return when(length(text).between(1, limit), array(text)).otherwise(
        let(prefix, split_with_prefix)
    )
