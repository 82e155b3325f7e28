"""Text renderers for rows of the posts table. Null names and dates render as empty strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    struct,
    to_json,
    transform,
    when,
)

from trendstream.functions.columns import ColumnOrName, as_column
from trendstream.functions.json_text import LOSSLESS_JSON_OPTIONS
from trendstream.functions.links import links
from trendstream.functions.text import null_to_empty, split_lines


def fill_template(template: str, *values: ColumnOrName) -> Column:
    """Replace each ``{}`` in ``template`` with the next value, rendering nulls as empty strings."""
    first, *literals = template.split("{}")
    parts = [lit(first)]
    for value, literal in zip(values, literals, strict=True):
        parts += [null_to_empty(as_column(value).cast("string")), lit(literal)]
    return concat(*parts)


def render_default(text: Column) -> Column:
    """Render the author's screen name followed by ``text``."""
    return fill_template("{} {}", "screen_name", text)


def render_verbose(text: Column) -> Column:
    """Render a header with the author's screen name, location and post date, then ``text``."""
    return fill_template(
        "-- {} ({}) on {}\n{}\n", "screen_name", "user_location", "created_at", text
    )


def render_urls(text: Column) -> Column:
    """Render the links in ``text``, one per line."""
    return array_join(links(text, "display"), "\n")


def render_json(text: Column, columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as a JSON object, with ``text`` in place of the stored text."""
    fields = [text.alias(name) if name == "text" else col(name) for name in columns]
    return to_json(struct(*fields), LOSSLESS_JSON_OPTIONS)


def render_log_entry() -> Column:
    """Render headers for the author, post ID, date and any parent post, then the indented text."""
    parent_id = col("in_reply_to_status_id")
    return concat_ws(
        "\n",
        fill_template("{} {}\nDate: {}", "screen_name", "post_id", "created_at"),
        when(parent_id != 0, fill_template("In-Reply-To: {}", parent_id)),
        lit(""),
        transform(split_lines("text"), lambda line: concat(lit("    "), line)),
    )
