"""Functions for extracting links and their hosts from post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract

from trendstream.functions.columns import ColumnOrName
from trendstream.functions.text import NON_SPACE, find_matches

# URL patterns: display links end at any whitespace, archive links at a space or ")".
LINK_RULES = {
    "display": f"https?://{NON_SPACE}+",
    "archive": "https?://[^ )]+",
}


def links(text: ColumnOrName, rule: str) -> Column:
    """Extract the links in ``text`` using one of the ``LINK_RULES``, verbatim and in order."""
    return find_matches(text, LINK_RULES[rule])


def host(url: ColumnOrName) -> Column:
    """Return the lowercase host of ``url`` without the port, or an empty string if missing."""
    return lower(regexp_extract(url, "://([^/?#:]*)", 1))
