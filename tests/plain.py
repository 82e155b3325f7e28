"""Pure-Python reference implementations of the text rules, used to verify the Spark expressions."""

from __future__ import annotations

import json
import re
from datetime import datetime
from html.entities import name2codepoint


def decode_entities(text: str, numeric: bool = True) -> str:
    def decode_match(match: re.Match) -> str:
        name, decimal, hexadecimal = match.groups()
        if name:
            return chr(name2codepoint[name]) if name in name2codepoint else match[0]
        code_point = int(decimal) if decimal else int(hexadecimal, 16)
        should_decode = (
            numeric
            and 1 <= code_point <= 0x10FFFF
            and not 0xD800 <= code_point <= 0xDFFF
        )
        return chr(code_point) if should_decode else match[0]

    return re.sub(
        r"&(?:([A-Za-z0-9]+)|#([0-9]+)|#[xX]([0-9a-fA-F]+));", decode_match, text
    )


def pieces(text: str, limit: int = 140) -> list[str]:
    if len(text) <= limit:
        return [text] if text else []
    prefix = re.match(r"(?:@[A-Za-z0-9_]+ )*", text)[0]
    prefix = prefix if len(prefix) < limit else ""
    body, width, chunks = text[len(prefix) :], limit - len(prefix), []
    while len(body) > width:
        space_index = body.rfind(" ", 1, width + 1)
        chunks.append(body[:space_index] if space_index > 0 else body[:width])
        body = body[space_index + 1 :] if space_index > 0 else body[width:]
    return [prefix + chunk for chunk in [*chunks, body] if chunk]


def message(raw: str | bytes | None) -> dict | None:
    """Parse ``raw`` as strict JSON, returning ``None`` unless it is exactly one object."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(
            raw.decode() if isinstance(raw, bytes) else raw,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def created_at(text: str | None) -> datetime | None:
    for timestamp_format in (
        "%a %b %d %H:%M:%S +0000 %Y",
        "%a, %d %b %Y %H:%M:%S +0000",
    ):
        try:
            return datetime.strptime(text or "", timestamp_format)
        except ValueError:
            continue
    return None


def deliveries(posts: list[dict]) -> dict[tuple, dict]:
    """Return the posts deduplicated and keyed by ``(post_id, received_at)``."""
    return {(row["post_id"], row["received_at"]): row for row in posts}
