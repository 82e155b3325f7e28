"""Conversation formatting for training, with a loss mask over text the model should generate."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)

from trendstream.llm import batches
from trendstream.llm.template_compiler import CompiledTemplate
from trendstream.operators.running import row_position, running_sum, with_running
from trendstream.operators.sizing import broadcast_if_small
from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize_counting

_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: int, end: int>>"
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)
_TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text")
# Estimated per-turn overhead, used when sizing parts.
_TURN_BYTES = 64
_ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with its named special tokens (``markers``) and other ``settings``.

    Escaping prevents marker injection: wherever a marker's first two characters are adjacent or
    separated only by backslashes, an extra backslash is inserted. Other text is unchanged.
    """

    source: str
    markers: Mapping[str, str]
    settings: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if any(
            len(marker) < 2 or "\\" in marker[:2] for marker in self.markers.values()
        ):
            raise ValueError(
                "a marker must start with two characters that are not backslashes"
            )
        self.compile()

    def compile(self) -> CompiledTemplate:
        """Compile the template to closures, raising ``TemplateSyntaxError`` if it is malformed."""
        return CompiledTemplate(self.source, {**self.settings, **self.markers})

    def escape(self, text: str) -> str:
        """Escape ``text`` so that it contains no markers."""
        return self._escapes[0].sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape``, restoring the original text."""
        return self._escapes[1].sub(r"\1", text)

    @cached_property
    def _escapes(self) -> tuple[re.Pattern, re.Pattern]:
        prefixes = sorted(
            {tuple(map(re.escape, marker[:2])) for marker in self.markers.values()}
        )
        prefix_pattern = (
            "|".join(rf"{first}(?=\\*{second})" for first, second in prefixes) or "(?!)"
        )
        return re.compile(f"({prefix_pattern})"), re.compile(rf"({prefix_pattern})\\")


CHATML = ChatTemplate(
    r"""
    {%- for message in messages -%}
        {{ turn_start + message.role + '\n' }}
        {%- if message.role == 'assistant' -%}
            {% generation %}{{ message.content }}{% endgeneration %}
        {%- else -%}
            {{ message.content }}
        {%- endif -%}
        {{ turn_end + '\n' }}
    {%- endfor -%}
    {%- if add_generation_prompt %}{{ turn_start + 'assistant\n' }}{% endif -%}
    """,
    markers={"turn_start": "<|im_start|>", "turn_end": "<|im_end|>"},
    settings={"add_generation_prompt": False},
)
_CHATML_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate = CHATML, part_bytes: int = 1 << 20
) -> DataFrame:
    """Render each conversation from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``loss_spans`` locates the template's generation blocks in the output ``text``, as
    end-exclusive code point offsets. Text is escaped and roles are percent-encoded, both
    reversibly. A conversation of up to ``part_bytes`` is shuffled once and produces one row with
    ``is_whole`` set. A larger one is split into rows to be concatenated in ``first_turn`` order,
    so no single task or row holds all of it.

    Turns are sorted by turn number (nulls last), then role and text, and are not deduplicated.
    A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.
    """
    normalized_df = turns_df.select(
        struct("conv_id").alias("conversation"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turn_size = octet_length("text") + octet_length("role") + _TURN_BYTES
    normalized_df = normalized_df.withColumns(
        {"size": turn_size, "is_unnumbered": col("turn").isNull()}
    )
    sizes_df = normalized_df.groupBy("conversation").agg(
        count("*").alias("count"), F.sum("size").alias("bytes")
    )
    oversized_df, oversized_count = materialize_counting(
        sizes_df.filter(col("bytes") > part_bytes)
    )
    parts_df = _group_by_conversation(
        join_skewed(
            normalized_df, broadcast_if_small(oversized_df), "conversation", "left_anti"
        )
    )
    if oversized_count:
        parts_df = parts_df.union(
            _group_into_parts(
                join_skewed(
                    normalized_df, broadcast_if_small(oversized_df), "conversation"
                ),
                part_bytes,
            )
        )
    inputs = struct("turns", "first_turn", "count")
    rendered_df = batches.with_computed_columns(
        parts_df, inputs, partial(_render, template=template), _RENDERED_SCHEMA
    )
    return rendered_df.select(
        "conversation.conv_id", "first_turn", "is_whole", "text", "loss_spans"
    )


def parse_chatml(text: str) -> list[tuple[str, str]]:
    """Parse a ``CHATML`` conversation into the original ``(role, text)`` pair for each turn."""
    return [
        (unquote(role), CHATML.unescape(content))
        for role, content in _CHATML_TURN.findall(text)
    ]


def digest_chatml(formatted: DataFrame) -> DataFrame:
    """Compute digests of parsed ``CHATML`` output for reconciliation with the source data.

    For each ``conv_id``, return ``n_turns``, the SHA-256 of the newline-terminated roles and texts,
    the length and SHA-256 of the unescaped text in the loss spans, and ``formatted_chars``. SHA-256
    is sequential, so a conversation's parts are streamed through one task with bounded memory.
    """
    multipart_df = formatted.filter("NOT is_whole").repartition("conv_id")
    ordered_df = formatted.filter("is_whole").union(
        multipart_df.sortWithinPartitions("conv_id", "first_turn")
    )
    return batches.map_batches(ordered_df, _compute_digests, _DIGEST_SCHEMA)


def _group_by_conversation(turns_df: DataFrame) -> DataFrame:
    return turns_df.groupBy("conversation").agg(
        _collect_sorted_turns().alias("turns"),
        lit(0).cast("long").alias("first_turn"),
        count("*").alias("count"),
        lit(True).alias("is_whole"),
    )


def _group_into_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Group turns like ``_group_by_conversation``, but into parts of about ``part_bytes``.

    The input must have a ``count`` column with each conversation's total number of turns.
    """
    numbered_df = with_running(
        turns_df,
        ["conversation"],
        _TURN_SORT_COLUMNS,
        place=row_position(),
        end=running_sum("size"),
    )
    part_index = floor((col("end") - col("size")) / part_bytes).alias("part")
    parts = numbered_df.groupBy("conversation", part_index)
    return parts.agg(
        _collect_sorted_turns(), F.min("place") - 1, F.max("count"), lit(False)
    ).drop("part")


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct(*_TURN_SORT_COLUMNS)))


def _render(parts: pa.StructArray, template: ChatTemplate) -> batches.Columns:
    compiled = template.compile()
    escape = template.escape

    def to_message(turn: dict) -> dict[str, str]:
        return {
            "role": escape(quote(turn["role"], " ")),
            "content": escape(turn["text"]),
        }

    outputs = [
        compiled.render(
            map(to_message, part["turns"]), part["first_turn"], part["count"]
        )
        for part in parts.to_pylist()
    ]
    return ["".join(output.pieces) for output in outputs], [
        output.generated for output in outputs
    ]


def _compute_digests(formatted: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
    conversations = groupby(_iter_rows(formatted), itemgetter("conv_id"))
    return batches.rows_to_columns(
        (conv_id, *_digest_conversation(parts)) for conv_id, parts in conversations
    )


def _digest_conversation(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, content in parse_chatml(part["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = CHATML.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _iter_rows(record_batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in record_batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            yield from batch[start : start + _ROWS_PER_CHUNK].to_pylist()
