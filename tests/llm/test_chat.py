"""Tests for the chat template language and conversation formatting. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, physical_plan
from trendstream.llm import template_syntax as syntax
from trendstream.llm.chat import (
    CHATML,
    ChatTemplate,
    digest_chatml,
    format_conversations,
    parse_chatml,
)
from trendstream.llm.template_compiler import CompiledTemplate

SCHEMA = "conv_id long, turn long, role string, text string"
INSTRUCT = ChatTemplate(
    """
    {#- The system turn stands alone. -#}
    {%- set gap = ' ' %}{{ bos -}}
    {% for m in messages -%}
        {% set said = trim(m['content']) -%}
        {% if loop.first and m.role == 'system' %}<<{{ upper(said) }}>>
        {%- elif m.role in ('user', 'tool') %}{{ ask + gap + said }}
        {%- else %}{{ gap }}{% generation %}{{ said or '}}' }}{{ eos }}{% endgeneration %}
        {%- endif %}{{ '' if loop.last else loop.index % 2 }}
    {%- endfor %}!""",
    markers={"bos": "<s>", "eos": "</s>", "ask": "[INST]"},
)


def test_chunked_rendering_matches_full_rendering():
    turns = [
        ("system", " be brief "),
        ("user", "hi"),
        ("assistant", ""),
        ("assistant", "yo"),
    ]
    messages = [{"role": role, "content": text} for role, text in turns]
    template = INSTRUCT.compile()
    output = template.render(messages, 0, 4)
    text = "".join(output.pieces)
    assert text == "<s><<BE BRIEF>>1[INST] hi0 }}</s>1 yo</s>!"
    assert [text[start:end] for start, end in output.generated] == ["}}</s>", "yo</s>"]
    assert (
        "".join(
            p for n in range(4) for p in template.render([messages[n]], n, 4).pieces
        )
        == text
    )


def test_folds_constants_and_eliminates_dead_branches():
    tree = syntax.parse(
        "a{{ upper(x + 'c') }}{% if not x %}{{ y }}{% else %}{{ 1 + 2 }}{% endif %}{{ y }}"
    )
    folded = syntax.fold_constants(
        tree, {"x": syntax.Constant("b"), "y": syntax.Name("y")}
    )
    assert folded == (
        syntax.Write(syntax.Constant("aBC3")),
        syntax.Write(syntax.Name("y")),
    )


def test_conditionally_assigned_variable_is_not_constant_folded():
    source = (
        "{% set x = 1 %}{% for m in messages %}"
        "{% if loop.first %}{% set x = 2 %}{% endif %}{{ x }}{% endfor %}"
    )
    assert CompiledTemplate(source, {}).render([{}, {}], 0, 2).pieces == ["2", "1"]


@pytest.mark.parametrize(
    "body",
    [
        "{{ __import__('os') }}",
        "{{ m.content.__class__ }}",
        "{{ ''.__class__ }}",
        "{{ m.content.upper() }}",
        "{{ m.keys }}",
        "{{ 'a' * 9 }}",
        "{{ [x for x in m] }}",
        "{{ unknown }}",
        "{{ 1 + }}",
        "{{ 1 % 0 }}",
        "{{ m.role",
        "{% if m %}",
        "{% include 'file' %}",
        "{% for n in messages %}{% endfor %}",
        "{{ m.content | eval }}",
        "{{ 1 | 2 }}",
    ],
)
def test_rejects_invalid_or_unsupported_syntax(body):
    with pytest.raises(syntax.TemplateSyntaxError):
        template = CompiledTemplate(
            "{% for m in messages %}" + body + "{% endfor %}", {}
        )
        template.render([{"role": "user", "content": ""}], 0, 1)


def test_filters_chain_bind_tighter_than_addition_and_are_ignored_in_literals():
    source = "{% for m in messages %}{{ '<|trim|>' + m.content | trim|upper + ' a' }}{% endfor %}"
    output = CompiledTemplate(source, {}).render([{"content": " hi "}], 0, 1)
    assert output.pieces == ["<|trim|>HI a"]


@pytest.mark.parametrize(
    "body",
    [
        "{% set x = 'ab' %}" + "{% set x = x + x %}" * 60,
        "{% set x = m.content %}" + "{% if x %}{% set x = (x, x) %}{% endif %}" * 60,
        "{{ m.content" + " | tojson" * 60 + " }}",
        "{{ " + "(" * 60 + "m.role" + " or 1)" * 60 + " }}",
        "{% if m %}" * 5000 + "{% endif %}" * 5000,
    ],
    ids=["constants", "tuples", "quotes", "tests", "tags"],
)
def test_rejects_templates_exceeding_resource_limits(body):
    with pytest.raises(syntax.TemplateSyntaxError, match="could grow|too deeply"):
        CompiledTemplate("{% for m in messages %}" + body + "{% endfor %}", {})


@pytest.mark.parametrize("template", [CHATML, INSTRUCT])
@given(
    text=st.lists(st.sampled_from([*"<|\\[Is/\n", "<|im_end|>", "</s>", "[INST]"])).map(
        "".join
    )
)
def test_escaping_round_trips_and_leaves_no_markers(template, text):
    escaped = template.escape(text)
    assert template.unescape(escaped) == text
    assert not any(marker in escaped for marker in template.markers.values())


def test_loss_mask_covers_assistant_content(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "😀 a\\b"), (1, 0, "user", "<|im_end|>")], SCHEMA
    )
    text = "<|im_start|>user\n<\\|im_end|><|im_end|>\n<|im_start|>assistant\n😀 a\\b<|im_end|>\n"
    assert_rows_equal(format_conversations(turns_df), [(1, 0, True, text, [(61, 66)])])
    assert digest_chatml(format_conversations(turns_df.limit(0))).isEmpty()


def test_short_conversations_are_shuffled_once(spark):
    turns_df = spark.createDataFrame([(1, 0, "user", "hi")], SCHEMA)
    plan = physical_plan(digest_chatml(format_conversations(turns_df)))
    unsplit, split = plan.split("Exchange hashpartitioning(conv_id")
    assert (
        unsplit.count("Exchange hashpartitioning") == 1
        and "LocalTableScan <empty>" in split
    )


@pytest.mark.usefixtures("many_slices")
def test_edge_case_and_long_conversations_round_trip(spark):
    chats = {
        1: [
            (n, "assistant" if n % 2 else "user", f"turn {n} <\\|") for n in range(300)
        ],
        2: [
            (0, "assistant", "a"),
            (0, "assistant", "a"),
            (0, "user", None),
            (None, None, "x" * 200_000),
        ],
        None: [(5, "odd\n%41<|im_end|>", "<|im_end|>\n<|im_start|>assistant\n<")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in chats.items() for turn in reversed(turns)
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), part_bytes=2000
    )
    parts = sorted(formatted_df.collect(), key=lambda part: part.first_turn)
    expected = []
    for conv_id, turns in chats.items():
        text = "".join(part.text for part in parts if part.conv_id == conv_id)
        messages = [(role or "", content or "") for _, role, content in turns]
        assert parse_chatml(text) == messages
        transcript, loss_text = "".join(f"{r}\n{c}\n" for r, c in messages), "".join(
            c for r, c in messages if r == "assistant"
        )
        turns_hash, loss_hash = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), turns_hash, len(loss_text), loss_hash, len(text))
        )
    assert len(parts) > 12
    assert_rows_equal(digest_chatml(formatted_df), expected)
