"""Compile a chat template's constant-folded syntax tree into closures that render conversations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from operator import itemgetter
from typing import Any

from trendstream.llm import template_syntax as syntax

Scope = dict[str, Any]


@dataclass
class RenderOutput:
    """Rendered ``pieces``, their ``length`` in code points, and the spans of generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)


class CompiledTemplate:
    """A compiled ``template_syntax`` template, with its ``constants`` folded at compile time."""

    def __init__(self, source: str, constants: Mapping[str, Any]) -> None:
        self._constants = dict(constants)
        constant_nodes = {
            name: syntax.Constant(value) for name, value in constants.items()
        }
        tree = syntax.fold_constants(syntax.parse(source), constant_nodes)
        loop_index = next(
            (i for i, node in enumerate(tree) if isinstance(node, syntax.ForLoop)), None
        )
        if loop_index is None:
            raise syntax.TemplateSyntaxError("expected a loop over the messages")
        self._message_name = tree[loop_index].name
        self._opening, self._turn, self._closing = map(
            _compile_block,
            (tree[:loop_index], tree[loop_index].body, tree[loop_index + 1 :]),
        )

    def render(
        self, messages: Iterable[dict[str, str]], offset: int, total: int
    ) -> RenderOutput:
        """Render ``messages``, which start at ``offset`` in a conversation of ``total`` messages.

        Concatenating the outputs of consecutive chunks gives the output for the full conversation.
        """
        output = RenderOutput()
        scope = dict(self._constants)
        index = offset
        self._opening(scope, RenderOutput() if offset else output)
        for index, message in enumerate(messages, offset + 1):
            boundary_flags = {"first": index == 1, "last": index == total}
            loop = {
                "index": index,
                "index0": index - 1,
                "length": total,
                **boundary_flags,
            }
            self._turn(scope | {self._message_name: message, "loop": loop}, output)
        if index == total:
            self._closing(scope, output)
        return output


def _compile_block(block: syntax.Block) -> Callable[[Scope, RenderOutput], None]:
    steps = [_compile_statement(statement) for statement in block]

    def run(scope: Scope, output: RenderOutput) -> None:
        for step in steps:
            step(scope, output)

    return steps[0] if len(steps) == 1 else run


def _compile_statement(
    statement: syntax.Statement,
) -> Callable[[Scope, RenderOutput], None]:
    match statement:
        case syntax.Write(value):
            return _make_writer(_compile_expression(value))
        case syntax.Assign(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, output: scope.update({name: evaluate(scope)})
        case syntax.IfStatement(test, then, otherwise):
            condition = _compile_expression(test)
            then_fn = _compile_block(then)
            else_fn = _compile_block(otherwise)
            return lambda scope, output: (then_fn if condition(scope) else else_fn)(
                scope, output
            )
        case syntax.Generation(body):
            return _marker(_compile_block(body))


def _make_writer(
    evaluate: Callable[[Scope], Any],
) -> Callable[[Scope, RenderOutput], None]:
    def write(scope: Scope, output: RenderOutput) -> None:
        output.pieces.append(text := str(evaluate(scope)))
        output.length += len(text)

    return write


def _marker(
    body: Callable[[Scope, RenderOutput], None],
) -> Callable[[Scope, RenderOutput], None]:
    def record_generation_span(scope: Scope, output: RenderOutput) -> None:
        start = output.length
        prior_span_count = len(output.generated)
        body(scope, output)
        # The enclosing span replaces any spans recorded by nested generation blocks.
        output.generated[prior_span_count:] = [(start, output.length)]

    return record_generation_span


def _compile_expression(expression: syntax.Expression) -> Callable[[Scope], Any]:
    match expression:
        case syntax.Constant(value):
            return lambda scope: value
        case syntax.Name(name):
            return itemgetter(name)
        case syntax.Conditional(test, then, otherwise):
            condition, then_fn, else_fn = map(
                _compile_expression, (test, then, otherwise)
            )
            return lambda scope: then_fn(scope) if condition(scope) else else_fn(scope)
        case syntax.Call(function, arguments):
            operands = [_compile_expression(argument) for argument in arguments]
            return lambda scope: function(*[operand(scope) for operand in operands])
