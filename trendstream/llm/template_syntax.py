"""AST, parser and constant folding for the chat template language.

Plain text is copied to the output, and the following tags are supported. A ``-`` just inside a
tag's delimiter strips the whitespace on that side of the tag.

    {{ expression }}                                 output a value
    {% if e %} {% elif e %} {% else %} {% endif %}
    {% set name = e %}                               inside the loop, scoped to one iteration
    {% for name in messages %} {% endfor %}          at most once, at the top level
    {% generation %} {% endgeneration %}             text the model is trained to generate
    {# comment #}

Expressions use Python syntax and support literals, tuples, names, fields, comparisons, ``and``,
``or``, ``not``, conditionals, ``+``, ``-``, ``%`` and the ``FUNCTIONS``, called as ``trim(x)`` or
as the filter ``x | trim``. A message has ``role`` and ``content``; ``loop`` has ``index``,
``index0``, ``first``, ``last`` and ``length``.

Templates cannot access Python objects: nothing is passed to ``eval``, and field access is only a
dictionary lookup. They always terminate, since the only loop iterates over the messages. Values
that could expand more than ``MAX_GROWTH`` times are rejected, so repeated doubling cannot exhaust
memory.
"""

from __future__ import annotations

import ast
import json
import operator
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

MAX_GROWTH = 1000
FUNCTIONS = {
    "capitalize": str.capitalize,
    "length": len,
    "lower": str.lower,
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "trim": str.strip,
    "upper": str.upper,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_STRING = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""
_TAG = re.compile(
    rf"(\{{\{{(?:{_STRING}|[^'\"])*?\}}\}}|\{{%(?:{_STRING}|[^'\"])*?%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_STRING_OR_FILTER = re.compile(rf"({_STRING})|\|\s*(\w+)")


class TemplateSyntaxError(ValueError):
    """Raised when a template is malformed or uses an unsupported feature."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable
    arguments: tuple[Expression, ...]


@dataclass(frozen=True)
class Conditional:
    test: Expression
    then: Expression
    otherwise: Expression


@dataclass(frozen=True)
class Write:
    value: Expression


@dataclass(frozen=True)
class Assign:
    name: str
    value: Expression


@dataclass(frozen=True)
class IfStatement:
    test: Expression
    then: Block
    otherwise: Block


@dataclass(frozen=True)
class Generation:
    body: Block


@dataclass(frozen=True)
class ForLoop:
    name: str
    body: Block


Expression = Constant | Name | Call | Conditional
Statement = Write | Assign | IfStatement | Generation | ForLoop
Block = tuple[Statement, ...]


def parse(source: str) -> Block:
    """Parse a template into its syntax tree."""
    try:
        tree = _parse_block(_tokenize(source), ["end of template"], may_loop=True)[0]
        _check_expansion_limit(tree, {})
    except RecursionError as error:
        raise TemplateSyntaxError("the template is nested too deeply") from error
    return tree


def fold_constants(block: Block, scope: dict[str, Expression]) -> Block:
    """Return ``block`` with constants folded, dead branches removed and adjacent text merged.

    ``scope`` maps every visible name to a ``Constant``, or to its own ``Name`` if it is not
    constant. It is updated in place with the block's assignments.
    """
    folded: list[Statement] = []
    for statement in (
        part for original in block for part in _fold_statement(original, scope)
    ):
        match folded[-1:], statement:
            case [Write(Constant(previous))], Write(Constant(value)):
                folded[-1] = Write(Constant(f"{previous}{value}"))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statement(statement: Statement, scope: dict[str, Expression]) -> Block:
    match statement:
        case Write(value):
            return (Write(_fold_expression(value, scope)),)
        case Assign(name, value):
            value = _fold_expression(value, scope)
            scope[name] = value if isinstance(value, Constant) else Name(name)
            return (Assign(name, value),)
        case Generation(body):
            return (Generation(fold_constants(body, scope)),)
        case ForLoop(name, body):
            return (
                ForLoop(
                    name,
                    fold_constants(
                        body, scope | {name: Name(name), "loop": Name("loop")}
                    ),
                ),
            )
        case IfStatement(test, then, otherwise):
            test = _fold_expression(test, scope)
            if isinstance(test, Constant):
                return fold_constants(then if test.value else otherwise, scope)
            then_scope, else_scope = dict(scope), dict(scope)
            branch = IfStatement(
                test,
                fold_constants(then, then_scope),
                fold_constants(otherwise, else_scope),
            )
            scope |= {
                name: Name(name)
                for name in then_scope | else_scope
                if then_scope.get(name) is not else_scope.get(name)
            }
            return (branch,)


def _fold_expression(
    expression: Expression, scope: dict[str, Expression]
) -> Expression:
    match expression:
        case Name(name) if name not in scope:
            raise TemplateSyntaxError(f"unknown name {name!r}")
        case Name(name):
            return scope[name]
        case Conditional(test, then, otherwise):
            test = _fold_expression(test, scope)
            if isinstance(test, Constant):
                return _fold_expression(then if test.value else otherwise, scope)
            return Conditional(
                test, _fold_expression(then, scope), _fold_expression(otherwise, scope)
            )
        case Call(function, arguments):
            arguments = tuple(
                _fold_expression(argument, scope) for argument in arguments
            )
            if not all(isinstance(argument, Constant) for argument in arguments):
                return Call(function, arguments)
            try:
                return Constant(function(*[argument.value for argument in arguments]))
            except (TypeError, ArithmeticError) as error:
                raise TemplateSyntaxError(
                    f"cannot compute a constant: {error}"
                ) from error
    return expression


def _check_expansion_limit(block: Block, variable_sizes: dict[str, int]) -> None:
    """Enforce ``MAX_GROWTH``, recording each variable's maximum size in ``variable_sizes``."""
    for statement in block:
        match statement:
            case Write(value):
                _expanded_size(value, variable_sizes)
            case Assign(name, value):
                variable_sizes[name] = max(
                    _expanded_size(value, variable_sizes), variable_sizes.get(name, 1)
                )
            case IfStatement(test, then, otherwise):
                _check_expansion_limit((Write(test), *then, *otherwise), variable_sizes)
            case Generation(body) | ForLoop(_, body):
                _check_expansion_limit(body, variable_sizes)


def _expanded_size(expression: Expression, variable_sizes: dict[str, int]) -> int:
    """Count the inputs and literals in ``expression`` with its variables inlined."""
    match expression:
        case Constant():
            size = 1
        case Name(name):
            size = variable_sizes.get(name, 1)
        case Conditional(test, then, otherwise):
            size = sum(
                _expanded_size(child, variable_sizes)
                for child in (test, then, otherwise)
            )
        case Call(function, arguments):
            # JSON-encoding an already encoded string doubles its backslashes.
            factor = 2 if function is FUNCTIONS["tojson"] else 1
            size = factor * max(
                sum(_expanded_size(child, variable_sizes) for child in arguments), 1
            )
    if size > MAX_GROWTH:
        raise TemplateSyntaxError(
            f"a value could grow to over {MAX_GROWTH} times its inputs"
        )
    return size


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield a ``(keyword, rest)`` token for each text segment and tag.

    Synthetic keywords contain a space, so they cannot collide with keywords in a template.
    """
    segments = _TAG.split(source)
    for i, segment in enumerate(segments):
        if i % 2 == 0:
            if re.search(r"\{[{%#]", segment):
                raise TemplateSyntaxError(f"unclosed tag in {segment!r}")
            segment = segment.lstrip() if i and segments[i - 1][-3] == "-" else segment
            segment = (
                segment.rstrip()
                if segments[i + 1 :] and segments[i + 1][2] == "-"
                else segment
            )
            yield from [("plain text", segment)] if segment else []
        elif not segment.startswith("{#"):
            tag_body = segment[2:-2].strip("-").strip()
            keyword, rest = re.fullmatch(r"(\w*)\s*(.*)", tag_body, re.DOTALL).groups()
            yield (
                ("an expression", tag_body)
                if segment.startswith("{{")
                else (keyword, rest)
            )
    yield "end of template", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]], terminators: list[str], may_loop: bool = False
) -> tuple[Block, str, str]:
    """Parse up to one of ``terminators``; return the block and that token's keyword and rest."""
    statements: list[Statement] = []
    while (token := next(tokens))[0] not in terminators:
        match token:
            case "plain text", text:
                statements.append(Write(Constant(text)))
            case "an expression", source:
                statements.append(Write(_parse_expression(source)))
            case "if", test:
                statements.append(_parse_if(test, tokens))
            case "set", rest if tag_match := re.fullmatch(
                r"(\w+)\s*=\s*(.+)", rest, re.DOTALL
            ):
                statements.append(Assign(tag_match[1], _parse_expression(tag_match[2])))
            case "generation", "":
                statements.append(
                    Generation(_parse_block(tokens, ["endgeneration"])[0])
                )
            case "for", rest if may_loop and (
                tag_match := re.fullmatch(r"(\w+)\s+in\s+messages", rest)
            ):
                statements.append(
                    ForLoop(tag_match[1], _parse_block(tokens, ["endfor"])[0])
                )
                may_loop = False
            case keyword, rest:
                raise TemplateSyntaxError(
                    f"expected {' or '.join(terminators)}, found: {keyword} {rest}"
                )
    return tuple(statements), *token


def _parse_if(test: str, tokens: Iterator[tuple[str, str]]) -> IfStatement:
    then, terminator, rest = _parse_block(tokens, ["elif", "else", "endif"])
    if terminator == "elif":
        return IfStatement(_parse_expression(test), then, (_parse_if(rest, tokens),))
    return IfStatement(
        _parse_expression(test),
        then,
        _parse_block(tokens, ["endif"])[0] if terminator == "else" else (),
    )


def _parse_expression(source: str) -> Expression:
    # A filter binds as tightly as a subscript, so ``x | trim`` is parsed as ``x[:trim]``.
    python_source = _STRING_OR_FILTER.sub(lambda m: m[1] or f"[:{m[2]}]", source)
    try:
        return _convert_ast_node(ast.parse(f"({python_source})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateSyntaxError(f"malformed expression {source!r}") from error


def _convert_ast_node(node: ast.expr) -> Expression:
    match node:
        case ast.Constant(str() | int() as value):
            return Constant(value)
        case ast.Name(name):
            return Name(name)
        case ast.Attribute(owner, key) | ast.Subscript(owner, ast.Constant(str(key))):
            return Call(_get_field, (_convert_ast_node(owner), Constant(key)))
        case ast.Subscript(value, ast.Slice(None, ast.Name(name), None)) if (
            name in FUNCTIONS
        ):
            return Call(FUNCTIONS[name], (_convert_ast_node(value),))
        case ast.Tuple(items) | ast.List(items):
            return Call(lambda *values: values, tuple(map(_convert_ast_node, items)))
        case ast.Call(ast.Name(name), arguments, []) if name in FUNCTIONS:
            return Call(FUNCTIONS[name], tuple(map(_convert_ast_node, arguments)))
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return Call(_OPERATORS[type(op)], (_convert_ast_node(operand),))
        case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if type(op) in _OPERATORS:
            return Call(
                _OPERATORS[type(op)], (_convert_ast_node(a), _convert_ast_node(b))
            )
        case ast.IfExp(test, then, otherwise):
            return Conditional(
                _convert_ast_node(test),
                _convert_ast_node(then),
                _convert_ast_node(otherwise),
            )
        case ast.BoolOp(op, [first, *others]):
            test = _convert_ast_node(first)
            rest = _convert_ast_node(
                ast.BoolOp(op, others) if others[1:] else others[0]
            )
            return (
                Conditional(test, rest, test)
                if isinstance(op, ast.And)
                else Conditional(test, test, rest)
            )
    raise TemplateSyntaxError(f"not allowed in a template: {ast.unparse(node)}")


def _get_field(owner: Any, key: str) -> Any:
    if not isinstance(owner, dict) or key not in owner:
        raise TemplateSyntaxError(f"unknown field {key!r}")
    return owner[key]
