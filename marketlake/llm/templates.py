"""A small, sandboxed template language, compiled to Python closures.

    {% for m in messages %}{{ m.text|escape }}{% endfor %}

Tags are ``for``, ``if``/``elif``/``else`` and ``generation``, whose content is
marked as text to train on. Expressions have literals, names, fields of
dictionaries, comparisons, ``and``/``or``/``not``, ``+`` and filters. There are
no calls, no attributes of Python objects and no other names than those given.
Templates render piece by piece, so a conversation need not fit in memory.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

Piece = tuple[str, bool]  # some text, and whether it is to train on
Render = Callable[[dict[str, Any]], Iterator[Piece]]

_TAG = re.compile(r"{{(.*?)}}|{%(.*?)%}", re.DOTALL)
_FOR = re.compile(r"for\s+([A-Za-z_]\w*)\s+in\s+(.+)", re.DOTALL)
_COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.LtE: operator.le, ast.Gt: operator.gt, ast.GtE: operator.ge}


class TemplateError(ValueError):
    """The template is not valid."""


@dataclass
class Constant:
    value: Any


@dataclass
class Dynamic:
    value: Callable[[dict[str, Any]], Any]


Expression = Constant | Dynamic


@dataclass
class Output:
    value: Expression


@dataclass
class Loop:
    name: str
    items: Expression
    body: list


@dataclass
class Branch:
    test: Expression
    body: list
    other: list


@dataclass
class Generation:
    body: list


def compile_template(source: str, filters: Mapping[str, Callable[[Any], Any]] | None = None) -> Render:
    """Compile a template; the result takes the names it may use and yields pieces."""
    parts = _TAG.split(source)
    tokens: list[tuple[str, str]] = [("text", parts[0])]
    for output, tag, text in zip(parts[1::3], parts[2::3], parts[3::3]):
        tokens += [("output", output.strip()) if output is not None else ("tag", tag.strip()), ("text", text)]
    tokens.reverse()
    body, end = _parse(tokens, dict(filters or {}))
    if end:
        raise TemplateError(f"{end} without a beginning")
    return _closure(_fold(body))


def _parse(tokens: list[tuple[str, str]], filters: dict) -> tuple[list, str]:
    """Nodes up to a tag that ends or divides the block; that tag."""
    nodes: list = []
    while tokens:
        kind, text = tokens.pop()
        word = text.split(None, 1)[0] if text.strip() else ""
        if kind == "text":
            nodes.append(Output(Constant(text)))
        elif kind == "output":
            nodes.append(Output(_expression(text, filters)))
        elif word == "for" and (match := _FOR.fullmatch(text)):
            nodes.append(Loop(match[1], _expression(match[2], filters), _block(tokens, filters, "endfor")))
        elif word == "if":
            nodes.append(_branch(text[2:], tokens, filters))
        elif word == "generation":
            nodes.append(Generation(_block(tokens, filters, "endgeneration")))
        elif word in ("endfor", "endif", "endgeneration", "else", "elif"):
            return nodes, text
        else:
            raise TemplateError(f"unknown tag: {text}")
    return nodes, ""


def _block(tokens: list, filters: dict, wanted: str) -> list:
    body, end = _parse(tokens, filters)
    if end != wanted:
        raise TemplateError(f"{wanted} is missing")
    return body


def _branch(test: str, tokens: list, filters: dict) -> Branch:
    body, end = _parse(tokens, filters)
    if end.startswith("elif"):
        return Branch(_expression(test, filters), body, [_branch(end[4:], tokens, filters)])
    if end == "else":
        return Branch(_expression(test, filters), body, _block(tokens, filters, "endif"))
    if end != "endif":
        raise TemplateError("endif is missing")
    return Branch(_expression(test, filters), body, [])


def _expression(source: str, filters: dict) -> Expression:
    try:
        tree = ast.parse(source.strip(), mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error
    return _compile(tree, filters)


def _compile(node: ast.expr, filters: dict) -> Expression:
    match node:
        case ast.Constant():
            return Constant(node.value)
        case ast.Name():
            name = node.id
            return Dynamic(lambda names: names[name])
        case ast.Attribute() | ast.Subscript(slice=ast.Constant(value=str())):
            key = node.attr if isinstance(node, ast.Attribute) else node.slice.value
            return _apply(lambda value: _field(value, key), _compile(node.value, filters))
        case ast.BinOp(op=ast.Add()):
            return _apply(operator.add, _compile(node.left, filters), _compile(node.right, filters))
        case ast.BinOp(op=ast.BitOr(), right=ast.Name()) if node.right.id in filters:
            return _apply(filters[node.right.id], _compile(node.left, filters))
        case ast.UnaryOp(op=ast.Not()):
            return _apply(operator.not_, _compile(node.operand, filters))
        case ast.BoolOp():
            any_ = isinstance(node.op, ast.Or)
            return _apply(lambda *values: next((v for v in values if bool(v) == any_), values[-1]), *(_compile(v, filters) for v in node.values))
        case ast.Compare(ops=[only]) if type(only) in _COMPARE:
            return _apply(_COMPARE[type(only)], _compile(node.left, filters), _compile(node.comparators[0], filters))
    raise TemplateError(f"not allowed: {ast.unparse(node)}")


def _field(value: Any, key: str) -> Any:
    if not isinstance(value, dict):
        raise TemplateError(f"{key} is not a field")
    return value[key]


def _apply(function: Callable, *parts: Expression) -> Expression:
    """A constant if all parts are, worked out once."""
    if all(isinstance(part, Constant) for part in parts):
        return Constant(function(*(part.value for part in parts)))
    getters = [part.value if isinstance(part, Dynamic) else lambda _, value=part.value: value for part in parts]
    return Dynamic(lambda names: function(*(get(names) for get in getters)))


def _fold(nodes: list) -> list:
    """Decide branches with constant tests and join neighbouring constant text."""
    out: list = []
    for node in nodes:
        if isinstance(node, Branch):
            node.body, node.other = _fold(node.body), _fold(node.other)
            new = [node] if isinstance(node.test, Dynamic) else node.body if node.test.value else node.other
        elif isinstance(node, (Loop, Generation)):
            node.body, new = _fold(node.body), [node]
        else:
            new = [node]
        for item in new:
            constant = isinstance(item, Output) and isinstance(item.value, Constant)
            if constant and out and isinstance(out[-1], Output) and isinstance(out[-1].value, Constant):
                out[-1] = Output(Constant(str(out[-1].value.value) + str(item.value.value)))
            elif not constant or item.value.value != "":
                out.append(item)
    return out


def _closure(nodes: list) -> Render:
    steps = [_step(node) for node in nodes]

    def render(names: dict[str, Any]) -> Iterator[Piece]:
        for step in steps:
            yield from step(names)

    return render


def _step(node: Any) -> Render:
    match node:
        case Output(Constant(value)):
            pieces = [(str(value), False)]
            return lambda names: pieces
        case Output(Dynamic(get)):
            return lambda names: [(str(get(names)), False)]
        case Branch(Dynamic(test), body, other):
            yes, no = _closure(body), _closure(other)
            return lambda names: yes(names) if test(names) else no(names)
        case Generation(body):
            inner = _closure(body)
            return lambda names: ((text, True) for text, _ in inner(names))
        case Loop(name, items, body):
            get = items.value if isinstance(items, Dynamic) else lambda _: items.value
            inner = _closure(body)
            return lambda names: (piece for item in get(names) for piece in inner({**names, name: item}))
    raise TemplateError(f"cannot render {node}")
