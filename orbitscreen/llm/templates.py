"""A chat template compiler: parses source into an AST, folds constants, and generates Python closures.

It supports the subset of Jinja that chat templates use::

    {{ expression }}    {# comment #}    {% set name = expression %}    {% generation %} ... {% endgeneration %}
    {% if ... %} {% elif ... %} {% else %} {% endif %}                  {% for name in ... %} ... {% endfor %}

Expressions support strings, integers, lists, ``true false none``, ``a.b``, ``a[b]``, ``+ - % ~``, comparisons, ``in``,
``not and or``, ``a if b else c`` and ``a | filter``. A hyphen inside a tag delimiter strips the adjacent whitespace.

Templates are sandboxed by construction. Nothing is passed to ``eval``, only the filters given to the compiler can be
called, and ``a.b`` only looks up items in dictionaries and lists, never object attributes.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from typing import Any

# An AST node is a tuple of its kind followed by its fields. A body is a list of nodes.
Node = tuple
Scope = dict[str, Any]

_QUOTED = r""""(?:\\.|[^"\\])*"|'(?:\\.|[^'\\])*'"""
# Matches a comment or a tag. Captures the tag's kind and source, and the whitespace-control hyphens of either.
_TAG = re.compile(
    r"\{#(-?).*?(-?)#\}|\{([{%])(-?)((?:" + _QUOTED + r"""|[^"'])*?)(-?)[}%]\}""", re.S
)
_WORD = re.compile(_QUOTED + r"|not\s+in\b|\w+|[=!<>]=|\S", re.S)
_LITERALS = {"true": True, "false": False, "none": None}
# Ordered from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"),
    ("+", "-"),
    ("~",),
    ("%",),
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses unsupported syntax."""


class Output:
    """Buffer of rendered text and the spans, in code points, produced by ``generation`` blocks."""

    def __init__(self):
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Renderer = Callable[[Scope, Output], None]


def as_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    if isinstance(container, dict):
        return container.get(key)
    size = len(container) if isinstance(container, (list, str)) else 0
    is_valid_index = isinstance(key, int) and -size <= key < size
    return container[key] if is_valid_index else None


_OPERATORS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "+": operator.add,
    "-": operator.sub,
    "~": lambda left, right: as_text(left) + as_text(right),
    "%": lambda left, right: operator.index(left) % right,
}
FILTERS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
}


def parse(source: str, filters: Mapping[str, Callable] = FILTERS) -> list[Node]:
    """Parse a template into an AST."""
    body, _, _ = _parse_body(_tokenize(source), filters, ())
    return body


def fold(body: list[Node], constants: Mapping[str, Any]) -> list[Node]:
    """Fold constant expressions, eliminate dead branches, and merge adjacent text nodes."""
    assigned_names = set(_iter_assigned_names(body))
    return _fold_body(
        body,
        {
            name: value
            for name, value in constants.items()
            if name not in assigned_names
        },
    )


def generate(body: list[Node]) -> Renderer:
    """Compile the body into a closure that renders it with the variables of a scope."""
    renderers = [_compile_statement(node) for node in body]

    def render(scope: Scope, output: Output) -> None:
        for renderer in renderers:
            renderer(scope, output)

    return render


def count_references(tree: Any, name: str) -> int:
    """Count the references to a variable in an AST."""
    if tree == ("variable", name):
        return 1
    return (
        sum(count_references(child, name) for child in tree)
        if isinstance(tree, (list, tuple))
        else 0
    )


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(kind, source)`` tokens, where the kind is ``text``, ``print`` or a ``%``-prefixed statement keyword."""
    position, lstrip_next = 0, False
    for tag in [*_TAG.finditer(source), None]:
        text = source[position : tag and tag.start()]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if lstrip_next else text
        yield "text", text.rstrip() if tag and (tag[1] or tag[4]) else text
        if tag:
            position = tag.end()
            lstrip_next = tag[2] or tag[6]
            if tag[3] == "{":
                yield "print", tag[5]
            elif tag[3] == "%":
                keyword, rest = re.fullmatch(r"\s*(\w*)(.*)", tag[5], re.S).groups()
                yield f"%{keyword}", rest


def _parse_body(
    tokens: Iterator, filters: Mapping, end_tags: tuple[str, ...]
) -> tuple[list[Node], str, str]:
    """Parse up to one of ``end_tags``. Return the nodes, the matched end tag, and the source after its keyword."""

    def parse_expression(source: str) -> Node:
        return _ExpressionParser(source, filters).whole()

    def parse_binding(source: str, separator: str) -> tuple[str, Node]:
        if not (
            binding_match := re.fullmatch(
                rf"\s*([A-Za-z_]\w*){separator}(.*)", source, re.S
            )
        ):
            raise TemplateError(f"Expected a name and a value in {source!r}")
        return binding_match[1], parse_expression(binding_match[2])

    def parse_if(source: str) -> Node:
        then_branch, end_tag, rest = _parse_body(
            tokens, filters, ("%elif", "%else", "%endif")
        )
        if end_tag == "%elif":
            return "if", parse_expression(source), then_branch, [parse_if(rest)]
        return (
            "if",
            parse_expression(source),
            then_branch,
            _parse_body(tokens, filters, ("%endif",))[0] if end_tag == "%else" else [],
        )

    body = []
    for kind, source in tokens:
        match kind:
            case "text":
                body.append(("print", ("constant", source)))
            case "print":
                body.append(("print", parse_expression(source)))
            case "%if":
                body.append(parse_if(source))
            case "%for":
                body.append(
                    (
                        "for",
                        *parse_binding(source, r"\s+in\b"),
                        _parse_body(tokens, filters, ("%endfor",))[0],
                    )
                )
            case "%set":
                body.append(("set", *parse_binding(source, r"\s*=")))
            case "%generation":
                body.append(
                    ("generation", _parse_body(tokens, filters, ("%endgeneration",))[0])
                )
            case _ if kind in end_tags:
                return body, kind, source
            case _:
                raise TemplateError(f"Unexpected statement {kind[1:]!r}")
    if end_tags:
        raise TemplateError(f"Missing {end_tags[-1][1:]!r}")
    return body, "", ""


class _ExpressionParser:
    """A recursive-descent parser for a single expression."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self._source, self._filters = source, filters
        self._words = [
            re.sub(r"^not\s+in$", "not in", token)
            for token in reversed(_WORD.findall(source))
        ]

    def whole(self) -> Node:
        node = self._choice()
        if self._words:
            raise self._error()
        return node

    def _take(self, *expected: str) -> str | None:
        return (
            self._words.pop() if self._words and self._words[-1] in expected else None
        )

    def _expect(self, *expected: str) -> str:
        if token := self._take(*expected):
            return token
        raise self._error()

    def _error(self) -> TemplateError:
        return TemplateError(
            f"Unexpected {repr(self._words[-1]) if self._words else 'end'} in {self._source!r}"
        )

    def _matching(self, pattern: str) -> str | None:
        return (
            self._words.pop()
            if self._words and re.fullmatch(pattern, self._words[-1], re.S)
            else None
        )

    def _name(self) -> str:
        if name := self._matching(r"[A-Za-z_]\w*"):
            return name
        raise self._error()

    def _choice(self) -> Node:
        node = self._binary(0)
        if not self._take("if"):
            return node
        condition = self._binary(0)
        return (
            "choose",
            condition,
            node,
            self._choice() if self._take("else") else ("constant", None),
        )

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE_LEVELS):
            return self._postfix()
        if _PRECEDENCE_LEVELS[level] == ("not",):
            return (
                ("apply", operator.not_, self._binary(level))
                if self._take("not")
                else self._binary(level + 1)
            )
        node = self._binary(level + 1)
        while token := self._take(*_PRECEDENCE_LEVELS[level]):
            head = (token,) if token in ("and", "or") else ("apply", _OPERATORS[token])
            node = (*head, node, self._binary(level + 1))
        return node

    def _postfix(self) -> Node:
        node = self._atom()
        while token := self._take(".", "[", "|"):
            if token == "|":
                node = "apply", self._filters[self._expect(*self._filters)], node
            elif token == ".":
                node = "apply", _get_item, node, ("constant", self._name())
            else:
                node = "apply", _get_item, node, self._choice()
                self._expect("]")
        return node

    def _atom(self) -> Node:
        if self._take("("):
            node = self._choice()
            self._expect(")")
            return node
        if self._take("["):
            items = []
            while not self._take("]"):
                items.append(self._choice())
                self._take(",")
            return "apply", lambda *values: list(values), *items
        if self._take("-"):
            return "apply", operator.neg, self._atom()
        if number := self._matching("[0-9]+"):
            return "constant", int(number)
        if string_literal := self._matching("['\"].+"):
            return "constant", ast.literal_eval(string_literal.replace("\n", "\\n"))
        name = self._name()
        return (
            ("constant", _LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else ("variable", name)
        )


def _iter_assigned_names(body: list[Node]) -> Iterator[str]:
    for kind, *fields in body:
        if kind in ("set", "for"):
            yield fields[0]
        for field in fields:
            if isinstance(field, list):
                yield from _iter_assigned_names(field)


def _fold_body(body: list[Node], constants: Mapping[str, Any]) -> list[Node]:
    folded = []
    for node in (
        result for statement in body for result in _fold_statement(statement, constants)
    ):
        match folded[-1:], node:
            case [("print", ("constant", previous))], ("print", ("constant", current)):
                folded[-1] = "print", ("constant", as_text(previous) + as_text(current))
            case _ if node != ("print", ("constant", "")):
                folded.append(node)
    return folded


def _fold_statement(node: Node, constants: Mapping[str, Any]) -> list[Node]:
    def fold_field(field: Any) -> Any:
        if isinstance(field, list):
            return _fold_body(field, constants)
        return _fold_expression(field, constants) if isinstance(field, tuple) else field

    match tuple(map(fold_field, node)):
        case "if", ("constant", condition), then_branch, else_branch:
            return then_branch if condition else else_branch
        case other:
            return [other]


def _fold_expression(node: Node, constants: Mapping[str, Any]) -> Node:
    if node[0] == "constant":
        return node
    match tuple(
        _fold_expression(field, constants) if isinstance(field, tuple) else field
        for field in node
    ):
        case "variable", name if name in constants:
            return "constant", constants[name]
        case "apply", function, *arguments if all(
            argument[0] == "constant" for argument in arguments
        ):
            return "constant", function(*(argument[1] for argument in arguments))
        case "choose", ("constant", condition), then_branch, else_branch:
            return then_branch if condition else else_branch
        case ("and" | "or") as kind, ("constant", value) as left, right:
            return right if bool(value) == (kind == "and") else left
        case other:
            return other


def _compile_statement(node: Node) -> Renderer:
    match node:
        case "print", expression:
            evaluate = _compile_expression(expression)
            return lambda scope, output: output.write(as_text(evaluate(scope)))
        case "set", name, expression:
            evaluate = _compile_expression(expression)
            return lambda scope, output: scope.update({name: evaluate(scope)})
        case "if", condition, then_branch, else_branch:
            predicate = _compile_expression(condition)
            then_branch = generate(then_branch)
            else_branch = generate(else_branch)
            return lambda scope, output: (
                then_branch if predicate(scope) else else_branch
            )(scope, output)
        case "for", name, expression, body:
            return _compile_loop(name, _compile_expression(expression), generate(body))
        case "generation", body:
            return _compile_generation(generate(body))


def make_loop_context(index: int, length: int) -> dict[str, Any]:
    """Build the ``loop`` variable for the item at a zero-based index."""
    return {
        "index0": index,
        "index": index + 1,
        "first": index == 0,
        "last": index == length - 1,
        "length": length,
    }


def _compile_loop(
    name: str, get_items: Callable[[Scope], Any], body: Renderer
) -> Renderer:
    def render(scope: Scope, output: Output) -> None:
        items = get_items(scope) or []
        for index, item in enumerate(items):
            body(
                {**scope, name: item, "loop": make_loop_context(index, len(items))},
                output,
            )

    return render


def _compile_generation(body: Renderer) -> Renderer:
    def render(scope: Scope, output: Output) -> None:
        start = output.length
        n_prior_spans = len(output.spans)
        body(scope, output)
        output.spans[n_prior_spans:] = [(start, output.length)]

    return render


def _compile_expression(node: Node) -> Callable[[Scope], Any]:
    match node:
        case "constant", value:
            return lambda scope: value
        case "variable", name:
            return lambda scope: scope.get(name)
        case "apply", function, *arguments:
            evaluators = [_compile_expression(argument) for argument in arguments]
            return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])
        case "choose", *operands:
            predicate, then_branch, else_branch = map(_compile_expression, operands)
            return lambda scope: (
                then_branch(scope) if predicate(scope) else else_branch(scope)
            )
        case "and", *operands:
            left, right = map(_compile_expression, operands)
            return lambda scope: left(scope) and right(scope)
        case "or", *operands:
            left, right = map(_compile_expression, operands)
            return lambda scope: left(scope) or right(scope)
