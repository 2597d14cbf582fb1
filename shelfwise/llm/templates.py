"""A small template language for conversations, compiled to Python closures.

::

    {% for m in messages %}...{% endfor %}
    {% if m.role == 'assistant' and not m.hidden %}...{% else %}...{% endif %}
    {% generation %}...{% endgeneration %}      text that a model is trained to write
    {{ 'a' + m.text | escape }}

Expressions know strings, names, fields, ``+ == != and or not``, parentheses
and the filters given to :func:`compile_template`.  A template reaches only the
values it is given: fields are looked up in mappings, never on Python objects.
Constant parts are folded when it is compiled.  Rendering yields pieces, so a
conversation of any length can be written as it is read.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

_BLOCK = re.compile(r"\{%\s*(.*?)\s*%\}|\{\{\s*(.*?)\s*\}\}", re.S)
_TOKEN = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\w+)|(==|!=|[+|().]))")
_ESCAPES = {"n": "\n", "t": "\t"}
Piece = tuple[str, bool]


class TemplateError(ValueError):
    """The template can't be compiled."""


class _Expression:
    """Recursive descent from text to a tree of tuples: (kind, ...)."""

    def __init__(self, text: str, filters: Mapping[str, Callable[[str], str]]):
        self.filters, self.tokens, at = filters, [], 0
        text = text.strip()
        while at < len(text):
            m = _TOKEN.match(text, at)
            if not m:
                raise TemplateError(f"can't read {text[at:]!r}")
            self.tokens.append(m.group(m.lastindex))
            at = m.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and (not wanted or self.tokens[0] in wanted):
            return self.tokens.pop(0)
        return None

    def parse(self) -> tuple:
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return tree

    def either(self) -> tuple:
        tree = self.both()
        while self.take("or"):
            tree = ("or", tree, self.both())
        return tree

    def both(self) -> tuple:
        tree = self.negated()
        while self.take("and"):
            tree = ("and", tree, self.negated())
        return tree

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        tree = self.added()
        sign = self.take("==", "!=")
        return (sign, tree, self.added()) if sign else tree

    def added(self) -> tuple:
        tree = self.filtered()
        while self.take("+"):
            tree = ("+", tree, self.filtered())
        return tree

    def filtered(self) -> tuple:
        tree = self.value()
        while self.take("|"):
            name = self.take()
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            tree = ("filter", tree, name)
        return tree

    def value(self) -> tuple:
        token = self.take()
        if token == "(":
            tree = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return tree
        if token and token[0] in "'\"":
            return ("constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), token[1:-1], flags=re.S))
        if not token or not re.fullmatch(r"[^\W\d]\w*", token) or token in ("and", "or", "not"):
            raise TemplateError(f"expected a value, not {token!r}")
        tree = ("name", token)
        while self.take("."):
            tree = ("field", tree, self.take() or "")
        return tree


def fold(tree: tuple, filters: Mapping[str, Callable[[str], str]]) -> tuple:
    """The tree with every part that has no names replaced by its value."""
    tree = tuple(fold(x, filters) if isinstance(x, tuple) else x for x in tree)
    parts = [x for x in tree if isinstance(x, tuple)]
    if parts and all(x[0] == "constant" for x in parts):
        return ("constant", _closure(tree, filters)({}))
    return tree


def _closure(tree: tuple, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Mapping], object]:
    kind, *args = tree
    if kind == "constant":
        return lambda env, v=args[0]: v
    if kind == "name":
        return lambda env, k=args[0]: env.get(k)
    a = _closure(args[0], filters)
    if kind == "field":
        return lambda env, k=args[1]: x.get(k) if isinstance(x := a(env), dict) else None
    if kind == "filter":
        return lambda env, f=filters[args[1]]: f(_text(a(env)))
    if kind == "not":
        return lambda env: not a(env)
    b = _closure(args[1], filters)
    return {
        "or": lambda env: a(env) or b(env), "and": lambda env: a(env) and b(env), "==": lambda env: a(env) == b(env),
        "!=": lambda env: a(env) != b(env), "+": lambda env: _text(a(env)) + _text(b(env)),
    }[kind]


def _text(value: object) -> str:
    return "" if value is None else str(value)


Renderer = Callable[[dict, bool], Iterator[Piece]]


def _write(get: Callable[[Mapping], object]) -> Renderer:
    def run(env: dict, trained: bool) -> Iterator[Piece]:
        yield _text(get(env)), trained

    return run


def _all(steps: list[Renderer]) -> Renderer:
    def run(env: dict, trained: bool) -> Iterator[Piece]:
        for step in steps:
            yield from step(env, trained)

    return steps[0] if len(steps) == 1 else run


def _loop(name: str, items: Callable[[Mapping], object], body: Renderer) -> Renderer:
    def run(env: dict, trained: bool) -> Iterator[Piece]:
        for item in items(env) or ():
            yield from body({**env, name: item}, trained)

    return run


def _branch(cases: list[tuple[Callable[[Mapping], object], Renderer]]) -> Renderer:
    def run(env: dict, trained: bool) -> Iterator[Piece]:
        for test, body in cases:
            if test(env):
                yield from body(env, trained)
                return

    return run


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]]) -> Callable[..., Iterator[Piece]]:
    """A function that renders the template with the given values, as (text, is it trained on) pieces."""
    parts: list[tuple[str, str]] = []
    at = 0
    for m in _BLOCK.finditer(source):
        parts += [("text", source[at : m.start()]), ("tag", m[1]) if m[1] is not None else ("write", m[2])]
        at = m.end()
    parts = [p for p in [*parts, ("text", source[at:])] if p != ("text", "")]

    def expression(text: str) -> tuple:
        return fold(_Expression(text, filters).parse(), filters)

    def block(*ends: str) -> tuple[Renderer, str]:
        steps: list[Renderer] = []
        constant = ""

        def flush() -> None:
            nonlocal constant
            if constant:
                steps.append(_write(lambda env, v=constant: v))
            constant = ""

        while parts:
            kind, text = parts.pop(0)
            if kind != "tag":
                tree = ("constant", text) if kind == "text" else expression(text)
                if tree[0] == "constant":  # neighbouring constants are written at once
                    constant += _text(tree[1])
                else:
                    flush()
                    steps.append(_write(_closure(tree, filters)))
                continue
            flush()
            word, _, rest = text.partition(" ")
            if word in ends:
                return _all(steps), text
            if word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest, re.S)):
                steps.append(_loop(m[1], _closure(expression(m[2]), filters), block("endfor")[0]))
            elif word == "generation":
                body = block("endgeneration")[0]
                steps.append(lambda env, trained, body=body: body(env, True))
            elif word == "if":
                cases, end = [], text
                while end != "endif":
                    test = ("constant", True) if end == "else" else expression(end.partition(" ")[2])
                    body, end = block("elif", "else", "endif")
                    if test[0] != "constant" or test[1]:
                        cases.append((_closure(test, filters), body))
                steps.append(_branch(cases))
            else:
                raise TemplateError(f"unexpected tag {text!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        flush()
        return _all(steps), ""

    render = block()[0]
    return lambda **values: render(values, False)
