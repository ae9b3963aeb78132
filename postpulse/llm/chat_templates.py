"""A small template language for conversations, compiled to Python closures.

A template is text with expressions in ``{{ }}`` and blocks in ``{% %}``::

    {% for message in messages %}[{{ message.role | upper }}] {{ message.text }}
    {% endfor %}{% if ask %}[ASSISTANT] {% endif %}

* ``for message in messages`` goes over the turns, once and outside any other block, so a
  conversation is rendered as it is read and need not fit in memory;
* ``if``, ``elif``, ``else``, ``endif``;
* ``generation``, ``endgeneration`` mark what a model is trained on;
* expressions have texts, whole numbers, ``message.role``, ``message.text``, ``loop.first``,
  ``loop.last``, ``loop.index`` (from 1), settings, ``==``, ``!=``, ``~`` (join), ``and``,
  ``or``, ``not``, ``a if b else c``, brackets and filters (``| name``).

Null prints as nothing.  A hyphen inside a mark (``{%-``, ``-%}``) removes the white space next to
it.  Templates are data: there are no calls, and only the names above and the given
settings and filters exist.  Settings are known when a template is compiled, so whatever
depends on them alone is computed then, and branches that can't be reached are dropped.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

_MARK = re.compile(r"\{\{-?|\{%-?")
_TOKEN = re.compile(r"\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)"
                    r"|(?P<sign>==|!=|-?%\}|-?\}\}|[.~|()]))", re.DOTALL)
_ESCAPES = {"n": "\n", "t": "\t"}
_FIELDS = {"message": ("role", "text"), "loop": ("first", "last", "index")}
FILTERS = {"trim": lambda value: (value or "").strip(), "upper": lambda value: (value or "").upper(),
           "lower": lambda value: (value or "").lower()}


class TemplateError(ValueError):
    """The template is not valid."""


class Constant(NamedTuple):
    value: object


class Field(NamedTuple):
    name: str


class Apply(NamedTuple):
    function: Callable
    arguments: tuple


class Print(NamedTuple):
    value: Constant | Field | Apply


class Choice(NamedTuple):
    condition: Constant | Field | Apply
    then: list
    otherwise: list


class Generation(NamedTuple):
    body: list


class Turns(NamedTuple):
    body: list


class Output:
    """Rendered text so far, and the ranges of it (in characters) that a model is trained on."""

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.trained: list[tuple[int, int]] = []

    def write(self, value: object) -> None:
        if value is not None:
            piece = str(value)
            self.pieces.append(piece)
            self.length += len(piece)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


def _apply(function: Callable, *arguments):
    """An operation, computed at once where nothing in it depends on a conversation."""
    if all(isinstance(a, Constant) for a in arguments):
        return Constant(function(*(a.value for a in arguments)))
    return Apply(function, arguments)


def _folded(body: list) -> list:
    """Blocks without unreachable branches, and with neighbouring texts joined."""
    out: list = []
    for block in body:
        if isinstance(block, Choice) and isinstance(block.condition, Constant):
            new = block.then if block.condition.value else block.otherwise
        else:
            new = [block]
        for item in new:
            if isinstance(item, Print) and isinstance(item.value, Constant):
                value = "" if item.value.value is None else str(item.value.value)
                if not value:
                    continue
                if out and isinstance(out[-1], Print) and isinstance(out[-1].value, Constant):
                    value = out.pop().value.value + value
                item = Print(Constant(value))
            out.append(item)
    return out


class _Parser:
    """Recursive descent over the template's source; results are already folded."""

    def __init__(self, source: str, settings: dict[str, object], filters: dict[str, Callable]):
        self.source, self.at = source, 0
        self.settings, self.filters = settings, {**FILTERS, **filters}
        self.inside = False  # a loop over the turns
        self.looped = False
        self.trim = False

    def fail(self, expected: str) -> None:
        line = self.source.count("\n", 0, self.at) + 1
        raise TemplateError(f"line {line}: expected {expected} at {self.source[self.at : self.at + 20]!r}")

    def peek(self) -> tuple[str, str]:
        found = _TOKEN.match(self.source, self.at)
        return (found.lastgroup, found[found.lastgroup]) if found else ("", "")

    def take(self, *wanted: str) -> str | None:
        kind, value = self.peek()
        if value and kind != "text" and value in wanted:
            self.at = _TOKEN.match(self.source, self.at).end()
            return value
        return None

    def need(self, *wanted: str) -> str:
        return self.take(*wanted) or self.fail(" or ".join(wanted))

    def close(self, end: str) -> None:
        self.trim = self.need(end, "-" + end).startswith("-")

    def blocks(self, depth: int, *ends: str) -> tuple[list, str]:
        """Blocks up to one of the closing words ``ends`` (or the end of the source)."""
        body: list = []
        while True:
            found = _MARK.search(self.source, self.at)
            text = self.source[self.at : found.start() if found else None]
            text = text.lstrip() if self.trim else text
            self.trim = False
            body.append(Print(Constant(text.rstrip() if found and found[0].endswith("-") else text)))
            self.at = found.end() if found else len(self.source)
            if not found:
                return _folded(body), "" if not ends else self.fail(" or ".join(ends))
            if found[0].startswith("{{"):
                body.append(Print(self.expression()))
                self.close("}}")
                continue
            word = self.need("for", "if", "generation", *ends)
            if word in ends:
                return _folded(body), word
            body.append({"for": self.turns, "if": self.choice, "generation": self.generation}[word](depth))

    def turns(self, depth: int) -> Turns:
        if depth or self.looped:
            self.fail("a single loop, outside other blocks")
        for word in ("message", "in", "messages"):
            self.need(word)
        self.close("%}")
        self.inside = self.looped = True
        body, _ = self.blocks(depth + 1, "endfor")
        self.inside = False
        self.close("%}")
        return Turns(body)

    def choice(self, depth: int) -> Choice:
        condition = self.expression()
        self.close("%}")
        then, word = self.blocks(depth + 1, "elif", "else", "endif")
        if word == "elif":
            return Choice(condition, then, _folded([self.choice(depth)]))
        self.close("%}")
        otherwise: list = []
        if word == "else":
            otherwise, _ = self.blocks(depth + 1, "endif")
            self.close("%}")
        return Choice(condition, then, otherwise)

    def generation(self, depth: int) -> Generation:
        self.close("%}")
        body, _ = self.blocks(depth + 1, "endgeneration")
        self.close("%}")
        return Generation(body)

    def expression(self):
        value = self.either()
        if self.take("if"):
            condition = self.either()
            self.need("else")
            return _apply(lambda c, a, b: a if c else b, condition, value, self.expression())
        return value

    def either(self):
        value = self.both()
        while self.take("or"):
            value = _apply(lambda a, b: a or b, value, self.both())
        return value

    def both(self):
        value = self.negation()
        while self.take("and"):
            value = _apply(lambda a, b: a and b, value, self.negation())
        return value

    def negation(self):
        if self.take("not"):
            return _apply(operator.not_, self.negation())
        value = self.joined()
        sign = self.take("==", "!=")
        return _apply(operator.eq if sign == "==" else operator.ne, value, self.joined()) if sign else value

    def joined(self):
        value = self.filtered()
        while self.take("~"):
            value = _apply(lambda a, b: ("" if a is None else str(a)) + ("" if b is None else str(b)), value, self.filtered())
        return value

    def filtered(self):
        value = self.atom()
        while self.take("|"):
            value = _apply(self.filters[self.need(*self.filters)], value)
        return value

    def atom(self):
        if self.take("("):
            value = self.expression()
            self.need(")")
            return value
        kind, word = self.peek()
        if kind in ("text", "number"):
            self.at = _TOKEN.match(self.source, self.at).end()
            if kind == "number":
                return Constant(int(word))
            return Constant(re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.DOTALL))
        name = self.need(*self.settings, *(_FIELDS if self.inside else ()))
        if name in self.settings:
            return Constant(self.settings[name])
        self.need(".")
        return Field(f"{name}.{self.need(*_FIELDS[name])}")


def _value(node) -> Callable[[dict], object]:
    """A closure that computes an expression from the fields of a turn."""
    if isinstance(node, Constant):
        return lambda fields, value=node.value: value
    if isinstance(node, Field):
        return operator.itemgetter(node.name)
    function, arguments = node.function, [_value(a) for a in node.arguments]
    if len(arguments) == 1:
        only = arguments[0]
        return lambda fields: function(only(fields))
    return lambda fields: function(*[a(fields) for a in arguments])


def _writer(body: list) -> Callable[[dict, Output], None]:
    """A closure that writes a list of blocks."""
    steps = [_step(block) for block in body]

    def write(fields: dict, out: Output) -> None:
        for step in steps:
            step(fields, out)

    return write


def _step(block) -> Callable[[dict, Output], None]:
    if isinstance(block, Print):
        value = _value(block.value)
        return lambda fields, out: out.write(value(fields))
    if isinstance(block, Choice):
        condition, then, otherwise = _value(block.condition), _writer(block.then), _writer(block.otherwise)
        return lambda fields, out: (then if condition(fields) else otherwise)(fields, out)
    body = _writer(block.body)

    def mark(fields: dict, out: Output) -> None:
        start = out.length
        body(fields, out)
        if out.length > start:
            out.trained.append((start, out.length))

    return mark


def compile_template(
    source: str, settings: dict[str, object] | None = None, filters: dict[str, Callable] | None = None
) -> Callable[[Iterable[tuple[str | None, str | None]], int], Iterator[Output]]:
    """A function that renders conversations, given as (role, text) turns.

    It yields the text in parts: a part ends after a turn that brings it to the given number of
    characters.  Raises TemplateError for a template that isn't valid.
    """
    tree, _ = _Parser(source, settings or {}, filters or {}).blocks(0)
    program = [(isinstance(block, Turns), _writer(block.body) if isinstance(block, Turns) else _step(block)) for block in tree]

    def render(turns: Iterable[tuple[str | None, str | None]], part_chars: int) -> Iterator[Output]:
        out = Output()
        for repeated, write in program:
            if not repeated:
                write({}, out)
                continue
            index, waiting = 0, iter(turns)
            turn = next(waiting, None)
            while turn is not None:
                index, following = index + 1, next(waiting, None)
                write({"message.role": turn[0], "message.text": turn[1], "loop.index": index, "loop.first": index == 1,
                       "loop.last": following is None}, out)
                turn = following
                if out.length >= part_chars and turn is not None:
                    yield out
                    out = Output()
        yield out

    return render
