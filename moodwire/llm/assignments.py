"""Language-agnostic extraction of literal assignments from source code and configuration files.

The lexer recognizes the syntax common to most languages::

    name = "literal"      name: str = "literal"     "name": "literal"      env["NAME"] = "literal"
    name := other         name => 'a' + other       NAME=bare-value        name = "${other}"
    --name value          define("NAME", "literal") setName("literal")     <name>value</name>
    #define NAME value    var name type = "literal" name[] = "literal"     key="name" value="literal"

A literal may span lines: in triple quotes, as a YAML block, or as adjacent strings in parentheses.

Constants are propagated: a name assigned from other names, whether directly, by concatenation, by interpolation or as
a fallback (``getenv("NAME") or other``), receives the literals that those names hold at that point.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

_TOKEN = re.compile(
    r"""
      <(?P<tag>[A-Za-z_][\w.:-]*+)>[ \t]*+(?P<element>[^<>\s]++)[ \t]*+</(?P=tag)>
    | (?<!\w)[rbfu@]?(?P<quote>["'`])(?P<string>(?:(?!(?P=quote))[^\\\n]|\\.)*+)(?P=quote)
    | (?P<comparison>[=!<>]==?+|://|::)
    | (?P<assign>:=|=>|<-|[=:])
    | (?P<word>(?:\$\{[\w.]++\}|[\w$@/~-])(?:[\w$@/~.+%*\#?^-]|!(?!=))*+(?:={1,2}+(?=[\r\n;,]|\Z))?)
    | (?P<mark>\\.|\|\||\?\?|[^ \t])
    """,
    re.VERBOSE,
)
_LONG_LITERAL = re.compile(
    r"""
      [ \t]*+[rbfu]?(?P<quotes>"{3}|'{3})\s*+(?P<quoted>(?s:.*?))(?P=quotes)
    | (?<=:)[ \t]++[|>][+-]?[ \t]*+\r?\n(?P<indent>[ ]++)(?P<block>[^\r\n]*+(?:\r?\n(?P=indent)[^\r\n]*+)*+)
    """,
    re.VERBOSE,
)
_REFERENCE = re.compile(
    r"(?:\$\{|\#\{|\{\{? *|%\(?|\$)([A-Za-z_][\w.]*+)(?: *\}\}?|\)s|%)?"
)
_RECEIVERS = ("self.", "this.")
_BINARY_OPERATORS = ("+", ".", "||", "??", "or")
_LINE_ENDS = ("\r", "\n")
_DECLARERS = ("var", "const")
_DEFINERS = ("define", "ENV")
_LABELS = ("name", "key")
_WINDOW_TOKENS = 4096


class Token(NamedTuple):
    """A lexical token. String offsets exclude the quotes."""

    kind: str
    text: str
    start: int
    end: int


_END = Token("mark", "\n", -1, -1)


@dataclass(eq=False)
class Assignment:
    """A name, the literals on its right-hand side, and the earlier assignments it references.

    In ``key="name" value="literal"``, the second assignment has the first one's literal as its ``label``.
    """

    name: str
    label: str = ""
    literals: list[Token] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list)


def _tokens(text: str) -> Iterator[Token]:
    """Tokenize the text. A multiline literal is emitted whole and then tokenized, since it may be an embedded file."""
    long_end = 0
    for match in _TOKEN.finditer(text):
        kind = match.lastgroup
        if kind == "element":
            yield Token("word", match["tag"], *match.span("tag"))
            yield Token("assign", "=", match.end("tag"), match.start(kind))
        yield Token(
            "string" if kind == "element" else kind, match[kind], *match.span(kind)
        )
        if (
            kind == "assign"
            and match.start() >= long_end
            and (long := _LONG_LITERAL.match(text, match.end()))
        ):
            start = long.start(long.lastgroup)
            literal = long[long.lastgroup].rstrip()
            long_end = long.end()
            yield Token("string", literal, start, start + len(literal))
            yield Token("mark", ";", long_end, long_end)


def _normalize_variable_name(name: str) -> str:
    for receiver in _RECEIVERS:
        name = name.removeprefix(receiver)
    return name.lstrip("$@-")


class _AssignmentParser:
    """Parser that uses a sliding token window to avoid holding all tokens of a long text in memory."""

    def __init__(self, text: str):
        self._unread = _tokens(text)
        self._window: list[Token] = []
        self._latest: dict[str, Assignment] = {}

    def assignments(self) -> Iterator[Assignment]:
        pos, previous = 0, Assignment("")
        while self[pos] is not _END:
            if value_pos := self._value_position(pos):
                assignment = Assignment(_normalize_variable_name(self[pos].text))
                if (
                    assignment.name.lower() == "value"
                    and previous.name.lower() in _LABELS
                ):
                    assignment.label = "".join(
                        literal.text for literal in previous.literals
                    )
                self._read_value(value_pos, assignment)
                previous = self._latest[assignment.name] = assignment
                yield assignment
            pos = value_pos or pos + 1
            if pos > _WINDOW_TOKENS:
                del self._window[: pos - 1]
                pos = 1

    def __getitem__(self, pos: int) -> Token:
        if pos >= len(self._window):
            self._window += islice(
                self._unread, pos - len(self._window) + _WINDOW_TOKENS
            )
        return self._window[pos] if 0 <= pos < len(self._window) else _END

    def _is_mark(self, pos: int, *marks: str) -> bool:
        return self[pos].kind in ("mark", "assign") and self[pos].text in marks

    def _value_position(self, pos: int) -> int | None:
        """Return the value's start position if the token at ``pos`` is an assignment target, otherwise None."""
        name = self[pos]
        if name.kind not in ("word", "string"):
            return None
        if self[pos + 1].kind == "assign":
            has_type = (
                self._is_mark(pos + 1, ":")
                and self[pos + 2].kind == "word"
                and self._is_mark(pos + 3, "=")
            )
            return pos + 4 if has_type else pos + 2
        if name.kind == "string":
            if self._is_mark(pos + 1, "]") and self[pos + 2].kind == "assign":
                return pos + 3
            is_pair = (
                self._is_mark(pos - 1, "(")
                and self._is_mark(pos + 1, ",")
                and self[pos + 2].kind == "string"
            )
            return pos + 2 if is_pair else None
        if name.text.startswith("--") and not self[pos + 1].text.startswith("-"):
            return pos + 1
        keyword = self[pos - 1].text
        if keyword in _DEFINERS:
            return pos + 1
        if (
            keyword in _DECLARERS
            and self[pos + 1].kind == "word"
            and self._is_mark(pos + 2, "=")
        ):
            return pos + 3
        if self._is_mark(pos + 1, "["):
            close_pos = pos + 2 + self[pos + 2].text.isdigit()
            return (
                close_pos + 2
                if self._is_mark(close_pos, "]") and self._is_mark(close_pos + 1, "=")
                else None
            )
        return (
            pos + 2
            if self._is_mark(pos + 1, "(")
            and name.text.rpartition(".")[2].startswith("set")
            else None
        )

    def _past_line_ends(self, pos: int) -> int:
        while self._is_mark(pos, *_LINE_ENDS) and self[pos] is not _END:
            pos += 1
        return pos

    def _read_value(self, pos: int, assignment: Assignment) -> None:
        in_parens = self._is_mark(pos, "(")
        next_pos = self._past_line_ends(pos + in_parens)
        if in_parens or (
            self[next_pos].kind == "string" and self[next_pos + 1].kind != "assign"
        ):
            pos = next_pos
        while self[pos].kind in ("word", "string") and (
            pos := self._read_term(pos, assignment)
        ):
            if in_parens:
                pos = self._past_line_ends(pos)
            if self[pos].text in _BINARY_OPERATORS and self[pos].kind != "string":
                pos = self._past_line_ends(pos + 1) if in_parens else pos + 1
            elif not (in_parens and self[pos].kind == "string"):
                return

    def _read_term(self, pos: int, assignment: Assignment) -> int | None:
        """Add one operand to the assignment. Return the next position, or None if no operand can follow."""
        term = self[pos]
        # Stop at an operand that starts another assignment, so chained assignments are not parsed twice.
        is_last = term.text in _DEFINERS or self._value_position(pos) is not None
        if (
            term.kind == "word"
            and self._is_mark(pos + 1, "(", "[")
            and self[pos + 1].start == term.end
        ):
            return None if is_last else self._read_lookup(pos, assignment)
        if term.kind == "word" and _normalize_variable_name(term.text) in self._latest:
            assignment.sources.append(self._latest[_normalize_variable_name(term.text)])
        else:
            names = map(_normalize_variable_name, _REFERENCE.findall(term.text))
            assignment.sources += [
                self._latest[name] for name in names if name in self._latest
            ]
            if _REFERENCE.sub("", term.text):
                assignment.literals.append(term)
        return None if is_last else pos + 1

    def _read_lookup(self, pos: int, assignment: Assignment) -> int | None:
        """Parse a call or subscript. Its result is unknown, so keep only the default in ``get("NAME", "default")``."""
        is_getter = self[pos].text.rpartition(".")[2].lower().startswith("get")
        close_pos = pos + 3
        if (
            is_getter
            and self._is_mark(close_pos, ",")
            and self[close_pos + 1].kind == "string"
        ):
            self._read_term(close_pos + 1, assignment)
            close_pos += 2
        return (
            close_pos + 1
            if self[pos + 2].kind == "string" and self._is_mark(close_pos, ")", "]")
            else None
        )


def weighted_literals(
    text: str, weight_fn: Callable[[str], float]
) -> Iterator[tuple[Token, str, float]]:
    """Yield each literal that propagates to a positively weighted name, with the top such name and its weight."""
    weighted = (
        (weight_fn(parsed.label or parsed.name), parsed)
        for parsed in _AssignmentParser(text).assignments()
    )
    visited: set[Assignment] = set()
    for weight, target in sorted(
        (pair for pair in weighted if pair[0] > 0), key=lambda pair: -pair[0]
    ):
        stack = [target]
        while stack:
            assignment = stack.pop()
            if assignment not in visited:
                visited.add(assignment)
                stack += assignment.sources
                yield from (
                    (literal, target.label or target.name, weight)
                    for literal in assignment.literals
                )
