"""Find source code and configuration assignments anywhere in a text.

A single lexer handles the syntax shared by Python, JavaScript, Go, Java, PHP, Ruby, shell, JSON,
YAML, TOML, INI, query strings and XML: a name, an operator, and a value that concatenates literals
and variable references. It runs in linear time on any input.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_TARGET_PATTERN = re.compile(
    r"""(?<![\w.-]) -{0,2} (?P<name>\w[\w.-]*+) ["'`]?\]?          # a variable, key or flag
        (?:[ \t:]++ &?(?:str|[Ss]tring|bytes|Final) (?=[ \t]*=))?  # its type
        [ \t]*+ (?P<operator>[+.:]?=(?![=>]) | => | :(?!//))
    | <(?P<tag>[\w.-]++)> [ \t]*+ (?P<content>[^<>\s]++) (?=[ \t]*</)""",
    re.VERBOSE,
)
_OPERAND_PATTERN = re.compile(
    r"""[ \t]*+ (?:\(\s*+)? (?:
        [bfruBFRU@]{0,2} (?P<quote>"{3}|'{3}|["'`])
        (?P<literal>(?:(?!(?P=quote))[^\\] | \\.)*+) (?P=quote)
    |   (?P<bare>(?:\$\{\w+\} | [^\s"'`,;&<>()\[\]{}=:])++ (?:=++(?![\w"']))?)
        (?P<code>[(\[] | [ \t]*[=:])?                              # a call, or the next target
    )""",
    re.VERBOSE | re.DOTALL,
)
# Concatenation operators: `+`, `||`, `.`, `..`, or just whitespace between two quoted operands.
_CONCAT_PATTERN = re.compile(
    r"""[ \t]*(?:\+|\|\||(?<=["' ])\.\.?(?=[ "'$]))\s*|(?<=["'])[ \t]+(?=["'])"""
)
_INTERPOLATION_PATTERN = re.compile(r"[$#]?\{(\w+)\}|\$([A-Za-z_]\w*)")


class Assignment(NamedTuple):
    """An assignment's target `name`, the spans of its `literals`, and its dependencies.

    `sources` holds the indices of earlier assignments in the same text that the value references.
    """

    name: str
    literals: list[tuple[int, int]]
    sources: list[int]
    is_quoted: bool


def find_assignments(text: str) -> list[Assignment]:
    """Return the assignments in order, resolving each reference to its most recent assignment."""
    assignments: list[Assignment] = []
    symbols: dict[str, int] = {}
    for target in (
        _TARGET_PATTERN.finditer(text) if any(char in text for char in "=:<") else ()
    ):
        name = target["name"] or target["tag"]
        literals, is_quoted = [], False
        sources = (
            [symbols[name]]
            if target["operator"] in ("+=", ".=") and name in symbols
            else []
        )
        for start, end, in_quotes in _iter_operands(text, target):
            is_quoted |= in_quotes
            for part in _split_operand(text, start, end, in_quotes, symbols):
                (sources if isinstance(part, int) else literals).append(part)
        symbols[name] = len(assignments)
        assignments.append(Assignment(name, literals, sources, is_quoted))
    return assignments


def _iter_operands(text: str, target: re.Match) -> Iterator[tuple[int, int, bool]]:
    """Yield (start, end, in_quotes) for each constant operand in the assigned value."""
    if target["tag"]:
        yield *target.span("content"), True
        return
    prev_match = target
    while (
        prev_match
        and (operand := _OPERAND_PATTERN.match(text, prev_match.end()))
        and not operand["code"]
    ):
        if operand["quote"] in ("'", '"') and "\n" in operand["literal"]:
            return
        yield *operand.span("literal" if operand["quote"] else "bare"), bool(
            operand["quote"]
        )
        prev_match = _CONCAT_PATTERN.match(text, operand.end())


def _split_operand(
    text: str, start: int, end: int, in_quotes: bool, symbols: dict[str, int]
) -> Iterator[int | tuple[int, int]]:
    """Split an operand into indices of referenced assignments and spans of literal text."""
    names = text[start:end].split("+")
    if not in_quotes and all(name in symbols for name in names):
        yield from (symbols[name] for name in names)
        return
    for reference in _INTERPOLATION_PATTERN.finditer(text, start, end):
        if (name := reference[1] or reference[2]) in symbols:
            yield symbols[name]
            if reference.start() > start:
                yield start, reference.start()
            start = reference.end()
    if end > start:
        yield start, end
