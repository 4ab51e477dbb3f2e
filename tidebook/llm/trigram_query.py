"""Compile a regular expression to a Boolean query over the trigrams that any matching text must contain.

The analysis follows Cox, "Regular expression matching with a trigram index" (2012). It is conservative: unsupported
constructs add no constraints, so a query can produce false positives but never false negatives. Trigrams are
lowercase ASCII, so one index serves both case-sensitive and case-insensitive rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser
from typing import Any

_MAX_EXACT_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8
_REPEAT_OPS = (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT)


@dataclass(frozen=True)
class Query:
    """An AND of `terms` if `needs_all` is true, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple[Query | str, ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or MATCH_ALL if the pattern has no required trigrams."""
    return _to_query(_analyze_sequence(_parser.parse(pattern)))


def can_match_empty(pattern: str) -> bool:
    return _parser.parse(pattern).getwidth()[0] == 0


def _all_of(terms: Iterable[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[Query]) -> Query:
    alternatives = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


def _to_query(known: set[str] | Query) -> Query:
    """Convert a set of alternative strings to a query. Strings that contain another alternative are redundant."""
    if isinstance(known, Query):
        return known
    minimal_strings = sorted(
        text for text in known if not any(other in text for other in known - {text})
    )
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _analyze_sequence(nodes: Iterable[tuple[Any, Any]]) -> set[str] | Query:
    """Return the set of strings a node sequence can match if it is small, otherwise a query they all satisfy."""
    strings, constraints = {""}, []
    for match_info in (
        match_info for node in nodes for match_info in _analyze_node(*node)
    ):
        if isinstance(match_info, Query):
            strings, constraints = {""}, [*constraints, _to_query(strings), match_info]
        elif len(strings) * len(match_info) > _MAX_EXACT_STRINGS:
            strings, constraints = match_info, [*constraints, _to_query(strings)]
        else:
            strings = {left + right for left in strings for right in match_info}
    return _all_of([*constraints, _to_query(strings)]) if constraints else strings


def _analyze_node(opcode: Any, argument: Any) -> Iterator[set[str] | Query]:
    """Yield a set of exact strings or a query for each consecutive segment that a regex node matches."""
    if opcode is ops.LITERAL:
        yield _analyze_char_class([(opcode, argument)])
    elif opcode is ops.IN:
        yield _analyze_char_class(argument)
    elif opcode is ops.SUBPATTERN:
        yield _analyze_sequence(argument[-1])
    elif opcode is ops.BRANCH:
        branches = [_analyze_sequence(branch) for branch in argument[1]]
        all_exact = all(isinstance(branch, set) for branch in branches)
        yield set().union(*branches) if all_exact else _any_of(map(_to_query, branches))
    elif opcode in _REPEAT_OPS:
        min_repeats, max_repeats, body = argument
        body_info = _analyze_sequence(body)
        if (min_repeats, max_repeats) == (0, 1) and isinstance(body_info, set):
            yield body_info | {""}
        else:
            yield from [body_info] * min(min_repeats, 3)
            if max_repeats > min(min_repeats, 3):
                yield MATCH_ALL
    elif opcode not in (ops.AT, ops.ASSERT, ops.ASSERT_NOT):
        yield MATCH_ALL


def _analyze_char_class(members: Iterable[tuple[Any, Any]]) -> set[str] | Query:
    characters = set()
    for opcode, argument in members:
        if opcode not in (ops.LITERAL, ops.RANGE):
            return MATCH_ALL
        first, last = argument if opcode is ops.RANGE else (argument, argument)
        if not chr(last).isascii():
            return MATCH_ALL
        characters.update(chr(code).lower() for code in range(first, last + 1))
    return characters if len(characters) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL
