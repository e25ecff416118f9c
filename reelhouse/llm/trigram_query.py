"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query is a trigram, an
`AllOf` or `AnyOf` of subqueries, or None if there is no constraint. Trigrams are lowercase ASCII,
so a query applies to lowercased text whether or not the regex is case-sensitive.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Size limits for tracking a subexpression as the exact set of strings it matches.
_MAX_STRINGS = 64
_MAX_CLASS = 8


@dataclass(frozen=True)
class AllOf:
    parts: frozenset


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset


Query = str | AllOf | AnyOf | None
_Analysis = set[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies. Return None for Java-only regex syntax."""
    if "&&" in pattern or re.search(r"(?<!\\)\[(?:\\.|[^\]\\])*\[", pattern):
        return None
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return None


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    if isinstance(query, AllOf | AnyOf):
        return set().union(*map(trigrams_in, query.parts))
    return {query} if query else set()


def _analyze_sequence(nodes: Iterable) -> _Analysis:
    strings, required = {""}, []
    for opcode, argument in nodes:
        analysis = _node(opcode, argument)
        if not isinstance(analysis, set):
            required += [_as_query(strings), analysis]
            strings = {""}
        elif len(strings) * len(analysis) > _MAX_STRINGS:
            required.append(_as_query(strings))
            strings = analysis
        else:
            strings = {prefix + suffix for prefix in strings for suffix in analysis}
    return _all_of([*required, _as_query(strings)]) if required else strings


def _node(opcode, argument) -> _Analysis:
    if opcode is syntax.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None
    if opcode is syntax.AT:
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.IN:
        can_expand = len(argument) <= _MAX_CLASS and all(
            op is syntax.LITERAL for op, _ in argument
        )
        return (
            _analyze_alternation([_node(*member) for member in argument])
            if can_expand
            else None
        )
    if opcode is syntax.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_count, max_count, body = argument
        if min_count == 0:
            return (
                _analyze_alternation([{""}, _analyze_sequence(body)])
                if max_count == 1
                else None
            )
        return _as_query(_analyze_sequence([*body] * min(min_count, 3)))
    return None


def _analyze_alternation(branches: list[_Analysis]) -> _Analysis:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(analysis: _Analysis) -> Query:
    if not isinstance(analysis, set):
        return analysis
    # An alternative that contains another as a substring is redundant.
    minimal = [
        s for s in analysis if not any(other != s and other in s for other in analysis)
    ]
    return _any_of(_all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in minimal)


def _all_of(subqueries: Iterable[Query]) -> Query:
    subqueries = frozenset(subqueries) - {None}
    return AllOf(subqueries) if len(subqueries) > 1 else next(iter(subqueries), None)


def _any_of(subqueries: Iterable[Query]) -> Query:
    subqueries = frozenset(subqueries)
    if None in subqueries:
        return None
    return AnyOf(subqueries) if len(subqueries) > 1 else next(iter(subqueries), None)
