"""Boolean trigram queries that every match of a regular expression satisfies.

A query is a list of clauses, all of which must hold. A clause is a list of
alternatives, one of which must hold, and an alternative is a set of trigrams
that must all occur. Trigrams are in lower case, so the query also suits
patterns that ignore case. A pattern without mandatory trigrams has no clauses.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser

#: Larger character classes and longer lists of alternatives are not spelled out.
MAX_SPELLED = 16

Query = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> Query:
    clauses: Query = []
    rest = _walk(_parser.parse(pattern), {""}, clauses)
    _close(rest, clauses)
    return clauses


def _walk(items, strings: set[str], clauses: Query) -> set[str]:
    """Extend the strings that end here; where they can't be spelled out, start anew."""
    for code, value in items:
        if code is op.SUBPATTERN:
            strings = _walk(value[3], strings, clauses)
            continue
        options = _spelled(code, value)
        if options is None or len(strings) * len(options) > MAX_SPELLED:
            _close(strings, clauses)
            if code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
                _close(_walk(value[2], {""}, clauses), clauses)  # it occurs once at least
            strings = {""}
        else:
            strings = {a + b for a in strings for b in options}
    return strings


def _spelled(code, value) -> set[str] | None:
    """All strings that an item matches, or None if they are too many."""
    if code is op.LITERAL:
        return {chr(value).lower()}
    if code is op.IN and all(c is op.LITERAL for c, _ in value) and len(value) <= MAX_SPELLED:
        return {chr(v).lower() for _, v in value}
    if code is op.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[:2] == (0, 1):
        found = _sequence(value[2])
        return None if found is None else found | {""}
    return None


def _sequence(items) -> set[str] | None:
    strings = {""}
    for code, value in items:
        options = _spelled(code, value)
        if options is None or len(strings) * len(options) > MAX_SPELLED:
            return None
        strings = {a + b for a in strings for b in options}
    return strings


def _close(strings: set[str], clauses: Query) -> None:
    """One of the strings must occur; that says something only if all have a trigram."""
    alternatives = {frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in strings}
    if frozenset() not in alternatives:
        clauses.append(sorted(alternatives, key=sorted))
