"""What letter triples a text must contain for a regular expression to match in it.

A query is a list of alternatives' lists: the text must satisfy every clause,
and satisfies a clause by holding all triples of one of its alternatives. All
triples are in lower case, so that one index serves patterns of either case.
"""

from __future__ import annotations

from re import _constants as kinds
from re import _parser

MOST_STRINGS = 256  # a clause that would list more alternatives is cut in two

Clause = frozenset[frozenset[str]]


def _texts(item) -> set[str] | None:
    """All strings that one element of a pattern can match, if they are few."""
    kind, value = item
    if kind is kinds.LITERAL:
        return {chr(value).lower()}
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is kinds.SUBPATTERN:
        return _sequence(value[3])
    if kind is kinds.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
        inner = _sequence(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequence(items) -> set[str] | None:
    found = {""}
    for item in items:
        more = _texts(item)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """The clauses that every match of ``pattern`` satisfies; none if no triple is mandatory."""
    clauses, run = [], {""}

    def close() -> None:
        needs = frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run)
        if all(needs):
            clauses.append(needs)

    for item in _parser.parse(pattern):
        more = _texts(item)
        if more is None or len(run) * len(more) > MOST_STRINGS:
            close()
            run = more or {""}
        else:
            run = {a + b for a in run for b in more}
    close()
    return clauses
