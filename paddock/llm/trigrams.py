"""Boolean trigram queries derived from regular expressions.

Every text that matches a pattern must hold certain three-byte sequences. ``trigram_query``
derives that condition as a list of alternatives, each a set of trigrams that must all occur; an
empty alternative means that nothing can be demanded, so every text has to be searched.
Letters that may stand in either case are demanded in lower case, and texts are indexed in lower
case.
"""

from __future__ import annotations

import re
from itertools import product

# Sets of literal strings longer than this are cut off and turned into trigrams.
MAX_STRINGS = 32

Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])


def trigram_query(pattern: str) -> Query:
    """Alternatives of mandatory trigrams of any text in which ``pattern`` is found."""
    query, strings, _ = _sequence(re._parser.parse(pattern))
    return _both(query, _of_strings(strings))


def _of_strings(strings: frozenset[str]) -> Query:
    """One of ``strings`` occurs, so all its trigrams do."""
    return frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)


def _both(one: Query, other: Query) -> Query:
    """Both queries hold; without alternatives that another one already covers."""
    joined = frozenset(a | b for a, b in product(one, other))
    return frozenset(a for a in joined if not any(b < a for b in joined))


def _sequence(parts) -> tuple[Query, frozenset[str], bool]:
    """What parts in a row demand: a query, and strings of which one ends the matched text.

    The last value tells whether those strings are all that the parts can match.
    """
    query, strings, whole = ANYTHING, frozenset([""]), True
    for kind, value in parts:
        demanded, pieces = _part(str(kind), value)
        query = _both(query, demanded)
        if pieces is None or len(strings) * len(pieces) > MAX_STRINGS:
            query, whole = _both(query, _of_strings(strings)), False
            strings = frozenset([""]) if pieces is None else pieces
        else:
            strings = frozenset(a + b for a, b in product(strings, pieces))
    return query, strings, whole


def _part(kind: str, value) -> tuple[Query, frozenset[str] | None]:
    """A query for one part, and all strings that it can match; None if they can't be listed."""
    if kind == "LITERAL" and value < 128:
        return ANYTHING, frozenset([chr(value).lower()])
    if kind == "IN" and all(str(k) == "LITERAL" and c < 128 for k, c in value):
        return ANYTHING, frozenset(chr(c).lower() for _, c in value)
    if kind in ("AT", "ASSERT", "ASSERT_NOT"):  # these match no characters
        return ANYTHING, frozenset([""])
    if kind in ("SUBPATTERN", "BRANCH"):
        found = [_sequence(x) for x in (value[1] if kind == "BRANCH" else [value[-1]])]
        if all(whole for *_, whole in found):
            return ANYTHING, frozenset().union(*(strings for _, strings, _ in found))
        return frozenset().union(*(_both(query, _of_strings(strings)) for query, strings, _ in found)), None
    if kind in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        least, most, repeated = value
        query, strings, whole = _sequence(repeated)
        if whole and (least, most) == (0, 1):
            return ANYTHING, strings | {""}
        return (_both(query, _of_strings(strings)) if least else ANYTHING), None
    return ANYTHING, None
