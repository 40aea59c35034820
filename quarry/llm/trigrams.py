"""Boolean trigram queries that every match of a regular expression must satisfy.

A query is a list of clauses that must all hold; a clause is a list of alternatives of which one
must; an alternative is a set of trigrams that must all occur. An empty query rules nothing out.
"""

from __future__ import annotations

from re import _constants as kind
from re import _parser

#: Strings that a part of a pattern is expanded to, at most; what follows starts a new clause.
LIMIT = 64

Query = list[list[frozenset[str]]]


def _expand(items) -> tuple[list[list[str]], bool]:
    """(groups of strings of which one occurs, whether the only group is all that the items match)."""
    groups, current = [], [""]

    def close() -> None:
        nonlocal current
        groups.append(current)
        current = [""]

    whole = True
    for op, value in items:
        if op is kind.LITERAL:
            options, exact = [chr(value)], True
        elif op is kind.IN and all(o is kind.LITERAL for o, _ in value) and len(value) <= 8:
            options, exact = [chr(v) for _, v in value], True
        elif op is kind.SUBPATTERN or op is kind.ATOMIC_GROUP:
            inner, exact = _expand(value[-1] if op is kind.SUBPATTERN else value)
            options = inner[0] if exact else None
            if not exact:
                close()
                groups.extend(inner)
        elif op is kind.BRANCH:
            parts = [_expand(branch) for branch in value[1]]
            exact = all(e for _, e in parts)
            options = [s for inner, _ in parts for s in inner[0]] if exact else None
        elif op in (kind.MAX_REPEAT, kind.MIN_REPEAT, kind.POSSESSIVE_REPEAT):
            low, high, body = value
            inner, exact = _expand(body)
            if exact and low == 0 and high == 1:
                options = ["", *inner[0]]
            elif exact and low == high and low <= 4 and len(inner[0]) ** low <= LIMIT:
                options = [""]
                for _ in range(low):
                    options = [a + b for a in options for b in inner[0]]
            else:
                options, exact = None, False
                if low and inner:
                    close()
                    groups.extend(inner)
        elif op in (kind.AT, kind.ASSERT, kind.ASSERT_NOT):
            continue
        else:
            options, exact = None, False
        if options is None:
            whole = False
            close()
        elif len(current) * len(options) > LIMIT:
            whole = False
            close()
            current = options if len(options) <= LIMIT else [""]
        else:
            current = [a + b for a in current for b in options]
    groups.append(current)
    return (groups, False) if not whole or len(groups) > 1 else ([current], True)


def trigram_query(pattern: str) -> Query:
    """The query of a pattern, for texts in lower case."""
    clauses = []
    for group in _expand(_parser.parse(pattern))[0]:
        strings = {s.lower() for s in group}
        if strings and min(map(len, strings)) >= 3:
            sets = {frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in strings}
            clauses.append(sorted((s for s in sets if not any(other < s for other in sets)), key=sorted))
    return clauses
