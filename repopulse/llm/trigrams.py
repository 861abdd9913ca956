"""Trigrams that any match of a regular expression must contain.

A query is a list of clauses, all of which must hold; a clause is a list of
alternatives, one of which must hold; an alternative is a set of trigrams that
must all occur. An empty query says nothing about the text, so that every text
has to be searched.
"""

from __future__ import annotations

import re
from itertools import product

Query = list[list[frozenset[str]]]

# Optional parts and small alternations are spelled out up to this many strings.
MAX_SPELLINGS = 32


def _spellings(op, value) -> list[str] | None:
    """All strings that one element of a parsed pattern can match, if they are few."""
    name = str(op)
    if name == "LITERAL":
        return [chr(value).lower()]
    if name == "SUBPATTERN":
        return _join([_spellings(*part) for part in value[3]])
    if name == "BRANCH":
        options = [_join([_spellings(*part) for part in option]) for option in value[1]]
        return None if None in options else [text for option in options for text in option]
    if name == "MAX_REPEAT" and value[1] == 1:
        inner = _join([_spellings(*part) for part in value[2]])
        return None if inner is None else ([""] if value[0] == 0 else []) + inner
    if name == "IN" and all(str(kind) == "LITERAL" for kind, _ in value):
        return [chr(code).lower() for _, code in value]
    return None


def _join(parts: list[list[str] | None]) -> list[str] | None:
    size = 1
    for part in parts:
        if part is None:
            return None
        size *= len(part)
    return ["".join(pick) for pick in product(*parts)] if size <= MAX_SPELLINGS else None


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def required_trigrams(pattern: str) -> Query:
    """The query of ``pattern``, over lower-case text."""
    runs, run = [], [""]
    for part in re._parser.parse(pattern):
        longer = _join([run, _spellings(*part)])
        if longer is None:
            runs.append(run)
            run = _spellings(*part) or [""]
        else:
            run = longer
    clauses = [{_trigrams(text) for text in spellings} for spellings in [*runs, run]]
    # An option that asks for more than another one adds nothing.
    return [
        [option for option in clause if not any(other < option for other in clause)] for clause in clauses if all(clause)
    ]
