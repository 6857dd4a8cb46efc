"""Visibility labels as Spark column expressions.

A label is tokens joined by ``&`` (and) or ``|`` (or), grouped with parentheses.
One level may not mix ``&`` and ``|`` without parentheses. A null or empty label
is public. A token is made of ASCII letters, digits and ``_ - : . /`` and is true
exactly when the reader holds it; tokens are case-sensitive. Anything else
(spaces, empty operands, unbalanced parentheses, unparenthesised mixed
operators) is malformed and denied.

The test runs entirely inside the JVM: the label is split into tokens and
operators, every token is replaced by ``1`` or ``0``, and innermost groups are
collapsed with regular expressions, one pass per nesting level. Only a label
that collapses to a single ``1`` is allowed, so a malformed label can never
pass. Common labels (empty, a single token) take a short path with no regular
expression work.

Expressions are generated as SQL text and parsed once by Spark, which keeps
plan construction cheap; the functions ending in ``_sql`` return that text so
it can be nested inside other SQL expressions and lambdas.

This is a filter for trusted jobs, not an access barrier: whoever can read the
files can read every element.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_CHARS = r"A-Za-z0-9_\-:./"
_LEGAL_LABEL = rf"^[{TOKEN_CHARS}&|()]+\z"
_SINGLE_TOKEN = rf"^[{TOKEN_CHARS}]+\z"
_PIECES = rf"[{TOKEN_CHARS}]+|[&|()]"
_TOKEN = rf"[{TOKEN_CHARS}]+"

# Collapse rules for a string over the alphabet 0 1 & | ( ). A chain of one
# operator only, spanning a whole group (or the whole string), becomes one digit.
_OPEN = r"(?<=^|\()"
_CLOSE = r"(?=\)|$)"
_COLLAPSE_RULES = (
    (_OPEN + r"1(?:&1)+" + _CLOSE, "1"),
    (_OPEN + r"[01](?:&[01])+" + _CLOSE, "0"),
    (_OPEN + r"0(?:\|0)+" + _CLOSE, "0"),
    (_OPEN + r"[01](?:\|[01])+" + _CLOSE, "1"),
    (r"\(([01])\)", "$1"),
)

_names = itertools.count()


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fresh_name(stem: str = "x") -> str:
    """A lambda variable name that cannot clash with an enclosing lambda."""
    return f"vg_{stem}{next(_names)}"


def tokens_sql(tokens: Iterable[str] | str) -> str:
    """SQL for the held tokens: a literal array from a collection, or, given a
    string, that string as an ``array<string>`` expression (such as a column)."""
    if isinstance(tokens, str):
        return tokens
    values = sorted({t for t in tokens if t is not None})
    if not values:
        return "CAST(array() AS array<string>)"
    return "array(" + ", ".join(sql_string(t) for t in values) + ")"


def _compound_sql(label: str, held: str) -> str:
    p, acc, ignored = fresh_name("p"), fresh_name("acc"), fresh_name("n")
    digits = (
        f"array_join(transform(regexp_extract_all({label}, {sql_string(_PIECES)}, 0), "
        f"{p} -> CASE WHEN {p} IN ('&', '|', '(', ')') THEN {p} "
        f"WHEN array_contains({held}, {p}) THEN '1' ELSE '0' END), '')"
    )
    step = acc
    for pattern, replacement in _COLLAPSE_RULES:
        step = f"regexp_replace({step}, {sql_string(pattern)}, {sql_string(replacement)})"
    # Each pass removes at least one level of parentheses, so the number of
    # opening parentheses plus one passes always suffices.
    passes = f"size(split({label}, {sql_string(chr(92) + '(')}, -1))"
    return f"(aggregate(array_repeat(0, {passes}), {digits}, ({acc}, {ignored}) -> {step}) = '1')"


def label_allowed_sql(label: str, tokens: Iterable[str] | str) -> str:
    """SQL boolean: may a reader holding ``tokens`` see ``label``? Never null."""
    held = tokens_sql(tokens)
    return (
        f"(CASE WHEN {label} IS NULL OR {label} = '' THEN true "
        f"WHEN {label} RLIKE {sql_string(_SINGLE_TOKEN)} THEN coalesce(array_contains({held}, {label}), false) "
        f"WHEN NOT ({label} RLIKE {sql_string(_LEGAL_LABEL)}) THEN false "
        f"ELSE coalesce({_compound_sql(label, held)}, false) END)"
    )


def label_allowed(label: str, tokens: Iterable[str] | str) -> Column:
    """Boolean column: may a reader holding ``tokens`` see an element with ``label``?

    ``label`` is a column name or SQL expression; ``tokens`` a literal
    collection or the SQL of an ``array<string>`` column (such as ``auths``).
    """
    return F.expr(label_allowed_sql(label, tokens))


def label_malformed_sql(label: str) -> str:
    """SQL boolean: is the label malformed (denied whatever tokens are held)?

    A well-formed label is true when all of its own tokens are held, so a label
    is malformed exactly when it is denied to a reader holding all of them.
    """
    own = f"regexp_extract_all(coalesce({label}, ''), {sql_string(_TOKEN)}, 0)"
    return f"(NOT {label_allowed_sql(label, own)})"


def label_malformed(label: str) -> Column:
    return F.expr(label_malformed_sql(label))


def renamed_token_sql(label: str, old: str, new: str) -> str:
    """SQL for a label in which the token ``old`` reads ``new``.

    Tokens match whole and case-sensitively. Malformed, empty and null labels, and
    labels without the token, stay as they are.
    """
    for token in (old, new):
        if not re.fullmatch(_TOKEN, token):
            raise ValueError(f"not a visibility token: {token!r}")
    whole = rf"(?<![{TOKEN_CHARS}]){re.escape(old)}(?![{TOKEN_CHARS}])"
    renamed = f"regexp_replace({label}, {sql_string(whole)}, {sql_string(new)})"
    # Only labels with the token are worth the test of their form.
    return f"(CASE WHEN {label} RLIKE {sql_string(whole)} AND NOT {label_malformed_sql(label)} THEN {renamed} ELSE {label} END)"


def allowed_properties_sql(properties: str, tokens: Iterable[str] | str) -> str:
    """SQL for the property list reduced to the entries the tokens allow."""
    p = fresh_name("p")
    return f"filter({properties}, {p} -> {label_allowed_sql(f'{p}.visibility', tokens)})"


def allowed_properties(properties: str, tokens: Iterable[str] | str) -> Column:
    """The stored property list reduced to the entries the tokens allow."""
    return F.expr(allowed_properties_sql(properties, tokens))


def denied_properties_sql(properties: str, tokens: Iterable[str] | str) -> str:
    """SQL count of property values the tokens deny."""
    p = fresh_name("p")
    return f"size(filter(coalesce({properties}, array()), {p} -> NOT {label_allowed_sql(f'{p}.visibility', tokens)}))"
