"""DuckDB SQL pieces for reference queries: label evaluation written independently.

DuckDB's regular expressions have no look-around, so groups are collapsed with
captured delimiters. Labels nest at most ``PASSES - 1`` levels in these
reference queries, which is a limit of the reference SQL only.
"""

from __future__ import annotations

PASSES = 6


def duck_allowed(label: str, tokens: str) -> str:
    """DuckDB boolean: is ``label`` allowed for the token list SQL ``tokens``?"""
    pieces = f"regexp_extract_all({label}, '[A-Za-z0-9_\\-:./]+|[&|()]')"
    digits = (
        f"array_to_string(list_transform({pieces}, lambda t: CASE WHEN t IN ('&', '|', '(', ')') THEN t "
        f"WHEN list_contains({tokens}, t) THEN '1' ELSE '0' END), '')"
    )
    expr = digits
    for _ in range(PASSES):
        expr = f"regexp_replace({expr}, '(^|\\()1(&1)+(\\)|$)', '\\11\\3', 'g')"
        expr = f"regexp_replace({expr}, '(^|\\()[01](&[01])+(\\)|$)', '\\10\\3', 'g')"
        expr = f"regexp_replace({expr}, '(^|\\()0(\\|0)+(\\)|$)', '\\10\\3', 'g')"
        expr = f"regexp_replace({expr}, '(^|\\()[01](\\|[01])+(\\)|$)', '\\11\\3', 'g')"
        expr = f"regexp_replace({expr}, '\\(([01])\\)', '\\1', 'g')"
    return (
        f"(CASE WHEN {label} IS NULL OR {label} = '' THEN true "
        f"WHEN NOT regexp_full_match({label}, '[A-Za-z0-9_\\-:./&|()]+') THEN false "
        f"ELSE {expr} = '1' END)"
    )
