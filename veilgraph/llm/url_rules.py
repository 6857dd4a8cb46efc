"""URL filters: rules found by their rarest literal token.

Every rule has a regular expression and names tokens that any matching URL
contains. It is filed under the one that the fewest URLs contain. The tokens of
a URL fetch the rules filed under them, and only those run their expressions.
The index is a constant in the plan, so judging needs no join and no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_BREAK = "[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """``pattern`` (Java syntax) is searched in host and path. Rules with a
    ``name`` come before others; among fitting rules the longest name wins."""

    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    name: str | None = None


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host with all its subdomains, and the paths that start with ``path``."""
    whole = host + path[: path.rfind("/") + 1]  # what follows the last slash may go on in the URL
    tokens = tuple(t for t in re.split(TOKEN_BREAK, whole.lower()) if t)
    return Rule(verdict, rf"^(?:[^/]*\.)?{re.escape(host + path)}", tokens, host + path)


def text_rule(verdict: str, literal: str) -> Rule:
    """A rule for URLs that contain ``literal``, with nothing alphanumeric around it."""
    tokens = tuple(t for t in re.split(TOKEN_BREAK, literal.lower()) if t)
    return Rule(verdict, rf"(?i)(?<![a-z0-9]){re.escape(literal)}(?![a-z0-9])", tokens)


def host_rules(verdict: str, words: str, beside: str = "") -> tuple[Rule, ...]:
    """A rule for each of ``words``, for hosts that hold it with nothing alphanumeric around it.

    Such a host must also hold a word of ``beside``, if there are any: they tell
    an unwanted site from a harmless one of the same word.
    """
    whole = r"[^/]*(?<![a-z0-9])(?:{})(?![a-z0-9])"
    company = f"(?={whole.format('|'.join(beside.split()))})" if beside else ""
    return tuple(Rule(verdict, f"^{company}{whole.format(word)}", (word,)) for word in words.split())


SITES = (
    site_rule("allow", "com"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
)
# Kinds of unwanted sites, for those that no rule above names.
BETTING = (
    text_rule("block", "casino"),
    *host_rules("block", "casinos sportsbook sportsbooks bookmaker bookmakers roulette blackjack freebets"),
    *host_rules(
        "block", "bet bets betting gambling jackpot lottery poker slots spins",
        beside="best big bonus cash free live lucky online play sport sports vip win wins",
    ),
)
ADULT = (
    *host_rules("block", "porn porno xxx hentai nsfw camgirls escorts"),
    *host_rules(
        "block", "adult adults erotic nude nudes sex sexy",
        beside="x xx cam cams chat dating girls hot live movies photos pics shop toys tube video videos",
    ),
)
ADVERTISING = (
    text_rule("block", "adserver"),
    *host_rules("block", "ads adservice adtrack adclick doubleclick popads popunder"),
    *host_rules(
        "block", "ad advert adverts banner banners click clicks pixel",
        beside="affiliate exchange network serve server servers track tracker trackers tracking",
    ),
)
PILLS = (
    text_rule("block", "cheap-pills"),
    *host_rules("block", "viagra cialis levitra tramadol"),
    *host_rules("block", "drugs meds pharmacy pill pills", beside="buy cheap discount online order rx sale"),
)
LINK_FARMS = (
    text_rule("block", "spam-farm"),
    text_rule("block", "free-money"),
    *host_rules("block", "backlinks linkfarm spam"),
    *host_rules("block", "link links", beside="buy exchange farm farms free seo"),
    *host_rules("block", "cash money", beside="easy fast free quick"),
)
UNWANTED = BETTING + ADULT + ADVERTISING + PILLS + LINK_FARMS


def _host_and_path(url: Column) -> tuple[Column, Column]:
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def _tokens(place: Column) -> Column:
    return F.array_distinct(F.split(F.lower(place), TOKEN_BREAK))


def _sql(value: str | None) -> str:
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _index(rules: Sequence[Rule], urls_with: dict[str, int]) -> tuple[str, int]:
    """The rules as an SQL array of buckets, found by the hash of a token."""
    size = 1 << max(1, len(rules) - 1).bit_length()
    entry = "named_struct('token', {}, 'order', {}, 'name', {}, 'verdict', {}, 'pattern', {})"
    empty = entry.format(_sql(None), -1, *[_sql(None)] * 3)  # gives an empty bucket its type
    buckets = [[empty] for _ in range(size)]
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (urls_with.get(t, 0), t))
        order = len(rule.name) if rule.name is not None else 0
        row = entry.format(_sql(token), order, _sql(rule.name), _sql(rule.verdict), _sql(rule.pattern))
        buckets[zlib.crc32(token.encode()) % size].append(row)
    return "array(" + ", ".join(f"array({', '.join(b)})" for b in buckets) + ")", size


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = SITES + UNWANTED,
    default: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    ``rule`` is the name of the rule that decided, null where an unnamed rule or
    the default did. A URL that is null or has no ``://`` has an empty host and
    path and gets the default. Repeated rows are judged each; other columns are ignored.
    """
    host, path = _host_and_path(F.col(url_col))
    places = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    place = F.concat("host", "path")
    wanted = sorted({t for r in rules for t in r.tokens})
    found = places.select(F.explode(_tokens(place)).alias("token")).filter(F.col("token").isin(wanted)).groupBy("token").count()
    index, size = _index(rules, dict(found.collect()))  # a row for each token of a rule at most
    candidates = f"flatten(transform(tokens, t -> filter({index}[int(pmod(crc32(t), {size}))], r -> r.token = t)))"
    fitting = f"filter({candidates}, r -> regexp_like(place, r.pattern))"
    best = F.expr(f"array_max(transform({fitting}, r -> struct(r.order, r.name, r.verdict)))")
    judged = places.select("*", place.alias("place"), _tokens(place).alias("tokens")).select("page_id", "host", "path", best.alias("best"))
    return judged.select("page_id", "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
