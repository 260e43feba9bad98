"""Allowing and blocking URLs by pattern rules, with built-in functions only.

Each rule becomes a regular expression and is filed under one literal token that any URL it fits
must contain: the one that the fewest URLs have. A URL's tokens fetch the rules filed under them,
and only those expressions run.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tensortables.operators.joins import many_to_many_join
from tensortables.sources.storage import truncate_lineage

MAX_BROADCAST_BYTES = 32 << 20

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
_TOKEN_BOUNDARY_PATTERN = "(?!(?<=[A-Za-z0-9])[A-Za-z0-9])"
# Next to a wildcard, a rule's letters may be just a part of the URL's token.
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"
# Every URL has this token. It fetches the rules that have no literal token.
_MATCH_ALL_TOKEN = ""
_BYTES_PER_INDEX_ROW = 100


def apply_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return (page_id, host, path, rule, priority, verdict) for each row of (page_id, url).

    ``rules`` holds (host, path, verdict, priority). A rule fits its host and all subdomains, if the
    URL's path starts with its path. In either, ``*`` stands for any characters and ``^`` for the
    edge of a token. Hosts ignore the case of A-Z. The highest priority wins, then the longest rule,
    then 'block' over 'allow'. If none fits, ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` has an empty host and path. In a rule, a null host is
    ``*``, a null path is empty and a null priority is 0; a rule without a verdict is ignored.
    Repeated pages are each returned, other columns are ignored, and either table may be empty.
    """
    parsed = pages.select(
        "page_id", _ascii_lower(_url_part(1)).alias("host"), _url_part(2).alias("path")
    )
    # As a struct, the page is equal to itself even if its id is null.
    parsed = parsed.select(F.struct("*").alias("page"))
    host = F.col("page.host")
    path = F.col("page.path")
    tokens = parsed.withColumn(
        "token", F.explode(_extract_tokens(host, path, _TOKEN_PATTERN))
    )

    candidates = _join_candidate_rules(
        tokens, _build_rule_index(rules, tokens), max_broadcast_bytes
    )
    fitting = candidates.filter(F.regexp_like(F.concat(host, path), "pattern"))
    ranked = F.struct("priority", F.length("rule"), "verdict", "rule")
    winners = fitting.groupBy("page").agg(F.max(ranked).alias("winner"))
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    return parsed.join(winners, "page", "left").select(
        "page.*", "winner.rule", "winner.priority", verdict
    )


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return (rule, verdict, priority, pattern, token): each rule once, under its rarest token."""
    host = _ascii_lower(F.coalesce("host", F.lit("*")))
    path = F.coalesce("path", F.lit(""))
    pattern = F.format_string(
        r"(?s)\A(?:[^/]*\.)?%s(?=/|\z)%s",
        _to_regex(host, "[^/]*"),
        _to_regex(path, ".*"),
    )
    filings = rules.filter(F.col("verdict").isNotNull()).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.zeroifnull("priority").alias("priority"),
        pattern.alias("pattern"),
        F.explode(
            _extract_tokens(host, F.concat(path, F.lit("*")), _WHOLE_TOKEN_PATTERN)
        ).alias("token"),
    )
    frequencies = url_tokens.groupBy("token").agg(F.count("*").alias("n_urls"))
    rarity = F.struct(F.zeroifnull("n_urls"), -F.length("token"), "token")
    filed = filings.join(frequencies, "token", "left").groupBy(
        *filings.drop("token").columns
    )
    return truncate_lineage(filed.agg(F.min(rarity)["token"].alias("token")))


def _join_candidate_rules(
    tokens: DataFrame, index: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    row_bytes = F.octet_length(F.concat(*index.columns)) + _BYTES_PER_INDEX_ROW
    if (index.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        return tokens.join(F.broadcast(index), "token")
    return many_to_many_join(tokens, index, ["token"], "page", "rule")


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _extract_tokens(host: Column, path: Column, token: str) -> Column:
    """The distinct tokens of a host and a path. Those of the path start with a slash."""
    in_host, in_path = (
        F.regexp_extract_all(part, F.lit(token), 0) for part in (host, path)
    )
    in_path = F.transform(in_path, lambda word: F.concat(F.lit("/"), word))
    return F.array_distinct(
        F.concat(F.array(F.lit(_MATCH_ALL_TOKEN)), in_host, in_path)
    )


def _to_regex(text: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(text, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return F.regexp_replace(
        F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY_PATTERN)), r"\*+", wildcard
    )
