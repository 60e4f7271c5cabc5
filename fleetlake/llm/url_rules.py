"""Allow or block URLs using pattern rules, scaling to millions of rules.

An inverted index keys each rule by its rarest literal token, the one that occurs in the fewest URLs. Each URL is
joined to the index on its own tokens, and only those candidate rules are evaluated as regular expressions. A token is
a sequence of ASCII letters and digits.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
)

from fleetlake.llm.frames import join_lookup
from fleetlake.operators.lookups import look_up, salted_join
from fleetlake.storage import local_frame, materialize

ALLOW, BLOCK = "allow", "block"

RULES_SCHEMA = "host string, path string, verdict string, priority int"

# Sentinel token added to every URL. Rules without a literal token are indexed under it.
_ANY_TOKEN = ""
_TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"


class UrlRule(NamedTuple):
    """A rule that matches URLs on `host` or any of its subdomains whose path starts with `path`.

    In both patterns, `*` matches any characters and `^` matches a token boundary. For example, the host `*^casino^*`
    matches `casino-win.example` but not `casinos.example`. Paths are case-sensitive and hosts are not.
    """

    host: str
    path: str
    verdict: str
    priority: int = 0


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Convert `rules` to the DataFrame that `apply_url_rules` expects."""
    return local_frame(spark, [rule._asdict() for rule in rules], RULES_SCHEMA)


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, *, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's `host` and `path`, and the best matching `rule` with its `priority` and `verdict`.

    `rules_df` has the fields of `UrlRule` as columns. Matches are ranked by priority, rule length, verdict (block
    beats allow) and rule text, all descending. If no rule matches, the verdict is `default`. Rules with a null host or
    verdict are ignored. A null path is treated as empty and a null priority as 0.

    The host runs from the first `://` to the next `/`, `?` or `#`, including the port, with ASCII letters lowercased.
    The path continues to the next `?` or `#`. Both are empty if the URL is null or has no `://`, and neither has a
    length limit. Addresses are deduplicated before matching.

    There is one output row per input row, so empty input gives empty output. Other columns are preserved unless their
    names collide with an added column.
    """
    url_pattern = "://([^/?#]*)([^?#]*)"
    url_text = coalesce(col(url), lit(""))
    parsed_df = pages_df.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url_text, url_pattern, 1)),
            "path": regexp_extract(url_text, url_pattern, 2),
        }
    )
    address = concat("host", "path")
    addresses_df = materialize(
        parsed_df.select(address.alias("key")).distinct(), "addresses"
    )

    matches_df = join_candidate_rules(addresses_df, rules_df).filter(
        regexp_like("key", "expression")
    )
    best_match = F.max(
        struct("priority", length("rule").alias("length"), "verdict", "rule")
    ).alias("best")
    verdicts_df = (
        matches_df.groupBy("key")
        .agg(best_match)
        .select("key", "best.rule", "best.priority", "best.verdict")
    )
    # Addresses compress very well, so file size underestimates the size of a broadcast.
    joined_df = join_lookup(parsed_df, address, verdicts_df, salted_join)
    return joined_df.withColumn("verdict", coalesce("verdict", lit(default)))


def join_candidate_rules(addresses_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each address (host and path, in `key`) to every rule whose rarest token it contains."""
    address_tokens = array_distinct(
        regexp_extract_all(_ascii_lower(col("key")), lit("[a-z0-9]+"), 0)
    )
    tokens_df = addresses_df.select(
        "key", explode(array_append(address_tokens, _ANY_TOKEN)).alias("token")
    )
    rule_tokens_df = materialize(_compile_rules(rules_df), "rule-tokens")
    # Aggregate before joining to avoid skew: each task emits one row per token, however common the token is.
    token_counts_df = rule_tokens_df.join(
        tokens_df.groupBy("token").count(), "token", "left"
    )
    rarest_token = F.min(struct(coalesce("count", lit(0)), "token"))["token"]
    index_df = token_counts_df.groupBy("rule", "verdict", "priority", "expression").agg(
        rarest_token.alias("token")
    )
    return look_up(tokens_df, materialize(index_df, "rule-index"), ["token"])


def _compile_rules(rules_df: DataFrame) -> DataFrame:
    """Compile each rule to a regular expression, with one row per token that a matching address must contain."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    regex = concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    # Skip literals next to a wildcard or at the end of the path prefix: they may be only part of an address token.
    whole_token_pattern = lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)")
    literal_tokens = regexp_extract_all(
        concat(host, lit("/"), _ascii_lower(path), lit("*")), whole_token_pattern, 0
    )
    return (
        rules_df.dropna(subset=["host", "verdict"])
        .select(
            concat(host, path).alias("rule"),
            "verdict",
            coalesce("priority", lit(0)).alias("priority"),
            regex.alias("expression"),
            explode_outer(literal_tokens).alias("token"),
        )
        .fillna({"token": _ANY_TOKEN})
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\\.+?$|()\[\]{}]", r"\\$0")
    return replace(
        replace(escaped, lit("^"), lit(_TOKEN_BOUNDARY_PATTERN)),
        lit("*"),
        lit(wildcard_regex),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
