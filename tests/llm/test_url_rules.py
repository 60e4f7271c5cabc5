"""Tests for URL rule matching. All hosts and URLs are synthetic."""

import random
import re

from fleetlake.llm.url_rules import (
    ALLOW,
    BLOCK,
    UrlRule,
    join_candidate_rules,
    apply_url_rules,
    create_rule_table,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df

RULES = [
    UrlRule("net", "/", BLOCK),
    UrlRule("Example.net", "/en/", ALLOW),
    UrlRule("*^casino^*", None, BLOCK, None),
    UrlRule("*", "/*.exe^", BLOCK, 5),
    UrlRule("tie.org", "/(a)+", ALLOW),
    UrlRule("tie.org", "/(a)+", BLOCK),
    UrlRule("tie.org", "/(a)+", BLOCK),
    UrlRule(None, "/", BLOCK),
    UrlRule("org", "/", None),
]
LONG_PATH = "/en/" + "a/" * 100_000

CASES = {
    "https://WWW.Example.NET/en/1?x=/de/#top": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", BLOCK),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://example.net/en/a.exe": ("example.net", "/en/a.exe", "*/*.exe^", BLOCK),
    "http://example.net/en/a.exec": (
        "example.net",
        "/en/a.exec",
        "example.net/en/",
        ALLOW,
    ),
    f"http://example.net{LONG_PATH}": (
        "example.net",
        LONG_PATH,
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net": ("example.net", "", None, ALLOW),
    "http://example.net?to=http://a.net/": ("example.net", "", None, ALLOW),
    "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
    "http://planet/": ("planet", "/", None, ALLOW),
    "http://a.org/b.net/": ("a.org", "/b.net/", None, ALLOW),
    "://É\n.net/\n": ("É\n.net", "/\n", "net/", BLOCK),
    "http://big-casino.org": ("big-casino.org", "", "*^casino^*", BLOCK),
    "http://casinos.org/casino/": ("casinos.org", "/casino/", None, ALLOW),
    "http://tie.org/(a)+b": ("tie.org", "/(a)+b", "tie.org/(a)+", BLOCK),
    "http://tie.org/aa": ("tie.org", "/aa", None, ALLOW),
    "example.net/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_known_cases_with_duplicate_rows_and_conflicting_columns(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [*CASES, *CASES]),
        "host",
        "path",
        "rule",
        "verdict",
        "token",
    )
    result_df = apply_url_rules(pages_df, create_rule_table(spark, RULES)).select(
        "url", "host", "path", "rule", "verdict", "token"
    )
    assert_rows(
        result_df, [(url, *expected, "mine") for url, expected in CASES.items()] * 2
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(0)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(0, max_parts)))

    def to_regex(pattern):
        token_boundary = "(?!(?<=[a-zA-Z0-9])[a-zA-Z0-9])"
        return "".join(
            {"*": ".*", "^": token_boundary}.get(char, re.escape(char))
            for char in pattern
        )

    def evaluate_rules(host, path):
        domains = [
            host,
            *(host[index + 1 :] for index, char in enumerate(host) if char == "."),
        ]
        matching_rules = [
            (
                rule.priority,
                len(rule.host + rule.path),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if re.match(to_regex(rule.path), path)
            and any(re.fullmatch(to_regex(rule.host), domain) for domain in domains)
        ]
        return max(matching_rules, default=(0, 0, ALLOW, None))[2:]

    parts = ["a", "b", "ab", ".", ".", "-"]
    rules = [
        UrlRule(
            random_string([*parts, "*", "^"], 4),
            random_string([*parts, "/", "/", "*", "^", "A"], 4),
            verdict,
            rng.randint(0, 1),
        )
        for verdict in (ALLOW, BLOCK) * 80
    ]
    urls = [
        (random_string(parts, 5), "/" + random_string([*parts, "/", "A"], 4))
        for _ in range(300)
    ]
    result_df = apply_url_rules(
        make_pages_df(spark, [f"x://{host}{path}" for host, path in urls]),
        create_rule_table(spark, rules),
    )
    expected = [(*url, *evaluate_rules(*url)) for url in urls]
    assert len({rule for *_, rule in expected}) > 10
    assert_rows(result_df.select("host", "path", "verdict", "rule"), expected)


def test_url_joins_only_rules_indexed_by_its_rare_tokens(spark):
    rule_table = create_rule_table(
        spark, [UrlRule(f"site{i}.example.com", "/news/", BLOCK) for i in range(300)]
    )
    urls_df = make_df(
        spark, "key string", [(f"site{i}.example.com/news/1",) for i in range(200, 400)]
    )
    assert join_candidate_rules(urls_df, rule_table).count() == 100


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            make_pages_df(spark, []), create_rule_table(spark, RULES)
        ).collect()
        == []
    )
    assert (
        apply_url_rules(
            make_pages_df(spark, ["http://a.net/"]),
            create_rule_table(spark, []),
            default=BLOCK,
        )
        .first()
        .verdict
        == BLOCK
    )
