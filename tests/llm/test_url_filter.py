"""Test the token-indexed URL filter against brute-force matching of every rule on every URL."""

import random
import re
from collections import Counter

import duckdb
import pytest

from tensortables.llm import queries, url_filter
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import table

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "host string, path string, verdict string, priority int"


def brute_force_match_url(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)

    def to_regex(pattern):
        metacharacters = {"*": ".*", "^": "((?<![A-Za-z0-9])|(?![A-Za-z0-9]))"}
        return "".join(metacharacters.get(char, re.escape(char)) for char in pattern)

    matching_rules = [
        (priority, len(rule_host + rule_path), verdict, rule_host + rule_path)
        for rule_host, rule_path, verdict, priority in rules
        if re.fullmatch(rf"(?s)(.*\.)?{to_regex(rule_host)}", host)
        and re.match(f"(?s){to_regex(rule_path)}", path)
    ]
    priority, _, verdict, rule = max(matching_rules, default=(None, 0, "allow", None))
    return host, path, rule, priority, verdict


@pytest.mark.parametrize("max_broadcast_bytes", [url_filter.MAX_BROADCAST_BYTES, 0])
@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_on_random_rules_and_edge_case_urls(
    spark, max_broadcast_bytes
):
    rng = random.Random(2)

    def generate_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    parts = ["a", "b", "ab", ".", "-", "+", "é", "$", "\\"]
    rules = [
        (
            generate_string([*parts, "*", "^"], 3),
            rng.choice(["", "/" + generate_string([*parts, "*", "^", "/"], 3)]),
            rng.choice(["allow", "block"]),
            rng.randint(0, 1),
        )
        for _ in range(150)
    ]
    urls = [
        f"x://{generate_string([*parts, 'A'], 4)}/{generate_string([*parts, *'/?#\n'], 5)}"
        for _ in range(600)
    ]
    urls += [
        None,
        "",
        "a.b/a",
        "://",
        "x://a",
        "x://a?b://b/",
        "x://É.A/" + "ab/" * 5000,
    ]
    pages = [*enumerate(urls), (None, urls[0]), (1, urls[1])]
    verdicts_df = url_filter.apply_rules(
        table(spark, pages, PAGES_SCHEMA),
        table(spark, rules * 2, RULES_SCHEMA),
        "allow",
        max_broadcast_bytes,
    )
    expected = Counter((key, *brute_force_match_url(url, rules)) for key, url in pages)
    assert Counter(map(tuple, verdicts_df.collect())) == expected


def test_rules_match_whole_domain_labels_and_null_fields_use_defaults(spark):
    rules = [
        ("Example.com", None, "block", None),
        (None, "/x", "allow", 1),
        ("com", "", None, 9),
    ]
    urls = [
        "h://a.EXAMPLE.com",
        "h://badexample.com",
        "h://example.com.org",
        "h://example.com/xy",
    ]
    verdicts_df = url_filter.apply_rules(
        table(spark, enumerate(urls), PAGES_SCHEMA),
        table(spark, rules, RULES_SCHEMA),
        "?",
    )
    assert [row.verdict for row in sorted(verdicts_df.collect())] == [
        "block",
        "?",
        "?",
        "allow",
    ]


def test_empty_tables(spark):
    pages_df = table(spark, [(1, "h://a/")], PAGES_SCHEMA)
    rules_df = table(spark, [("a", "", "block", 0)], RULES_SCHEMA)
    assert url_filter.apply_rules(pages_df.limit(0), rules_df).collect() == []
    assert url_filter.apply_rules(pages_df, rules_df.limit(0)).collect() == [
        (1, "a", "/", None, None, "allow")
    ]


def test_query_matches_reference_sql_without_python_udfs(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_same_rows(verdicts_df.toArrow(), expected)
