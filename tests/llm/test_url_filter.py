"""Tests for URL filtering. All hosts are fictitious."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.samples import ascii_lower, index_by_id, read_fixture_rows, table
from tests.test_execution_plans import count_shuffled_rows
from tillguard.llm import queries, url_filter
from tillguard.session import with_setting

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "https://example.org",
    "https://example.org?next=/es/",
    "HTTPS://WWW.Example.ORG/es/x#/en/1",
    "https://example.org/ES/",
    "https://notexample.org/en/12",
    "https://example.org.net/es/",
    "https://example.org:8080/es/",
    "https://org/",
    "https://.com/de/\nline",
    "x://a.com/fr/?to=https://b.com/de/",
    "https://\u212aÉ.com/de/",
    "https://a.com/de",
    "https://a.example.org/en/1" + "/deep" * 20_000,
]


def test_query_matches_brute_force_site_rule_evaluation(spark, tmp_path, medium_data):
    urls = [
        row["url"] for row in read_fixture_rows(medium_data, "pages")
    ] + EDGE_CASE_URLS * 2
    pq.write_table(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    actual = index_by_id(verdicts_df)
    assert len(actual) == len(urls)
    for page_id, url in enumerate(urls):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host, row = ascii_lower(host), actual[page_id]
        matching_rules = [
            (site + prefix, verdict)
            for verdict, site, prefix in queries.SITE_RULES
            if f".{host}".endswith(f".{site}") and path.startswith(prefix)
        ]
        blocked_words = set(re.split("[.-]", host)) & set(url_filter.BLOCKED_HOST_WORDS)
        rule, verdict = max(
            matching_rules,
            key=lambda match: len(match[0]),
            default=(None, "block" if blocked_words else "allow"),
        )
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
            host,
            path,
            rule,
            verdict,
        )
    assert any(row["pattern"] for row in actual.values())
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|RDD",
        verdicts_df._jdf.queryExecution().toString(),
    )


def test_rule_index_misses_no_pattern_matches(spark):
    rng = random.Random(4)

    def generate_string(parts: list[str], max_parts: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    def matches_pattern(pattern: str, address: str) -> bool:
        wildcards = {"*": ".*", "^": "(?:[^a-z0-9]|^|$)"}
        body = "".join(
            wildcards.get(char, re.escape(char)) for char in pattern.strip("|")
        )
        start_anchor = r"^([^/?]*\.)?" * pattern.startswith("||")
        end_anchor = "$" * pattern.endswith("|")
        return (
            re.search(start_anchor + body + end_anchor, address, re.IGNORECASE)
            is not None
        )

    url_parts = ["ab", "B", "c1", ".", "-", "/", "(", "?"]
    patterns = {
        rng.choice(["", "||"])
        + generate_string([*url_parts, "*", "^"], 5)
        + rng.choice(["", "|"])
        for _ in range(400)
    }
    addresses = [
        f"{generate_string(['ab', 'b', 'c1', '.', '-'], 5)}/{generate_string(url_parts, 7)}"
        for _ in range(300)
    ]
    rules = url_filter.build_pattern_rules(
        table(
            spark,
            [(value, None) for value in patterns],
            "pattern string, host_only boolean",
        )
    )
    urls_df = table(
        spark,
        [(url_id, f"http://{value}") for url_id, value in enumerate(addresses)],
        "id long, url string",
    )
    for url_id, row in index_by_id(url_filter.classify_urls(urls_df, rules)).items():
        matching_patterns = [
            pattern
            for pattern in patterns
            if matches_pattern(pattern, addresses[url_id])
        ]
        assert row["pattern"] == max(
            matching_patterns, key=lambda pattern: (len(pattern), pattern), default=None
        )


def test_rule_precedence_tie_breaking_and_default_patterns(spark):
    sites = [
        ("allow", "Poker.test", None),
        ("allow", "tie.test", "/"),
        ("block", "tie.test", "/"),
        ("block", None),
    ]
    expected = {
        "http://poker.test": "allow",
        "http://poker.testing/": "block",
        "http://tie.test/": "block",
        "http://adult-education.test/": "allow",
        "http://alphabet.test/poker-history": "allow",
        "http://shop.test/Cart/3": "block",
        "http://shop.test/setup.exe": "block",
        "http://shop.test/setup.exe.html": "allow",
    }
    urls_df = table(spark, [(url,) for url in expected], "url string")
    actual = index_by_id(
        url_filter.classify_urls(urls_df, url_filter.build_default_rules(spark, sites))
    )
    assert {url: row["verdict"] for url, row in actual.items()} == expected


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    sites_df = table(
        spark,
        [("block", "example.org", "/en/1")],
        "verdict string, host string, path string",
    )
    tokens_df = table(
        spark,
        [(token,) for token in ["example"] * 3 + ["org"] * 2 + ["en"] * 4],
        "token string",
    )
    assert [
        row.token
        for row in url_filter.index_rules(
            url_filter.build_site_rules(sites_df), tokens_df
        ).collect()
    ] == ["org"]


def test_non_broadcast_join_shuffles_only_tokens_matching_a_rule(spark):
    sites_df = spark.range(0, 30_000, 30).selectExpr(
        "'block' AS verdict", "'site' || id || '.test' AS host", "'' AS path"
    )
    urls_df = spark.range(30_000).selectExpr(
        "id", "'http://www.site' || id || '.test/a/b/c/d/e/f/g/h?p=' || id AS url"
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "long list of sites")
    try:
        with with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            actual = (
                url_filter.classify_urls(urls_df, url_filter.build_site_rules(sites_df))
                .select("id", "verdict")
                .collect()
            )
        n_shuffled_rows = count_shuffled_rows(spark)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, actual)) == [
        (key, "allow" if key % 30 else "block") for key in range(30_000)
    ]
    assert n_shuffled_rows < 1.5 * len(actual)
