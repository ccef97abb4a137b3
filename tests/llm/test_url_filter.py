from itertools import product
from random import Random

import pytest

from hopweave.llm.queries import URL_RULES
from hopweave.llm.url_filter import (
    Rule,
    build_trie,
    classify_url,
    filter_allowed_urls,
    url_host,
    url_path,
)
from tests.llm.corpus import with_conflicting_columns


def make_pages_df(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    )


def run_url_filter(spark, urls, rules):
    verdict = classify_url(spark, "url", rules)
    result = make_pages_df(spark, urls).select(
        "page_id", url_host("url"), url_path("url"), verdict.rule, verdict.verdict
    )
    return [row[1:] for row in sorted(result.collect())]


def test_parses_and_classifies_edge_case_urls(spark):
    long_path = "/de/" + "x/" * 300_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://A.Example.ORG/en/19?to=/es/": (
            "a.example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/es#/": ("example.org", "/es", "org/", "allow"),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, "allow"),
        "://É.com/DE/\n": ("É.com", "/DE/\n", None, "allow"),
        f"x://com{long_path}": ("com", long_path, "com/de/", "block"),
    }
    assert run_url_filter(spark, [*cases, *cases], URL_RULES) == [
        *cases.values(),
        *cases.values(),
    ]
    assert run_url_filter(spark, [], URL_RULES) == []


def test_trie_lookup_matches_brute_force(spark):
    rng = Random(0)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in product(["a", "b", "ab"], repeat=n)
    ]
    paths = [
        "",
        *("/" + "".join(chars) for n in range(4) for chars in product("xy/", repeat=n)),
    ]
    rules = [
        Rule(*map(rng.choice, (["allow", "block"], hosts[:20], paths)))
        for _ in range(150)
    ]
    for host, path, *actual in run_url_filter(
        spark, [f"http://{host}{path}" for host in hosts for path in paths], rules
    ):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best = max(
            matches,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        assert actual == (
            [best.host + best.path, best.verdict] if best else [None, "allow"]
        )


def test_filter_preserves_all_columns(spark):
    pages = make_pages_df(spark, ["http://a.org/", "http://a.com/de/", None])
    assert (
        filter_allowed_urls(pages, URL_RULES, default="block").collect()
        == pages.filter("page_id = 0").collect()
    )


def test_rejects_malformed_and_oversized_rule_lists():
    for rule in (
        Rule("deny", "org"),
        Rule("allow", ""),
        Rule("allow", "org", "es"),
        Rule("allow", "org", "/a?b"),
    ):
        with pytest.raises(ValueError):
            build_trie([rule])
    with pytest.raises(ValueError, match="max_chars"):
        build_trie(URL_RULES, max_chars=10)
