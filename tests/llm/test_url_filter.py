"""Tests for URL rule matching, alias extraction and connected components."""

import random

from pyspark.sql.functions import isnull

from tests.llm.support import sort_rows, collect_sorted_rows, uses_python_udf, table
from tests.support import assert_same_rows, run_sql
from vicinal.llm.components import connected_components
from vicinal.llm.jobs import URL_RULES, url_verdicts
from vicinal.llm.jobs_sql import URL_RULE_VERDICTS
from vicinal.llm.url_filter import (
    UrlRule,
    extract_aliases,
    classify_urls,
    create_rules_df,
)

PAGE_SCHEMA = "page_id long, url string, html string, rule int, address int"
ALIAS_SCHEMA = "url string, target string"


def make_canonical_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def test_connected_components_match_label_propagation(either):
    rng = random.Random(1)
    chain = rng.sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(200, 260))]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    labels = {node: node for a, b in edges if a != b for node in (a, b)}
    for _ in labels:
        for a, b in edges:
            if a != b:
                labels[a] = labels[b] = min(labels[a], labels[b])
    degenerate_edges = [(None, 1), (500, None), (None, None), (501, 501), edges[0]]
    components_df = connected_components(
        table(either, edges + degenerate_edges, "x int, y int")
    )
    assert collect_sorted_rows(components_df) == sort_rows(labels.items())


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.COM/en/a?x=/y#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://example.com/en/b": ("example.com", "/en/b", "example.com/en/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://example.com/en": ("example.com", "/en", "com/"),
        "http://example.com?next=/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "ftp://É.net/es/a://b": ("É.net", "/es/a://b", "net/es/"),
        f"http://{'a.' * 5000}net/fr/": (f"{'a.' * 5000}net", "/fr/", "net/fr/"),
        "example.net/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = [*enumerate(expected), (0, next(iter(expected))), (None, None)]
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    classified_df = classify_urls(
        table(spark, pages, PAGE_SCHEMA),
        create_rules_df(spark, URL_RULES),
        table(spark, [], ALIAS_SCHEMA),
    )
    assert not uses_python_udf(classified_df)
    assert collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == sort_rows(
        (page_id, *expected[url], verdicts.get(expected[url][2], "allow"))
        for page_id, url in pages
    )


def test_block_propagates_to_aliases_unless_one_is_allowed(either):
    rules = [
        UrlRule("block", "Spam.org"),
        UrlRule("allow", "good.org", "/"),
        UrlRule("block", "tie.org", "/"),
        UrlRule("allow", "tie.org", "/"),
        UrlRule("ignore", "lone.io"),
    ]
    pages = [
        (1, "http://one.io/a", make_canonical_html("//two.io/b?utm_source=x#top")),
        (
            2,
            "https://two.io/b",
            "<META http-equiv=Refresh content=\"0; URL='http://gone.io'\">",
        ),
        (3, "https://three.io/", make_canonical_html("https://one.io:443/a")),
        (4, "https://spam.org/copy", make_canonical_html("https://good.org/page")),
        (5, "https://good.org/page", None),
        (6, "https://mirror.io/page", make_canonical_html("https://spam.org/copy")),
        (7, "https://lone.io/x", make_canonical_html("https://lone.io/x")),
        (8, "https://tie.org/", ""),
        (9, "https://two.io/b?page=2", None),
        (10, None, make_canonical_html("https://spam.org/")),
    ]
    redirects = [
        ("http://gone.io/", "http://spam.org/"),
        ("http://spam.org/", "http://one.io/a"),
    ]
    pages_df = table(either, pages, PAGE_SCHEMA)
    aliases_df = extract_aliases(pages_df).union(
        table(either, [*redirects, (None, None)], ALIAS_SCHEMA)
    )
    classified_df = classify_urls(pages_df, create_rules_df(either, rules), aliases_df)
    assert sorted(
        collect_sorted_rows(
            classified_df, "page_id", "rule", "verdict", "inherited_rule"
        )
    ) == [
        (1, None, "block", "spam.org"),
        (2, None, "block", "spam.org"),
        (3, None, "block", "spam.org"),
        (4, "spam.org", "block", None),
        (5, "good.org/", "allow", None),
        (6, None, "allow", "good.org/"),
        (7, None, "allow", None),
        (8, "tie.org/", "allow", None),
        (9, None, "allow", None),
        (10, None, "allow", None),
    ]


def test_verdicts_on_random_graph_match_naive_propagation(spark):
    rng, long_prefix = random.Random(4), "a." * 200
    hosts = [f"{long_prefix * (n == 0)}h{n}.io" for n in range(120)]
    direct_verdicts = {n: "allow" if n % 4 == 3 else "block" for n in range(0, 120, 5)}
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    propagated = [
        {direct_verdicts[n]} if n in direct_verdicts else set() for n in range(120)
    ]
    for a, b in edges * len(edges):
        propagated[a] = propagated[b] = propagated[a] | propagated[b]
    urls = [f"https://{host}/" for host in hosts]
    classified_df = classify_urls(
        table(spark, enumerate(urls), PAGE_SCHEMA),
        create_rules_df(
            spark,
            [UrlRule(verdict, hosts[n]) for n, verdict in direct_verdicts.items()],
        ),
        table(spark, [(urls[a], urls[b]) for a, b in edges], ALIAS_SCHEMA),
    )
    expected = [
        (n, direct_verdicts.get(n, min(propagated[n], default="allow")))
        for n in range(120)
    ]
    assert sorted(collect_sorted_rows(classified_df, "page_id", "verdict")) == expected


def test_extract_aliases_resolves_relative_urls_and_skips_comments(spark):
    expected = {
        make_canonical_html("/top?a=1&amp;b=2"): "https://h.io/top?a=1&b=2",
        make_canonical_html("../c/./d"): "https://h.io/a/c/d",
        make_canonical_html("?page=1"): "https://h.io/a/b/page?page=1",
        "x" * 200_000
        + "<link href=next rel='alternate canonical'>": "https://h.io/a/b/next",
        f"<!-- {make_canonical_html('/no')} --><script>{make_canonical_html('/no')}</script>": None,
        '<link rel="stylesheet" href="/no.css"><meta http-equiv="refresh" content="5">': None,
    }
    pages = [(0, f"http://h.io/a/b/page#{n}", html) for n, html in enumerate(expected)]
    aliases_df = extract_aliases(table(spark, pages, PAGE_SCHEMA))
    assert [target for _, target in collect_sorted_rows(aliases_df)] == list(
        filter(None, expected.values())
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    pages_df = table(spark, [], PAGE_SCHEMA)
    assert (
        classify_urls(
            pages_df, create_rules_df(spark, []), extract_aliases(pages_df)
        ).count()
        == 0
    )


def test_url_verdicts_match_reference_sql(spark, sample_tables):
    actual_df = url_verdicts(spark, sample_tables).where(isnull("alias_group"))
    expected = run_sql(URL_RULE_VERDICTS, sample_tables)
    assert_same_rows(actual_df.select(expected.column_names), expected)
