"""Test URL rules, aliases and their connected components. All URLs and pages are synthetic."""

import random
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from feedmart.llm import queries, urls
from feedmart.llm.components import components
from feedmart.llm.url_filter import filter_pages
from feedmart.sources.scratch import Scratch
from tests.helpers import sort_rows, rows
from tests.llm.corpus import reference_components, table

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture
def rules(spark):
    conflicting = [("tie.example", "/", "block"), ("TIE.example", "/", "allow")]
    invalid = [(None, "/", "block"), ("com", None, "block"), ("com", "/", "maybe")]
    records = [*queries.URL_RULES, *conflicting, *invalid]
    return table(spark, "host string, path string, verdict string", records)


def canonical_link(url: str) -> str:
    return f'<link rel="canonical" href="{url}">'


def test_connected_components_handle_chains_hubs_and_self_loops(spark):
    rng = random.Random(14)
    edges = [(n, n + 1) for n in range(40)] + [(999, n) for n in range(100, 300)]
    edges += [(rng.randrange(400, 500), rng.randrange(500, 600)) for _ in range(130)]
    edges_df = table(
        spark, "one long, other long", [*edges, (1, 0), (700, 700), (None, 701)]
    )
    with Scratch(spark, "test") as scratch:
        actual = rows(components(edges_df.select("one", "other"), scratch))
    assert actual == sorted(
        reference_components({node for edge in edges for node in edge}, edges).items()
    )


def test_applies_rules_to_edge_case_urls(spark, rules):
    long_path = "/" + "x" * 10**6
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "://example.com/de/?u=http://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.example.org/fr/": ("É.example.org", "/fr/", "org/fr/", "allow"),
        "http://example.planet/": ("example.planet", "/", None, "allow"),
        "http://bare.example.net?q=/en/": ("bare.example.net", "", None, "block"),
        "http://tie.example/": ("tie.example", "/", "tie.example/", "allow"),
        f"http://net{long_path}": ("net", long_path, "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    records = [*enumerate(cases), (1, "http://example.net/EN/"), (None, "")]
    result = filter_pages(table(spark, PAGE_SCHEMA, records), rules).drop(
        "blocked_alias"
    )
    assert rows(result) == sort_rows((page_id, *cases[url]) for page_id, url in records)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, rules, as_if_large
):
    blocked_url = "spam.example.net/offer?a=1&b=2"
    link = canonical_link("https://SPAM.example.net/offer?a=1&amp;b=2#top")
    ignored_html = f"<!-- {link} --><script>'{link}'</script><a href='//{blocked_url}'>"
    pages = [
        (1, "http://a.example/1", "<p>filler</p>" * 100_000 + link),
        (2, "http://a.example/x/2", "<META content='0; URL=../1' HTTP-EQUIV=Refresh>"),
        (3, "https://a.example/x/2#again", ""),
        (4, "http://example.org/fr/4", "<link href=//a.example/1 rel=canonical>"),
        (5, "http://b.example/5", None),
        (6, "http://c.example/6", ignored_html),
        (
            7,
            "http://d.example/7",
            f"<link rel=next href=http://{blocked_url}>" + canonical_link("#self"),
        ),
    ]
    redirect_chain = [
        "http://b.example/5",
        "http://short.example/z",
        "http://example.org/fr/4",
    ]
    redirects = [*zip(redirect_chain, redirect_chain[1:]), (redirect_chain[0], None)]
    redirects_df = table(spark, "source string, target string", redirects)
    result = filter_pages(table(spark, PAGE_SCHEMA, pages), rules, redirects_df)
    assert rows(result, "page_id", "verdict", "blocked_alias") == [
        (n, "block", blocked_url) if n in (1, 2, 3, 5) else (n, "allow", None)
        for n in range(1, 8)
    ]


def test_relative_url_resolution_matches_urljoin(spark):
    references = [
        "g",
        "./g/",
        "/g",
        "//g/h",
        "?y",
        "g?y/../x#s",
        "..",
        "../g",
        "../../../g",
        ".",
    ]
    resolved_url = urls.resolve_reference(col("reference"), lit("a"), lit("/b/c/d"))
    result = table(spark, "reference string", zip(references)).select(
        "reference", resolved_url
    )
    assert rows(result) == sort_rows(
        (ref, urljoin("http://a/b/c/d", ref)[7:].partition("#")[0])
        for ref in references
    )


def test_sample_pages_use_longest_matching_rule(spark, sample_dir):
    result = queries.url_filter(spark, sample_dir).collect()
    assert len(result) == 250
    for row in result:
        matching_rules = [
            (len(host + path), host + path, verdict)
            for host, path, verdict in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, "allow")
        )[1:]


def test_handles_empty_input(spark, rules):
    assert rows(filter_pages(table(spark, PAGE_SCHEMA, []), rules)) == []
