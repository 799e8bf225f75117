import pytest
from pyspark.sql import functions as F

from monthline.llm.bloom import BloomFilter
from monthline.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.corpus import (
    colliding_columns_preserved,
    records,
    table,
    with_colliding_columns,
)


def make_urls(spark, urls):
    return table(spark, list(enumerate(urls)), "page_id long, url string")


def collect_url_verdicts(spark, pages, blocklist=(), rules=(), **options):
    pages = with_colliding_columns(make_urls(spark, pages))
    blocklist = with_colliding_columns(make_urls(spark, blocklist))
    return records(classify_urls(pages, blocklist, rules, **options), "page_id")


def test_longest_matching_rule_overrides_other_rules_and_blocklist(spark):
    rules = [Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/"), Rule(ALLOW, "net")]
    cases = {
        "http://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://example.net?to=http://a.net/": ("example.net", "", None, ALLOW),
        "http://É.planet/": ("É.planet", "/", None, ALLOW),
        "http://example.org/bad": ("example.org", "/bad", None, BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist = [
        "http://example.net/en/a?b",
        *["https://example.org/bad"] * 2,
        "example.net/",
        None,
    ]
    result = collect_url_verdicts(spark, [*cases, *cases], blocklist, rules)
    actual = [(row["host"], row["path"], row["rule"], row["verdict"]) for row in result]
    assert actual == [*cases.values()] * 2
    assert result[0]["listed"] and colliding_columns_preserved(result)


def test_urls_are_canonicalized(spark):
    long_segment = "x" * 200_000
    cases = {
        "HTTPS://me@WWW.Example.com.:443/a//b/./c/../?utm_source=x#top": "example.com/a/b",
        "http://example.com:8080/%7Ea/%2f%zz?b=2&ref=x&a=%31": "example.com:8080/~a/%2F%zz?a=1&b=2",
        "http://example.com/../A?referee=1": "example.com/A?referee=1",
        "http://example.com/": "example.com",
        f"http://{long_segment}/{long_segment}": f"{long_segment}/{long_segment}",
    }
    assert [row["canonical_url"] for row in collect_url_verdicts(spark, cases)] == list(
        cases.values()
    )


@pytest.mark.parametrize("max_blocks", [1, 1_000])
def test_verdicts_are_exact_regardless_of_bloom_filter_saturation(spark, max_blocks):
    pages = [f"http://example.com/{n if n % 3 else 0}" for n in range(3_000)]
    blocklist = {f"http://example.com/{n}" for n in range(0, 6_000, 7)}
    result = collect_url_verdicts(spark, pages, blocklist, max_blocks=max_blocks)
    assert [row["verdict"] == BLOCK for row in result] == [
        page in blocklist for page in pages
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probed = BloomFilter.of(spark.range(20_000), "id").probe(spark.range(120_000), "id")
    true_positives, false_positives = (
        probed.filter("possible")
        .select(F.count_if(F.col("id") < 20_000), F.count_if(F.col("id") >= 20_000))
        .first()
    )
    assert true_positives == 20_000 and false_positives < 500


def test_empty_input_returns_no_rows(spark):
    assert collect_url_verdicts(spark, [], ["http://example.com/"]) == []
