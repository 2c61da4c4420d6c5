from collections import Counter

import pytest
from pyspark.sql.functions import col

from farelake.llm.bloom_cascade import BloomCascade, BloomFilter
from farelake.llm.expected import URL_VERDICTS_SQL
from farelake.llm.queries import URL_RULES, url_verdicts
from farelake.llm.url_filter import find_hosts_with_keywords, classify_urls
from tests.builders import make_dataframe
from tests.comparison import (
    assert_same_table,
    count_row_occurrences,
    get_executed_plan,
    run_sql,
)
from tests.llm.corpus import assert_native_plan, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string"
RULE_SCHEMA = "host string, path string, verdict string"

pytestmark = pytest.mark.concurrent


def test_bloom_cascade_eliminates_false_positives(spark):
    universe_df = spark.range(60_000).selectExpr("id", "string(id) AS key")
    is_listed = col("id") % 10 == 0
    cascade = BloomCascade.of(
        universe_df.filter(is_listed), universe_df, universe_size=1
    )
    assert len(cascade.levels) > 2
    assert (
        universe_df.filter(cascade.levels[0].passes(col("key")) != is_listed).count()
        > 100
    )
    assert universe_df.filter(cascade.contains(col("key")) != is_listed).isEmpty()


def test_bloom_filter_built_in_chunks_has_no_false_negatives(spark):
    keys_df = spark.range(40_000).selectExpr("id", "string(id) AS key")
    bloom_filter = BloomFilter.of(
        keys_df.filter("id < 20000"), 20_000, seed=1, hashes=6, max_bytes=1 << 20
    )
    match_counts = count_row_occurrences(
        keys_df.filter(bloom_filter.passes(col("key"))).selectExpr(
            "id < 20000 AS listed"
        )
    )
    assert len(bloom_filter.bitmap) == 21_641
    assert match_counts[(True,)] == 20_000 and match_counts[(False,)] == pytest.approx(
        20_000 / 64, rel=0.25
    )


def test_bloom_cascade_raises_when_level_exceeds_size_limit(spark):
    keys_df = spark.range(1000).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="limit"):
        BloomCascade.of(keys_df, keys_df, 1000, max_level_bytes=100)


@pytest.mark.parametrize("limit", [1 << 20, 1], ids=["by cascade", "by join"])
def test_applies_longest_matching_rule_and_falls_back_to_host_blocklist(spark, limit):
    expected_by_url = {
        "http://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://É..org/fr/a://b\n": ("É..org", "/fr/a://b\n", "org/fr/", "allow"),
        "http://m.bad.org/de/": ("m.bad.org", "/de/", None, "block"),
        "http://m.bad.org/fr/": ("m.bad.org", "/fr/", "org/fr/", "allow"),
        "http://tie.io/"
        + "x" * 50_000: ("tie.io", "/" + "x" * 50_000, "tie.io", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    edge_case_rules = [
        ("tie.io", None, "allow"),
        ("TIE.io", "", "block"),
        (None, "/", "block"),
        ("io", "/", "?"),
    ]
    rules_df = make_dataframe(
        spark, RULE_SCHEMA, [*URL_RULES, *URL_RULES, *edge_case_rules]
    )
    pages_df = with_conflicting_columns(
        make_dataframe(spark, PAGE_SCHEMA, [(None, url) for url in expected_by_url] * 2)
    )
    blocked_hosts_df = make_dataframe(spark, "host string", [("bad.org",), (None,)])
    classified_df = classify_urls(
        pages_df, rules_df, blocked_hosts_df, max_level_bytes=limit
    )
    assert count_row_occurrences(
        classified_df, "host", "path", "rule", "verdict"
    ) == Counter([*expected_by_url.values()] * 2)


def test_handles_empty_pages_and_empty_rules(spark):
    assert classify_urls(
        make_dataframe(spark, PAGE_SCHEMA, []),
        make_dataframe(spark, RULE_SCHEMA, URL_RULES),
    ).isEmpty()
    classified_df = classify_urls(
        make_dataframe(spark, PAGE_SCHEMA, [(1, "http://a.net/")]),
        make_dataframe(spark, RULE_SCHEMA, []),
    )
    assert count_row_occurrences(classified_df, "rule", "verdict") == {
        (None, "allow"): 1
    }


def test_host_keywords_match_whole_words_only(spark):
    urls = ["http://top-casino7.com/", "http://roads.org/casino", None]
    assert count_row_occurrences(
        find_hosts_with_keywords(make_dataframe(spark, PAGE_SCHEMA, enumerate(urls)))
    ) == {("top-casino7.com",): 1}


def test_query_matches_reference_sql_without_join_or_shuffle(spark, sample_dir):
    result_df = url_verdicts(spark, sample_dir)
    assert_native_plan(result_df)
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)
    assert_same_table(result_df, run_sql(URL_VERDICTS_SQL, sample_dir))
