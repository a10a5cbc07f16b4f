import numpy as np
import pytest
from pyspark.sql import functions as F

from closebook.llm.bloom import BloomFilter, probe_keys
from closebook.llm.url_filter import (
    SiteRule,
    canonical_url,
    drop_blocked,
    evaluate_urls,
)
from tests.llm.corpus import PAGES_SCHEMA, collect_sorted_by_id
from tests.support import assert_rows_equal, get_final_plan, create_df, values

RULES = [
    SiteRule("allow", "org"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("allow", "a.example.org", "/e"),
    SiteRule("block", "com", "/de/"),
]


def pages(spark, urls):
    return create_df(
        spark, [(i, url, None) for i, url in enumerate(urls)], PAGES_SCHEMA
    )


def test_url_variants_normalise_to_canonical_form(spark):
    expected_by_url = {
        " HTTPS://me@WWW.Example.COM.:443//a/./b/../c/\n": "example.com/a/c",
        "http://example.com/a?b=2&utm_id=7&a=1#top": "example.com/a?a=1&b=2",
        "example.com/%7euser/%2f%zz%e9%": "example.com/~user/%2F%zz%E9%",
        "http://example.com:8080/A?ref=x": "example.com:8080/A",
        "//example.com/../../a/b/c/../../d": "example.com/a/d",
        "http://example.com/?q=what?": "example.com?q=what?",
        "http://example.com/" + "a/../" * 20_000: "example.com",
        "": "",
    }
    actual_df = pages(spark, expected_by_url).select(
        "page_id", canonical_url(F.col("url"))
    )
    assert [row[1] for row in collect_sorted_by_id(actual_df)] == list(
        expected_by_url.values()
    )


def test_longest_matching_rule_takes_precedence_over_block_list(spark):
    cases = {
        "http://B.Example.ORG/es/1?x=/y": (
            "b.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://a.example.org/es/": (
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://notexample.org/es/#x": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/listed": ("example.org", "/listed", "org/", "allow"),
        "http://example.org?u=http://x/": ("example.org", "", None, "allow"),
        "http://É.example.com/DE/": ("É.example.com", "/DE/", None, "allow"),
        "https://www.example.net/listed/": (
            "www.example.net",
            "/listed/",
            None,
            "block",
        ),
        "example.net/listed": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    block_list_df = pages(
        spark, ["example.org/listed", *["http://example.net/listed"] * 2, "", None]
    )
    duplicated_df = pages(spark, cases).union(pages(spark, cases))
    expected = [(i, *case) for i, case in enumerate(cases.values())] * 2
    assert_rows_equal(
        evaluate_urls(duplicated_df, block_list_df, RULES).drop("listed"), expected
    )
    allowed_ids = [row[0] for row in expected if row[-1] == "allow"]
    assert sorted(
        values(drop_blocked(duplicated_df, block_list_df, RULES), "page_id")
    ) == sorted(allowed_ids)


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20])
def test_hash_join_removes_bloom_filter_false_positives(spark, filter_bytes):
    urls = [f"http://example.net/{i}" for i in range(3000)]
    evaluated_df = evaluate_urls(
        pages(spark, urls), pages(spark, urls[::3]), (), filter_bytes
    )
    assert [row.listed for row in collect_sorted_by_id(evaluated_df)] == [
        i % 3 == 0 for i in range(3000)
    ]
    assert "ShuffledHashJoin" in get_final_plan(evaluated_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_in_spark_and_numpy(
    spark,
):
    keys_df = spark.range(20_000).select("id", F.xxhash64("id").alias("key"))
    bloom = BloomFilter.of(keys_df.where("id < 5000"), bits_per_key=16)
    probed_rows = collect_sorted_by_id(bloom.probe(keys_df))
    candidate_ids = [row.id for row in probed_rows if row.possible]
    assert candidate_ids[:5000] == list(range(5000)) and len(candidate_ids) < 5100
    all_keys = np.array([row.key for row in probed_rows])
    assert probe_keys(bloom.to_array(), all_keys).tolist() == candidate_ids
    assert BloomFilter.of(keys_df, bits_per_key=16, max_bytes=640).n_blocks <= 10
