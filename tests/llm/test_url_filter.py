import random

import pytest
from pyspark.sql.functions import col, expr

from stayspark.llm.bloom_cascade import fit_bloom_cascade
from stayspark.llm.jobs import URL_RULES, url_verdicts
from stayspark.llm.url_filter import apply_url_rules, create_rules_df
from tests.llm.brute_force import classify_url
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    read_arrow_table,
)

PAGES_SCHEMA = "page_id long, url string"
# All URLs are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net/",
    "http://example.net",
    "http://example.net?/en/",
    "HTTP://WWW.Example.NET/en/x#/de/",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.net:80/",
    "http://example.net./",
    "http://ÉXAMPLE.org/fr/\n?a",
    "http://a.example.com/de",
    "x?to=http://example.com/de/?next=http://org/fr/",
    "http://" + "a." * 5000 + "example.com/de/" + "b/" * 5000,
]


def test_bloom_cascade_is_exact_over_key_universe(spark):
    universe_df = spark.range(60_000).select(
        col("id").cast("string").alias("key"), "id"
    )
    cascade = fit_bloom_cascade(universe_df.filter("id % 50 = 0"), universe_df)
    assert len(cascade.levels) > 2
    assert 64 * sum(len(level.words) for level in cascade.levels) < 20 * 1200
    assert universe_df.filter(
        cascade.contains(col("key")) != expr("id % 50 = 0")
    ).isEmpty()


def test_job_matches_brute_force_without_joins_shuffles_or_python_udfs(spark):
    tables_dir = get_data_dir("sf0.01")
    pages = collect_sorted_rows(
        read_arrow_table(tables_dir, "pages").select(["page_id", "url"])
    )
    result_df = url_verdicts(spark, tables_dir)
    assert_same_rows(
        result_df, [(page_id, *classify_url(url, URL_RULES)) for page_id, url in pages]
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Join", "Exchange", "Python")
    )


@pytest.mark.parametrize(
    ("urls", "rules"),
    [(EDGE_CASE_URLS, URL_RULES), (EDGE_CASE_URLS, ()), ([], URL_RULES)],
)
def test_handles_edge_case_urls_and_empty_inputs(spark, urls, rules):
    rows = [(page_id, url) for url in urls for page_id in (1, 1, None)]
    pages_df = make_df(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "1 AS host", "2 AS found", "3 AS key"
    )
    result_df = apply_url_rules(pages_df, create_rules_df(spark, rules))
    assert_same_rows(
        result_df, [(page_id, *classify_url(url, rules)) for page_id, url in rows]
    )


def test_applies_overlapping_rules_in_multiple_passes(spark):
    rng = random.Random(4)

    def random_host_and_path(max_depth: int) -> tuple[str, str]:
        labels, segments = (
            rng.choices("abc", k=rng.randint(1, max_depth)) for _ in range(2)
        )
        return ".".join(labels), "/" + "/".join(segments)

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(3)) for _ in range(80)
    ]
    urls = ["https://" + "".join(random_host_and_path(4)) for _ in range(400)]
    pages_df = make_df(spark, PAGES_SCHEMA, enumerate(urls))
    result_df = apply_url_rules(
        pages_df, create_rules_df(spark, rules), rules_per_pass=50
    )
    assert_same_rows(
        result_df,
        [(page_id, *classify_url(url, rules)) for page_id, url in enumerate(urls)],
    )
