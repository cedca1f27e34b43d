"""Tests for URL rules and host reputation, using synthetic URLs."""

import random

import pytest
from pyspark.sql import functions as F

from ordersieve.llm import queries, queries_sql
from ordersieve.llm.addresses import domain_of, suffix_of
from ordersieve.llm.url_filter import Rule, classify_urls
from ordersieve.sources.tables import create_literal_df
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import assert_matches_sql


def run_url_filter(spark, urls, labels=(), rules=()):
    pages_df = create_literal_df(spark, enumerate(urls), "page_id long, url string")
    conflicting_cols = dict.fromkeys(
        ("host", "rule", "verdict", "bad_rate"), F.lit("mine")
    )
    return classify_urls(
        pages_df.withColumns(conflicting_cols),
        create_literal_df(spark, labels, "url string, is_bad boolean"),
        rules,
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://Blog.EXAMPLE.com/en/A?b#c": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://example.com?to=y://net/es/": ("example.com", "", None, "allow"),
        "x://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
        "x://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "x://net/fr/"
        + "a" * 100_000: ("net", "/fr/" + "a" * 100_000, "net/fr/", "block"),
    }
    verdicts_df = run_url_filter(
        spark, cases, rules=[Rule("allow", "net", "/es/"), *queries.URL_RULES]
    )
    expected = [(page_id, *case) for page_id, case in enumerate(cases.values())]
    assert_same_rows(verdicts_df.drop("bad_rate", "lower_bound"), expected)


def test_host_inherits_domain_reputation_until_it_has_enough_labels(
    spark, no_broadcast
):
    host_counts = {f"{i}.spam.co.uk": (19, 20) for i in range(8)}
    host_counts |= {f"a.site{i}.co.uk": (1, 20) for i in range(30)}
    host_counts |= {
        "fine.spam.co.uk": (0, 40),
        "unlucky.site1.co.uk": (1, 1),
        "rotten.site2.co.uk": (38, 40),
    }
    labels = [
        (f"x://{host}/", i < num_bad)
        for host, (num_bad, total) in host_counts.items()
        for i in range(total)
    ]
    expected = {
        "new.spam.co.uk/": "allow",
        "1.spam.co.uk/": "block",
        "1.spam.co.uk/vetted/": "allow",
        "fine.spam.co.uk/": "allow",
        "unlucky.site1.co.uk/": "allow",
        "rotten.site2.co.uk/": "block",
        "unknown.example/": "allow",
    }
    rules = [Rule("allow", "spam.co.uk", "/vetted/")]
    verdicts = run_url_filter(
        spark, [f"x://{url}" for url in expected], [*labels, (None, None)], rules
    ).collect()
    assert {row.host + row.path: row.verdict for row in verdicts} == expected
    bad_rates = {row.host: row.bad_rate for row in verdicts}
    assert bad_rates["new.spam.co.uk"] > 0.7 and bad_rates["unknown.example"] < 0.3
    assert all(0 <= row.lower_bound < row.bad_rate for row in verdicts)


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = random.Random(0)
    true_rates = [rng.betavariate(3, 7) for _ in range(1500)]
    urls = [f"x://h{i}.site.example/" for i in range(1500)]
    samples = [[rng.random() < rate for _ in range(8)] for rate in true_rates]
    rows = sorted(
        run_url_filter(
            spark,
            urls,
            [(url, is_bad) for url, labels in zip(urls, samples) for is_bad in labels],
        ).collect()
    )

    raw_error = sum(
        (sum(labels) / 8 - rate) ** 2 for labels, rate in zip(samples, true_rates)
    )
    assert (
        sum((row.bad_rate - rate) ** 2 for row, rate in zip(rows, true_rates))
        < 0.55 * raw_error
    )
    assert [row.bad_rate for row in rows] == pytest.approx(
        [(sum(labels) + 3) / 18 for labels in samples], abs=0.03
    )
    assert (
        0.88
        < sum(row.lower_bound <= rate for row, rate in zip(rows, true_rates)) / 1500
        < 0.99
    )


def test_extracts_domain_and_suffix(spark):
    cases = [
        ("a.b.example.com", "example.com", "com"),
        ("me@www.shop.co.uk.:8080", "shop.co.uk", "co.uk"),
        ("a.blog.pages.example", "blog.pages.example", "pages.example"),
        ("10.0.0.1:80", "10.0.0.1", "10.0.0.1"),
        ("", "", ""),
    ]
    hosts_df = create_literal_df(spark, [case[:1] for case in cases], "host string")
    extracted_cols = (
        extract(hosts_df.host, ["pages.example"]) for extract in (domain_of, suffix_of)
    )
    assert_same_rows(hosts_df.select("host", *extracted_cols), cases)


def test_duplicate_labels_are_counted_once(spark, tmp_path):
    pages = [
        (page_id, f"x://{'odd' if page_id == 0 else 'plain'}.example/{page_id}")
        for page_id in range(30)
    ]
    labels = [
        *[(0, 0, 1)] * 500,
        (0, 1, 0),
        (None, 0, 1),
        (1, None, None),
        *((key, 1, 0) for key in range(1, 30)),
    ]
    create_literal_df(spark, pages, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    create_literal_df(
        spark, labels, "doc_id long, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    expected_df = run_url_filter(
        spark,
        [url for _, url in pages],
        [(url, page_id == 0) for page_id, url in pages],
    )
    assert_same_rows(queries.url_verdicts(spark, str(tmp_path)), expected_df)


def test_url_rules_match_sql_and_use_no_python_udfs(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert "Python" not in get_physical_plan(
        verdicts_df
    ) and "Arrow" not in get_physical_plan(verdicts_df)
    actual_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(actual_df, queries_sql.RULES_OF_URLS, sample_dir, "pages")
