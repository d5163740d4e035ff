"""Tests for URL filtering and host reputation. All hosts and outcomes are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.llm.queries import URL_RULES
from smeltery.llm.url_reputation import (
    UrlRule,
    filter_urls,
    host_reputation,
    mentions_any,
)
from tests.llm.texts import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.samples import evaluate_expression, frame


def make_outcomes_df(spark, host_counts):
    rows = [
        (f"https://{host}/page", i < bad_count)
        for host, (bad_count, labelled_count) in host_counts.items()
        for i in range(labelled_count)
    ]
    return frame(spark, "url string, bad boolean", rows)


def make_pages_df(spark, urls):
    return frame(spark, "url string", [(url,) for url in urls])


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    long_path = "/en/" + "x" * 200_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://A.Example.NET/en/X?q=/#": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
        "x://İ.planet/a\nb#c": ("İ.planet", "/a\nb", None, "allow"),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://a.io/abc": ("a.io", "/abc", "io/ab", "block"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    }
    tied_rules = UrlRule("allow", "a.io", "/"), UrlRule("block", "io", "/ab")
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [*expected] * 2)
    ).withColumn("HOST", F.lit(1))
    result_rows = filter_urls(
        pages_df, make_outcomes_df(spark, {}), [*URL_RULES, *tied_rules]
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in result_rows
    } == expected
    assert len(result_rows) == 2 * len(expected)
    assert {row.bad_rate for row in result_rows} == {0.5}
    assert_conflicting_columns_preserved(result_rows)


def test_hosts_with_few_labels_shrink_towards_domain_prior(spark):
    host_counts = {f"h{n}.farm.co.uk": (19, 20) for n in range(30)}
    host_counts |= {f"h{n}.site{n % 9}.co.uk": (n % 2, 20) for n in range(60)}
    host_counts |= {
        "once.site1.co.uk": (1, 1),
        "rogue.site2.co.uk": (40, 40),
        "10.0.0.1": (0, 3),
    }
    unlabelled_df = frame(
        spark, "url string, bad boolean", [("http://h0.site0.co.uk", None)] * 50
    )
    expected = {
        "http://new.farm.co.uk/": "block",
        "http://me@H1.farm.co.uk.:8080/": "block",
        "http://rogue.site2.co.uk/": "block",
        "http://rogue.site2.co.uk/safe": "allow",
        "http://once.site1.co.uk/": "allow",
        "http://h0.site0.co.uk/": "allow",
        "http://unknown.co.uk/": "allow",
        "http://10.9.0.1/": "allow",
    }
    rules = [UrlRule("allow", "site2.co.uk", "/safe")]
    outcomes_df = make_outcomes_df(spark, host_counts).union(unlabelled_df)
    result_df = filter_urls(make_pages_df(spark, expected), outcomes_df, rules)
    assert dict(result_df.select("url", "verdict").collect()) == expected
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_posteriors_outperform_raw_rates_and_bounds_match_beta_quantiles(spark):
    rng, true_rates = Random(1), {}
    for domain in range(60):
        mean = rng.betavariate(2, 4)
        for host in range(10):
            true_rates[f"h{host}.d{domain}.com"] = rng.betavariate(
                20 * mean, 20 * (1 - mean)
            )
    host_counts = {
        host: (sum(rng.random() < p for _ in range(8)), 8)
        for host, p in true_rates.items()
    }
    host_rows = host_reputation(
        make_pages_df(spark, []), make_outcomes_df(spark, host_counts)
    ).collect()

    raw_mse = np.mean(
        [(row.bad / row.labelled - true_rates[row.site]) ** 2 for row in host_rows]
    )
    assert (
        np.mean([(row.bad_rate - true_rates[row.site]) ** 2 for row in host_rows])
        < raw_mse / 2
    )
    for row in host_rows[:50]:
        beta_params = row.bad_rate * row.evidence, (1 - row.bad_rate) * row.evidence
        quantile = np.quantile(
            np.random.default_rng(1).beta(*beta_params, 20_000), 0.05
        )
        assert row.bad_rate_low == pytest.approx(quantile, abs=0.03)


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(make_pages_df(spark, []), make_outcomes_df(spark, {})).collect()
        == []
    )


def test_mentions_any_matches_whole_words_only(spark):
    expected = {"<b>CASINO</b>": True, "alphabets": False, "": False, None: None}
    assert (
        evaluate_expression(
            spark, mentions_any("text", ["bets", "casino"]), list(expected)
        )
        == expected
    )
