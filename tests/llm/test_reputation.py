"""Test URL rules and host reputation with hierarchical shrinkage towards domain and suffix."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from offertrail.llm.queries import URL_RULES, url_verdicts
from offertrail.llm.reputation import (
    beta_lower_bound,
    compute_host_reputation,
    classify_urls,
)
from tests.support import values

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"

# All URLs in this module are fictitious.
URL_RULE_CASES = {
    "https://WWW.Example.ORG/en/2?q=/es/": (
        "www.example.org",
        "/en/2",
        "org/",
        "allow",
    ),
    "https://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://a.example.org/es/": ("a.example.org", "/es/", "example.org/es/", "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "x://É.com/de/://b.com/fr/": ("É.com", "/de/://b.com/fr/", "com/de/", "block"),
    "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "http://a.com?/de/": ("a.com", "", None, "allow"),
    "http://com/de/\n"
    + "x" * 50_000: ("com", "/de/\n" + "x" * 50_000, "com/de/", "block"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_longest_matching_rule_takes_precedence(frame):
    rows = [*enumerate(URL_RULE_CASES), (0, next(iter(URL_RULE_CASES))), (None, None)]
    verdicts_df = classify_urls(frame(rows, PAGES), frame([], OUTCOMES), URL_RULES)
    actual = values(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert Counter(actual) == Counter(
        (page_id, *URL_RULE_CASES[url]) for page_id, url in rows
    )


def labelled(host: str, bad_count: int, page_count: int) -> list[tuple]:
    return [(f"http://{host}/{n}", n < bad_count) for n in range(page_count)]


def assert_verdicts(frame, expected: dict[str, str], *extra_outcomes: tuple) -> None:
    """Assert URL verdicts given a crawl with six bad and six good domains of five hosts each."""
    outcomes = [(None, True), ("http://new.spam0.co.uk/", None), *extra_outcomes]
    for domain in range(6):
        for host in range(5):
            outcomes += labelled(f"h{host}.spam{domain}.co.uk", 18 + host % 2, 20)
            outcomes += labelled(f"h{host}.fine{domain}.co.uk", host % 3, 20)
    verdicts_df = classify_urls(
        frame(enumerate(expected), PAGES), frame(outcomes, OUTCOMES), URL_RULES
    )
    assert dict(values(verdicts_df, "page_id", "verdict")) == dict(
        enumerate(expected.values())
    )


def test_hosts_inherit_domain_reputation(frame):
    expected = {
        "http://h0.spam0.co.uk/": "block",
        "http://new.spam0.co.uk/": "block",
        "http://user@new.spam1.co.uk.:8080/": "block",
        "http://new.fine1.co.uk/": "allow",
        "http://unknown.test/": "allow",
        "http://192.0.2.1/": "allow",
        "http://spam.org": "block",
        "http://spam.org/allowed-by-rule": "allow",
    }
    assert_verdicts(frame, expected, *labelled("spam.org", 200, 200))


def test_blocking_requires_host_evidence_when_within_domain_variance_is_high(frame):
    expected = {
        "http://h0.spam0.co.uk/": "block",
        "http://new.spam0.co.uk/": "allow",
        "http://hacked.fine1.co.uk/": "block",
        "http://h0.fine1.co.uk/": "allow",
        "http://new.fine1.co.uk/": "allow",
        "http://unlucky.fine0.co.uk/": "allow",
    }
    outliers = labelled("unlucky.fine0.co.uk", 2, 2) + labelled(
        "hacked.fine1.co.uk", 290, 300
    )
    assert_verdicts(frame, expected, *outliers)


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(frame):
    rng, true_rates = random.Random(1), {}
    for domain in range(60):
        domain_mean = rng.betavariate(2, 4)
        for host in range(10):
            true_rates[f"h{host}.d{domain}.test"] = rng.betavariate(
                20 * domain_mean, 20 * (1 - domain_mean)
            )
    pages = [
        (host, rng.random() < p) for host, p in true_rates.items() for _ in range(8)
    ]
    reputations = compute_host_reputation(
        frame(pages, "host string, bad boolean")
    ).collect()
    shrinkage_error = sum(
        (row.bad_share - true_rates[row.site]) ** 2 for row in reputations
    )
    raw_error = sum(
        (row.bad / row.labelled - true_rates[row.site]) ** 2 for row in reputations
    )
    assert shrinkage_error < 0.5 * raw_error
    assert (
        0.88
        < np.mean([row.lower_bound < true_rates[row.site] for row in reputations])
        < 0.99
    )


def test_lower_bound_matches_beta_quantile(frame):
    shape_params = [
        (a, b) for a in (0.01, 0.5, 2.0, 30.0, 1e6) for b in (1.0, 4.0, 500.0)
    ]
    bounds_df = frame(shape_params, "a double, b double").select(
        "a", "b", beta_lower_bound(col("a"), col("b"), 0.95)
    )
    for a, b, bound in bounds_df.collect():
        samples = np.random.default_rng(1).beta(a, b, 200_000)
        assert bound == pytest.approx(np.quantile(samples, 0.05), abs=0.004)


def test_handles_empty_input(frame):
    assert classify_urls(frame([], PAGES), frame([], OUTCOMES)).isEmpty()


def test_each_sample_page_gets_exactly_one_verdict(sample):
    pages_df = sample.spark.read.parquet(f"{sample.folder}/pages.parquet")
    verdicts_df = url_verdicts(sample.spark, sample.folder)
    assert sorted(values(verdicts_df, "page_id")) == sorted(values(pages_df, "page_id"))
