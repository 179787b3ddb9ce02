"""Tests URL rules, and the Markov models against a reference Witten-Bell recursion. The URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from clickcast.llm.queries import URL_RULES
from clickcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    filter_urls,
    fit_url_model,
    score_urls,
)
from tests.llm.brute_force import lower_ascii
from tests.llm.made_up import make_df, words


def extract_char_ngrams(url, order):
    padded = "\x02" * order + re.sub("[0-9]", "0", lower_ascii(url)) + "\x03"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def mean_log_likelihood(url, training_urls, order, min_support):
    transition_counts = defaultdict(Counter)
    for context, character in (
        ngram
        for training_url in training_urls
        for ngram in extract_char_ngrams(training_url, order)
    ):
        for depth in range(order + 1):
            transition_counts[context[order - depth :]][character] += 1
    log_probs = []
    for context, character in extract_char_ngrams(url, order):
        prob = 1 / 256
        for counts in (
            transition_counts[context[order - depth :]] for depth in range(order + 1)
        ):
            if counts.total() >= min_support:
                prob = (counts[character] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        log_probs.append(math.log(prob))
    return sum(log_probs) / len(log_probs)


def test_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.NET/en/a?x=/de/#y": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.com/de/\nx": (
            "example.com",
            "/de/\nx",
            "example.com/de/",
            BLOCK,
        ),
        "http://É.org/fr/?u=http://a.net/": ("É.org", "/fr/", "org/fr/", ALLOW),
        "http://a.net?/": ("a.net", "", None, None),
        "http://a.net:80/": ("a.net:80", "/", None, None),
        "http://planet/": ("planet", "/", None, None),
        "a.net/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = apply_rules(
        make_df(spark, [(url,) for url in cases], "url string"), URL_RULES
    ).collect()
    assert {row.url: row[1:] for row in rows} == cases


def test_log_ratios_match_smoothed_reference_models(spark):
    allowed_urls = [
        "http://news.example/a/12",
        "http://news.example/b",
        "http://news.example/b",
        None,
        "ftp://É/\U0001f600",
    ]
    blocked_urls = ["http://pills.example/buy", "http://PILLS.example/99", ""]
    examples = (
        [(url, ALLOW) for url in allowed_urls]
        + [(url, BLOCK) for url in blocked_urls]
        + [("http://other", None)]
    )
    model = fit_url_model(
        make_df(spark, examples, "url string, verdict string"), order=3, min_support=2
    )
    urls = [
        *allowed_urls,
        "http://pills.example/a/7",
        "\U0001f600\n語",
        "http://x/" + "buy/" * 5000,
    ]
    scored_df = score_urls(
        make_df(
            spark,
            [(url, "s", "r") for url in urls],
            "url string, shape string, log_ratio string",
        ),
        model,
    )
    rows = scored_df.collect()
    assert Counter(row[:2] for row in rows) == Counter((url, "s") for url in urls)
    for row in rows:
        assert row.log_ratio == pytest.approx(
            mean_log_likelihood(row.url, blocked_urls, 3, 2)
            - mean_log_likelihood(row.url, allowed_urls, 3, 2)
        )
    assert not re.search(
        "Python|Arrow|Pandas", scored_df._jdf.queryExecution().executedPlan().toString()
    )


def test_unmatched_urls_get_verdict_of_similar_urls(spark):
    rng = random.Random(0)
    topics = {
        ALLOW: ["library", "science", "journal", "museum"],
        BLOCK: ["casino", "pills", "jackpot", "payday"],
    }

    def generate_url(verdict, site):
        return f"https://{rng.choice(topics[verdict])}.{site}/{rng.choice(topics[verdict])}-{words(rng, 1)[0]}"

    sites = {
        verdict: [f"{name}{n}.example" for n, name in enumerate(words(rng, 30))]
        for verdict in topics
    }
    rules = [Rule(site, "/", verdict) for verdict in topics for site in sites[verdict]]
    pages = [
        (generate_url(rule.verdict, rule.host), rule.verdict)
        for rule in rules
        for _ in range(4)
    ]
    pages += [
        (generate_url(verdict, f"{site}-new.example"), verdict)
        for verdict in topics
        for site in words(rng, 50)
    ]
    rows = (
        filter_urls(make_df(spark, pages, "url string, truth string"), rules)
        .where("rule IS NULL")
        .collect()
    )
    assert len(rows) == 100 and sum(row.verdict == row.truth for row in rows) >= 95


def test_only_rules_block_when_a_verdict_has_no_examples(spark):
    pages_df = make_df(
        spark,
        [("http://a.net/", "old"), ("http://a.com/", "old"), (None, "old")],
        "url string, verdict string",
    )
    rows = (
        filter_urls(pages_df, URL_RULES)
        .select("url", "verdict", "block_probability")
        .collect()
    )
    assert set(rows) == {
        ("http://a.net/", BLOCK, 0.5),
        ("http://a.com/", ALLOW, 0.5),
        (None, ALLOW, 0.5),
    }
    assert filter_urls(pages_df.limit(0), []).collect() == []
