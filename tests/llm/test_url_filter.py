"""All URLs in these tests are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyward.llm import url_filter
from tallyward.llm.jobs import URL_LISTS
from tests.builders import values
from tests.comparison import assert_same_rows
from tests.llm.corpus import generate_words, table, with_conflicting_columns

LABELS_SCHEMA = "url string, verdict string"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate (url, verdict) pairs. "casino" hosts are always blocked, and "free" hosts only with a "prize" path."""
    rng, urls = random.Random(seed), []
    for index in range(count):
        host = rng.choice(["news", "free", "casino", "shop"])
        path = rng.choice(["prize", "docs", "blog"])
        is_blocked = host == "casino" or (host, path) == ("free", "prize")
        url = f"https://{host}.{rng.choice(['test', 'invalid'])}/{path}/{index}"
        urls.append((url, "block" if is_blocked else "allow"))
    return urls


def brute_force_rules(labels: list[tuple[str, str]], min_count: int) -> list[tuple]:
    itemset_counts, rule_counts = Counter(), Counter()
    for url, verdict in labels:
        _, _, host, *path, _ = url.split("/")
        tokens = sorted(
            [
                *(f"host:{word}" for word in host.split(".")),
                *(f"path:{word}" for word in path),
            ]
        )
        subsets = [
            subset
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ]
        itemset_counts.update(subsets)
        rule_counts.update((subset, verdict) for subset in subsets)
    frequent_rules = {
        rule: n / itemset_counts[rule[0]]
        for rule, n in rule_counts.items()
        if n >= min_count
    }
    confident_rules = {
        rule: confidence
        for rule, confidence in frequent_rules.items()
        if confidence >= 0.9
    }
    return [
        (list(tokens), verdict, rule_counts[tokens, verdict], confidence)
        for (tokens, verdict), confidence in confident_rules.items()
        if not any(
            other_verdict == verdict
            and other_confidence >= confidence
            and set(other_tokens) < set(tokens)
            for (
                other_tokens,
                other_verdict,
            ), other_confidence in confident_rules.items()
        )
    ]


@pytest.fixture(scope="module")
def no_rules(spark):
    return url_filter.mine_rules(
        table(spark, [("https://a.test/", None)], LABELS_SCHEMA)
    )


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    labels = generate_labelled_urls(1, 400)
    labels[:12] = [
        (url, "block" if verdict == "allow" else "allow")
        for url, verdict in labels[:12]
    ]
    expected = brute_force_rules(labels, min_count=20)
    rules = url_filter.mine_rules(
        with_conflicting_columns(table(spark, labels * 2, LABELS_SCHEMA)),
        min_support=0.05,
    )
    assert_same_rows(
        rules.select("tokens", "verdict", "support", "confidence").collect(), expected
    )
    assert ["host:free", "path:prize"] in values(rules, "tokens")

    unseen = generate_labelled_urls(2, 200)
    classified = url_filter.classify_urls(
        table(spark, [(url, "unknown") for url, _ in unseen], LABELS_SCHEMA),
        rules,
        default="none",
    )
    assert values(classified, "url", "verdict") == sorted(unseen)


def test_mining_does_not_enumerate_all_subsets_of_long_frequent_url(spark):
    long_url = "https://a.test/" + "/".join(generate_words(random.Random(1), 200))
    labels = [
        *((f"{long_url}/{n}", "block") for n in range(9)),
        *((f"https://a.test/{n}", "allow") for n in range(9)),
    ]
    rules = url_filter.mine_rules(
        table(spark, [*labels, (None, "block")], LABELS_SCHEMA)
    )
    assert values(
        url_filter.classify_urls(table(spark, labels, LABELS_SCHEMA), rules),
        "url",
        "verdict",
    ) == sorted(labels)


@pytest.mark.parametrize("tokens_per_basket", [2, 5, 10])
def test_mined_rules_are_independent_of_basket_size(spark, tokens_per_basket):
    rng, labels = random.Random(3), []
    for index in range(300):
        words = rng.sample(
            ["win", "free", "now", "docs", "blog", "shop"], rng.randint(1, 6)
        )
        is_blocked = {"win", "free", "now"} <= set(words) and rng.random() < 0.95
        labels.append(
            (
                "/".join(["https://a.test", *words, str(index)]),
                "block" if is_blocked else "allow",
            )
        )
    rules = url_filter.mine_rules(
        table(spark, labels, LABELS_SCHEMA),
        min_count=8,
        tokens_per_basket=tokens_per_basket,
    )
    assert_same_rows(
        rules.select("tokens", "verdict", "support", "confidence").collect(),
        brute_force_rules(labels, 8),
    )
    assert ["path:free", "path:now", "path:win"] in values(rules, "tokens")


def test_long_pattern_with_mixed_verdicts_does_not_suppress_rules(spark):
    long_url = "https://a.test/" + "/".join(generate_words(random.Random(1), 60))
    verdict_by_suffix = {"free/prize": "block", "free": "allow", "prize": "allow"}
    labels = [
        (f"{long_url}/{suffix}/{n}", verdict)
        for suffix, verdict in verdict_by_suffix.items()
        for n in range(5)
    ]
    labels += [
        (f"https://a.test/{suffix}/{n}", "allow")
        for suffix in ("free", "prize")
        for n in range(5)
    ]
    rules = url_filter.mine_rules(table(spark, labels, LABELS_SCHEMA))
    assert values(rules, "tokens", "verdict", "support") == [
        (["path:free", "path:prize"], "block", 5)
    ]


def test_returns_no_rules_without_frequent_tokens(spark):
    assert url_filter.mine_rules(
        table(spark, [("https://a.test/", "block")], LABELS_SCHEMA)
    ).isEmpty()


def test_longest_matching_list_entry_takes_precedence(spark, no_rules):
    expected = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            "http://A.Example.ORG/es/x?to=http://b.com/de/",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/en/2#/en/1", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        *[("x://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block")] * 2,
    ]
    pages = with_conflicting_columns(table(spark, expected, "url string"))
    classified = url_filter.classify_urls(pages, no_rules, URL_LISTS)
    assert values(classified, "url", "host", "path", "rule", "verdict") == expected
    assert classified.columns[: len(pages.columns)] == pages.columns and set(
        values(classified, "words")
    ) == {"mine"}
