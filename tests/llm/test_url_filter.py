import random
from collections import Counter
from itertools import combinations

import pytest

from stridelake.llm import queries
from stridelake.llm.url_filter import (
    MiningConfig,
    classify_urls,
    mine_block_rules,
    parse_urls,
    assign_seed_labels,
)
from tests.llm.corpora import bag, with_clashing_columns
from tests.sheets import frame

LABELLED_SCHEMA = "tokens array<string>, blocked boolean"


def parse_test_urls(spark, urls):
    pages_df = frame(
        spark,
        [(i // 2, url) for i, url in enumerate(urls)],
        "page_id bigint, url string",
    )
    return parse_urls(with_clashing_columns(pages_df), queries.SITE_RULES)


def brute_force_rules(rows, config):
    """Compute the expected rules by enumerating every token combination in every row."""
    match_counts = Counter()
    blocked_counts = Counter()
    for tokens, label in rows:
        itemsets = [
            itemset
            for size in range(len(tokens))
            for itemset in combinations(sorted(tokens), size + 1)
        ]
        match_counts.update(itemsets)
        blocked_counts.update(itemsets if label else [])
    min_count = max(config.min_count, config.min_support * len(rows))
    rules = {}
    for tokens in sorted(blocked_counts, key=len):
        confidence = blocked_counts[tokens] / match_counts[tokens]
        if blocked_counts[tokens] >= min_count and confidence >= config.min_confidence:
            if not any(set(rule) < set(tokens) for rule in rules):
                rules[tokens] = pytest.approx(
                    (blocked_counts[tokens] / len(rows), confidence)
                )
    return rules


def collect_mined_rules(spark, rows, config):
    rules = mine_block_rules(frame(spark, rows, LABELLED_SCHEMA), config).collect()
    metrics_by_rule = {
        tuple(rule.tokens): (rule.support, rule.confidence) for rule in rules
    }
    assert len(metrics_by_rule) == len(rules)
    return metrics_by_rule


def test_parses_urls_and_applies_site_rules(spark):
    expected = {
        "https://WWW.Example.COM/en/a?x=/1#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://www.a.example.com/en/": (
            "www.a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://b.net/es/": ("example.com", "", None, "allow"),
        "://net/fr/\nx": ("net", "/fr/\nx", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "example.net/es/": ("", "", None, "allow"),
        f"http://a.net/es/{'long/' * 20_000}": (
            "a.net",
            f"/es/{'long/' * 20_000}",
            "net/es/",
            "block",
        ),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        parse_test_urls(spark, [*expected] * 2),
        mine_block_rules(frame(spark, [], LABELLED_SCHEMA)),
    )
    assert bag(classified_df, "host", "path", "rule", "verdict") == Counter(
        [*expected.values()] * 2
    )


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(3)
    baskets = [set(rng.sample("abcdefghij", rng.randrange(7))) for _ in range(600)]
    labels = [
        {"a", "b"} <= basket or {"c", "d", "e"} <= basket or rng.random() < 0.1
        for basket in baskets
    ]
    candidates = {}
    for tokens in (
        tokens for size in range(1, 11) for tokens in combinations("abcdefghij", size)
    ):
        matched = [
            label for basket, label in zip(baskets, labels) if basket >= set(tokens)
        ]
        if sum(matched) >= 0.01 * len(labels) and sum(matched) / len(matched) >= 0.75:
            candidates[tokens] = pytest.approx(
                (sum(matched) / len(labels), sum(matched) / len(matched))
            )
    expected = {
        rule: metrics
        for rule, metrics in candidates.items()
        if not any(set(other) < set(rule) for other in candidates)
    }

    rows = [*zip(map(sorted, baskets), labels), (None, True), (["a"], None)]
    rules = mine_block_rules(
        frame(spark, rows, LABELLED_SCHEMA),
        MiningConfig(min_support=0.01, min_confidence=0.75),
    ).collect()
    assert {("a", "b"), ("c", "d", "e")} <= expected.keys()
    assert {
        tuple(rule.tokens): (rule.support, rule.confidence) for rule in rules
    } == expected


def test_rules_generalize_to_urls_without_abuse_keywords(spark):
    train_urls = [f"http://lucky-casino.example.org/spin/{n}" for n in range(5)]
    train_urls += [
        "http://lucky.example.org/cats",
        "http://gym.example.org/spin",
        "http://news.example.org/",
    ] * 5
    rules_df = mine_block_rules(assign_seed_labels(parse_test_urls(spark, train_urls)))
    unseen_urls = [
        "http://lucky-star.example.org/spin",
        "http://lucky.example.org/dogs",
        "http://casino.example.com/de/",
    ]
    assert bag(
        classify_urls(parse_test_urls(spark, unseen_urls), rules_df),
        "path",
        "verdict",
        "mined_rule",
    ) == Counter(
        [
            ("/spin", "block", "host:lucky path:spin"),
            ("/dogs", "allow", None),
            ("/de/", "allow", None),
        ]
    )


def test_tracking_parameters_do_not_prevent_rule_mining(spark):
    tracking_params = "utm_source=feed&utm_medium=email&utm_campaign=bonus&ref=x"
    # These URLs are synthetic test data.
    train_urls = [
        f"http://lucky-casino.example.org/spin/{n}?{tracking_params}" for n in range(5)
    ]
    train_urls += [
        "http://lucky.example.org/cats",
        "http://gym.example.org/spin",
        "http://news.example.org/",
    ] * 5
    rules_df = mine_block_rules(assign_seed_labels(parse_test_urls(spark, train_urls)))
    classified_df = classify_urls(
        parse_test_urls(spark, ["http://lucky-star.example.org/spin"]), rules_df
    )
    assert bag(classified_df, "verdict", "mined_rule") == Counter(
        [("block", "host:lucky path:spin")]
    )


def test_mined_rules_match_brute_force_for_mixed_url_lengths(spark):
    rng = random.Random(5)
    config = MiningConfig(min_support=0.02)
    baskets = [
        rng.sample("abcdefghijklmnop", rng.choice([3, 5, 8, 11, 12]))
        for _ in range(150)
    ]
    rows = [
        (basket, {*"ab"} <= {*basket} or {*"cde"} <= {*basket} or rng.random() < 0.05)
        for basket in baskets
    ]
    # (x, y) reaches minimum support only across long and short URLs combined; (y, z) occurs only in short URLs.
    rows += [
        ([*"xyfghijklmnop"], True),
        ([*"xy"], True),
        ([*"xz"], False),
        (["y"], False),
    ] * 2 + [([*"yz"], True)] * 4
    expected = brute_force_rules(rows, config)
    assert {("a", "b"), ("c", "d", "e"), ("x", "y"), ("y", "z")} <= expected.keys()
    assert collect_mined_rules(spark, rows, config) == expected


@pytest.mark.parametrize("n_shared", [0, 30])
def test_rule_length_is_not_capped(spark, n_shared):
    shared_tokens = [f"t{i}" for i in range(n_shared)]
    rows = [([*"abcde", *shared_tokens], True)] * 3 + [
        ([*subset, *shared_tokens], False) for subset in combinations("abcde", 4)
    ]
    assert collect_mined_rules(spark, rows, MiningConfig()) == {
        tuple("abcde"): (3 / 8, 1.0)
    }


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    tokens = [f"t{i}" for i in range(200)]
    rules_df = mine_block_rules(
        frame(
            spark, [(tokens, True)] * 30 + [(tokens[1:], False)] * 60, LABELLED_SCHEMA
        )
    )
    assert [rule.tokens for rule in rules_df.collect()] == [["t0"]]


def test_returns_one_verdict_per_page(spark, tables):
    classified_df = queries.url_verdicts(spark, tables)
    assert bag(classified_df, "page_id") == bag(
        queries.read_table(spark, tables, "pages"), "page_id"
    )
    assert set(bag(classified_df, "verdict")) == {("allow",), ("block",)}


def test_empty_input_returns_no_rows(spark):
    urls_df = parse_test_urls(spark, [])
    assert (
        classify_urls(urls_df, mine_block_rules(assign_seed_labels(urls_df))).collect()
        == []
    )
