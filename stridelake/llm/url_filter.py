"""Classify URLs with explicit site rules, falling back to association rules mined from labelled URLs.

FP-growth finds frequent token itemsets among blocked URLs, and high-confidence itemsets become block rules
(Liu, Hsu and Ma, "Integrating classification and association rule mining", 1998).
A URL with n tokens has 2 ** n itemsets, so long URLs use a level-wise Apriori search that prunes itemsets that
cannot produce a rule (Agrawal and Srikant, "Fast algorithms for mining association rules", 1994).
An inverted index keys each rule by its rarest token, so each URL is checked only against candidate rules.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from stridelake.functions.sql import literal, literals, named
from stridelake.llm.steps import get_shuffle_partitions, store
from stridelake.operators.skew import broadcast_if_small, join_aggregate
from stridelake.sources.scratch import ScratchSpace

MAX_BROADCAST_ROWS = 500_000
# Baskets up to this size use FP-growth; longer ones use Apriori. The cutoff does not affect the mined rules.
MAX_SHORT_BASKET_SIZE = 10

# Keywords that flag a host as gambling, adult, drug-selling or advertising.
ABUSE_WORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "spam",
    "ads",
)

_MINED_RULES_SCHEMA = (
    "tokens array<string>, rarest string, support double, confidence double"
)
_TOKENS_BY_RARITY = "sort_array(collect_list(rarity)).token"


@dataclass(frozen=True)
class SiteRule:
    """Allow or block rule that matches a host and all its subdomains, for paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Support and confidence thresholds for association rule mining.

    A rule must match at least `min_count` blocked URLs, making up at least `min_support` of all labelled URLs.
    At least `min_confidence` of the labelled URLs it matches must be blocked. Rule length is not limited.
    """

    min_support: float = 0.001
    min_count: int = 2
    min_confidence: float = 0.9


def parse_urls(pages: DataFrame, site_rules: Sequence[SiteRule] = ()) -> DataFrame:
    """Parse each row of `pages` (page_id, url) into page_id, host, path, tokens, site `rule` and `verdict`.

    The host runs from the first `://` to `/`, `?` or `#`, with ASCII letters lowercased. The path follows it up
    to `?` or `#`. Both are empty if the URL is null or lacks `://`. Tokens are the distinct letter sequences in
    the host, path and query, prefixed with the component name. The longest matching site rule applies, with
    ties broken by list order. If none matches, `rule` and `verdict` are null.
    """

    def extract_part(group: int) -> str:
        return rf"regexp_extract(coalesce(string(url), ''), r'://([^/?#]*)([^?#]*)([^#]*)', {group})"

    def tokenize(column: str) -> str:
        return rf"transform(regexp_extract_all(lower({column}), r'\p{{L}}+', 0), word -> '{column}:' || word)"

    host = f"translate({extract_part(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    rule_exprs = ", ".join(
        f"IF(endswith('.' || host, {literal(f'.{rule.host}')}) AND startswith(path, {literal(rule.path)}), "
        f"named_struct('rule', {literal(rule.host + rule.path)}, 'verdict', {literal(rule.verdict)}), NULL)"
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    )
    derived_cols = named(
        tokens=f"sort_array(array_distinct({' || '.join(map(tokenize, ['host', 'path', 'query']))}))",
        listed=f"coalesce({rule_exprs or 'NULL'}, CAST(NULL AS struct<rule: string, verdict: string>))",
    )
    parts = pages.select(
        "page_id", *named(host=host, path=extract_part(2), query=extract_part(3))
    )
    return parts.select("*", *derived_cols).select(
        "page_id", "host", "path", "tokens", "listed.rule", "listed.verdict"
    )


def assign_seed_labels(
    urls: DataFrame, abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Seed labels for unlabelled parsed URLs: `blocked` if a site rule blocks the URL or its host has an abuse word."""
    has_abuse_word = f"arrays_overlap(tokens, array({literals(f'host:{word}' for word in abuse_words)}))"
    return urls.select(
        "tokens", *named(blocked=f"verdict <=> 'block' OR {has_abuse_word}")
    )


def mine_block_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine rules from (tokens, blocked) rows, returning their `tokens`, `rarest` token, `support` and `confidence`.

    Rules that are supersets of another rule are pruned. Rows with a null label or null tokens are ignored, and
    duplicate rows are counted individually. The result is empty if there are too few blocked rows.
    """
    spark = labelled_urls.sparkSession
    with ScratchSpace(spark) as scratch:
        valid_urls = labelled_urls.filter("blocked IS NOT NULL AND tokens IS NOT NULL")
        count_aggs = named(n_urls="count(*)", n_blocked="count_if(blocked)")
        token_sets = valid_urls.groupBy(
            *named(tokens="array_distinct(array_compact(tokens))")
        ).agg(*count_aggs)
        token_sets = store(
            token_sets.select("*", *named(shape="monotonically_increasing_id()")),
            scratch,
        )
        n_urls, n_blocked = token_sets.selectExpr(
            "coalesce(sum(n_urls), 0)", "coalesce(sum(n_blocked), 0)"
        ).first()
        min_count = math.ceil(max(config.min_count, config.min_support * n_urls, 1))
        if n_blocked < min_count:
            return spark.createDataFrame([], _MINED_RULES_SCHEMA)

        is_confident = f"n_blocked / n_urls >= {literal(config.min_confidence)}"
        postings = token_sets.selectExpr(
            "explode(tokens) AS token", "n_urls", "n_blocked"
        )
        frequent = store(
            _totals(postings, "token").filter(f"n_blocked >= {min_count}"), scratch
        )
        singletons = frequent.selectExpr(
            "array(token) AS tokens", "n_urls", "n_blocked"
        )
        # Exclude tokens that are rules on their own, since any larger itemset containing them is redundant.
        token_rarity = frequent.filter(f"NOT ({is_confident})").selectExpr(
            "token", "struct(n_urls, token) AS rarity"
        )
        token_rarity = broadcast_if_small(token_rarity, MAX_BROADCAST_ROWS)
        baskets = store(_build_baskets(token_sets, token_rarity), scratch)

        itemset_dfs = [
            singletons,
            _mine_short_basket_itemsets(baskets, token_rarity, min_count, scratch),
            *_mine_long_basket_itemsets(
                baskets, singletons, min_count, is_confident, scratch
            ),
        ]
        rule_cols = named(
            tokens="sort_array(tokens)",
            rarest="tokens[0]",
            support=f"n_blocked / {n_urls}",
            confidence="n_blocked / n_urls",
        )
        rules = store(
            reduce(DataFrame.unionByName, itemset_dfs)
            .filter(is_confident)
            .distinct()
            .select(*rule_cols),
            scratch,
        )
        redundant_rules = _match_rules(rules.select("tokens"), rules).filter(
            "size(rule.tokens) < size(tokens)"
        )
        return store(
            rules.join(redundant_rules.select("tokens"), "tokens", "left_anti")
        )


def classify_urls(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Classify each parsed URL, returning page_id, host, path, rule, verdict, `mined_rule` and its `confidence`.

    Site rules take precedence. Any other URL is blocked if it contains all tokens of a mined rule, and allowed
    otherwise, including null and malformed URLs. If several mined rules match, the highest by confidence, then
    support, then tokens is reported. Duplicate rows are preserved, and empty input returns no rows.
    """
    best_matches = (
        _match_rules(
            urls.filter("rule IS NULL").select("tokens").distinct(), mined_rules
        )
        .groupBy("tokens")
        .agg(*named(best="max(struct(rule.confidence, rule.support, rule.tokens))"))
    )
    return join_aggregate(urls, best_matches, ["tokens"], "left").select(
        *("page_id", "host", "path", "rule"),
        *named(
            verdict="coalesce(verdict, IF(best IS NULL, 'allow', 'block'))",
            mined_rule="IF(rule IS NULL, array_join(best.tokens, ' '), NULL)",
            confidence="IF(rule IS NULL, best.confidence, NULL)",
        ),
    )


def _build_baskets(token_sets: DataFrame, token_rarity: DataFrame) -> DataFrame:
    """Keep only the tokens in `token_rarity`, sorted rarest first, and assign a `basket` ID to each distinct set."""
    filtered_sets = (
        token_sets.selectExpr(
            "shape", "n_urls", "n_blocked", "explode(tokens) AS token"
        )
        .join(token_rarity, "token")
        .groupBy("shape", "n_urls", "n_blocked")
        .agg(*named(tokens=_TOKENS_BY_RARITY))
    )
    return _totals(filtered_sets, "tokens").select(
        "*", *named(basket="monotonically_increasing_id()")
    )


def _mine_short_basket_itemsets(
    baskets: DataFrame, token_rarity: DataFrame, min_count: int, scratch: ScratchSpace
) -> DataFrame:
    """Find frequent itemsets in the short blocked baskets with FP-growth, then count them across all baskets."""
    # Cap replication at `min_count`: that many copies already make every itemset in the basket frequent.
    transactions = (
        baskets.filter(f"n_blocked > 0 AND size(tokens) <= {MAX_SHORT_BASKET_SIZE}")
        .selectExpr(
            "tokens AS items", f"explode(sequence(1, least(n_blocked, {min_count})))"
        )
        .select("items")
    )
    n_transactions = transactions.count()
    if n_transactions < min_count:
        return baskets.drop("basket").limit(0)
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_transactions,
        numPartitions=get_shuffle_partitions(transactions),
    )
    candidates = (
        fp_growth.fit(transactions)
        .freqItemsets.selectExpr("items", "explode(items) AS token")
        .join(token_rarity, "token")
        .groupBy("items")
        .agg(*named(tokens=_TOKENS_BY_RARITY))
    )
    matched = _match_rules(
        baskets, _itemsets_to_rules(store(candidates.select("tokens"), scratch))
    )
    return _totals(matched, "rule.tokens")


def _mine_long_basket_itemsets(
    baskets: DataFrame,
    singletons: DataFrame,
    min_count: int,
    is_confident: str,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield frequent itemsets of size 2, 3, ... that occur in long blocked baskets, counted across all baskets.

    Each token in a rule must exclude an allowed URL that the other tokens match, or the rule would be at least as
    confident without it. An itemset is therefore not extended if a token excludes none, or if it is already a rule.
    """
    long_baskets = baskets.filter(
        f"n_blocked > 0 AND size(tokens) > {MAX_SHORT_BASKET_SIZE}"
    )
    if long_baskets.isEmpty():
        return
    itemsets = singletons
    while not (frontier := itemsets.filter(f"NOT ({is_confident})")).isEmpty():
        matched = _match_rules(
            baskets,
            _itemsets_to_rules(
                store(_generate_candidate_itemsets(long_baskets, frontier), scratch)
            ),
        )
        itemsets = store(
            _totals(matched, "rule.tokens", "rule.allowed_before")
            .filter(f"n_blocked >= {min_count} AND n_urls - n_blocked < allowed_before")
            .drop("allowed_before"),
            scratch,
        )
        yield itemsets


def _generate_candidate_itemsets(baskets: DataFrame, frontier: DataFrame) -> DataFrame:
    """Generate the (k + 1)-itemsets in `baskets` whose k-subsets are all in `frontier`.

    `allowed_before` is the minimum number of allowed URLs matched by any of those subsets.
    """
    last_item = "element_at(rule.tokens, -1)"
    subsets = frontier.selectExpr("tokens AS part", "n_urls - n_blocked AS n_allowed")
    return (
        _match_rules(baskets, _itemsets_to_rules(frontier))
        .groupBy("basket", *named(stem="slice(rule.tokens, 1, size(rule.tokens) - 1)"))
        .agg(
            *named(
                ends=f"sort_array(collect_list(struct(array_position(tokens, {last_item}), {last_item} AS token))).token"
            )
        )
        .selectExpr("stem", "ends", "posexplode(ends) AS (place, token)")
        .selectExpr(
            "stem || array(token) AS stem",
            "explode(slice(ends, place + 2, size(ends))) AS token",
        )
        .selectExpr("stem || array(token) AS tokens")
        .distinct()
        .selectExpr(
            "tokens",
            "explode(transform(tokens, token -> array_remove(tokens, token))) AS part",
        )
        .join(subsets, "part")
        .groupBy("tokens")
        .agg(*named(n_parts="count(*)", allowed_before="min(n_allowed)"))
        .filter("n_parts = size(tokens)")
        .drop("n_parts")
    )


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *named(n_urls="sum(n_urls)", n_blocked="sum(n_blocked)")
    )


def _itemsets_to_rules(itemsets: DataFrame) -> DataFrame:
    """Add the `rarest` join key required by `_match_rules`. Tokens must already be sorted rarest first."""
    return itemsets.select("*", *named(rarest="tokens[0]"))


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every `rule` whose tokens are a subset of the row's `tokens`."""
    rule_index = broadcast_if_small(
        rules.select("rarest", *named(rule="struct(*)")), MAX_BROADCAST_ROWS
    )
    exploded = df.select("*", *named(rarest="explode(tokens)"))
    return (
        exploded.join(rule_index, "rarest")
        .filter("size(array_except(rule.tokens, tokens)) = 0")
        .drop("rarest")
    )
