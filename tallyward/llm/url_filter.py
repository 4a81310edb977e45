"""Classify URLs with curated allow/block lists and association rules, using only Spark built-ins and FP-growth.

Each URL is tokenized into the set of words in its host and path. FP-growth finds the itemsets that frequently
co-occur with a label. An itemset becomes a rule if it meets the confidence threshold and has higher confidence than
all its proper subsets. Rules are indexed by their rarest token, so each URL joins only to rules it could match.

A null URL, or one without ``://``, has an empty host and path and no tokens. Labels with a null verdict are
skipped, and the rest are deduplicated. With no labels there are no rules, and every unlisted URL gets the default
verdict. URLs are never truncated, and duplicate pages are preserved. Other columns are preserved unless an output
column has the same name, and empty input produces empty output.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    transform,
    translate,
    when,
)

from tallyward.llm.frames import pack_rows, unpack_rows, sanitize_text
from tallyward.operators.relational import join_lookup, union_all
from tallyward.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_LABEL_PREFIX = "verdict:"


@dataclass(frozen=True)
class UrlListEntry:
    """A curated allow/block list entry. Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to the next ``/``, ``?`` or ``#``, and lowercase its ASCII letters."""
    host = regexp_extract(sanitize_text(url), r"://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    return regexp_extract(sanitize_text(url), r"://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column | str) -> Column:
    """Return a URL's sorted, distinct tokens, such as ``host:example`` and ``path:news``. Numbers are excluded."""

    def tokenize(component: Column, prefix: str) -> Column:
        words = regexp_extract_all(lower(component), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(prefix), word))

    return sort_array(
        array_union(tokenize(url_host(url), "host:"), tokenize(url_path(url), "path:"))
    )


def listed(url: Column | str, entries: Sequence[UrlListEntry]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching entry, or null. Ties go to the earliest entry."""
    host = concat(lit("."), url_host(url))
    path = url_path(url)
    match_exprs = [
        when(
            host.endswith(f".{entry.host}") & path.startswith(entry.path),
            struct(lit(entry.name).alias("rule"), lit(entry.verdict).alias("verdict")),
        )
        for entry in sorted(entries, key=lambda entry: -len(entry.name))
    ]
    return coalesce(*match_exprs, lit(None).cast("struct<rule:string,verdict:string>"))


def mine_rules(
    labels: DataFrame,
    min_support: float = 0.005,
    min_count: int = 3,
    min_confidence: float = 0.9,
    tokens_per_basket: int = 10,
) -> DataFrame:
    """Mine rules from all (``url``, ``verdict``) rows, returning tokens, anchor, verdict, support and confidence.

    A rule must be supported by at least ``min_count`` labels and a ``min_support`` fraction of all labels. FP-growth
    enumerates every subset of a frequent basket, so a single long URL pattern would take exponential time. Its input
    is therefore limited to each label's ``tokens_per_basket`` most predictive frequent tokens, and longer baskets are
    also mined level-wise, one token at a time. This limit only divides the work between the two algorithms and does
    not affect the resulting rules.
    """
    distinct_labels = (
        labels.filter(col("verdict").isNotNull()).select("url", "verdict").distinct()
    )
    examples = materialize(
        distinct_labels.select(
            monotonically_increasing_id().alias("example"),
            url_tokens("url").alias("words"),
            "verdict",
        )
    )
    num_examples = examples.count()
    if not num_examples:
        column_types = {
            "tokens": "array<string>",
            "anchor": "string",
            "verdict": "string",
            "support": "long",
        }
        null_columns = [
            lit(None).cast(data_type).alias(name)
            for name, data_type in {**column_types, "confidence": "double"}.items()
        ]
        return examples.select(*null_columns)
    min_support_count = max(min_count, min_support * num_examples)
    occurrences = examples.select("example", "verdict", explode("words").alias("token"))
    frequent_tokens = materialize(_find_frequent_tokens(occurrences, min_support_count))
    baskets = materialize(_build_baskets(occurrences, frequent_tokens))
    pattern_counts = materialize(
        examples.groupBy("words", col("verdict").alias("label")).count()
    )
    candidates = materialize(
        _with_anchor_token(
            _find_frequent_itemsets(baskets, tokens_per_basket, min_support_count),
            frequent_tokens,
        )
    )
    levelwise_rules = _grow_rules(
        baskets.filter(size("words") > tokens_per_basket),
        frequent_tokens,
        pattern_counts,
        min_support_count,
    )
    scored_rules = union_all(
        [_with_rule_metrics(candidates, pattern_counts), *levelwise_rules]
    )
    confident_rules = (
        scored_rules.filter(col("confidence") >= min_confidence)
        .drop("opposed")
        .distinct()
    )
    return materialize(_drop_redundant_rules(materialize(confident_rules)))


def _find_frequent_tokens(
    occurrences: DataFrame, min_support_count: float
) -> DataFrame:
    """Return the frequent (token, verdict) pairs, with the token's total ``frequency`` and the verdict's ``share``."""
    pair_counts = occurrences.groupBy("token", "verdict").count()
    frequencies = pair_counts.groupBy("token").agg(F.sum("count").alias("frequency"))
    frequent_pairs = pair_counts.filter(col("count") >= min_support_count).join(
        frequencies, "token"
    )
    return frequent_pairs.select(
        "token",
        "verdict",
        "frequency",
        (col("count") / col("frequency")).alias("share"),
    )


def _build_baskets(occurrences: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Return one basket per example: its ``label`` and its frequent tokens as ``words``, most predictive first."""
    ranked = sort_array(collect_list(struct("share", "frequency", "token")), asc=False)
    baskets = occurrences.join(frequent_tokens, ["token", "verdict"]).groupBy(
        "example", col("verdict").alias("label")
    )
    return baskets.agg(ranked["token"].alias("words")).drop("example")


def _find_frequent_itemsets(
    baskets: DataFrame, tokens_per_basket: int, min_support_count: float
) -> DataFrame:
    """Return the frequent (``tokens``, ``verdict``) itemsets, using each basket's first ``tokens_per_basket`` words."""
    baskets = baskets.select(
        array_append(
            F.slice("words", 1, tokens_per_basket), concat(lit(_LABEL_PREFIX), "label")
        ).alias("items")
    )
    if num_baskets := baskets.count():
        itemsets = (
            FPGrowth(
                itemsCol="items",
                minSupport=min(1.0, (min_support_count - 1e-6) / num_baskets),
            )
            .fit(baskets)
            .freqItemsets
        )
    else:
        itemsets = baskets
    label = get(F.filter("items", lambda item: item.startswith(_LABEL_PREFIX)), 0)
    candidates = itemsets.select(
        sort_array(
            F.filter("items", lambda item: ~item.startswith(_LABEL_PREFIX))
        ).alias("tokens"),
        substr(label, lit(len(_LABEL_PREFIX) + 1)).alias("verdict"),
    )
    return candidates.filter(col("verdict").isNotNull() & (size("tokens") > 0))


def _grow_rules(
    baskets: DataFrame,
    frequent_tokens: DataFrame,
    pattern_counts: DataFrame,
    min_support_count: float,
) -> Iterator[DataFrame]:
    """Yield, by increasing length, the frequent rules in ``baskets`` that could outperform all their proper subsets.

    Metrics are computed over all labels. Adding a token can only raise a rule's confidence by excluding a
    counterexample. If it excludes none, the rule and all its supersets do just as well without that token and are
    pruned. As a result, tokens that always co-occur are never combined.
    """
    baskets = baskets.distinct()
    singletons = baskets.select(
        col("label").alias("verdict"), explode("words").alias("token")
    ).distinct()
    candidates = singletons.select(
        array("token").alias("tokens"), "verdict", lit(math.inf).alias("to_beat")
    )
    while not (candidates := materialize(candidates)).isEmpty():
        scored_rules = _with_rule_metrics(
            _with_anchor_token(candidates, frequent_tokens), pattern_counts
        ).join(candidates, ["tokens", "verdict"])
        passes_pruning = (col("support") >= min_support_count) & (
            col("opposed") < col("to_beat")
        )
        rules = materialize(scored_rules.filter(passes_pruning).drop("to_beat"))
        yield rules
        candidates = _extend_itemsets(rules.filter(col("opposed") > 0), baskets)


def _extend_itemsets(rules: DataFrame, baskets: DataFrame) -> DataFrame:
    """Generate Apriori candidates: the (k + 1)-itemsets in ``baskets`` whose k-subsets are all in ``rules``.

    ``to_beat`` is the minimum counterexample count among those subsets.
    """
    supporting_matches = _matches(baskets, rules).filter(col("label") == col("verdict"))
    extensions = supporting_matches.select(
        "tokens",
        "verdict",
        "opposed",
        explode(array_except("words", "tokens")).alias("added"),
    )
    by_itemset = extensions.distinct().groupBy(
        sort_array(array_append("tokens", col("added"))).alias("tokens"), "verdict"
    )
    candidates = by_itemset.agg(
        count("*").alias("parts"), F.min("opposed").alias("to_beat")
    )
    return candidates.filter(col("parts") == size("tokens")).drop("parts")


def _with_anchor_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Add each rule's rarest token as ``anchor``, its key in the inverted index."""
    rule_tokens = rules.withColumn("token", explode("tokens")).join(
        frequent_tokens, ["token", "verdict"]
    )
    return rule_tokens.groupBy("tokens", "verdict").agg(
        F.min(struct("frequency", "token"))["token"].alias("anchor")
    )


def _matches(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``urls`` to every rule whose ``tokens`` are a subset of the row's ``words``."""
    candidates = urls.withColumn("anchor", explode("words")).join(rules, "anchor")
    return candidates.filter(size(array_except("tokens", "words")) == 0)


def _with_rule_metrics(rules: DataFrame, pattern_counts: DataFrame) -> DataFrame:
    """Add each rule's ``support`` count, counterexample count (``opposed``) and ``confidence``."""
    support = F.sum(when(col("label") == col("verdict"), col("count")))
    coverage = F.sum("count")
    metrics = {
        "support": support,
        "opposed": coverage - support,
        "confidence": support / coverage,
    }
    matches_by_rule = _matches(pattern_counts, rules).groupBy(
        "tokens", "anchor", "verdict"
    )
    return matches_by_rule.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if a proper subset of its tokens gives the same verdict with equal or higher confidence."""
    specific_rules = rules.select("tokens", "verdict", "confidence").toDF(
        "words", "own_verdict", "own_confidence"
    )
    redundant_rules = _matches(specific_rules, rules).filter(
        (size("tokens") < size("words"))
        & (col("verdict") == col("own_verdict"))
        & (col("confidence") >= col("own_confidence"))
    )
    join_keys = ["tokens", "verdict"]
    return rules.join(
        redundant_rules.select("words", "verdict").toDF(*join_keys),
        join_keys,
        "left_anti",
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    entries: Sequence[UrlListEntry] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Add or replace the host, path, rule, verdict, mined_rule and confidence columns on ``pages``.

    A matching list entry takes precedence and is reported in ``rule``. Otherwise the verdict comes from the best
    match among the mined ``rules``, ranked by descending confidence, support, verdict and tokens, so ``block``
    wins a tie with ``allow``. The best mined rule is also reported for listed URLs. Select only the required
    columns beforehand, because the rows may be shuffled.
    """
    packed_pages = pack_rows(pages).withColumn("words", url_tokens("row.url"))
    sort_key = struct(
        "confidence", "support", "verdict", array_join("tokens", " & ").alias("tokens")
    )
    best_rules = (
        _matches(packed_pages.select("words").distinct(), rules)
        .groupBy("words")
        .agg(F.max(sort_key).alias("best"))
    )
    enriched_pages = join_lookup(packed_pages, best_rules, "words", "left").withColumn(
        "entry", listed("row.url", entries)
    )
    output_columns = {
        "host": url_host("row.url"),
        "path": url_path("row.url"),
        "rule": col("entry.rule"),
        "verdict": coalesce("entry.verdict", "best.verdict", lit(default)),
        "mined_rule": col("best.tokens"),
        "confidence": col("best.confidence"),
    }
    return unpack_rows(enriched_pages.withColumns(output_columns), *output_columns)
