"""Allow or block URLs using site rules and mined association rules, without Python UDFs."""

from __future__ import annotations

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    exists,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from tablewright.llm.frames import Store, broadcast_if_small, scratch_tables, stored
from tablewright.operators.joins import lookup
from tablewright.operators.rows import create_empty_df

ALLOW, BLOCK = "allow", "block"

_SITE_PREFIX = "site:"
_RULE_SCHEMA = (
    "antecedent ARRAY<STRING>, rarest STRING, support DOUBLE, confidence DOUBLE"
)


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(
        _part(url, "://([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _part(url, "://[^/?#]*([^?#]*)")


def _part(url: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def url_tokens(url: Column) -> Column:
    """Return distinct words prefixed by URL part (e.g. ``host:casino``), plus ``site:<host>``."""
    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "query": _part(url, "://[^?#]*([^#]*)"),
    }

    def tokenize_part(name: str) -> Column:
        words = regexp_extract_all(lower(parts[name]), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{name}:"), word))

    site = array_remove(array(concat(lit(_SITE_PREFIX), parts["host"])), _SITE_PREFIX)
    return array_distinct(concat(site, *map(tokenize_part, parts)))


def mine_block_rules(
    labelled_df: DataFrame,
    min_support: float = 0.001,
    min_urls: int = 3,
    min_confidence: float = 0.95,
    min_hosts: int = 3,
) -> DataFrame:
    """Mine token combinations that predict a block from ``url`` and ``verdict``, using FP-growth.

    Each rule has a sorted ``antecedent``, its ``rarest`` token, ``support`` and ``confidence``.
    The blocked URLs it matches must number at least ``min_urls`` and make up ``min_support`` of
    all URLs. Unless the rule is site-specific, they must also span ``min_hosts`` hosts, so that
    tokens from one bad host do not block other hosts. Supersets of other rules are pruned.

    FP-growth enumerates every frequent subset of a URL's tokens, so three lossless steps reduce its
    input: only blocked URLs are used, tokens that are already rules by themselves are excluded, and
    tokens that occur in exactly the same URLs are merged into one item. Confidence is then computed
    over all URLs.

    URLs are deduplicated and treated as blocked if any copy is labelled blocked. Rows with a null
    ``url`` or ``verdict`` are ignored, as are other columns. Empty input produces no rules.
    """
    is_confident = expr("try_divide(blocks, urls)") >= min_confidence
    is_general = col("hosts") >= min_hosts
    with scratch_tables() as materialize:
        examples = materialize(
            labelled_df.select("url", (col("verdict") == BLOCK).alias("blocked"))
            .dropna()
            .groupBy("url")
            .agg(
                when(bool_or("blocked"), extract_host(col("url"))).alias("blocked_host")
            )
        )
        n_total, n_blocked = examples.selectExpr(
            "count(*)", "count(blocked_host)"
        ).first()
        min_count = math.ceil(max(min_support * n_total, min_urls, 1))
        if n_blocked < min_count:
            return create_empty_df(labelled_df.sparkSession, _RULE_SCHEMA)

        exploded = examples.withColumn("token", explode_outer(url_tokens(col("url"))))
        # An item id fingerprints a token's set of URLs. The count prefix sorts rare items first.
        item_id = expr(
            "format_string('%019d %x', count(*), bit_xor(xxhash64(url))) AS item"
        )
        token_stats = (
            exploded.dropna(subset="token")
            .groupBy("token")
            .agg(*_coverage_aggregates(lit(1)), item_id)
        )
        tokens = materialize(token_stats.filter(col("blocks") >= min_count))
        is_rule = is_confident & (is_general | col("token").startswith(_SITE_PREFIX))
        candidate_tokens = broadcast_if_small(
            tokens.filter(~is_rule).select("token", "urls", "item")
        )
        baskets = materialize(
            exploded.join(candidate_tokens, "token", "left")
            .groupBy("url", "blocked_host")
            .agg(sort_array(collect_set("item")).alias("items"))
        )
        itemsets = materialize(
            _frequent_itemsets(baskets, n_blocked, min_count, materialize).filter(
                is_confident
            )
        )
        has_site_token = exists(
            "spelled.token", lambda token: token.startswith(_SITE_PREFIX)
        )
        multi_token_rules = _expand_itemsets(
            _prune_redundant_itemsets(itemsets, is_general), candidate_tokens
        )
        single_token_rules = tokens.filter(is_rule).withColumn(
            "spelled", array(struct("urls", "token"))
        )
        rules = materialize(
            multi_token_rules.filter(is_general | has_site_token)
            .unionByName(single_token_rules.select(*multi_token_rules.columns))
            .selectExpr(
                "sort_array(spelled.token) AS antecedent",
                "array_min(spelled).token AS rarest",
                f"blocks / {n_total} AS support",
                "blocks / urls AS confidence",
            )
        )
        subsumed = _join_matching_rules(rules.selectExpr("antecedent AS tokens"), rules)
        redundant = subsumed.filter("tokens != antecedent").selectExpr(
            "tokens AS antecedent"
        )
        return stored(rules.join(redundant.distinct(), "antecedent", "left_anti"))


def classify_urls(
    pages: DataFrame, site_rules: DataFrame, block_rules: DataFrame
) -> DataFrame:
    """Run :func:`apply_site_rules`, falling back to :func:`apply_block_rules` if none matches."""
    return apply_block_rules(apply_site_rules(pages, site_rules), block_rules)


def apply_site_rules(pages: DataFrame, site_rules: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` for each row.

    A site rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or its
    subdomains whose path starts with the rule's path. The longest match wins, and ties go to the
    block rule. ``rule`` and ``verdict`` are null if nothing matches. Rules with nulls are ignored.

    A URL that is null or has no ``://`` has an empty host and path. Rows are processed
    independently, so duplicate ids and URLs are allowed. Other columns are ignored, and empty input
    produces empty output.
    """
    addresses = pages.select(
        "page_id", "url", coalesce("url", lit("")).alias("address")
    )
    verdicts = _site_verdicts(addresses.select("address"), site_rules)
    address = col("address")
    parts = extract_host(address).alias("host"), extract_path(address).alias("path")
    classified_df = lookup(addresses, verdicts, "address")
    return classified_df.select("page_id", "url", *parts, "rule", "verdict")


def apply_block_rules(classified_df: DataFrame, block_rules: DataFrame) -> DataFrame:
    """Fill in the verdicts that :func:`apply_site_rules` left null, and add ``mined_rule``.

    A URL is blocked if it contains all tokens of a mined rule, and allowed otherwise.
    ``mined_rule`` is the matching rule with the highest confidence, with ties broken by highest
    support and then by antecedent.
    """
    urls = (
        classified_df.select("url")
        .distinct()
        .withColumn("tokens", url_tokens(col("url")))
    )
    sort_key = struct(-col("confidence"), -col("support"), "antecedent")
    matches = (
        _join_matching_rules(urls, block_rules)
        .groupBy("url")
        .agg(min_by(array_join("antecedent", " "), sort_key).alias("mined_rule"))
    )
    mined_verdict = when(isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    return lookup(classified_df, matches, "url").withColumn(
        "verdict", coalesce("verdict", mined_verdict)
    )


def _coverage_aggregates(url_count: Column) -> list[Column]:
    """Return aggregates that count total URLs, blocked URLs and distinct blocked hosts."""
    return [
        F.sum(url_count).alias("urls"),
        F.sum(when(isnotnull("blocked_host"), url_count).otherwise(0)).alias("blocks"),
        count_distinct("blocked_host").alias("hosts"),
    ]


def _frequent_itemsets(
    baskets: DataFrame, n_blocked: int, min_count: int, materialize: Store
) -> DataFrame:
    """Return each multi-item ``antecedent`` in at least ``min_count`` blocked URLs, with counts."""
    # FP-growth rounds the support up to a count, so subtracting 0.5 still gives exactly min_count.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / n_blocked)
    itemsets = fp_growth.fit(baskets.filter("blocked_host IS NOT NULL")).freqItemsets
    candidates = materialize(
        itemsets.filter("size(items) > 1").selectExpr(
            "sort_array(items) AS antecedent", "array_min(items) AS rarest"
        )
    )
    basket_counts = baskets.groupBy(
        col("items").alias("tokens"), "blocked_host"
    ).count()
    matches = _join_matching_rules(basket_counts, candidates)
    return matches.groupBy("antecedent").agg(*_coverage_aggregates(col("count")))


def _prune_redundant_itemsets(itemsets: DataFrame, is_general: Column) -> DataFrame:
    """Drop itemsets that extend a general rule by one item, pruning most redundant rules early."""
    subsets = expr(
        "explode(transform(antecedent, item -> array_remove(antecedent, item))) AS part"
    )
    general_rules = itemsets.filter(is_general).selectExpr("antecedent AS part")
    supersets = itemsets.select("antecedent", subsets).join(
        general_rules, "part", "left_semi"
    )
    return itemsets.join(supersets, "antecedent", "left_anti")


def _expand_itemsets(itemsets: DataFrame, tokens: DataFrame) -> DataFrame:
    """Expand each itemset to the Cartesian product of its items' tokens.

    Each row keeps the itemset's counts and holds one ``(urls, token)`` per item in ``spelled``.
    """
    item_tokens = tokens.groupBy("item").agg(
        expr("collect_list((urls, token)) AS choice")
    )
    product_sql = """aggregate(
        choices, array(slice(choices[0], 1, 0)),
        (ways, choice) -> flatten(transform(ways, way -> transform(choice, t -> way || array(t))))
    )"""
    return (
        lookup(
            itemsets.withColumn("item", explode("antecedent")),
            item_tokens,
            "item",
            "inner",
        )
        .groupBy(*itemsets.columns)
        .agg(collect_list("choice").alias("choices"))
        .selectExpr("urls", "blocks", "hosts", f"explode({product_sql}) AS spelled")
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to the rules whose antecedent is a subset of ``tokens``, using an inverted index.

    Each rule's rarest token is the join key, so common tokens produce few candidates.
    """
    probes = df.withColumn("rarest", explode_outer("tokens"))
    candidates = probes.join(broadcast_if_small(rules), "rarest")
    return candidates.filter(size(array_except("antecedent", "tokens")) == 0)


def _site_verdicts(addresses: DataFrame, site_rules: DataFrame) -> DataFrame:
    rules = site_rules.select("host", "path", "verdict").dropna()
    max_depth = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    address = col("address")
    domains = [
        substring_index("own_host", ".", -depth) for depth in range(1, max_depth + 1)
    ]
    rule = concat("host", "path").alias("rule")
    precedence = struct(length(rule), col("verdict") == BLOCK, rule, "verdict")
    return (
        addresses.withColumn("own_host", extract_host(address))
        .withColumn("host", explode(array_distinct(array(*domains))))
        .join(broadcast_if_small(rules), "host")
        .filter(extract_path(address).startswith(col("path")))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )
