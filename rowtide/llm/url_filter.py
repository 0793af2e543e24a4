"""Filter URLs using association rules mined from labelled examples with FP-growth.

A rule assigns a verdict to URLs that contain all of its tokens. Rules stay in a DataFrame and are
matched through an inverted index keyed on each rule's rarest token, so a URL is only compared
with candidate rules that it could satisfy.
"""

import math
from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rowtide.llm.columns import unique_column_name
from rowtide.llm.urls import ALLOW, BLOCK, url_tokens, with_site_rule
from rowtide.operators.skew import broadcast_if_small, lookup_join
from rowtide.session import materialize, parallelism

MIN_SUPPORT = 0.002
MIN_CONFIDENCE = 0.9
RULE_TOKENS = 3

_MIN_EXAMPLES = 2
_PART_TOKENS = 3


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_rule_tokens: int = RULE_TOKENS,
) -> DataFrame:
    """Mine all rules of up to ``max_rule_tokens`` tokens from distinct ``url``/``verdict`` pairs.

    Columns: ``tokens``, ``verdict``, ``anchor`` (the rarest token), ``support`` (count of examples
    with the tokens and verdict; at least two and at least a ``min_support`` fraction) and
    ``confidence`` (support over all examples with the tokens). A rule is pruned if dropping a token
    does not lower its confidence. Verdicts other than ``allow`` and ``block`` are ignored.
    """
    valid_urls = labelled.where(col("verdict").isin(ALLOW, BLOCK)).select(
        "url", "verdict"
    )
    example_id = monotonically_increasing_id()
    tokens = url_tokens(col("url"))
    examples = valid_urls.distinct().select(
        example_id.alias("example"), "verdict", tokens.alias("has")
    )
    examples = materialize(examples)
    min_count = max(math.ceil(min_support * examples.count()), _MIN_EXAMPLES)

    example_tokens = examples.select(
        "example", "verdict", explode("has").alias("token")
    )
    is_decisive = (F.min("verdict") == F.max("verdict")).alias("is_decisive")
    token_counts = example_tokens.groupBy("token").agg(
        count("*").alias("uses"), is_decisive
    )
    frequent_tokens = materialize(token_counts.where(col("uses") >= min_count))
    frequent_tokens = broadcast_if_small(frequent_tokens, frequent_tokens.count())

    groups = materialize(
        _build_token_groups(example_tokens.join(frequent_tokens, "token"))
    )
    baskets = materialize(_build_baskets(groups, max_rule_tokens))
    candidates = _mine_frequent_rules(baskets, min_count).where(
        size("tokens") <= max_rule_tokens
    )
    candidate_tokens = candidates.withColumn("token", explode("tokens")).join(
        frequent_tokens, "token"
    )
    rarest_token = F.min(struct("uses", "token"))["token"].alias("anchor")
    indexed_rules = materialize(
        candidate_tokens.groupBy("tokens", "verdict").agg(rarest_token)
    )

    # Examples that differ only in rare tokens match the same rules, so aggregate before matching.
    group_counts = (
        groups.groupBy("tokens", "verdict").count().toDF("has", "label", "examples")
    )
    matches = _match_rules(group_counts, indexed_rules)
    support = F.sum(when(col("label") == col("verdict"), col("examples")).otherwise(0))
    rule_metrics = matches.groupBy("tokens", "verdict", "anchor").agg(
        support.alias("support"), (support / F.sum("examples")).alias("confidence")
    )
    is_strong = (col("support") >= min_count) & (col("confidence") >= min_confidence)
    return materialize(
        _prune_redundant_rules(materialize(rule_metrics.where(is_strong)))
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    site_rules: Mapping[str, str],
    default: str = ALLOW,
) -> DataFrame:
    """Classify ``url``, adding ``evidence``, ``confidence`` and the :func:`with_site_rule` columns.

    A matching ``rule`` in ``site_rules`` takes precedence, then the best mined rule, whose tokens
    become the ``evidence``. Unmatched and null URLs get ``default``. Mined rules are ranked by
    highest confidence, highest support, fewest tokens, then ``block`` over ``allow``.
    """
    join_key = unique_column_name(pages, "_url")
    mined_col = unique_column_name(pages, "_mined")
    urls = pages.select("url").distinct().withColumn("has", url_tokens(col("url")))
    negated_length = (-size("tokens")).alias("brevity")
    rank_key = struct("confidence", "support", negated_length, "verdict", "tokens")
    best_rules = materialize(
        _match_rules(urls, rules)
        .groupBy("url")
        .agg(F.max(rank_key))
        .toDF(join_key, mined_col)
    )
    matched_pages = with_site_rule(
        lookup_join(pages.withColumn(join_key, col("url")), best_rules, join_key),
        site_rules,
    )
    output_columns = {
        "verdict": coalesce("verdict", col(mined_col)["verdict"], lit(default)),
        "evidence": col(mined_col)["tokens"],
        "confidence": col(mined_col)["confidence"],
    }
    return matched_pages.withColumns(output_columns).drop(join_key, mined_col)


def _build_token_groups(example_tokens: DataFrame) -> DataFrame:
    """Group each example's ``tokens``, with its ``verdict``, so that no rule spans two groups.

    A token that determines the verdict by itself gets its own group. All others share one group.
    """
    ambiguous = example_tokens.where(~col("is_decisive")).groupBy("example", "verdict")
    groups = ambiguous.agg(sort_array(collect_list("token")).alias("tokens")).drop(
        "example"
    )
    return groups.union(
        example_tokens.where("is_decisive").select("verdict", array("token"))
    )


def _build_baskets(groups: DataFrame, max_rule_tokens: int) -> DataFrame:
    """Build small baskets of a group's tokens and verdict that cover every rule it supports.

    FP-growth enumerates all subsets of co-occurring tokens, which is intractable for a site with
    a long fixed path. Long token lists are therefore split into parts, with one basket for each
    combination of ``max_rule_tokens`` parts. This can only overcount; support is recomputed later.
    """
    part_count = greatest(ceil(size("tokens") / _PART_TOKENS), lit(max_rule_tokens))
    baskets = groups.withColumns({"items": array("verdict"), "part": lit(-1)})
    for remaining_parts in range(max_rule_tokens, 0, -1):
        part = explode(sequence(col("part") + 1, part_count - remaining_parts))
        part_tokens = F.slice(
            "tokens", (col("part") * _PART_TOKENS + 1).cast("int"), _PART_TOKENS
        )
        baskets = baskets.withColumn("part", part).withColumn(
            "items", concat("items", part_tokens)
        )
    return baskets.select("items")


def _mine_frequent_rules(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the frequent itemsets that contain a verdict."""
    # FP-growth takes a fraction; subtract 0.5 from the count to avoid floating-point error.
    min_support = (min_count - 0.5) / max(baskets.count(), min_count)
    fp_growth = FPGrowth(
        minSupport=min_support, numPartitions=parallelism(baskets.sparkSession)
    )
    verdicts = lit([ALLOW, BLOCK])
    return fp_growth.fit(baskets).freqItemsets.select(
        sort_array(array_except("items", verdicts)).alias("tokens"),
        explode(array_intersect("items", verdicts)).alias("verdict"),
    )


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    token_subset = explode(
        transform("tokens", lambda token: array_remove("tokens", token))
    )
    subrules = rules.select("tokens", "verdict", "confidence").toDF(
        "shorter", "verdict", "rival"
    )
    joined = rules.withColumn("shorter", token_subset).join(
        subrules, ["shorter", "verdict"], "left"
    )
    with_best_subrule = joined.groupBy(rules.columns).agg(F.max("rival").alias("rival"))
    return with_best_subrule.where(
        isnull("rival") | (col("rival") < col("confidence"))
    ).drop("rival")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every rule whose ``tokens`` are a subset of the URL's tokens (``has``)."""
    # Matching is CPU-heavy on little data, so repartition explicitly; AQE would use too few tasks.
    repartitioned = urls.repartition(parallelism(urls.sparkSession))
    probes = repartitioned.withColumn("anchor", explode("has"))
    candidates = probes.join(broadcast_if_small(rules, rules.count()), "anchor")
    return candidates.where(size(array_except("tokens", "has")) == 0)
