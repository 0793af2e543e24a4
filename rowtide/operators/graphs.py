"""Resolve chains and connected components of any size in a logarithmic number of joins.

Each iteration is materialized to shared storage, which truncates the query plan and limits
recomputation after an executor failure to the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from rowtide.operators.frames import union_all
from rowtide.operators.skew import is_broadcastable, lookup_join
from rowtide.session import materialize


def resolve_chains(links: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``outcome`` of its chain's last node and the ``hops`` to it.

    ``links`` must have one row per node and no cycles. A chain continues while ``next`` refers to
    an existing node. ``hops`` counts its nodes, including both ends. Uses pointer jumping: in each
    iteration, unresolved nodes inherit their target's state, doubling the distance covered. Only
    those nodes and their targets carry over, so short chains are not reprocessed with long ones.
    """
    one_hop = lit(1).cast("long").alias("hops")
    is_resolved = isnull("next")
    targets = nodes = materialize(links.select("node", "next", "outcome", one_hop))
    max_targets, pending_count = nodes.agg(count("*"), count("next")).first()
    resolved_dfs = [nodes.where(is_resolved)]
    while pending_count:
        lookup_df = targets.select("node", struct("next", "outcome", "hops")).toDF(
            "next", "target"
        )
        joined = materialize(
            _left_join(nodes.where(~is_resolved), lookup_df, "next", max_targets)
        )
        outcome = when(isnull("target"), col("outcome")).otherwise(
            col("target.outcome")
        )
        hops = col("hops") + coalesce("target.hops", lit(0))
        nodes = joined.select(
            "node", "target.next", outcome.alias("outcome"), hops.alias("hops")
        )
        resolved_dfs.append(nodes.where(is_resolved))

        matched_targets = joined.where(isnotnull("target")).select(
            col("next").alias("node"), "target.*"
        )
        targets = nodes.unionByName(matched_targets.where(is_resolved).distinct())
        previous_count = pending_count
        pending_count = nodes.where(~is_resolved).count()
        max_targets = 2 * previous_count
        # Without a cycle, every iteration resolves at least the last pending node of each chain.
        if pending_count == previous_count:
            raise ValueError("the links contain a cycle")
    return union_all(resolved_dfs).drop("next")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``a``-``b`` to ``root``, the smallest node in its component.

    Root nodes are omitted. Each iteration links every node to its smallest neighbour below itself,
    contracts the resulting trees to their roots, and keeps only edges between different trees.
    Every two iterations at least halve the number of linked trees.
    """
    edges = materialize(_normalize_edges(edges))
    root_mappings = []
    while edge_count := edges.count():
        parents = edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("root"))
        roots = _resolve_roots(parents)
        root_mappings.append(roots)
        for endpoint in ("a", "b"):
            edges = _left_join(
                edges, roots.withColumnRenamed("node", endpoint), endpoint, edge_count
            )
            edges = edges.withColumn(endpoint, coalesce("root", endpoint)).drop("root")
        edges = materialize(_normalize_edges(edges))
    if len(root_mappings) > 1:
        return _resolve_roots(union_all(root_mappings))
    return root_mappings[0] if root_mappings else edges.toDF("node", "root")


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Follow ``root`` pointers transitively to map each node to the root of its tree."""
    links = parents.select(
        "node", col("root").alias("next"), col("root").alias("outcome")
    )
    return resolve_chains(links).select("node", col("outcome").alias("root"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, order the endpoints so that ``a < b``, and deduplicate."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.where(col("a") != col("b")).select(*endpoints).distinct()


def _left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, max_lookup_rows: int
) -> DataFrame:
    if is_broadcastable(max_lookup_rows):
        return df.join(broadcast(lookup_df), join_key, "left")
    return lookup_join(df, lookup_df, join_key)
