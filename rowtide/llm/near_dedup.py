"""Near-duplicate document clustering using DartMinHash LSH banding and exact verification.

Two documents are connected if they share a band and the weighted Jaccard similarity of their
shingles meets the threshold. The clusters are identical to those from an all-pairs comparison
within each bucket, but the pairs are never enumerated:

1. Collapse exact duplicates into a single node.
2. Verify each bucket member against the bucket's first node. This resolves most buckets.
3. If the other members still span multiple clusters, prune those with too little shingle weight
   in any other cluster. This eliminates large groups of documents that only share a passage.
4. Compare the remaining candidates in bounded-size blocks, emitting only edges that merge clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from rowtide.llm.arrays import sizes_to_bounds, row_indices, row_sums, batch_slices
from rowtide.llm.components import connected_components
from rowtide.llm.dart_minhash import WeightedSets, band_keys, compute_signatures
from rowtide.llm.rows import (
    join_on_document_key,
    filter_kept_documents,
    text_hash,
    text_or_empty,
)
from rowtide.llm.text import Strings, chunk_slices, chunks
from rowtide.llm.workers import Batches, Columns, map_batches, with_text_columns
from rowtide.operators.skew import broadcast_if_small
from rowtide.session import materialize

_EDGE_SCHEMA = "a long, b long"
_COMPARISON_BATCH_SIZE = 2**18


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair at the threshold shares no band with probability ``(1 - threshold ** rows) ** bands``,
    which is 3 in 100,000 by default. ``block_weight`` limits the shingles compared per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 26
    rows: int = 5
    block_weight: int = 500_000

    def sets(self, texts: Strings) -> WeightedSets:
        return WeightedSets.of_shingles(texts, self.shingle_words)

    def needed_overlap(
        self, combined_weight: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return the intersection weight needed to meet the threshold, allowing for rounding."""
        return combined_weight * (self.threshold / (1 + self.threshold) * (1 - 1e-12))


def near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a cluster: its connected component in the similarity graph.

    Words are split on ASCII whitespace. A text shorter than one shingle only matches texts with
    the same words, so null, empty and blank texts form one cluster. Output columns: ``doc_id``,
    ``class_id`` (the cluster's minimum id; null only if all its ids are), ``class_size`` (includes
    duplicate rows), ``kept`` (true for the cluster's first text) and ``text_hash``.
    """
    sketches = materialize(_compute_sketches(docs, config))
    first_doc = F.min(
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "node")
    )
    distinct_texts = sketches.groupBy("digest").agg(
        first_doc.alias("first"),
        count("*").alias("size"),
        first("bands").alias("bands"),
    )
    nodes = materialize(distinct_texts.withColumn("node", col("first.node")))

    clusters = _find_clusters(docs.select("doc_id", "text"), nodes, config)
    labelled = materialize(
        _with_cluster_label(nodes, clusters).drop("bands", "is_alone")
    )
    stats = labelled.groupBy("label").agg(
        F.min("first").alias("head"), F.sum("size").alias("n")
    )
    canonical_docs = labelled.select("digest", "label").join(
        materialize(stats), "label"
    )
    is_canonical_id = col("doc_id").eqNullSafe(col("head.doc_id"))
    return sketches.join(canonical_docs, "digest").select(
        "doc_id",
        col("head.doc_id").alias("class_id"),
        col("n").alias("class_size"),
        (is_canonical_id & (col("text_hash") == col("head.text_hash"))).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the lowest id, preserving all columns."""
    return filter_kept_documents(docs, lambda: near_duplicates(docs, config))


def drop_candidate_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the documents that rank first in all their buckets under a permissive LSH banding.

    Candidates are not verified, so some documents that only share a passage are dropped too. This
    is a cheap way to stop duplicates from being treated as independent training examples.
    """
    config = SimilarityConfig(bands=8, rows=2)
    doc_key = struct("doc_id", "text_hash").alias("row")
    entries = _compute_sketches(docs, config).select(
        doc_key, explode("bands").alias("bucket")
    )
    first_counts = (
        entries.groupBy("bucket").agg(F.min("row").alias("row")).groupBy("row").count()
    )
    kept_keys = materialize(
        first_counts.where(col("count") == config.bands).select("row.*")
    )
    return join_on_document_key(docs, kept_keys, kept_keys.count(), "left_semi")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_bands(texts: Strings) -> Columns:
        signatures = compute_signatures(config.sets(texts), config.bands * config.rows)
        keys = band_keys(signatures, config.bands)
        offsets = np.arange(len(keys) + 1) * config.bands
        return {"bands": pa.ListArray.from_arrays(offsets, keys.ravel())}

    return with_text_columns(
        docs.select("doc_id", "text"), compute_bands, "bands array<long>"
    ).select(
        monotonically_increasing_id().alias("node"),
        "doc_id",
        text_hash(),
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
        "bands",
    )


def _find_clusters(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the cluster ``label`` of every ``node`` that is connected to another node.

    Bucket aggregates are materialized before being joined back. Both sides of those joins then
    read directly from a shuffle, which lets adaptive query execution split skewed buckets.
    """
    entries = nodes.select("node", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("a"), count("*").alias("n")
    )
    collisions = materialize(buckets.where("n > 1"))
    colliding_entries = entries.join(
        broadcast_if_small(collisions, collisions.count()), "bucket"
    )
    # After verifying against the first node, only pairs among the other members remain unchecked.
    has_unchecked_pairs = (col("node") != col("a")) & (col("n") > 2)
    members = materialize(
        colliding_entries.withColumn("has_rival", has_unchecked_pairs).drop("n")
    )

    node_flags = members.groupBy("node").agg(bool_or("has_rival").alias("has_rival"))
    member_nodes = nodes.join(node_flags, "node")
    keys = materialize(
        member_nodes.select("node", "has_rival", "first.doc_id", "first.text_hash")
    )
    texts = materialize(
        join_on_document_key(docs, keys, keys.count(), "inner").drop("doc_id")
    )

    pairs = members.select("a", col("node").alias("b")).where("a != b").distinct()
    clusters = connected_components(
        _verify_pairs(pairs, texts.select("node", "text"), config)
    )

    pending_members = members.where("has_rival").select("bucket", "node")
    unresolved = _filter_mixed_buckets(_with_cluster_label(pending_members, clusters))
    if unresolved.isEmpty():
        return clusters
    pending_texts = texts.where("has_rival").select("node", "text")
    candidates = _prune_candidates(unresolved, pending_texts, config)
    if candidates.isEmpty():
        return clusters
    new_edges = _compare_in_blocks(candidates, pending_texts, config)
    return connected_components(clusters.toDF("b", "a").unionByName(new_edges))


def _with_cluster_label(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each node's cluster ``label``. Singletons (``is_alone``) use their own node id."""
    joined = rows.join(broadcast_if_small(clusters, clusters.count()), "node", "left")
    return joined.withColumns(
        {"label": coalesce("label", "node"), "is_alone": isnull("label")}
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for outer_chunk in (batch[rows] for rows in chunk_slices(batch["text_a"])):
                for chunk in (
                    outer_chunk[rows] for rows in chunk_slices(outer_chunk["text_b"])
                ):
                    left = config.sets(chunk["text_a"])
                    right = config.sets(chunk["text_b"])
                    min_overlap = config.needed_overlap(left.totals() + right.totals())
                    is_match = left.overlaps(right) >= min_overlap
                    yield {
                        endpoint: chunk[endpoint].filter(is_match) for endpoint in "ab"
                    }

    text_pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    return map_batches(text_pairs, verify, _EDGE_SCHEMA)


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that contain more than one cluster."""
    is_mixed = (F.min("label") != F.max("label")).alias("is_mixed")
    mixed = materialize(
        members.groupBy("bucket").agg(is_mixed).where("is_mixed").select("bucket")
    )
    return members.join(broadcast_if_small(mixed, mixed.count()), "bucket")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that could match another cluster in their bucket, and add their ``weight``."""
    node_cols = ["node", "label", "is_alone"]

    def explode_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in (batch[rows] for rows in chunk_slices(batch["text"])):
                sets = config.sets(chunk["text"])
                nodes = {
                    name: chunk[name].take(row_indices(sets.bounds))
                    for name in node_cols
                }
                yield {
                    **nodes,
                    "shingle": sets.elements.view(np.int64),
                    "weight": sets.weights,
                }

    member_texts = texts.join(members.select(node_cols).distinct(), "node")
    schema = "node long, label long, is_alone boolean, shingle long, weight double"
    bounds = _compute_overlap_bounds(
        materialize(map_batches(member_texts, explode_shingles, schema))
    )

    def can_match(other_weight: Column) -> Column:
        return col("reach") >= config.needed_overlap(col("weight") + other_weight)

    # The other set's weight is at least the weight of the intersection.
    candidates = materialize(
        members.join(bounds.where(can_match(col("reach"))), "node")
    )
    min_weights = materialize(
        candidates.groupBy("bucket").agg(F.min("weight").alias("lightest"))
    )
    joined = candidates.join(
        broadcast_if_small(min_weights, min_weights.count()), "bucket"
    )
    return _filter_mixed_buckets(
        joined.where(can_match(col("lightest"))).drop("lightest")
    )


def _compute_overlap_bounds(shingles: DataFrame) -> DataFrame:
    """Compute each node's total ``weight`` and its ``reach``, the weight shared with other clusters.

    A unit-weight shingle exclusive to a singleton cluster is counted directly by label. Only the
    other exclusive shingles are joined back to look up their nodes and weights.
    """
    is_countable = col("is_alone") & (col("weight") == 1)
    # Labels are non-negative. Encoding the flag in the sign avoids a third value in this large aggregate.
    owner = when(is_countable, col("label")).otherwise(-1 - col("label"))
    ranges = shingles.groupBy("shingle").agg(
        F.min(owner).alias("owner"), F.max(owner).alias("last")
    )
    exclusive = materialize(ranges.where(col("owner") == col("last")).drop("last"))

    unit_weights = exclusive.where("owner >= 0").select("owner", lit(1.0))
    keys = exclusive.where("owner < 0").select("shingle")
    matched = shingles.where(~is_countable).join(
        broadcast_if_small(keys, keys.count()), "shingle"
    )
    unshared = unit_weights.union(matched.select("node", "weight")).toDF(
        "node", "unshared"
    )

    weights = shingles.select("node", "weight").unionByName(
        unshared, allowMissingColumns=True
    )
    max_overlap = F.sum("weight") - zeroifnull(F.sum("unshared"))
    return weights.groupBy("node").agg(
        F.sum("weight").alias("weight"), max_overlap.alias("reach")
    )


def _compare_in_blocks(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return enough edges to merge all clusters that have a matching pair within a bucket.

    Every such edge has an endpoint outside the bucket's largest cluster. Only those members are
    used as probes, so a huge cluster with a few nodes outside it is scanned just once.
    """
    cluster_weights = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    probe_weight = F.sum("weight") - F.max("weight")
    layout = cluster_weights.groupBy("bucket").agg(
        F.max(struct("weight", "label"))["label"].alias("largest"),
        ceil(probe_weight / config.block_weight).alias("probe_blocks"),
        ceil(F.sum("weight") / config.block_weight).alias("target_blocks"),
    )

    def block_pairs(is_probe: bool) -> Column:
        this_side, other_side = ("probe", "target") if is_probe else ("target", "probe")
        block = pmod(xxhash64("node"), col(f"{this_side}_blocks"))

        def build_pair(other_block: Column) -> Column:
            block_by_side = {this_side: block, other_side: other_block}
            blocks = (
                block_by_side[side].alias(f"{side}_block")
                for side in ("probe", "target")
            )
            return struct(*blocks, lit(is_probe).alias("is_probe"))

        return transform(sequence(lit(0), col(f"{other_side}_blocks") - 1), build_pair)

    should_probe = col("label") != col("largest")
    pairs = concat(
        when(should_probe, block_pairs(True)).otherwise(array()), block_pairs(False)
    )
    joined = members.join(materialize(layout), "bucket").join(texts, "node")
    replicas = joined.select(
        "bucket", "node", "label", "weight", "reach", "text", inline(pairs)
    )
    blocks = replicas.groupBy("bucket", "probe_block", "target_block")
    return blocks.applyInArrow(
        lambda block: _find_spanning_edges(block, config), _EDGE_SCHEMA
    )


def _find_spanning_edges(block: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each probe with the targets not yet in its cluster, returning one edge per merge."""
    parts = [config.sets(chunk) for chunk in chunks(block["text"])]
    vocabulary, ids = np.unique(
        np.concatenate([p.elements for p in parts]), return_inverse=True
    )
    sizes = np.concatenate([np.diff(part.bounds) for part in parts])
    sets = WeightedSets(
        ids, np.concatenate([p.weights for p in parts]), sizes_to_bounds(sizes)
    )
    label, weight, max_overlap, is_probe = (
        block[name].to_numpy().copy()
        for name in ("label", "weight", "reach", "is_probe")
    )

    edges = []
    probe_weights = np.zeros(len(vocabulary))
    for probe in np.flatnonzero(is_probe):
        min_overlap = config.needed_overlap(weight + weight[probe])
        is_candidate = (
            ~is_probe
            & (label != label[probe])
            & (np.minimum(max_overlap, max_overlap[probe]) >= min_overlap)
        )
        targets, probe_slice = np.flatnonzero(is_candidate), slice(
            *sets.bounds[probe : probe + 2]
        )
        probe_weights[sets.elements[probe_slice]] = sets.weights[probe_slice]
        for batch in (
            targets[rows]
            for rows in batch_slices(sizes[targets], _COMPARISON_BATCH_SIZE)
        ):
            target_sets = sets.take(batch)
            overlap = np.minimum(
                target_sets.weights, probe_weights[target_sets.elements]
            )
            matches = np.unique(
                label[
                    batch[row_sums(overlap, target_sets.bounds) >= min_overlap[batch]]
                ]
            )
            edges += [(label[probe], target_label) for target_label in matches]
            label[np.isin(label, matches)] = label[probe]
        probe_weights[sets.elements[probe_slice]] = 0
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])
