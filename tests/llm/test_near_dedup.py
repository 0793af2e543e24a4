"""Test DartMinHash and near-duplicate clustering against an all-pairs reference."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import near_dedup, queries
from rowtide.llm.components import connected_components
from rowtide.llm.dart_minhash import WeightedSets, compute_signatures
from rowtide.llm.near_dedup import SimilarityConfig, near_duplicates
from tests.llm.corpus import (
    create_docs_df,
    min_doc_id,
    make_edge_case_docs,
    generate_text,
    tokenize_on_whitespace,
)
from tests.llm.plans import recorded_counts
from tests.support import assert_rows_equal, data_dir, create_df, read_table_rows


def compute_shingle_weights(text):
    words = tokenize_on_whitespace(text)
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def weighted_jaccard(left, right):
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(rows):
    shingle_weights = [compute_shingle_weights(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if weighted_jaccard(shingle_weights[a], shingle_weights[b]) >= 0.8
    )
    components = find_connected_components(range(len(rows)), edges)
    return [
        (rows[n][0], min_doc_id(rows[m][0] for m in components[n]), len(components[n]))
        for n in components
    ]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("scale", [0.01, 1, 300])
def test_signature_match_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(0)
    left = rng.uniform(0.1, 4, 40) * scale
    right = left * rng.uniform(0.4, 1.6, 40)
    elements = np.sort(rng.integers(2**52, size=40, dtype=np.uint64))
    sets = WeightedSets(np.tile(elements, 2), np.r_[left, right], np.array([0, 40, 80]))
    left_signature, right_signature = compute_signatures(sets, 4096)
    expected = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.025
    )


def test_signatures_are_independent_of_batching():
    texts = [text for _, text in make_edge_case_docs(2000)] + [
        generate_text(seed, seed) for seed in range(80)
    ]
    batch_signatures = compute_signatures(
        WeightedSets.of_shingles(pa.array(texts), 5), 130
    )
    for text, expected in zip(texts, batch_signatures):
        single_signature = compute_signatures(
            WeightedSets.of_shingles(pa.array([text], pa.string()), 5), 130
        )
        assert np.array_equal(single_signature[0], expected)


def test_chained_and_dense_clusters_match_reference_with_small_blocks(spark):
    chain = [generate_text(1, 200)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 3, step))
    dense_cluster = [
        apply_random_edits(generate_text(2, 150), 1 + seed % 4, seed)
        for seed in range(60)
    ]
    shared_prefix_texts = [
        f"{generate_text(3, 80)} {generate_text(seed, seed % 40)}"
        for seed in range(100, 160)
    ]
    texts = chain + dense_cluster + shared_prefix_texts + [generate_text(4, 30)] * 70
    random.Random(0).shuffle(texts)
    rows = make_edge_case_docs() + list(enumerate(texts, 100))
    docs = create_docs_df(spark, rows, "node bands label class_id _doc_id")
    result_df = near_duplicates(docs, SimilarityConfig(block_weight=2000))
    assert_rows_equal(
        result_df.select("doc_id", "class_id", "class_size"), reference_clusters(rows)
    )


def test_shingle_join_skips_unmatched_docs(spark):
    texts = [
        f"{generate_text(1, 400)} {generate_text(seed, 100)}" for seed in range(10, 40)
    ]
    rows = make_edge_case_docs(50) + list(
        enumerate([*texts, apply_random_edits(texts[-1], 1, 0)], 100)
    )
    with recorded_counts(
        near_dedup, r"Join \[shingle", "numOutputRows"
    ) as join_row_counts:
        result_df = near_duplicates(create_docs_df(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", "class_id", "class_size"), reference_clusters(rows)
    )
    assert 0 < sum(join_row_counts) <= 2 * len(compute_shingle_weights(texts[-1]))


def test_first_bucket_member_is_excluded_from_further_comparisons(spark):
    originals = [generate_text(seed, 200) for seed in range(10, 20)]
    below_threshold = [apply_random_edits(text, 8, 0) for text in originals]
    similar_pair = [below_threshold[0], f"{below_threshold[0]} more"]
    rows = make_edge_case_docs(50) + list(
        enumerate([*originals, *below_threshold[1:], *similar_pair], 100)
    )
    with recorded_counts(
        near_dedup, "MapInArrow.*shingle", "pythonNumRowsReceived"
    ) as shingle_row_counts:
        result_df = near_duplicates(create_docs_df(spark, rows).coalesce(1))
    assert_rows_equal(
        result_df.select("doc_id", "class_id", "class_size"), reference_clusters(rows)
    )
    assert sum(shingle_row_counts) <= sum(
        len(compute_shingle_weights(text)) for text in similar_pair
    )


def test_overlap_bound_equals_weight_shared_with_other_clusters(spark):
    rng = random.Random(0)
    labels = {0: 0, 1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 5, 7: 7}
    rows = [
        (node, label, label not in (2, 5), shingle, rng.choice([1.0, 1.0, 2.5]))
        for node, label in labels.items()
        for shingle in rng.sample(range(60), 20)
    ]
    rows += [(8, 8, True, rows[0][3], 1.0), (9, 9, True, 60, 1.0)]
    clusters_by_shingle = defaultdict(set)
    total_weights = Counter()
    shared_weights = Counter()
    for _, label, _, shingle, _ in rows:
        clusters_by_shingle[shingle].add(label)
    for node, _, _, shingle, weight in rows:
        total_weights[node] += weight
        shared_weights[node] += weight * (len(clusters_by_shingle[shingle]) > 1)
    schema = "node long, label long, is_alone boolean, shingle long, weight double"
    result_df = near_dedup._compute_overlap_bounds(create_df(spark, rows, schema))
    assert_rows_equal(
        result_df,
        [(node, total_weights[node], shared_weights[node]) for node in total_weights],
    )


def test_clustering_query_matches_all_pairs_reference(spark):
    input_dir = data_dir("sf0.01")
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(input_dir, "documents")
    ]
    result_rows = queries.near_duplicate_clusters(spark, input_dir).collect()
    assert_rows_equal([row[:3] for row in result_rows], reference_clusters(rows))
    assert all(row.kept == (row.doc_id == row.class_id) for row in result_rows)
    texts_by_cluster = defaultdict(set)
    for row in result_rows:
        texts_by_cluster[row.class_id].add(dict(rows)[row.doc_id])
    assert max(map(len, texts_by_cluster.values())) > 1


def test_connected_components_merge_across_partitions(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(100)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_df(spark, edges, "a long, b long"), part_links=30
    )
    assert_rows_equal(
        result_df, [(node, min(members)) for node, members in components.items()]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_docs_df(spark, [])).isEmpty()
