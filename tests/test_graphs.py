"""Tests for chain resolution and connected components against pure Python reference results."""

from random import Random

import pytest

from rowtide.operators import graphs
from tests.support import assert_rows_equal, create_df

EDGES_SCHEMA = "node bigint, next bigint, outcome string"


def test_long_chains_resolve_to_terminal_node(spark):
    chain_edges = [(node, node + 1, f"at {node}") for node in range(300)]
    extra_edges = [
        (-1, 299, "joins late"),
        (-2, None, "alone"),
        (-3, -4, "first"),
        (-4, None, None),
    ]
    result_df = graphs.resolve_chains(
        create_df(spark, chain_edges + extra_edges, EDGES_SCHEMA)
    )
    expected_extra = [(-1, "at 299", 2), (-2, "alone", 1), (-3, None, 2), (-4, None, 1)]
    assert_rows_equal(
        result_df,
        [(node, "at 299", 300 - node) for node in range(300)] + expected_extra,
    )


def test_converging_chains_resolve_to_terminal_node(spark, hot_splitting):
    rng, edges, expected = Random(0), [], {}
    for node in range(200):
        target = rng.choice([None, 0, node - 7, *[node - 1] * 20]) if node else None
        outcome, hops = expected.get(target, (f"at {node}", 0))
        edges.append((node, target, f"at {node}"))
        expected[node] = outcome, hops + 1
    result_df = graphs.resolve_chains(create_df(spark, edges, EDGES_SCHEMA))
    assert_rows_equal(
        result_df, [(node, *resolution) for node, resolution in expected.items()]
    )


def test_resolve_chains_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        graphs.resolve_chains(
            create_df(spark, [(1, 2, "a"), (2, 1, "b")], EDGES_SCHEMA)
        )


def test_connected_components_match_set_union_reference(spark, hot_splitting):
    rng = Random(0)
    path = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(path, path[1:]),
        (700, 700),
        *((900, leaf) for leaf in range(800, 860)),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(45)] * 2

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        graphs.find_connected_components(create_df(spark, edges, "a bigint, b bigint")),
        expected,
    )
