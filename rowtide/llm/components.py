"""Connected components of a document graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod

from rowtide.llm.workers import Batches, Columns, map_batches
from rowtide.operators.graphs import find_connected_components
from rowtide.operators.skew import lookup_join
from rowtide.session import materialize

EDGES_PER_PARTITION = 1_000_000


def connected_components(
    edges_df: DataFrame, part_links: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return each ``node`` of the ``a``-``b`` edges, with its component's minimum as ``label``.

    Edges are contracted locally in partitions of bounded size. Only nodes that get different
    labels in different partitions need to be reconciled by iterative joins.
    """
    edges_df = materialize(edges_df.select("a", "b"))
    num_partitions = edges_df.count() // part_links + 1
    partitioned_df = edges_df.repartitionById(
        num_partitions, pmod(F.hash("b"), lit(num_partitions))
    )
    local_labels_df = materialize(
        map_batches(partitioned_df, _contract_edges, "node long, label long")
    )
    if num_partitions == 1:
        return local_labels_df
    # A node has at most one row per partition.
    min_labels_df = materialize(
        local_labels_df.groupBy("node").agg(F.min("label").alias("label"))
    )
    label_edges_df = (
        local_labels_df.toDF("node", "a")
        .join(min_labels_df.toDF("node", "b"), "node")
        .drop("node")
    )
    resolved_df = lookup_join(
        min_labels_df,
        find_connected_components(label_edges_df).toDF("label", "root"),
        "label",
    )
    return materialize(
        resolved_df.select("node", coalesce("root", "label").alias("label"))
    )


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    edges = pa.Table.from_batches(buffered_batches)
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield {"node": nodes, "label": nodes[parent]}
