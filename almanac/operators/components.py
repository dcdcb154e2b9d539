"""Connected components of a graph given as an edge list.

Large-star and small-star steps (Kiveris et al., 2014) reduce every component to a star around its minimum
node in O(log^2 n) iterations, regardless of its diameter, and never increase the edge count. Before each
iteration, every task also contracts the edges in its own partition, which resolves most small components
immediately. Partitions hold a bounded number of edges, so as the graph shrinks there are fewer of them and
each covers more of it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.operators.lookup import skew_safe_join
from almanac.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 2**19


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node of its component.

    ``edges`` has two non-null columns of the same type. Edges are undirected and may contain duplicates.
    """
    edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while True:
        edges = materialize(edges)
        # Rebalancing co-locates each root's edges but splits a skewed root across tasks.
        rebalanced = edges.hint("rebalance", "root").coalesce(
            edges.count() // links_per_task + 1
        )
        edges = materialize(
            rebalanced.mapInArrow(
                partial(_contract_partition, most=2 * links_per_task), edges.schema
            )
        )
        if _has_converged(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def with_component_groups(
    rows: DataFrame, node_column: str, edges: DataFrame
) -> DataFrame:
    """Add ``group_id``, the minimum node of each row's component, and ``group_size``, the group's row count."""
    roots = connected_components(edges).withColumnRenamed("node", node_column)
    grouped = (
        skew_safe_join(rows, roots, [node_column])
        .withColumn("group_id", F.coalesce("root", node_column))
        .drop("root")
    )
    return skew_safe_join(
        grouped,
        grouped.groupBy("group_id").agg(F.count("*").alias("group_size")),
        ["group_id"],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    return (
        skew_safe_join(edges, min_neighbours, ["root"])
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    new_edges = skew_safe_join(edges, min_neighbours, ["node"]).selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )
    return new_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: each node has at most one root, and no root is also a leaf."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node AS id, true AS is_leaf), struct(root AS id, false AS is_leaf)))"
    )
    node_stats = endpoints.groupBy("id").agg(
        F.bool_or("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return node_stats.where("is_leaf AND links > 1").isEmpty()


def _contract_partition(
    batches: Iterator[pa.RecordBatch], most: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, in chunks if there are more than about ``most`` of them."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= most:
            yield _contract_edges(buffer)
            buffer = []
    if buffer:
        yield _contract_edges(buffer)


def _contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Replace the edges in ``batches`` with one star per local connected component."""
    endpoints = pa.Table.from_batches(batches).columns
    nodes = pc.unique(
        pa.chunked_array([*endpoints[0].chunks, *endpoints[1].chunks])
    ).sort()
    left, right = (pc.index_in(endpoint, nodes).to_numpy() for endpoint in endpoints)

    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := root[root], root):
            root = compressed

    leaves = np.flatnonzero(root != node_indices)
    return pa.RecordBatch.from_arrays(
        [nodes.take(leaves), nodes.take(root[leaves])], ["node", "root"]
    )
