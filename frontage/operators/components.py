"""Connected components for graphs of any size, with a bounded number of edges in memory per task."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frontage.operators.joins import Lookup, join_lookup
from frontage.runtime import ROWS_PER_TASK, materialize, materialize_with, ship_library


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``. Edges have bigint endpoints ``a`` and ``b``.

    The graph is contracted until it fits in one task by merging each node into its minimum-hash neighbour. Each pass
    removes a constant fraction of the nodes regardless of path length, and a high-degree node only costs a min aggregate.
    """
    edges, metrics = materialize_with(edges.select("a", "b"), edges=F.count("*"))
    if metrics["edges"] <= ROWS_PER_TASK.of(edges.sparkSession):
        return materialize(_compute_local_components(edges.coalesce(1)))

    neighbours = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
    )
    priority = F.xxhash64("neighbour", F.lit(metrics["edges"]))
    parents = Lookup.of(
        neighbours.groupBy("node").agg(F.min_by("neighbour", priority).alias("parent"))
    )
    for endpoint, other_endpoint in ("ab", "ba"):
        relabelled = join_lookup(
            edges.withColumnRenamed(endpoint, "node"), parents, ["node"], other_endpoint
        )
        edges = relabelled.select(other_endpoint, F.col("parent").alias(endpoint))
    contracted = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )

    node_roots = join_lookup(
        parents.rows,
        connected_components(contracted).toDF("parent", "root"),
        ["parent"],
        "node",
    )
    node_roots = materialize(
        node_roots.selectExpr("node", "coalesce(root, parent) AS root")
    )
    component_ids = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    return join_lookup(node_roots, component_ids, ["root"], "node").drop("root")


def regional_components(edges: DataFrame) -> DataFrame:
    """Compute :func:`connected_components` in a single pass over the edges of a graph with spatial locality.

    Each edge has a ``region``: an array of grid coordinates that is equal or close for adjacent edges. Each task
    computes components for its own regions. Nodes shared between tasks link those results in a much smaller graph.
    """
    # Unlike repartitioning, rebalancing splits a region that has too many edges for one task.
    local_labels = _compute_local_components(
        edges.select("a", "b", "region")
        .hint("rebalance", "region")
        .sortWithinPartitions("region")
    )
    local_labels = local_labels.withColumn(
        "lowest", F.min("component").over(Window.partitionBy("node"))
    )
    local_labels, metrics = materialize_with(
        local_labels, seams=F.expr("count_if(component != lowest)")
    )

    labels = local_labels.selectExpr("node", "lowest AS component").distinct()
    if metrics["seams"] == 0:
        return labels
    boundary_edges = (
        local_labels.filter("component != lowest")
        .selectExpr("component AS a", "lowest AS b")
        .distinct()
    )
    relabelled = join_lookup(
        labels,
        connected_components(boundary_edges).toDF("component", "merged"),
        ["component"],
        "node",
    )
    return relabelled.selectExpr("node", "coalesce(merged, component) AS component")


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's component, given edges between ``src`` and ``dst``."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def _compute_local_components(edges: DataFrame) -> DataFrame:
    """Compute components independently for each chunk of edges within a partition."""
    ship_library(edges.sparkSession)
    label_partition = partial(
        _iter_chunk_components, ROWS_PER_TASK.of(edges.sparkSession)
    )
    return edges.select("a", "b").mapInArrow(
        label_partition, "node long, component long"
    )


def _iter_chunk_components(
    load_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) > load_size:
            yield _compute_chunk_components(chunk)
            chunk = []
    if chunk:
        yield _compute_chunk_components(chunk)


def _compute_chunk_components(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(chunk)
    nodes, endpoint_idx = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    return pa.record_batch(
        {
            "node": nodes,
            "component": nodes[
                label_components(*endpoint_idx.reshape(2, -1), len(nodes))
            ],
        }
    )
