"""Distributed connected components, with no limit on graph size, component size or node degree."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.llm.tasks import Batches, map_batches
from dealwright.operators.joins import lookup_join
from dealwright.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"
LINKS_IN_MEMORY = 1 << 20


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node in the undirected `edges` (node, parent) to its component's minimum node, `root`, omitting roots.

    Each task first contracts its partition's edges. Each iteration then redirects edges toward smaller node IDs using
    the connect and shortcut steps of Liu and Tarjan (SOSA 2019). The edge count never grows, and the number of
    iterations is logarithmic in component size. An iteration is a partial aggregation and two splittable joins, so
    no single task receives all edges of a high-degree node. Each iteration is materialized to shared storage.
    """
    oriented_edges = edges.selectExpr(
        "greatest(node, parent) AS node", "least(node, parent) AS parent"
    )
    forest = materialize(
        map_batches(
            oriented_edges.hint("rebalance", "node"), contract, EDGE_SCHEMA
        ).distinct()
    )
    while True:
        forest = materialize(_compress_paths(forest))
        if forest.filter("moved").isEmpty():
            return forest.selectExpr("node", "parent AS root")


def contract(batches: Batches) -> Batches:
    """Contract edge batches into star graphs with the same connectivity, buffering a bounded number of edges."""
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= LINKS_IN_MEMORY:
            buffer = [_contract_to_stars(buffer)]
            if buffer[0].num_rows >= LINKS_IN_MEMORY // 2:
                yield buffer.pop()
            edge_count = sum(buffered_batch.num_rows for buffered_batch in buffer)
    if edge_count:
        yield _contract_to_stars(buffer)


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Redirect each node's minimum-parent edge to the grandparent, and connect its other parents to that minimum."""
    min_parents = forest.groupBy("node").agg(F.min("parent").alias("smallest"))
    grandparents = min_parents.selectExpr("node AS parent", "smallest AS grandparent")
    return (
        lookup_join(
            lookup_join(forest.select("node", "parent"), min_parents, "node"),
            grandparents,
            "parent",
        )
        .selectExpr(
            "if(parent = smallest, node, smallest) AS one",
            "coalesce(grandparent, parent) AS other",
            "parent != smallest OR grandparent IS NOT NULL AS moved",
        )
        .filter("one != other")
        .groupBy(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("parent"),
        )
        .agg(F.max("moved").alias("moved"))
    )


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[column].to_numpy() for column in ("node", "parent") for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "parent": nodes[root[is_leaf]]})
