"""Distributed connected components that never require a whole component or adjacency list to fit in one task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnull, when

from clipwise.operators.joins import KEY_BYTES, join_lookup_tables
from clipwise.sources.scratch import materialize

LINKS_SCHEMA = "node long, parent long"

# Number of Arrow batches of edges that a task contracts at once.
_BATCHES_PER_CONTRACTION = 50


def with_component_ids(
    df: DataFrame, node_column: str, id_column: str, edges: DataFrame
) -> DataFrame:
    """Add ``component_id``, the minimum ``id_column`` among rows whose ``node_column`` is in the same component.

    ``edges`` has two columns, one per endpoint. ``component_id`` is null if every id in the component is null.
    """
    roots = materialize(find_component_roots(edges).toDF(node_column, "_root"))
    with_roots = join_lookup_tables(
        df, {node_column: roots}, id_column, row_bytes={node_column: KEY_BYTES}
    )
    with_roots = with_roots.withColumn("_root", coalesce("_root", node_column))
    components = with_roots.groupBy("_root").agg(
        F.min(id_column).alias("_smallest"), count("*").alias("_size")
    )
    min_ids = materialize(components.filter("_size > 1").drop("_size"))
    with_min_ids = join_lookup_tables(
        with_roots, {"_root": min_ids}, id_column, row_bytes={"_root": KEY_BYTES}
    )
    return with_min_ids.select(
        *df.columns, coalesce("_smallest", id_column).alias("component_id")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest node) as ``parent``.

    Edges always point to the smaller node. Each iteration redirects a node's minimum edge to its grandparent and moves
    its other edges to its parent (Liu and Tarjan, 2019), halving path lengths until every component is a star.
    """
    links = _contract_edges(edges)
    while not (unconverged := materialize(_find_unconverged_nodes(links))).isEmpty():
        lookups = {
            "node": unconverged.toDF("node", "own"),
            "parent": unconverged.toDF("parent", "above"),
        }
        joined = join_lookup_tables(
            links,
            lookups,
            ("node", "parent"),
            row_bytes=dict.fromkeys(lookups, KEY_BYTES),
        )
        source = when(col("own") != col("parent"), col("own")).otherwise(col("node"))
        links = _contract_edges(joined.select(source, coalesce("above", "parent")))
    return links.distinct()


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
            endpoints = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            yield pa.record_batch(
                list(to_star_edges(*endpoints)), names=["node", "parent"]
            )

    directed = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    return materialize(directed.distinct().mapInArrow(contract_partition, LINKS_SCHEMA))


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and children, each with its smallest parent."""
    endpoints = links.unionByName(
        links.select(col("parent").alias("node")), allowMissingColumns=True
    )
    node_stats = endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"),
        F.max("parent").alias("highest"),
        bool_or(isnull("parent")).alias("inner"),
    )
    return node_stats.filter(
        "lowest < highest OR (inner AND lowest IS NOT NULL)"
    ).select("node", "lowest")
