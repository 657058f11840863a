"""Build vector indexes and measure the recall of clustered (IVF) indexes."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from clipwise.functions.arrays import array_literal, has_size
from clipwise.operators.clustering import (
    VECTORS_PER_CELL,
    get_bulk_cell_count,
    probe_cells_column,
    train_centres,
    with_unit_vectors,
)
from clipwise.operators.joins import join_lookup_tables
from clipwise.operators.regions import HierarchicalCentroids
from clipwise.operators.search import VectorIndex
from clipwise.settings import PROBE_MARGIN, IndexSettings
from clipwise.sources.scratch import materialize

MAX_SERVING_CELLS = 1024

# An index with more cells than this uses two-level hierarchical centroids.
MAX_FLAT_CELLS = 4096


def select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, dim: int
) -> DataFrame:
    """Return (id, vector) for rows whose vector has length ``dim``."""
    return rows.filter(has_size(vector_column, dim)).select(
        id_column, col(vector_column).alias("vector")
    )


def select_invalid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, dim: int
) -> DataFrame:
    """Return (id, vector_size, reason) for rows whose vector is null or does not have length ``dim``."""
    reason = (
        when(isnull(vector_column), "missing").otherwise("wrong_length").alias("reason")
    )
    size = array_size(vector_column).alias("vector_size")
    return rows.filter(~has_size(vector_column, dim)).select(id_column, size, reason)


def extract_request_queries(requests: DataFrame, dim: int) -> DataFrame:
    return select_valid_vectors(requests, "request_id", "query_embedding", dim).toDF(
        "query_id", "vector"
    )


def serving_cells(n_vectors: int) -> int:
    """Return the number of cells for a serving index: one per 48 vectors, capped at 1024."""
    return min(max(math.ceil(n_vectors / VECTORS_PER_CELL), 1), MAX_SERVING_CELLS)


def build_index(
    rows: DataFrame, id_column: str, dim: int, settings: IndexSettings
) -> VectorIndex:
    """Index rows by their ``vector``, keeping their other columns as metadata.

    A clustered index scans ``rows`` twice, so they should come from a materialized table.
    """
    centres = None
    if settings.kind == "clustered":
        centres = (
            _fit_centroids(rows, dim, settings.n_cells)
            if settings.n_cells
            else train_centres(rows, dim, serving_cells)
        )
    return VectorIndex(
        prepare_index_rows(rows, id_column, dim, centres),
        id_column,
        dim,
        centres,
        settings.n_probe,
    )


def build_bulk_index(
    rows: DataFrame, id_column: str, dim: int, probe_margin: float = PROBE_MARGIN
) -> VectorIndex:
    """Build a clustered index for batch search. The cell count scales with ``rows``; the probe count is per query."""
    centres = _fit_centroids(rows, dim, get_bulk_cell_count(rows.count()))
    index_rows = materialize(prepare_index_rows(rows, id_column, dim, centres))
    return VectorIndex(index_rows, id_column, dim, centres, probe_margin=probe_margin)


def prepare_index_rows(
    rows: DataFrame,
    id_column: str,
    dim: int,
    centres: np.ndarray | HierarchicalCentroids | None,
) -> DataFrame:
    """Normalise vectors to unit length and, if ``centres`` is given, assign each row to a cell."""
    return (
        centres.assign(rows, id_column)
        if isinstance(centres, HierarchicalCentroids)
        else with_unit_vectors(rows, dim, centres)
    )


def compute_recall_by_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: Sequence[int],
    source: DataFrame | None = None,
) -> DataFrame:
    """Compute mean recall@k and the fraction of the index scanned for each probe count in ``n_probes``.

    One exact search provides the ground truth for all probe counts: a true neighbour is found once its cell is probed.
    If given, that search reads ``source``, the data the index was built from. The index is then evaluated only once,
    and only its cell assignments are materialized.
    """
    if not isinstance(index.centres, np.ndarray):
        raise ValueError("expected a clustered index with one level of centres")
    exact_index = replace(index.exact(), rows=index.rows if source is None else source)
    cell_index = replace(
        index, rows=materialize(index.rows.select(index.id_column, "cell_no"))
    )
    cell_sizes = cell_index.cell_sizes()
    n_cells = len(cell_sizes)
    n_vectors = sum(cell_sizes)
    size_by_cell = array_literal(cell_sizes, "long")

    def build_metrics(n_probe: int) -> Column:
        n_found = array_size(F.filter("depths", lambda depth: depth <= n_probe))
        n_scanned = aggregate(
            F.slice("cells", 1, n_probe),
            lit(0).cast("long"),
            lambda acc, cell: acc + size_by_cell[cell],
        )
        return struct(
            lit(n_probe).alias("n_probe"),
            count("*").alias("n_queries"),
            lit(n_cells if n_vectors else 0).alias("n_cells"),
            try_divide(F.sum(n_found), F.sum(array_size("depths"))).alias("recall"),
            try_divide(avg(n_scanned), lit(n_vectors)).alias("scanned_share"),
        )

    depths = _compute_probe_depths(cell_index, queries, exact_index.search(queries, k))
    metrics_df = depths.agg(array(*map(build_metrics, n_probes)).alias("settings"))
    return metrics_df.select(inline("settings"))


def _fit_centroids(
    rows: DataFrame, dim: int, n_cells: int
) -> np.ndarray | HierarchicalCentroids:
    return (
        train_centres if n_cells <= MAX_FLAT_CELLS else HierarchicalCentroids.train
    )(rows, dim, n_cells)


def _compute_probe_depths(
    index: VectorIndex, queries: DataFrame, true_neighbours: DataFrame
) -> DataFrame:
    """Return each query's ``cells`` in probe order, and ``depths``: the probes needed to reach each true neighbour."""
    item_cells = index.rows.select(col(index.id_column).alias("item_id"), "cell_no")
    ground_truth = join_lookup_tables(
        materialize(true_neighbours.select("query_id", "item_id")),
        {"item_id": item_cells},
        "query_id",
        how="inner",
    )
    true_cells = ground_truth.groupBy("query_id").agg(
        collect_list("cell_no").alias("true_cells")
    )
    probe_order = queries.select(
        "query_id", probe_cells_column(index.centres, len(index.centres)).alias("cells")
    )
    depths = expr("transform(true_cells, cell -> array_position(cells, cell))")
    return probe_order.join(true_cells, "query_id", "left").select(
        "query_id", "cells", depths.alias("depths")
    )
