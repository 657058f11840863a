"""Batch nearest-neighbour search for a table of queries against a table of vectors.

This module selects the cells each query probes, and ``cell_scan`` computes the distances. A clustered search probes
the nearest cells. A small exact search uses a single cell. A large exact search also clusters the vectors, then uses
the triangle inequality to prune both whole cells and individual vectors within the remaining cells.

Query sets too large to broadcast are handled by ``block_scan``, which writes the vectors once. Both sides are shuffled
into tiles only when tasks can't access the shared scratch directory.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_except, col, lit

from clipwise.operators import cell_scan, clustering
from clipwise.operators.block_scan import StoredCells
from clipwise.operators.ranking import top_k
from clipwise.operators.regions import HierarchicalCentroids
from clipwise.session import run_in_parallel
from clipwise.settings import NUM_PROBED_CELLS
from clipwise.sources.profiles import propagate_row_bound
from clipwise.sources.scratch import materialize
from clipwise.sources.task_files import TaskScratchDir

# Clustering speeds up an exact search once both the query and vector counts reach this size. Results are unaffected.
PRUNING_FROM_ROWS = 100_000

# A first pass over this many of the nearest cells gives an upper bound on the distance to the true k-th neighbour.
_INITIAL_PROBE_CELLS = 3


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """A search index over ``rows``, which have a unique ``id_column`` and a ``vector`` of ``dim`` values.

    Without ``centres``, searches are exact. With them, rows also have a ``cell_no``, and a query probes only
    the ``n_probe`` cells with the nearest centroids, plus any within ``probe_margin`` of the nearest.
    Cells written by a large exact search are cached and reused by later searches on the same instance.
    """

    rows: DataFrame
    id_column: str
    dim: int
    centres: np.ndarray | HierarchicalCentroids | None = None
    n_probe: int = NUM_PROBED_CELLS
    probe_margin: float = 0.0
    _stored: dict = field(default_factory=dict, init=False, repr=False)

    def exact(self) -> VectorIndex:
        return replace(self, centres=None)

    def as_queries(self) -> DataFrame:
        return self.rows.select(col(self.id_column).alias("query_id"), "vector")

    def cell_sizes(self) -> list[int]:
        """Return the number of vectors in each cell of a clustered index."""
        return cell_scan.value_counts(self.rows, "cell_no", len(self.centres))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` nearest vectors for each (query_id, vector), as (query_id, item_id, rank_no, distance).

        Both sides are normalised to unit length. ``distance`` is squared Euclidean, rounded to 9 decimals, and
        ties are broken by the lower ID.
        """
        hits = self._hits(queries, k)
        # Ranks computed within a task are final, unless duplicate query IDs require merging their results.
        if (
            "rank_no" in hits.columns
            and queries.groupBy("query_id").count().filter("count > 1").isEmpty()
        ):
            return hits
        return _select_top_hits(hits, k)

    def neighbors(self, k: int, of: DataFrame | None = None) -> DataFrame:
        """Like ``search``, but query with the indexed vectors (or those with IDs in ``of``), excluding self-matches."""
        query_index = (
            self
            if of is None
            else replace(self, rows=self.rows.join(of, self.id_column, "left_semi"))
        )
        queries = propagate_row_bound(
            query_index.as_queries(), self.rows if of is None else of
        )
        return _select_top_hits(
            self._hits(queries, k + 1).filter("query_id != item_id"), k
        )

    def _hits(self, queries: DataFrame, k: int) -> DataFrame:
        """Return candidate hits that include each query's ``k`` nearest vectors."""
        is_exact = self.centres is None
        centres, cell = (
            (np.zeros((1, self.dim)), lit(0))
            if is_exact
            else (self.centres, col("cell_no"))
        )
        items = self.rows.select(
            col(self.id_column).alias("item_id"), "vector", cell.alias("cell_no")
        )
        queries = propagate_row_bound(queries.select("query_id", "vector"), queries)
        if isinstance(centres, HierarchicalCentroids):
            probes = centres.with_probed_cells(queries, self.n_probe, self.probe_margin)
        elif cell_scan.can_broadcast(queries, self.dim):
            return cell_scan.scan_with_broadcast(
                queries, items, centres, self.n_probe, self.probe_margin, k
            )
        elif is_exact:
            return search_exact(queries, items, self.dim, k, kept=self._stored)
        else:
            probes = queries.withColumn(
                "cells",
                clustering.probe_cells_column(centres, self.n_probe, self.probe_margin),
            )
        items, cell_sizes = _prune_duplicate_vectors(items, len(centres), self.dim, k)
        if not (scratch_dir := TaskScratchDir.new(items.sparkSession, "cells")):
            return cell_scan.scan_in_tiles(
                materialize(probes), items, cell_sizes, self.dim, k
            )
        if isinstance(centres, HierarchicalCentroids):
            queries, centres = materialize(probes), None
        stored_cells = StoredCells.write(
            items, cell_sizes, self.dim, scratch_dir, centres
        )
        return stored_cells.search(
            queries, queries.count(), k, self.n_probe, self.probe_margin
        )


def search_exact(
    queries: DataFrame,
    items: DataFrame,
    dim: int,
    k: int,
    compared: Accumulator | None = None,
    kept: dict | None = None,
) -> DataFrame:
    """Return candidate hits that include the true ``k`` nearest neighbours, for any number of queries.

    ``compared`` counts distance computations. ``kept`` is a cache: searches over the same ``items`` that share it
    write the items only once.
    """
    n_queries, n_items = run_in_parallel(items.sparkSession, queries.count, items.count)
    use_pruning = min(n_queries, n_items) >= PRUNING_FROM_ROWS
    n_cells = (
        min(
            clustering.get_bulk_cell_count(n_items), clustering.MAX_CENTRE_VALUES // dim
        )
        if use_pruning
        else 1
    )
    kept = {} if kept is None else kept
    if (n_cells, k) not in kept:
        kept[n_cells, k] = _in_cells(items, n_items, dim, n_cells, k)
    if stored_cells := kept[n_cells, k]:
        return stored_cells.search(
            queries, n_queries, k, _INITIAL_PROBE_CELLS, exact=True, compared=compared
        )
    if not use_pruning:
        single_cell_probes = queries.withColumn("cells", array(lit(0)))
        return cell_scan.scan_in_tiles(
            single_cell_probes, items, [n_items], dim, k, compared
        )

    centres = clustering.train_centres(items, dim, n_cells)
    assigned = materialize(
        clustering.with_unit_vectors(items.drop("cell_no"), dim, centres)
    )
    radii = clustering.compute_cell_radii(assigned, centres)
    items, sizes = _prune_duplicate_vectors(assigned.drop("distance"), n_cells, dim, k)

    first_probes = materialize(
        queries.withColumn(
            "cells", clustering.probe_cells_column(centres, _INITIAL_PROBE_CELLS)
        )
    )
    first_hits = materialize(
        _select_top_hits(
            cell_scan.scan_in_tiles(first_probes, items, sizes, dim, k, compared), k
        )
    )
    bounds = first_hits.filter(col("rank_no") == k).withColumnRenamed(
        "distance", "reach"
    )
    extra_cells = array_except(
        clustering.cells_within_distance("reach", centres, radii), "cells"
    ).alias("cells")
    probes = materialize(
        first_probes.join(bounds, "query_id", "left").select(
            "query_id", "vector", "reach", extra_cells
        )
    )
    return first_hits.drop("rank_no").union(
        cell_scan.scan_in_tiles(probes, items, sizes, dim, k, compared)
    )


def _in_cells(
    items: DataFrame, n_items: int, dim: int, n_cells: int, k: int
) -> StoredCells | None:
    """Cluster and write ``items`` for an exact search. Return None if tasks can't access the scratch directory."""
    if not (scratch_dir := TaskScratchDir.new(items.sparkSession, "cells")):
        return None
    if n_cells == 1:
        return StoredCells.write(items, [n_items], dim, scratch_dir, np.zeros((1, dim)))
    centres = clustering.train_centres(items, dim, n_cells)
    assigned = items.withColumn("cell_no", clustering.probe_cells_column(centres, 1)[0])
    return StoredCells.write(
        *_prune_duplicate_vectors(assigned, n_cells, dim, k), dim, scratch_dir, centres
    )


def _select_top_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_k(hits, ["query_id"], ["distance", "item_id"], k).select(
        "query_id", "item_id", "rank_no", "distance"
    )


def _prune_duplicate_vectors(
    items: DataFrame, n_cells: int, dim: int, k: int
) -> tuple[DataFrame, list[int]]:
    """Keep at most ``k`` duplicates of each vector in oversized cells, and return the remaining items and cell sizes.

    Clustering can't separate duplicates, but ties are broken by the lower ID, so only the first ``k`` can be hits.
    """
    cell_sizes = cell_scan.value_counts(items, "cell_no", n_cells)
    max_cell_size = max(8 * sum(cell_sizes) / n_cells, cell_scan.rows_per_tile(dim) / 8)
    oversized_cells = [
        cell for cell, size in enumerate(cell_sizes) if size > max_cell_size
    ]
    if not oversized_cells:
        return items, cell_sizes
    is_oversized = col("cell_no").isin(oversized_cells)
    pruned_df = materialize(
        top_k(items.filter(is_oversized), ["vector"], ["item_id"], k).drop("rank_no")
    )
    items = items.filter(~is_oversized).unionByName(pruned_df)
    return items, cell_scan.value_counts(items, "cell_no", n_cells)
