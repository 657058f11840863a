"""Top-k search of query vectors against the vectors in the cells they probe.

Distances are computed with matrix products inside tasks, and each task returns only its top ``k`` hits per query, so
query-item pairs are never materialized as rows. Items are (item_id, vector, cell_no). Hits are (query_id, item_id,
distance), and include each query's ``k`` nearest items in its probed cells.

A query may have a ``reach`` column, the maximum squared distance of its hits. Items are then pruned by their angle to
the cell's centroid, which gives a per-item lower bound on the distance to the query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    sequence,
    transform,
    when,
)

from clipwise.functions.arrays import array_literal
from clipwise.functions.matrices import (
    DISTANCE_SCALE,
    quantized_squared_distances,
    from_bytes,
    row_batches,
    squared_norms,
    to_bytes,
    to_matrix,
    normalize_rows,
)
from clipwise.operators.clustering import compute_search_angles, select_probe_cells
from clipwise.operators.tiles import (
    TILE_COLUMN,
    apply_to_tiles,
    pack_vector,
    hash_to_tile,
)
from clipwise.session import task_slots
from clipwise.sources.profiles import has_at_most_rows

# Number of vector values on each side of a tile (64 MB).
TILE_VALUES = 1 << 23

# Maximum number of queries to broadcast. They must also fit on one side of a tile.
BROADCAST_QUERIES = 4096

# A distance and a row index are packed into one float; more rows than this would exceed its 53 bits of precision.
_MAX_TILE_ROWS = 1 << 20
_MIN_BLOCK_ROWS = 1024

# Queries are batched into one matrix product only if their scan depths in a cell differ by less than this factor.
_SIMILAR_LOAD_RATIO = 1.25


def rows_per_tile(dim: int) -> int:
    return min(max(TILE_VALUES // dim, 1), _MAX_TILE_ROWS)


def can_broadcast(queries: DataFrame, dim: int) -> bool:
    return has_at_most_rows(queries, min(BROADCAST_QUERIES, rows_per_tile(dim)))


def value_counts(rows: DataFrame, column: str, n_values: int) -> list[int]:
    """Count the rows for each value of ``column`` from 0 to ``n_values`` - 1."""
    counts = dict(rows.groupBy(column).count().collect())
    return [counts.get(value, 0) for value in range(n_values)]


def scan_with_broadcast(
    queries: DataFrame,
    items: DataFrame,
    centres: np.ndarray,
    n_probe: int,
    margin: float,
    k: int,
) -> DataFrame:
    """Return hits for queries that pass ``can_broadcast``. Items are not shuffled, and only probed cells are read."""
    dim = centres.shape[1]
    collected_queries = queries.toArrow()
    points = normalize_rows(to_matrix(collected_queries["vector"], dim))
    cells = select_probe_cells(points, centres, n_probe, margin)
    query_table = pa.table(
        {
            "query_id": collected_queries["query_id"],
            "vector": to_bytes(points),
            "cells": cells,
        }
    )
    queries_bc = items.sparkSession.sparkContext.broadcast(query_table)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Hits outside the task's running top k cannot reach the result, so later batches emit progressively fewer rows.
        top_distances = np.empty((len(queries_bc.value), 0))
        for batch in batches:
            for rows in row_batches(len(batch), 1, _MAX_TILE_ROWS):
                item_table = pa.table(batch[rows])
                distances, item_rows = _find_nearest_items(
                    queries_bc.value,
                    item_table,
                    normalize_rows(to_matrix(item_table["vector"], dim)),
                    k,
                )
                top_distances = np.sort(np.hstack([top_distances, distances]))[:, :k]
                distances[distances > top_distances[:, -1:]] = np.inf
                yield from _build_hits_table(
                    queries_bc.value, item_table, distances, item_rows
                ).to_batches()

    probed_cells_sql = ", ".join(map(str, np.unique(cells.flatten()))) or "NULL"
    return items.filter(f"cell_no IN ({probed_cells_sql})").mapInArrow(
        scan_partition, _hit_schema(queries, items)
    )


def scan_in_tiles(
    queries: DataFrame,
    items: DataFrame,
    cell_sizes: list[int],
    dim: int,
    k: int,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return hits for any number of (query_id, vector, cells) rows by grouping them with items in bounded-size tiles.

    Small cells share a tile, and a cell with many items or many queries is split across several. ``compared``
    counts distance computations.
    """
    tile_rows = rows_per_tile(dim)
    cell_to_pack, n_items = _bin_pack_cells(cell_sizes, tile_rows)
    pack_lookup = array_literal(cell_to_pack, "int")
    probed_packs = explode(
        array_distinct(transform("cells", lambda cell: pack_lookup[cell]))
    ).alias("pack")
    n_queries = value_counts(queries.select(probed_packs), "pack", len(n_items))
    grids = _TileGrids.covering(
        n_queries, n_items, tile_rows, task_slots(items.sparkSession)
    )

    def scan_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        return _build_hits_table(
            query_table,
            item_table,
            *_find_nearest_items(
                query_table,
                item_table,
                from_bytes(item_table["vector"], dim),
                k,
                compared,
            ),
        )

    queries, items = (
        df.withColumn("vector", pack_vector(dim, unit=True)) for df in (queries, items)
    )
    return apply_to_tiles(
        queries.select("*", probed_packs).withColumn(
            TILE_COLUMN, explode(grids.row(col("pack"), "query_id"))
        ),
        items.withColumn(
            TILE_COLUMN, explode(grids.column(pack_lookup[col("cell_no")], "item_id"))
        ),
        max(grids.first_tiles[-1], 1),
        scan_tile,
        _hit_schema(queries, items),
    )


@dataclass(frozen=True)
class _TileGrids:
    """One grid of tiles per pack of cells, with a row per query block and a column per item shard."""

    n_blocks: list[int]
    n_shards: list[int]

    @classmethod
    def covering(
        cls, n_queries: list[int], n_items: list[int], tile_rows: int, slots: int
    ) -> _TileGrids:
        """Build grids with at most ``tile_rows`` rows per tile side, shrinking query blocks to keep ``slots`` busy."""
        n_shards = [max(math.ceil(count / tile_rows), 1) for count in n_items]
        n_query_replicas = math.sumprod(n_queries, n_shards)
        block_rows = min(
            max(math.ceil(n_query_replicas / slots), _MIN_BLOCK_ROWS), tile_rows
        )
        return cls([math.ceil(count / block_rows) for count in n_queries], n_shards)

    @property
    def first_tiles(self) -> list[int]:
        """The index of each grid's first tile, followed by the total tile count."""
        return list(accumulate(map(mul, self.n_blocks, self.n_shards), initial=0))

    def row(self, pack: Column, id_column: str) -> Column:
        """Return the tiles that a query is replicated to."""
        first_tile, n_blocks, n_shards = self._of(pack)
        start = first_tile + hash_to_tile(n_blocks, id_column) * n_shards
        return sequence(start, start + n_shards - 1)

    def column(self, pack: Column, id_column: str) -> Column:
        """Return the tiles that an item is replicated to, or null if no query probes its pack."""
        first_tile, n_blocks, n_shards = self._of(pack)
        start = first_tile + hash_to_tile(n_shards, id_column)
        return when(
            n_blocks > 0, sequence(start, start + (n_blocks - 1) * n_shards, n_shards)
        )

    def _of(self, pack: Column) -> list[Column]:
        return [
            array_literal(values, "int")[pack]
            for values in (self.first_tiles, self.n_blocks, self.n_shards)
        ]


def _hit_schema(queries: DataFrame, items: DataFrame) -> str:
    return f"query_id {dict(queries.dtypes)['query_id']}, item_id {dict(items.dtypes)['item_id']}, distance double"


def _bin_pack_cells(
    cell_sizes: list[int], tile_rows: int
) -> tuple[list[int], list[int]]:
    """Bin-pack cells into packs, and return each cell's pack index and each pack's size.

    A pack is a run of consecutive cells that fit in one tile, or a single oversized cell.
    """
    cell_to_pack, pack_sizes = [], [0]
    for size in cell_sizes:
        if pack_sizes[-1] and pack_sizes[-1] + size > tile_rows:
            pack_sizes.append(0)
        cell_to_pack.append(len(pack_sizes) - 1)
        pack_sizes[-1] += size
    return cell_to_pack, pack_sizes


def _find_nearest_items(
    queries: pa.Table,
    items: pa.Table,
    item_vectors: np.ndarray,
    k: int,
    compared: Accumulator | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances and row indices of each query's ``k`` nearest ``items`` in the cells it probes.

    All vectors must already be normalized. Missing neighbours have an infinite distance.
    """
    query_vectors = from_bytes(queries["vector"], item_vectors.shape[1])
    probes = queries["cells"].combine_chunks()
    probed_cells = probes.flatten().to_numpy()
    probing_queries = probes.value_parent_indices().to_numpy()
    id_order = pc.sort_indices(items["item_id"]).to_numpy()
    item_cells = items["cell_no"].to_numpy()[id_order]
    search_angles = (
        compute_search_angles(query_vectors, queries["reach"])
        if "reach" in queries.column_names
        else None
    )

    # The sort key is distance * base + rank by id, so the smallest keys are the nearest items, with ties broken by id.
    base = max(len(items), 1)
    k = min(k, base)
    top_keys = np.full((len(queries), k), np.inf)
    for cell in np.unique(item_cells):
        members = np.flatnonzero(item_cells == cell)
        query_indices = probing_queries[probed_cells == cell]
        vectors, groups = item_vectors[id_order[members]], [
            (query_indices, len(members))
        ]
        if search_angles is not None:
            order, depths = sort_by_centroid_angle(
                vectors, query_vectors[query_indices], search_angles[query_indices]
            )
            members, vectors, groups = (
                members[order],
                vectors[order],
                group_queries_by_scan_depth(query_indices, depths),
            )
        item_sq_norms = squared_norms(vectors)
        for rows, depth in (
            (group[chunk], depth)
            for group, depth in groups
            for chunk in row_batches(len(group), depth + k)
        ):
            keys = quantized_squared_distances(
                query_vectors[rows], vectors[:depth], item_sq_norms[:depth]
            )
            keys *= base
            keys += members[:depth]
            keys.partition(min(k, depth) - 1)
            top_keys[rows] = np.partition(
                np.hstack([top_keys[rows], keys[:, :k]]), k - 1
            )[:, :k]
            if compared is not None:
                compared.add(keys.size)

    if search_angles is not None:
        cutoffs = (
            np.rint(queries["reach"].fill_null(np.inf).to_numpy() * DISTANCE_SCALE) + 1
        )
        top_keys[top_keys >= cutoffs[:, None] * base] = np.inf
    is_hit = np.isfinite(top_keys)
    distances, id_ranks = np.divmod(
        np.where(is_hit, top_keys, 0).astype(np.int64), base
    )
    item_rows = np.zeros(top_keys.shape, id_order.dtype)
    item_rows[is_hit] = id_order[id_ranks[is_hit]]
    return np.where(is_hit, distances / DISTANCE_SCALE, np.inf), item_rows


def sort_by_centroid_angle(
    vectors: np.ndarray, queries: np.ndarray, search_angles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort a cell's vectors by descending angle to their centroid, and each query's scan depth.

    The scan depth is the number of leading vectors that may be within the query's search angle. By the triangle
    inequality, the angle between a query and a vector is at least the query's angle to the centroid minus the
    vector's. Zero vectors have no such bound and are never pruned.
    """
    centroid = normalize_rows(vectors.sum(axis=0)[None])[0]
    angles = np.where(
        vectors.any(axis=1), np.arccos((vectors @ centroid).clip(-1, 1)), np.inf
    )
    order = np.argsort(-angles, kind="stable")
    return order, np.searchsorted(
        -angles[order],
        search_angles - np.arccos((queries @ centroid).clip(-1, 1)),
        "right",
    )


def group_queries_by_scan_depth(
    query_indices: np.ndarray, depths: np.ndarray
) -> list[tuple[np.ndarray, int]]:
    """Bucket queries by similar scan depth, dropping zero depths, and return (query indices, max depth) per bucket."""
    query_indices, depths = query_indices[depths > 0], depths[depths > 0]
    buckets = np.log(depths) // math.log(_SIMILAR_LOAD_RATIO)
    return [
        (query_indices[buckets == bucket], depths[buckets == bucket].max())
        for bucket in np.unique(buckets)
    ]


def _build_hits_table(
    queries: pa.Table, items: pa.Table, distances: np.ndarray, item_rows: np.ndarray
) -> pa.Table:
    is_hit = np.isfinite(distances)
    return pa.table(
        {
            "query_id": queries["query_id"].take(np.nonzero(is_hit)[0]),
            "item_id": items["item_id"].take(item_rows[is_hit]),
            "distance": distances[is_hit],
        }
    )
