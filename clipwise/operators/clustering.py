"""k-means over unit vectors, used to partition a clustered index into cells.

Initial centroids are fitted on a bounded sample, so that few passes over the full dataset are needed to converge. Each
pass is one Spark job: tasks assign their vectors with a matrix product, and a shuffle aggregates the sums per cell.
MLlib's KMeans compares one pair at a time, which is far slower for a thousand high-dimensional centroids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, when, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, StructType

from clipwise.functions.arrays import is_nonzero
from clipwise.functions.matrices import (
    DISTANCE_SCALE,
    quantized_squared_distances,
    from_bytes,
    row_batches,
    squared_norms,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from clipwise.operators.tiles import pack_vector, vector_sum
from clipwise.session import cached, task_slots
from clipwise.settings import CLUSTERING_ITERATIONS, CLUSTERING_TOLERANCE

# Every task receives all centroids of one level, so they are capped at this many values (128 MB).
MAX_CENTRE_VALUES = 1 << 24

VECTORS_PER_CELL = 48

# Initial centroids are fitted on this many distinct vectors per cell, capped at this many values in total (32 MB).
SAMPLES_PER_CELL = 64
MAX_INITIAL_SAMPLE_VALUES = 1 << 23

# Fill value for padding centroids. They are too distant to be nearest to any unit vector, so their cells stay empty.
_MAX_SQUARED_DISTANCE = 4.0

# Normalization and assignment make several copies of vectors and distances, so cap the values per batch (4 MB).
_MAX_BATCH_VALUES = 1 << 19


def get_bulk_cell_count(n_vectors: int) -> int:
    """Return the cell count for searches by a whole table. It grows with ``n_vectors`` to avoid quadratic work."""
    return max(
        math.ceil(min(n_vectors / VECTORS_PER_CELL, 4 * math.sqrt(n_vectors))), 1
    )


def train_centres(
    vectors: DataFrame,
    dim: int,
    cells: int | Callable[[int], int],
    tolerance: float = CLUSTERING_TOLERANCE,
    max_iterations: int = CLUSTERING_ITERATIONS,
) -> np.ndarray:
    """Train centroids on all values of the ``vector`` column. Nearby centroids get nearby cell numbers.

    ``cells`` is the number of centroids, or a function that computes it from the number of vectors.
    """
    with cached(
        vectors.select(pack_vector(dim, unit=True, dtype=np.float32).alias("vector"))
    ) as points:
        n_cells = cells(points.count()) if callable(cells) else cells
        if n_cells * dim > MAX_CENTRE_VALUES:
            raise ValueError(
                f"at most {MAX_CENTRE_VALUES // dim} cells are possible with vectors of {dim} values"
            )
        sample = _sample_vectors(
            points,
            dim,
            max(
                min(n_cells * SAMPLES_PER_CELL, MAX_INITIAL_SAMPLE_VALUES // dim),
                n_cells,
            ),
        )
        centres = (fit_k_means(sample, n_cells) if len(sample) else sample).astype(
            np.float64
        )
        for _ in range(max_iterations if len(centres) else 0):
            centres, improvement = _compute_cell_means(points, centres)
            if improvement <= tolerance:
                break
    padding = np.full((n_cells - len(centres), dim), _MAX_SQUARED_DISTANCE)
    return np.vstack([_sort_centroids_by_locality(centres), padding])


def fit_k_means(points: np.ndarray, n_cells: int) -> np.ndarray:
    """Run Lloyd's algorithm, using the first ``n_cells`` points as the initial centroids."""
    centres, cells = points[:n_cells].copy(), None
    for _ in range(CLUSTERING_ITERATIONS):
        previous_cells, half_sq_norms = cells, squared_norms(centres) / 2
        batches = row_batches(len(points), len(centres))
        cells = np.concatenate(
            [
                (points[rows] @ centres.T - half_sq_norms).argmax(axis=1)
                for rows in batches
            ]
        )
        if np.array_equal(previous_cells, cells):
            break
        for cell in np.unique(cells):
            centres[cell] = points[cells == cell].mean(axis=0)
    return centres


def with_unit_vectors(
    rows: DataFrame, dim: int, centres: np.ndarray | None = None
) -> DataFrame:
    """Normalize ``vector``. If ``centres`` is given, add the nearest centroid's ``cell_no`` and squared ``distance``."""
    passthrough_schema = rows.drop("vector").schema
    schema = StructType(list(passthrough_schema)).add("vector", ArrayType(DoubleType()))
    if centres is not None:
        schema.add("cell_no", "integer").add("distance", "double")

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in row_batches(len(batch), dim, _MAX_BATCH_VALUES)
        ):
            points = normalize_rows(to_matrix(chunk["vector"], dim))
            columns = [
                *chunk.select(passthrough_schema.names).columns,
                to_vectors(points),
            ]
            if centres is not None:
                cells = find_nearest_cells(points, centres, 1)[:, 0]
                columns += [
                    cells,
                    np.minimum(squared_norms(points - centres[cells]), 4.0),
                ]
            yield pa.record_batch(columns, names=schema.names)

    return rows.mapInArrow(normalize_partition, schema)


def find_nearest_cells(
    points: np.ndarray, centres: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each point's ``count`` nearest centroids, nearest first. The lower index wins ties."""
    count = min(count, len(centres))
    centre_sq_norms = squared_norms(centres)
    cells = np.empty((len(points), count), dtype=np.int32)
    for rows in row_batches(len(points), len(centres), _MAX_BATCH_VALUES):
        distances = quantized_squared_distances(
            points[rows], centres, centre_sq_norms
        ).clip(max=5 * DISTANCE_SCALE)
        keys = distances * len(centres) + np.arange(len(centres))
        cells[rows] = np.sort(np.partition(keys, count - 1)[:, :count]) % len(centres)
    return cells


def select_probe_cells(
    points: np.ndarray, centres: np.ndarray, count: int, margin: float = 0.0
) -> pa.Array:
    """Return each point's ``count`` nearest cells, nearest first.

    With a ``margin``, also include every cell whose centroid is within ``1 + margin`` times the smallest squared
    distance, and order the result by cell number instead.
    """
    if not margin:
        return to_vectors(find_nearest_cells(points, centres, count))
    centre_sq_norms = squared_norms(centres)
    kth = min(count, len(centres)) - 1

    def is_probed(rows: slice) -> np.ndarray:
        distances = quantized_squared_distances(points[rows], centres, centre_sq_norms)
        return (
            distances
            <= np.maximum(
                np.partition(distances, kth)[:, kth],
                (1 + margin) * distances.min(axis=1),
            )[:, None]
        )

    return _build_cell_lists(len(points), len(centres), is_probed)


def probe_cells_column(centres: np.ndarray, count: int, margin: float = 0.0) -> Column:
    """Return a column that applies ``select_probe_cells`` to each row's ``vector``."""

    @arrow_udf("array<int>")
    def probe_cells_udf(vectors: pa.Array) -> pa.Array:
        dim = centres.shape[1]
        chunks = (
            vectors[rows]
            for rows in row_batches(max(len(vectors), 1), dim, _MAX_BATCH_VALUES)
        )
        normalized_chunks = (normalize_rows(to_matrix(chunk, dim)) for chunk in chunks)
        return pa.concat_arrays(
            [
                select_probe_cells(chunk, centres, count, margin)
                for chunk in normalized_chunks
            ]
        )

    return probe_cells_udf("vector")


def compute_cell_radii(assigned_df: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return the maximum angle between each centroid and the vectors that ``with_unit_vectors`` assigned to its cell.

    A zero vector has no direction, so its cell gets the maximum radius and is never pruned.
    """
    distance = when(is_nonzero("vector"), col("distance")).otherwise(float("inf"))
    max_by_cell = dict(assigned_df.groupBy("cell_no").agg(F.max(distance)).collect())
    distances = np.array([max_by_cell.get(cell, 0.0) for cell in range(len(centres))])
    sq_norms = squared_norms(centres)
    cosines = np.divide(
        1 + sq_norms - distances,
        2 * np.sqrt(sq_norms),
        -np.ones(len(centres)),
        where=sq_norms > 1e-6,
    )
    return np.arccos(cosines.clip(-1, 1))


def cells_within_distance(
    distance: str, centres: np.ndarray, radii: np.ndarray
) -> Column:
    """Return the cells that may contain a vector within the squared ``distance`` of each row's ``vector``.

    A null distance selects all cells.
    """
    directions = normalize_rows(centres)

    @arrow_udf("array<int>")
    def candidate_cells_udf(vectors: pa.Array, distances: pa.Array) -> pa.Array:
        points = normalize_rows(to_matrix(vectors, centres.shape[1]))
        search_angles = compute_search_angles(points, distances)

        def is_candidate(rows: slice) -> np.ndarray:
            return (
                np.arccos((points[rows] @ directions.T).clip(-1, 1))
                <= search_angles[rows, None] + radii
            )

        return _build_cell_lists(len(points), len(centres), is_candidate)

    return candidate_cells_udf("vector", distance)


def compute_search_angles(
    points: np.ndarray, distances: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Convert each unit point's squared distance to an angular search radius. Nulls and zero vectors map to pi."""
    # The epsilon allows for distance rounding, which could otherwise exclude a tie.
    angles = np.arccos(
        (1 - (distances.fill_null(4.0).to_numpy() + 1e-4) / 2).clip(-1, 1)
    )
    return np.where(points.any(axis=1), angles, np.pi)


def _build_cell_lists(
    n_points: int, n_cells: int, mask_fn: Callable[[slice], np.ndarray]
) -> pa.Array:
    """Build each point's list of the cells selected by ``mask_fn``, which is called on one batch of points at a time."""
    sizes, cells = [[0]], [np.empty(0, np.int32)]
    for mask in map(mask_fn, row_batches(n_points, n_cells, _MAX_BATCH_VALUES)):
        sizes.append(mask.sum(axis=1))
        cells.append(np.nonzero(mask)[1].astype(np.int32))
    return pa.ListArray.from_arrays(
        np.concatenate(sizes).cumsum().astype(np.int32), np.concatenate(cells)
    )


def _sample_vectors(vectors: DataFrame, dim: int, count: int) -> np.ndarray:
    """Sample up to ``count`` distinct packed vectors by hash, so that the result is independent of row order."""
    hashed_df = vectors.select("vector", xxhash64("vector").alias("hash"))
    max_hash = (
        hashed_df.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(count)
        .agg(F.max("hash"))
        .scalar()
    )
    sample_df = (
        hashed_df.filter(col("hash") <= max_hash)
        .dropDuplicates(["hash"])
        .orderBy("hash")
        .limit(count)
    )
    return from_bytes(sample_df.toArrow()["vector"], dim, np.float32)


def _compute_cell_means(
    vectors: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one Lloyd iteration, and return the cell means and the relative reduction in the sum of squared errors."""
    n_cells, dim = centres.shape
    centres_f32 = centres.astype(np.float32)
    half_sq_norms = squared_norms(centres_f32) / 2

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_cells, dim))
        sizes = np.zeros(n_cells, np.int64)
        for batch in batches:
            matrix = from_bytes(batch["vector"], dim, np.float32)
            for rows in row_batches(len(matrix), n_cells, max_values=1 << 22):
                points = matrix[rows]
                chunks = row_batches(len(points), n_cells, _MAX_BATCH_VALUES)
                cells = np.concatenate(
                    [
                        (points[chunk] @ centres_f32.T - half_sq_norms).argmax(axis=1)
                        for chunk in chunks
                    ]
                )
                for cell in np.unique(cells):
                    sums[cell] += points[cells == cell].sum(axis=0, dtype=np.float64)
                sizes += np.bincount(cells, minlength=n_cells)
        nonempty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cell": nonempty,
                "sum": to_vectors(sums[nonempty]),
                "size": sizes[nonempty],
            }
        )

    # Each task emits a sum per cell, so cap the task count or the shuffle would grow faster than the table.
    coalesced_df = vectors.coalesce(task_slots(vectors.sparkSession))
    partial_sums_df = coalesced_df.mapInArrow(
        compute_partial_sums, "cell long, sum array<double>, size long"
    )
    cell, total, size = (
        partial_sums_df.groupBy("cell").agg(vector_sum("sum"), F.sum("size")).toArrow()
    )
    means, cell, size = centres.copy(), cell.to_numpy(), size.to_numpy()
    means[cell] = to_matrix(total, dim) / size[:, None]
    # For unit vectors, the mean squared distance to their mean is 1 - ||mean||^2.
    sse_reduction = size @ squared_norms(means - centres)[cell]
    residual_sse = size @ (1 - squared_norms(means)[cell])
    return means, sse_reduction / max(sse_reduction + residual_sse, 1e-6 * size.sum())


def _sort_centroids_by_locality(centres: np.ndarray) -> np.ndarray:
    """Order centroids by recursively bisecting them along their principal axis.

    Searches store consecutive cells together, so this keeps a query's cells in few partitions.
    """
    if len(centres) <= 2:
        return centres
    offsets = centres - centres.mean(axis=0)
    axis = offsets[squared_norms(offsets).argmax()]
    for _ in range(4):
        axis = normalize_rows((offsets @ axis @ offsets)[None])[0]
    above_mean = offsets @ axis > 0
    if above_mean.all() or not above_mean.any():
        return centres
    # Split at the mean to separate natural clusters, but keep the halves balanced enough to bound the recursion depth.
    split = int(
        np.clip(
            (~above_mean).sum(), len(centres) // 16, len(centres) - len(centres) // 16
        )
    )
    order = np.argsort(offsets @ axis, kind="stable")
    return np.vstack(
        [
            _sort_centroids_by_locality(centres[order[:split]]),
            _sort_centroids_by_locality(centres[order[split:]]),
        ]
    )
