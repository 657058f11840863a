"""Run NumPy kernels on tiles: cogrouped rows from two tables, sized by the caller to fit in a task's memory."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    get,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clipwise.functions.arrays import array_literal
from clipwise.functions.matrices import (
    from_bytes,
    row_batches,
    to_bytes,
    to_matrix,
    normalize_rows,
)
from clipwise.session import get_target_parallelism, task_slots
from clipwise.sources.task_files import TaskScratchDir, read_vectors, write_vectors

TILE_COLUMN = "tile"

# Approximate per-tile limits on gathered vector elements (320 MB) and on rows.
GATHERED_VALUES = 40_000_000
MAX_GATHER_TILE_ROWS = 1_000_000

# Popular vectors are replicated to every tile, so an extra tile is only worthwhile with at least this many rows.
MIN_GATHER_TILE_ROWS = 100_000

_MIN_GROUP_ROWS = 4096


def pack_vector(dim: int, unit: bool, dtype: type = np.float64) -> Column:
    """Serialize the ``vector`` column to binary, which Spark copies in bulk rather than element by element."""

    @arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, dim)
        if not unit:
            return to_bytes(matrix.astype(dtype, copy=False))
        normalized = np.empty(matrix.shape, dtype)
        for batch in row_batches(len(matrix), dim, max_values=1 << 18):
            normalized[batch] = normalize_rows(matrix[batch])
        return to_bytes(normalized)

    return pack("vector")


def hash_to_tile(n_tiles: Column | int, *key: Column | str) -> Column:
    return pmod(xxhash64(*key), n_tiles).cast("int")


def get_tile_count(
    spark: SparkSession, n_rows: int, max_rows: int, min_rows: int = 16_384
) -> int:
    """Return a tile count that keeps tiles within ``max_rows`` and fills the task slots as far as ``min_rows`` allows."""
    return max(
        math.ceil(n_rows / max_rows),
        min(task_slots(spark), math.ceil(n_rows / min_rows)),
        1,
    )


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    n_tiles: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both tables by ``TILE_COLUMN`` and apply ``kernel``. Tiles are partitioned round-robin, not by hash."""
    n_partitions = min(n_tiles, 4 * get_target_parallelism(left.sparkSession))
    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left_tiles, right_tiles = (
        df.toDF(*df.columns)
        .repartitionById(n_partitions, TILE_COLUMN)
        .groupBy(col(TILE_COLUMN))
        for df in (left, right)
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(kernel, schema)


def apply_by_group(
    rows: DataFrame,
    shared: DataFrame,
    group_column: str,
    spread_by: str,
    max_rows: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Split each group of ``rows`` into tiles and call ``kernel`` with each tile and the group's ``shared`` rows.

    ``group_column`` holds a zero-based integer id. ``rows`` are counted first, so that each group gets enough tiles
    for its size and the cluster stays busy.
    """
    group_sizes = dict(rows.groupBy(group_column).count().collect())
    rows_per_tile = min(
        max(
            sum(group_sizes.values()) // task_slots(rows.sparkSession) + 1,
            _MIN_GROUP_ROWS,
        ),
        max_rows,
    )
    tile_counts = (
        math.ceil(group_sizes.get(group_id, 0) / rows_per_tile)
        for group_id in range(max(group_sizes, default=0) + 1)
    )
    offsets = list(accumulate(tile_counts, initial=0))
    start, stop = (
        get(array_literal(offsets, "int"), col(group_column) + shift)
        for shift in (0, 1)
    )
    return apply_to_tiles(
        rows.withColumn(TILE_COLUMN, start + hash_to_tile(stop - start, spread_by)),
        shared.withColumn(
            TILE_COLUMN, explode(when(start < stop, sequence(start, stop - 1)))
        ),
        max(offsets[-1], 1),
        kernel,
        schema,
    )


def get_max_gather_rows(vectors: DataFrame, dim: int) -> int:
    """Return the maximum rows per tile for ``apply_with_vectors``.

    Unless all ``vectors`` fit in one tile, assume that every row references a different vector.
    """
    max_vectors = max(GATHERED_VALUES // dim, 1)
    return (
        MAX_GATHER_TILE_ROWS
        if vectors.limit(max_vectors + 1).count() <= max_vectors
        else min(max_vectors, MAX_GATHER_TILE_ROWS)
    )


def apply_with_vectors(
    rows: DataFrame,
    vectors: DataFrame,
    dim: int,
    n_tiles: int,
    kernel: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    unit: bool = True,
    keep_all: bool = False,
) -> DataFrame:
    """Call ``kernel`` with each tile of ``rows`` and a matrix of the ``vectors`` it references by ``video_id``.

    A join would duplicate a vector for every row that references it. Instead, each vector is written once to shared
    storage and only its address is shuffled. With a single tile, or if tasks can't access shared storage, the vector
    itself is sent once per tile.

    The kernel's input has an extra ``vector_no`` column holding the row index into the matrix. Rows without a vector
    are dropped unless ``keep_all`` is set. If ``unit`` is set, the vectors are L2-normalized.
    """
    return TileVectors.of(vectors, dim, n_tiles, unit).apply(
        rows, kernel, schema, keep_all
    )


@dataclass(frozen=True)
class TileVectors:
    """The write and apply steps of ``apply_with_vectors``, separated so several passes can reuse the stored vectors."""

    catalog: DataFrame
    dim: int
    n_tiles: int
    folder: TaskScratchDir | None

    @classmethod
    def of(cls, vectors: DataFrame, dim: int, n_tiles: int, unit: bool) -> TileVectors:
        folder = (
            TaskScratchDir.new(vectors.sparkSession, "vectors") if n_tiles > 1 else None
        )
        if folder:
            catalog = write_vectors(
                vectors.select("video_id", "vector"), folder, dim, unit
            )
        else:
            catalog = vectors.select("video_id", pack_vector(dim, unit).alias("vector"))
        return cls(catalog, dim, n_tiles, folder)

    def apply(
        self,
        rows: DataFrame,
        kernel: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
        keep_all: bool = False,
    ) -> DataFrame:
        dim, folder = self.dim, self.folder

        def gather_and_apply(tile: pa.Table, tile_catalog: pa.Table) -> pa.Table:
            if folder:
                tile_catalog = tile_catalog.sort_by("address")
                matrix = read_vectors(tile_catalog["address"].to_numpy(), folder, dim)
            else:
                matrix = from_bytes(tile_catalog["vector"], dim)
            vector_no = pc.index_in(
                tile["video_id"], value_set=tile_catalog["video_id"].combine_chunks()
            )
            indexed_tile = tile.append_column("vector_no", vector_no)
            return kernel(
                indexed_tile if keep_all else indexed_tile.filter(vector_no.is_valid()),
                matrix,
            )

        # Force a sort-merge join, which can spill. Otherwise Spark may broadcast the vectors based on their compressed size.
        tile_video_ids = rows.select(TILE_COLUMN, "video_id").distinct().hint("merge")
        return apply_to_tiles(
            rows,
            self.catalog.join(tile_video_ids, "video_id"),
            self.n_tiles,
            gather_and_apply,
            schema,
        )


def vector_sum(vector: str) -> Column:
    """Return an aggregate that sums equal-length vectors element-wise."""
    return vector_to_array(Summarizer.sum(array_to_vector(col(vector))))
