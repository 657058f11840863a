"""Two-level centroids for an index with too many cells to hold in every task.

Coarse centroids partition the space into about sqrt(n_cells) regions, and only they are sent to every task. The cell
centroids stay in a DataFrame. Vectors and queries are shuffled to their region's centroids in tiles, so each task
holds the centroids of one region and a skewed region is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, explode, expr, xxhash64

from clipwise.functions.arrays import array_literal
from clipwise.functions.matrices import (
    from_bytes,
    row_batches,
    squared_norms,
    to_bytes,
    to_matrix,
    normalize_rows,
)
from clipwise.operators import clustering
from clipwise.operators.cell_scan import rows_per_tile
from clipwise.operators.tiles import apply_by_group, pack_vector
from clipwise.sources.scratch import materialize

# Each region's centroids are fitted in a single task, on a sample capped at about this many values (128 MB). All
# vectors are then assigned to a cell.
MAX_SAMPLE_VALUES = 1 << 25


@dataclass(frozen=True, eq=False)
class HierarchicalCentroids:
    """Coarse centroids (``upper``) and cell centroids (``lower``, with the columns region, cell_no and centre).

    ``len()`` returns the number of cells.
    """

    upper: np.ndarray
    lower: DataFrame
    n_cells: int

    def __len__(self) -> int:
        return self.n_cells

    @classmethod
    def train(cls, vectors: DataFrame, dim: int, n_cells: int) -> HierarchicalCentroids:
        """Train about ``n_cells`` cells on the ``vector`` column, allocated to regions by distinct vector count."""
        coarse = clustering.train_centres(vectors, dim, math.ceil(math.sqrt(n_cells)))
        region = clustering.probe_cells_column(coarse, 1)[0]
        point = pack_vector(dim, unit=True, dtype=np.float32)
        points = materialize(
            vectors.select(region.alias("region"), point.alias("point"))
        )
        distinct_counts = dict(
            points.groupBy("region").agg(approx_count_distinct("point")).collect()
        )
        region_sizes = np.array(
            [distinct_counts.get(region_no, 1) for region_no in range(len(coarse))]
        )
        cell_counts = np.ceil(region_sizes * (n_cells / region_sizes.sum())).astype(
            np.int32
        )

        sample_sizes = np.minimum(
            cell_counts * clustering.SAMPLES_PER_CELL, MAX_SAMPLE_VALUES // dim
        )
        fractions = array_literal((sample_sizes / region_sizes).tolist(), "double")
        sampled_df = points.filter(
            F.abs(xxhash64("point") / 2.0**63) < fractions[col("region")]
        ).distinct()
        # Add each region's coarse centroid to its sample so that every region gets at least one cell.
        seeds = pa.table(
            {
                "region": np.arange(len(coarse), dtype=np.int32),
                "point": to_bytes(coarse.astype(np.float32)),
            }
        )

        def fit_region(sample: pa.Table) -> pa.Table:
            idx = sample["region"][0].as_py()
            centres = clustering.fit_k_means(
                from_bytes(sample.sort_by("point")["point"], dim, np.float32),
                cell_counts[idx],
            )
            cell_no = (cell_counts[:idx].sum() + np.arange(len(centres))).astype(
                np.int32
            )
            return pa.table(
                {
                    "region": np.full_like(cell_no, idx),
                    "cell_no": cell_no,
                    "centre": to_bytes(centres),
                }
            )

        region_samples = sampled_df.union(
            vectors.sparkSession.createDataFrame(seeds)
        ).groupBy("region")
        cell_centres = materialize(
            region_samples.applyInArrow(
                fit_region, "region int, cell_no int, centre binary"
            )
        )
        return cls(coarse, cell_centres, int(cell_counts.sum()))

    def assign(self, df: DataFrame, id_column: str) -> DataFrame:
        """Like ``with_unit_vectors``, but assign each row to the nearest cell within its nearest region."""
        dim = self.upper.shape[1]
        assigned = materialize(clustering.with_unit_vectors(df, dim, self.upper))
        columns = assigned.drop("cell_no", "distance").columns

        def assign_tile(
            tile: pa.Table, cell_no: np.ndarray, centres: np.ndarray
        ) -> pa.Table:
            points = to_matrix(tile["vector"], dim)
            idx = clustering.find_nearest_cells(points, centres, 1)[:, 0]
            distance = np.minimum(squared_norms(points - centres[idx]), 4.0)
            return (
                tile.select(columns)
                .append_column("cell_no", [cell_no[idx]])
                .append_column("distance", [distance])
            )

        return self._in_tiles(
            assigned.withColumnRenamed("cell_no", "region"),
            id_column,
            assign_tile,
            assigned.schema.toDDL(),
        )

    def with_probed_cells(
        self, queries: DataFrame, n_probe: int, margin: float
    ) -> DataFrame:
        """Return (query_id, vector, cells), where ``cells`` lists the cells to probe.

        The ``select_probe_cells`` rule is applied first to the regions, then across all cells of the selected regions.
        """
        dim = self.upper.shape[1]

        def find_candidates(
            tile: pa.Table, cell_no: np.ndarray, centres: np.ndarray
        ) -> pa.Table:
            points = normalize_rows(to_matrix(tile["vector"], dim))
            probe_lists = clustering.select_probe_cells(
                points, centres, n_probe, margin
            )
            query = probe_lists.value_parent_indices().to_numpy()
            cell = probe_lists.flatten().to_numpy()
            distances = [
                squared_norms(points[query[batch]] - centres[cell[batch]])
                for batch in row_batches(len(query), dim)
            ]
            columns = [
                tile["query_id"].take(query),
                np.concatenate(distances),
                cell_no[cell],
            ]
            return pa.table(columns, names=["query_id", "distance", "cell_no"])

        regions = explode(clustering.probe_cells_column(self.upper, n_probe, margin))
        schema = (
            f"query_id {dict(queries.dtypes)['query_id']}, distance double, cell_no int"
        )
        candidates = self._in_tiles(
            queries.withColumn("region", regions), "query_id", find_candidates, schema
        )
        ranked = candidates.groupBy("query_id").agg(
            expr("sort_array(collect_list(struct(distance, cell_no))) AS near")
        )
        is_probed = (
            f"place < {n_probe} OR cell.distance <= {1 + margin}D * near[0].distance"
        )
        probed = ranked.selectExpr(
            "query_id", f"filter(near, (cell, place) -> {is_probed}).cell_no AS cells"
        )
        return queries.join(probed, "query_id")

    def _in_tiles(
        self,
        df: DataFrame,
        spread_by: str,
        kernel: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to each tile of ``df``, passing the cell numbers and centroids of the tile's ``region``."""
        dim = self.upper.shape[1]

        def apply_kernel(tile: pa.Table, cells: pa.Table) -> pa.Table:
            cells = cells.sort_by("cell_no")
            return kernel(
                tile,
                cells["cell_no"].to_numpy(),
                from_bytes(cells["centre"], dim, np.float32).astype(float),
            )

        return apply_by_group(
            df,
            self.lower,
            "region",
            spread_by,
            rows_per_tile(dim),
            apply_kernel,
            schema,
        )
