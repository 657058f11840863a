"""Top-k search for any number of queries against vectors written once, grouped by cell, to the shared scratch directory.

Each task takes a bounded block of queries, reads the probed cells one page at a time, and keeps only each query's ``k``
nearest neighbours. Vectors are therefore not replicated per block, and a task emits at most ``k`` hits per query
however many vectors it scans. Items and hits have the same schemas as in ``cell_scan``, but hits also have ``rank_no``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, greatest, lit

from clipwise.functions.arrays import array_literal
from clipwise.functions.matrices import (
    DISTANCE_SCALE,
    from_bytes,
    row_batches,
    find_run_bounds,
    squared_norms,
    to_bytes,
    to_matrix,
    normalize_rows,
)
from clipwise.operators import cell_scan
from clipwise.operators.clustering import (
    compute_search_angles,
    probe_cells_column,
    select_probe_cells,
)
from clipwise.operators.tiles import hash_to_tile
from clipwise.session import task_slots
from clipwise.sources.task_files import TaskScratchDir

# Maximum number of vectors from one cell that are read and compared at once.
PAGE_ROWS = 1024

# A block's memory cost per retained hit and per probed cell, measured in vector values.
_VALUES_PER_HIT, _VALUES_PER_PROBE = 6, 2

_MAX_PRODUCT_VALUES = 1 << 18
_HITS_PER_BATCH = 1 << 16
_MIN_TASK_QUERIES = 512

# A hit's sort key holds the query index in its high bits and the quantized distance in this many low bits.
_DISTANCE_BITS = 33

# A cell number and the indices of the queries in a block that probe it.
CellProbe = tuple[int, np.ndarray]


@dataclass(frozen=True)
class StoredCells:
    """Unit vectors stored as Arrow files. ``pages`` maps each cell to its (file, batch) pages, each sorted by id.

    If ``centres`` is set, ``radii`` holds the maximum angle between each centroid and any vector in its cell.
    """

    folder: TaskScratchDir
    dim: int
    id_type: str
    pages: dict[int, list[tuple[int, int]]]
    centres: np.ndarray | None
    radii: np.ndarray

    @classmethod
    def write(
        cls,
        items: DataFrame,
        cell_sizes: list[int],
        dim: int,
        folder: TaskScratchDir,
        centres: np.ndarray | None,
    ) -> StoredCells:
        """Write ``items`` to Arrow files. With multiple cells, shuffle once so that each cell spans few files."""
        if len(cell_sizes) > 1:
            rows_per_file = cell_scan.rows_per_tile(dim)
            cell = col("cell_no")
            offsets = array_literal(accumulate(cell_sizes, initial=0), "long")
            position = offsets[cell] + hash_to_tile(
                greatest(offsets[cell + 1] - offsets[cell], lit(1)), "item_id"
            )
            items = items.repartitionById(
                sum(cell_sizes) // rows_per_file + 1,
                (position / rows_per_file).cast("int"),
            )
            items = items.sortWithinPartitions("cell_no")

        def compute_page_radius(page: pa.RecordBatch, cell_no: int) -> float:
            vectors = from_bytes(page["vector"], dim)
            # A zero vector has no direction, so its cell gets the maximum radius and is never pruned.
            if centres is None or not vectors.any(axis=1).all():
                return np.pi
            cosines = np.nan_to_num(
                vectors @ normalize_rows(centres[[cell_no]])[0], nan=-1
            )
            return np.arccos(cosines.min().clip(-1, 1))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            (file_no, file), writer, manifest = folder.create(), None, []
            with file:
                for cell_no, page in _iter_pages(
                    _iter_normalized_batches(batches, dim)
                ):
                    writer = writer or pa.ipc.new_file(file, page.schema)
                    writer.write_batch(page)
                    manifest.append(
                        (
                            cell_no,
                            file_no,
                            len(manifest),
                            compute_page_radius(page, cell_no),
                        )
                    )
                if writer:
                    writer.close()
            if manifest:
                yield pa.record_batch(
                    list(zip(*manifest, strict=True)),
                    ["cell_no", "file_no", "batch_no", "radius"],
                )

        pages = defaultdict(list)
        radii = np.zeros(len(cell_sizes))
        manifest_df = items.mapInArrow(
            write_partition, "cell_no long, file_no long, batch_no long, radius double"
        )
        for cell_no, file_no, batch_no, page_radius in manifest_df.collect():
            pages[cell_no].append((file_no, batch_no))
            radii[cell_no] = max(radii[cell_no], page_radius)
        return cls(
            folder, dim, dict(items.dtypes)["item_id"], dict(pages), centres, radii
        )

    def search(
        self,
        queries: DataFrame,
        n_queries: int,
        k: int,
        n_probe: int,
        margin: float = 0.0,
        exact: bool = False,
        compared: Accumulator | None = None,
    ) -> DataFrame:
        """Return the top ``k`` hits for each (query_id, vector) row from the cells it probes.

        Cells are chosen by ``select_probe_cells``, or taken from the query's ``cells`` column if there are no centroids.
        An ``exact`` search also scans every cell and vector that could be as close as the query's k-th hit.
        ``compared`` counts distance computations.
        """
        dim = self.dim
        centres = self.centres
        values_per_query = self.dim + _VALUES_PER_HIT * k

        def prepare_batch(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, int]:
            if centres is not None:
                points = from_bytes(batch["vector"], dim)
                batch = batch.append_column(
                    "cells", select_probe_cells(points, centres, n_probe, margin)
                )
            return batch, len(batch) * values_per_query + _VALUES_PER_PROBE * len(
                batch["cells"].flatten()
            )

        def search_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            top_k = _TopKAccumulator(from_bytes(block["vector"], dim), k)
            probes = _group_queries_by_cell(block["cells"])
            for query_indices, ids, vectors in self._read(probes.items()):
                top_k.meet(query_indices, ids, vectors)
            if exact and len(self.pages) > 1:
                for query_indices, ids, vectors in self._read(
                    self._within_reach(top_k, probes)
                ):
                    top_k.meet_within_reach(query_indices, ids, vectors)
            if compared is not None:
                compared.add(top_k.n_compared)
            yield from top_k.hits(block["query_id"])

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _blocks(
                map(prepare_batch, _iter_normalized_batches(batches, dim)),
                cell_scan.TILE_VALUES,
            ):
                yield from search_block(block)

        schema = f"query_id {dict(queries.dtypes)['query_id']}, item_id {self.id_type}, rank_no int, distance double"
        return self._dealt(queries, n_queries, values_per_query).mapInArrow(
            scan_partition, schema
        )

    def _dealt(
        self, queries: DataFrame, n_queries: int, values_per_query: int
    ) -> DataFrame:
        """Repartition ``queries`` to about one block per task, co-locating nearby ones as they read the same cells."""
        slots = task_slots(queries.sparkSession)
        n_waves = math.ceil(
            n_queries / cell_scan.rows_per_tile(values_per_query) / slots
        )
        n_tasks = max(min(n_waves * slots, math.ceil(n_queries / _MIN_TASK_QUERIES)), 1)
        if len(self.pages) <= 1:
            return queries.repartition(n_tasks, "query_id")
        primary_cell = get(
            "cells" if self.centres is None else probe_cells_column(self.centres, 1), 0
        )
        partitioned_df = queries.withColumn("home", primary_cell).repartitionByRange(
            n_tasks, "home", "query_id"
        )
        return partitioned_df.sortWithinPartitions("home").drop("home")

    def _read(
        self, probes: Iterable[CellProbe]
    ) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Yield (query indices, item ids, vectors) for each page of the probed cells."""
        reads = (
            (*page, indices)
            for cell, indices in probes
            if len(indices)
            for page in self.pages.get(cell, ())
        )
        for file_no, file_reads in groupby(reads, itemgetter(0)):
            with self.folder.open(file_no) as file:
                reader = pa.ipc.open_file(file)
                for _, batch_no, query_indices in file_reads:
                    page = reader.get_batch(batch_no)
                    yield query_indices, page["item_id"], from_bytes(
                        page["vector"], self.dim
                    )

    def _within_reach(
        self, top_k: _TopKAccumulator, completed_probes: dict[int, np.ndarray]
    ) -> Iterator[CellProbe]:
        """Yield the remaining probes that the triangle inequality cannot prune, given the current hits."""
        top_k.trim()
        for cells in row_batches(
            len(self.centres), len(top_k.points), _MAX_PRODUCT_VALUES
        ):
            angles = np.arccos(
                (normalize_rows(self.centres[cells]) @ top_k.points.T).clip(-1, 1)
            )
            for cell, needs_probe in enumerate(
                ~(angles > top_k.reach + self.radii[cells, None]), cells.start
            ):
                needs_probe[completed_probes.get(cell, [])] = False
                yield cell, np.flatnonzero(needs_probe)


class _TopKAccumulator:
    """Tracks the ``k`` nearest items seen so far for each unit query vector in ``points``. The lower id wins ties."""

    def __init__(self, points: np.ndarray, k: int):
        self.points = points
        self.k = k
        self.n_compared = 0
        self.reach = np.full(len(points), np.pi)
        self._own = squared_norms(points) * DISTANCE_SCALE
        self._limits = np.full(len(points), np.inf)
        self._keys, self._ids, self._n_new = [], [], 0

    def meet(
        self, query_indices: np.ndarray, ids: pa.Array, vectors: np.ndarray
    ) -> None:
        """Compare the queries at ``query_indices`` with every item in a page."""
        self._compare([(query_indices, len(ids))], ids, vectors, np.arange(len(ids)))

    def meet_within_reach(
        self, query_indices: np.ndarray, ids: pa.Array, vectors: np.ndarray
    ) -> None:
        """Like ``meet``, but prune items whose angle to the page's mean rules out being as close as the k-th hit."""
        order, depths = cell_scan.sort_by_centroid_angle(
            vectors, self.points[query_indices], self.reach[query_indices]
        )
        self._compare(
            cell_scan.group_queries_by_scan_depth(query_indices, depths),
            ids,
            vectors,
            order,
        )

    def trim(self) -> None:
        """Keep only each query's ``k`` nearest hits, and use the k-th distance as its threshold for new candidates."""
        if not self._n_new:
            return
        keys = np.concatenate(self._keys)
        ids = pa.concat_arrays(self._ids)
        self._keys, self._ids, self._n_new = [], [], 0
        order = np.argsort(keys)
        keys = keys[order]
        offsets = self._edges(keys)
        stops = np.minimum(offsets[1:], offsets[:-1] + self.k)
        is_full = np.diff(offsets) >= self.k
        kth_keys = keys[stops[is_full] - 1]
        self._limits[is_full] = kth_keys & ((1 << _DISTANCE_BITS) - 1)
        self.reach = compute_search_angles(
            self.points, pa.array(self._limits / DISTANCE_SCALE)
        )

        is_tied = _range_mask(
            len(keys),
            np.searchsorted(keys, kth_keys),
            np.searchsorted(keys, kth_keys, "right"),
        )
        ties = pa.table(
            {
                "key": keys[is_tied],
                "id": ids.take(order[is_tied]),
                "row": order[is_tied],
            }
        )
        order[is_tied] = ties.sort_by([("key", "ascending"), ("id", "ascending")])[
            "row"
        ].to_numpy()
        in_top_k = _range_mask(len(keys), offsets[:-1], stops)
        self._keys, self._ids = [keys[in_top_k]], [ids.take(order[in_top_k])]

    def hits(self, query_ids: pa.Array) -> Iterator[pa.RecordBatch]:
        self.trim()
        for keys, ids in zip(self._keys, self._ids, strict=True):
            # The keys are already sorted, so this only breaks ties by id.
            ranked = pa.record_batch({"key": keys, "id": ids}).sort_by(
                [("key", "ascending"), ("id", "ascending")]
            )
            offsets = self._edges(keys)
            for chunk in row_batches(len(keys), 1, _HITS_PER_BATCH):
                query_indices, distances = np.divmod(keys[chunk], 1 << _DISTANCE_BITS)
                rank_no = (
                    chunk.start + np.arange(len(distances)) - offsets[query_indices] + 1
                ).astype(np.int32)
                columns = (
                    query_ids.take(query_indices),
                    ranked["id"][chunk],
                    rank_no,
                    distances / DISTANCE_SCALE,
                )
                yield pa.record_batch(
                    list(columns), ["query_id", "item_id", "rank_no", "distance"]
                )

    def _edges(self, keys: np.ndarray) -> np.ndarray:
        """Return the start offset of each query's hits in the sorted ``keys``, followed by the end offset."""
        return np.searchsorted(keys, np.arange(len(self.points) + 1) << _DISTANCE_BITS)

    def _compare(
        self,
        groups: list[tuple[np.ndarray, int]],
        ids: pa.Array,
        vectors: np.ndarray,
        item_indices: np.ndarray,
    ) -> None:
        """Compare each (query indices, depth) group with the page's items at ``item_indices[:depth]``."""
        vectors = vectors[
            item_indices[: max((depth for _, depth in groups), default=0)]
        ]
        item_sq_norms = squared_norms(vectors) * DISTANCE_SCALE
        vectors *= -2 * DISTANCE_SCALE
        for group, depth in groups:
            for chunk in row_batches(
                len(group), max(depth, vectors.shape[1]), _MAX_PRODUCT_VALUES
            ):
                partial_dists = self.points[group[chunk]] @ vectors[:depth].T
                partial_dists += item_sq_norms[:depth]
                self._take(group[chunk], partial_dists, ids, item_indices[:depth])

    def _take(
        self,
        query_indices: np.ndarray,
        partial_dists: np.ndarray,
        ids: pa.Array,
        item_indices: np.ndarray,
    ) -> None:
        """Buffer the candidates within each query's distance threshold.

        ``partial_dists`` holds scaled squared distances, minus each query's own scaled squared norm.
        """
        self.n_compared += partial_dists.size
        query_sq_norms = self._own[query_indices]
        candidates = np.flatnonzero(
            partial_dists <= (self._limits[query_indices] + 1 - query_sq_norms)[:, None]
        )
        if len(candidates) <= self.k * len(query_indices):
            row, column = np.divmod(candidates, len(item_indices))
            distances = np.rint(
                partial_dists[row, column] + query_sq_norms[row]
            ).astype(np.int64)
            positions = item_indices[column]
        else:
            # Pages are sorted by id, so the smallest keys are the nearest items, with ties broken by lowest id.
            top_keys = np.partition(
                np.rint(partial_dists + query_sq_norms[:, None]) * len(ids)
                + item_indices,
                self.k - 1,
            )[:, : self.k]
            self._limits[query_indices] = np.fmin(
                self._limits[query_indices], np.floor(top_keys[:, -1] / len(ids))
            )
            row, column = np.nonzero(
                top_keys < (self._limits[query_indices, None] + 1) * len(ids)
            )
            distances, positions = np.divmod(
                top_keys[row, column].astype(np.int64), len(ids)
            )
        if len(row):
            self._keys.append((query_indices[row] << _DISTANCE_BITS) + distances)
            self._ids.append(ids.take(positions))
            self._n_new += len(row)
        if self._n_new > self.k * len(self.points):
            self.trim()


def _range_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true within the given ranges, which must be sorted and disjoint."""
    lengths = np.diff(np.column_stack([starts, stops]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _iter_normalized_batches(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of at most ``PAGE_ROWS`` rows, with ``vector`` normalized and serialized to bytes."""
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in row_batches(len(batch), 1, PAGE_ROWS)
    ):
        yield chunk.drop_columns("vector").append_column(
            "vector", to_bytes(normalize_rows(to_matrix(chunk["vector"], dim)))
        )


def _blocks(
    sized_batches: Iterable[tuple[pa.RecordBatch, int]], max_size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches, given as (batch, size) pairs, while their total size fits ``max_size``."""
    buffer, buffered_size = [], 0
    for batch, size in sized_batches:
        if buffer and buffered_size + size > max_size:
            block = pa.concat_batches(buffer)
            buffer = []
            buffered_size = 0
            yield block
        buffer.append(batch)
        buffered_size += size
    if buffer:
        block, buffer = pa.concat_batches(buffer), []
        yield block


def _iter_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (cell_no, page of item_id and vector) from items grouped by cell, buffering one page at a time."""
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in np.transpose(find_run_bounds(pa.table(batch), ["cell_no"]))
    )
    for cell_no, cell_runs in groupby(runs, lambda run: run["cell_no"][0].as_py()):
        for page in _blocks(((run, len(run)) for run in cell_runs), PAGE_ROWS):
            yield cell_no, page.select(["item_id", "vector"]).sort_by("item_id")


def _group_queries_by_cell(cells: pa.Array) -> dict[int, np.ndarray]:
    """Invert the per-query ``cells`` lists into a mapping from cell to query indices, in ascending cell order."""
    probed_cells = cells.flatten().to_numpy()
    order = np.argsort(probed_cells, kind="stable")
    query_indices = np.repeat(
        np.arange(len(cells)), pc.list_value_length(cells).fill_null(0).to_numpy()
    )[order]
    starts = np.flatnonzero(np.diff(probed_cells[order], prepend=-1))
    return dict(
        zip(
            probed_cells[order[starts]].tolist(),
            np.split(query_indices, starts)[1:],
            strict=True,
        )
    )
