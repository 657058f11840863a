"""Matrix factorization of user-video views, and top-k recommendation from the latent factors.

The method is alternating least squares for implicit feedback (Hu, Koren and Volinsky, 2008). MLlib's ALS processes all
viewers of a video in one task. Here the user-video pairs are range-partitioned once, and each task builds and solves
the normal equations for its partition. A shuffle merges the partial sums of ids that span partitions, so popular videos
cause no skew. The pairs keep their partitioning across iterations, and the fixed side's factors are joined to them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    lit,
    log2,
    size,
    spark_partition_id,
    sqrt,
)

from clipwise.functions.arrays import norm
from clipwise.functions.matrices import (
    row_batches,
    find_run_bounds,
    to_matrix,
    to_vectors,
)
from clipwise.operators.joins import KEY_BYTES, fits_broadcast, join_lookup_tables
from clipwise.operators.sampling import hashed_uniform
from clipwise.operators.search import VectorIndex
from clipwise.operators.tiles import (
    TILE_COLUMN,
    get_tile_count,
    hash_to_tile,
    vector_sum,
)
from clipwise.sources.scratch import materialize
from clipwise.sources.task_files import TaskScratchDir, read_part, write_partition_files

RANK = 16

# The confidence added per unit of rating, and the L2 regularization weight, scaled by each vector's number of pairs.
CONFIDENCE_ALPHA = 5.0
L2_PENALTY = 0.5

_PAIRS_PER_TILE = 5_000_000
_PAIRS_PER_BATCH = 1 << 13

# Each block of pairs scans all stored vectors, one page at a time. Above _MAX_PAGES pages, a join is cheaper.
_PAIRS_PER_BLOCK = 1 << 19
_PAGE_VECTORS = 1 << 16
_MAX_PAGES = 256

RecordBatchIterator = Iterator[pa.RecordBatch]


def fit_latent_factors(
    views: DataFrame, rank: int = RANK, iterations: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the user factors (user_id, vector) and the video factors (video_id, vector).

    Confidence grows logarithmically with a pair's view count, so that heavily rewatched videos don't dominate.
    """
    pairs = materialize(
        views.groupBy("user_id", "video_id").agg(log2(1 + count("*")).alias("rating"))
    )
    n_tiles = get_tile_count(views.sparkSession, pairs.count(), _PAIRS_PER_TILE)
    pairs_by_user = range_partition_pairs(pairs, "user_id", "video_id", n_tiles)
    pairs_by_video = range_partition_pairs(pairs, "video_id", "user_id", n_tiles)
    initial_factors = (
        (hashed_uniform("user_id", lit(i)) - 0.5) * (12 / rank) ** 0.5
        for i in range(rank)
    )
    users = materialize(
        pairs.select("user_id")
        .distinct()
        .select("user_id", array(*initial_factors))
        .toDF("id", "vector")
    )
    for _ in range(iterations):
        videos = solve_factors(pairs_by_video, users, rank, n_tiles)
        users = solve_factors(pairs_by_user, videos, rank, n_tiles)
    return users.toDF("user_id", "vector"), videos.toDF("video_id", "vector")


def range_partition_pairs(
    pairs: DataFrame, solved_id_column: str, fixed_id_column: str, n_tiles: int
) -> DataFrame:
    """Range-partition pairs into evenly sized, sorted (own, id, rating, tile). One ``own`` id may span partitions."""
    partitioned_pairs = (
        pairs.select(solved_id_column, fixed_id_column, "rating")
        .toDF("own", "id", "rating")
        .repartitionByRange(n_tiles, "own", "id")
    )
    return materialize(
        partitioned_pairs.sortWithinPartitions("own", "id").withColumn(
            TILE_COLUMN, spark_partition_id()
        )
    )


def solve_factors(
    partitioned_pairs: DataFrame, fixed_factors: DataFrame, rank: int, n_tiles: int
) -> DataFrame:
    """Solve for one side's least-squares factors (id, vector), given the ``fixed_factors`` (id, vector) of the other."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"], rank)
            yield pa.record_batch({"products": [(vectors.T @ vectors).ravel()]})

    if not (n_fixed := fixed_factors.count()):
        return fixed_factors
    gram = (
        fixed_factors.select("vector")
        .mapInArrow(compute_partial_grams, "products array<double>")
        .agg(vector_sum("products"))
        .first()[0]
    )

    def solve(terms: np.ndarray) -> pa.Array:
        rhs, matrices = np.hsplit(terms, [rank])
        return to_vectors(
            np.linalg.solve((matrices + gram).reshape(-1, rank, rank), rhs[:, :, None])[
                :, :, 0
            ]
        )

    def solve_batches(batches: RecordBatchIterator) -> RecordBatchIterator:
        for batch in filter(len, batches):
            ids, terms = _build_normal_equations(batch, rank)
            # The first and last ids may have pairs in other batches, so emit their partial sums instead of a solution.
            boundary_indices = sorted({0, len(ids) - 1})
            yield pa.record_batch(
                {
                    "id": ids.take(boundary_indices),
                    "vector": to_vectors(terms[boundary_indices]),
                }
            )
            if len(ids) > 2:
                yield pa.record_batch({"id": ids[1:-1], "vector": solve(terms[1:-1])})

    @arrow_udf("array<double>")
    def solve_udf(terms: pa.Array) -> pa.Array:
        return solve(to_matrix(terms, rank + rank * rank))

    batch_results = materialize(
        _map_with_fixed_factors(
            partitioned_pairs, fixed_factors, n_fixed, rank, n_tiles, solve_batches
        )
    )
    boundary_terms = (
        batch_results.filter(size("vector") > rank)
        .groupBy("id")
        .agg(vector_sum("vector").alias("terms"))
    )
    return batch_results.filter(size("vector") == rank).union(
        materialize(boundary_terms.select("id", solve_udf("terms")))
    )


def _build_normal_equations(
    pairs: pa.RecordBatch, rank: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ``own`` ids of sorted (own, rating, vector) pairs, and a row of [rhs, matrix] for each."""
    vectors = to_matrix(pairs["vector"], rank)
    extra_confidence = CONFIDENCE_ALPHA * pairs["rating"].to_numpy()[:, None]
    (starts, stops), weighted_vectors = (
        find_run_bounds(pa.table(pairs), ["own"]),
        extra_confidence * vectors,
    )
    matrices = L2_PENALTY * (stops - starts)[:, None, None] * np.eye(rank)
    for run_length in np.unique(stops - starts):
        run_indices = np.flatnonzero(stops - starts == run_length)
        row_indices = starts[run_indices, None] + np.arange(run_length)
        matrices[run_indices] += weighted_vectors[row_indices].mT @ vectors[row_indices]
    rhs = np.add.reduceat(vectors + weighted_vectors, starts)
    return pairs["own"].take(starts), np.hstack(
        [rhs, matrices.reshape(len(starts), -1)]
    )


def _map_with_fixed_factors(
    partitioned_pairs: DataFrame,
    fixed_factors: DataFrame,
    n_fixed: int,
    rank: int,
    n_tiles: int,
    kernel: Callable[[RecordBatchIterator], RecordBatchIterator],
) -> DataFrame:
    """Join each pair to its vector in ``fixed_factors`` and apply ``kernel`` per partition, preserving sort order."""
    schema = "id string, vector array<double>"
    columns = ("own", "rating", "vector")
    row_bytes = KEY_BYTES + 8 * rank
    if fits_broadcast(fixed_factors, row_bytes, n_fixed):
        return (
            partitioned_pairs.join(broadcast(fixed_factors), "id")
            .select(*columns)
            .mapInArrow(kernel, schema)
        )
    n_pages = math.ceil(n_fixed / _PAGE_VECTORS)
    if n_pages > _MAX_PAGES or not (
        scratch_dir := TaskScratchDir.new(fixed_factors.sparkSession, "factors")
    ):
        joined_df = join_lookup_tables(
            partitioned_pairs,
            {"id": fixed_factors},
            "own",
            "inner",
            row_bytes={"id": row_bytes},
            n_rows={"id": n_fixed},
        )
        sorted_df = joined_df.repartitionById(
            n_tiles, TILE_COLUMN
        ).sortWithinPartitions("own", "id")
        return sorted_df.select(*columns).mapInArrow(kernel, schema)
    page_files = write_partition_files(
        fixed_factors, n_pages, hash_to_tile(n_pages, "id"), scratch_dir
    )

    def attach_fixed_vectors(batches: RecordBatchIterator) -> RecordBatchIterator:
        for block in _blocks(batches, _PAIRS_PER_BLOCK):
            vectors = np.empty((len(block), rank))
            is_matched = np.zeros(len(block), bool)
            for page_no, file_no in page_files.items():
                page = read_part(file_no, scratch_dir)
                row_indices = np.flatnonzero(block["page_no"].to_numpy() == page_no)
                page_offsets = (
                    pc.index_in(block["id"].take(row_indices), value_set=page["id"])
                    .fill_null(-1)
                    .to_numpy()
                )
                vectors[row_indices], is_matched[row_indices] = (
                    to_matrix(page["vector"], rank)[page_offsets],
                    page_offsets >= 0,
                )
            for batch_slice in row_batches(len(block), 1, _PAIRS_PER_BATCH):
                yield block[batch_slice].append_column(
                    "vector", to_vectors(vectors[batch_slice])
                ).filter(is_matched[batch_slice])

    paged_pairs = partitioned_pairs.select(
        "own", "id", "rating", hash_to_tile(n_pages, "id").alias("page_no")
    )
    return paged_pairs.mapInArrow(
        lambda batches: kernel(attach_fixed_vectors(batches)), schema
    )


def _blocks(batches: RecordBatchIterator, n_rows: int) -> RecordBatchIterator:
    """Concatenate consecutive batches into blocks of at least ``n_rows`` rows. The last block may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            block, buffer = pa.concat_batches(buffer), []
            yield block
    if buffer:
        yield pa.concat_batches(buffer)


def recommend_top_k(
    users: DataFrame, videos: DataFrame, k: int, rank: int = RANK
) -> DataFrame:
    """Return each user's top ``k`` videos by inner product, as (user_id, rank_no, video_id, score).

    An extra coordinate gives all video vectors the same norm, which reduces maximum inner product search to nearest
    neighbour search (Bachrach et al., 2014). ``score`` is the inner product divided by its upper bound, in [-1, 1].
    """
    max_norm = videos.agg(F.max(norm("vector"))).first()[0]
    extra_coordinate = sqrt(
        greatest((max_norm or 0.0) ** 2 - norm("vector") ** 2, lit(0.0))
    )
    items = videos.withColumn("vector", array_append("vector", extra_coordinate))
    queries = users.select(
        col("user_id").alias("query_id"), array_append("vector", 0.0).alias("vector")
    )
    hits = VectorIndex(items, "video_id", rank + 1).search(queries, k)
    return hits.selectExpr(
        "query_id AS user_id",
        "rank_no",
        "item_id AS video_id",
        "1 - distance / 2 AS score",
    )
