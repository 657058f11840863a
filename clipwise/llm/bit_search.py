"""Maximum inner product search with binary quantization, based on RaBitQ (Gao and Long, 2024).

Each vector's residual from its block centroid is randomly rotated and quantized to sign bits. A per-vector scale factor
gives an unbiased estimate of any inner product, and a second factor bounds the error. Each query computes exact scores
for its top estimates, then only for the vectors whose upper bound reaches its k-th best score.

There is no training step, so indexing needs no shuffle and indexes built from separate batches can be unioned. Queries
are scored against the index in tiles of bounded size, each of which emits only its top hits. Every query scans every
code. An index with more tiles than the cluster can run concurrently is searched in stages of increasing size, using
each query's current k-th best score as the threshold for the next stage. The number of shuffled hits then grows
logarithmically with the index size, and progressively fewer vectors need exact scoring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    spark_partition_id,
    xxhash64,
)

from clipwise.functions.matrices import row_batches, to_matrix, normalize_rows
from clipwise.operators.joins import KEY_BYTES, with_join_hint
from clipwise.operators.ranking import top_k
from clipwise.operators.tiles import (
    TILE_COLUMN,
    apply_to_tiles,
    get_tile_count,
    hash_to_tile,
)
from clipwise.session import task_slots
from clipwise.settings import SEED
from clipwise.sources.scratch import materialize
from clipwise.sources.store import Store

# Approximate number of vector elements on each side (queries and index) of a tile.
TILE_VALUES = 1 << 22

# Error bound widths in standard deviations: the default, and one wide enough that every vector is scored exactly.
CONFIDENCE, _NO_PRUNING = 2.5, 1e30

_BLOCK_ROWS = 256
_WAVE_GROWTH_FACTOR = 8
_MIN_SHARD_VALUES = 1 << 17
_BLOCKS_SCHEMA = "ids array<long>, centre array<double>, bits binary, scales binary, errors binary, vectors binary"
_HITS_SCHEMA = pa.schema(
    {
        "query_no": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class BinaryQuantizer:
    """Quantizer using one bit per dimension, but at least ``min_bits``, since error scales as 1 / sqrt(code length)."""

    min_bits: int = 256
    seed: int = SEED

    def rotation(self, dim: int) -> np.ndarray:
        """Return the first ``dim`` rows of a random rotation matrix, which suffice to rotate a zero-padded vector."""
        n_bits = 8 * math.ceil(max(dim, self.min_bits) / 8)
        q, r = np.linalg.qr(
            np.random.default_rng([self.seed, dim]).normal(size=(n_bits, dim))
        )
        return (q * np.sign(r.diagonal())).T


@dataclass(frozen=True)
class QuantizedVectors:
    """In-memory vectors of the same dimension, with their packed ``bits`` and per-vector scale and error factors."""

    ids: np.ndarray
    centres: np.ndarray
    block_rows: np.ndarray
    bits: np.ndarray
    scales: np.ndarray
    errors: np.ndarray
    vectors: np.ndarray

    @classmethod
    def encode(
        cls, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray
    ) -> QuantizedVectors:
        """Quantize a single block of vectors."""
        centroid = vectors.mean(axis=0, dtype=np.float64)
        n_bits = rotation.shape[1]
        unit_residuals = normalize_rows(vectors - centroid)
        norms = np.einsum("ij,ij->i", vectors - centroid, unit_residuals)
        rotated = unit_residuals @ rotation
        # Cosine between each rotated residual and its sign vector. Undefined only for a vector equal to the centroid.
        cosines = np.where(
            norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(n_bits), 1.0
        )
        errors = norms * np.sqrt(np.maximum(cosines**-2 - 1, 0) / (n_bits - 1))
        bits = np.packbits(rotated > 0, axis=1)
        scales = norms / cosines / math.sqrt(n_bits)
        return cls(
            ids, centroid[None], np.array([len(ids)]), bits, scales, errors, vectors
        )

    @classmethod
    def from_blocks(cls, blocks: pa.Table, dim: int) -> QuantizedVectors:
        ids = pc.list_flatten(blocks["ids"]).to_numpy()
        block_rows = pc.list_value_length(blocks["ids"]).to_numpy()
        bits, scales, errors = (
            b"".join(blocks[name].to_pylist()) for name in ("bits", "scales", "errors")
        )
        buffers = zip(blocks["vectors"].to_pylist(), block_rows, strict=True)
        vectors = np.concatenate(
            [
                np.frombuffer(raw, f"f{len(raw) // (n_rows * dim)}")
                for raw, n_rows in buffers
            ]
        )
        codes = (
            np.frombuffer(bits, np.uint8).reshape(len(ids), -1),
            np.frombuffer(scales),
            np.frombuffer(errors),
        )
        return cls(
            ids,
            to_matrix(blocks["centre"], dim),
            block_rows,
            *codes,
            vectors.reshape(-1, dim),
        )

    def to_block(self) -> pa.RecordBatch:
        buffers = {
            name: [getattr(self, name).tobytes()]
            for name in ("bits", "scales", "errors", "vectors")
        }
        return pa.record_batch(
            {"ids": [self.ids], "centre": list(self.centres), **buffers}
        )

    def without(self, ids: np.ndarray) -> QuantizedVectors:
        """Return this single block without ``ids``. The centroid is unchanged, so the remaining codes stay valid."""
        keep_mask = ~np.isin(self.ids, ids)
        filtered = {
            name: getattr(self, name)[keep_mask]
            for name in ("ids", "bits", "scales", "errors", "vectors")
        }
        return replace(self, block_rows=np.array([keep_mask.sum()]), **filtered)

    def estimates(
        self, unit_queries: np.ndarray, rotation: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch of ``unit_queries`` as a row slice and its estimated inner products with all vectors."""
        signs = np.unpackbits(self.bits, axis=1).astype(np.float32)
        signs -= 0.5
        for batch in row_batches(len(unit_queries), len(self.ids)):
            products = (
                (2 * unit_queries[batch] @ rotation).astype(np.float32)
                @ signs.T
                * self.scales
            )
            products += np.repeat(
                unit_queries[batch] @ self.centres.T, self.block_rows, axis=1
            )
            yield batch, products

    def reranked(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        rotation: np.ndarray,
        k: int,
        confidence: float,
        min_scores: np.ndarray | float = -np.inf,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query indices, vector ids, exact scores) for the candidates that survive pruning, per query batch.

        ``min_scores`` holds each query's k-th best score from other parts of the index.
        """
        unit_queries = normalize_rows(queries)
        k = min(k, len(self.ids))
        min_scores = np.broadcast_to(min_scores, len(queries))
        norms = np.einsum("ij,ij->i", queries, unit_queries)
        n_top = min(2 * k, len(self.ids))
        # Duplicates at their block centroid have a zero error bound, so add a tolerance to stop rounding breaking ties.
        margins = confidence * self.errors + 1e-12 * np.repeat(
            np.abs(self.centres).sum(axis=1), self.block_rows
        )
        for batch, estimates in self.estimates(unit_queries, rotation):
            not_self = self.ids != query_ids[batch, None]
            top_idx = np.argpartition(estimates, -n_top)[:, -n_top:]
            scores = self._scores(
                queries[batch],
                np.repeat(np.arange(len(top_idx)), n_top),
                top_idx.ravel(),
            )
            scores = np.where(
                np.take_along_axis(not_self, top_idx, axis=1),
                scores.reshape(top_idx.shape),
                -np.inf,
            )
            thresholds = (
                np.maximum(np.partition(scores, -k)[:, -k], min_scores[batch])
                / norms[batch]
            )
            is_candidate = ~(estimates + margins < thresholds[:, None])
            np.put_along_axis(is_candidate, top_idx, True, axis=1)
            query_idx, vector_idx = np.nonzero(is_candidate & not_self)
            yield query_idx + batch.start, self.ids[vector_idx], self._scores(
                queries[batch], query_idx, vector_idx
            )

    def _scores(
        self, queries: np.ndarray, query: np.ndarray, vector: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products for the (``query``, ``vector``) index pairs.

        Each pair is summed independently, so identical vectors get identical scores in every tile.
        """
        batches = row_batches(len(query), queries.shape[1], max_values=1 << 16)
        return np.concatenate(
            [
                [],
                *(
                    (queries[query[idx]] * self.vectors[vector[idx]]).sum(axis=1)
                    for idx in batches
                ),
            ]
        )


@dataclass(frozen=True)
class BitIndex:
    """A binary-quantized vector index.

    Each row of ``blocks`` holds the ids, codes and original values of a few hundred vectors of the same dimension.
    """

    blocks: DataFrame
    coding: BinaryQuantizer

    @classmethod
    def build(
        cls, vectors: DataFrame, coding: BinaryQuantizer = BinaryQuantizer()
    ) -> BitIndex:
        """Build an index from ``vec_id`` and ``embedding``. Duplicate rows are kept and other columns are ignored.

        A row is skipped, both here and as a query, if its id is null, or if its vector is null, empty or all zeros or
        contains a null or non-finite value.
        """

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for dim, rows in _group_by_dimension(pa.table(batch), "vector"):
                    ids = rows["id"].to_numpy()
                    matrix = pc.list_flatten(rows["vector"]).to_numpy().reshape(-1, dim)
                    rotation = coding.rotation(dim)
                    for block_idx in np.array_split(
                        np.arange(len(ids)), math.ceil(len(ids) / _BLOCK_ROWS)
                    ):
                        yield QuantizedVectors.encode(
                            ids[block_idx], matrix[block_idx], rotation
                        ).to_block()

        return cls(
            materialize(
                _filter_valid_vectors(vectors).mapInArrow(
                    encode_partition, _BLOCKS_SCHEMA
                )
            ),
            coding,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BitIndex:
        store = Store(spark, folder)
        return cls(store.read("blocks"), BinaryQuantizer(**store.notes["coding"]))

    def save(self, folder: str) -> None:
        """Overwrite the index in ``folder``, which may be the folder this index was loaded from."""
        store = Store(self.blocks.sparkSession, folder)
        store.replace("blocks", self.blocks)
        store.commit(coding=asdict(self.coding))

    def add_to(self, folder: str) -> None:
        """Append these vectors to the index in ``folder``, creating it if it does not exist."""
        store = Store(self.blocks.sparkSession, folder)
        coding = asdict(self.coding)
        if store.notes.get("coding", coding) != coding:
            raise ValueError(f"the index in {folder} has another coding")
        store.append("blocks", self.blocks)
        store.commit(coding=coding)

    def updated(self, vectors: DataFrame, removed: DataFrame | None = None) -> BitIndex:
        """Return a new index with the ids in ``removed`` deleted and then ``vectors`` upserted by ``vec_id``.

        Upserting an invalid vector deletes its id. Unknown or null ids delete nothing. Existing vectors are never
        re-encoded, and only blocks with deletions are deserialized.
        """
        ids = (
            vectors.select("vec_id")
            if removed is None
            else vectors.select("vec_id").union(removed.select("vec_id"))
        )
        keyed_blocks = self.blocks.withColumn("block", xxhash64("ids"))
        block_members = keyed_blocks.select("block", explode("ids").alias("vec_id"))
        deletes = block_members.join(
            with_join_hint(ids.distinct()), "vec_id", "left_semi"
        ).groupBy("block")
        deletes = materialize(deletes.agg(collect_set("vec_id").alias("leaving")))
        joined = keyed_blocks.join(
            with_join_hint(deletes, KEY_BYTES + 8 * _BLOCK_ROWS), "block", "left"
        )

        def apply_deletes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                quantized = QuantizedVectors.from_blocks(
                    pa.table(block), len(block["centre"][0])
                )
                if len(
                    (
                        remaining := quantized.without(
                            block["leaving"].flatten().to_numpy()
                        )
                    ).ids
                ):
                    yield remaining.to_block()

        unchanged = joined.filter("leaving IS NULL").select(*self.blocks.columns)
        rewritten = joined.filter("leaving IS NOT NULL").mapInArrow(
            apply_deletes, _BLOCKS_SCHEMA
        )
        return replace(
            self,
            blocks=materialize(
                unchanged.union(rewritten).union(
                    self.build(vectors, self.coding).blocks
                )
            ),
        )

    def search(
        self, queries: DataFrame, k: int = 20, confidence: float = CONFIDENCE
    ) -> DataFrame:
        """Return the approximate top ``k`` vectors by inner product for each query, as (query_id, rank, vec_id, score).

        ``score`` is exact, in double precision, and ties go to the smaller id. Each query is compared with vectors of
        the same dimension, excluding those with its own id, and returns all of them if there are fewer than ``k``.
        Duplicate queries are answered separately. The result is empty if either the index or ``queries`` is empty.

        ``confidence`` is the width of the error bound in standard deviations. At 2.5, a borderline top-k vector is
        missed less than 1% of the time, and higher-scoring vectors less often still.
        """
        if k < 1:
            raise ValueError("k must be positive")
        query_df = materialize(
            _filter_valid_vectors(queries).withColumn(
                "query_no", monotonically_increasing_id()
            )
        )
        n_bands = math.ceil(
            (query_df.agg(F.sum(size("vector"))).first()[0] or 1) / TILE_VALUES
        )
        top_hits = None
        stage_queries = query_df.withColumn("floor", lit(None).cast("double"))
        for stage_index, n_shards in self._waves(
            math.ceil(task_slots(queries.sparkSession) / n_bands)
        ):
            if top_hits is not None:
                top_hits = materialize(top_hits)
                min_scores = top_hits.filter(col("rank_no") == k).selectExpr(
                    "query_no", "score AS floor"
                )
                stage_queries = materialize(
                    query_df.join(min_scores, "query_no", "left")
                )
            hits = stage_index._hits(stage_queries, n_bands, n_shards, k, confidence)
            hits = hits if top_hits is None else hits.union(top_hits.drop("rank_no"))
            top_hits = top_k(hits, ["query_no"], [desc("score"), "vec_id"], k)
        return top_hits.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")

    def recall(
        self, queries: DataFrame, k: int = 20, confidence: float = CONFIDENCE
    ) -> float:
        """Return the recall@k of ``search`` against exact search, or 1 if exact search returns no hits.

        Each query is scored exactly against every vector, so limit ``queries`` to a sample; a few hundred are enough.
        """
        ground_truth = materialize(self.search(queries, k, _NO_PRUNING).drop("rank"))
        n_missed = ground_truth.exceptAll(
            self.search(queries, k, confidence).drop("rank")
        ).count()
        return 1 - n_missed / max(ground_truth.count(), 1)

    def _n_shards(self) -> int:
        n_values = self.blocks.agg(F.sum(size("ids") * size("centre"))).first()[0] or 1
        return get_tile_count(
            self.blocks.sparkSession, n_values, TILE_VALUES, _MIN_SHARD_VALUES
        )

    def _waves(self, initial_shards: int) -> Iterator[tuple[BitIndex, int]]:
        """Yield a sub-index and its shard count for each search stage, with geometrically growing stage sizes.

        Blocks are assigned to stages by a hash of their ids, independently of their physical position.
        """
        n_shards = self._n_shards()
        start = 0
        stop = initial_shards
        while start < n_shards:
            stage_index = replace(
                self,
                blocks=self.blocks.filter(
                    hash_to_tile(n_shards, "ids").between(start, stop - 1)
                ),
            )
            yield stage_index, (
                n_shards if n_shards <= initial_shards else stage_index._n_shards()
            )
            start, stop = stop, stop * _WAVE_GROWTH_FACTOR

    def _hits(
        self, queries: DataFrame, n_bands: int, n_shards: int, k: int, confidence: float
    ) -> DataFrame:
        """Return the top ``k`` vectors per query and shard that score at least the query's ``floor``."""
        # Tiles form a grid with one row per query band and one column per shard. Blocks are sharded round-robin.
        first_tile = hash_to_tile(n_bands, "query_no") * n_shards
        position = monotonically_increasing_id() % (1 << 33) + spark_partition_id()
        sharded = self.blocks.withColumn("shard", (position % n_shards).cast("int"))
        coding = self.coding
        return apply_to_tiles(
            queries.withColumn(
                TILE_COLUMN, explode(sequence(first_tile, first_tile + n_shards - 1))
            ),
            sharded.withColumn(
                TILE_COLUMN,
                explode(sequence("shard", lit(n_bands * n_shards - 1), lit(n_shards))),
            ),
            n_bands * n_shards,
            lambda band, shard: _tile_hits(band, shard, coding, k, confidence),
            "query_no long, query_id long, vec_id long, score double",
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_float32 = dict(vectors.select("embedding").dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )
    return (
        vectors.filter(is_valid)
        .select(col("vec_id").cast("long").alias("id"), vector.alias("vector"))
        .dropna()
    )


def _group_by_dimension(rows: pa.Table, column: str) -> Iterator[tuple[int, pa.Table]]:
    dims = pc.list_value_length(rows[column]).to_numpy()
    return ((dim, rows.filter(dims == dim)) for dim in np.unique(dims).tolist())


def _tile_hits(
    band: pa.Table, shard: pa.Table, coding: BinaryQuantizer, k: int, confidence: float
) -> pa.Table:
    """Return each query's top ``k`` vectors in one shard. Scores equal to ``floor`` are kept, as ids break ties."""
    blocks_by_dim = dict(_group_by_dimension(shard, "centre"))
    hits = [_HITS_SCHEMA.empty_table()]
    for dim, queries in _group_by_dimension(band, "vector"):
        if dim not in blocks_by_dim:
            continue
        codes = QuantizedVectors.from_blocks(blocks_by_dim[dim], dim)
        vectors = to_matrix(queries["vector"], dim)
        query_nos = queries["query_no"].to_numpy()
        query_ids = queries["id"].to_numpy()
        min_scores = queries["floor"].fill_null(-np.inf).to_numpy()
        for query_idx, ids, scores in codes.reranked(
            query_ids, vectors, coding.rotation(dim), k, confidence, min_scores
        ):
            top = np.lexsort((ids, -scores, query_idx))[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            top = top[~(scores[top] < min_scores[query_idx[top]])]
            hits.append(
                pa.table(
                    [
                        query_nos[query_idx[top]],
                        query_ids[query_idx[top]],
                        ids[top],
                        scores[top],
                    ],
                    _HITS_SCHEMA,
                )
            )
    return pa.concat_tables(hits).combine_chunks()
