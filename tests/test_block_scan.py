"""Tests that batch vector search is exact for any split into blocks and pages, with bounded shuffle size and memory."""

import numpy as np
import pyarrow as pa
import pytest

from clipwise.functions.matrices import to_vectors, normalize_rows
from clipwise.operators import cell_scan, indexing, search
from clipwise.operators.search import VectorIndex
from clipwise.settings import IndexSettings
from clipwise.sources import task_files
from tests.shuffles import measure_shuffle

DIM, K = 256, 5
MATRIX = np.random.default_rng(0).normal(size=(600, DIM))


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(cell_scan, "TILE_VALUES", 120 * DIM)
    monkeypatch.setattr(cell_scan, "BROADCAST_QUERIES", 0)


def _build_index(spark, matrix) -> VectorIndex:
    df = spark.createDataFrame(
        pa.table({"id": np.arange(len(matrix)), "vector": to_vectors(matrix)})
    )
    return VectorIndex(df, "id", matrix.shape[1])


def _assert_nearest(hits, matrix, k=K):
    points = normalize_rows(matrix)
    squared_norms = (points**2).sum(axis=1)
    distances = np.round(
        squared_norms[:, None] + squared_norms - 2 * points @ points.T, 9
    )
    hits = hits.sort_by(
        [(column, "ascending") for column in ("query_id", "distance", "item_id")]
    )
    assert (
        hits["item_id"].to_pylist()
        == distances.argsort(kind="stable")[:, :k].ravel().tolist()
    )
    np.testing.assert_allclose(
        hits["distance"], np.sort(distances)[:, :k].ravel(), atol=2e-9
    )


def test_exact_search_shuffles_queries_once_and_does_not_shuffle_items(spark):
    index = _build_index(spark, MATRIX)
    hits, shuffle_bytes, _ = measure_shuffle(
        spark, lambda: index.search(index.as_queries(), K).toArrow()
    )
    _assert_nearest(hits, MATRIX)
    assert shuffle_bytes < 1.5 * MATRIX.nbytes


def test_clustered_search_shuffles_each_vector_once_regardless_of_probe_count(spark):
    index = indexing.build_index(
        _build_index(spark, MATRIX).rows,
        "id",
        DIM,
        IndexSettings("clustered", 12, n_probe=12),
    )
    hits, shuffle_bytes, _ = measure_shuffle(
        spark, lambda: index.search(index.as_queries(), K).toArrow()
    )
    _assert_nearest(hits, MATRIX)
    assert shuffle_bytes < 2.5 * MATRIX.nbytes


@pytest.mark.parametrize("schemes", [("file",), ()])
@pytest.mark.parametrize("pruning_from", [1, 10**6])
def test_breaks_ties_by_lowest_id_across_pages_with_or_without_shared_files(
    spark, monkeypatch, pruning_from, schemes
):
    monkeypatch.setattr(search, "PRUNING_FROM_ROWS", pruning_from)
    monkeypatch.setattr(task_files, "_SEEKABLE_SCHEMES", schemes)
    matrix = np.random.default_rng(1).integers(-1, 2, (2500, 5)).astype(float)
    index = VectorIndex(_build_index(spark, matrix).rows.repartition(2), "id", 5)
    _assert_nearest(index.search(index.as_queries(), 15).toArrow(), matrix, 15)


@pytest.mark.parametrize("pruning_from", [1, 10**6])
def test_tasks_emit_only_top_k_hits_per_query(spark, monkeypatch, pruning_from):
    monkeypatch.setattr(search, "PRUNING_FROM_ROWS", pruning_from)
    index = _build_index(spark, MATRIX)
    items = index.rows.selectExpr("id AS item_id", "vector", "0 AS cell_no")
    _assert_nearest(
        search.search_exact(index.as_queries(), items, DIM, K).toArrow(), MATRIX
    )


def test_recall_sweep_does_not_replicate_vectors_per_tile(spark):
    index = indexing.build_index(
        _build_index(spark, MATRIX).rows, "id", DIM, IndexSettings("clustered", 12)
    )
    sweep, shuffle_bytes, _ = measure_shuffle(
        spark,
        lambda: indexing.compute_recall_by_probes(
            index, index.as_queries(), K, [12]
        ).collect(),
    )
    assert (
        sweep == [(12, len(MATRIX), 12, 1.0, 1.0)] and shuffle_bytes < 2 * MATRIX.nbytes
    )


def test_repeated_searches_reuse_stored_vectors(spark, monkeypatch):
    index = _build_index(spark, MATRIX)
    original_in_cells = search._in_cells
    write_calls = []
    monkeypatch.setattr(
        search,
        "_in_cells",
        lambda *args: write_calls.append(args) or original_in_cells(*args),
    )
    hit_batches = (
        index.search(index.as_queries().filter(f"query_id % 2 = {parity}"), K).toArrow()
        for parity in range(2)
    )
    _assert_nearest(pa.concat_tables(hit_batches), MATRIX)
    assert len(write_calls) == 1
