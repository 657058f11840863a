"""Tests for vector search and clustered indexes against brute-force results."""

from collections import defaultdict

import numpy as np
import pytest

from clipwise.operators import cell_scan, clustering, indexing, search
from clipwise.operators.search import VectorIndex
from clipwise.plans import similarity
from clipwise.session import configured, create_local_df
from clipwise.settings import IndexSettings
from clipwise.sources.raw import RawData
from tests.vectors import (
    pairwise_squared_distances,
    recall,
    l2_normalize,
    load_unit_vectors,
)

DIM = 6


@pytest.fixture(scope="module")
def points():
    """Return vectors with few distinct values, to force distance ties. A third are duplicates and some are zero."""
    matrix = np.random.default_rng(3).integers(-2, 3, (600, DIM)).astype(float)
    matrix[::3], matrix[1::100] = matrix[0], 0
    return {
        f"{'zé😀Ａ'[number % 4]}{number}": vector
        for number, vector in enumerate(matrix)
    }


@pytest.fixture(params=["broadcast", "tiles", "pruned tiles"])
def any_size(request, spark, monkeypatch):
    """Lower the size thresholds so that a small table exercises each search strategy."""
    if request.param != "broadcast":
        monkeypatch.setattr(cell_scan, "TILE_VALUES", 90 * DIM)
    if request.param == "pruned tiles":
        monkeypatch.setattr(search, "PRUNING_FROM_ROWS", 1)
        monkeypatch.setattr(clustering, "VECTORS_PER_CELL", 6.7)
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "16"):
        yield


@pytest.fixture(scope="module")
def catalog(large_dir):
    return load_unit_vectors(large_dir, "videos", "video_embedding", 768)


@pytest.fixture(scope="module")
def large_index(spark, large_dir, tmp_path_factory):
    return similarity.index_videos(
        spark, large_dir, str(tmp_path_factory.mktemp("index"))
    )


def _make_vectors_df(spark, vectors):
    return create_local_df(spark, vectors.items(), "id string, vector array<double>")


def _normalize_vectors(vectors):
    return {vector_id: l2_normalize(vector) for vector_id, vector in vectors.items()}


def _collect_taste_vectors(spark, data_dir):
    rows = similarity.taste_vectors(spark, data_dir).collect()
    return {row.user_id: l2_normalize(np.array(row.taste_vector)) for row in rows}


def _group_hits_by_query(hits_df):
    items_by_query = defaultdict(list)
    for hit in hits_df.orderBy("rank_no").collect():
        items_by_query[hit.query_id].append(hit.item_id)
    return items_by_query


def test_exact_neighbors_break_ties_by_id_and_exclude_self(spark, points, any_size):
    actual = _group_hits_by_query(
        VectorIndex(_make_vectors_df(spark, points), "id", DIM).neighbors(7)
    )
    for query_id, distances in zip(
        points,
        pairwise_squared_distances(
            _normalize_vectors(points), _normalize_vectors(points)
        ),
        strict=True,
    ):
        assert (
            actual[query_id]
            == [
                item_id
                for _, item_id in sorted(zip(distances, points, strict=True))
                if item_id != query_id
            ][:7]
        )


def test_clustered_search_is_exact_within_probed_cells(spark, points, any_size):
    index = indexing.build_index(
        _make_vectors_df(spark, points),
        "id",
        DIM,
        IndexSettings("clustered", n_cells=40, n_probe=3),
    )
    cell_by_id = dict(index.rows.select("id", "cell_no").collect())
    probed_cells = np.argsort(
        pairwise_squared_distances(
            _normalize_vectors(points), dict(enumerate(index.centres))
        ),
        kind="stable",
    )[:, :3]
    actual = _group_hits_by_query(index.search(index.as_queries(), 25))
    for query_id, distances, cells in zip(
        points,
        pairwise_squared_distances(
            _normalize_vectors(points), _normalize_vectors(points)
        ),
        probed_cells.tolist(),
        strict=True,
    ):
        assert (
            actual[query_id]
            == [
                item_id
                for _, item_id in sorted(zip(distances, points, strict=True))
                if cell_by_id[item_id] in cells
            ][:25]
        )


def test_distance_bounds_prune_distant_cells_without_missing_neighbors(spark):
    rng = np.random.default_rng(8)
    blobs = np.repeat(rng.normal(size=(20, 32)), 30, axis=0) + rng.normal(
        0, 0.2, (600, 32)
    )
    vectors = {str(i): vector for i, vector in enumerate(blobs)}
    index = indexing.build_index(
        _make_vectors_df(spark, vectors),
        "id",
        32,
        IndexSettings("clustered", n_cells=80),
    )
    candidate_cells = clustering.cells_within_distance(
        "reach", index.centres, clustering.compute_cell_radii(index.rows, index.centres)
    )
    rows = (
        index.rows.selectExpr("*", "0.3D AS reach")
        .select("id", "cell_no", candidate_cells.alias("cells"))
        .collect()
    )
    rows.sort(key=lambda row: int(row.id))
    for row, is_neighbor in zip(
        rows,
        pairwise_squared_distances(
            _normalize_vectors(vectors), _normalize_vectors(vectors)
        )
        <= 0.3,
        strict=True,
    ):
        assert {rows[i].cell_no for i in np.flatnonzero(is_neighbor)} <= set(row.cells)
    assert np.mean([len(row.cells) for row in rows]) < 20


def test_scanned_fraction_decreases_as_table_grows(spark):
    def compute_scanned_fractions(n_vectors):
        points = l2_normalize(
            np.random.default_rng(n_vectors).normal(size=(n_vectors, 3))
        )
        index = indexing.build_bulk_index(
            _make_vectors_df(spark, {str(i): point for i, point in enumerate(points)}),
            "id",
            3,
        )
        # On the unit sphere, about 20 vectors fall within this squared distance.
        queries_df = index.rows.selectExpr("*", f"{80 / n_vectors}D AS reach").limit(
            300
        )
        exact_search_cells = clustering.cells_within_distance(
            "reach",
            index.centres,
            clustering.compute_cell_radii(index.rows, index.centres),
        )
        cells_df = queries_df.select(
            exact_search_cells,
            clustering.probe_cells_column(
                index.centres, index.n_probe, index.probe_margin
            ),
        )
        return np.mean(
            [list(map(len, row)) for row in cells_df.collect()], axis=0
        ) / len(index.centres)

    assert (compute_scanned_fractions(8000) < compute_scanned_fractions(1000) / 4).all()


def test_per_vector_bounds_preserve_neighbors_and_skip_most_comparisons(
    spark, large_dir, monkeypatch
):
    monkeypatch.setattr(search, "PRUNING_FROM_ROWS", 1)
    users = load_unit_vectors(large_dir, "users", "initial_embedding", 128)
    n_comparisons = spark.sparkContext.accumulator(0)
    vectors_df = similarity.user_vectors(RawData(spark, large_dir))
    hits_df = search.search_exact(
        vectors_df.toDF("query_id", "vector"),
        vectors_df.toDF("item_id", "vector"),
        128,
        20,
        n_comparisons,
    )
    actual = (
        hits_df.toPandas()
        .sort_values(["distance", "item_id"])
        .groupby("query_id")
        .item_id.agg(list)
    )
    for user_id, distances in zip(
        users,
        pairwise_squared_distances(users, dict(sorted(users.items()))),
        strict=True,
    ):
        assert (
            actual[user_id][:20]
            == actual.index[np.argsort(distances, kind="stable")[:20]].tolist()
        )
    assert n_comparisons.value < 0.25 * len(users) ** 2


@pytest.mark.parametrize("data", ["users", "noise"])
def test_two_level_index_exceeds_flat_cell_limit_and_preserves_recall(
    spark, large_dir, monkeypatch, data
):
    noise = {
        str(i): vector
        for i, vector in enumerate(np.random.default_rng(5).normal(size=(8000, 48)))
    }
    vectors, dim = (
        (load_unit_vectors(large_dir, "users", "initial_embedding", 128), 128)
        if data == "users"
        else (noise, 48)
    )
    # Target about 167 cells for both datasets, so that there are more regions than a query must probe.
    monkeypatch.setattr(clustering, "VECTORS_PER_CELL", len(vectors) / 167)
    monkeypatch.setattr(clustering, "MAX_CENTRE_VALUES", 20 * dim)
    monkeypatch.setattr(indexing, "MAX_FLAT_CELLS", 20)
    monkeypatch.setattr(cell_scan, "TILE_VALUES", 2000 * dim)
    index = indexing.build_bulk_index(_make_vectors_df(spark, vectors), "id", dim)
    cells_per_region = [
        size for _, size in index.centres.lower.groupBy("region").count().collect()
    ]
    assert (
        sum(cells_per_region) >= 167
        and max(cells_per_region) < 50
        and sum(index.cell_sizes()) == len(vectors)
    )
    queries = dict(list(vectors.items())[:1000])
    hits_df = index.neighbors(19, of=_make_vectors_df(spark, queries).select("id"))
    assert (
        recall(
            hits_df,
            _normalize_vectors(queries),
            _normalize_vectors(vectors),
            19,
            others_only=True,
        )
        >= 0.9
    )


def test_query_dimension_mismatch_raises(spark, points):
    with pytest.raises(ValueError, match=f"must have {DIM} values"):
        VectorIndex(_make_vectors_df(spark, points), "id", DIM).search(
            _make_vectors_df(spark, {"q": [1.0]}).toDF("query_id", "vector"), 1
        )


def test_fewer_distinct_vectors_than_cells(spark):
    vectors_df = _make_vectors_df(spark, {str(i): [1.0, i % 2] for i in range(50)})
    index = indexing.build_index(
        vectors_df, "id", 2, IndexSettings("clustered", n_cells=5)
    )
    assert len(index.centres) == 5
    assert index.cell_sizes() == [25, 25, 0, 0, 0]


def test_queries_probe_enough_cells_on_unclustered_vectors(spark):
    noise = {
        str(i): vector
        for i, vector in enumerate(np.random.default_rng(5).normal(size=(2500, 48)))
    }
    index = indexing.build_bulk_index(_make_vectors_df(spark, noise), "id", 48)
    assert (
        recall(
            index.neighbors(10),
            _normalize_vectors(noise),
            _normalize_vectors(noise),
            10,
            others_only=True,
        )
        >= 0.9
    )


def test_index_excludes_invalid_vectors_and_assigns_duplicates_to_same_cell(
    spark, odd_dir
):
    videos = load_unit_vectors(odd_dir, "videos", "video_embedding", 768)
    rows_by_id = {
        row.video_id: row
        for row in similarity.clustered_index_build(spark, odd_dir).collect()
    }
    cells = np.array([rows_by_id[video_id].cell_no for video_id in videos])
    assert rows_by_id.keys() == videos.keys() and all(
        0 <= row.distance <= 4 for row in rows_by_id.values()
    )
    assert (cells[:, None] == cells)[
        pairwise_squared_distances(videos, videos) == 0
    ].all()
    unchanged_rows = (
        similarity.clustered_index_upsert(spark, odd_dir)
        .where("change_kind = 'kept'")
        .collect()
    )
    assert unchanged_rows and all(
        row.cell_before == row.cell_after == rows_by_id[row.video_id].cell_no
        for row in unchanged_rows
    )


def test_recall_of_clustered_search(spark, large_dir, large_index, catalog, tmp_path):
    requests_df = RawData(spark, large_dir)["candidate_requests"]
    queries = load_unit_vectors(large_dir, "candidate_requests", "query_embedding", 768)
    result_store = similarity.search_videos(
        requests_df, large_index.folder, str(tmp_path)
    )
    assert recall(result_store.read("hits"), queries, catalog, 100) >= 0.9
    assert result_store.read("unanswered").count() == requests_df.count() - len(queries)


def test_recall_of_related_videos(spark, large_dir, catalog):
    assert (
        recall(
            similarity.related_videos_approx(spark, large_dir),
            catalog,
            catalog,
            20,
            others_only=True,
        )
        >= 0.9
    )


def test_recall_of_similar_users(spark, large_dir):
    users = load_unit_vectors(large_dir, "users", "initial_embedding", 128)
    assert (
        recall(
            similarity.similar_users_approx(spark, large_dir),
            users,
            users,
            19,
            others_only=True,
        )
        >= 0.9
    )


def test_recall_of_taste_candidates(spark, large_dir, catalog):
    taste_vectors = _collect_taste_vectors(spark, large_dir)
    assert (
        recall(
            similarity.taste_vector_candidates(spark, large_dir),
            taste_vectors,
            catalog,
            100,
        )
        >= 0.9
    )


def test_approximate_search_with_few_cells_is_exact_on_edge_case_vectors(
    spark, odd_dir
):
    videos = load_unit_vectors(odd_dir, "videos", "video_embedding", 768)
    users = load_unit_vectors(odd_dir, "users", "initial_embedding", 128)
    queries = load_unit_vectors(odd_dir, "candidate_requests", "query_embedding", 768)
    taste_vectors = _collect_taste_vectors(spark, odd_dir)
    assert (
        recall(similarity.vector_search_clustered(spark, odd_dir), queries, videos, 100)
        == 1
    )
    assert (
        recall(
            similarity.taste_vector_candidates(spark, odd_dir),
            taste_vectors,
            videos,
            100,
        )
        == 1
    )
    assert (
        recall(
            similarity.related_videos_approx(spark, odd_dir),
            videos,
            videos,
            20,
            others_only=True,
        )
        == 1
    )
    assert (
        recall(
            similarity.similar_users_approx(spark, odd_dir),
            users,
            users,
            19,
            others_only=True,
        )
        == 1
    )


def test_recall_sweep_matches_brute_force(spark, points):
    index = indexing.build_index(
        _make_vectors_df(spark, points),
        "id",
        DIM,
        IndexSettings("clustered", n_cells=12),
    )
    cell_by_id = dict(index.rows.select("id", "cell_no").collect())
    vectors_by_id = _normalize_vectors(dict(sorted(points.items())))
    cells = np.array([cell_by_id[vector_id] for vector_id in vectors_by_id])
    probe_ranks = np.argsort(
        np.argsort(
            pairwise_squared_distances(vectors_by_id, dict(enumerate(index.centres))),
            kind="stable",
        )
    )[:, cells]
    neighbor_probe_ranks = np.take_along_axis(
        probe_ranks,
        np.argsort(
            pairwise_squared_distances(vectors_by_id, vectors_by_id), kind="stable"
        )[:, :30],
        axis=1,
    )
    for row in indexing.compute_recall_by_probes(
        index, index.as_queries(), 30, [1, 4, 99]
    ).collect():
        assert row[1:] == pytest.approx(
            (
                600,
                12,
                (neighbor_probe_ranks < row.n_probe).mean(),
                (probe_ranks < row.n_probe).mean(),
            )
        )


def test_ten_probes_meet_recall_target_on_catalog(spark, large_dir):
    sweep = {
        row.n_probe: row
        for row in similarity.index_recall_sweep(spark, large_dir).collect()
    }
    assert sweep[10].recall >= 0.9 and sweep[10].scanned_share < 0.25
    assert sweep[1024].recall == sweep[1024].scanned_share == 1
