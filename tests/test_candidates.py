"""Tests for rank fusion, approximate candidate jobs, tiled operators, sampling and reranking."""

import math
from collections import defaultdict

import numpy as np
import pytest

from clipwise.operators import tiles
from clipwise.plans import (
    candidates,
    candidates_sql,
    evaluation,
    evaluation_sql,
    similarity,
    similarity_sql,
)
from clipwise.plans.features import build_features
from clipwise.settings import RetrievalSettings, Settings
from clipwise.sources.store import Store
from tests.compare import assert_same_rows, run_sql
from tests.stopping import SimulatedCrash, stop_at_commit
from tests.tables import make_edge_case_rows, write_tables
from tests.vectors import load_unit_vectors

SHORT_LIST_SETTINGS = Settings(retrieval=RetrievalSettings(n_candidates=100))
CATALOG_ONLY_SETTINGS = RetrievalSettings(catalog_only=True)


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "GATHERED_VALUES", 60 * 768)


def _assert_ranked(data_dir, actual, partition_key):
    misranked_sql = f"""
        FROM found WINDOW w AS (PARTITION BY {partition_key} ORDER BY rank_no)
        QUALIFY rank_no != row_number() OVER w OR score > lag(score) OVER w"""
    assert len(run_sql(data_dir, misranked_sql, found=actual)) == 0


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (similarity.taste_vectors, similarity_sql.TASTE_VECTORS),
        (evaluation.diversity_at_k, evaluation_sql.LIST_DIVERSITY),
    ],
    ids=["taste", "diversity"],
)
def test_results_are_independent_of_tile_size(spark, odd_dir, tiny_tiles, query, sql):
    assert_same_rows(query(spark, odd_dir).toArrow(), run_sql(odd_dir, sql))


def test_hybrid_candidates_job_count_is_bounded(spark, sample_dir):
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    candidates.hybrid_candidates_batch(spark, sample_dir)
    assert scheduler.numTotalJobs() - jobs_before <= 85


def test_indexed_candidates_have_high_recall(spark, large_dir):
    exact = candidates.hybrid_candidates_batch(spark, large_dir).toArrow()
    approximate = candidates.hybrid_candidates_indexed(spark, large_dir).toArrow()
    recall_sql = """
        SELECT count(f.score) / count(e.score) AS share,
               bool_and((e.rank_no, e.score) IS NOT DISTINCT FROM (f.rank_no, f.score)) FILTER (
                   e.score IS NULL OR with_history IS NOT TRUE AND len(query_embedding) IS DISTINCT FROM 768) AS same
        FROM exact e LEFT JOIN found f USING (request_id, video_id) JOIN candidate_requests USING (request_id)"""
    (result,) = run_sql(
        large_dir, recall_sql, exact=exact, found=approximate
    ).to_pylist()
    assert result["share"] >= 0.9 and result["same"]
    unknown_videos_sql = "FROM found ANTI JOIN videos USING (video_id) ANTI JOIN interactions USING (video_id)"
    assert len(run_sql(large_dir, unknown_videos_sql, found=approximate)) == 0
    _assert_ranked(large_dir, approximate, "request_id")


def test_refreshed_candidates_have_high_recall(spark, large_dir, tmp_path):
    exact_df = candidates.refresh_candidates(
        spark, large_dir, str(tmp_path), SHORT_LIST_SETTINGS
    ).read("candidates")
    approximate_df = candidates.all_user_candidates_refresh(spark, large_dir)
    assert (
        exact_df.join(approximate_df, ["user_id", "video_id"]).count()
        >= 0.9 * exact_df.count()
    )
    _assert_ranked(large_dir, approximate_df.toArrow(), "user_id")


def test_approximate_candidates_are_exact_on_edge_cases_with_few_cells(
    spark, odd_dir, tmp_path
):
    refreshed_df = candidates.all_user_candidates_refresh(spark, odd_dir)
    assert_same_rows(
        refreshed_df.toArrow(),
        run_sql(odd_dir, candidates_sql.EXACT_LISTS_FOR_ALL_USERS),
    )
    catalog_only_sql = f"""
        SELECT request_id, video_id, (row_number() OVER (PARTITION BY request_id ORDER BY e.rank_no))::INT AS rank_no,
               score
        FROM ({candidates_sql.HYBRID_LISTS}) e SEMI JOIN videos USING (video_id)"""
    exact_sql = f"SELECT request_id, video_id, rank_no, score FROM ({candidates_sql.HYBRID_LISTS})"
    assert_same_rows(
        candidates.hybrid_candidates_indexed(spark, odd_dir).toArrow(),
        run_sql(odd_dir, exact_sql),
    )

    feature_store = build_features(
        spark, odd_dir, f"{tmp_path}/features", training_sets=False
    )
    index_store = candidates.build_retrieval_index(
        spark, feature_store.folder, f"{tmp_path}/index"
    )
    candidate_store = candidates.write_request_candidates(
        spark, odd_dir, index_store.folder, f"{tmp_path}/answers", CATALOG_ONLY_SETTINGS
    )
    actual_df = candidate_store.read("candidates").select(
        "request_id", "video_id", "rank_no", "score"
    )
    assert_same_rows(actual_df.toArrow(), run_sql(odd_dir, catalog_only_sql))


def test_crashed_refresh_keeps_previous_candidates_and_resumes(
    spark, odd_dir, empty_dir, tmp_path
):
    def get_stage_versions():
        return [
            Store(spark, str(tmp_path / stage)).version
            for stage in ("features", "index")
        ]

    candidates.refresh_candidates(spark, empty_dir, str(tmp_path), SHORT_LIST_SETTINGS)
    initial_versions = get_stage_versions()
    with stop_at_commit(3), pytest.raises(SimulatedCrash):
        candidates.refresh_candidates(
            spark, odd_dir, str(tmp_path), SHORT_LIST_SETTINGS
        )
    versions_after_crash = get_stage_versions()
    assert (
        versions_after_crash[0] > initial_versions[0]
        and versions_after_crash[1] == initial_versions[1]
    )
    assert Store(spark, str(tmp_path)).read("candidates").isEmpty()

    candidates_df = candidates.refresh_candidates(
        spark, odd_dir, str(tmp_path), SHORT_LIST_SETTINGS
    ).read("candidates")
    assert get_stage_versions()[0] == versions_after_crash[0]
    assert_same_rows(
        candidates_df.toArrow(),
        run_sql(odd_dir, candidates_sql.EXACT_LISTS_FOR_ALL_USERS),
    )


def test_reranking_matches_greedy_reference_implementation(spark, odd_dir, tiny_tiles):
    vectors = {
        video: v
        for video, v in load_unit_vectors(
            odd_dir, "videos", "video_embedding", 768
        ).items()
        if v.any()
    }
    served_lists = {
        row["list_id"]: row["entries"] or []
        for row in make_edge_case_rows()["served_lists"]
    }
    expected = []
    for list_id, entries in sorted(served_lists.items()):
        pool, selected = {}, []
        for entry in filter(None, entries):
            if entry["score"] is not None and entry["video_id"] in vectors:
                pool.setdefault(entry["video_id"], entry["score"])
        while pool and len(selected) < 10:
            diversity = {
                v: np.mean(
                    [1 - vectors[v] @ vectors[other] for other in selected] or [0]
                )
                for v in pool
            }
            rerank_scores = {
                video: round(0.7 * score + 0.3 * diversity[video], 9)
                for video, score in pool.items()
            }
            selected.append(max(rerank_scores, key=rerank_scores.get))
            expected.append(
                (
                    list_id,
                    len(selected),
                    selected[-1],
                    pytest.approx(rerank_scores[selected[-1]], abs=1e-12),
                )
            )
            del pool[selected[-1]]
    assert (
        sorted(map(tuple, evaluation.diversity_rerank(spark, odd_dir).collect()))
        == expected
    )


def test_weighted_sample_draws_from_user_pool_and_ignores_row_order(
    spark, odd_dir, tmp_path
):
    rows = make_edge_case_rows()
    draws = sorted(candidates.weighted_video_sample(spark, odd_dir).collect())
    reversed_dir = write_tables(
        tmp_path, **{name: table[::-1] for name, table in rows.items()}
    )
    assert (
        sorted(candidates.weighted_video_sample(spark, reversed_dir).collect()) == draws
    )

    categories_by_interest = defaultdict(set)
    for pair in rows["interest_categories"]:
        categories_by_interest[pair["interest"]].add(pair["category"])
    for user in rows["users"]:
        interests = [
            interest for interest in user["interests"] or [] if interest is not None
        ]
        categories = set().union(
            *(
                categories_by_interest.get(interest, {"entertainment"})
                for interest in interests
            )
        )
        pool = {
            v["video_id"]
            for v in rows["videos"]
            if v["category"] in categories and (v["view_count"] or 0) > 0
        }
        user_draws = {
            draw.video_id: draw.draw_no
            for draw in draws
            if draw.user_id == user["user_id"]
        }
        assert user_draws.keys() <= pool and sorted(user_draws.values()) == list(
            range(1, min(10, len(pool)) + 1)
        )
