"""Tests that compare each exact query with its reference SQL, plus fixtures for running queries on empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from clipwise.plans import (
    candidates_sql,
    evaluation_sql,
    features_sql,
    incremental_sql,
    reports_sql,
    similarity_sql,
)
from clipwise.queries import all_queries
from clipwise.session import configured
from clipwise.streaming import results_sql
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()

REFERENCE_SQL = {
    "chunked_dataset_append": incremental_sql.STORED_CHUNKS,
    "video_catalog_upsert": incremental_sql.CURRENT_CATALOG,
    "video_stats_incremental_merge": incremental_sql.MERGED_VIDEO_STATISTICS,
    "feature_store_build": features_sql.TRAINING_SET_SUMMARY,
    "feature_store_refresh": features_sql.REFRESHED_FEATURES,
    "user_features_build": features_sql.USER_FEATURES,
    "video_features_build": features_sql.VIDEO_FEATURES,
    "interaction_features_build": features_sql.INTERACTION_FEATURES,
    "training_sets_export": features_sql.TRAINING_ROWS,
    "fitted_state_export": features_sql.FITTED_STATE,
    "new_user_features": features_sql.ARRIVING_USER_FEATURES,
    "new_video_features": features_sql.ARRIVING_VIDEO_FEATURES,
    "validation_features_train_only": features_sql.VALIDATION_FEATURES,
    "interest_frequency": features_sql.INTEREST_FREQUENCY,
    "interest_one_hot": features_sql.INTEREST_FLAGS,
    "tag_vocabulary": features_sql.TAG_VOCABULARY,
    "tag_tfidf": features_sql.TAG_WEIGHTS,
    "user_embedding_assembly": features_sql.USER_EMBEDDINGS,
    "video_embedding_assembly": features_sql.VIDEO_EMBEDDINGS,
    "vector_search_exact": similarity_sql.NEAREST_VIDEOS,
    "similar_users_exact": similarity_sql.NEAREST_USERS,
    "taste_vectors": similarity_sql.TASTE_VECTORS,
    "retrieval_index_build": candidates_sql.RETRIEVAL_INDEX,
    "hybrid_candidates_batch": candidates_sql.HYBRID_LISTS,
    "default_candidates_all_users": candidates_sql.DEFAULT_LISTS,
    "cold_start_candidates": candidates_sql.COLD_START_LISTS,
    "popular_videos": candidates_sql.POPULAR_VIDEOS,
    "content_candidates": candidates_sql.CONTENT_LISTS,
    "collaborative_candidates": candidates_sql.COLLABORATIVE_LISTS,
    "tag_match_candidates": candidates_sql.TAG_MATCHES,
    "strategy_contribution": candidates_sql.STRATEGY_CONTRIBUTION,
    "relevance_weights": candidates_sql.RELEVANCE_WEIGHTS,
    "hit_rate_at_k": evaluation_sql.HIT_RATE,
    "ndcg_at_k": evaluation_sql.NDCG,
    "diversity_at_k": evaluation_sql.LIST_DIVERSITY,
    "catalog_coverage": evaluation_sql.CATALOG_COVERAGE,
    "strategy_backtest": evaluation_sql.STRATEGY_BACKTEST,
    "strategy_weight_sweep": evaluation_sql.HIT_RATE_BY_WEIGHTS,
    "segment_engagement": reports_sql.SEGMENT_ENGAGEMENT,
    "viewing_habits_by_activity": reports_sql.VIEWING_HABITS,
    "signals_by_watch_share": reports_sql.SIGNALS_BY_WATCH_SHARE,
    "ab_ctr_significance": reports_sql.CLICK_RATE_TEST,
    "ab_watch_time_significance": reports_sql.WATCH_TIME_TEST,
    "model_score_drift": reports_sql.SCORE_DRIFT,
    "stream_interaction_ingest": results_sql.FIRST_DELIVERED_INTERACTIONS,
    "stream_late_rows": results_sql.LATENESS_BY_CHUNK,
    "stream_user_profile_upsert": results_sql.CURRENT_PROFILES,
    "stream_hourly_metrics": results_sql.HOURLY_METRICS,
    "stream_sliding_category_metrics": results_sql.CATEGORY_METRICS,
    "stream_user_stats_upsert": results_sql.VIEWER_STATISTICS,
    "stream_trending_videos": results_sql.TRENDING_VIDEOS,
    "stream_serving_alerts": results_sql.SERVING_ALERTS,
    "stream_sessions": results_sql.SESSIONS,
    "stream_feature_enrichment": results_sql.ENRICHED_PLAYBACKS,
    "stream_list_attribution": results_sql.DAILY_ATTRIBUTION,
    "stream_vector_search": results_sql.NEAREST_VIDEO_LISTS,
}

# Expected row counts on empty input; all other queries return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "fitted_state_export": 28,
    "index_recall_sweep": 6,
    "strategy_contribution": 4,
    "strategy_backtest": 9,
    "strategy_weight_sweep": 27,
    "model_validation_report": 3,
}


def _run_queries_in_parallel(request, spark, data_dir) -> dict[str, Future]:
    """Run the queries for the selected tests that use this fixture. Running them serially would leave most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda name: QUERIES[name](spark, data_dir).toArrow(), name
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return _run_queries_in_parallel(request, spark, sample_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        return _run_queries_in_parallel(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return _run_queries_in_parallel(request, spark, empty_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(sample_results, sample_dir, name):
    assert_same_rows(
        sample_results[name].result(), run_sql(sample_dir, REFERENCE_SQL[name])
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases_with_shuffle_joins(
    odd_results, odd_dir, name
):
    assert_same_rows(odd_results[name].result(), run_sql(odd_dir, REFERENCE_SQL[name]))
