"""Tests for physical plan properties that results on small datasets can't reveal."""

import re

import pytest

from clipwise.operators import cell_scan, search
from clipwise.operators.joins import fan_out_join, join_lookup_tables
from clipwise.operators.split import split_train_val
from clipwise.queries import all_queries
from clipwise.sources.raw import RawData

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _get_scanned_columns(plan) -> set[str]:
    return {
        column
        for schema in re.findall("ReadSchema: (.*)", plan)
        for column in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "name",
    [
        "cold_start_candidates",
        "content_candidates",
        "collaborative_candidates",
        "tag_match_candidates",
        "similar_users_exact",
        "weighted_video_sample",
        "diversity_at_k",
        "strategy_weight_sweep",
    ],
)
def test_no_cross_join_forced_broadcast_or_row_wise_python_udf(
    spark, odd_dir, without_broadcasts, monkeypatch, plan_of, name
):
    monkeypatch.setattr(cell_scan, "BROADCAST_QUERIES", 0)
    assert not re.search(
        "Cartesian|Broadcast|BatchEvalPython", plan_of(QUERIES[name](spark, odd_dir))
    )


def test_popular_videos_prunes_columns_and_avoids_global_sort(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["popular_videos"](spark, odd_dir))
    assert _get_scanned_columns(plan) == {"video_id", "view_count", "liked", "shared"}
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name", ["interaction_features_build", "segment_engagement", "content_candidates"]
)
def test_unused_embedding_columns_are_pruned(spark, odd_dir, plan_of, name):
    assert not {"initial_embedding", "video_embedding"} & _get_scanned_columns(
        plan_of(QUERIES[name](spark, odd_dir))
    )


def test_train_val_split_uses_predicate_pushdown(spark, sample_dir, plan_of):
    for split_df in split_train_val(RawData(spark, sample_dir)["interactions"]):
        plan = plan_of(split_df)
        assert "Exchange" not in plan and re.search(
            r"PushedFilters: .*Than(OrEqual)?\(event_time", plan
        )


@pytest.mark.parametrize(
    "name", ["video_embedding_assembly", "tag_tfidf", "interest_one_hot"]
)
def test_applying_vocabulary_does_not_shuffle(spark, odd_dir, plan_of, name):
    assert "Exchange" not in plan_of(QUERIES[name](spark, odd_dir))


def test_fan_out_join_shuffles_each_side_once(spark, plan_of):
    joined_df = fan_out_join(
        spark.range(99).selectExpr("id", "id % 2 AS key"),
        spark.range(2).toDF("key"),
        "key",
        "id",
    )
    assert plan_of(joined_df).count("- Exchange") == 2


@pytest.mark.parametrize(
    ("n_vectors", "join"), [(1000, "BroadcastHashJoin"), (100_000, "SortMergeJoin")]
)
def test_vectors_are_broadcast_based_on_actual_size(spark, plan_of, n_vectors, join):
    vectors_df = spark.range(n_vectors).selectExpr(
        "id", "array_repeat(double(id), 768) AS vector"
    )
    assert join in plan_of(
        join_lookup_tables(
            spark.range(10), {"id": vectors_df}, "id", row_bytes={"id": 8 * 768}
        )
    )


def test_hits_are_limited_to_top_k_before_shuffle(spark, odd_dir, plan_of):
    users_df = RawData(spark, odd_dir)["users"].filter("size(initial_embedding) = 128")
    index = search.VectorIndex(
        users_df.withColumnRenamed("initial_embedding", "vector"), "user_id", 128
    )
    plan = plan_of(index.neighbors(5))
    assert "row_number(), 5, Partial" in plan and plan.count("+- Exchange") == 1
