"""Tests for transformer ranker training and the recommendation and evaluation jobs that use the model."""

import math
from dataclasses import replace

import numpy as np
import pytest

from clipwise.cli import main
from clipwise.plans import candidates_sql, ranker
from clipwise.plans.features import build_features, write_watch_histories
from clipwise.session import configured
from clipwise.settings import FeatureSettings, RankerSettings
from clipwise.sources.store import Store
from tests.compare import assert_same_rows, run_sql
from tests.scores import run_sql_with_split
from tests.tables import make_edge_case_rows, write_tables

TINY_RANKER = RankerSettings(
    n_layers=1, n_heads=2, hidden_dim=8, batch_size=32, epochs=3, patience=3
)


@pytest.fixture(scope="module")
def odd_sets(spark, odd_dir, tmp_path_factory):
    features_dir = str(tmp_path_factory.mktemp("features"))
    return build_features(
        spark, odd_dir, features_dir, FeatureSettings(hide_outcomes=True)
    ).folder


@pytest.fixture(scope="module")
def odd_model(spark, odd_sets, tmp_path_factory):
    return ranker.train_ranker(
        spark, odd_sets, str(tmp_path_factory.mktemp("model")), TINY_RANKER
    )


def _ndcg_lift_over_random(eval_store) -> float:
    sessions = eval_store.read("sessions").where("k = 10").toPandas()
    cumulative_discounts = np.cumsum(1 / np.log2(np.arange(2, 12)))
    discount_sum, ideal_dcg = (
        cumulative_discounts[np.minimum(count, 10) - 1]
        for count in (sessions.n_videos, sessions.n_relevant)
    )
    return sessions.ndcg.mean() / np.mean(
        sessions.n_relevant / sessions.n_videos * discount_sum / ideal_dcg
    )


def test_outcome_change_affects_only_history_model_scores_of_later_views(
    spark, odd_dir, odd_sets, tmp_path
):
    first_chunks_sql = (
        "SELECT interaction_id, min(chunk_no) AS chunk_no FROM interactions GROUP BY 1"
    )
    views = run_sql_with_split(
        odd_dir,
        f"SELECT DISTINCT * FROM val SEMI JOIN ({first_chunks_sql}) USING (interaction_id, chunk_no)",
    )
    event_times = views.to_pandas().set_index("interaction_id").event_time.sort_index()
    rows = make_edge_case_rows()
    cutoff = event_times.quantile(0.5, "lower")
    outcome = {"liked": True, "watch_time_ratio": 0.77}
    rows["interactions"] = [
        row | outcome if row["event_time"] >= cutoff else row
        for row in rows["interactions"]
    ]
    changed_dir = write_tables(tmp_path / "changed", **rows)
    scores = []
    (tmp_path / "tiny.toml").write_text(
        "[ranker]\nn_layers = 1\nhidden_dim = 8\nbatch_size = 32\nepochs = 2"
    )
    for raw_dir, features_dir in (
        (odd_dir, odd_sets),
        (changed_dir, ranker.build_leakage_free_sets(spark, changed_dir).folder),
    ):
        output_dir = f"{tmp_path}/{len(scores)}"
        write_watch_histories(spark, raw_dir, f"{output_dir}/histories")
        main(
            [
                "--config",
                f"{tmp_path}/tiny.toml",
                "compare-history",
                features_dir,
                f"{output_dir}/histories",
                output_dir,
            ]
        )
        scores_pdf = Store(spark, output_dir).read("scores").toPandas()
        scores.append(
            scores_pdf.set_index("interaction_id").sort_index().filter(like="score")
        )
    before, after = scores
    assert list(before.index) == list(event_times.index) and before.notna().all(
        axis=None
    )
    is_changed = (before - after).abs() > 1e-6
    assert (
        not is_changed[event_times <= cutoff].any(axis=None)
        and not is_changed.plain_ctr_score.any()
    )
    assert is_changed.ctr_score[event_times > cutoff].mean() > 0.3


def test_default_shard_count_scales_with_training_set_size(spark):
    sizes = 0, 10**6, 10**7, 10**8, 10**11
    assert [
        ranker.get_default_settings(spark, n_examples).n_shards for n_examples in sizes
    ] == [4, 4, 40, 400, 512]


def test_training_resumed_with_different_partitioning_matches_uninterrupted_run(
    spark, odd_sets, odd_model, tmp_path
):
    paused = ranker.train_ranker(
        spark, odd_sets, str(tmp_path), TINY_RANKER, max_epochs=1
    )
    assert len(paused.notes["losses"]) == 1 and "validation_scores" not in paused
    with (
        configured(spark, "spark.sql.shuffle.partitions", "11"),
        configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "25"),
    ):
        resumed = ranker.train_ranker(spark, odd_sets, paused.folder, TINY_RANKER)
    assert resumed.notes["losses"] == pytest.approx(odd_model.notes["losses"])
    assert_same_rows(
        resumed.read("latest").toArrow(), odd_model.read("latest").toArrow()
    )


def test_training_reduces_training_loss_even_with_random_labels(spark, odd_model):
    saved_model = ranker.SavedRanker.load(spark, odd_model.folder)
    network = saved_model.ranker
    initial_weights = saved_model.ranker.matrices(
        saved_model.ranker.initial_state().values[0]
    )
    examples = network.examples(saved_model.features.read("train"))
    assert network.loss(examples, saved_model.weights) < network.loss(
        examples, initial_weights
    )


def test_training_stops_early_when_loss_plateaus(spark, odd_sets, tmp_path):
    zero_lr_settings = replace(TINY_RANKER, learning_rate=0.0, epochs=50, patience=2)
    assert (
        len(
            ranker.train_ranker(spark, odd_sets, str(tmp_path), zero_lr_settings).notes[
                "losses"
            ]
        )
        == 3
    )


def test_recommendations_rank_training_period_candidates_by_score(
    spark, odd_dir, odd_model, tmp_path
):
    main(["recommend", odd_dir, odd_model.folder, str(tmp_path)])
    ranked = Store(spark, str(tmp_path)).read("recommendations").toArrow()
    expected_sql = f"""
        SELECT request_id, video_id, q.user_id, c.rank_no AS retrieval_rank, min(ctr_score) OVER pair AS ctr_score,
               min(diversity_score) OVER pair AS diversity_score, 0.7 * ctr_score + 0.3 * diversity_score AS rank_score,
               (row_number() OVER (PARTITION BY request_id ORDER BY r.rank_score DESC, c.rank_no))::INT AS rank_no
        FROM ({candidates_sql.HYBRID_LISTS_OF_TRAINING_PERIOD}) c JOIN candidate_requests q USING (request_id)
        LEFT JOIN ranked r USING (request_id, video_id) WINDOW pair AS (PARTITION BY q.user_id, video_id)"""
    assert_same_rows(ranked, run_sql(odd_dir, expected_sql, ranked=ranked))
    assert all(0 < probability < 1 for probability in ranked["ctr_score"].to_pylist())
