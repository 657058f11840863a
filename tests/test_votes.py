"""Tests that similar users' votes are aggregated in one shuffle and that skewed neighborhoods are split."""

from collections import Counter

import numpy as np

from clipwise.functions.matrices import normalize_rows
from clipwise.operators import strategies
from clipwise.operators.search import VectorIndex
from clipwise.session import configured, create_local_df
from clipwise.settings import NUM_NEIGHBORS
from tests.shuffles import measure_shuffle

MATRIX = np.random.default_rng(0).normal(size=(200, 8))
WATCHED = np.random.default_rng(1).integers(5000, size=(len(MATRIX), 40)).astype(str)
K = 50


def _collect_collaborative_lists(spark) -> dict:
    users = create_local_df(
        spark, enumerate(MATRIX), "user_id int, vector array<double>"
    )
    views = (
        (user, video)
        for user, videos in enumerate(WATCHED.tolist())
        for video in videos
    )
    views = create_local_df(spark, views, "user_id int, video_id string")
    return dict(
        strategies.build_collaborative_lists(
            VectorIndex(users, "user_id", 8), views, K
        ).collect()
    )


def _reference_vote_counts() -> dict:
    neighborhoods = np.argsort(-normalize_rows(MATRIX) @ normalize_rows(MATRIX).T)[
        :, 1 : NUM_NEIGHBORS + 1
    ]
    vote_counts = (
        Counter(WATCHED[neighbors].ravel().tolist()) for neighbors in neighborhoods
    )
    return dict(
        enumerate(
            sorted(votes.items(), key=lambda vote: (-vote[1], vote[0]))[:K]
            for votes in vote_counts
        )
    )


def test_only_top_vote_counts_per_neighborhood_are_reshuffled(spark):
    with configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual, _, n_shuffled = measure_shuffle(
            spark, lambda: _collect_collaborative_lists(spark)
        )
    assert (
        actual == _reference_vote_counts()
        and n_shuffled < 1.45 * NUM_NEIGHBORS * WATCHED.size
    )


def test_splitting_neighborhoods_by_video_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(strategies, "_VOTES_PER_TASK", 100)
    assert _collect_collaborative_lists(spark) == _reference_vote_counts()
