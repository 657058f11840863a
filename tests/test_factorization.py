"""Tests that an ALS step is exact for every strategy used to look up the fixed factors."""

import numpy as np
import pytest

from clipwise.operators import factorization, joins
from clipwise.session import configured, create_local_df
from clipwise.sources import task_files
from tests.shuffles import measure_shuffle

USERS = np.random.default_rng(0).normal(size=(200, 4))
RATINGS = np.random.default_rng(1).integers(3, size=(60, len(USERS)))


@pytest.mark.parametrize("way", ["broadcast", "one page", "pages", "join"])
def test_als_step_is_exact_and_shuffles_ratings_only_for_join_fallback(
    spark, monkeypatch, way
):
    if way != "broadcast":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    if way == "pages":
        monkeypatch.setattr(factorization, "_PAGE_VECTORS", 30)
        monkeypatch.setattr(factorization, "_PAIRS_PER_BLOCK", 1000)
    if way == "join":
        monkeypatch.setattr(task_files, "_SEEKABLE_SCHEMES", ())
    pairs = [
        (str(user), str(video), float(rating))
        for (video, user), rating in np.ndenumerate(RATINGS)
        if rating
    ]
    ratings_df = create_local_df(
        spark,
        [*pairs, ("unknown", "7", 1.0)],
        "user_id string, video_id string, rating double",
    )
    partitioned = factorization.range_partition_pairs(
        ratings_df, "video_id", "user_id", n_tiles=3
    )
    user_factors_df = create_local_df(
        spark,
        ((str(user), row) for user, row in enumerate(USERS)),
        "id string, vector array<double>",
    )
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "700"):
        video_factors, _, n_shuffled_rows = measure_shuffle(
            spark,
            lambda: factorization.solve_factors(
                partitioned, user_factors_df, 4, 3
            ).collect(),
        )

    assert sorted(int(video) for video, _ in video_factors) == list(range(len(RATINGS)))
    for video, vector in video_factors:
        extra_confidence = 5 * RATINGS[int(video)]
        normal_matrix = (
            USERS.T * (1 + extra_confidence)
        ) @ USERS + 0.5 * np.count_nonzero(extra_confidence) * np.eye(4)
        assert vector == pytest.approx(
            np.linalg.solve(
                normal_matrix, ((extra_confidence > 0) + extra_confidence) @ USERS
            )
        )
    assert (n_shuffled_rows < len(pairs) / 10) == (way != "join")
