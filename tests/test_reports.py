"""Tests for approximate metrics against exact results, and for A/B test assignment and significance."""

import math

import pytest
from pyspark.sql import functions as F

from clipwise.operators import experiments, monitoring
from clipwise.plans import reports
from tests.compare import run_sql
from tests.tables import timestamp_at, make_df, view


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_reach_is_close_to_exact_counts(spark, data_dir):
    daily_counts_sql = """
        SELECT event_time::DATE AS day, count(*), count(DISTINCT user_id), count(DISTINCT video_id),
               count(DISTINCT session_id) FROM interactions GROUP BY 1"""
    cumulative_users_sql = "(SELECT count(DISTINCT user_id) FROM interactions WHERE event_time::DATE <= day)"
    expected = run_sql(
        data_dir,
        f"SELECT *, {cumulative_users_sql} FROM ({daily_counts_sql}) ORDER BY day",
    ).to_pylist()
    for row, expected_row in zip(
        sorted(reports.daily_reach_approx(spark, data_dir).collect()),
        expected,
        strict=True,
    ):
        day, n_views, *counts = expected_row.values()
        assert row[:2] == (day, n_views) and list(row[2:]) == pytest.approx(
            counts, rel=0.05, abs=3
        )


def test_high_cardinality_reach_estimates_ignore_duplicates_and_row_order(spark):
    df = spark.range(200_000).selectExpr(
        "TIMESTAMP_NTZ '2025-03-03' + make_dt_interval(int(id % 2)) AS event_time",
        "string(id) AS user_id",
        "string(NULL) AS video_id",
        "'' AS session_id",
    )
    baseline = sorted(monitoring.estimate_daily_reach(df).drop("n_views").collect())
    assert (
        sorted(
            monitoring.estimate_daily_reach(df.union(df).repartition(3))
            .drop("n_views")
            .collect()
        )
        == baseline
    )
    assert list(baseline[1][1:]) == pytest.approx([100_000, 0, 1, 200_000], rel=0.05)


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    checks_sql = """
        SELECT count(*) = any_value(n_timed) AND bool_or(latency_ms = p50_ms) AND bool_or(latency_ms = p99_ms)
            AND avg((latency_ms <= p50_ms)::INT) >= 0.499 AND avg((latency_ms < p50_ms)::INT) <= 0.501
            AND avg((latency_ms <= p99_ms)::INT) >= 0.989 AND avg((latency_ms < p99_ms)::INT) <= 0.991
            AND bool_and(meets_target = (p50_ms < 50 AND p99_ms < 100))
        FROM (SELECT DISTINCT *, served_at::DATE AS served_day FROM served_lists WHERE latency_ms IS NOT NULL)
        FULL JOIN found USING (model_name, served_day) GROUP BY model_name, served_day"""
    actual = reports.latency_quantiles_approx(spark, data_dir).toArrow()
    assert run_sql(data_dir, checks_sql, found=actual)[0].to_pylist() == [True] * len(
        actual
    )


def test_arm_assignment_is_balanced_independent_and_deterministic(spark, data_dir):
    assignments_df = reports.ab_traffic_split(spark, data_dir)
    users = (
        assignments_df.groupBy("user_id")
        .pivot("experiment")
        .agg(F.max("arm"))
        .collect()
    )
    for count in (
        sum(user.trial_one == "treatment" for user in users),
        sum(user.trial_two == "treatment" for user in users),
        sum(user.trial_one == user.trial_two for user in users),
    ):
        assert abs(count - len(users) / 2) <= 2.5 * math.sqrt(len(users))
    subset_df = make_df(
        spark, "users", [{"user_id": user.user_id} for user in users[::-3]]
    )
    assert (
        experiments.assign_arms(subset_df, ["trial_two"])
        .exceptAll(assignments_df)
        .isEmpty()
    )


def test_significance_matches_hand_computed_values(spark):
    arms = {"a": "control", "b": "control", "c": "treatment", "d": "treatment"}
    exposures = [
        {"user_id": user, "experiment": "e", "arm": arm, "exposed_at": timestamp_at(0)}
        for user, arm in arms.items()
    ]
    outcomes = [
        ("a", 0, False, 2),
        ("c", 0, True, 10),
        ("d", 5, True, 12),
        ("d", -1, False, 99),
        ("a", 9, False, None),
    ]
    views = [
        view(n, time, user_id=user, liked=liked, watch_time=seconds)
        for n, (user, time, liked, seconds) in enumerate(outcomes)
    ]
    input_dfs = make_df(spark, "exposures", exposures), make_df(
        spark, "interactions", views
    )
    assert experiments.click_rate_test(*input_dfs).first() == (
        "e",
        2,
        2,
        0,
        1,
        2,
        False,
        True,
    )
    assert experiments.watch_time_test(*input_dfs, min_sample=2).first() == (
        "e",
        2,
        2,
        1,
        11,
        10 / 2**0.5,
        True,
        True,
    )
