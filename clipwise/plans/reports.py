"""Reports on live traffic and A/B experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clipwise.operators import behavior, experiments, monitoring
from clipwise.sources.raw import RawData
from clipwise.sources.scratch import new_scratch_path
from clipwise.sources.store import publish_table

NEW_EXPERIMENTS = ("trial_one", "trial_two")


def write_assignments(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    names: Sequence[str],
    treatment_share: float = 0.5,
) -> DataFrame:
    """Assign every user to an arm of each named experiment and write the ``assignments`` table."""
    assignments = experiments.assign_arms(
        RawData(spark, raw_dir)["users"], names, treatment_share
    )
    return publish_table(assignments, output_dir, "assignments")


def ab_traffic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every user to control or treatment in two new experiments."""
    return write_assignments(
        spark, data_dir, new_scratch_path(spark, "assignments"), NEW_EXPERIMENTS
    )


def ab_ctr_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment for a significant difference in click-through rate (CTR)."""
    data = RawData(spark, data_dir)
    return experiments.click_rate_test(data["exposures"], data["interactions"])


def ab_watch_time_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment for a significant difference in watch time per user."""
    data = RawData(spark, data_dir)
    return experiments.watch_time_test(data["exposures"], data["interactions"])


def segment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR, skip rate and watch time by age group, category and weekend flag."""
    data = RawData(spark, data_dir)
    return monitoring.compute_engagement_by_segment(
        data["interactions"], data["users"], data["videos"]
    )


def viewing_habits_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session length and the share of views matching stated interests, by activity level."""
    data = RawData(spark, data_dir)
    return behavior.summarize_by_activity_level(
        data["users"], data["interactions"], data["interest_categories"]
    )


def signals_by_watch_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like and share rates by watch ratio bucket."""
    return behavior.engagement_by_watch_ratio(RawData(spark, data_dir)["interactions"])


def daily_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct viewers, videos and sessions, and cumulative distinct viewers."""
    return monitoring.estimate_daily_reach(RawData(spark, data_dir)["interactions"])


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily p50 and p99 latency and compare them with the service targets."""
    return monitoring.compute_daily_latency(RawData(spark, data_dir)["served_lists"])


def model_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily score drift from its first-week baseline, with an alert flag."""
    return monitoring.compute_score_drift(RawData(spark, data_dir)["served_lists"])
