"""Reports on live traffic: engagement by segment, reach, latency and score drift."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    log,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from clipwise.functions.encoding import NO_GROUP, age_group
from clipwise.functions.signals import true_rate, ratio_bucket
from clipwise.functions.times import day_of, is_weekend
from clipwise.operators.joins import join_lookup_tables

# Service-level objectives and alert thresholds.
P50_TARGET_MS = 50
P99_TARGET_MS = 100
MAX_ERROR_PERCENT = 1
MAX_DRIFT = 0.1

BASELINE_DAYS = 7

# Each sketch retains 2^14 hashes: counts are exact up to that cardinality, with about 0.8% error above it.
_HLL_LG_CONFIG_K = 14


def compute_engagement_by_segment(
    interactions: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Aggregate views, viewers, CTR, skip rate and watch time by age group, catalog category and weekend flag."""
    lookup_tables = {
        "user_id": users.select("user_id", age_group().alias("age_group")),
        "video_id": videos.select("video_id", "category"),
    }
    return (
        join_lookup_tables(interactions, lookup_tables, spread_by="event_time")
        .fillna(NO_GROUP, ["age_group", "category"])
        .groupBy("age_group", "category", is_weekend("event_time").alias("is_weekend"))
        .agg(
            count("*").alias("n_views"),
            count_distinct("user_id").alias("n_viewers"),
            true_rate("liked").alias("ctr"),
            true_rate("skipped").alias("skip_rate"),
            avg("watch_time").alias("avg_watch_time"),
        )
    )


def estimate_daily_reach(interactions: DataFrame) -> DataFrame:
    """Estimate distinct viewers, videos and sessions per day, plus cumulative viewers, in a single scan.

    Only sketches are shuffled, and the cumulative union runs over one row per day. Theta sketch estimates are
    unaffected by row order or duplicates.
    """

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        return theta_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K
        )

    daily_df = interactions.groupBy(day_of("event_time").alias("event_day")).agg(
        count("*").alias("n_views"),
        build_sketch("user_id").alias("viewers"),
        theta_sketch_estimate(build_sketch("video_id")).alias("n_videos"),
        theta_sketch_estimate(build_sketch("session_id")).alias("n_sessions"),
    )
    cumulative_viewers = theta_union_agg("viewers", _HLL_LG_CONFIG_K).over(
        Window.orderBy("event_day")
    )
    return daily_df.select(
        "event_day",
        "n_views",
        theta_sketch_estimate("viewers").alias("n_viewers"),
        "n_videos",
        "n_sessions",
        theta_sketch_estimate(cumulative_viewers).alias("viewers_to_date"),
    )


def compute_daily_latency(served_lists: DataFrame) -> DataFrame:
    """Compute p50 and p99 latency per model and day, within 0.01% rank error, and check them against the targets."""
    latency_df = served_lists.select(
        "list_id", "model_name", day_of("served_at").alias("served_day"), "latency_ms"
    )
    daily_df = (
        latency_df.filter("latency_ms IS NOT NULL")
        .distinct()
        .groupBy("model_name", "served_day")
        .agg(
            count("*").alias("n_timed"),
            percentile_approx("latency_ms", [0.5, 0.99], 10_000).alias("quantiles"),
        )
    )
    p50 = col("quantiles")[0]
    p99 = col("quantiles")[1]
    meets_target = (p50 < P50_TARGET_MS) & (p99 < P99_TARGET_MS)
    return daily_df.withColumns(
        {"p50_ms": p50, "p99_ms": p99, "meets_target": meets_target}
    ).drop("quantiles")


def compute_score_drift(
    served_lists: DataFrame, max_drift: float = MAX_DRIFT
) -> DataFrame:
    """Compute the population stability index (PSI) of each model's daily scores against its first-week baseline."""
    lists_df = served_lists.select(
        "list_id",
        "model_name",
        day_of("served_at").alias("served_day"),
        "entries.score",
    )
    scores_df = (
        lists_df.distinct()
        .withColumn("score", explode("score"))
        .filter("score IS NOT NULL")
    )
    bins = [f"bin_{bin_no}" for bin_no in range(10)]
    daily_df = (
        scores_df.withColumn("bin_no", ratio_bucket("score"))
        .groupBy("model_name", "served_day")
        .agg(
            count("*").alias("n_scores"),
            *(expr(f"count_if(bin_no = {n}) AS {b}") for n, b in enumerate(bins)),
        )
    )

    # From here on there is one row per model and day.
    window = "OVER (PARTITION BY model_name)"
    flagged = daily_df.selectExpr(
        "*",
        f"served_day < date_add(min(served_day) {window}, {BASELINE_DAYS}) AS is_baseline",
    )
    baseline_sums = (
        f"sum(IF(is_baseline, {column}, 0)) {window} AS base_{column}"
        for column in ["n_scores", *bins]
    )
    with_baseline = flagged.selectExpr("*", *baseline_sums)

    def psi_term(column: str) -> Column:
        p, q = (
            expr(f"({prefix}{column} + 1) / ({prefix}n_scores + {len(bins)})")
            for prefix in ("", "base_")
        )
        return (p - q) * log(p / q)

    drift = reduce(add, map(psi_term, bins)).alias("drift")
    drift_df = with_baseline.filter("NOT is_baseline").select(
        "model_name", "served_day", "n_scores", drift
    )
    return drift_df.withColumn("alert", col("drift") > max_drift)
