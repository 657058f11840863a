"""Engagement statistics per user, per video and for a whole dataset.

Statistics are computed in two steps: totals, which are additive across deliveries, and the rates derived from them.
Batch and incremental jobs share both steps, so their results match.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
)

from clipwise.functions.signals import ratio_or_zero, true_rate
from clipwise.operators.joins import KEY_BYTES, with_join_hint
from clipwise.sources.profiles import materialize_with_profile

USER_STATISTICS = (
    "total_interactions",
    "avg_watch_ratio",
    "like_rate",
    "share_rate",
    "skip_rate",
    "avg_video_duration",
    "num_sessions",
)
VIDEO_STATISTICS = (
    "total_views",
    "avg_completion_rate",
    "total_likes",
    "total_shares",
    "total_skips",
    "engagement_rate",
)

# Maps each user statistic that is a mean to its source column.
_USER_MEAN_COLUMNS = {
    "avg_watch_ratio": "watch_time_ratio",
    "like_rate": "liked",
    "share_rate": "shared",
    "skip_rate": "skipped",
    "avg_video_duration": "video_duration",
}

_COARSE_STEPS = 1 << 24


def partial_mean_aggregates(column: str) -> list[Column]:
    """Return the additive sum and count aggregates needed to compute the mean of ``column``."""
    # The quantized values and their remainders each sum without rounding error, so row order can't affect the result.
    quantized = f"rint(double({column}) * {_COARSE_STEPS}) / {_COARSE_STEPS}"
    total = f"sum({quantized}) + sum(double({column}) - {quantized})"
    return [
        expr(f"{total} AS {column}_sum"),
        expr(f"count({column}) AS {column}_count"),
    ]


def _mean_from_partials(column: str) -> Column:
    return ratio_or_zero(f"{column}_sum", f"{column}_count")


def user_totals() -> list[Column]:
    """Return the additive aggregates over a user's interactions."""
    partials = (
        aggregate
        for column in _USER_MEAN_COLUMNS.values()
        for aggregate in partial_mean_aggregates(column)
    )
    return [count("*").alias("total_interactions"), *partials]


def compute_user_deltas(
    views: DataFrame, new_sessions: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute a delivery's increments to each user's totals. ``new_sessions`` are those not in an earlier delivery."""
    totals = (
        views.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(*user_totals(), *extra_aggregates)
    )
    session_counts = new_sessions.groupBy("user_id").agg(
        count("*").alias("num_sessions")
    )
    return totals.join(session_counts, "user_id", "left").fillna({"num_sessions": 0})


def user_rate_columns() -> dict[str, Column]:
    return {
        name: _mean_from_partials(column) for name, column in _USER_MEAN_COLUMNS.items()
    }


def video_totals() -> list[Column]:
    """Return the additive aggregates over a video's interactions."""
    return [
        count("*").alias("total_views"),
        count_if("liked").alias("total_likes"),
        count_if("shared").alias("total_shares"),
        count_if("skipped").alias("total_skips"),
        *partial_mean_aggregates("watch_time_ratio"),
    ]


def video_rate_columns() -> dict[str, Column]:
    return {
        "avg_completion_rate": _mean_from_partials("watch_time_ratio"),
        "engagement_rate": ratio_or_zero(
            col("total_likes") + col("total_shares"), "total_views"
        ),
    }


def compute_user_statistics(interactions: DataFrame) -> DataFrame:
    """Compute ``USER_STATISTICS`` for each user who has interactions."""
    by_user = interactions.filter("user_id IS NOT NULL").groupBy("user_id")
    totals = by_user.agg(
        *user_totals(), count_distinct("session_id").alias("num_sessions")
    )
    return totals.withColumns(user_rate_columns()).select("user_id", *USER_STATISTICS)


def video_statistics(interactions: DataFrame) -> DataFrame:
    """Compute ``VIDEO_STATISTICS`` for each video that has interactions."""
    totals = (
        interactions.filter("video_id IS NOT NULL")
        .groupBy("video_id")
        .agg(*video_totals())
    )
    return totals.withColumns(video_rate_columns()).select(
        "video_id", *VIDEO_STATISTICS
    )


def join_user_statistics_by_period(
    users: DataFrame, train: DataFrame, val: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``users`` joined with statistics over ``train``, and with statistics over both splits.

    A session that spans both splits is counted once.
    """
    views = _union_with_val_flag(train, val, "user_id")
    totals = views.groupBy("user_id", "is_val").agg(*user_totals())
    by_session = views.filter("session_id IS NOT NULL").groupBy("user_id", "session_id")
    session_starts = by_session.agg(F.min("is_val").alias("is_val")).selectExpr(
        "user_id", "is_val", "1 AS num_sessions"
    )
    deltas = totals.unionByName(session_starts, allowMissingColumns=True)
    return _join_statistics_by_period(
        users, "user_id", deltas, user_rate_columns(), USER_STATISTICS
    )


def join_video_statistics_by_period(
    videos: DataFrame, train: DataFrame, val: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``videos`` joined with statistics over ``train``, and with statistics over both splits."""
    deltas = (
        _union_with_val_flag(train, val, "video_id")
        .groupBy("video_id", "is_val")
        .agg(*video_totals())
    )
    return _join_statistics_by_period(
        videos, "video_id", deltas, video_rate_columns(), VIDEO_STATISTICS
    )


def with_user_statistics(users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add ``USER_STATISTICS`` to ``users``, filling in zeros for users with no interactions."""
    return users.join(compute_user_statistics(interactions), "user_id", "left").fillna(
        0, USER_STATISTICS
    )


def with_video_statistics(videos: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add ``VIDEO_STATISTICS`` to ``videos``, filling in zeros for videos with no interactions."""
    return videos.join(video_statistics(interactions), "video_id", "left").fillna(
        0, VIDEO_STATISTICS
    )


def summarise_dataset(
    users: DataFrame, videos: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return a single row with the dataset's row counts, time range and overall engagement."""
    totals = interactions.agg(
        count("*").alias("n_interactions"),
        count_distinct("session_id").alias("unique_sessions"),
        F.min("event_time").alias("date_start"),
        F.max("event_time").alias("date_end"),
        true_rate("liked").alias("like_rate"),
        true_rate("shared").alias("share_rate"),
        true_rate("skipped").alias("skip_rate"),
        avg("watch_time_ratio").alias("avg_watch_time_ratio"),
    )
    return totals.withColumns(
        {"n_users": row_count_column(users), "n_videos": row_count_column(videos)}
    ).select(
        "n_users",
        "n_videos",
        "n_interactions",
        try_divide("n_interactions", "n_users").alias("avg_interactions_per_user"),
        try_divide("n_interactions", "n_videos").alias("avg_interactions_per_video"),
        *totals.drop("n_interactions").columns,
    )


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and nulls for each column of each table, in one scan per table."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        null_counts = [
            struct(
                lit(column).alias("column_name"),
                count_if(isnull(column)).alias("n_null"),
            )
            for column in df.columns
        ]
        counts = df.agg(count("*").alias("n_rows"), array(*null_counts).alias("nulls"))
        return counts.select(lit(name).alias("table_name"), "n_rows", inline("nulls"))

    profiles = reduce(
        DataFrame.unionByName, (profile_table(name, df) for name, df in tables.items())
    )
    return profiles.select("table_name", "column_name", "n_rows", "n_null")


def row_count_column(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery."""
    return df.agg(count("*")).scalar()


def _union_with_val_flag(train: DataFrame, val: DataFrame, key: str) -> DataFrame:
    return (
        train.withColumn("is_val", lit(False))
        .union(val.withColumn("is_val", lit(True)))
        .filter(isnotnull(key))
    )


def _join_statistics_by_period(
    df: DataFrame,
    key: str,
    deltas: DataFrame,
    rates: dict[str, Column],
    stat_names: tuple[str, ...],
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` joined with statistics from the training ``deltas``, and with statistics from all ``deltas``."""
    columns = deltas.drop(key, "is_val").columns
    period_sums = (
        struct(
            *(
                expr(f"sum({column}) FILTER (WHERE {predicate}) AS {column}")
                for column in columns
            )
        ).alias(period)
        for period, predicate in {"train": "NOT is_val", "whole": "true"}.items()
    )
    totals = with_join_hint(
        materialize_with_profile(deltas.groupBy(key).agg(*period_sums)), 2 * KEY_BYTES
    )
    period_stats = (
        totals.select(key, f"{period}.*").withColumns(rates).select(key, *stat_names)
        for period in ("train", "whole")
    )
    return tuple(
        df.join(stats, key, "left").fillna(0, stat_names) for stats in period_stats
    )
