"""Sessionize playbacks: a user's session ends after an inactivity gap of more than 30 minutes.

Playbacks in the same gap-sized time slot always share a session, so they are pre-aggregated into one span per slot.
Only the spans go through the per-user window: at most 48 a day, however active the user is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    row_number,
    try_divide,
)

from clipwise.functions.signals import is_skip, watched_seconds
from clipwise.functions.times import minutes_interval, time_slot
from clipwise.operators.joins import join_lookup_tables
from clipwise.operators.ranking import RANGE_ID_COLUMN, assign_range_ids
from clipwise.settings import SESSION_GAP_MINUTES

_SPAN_TOTAL_COLUMNS = ("n_views", "n_likes", "n_skips", "ratio_sum", "ratio_count")


def has_user_and_time() -> Column:
    return isnotnull("user_id") & isnotnull("played_at")


def sessionize(
    playbacks: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Add zero-based ``session_no`` and ``position_in_session`` to deduplicated playbacks with a user and timestamp.

    Spans are also split at range partition boundaries, so even one user's burst within a second is spread over tasks.
    """
    order_by = ["played_at", "playback_id"]
    span_key = ["user_id", RANGE_ID_COLUMN, "_slot"]
    ranged = assign_range_ids(playbacks, ["user_id", *order_by]).withColumn(
        "_slot", time_slot("played_at", gap_minutes)
    )
    spans = _with_session_no(
        ranged.groupBy(*span_key).agg(*_span_aggregates()),
        [RANGE_ID_COLUMN, "_slot"],
        gap_minutes,
    )

    session_window = Window.partitionBy("user_id", "session_no").orderBy(
        RANGE_ID_COLUMN, "_slot"
    )
    views_before = F.sum("n_views").over(session_window) - col("n_views")
    position = (
        col("_views_before")
        + row_number().over(Window.partitionBy(*span_key).orderBy(*order_by))
        - 1
    )
    return ranged.join(
        spans.select(*span_key, "session_no", views_before.alias("_views_before")),
        span_key,
    ).select(
        *playbacks.columns,
        "session_no",
        position.cast("int").alias("position_in_session"),
    )


def playbacks_to_interactions(
    playbacks: DataFrame, videos: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Deduplicate playbacks with a user and timestamp, and add session, catalog, watch time and skip columns."""
    sessions = sessionize(playbacks.filter(has_user_and_time()).distinct(), gap_minutes)
    catalog = videos.selectExpr(
        "video_id", "duration AS video_duration", "category AS video_category"
    )
    joined = join_lookup_tables(
        sessions, {"video_id": catalog}, spread_by="playback_id", skewed_like=playbacks
    )
    return joined.select(
        *sessions.columns, "video_duration", "video_category"
    ).withColumns(
        {"watch_time": watched_seconds("video_duration"), "skipped": is_skip()}
    )


def build_activity_spans(
    playbacks: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate deduplicated playbacks into one span per user and time slot, as input to ``merge_spans``."""
    spans = playbacks.groupBy(
        "user_id", time_slot("played_at", gap_minutes).alias("_slot")
    ).agg(
        *_span_aggregates(),
        count_if("liked").alias("n_likes"),
        count_if(is_skip()).alias("n_skips"),
        F.sum("watch_time_ratio").alias("ratio_sum"),
        count("watch_time_ratio").alias("ratio_count"),
    )
    return spans.drop("_slot")


def merge_spans(spans: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Merge spans into sessions. A session is itself a span, so stored sessions can be merged with new spans."""
    sessionized = _with_session_no(spans, ["session_start", "session_end"], gap_minutes)
    sessions = sessionized.groupBy("user_id", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in _SPAN_TOTAL_COLUMNS),
    )
    return sessions.drop("session_no").withColumn(
        "avg_watch_ratio", try_divide("ratio_sum", "ratio_count")
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("played_at").alias("session_start"),
        F.max("played_at").alias("session_end"),
        count("*").alias("n_views"),
    ]


def _with_session_no(
    spans: DataFrame, order_by: Sequence[str], gap_minutes: int
) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy(*order_by)
    latest_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_after_gap", col("session_start") > latest_end + minutes_interval(gap_minutes)
    )
    return flagged.withColumn(
        "session_no", count_if("_after_gap").over(user_window).cast("int")
    ).drop("_after_gap")
