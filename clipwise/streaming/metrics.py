"""Streaming aggregations for hourly, category and user metrics, trending videos and serving alerts.

Running totals are stored in the output tables, so late rows are never dropped. Each micro-batch reads and rewrites
only the day partitions or user buckets that it affects.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, try_divide, window
from pyspark.sql.streaming import StreamingQuery

from clipwise.functions.encoding import NO_GROUP
from clipwise.functions.signals import popularity_score
from clipwise.functions.times import truncate_to_hour
from clipwise.operators import statistics
from clipwise.operators.monitoring import MAX_ERROR_PERCENT, P99_TARGET_MS
from clipwise.operators.ranking import top_k
from clipwise.session import cached, run_in_parallel
from clipwise.sources.raw import RawData
from clipwise.sources.store import Store
from clipwise.sources.upserts import KeyedTable, add_daily_totals, make_aggregate_merge
from clipwise.streaming.runner import replay, start, start_with_new_keys
from clipwise.streaming.state import (
    DAY_COLUMN,
    append_by_day,
    deduplicate_against_store,
    with_day_column,
)

MIN_ERROR_STATUS = 500

# Map each windowed metric to the source column it averages.
_CATEGORY_MEANS = {"ctr": "liked", "skip_rate": "skipped"}
_HOURLY_MEANS = {
    "ctr": "liked",
    "share_rate": "shared",
    "skip_rate": "skipped",
    "avg_watch_time": "watch_time",
    "avg_watch_ratio": "watch_time_ratio",
}


def track_hourly_metrics(
    interactions: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain view counts, click, share and skip rates, and watch time per one-hour tumbling window in ``hours``."""
    views = interactions.withColumn("window_start", truncate_to_hour("event_time"))
    return _start_windowed_aggregation(
        views, "hours", [], _HOURLY_MEANS, {}, output_dir, every
    )


def track_category_metrics(
    interactions: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain per-category engagement in ``windows``, over one-hour windows that slide every 15 minutes."""
    views = interactions.select(
        "*", window("event_time", "1 hour", "15 minutes")["start"].alias("window_start")
    )
    views = views.fillna({"video_category": NO_GROUP, "watch_time": 0})
    sums = {"total_watch_time": "watch_time"}
    return _start_windowed_aggregation(
        views, "windows", ["video_category"], _CATEGORY_MEANS, sums, output_dir, every
    )


def track_user_statistics(
    interactions: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain per-user viewing statistics in ``user_statistics``. A session is counted only in its first batch."""

    def process_batch(batch: DataFrame, new_sessions: DataFrame, store: Store) -> None:
        deltas = statistics.compute_user_deltas(
            batch, new_sessions, F.max("event_time").alias("last_seen")
        )
        table = KeyedTable(store, "user_statistics", "user_id")
        table.merge(
            deltas,
            make_aggregate_merge(
                deltas, table.key, statistics.user_rate_columns(), highest=["last_seen"]
            ),
        )

    user_interactions = interactions.filter("user_id IS NOT NULL")
    return start_with_new_keys(
        user_interactions, ["user_id", "session_id"], output_dir, process_batch, every
    )


def track_trending_videos(
    interactions: DataFrame, output_dir: str, every: str | None = None, k: int = 100
) -> StreamingQuery:
    """Maintain each day's top ``k`` videos by popularity in ``trending``.

    Scores can decrease, so ``totals`` stores daily aggregates for all videos and each batch re-ranks its days.
    """

    def process_batch(batch: DataFrame, store: Store) -> None:
        views = with_day_column(batch.filter("video_id IS NOT NULL"), "event_time")
        totals = views.groupBy("video_id", DAY_COLUMN).agg(*statistics.video_totals())
        days = add_daily_totals(
            store,
            "totals",
            totals,
            ["video_id", DAY_COLUMN],
            statistics.video_rate_columns(),
        )

        scored = store.read("totals", days).withColumn(
            "trend_score", popularity_score("total_views")
        )
        ranked = top_k(
            scored, [DAY_COLUMN], [desc("trend_score"), "video_id"], k
        ).selectExpr(
            f"{DAY_COLUMN} AS event_day",
            "rank_no",
            "video_id",
            "total_views AS n_views",
            "engagement_rate",
            "trend_score",
        )
        store.replace_partitions("trending", ranked, "event_day", days)

    return start(interactions, output_dir, process_batch, every)


def track_serving_alerts(
    served_lists: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly error and slow-request counts in ``hours``, with alerts on error rate and p99 latency.

    The p99 latency exceeds its target if and only if more than 1% of requests do, so counts are sufficient.
    """

    def process_batch(batch: DataFrame, store: Store) -> None:
        requests = with_day_column(
            batch.select("list_id", "served_at", "status_code", "latency_ms"),
            "served_at",
        )
        with cached(
            deduplicate_against_store(store, "seen", requests, "list_id")
        ) as new_requests:
            counts = new_requests.groupBy(
                truncate_to_hour("served_at").alias("window_start")
            ).agg(
                count("*").alias("n_requests"),
                count_if(col("status_code") >= MIN_ERROR_STATUS).alias("n_errors"),
                count("latency_ms").alias("n_timed"),
                count_if(col("latency_ms") > P99_TARGET_MS).alias("n_slow"),
            )
            alert_columns = {
                "error_rate": F.expr("n_errors / n_requests"),
                "error_alert": F.expr(
                    f"100 * n_errors > {MAX_ERROR_PERCENT} * n_requests"
                ),
                "latency_alert": F.expr("100 * n_slow > n_timed"),
            }
            counts = with_day_column(counts, "window_start")
            run_in_parallel(
                store.spark,
                partial(
                    add_daily_totals,
                    store,
                    "hours",
                    counts,
                    ["window_start", DAY_COLUMN],
                    alert_columns,
                ),
                partial(
                    append_by_day,
                    store,
                    "seen",
                    new_requests.select("list_id", DAY_COLUMN),
                ),
            )

    return start(served_lists, output_dir, process_batch, every)


def _start_windowed_aggregation(
    views: DataFrame,
    name: str,
    by: list[str],
    means: dict[str, str],
    sums: dict[str, str],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Maintain view counts, ``means`` and ``sums`` in table ``name``, grouped by ``window_start`` and ``by``."""
    group_keys = ["window_start", *by, DAY_COLUMN]
    aggregates = [
        count("*").alias("n_views"),
        *(F.sum(column).alias(metric) for metric, column in sums.items()),
    ]
    aggregates += [
        expr
        for column in means.values()
        for expr in statistics.partial_mean_aggregates(column)
    ]
    mean_columns = {
        metric: try_divide(f"{column}_sum", f"{column}_count")
        for metric, column in means.items()
    }

    def process_batch(batch: DataFrame, store: Store) -> None:
        add_daily_totals(
            store,
            name,
            batch.groupBy(*group_keys).agg(*aggregates),
            group_keys,
            mean_columns,
        )

    projected = with_day_column(views, "window_start").select(
        *group_keys, *means.values(), *sums.values()
    )
    return start(projected, output_dir, process_batch, every)


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly engagement metrics."""
    hours = replay(
        RawData(spark, data_dir), ["interactions"], track_hourly_metrics
    ).read("hours")
    return hours.select("window_start", "n_views", *_HOURLY_MEANS)


def stream_sliding_category_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-category engagement over one-hour windows that slide every 15 minutes."""
    windows = replay(
        RawData(spark, data_dir), ["interactions"], track_category_metrics
    ).read("windows")
    return windows.select(
        "window_start",
        "video_category",
        "n_views",
        *_CATEGORY_MEANS,
        "total_watch_time",
    )


def stream_user_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's current statistics and last-seen timestamp."""
    store = replay(RawData(spark, data_dir), ["interactions"], track_user_statistics)
    return store.read("user_statistics").select(
        "user_id", *statistics.USER_STATISTICS, "last_seen"
    )


def stream_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 trending videos for each day."""
    return replay(
        RawData(spark, data_dir), ["interactions"], track_trending_videos
    ).read("trending")


def stream_serving_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly error and slow-request counts from the serving log, with alert flags."""
    hours = replay(
        RawData(spark, data_dir), ["served_lists"], track_serving_alerts
    ).read("hours")
    return hours.select(
        "window_start",
        "n_requests",
        "n_errors",
        "error_rate",
        "n_timed",
        "n_slow",
        "error_alert",
        "latency_alert",
    )
