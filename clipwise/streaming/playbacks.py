"""Streaming sessionization and feature enrichment of raw playbacks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from clipwise.functions.encoding import encode_activity_level
from clipwise.functions.signals import label_columns
from clipwise.functions.times import time_features
from clipwise.operators.joins import join_lookup_tables
from clipwise.operators.sessions import (
    build_activity_spans,
    has_user_and_time,
    merge_spans,
)
from clipwise.operators.statistics import with_user_statistics, with_video_statistics
from clipwise.plans.features import USER_FEATURES, VIDEO_FEATURES
from clipwise.session import cached, run_in_parallel
from clipwise.sources.raw import RawData
from clipwise.sources.scratch import new_scratch_path
from clipwise.sources.store import Store
from clipwise.sources.upserts import get_distinct_partitions
from clipwise.streaming.runner import replay, start
from clipwise.streaming.state import (
    DAY_COLUMN,
    append_by_day,
    deduplicate_against_store,
    with_day_column,
)

USER_FEATURE_COLUMNS = ("like_rate", "activity_level_encoded")
VIDEO_FEATURE_COLUMNS = ("engagement_rate", "duration")


def track_sessions(
    playbacks: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each user's sessions, including open ones, in ``sessions``.

    Sessions are partitioned by start day. Every partition that a batch can affect is merged with it and overwritten,
    so no stale rows remain when a late event merges two sessions.
    """

    def process_batch(batch: DataFrame, store: Store) -> None:
        valid_playbacks = with_day_column(
            batch.filter(has_user_and_time()).drop("video_id", "shared"), "played_at"
        )
        with cached(
            deduplicate_against_store(store, "seen", valid_playbacks, "playback_id")
        ) as new_playbacks:
            run_in_parallel(
                store.spark,
                partial(_merge_sessions, store, new_playbacks),
                partial(
                    append_by_day,
                    store,
                    "seen",
                    new_playbacks.select("playback_id", DAY_COLUMN),
                ),
            )

    return start(playbacks, output_dir, process_batch, every)


def enrich_playbacks(
    feature_dir: str, playbacks: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated playbacks to ``enriched``, with time features and the latest user and video features."""

    def enrich_batch(batch: DataFrame, store: Store) -> None:
        feature_store = Store(store.spark, feature_dir)
        lookup_tables = {
            "user_id": feature_store.read(USER_FEATURES).select(
                "user_id", *USER_FEATURE_COLUMNS
            ),
            "video_id": feature_store.read(VIDEO_FEATURES).select(
                "video_id", *VIDEO_FEATURE_COLUMNS
            ),
        }
        new_playbacks = deduplicate_against_store(
            store, "enriched", with_day_column(batch, "played_at"), "playback_id"
        )
        joined = join_lookup_tables(
            new_playbacks, lookup_tables, spread_by="playback_id", skewed_like=batch
        )
        derived_columns = {
            **time_features("played_at"),
            "label_ctr": label_columns()["label_ctr"],
        }
        append_by_day(store, "enriched", joined.withColumns(derived_columns))

    return start(playbacks, output_dir, enrich_batch, every)


def _merge_sessions(store: Store, playbacks: DataFrame) -> None:
    """Merge playbacks into ``sessions``. Sessions can span days, so ``reach`` tracks each partition's last end day."""
    spans = build_activity_spans(playbacks)
    affected_days = []
    unchanged_end_days = None
    if "sessions" in store:
        candidate_days = store.read("reach").selectExpr(
            DAY_COLUMN,
            f"explode(sequence(unix_date({DAY_COLUMN}) - 1, last + 1)) AS near",
        )
        matched_days = candidate_days.join(
            playbacks.selectExpr(f"unix_date({DAY_COLUMN}) AS near").distinct(),
            "near",
            "left_semi",
        )
        affected_days = get_distinct_partitions(matched_days, DAY_COLUMN)
        spans = spans.unionByName(
            store.read("sessions", affected_days).select(*spans.columns)
        )
        unchanged_end_days = store.read("reach").filter(
            ~col(DAY_COLUMN).cast("string").isin(affected_days)
        )
    with cached(with_day_column(merge_spans(spans), "session_start")) as sessions:
        store.replace_partitions(
            "sessions",
            sessions.hint("rebalance", DAY_COLUMN),
            DAY_COLUMN,
            affected_days,
        )
        end_days = sessions.groupBy(DAY_COLUMN).agg(
            expr("max(unix_date(date(session_end))) AS last")
        )
        store.replace(
            "reach",
            (
                end_days
                if unchanged_end_days is None
                else end_days.union(unchanged_end_days)
            ).repartition(1),
        )


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all viewing sessions in the playback stream, with their length and engagement metrics."""
    sessions = replay(RawData(spark, data_dir), ["playbacks"], track_sessions).read(
        "sessions"
    )
    return sessions.drop("ratio_sum", "ratio_count", DAY_COLUMN)


def stream_feature_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return playbacks enriched with time features and stored user and video features."""
    data = RawData(spark, data_dir)
    feature_store = Store(spark, new_scratch_path(spark, "features"))
    users = with_user_statistics(data["users"], data["interactions"])
    users = users.withColumn("activity_level_encoded", encode_activity_level()).select(
        "user_id", *USER_FEATURE_COLUMNS
    )
    videos = with_video_statistics(data["videos"], data["interactions"]).select(
        "video_id", *VIDEO_FEATURE_COLUMNS
    )
    run_in_parallel(
        spark,
        partial(feature_store.replace, USER_FEATURES, users),
        partial(feature_store.replace, VIDEO_FEATURES, videos),
    )
    enriched = replay(
        data, ["playbacks"], partial(enrich_playbacks, feature_store.commit().folder)
    ).read("enriched")
    return enriched.select(
        "playback_id",
        "hour_of_day",
        "day_of_week",
        *USER_FEATURE_COLUMNS,
        *VIDEO_FEATURE_COLUMNS,
        "label_ctr",
    )
