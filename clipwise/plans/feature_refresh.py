"""Incremental refresh of the user and video feature tables from batches of views, profiles and videos.

The store also holds the inputs to the features: the immutable fitted state, running totals for every ID with views
(even if its user or video record has not arrived yet), and the sessions already counted. A run therefore never rereads
earlier batches, and rewrites only the buckets of IDs in the new ones. In a large table, only rows for IDs with incoming
records are shuffled; the others have their statistics updated without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, struct

from clipwise.operators import features, merging, statistics
from clipwise.operators.features import UserFeatureState, VideoFeatureState
from clipwise.operators.split import split_train_val
from clipwise.plans.features import (
    FITTED_STATE,
    USER_FEATURES,
    VIDEO_FEATURES,
    export_state,
    load_feature_settings,
)
from clipwise.session import cached, run_in_parallel, create_local_df
from clipwise.sources.deliveries import as_deliveries
from clipwise.sources.raw import RawData
from clipwise.sources.schemas import SCHEMAS
from clipwise.sources.scratch import materialize, new_scratch_path
from clipwise.sources.store import Store
from clipwise.sources.upserts import KeyedTable, make_aggregate_merge

SOURCE_TABLES = ("interactions", "user_arrivals", "video_arrivals")

_SESSION_KEY = ("user_id", "session_id")


def initialize_features(
    users: DataFrame,
    videos: DataFrame,
    history: DataFrame,
    state_dir: str,
    feature_dir: str,
) -> Store:
    """Write the initial feature tables for ``refresh_features``, using the fitted state saved in ``state_dir``.

    ``history`` holds the views that will not appear in any later batch. The two directories may be the same.
    """
    state_store = Store(users.sparkSession, state_dir)
    store = Store(users.sparkSession, feature_dir)
    store.reset()
    store.notes["settings"] = asdict(load_feature_settings(state_store))
    store.replace(FITTED_STATE, state_store.read(FITTED_STATE))
    initial_dfs = (
        merging.init_change_tracking(df).drop("change_kind") for df in (users, videos)
    )
    _merge_sources(store, history, *initial_dfs, sessions=history)
    return store.commit(merged_chunks={source: [] for source in SOURCE_TABLES})


def refresh_features(
    spark: SparkSession, feature_dir: str, deliveries: Mapping[str, DataFrame]
) -> Store:
    """Merge complete chunks from any of the ``SOURCE_TABLES``, in any order, skipping chunks already merged.

    All tables and the ``merged_chunks`` metadata are committed atomically, so an interrupted run changes nothing.
    """
    store = Store(spark, feature_dir)
    if "merged_chunks" not in store.notes:
        raise FileNotFoundError(
            f"{feature_dir} holds no features that were started for refreshing"
        )
    if unknown_sources := deliveries.keys() - SOURCE_TABLES:
        raise ValueError(f"unknown feeds: {sorted(unknown_sources)}")
    merged_chunks = store.notes["merged_chunks"]
    pending_dfs = {
        source: create_local_df(spark, [], SCHEMAS[source].toDDL())
        for source in SOURCE_TABLES
    }
    pending_dfs |= {
        source: df.filter(~col("chunk_no").isin(merged_chunks[source]))
        for source, df in deliveries.items()
    }
    # Extract both chunk numbers and sessions in a single scan of the views.
    sessions = materialize(
        pending_dfs["interactions"].select("chunk_no", *_SESSION_KEY).distinct()
    )
    chunk_dfs = pending_dfs | {"interactions": sessions}
    new_chunks = run_in_parallel(
        spark, *(df.select("chunk_no").distinct().collect for df in chunk_dfs.values())
    )
    if not any(new_chunks):
        return store
    _merge_sources(
        store,
        *(df.select(*SCHEMAS[source].names) for source, df in pending_dfs.items()),
        sessions=sessions,
    )
    for source, chunk_rows in zip(SOURCE_TABLES, new_chunks, strict=True):
        merged_chunks[source] = sorted(
            [*merged_chunks[source], *(row.chunk_no for row in chunk_rows)]
        )
    return store.commit()


def _merge_sources(
    store: Store,
    views: DataFrame,
    profiles: DataFrame,
    videos: DataFrame,
    sessions: DataFrame,
) -> None:
    """Merge rows from all source tables. ``sessions`` must contain every session in ``views`` at least once."""
    merge_tasks = partial(_merge_users, store, views, sessions, profiles), partial(
        _merge_videos, store, views, videos
    )
    run_in_parallel(store.spark, *merge_tasks)


def _merge_users(
    store: Store, views: DataFrame, sessions: DataFrame, arrivals: DataFrame
) -> None:
    counted_sessions = KeyedTable(store, "counted_sessions", *_SESSION_KEY)
    session_keys = sessions.select(*_SESSION_KEY).dropna()
    sessions = session_keys.distinct()
    if counted_sessions.name in store:
        sessions = sessions.join(
            counted_sessions.get(session_keys), counted_sessions.key, "left_anti"
        )
    sessions = materialize(sessions)
    counted_sessions.put(sessions)

    totals = KeyedTable(store, "user_totals", "user_id")
    deltas = materialize(statistics.compute_user_deltas(views, sessions))
    totals.merge(
        deltas, make_aggregate_merge(deltas, totals.key, statistics.user_rate_columns())
    )
    state = UserFeatureState.from_table(store.read(FITTED_STATE))
    dim = load_feature_settings(store).user_dim
    compute_features = partial(features.user_features, state=state, dim=dim)
    _upsert_features(
        USER_FEATURES,
        totals,
        statistics.USER_STATISTICS,
        deltas,
        arrivals,
        compute_features,
    )


def _compute_video_deltas(views: DataFrame) -> DataFrame:
    return (
        views.filter("video_id IS NOT NULL")
        .groupBy("video_id")
        .agg(*statistics.video_totals())
    )


def _merge_videos(store: Store, views: DataFrame, arrivals: DataFrame) -> None:
    totals = KeyedTable(store, "video_totals", "video_id")
    deltas = materialize(_compute_video_deltas(views))
    totals.merge(
        deltas,
        make_aggregate_merge(deltas, totals.key, statistics.video_rate_columns()),
    )
    state = VideoFeatureState.from_table(store.read(FITTED_STATE))
    dim = load_feature_settings(store).video_dim
    compute_features = partial(features.video_features, state=state, dim=dim)
    _upsert_features(
        VIDEO_FEATURES,
        totals,
        statistics.VIDEO_STATISTICS,
        deltas,
        arrivals,
        compute_features,
    )


def _upsert_features(
    name: str,
    totals: KeyedTable,
    stat_columns: tuple[str, ...],
    deltas: DataFrame,
    arrivals: DataFrame,
    compute_features: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute features in table ``name`` for each ID in ``deltas`` or ``arrivals`` that has a stored or incoming record."""
    (key,), table = totals.key, KeyedTable(totals.store, name, *totals.key)
    affected_keys = arrivals.selectExpr(key, "true AS arrives")
    if name in table.store:
        affected_keys = affected_keys.union(table.get(deltas).selectExpr(key, "false"))
    changed_keys = materialize(
        affected_keys.groupBy(key).agg(
            expr("bool_or(arrives) OR count(*) > 1 AS is_contested")
        )
    )
    current_stats = changed_keys.join(
        totals.get(changed_keys).select(key, *stat_columns), key, "left"
    ).fillna(0, stat_columns)
    update_struct = struct(*stat_columns, "is_contested").alias("note")

    def get_source_rows(existing: DataFrame | None) -> list[DataFrame]:
        if existing is None:
            return [arrivals]
        existing = existing.withColumn(
            "is_contested", expr("note.is_contested IS TRUE")
        )
        rows_to_deduplicate = (
            existing.filter("is_contested").select(*arrivals.columns).union(arrivals)
        )
        retained_rows = existing.filter("NOT is_contested").select(
            *arrivals.columns, coalesce("note", update_struct).alias("note")
        )
        return [merging.get_latest_arrivals(rows_to_deduplicate, key), retained_rows]

    def build_feature_rows(df: DataFrame) -> DataFrame:
        return compute_features(
            df.select("*", *(f"note.{column}" for column in stat_columns)).fillna(
                0, stat_columns
            )
        )

    table.rebuild(
        materialize(current_stats.select(key, update_struct)),
        get_source_rows,
        build_feature_rows,
    )


def feature_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize features from the training split, merge later views and all arrivals in batches, and return the result."""
    data = RawData(spark, data_dir)
    feature_dir = new_scratch_path(spark, "features")
    train, val = split_train_val(data["interactions"])
    # The video scaler is fitted on the same totals that initialize the tables, so cache them to aggregate only once.
    with cached(_compute_video_deltas(train)):
        export_state(spark, data_dir, feature_dir, train=train)
        store = initialize_features(
            data["users"], data["videos"], train, feature_dir, feature_dir
        )
    for batch in zip_longest(
        *map(as_deliveries, (val, data["user_arrivals"], data["video_arrivals"]))
    ):
        source_dfs = {
            source: df
            for source, df in zip(SOURCE_TABLES, batch, strict=True)
            if df is not None
        }
        store = refresh_features(spark, feature_dir, source_dfs)
    users = store.read(USER_FEATURES).selectExpr(
        "'user' AS entity_kind",
        "user_id AS entity_id",
        "arrival_id",
        "total_interactions AS n_views",
        "num_sessions",
        "double(NULL) AS engagement_rate",
        "user_embedding AS feature_vector",
    )
    videos = store.read(VIDEO_FEATURES).selectExpr(
        "'video'",
        "video_id",
        "arrival_id",
        "total_views",
        "NULL",
        "engagement_rate",
        "video_embedding_processed",
    )
    return users.union(videos)
