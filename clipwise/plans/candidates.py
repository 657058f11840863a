"""Candidate generation: retrieval indexing, individual strategies, and fused candidates per request or for all users."""

from __future__ import annotations

import logging
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from clipwise.operators import indexing, retrieval, sampling, strategies
from clipwise.operators.joins import repartition_for_fan_out
from clipwise.operators.search import VectorIndex
from clipwise.operators.statistics import with_video_statistics
from clipwise.operators.tag_match import find_top_tag_matches
from clipwise.operators.taste import mean_watched_vectors
from clipwise.plans.features import (
    USER_FEATURES,
    VIDEO_FEATURES,
    build_features,
    load_feature_settings,
)
from clipwise.plans.similarity import CLUSTERED_INDEX_SETTINGS, user_vectors
from clipwise.session import run_in_parallel
from clipwise.settings import LIST_SIZE, USER_DIM, RetrievalSettings, Settings
from clipwise.sources.indexes import load_index, report_unusable, save_index
from clipwise.sources.raw import RawData
from clipwise.sources.scratch import materialize, new_scratch_path
from clipwise.sources.store import Store, publish_table

log = logging.getLogger(__name__)

CANDIDATES_TABLE = "candidates"
VIDEO_METADATA_COLUMNS = ("category", "duration", "view_count", "engagement_rate")
USER_METADATA_COLUMNS = ("interests", "activity_level")
DEFAULT_SETTINGS = Settings()
SAMPLE_SIZE = 10


def build_retrieval_index(
    spark: SparkSession,
    feature_dir: str,
    index_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    for_all_users: bool = False,
) -> Store:
    """Build and save the ``videos`` and ``users`` indexes from saved features, as unit vectors with metadata.

    With ``for_all_users``, the cell count of a clustered video index scales with the catalog unless ``n_cells`` is set.
    """
    feature_store = Store(spark, feature_dir)
    index_store = Store(spark, index_dir)
    videos = feature_store.read(VIDEO_FEATURES).selectExpr(
        "video_id", *VIDEO_METADATA_COLUMNS, "video_embedding_processed AS vector"
    )
    users = feature_store.read(USER_FEATURES).selectExpr(
        "user_id", *USER_METADATA_COLUMNS, "user_embedding AS vector"
    )
    user_dim = load_feature_settings(feature_store).user_dim
    video_dim = load_feature_settings(feature_store).video_dim

    def build_user_index() -> VectorIndex:
        if settings.index.kind == "clustered":
            return indexing.build_bulk_index(users, "user_id", user_dim)
        return indexing.build_index(users, "user_id", user_dim, settings.index)

    def build_video_index() -> VectorIndex:
        if (
            settings.index.kind == "clustered"
            and for_all_users
            and not settings.index.n_cells
        ):
            return replace(
                indexing.build_bulk_index(videos, "video_id", video_dim),
                n_probe=settings.index.n_probe,
            )
        return indexing.build_index(videos, "video_id", video_dim, settings.index)

    index_store.reset()
    run_in_parallel(
        spark,
        lambda: save_index(index_store, "videos", build_video_index()),
        lambda: save_index(
            index_store, "users", build_user_index(), folder_per_cell=False
        ),
    )
    return index_store.commit()


def open_retriever(
    data: RawData,
    index_dir: str,
    settings: RetrievalSettings,
    index_kind: str | None = None,
    history: DataFrame | None = None,
) -> retrieval.Retriever:
    """Create a retriever from a saved index. ``data`` supplies only the interest mapping and the default ``history``.

    The search type matches the saved index unless ``index_kind`` requests exact search.
    """
    index_store = Store(data.spark, index_dir)
    video_index = load_index(index_store, "videos")
    user_index = load_index(index_store, "users")
    if index_kind == "clustered" and video_index.centres is None:
        raise ValueError(
            f"{index_dir} holds an exact index, which has no cells to search"
        )
    if index_kind == "exact":
        video_index = video_index.exact()
        user_index = user_index.exact()
    history = data["interactions"] if history is None else history
    return retrieval.Retriever(
        video_index, user_index, history, data["interest_categories"], settings
    )


def write_request_candidates(
    spark: SparkSession,
    raw_dir: str,
    index_dir: str,
    output_dir: str,
    settings: RetrievalSettings = DEFAULT_SETTINGS.retrieval,
    index_kind: str | None = None,
) -> Store:
    """Write each request's ranked list to ``candidates``, and requests without a valid query embedding to ``no_query``."""
    data = RawData(spark, raw_dir)
    store = Store(spark, output_dir)
    requests = data["candidate_requests"]
    retriever = open_retriever(data, index_dir, settings, index_kind)
    run_in_parallel(
        spark,
        lambda: store.replace(CANDIDATES_TABLE, retriever.candidates(requests)),
        lambda: report_unusable(
            store,
            "no_query",
            requests,
            "request_id",
            "query_embedding",
            retriever.videos.dim,
        ),
    )
    return store.commit()


def write_default_lists(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each user's default candidates, based only on popularity and interests, to ``default_lists``."""
    data = RawData(spark, raw_dir)
    lists = retrieval.default_lists(
        data["users"],
        _build_catalog(data),
        data["interest_categories"],
        settings.retrieval,
    )
    return publish_table(lists, output_dir, "default_lists")


def refresh_candidates(
    spark: SparkSession,
    raw_dir: str,
    candidate_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> Store:
    """Build and publish candidates for all users from raw tables in three stages: features, index, candidates.

    The first two stages are checkpointed in subfolders and tagged with the refresh metadata, so an interrupted
    refresh resumes from its first incomplete stage. The published candidates change only in the final commit.
    """
    candidate_store = Store(spark, candidate_dir)
    refresh_metadata = {
        "number": candidate_store.version + 1,
        "raw_dir": raw_dir,
        "settings": asdict(settings),
    }
    feature_dir = f"{candidate_store.folder}/features"
    index_dir = f"{candidate_store.folder}/index"
    stages = {
        feature_dir: lambda: build_features(
            spark, raw_dir, feature_dir, settings.features, training_sets=False
        ),
        index_dir: lambda: build_retrieval_index(
            spark, feature_dir, index_dir, settings, for_all_users=True
        ),
    }
    resuming = True
    for stage_dir, build_stage in stages.items():
        resuming = (
            resuming
            and Store(spark, stage_dir).notes.get("refresh") == refresh_metadata
        )
        if resuming:
            log.info("keeping the finished stage in %s", stage_dir)
        else:
            build_stage().commit(refresh=refresh_metadata)

    data = RawData(spark, raw_dir)
    requests = _build_user_requests(
        data, Store(spark, feature_dir), settings.features.video_dim
    )
    fused = open_retriever(data, index_dir, settings.retrieval).fused(requests)
    candidate_store.replace(
        CANDIDATES_TABLE,
        fused.selectExpr("request_id AS user_id", "video_id", "rank_no", "score"),
    )
    return candidate_store.commit(refresh=refresh_metadata)


def _build_user_requests(data: RawData, features: Store, dim: int) -> DataFrame:
    """Build one request per user with history enabled, using their taste vector, if any, as the query embedding."""
    users = features.read(USER_FEATURES).select("user_id")
    video_vectors = features.read(VIDEO_FEATURES).selectExpr(
        "video_id", "video_embedding_processed AS vector"
    )
    taste_vectors = mean_watched_vectors(
        users, data["interactions"], video_vectors, dim
    )
    requests = users.join(taste_vectors, "user_id", "left").selectExpr(
        "user_id AS request_id",
        "user_id",
        "true AS with_history",
        "taste_vector AS query_embedding",
    )
    return materialize(requests)


def _build_catalog(data: RawData) -> DataFrame:
    return with_video_statistics(data["videos"], data["interactions"])


def _build_scratch_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Store:
    feature_store = build_features(
        spark, data_dir, new_scratch_path(spark, "features"), training_sets=False
    )
    return build_retrieval_index(
        spark, feature_store.folder, new_scratch_path(spark, "index"), settings
    )


def retrieval_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact retrieval index from saved features, then reload it and return its video and user rows."""
    index_store = _build_scratch_index(spark, data_dir)
    videos, users = (
        load_index(index_store, f"{kind}s").rows.selectExpr(
            f"'{kind}' AS entity_kind",
            f"{kind}_id AS entity_id",
            "vector AS unit_vector",
            *metadata_columns,
        )
        for kind, metadata_columns in (
            ("video", VIDEO_METADATA_COLUMNS),
            ("user", USER_METADATA_COLUMNS),
        )
    )
    return videos.unionByName(users, allowMissingColumns=True)


def hybrid_candidates_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 1000 candidates per request, fused from all four strategies using exact search."""
    index_store = _build_scratch_index(spark, data_dir)
    return write_request_candidates(
        spark, data_dir, index_store.folder, new_scratch_path(spark, CANDIDATES_TABLE)
    ).read(CANDIDATES_TABLE)


def hybrid_candidates_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 1000 candidates per request, fused from all four strategies using clustered search."""
    index_store = _build_scratch_index(
        spark, data_dir, Settings(index=CLUSTERED_INDEX_SETTINGS)
    )
    candidate_store = write_request_candidates(
        spark, data_dir, index_store.folder, new_scratch_path(spark, CANDIDATES_TABLE)
    )
    return candidate_store.read(CANDIDATES_TABLE).select(
        "request_id", "video_id", "rank_no", "score"
    )


def all_user_candidates_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate up to 100 candidates per user from raw tables, using all four strategies in one resumable run."""
    settings = Settings(
        index=CLUSTERED_INDEX_SETTINGS,
        retrieval=RetrievalSettings(n_candidates=LIST_SIZE),
    )
    return refresh_candidates(
        spark, data_dir, new_scratch_path(spark, CANDIDATES_TABLE), settings
    ).read(CANDIDATES_TABLE)


def strategy_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each strategy's total and exclusive candidates across requests from known users."""
    data = RawData(spark, data_dir)
    retriever = open_retriever(
        data, _build_scratch_index(spark, data_dir).folder, DEFAULT_SETTINGS.retrieval
    )
    return retrieval.contribution_by_strategy(
        retriever.fused(data["candidate_requests"])
    )


def default_candidates_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's fused fallback list for requests with no query or history."""
    return write_default_lists(
        spark, data_dir, new_scratch_path(spark, CANDIDATES_TABLE)
    )


def cold_start_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1000 most popular videos for each user in ``user_arrivals`` who is not yet in ``users``."""
    data = RawData(spark, data_dir)
    new_users = (
        data["user_arrivals"]
        .select("user_id")
        .distinct()
        .join(data["users"], "user_id", "left_anti")
    )
    popular_entries = strategies.popular_entries_column(
        _build_catalog(data), DEFAULT_SETTINGS.retrieval.n_candidates
    )
    return strategies.explode_entries(
        repartition_for_fan_out(new_users, "user_id").withColumn(
            "entries", popular_entries
        )
    )


def popular_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most popular videos by lifetime views and engagement."""
    return strategies.get_most_popular_videos(
        _build_catalog(RawData(spark, data_dir)), LIST_SIZE
    )


def content_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 100 videos by engagement rate in the categories mapped to their interests."""
    data = RawData(spark, data_dir)
    lists = strategies.build_content_lists(
        data["users"], _build_catalog(data), data["interest_categories"], LIST_SIZE
    )
    return strategies.explode_entries(lists)


def collaborative_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, return the 100 videos most watched by their 19 nearest neighbors."""
    data = RawData(spark, data_dir)
    user_index = VectorIndex(user_vectors(data), "user_id", USER_DIM)
    return strategies.explode_entries(
        strategies.build_collaborative_lists(
            user_index, data["interactions"], LIST_SIZE
        )
    )


def tag_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, return the 100 videos that share the most tags with the videos they liked."""
    data = RawData(spark, data_dir)
    return find_top_tag_matches(
        data["users"], data["interactions"], data["videos"], LIST_SIZE
    )


def relevance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's weight per mapped interest, proportional to the square root of its view count."""
    data = RawData(spark, data_dir)
    interest_map = data[
        (
            "relevance_categories"
            if "relevance_categories" in data
            else "interest_categories"
        )
    ]
    return sampling.interest_weights(data["videos"], interest_map)


def weighted_video_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample ten exploration videos per user from their categories, weighted by popularity."""
    data = RawData(spark, data_dir)
    user_categories = strategies.get_user_categories(
        data["users"], data["interest_categories"]
    )
    return sampling.draw_videos(user_categories, data["videos"], SAMPLE_SIZE)
