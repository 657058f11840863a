"""Feature pipeline: builds user and video features, training sets and fitted state from the raw tables.

State is fitted on training-period statistics only. By default the saved features use all interactions.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrays_zip, avg, col, count, expr, inline

from clipwise.functions import encoding
from clipwise.functions.arrays import norm
from clipwise.functions.signals import context_vector, label_columns
from clipwise.operators import features, statistics, vocabularies
from clipwise.operators.features import (
    SCALED_VIDEO_NUMERIC_COLUMNS,
    USER_BEHAVIOR_COLUMNS,
    UserFeatureState,
    VideoFeatureState,
)
from clipwise.operators.history import watch_histories
from clipwise.operators.indexing import select_valid_vectors
from clipwise.operators.joins import (
    repartition_for_fan_out,
    fits_broadcast,
    join_lookup_tables,
    prefilter_by_keys,
)
from clipwise.operators.ranking import with_global_row_number
from clipwise.operators.scaling import Scaler
from clipwise.operators.split import TRAIN, VAL, split_train_val, union_splits
from clipwise.operators.statistics import (
    USER_STATISTICS,
    VIDEO_STATISTICS,
    with_user_statistics,
    with_video_statistics,
)
from clipwise.operators.vector_lookup import lookup_vectors
from clipwise.session import run_in_parallel
from clipwise.settings import (
    CONTEXT_DIM,
    TOP_INTERESTS,
    USER_DIM,
    VIDEO_DIM,
    FeatureSettings,
)
from clipwise.sources.raw import RawData
from clipwise.sources.scratch import new_scratch_path
from clipwise.sources.store import Store, publish_table
from clipwise.sources.task_files import TaskScratchDir

USER_FEATURES = "user_features"
VIDEO_FEATURES = "video_features"
FITTED_STATE = "fitted_state"
WATCH_HISTORIES_TABLE = "watch_histories"
DEFAULT_SETTINGS = FeatureSettings()


def fit_user_state(
    data: RawData, train: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> UserFeatureState:
    return UserFeatureState.fit(
        data["users"], with_user_statistics(data["users"], train), settings.n_interests
    )


def fit_video_state(
    data: RawData, train: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> VideoFeatureState:
    videos = data["videos"]
    return VideoFeatureState.fit(
        videos,
        with_video_statistics(videos, train),
        data["stop_words"],
        settings.n_terms,
    )


def export_state(
    spark: SparkSession,
    raw_dir: str,
    feature_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    train: DataFrame | None = None,
) -> Store:
    """Fit and save the scalers, encoders, top interests and tag vocabulary, without writing feature tables.

    If the interactions are already split, pass ``train`` to avoid recomputing the split cutoff.
    """
    data = RawData(spark, raw_dir)
    store = Store(spark, feature_dir)
    if train is None:
        train, _ = split_train_val(data["interactions"], settings.validation_share)
    user_state, video_state = run_in_parallel(
        spark,
        lambda: fit_user_state(data, train, settings),
        lambda: fit_video_state(data, train, settings),
    )
    store.reset()
    store.replace(
        FITTED_STATE, user_state.to_table(spark).union(video_state.to_table(spark))
    )
    return store.commit(settings=asdict(settings))


def build_features(
    spark: SparkSession,
    raw_dir: str,
    feature_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    training_sets: bool = True,
) -> Store:
    """Write user features, video features, fitted state and, optionally, the ``train`` and ``val`` sets.

    The directory's contents are replaced in one atomic commit, so readers never mix features from different fits.
    """
    data = RawData(spark, raw_dir)
    store = Store(spark, feature_dir)
    train, val = split_train_val(data["interactions"], settings.validation_share)
    store.reset()
    val_for_stats = val.limit(0) if settings.hide_outcomes else val
    (user_state, train_users), video_state = run_in_parallel(
        spark,
        lambda: _write_user_features(store, data, train, val_for_stats, settings),
        lambda: _write_video_features(store, data, train, val_for_stats, settings),
    )
    store.replace(
        FITTED_STATE, user_state.to_table(spark).union(video_state.to_table(spark))
    )
    if training_sets:
        # Training rows use user features as of the end of the training period to avoid leaking validation outcomes.
        user_vector = features.build_user_vector(
            user_state.scaler, settings.user_dim
        ).alias("user_embedding")
        train_user_vectors = train_users.select("user_id", user_vector)
        users = store.read(USER_FEATURES)
        videos = store.read(VIDEO_FEATURES)
        n_rows = {
            "user_id": store.count(USER_FEATURES),
            "video_id": store.count(VIDEO_FEATURES),
        }
        run_in_parallel(
            spark,
            lambda: store.replace(
                TRAIN,
                _build_training_rows(
                    train, train_user_vectors, videos, n_rows, settings
                ),
            ),
            lambda: store.replace(
                VAL, _build_training_rows(val, users, videos, n_rows, settings)
            ),
        )
    return store.commit(settings=asdict(settings))


def load_feature_settings(store: Store) -> FeatureSettings:
    """Load the settings that the saved features were built with."""
    if "settings" not in store.notes:
        raise FileNotFoundError(f"{store.folder} holds no features")
    return FeatureSettings(**store.notes["settings"])


def read_training_sets(store: Store) -> DataFrame:
    """Return the union of the saved train and val sets, with a ``split_name`` column."""
    return union_splits(store.read(TRAIN), store.read(VAL))


def summarise_training_sets(store: Store) -> DataFrame:
    """Return the row counts, label means and vector dimensions of each non-empty split."""
    settings = load_feature_settings(store)
    return (
        read_training_sets(store)
        .groupBy("split_name")
        .agg(
            count("*").alias("n_rows"),
            avg("label_ctr").alias("ctr"),
            avg("label_watch_time").alias("avg_watch_ratio"),
            count("user_dim").alias("n_with_user"),
            count("video_dim").alias("n_with_video"),
            expr(f"coalesce(max(user_dim), {settings.user_dim}) AS user_dim"),
            expr(f"coalesce(max(video_dim), {settings.video_dim}) AS video_dim"),
            F.max("context_dim").alias("context_dim"),
        )
    )


def apply_user_state(
    arrivals: DataFrame,
    interactions: DataFrame,
    saved_state: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deduplicate user arrivals and compute their features from the saved state, without refitting."""
    stats_lookup = {
        "user_id": statistics.compute_user_statistics(
            prefilter_by_keys(interactions, arrivals.select("user_id"))
        )
    }
    users = join_lookup_tables(
        arrivals.dropDuplicates(["arrival_id"]),
        stats_lookup,
        spread_by="arrival_id",
        skewed_like=arrivals,
    )
    state = UserFeatureState.from_table(saved_state)
    return features.user_features(
        users.fillna(0, USER_STATISTICS), state, settings.user_dim
    )


def apply_video_state(
    arrivals: DataFrame,
    interactions: DataFrame,
    saved_state: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Deduplicate video arrivals and compute their features from the saved state.

    Unseen categories and tags do not change existing encodings.
    """
    stats_lookup = {
        "video_id": statistics.video_statistics(
            prefilter_by_keys(interactions, arrivals.select("video_id"))
        )
    }
    videos = join_lookup_tables(
        arrivals.dropDuplicates(["arrival_id"]),
        stats_lookup,
        spread_by="arrival_id",
        skewed_like=arrivals,
    )
    state = VideoFeatureState.from_table(saved_state)
    return features.video_features(
        videos.fillna(0, VIDEO_STATISTICS), state, settings.video_dim
    )


def write_arrival_features(
    spark: SparkSession, raw_dir: str, feature_dir: str, output_dir: str
) -> Store:
    """Apply the state saved in ``feature_dir`` to the user and video arrivals, and write their features."""
    data = RawData(spark, raw_dir)
    feature_store = Store(spark, feature_dir)
    store = Store(spark, output_dir)
    shared_args = (
        data["interactions"],
        feature_store.read(FITTED_STATE),
        load_feature_settings(feature_store),
    )
    run_in_parallel(
        spark,
        lambda: store.replace(
            USER_FEATURES, apply_user_state(data["user_arrivals"], *shared_args)
        ),
        lambda: store.replace(
            VIDEO_FEATURES, apply_video_state(data["video_arrivals"], *shared_args)
        ),
    )
    return store.commit()


def write_watch_histories(
    spark: SparkSession, raw_dir: str, output_dir: str, dim: int = VIDEO_DIM
) -> DataFrame:
    """Write the user's point-in-time watch history for every view to the ``watch_histories`` table."""
    data = RawData(spark, raw_dir)
    vectors = select_valid_vectors(data["videos"], "video_id", "video_embedding", dim)
    return publish_table(
        watch_histories(data["interactions"], vectors, dim),
        output_dir,
        WATCH_HISTORIES_TABLE,
    )


def _write_user_features(
    store: Store,
    data: RawData,
    train: DataFrame,
    val: DataFrame,
    settings: FeatureSettings,
) -> tuple[UserFeatureState, DataFrame]:
    """Write the user features, and return the fitted state and the users with their training-period statistics."""
    train_users, users = statistics.join_user_statistics_by_period(
        data["users"], train, val
    )
    state = UserFeatureState.fit(data["users"], train_users, settings.n_interests)
    store.replace(
        USER_FEATURES, features.user_features(users, state, settings.user_dim)
    )
    return state, train_users


def _write_video_features(
    store: Store,
    data: RawData,
    train: DataFrame,
    val: DataFrame,
    settings: FeatureSettings,
) -> VideoFeatureState:
    train_videos, videos = statistics.join_video_statistics_by_period(
        data["videos"], train, val
    )
    state = VideoFeatureState.fit(
        data["videos"], train_videos, data["stop_words"], settings.n_terms
    )
    repartitioned = repartition_for_fan_out(videos, "video_id")
    store.replace(
        VIDEO_FEATURES,
        features.video_features(repartitioned, state, settings.video_dim),
    )
    return state


def _build_training_rows(
    rows: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    n_rows: dict[str, int],
    settings: FeatureSettings,
) -> DataFrame:
    # Compute norms before the join, once per vector rather than once per interaction.
    video_vector = col("video_embedding_processed")
    vectors = {
        "user_id": users.select(
            "user_id", "user_embedding", norm("user_embedding").alias("user_norm")
        ),
        "video_id": videos.select(
            "video_id",
            video_vector.alias("video_embedding"),
            norm(video_vector).alias("video_norm"),
        ),
    }
    dims = {"user_id": settings.user_dim, "video_id": settings.video_dim}
    row_bytes = {key: 8 * dim for key, dim in dims.items()}
    can_broadcast = all(
        fits_broadcast(vectors[key], row_bytes[key], n_rows[key]) for key in dims
    )
    # Joining the vectors makes rows about 100x larger. Sorted by video, the repeated vectors compress very well.
    if not can_broadcast and (
        scratch_dir := TaskScratchDir.new(rows.sparkSession, "vectors")
    ):
        joined = lookup_vectors(
            rows, vectors, dims, "interaction_id", scratch_dir
        ).withColumns(label_columns())
    else:
        repartitioned = (
            repartition_for_fan_out(rows)
            .sortWithinPartitions("video_id")
            .withColumns(label_columns())
        )
        joined = join_lookup_tables(
            repartitioned,
            vectors,
            "interaction_id",
            skewed_like=rows,
            row_bytes=row_bytes,
            n_rows=n_rows,
        )
    context = context_vector(
        settings.context_dim, with_outcome=not settings.hide_outcomes
    )
    return joined.select(
        "interaction_id",
        "chunk_no",
        "user_id",
        "video_id",
        "session_id",
        "label_ctr",
        "label_watch_time",
        "user_embedding",
        "video_embedding",
        context.alias("context_features"),
        # Store dimensions and norms so readers can count and filter rows without scanning the vector columns.
        array_size("user_embedding").alias("user_dim"),
        array_size("video_embedding").alias("video_dim"),
        array_size(context).alias("context_dim"),
        "user_norm",
        "video_norm",
    )


def _load_data_and_train_split(
    spark: SparkSession, data_dir: str
) -> tuple[RawData, DataFrame]:
    data = RawData(spark, data_dir)
    return data, split_train_val(data["interactions"])[0]


def feature_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full feature pipeline, and summarise the saved train and val sets."""
    return summarise_training_sets(
        build_features(spark, data_dir, new_scratch_path(spark, "features"))
    )


def training_sets_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the train and val sets, and return each row's IDs, labels, user behaviour features and vector norms."""
    return read_training_sets(
        build_features(spark, data_dir, new_scratch_path(spark, "features"))
    ).select(
        "interaction_id",
        "chunk_no",
        "split_name",
        "user_id",
        "video_id",
        "label_ctr",
        "label_watch_time",
        F.slice("user_embedding", USER_DIM // 2 + 1, len(USER_BEHAVIOR_COLUMNS)).alias(
            "user_behavior"
        ),
        "user_norm",
        "video_norm",
    )


def fitted_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature state, and return all parameters read back from the store."""
    return export_state(spark, data_dir, new_scratch_path(spark, "state")).read(
        FITTED_STATE
    )


def user_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user feature table, and return each user's statistics, age group and encoded activity level."""
    data = RawData(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "features"))
    _write_user_features(
        store, data, *split_train_val(data["interactions"]), DEFAULT_SETTINGS
    )
    return (
        store.commit()
        .read(USER_FEATURES)
        .select("user_id", *USER_STATISTICS, "age_group", "activity_level_encoded")
    )


def video_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the video feature table, and return each video's statistics, encoded category, tags and scaled features."""
    data = RawData(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "features"))
    _write_video_features(
        store, data, *split_train_val(data["interactions"]), DEFAULT_SETTINGS
    )
    video_features = store.commit().read(VIDEO_FEATURES)
    return video_features.select(
        "video_id",
        *VIDEO_STATISTICS,
        "category_encoded",
        "tags_text",
        *SCALED_VIDEO_NUMERIC_COLUMNS,
    )


def new_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature state on existing users, and apply it to the user arrivals."""
    data, train = _load_data_and_train_split(spark, data_dir)
    saved_state = publish_table(
        fit_user_state(data, train).to_table(spark),
        new_scratch_path(spark, "state"),
        FITTED_STATE,
    )
    arrival_features = apply_user_state(
        data["user_arrivals"], data["interactions"], saved_state
    )
    return arrival_features.select(
        "arrival_id",
        "user_id",
        "activity_level_encoded",
        "interest_flags",
        "user_embedding",
    )


def new_video_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature state on the existing catalog, and apply it to the video arrivals."""
    data, train = _load_data_and_train_split(spark, data_dir)
    saved_state = publish_table(
        fit_video_state(data, train).to_table(spark),
        new_scratch_path(spark, "state"),
        FITTED_STATE,
    )
    arrival_features = apply_video_state(
        data["video_arrivals"], data["interactions"], saved_state
    )
    return arrival_features.select(
        "arrival_id",
        "video_id",
        "category_encoded",
        *SCALED_VIDEO_NUMERIC_COLUMNS,
        "video_embedding_processed",
    )


def interaction_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each interaction with user, video and time features, a context vector and labels."""
    data = RawData(spark, data_dir)
    users = data["users"].select(
        "user_id",
        encoding.age_group().alias("age_group"),
        encoding.encode_activity_level().alias("activity_level_encoded"),
    )
    catalog = features.with_category_code(
        data["videos"], vocabularies.build_category_codes(data["videos"])
    )
    videos = with_video_statistics(catalog, data["interactions"])
    joined = features.build_interaction_features(
        data["interactions"],
        users,
        videos.select("video_id", "category_encoded", "duration", "engagement_rate"),
    )
    return joined.select(
        "interaction_id",
        "chunk_no",
        *joined.drop(*data["interactions"].columns).columns,
    )


def validation_features_train_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build validation features from training-period statistics only, to prevent label leakage."""
    data = RawData(spark, data_dir)
    train, val = split_train_val(data["interactions"])
    user_columns = ["total_interactions", "avg_watch_ratio", "like_rate"]
    video_columns = ["total_views", "engagement_rate"]
    stats_lookups = {
        "user_id": with_user_statistics(data["users"], train).select(
            "user_id", *user_columns
        ),
        "video_id": with_video_statistics(data["videos"], train).select(
            "video_id", *video_columns
        ),
    }
    context = context_vector(CONTEXT_DIM, with_outcome=False).alias("context_features")
    joined = join_lookup_tables(
        val, stats_lookups, spread_by="interaction_id"
    ).withColumns(label_columns())
    return joined.select(
        "interaction_id",
        "chunk_no",
        *user_columns,
        *video_columns,
        context,
        "label_ctr",
    )


def watch_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each view's history and session vectors, and return their view counts, norms and distances to its video."""
    metric_columns = (
        "n_history",
        "n_session",
        "history_norm",
        "session_norm",
        "history_distance",
        "session_distance",
    )
    return write_watch_histories(
        spark, data_dir, new_scratch_path(spark, "histories")
    ).select("interaction_id", *metric_columns)


def interest_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all interests by frequency, and flag the top ones that are used as features."""
    counts = vocabularies.count_interests(RawData(spark, data_dir)["users"])
    return with_global_row_number(
        counts, vocabularies.interest_frequency_order()
    ).withColumn("is_top", col("rank_no") <= TOP_INTERESTS)


def interest_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each user's interests over the most frequent interests."""
    users = RawData(spark, data_dir)["users"]
    return users.select(
        "user_id",
        encoding.multi_hot_interests(vocabularies.get_top_interests(users)).alias(
            "interest_flags"
        ),
    )


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tag terms with their counts and inverse document frequencies."""
    data = RawData(spark, data_dir)
    return vocabularies.build_term_vocabulary(data["videos"], data["stop_words"])


def tag_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero TF-IDF weights, one row per video and vocabulary term."""
    data = RawData(spark, data_dir)
    idf = vocabularies.fit_idf(data["videos"], data["stop_words"])
    terms = vocabularies.vocabulary_terms(idf).alias("term")
    weights = vocabularies.build_tag_vector(idf).alias("weight")
    return (
        data["videos"]
        .select("video_id", inline(arrays_zip(terms, weights)))
        .filter("weight > 0")
    )


def user_embedding_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's embedding from the initial embedding and six standardised viewing statistics."""
    data, train = _load_data_and_train_split(spark, data_dir)
    scaler = Scaler.fit(
        with_user_statistics(data["users"], train), USER_BEHAVIOR_COLUMNS
    )
    users = with_user_statistics(data["users"], data["interactions"])
    return users.select(
        "user_id", features.build_user_vector(scaler).alias("user_embedding")
    )


def video_embedding_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each video's embedding from its content embedding and the TF-IDF weights of its tags."""
    data = RawData(spark, data_dir)
    vector = features.build_video_vector(
        vocabularies.fit_idf(data["videos"], data["stop_words"])
    )
    return data["videos"].select("video_id", vector.alias("video_embedding_processed"))
