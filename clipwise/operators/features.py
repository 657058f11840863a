"""User, video and interaction features, and the fitted state that keeps them stable between runs.

Fit and transform are separate steps: the state is fitted once, on training-period statistics, and then applied
unchanged to any rows. It is serialized as one long-format table of (state_kind, state_name, state_value).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit

from clipwise.functions import encoding
from clipwise.functions.arrays import take_first, resize_vector
from clipwise.functions.signals import context_vector, label_columns
from clipwise.functions.times import time_features
from clipwise.operators import vocabularies
from clipwise.operators.joins import join_lookup_tables
from clipwise.operators.scaling import Scaler
from clipwise.session import run_in_parallel, create_local_df
from clipwise.settings import (
    CONTEXT_DIM,
    TOP_INTERESTS,
    USER_DIM,
    VIDEO_DIM,
    VOCABULARY_SIZE,
)

# The statistics in the second half of a user vector, in order.
USER_BEHAVIOR_COLUMNS = (
    "total_interactions",
    "avg_watch_ratio",
    "like_rate",
    "share_rate",
    "skip_rate",
    "num_sessions",
)

# The numeric video columns to standardise.
VIDEO_NUMERIC_COLUMNS = (
    "duration",
    "view_count",
    "engagement_score",
    "quality_score",
    "total_views",
    "engagement_rate",
)
SCALED_VIDEO_NUMERIC_COLUMNS = tuple(f"{name}_scaled" for name in VIDEO_NUMERIC_COLUMNS)


@dataclass(frozen=True)
class UserFeatureState:
    """Fitted parameters for computing user features."""

    scaler: Scaler
    interests: list[str]
    activity_codes: dict[str, float]

    @classmethod
    def fit(
        cls,
        users: DataFrame,
        users_with_stats: DataFrame,
        n_interests: int = TOP_INTERESTS,
    ) -> UserFeatureState:
        """Fit on ``users``. Only the scaler reads ``users_with_stats``, which costs a join to training statistics."""
        scaler, interests = run_in_parallel(
            users.sparkSession,
            lambda: Scaler.fit(users_with_stats, USER_BEHAVIOR_COLUMNS),
            lambda: vocabularies.get_top_interests(users, n_interests),
        )
        return cls(scaler, interests, encoding.ACTIVITY_CODES)

    @classmethod
    def from_table(cls, state: DataFrame) -> UserFeatureState:
        means, scales, interest_indices, codes = _collect_parameters(
            state, "user_mean", "user_scale", "interest", "activity"
        )
        return cls(
            Scaler(means, scales),
            sorted(interest_indices, key=interest_indices.get),
            codes,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return _build_parameter_table(
            spark,
            user_mean=self.scaler.means,
            user_scale=self.scaler.scales,
            interest={interest: index for index, interest in enumerate(self.interests)},
            activity=self.activity_codes,
        )


@dataclass(frozen=True)
class VideoFeatureState:
    """Fitted parameters for computing video features. Category cardinality is unbounded, so codes stay a DataFrame."""

    scaler: Scaler
    idf: dict[str, float]
    categories: DataFrame

    @classmethod
    def fit(
        cls,
        videos: DataFrame,
        videos_with_stats: DataFrame,
        stop_words: DataFrame,
        n_terms: int = VOCABULARY_SIZE,
    ) -> VideoFeatureState:
        """Fit on ``videos``. Only the scaler reads ``videos_with_stats``, which costs a join to training statistics."""
        scaler, idf, categories = run_in_parallel(
            videos.sparkSession,
            lambda: Scaler.fit(videos_with_stats, VIDEO_NUMERIC_COLUMNS),
            lambda: vocabularies.fit_idf(videos, stop_words, n_terms),
            lambda: vocabularies.build_category_codes(videos),
        )
        return cls(scaler, idf, categories)

    @classmethod
    def from_table(cls, state: DataFrame) -> VideoFeatureState:
        means, scales, idf = _collect_parameters(
            state, "video_mean", "video_scale", "idf"
        )
        codes = state.filter("state_kind = 'category'").select(
            "state_name", "state_value"
        )
        return cls(
            Scaler(means, scales), idf, codes.toDF("category", "category_encoded")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        parameters_df = _build_parameter_table(
            spark,
            video_mean=self.scaler.means,
            video_scale=self.scaler.scales,
            idf=self.idf,
        )
        return parameters_df.union(
            self.categories.select(lit("category"), "category", "category_encoded")
        )


def _build_parameter_table(
    spark: SparkSession, **parameters_by_kind: Mapping[str, float]
) -> DataFrame:
    rows = (
        (kind, name, float(value))
        for kind, values in parameters_by_kind.items()
        for name, value in values.items()
    )
    return create_local_df(
        spark, rows, "state_kind string, state_name string, state_value double"
    ).coalesce(1)


def _collect_parameters(state: DataFrame, *kinds: str) -> list[dict[str, float]]:
    """Collect one name-to-value dict per kind to the driver. Use only for kinds whose size is bounded by settings."""
    rows = state.filter(col("state_kind").isin(*kinds)).collect()
    return [
        {row.state_name: row.state_value for row in rows if row.state_kind == kind}
        for kind in kinds
    ]


def build_user_vector(scaler: Scaler, dim: int = USER_DIM) -> Column:
    """Concatenate the initial embedding and the standardised behaviour, each truncated or zero-padded to half ``dim``."""
    behavior = array(*map(scaler.scaled, USER_BEHAVIOR_COLUMNS))
    return concat(
        resize_vector("initial_embedding", dim // 2), resize_vector(behavior, dim // 2)
    )


def build_video_vector(idf: Mapping[str, float], dim: int = VIDEO_DIM) -> Column:
    """Concatenate the content embedding, truncated to leave room, with the tag weights, and zero-pad to ``dim``."""
    return resize_vector(
        concat(
            take_first("video_embedding", dim - len(idf)),
            vocabularies.build_tag_vector(idf),
        ),
        dim,
    )


def user_features(
    users: DataFrame, state: UserFeatureState, dim: int = USER_DIM
) -> DataFrame:
    """Add age group, activity code, interest flags and the user vector. ``users`` must include their statistics."""
    encoded_df = users.withColumns(
        {
            "age_group": encoding.age_group(),
            "activity_level_encoded": encoding.encode_activity_level(
                codes=state.activity_codes
            ),
            "interest_flags": encoding.multi_hot_interests(state.interests),
            "user_embedding": build_user_vector(state.scaler, dim),
        }
    )
    flag_columns = (
        f"interest_flags[{index}] AS {encoding.interest_column_name(interest, index)}"
        for index, interest in enumerate(state.interests)
    )
    return encoded_df.selectExpr("*", *flag_columns)


def with_category_code(videos: DataFrame, category_codes: DataFrame) -> DataFrame:
    joined_df = join_lookup_tables(
        videos, {"category": category_codes}, spread_by="video_id"
    )
    return joined_df.select(*videos.columns, "category_encoded").fillna(
        {"category_encoded": encoding.UNKNOWN_CODE}
    )


def video_features(
    videos: DataFrame, state: VideoFeatureState, dim: int = VIDEO_DIM
) -> DataFrame:
    """Add category code, tag text, scaled numeric columns and the video vector. ``videos`` must include statistics."""
    return with_category_code(videos, state.categories).withColumns(
        {
            "tags_text": encoding.join_tags(),
            **dict(
                zip(
                    SCALED_VIDEO_NUMERIC_COLUMNS,
                    map(state.scaler.scaled, VIDEO_NUMERIC_COLUMNS),
                    strict=True,
                )
            ),
            "video_embedding_processed": build_video_vector(state.idf, dim),
        }
    )


def build_interaction_features(
    interactions: DataFrame,
    users: DataFrame,
    videos: DataFrame,
    context_dim: int = CONTEXT_DIM,
) -> DataFrame:
    """Join interactions to their user and video columns, and add time features, a context vector and labels."""
    joined_df = join_lookup_tables(
        interactions, {"user_id": users, "video_id": videos}, spread_by="interaction_id"
    )
    context_columns = {"context_features": context_vector(context_dim)}
    return joined_df.withColumns(
        {**time_features("event_time"), **context_columns, **label_columns()}
    )
