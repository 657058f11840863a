"""Declared schemas for all input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()
_TEXTS = ArrayType(_TEXT)
_VECTOR = ArrayType(_DOUBLE)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_arrivals_schema(base_schema: StructType) -> StructType:
    return StructType(
        _build_schema(arrival_id=_LONG, chunk_no=_INT).fields + base_schema.fields
    )


USERS_SCHEMA = _build_schema(
    user_id=_TEXT,
    age=_INT,
    interests=_TEXTS,
    activity_level=_TEXT,
    registration_date=_TIME,
    initial_embedding=_VECTOR,
)

VIDEOS_SCHEMA = _build_schema(
    video_id=_TEXT,
    category=_TEXT,
    duration=_INT,
    tags=_TEXTS,
    engagement_score=_DOUBLE,
    quality_score=_DOUBLE,
    upload_date=_TIME,
    view_count=_LONG,
    video_embedding=_VECTOR,
)

INTERACTIONS_SCHEMA = _build_schema(
    interaction_id=_TEXT,
    user_id=_TEXT,
    video_id=_TEXT,
    session_id=_TEXT,
    event_time=_TIME,
    watch_time=_INT,
    watch_time_ratio=_DOUBLE,
    liked=_FLAG,
    shared=_FLAG,
    skipped=_FLAG,
    position_in_session=_INT,
    video_duration=_INT,
    video_category=_TEXT,
    chunk_no=_INT,
)

SCHEMAS = {
    "users": USERS_SCHEMA,
    "videos": VIDEOS_SCHEMA,
    "interactions": INTERACTIONS_SCHEMA,
    "user_arrivals": _build_arrivals_schema(USERS_SCHEMA),
    "video_arrivals": _build_arrivals_schema(VIDEOS_SCHEMA),
    "playbacks": _build_schema(
        playback_id=_LONG,
        user_id=_TEXT,
        video_id=_TEXT,
        played_at=_TIME,
        watch_time_ratio=_DOUBLE,
        liked=_FLAG,
        shared=_FLAG,
    ),
    "candidate_requests": _build_schema(
        request_id=_LONG, user_id=_TEXT, with_history=_FLAG, query_embedding=_VECTOR
    ),
    "served_lists": _build_schema(
        list_id=_LONG,
        user_id=_TEXT,
        served_at=_TIME,
        model_name=_TEXT,
        entries=ArrayType(_build_schema(video_id=_TEXT, score=_DOUBLE)),
        latency_ms=_DOUBLE,
        status_code=_INT,
    ),
    "exposures": _build_schema(
        user_id=_TEXT, experiment=_TEXT, arm=_TEXT, exposed_at=_TIME
    ),
    "interest_categories": _build_schema(interest=_TEXT, category=_TEXT),
    "stop_words": _build_schema(word=_TEXT),
}

# A separate interest-to-category mapping for relevance weights. If absent, they fall back to the retrieval mapping.
OPTIONAL_SCHEMAS = {"relevance_categories": SCHEMAS["interest_categories"]}
