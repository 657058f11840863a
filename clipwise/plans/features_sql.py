"""DuckDB reference queries for the results in ``features``."""

from clipwise.plans.common_sql import (
    ACTIVITY_CODE_EXPR,
    AGE_GROUP_EXPR,
    SPLIT_CTES,
    current_rows_cte,
    build_query,
    user_statistics_cte,
    video_statistics,
)

_USER_BEHAVIOR_COLUMNS = (
    "total_interactions",
    "avg_watch_ratio",
    "like_rate",
    "share_rate",
    "skip_rate",
    "num_sessions",
)
_VIDEO_NUMERIC_COLUMNS = (
    "duration",
    "view_count",
    "engagement_score",
    "quality_score",
    "total_views",
    "engagement_rate",
)


def _scaler_cte(name: str, table: str, columns: tuple[str, ...]) -> str:
    stats_query = " UNION ALL ".join(
        f"SELECT '{c}' AS name, coalesce(avg({c}), 0) AS mean, IF(min({c}) < max({c}), stddev_pop({c}), 1) AS scale "
        f"FROM {table}"
        for c in columns
    )
    return f"\n{name} AS MATERIALIZED ({stats_query})"


def _scaled_expr(column: str, scaler: str) -> str:
    mean, scale = (
        f"(SELECT {stat} FROM {scaler} WHERE name = '{column}')"
        for stat in ("mean", "scale")
    )
    return f"({column} - {mean}) / {scale}"


def _context_vector_expr(outcome_expr: str) -> str:
    return f"""[hour(event_time) / 24, (isodow(event_time) - 1) / 7, (isodow(event_time) > 5)::DOUBLE,
        position_in_session / 20, {outcome_expr}] || repeat([0::DOUBLE], 27)"""


def user_vectors(name: str, users: str = "users", history: str = "interactions") -> str:
    """Build CTEs that add statistics and ``user_embedding`` to ``users``. Requires ``USER_SCALER_CTES``."""
    return f"""{user_statistics_cte(f"{name}_statistics", users, history)},
{name} AS (
    SELECT *, list_resize(coalesce(initial_embedding, []), 64, 0) || behavior || repeat([0::DOUBLE], 58) user_embedding
    FROM (SELECT *, [{", ".join(_scaled_expr(c, "user_scaler") for c in _USER_BEHAVIOR_COLUMNS)}] AS behavior FROM {name}_statistics))"""


def video_vectors_cte(name: str, videos: str = "videos") -> str:
    """Build CTEs that add ``tag_vector`` and ``video_embedding_processed`` to ``videos``. Requires ``VOCABULARY_CTE``."""
    return f"""
{name}_counts AS MATERIALIZED (
    SELECT *, list_transform(known, lambda k: len(list_filter(terms, lambda t: t = k.term)) * k.idf) AS raw
    FROM (SELECT *, {_TERMS_EXPR} AS terms,
                 (SELECT coalesce(list({{term: term, idf: idf}} ORDER BY term), []) FROM vocabulary) AS known
          FROM {videos})),
{name} AS (
    SELECT *, list_resize(coalesce(video_embedding, [])[:768 - len(known)] || tag_vector, 768, 0)
                  AS video_embedding_processed
    FROM (SELECT *, list_transform(raw, lambda w: w / length) AS tag_vector
          FROM (SELECT *, greatest(sqrt(list_dot_product(raw, raw)), 1) AS length FROM {name}_counts)))"""


_TERMS_EXPR = r"regexp_extract_all(lower(coalesce(array_to_string(tags, ' '), '')), '[\p{L}\p{N}_]{2,}')"
_SCALED_NUMERIC_EXPRS = ", ".join(
    f"{_scaled_expr(column, 'video_scaler')} AS {column}_scaled"
    for column in _VIDEO_NUMERIC_COLUMNS
)
_TOP_INTERESTS_SUBQUERY = "(SELECT coalesce(list(interest ORDER BY rank_no), []) FROM interest_ranks WHERE is_top)"
_INTEREST_FLAGS_EXPR = "list_transform(top, lambda t: coalesce(list_contains(interests, t), false)::INT) AS interest_flags"

USER_SCALER_CTES = f"{user_statistics_cte('train_users', history='train')},{_scaler_cte('user_scaler', 'train_users', _USER_BEHAVIOR_COLUMNS)}"
_VIDEO_SCALER_CTES = f"{video_statistics('trained', history='train')},{_scaler_cte('video_scaler', 'trained', _VIDEO_NUMERIC_COLUMNS)}"

VOCABULARY_CTE = f"""
vocabulary AS MATERIALIZED (
    SELECT term, count(*) AS term_count, count(DISTINCT video_id) AS doc_count,
           1 + ln((1 + (SELECT count(*) FROM videos)) / (1 + count(DISTINCT video_id))) AS idf
    FROM (SELECT video_id, unnest({_TERMS_EXPR}) AS term FROM videos)
    WHERE term NOT IN (SELECT word FROM stop_words)
    GROUP BY term ORDER BY term_count DESC, term LIMIT 100)"""

_INTEREST_RANKS_CTE = """
interest_ranks AS (
    SELECT interest, count(*) AS n_mentions, count(DISTINCT user_id) AS n_users,
           (row_number() OVER (ORDER BY count(*) DESC, interest))::INT AS rank_no, rank_no <= 15 AS is_top
    FROM (SELECT user_id, unnest(interests) AS interest FROM users) WHERE interest IS NOT NULL GROUP BY interest)"""

_CATEGORIES_CTE = """
categories AS (
    SELECT category, (row_number() OVER (ORDER BY category) - 1)::DOUBLE AS code
    FROM (SELECT DISTINCT category FROM videos WHERE category IS NOT NULL))"""

INTEREST_FREQUENCY = build_query(_INTEREST_RANKS_CTE, "FROM interest_ranks")

INTEREST_FLAGS = build_query(
    _INTEREST_RANKS_CTE,
    f"SELECT user_id, {_INTEREST_FLAGS_EXPR} FROM (SELECT *, {_TOP_INTERESTS_SUBQUERY} AS top FROM users)",
)

TAG_VOCABULARY = build_query(
    VOCABULARY_CTE,
    "SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_no, term_count, doc_count, idf FROM vocabulary",
)

VOCABULARY_CHANGES = build_query(
    VOCABULARY_CTE,
    f"""
unfiltered AS (
    SELECT term, count(*) AS term_count FROM (SELECT unnest({_TERMS_EXPR}) AS term FROM videos)
    GROUP BY term ORDER BY term_count DESC, term LIMIT 100)""",
    """
SELECT term, term_count, term_no_before, term_no_after,
       CASE WHEN term_no_after IS NULL THEN 'removed' WHEN term_no_before IS NULL THEN 'added'
            WHEN term_no_before != term_no_after THEN 'moved' ELSE 'kept' END AS change_kind
FROM (SELECT *, (row_number() OVER (ORDER BY term) - 1)::INT AS term_no_before FROM unfiltered)
FULL JOIN (SELECT *, (row_number() OVER (ORDER BY term) - 1)::INT AS term_no_after FROM vocabulary)
    USING (term, term_count)""",
)

TAG_WEIGHTS = build_query(
    VOCABULARY_CTE,
    f"""
SELECT video_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY video_id)) AS weight
FROM (SELECT video_id, term, count(*) * any_value(idf) AS raw
      FROM (SELECT video_id, unnest({_TERMS_EXPR}) AS term FROM videos) JOIN vocabulary USING (term) GROUP BY ALL)""",
)

USER_EMBEDDINGS = build_query(
    SPLIT_CTES,
    USER_SCALER_CTES,
    user_vectors("people"),
    "SELECT user_id, user_embedding FROM people",
)

VIDEO_EMBEDDINGS = build_query(
    VOCABULARY_CTE,
    video_vectors_cte("catalog"),
    "SELECT video_id, video_embedding_processed FROM catalog",
)

USER_FEATURES = build_query(
    user_statistics_cte("people"),
    f"""
SELECT user_id, total_interactions, avg_watch_ratio, like_rate, share_rate, skip_rate, avg_video_duration, num_sessions,
       {AGE_GROUP_EXPR} AS age_group, {ACTIVITY_CODE_EXPR} AS activity_level_encoded
FROM people""",
)

VIDEO_FEATURES = build_query(
    SPLIT_CTES,
    _VIDEO_SCALER_CTES,
    _CATEGORIES_CTE,
    video_statistics("catalog"),
    f"""
SELECT video_id, total_views, avg_completion_rate, total_likes, total_shares, total_skips, engagement_rate,
       coalesce(code, -1) AS category_encoded, coalesce(array_to_string(tags, ' '), '') AS tags_text, {_SCALED_NUMERIC_EXPRS}
FROM catalog LEFT JOIN categories USING (category)""",
)

FITTED_STATE = build_query(
    SPLIT_CTES,
    USER_SCALER_CTES,
    _VIDEO_SCALER_CTES,
    _CATEGORIES_CTE,
    _INTEREST_RANKS_CTE,
    VOCABULARY_CTE,
    """
SELECT 'user_mean' AS state_kind, name AS state_name, mean AS state_value FROM user_scaler
UNION ALL SELECT 'user_scale', name, scale FROM user_scaler
UNION ALL SELECT 'video_mean', name, mean FROM video_scaler
UNION ALL SELECT 'video_scale', name, scale FROM video_scaler
UNION ALL SELECT 'category', category, code FROM categories
UNION ALL SELECT 'activity', unnest(['low', 'medium', 'high', 'very_high']), unnest([0, 1, 2, 3])
UNION ALL SELECT 'interest', interest, rank_no - 1 FROM interest_ranks WHERE is_top
UNION ALL SELECT 'idf', term, idf FROM vocabulary""",
)

ARRIVING_USER_FEATURES = build_query(
    SPLIT_CTES,
    USER_SCALER_CTES,
    _INTEREST_RANKS_CTE,
    user_vectors("people", "(SELECT DISTINCT * FROM user_arrivals)"),
    f"""
SELECT arrival_id, user_id, {ACTIVITY_CODE_EXPR} AS activity_level_encoded, {_INTEREST_FLAGS_EXPR}, user_embedding
FROM (SELECT *, {_TOP_INTERESTS_SUBQUERY} AS top FROM people)""",
)

ARRIVING_VIDEO_FEATURES = build_query(
    SPLIT_CTES,
    _VIDEO_SCALER_CTES,
    _CATEGORIES_CTE,
    VOCABULARY_CTE,
    video_statistics("arrived", "(SELECT DISTINCT * FROM video_arrivals)"),
    video_vectors_cte("catalog", "arrived"),
    f"""
SELECT arrival_id, video_id, coalesce(code, -1) AS category_encoded, {_SCALED_NUMERIC_EXPRS}, video_embedding_processed
FROM catalog LEFT JOIN categories USING (category)""",
)

REFRESHED_FEATURES = build_query(
    SPLIT_CTES,
    USER_SCALER_CTES,
    VOCABULARY_CTE,
    current_rows_cte("profiles", "users", "user_arrivals", "user_id"),
    current_rows_cte("entries", "videos", "video_arrivals", "video_id"),
    user_vectors("people", "profiles"),
    video_statistics("counted", "entries"),
    video_vectors_cte("catalog", "counted"),
    """
SELECT 'user' AS entity_kind, user_id AS entity_id, arrival_id, total_interactions AS n_views, num_sessions,
       NULL::DOUBLE AS engagement_rate, user_embedding AS feature_vector
FROM people
UNION ALL
SELECT 'video', video_id, arrival_id, total_views, NULL, engagement_rate, video_embedding_processed FROM catalog""",
)

INTERACTION_FEATURES = build_query(
    _CATEGORIES_CTE,
    video_statistics("catalog"),
    f"""
SELECT interaction_id, chunk_no, age_group, activity_level_encoded, category_encoded, duration, engagement_rate,
       hour(event_time)::INT AS hour_of_day, (isodow(event_time) - 1)::INT AS day_of_week,
       (isodow(event_time) > 5)::INT AS is_weekend, {_context_vector_expr("watch_time_ratio")} AS context_features,
       liked::DOUBLE AS label_ctr, watch_time_ratio AS label_watch_time, skipped::DOUBLE AS label_skip
FROM interactions
LEFT JOIN (SELECT user_id, {AGE_GROUP_EXPR} AS age_group, {ACTIVITY_CODE_EXPR} AS activity_level_encoded FROM users)
    USING (user_id)
LEFT JOIN (SELECT *, coalesce(code, -1) AS category_encoded FROM catalog LEFT JOIN categories USING (category))
    USING (video_id)""",
)

VALIDATION_FEATURES = build_query(
    SPLIT_CTES,
    user_statistics_cte("people", history="train"),
    video_statistics("catalog", history="train"),
    f"""
SELECT interaction_id, chunk_no, total_interactions, avg_watch_ratio, like_rate, total_views, engagement_rate,
       {_context_vector_expr("0")} AS context_features, liked::DOUBLE AS label_ctr
FROM val LEFT JOIN people USING (user_id) LEFT JOIN catalog USING (video_id)""",
)

TRAINING_ROWS = build_query(
    SPLIT_CTES,
    USER_SCALER_CTES,
    VOCABULARY_CTE,
    user_vectors("earlier", history="train"),
    user_vectors("later"),
    video_vectors_cte("catalog"),
    """
SELECT interaction_id, chunk_no, split_name, user_id, video_id, liked::DOUBLE AS label_ctr,
       watch_time_ratio AS label_watch_time, behavior AS user_behavior, user_norm, video_norm
FROM split
LEFT JOIN (SELECT split_name, user_id, behavior, sqrt(list_dot_product(user_embedding, user_embedding)) AS user_norm
           FROM (SELECT 'train' AS split_name, * FROM earlier UNION ALL SELECT 'val', * FROM later))
    USING (split_name, user_id)
LEFT JOIN (SELECT video_id, sqrt(list_dot_product(video_embedding_processed, video_embedding_processed)) AS video_norm
           FROM catalog) USING (video_id)""",
)

TRAINING_SET_SUMMARY = build_query(
    SPLIT_CTES,
    """
SELECT split_name, count(*) AS n_rows, avg(liked::INT) AS ctr, avg(watch_time_ratio) AS avg_watch_ratio,
       count(u.user_id) AS n_with_user, count(v.video_id) AS n_with_video,
       128 AS user_dim, 768 AS video_dim, 32 AS context_dim
FROM split s LEFT JOIN users u ON u.user_id = s.user_id LEFT JOIN videos v ON v.video_id = s.video_id
GROUP BY split_name""",
)
