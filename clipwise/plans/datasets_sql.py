"""DuckDB reference queries for the jobs in ``datasets``."""

from clipwise.plans.common_sql import SESSION_VIEWS_CTE, SPLIT_CTES, build_query
from clipwise.sources.pandas_export import (
    DEFAULT_INTEREST_CATEGORIES,
    DEFAULT_RELEVANCE_CATEGORIES,
)
from clipwise.sources.schemas import SCHEMAS

MISSING_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, "
    f"count(*) - count({column}) AS n_null FROM {table}"
    for table in ("users", "videos", "interactions")
    for column in SCHEMAS[table].names
)

DATASET_STATISTICS = """
SELECT n_users, n_videos, n_interactions, n_interactions / nullif(n_users, 0) AS avg_interactions_per_user,
       n_interactions / nullif(n_videos, 0) AS avg_interactions_per_video, * EXCLUDE (n_users, n_videos, n_interactions)
FROM (SELECT (SELECT count(*) FROM users) AS n_users, (SELECT count(*) FROM videos) AS n_videos,
             count(*) AS n_interactions, count(DISTINCT session_id) AS unique_sessions, min(event_time) AS date_start,
             max(event_time) AS date_end, avg(liked::INT) AS like_rate, avg(shared::INT) AS share_rate,
             avg(skipped::INT) AS skip_rate, avg(watch_time_ratio) AS avg_watch_time_ratio
      FROM interactions)"""

QUARANTINED_INTERACTIONS = """
SELECT interaction_id, chunk_no, concat_ws(',',
    IF(u.user_id IS NULL, 'unknown_user', NULL),
    IF(v.video_id IS NULL, 'unknown_video', NULL),
    IF(watch_time_ratio BETWEEN 0 AND 1, NULL, 'bad_ratio'),
    IF(liked IS NULL OR shared IS NULL OR skipped IS NULL, 'missing_signal', NULL),
    IF(skipped != (watch_time_ratio < 0.3), 'skip_mismatch', NULL),
    IF(video_duration != duration OR video_category != category, 'catalog_mismatch', NULL)) AS reasons
FROM interactions i LEFT JOIN users u ON u.user_id = i.user_id LEFT JOIN videos v ON v.video_id = i.video_id
WHERE reasons != ''"""

PLAYBACKS_WITH_SESSIONS = build_query(
    SESSION_VIEWS_CTE,
    """
SELECT playback_id, user_id, video_id, session_no,
       (row_number() OVER (PARTITION BY user_id, session_no ORDER BY played_at, playback_id) - 1)::INT
           AS position_in_session,
       duration AS video_duration, category AS video_category, trunc(duration * watch_time_ratio)::INT AS watch_time,
       watch_time_ratio < 0.3 AS skipped
FROM session_views LEFT JOIN videos USING (video_id)""",
)

TEMPORAL_SPLIT = build_query(
    SPLIT_CTES, "SELECT interaction_id, chunk_no, event_time, split_name FROM split"
)

_INTEREST_MAP_VALUES = ", ".join(
    f"('{map_name}', '{interest}', {sorted(categories)})"
    for map_name, interest_map in (
        ("retrieval", DEFAULT_INTEREST_CATEGORIES),
        ("relevance", DEFAULT_RELEVANCE_CATEGORIES),
    )
    for interest, categories in interest_map.items()
)

INTEREST_REACH = f"""
WITH maps(map_name, interest, listed) AS (VALUES {_INTEREST_MAP_VALUES}),
named AS (
    SELECT unnest(['retrieval', 'relevance']) AS map_name, interest, count(DISTINCT user_id) AS n_named
    FROM (SELECT user_id, unnest(interests) AS interest FROM users) WHERE interest IS NOT NULL GROUP BY interest)
SELECT map_name, interest, listed IS NOT NULL AS is_listed, coalesce(listed, ['entertainment']) AS categories,
       coalesce(n_named, 0) AS n_users, count(video_id) AS n_videos, sum(sqrt(greatest(view_count, 0))) AS total_mass
FROM maps FULL JOIN named USING (map_name, interest)
LEFT JOIN videos ON list_contains(coalesce(listed, ['entertainment']), category)
GROUP BY ALL"""
