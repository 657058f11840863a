"""DuckDB reference queries for the expected output of each streaming job after it has processed all input."""

from clipwise.plans.common_sql import (
    ACTIVITY_CODE_EXPR,
    SESSION_VIEWS_CTE,
    current_rows_cte,
    build_query,
    user_statistics_cte,
    video_statistics,
)
from clipwise.plans.similarity_sql import NEAREST_VIDEOS

FIRST_DELIVERED_INTERACTIONS = """
FROM interactions QUALIFY row_number() OVER (PARTITION BY interaction_id ORDER BY chunk_no) = 1"""

LATENESS_BY_CHUNK = """
SELECT chunk_no, cutoff, count(*) - count(*) FILTER (event_time < cutoff) AS n_on_time,
       count(*) FILTER (event_time < cutoff) AS n_late, min(event_time) FILTER (event_time < cutoff) AS oldest_late
FROM interactions JOIN (
    SELECT chunk_no, (SELECT max(event_time) FROM interactions i WHERE i.chunk_no < c.chunk_no) - INTERVAL 6 HOUR cutoff
    FROM (SELECT DISTINCT chunk_no FROM interactions) c) USING (chunk_no)
GROUP BY chunk_no, cutoff"""

CURRENT_PROFILES = build_query(
    current_rows_cte("profiles", "users", "user_arrivals", "user_id"),
    """
SELECT user_id, age, interests, activity_level, registration_date, len(initial_embedding)::INT AS embedding_size,
       arrival_id
FROM profiles""",
)

HOURLY_METRICS = """
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS n_views, avg(liked::INT) AS ctr,
       avg(shared::INT) AS share_rate, avg(skipped::INT) AS skip_rate, avg(watch_time) AS avg_watch_time,
       avg(watch_time_ratio) AS avg_watch_ratio
FROM interactions GROUP BY ALL"""

CATEGORY_METRICS = """
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(earlier) AS window_start,
       coalesce(video_category, '(none)') AS video_category, count(*) AS n_views, avg(liked::INT) AS ctr,
       avg(skipped::INT) AS skip_rate, coalesce(sum(watch_time), 0)::BIGINT AS total_watch_time
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM interactions) GROUP BY ALL"""

VIEWER_STATISTICS = build_query(
    "viewers AS (SELECT user_id, max(event_time) AS last_seen FROM interactions WHERE user_id IS NOT NULL GROUP BY 1)",
    user_statistics_cte("people", "viewers"),
    "SELECT * EXCLUDE (last_seen), last_seen FROM people",
)

TRENDING_VIDEOS = """
SELECT event_day, (row_number() OVER (PARTITION BY event_day ORDER BY trend_score DESC, video_id))::INT AS rank_no,
       video_id, n_views, engagement_rate, trend_score
FROM (SELECT event_time::DATE AS event_day, video_id, count(*) AS n_views,
             (count(*) FILTER (liked) + count(*) FILTER (shared)) / n_views AS engagement_rate,
             round(0.7e0 * n_views + 300 * engagement_rate, 6) AS trend_score
      FROM interactions WHERE video_id IS NOT NULL GROUP BY 1, 2)
QUALIFY rank_no <= 100"""

SERVING_ALERTS = """
SELECT date_trunc('hour', served_at) AS window_start, count(*) AS n_requests,
       count(*) FILTER (status_code >= 500) AS n_errors, n_errors / n_requests AS error_rate,
       count(latency_ms) AS n_timed, count(*) FILTER (latency_ms > 100) AS n_slow,
       100 * n_errors > n_requests AS error_alert, 100 * n_slow > n_timed AS latency_alert
FROM (SELECT DISTINCT * FROM served_lists) GROUP BY 1"""

SESSIONS = build_query(
    SESSION_VIEWS_CTE,
    """
SELECT user_id, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS n_views,
       count(*) FILTER (liked) AS n_likes, count(*) FILTER (watch_time_ratio < 0.3) AS n_skips,
       avg(watch_time_ratio) AS avg_watch_ratio
FROM session_views GROUP BY user_id, session_no""",
)

ENRICHED_PLAYBACKS = build_query(
    user_statistics_cte("people"),
    video_statistics("catalog"),
    f"""
SELECT playback_id, hour(played_at)::INT AS hour_of_day, (isodow(played_at) - 1)::INT AS day_of_week, like_rate,
       activity_level_encoded, engagement_rate, duration, liked::DOUBLE AS label_ctr
FROM (SELECT DISTINCT * FROM playbacks)
LEFT JOIN (SELECT *, {ACTIVITY_CODE_EXPR} AS activity_level_encoded FROM people) USING (user_id)
LEFT JOIN catalog USING (video_id)""",
)

DAILY_ATTRIBUTION = build_query(
    "lists AS (SELECT DISTINCT * FROM served_lists)",
    """
impressions AS (
    SELECT list_id, s.video_id, count(event_time) > 0 AS watched, bool_or(liked) AS liked
    FROM (SELECT list_id, user_id, served_at, unnest(entries).video_id AS video_id FROM lists) s
    LEFT JOIN interactions i ON i.user_id = s.user_id AND i.video_id = s.video_id
        AND event_time BETWEEN served_at AND served_at + INTERVAL 30 MINUTE
    GROUP BY list_id, s.video_id)""",
    """
SELECT model_name, served_at::DATE AS served_day, count(DISTINCT list_id) AS n_lists, count(video_id) AS n_impressions,
       count(*) FILTER (watched) AS n_watched, count(*) FILTER (liked) AS n_liked,
       n_watched / nullif(n_impressions, 0) AS watch_rate, n_liked / nullif(n_impressions, 0) AS ctr
FROM lists LEFT JOIN impressions USING (list_id) GROUP BY 1, 2""",
)

NEAREST_VIDEO_LISTS = f"""
SELECT request_id, list(video_id ORDER BY rank_no) AS video_ids FROM ({NEAREST_VIDEOS}) GROUP BY request_id"""
