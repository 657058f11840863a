"""DuckDB reference queries for the results in ``incremental``."""

from clipwise.plans.common_sql import current_rows_cte, build_query, video_statistics

STORED_CHUNKS = """
SELECT table_name, chunk_no, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       (sum(count(*)) OVER (PARTITION BY table_name ORDER BY chunk_no))::BIGINT AS rows_so_far
FROM (SELECT 'user_arrivals' AS table_name, chunk_no, user_id AS id FROM user_arrivals
      UNION ALL SELECT 'video_arrivals', chunk_no, video_id FROM video_arrivals
      UNION ALL SELECT 'interactions', chunk_no, interaction_id FROM interactions)
GROUP BY table_name, chunk_no"""

CURRENT_CATALOG = build_query(
    current_rows_cte("catalog", "videos", "video_arrivals", "video_id"),
    """
SELECT video_id, category, duration, tags, upload_date, view_count, len(video_embedding)::INT AS embedding_size,
       arrival_id, CASE WHEN arrival_id IS NULL THEN 'kept'
                        WHEN video_id IN (SELECT video_id FROM videos) THEN 'updated' ELSE 'inserted' END AS change_kind
FROM catalog""",
)

MERGED_VIDEO_STATISTICS = build_query(
    "watched AS (SELECT video_id, max(chunk_no) AS last_chunk_no FROM interactions WHERE video_id NOTNULL GROUP BY 1)",
    video_statistics("merged", "watched"),
    "SELECT * EXCLUDE (last_chunk_no), last_chunk_no FROM merged",
)
