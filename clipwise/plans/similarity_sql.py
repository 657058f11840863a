"""DuckDB SQL equivalents of the queries in ``similarity``."""

from clipwise.plans.common_sql import (
    nearest_neighbors_cte,
    build_query,
    unit_vectors_cte,
)

QUERY_UNIT_VECTORS = unit_vectors_cte(
    "query_units", "candidate_requests", "request_id", "query_embedding", 768
)
VIDEO_UNIT_VECTORS = unit_vectors_cte(
    "video_units", "videos", "video_id", "video_embedding", 768
)
USER_UNIT_VECTORS = unit_vectors_cte(
    "user_units", "users", "user_id", "initial_embedding", 128
)
NEIGHBORS = nearest_neighbors_cte(
    "neighbors", "user_units", "user_units", 19, "q.id != i.id"
)


def build_taste_ctes(
    videos_table: str = "videos", vector_col: str = "video_embedding"
) -> str:
    return f"""
watched AS MATERIALIZED (
    SELECT user_id, video_id, count(*) AS n_views, sum(watch_time_ratio) AS weight
    FROM interactions SEMI JOIN users USING (user_id) WHERE watch_time_ratio > 0 GROUP BY ALL),
tastes AS (
    SELECT user_id, max(n_views)::BIGINT AS n_views, max(weight) AS total_weight,
           list(mean ORDER BY place) AS taste_vector
    FROM (SELECT user_id, place, sum(n_views) AS n_views, sum(weight) AS weight, sum(weight * x) / sum(weight) AS mean
          FROM watched JOIN (SELECT video_id, unnest({vector_col}) AS x, unnest(range(768)) AS place
                             FROM {videos_table} WHERE len({vector_col}) = 768) USING (video_id)
          GROUP BY ALL)
    GROUP BY user_id)"""


NEAREST_VIDEOS = build_query(
    QUERY_UNIT_VECTORS,
    VIDEO_UNIT_VECTORS,
    nearest_neighbors_cte("hits", "query_units", "video_units", 100),
    "SELECT query_id AS request_id, rank_no, item_id AS video_id, distance FROM hits",
)

NEAREST_USERS = build_query(
    USER_UNIT_VECTORS,
    NEIGHBORS,
    "SELECT query_id AS user_id, rank_no, item_id AS neighbor_id, distance FROM neighbors",
)

TASTE_VECTORS = build_query(build_taste_ctes(), "FROM tastes")
