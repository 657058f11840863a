"""Common table expressions (CTEs) shared by the DuckDB reference queries of several jobs.

They favor simplicity over performance, using global sorts and all-pairs joins, and are intended for small datasets only.
"""

SPLIT_CTES = """
split AS MATERIALIZED (
    SELECT *, IF(row_number() OVER (ORDER BY event_time, interaction_id, chunk_no) <= count(*) OVER () * 4 // 5,
                 'train', 'val') AS split_name
    FROM interactions),
train AS (SELECT * FROM split WHERE split_name = 'train'),
val AS (SELECT * FROM split WHERE split_name = 'val')"""

AGE_GROUP_EXPR = """CASE WHEN age < 1 THEN NULL WHEN age <= 18 THEN '<18' WHEN age <= 25 THEN '18-25'
    WHEN age <= 35 THEN '25-35' WHEN age <= 50 THEN '35-50' WHEN age <= 100 THEN '50+' END"""

ACTIVITY_CODE_EXPR = "(coalesce(list_position(['low', 'medium', 'high', 'very_high'], activity_level), 0) - 1)::DOUBLE"


def build_query(*parts: str) -> str:
    """Build a ``WITH`` statement from CTE definitions followed by the main query."""
    return f"WITH {','.join(parts[:-1])}\n{parts[-1]}"


def user_statistics_cte(
    name: str, users_table: str = "users", history: str = "interactions"
) -> str:
    return f"""
{name} AS (
    SELECT u.*, coalesce(COLUMNS(s.* EXCLUDE (user_id)), 0)
    FROM {users_table} u LEFT JOIN (
        SELECT user_id, count(*) AS total_interactions, avg(watch_time_ratio) AS avg_watch_ratio,
               avg(liked::INT) AS like_rate, avg(shared::INT) AS share_rate, avg(skipped::INT) AS skip_rate,
               avg(video_duration) AS avg_video_duration, count(DISTINCT session_id) AS num_sessions
        FROM {history} GROUP BY user_id) s ON s.user_id = u.user_id)"""


def video_statistics(
    name: str, videos_table: str = "videos", history: str = "interactions"
) -> str:
    return f"""
{name} AS (
    SELECT v.*, coalesce(COLUMNS(s.* EXCLUDE (video_id)), 0)
    FROM {videos_table} v LEFT JOIN (
        SELECT video_id, count(*) AS total_views, avg(watch_time_ratio) AS avg_completion_rate,
               count(*) FILTER (liked) AS total_likes, count(*) FILTER (shared) AS total_shares,
               count(*) FILTER (skipped) AS total_skips, (total_likes + total_shares) / total_views AS engagement_rate
        FROM {history} GROUP BY video_id) s ON s.video_id = v.video_id)"""


def unit_vectors_cte(
    name: str, table: str, id_column: str, vector_column: str, dim: int
) -> str:
    """Build a CTE of (id, vector, square) that L2-normalizes the vectors of dimension ``dim`` and drops the rest."""
    return f"""
{name}_raw AS MATERIALIZED (
    SELECT {id_column} AS id, {vector_column} AS raw, sqrt(list_sum(list_transform({vector_column}, lambda x: x * x))) AS length
    FROM {table} WHERE len({vector_column}) = {dim}),
{name} AS MATERIALIZED (
    SELECT id, list_transform(raw, lambda x: x / IF(length > 0, length, 1)) AS vector, sign(length) AS square
    FROM {name}_raw)"""


def nearest_neighbors_cte(
    name: str,
    queries_table: str,
    items_table: str,
    k: int,
    join_condition: str = "true",
) -> str:
    """Build a k-nearest-neighbors CTE of (query_id, rank_no, item_id, distance) from two ``unit_vectors_cte`` outputs."""
    return f"""
{name} AS (
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, item_id))::INT AS rank_no,
           item_id, distance
    FROM (SELECT q.id AS query_id, i.id AS item_id,
                 abs(round(q.square + i.square - 2 * list_dot_product(q.vector, i.vector), 9)) AS distance
          FROM {queries_table} q JOIN {items_table} i ON {join_condition})
    QUALIFY rank_no <= {k})"""


def current_rows_cte(name: str, base_table: str, arrivals_table: str, key: str) -> str:
    """Build a CTE with the latest arrival for each key, falling back to its row in ``base_table``."""
    return f"""
{name} AS (
    SELECT * FROM (FROM {base_table} UNION ALL BY NAME FROM {arrivals_table})
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY chunk_no DESC NULLS LAST, arrival_id DESC) = 1)"""


SESSION_VIEWS_CTE = """
session_views AS (
    SELECT *, (count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY played_at, playback_id))::INT session_no
    FROM (SELECT *, played_at > lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at, playback_id)
                                + INTERVAL 30 MINUTE AS after_gap
          FROM (SELECT DISTINCT * FROM playbacks WHERE user_id IS NOT NULL AND played_at IS NOT NULL)))"""
