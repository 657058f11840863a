"""DuckDB reference queries for the jobs in ``evaluation``."""

from clipwise.plans.candidates_sql import CONTENT_CTE, POPULARITY_CTE, collaborative_cte
from clipwise.plans.common_sql import SPLIT_CTES, build_query, video_statistics
from clipwise.plans.similarity_sql import (
    NEIGHBORS,
    USER_UNIT_VECTORS,
    VIDEO_UNIT_VECTORS,
)

_IDEAL_DCG_EXPR = (
    "list_sum(list_transform(range(least(k, n_relevant)), lambda p: 1 / log2(p + 2)))"
)

_IMPRESSIONS_CTES = """
lists AS (SELECT DISTINCT * FROM served_lists),
shown AS (
    SELECT list_id, user_id, entry.video_id, min(place) AS place
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists) GROUP BY ALL)"""

_JUDGED_LISTS_CTES = f"""{_IMPRESSIONS_CTES},
relevant AS (SELECT DISTINCT user_id, video_id FROM interactions WHERE liked AND video_id IS NOT NULL),
hits AS (SELECT list_id, list(place) AS places FROM shown JOIN relevant USING (user_id, video_id) GROUP BY ALL),
judged AS (
    SELECT model_name, k, IF(entries IS NULL OR n_relevant IS NULL, NULL,
        coalesce(list_sum(list_transform(places, lambda p: IF(p <= k, 1 / log2(p + 1), 0))), 0) / {_IDEAL_DCG_EXPR}) AS ndcg
    FROM (SELECT *, unnest([5, 10, 20]) AS k FROM lists)
    LEFT JOIN (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY ALL) USING (user_id)
    LEFT JOIN hits USING (list_id))"""

_HOLDOUT_CTES = f"""{SPLIT_CTES}, {video_statistics("catalog", history="train")}, {USER_UNIT_VECTORS}, {NEIGHBORS},
{POPULARITY_CTE}, {CONTENT_CTE}, {collaborative_cte("train")},
relevant AS (SELECT DISTINCT user_id, video_id FROM val JOIN users USING (user_id) WHERE liked AND video_id NOTNULL),
judged AS (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY ALL),
listed AS MATERIALIZED (
    SELECT 1 AS list_no, user_id, rank_no, video_id FROM judged JOIN popularity ON rank_no <= 30
    UNION ALL SELECT 2, user_id, rank_no, video_id FROM judged JOIN content USING (user_id) WHERE rank_no <= 30
    UNION ALL SELECT 3, user_id, rank_no, video_id FROM judged JOIN collaborative USING (user_id) WHERE rank_no <= 30
)"""

HIT_RATE = build_query(
    _JUDGED_LISTS_CTES,
    """
SELECT model_name, k, count(ndcg) AS n_lists, count(*) FILTER (ndcg > 0) AS n_hits, n_hits / nullif(n_lists, 0) hit_rate
FROM judged GROUP BY model_name, k""",
)

NDCG = build_query(
    _JUDGED_LISTS_CTES,
    "SELECT model_name, k, count(ndcg) AS n_lists, avg(ndcg) AS ndcg FROM judged GROUP BY ALL",
)

LIST_DIVERSITY = build_query(
    _IMPRESSIONS_CTES,
    VIDEO_UNIT_VECTORS,
    """
pairs AS MATERIALIZED (
    SELECT a.list_id, b.place, 1 - list_dot_product(x.vector, y.vector) AS distance
    FROM shown a JOIN shown b ON a.list_id = b.list_id AND a.place < b.place AND b.place <= 20
    JOIN video_units x ON x.id = a.video_id AND x.square > 0
    JOIN video_units y ON y.id = b.video_id AND y.square > 0)""",
    """
SELECT model_name, k, count(distance) AS n_lists, avg(distance) AS diversity
FROM (SELECT model_name, k, avg(distance) FILTER (place <= k) AS distance
      FROM (SELECT list_id, model_name, unnest([10, 20]) AS k FROM lists) LEFT JOIN pairs USING (list_id)
      GROUP BY model_name, k, list_id)
GROUP BY ALL""",
)

CATALOG_COVERAGE = """
SELECT *, n_recommended / nullif(n_catalog, 0) AS coverage
FROM (SELECT model_name, count(DISTINCT v.video_id) AS n_recommended,
             count(DISTINCT entry.video_id) - n_recommended AS n_unknown, (SELECT count(*) FROM videos) AS n_catalog
      FROM (SELECT model_name, unnest(list_append(entries, NULL)) AS entry FROM served_lists)
      LEFT JOIN videos v ON v.video_id = entry.video_id GROUP BY model_name)"""

STRATEGY_BACKTEST = build_query(
    _HOLDOUT_CTES,
    """
grid AS (
    SELECT *, unnest([5, 10, 20]) AS k, (SELECT count(*) FROM judged) AS n_users
    FROM (VALUES (1, 'popularity'), (2, 'content'), (3, 'collaborative')) names(list_no, strategy))""",
    f"""
gains AS (
    SELECT list_no, k, gain / {_IDEAL_DCG_EXPR} AS ndcg
    FROM (SELECT list_no, k, user_id, sum(1 / log2(rank_no + 1)) AS gain
          FROM listed JOIN relevant USING (user_id, video_id) JOIN grid USING (list_no) WHERE rank_no <= k GROUP BY ALL)
    JOIN judged USING (user_id))""",
    """
SELECT strategy, k, n_users, count(gains.ndcg) / nullif(n_users, 0) AS hit_rate,
       coalesce(sum(gains.ndcg), 0) / nullif(n_users, 0) AS ndcg
FROM grid LEFT JOIN gains USING (list_no, k) GROUP BY strategy, k, n_users""",
)

HIT_RATE_BY_WEIGHTS = build_query(
    _HOLDOUT_CTES,
    """
grid AS (
    SELECT list_transform([n // 9, n // 3 % 3, n % 3], lambda d: ((d + 1) * 0.1)::DECIMAL(2, 1)) AS weights,
           (SELECT count(*) FROM judged) AS n_users
    FROM range(27) settings(n))""",
    """
tops AS (
    SELECT weights, user_id, video_id
    FROM grid JOIN listed ON rank_no <= 100 * weights[list_no]
    GROUP BY weights, user_id, video_id
    QUALIFY row_number() OVER (PARTITION BY weights, user_id ORDER BY
        sum((100 * weights[list_no] - rank_no + 1) * weights[list_no]) DESC, min((list_no, rank_no))) <= 10)""",
    """
SELECT weights[1] AS w_popularity, weights[2] AS w_content, weights[3] AS w_collaborative, n_users,
       count(DISTINCT user_id) / nullif(n_users, 0) AS hit_rate
FROM grid LEFT JOIN (tops JOIN relevant USING (user_id, video_id)) USING (weights) GROUP BY weights, n_users""",
)
