"""DuckDB reference queries for the jobs in ``candidates``."""

from clipwise.plans.common_sql import (
    SPLIT_CTES,
    nearest_neighbors_cte,
    build_query,
    unit_vectors_cte,
    video_statistics,
)
from clipwise.plans.features_sql import (
    USER_SCALER_CTES,
    VOCABULARY_CTE,
    user_vectors,
    video_vectors_cte,
)
from clipwise.plans.similarity_sql import NEIGHBORS, USER_UNIT_VECTORS, build_taste_ctes

# Full ranking for each strategy. These depend on the ``catalog`` CTE (videos with statistics) or the ``neighbors`` CTE.
POPULARITY_CTE = """
popularity AS (
    SELECT (row_number() OVER (ORDER BY popularity_score DESC NULLS LAST, video_id))::INT AS rank_no, *
    FROM (SELECT video_id, engagement_rate, round(0.7e0 * view_count + 300 * engagement_rate, 6) AS popularity_score
          FROM catalog))"""

CONTENT_CTE = """
content AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY engagement_rate DESC, video_id))::INT AS rank_no,
           video_id, engagement_rate
    FROM (SELECT DISTINCT user_id, coalesce(category, 'entertainment') AS category
          FROM (SELECT user_id, unnest(interests) AS interest FROM users) LEFT JOIN interest_categories USING (interest)
          WHERE interest IS NOT NULL)
    JOIN catalog USING (category))"""


def collaborative_cte(history_table: str = "interactions") -> str:
    return f"""
collaborative AS (
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY n_views DESC, video_id))::INT AS rank_no,
           video_id, n_views
    FROM (SELECT query_id AS user_id, video_id, count(*) AS n_views
          FROM neighbors JOIN {history_table} h ON h.user_id = item_id WHERE video_id IS NOT NULL GROUP BY 1, 2))"""


_INDEX_CTES = ",".join(
    [
        SPLIT_CTES,
        USER_SCALER_CTES,
        VOCABULARY_CTE,
        video_statistics("catalog"),
        user_vectors("people"),
        video_vectors_cte("assembled"),
        unit_vectors_cte("user_units", "people", "user_id", "user_embedding", 128),
        unit_vectors_cte(
            "video_units", "assembled", "video_id", "video_embedding_processed", 768
        ),
    ]
)


def _fusion_ctes(requests_table: str, n: int) -> str:
    """Build the rank fusion CTEs for ``n`` candidates: ``listed`` (scored entries per strategy) and ``fused`` (final ranking)."""
    return f"""
known AS (SELECT * FROM {requests_table} SEMI JOIN users USING (user_id)),
{unit_vectors_cte("query_units", "known", "request_id", "query_embedding", 768)},
{nearest_neighbors_cte("hits", "query_units", "video_units", n)}, {NEIGHBORS}, {POPULARITY_CTE}, {CONTENT_CTE}, {collaborative_cte()},
listed AS MATERIALIZED (
    SELECT *, ({n} * weight - rank_no + 1) * weight AS points
    FROM (SELECT query_id AS request_id, 1 AS list_no, 0.3 AS weight, rank_no, item_id AS video_id FROM hits
          UNION ALL SELECT request_id, 2, 0.2, rank_no, video_id FROM known JOIN popularity ON rank_no <= {n}
          UNION ALL SELECT request_id, 3, 0.2, rank_no, video_id FROM known JOIN content USING (user_id)
          UNION ALL SELECT request_id, 4, 0.3, rank_no, video_id FROM known JOIN collaborative USING (user_id)
                    WHERE with_history)
    WHERE rank_no <= {n} * weight),
fused AS (
    SELECT request_id, video_id, sum(points)::DOUBLE AS score, count(*) AS n_lists,
           (row_number() OVER (PARTITION BY request_id ORDER BY sum(points) DESC, min((list_no, listed.rank_no))))::INT
               AS rank_no
    FROM listed GROUP BY request_id, video_id)"""


POPULAR_VIDEOS = build_query(
    video_statistics("catalog"), POPULARITY_CTE, "FROM popularity WHERE rank_no <= 100"
)

CONTENT_LISTS = build_query(
    video_statistics("catalog"), CONTENT_CTE, "FROM content WHERE rank_no <= 100"
)

COLLABORATIVE_LISTS = build_query(
    USER_UNIT_VECTORS,
    NEIGHBORS,
    collaborative_cte(),
    "FROM collaborative WHERE rank_no <= 100",
)

COLD_START_LISTS = build_query(
    video_statistics("catalog"),
    POPULARITY_CTE,
    """
SELECT user_id, rank_no, video_id, popularity_score
FROM (SELECT user_id FROM user_arrivals EXCEPT SELECT user_id FROM users) JOIN popularity ON rank_no <= 1000""",
)

DEFAULT_LISTS = build_query(
    video_statistics("catalog"),
    POPULARITY_CTE,
    CONTENT_CTE,
    """
fused AS (
    SELECT user_id, video_id, sum((201 - rank_no) * 0.2) AS total, min((list_no, rank_no)) AS first_place
    FROM (SELECT user_id, 1 AS list_no, rank_no, video_id FROM users JOIN popularity ON rank_no <= 200
          UNION ALL SELECT user_id, 2, rank_no, video_id FROM content WHERE rank_no <= 200)
    GROUP BY ALL)""",
    """
SELECT user_id, coalesce(video_ids, []) AS video_ids, coalesce(scores, []) AS scores
FROM users LEFT JOIN (SELECT user_id, list(video_id ORDER BY total DESC, first_place) AS video_ids,
                             list(total::DOUBLE ORDER BY total DESC) AS scores
                      FROM fused GROUP BY user_id) USING (user_id)""",
)

TAG_MATCHES = build_query(
    "tagged AS (SELECT DISTINCT * FROM (SELECT video_id, unnest(tags) AS tag FROM videos) WHERE tag != '')",
    """
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, video_id))::INT AS rank_no,
       video_id, count(*)::INT AS n_shared_tags
FROM (SELECT DISTINCT user_id, tag
      FROM interactions JOIN users USING (user_id) JOIN tagged USING (video_id) WHERE liked)
JOIN tagged USING (tag)
GROUP BY user_id, video_id QUALIFY rank_no <= 100""",
)

RELEVANCE_WEIGHTS = """
SELECT interest, video_id, mass / nullif(sum(mass) OVER (PARTITION BY interest), 0) AS weight
FROM (SELECT DISTINCT * FROM interest_categories)
JOIN (SELECT *, sqrt(greatest(view_count, 0)) AS mass FROM videos) USING (category)"""

RETRIEVAL_INDEX = build_query(
    _INDEX_CTES,
    """
SELECT 'video' AS entity_kind, id AS entity_id, vector AS unit_vector, category, duration, view_count, engagement_rate
FROM video_units JOIN catalog ON video_id = id
UNION ALL BY NAME
SELECT 'user' AS entity_kind, id AS entity_id, vector AS unit_vector, interests, activity_level
FROM user_units JOIN users ON user_id = id""",
)

HYBRID_LISTS = build_query(
    _INDEX_CTES,
    _fusion_ctes("candidate_requests", 1000),
    """
SELECT request_id, rank_no, video_id, score FROM fused
UNION ALL
SELECT request_id, rank_no, video_id, NULL
FROM candidate_requests ANTI JOIN users USING (user_id) JOIN popularity ON rank_no <= 1000""",
)

STRATEGY_CONTRIBUTION = build_query(
    _INDEX_CTES,
    _fusion_ctes("candidate_requests", 1000),
    """
SELECT strategy, count(DISTINCT request_id) AS n_requests, count(video_id) AS n_listed,
       count(*) FILTER (n_lists = 1) AS n_only, count(*) FILTER (fused.rank_no <= 20) AS n_in_top_20
FROM (VALUES (1, 'vector'), (2, 'popularity'), (3, 'content'), (4, 'collaborative')) names(list_no, strategy)
LEFT JOIN listed USING (list_no) LEFT JOIN fused USING (request_id, video_id)
GROUP BY strategy""",
)

# Expected output of the all-user candidate refresh when both the video and user searches are exact.
EXACT_LISTS_FOR_ALL_USERS = build_query(
    _INDEX_CTES,
    build_taste_ctes("assembled", "video_embedding_processed"),
    """
everyone AS (
    SELECT user_id AS request_id, user_id, true AS with_history, taste_vector AS query_embedding
    FROM users LEFT JOIN tastes USING (user_id))""",
    _fusion_ctes("everyone", 100),
    "SELECT request_id AS user_id, video_id, rank_no, score FROM fused",
)

# Hybrid lists using only training-period interactions: a CTE over ``train`` shadows the ``interactions`` table.
HYBRID_LISTS_OF_TRAINING_PERIOD = HYBRID_LISTS.replace(
    SPLIT_CTES,
    SPLIT_CTES.replace("FROM interactions", "FROM main.interactions")
    + ", interactions AS (FROM train)",
)
