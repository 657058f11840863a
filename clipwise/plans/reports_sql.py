"""DuckDB SQL equivalents of the queries in ``reports``."""

from clipwise.plans.common_sql import AGE_GROUP_EXPR, build_query

_OUTCOMES_CTE = """
outcomes AS (
    SELECT experiment, arm, count(liked) AS trials, count(*) FILTER (liked) AS likes, coalesce(sum(watch_time), 0) total
    FROM (SELECT experiment, user_id, min(arm) AS arm, min(exposed_at) AS joined_at FROM exposures e
          WHERE e.arm IN ('control', 'treatment') GROUP BY ALL HAVING count(DISTINCT e.arm) = 1) m
    LEFT JOIN interactions i ON i.user_id = m.user_id AND event_time >= joined_at
    GROUP BY experiment, arm, m.user_id)"""

_ARMS_JOIN_CLAUSE = """
FROM (SELECT DISTINCT experiment FROM exposures) e
LEFT JOIN arms c ON c.experiment = e.experiment AND c.arm = 'control'
LEFT JOIN arms t ON t.experiment = e.experiment AND t.arm = 'treatment'"""

_POOLED_RATE_EXPR = "(c.likes + t.likes) / (c.n + t.n)"

CLICK_RATE_TEST = build_query(
    _OUTCOMES_CTE,
    """
arms AS (
    SELECT experiment, arm, sum(trials)::BIGINT AS n, sum(likes) AS likes FROM outcomes GROUP BY ALL HAVING n > 0)""",
    f"""
SELECT e.experiment, coalesce(c.n, 0) AS n_control, coalesce(t.n, 0) AS n_treatment,
       c.likes / c.n AS ctr_control, t.likes / t.n AS ctr_treatment,
       (ctr_treatment - ctr_control) / nullif(sqrt({_POOLED_RATE_EXPR} * (1 - {_POOLED_RATE_EXPR}) * (1 / c.n + 1 / t.n)), 0) AS z_score,
       least(n_control, n_treatment) >= 1000 AS enough_data, coalesce(abs(z_score) > 1.96, false) AS significant
{_ARMS_JOIN_CLAUSE}""",
)

WATCH_TIME_TEST = build_query(
    _OUTCOMES_CTE,
    """
arms AS (
    SELECT experiment, arm, count(*) AS n, avg(total) AS mean, var_samp(total) AS var FROM outcomes GROUP BY ALL)""",
    f"""
SELECT e.experiment, coalesce(c.n, 0) AS n_control, coalesce(t.n, 0) AS n_treatment, c.mean AS mean_control,
       t.mean AS mean_treatment, (t.mean - c.mean) / nullif(sqrt(c.var / c.n + t.var / t.n), 0) AS t_score,
       least(n_control, n_treatment) >= 1000 AS enough_data, coalesce(abs(t_score) > 1.96, false) AS significant
{_ARMS_JOIN_CLAUSE}""",
)

SEGMENT_ENGAGEMENT = f"""
SELECT coalesce({AGE_GROUP_EXPR}, '(none)') AS age_group, coalesce(category, '(none)') AS category,
       (isodow(event_time) > 5)::INT AS is_weekend, count(*) AS n_views, count(DISTINCT user_id) AS n_viewers,
       avg(liked::INT) AS ctr, avg(skipped::INT) AS skip_rate, avg(watch_time) AS avg_watch_time
FROM interactions LEFT JOIN users USING (user_id) LEFT JOIN videos USING (video_id) GROUP BY ALL"""

VIEWING_HABITS = build_query(
    """
wanted AS (
    SELECT DISTINCT user_id, coalesce(category, 'entertainment') AS video_category, true AS on_interest
    FROM (SELECT user_id, unnest(interests) AS interest FROM users) LEFT JOIN interest_categories USING (interest)
    WHERE interest IS NOT NULL)""",
    """
SELECT IF(activity_level IN ('low', 'medium', 'high', 'very_high'), activity_level, '(none)') AS activity_level,
       count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (event_time IS NOT NULL) AS n_viewers,
       count(event_time) AS n_views, count(DISTINCT (user_id, session_id)) FILTER (session_id IS NOT NULL) n_sessions,
       count(session_id) / nullif(n_sessions, 0) AS views_per_session,
       count(on_interest) / nullif(n_views, 0) AS on_interest_share
FROM users LEFT JOIN interactions USING (user_id) LEFT JOIN wanted USING (user_id, video_category) GROUP BY 1""",
)

SIGNALS_BY_WATCH_SHARE = """
SELECT len(list_filter(range(1, 10), lambda edge: watch_time_ratio >= edge / 10))::INT AS tenth_no, count(*) AS n_views,
       avg(liked::INT) AS like_rate, avg(shared::INT) FILTER (liked) AS share_rate_if_liked,
       avg(shared::INT) FILTER (NOT liked) AS share_rate_if_not_liked, avg(skipped::INT) AS skip_rate
FROM interactions WHERE watch_time_ratio BETWEEN 0 AND 1 GROUP BY 1"""

SCORE_DRIFT = build_query(
    """
scores AS (
    SELECT model_name, served_day, len(list_filter(range(1, 10), lambda edge: entry.score >= edge / 10)) AS bin,
           served_day < min(served_day) OVER (PARTITION BY model_name) + 7 AS is_baseline
    FROM (SELECT model_name, served_at::DATE AS served_day, unnest(entries) AS entry
          FROM (SELECT DISTINCT * FROM served_lists))
    WHERE entry.score IS NOT NULL)""",
    """
shares AS (
    SELECT model_name, IF(is_baseline, NULL, scores.served_day) AS served_day, bin_no, count(*) AS n_scores,
           (count(*) FILTER (bin = bin_no) + 1) / (count(*) + 10) AS share
    FROM (SELECT *, unnest(range(10)) AS bin_no FROM scores) scores GROUP BY ALL)""",
    """
SELECT model_name, p.served_day, p.n_scores, sum((p.share - q.share) * ln(p.share / q.share)) AS drift,
       drift > 0.1 AS alert
FROM shares p JOIN shares q USING (model_name, bin_no)
WHERE p.served_day IS NOT NULL AND q.served_day IS NULL GROUP BY 1, 2, 3""",
)
