"""Reports that validate the user behavior assumptions behind features and retrieval.

Activity codes assume that more active users have longer sessions, content retrieval assumes that users watch videos
matching their declared interests, and the labels assume that likes and shares follow from watching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    try_divide,
    when,
)

from clipwise.functions.encoding import ACTIVITY_CODES, NO_GROUP
from clipwise.functions.signals import true_rate, ratio_bucket
from clipwise.operators.strategies import get_user_categories


def summarize_by_activity_level(
    users: DataFrame, interactions: DataFrame, interest_categories: DataFrame
) -> DataFrame:
    """Aggregate users, viewers, views, sessions and the share of views matching user interests, per activity level.

    Views are pre-aggregated per user so that very active accounts can't skew the joins.
    """
    user_stats = interactions.groupBy("user_id").agg(
        count("*").alias("n_views"),
        count("session_id").alias("n_in_sessions"),
        count_distinct("session_id").alias("n_sessions"),
    )
    user_categories = get_user_categories(users, interest_categories).selectExpr(
        "user_id", "explode(categories) AS video_category"
    )
    category_view_counts = (
        interactions.groupBy(*user_categories.columns)
        .count()
        .join(user_categories, user_categories.columns)
    )
    interest_view_counts = category_view_counts.groupBy("user_id").agg(
        F.sum("count").alias("n_on_interest")
    )

    activity_level = col("activity_level")
    return (
        users.join(user_stats, "user_id", "left")
        .join(interest_view_counts, "user_id", "left")
        .fillna(0, ["n_views", "n_sessions", "n_on_interest"])
        .groupBy(
            when(activity_level.isin(*ACTIVITY_CODES), activity_level)
            .otherwise(NO_GROUP)
            .alias("activity_level")
        )
        .agg(
            count("*").alias("n_users"),
            count_if(col("n_views") > 0).alias("n_viewers"),
            F.sum("n_views").alias("n_views"),
            F.sum("n_sessions").alias("n_sessions"),
            try_divide(F.sum("n_in_sessions"), F.sum("n_sessions")).alias(
                "views_per_session"
            ),
            try_divide(F.sum("n_on_interest"), F.sum("n_views")).alias(
                "on_interest_share"
            ),
        )
    )


def engagement_by_watch_ratio(interactions: DataFrame) -> DataFrame:
    """Compute like, share and skip rates per 0.1-wide watch ratio bucket. Ratios outside [0, 1] are excluded."""
    return (
        interactions.filter("watch_time_ratio BETWEEN 0 AND 1")
        .groupBy(ratio_bucket("watch_time_ratio").alias("tenth_no"))
        .agg(
            count("*").alias("n_views"),
            true_rate("liked").alias("like_rate"),
            expr("avg(int(shared)) FILTER (WHERE liked) AS share_rate_if_liked"),
            expr(
                "avg(int(shared)) FILTER (WHERE NOT liked) AS share_rate_if_not_liked"
            ),
            true_rate("skipped").alias("skip_rate"),
        )
    )
