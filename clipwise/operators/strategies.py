"""Popularity-based, content-based and collaborative filtering retrieval.

Each strategy produces a candidate list: an ``entries`` array of structs in rank order, with ``video_id`` as the first
field. Users with the same categories or the same neighbours get the same list, so it is computed once and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
)

from clipwise.functions.arrays import collect_by_rank
from clipwise.functions.signals import popularity_score
from clipwise.operators.joins import fan_out_join, join_lookup_tables, prefilter_by_keys
from clipwise.operators.ranking import top_k
from clipwise.operators.search import VectorIndex
from clipwise.operators.tiles import get_tile_count, hash_to_tile
from clipwise.settings import NUM_NEIGHBORS
from clipwise.sources.profiles import (
    propagate_row_bound,
    materialize_with_profile,
    get_profile,
)

# Fallback category for interests that are missing from the interest map.
DEFAULT_CATEGORY = "entertainment"

# Approximate limit on votes aggregated per task. If any neighbourhood could exceed it, all are salted by video.
_VOTES_PER_TASK = 1 << 20


def explode_entries(candidate_lists: DataFrame) -> DataFrame:
    """Explode ``entries`` to one row each: the other columns, a 1-based ``rank_no``, then the entry's fields."""
    other_columns = candidate_lists.drop("entries").columns
    exploded = candidate_lists.select(
        *other_columns, posexplode("entries").alias("place", "entry")
    )
    return exploded.select(
        *other_columns, (col("place") + 1).alias("rank_no"), "entry.*"
    )


def get_most_popular_videos(videos: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most popular videos. Requires the ``view_count`` and ``engagement_rate`` columns."""
    scored = videos.select(
        "video_id",
        "engagement_rate",
        popularity_score("view_count").alias("popularity_score"),
    )
    return top_k(
        scored, [], [desc_nulls_last("popularity_score"), "video_id"], k
    ).select("rank_no", *scored.columns)


def popular_entries_column(videos: DataFrame, k: int) -> Column:
    """Return up to ``k`` of the most popular videos as an array-valued scalar subquery, usable without a join."""
    return (
        get_most_popular_videos(videos, k)
        .agg(collect_by_rank(struct("video_id", "popularity_score")))
        .scalar()
    )


def get_user_categories(users: DataFrame, interest_categories: DataFrame) -> DataFrame:
    """Map each user's interests to sorted categories, as (user_id, categories). Omits users with no interests."""
    user_interests = users.select(
        "user_id", explode(array_distinct(array_compact("interests"))).alias("interest")
    )
    joined = join_lookup_tables(
        user_interests,
        {"interest": interest_categories.distinct()},
        spread_by="user_id",
    )
    categories = sort_array(collect_set(coalesce("category", lit(DEFAULT_CATEGORY))))
    return joined.groupBy("user_id").agg(categories.alias("categories"))


def compute_interest_reach(
    users: DataFrame, videos: DataFrame, interest_categories: DataFrame
) -> DataFrame:
    """Compute the categories, user count, video count and total mass of each interest in the map or in ``users``.

    A video's mass is the square root of its view count.
    """
    user_interests = users.select(
        explode(array_distinct(array_compact("interests"))).alias("interest")
    )
    pairs = (
        user_interests.groupBy("interest")
        .count()
        .join(interest_categories.distinct(), "interest", "full")
    )
    pairs = pairs.withColumn("is_listed", isnotnull("category")).fillna(
        {"category": DEFAULT_CATEGORY}
    )
    mass = F.sum(sqrt(greatest("view_count", lit(0)))).alias("mass")
    category_totals = videos.groupBy("category").agg(count("*").alias("videos"), mass)
    joined = join_lookup_tables(
        pairs, {"category": category_totals}, spread_by="interest"
    ).fillna(0)
    return joined.groupBy("interest", "is_listed").agg(
        sort_array(collect_list("category")).alias("categories"),
        F.max("count").alias("n_users"),
        F.sum("videos").alias("n_videos"),
        F.sum("mass").alias("total_mass"),
    )


def build_category_lists(
    category_sets: DataFrame, videos: DataFrame, k: int
) -> DataFrame:
    """Return (categories, entries): the top ``k`` videos by engagement rate for each distinct set of categories.

    A set's top ``k`` is a subset of the per-category top ``k`` lists, so the catalog is pruned per category first.
    """
    ranked = top_k(videos, ["category"], [desc("engagement_rate"), "video_id"], k)
    top_videos = ranked.groupBy("category").agg(
        expr("collect_list(struct(-engagement_rate AS cost, video_id)) AS best")
    )
    exploded = (
        category_sets.select("categories")
        .distinct()
        .withColumn("category", explode("categories"))
    )
    merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
    entries = transform(
        merged,
        lambda v: struct(
            v.video_id.alias("video_id"), (-v.cost).alias("engagement_rate")
        ),
    )
    joined = join_lookup_tables(
        exploded, {"category": top_videos}, spread_by="categories", how="inner"
    )
    return joined.groupBy("categories").agg(entries.alias("entries"))


def build_content_lists(
    users: DataFrame, videos: DataFrame, interest_categories: DataFrame, k: int
) -> DataFrame:
    """Return (user_id, entries): the top ``k`` videos by engagement rate in each user's interest categories."""
    category_sets = materialize_with_profile(
        get_user_categories(users, interest_categories), "categories"
    )
    return fan_out_join(
        category_sets,
        build_category_lists(category_sets, videos, k),
        "categories",
        spread_by="user_id",
    ).drop("categories")


def build_collaborative_lists(
    user_index: VectorIndex,
    interactions: DataFrame,
    k: int,
    of: DataFrame | None = None,
    n_neighbors: int = NUM_NEIGHBORS,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Return (user_id, entries): the ``k`` videos most watched by each user's nearest neighbours, excluding the user.

    ``of`` selects the query users and defaults to all users in the index. If ``catalog`` is given, videos missing
    from it keep their rank but get a null ``video_id``.
    """
    neighborhoods = materialize_with_profile(
        _find_neighborhoods(user_index, n_neighbors, of), "neighbors"
    )
    neighborhood_ids = neighborhoods.groupBy("neighbors").agg(
        F.min("circle").alias("circle")
    )
    members = materialize_with_profile(
        neighborhood_ids.select("circle", explode("neighbors").alias("user_id")),
        "user_id",
    )

    views = interactions.select("user_id", "video_id").dropna()
    if of is not None:
        views = prefilter_by_keys(
            views, propagate_row_bound(members.select("user_id"), members)
        )
    view_counts = materialize_with_profile(
        views.groupBy("user_id", "video_id").count(), "user_id"
    )
    votes = fan_out_join(
        view_counts, members, "user_id", spread_by="video_id", table_spread_by="circle"
    )
    votes = _repartition_votes_with_salt(votes, view_counts, n_neighbors)
    totals = votes.groupBy("circle", "lane", "video_id").agg(
        F.sum("count").alias("n_views")
    )
    ranked = top_k(totals, ["circle"], [desc("n_views"), "video_id"], k)
    if catalog is not None:
        catalog_ids = catalog.selectExpr("video_id", "video_id AS known_id")
        ranked = join_lookup_tables(
            ranked,
            {"video_id": catalog_ids},
            spread_by="circle",
            skewed_like=view_counts,
        )
        ranked = ranked.withColumn("video_id", col("known_id"))

    candidate_lists = ranked.groupBy("circle").agg(
        collect_by_rank(struct("video_id", "n_views")).alias("entries")
    )
    user_lists = fan_out_join(
        neighborhoods.drop("circle"),
        neighborhood_ids.join(candidate_lists, "circle"),
        "neighbors",
        spread_by="user_id",
    )
    return user_lists.select("user_id", "entries")


def _repartition_votes_with_salt(
    votes: DataFrame, view_counts: DataFrame, n_neighbors: int
) -> DataFrame:
    """Repartition votes by neighbourhood and salt, so that only the top totals go through the next shuffle.

    The salt column ``lane`` has enough buckets for a neighbourhood made up of the most active users.
    ``view_counts`` must come from ``materialize_with_profile``.
    """
    profile = get_profile(view_counts)
    rows_per_user = (
        profile.frequent["user_id"].values() if profile.frequent else [profile.n_rows]
    )
    n_salt_buckets = sum(sorted(rows_per_user)[-n_neighbors:]) // _VOTES_PER_TASK + 1
    n_partitions = get_tile_count(
        votes.sparkSession, profile.n_rows * n_neighbors, _VOTES_PER_TASK
    )
    return votes.withColumn(
        "lane", hash_to_tile(n_salt_buckets, "video_id")
    ).repartition(n_partitions, "circle", "lane")


def _find_neighborhoods(
    user_index: VectorIndex, n_neighbors: int, of: DataFrame | None
) -> DataFrame:
    """Return (user_id, neighbors, circle): each user's sorted neighbours and a surrogate key unique to the user."""
    by_user = user_index.neighbors(n_neighbors, of).groupBy(
        col("query_id").alias("user_id")
    )
    neighborhoods = by_user.agg(sort_array(collect_list("item_id")).alias("neighbors"))
    return neighborhoods.withColumn("circle", monotonically_increasing_id())
