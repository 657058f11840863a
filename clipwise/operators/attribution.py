"""Attribute views to recommendation impressions within a 30-minute attribution window.

Joining impressions to views on user and video alone would produce a many-to-many blowup for very active accounts.
Instead, time is bucketed into slots as wide as the attribution window. An impression's window covers the rest of its
own slot and the start of the next, so only the last view in its slot and the first view in the next are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    explode,
    expr,
    lit,
    posexplode_outer,
    try_divide,
    xxhash64,
)

from clipwise.functions.times import minutes_interval, time_slot
from clipwise.operators.joins import join_lookup_tables

ATTRIBUTION_WINDOW_MINUTES = 30

# Maps each attributable event type to the SQL predicate that selects its views.
_ATTRIBUTION_CONDITIONS = {
    "view": "true",
    "like": "liked",
    "earlier_view": "NOT is_new",
    "earlier_like": "liked AND NOT is_new",
}


def compute_incremental_attribution(
    lists: DataFrame,
    views: DataFrame,
    historical_lists: DataFrame,
    historical_views: DataFrame,
) -> DataFrame:
    """Compute per-model daily deltas of list, impression, watch and like counts from new ``lists`` and ``views``.

    Lists have (list_id, model_name, user_id, served_at, video_ids) and are deduplicated within and across batches.
    Views have (user_id, video_id, event_time, liked).
    """
    slot_column = {"slot": time_slot("served_at", ATTRIBUTION_WINDOW_MINUTES)}
    lists = lists.withColumns(slot_column)
    historical_lists = historical_lists.withColumns(slot_column)
    views = _replicate_to_previous_slot(views)
    historical_views = _replicate_to_previous_slot(historical_views)

    # Only (user, slot) pairs with new data can change. Hashing the join key also matches lists with a null user_id.
    key_column = {"visit": xxhash64("user_id", "slot")}
    user_slots = (
        lists.select("user_id", "slot")
        .union(views.select("user_id", "slot"))
        .withColumns(key_column)
    )
    affected_keys = {"visit": user_slots.select("visit").distinct()}

    def union_with_history(
        new_df: DataFrame, history_df: DataFrame, salt_column: str
    ) -> DataFrame:
        affected_df = join_lookup_tables(
            history_df.withColumns(key_column),
            affected_keys,
            salt_column,
            how="left_semi",
        ).drop("visit")
        return new_df.withColumn("is_new", lit(True)).unionByName(
            affected_df.withColumn("is_new", lit(False))
        )

    combined_lists = union_with_history(lists, historical_lists, "list_id")
    deduplicated_lists = combined_lists.groupBy(*lists.columns).agg(
        bool_and("is_new").alias("is_new")
    )
    boundary_views = {
        ("user_id", "video_id", "slot"): _aggregate_boundary_views(
            union_with_history(views, historical_views, "event_time")
        )
    }
    impressions = join_lookup_tables(
        _explode_impressions(deduplicated_lists),
        boundary_views,
        "list_id",
        skewed_like=_explode_impressions(lists.unionByName(historical_lists)),
    )

    def count_newly_attributed(event_type: str) -> Column:
        return count_if(
            _is_attributed(event_type)
            & (col("is_new") | ~_is_attributed(f"earlier_{event_type}"))
        )

    return impressions.groupBy(
        "model_name", col("served_at").cast("date").alias("served_day")
    ).agg(
        expr("count_if(is_new AND coalesce(place, 0) = 0) AS n_lists"),
        expr("count_if(is_new AND video_id IS NOT NULL) AS n_impressions"),
        count_newly_attributed("view").alias("n_watched"),
        count_newly_attributed("like").alias("n_liked"),
    )


def attribution_rates() -> dict[str, Column]:
    return {
        "watch_rate": try_divide("n_watched", "n_impressions"),
        "ctr": try_divide("n_liked", "n_impressions"),
    }


def _explode_impressions(lists: DataFrame) -> DataFrame:
    """Explode lists to one row per video. An empty list produces one row with a null ``video_id``."""
    return lists.select(
        "*", posexplode_outer("video_ids").alias("place", "video_id")
    ).drop("video_ids")


def _replicate_to_previous_slot(views: DataFrame) -> DataFrame:
    """Emit each view twice: in its own ``slot``, and in the previous slot with ``is_ahead`` set."""
    replicated_views = views.withColumn("is_ahead", explode(lit([False, True])))
    return replicated_views.withColumn(
        "slot",
        time_slot("event_time", ATTRIBUTION_WINDOW_MINUTES)
        - col("is_ahead").cast("int"),
    )


def _aggregate_boundary_views(views: DataFrame) -> DataFrame:
    """Per user, video and slot, return each event type's latest time in the slot and earliest time in the next."""
    return views.groupBy("user_id", "video_id", "slot").agg(
        *(
            expr(
                f"max(IF({predicate} AND NOT is_ahead, event_time, NULL)) last_{event_type}"
            )
            for event_type, predicate in _ATTRIBUTION_CONDITIONS.items()
        ),
        *(
            expr(
                f"min(IF({predicate} AND is_ahead, event_time, NULL)) next_{event_type}"
            )
            for event_type, predicate in _ATTRIBUTION_CONDITIONS.items()
        ),
    )


def _is_attributed(event_type: str) -> Column:
    window_start = col("served_at")
    window_end = col("served_at") + minutes_interval(ATTRIBUTION_WINDOW_MINUTES)
    return (
        (col(f"last_{event_type}") >= window_start)
        | (col(f"next_{event_type}") <= window_end)
    ).eqNullSafe(True)
