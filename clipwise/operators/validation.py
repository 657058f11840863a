"""Validate interactions for referential integrity, catalog consistency and valid engagement signals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, when

from clipwise.functions.signals import is_skip
from clipwise.operators.joins import join_lookup_tables


def _rule_violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition, in reporting order. A null comparison is not a violation."""
    return {
        "unknown_user": isnull("_user_known"),
        "unknown_video": isnull("_video_known"),
        "bad_ratio": isnull("watch_time_ratio")
        | ~col("watch_time_ratio").between(0, 1),
        "missing_signal": isnull("liked") | isnull("shared") | isnull("skipped"),
        "skip_mismatch": col("skipped") != is_skip(),
        "catalog_mismatch": expr(
            "video_duration != duration OR video_category != category"
        ),
    }


def with_rejection_reasons(
    interactions: DataFrame, users: DataFrame, videos: DataFrame
) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the rules a row violates, or an empty string for a valid row."""
    lookup_tables = {
        "user_id": users.selectExpr("user_id", "true AS _user_known"),
        "video_id": videos.selectExpr(
            "video_id", "duration", "category", "true AS _video_known"
        ),
    }
    reasons = concat_ws(
        ",",
        *(
            when(is_violated, name)
            for name, is_violated in _rule_violation_conditions().items()
        )
    )
    joined = join_lookup_tables(interactions, lookup_tables, spread_by="interaction_id")
    return joined.select(*interactions.columns, reasons.alias("reasons"))
