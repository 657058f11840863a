"""Upsert full-row updates to get the current record for each user or video."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnull, when

from clipwise.operators.ranking import top_k


def get_latest_arrivals(arrivals: DataFrame, key: str) -> DataFrame:
    """Return the latest arrival for each ``key``: the highest chunk_no, with ties broken by the highest arrival_id."""
    return top_k(arrivals, [key], [desc("chunk_no"), desc("arrival_id")], 1).drop(
        "rank_no"
    )


def init_change_tracking(df: DataFrame) -> DataFrame:
    """Add the change-tracking columns used by ``upsert_rows`` to a table's initial rows."""
    return df.selectExpr(
        "*",
        "bigint(NULL) AS arrival_id",
        "int(NULL) AS chunk_no",
        "'kept' AS change_kind",
    )


def upsert_rows(df: DataFrame, key: str) -> DataFrame:
    """For each ``key``, return the newer of its stored row and its latest arrival, whose ``change_kind`` is null.

    Stale and duplicate arrivals have no effect, so the result is independent of delivery order.
    """
    stored_kind = F.max("change_kind").over(Window.partitionBy(key))
    new_kind = (
        when(isnull("arrival_id"), "kept")
        .when(stored_kind != "inserted", "updated")
        .otherwise("inserted")
    )
    return get_latest_arrivals(df.withColumn("change_kind", new_kind), key)
