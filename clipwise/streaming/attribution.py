"""Attribute views to served lists across two streams, either of which may have late-arriving data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_distinct, struct
from pyspark.sql.streaming import StreamingQuery

from clipwise.operators.attribution import (
    attribution_rates,
    compute_incremental_attribution,
)
from clipwise.session import run_in_parallel
from clipwise.sources.raw import RawData
from clipwise.sources.store import Store
from clipwise.sources.upserts import add_daily_totals, get_distinct_partitions
from clipwise.streaming.runner import replay, start
from clipwise.streaming.state import DAY_COLUMN, append_by_day, with_day_column


def attribute_views(
    served_lists: DataFrame,
    interactions: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each model's daily watch and click rates in the ``days`` table.

    The required columns of both streams are stored in tables partitioned by day. Each micro-batch reads its own and
    the adjacent day partitions, joins only the rows it can affect, and adds the deltas to the stored totals.
    """

    def process_batch(batch: DataFrame, store: Store) -> None:
        lists = with_day_column(
            batch.filter("list IS NOT NULL").select("list.*"), "served_at"
        )
        views = with_day_column(
            batch.select("view.*").dropna(subset=["user_id", "video_id"]), "event_time"
        )
        batch_days = lists.select(DAY_COLUMN).union(views.select(DAY_COLUMN)).distinct()
        days = get_distinct_partitions(
            batch_days.selectExpr(
                f"explode(array({DAY_COLUMN} - 1, {DAY_COLUMN}, {DAY_COLUMN} + 1)) AS {DAY_COLUMN}"
            ),
            DAY_COLUMN,
        )
        stored_lists = store.read("lists", days) if "lists" in store else lists.limit(0)
        stored_views = store.read("views", days) if "views" in store else views.limit(0)

        def update_daily_totals() -> None:
            deltas = compute_incremental_attribution(
                lists, views, stored_lists, stored_views
            )
            add_daily_totals(
                store, "days", deltas, ["model_name", "served_day"], attribution_rates()
            )

        append_tasks = partial(append_by_day, store, "lists", lists), partial(
            append_by_day, store, "views", views
        )
        run_in_parallel(store.spark, update_daily_totals, *append_tasks)

    video_ids = array_distinct(array_compact("entries.video_id")).alias("video_ids")
    list_stream = served_lists.select(
        struct("list_id", "model_name", "user_id", "served_at", video_ids).alias("list")
    )
    view_stream = interactions.select(
        struct("user_id", "video_id", "event_time", "liked").alias("view")
    )
    return start(
        list_stream.unionByName(view_stream, allowMissingColumns=True),
        output_dir,
        process_batch,
        every,
    )


def stream_list_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live model's daily fractions of impressions watched and liked within 30 minutes."""
    return replay(
        RawData(spark, data_dir), ["served_lists", "interactions"], attribute_views
    ).read("days")
