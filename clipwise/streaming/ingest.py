"""Streaming ingestion jobs for interactions, late-arriving rows and user profiles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, expr, lit
from pyspark.sql.streaming import StreamingQuery

from clipwise.functions.times import minutes_interval
from clipwise.operators.joins import join_lookup_tables
from clipwise.operators.ranking import top_k
from clipwise.sources.raw import RawData
from clipwise.sources.store import Store
from clipwise.sources.upserts import upsert_arrivals, init_upsert_table
from clipwise.streaming.runner import replay, start, start_with_new_keys

LATENESS_THRESHOLD_MINUTES = 6 * 60


def ingest_interactions(
    interactions: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each interaction to ``interactions``. Chunks must arrive in ascending order.

    A duplicate can arrive arbitrarily late and with different values, so ids never expire from the state.
    """

    def append_new_rows(batch: DataFrame, new_ids: DataFrame, store: Store) -> None:
        deduplicated = top_k(batch, ["interaction_id"], ["chunk_no"], 1).drop("rank_no")
        store.append(
            "interactions", deduplicated.join(new_ids, "interaction_id", "left_semi")
        )

    return start_with_new_keys(
        interactions, ["interaction_id"], output_dir, append_new_rows, every
    )


def divert_late_rows(
    interactions: DataFrame,
    output_dir: str,
    every: str | None = None,
    late_after_minutes: int = LATENESS_THRESHOLD_MINUTES,
) -> StreamingQuery:
    """Route interactions to ``on_time`` or ``late``. Chunks must arrive in ascending order, but may span batches.

    A row is late if it is more than ``late_after_minutes`` behind the maximum event time of all earlier chunks. The
    ``chunks`` table stores each chunk's cutoff, so unlike with a watermark, batch boundaries don't affect the result.
    """

    def route_batch(batch: DataFrame, store: Store) -> None:
        event_times = batch.selectExpr("chunk_no", "event_time AS latest")
        if "chunks" in store:
            event_times = event_times.unionByName(store.read("chunks").drop("cutoff"))
        preceding_window = Window.orderBy("chunk_no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoff = F.max("latest").over(preceding_window) - minutes_interval(
            late_after_minutes
        )
        chunks = event_times.groupBy("chunk_no").agg(F.max("latest").alias("latest"))
        store.replace("chunks", chunks.withColumn("cutoff", cutoff))

        joined = join_lookup_tables(
            batch, {"chunk_no": store.read("chunks")}, spread_by="interaction_id"
        )
        destination = expr("IF(event_time < cutoff, 'late', 'on_time')")
        store.route(
            joined, destination, {"on_time": batch.columns, "late": batch.columns}
        )

    return start(interactions, output_dir, route_batch, every)


def summarize_lateness_by_chunk(store: Store) -> DataFrame:
    """Return each chunk's cutoff, on-time and late row counts, and earliest late event time."""
    on_time, late = (
        store.read(name).withColumn("is_late", lit(name == "late"))
        for name in ("on_time", "late")
    )
    counts = (
        on_time.union(late)
        .groupBy("chunk_no")
        .agg(
            expr("count_if(NOT is_late) AS n_on_time"),
            expr("count_if(is_late) AS n_late"),
            expr("min(event_time) FILTER (WHERE is_late) AS oldest_late"),
        )
    )
    return store.read("chunks").drop("latest").join(counts, "chunk_no")


def upsert_profiles(
    raw_dir: str, arrivals: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert profiles, which may arrive out of order, into ``users``. The first run seeds it from the raw users."""
    initial_store = Store(arrivals.sparkSession, output_dir)
    if "users" not in initial_store:
        init_upsert_table(
            initial_store,
            "users",
            RawData(initial_store.spark, raw_dir)["users"],
            "user_id",
        )
        initial_store.commit()
    return start(
        arrivals,
        output_dir,
        lambda batch, store: upsert_arrivals(store, "users", batch, "user_id"),
        every,
    )


def stream_interaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated interactions, keeping the first occurrence of each."""
    return replay(RawData(spark, data_dir), ["interactions"], ingest_interactions).read(
        "interactions"
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each chunk that are more than six hours late."""
    return summarize_lateness_by_chunk(
        replay(RawData(spark, data_dir), ["interactions"], divert_late_rows)
    )


def stream_user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current profile after all upserts are applied."""
    users = replay(
        RawData(spark, data_dir), ["user_arrivals"], partial(upsert_profiles, data_dir)
    ).read("users")
    embedding_size = array_size("initial_embedding").alias("embedding_size")
    return users.select(
        "user_id",
        "age",
        "interests",
        "activity_level",
        "registration_date",
        embedding_size,
        "arrival_id",
    )
