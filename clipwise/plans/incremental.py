"""Incremental jobs that apply new batches to stored tables. Each can be safely interrupted and rerun at any point."""

from __future__ import annotations

import logging
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_distinct, isnotnull, lit

from clipwise.operators import statistics
from clipwise.plans.datasets import STATISTICS_FILE, write_statistics
from clipwise.session import run_in_parallel
from clipwise.sources.deliveries import as_deliveries
from clipwise.sources.raw import RawData
from clipwise.sources.scratch import new_scratch_path
from clipwise.sources.store import Store
from clipwise.sources.upserts import (
    KeyedTable,
    make_aggregate_merge,
    upsert_arrivals,
    init_upsert_table,
)

log = logging.getLogger(__name__)

# Maps each chunked table to its ID column. Tables are appended in this order.
CHUNKED_TABLES = {
    "user_arrivals": "user_id",
    "video_arrivals": "video_id",
    "interactions": "interaction_id",
}

# Limits how many chunks have to be rewritten after an interrupted run.
CHUNKS_PER_COMMIT = 32


def append_chunks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    max_chunks: int | None = None,
    reset: bool = False,
) -> Store:
    """Append the chunks missing from the stored tables, up to ``max_chunks`` per run.

    Chunks are committed atomically with the ``progress`` checkpoint in ``store.notes``. Once all chunks are stored,
    dataset statistics are written and the ``complete`` flag is set. ``reset`` starts from empty tables.
    """
    source = RawData(spark, source_dir)
    store = Store(spark, output_dir)
    if reset:
        store.reset()
    progress = store.notes.setdefault(
        "progress", {name: {"chunks": [], "rows": 0} for name in CHUNKED_TABLES}
    )
    count_dfs = [
        _count_rows_by_chunk(source[name], checkpoint["chunks"])
        for name, checkpoint in progress.items()
    ]
    pending_chunks = [
        dict(sorted(rows))
        for rows in run_in_parallel(spark, *(df.collect for df in count_dfs))
    ]
    n_pending = sum(map(len, pending_chunks))
    chunk_budget = n_pending if max_chunks is None else max_chunks
    complete = chunk_budget >= n_pending

    for (name, checkpoint), row_counts in zip(
        progress.items(), pending_chunks, strict=True
    ):
        if not row_counts and name not in store:
            store.append(name, source[name].limit(0), partition_by="chunk_no")
        for chunks in batched(list(row_counts)[:chunk_budget], CHUNKS_PER_COMMIT):
            store.append(
                name,
                source[name].filter(col("chunk_no").isin(*chunks)),
                partition_by="chunk_no",
            )
            checkpoint["chunks"] += chunks
            checkpoint["rows"] += sum(row_counts[chunk] for chunk in chunks)
            store.commit(complete=False)
            chunk_budget -= len(chunks)
            log.info(
                "%s: %d chunks with %d rows are stored",
                name,
                len(checkpoint["chunks"]),
                checkpoint["rows"],
            )

    if complete and not (store.notes.get("complete") and STATISTICS_FILE in store):
        write_statistics(store, *CHUNKED_TABLES)
    return store.commit(complete=complete)


def merge_catalog(videos: DataFrame, arrivals: DataFrame, catalog_dir: str) -> Store:
    """Upsert new and changed videos into the stored catalog, initialising it from ``videos`` on the first run."""
    store = Store(videos.sparkSession, catalog_dir)
    if "videos" not in store:
        init_upsert_table(store, "videos", videos, "video_id")
        store.commit()
    upsert_arrivals(store, "videos", arrivals, "video_id")
    return store.commit()


def merge_video_statistics(interactions: DataFrame, statistics_dir: str) -> Store:
    """Merge complete chunks of ``interactions`` into the ``video_statistics`` table, skipping those already merged."""
    store = Store(interactions.sparkSession, statistics_dir)
    merged_chunks = store.notes.get("merged_chunks", [])
    new_chunks = [
        row.chunk_no
        for row in _count_rows_by_chunk(interactions, merged_chunks).collect()
    ]
    if not new_chunks and "video_statistics" in store:
        return store

    new_interactions = interactions.filter(
        col("chunk_no").isin(new_chunks) & isnotnull("video_id")
    )
    totals = new_interactions.groupBy("video_id").agg(
        *statistics.video_totals(), F.max("chunk_no").alias("last_chunk_no")
    )
    table = KeyedTable(store, "video_statistics", "video_id")
    table.merge(
        totals,
        make_aggregate_merge(
            totals,
            table.key,
            statistics.video_rate_columns(),
            highest=["last_chunk_no"],
        ),
    )
    return store.commit(merged_chunks=sorted(merged_chunks + new_chunks))


def _count_rows_by_chunk(rows: DataFrame, excluded_chunks: list[int]) -> DataFrame:
    """Return the row count of each chunk that is not in ``excluded_chunks``."""
    return (
        rows.filter(~col("chunk_no").isin(excluded_chunks)).groupBy("chunk_no").count()
    )


def chunked_dataset_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all chunks in a partial run followed by a resumed run, and return counts for each stored chunk."""
    output_dir = new_scratch_path(spark, "chunks")
    append_chunks(spark, data_dir, output_dir, max_chunks=2)
    store = append_chunks(spark, data_dir, output_dir)
    tables = (
        store.read(name).select(
            lit(name).alias("table_name"), "chunk_no", col(id_column).alias("id")
        )
        for name, id_column in CHUNKED_TABLES.items()
    )
    return (
        reduce(DataFrame.unionByName, tables)
        .groupBy("table_name", "chunk_no")
        .agg(count("*").alias("n_rows"), count_distinct("id").alias("n_ids"))
        .withColumn(
            "rows_so_far",
            F.sum("n_rows").over(Window.partitionBy("table_name").orderBy("chunk_no")),
        )
    )


def video_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the video arrivals into the catalog in batches, and return the latest record for each video."""
    data = RawData(spark, data_dir)
    catalog_dir = new_scratch_path(spark, "catalog")
    for batch in as_deliveries(data["video_arrivals"]):
        merge_catalog(data["videos"], batch, catalog_dir)
    embedding_size = array_size("video_embedding").alias("embedding_size")
    catalog = Store(spark, catalog_dir).read("videos")
    return catalog.select(
        "video_id",
        "category",
        "duration",
        "tags",
        "upload_date",
        "view_count",
        embedding_size,
        "arrival_id",
        "change_kind",
    )


def video_stats_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the engagement statistics of every watched video, one batch of chunks per run."""
    statistics_dir = new_scratch_path(spark, "video-statistics")
    for batch in as_deliveries(RawData(spark, data_dir)["interactions"]):
        merge_video_statistics(batch, statistics_dir)
    merged = Store(spark, statistics_dir).read("video_statistics")
    return merged.select("video_id", *statistics.VIDEO_STATISTICS, "last_chunk_no")
