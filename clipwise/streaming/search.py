"""Streaming nearest-neighbor search against a saved video index."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from clipwise.functions.arrays import has_size, collect_by_rank, coalesce_empty
from clipwise.operators.indexing import extract_request_queries, select_invalid_vectors
from clipwise.plans.similarity import index_videos
from clipwise.session import run_in_parallel
from clipwise.settings import LIST_SIZE, IndexSettings
from clipwise.sources.indexes import load_index
from clipwise.sources.profiles import propagate_row_bound, materialize_with_profile
from clipwise.sources.raw import RawData
from clipwise.sources.scratch import new_scratch_path
from clipwise.sources.store import Store
from clipwise.streaming.runner import replay, start


def answer_queries(
    index_dir: str,
    requests: DataFrame,
    output_dir: str,
    every: str | None = None,
    k: int = LIST_SIZE,
) -> StreamingQuery:
    """Append each request's ``k`` nearest videos to ``answers``, and requests with an invalid query to ``unanswered``.

    Each batch uses the latest saved index version. The loaded index is reused across batches until the version changes.
    """
    version, index = None, None

    def search_batch(batch: DataFrame, store: Store) -> None:
        nonlocal version, index
        if (index_store := Store(store.spark, index_dir)).version != version:
            version, index = index_store.version, load_index(index_store, "videos")
        valid_ids, invalid_requests = _split_valid_requests(batch, index.dim)
        hits = index.search(
            propagate_row_bound(extract_request_queries(batch, index.dim), valid_ids), k
        )
        ranked_lists = (
            hits.groupBy("query_id")
            .agg(collect_by_rank("item_id"))
            .toDF("request_id", "video_ids")
        )
        results = valid_ids.join(ranked_lists, "request_id", "left")
        run_in_parallel(
            store.spark,
            partial(
                store.append,
                "answers",
                results.select(
                    "request_id", coalesce_empty("video_ids").alias("video_ids")
                ),
            ),
            partial(
                store.append,
                "unanswered",
                select_invalid_vectors(
                    invalid_requests, "request_id", "query_embedding", index.dim
                ),
            ),
        )

    return start(requests, output_dir, search_batch, every)


def _split_valid_requests(requests: DataFrame, dim: int) -> tuple[DataFrame, DataFrame]:
    """Return the valid request ids and the invalid requests, using a single pass that also counts the rows.

    Every action on a micro-batch rereads all its columns. The materialized result omits valid vectors, so it is small.
    """
    is_valid = has_size("query_embedding", dim)
    invalid_query = when(~is_valid, col("query_embedding")).alias("query_embedding")
    flagged = materialize_with_profile(
        requests.select("request_id", is_valid.alias("is_usable"), invalid_query)
    )
    return propagate_row_bound(
        flagged.filter("is_usable").select("request_id"), flagged
    ), flagged.filter("NOT is_usable")


def stream_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 nearest videos for each request in the stream, using exact search."""
    index_store = index_videos(
        spark, data_dir, new_scratch_path(spark, "index"), IndexSettings(kind="exact")
    )
    output_store = replay(
        RawData(spark, data_dir),
        ["candidate_requests"],
        partial(answer_queries, index_store.folder),
    )
    return output_store.read("answers")
