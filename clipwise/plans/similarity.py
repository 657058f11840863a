"""Vector indexing and similarity search over raw video and user embeddings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from clipwise.functions.arrays import is_nonzero
from clipwise.operators import indexing
from clipwise.operators.merging import get_latest_arrivals
from clipwise.operators.probing import with_recall
from clipwise.operators.search import VectorIndex
from clipwise.operators.taste import mean_watched_vectors
from clipwise.session import run_in_parallel
from clipwise.settings import (
    LIST_SIZE,
    NUM_NEIGHBORS,
    USER_DIM,
    VIDEO_DIM,
    IndexSettings,
)
from clipwise.sources.indexes import (
    load_index,
    report_unusable,
    save_index,
    upsert_vectors,
)
from clipwise.sources.raw import RawData
from clipwise.sources.scratch import materialize, new_scratch_path
from clipwise.sources.store import Store, publish_table

CLUSTERED_INDEX_SETTINGS = IndexSettings(kind="clustered")
NUM_RELATED_VIDEOS = 20
PROBE_CHOICES = (1, 2, 5, 10, 20, 1024)


def video_vectors(data: RawData, dim: int = VIDEO_DIM) -> DataFrame:
    return indexing.select_valid_vectors(
        data["videos"], "video_id", "video_embedding", dim
    )


def user_vectors(data: RawData, dim: int = USER_DIM) -> DataFrame:
    return indexing.select_valid_vectors(
        data["users"], "user_id", "initial_embedding", dim
    )


def index_videos(
    spark: SparkSession,
    raw_dir: str,
    index_dir: str,
    settings: IndexSettings = CLUSTERED_INDEX_SETTINGS,
    dim: int = VIDEO_DIM,
) -> Store:
    """Build and save the ``videos`` index from the catalog's embeddings, and report invalid ones in ``left_out``."""
    data = RawData(spark, raw_dir)
    store = Store(spark, index_dir)
    store.reset()
    vectors = video_vectors(data, dim)
    run_in_parallel(
        spark,
        lambda: save_index(
            store, "videos", indexing.build_index(vectors, "video_id", dim, settings)
        ),
        lambda: report_unusable(
            store, "left_out", data["videos"], "video_id", "video_embedding", dim
        ),
    )
    return store.commit()


def update_video_index(arrivals: DataFrame, index_dir: str) -> DataFrame:
    """Upsert each video's latest arrival into a saved clustered index, and return every video's old and new cell."""
    store = Store(arrivals.sparkSession, index_dir)
    updates = get_latest_arrivals(arrivals, "video_id").selectExpr(
        "video_id", "video_embedding AS vector"
    )
    cells_before = store.read("videos").selectExpr("video_id", "cell_no AS cell_before")
    upsert_vectors(store, "videos", updates)
    cells_after = (
        store.commit().read("videos").selectExpr("video_id", "cell_no AS cell_after")
    )
    change_kind = (
        when(isnull("arrived"), "kept")
        .when(isnull("cell_before"), "added")
        .when(isnull("cell_after"), "removed")
        .otherwise("replaced")
    )
    return (
        cells_before.join(cells_after, "video_id", "full")
        .join(updates.selectExpr("video_id", "true AS arrived"), "video_id", "left")
        .select(
            "video_id", change_kind.alias("change_kind"), "cell_before", "cell_after"
        )
    )


def search_videos(
    requests: DataFrame,
    index_dir: str,
    output_dir: str,
    k: int = LIST_SIZE,
    n_probe: int | None = None,
) -> Store:
    """Write each request's ``k`` nearest videos in a saved index to ``hits``, and invalid queries to ``unanswered``."""
    spark = requests.sparkSession
    index, store = load_index(Store(spark, index_dir), "videos"), Store(
        spark, output_dir
    )
    index = replace(index, n_probe=n_probe or index.n_probe)
    run_in_parallel(
        spark,
        lambda: store.replace("hits", _find_nearest_videos(index, requests, k)),
        lambda: report_unusable(
            store, "unanswered", requests, "request_id", "query_embedding", index.dim
        ),
    )
    return store.commit()


def write_related_videos(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    k: int = NUM_RELATED_VIDEOS,
    dim: int = VIDEO_DIM,
) -> DataFrame:
    """Write each video's ``k`` approximate nearest neighbors, excluding itself, to ``related_videos``."""
    index = indexing.build_bulk_index(
        video_vectors(RawData(spark, raw_dir), dim), "video_id", dim
    )
    related_videos = (
        with_recall(index, k)
        .neighbors(k)
        .toDF("video_id", "related_id", "rank_no", "distance")
    )
    return publish_table(related_videos, output_dir, "related_videos")


def _find_nearest_videos(index: VectorIndex, requests: DataFrame, k: int) -> DataFrame:
    hits = index.search(indexing.extract_request_queries(requests, index.dim), k)
    return hits.toDF("request_id", "video_id", "rank_no", "distance")


def clustered_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and save the video vectors, and return each video's cell and distance to its centroid."""
    store = index_videos(spark, data_dir, new_scratch_path(spark, "index"))
    return load_index(store, "videos").rows.select("video_id", "cell_no", "distance")


def clustered_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the video arrivals into a saved clustered index without retraining it."""
    store = index_videos(spark, data_dir, new_scratch_path(spark, "index"))
    return update_video_index(RawData(spark, data_dir)["video_arrivals"], store.folder)


def vector_search_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 100 nearest videos for each request's query, and report invalid vectors."""
    data = RawData(spark, data_dir)
    report_store = Store(spark, new_scratch_path(spark, "search"))
    requests = data["candidate_requests"]
    index = VectorIndex(video_vectors(data), "video_id", VIDEO_DIM)
    hits, *_ = run_in_parallel(
        spark,
        lambda: _find_nearest_videos(index, requests, LIST_SIZE),
        lambda: report_unusable(
            report_store,
            "unanswered",
            requests,
            "request_id",
            "query_embedding",
            VIDEO_DIM,
        ),
        lambda: report_unusable(
            report_store,
            "left_out",
            data["videos"],
            "video_id",
            "video_embedding",
            VIDEO_DIM,
        ),
    )
    report_store.commit()
    return hits.select("request_id", "rank_no", "video_id", "distance")


def vector_search_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 100 nearest videos per request, probing the ten nearest cells of a saved index."""
    index_store = index_videos(spark, data_dir, new_scratch_path(spark, "index"))
    requests = RawData(spark, data_dir)["candidate_requests"]
    return search_videos(
        requests, index_store.folder, new_scratch_path(spark, "search")
    ).read("hits")


def index_recall_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the recall and search cost of the clustered video index for several probe counts."""
    data = RawData(spark, data_dir)
    vectors = video_vectors(data)
    index = indexing.build_index(
        vectors, "video_id", VIDEO_DIM, CLUSTERED_INDEX_SETTINGS
    )
    queries = indexing.extract_request_queries(
        data["candidate_requests"], VIDEO_DIM
    ).filter(is_nonzero("vector"))
    return indexing.compute_recall_by_probes(
        index, queries, LIST_SIZE, PROBE_CHOICES, source=vectors
    )


def similar_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 19 nearest other users, using exact search."""
    index = VectorIndex(user_vectors(RawData(spark, data_dir)), "user_id", USER_DIM)
    return index.neighbors(NUM_NEIGHBORS).selectExpr(
        "query_id user_id", "rank_no", "item_id neighbor_id", "distance"
    )


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 19 nearest other users, using approximate search on a clustered index."""
    index = indexing.build_bulk_index(
        user_vectors(RawData(spark, data_dir)), "user_id", USER_DIM
    )
    return (
        with_recall(index, NUM_NEIGHBORS)
        .neighbors(NUM_NEIGHBORS)
        .toDF("user_id", "neighbor_id", "rank_no", "distance")
    )


def related_videos_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each video's 20 approximate nearest neighbors for serving, and return them."""
    return write_related_videos(spark, data_dir, new_scratch_path(spark, "related"))


def taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's taste vector: the mean embedding of their watched videos, weighted by watch ratio."""
    data = RawData(spark, data_dir)
    return mean_watched_vectors(
        data["users"], data["interactions"], video_vectors(data), VIDEO_DIM
    )


def taste_vector_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 100 nearest videos for each user's taste vector."""
    vectors = video_vectors(RawData(spark, data_dir))
    queries = materialize(
        taste_vectors(spark, data_dir).selectExpr(
            "user_id AS query_id", "taste_vector AS vector"
        )
    )
    index = with_recall(
        indexing.build_bulk_index(vectors, "video_id", VIDEO_DIM), LIST_SIZE, queries
    )
    return index.search(queries, LIST_SIZE).toDF(
        "user_id", "video_id", "rank_no", "distance"
    )
