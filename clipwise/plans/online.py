"""Export saved features and candidate lists to the online store."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clipwise.functions.arrays import collect_by_rank
from clipwise.plans.candidates import write_default_lists
from clipwise.plans.features import USER_FEATURES, VIDEO_FEATURES, build_features
from clipwise.session import run_in_parallel
from clipwise.sources.key_value import to_key_value_records, redis_at, write_records
from clipwise.sources.scratch import new_scratch_path
from clipwise.sources.store import Store, publish_table

log = logging.getLogger(__name__)

# Spark config key for the URL of the target Redis server.
STORE_URL_CONFIG_KEY = "spark.clipwise.onlineStoreUrl"


def collect_lists_per_user(candidates: DataFrame) -> DataFrame:
    """Aggregate ranked candidates into one (user_id, video_ids, scores) row per user."""
    agg_exprs = collect_by_rank("video_id").alias("video_ids"), collect_by_rank(
        "score"
    ).alias("scores")
    return candidates.groupBy("user_id").agg(*agg_exprs)


def export_to_online_store(
    feature_dir: str,
    candidate_lists: DataFrame,
    export_dir: str,
    client_factory: Callable[[], Any] | None = None,
) -> DataFrame:
    """Write one record per user, video and candidate list to ``records``, and send them to the online store.

    Connects with ``client_factory`` if given, otherwise to the URL under ``STORE_URL_CONFIG_KEY``, if set.
    ``candidate_lists`` has the columns (user_id, video_ids, scores). Records have a one-hour TTL, and can be resent
    from the written table without recomputation.
    """
    feature_store = Store(candidate_lists.sparkSession, feature_dir)
    user_records = to_key_value_records(
        feature_store.read(USER_FEATURES).drop("initial_embedding"), "user", "user_id"
    )
    video_records = to_key_value_records(
        feature_store.read(VIDEO_FEATURES).drop("video_embedding"), "video", "video_id"
    )
    records = publish_table(
        user_records.union(video_records).union(
            to_key_value_records(candidate_lists, "candidates", "user_id")
        ),
        export_dir,
        "records",
    )
    url = candidate_lists.sparkSession.conf.get(STORE_URL_CONFIG_KEY, None)
    if client_factory or url:
        log.info(
            "sent %d records to the online store",
            write_records(records, client_factory or redis_at(url)),
        )
    else:
        log.warning(
            "no record was sent, because %s isn't set; they are in %s",
            STORE_URL_CONFIG_KEY,
            export_dir,
        )
    return records


def online_store_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write online store records for all features and default lists, and send them if a server is configured."""
    feature_store, candidate_lists = run_in_parallel(
        spark,
        lambda: build_features(
            spark, data_dir, new_scratch_path(spark, "features"), training_sets=False
        ),
        lambda: write_default_lists(spark, data_dir, new_scratch_path(spark, "lists")),
    )
    return export_to_online_store(
        feature_store.folder, candidate_lists, new_scratch_path(spark, "online")
    )
