"""Offline evaluation of served lists and retrieval strategies, and diversity reranking."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from clipwise.functions.arrays import coalesce_empty
from clipwise.operators import diversity, evaluation, strategies
from clipwise.operators.search import VectorIndex
from clipwise.operators.split import split_train_val
from clipwise.operators.statistics import with_video_statistics
from clipwise.plans.similarity import user_vectors, video_vectors
from clipwise.session import run_in_parallel
from clipwise.settings import LIST_SIZE, USER_DIM, VIDEO_DIM
from clipwise.sources.raw import RawData
from clipwise.sources.scratch import materialize

DIVERSITY_CUTOFFS = (10, 20)
WEIGHT_CHOICES = (Decimal("0.1"), Decimal("0.2"), Decimal("0.3"))
SWEEP_CUTOFF = 10


def evaluate_served_lists(data: RawData) -> DataFrame:
    """Compute hit rate and NDCG for each model's served lists, using all of a user's likes as ground truth."""
    lists = data["served_lists"].withColumn("video_ids", col("entries.video_id"))
    return evaluation.ranking_quality(
        lists, evaluation.liked_videos(data["interactions"]), "model_name"
    )


def build_holdout_lists(data: RawData, size: int) -> tuple[DataFrame, DataFrame]:
    """Return candidate lists built from the training split, and the validation likes used as ground truth.

    The lists have one row per user with a validation like, holding the video IDs from popularity, content and
    collaborative retrieval.
    """
    train, val = split_train_val(data["interactions"])
    ground_truth = materialize(
        evaluation.liked_videos(val).join(data["users"], "user_id", "left_semi")
    )
    eval_users = data["users"].join(
        ground_truth.select("user_id").distinct(), "user_id", "left_semi"
    )
    catalog = with_video_statistics(data["videos"], train)
    user_index = VectorIndex(user_vectors(data), "user_id", USER_DIM)
    content_lists, collaborative_lists = run_in_parallel(
        data.spark,
        lambda: strategies.build_content_lists(
            eval_users, catalog, data["interest_categories"], size
        ),
        lambda: strategies.build_collaborative_lists(
            user_index, train, size, of=eval_users.select("user_id")
        ),
    )
    lists = eval_users.select(
        "user_id",
        strategies.popular_entries_column(catalog, size)["video_id"].alias(
            "popularity"
        ),
    )
    for strategy, strategy_lists in (
        ("content", content_lists),
        ("collaborative", collaborative_lists),
    ):
        lists = (
            lists.join(strategy_lists, "user_id", "left")
            .withColumn(strategy, coalesce_empty("entries.video_id"))
            .drop("entries")
        )
    return lists, ground_truth


def hit_rate_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's hit rate: the fraction of lists with a liked video in the top 5, 10 and 20."""
    return evaluate_served_lists(RawData(spark, data_dir)).select(
        "model_name", "k", "n_lists", "n_hits", "hit_rate"
    )


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean NDCG at 5, 10 and 20."""
    return evaluate_served_lists(RawData(spark, data_dir)).select(
        "model_name", "k", "n_lists", "ndcg"
    )


def diversity_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's intra-list diversity (mean pairwise cosine distance) at 10 and 20."""
    data = RawData(spark, data_dir)
    return diversity.list_diversity(
        data["served_lists"], video_vectors(data), VIDEO_DIM, DIVERSITY_CUTOFFS
    )


def diversity_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each served list into a top 10 that balances score and diversity."""
    data = RawData(spark, data_dir)
    return diversity.rerank_for_variety(
        data["served_lists"], video_vectors(data), VIDEO_DIM
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of the catalog that each model recommends at least once."""
    data = RawData(spark, data_dir)
    return evaluation.coverage_by_model(data["served_lists"], data["videos"])


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate and NDCG for three strategies, built on the training split and evaluated on validation likes."""
    lists, ground_truth = build_holdout_lists(
        RawData(spark, data_dir), max(evaluation.CUTOFFS)
    )
    unpivoted = lists.unpivot("user_id", None, "strategy", "video_ids").withColumn(
        "list_id", col("user_id")
    )
    metrics = evaluation.ranking_quality(unpivoted, ground_truth, "strategy")
    # Report every strategy, even when there are no users to evaluate.
    strategy_names = spark.range(1, numPartitions=1).select(
        explode(lit(lists.columns[1:])).alias("strategy")
    )
    grid = strategy_names.withColumn("k", explode(lit(list(evaluation.CUTOFFS))))
    report = grid.join(metrics, ["strategy", "k"], "left")
    return report.selectExpr(
        "strategy", "k", "coalesce(n_lists, 0) AS n_users", "hit_rate", "ndcg"
    )


def strategy_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate at 10 on validation likes for 27 combinations of the three fusion weights."""
    lists, ground_truth = build_holdout_lists(
        RawData(spark, data_dir), int(LIST_SIZE * max(WEIGHT_CHOICES))
    )
    return evaluation.hit_rate_by_weights(
        lists, ground_truth, WEIGHT_CHOICES, LIST_SIZE, SWEEP_CUTOFF
    )
