"""Model training, persistence and scoring. All models are fitted on the training period only."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_union, desc, explode, lit

from clipwise.functions.arrays import coalesce_empty
from clipwise.operators import factorization, strategies
from clipwise.operators.engagement_model import (
    OBJECTIVES,
    PROFILE_KEYS,
    VIEW_COLUMNS,
    EngagementModel,
    TrainingExamples,
    get_objectives_by_suffix,
    label_columns,
)
from clipwise.operators.evaluation import prediction_quality
from clipwise.operators.joins import (
    KEY_BYTES,
    repartition_for_fan_out,
    join_lookup_tables,
    with_join_hint,
)
from clipwise.operators.ranking import top_k
from clipwise.operators.split import split_train_val
from clipwise.operators.statistics import with_video_statistics
from clipwise.session import run_in_parallel
from clipwise.settings import LIST_SIZE
from clipwise.sources.raw import RawData
from clipwise.sources.scratch import materialize, new_scratch_path
from clipwise.sources.store import Store, publish_table


def train_model(
    data: RawData, train: DataFrame, objective: str | Sequence[str], model_dir: str
) -> Store:
    """Fit a model for one or more ``OBJECTIVES`` on ``train``, and save its profiles and weights."""
    store = Store(data.spark, model_dir)
    examples = TrainingExamples.of(train, get_objectives_by_suffix(objective))
    profiles = examples.profiles(data["users"], data["videos"])
    run_in_parallel(
        data.spark, *(partial(store.replace, name, df) for name, df in profiles.items())
    )
    model = EngagementModel.fit(
        examples, {name: store.read(name) for name in PROFILE_KEYS}
    )
    store.replace("weights", model.to_table())
    return store.commit(objective=objective)


def load_model(spark: SparkSession, model_dir: str) -> EngagementModel:
    store = Store(spark, model_dir)
    profiles = {name: store.read(name) for name in PROFILE_KEYS}
    return EngagementModel.from_table(
        get_objectives_by_suffix(store.notes["objective"]),
        profiles,
        store.read("weights"),
    )


def train_and_validate(
    spark: SparkSession, raw_dir: str, model_dir: str, objective: str | Sequence[str]
) -> DataFrame:
    """Train and save a model, and return the ``label`` and ``prediction`` of each distinct validation row.

    With multiple objectives, each gets its own pair of columns suffixed with its name, such as ``label_skip``.
    """
    data = RawData(spark, raw_dir)
    train, val = split_train_val(data["interactions"])
    train_model(data, train, objective, model_dir)
    model = load_model(spark, model_dir)
    views = val.select(
        "interaction_id",
        "chunk_no",
        *VIEW_COLUMNS,
        *label_columns(get_objectives_by_suffix(objective)),
    )
    return model.predict(views.distinct(), "prediction", skewed_like=views).drop(
        *VIEW_COLUMNS
    )


def rank_candidates(
    spark: SparkSession,
    raw_dir: str,
    model_dir: str,
    output_dir: str,
    k: int = LIST_SIZE,
) -> DataFrame:
    """Rank each user's ``k`` popular and ``k`` content-based candidates by like probability, and write ``ranked``."""
    data = RawData(spark, raw_dir)
    train, _ = split_train_val(data["interactions"])
    _, (candidates, candidate_ids) = run_in_parallel(
        spark,
        lambda: train_model(data, train, "like", model_dir),
        lambda: _build_candidate_views(data, train, k),
    )
    model = load_model(spark, model_dir)
    profiles = model.profiles | {
        "videos": _filter_to_candidate_videos(model.profiles["videos"], candidate_ids)
    }
    scored = replace(model, profiles=profiles).predict(candidates, "like_score")
    ranked = top_k(scored, ["user_id"], [desc("like_score"), "video_id"], 2 * k)
    return publish_table(
        ranked.select("user_id", "video_id", "rank_no", "like_score"),
        output_dir,
        "ranked",
    )


def train_factors(spark: SparkSession, raw_dir: str, model_dir: str) -> Store:
    """Fit latent factors on the training views of known users and videos, and save ``user_vectors`` and ``video_vectors``."""
    data = RawData(spark, raw_dir)
    store = Store(spark, model_dir)
    train, _ = split_train_val(data["interactions"])
    known_ids = {
        "user_id": data["users"].select("user_id"),
        "video_id": data["videos"].select("video_id"),
    }
    user_factors, video_factors = factorization.fit_latent_factors(
        join_lookup_tables(
            train, known_ids, spread_by="interaction_id", how="left_semi"
        )
    )
    run_in_parallel(
        spark,
        partial(store.replace, "user_vectors", user_factors),
        partial(store.replace, "video_vectors", video_factors),
    )
    return store.commit()


def _build_candidate_views(
    data: RawData, train: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return each user's deduplicated candidates as view rows, and the distinct candidate video IDs.

    Event time and session position are null because they are not known at ranking time.
    """
    catalog = with_video_statistics(data["videos"], train)
    content_lists = strategies.build_content_lists(
        data["users"], catalog, data["interest_categories"], k
    )
    video_ids = array_union(
        strategies.popular_entries_column(catalog, k)["video_id"],
        coalesce_empty("entries.video_id"),
    )
    candidate_lists = (
        data["users"]
        .join(content_lists, "user_id", "left")
        .select("user_id", video_ids.alias("ids"))
    )
    pairs = materialize(repartition_for_fan_out(candidate_lists, "user_id")).select(
        "user_id", explode("ids").alias("video_id")
    )
    candidate_ids = materialize(pairs.select("video_id").distinct())
    category_lookup = {
        "video_id": _filter_to_candidate_videos(
            data["videos"].selectExpr("video_id", "category AS video_category"),
            candidate_ids,
        )
    }
    null_context = {
        "event_time": lit(None).cast("timestamp_ntz"),
        "position_in_session": lit(None).cast("int"),
    }
    return (
        join_lookup_tables(pairs, category_lookup, spread_by="user_id").withColumns(
            null_context
        ),
        candidate_ids,
    )


def _filter_to_candidate_videos(videos: DataFrame, listed: DataFrame) -> DataFrame:
    """Filter ``videos`` to the candidate IDs in ``listed``.

    Candidates are the top videos of each category, so the result is usually small enough to broadcast.
    """
    return with_join_hint(
        materialize(videos.join(listed, "video_id", "left_semi")), 2 * KEY_BYTES
    )


def _score_validation_set(
    spark: SparkSession, data_dir: str, objective: str, label: str, prediction: str
) -> DataFrame:
    scored = train_and_validate(
        spark, data_dir, new_scratch_path(spark, "model"), objective
    )
    return scored.withColumnsRenamed({"label": label, "prediction": prediction})


def like_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the like probability of each view in the validation period."""
    return _score_validation_set(spark, data_dir, "like", "label_ctr", "like_score")


def skip_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the skip probability of each view in the validation period."""
    return _score_validation_set(spark, data_dir, "skip", "label_skip", "skip_score")


def watch_ratio_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the watch ratio of each view in the validation period."""
    return _score_validation_set(
        spark, data_dir, "watch_ratio", "label_watch_time", "predicted_ratio"
    )


def model_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calibration, error and AUC of the like, skip and watch ratio models on the validation period."""
    scored = train_and_validate(
        spark, data_dir, new_scratch_path(spark, "model"), list(OBJECTIVES)
    )
    scored = materialize(scored.drop("interaction_id", "chunk_no"))

    def evaluate_objective(objective: str) -> DataFrame:
        predictions = scored.selectExpr(
            f"label_{objective} AS label", f"prediction_{objective} AS prediction"
        )
        return prediction_quality(predictions).select(
            lit(objective).alias("objective"), "*"
        )

    return reduce(
        DataFrame.unionByName,
        run_in_parallel(
            spark, *(partial(evaluate_objective, name) for name in OBJECTIVES)
        ),
    )


def recall_then_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's popular and content-based candidates, ranked by predicted like probability."""
    return rank_candidates(
        spark,
        data_dir,
        new_scratch_path(spark, "model"),
        new_scratch_path(spark, "ranked"),
    )


def learned_collaborative_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 videos for each viewer, scored with latent factors learned from watch history."""
    store = train_factors(spark, data_dir, new_scratch_path(spark, "factors"))
    return factorization.recommend_top_k(
        store.read("user_vectors"), store.read("video_vectors"), LIST_SIZE
    )
