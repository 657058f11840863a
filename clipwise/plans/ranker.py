"""Train the transformer ranker on saved training sets, with early stopping and per-epoch checkpoints."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clipwise.functions.transformer import Weights
from clipwise.operators.neural_ranker import HELD_OUT, Ranker, TrainingState
from clipwise.operators.split import TRAIN, VAL
from clipwise.plans.features import (
    FITTED_STATE,
    WATCH_HISTORIES_TABLE,
    build_features,
    load_feature_settings,
)
from clipwise.settings import FeatureSettings, RankerSettings
from clipwise.sources.scratch import new_scratch_path
from clipwise.sources.shelf import Shelf
from clipwise.sources.store import Store, publish_table

log = logging.getLogger(__name__)

# Spark config key for the number of training shards (tasks) used by the built-in queries.
RANKER_SHARDS_CONFIG_KEY = "spark.clipwise.rankerShards"

# If unset, the shard count scales with the training set so that each shard runs about 2000 steps per epoch. Every
# shard sends its full state for averaging, so beyond the cap an epoch gets more rounds instead of more shards.
EXAMPLES_PER_SHARD = 250_000
MAX_DEFAULT_SHARDS = 512


@dataclass(frozen=True)
class SavedRanker:
    """A trained ranker with its best weights, and the features and fitted state that it was trained with."""

    ranker: Ranker
    weights: Weights
    features: Store

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SavedRanker:
        model_store = Store(spark, model_dir)
        best_weights = _load_matrix(model_store, "best")[0]
        (feature_dir, version), settings = (
            model_store.notes["trial"]["features"],
            model_store.notes["trial"]["ranker"],
        )
        feature_store = Store(spark, feature_dir)
        if feature_store.version != version:
            raise ValueError(
                f"the features in {feature_dir} were built again after {model_dir} was trained"
            )
        ranker = Ranker(
            load_feature_settings(feature_store),
            RankerSettings(**settings),
            "histories" in model_store.notes["trial"],
        )
        return cls(ranker, ranker.matrices(best_weights), feature_store)


def train_ranker(
    spark: SparkSession,
    feature_dir: str,
    model_dir: str,
    settings: RankerSettings,
    max_epochs: int | None = None,
    history_dir: str | None = None,
) -> Store:
    """Train until the loss on held-out training sessions stops improving, for at most ``max_epochs`` in this run.

    Each epoch checkpoints the full state as ``latest``, saves the weights as ``best`` if the loss improved, and
    appends the loss to ``losses``. A rerun with the same inputs and settings resumes from that checkpoint. Once
    training finishes, the model directory also gets the fitted feature state and ``validation_scores``, the best
    weights' scores for each distinct validation row. Validation rows are used for neither training nor early stopping.

    If ``history_dir`` is given, its watch histories are an additional ranker input, and each view uses its
    first-delivered version.
    """
    feature_store = Store(spark, feature_dir)
    model_store = Store(spark, model_dir)
    run_config = {
        "features": [feature_store.folder, feature_store.version],
        "ranker": asdict(settings),
    }
    histories = None
    if history_dir:
        history_store = Store(spark, history_dir)
        run_config["histories"], histories = [
            history_store.folder,
            history_store.version,
        ], history_store.read(WATCH_HISTORIES_TABLE)
    if model_store.notes.get("trial") != run_config:
        model_store.reset()
    if "validation_scores" in model_store:
        return model_store

    ranker = Ranker(
        load_feature_settings(feature_store),
        settings,
        histories is not None,
        Shelf.new(spark, "inputs"),
    )
    if ranker.with_history:
        histories = ranker.history_tokens(histories)
    losses = model_store.notes.get("losses", [])
    n_rounds = ranker.n_rounds(feature_store.count(TRAIN))
    state = (
        TrainingState(_load_matrix(model_store, "latest"), model_store.notes["n_steps"])
        if losses
        else ranker.initial_state()
    )
    last_epoch = settings.epochs if max_epochs is None else len(losses) + max_epochs
    # Partition by round so that an epoch reads each example once, regardless of the number of rounds.
    examples = ranker.in_rounds(
        ranker.examples(feature_store.read(TRAIN), histories), n_rounds
    )
    examples = publish_table(
        examples,
        new_scratch_path(spark, "examples"),
        "examples",
        partition_by="round_no",
    )
    while not _should_stop_training(losses, settings):
        if len(losses) >= last_epoch:
            return model_store
        state = ranker.train_epoch(examples, n_rounds, state, len(losses))
        losses.append(
            ranker.loss(
                examples.filter(col("round_no") == HELD_OUT),
                ranker.matrices(state.values[0]),
            )
        )
        _save_matrix(model_store, "latest", state.values)
        if losses[-1] < min(losses[:-1], default=np.inf):
            _save_matrix(model_store, "best", state.values[:1])
        model_store.commit(trial=run_config, losses=losses, n_steps=state.n_steps)
        log.info("epoch %d: held-out loss %.5f", len(losses), losses[-1])

    best_weights = ranker.matrices(_load_matrix(model_store, "best")[0])
    model_store.replace(
        "validation_scores",
        ranker.score(
            ranker.examples(feature_store.read(VAL), histories).drop("session"),
            best_weights,
        ),
    )
    model_store.replace(FITTED_STATE, feature_store.read(FITTED_STATE))
    return model_store.commit()


def get_default_settings(spark: SparkSession, n_examples: int = 0) -> RankerSettings:
    """Return the default ranker settings, with the shard count from the Spark config or scaled to ``n_examples``."""
    default_shards = min(
        max(n_examples // EXAMPLES_PER_SHARD, RankerSettings.n_shards),
        MAX_DEFAULT_SHARDS,
    )
    return RankerSettings(
        n_shards=int(spark.conf.get(RANKER_SHARDS_CONFIG_KEY, str(default_shards)))
    )


def build_leakage_free_sets(spark: SparkSession, raw_dir: str) -> Store:
    """Build features and training sets in a scratch directory, without leaking validation labels into the inputs."""
    return build_features(
        spark,
        raw_dir,
        new_scratch_path(spark, "features"),
        FeatureSettings(hide_outcomes=True),
    )


def train_default_ranker(spark: SparkSession, raw_dir: str) -> Store:
    """Build leakage-free training sets and train the ranker on them with the default settings."""
    feature_store = build_leakage_free_sets(spark, raw_dir)
    return train_ranker(
        spark,
        feature_store.folder,
        new_scratch_path(spark, "ranker"),
        get_default_settings(spark, feature_store.count(TRAIN)),
    )


def _load_matrix(store: Store, name: str) -> np.ndarray:
    return np.stack(
        [
            np.frombuffer(row.floats, np.float32)
            for row in sorted(store.read(name).collect())
        ]
    )


def _save_matrix(store: Store, name: str, values: np.ndarray) -> None:
    arrow_table = pa.table(
        {"row": range(len(values)), "floats": [row.tobytes() for row in values]}
    )
    store.replace(name, store.spark.createDataFrame(arrow_table))


def _should_stop_training(losses: list[float], settings: RankerSettings) -> bool:
    epochs_since_best = len(losses) - 1 - int(np.argmin(losses)) if losses else 0
    return len(losses) >= settings.epochs or epochs_since_best >= settings.patience


def multi_task_ranker_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ranker and return its click and diversity scores for each view in the validation period."""
    return (
        train_default_ranker(spark, data_dir)
        .read("validation_scores")
        .drop("label_diversity")
    )
