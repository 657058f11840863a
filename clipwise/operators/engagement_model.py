"""Linear models that predict the engagement of a view: like, skip and watch ratio.

The strongest features are target encodings ("history" columns) of the user, the video and the user-category pair over
the training period. To prevent target leakage, each encoding is stored once per fold, computed out-of-fold for
training, and once over all folds for scoring.

Objectives that are trained together share every aggregation and join. Each has its own label, encodings and weights,
identified by a name suffix, and gives the same result as if it had been trained separately.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    hour,
    least,
    lit,
    log,
    pmod,
    weekday,
    when,
)

from clipwise.functions.encoding import encode_activity_level
from clipwise.operators.joins import KEY_BYTES, join_lookup_tables
from clipwise.operators.scaling import Scaler
from clipwise.session import cached, run_in_parallel, create_local_df
from clipwise.settings import MAX_INPUT_DEVIATIONS

NUM_FOLDS = 5

# Smoothing prior: this many pseudo-views at the global mean shrink the encodings of keys with few views.
PRIOR_VIEWS = 10

# The view columns required for training and scoring.
VIEW_COLUMNS = (
    "user_id",
    "video_id",
    "video_category",
    "event_time",
    "position_in_session",
)

# The join keys of each profile table.
PROFILE_KEYS = {
    "users": ("user_id",),
    "videos": ("video_id",),
    "tastes": ("user_id", "video_category"),
}

# SQL expressions for the model features. None of them uses the row's own label.
FEATURE_EXPRESSIONS = {
    "user_history": "coalesce(users_lift{suffix}, 0)",
    "video_history": "coalesce(videos_lift{suffix}, 0)",
    "taste_history": "coalesce(tastes_lift{suffix}, 0)",
    "user_age": "IF(age BETWEEN 1 AND 100, age, NULL)",
    "user_activity": "nullif(activity_level_encoded, -1)",
    "video_engagement": "engagement_score",
    "video_quality": "quality_score",
    "log_duration": "IF(duration > 0, ln(duration), NULL)",
    "log_view_count": "IF(view_count >= 0, log1p(view_count), NULL)",
    "log_position": "IF(position_in_session >= 0, log1p(position_in_session), NULL)",
    "hour_sine": "sin(hour_of_week % 24 * pi() / 12)",
    "hour_cosine": "cos(hour_of_week % 24 * pi() / 12)",
    "weekend": "int(hour_of_week >= 5 * 24)",
}

_INTERCEPT = "(intercept)"
_HISTORY_COLUMN_PATTERN = re.compile(rf"({'|'.join(PROFILE_KEYS)})_history(\w*)")
_MAX_LOGIT = 20.0
_L2_PENALTY = 1e-3

# Within one partition, the views of a hot key are salted into at most this many buckets.
_NUM_SALT_VALUES = 256

# In-memory size of one history array. Its lifts are highly repetitive, so it compresses to a fraction of this on disk.
_HISTORY_BYTES = 8 * (NUM_FOLDS + 4)


@dataclass(frozen=True)
class Objective:
    """A training objective: a SQL expression for a label in [0, 1] (null if unknown), and whether it is binary."""

    label: str
    is_binary: bool


OBJECTIVES = {
    "like": Objective("double(liked)", is_binary=True),
    "skip": Objective("double(skipped)", is_binary=True),
    "watch_ratio": Objective(
        "IF(watch_time_ratio BETWEEN 0 AND 1, watch_time_ratio, NULL)", is_binary=False
    ),
}


def get_objectives_by_suffix(names: str | Sequence[str]) -> dict[str, Objective]:
    """Return the named ``OBJECTIVES`` keyed by column suffix: empty for a single string, ``_<name>`` for a sequence."""
    return (
        {"": OBJECTIVES[names]}
        if isinstance(names, str)
        else {f"_{name}": OBJECTIVES[name] for name in names}
    )


def label_columns(objectives: dict[str, Objective]) -> list[Column]:
    return [
        expr(objective.label).alias(f"label{suffix}")
        for suffix, objective in objectives.items()
    ]


@dataclass(frozen=True)
class Target:
    """An objective, the smoothed mean of its training labels, and whether they vary."""

    objective: Objective
    mean: float
    varies: bool

    @property
    def baseline(self) -> float:
        """The linear score that predicts the mean."""
        return (
            math.log(self.mean / (1 - self.mean))
            if self.objective.is_binary
            else self.mean
        )

    def lifts(self, label_column: str) -> Column:
        """Aggregate the smoothed mean label's lift over the baseline: excluding each fold in turn, then over all."""
        # Each row updates only its own fold's aggregates. They stay sparse for rare keys, keeping the shuffle small.
        fold_labels = [
            f"IF(fold = {fold}, {label_column}, NULL)" for fold in range(NUM_FOLDS)
        ]

        def out_of_fold_lift(held_out_fold: int) -> Column:
            included = fold_labels[:held_out_fold] + fold_labels[held_out_fold + 1 :]
            total, count = (
                " + ".join(map(sql.format, included))
                for sql in ("coalesce(sum({}), 0)", "count({})")
            )
            mean = expr(
                f"({total} + {PRIOR_VIEWS * self.mean}D) / ({count} + {PRIOR_VIEWS})"
            )
            return (
                log(mean / (1 - mean)) if self.objective.is_binary else mean
            ) - self.baseline

        return when(
            sum(F.count(expr(sql)) for sql in fold_labels) > 0,
            array(*map(out_of_fold_lift, range(NUM_FOLDS + 1))),
        )


@dataclass(frozen=True)
class TrainingExamples:
    """Training rows labelled for at least one of the ``targets``, with all label columns and a ``fold``."""

    rows: DataFrame
    targets: dict[str, Target]

    @classmethod
    def of(
        cls, train_df: DataFrame, objectives: dict[str, Objective]
    ) -> TrainingExamples:
        # Duplicates of an interaction hash to the same fold, so their labels can't leak across folds.
        fold = pmod(F.hash("interaction_id"), NUM_FOLDS).alias("fold")
        labels = [f"label{suffix}" for suffix in objectives]
        rows = train_df.select(*VIEW_COLUMNS, fold, *label_columns(objectives)).filter(
            coalesce(*labels).isNotNull()
        )
        stat_exprs = (
            f"struct((sum({name}) + 0.5) / (count({name}) + 1), min({name}) < max({name}))"
            for name in labels
        )
        label_stats = zip(
            objectives.items(), rows.selectExpr(*stat_exprs).first(), strict=True
        )
        return cls(
            rows,
            {
                suffix: Target(objective, mean or 0.5, bool(varies))
                for (suffix, objective), (mean, varies) in label_stats
            },
        )

    def profiles(self, users: DataFrame, videos: DataFrame) -> dict[str, DataFrame]:
        """Build the profile tables in ``PROFILE_KEYS``, which hold all user and video inputs of the model."""
        user_attributes = users.select(
            "user_id", "age", encode_activity_level().alias("activity_level_encoded")
        )
        video_attributes = videos.select(
            "video_id", "engagement_score", "quality_score", "duration", "view_count"
        )
        return {
            "users": user_attributes.join(self._history("users"), "user_id", "full"),
            "videos": video_attributes.join(
                self._history("videos"), "video_id", "full"
            ),
            "tastes": self._history("tastes"),
        }

    def _history(self, name: str) -> DataFrame:
        """Compute each target's lifts per profile key. They are null where the key has no labels for that target."""
        key_columns = list(PROFILE_KEYS[name])
        lifts = (
            target.lifts(f"label{suffix}").alias(f"{name}_history{suffix}")
            for suffix, target in self.targets.items()
        )
        return self.rows.dropna(subset=key_columns).groupBy(*key_columns).agg(*lifts)


@dataclass(frozen=True)
class ModelHead:
    """The fitted scaler and coefficients for one objective."""

    objective: Objective
    scaler: Scaler
    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, joined_df: DataFrame, suffix: str, target: Target) -> ModelHead:
        """Fit with MLlib on all rows that have this label. If the label is constant, predict its smoothed mean."""
        rows = _with_model_features(joined_df, suffix).select(
            col(f"label{suffix}").alias("label"), *FEATURE_EXPRESSIONS
        )
        rows = rows.filter("label IS NOT NULL")
        scaler = Scaler.fit(rows, list(FEATURE_EXPRESSIONS))
        weights = [0.0] * len(FEATURE_EXPRESSIONS)
        intercept = target.baseline
        if target.varies:
            features = array_to_vector(
                array(
                    *(
                        _standardise_and_clip(scaler, name)
                        for name in FEATURE_EXPRESSIONS
                    )
                )
            )
            estimator_cls = (
                LogisticRegression if target.objective.is_binary else LinearRegression
            )
            model = estimator_cls(regParam=_L2_PENALTY, tol=1e-4).fit(
                rows.select("label", features.alias("features"))
            )
            weights = model.coefficients.toArray().tolist()
            intercept = model.intercept
        return cls(
            target.objective,
            scaler,
            dict(zip(FEATURE_EXPRESSIONS, weights, strict=True)),
            intercept,
        )

    def prediction(self) -> Column:
        score = sum(
            (
                w * _standardise_and_clip(self.scaler, column)
                for column, w in self.weights.items()
            ),
            self.intercept,
        )
        if self.objective.is_binary:
            return 1 / (1 + exp(-_clip(score, -_MAX_LOGIT, _MAX_LOGIT)))
        return _clip(score, 0.0, 1.0)


@dataclass(frozen=True)
class EngagementModel:
    """A fitted model with ``heads`` keyed by suffix. Scoring takes three lookup joins and one expression per head."""

    profiles: dict[str, DataFrame]
    heads: dict[str, ModelHead]

    @classmethod
    def fit(
        cls, examples: TrainingExamples, profiles: dict[str, DataFrame]
    ) -> EngagementModel:
        unused_columns = "user_id", "video_id", "video_category", "event_time", "fold"
        row_bytes = dict.fromkeys(
            PROFILE_KEYS.values(), KEY_BYTES + _HISTORY_BYTES * len(examples.targets)
        )
        with cached(
            _join_profiles(examples.rows, profiles, row_bytes=row_bytes).drop(
                *unused_columns
            )
        ) as rows:
            # Materialize the cache first; otherwise each concurrent fit would recompute the joins.
            rows.count()
            fit_tasks = (
                partial(ModelHead.fit, rows, suffix, target)
                for suffix, target in examples.targets.items()
            )
            return cls(
                profiles,
                dict(
                    zip(
                        examples.targets,
                        run_in_parallel(rows.sparkSession, *fit_tasks),
                        strict=True,
                    )
                ),
            )

    @classmethod
    def from_table(
        cls,
        objectives: dict[str, Objective],
        profiles: dict[str, DataFrame],
        table: DataFrame,
    ) -> EngagementModel:
        rows = {row.input: row for row in table.collect()}
        heads = {}
        for suffix, objective in objectives.items():
            fields = "mean", "scale", "weight"
            means, scales, weights = (
                {name: rows[name + suffix][field] for name in FEATURE_EXPRESSIONS}
                for field in fields
            )
            heads[suffix] = ModelHead(
                objective,
                Scaler(means, scales),
                weights,
                rows[_INTERCEPT + suffix].weight,
            )
        return cls(profiles, heads)

    def to_table(self) -> DataFrame:
        """Serialize each head as one row per feature, with its mean, scale and weight, plus an intercept row."""
        rows = []
        for suffix, head in self.heads.items():
            means, scales = head.scaler.means, head.scaler.scales
            rows += [
                (name + suffix, means[name], scales[name], head.weights[name])
                for name in FEATURE_EXPRESSIONS
            ]
            rows.append((_INTERCEPT + suffix, 0.0, 1.0, head.intercept))
        spark = self.profiles["users"].sparkSession
        return create_local_df(
            spark, rows, "input string, mean double, scale double, weight double"
        ).coalesce(1)

    def predict(
        self, views: DataFrame, output_prefix: str, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Add each head's prediction as ``<output_prefix><suffix>``. Missing features are mean-imputed, so none is null.

        ``views`` must contain the ``VIEW_COLUMNS``; ``skewed_like`` is forwarded to ``join_lookup_tables``.
        """
        # Scoring uses only the all-folds lift, so drop the out-of-fold lifts before the joins.
        profiles = {
            key: _select_fold_lifts(rows, str(NUM_FOLDS))
            for key, rows in self.profiles.items()
        }
        rows = _join_profiles(views, profiles, skewed_like=skewed_like)
        for suffix, head in self.heads.items():
            rows = _with_model_features(rows, suffix).withColumn(
                output_prefix + suffix, head.prediction()
            )
        return rows.select(
            *views.columns, *(output_prefix + suffix for suffix in self.heads)
        )


def _join_profiles(
    views: DataFrame, profiles: dict[str, DataFrame], **join_options: Any
) -> DataFrame:
    # Join the video profile last: it is the widest, and this way its columns are never shuffled with the views.
    tables = {
        PROFILE_KEYS[name]: profiles[name] for name in ("tastes", "users", "videos")
    }
    # Deriving these two small integers up front lets Spark prune the timestamp, and each join key once it is used.
    derived_columns = {
        "hour_of_week": weekday("event_time") * 24 + hour("event_time"),
        "spread": pmod(F.hash("user_id", "video_id", "event_time"), _NUM_SALT_VALUES),
    }
    return join_lookup_tables(
        views.withColumns(derived_columns),
        tables,
        "spread",
        after_each=_select_fold_lifts,
        **join_options,
    ).drop("spread")


def _with_model_features(joined_df: DataFrame, suffix: str) -> DataFrame:
    return joined_df.withColumns(
        {
            name: expr(f"double({sql.format(suffix=suffix)})")
            for name, sql in FEATURE_EXPRESSIONS.items()
        }
    )


def _select_fold_lifts(rows: DataFrame, fold: str = "fold") -> DataFrame:
    """Replace each history array in ``rows`` with its lift at index ``fold``, by default the row's own fold."""
    history_matches = list(
        filter(None, map(_HISTORY_COLUMN_PATTERN.fullmatch, rows.columns))
    )
    lifts = {
        match.expand(r"\1_lift\2"): expr(f"{match[0]}[{fold}]")
        for match in history_matches
    }
    return rows.withColumns(lifts).drop(*(match[0] for match in history_matches))


def _standardise_and_clip(scaler: Scaler, name: str) -> Column:
    return _clip(
        coalesce(scaler.scaled(name), lit(0.0)),
        -MAX_INPUT_DEVIATIONS,
        MAX_INPUT_DEVIATIONS,
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
