"""A/B experiments: arm assignment and significance tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from clipwise.operators.joins import join_lookup_tables
from clipwise.operators.sampling import hashed_uniform
from clipwise.settings import SEED

CONTROL, TREATMENT = "control", "treatment"
MIN_SAMPLE_SIZE = 1000

# Two-sided critical value of the normal distribution at 95% confidence.
CRITICAL_VALUE = 1.96


def assign_arms(
    users: DataFrame,
    experiments: Sequence[str],
    treatment_share: float = 0.5,
    seed: int = SEED,
) -> DataFrame:
    """Return (experiment, user_id, arm). Assignment is hash-based, so it is independent across users and experiments."""
    pairs = users.select(explode(lit(list(experiments))).alias("experiment"), "user_id")
    is_treated = hashed_uniform("experiment", "user_id", seed=seed) < treatment_share
    return pairs.withColumn("arm", when(is_treated, TREATMENT).otherwise(CONTROL))


def click_rate_test(
    exposures: DataFrame, interactions: DataFrame, min_sample: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Run a pooled two-proportion z-test per experiment on the like rate of views after a user's first exposure."""
    arm_stats = _aggregate_by_arm(
        _get_post_exposure_views(exposures, interactions, "liked"),
        n="count(liked)",
        likes="count_if(liked)",
    )
    rates = arm_stats.withColumns(
        {
            f"ctr_{arm}": try_divide(f"likes_{arm}", f"n_{arm}")
            for arm in (CONTROL, TREATMENT)
        }
    )
    pooled_rate = expr(
        "try_divide(likes_control + likes_treatment, n_control + n_treatment)"
    )
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * expr("try_divide(1, n_control) + try_divide(1, n_treatment)")
    )
    return _evaluate_significance(rates, "ctr", variance, "z_score", min_sample)


def watch_time_test(
    exposures: DataFrame, interactions: DataFrame, min_sample: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Run Welch's t-test per experiment on each user's total watch time after their first exposure."""
    user_totals = (
        _get_post_exposure_views(exposures, interactions, "watch_time")
        .groupBy("experiment", "user_id", "arm")
        .agg(expr("coalesce(sum(watch_time), 0) AS total"))
    )
    arm_stats = _aggregate_by_arm(
        user_totals,
        n="count(*)",
        mean="avg(total)",
        var="var_samp(total)",
        low="min(total)",
        high="max(total)",
    )
    # Detect a constant arm by comparing min and max; floating-point error can leave its variance slightly above 0.
    control_variance, treatment_variance = (
        expr(
            f"IF(n_{arm} > 1, IF(low_{arm} < high_{arm}, var_{arm}, 0) / greatest(n_{arm}, 1), NULL)"
        )
        for arm in (CONTROL, TREATMENT)
    )
    return _evaluate_significance(
        arm_stats, "mean", control_variance + treatment_variance, "t_score", min_sample
    )


def _get_post_exposure_views(
    exposures: DataFrame, interactions: DataFrame, metric: str
) -> DataFrame:
    """Return (experiment, user_id, arm, metric) per post-exposure view, plus one null-metric row per exposed user.

    ``arm`` is null for users exposed to both arms or to neither, which keeps their experiment in the result.
    """
    valid_arm_filter = f"FILTER (WHERE arm IN ('{CONTROL}', '{TREATMENT}'))"
    participants = exposures.groupBy("experiment", "user_id").agg(
        expr(
            f"IF(min(arm) {valid_arm_filter} = max(arm) {valid_arm_filter}, min(arm) {valid_arm_filter}, NULL) AS arm"
        ),
        expr(f"min(exposed_at) {valid_arm_filter} AS joined_at"),
    )
    views = interactions.select("user_id", "event_time", metric).dropna()
    joined_df = join_lookup_tables(
        views,
        {"user_id": participants.filter("arm IS NOT NULL")},
        spread_by="event_time",
        how="inner",
    )
    post_exposure_views = joined_df.filter("event_time >= joined_at").select(
        "experiment", "user_id", "arm", metric
    )
    return post_exposure_views.unionByName(
        participants.drop("joined_at"), allowMissingColumns=True
    )


def _aggregate_by_arm(df: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per experiment, with each aggregate as ``<name>_control`` and ``<name>_treatment``."""
    columns = (
        expr(f"{aggregate} FILTER (WHERE arm = '{arm}') AS {name}_{arm}")
        for name, aggregate in aggregates.items()
        for arm in (CONTROL, TREATMENT)
    )
    return df.groupBy("experiment").agg(*columns)


def _evaluate_significance(
    arm_stats: DataFrame,
    metric: str,
    variance: Column,
    statistic_name: str,
    min_sample: int,
) -> DataFrame:
    control = col(f"{metric}_{CONTROL}")
    treatment = col(f"{metric}_{TREATMENT}")
    statistic = try_divide(treatment - control, sqrt(variance))
    return arm_stats.select(
        "experiment",
        "n_control",
        "n_treatment",
        control,
        treatment,
        statistic.alias(statistic_name),
        (least("n_control", "n_treatment") >= min_sample).alias("enough_data"),
        coalesce(F.abs(statistic) > CRITICAL_VALUE, lit(False)).alias("significant"),
    )
