"""Row counts and frequent keys, collected while tables are written so that joins need no extra scan to find them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from clipwise.session import get_target_parallelism, get_observed_metrics
from clipwise.sources.scratch import materialize

MAX_FREQUENT_VALUES = 1000
_MAX_TRACKED_VALUES = 2000

# Each task sends its sketch to the driver. Above this many tasks, a separate pass that merges them in a shuffle is better.
_MAX_SKETCHING_TASKS = 2000


@dataclass(frozen=True)
class TableProfile:
    """Table statistics. ``n_rows`` is an upper bound; ``frequent`` maps profiled columns to top value counts by hash."""

    n_rows: int
    frequent: dict[str, dict[int, int]] = field(default_factory=dict)


def get_profile(df: DataFrame) -> TableProfile | None:
    return vars(df).get("_profile")


def attach_profile(df: DataFrame, profile: TableProfile | None) -> DataFrame:
    """Attach ``profile`` to this DataFrame instance. Derived DataFrames do not inherit it."""
    vars(df)["_profile"] = profile
    return df


def propagate_row_bound(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Copy the row count upper bound of ``source_df`` to ``df``, if it is known."""
    profile = get_profile(source_df)
    return attach_profile(df, profile and TableProfile(profile.n_rows))


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows. Runs a limited count unless the profile already proves it."""
    profile = get_profile(df)
    return (
        bool(profile and profile.n_rows <= max_rows)
        or df.limit(max_rows + 1).count() <= max_rows
    )


def materialize_with_profile(df: DataFrame, *columns: str) -> DataFrame:
    """Materialize ``df``, collecting its row count and the frequent values of ``columns`` in the same pass."""
    observation = Observation()
    sketch_cols = (
        columns
        if get_target_parallelism(df.sparkSession) <= _MAX_SKETCHING_TASKS
        else ()
    )
    sketches = (
        expr(
            f"approx_top_k(xxhash64({name}), {MAX_FREQUENT_VALUES}, {_MAX_TRACKED_VALUES})"
        )
        for name in sketch_cols
    )
    materialized_df = materialize(df.observe(observation, expr("count(*)"), *sketches))
    n_rows, *top_k_results = get_observed_metrics(observation).values() or (
        0,
        *[()] * len(sketch_cols),
    )
    return attach_profile(
        materialized_df,
        TableProfile(
            n_rows,
            {
                name: dict(top_k)
                for name, top_k in zip(sketch_cols, top_k_results, strict=True)
            },
        ),
    )
