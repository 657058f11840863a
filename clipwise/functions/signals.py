"""Engagement signals derived from views: rates, scores, labels and the context vector."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    expr,
    hour,
    lit,
    try_divide,
    weekday,
)

from clipwise.functions.arrays import zeros
from clipwise.functions.times import is_weekend

# Views with a watch ratio below this threshold count as skips.
SKIP_THRESHOLD = 0.3

# Weights of the view count and the engagement rate in the popularity score.
POPULARITY_VIEW_WEIGHT = 0.7
POPULARITY_ENGAGEMENT_WEIGHT = 300.0

# Divisor that normalizes the session position in the context vector.
LONG_SESSION_LENGTH = 20


def true_rate(flag_col: str) -> Column:
    """Aggregate a boolean column into the fraction of its non-null values that are true."""
    return avg(col(flag_col).cast("int"))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def ratio_bucket(ratio_col: str) -> Column:
    """Bin a ratio into ten equal-width buckets over [0, 1], numbered 0 to 9.

    Lower bounds are inclusive. Out-of-range values fall into the first or last bucket.
    """
    return expr(
        " + ".join(f"int({ratio_col} >= {edge / 10}D)" for edge in range(1, 10))
    )


def is_skip(ratio_col: str = "watch_time_ratio") -> Column:
    return col(ratio_col) < SKIP_THRESHOLD


def watched_seconds(duration_col: str, ratio_col: str = "watch_time_ratio") -> Column:
    """Return the watch time in whole seconds, truncated toward zero, or null on integer overflow."""
    return (col(duration_col) * col(ratio_col)).try_cast("int")


def popularity_score(views_col: str, rate_col: str = "engagement_rate") -> Column:
    # Round so that mathematically equal scores compare as equal despite floating-point error.
    return F.round(
        POPULARITY_VIEW_WEIGHT * col(views_col)
        + POPULARITY_ENGAGEMENT_WEIGHT * col(rate_col),
        6,
    )


def label_columns() -> dict[str, Column]:
    """Return the three training label expressions for an interaction, keyed by column name."""
    return {
        "label_ctr": col("liked").cast("double"),
        "label_watch_time": col("watch_time_ratio"),
        "label_skip": col("skipped").cast("double"),
    }


def context_vector(size: int, with_outcome: bool = True) -> Column:
    """Build a zero-padded vector of an interaction's hour, weekday, weekend flag, session position and watch ratio.

    The watch ratio is also a label; ``with_outcome=False`` replaces it with zero to avoid label leakage.
    """
    values = [
        hour("event_time") / 24,
        weekday("event_time") / 7,
        is_weekend("event_time").cast("double"),
        col("position_in_session") / LONG_SESSION_LENGTH,
        col("watch_time_ratio") if with_outcome else lit(0.0),
    ]
    return concat(array(*values), zeros(size - len(values)))
