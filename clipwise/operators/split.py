"""Chronological train/validation split of interactions."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx, rank, struct, when

from clipwise.operators.ranking import top_k
from clipwise.settings import SEED, VALIDATION_FRACTION
from clipwise.sources.scratch import materialize

TRAIN, VAL = "train", "val"

# Sort key for the split. Rows with equal values in these columns are duplicates.
TIME_ORDER_COLUMNS = ("event_time", "interaction_id", "chunk_no")

# Sample size for pivot selection. At this size, each pass shrinks the search space about 30x.
PIVOT_SAMPLE_ROWS = 16_384

# Once at most this many rows remain, the search stops and a single task sorts them.
MAX_SORT_ROWS = 65_536

# Buckets for a row's position relative to the two pivots.
_BELOW, _AT_LOW, _BETWEEN, _AT_HIGH, _ABOVE = range(5)


def split_train_val(
    interactions: DataFrame, validation_fraction: float = VALIDATION_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Return (train, val), where train holds the earliest rows. Its size is the exact fraction, rounded down.

    The table is neither sorted nor shuffled. A selection algorithm over the three sort columns finds the cutoff row,
    and each split is then a filter that can be pushed down to the file scan.
    """
    if not 0 <= validation_fraction <= 1:
        raise ValueError("validation_share must lie between 0 and 1")
    n_rows = interactions.count()
    n_train = math.floor(n_rows * (1 - Fraction(str(validation_fraction))))
    if n_train in (0, n_rows):
        return (
            (interactions, interactions.limit(0))
            if n_train
            else (interactions.limit(0), interactions)
        )

    first_val_row, n_train_duplicates = _select_nth_row(
        interactions.select(*TIME_ORDER_COLUMNS), n_rows, n_train
    )
    before_cutoff, at_cutoff = _compare_to_key(first_val_row)
    train = interactions.filter(before_cutoff)
    val = interactions.filter(~before_cutoff)
    if not n_train_duplicates:
        return train, val
    duplicates = interactions.filter(at_cutoff)
    return (
        train.union(_replicate_row(duplicates, n_train_duplicates)),
        val.filter(~at_cutoff).union(
            _replicate_row(duplicates, duplicates.count() - n_train_duplicates)
        ),
    )


def union_splits(train: DataFrame, val: DataFrame) -> DataFrame:
    """Union both splits, labelling each row with ``split_name``."""
    return train.withColumn("split_name", lit(TRAIN)).unionByName(
        val.withColumn("split_name", lit(VAL))
    )


def split_by_approx_quantile(
    interactions: DataFrame, validation_fraction: float = VALIDATION_FRACTION
) -> DataFrame:
    """Add ``split_name`` using a single-pass approximate quantile of ``event_time``, accurate to 0.01%.

    Rows with the same timestamp go to the same split.
    """
    cutoff = interactions.agg(
        percentile_approx("event_time", 1.0 - validation_fraction, 10_000)
    ).scalar()
    return interactions.withColumn(
        "split_name", when(col("event_time") <= cutoff, TRAIN).otherwise(VAL)
    )


def _compare_to_key(key: Row) -> tuple[Column, Column]:
    """Return two predicates: the row sorts before ``key``, and the row equals ``key``."""
    # Compare column by column, because Parquet can't skip row groups on a struct comparison.
    time_sql = f"TIMESTAMP_NTZ '{key.event_time}'"
    id_sql = f"string(X'{key.interaction_id.encode().hex()}')"
    tiebreak_sql = f"interaction_id < {id_sql} OR interaction_id = {id_sql} AND chunk_no < {key.chunk_no}"
    return (
        expr(
            f"event_time < {time_sql} OR event_time = {time_sql} AND ({tiebreak_sql})"
        ),
        expr(
            f"event_time = {time_sql} AND interaction_id = {id_sql} AND chunk_no = {key.chunk_no}"
        ),
    )


def _select_nth_row(keys: DataFrame, n_rows: int, position: int) -> tuple[Row, int]:
    """Return the row at zero-based ``position`` in sort order and the number of its duplicates that precede it.

    Uses two-pivot selection (Floyd and Rivest, 1975).
    """
    while n_rows > MAX_SORT_ROWS:
        low, high = _choose_pivots(keys, n_rows, position)
        (before_low, at_low), (before_high, at_high) = _compare_to_key(
            low
        ), _compare_to_key(high)
        low_buckets = when(before_low, _BELOW).when(at_low, _AT_LOW)
        bucket = (
            low_buckets.when(before_high, _BETWEEN)
            .when(at_high, _AT_HIGH)
            .otherwise(_ABOVE)
        )
        bucket_counts = iter(sorted(keys.groupBy(bucket).count().collect()))
        bucket_id, n_rows = next(bucket_counts)
        while position >= n_rows:
            position -= n_rows
            bucket_id, n_rows = next(bucket_counts)
        if bucket_id in (_AT_LOW, _AT_HIGH):
            return (low if bucket_id == _AT_LOW else high), position
        keys = keys.filter(
            ~before_low & ~at_low & before_high
            if bucket_id == _BETWEEN
            else bucket == bucket_id
        )
        if n_rows > MAX_SORT_ROWS:
            keys = materialize(keys)

    first_duplicate_rank = rank().over(Window.orderBy(*TIME_ORDER_COLUMNS))
    ranked = top_k(keys, [], TIME_ORDER_COLUMNS, position + 1).withColumn(
        "first_copy", first_duplicate_rank
    )
    nth_row = ranked.filter(col("rank_no") == position + 1).first()
    return nth_row, nth_row.rank_no - nth_row.first_copy


def _choose_pivots(keys: DataFrame, n_rows: int, position: int) -> tuple[Row, Row]:
    """Sample two pivot rows that tightly bracket ``position`` with high probability.

    Poor pivots cost an extra pass but never affect correctness.
    """
    fraction = PIVOT_SAMPLE_ROWS / n_rows
    expected_rank = position * fraction
    margin = 2 * math.sqrt(PIVOT_SAMPLE_ROWS)
    ranked = top_k(
        keys.sample(fraction, SEED),
        [],
        TIME_ORDER_COLUMNS,
        math.ceil(expected_rank + margin),
    )
    key = struct(*TIME_ORDER_COLUMNS)
    low, high = ranked.agg(
        F.max(when(col("rank_no") <= max(expected_rank - margin, 1), key)), F.max(key)
    ).first()
    return low, high


def _replicate_row(duplicates: DataFrame, count: int) -> DataFrame:
    """Generate ``count`` copies of the duplicated row from a range. A limit would move them all to one partition."""
    row = duplicates.select(struct(*duplicates.columns)).limit(1).scalar()
    return duplicates.sparkSession.range(count).select(row.alias("row")).select("row.*")
