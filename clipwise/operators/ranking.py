"""Rank rows without shuffling an entire table or skewed group into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from clipwise.session import create_local_df
from clipwise.sources.profiles import has_at_most_rows
from clipwise.sources.scratch import materialize

Columns = Sequence[Column | str]

RANGE_ID_COLUMN = "_slice"

# Maximum number of rows to rank in a single task.
MAX_SINGLE_TASK_ROWS = 100_000


def top_k(df: DataFrame, group_by: Columns, order_by: Columns, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, numbered from 1 in ``rank_no``.

    Each input partition keeps only its local top ``k`` per group, which shrinks skewed groups before the shuffle.
    An empty ``group_by`` ranks the whole table.
    """
    if not group_by:
        df = df.orderBy(*order_by).limit(k)
    elif k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark applies the per-partition limit itself.
        with_partition_id = df.withColumn("_part", spark_partition_id())
        df = _filter_by_row_number(
            with_partition_id, [*group_by, "_part"], order_by, k
        ).drop("_part")
    return _filter_by_row_number(df, group_by, order_by, k)


def assign_range_ids(df: DataFrame, order_by: Columns) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` into roughly equal parts, numbered in ``RANGE_ID_COLUMN``.

    Spark resamples the range boundaries for each action, so the result is checkpointed to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_ID_COLUMN, spark_partition_id()
        )
    )


def with_global_row_number(
    df: DataFrame, order_by: Columns, dtype: str = "int"
) -> DataFrame:
    """Add a global 1-based ``rank_no`` of type ``dtype`` by ``order_by``. Large tables are range-partitioned first."""
    if has_at_most_rows(df, MAX_SINGLE_TASK_ROWS):
        return top_k(df, [], order_by, MAX_SINGLE_TASK_ROWS).withColumn(
            "rank_no", col("rank_no").cast(dtype)
        )
    ranged_df = assign_range_ids(df, order_by)
    range_sizes = dict(sorted(ranged_df.groupBy(RANGE_ID_COLUMN).count().collect()))
    range_starts = zip(
        range_sizes, accumulate(range_sizes.values(), initial=0), strict=False
    )
    offsets = create_local_df(
        df.sparkSession, range_starts, f"{RANGE_ID_COLUMN} int, _offset long"
    )
    rank = col("_offset") + row_number().over(
        Window.partitionBy(RANGE_ID_COLUMN).orderBy(*order_by)
    )
    return ranged_df.join(broadcast(offsets), RANGE_ID_COLUMN).select(
        *df.columns, rank.cast(dtype).alias("rank_no")
    )


def _filter_by_row_number(
    df: DataFrame, group_by: Columns, order_by: Columns, k: int
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)
