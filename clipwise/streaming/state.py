"""Streaming state stored in tables partitioned by day.

Spark's built-in state can only be bounded by a watermark, which drops late rows. Tables have no such restriction, and
partition pruning still lets each batch read only the days it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clipwise.functions.times import day_of
from clipwise.operators.joins import anti_join_stored
from clipwise.sources.store import Store
from clipwise.sources.upserts import get_distinct_partitions

DAY_COLUMN = "day"


def with_day_column(rows: DataFrame, time_column: str) -> DataFrame:
    return rows.withColumn(DAY_COLUMN, day_of(time_column))


def append_by_day(store: Store, name: str, rows: DataFrame) -> None:
    store.append(name, rows.hint("rebalance", DAY_COLUMN), partition_by=DAY_COLUMN)


def deduplicate_against_store(
    store: Store, name: str, rows: DataFrame, id_column: str
) -> DataFrame:
    """Return distinct ``rows`` with ids not in table ``name``. Duplicates are exact copies, so share a partition."""
    distinct_rows = rows.distinct()
    return (
        anti_join_stored(
            distinct_rows,
            store.read(name, get_distinct_partitions(rows, DAY_COLUMN)),
            [id_column],
        )
        if name in store
        else distinct_rows
    )
