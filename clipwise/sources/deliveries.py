"""Split a stored table into delivery batches to backfill an incremental job."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

NUM_DELIVERIES = 3


def as_deliveries(rows: DataFrame, count: int = NUM_DELIVERIES) -> list[DataFrame]:
    """Split ``rows`` into up to ``count`` batches by ascending ``chunk_no``, or by file row index if it is absent."""
    order_col = (
        col("chunk_no")
        if "chunk_no" in rows.columns
        else rows.metadataColumn("_metadata")["row_index"]
    )
    min_value, max_value = rows.agg(F.min(order_col), F.max(order_col)).first()
    if min_value is None:
        return [rows]
    boundaries = sorted(
        {min_value + (max_value + 1 - min_value) * i // count for i in range(count + 1)}
    )
    return [
        rows.filter(order_col.between(start, stop - 1))
        for start, stop in pairwise(boundaries)
    ]
