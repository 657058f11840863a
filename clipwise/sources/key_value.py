"""Write records to an online key-value store directly from the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, struct, to_json

DEFAULT_TTL_SECONDS = 3600
_RECORDS_PER_CALL = 500


def to_key_value_records(
    df: DataFrame, kind: str, id_column: str, ttl_seconds: int = DEFAULT_TTL_SECONDS
) -> DataFrame:
    """Convert rows to (kind, key, value, ttl_seconds), keyed by ``<kind>:<id>`` with the other columns as a JSON value."""
    return df.select(
        lit(kind).alias("kind"),
        concat(lit(f"{kind}:"), id_column).alias("key"),
        to_json(
            struct(*df.drop(id_column).columns), {"ignoreNullFields": "false"}
        ).alias("value"),
        lit(ttl_seconds).alias("ttl_seconds"),
    )


def write_records(
    records_df: DataFrame, client_factory: Callable[[], Any], max_connections: int = 50
) -> int:
    """Write each record with its TTL and return the record count. Task retries are idempotent.

    ``client_factory`` is called in each task and must return a client with redis-py's ``pipeline`` and ``close`` methods.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(client_factory()) as client:
            for batch in batches:
                for start in range(0, len(batch), _RECORDS_PER_CALL):
                    pipeline = client.pipeline(transaction=False)
                    for record in batch.slice(start, _RECORDS_PER_CALL).to_pylist():
                        pipeline.set(
                            record["key"], record["value"], ex=record["ttl_seconds"]
                        )
                    pipeline.execute()
                yield pa.record_batch({"n_sent": [len(batch)]})

    return (
        records_df.coalesce(max_connections)
        .mapInArrow(write_partition, "n_sent long")
        .agg(F.sum("n_sent"))
        .first()[0]
        or 0
    )


def redis_at(url: str) -> Callable[[], Any]:
    """Return a Redis client factory. The optional ``redis`` package must be installed on the executors."""

    def connect() -> Any:
        try:
            import redis
        except ImportError as error:
            raise RuntimeError(
                "install the package redis on the executors to load a Redis server"
            ) from error
        return redis.Redis.from_url(url)

    return connect
