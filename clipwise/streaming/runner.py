"""Run streaming queries that write each micro-batch to a store exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from clipwise.session import cached, configured, run_in_parallel, task_slots
from clipwise.sources.deliveries import as_deliveries
from clipwise.sources.inbox import read_inbox
from clipwise.sources.raw import RawData
from clipwise.sources.scratch import new_scratch_path
from clipwise.sources.small_files import compact_small_files
from clipwise.sources.store import Store

# Session config key for the number of state store partitions, which defaults to one per task slot. The number is
# fixed when a query first starts.
STATE_PARTITIONS_KEY = "spark.clipwise.statePartitions"

# Keys never expire, so state is stored in RocksDB on executor disks rather than on the heap. Each batch uploads only
# its changelog, from which any executor can restore the state. Values set on the session take precedence over these
# defaults, and the provider is fixed when a query first starts.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Tracking the row count would cost an extra lookup per inserted key.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


def start(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, Store], None],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch and commit its writes together with the batch id.

    This makes writes idempotent: a committed batch that Spark retries after a restart is skipped. Aggregated streams
    emit only the updated groups. The query processes the available data and stops, unless ``every`` sets a trigger
    interval. Small files appended by earlier batches are compacted periodically.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, output_dir)
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if store.notes.get("query_id", query_id) != query_id:
            raise RuntimeError(
                f"{output_dir} was written under another checkpoint, so batch numbers don't match"
            )
        if batch_id <= store.notes.get("batch_no", -1):
            # Spark commits aggregation state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        process_batch(batch, store)
        compact_small_files(store)
        store.commit(query_id=query_id, batch_no=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{output_dir}/_checkpoint").start()


def start_with_new_keys(
    stream: DataFrame,
    key_columns: list[str],
    output_dir: str,
    process_batch: Callable[[DataFrame, DataFrame, Store], None],
    every: str | None = None,
) -> StreamingQuery:
    """Like ``start``, but pass the keys not seen in any earlier batch as the second argument of ``process_batch``.

    Seen keys are kept on disk in Spark's state store, so a batch looks up only its own keys and scans no history.
    """
    spark = stream.sparkSession
    new_keys = (
        stream.select(*key_columns)
        .dropna()
        .dropDuplicates()
        .withColumn("is_new", lit(True))
    )

    def split_and_process(batch: DataFrame, store: Store) -> None:
        with cached(batch):
            # Spark commits the state only if the batch is fully consumed.
            batch.count()
            process_batch(
                batch.filter("is_new IS NULL").drop("is_new"),
                batch.filter("is_new").select(*key_columns),
                store,
            )

    # A query copies the session config when it starts, so the overrides are only needed until then.
    with _QUERY_START_LOCK, ExitStack() as stack:
        overrides = {
            name: spark.conf.get(name, value)
            for name, value in ROCKSDB_STATE_CONFIG.items()
        }
        overrides["spark.sql.shuffle.partitions"] = spark.conf.get(
            STATE_PARTITIONS_KEY, str(task_slots(spark))
        )
        for name, value in overrides.items():
            stack.enter_context(configured(spark, name, value))
        return start(
            stream.unionByName(new_keys, allowMissingColumns=True),
            output_dir,
            split_and_process,
            every,
        )


def replay(
    data: RawData, tables: Sequence[str], job: Callable[..., StreamingQuery]
) -> Store:
    """Backfill a streaming job from stored tables and return its output store.

    The tables are copied unchanged to their inbox directories in several deliveries. After each delivery,
    ``job(*streams, output_dir)`` resumes from its checkpoint and processes all available data, like a scheduled run.
    """
    spark = data.spark
    scratch_dir = new_scratch_path(data.spark, "stream")
    inboxes = [f"{scratch_dir}/inbox/{table}" for table in tables]
    for deliveries in zip_longest(*(as_deliveries(data[table]) for table in tables)):
        pending_writes = [
            (df, inbox)
            for df, inbox in zip(deliveries, inboxes, strict=True)
            if df is not None
        ]
        run_in_parallel(
            spark,
            *(
                partial(df.write.parquet, inbox, mode="append")
                for df, inbox in pending_writes
            ),
        )
        streams = (
            read_inbox(spark, inbox, table)
            for inbox, table in zip(inboxes, tables, strict=True)
        )
        job(*streams, f"{scratch_dir}/output").awaitTermination()
    return Store(spark, f"{scratch_dir}/output")
