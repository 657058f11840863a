"""Incremental upserts that rewrite only the partitions affected by a batch.

Time-series tables are partitioned by day. User and video tables are hash-partitioned by key into buckets that split
one at a time as the table grows (linear hashing; Litwin, 1980). Buckets therefore stay small at any table size, a batch
rewrites at most one bucket per key, and the cost of growth is proportional to the number of rows added.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from clipwise.operators import merging
from clipwise.session import cached
from clipwise.sources.store import Store
from clipwise.sources.task_files import TaskScratchDir, read_part, write_partition_files

BUCKET_COLUMN = "bucket"

# Session configs for a new table's bucket count, and for the average rows per bucket at which buckets split.
KEY_BUCKETS = "spark.clipwise.keyBuckets"
DEFAULT_BUCKETS = 16
BUCKET_ROWS = "spark.clipwise.bucketRows"
DEFAULT_BUCKET_ROWS = 20_000

# From IN_PLACE_FROM_ROWS rows up, existing rows are rebuilt without a shuffle and incoming rows add a file to their bucket.
# A shuffle compacts the files again once buckets average MAX_BUCKET_FILES files.
IN_PLACE_FROM_ROWS, MAX_BUCKET_FILES = 20_000, 8

# Takes the union of existing rows and changes, and returns the rows that replace them.
MergeFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BucketMetadata:
    """A table's initial bucket count, current bucket count and row count."""

    first: int
    count: int
    n_rows: int = 0

    @property
    def whole_round(self) -> int:
        """The bucket count after the last complete round of splits."""
        return self.first << ((self.count // self.first).bit_length() - 1)

    def of(self, *key: str) -> Column:
        """Return the key's next-round bucket if it already exists, and otherwise its unsplit parent bucket."""
        next_round_bucket = pmod(xxhash64(*key), lit(2 * self.whole_round))
        return (
            when(next_round_bucket < self.count, next_round_bucket)
            .otherwise(next_round_bucket - self.whole_round)
            .cast("int")
        )

    def making_room(self, n_new_rows: int, rows_per_bucket: int) -> BucketMetadata:
        return replace(
            self,
            count=max(
                self.count, math.ceil((self.n_rows + n_new_rows) / rows_per_bucket)
            ),
        )

    def splitting_into(self, target: BucketMetadata) -> set[int]:
        """Return the existing buckets that must split to reach the bucket count of ``target``."""
        next_round_buckets = (
            new_bucket % (2 * self.whole_round)
            for new_bucket in range(self.count, target.count)
        )
        return {
            bucket if bucket < self.count else bucket - self.whole_round
            for bucket in next_round_buckets
        }


class KeyedTable:
    """A stored table with one row per ``key``. Its bucket metadata is committed atomically with its files."""

    def __init__(self, store: Store, name: str, *key: str):
        self.store = store
        self.name = name
        self.key = list(key)

    @property
    def buckets(self) -> BucketMetadata:
        store = self.store
        if metadata := store.notes.get("buckets", {}).get(self.name):
            return BucketMetadata(**metadata)
        if self.name in store:
            # Legacy table, written when each store had a single fixed bucket count.
            return BucketMetadata(
                store.notes["n_buckets"],
                store.notes["n_buckets"],
                store.read(self.name).count(),
            )
        initial_count = int(store.spark.conf.get(KEY_BUCKETS, str(DEFAULT_BUCKETS)))
        return BucketMetadata(initial_count, initial_count)

    def get(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows matching ``keys_df``, reading only the buckets those keys hash to."""
        pruned_df = self.store.read(self.name, self._sizes(keys_df, self.buckets))
        return pruned_df.drop(BUCKET_COLUMN).join(
            keys_df.select(*self.key), self.key, "left_semi"
        )

    def put(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique by key."""
        self._rewrite(
            rows,
            lambda existing_df: existing_df.join(
                rows, self.key, "left_anti"
            ).unionByName(rows),
        )

    def merge(self, changes_df: DataFrame, merge_fn: MergeFn) -> None:
        """Merge ``changes_df``, which must be unique by key, into the affected buckets using ``merge_fn``."""
        self._rewrite(
            changes_df,
            lambda existing_df: merge_fn(
                existing_df.unionByName(changes_df, allowMissingColumns=True)
            ),
        )

    def rebuild(
        self,
        notes: DataFrame,
        get_sources: Callable[[DataFrame | None], list[DataFrame]],
        build_fn: MergeFn,
    ) -> None:
        """Rebuild the buckets of the distinct (key, note) pairs in ``notes``, shuffling few rows and no derived columns.

        ``get_sources`` receives those buckets' existing rows with a nullable ``note`` column, or None for a new table.
        It returns the raw incoming rows, followed by any retained rows with their ``note``. ``build_fn`` adds the
        derived columns to rows that have the ``note`` column.
        """
        (key,), scratch_dir = self.key, TaskScratchDir.new(self.store.spark, "notes")

        def build_outputs(
            existing_df: DataFrame | None,
            n_existing: int,
            bucket: Column,
            n_buckets: int,
        ) -> list[DataFrame]:
            note_col = scratch_dir and _lookup_by_key(
                notes, key, pmod(bucket, n_buckets), n_buckets, scratch_dir
            )

            def add_note_column(rows: DataFrame) -> DataFrame:
                return (
                    rows.withColumn("note", note_col)
                    if scratch_dir
                    else rows.join(notes, key, "left")
                )

            incoming_df, *retained_dfs = get_sources(
                None if existing_df is None else add_note_column(existing_df)
            )
            raw_dfs = [
                add_note_column(
                    incoming_df.repartitionById(n_buckets, bucket)
                    if scratch_dir
                    else incoming_df
                ),
                *retained_dfs,
            ]
            needs_compaction = (
                retained_dfs
                and len(existing_df.inputFiles()) >= MAX_BUCKET_FILES * n_buckets
            )
            if (
                not scratch_dir
                or needs_compaction
                or 0 < n_existing < IN_PLACE_FROM_ROWS
            ):
                raw_dfs = [
                    reduce(DataFrame.unionByName, raw_dfs).repartitionById(
                        n_buckets, bucket
                    )
                ]
            built_dfs = (
                build_fn(
                    df.withColumn(BUCKET_COLUMN, bucket).sortWithinPartitions(
                        BUCKET_COLUMN
                    )
                )
                for df in raw_dfs
            )
            return [
                df.select(
                    key, *df.drop(key, "note", BUCKET_COLUMN).columns, BUCKET_COLUMN
                )
                for df in built_dfs
            ]

        self._replace_buckets(notes, build_outputs)

    def _rewrite(
        self, changes_df: DataFrame, apply_changes: Callable[[DataFrame], DataFrame]
    ) -> None:
        def build_outputs(
            existing_df: DataFrame | None,
            n_existing: int,
            bucket: Column,
            n_buckets: int,
        ) -> list[DataFrame]:
            updated_df = apply_changes(
                changes_df.limit(0) if existing_df is None else existing_df
            )
            # Stateful streams ignore the rebalance hint and would write one file per task into each bucket.
            return [
                updated_df.withColumn(BUCKET_COLUMN, bucket).repartition(BUCKET_COLUMN)
            ]

        with cached(changes_df):
            self._replace_buckets(changes_df, build_outputs)

    def _replace_buckets(
        self, keys_df: DataFrame, build_outputs: Callable[..., list[DataFrame]]
    ) -> None:
        """Replace the buckets that hold the given keys, or split to fit them, with the results of ``build_outputs``."""
        store = self.store
        name = self.name
        old_metadata = self.buckets
        rows_per_bucket = int(
            store.spark.conf.get(BUCKET_ROWS, str(DEFAULT_BUCKET_ROWS))
        )
        key_counts = self._sizes(keys_df, old_metadata)
        new_metadata = old_metadata.making_room(
            sum(key_counts.values()), rows_per_bucket
        )
        affected_buckets = key_counts.keys() | old_metadata.splitting_into(new_metadata)
        existing_df = (
            store.read(name, affected_buckets).drop(BUCKET_COLUMN)
            if name in store
            else None
        )
        n_replaced = (
            existing_df.count()
            if old_metadata.n_rows and len(affected_buckets) < old_metadata.count
            else old_metadata.n_rows
        )
        first_df, *other_dfs = build_outputs(
            existing_df,
            n_replaced,
            new_metadata.of(*self.key),
            max(len(affected_buckets) + new_metadata.count - old_metadata.count, 1),
        )
        n_written = store.replace_partitions(
            name, first_df, BUCKET_COLUMN, affected_buckets
        )
        n_written += sum(store.append(name, df, BUCKET_COLUMN) for df in other_dfs)
        new_metadata = replace(
            new_metadata, n_rows=old_metadata.n_rows - n_replaced + n_written
        )
        store.notes.setdefault("buckets", {})[name] = asdict(new_metadata)

    def _sizes(self, rows: DataFrame, metadata: BucketMetadata) -> dict[int, int]:
        return dict(rows.groupBy(metadata.of(*self.key)).count().collect())


def _lookup_by_key(
    notes: DataFrame, key: str, part: Column, n_partitions: int, folder: TaskScratchDir
) -> Column:
    """Look up ``note`` by ``key`` for rows clustered by ``part``. Each batch reads only the partition files it needs."""
    partition_files = write_partition_files(notes, n_partitions, part, folder)
    note_type = notes.schema.toNullable()["note"].dataType

    @arrow_udf(note_type)
    def look_up(partition_ids: pa.Array, keys: pa.Array) -> pa.Array:
        if not (
            required_ids := partition_files.keys() & partition_ids.unique().to_pylist()
        ):
            return pa.nulls(len(keys), to_arrow_type(note_type))
        lookup_table = pa.concat_tables(
            read_part(partition_files[partition_id], folder)
            for partition_id in required_ids
        )
        return (
            lookup_table["note"]
            .combine_chunks()
            .take(pc.index_in(keys, value_set=lookup_table[key], skip_nulls=True))
        )

    return look_up(part, key)


def get_distinct_partitions(rows: DataFrame, column: str) -> list[str | None]:
    """Return the distinct values of a date partition column, formatted as in the partition folder names."""
    return [
        value
        for (value,) in rows.select(column)
        .distinct()
        .selectExpr(f"string({column})")
        .collect()
    ]


def make_aggregate_merge(
    totals: DataFrame,
    key: list[str],
    derived: dict[str, Column],
    highest: Collection[str] = (),
) -> MergeFn:
    """Build a merge function that sums ``totals`` columns by key (max for those in ``highest``), then adds ``derived``."""
    aggregations = [
        (F.max if column in highest else F.sum)(column).alias(column)
        for column in totals.drop(*key).columns
    ]
    return lambda rows: rows.groupBy(*key).agg(*aggregations).withColumns(derived)


def add_daily_totals(
    store: Store,
    name: str,
    totals: DataFrame,
    key: list[str],
    derived: dict[str, Column],
) -> list[str | None]:
    """Add ``totals`` to the stored totals and return the affected days. The last ``key`` column is the date partition."""
    merge_fn = make_aggregate_merge(totals, key, derived)
    day_col = key[-1]
    with cached(totals):
        days = get_distinct_partitions(totals, day_col)
        combined_df = (
            store.read(name, days).unionByName(totals, allowMissingColumns=True)
            if name in store
            else totals
        )
        store.replace_partitions(
            name, merge_fn(combined_df).hint("rebalance", day_col), day_col, days
        )
    return days


def init_upsert_table(store: Store, name: str, rows: DataFrame, key: str) -> None:
    """Create a table from ``rows`` that ``upsert_arrivals`` can update incrementally."""
    KeyedTable(store, name, key).put(merging.init_change_tracking(rows))


def upsert_arrivals(store: Store, name: str, arrivals_df: DataFrame, key: str) -> None:
    """Upsert the latest arrival for each ``key``, replacing a stored row only if the arrival is newer."""
    latest_df = merging.get_latest_arrivals(arrivals_df, key)
    KeyedTable(store, name, key).merge(
        latest_df, lambda rows: merging.upsert_rows(rows, key)
    )
