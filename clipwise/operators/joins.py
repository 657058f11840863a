"""Skew-aware joins that salt hot keys to keep partitions balanced.

Joins are planned from table sizes and hot keys, taken from a table's profile if it has one and from a scan otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from clipwise.session import (
    get_target_parallelism,
    get_broadcast_threshold,
    estimate_size_bytes,
)
from clipwise.sources.profiles import MAX_FREQUENT_VALUES, has_at_most_rows, get_profile

JoinKey = str | tuple[str, ...]

# Size limit for broadcasts decided by row count, and a conservative size estimate for a key-only row.
MAX_BROADCAST_BYTES = 32 << 20
KEY_BYTES = 128

# A hot key is salted until no bucket holds more than this fraction of an average shuffle partition.
# Buckets are hash-partitioned, so they must be small enough that collisions don't cause skew.
_SALT_BUCKET_FILL_RATIO = 1 / 16
_LANE, _TABLE_LANE = "_lane", "_table_lane"
_NEGLIGIBLE_BYTES = 1 << 20


def join_lookup_tables(
    fact_df: DataFrame,
    tables: Mapping[JoinKey, DataFrame],
    spread_by: JoinKey,
    how: str = "left",
    skewed_like: DataFrame | None = None,
    row_bytes: Mapping[JoinKey, int] | None = None,
    n_rows: Mapping[JoinKey, int] | None = None,
    after_each: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join each of ``tables`` to ``fact_df`` on its join key: a column name or a tuple of column names.

    Spark broadcasts tables within the session's broadcast threshold. For larger tables, one scan of the join keys
    in ``fact_df`` finds the hot values, including null. Each hot value is salted in proportion to its frequency,
    and only the matching lookup rows are replicated to its salt buckets.

    Args:
        spread_by: Columns of ``fact_df`` that vary within a key, hashed to compute the salt.
        how: left, inner, left_semi or left_anti.
        skewed_like: A DataFrame with the same hot keys, profiled instead if ``fact_df`` is expensive to recompute.
        row_bytes: Row sizes for tables of vectors, whose size Spark greatly underestimates.
        n_rows: Row counts for those tables, if already known.
        after_each: A transform applied after each join to reduce the data in the next shuffle.
    """
    broadcast_threshold = get_broadcast_threshold(fact_df.sparkSession)
    tables, shuffle_keys = dict(tables), []
    for key, lookup_df in tables.items():
        if row_bytes and key in row_bytes:
            can_broadcast = fits_broadcast(
                lookup_df, row_bytes[key], (n_rows or {}).get(key)
            )
            tables[key] = lookup_df.hint("broadcast" if can_broadcast else "merge")
        else:
            can_broadcast = estimate_size_bytes(lookup_df) <= broadcast_threshold
        if not can_broadcast:
            shuffle_keys.append(key)

    profiled_df = fact_df if skewed_like is None else skewed_like
    needs_skew_check = shuffle_keys and estimate_size_bytes(profiled_df) > min(
        broadcast_threshold, _NEGLIGIBLE_BYTES
    )
    hot_keys = _find_hot_keys(profiled_df, shuffle_keys) if needs_skew_check else {}
    for key, lookup_df in tables.items():
        if hot_keys.get(key):
            left, right = _salt_join_inputs(
                fact_df,
                lookup_df,
                _get_key_columns(key),
                hot_keys[key],
                spread_by,
                _LANE,
            )
            fact_df = left.join(right, [*_get_key_columns(key), _LANE], how).drop(_LANE)
        else:
            fact_df = fact_df.join(lookup_df, _get_key_columns(key), how)
        if after_each:
            fact_df = after_each(fact_df)
    return fact_df


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    spread_by: JoinKey,
    how: str = "inner",
    table_spread_by: JoinKey = (),
) -> DataFrame:
    """Run a join whose output is much larger than its inputs, using all cores.

    Hot keys in ``left`` are salted as in ``join_lookup_tables``. With ``table_spread_by``, an inner join also salts
    the hot keys in ``right``.
    """
    left_hot_keys = _find_hot_keys(left, [key])[key]
    right_hot_keys = table_spread_by and _find_hot_keys(right, [key])[key]
    salt_columns = []
    if left_hot_keys:
        left, right = _salt_join_inputs(
            left, right, [key], left_hot_keys, spread_by, _LANE
        )
        salt_columns.append(_LANE)
    if right_hot_keys:
        right, left = _salt_join_inputs(
            right, left, [key], right_hot_keys, table_spread_by, _TABLE_LANE
        )
        salt_columns.append(_TABLE_LANE)

    # Assign a key's salt buckets to consecutive tasks; with hash partitioning, several would collide.
    n_tasks = get_target_parallelism(left.sparkSession)
    task_id = pmod(sum(map(col, salt_columns), F.hash(key).cast("long")), n_tasks).cast(
        "int"
    )
    left_df, right_df = (
        df.withColumn("_task", task_id).repartitionById(n_tasks, "_task")
        for df in (left, right)
    )
    return left_df.join(
        right_df.hint("merge"), [key, *salt_columns, "_task"], how
    ).drop(*salt_columns, "_task")


def anti_join_stored(
    rows: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no match in the much larger ``stored_df``. ``rows`` must be unique by ``key``.

    Semi-joining first lets Spark scan ``stored_df`` without a shuffle as long as ``rows`` has few keys.
    """
    existing_keys = stored_df.select(*key).join(
        rows.select(*key), list(key), "left_semi"
    )
    return rows.join(existing_keys, list(key), "left_anti").select(*rows.columns)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to those matching ``keys`` if the keys can be broadcast; otherwise return all rows.

    This avoids aggregating the full history in a job that needs only a few users or videos.
    """
    return (
        rows.join(broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys, KEY_BYTES)
        else rows
    )


def with_join_hint(df: DataFrame, row_bytes: int = KEY_BYTES) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, or a sort-merge hint otherwise. Counts rows eagerly."""
    return df.hint("broadcast" if fits_broadcast(df, row_bytes) else "merge")


def repartition_for_fan_out(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition ``rows`` before a fan-out, since Spark would size the tasks by the small input."""
    # After a shuffle with the same key and partition count, Spark would drop this one and coalesce the partitions.
    return rows.repartition(
        get_target_parallelism(rows.sparkSession) * (2 if key else 1), *key
    )


def _get_key_columns(key: JoinKey) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def fits_broadcast(rows: DataFrame, row_bytes: int, n_rows: int | None = None) -> bool:
    """Return whether ``rows`` is small enough to broadcast. Counts the rows unless ``n_rows`` is given."""
    if get_broadcast_threshold(rows.sparkSession) < 0:
        return False
    max_rows = MAX_BROADCAST_BYTES // row_bytes
    return has_at_most_rows(rows, max_rows) if n_rows is None else n_rows <= max_rows


def _find_hot_keys(
    df: DataFrame, keys: Sequence[JoinKey]
) -> dict[JoinKey, dict[int, int]]:
    """For each join key, map the hashes of its hot values to their salt bucket counts, most frequent first."""
    total_buckets = int(
        get_target_parallelism(df.sparkSession) / _SALT_BUCKET_FILL_RATIO
    )
    if (profile := get_profile(df)) and profile.frequent.keys() >= set(keys):
        n_rows, frequent_values = profile.n_rows, [
            profile.frequent[key].items() for key in keys
        ]
    else:
        max_values = lit(min(total_buckets, MAX_FREQUENT_VALUES))
        sketches = (
            call_function("approx_top_k", xxhash64(*_get_key_columns(key)), max_values)
            for key in keys
        )
        n_rows, *frequent_values = df.agg(F.count("*"), *sketches).first()
    rows_per_bucket = max(n_rows / total_buckets, 1)
    return {
        key: {
            value: math.ceil(count / rows_per_bucket)
            for value, count in values or ()
            if count > rows_per_bucket
        }
        for key, values in zip(keys, frequent_values, strict=True)
    }


def _salt_bucket_count(key: list[str], hot_keys: dict[int, int]) -> Column:
    key_hash = f"xxhash64({', '.join(key)})"
    hot_hashes = ", ".join(f"{value}L" for value in hot_keys)
    map_entries = ", ".join(f"{value}L, {count}" for value, count in hot_keys.items())
    return expr(f"IF({key_hash} IN ({hot_hashes}), map({map_entries})[{key_hash}], 1)")


def _salt_join_inputs(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    hot_keys: dict[int, int],
    spread_by: JoinKey,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each ``left`` row to one salt bucket of its key, and replicate each ``right`` row to all of them."""
    if left.select(*key).dtypes != right.select(*key).dtypes:
        raise TypeError(f"the join key {key} must have the same types on both sides")
    n_buckets = _salt_bucket_count(key, hot_keys)
    # The partition ID also spreads duplicate rows and, unlike a random salt, is stable across task retries.
    salted = left.withColumn(
        salt_column,
        pmod(F.hash(*_get_key_columns(spread_by), spark_partition_id()), n_buckets),
    )
    return salted, right.withColumn(
        salt_column, explode(sequence(lit(0), n_buckets - 1))
    )
