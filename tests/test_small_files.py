"""Tests that small-file compaction keeps append-only tables in few directories without losing rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, xxhash64

from clipwise.session import create_local_df
from clipwise.sources import small_files
from clipwise.sources.small_files import compact_small_files
from clipwise.sources.store import Store


@pytest.fixture(autouse=True)
def merging_by_threes(monkeypatch):
    monkeypatch.setattr(small_files, "WRITES_PER_MERGE", 3)


def _commit_and_reopen(store: Store) -> Store:
    compact_small_files(store)
    return Store(store.spark, store.commit().folder)


def _count_folders(store: Store) -> Counter:
    return Counter((name, partition) for name, partition, _ in store.written_since(0))


def test_directory_count_equals_base_3_digit_sum_of_commit_count(spark, tmp_path):
    store, dir_counts = Store(spark, str(tmp_path)), []
    for i in range(11):
        store.append("rows", create_local_df(spark, [(i,), (i,), (None,)], "n int"))
        store = _commit_and_reopen(store)
        dir_counts.append(_count_folders(store)["rows", ""])
    assert dir_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3]
    assert Counter(row.n for row in store.read("rows").collect()) == dict.fromkeys(
        range(11), 2
    ) | {None: 11}
    assert sum("v0000000009" in path for path in store.read("rows").inputFiles()) == 1


def test_compaction_separates_partitions_and_routed_tables_and_skips_single_directories(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    for i in range(3):
        df = create_local_df(
            spark, [(i, "all"), (i, None), (i, f"only{i}")], "n int, kind string"
        )
        store.append("kinds", df, partition_by="kind")
        store.route(
            df,
            expr("IF(kind IS NULL, 'blank', 'named')"),
            {"blank": ["n"], "named": ["n", "kind"]},
        )
        single_write_dirs = {
            path for _, partition, path in store.written_since(0) if "only" in partition
        }
        store = _commit_and_reopen(store)
    assert set(_count_folders(store).values()) == {1} and single_write_dirs < {
        path for *_, path in store.written_since(0)
    }
    assert sorted(store.read("kinds", [None]).collect()) == [
        (0, None),
        (1, None),
        (2, None),
    ]
    assert sorted(store.read("blank").collect()) == [(0,), (1,), (2,)]
    assert (store.count("kinds"), store.count("named")) == (9, 6)


def test_compaction_does_not_rewrite_large_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(small_files, "LARGE_FOLDER_BYTES", 50_000)
    store = Store(spark, str(tmp_path))
    for n_rows in (20_000, 0, 2):
        store.append("rows", spark.range(n_rows).select(xxhash64("id").alias("noise")))
        store = _commit_and_reopen(store)
    assert [len(list(store.written_since(version))) for version in range(4)] == [
        2,
        1,
        1,
        0,
    ]
    assert store.count("rows") == 20_002
