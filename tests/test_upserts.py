"""Tests for upserts into keyed tables, whose hash buckets split as the table grows."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from clipwise.session import configured
from clipwise.sources.store import Store
from clipwise.sources.upserts import (
    BUCKET_COLUMN,
    BUCKET_ROWS,
    KEY_BUCKETS,
    BucketMetadata,
    KeyedTable,
    make_aggregate_merge,
)


def _increment_counts(store, start, stop) -> KeyedTable:
    table = KeyedTable(store, "totals", "id")
    increments = store.spark.range(start, stop).withColumn("n", lit(1))
    table.merge(
        increments, make_aggregate_merge(increments, ["id"], {"twice": 2 * col("n")})
    )
    return table


def test_aggregate_merge_rewrites_only_affected_buckets(spark, tmp_path):
    store, files = Store(spark, str(tmp_path)), []
    for n_keys in (200, 1):
        _increment_counts(store, 0, n_keys)
        files.append(set(store.read("totals").inputFiles()))
    assert dict(store.read("totals").select("id", "twice").collect()) == dict.fromkeys(
        range(200), 2
    ) | {0: 4}
    assert len(files[0]) == len(files[1]) == 16 and len(files[1] - files[0]) == 1


def test_keys_move_out_of_exactly_the_split_buckets(spark):
    layouts = [BucketMetadata(3, count) for count in (3, 4, 6, 7, 11, 13, 50)]
    assignments = (
        spark.range(3000).select(*(layout.of("id") for layout in layouts)).collect()
    )
    for i, before in enumerate(layouts):
        assert {row[i] for row in assignments} == set(range(before.count))
        for j, after in enumerate(layouts[i:], i):
            assert before.splitting_into(after) == {
                row[i] for row in assignments if row[i] != row[j]
            }
            assert all(
                row[j] == row[i] or row[j] >= before.count for row in assignments
            )


def test_small_batch_rewrites_small_fraction_of_large_table(spark, tmp_path):
    with configured(spark, BUCKET_ROWS, "100"), configured(spark, KEY_BUCKETS, "3"):
        for start, stop in ((0, 250), (200, 700), (700, 15_000)):
            _increment_counts(Store(spark, str(tmp_path)), start, stop).store.commit()
        store = Store(spark, str(tmp_path))
        files_before = set(store.read("totals").inputFiles())
        table = _increment_counts(store, 14_997, 15_002)

    totals_df = store.read("totals")
    assert table.buckets == BucketMetadata(3, 151, 15_002)
    assert totals_df.groupBy(BUCKET_COLUMN).count().agg(F.max("count")).first()[0] < 200
    assert (
        spark.read.parquet(*set(totals_df.inputFiles()) - files_before).count()
        < 0.06 * 15_000
    )
    updated_keys = [*range(200, 250), *range(14_997, 15_000)]
    assert sorted(totals_df.select("id", "n").collect()) == [
        (key, 1 + (key in updated_keys)) for key in range(15_002)
    ]
    assert dict(table.get(spark.range(248, 252)).select("id", "n").collect()) == {
        248: 2,
        249: 2,
        250: 1,
        251: 1,
    }


def test_uncommitted_split_leaves_table_unchanged(spark, tmp_path):
    with configured(spark, BUCKET_ROWS, "10"), configured(spark, KEY_BUCKETS, "1"):
        _increment_counts(Store(spark, str(tmp_path)), 0, 20).store.commit()
        _increment_counts(Store(spark, str(tmp_path)), 0, 90)
        table = _increment_counts(Store(spark, str(tmp_path)), 19, 21)
    assert (
        table.buckets == BucketMetadata(1, 3, 21)
        and table.get(spark.range(99)).agg(F.sum("n")).first()[0] == 22
    )


def test_table_with_fixed_bucket_count_migrates_to_bucket_splitting(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    totals_df = spark.range(100).selectExpr(
        "id", "1L AS n", "2L AS twice", f"int(pmod(xxhash64(id), 5)) AS {BUCKET_COLUMN}"
    )
    store.replace("totals", totals_df, BUCKET_COLUMN)
    with configured(spark, BUCKET_ROWS, "15"):
        table = _increment_counts(store.commit(n_buckets=5), 99, 101)
    assert table.buckets == BucketMetadata(5, 7, 101)
    assert dict(
        table.get(spark.range(101)).select("id", "n").collect()
    ) == dict.fromkeys(range(101), 1) | {99: 2}
