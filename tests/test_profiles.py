"""Tests for table profiles: row counts and hot keys collected at write time."""

import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from clipwise.operators import joins
from clipwise.sources.profiles import (
    TableProfile,
    propagate_row_bound,
    has_at_most_rows,
    materialize_with_profile,
    get_profile,
)
from clipwise.sources.store import Store


@contextmanager
def without_jobs(spark):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
        # Job events are reported in order, so all earlier jobs are visible once this write's row count is returned.
        sc.setLocalProperty("spark.jobGroup.id", None)
        materialize_with_profile(spark.range(1))
        assert not sc.statusTracker().getJobIdsForGroup(job_group)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def facts(spark):
    return materialize_with_profile(
        spark.range(30_000, numPartitions=16).selectExpr(
            "IF(id % 3 = 0, 7, id) AS key", "id"
        ),
        "key",
    )


def test_joins_are_planned_from_profile_without_running_jobs(
    spark, without_broadcasts, facts
):
    names_df = spark.range(30_000).selectExpr("id AS key", "string(id) AS name")
    with without_jobs(spark):
        joined_df = joins.fan_out_join(facts, names_df, "key", spread_by="id")
        enriched_df = joins.join_lookup_tables(facts, {"key": names_df}, spread_by="id")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes)
        == enriched_df.filter("name = string(key)").count()
        == 30_000
        and max(partition_sizes) < 6000
    )


def test_row_bound_skips_count_only_when_within_limit(spark, facts):
    filtered_df = propagate_row_bound(facts.filter("id < 5"), facts)
    with without_jobs(spark):
        assert has_at_most_rows(filtered_df, 30_000)
    assert has_at_most_rows(filtered_df, 5) and not has_at_most_rows(filtered_df, 4)


def test_handles_plans_optimized_to_empty_relation(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    empty_df = spark.range(9).filter("id > 99").distinct()
    for df in (empty_df, empty_df.limit(0), empty_df.join(spark.range(3), "id")):
        assert get_profile(materialize_with_profile(df, "id")) == TableProfile(
            0, {"id": {}}
        )
        assert store.append("rows", df.withColumn("n", lit(1)), partition_by="id") == 0


def test_store_records_row_counts_on_write(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("rows", spark.range(500).orderBy(desc("id")))
    reopened = Store(spark, store.commit().folder)
    with without_jobs(spark):
        assert reopened.count("rows") == 500
        joins.with_join_hint(reopened.read("rows"))
    assert reopened.append("rows", spark.range(7)) == 7
    assert reopened.count("rows") == 507 and get_profile(reopened.read("rows")) is None
