"""Tests for the output of incremental jobs and their recovery from a crash at commit time."""

import json

import pyarrow as pa
import pytest

from clipwise.plans import incremental, incremental_sql
from clipwise.sources.raw import RawData
from clipwise.sources.store import Store
from tests.compare import assert_same_rows, run_sql
from tests.stopping import SimulatedCrash, stop_at_commit


def test_catalog_merge_is_atomic_and_ignores_replayed_chunks(spark, odd_dir, tmp_path):
    raw_data = RawData(spark, odd_dir)
    store_dir = str(tmp_path)
    videos_df = raw_data["videos"]
    arrivals_df = raw_data["video_arrivals"]
    before = (
        incremental.merge_catalog(
            videos_df, arrivals_df.filter("chunk_no < 2"), store_dir
        )
        .read("videos")
        .toArrow()
    )
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        incremental.merge_catalog(videos_df, arrivals_df, store_dir)
    assert_same_rows(Store(spark, store_dir).read("videos").toArrow(), before)

    merged = (
        incremental.merge_catalog(videos_df, arrivals_df, store_dir)
        .read("videos")
        .toArrow()
    )
    assert set(videos_df.columns) < set(merged.column_names)
    replayed_store = incremental.merge_catalog(
        videos_df, arrivals_df.filter("chunk_no = 1"), store_dir
    )
    assert_same_rows(replayed_store.read("videos").toArrow(), merged)


def test_statistics_merge_counts_each_chunk_exactly_once(spark, odd_dir, tmp_path):
    interactions_df = RawData(spark, odd_dir)["interactions"]
    store_dir = str(tmp_path)
    incremental.merge_video_statistics(
        interactions_df.filter("chunk_no BETWEEN 6 AND 12"), store_dir
    )
    with stop_at_commit(1), pytest.raises(SimulatedCrash):
        incremental.merge_video_statistics(interactions_df, store_dir)
    version = incremental.merge_video_statistics(interactions_df, store_dir).version
    store = incremental.merge_video_statistics(interactions_df, store_dir)
    expected = run_sql(odd_dir, incremental_sql.MERGED_VIDEO_STATISTICS)
    assert store.version == version
    assert_same_rows(
        store.read("video_statistics").select(*expected.column_names).toArrow(),
        expected,
    )
