"""Tests for the incremental refresh of feature tables."""

from pathlib import Path

import pytest

from clipwise.cli import main
from clipwise.operators import features, merging, statistics
from clipwise.plans.feature_refresh import SOURCE_TABLES, refresh_features
from clipwise.plans.features import (
    FITTED_STATE,
    USER_FEATURES,
    VIDEO_FEATURES,
    export_state,
)
from clipwise.session import configured
from clipwise.sources.raw import RawData
from clipwise.sources.store import Store
from clipwise.sources.upserts import BUCKET_COLUMN, BUCKET_ROWS, KEY_BUCKETS
from tests.compare import assert_same_rows
from tests.stopping import SimulatedCrash, stop_at_commit
from tests.tables import make_df, make_edge_case_rows, view, write_tables


@pytest.fixture(scope="module")
def state(spark, odd_dir, tmp_path_factory):
    return export_state(spark, odd_dir, str(tmp_path_factory.mktemp("state")))


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir, state, tmp_path_factory):
    """Load the later chunks first via the CLI, then refresh with all chunks, crashing once and retrying."""
    rows = make_edge_case_rows()
    store_dir = str(tmp_path_factory.mktemp("features"))
    raw_data = RawData(spark, odd_dir)
    later_chunks = {
        source: [row for row in rows[source] if row["chunk_no"] > 2]
        for source in ("interactions", "user_arrivals")
    }
    initial_dir = write_tables(
        tmp_path_factory.mktemp("first"),
        users=rows["users"],
        videos=rows["videos"],
        **later_chunks,
    )
    with configured(spark, KEY_BUCKETS, "2"), configured(spark, BUCKET_ROWS, "30"):
        main(["refresh-features", initial_dir, store_dir, "--start-with", state.folder])
        # Corrupt the initial input files so that a later run fails if it rereads them.
        assert [file.write_bytes(b"spoilt") for file in Path(initial_dir).iterdir()]
        with stop_at_commit(1), pytest.raises(SimulatedCrash):
            refresh_features(
                spark, store_dir, {source: raw_data[source] for source in SOURCE_TABLES}
            )
        assert Store(spark, store_dir).read(VIDEO_FEATURES).count() == len(
            rows["videos"]
        )
        return refresh_features(
            spark, store_dir, {source: raw_data[source] for source in SOURCE_TABLES}
        )


def test_refresh_matches_full_rebuild_with_same_fitted_state(
    spark, odd_dir, state, refreshed
):
    raw_data = RawData(spark, odd_dir)
    fitted_state_df = state.read(FITTED_STATE)
    assert_same_rows(refreshed.read(FITTED_STATE).toArrow(), fitted_state_df.toArrow())
    for entity, with_statistics, compute_features, state_cls in (
        (
            "user",
            statistics.with_user_statistics,
            features.user_features,
            features.UserFeatureState,
        ),
        (
            "video",
            statistics.with_video_statistics,
            features.video_features,
            features.VideoFeatureState,
        ),
    ):
        combined_df = raw_data[f"{entity}s"].unionByName(
            raw_data[f"{entity}_arrivals"], allowMissingColumns=True
        )
        latest_df = with_statistics(
            merging.get_latest_arrivals(combined_df, f"{entity}_id"),
            raw_data["interactions"],
        )
        expected_df = compute_features(latest_df, state_cls.from_table(fitted_state_df))
        actual_df = refreshed.read(f"{entity}_features")
        assert set(actual_df.columns) == {*expected_df.columns, BUCKET_COLUMN}
        assert_same_rows(
            actual_df.select(*expected_df.columns).toArrow(), expected_df.toArrow()
        )


def test_merged_chunks_are_recorded_and_skipped_on_rerun(spark, odd_dir, refreshed):
    rows = make_edge_case_rows()
    version = Store(spark, refreshed.folder).version
    assert refreshed.notes["merged_chunks"] == {
        source: sorted({row["chunk_no"] for row in rows[source]})
        for source in SOURCE_TABLES
    }
    replayed_sources = {
        source: RawData(spark, odd_dir)[source] for source in SOURCE_TABLES
    }
    assert (
        refresh_features(spark, refreshed.folder, replayed_sources).version == version
    )


def test_single_view_rewrites_one_bucket_per_table(spark, refreshed):
    new_view = view("new", user_id="u1", video_id="v1", session_id="new", chunk_no=99)
    updated = refresh_features(
        spark,
        refreshed.folder,
        {"interactions": make_df(spark, "interactions", [new_view])},
    )
    for name in (
        USER_FEATURES,
        VIDEO_FEATURES,
        "user_totals",
        "video_totals",
        "counted_sessions",
    ):
        before, after = (
            set(store.read(name).inputFiles()) for store in (refreshed, updated)
        )
        assert len(before) > 1 and len(after - before) == 1
    before, after = (
        store.read(USER_FEATURES).filter("user_id = 'u1'").first()
        for store in (refreshed, updated)
    )
    assert (
        after.total_interactions - before.total_interactions
        == after.num_sessions - before.num_sessions
        == 1
    )


def test_rejects_unknown_sources_and_uninitialized_stores(spark, state, refreshed):
    with pytest.raises(ValueError, match="playbacks"):
        refresh_features(spark, refreshed.folder, {"playbacks": spark.range(0)})
    with pytest.raises(FileNotFoundError):
        refresh_features(spark, state.folder, {})
