"""Tests for how many times feature table initialization and refresh scan the interactions table."""

from clipwise.plans import feature_refresh
from clipwise.plans.features import USER_FEATURES, export_state
from clipwise.session import configured
from clipwise.sources.raw import RawData
from clipwise.sources.store import Store
from clipwise.sources.upserts import KEY_BUCKETS
from tests.shuffles import measure_rows_read
from tests.tables import make_df, make_edge_case_rows, view, write_tables

N_VIEWS = 10_000


def test_state_export_and_initialization_share_split_and_video_totals(
    spark, tmp_path, monkeypatch
):
    views = [
        view(n, user_id="u1", video_id="v1", session_id="s1") for n in range(N_VIEWS)
    ]
    raw_dir = write_tables(tmp_path, **make_edge_case_rows() | {"interactions": views})
    monkeypatch.setattr(
        feature_refresh,
        "refresh_features",
        lambda spark, folder, _: Store(spark, folder),
    )
    with configured(spark, KEY_BUCKETS, "2"):
        _, rows_read = measure_rows_read(
            spark, lambda: feature_refresh.feature_store_refresh(spark, raw_dir)
        )
    # Two scans find the split cutoff, plus one each for the user scaler, video totals, sessions, user totals
    # and incremental batches.
    assert rows_read // N_VIEWS == 7


def test_single_scan_finds_chunks_and_sessions_with_nulls_and_duplicates(
    spark, odd_dir, tmp_path_factory
):
    cases = [
        (0, "u", "s", "v"),
        (1, "u", "s", "v"),
        (2, "u", None, "v"),
        (3, None, "s", "v"),
        (4, None, None, None),
    ]
    views = [
        view(n, chunk_no=n, user_id=user, session_id=session, video_id=video)
        for n, user, session, video in cases
    ]
    raw_dir = tmp_path_factory.mktemp("delivery")
    features_dir = str(tmp_path_factory.mktemp("features"))
    interactions_df = RawData(
        spark, write_tables(raw_dir, interactions=views * (N_VIEWS // 5))
    )["interactions"]
    export_state(spark, odd_dir, features_dir)
    with configured(spark, KEY_BUCKETS, "2"):
        users_df = make_df(spark, "users", [{"user_id": "u"}])
        videos_df = make_df(spark, "videos", [])
        feature_refresh.initialize_features(
            users_df, videos_df, interactions_df.limit(0), features_dir, features_dir
        )
    batch = {"interactions": interactions_df}
    store, rows_read = measure_rows_read(
        spark, lambda: feature_refresh.refresh_features(spark, features_dir, batch)
    )
    assert store.notes["merged_chunks"]["interactions"] == [0, 1, 2, 3, 4]
    assert store.read(USER_FEATURES).select(
        "total_interactions", "num_sessions"
    ).collect() == [(3 * N_VIEWS // 5, 1)]
    assert rows_read // N_VIEWS == 3
