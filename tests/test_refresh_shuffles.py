"""Tests for the shuffle volume of a feature table refresh."""

import numpy as np

from clipwise.plans.feature_refresh import refresh_features, initialize_features
from clipwise.plans.features import VIDEO_FEATURES, export_state
from clipwise.session import configured
from clipwise.sources import task_files, upserts
from clipwise.sources.store import Store
from tests.compare import assert_same_rows
from tests.shuffles import measure_shuffle
from tests.tables import make_df, view


def test_refresh_does_not_shuffle_existing_rows_during_bucket_splits(
    spark, odd_dir, tmp_path, monkeypatch
):
    embeddings = np.random.default_rng(0).normal(size=(300, 768))
    features_dir = str(tmp_path)
    videos = [
        {"video_id": f"v{n}", "video_embedding": row}
        for n, row in enumerate(embeddings)
    ]
    views_df = make_df(
        spark, "interactions", (view(n, video_id=f"v{n}") for n in range(0, 301, 2))
    )
    arrivals = [
        {"arrival_id": n, "chunk_no": 0, "video_id": f"v{n}", "video_embedding": [7.0]}
        for n in (1, 2, 300)
    ]
    batch = {
        "interactions": views_df,
        "video_arrivals": make_df(spark, "video_arrivals", arrivals),
    }
    export_state(spark, odd_dir, features_dir)
    monkeypatch.setattr(upserts, "IN_PLACE_FROM_ROWS", 1)
    with configured(spark, upserts.KEY_BUCKETS, "2"), configured(
        spark, upserts.BUCKET_ROWS, "100"
    ):
        catalog_df = make_df(spark, "videos", [*videos, videos[4]])
        initialize_features(
            make_df(spark, "users", []),
            catalog_df,
            views_df.limit(0),
            features_dir,
            features_dir,
        )
        # Disable commits so that both refreshes start from the same snapshot.
        monkeypatch.setattr(Store, "commit", lambda store: store)
        store, shuffle_bytes, _ = measure_shuffle(
            spark, lambda: refresh_features(spark, features_dir, batch)
        )
        monkeypatch.setattr(task_files, "_SEEKABLE_SCHEMES", ())
        fallback_store = refresh_features(spark, features_dir, batch)

    features_df = store.read(VIDEO_FEATURES)
    expected = [
        (f"v{n}", 1 - n % 2, 7.0 if n in (1, 2, 300) else embeddings[n, 0])
        for n in range(301)
    ]
    actual = features_df.selectExpr(
        "video_id", "total_views", "video_embedding_processed[0]"
    ).collect()
    assert sorted(actual) == sorted(expected)
    assert_same_rows(
        features_df.toArrow(), fallback_store.read(VIDEO_FEATURES).toArrow()
    )
    assert (
        store.notes == fallback_store.notes and shuffle_bytes < 0.2 * embeddings.nbytes
    )
