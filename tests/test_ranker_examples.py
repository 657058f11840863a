"""Tests that ranker example preparation and training do not shuffle the input vectors."""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pytest

from clipwise.functions.matrices import to_vectors, normalize_rows
from clipwise.plans.features import WATCH_HISTORIES_TABLE
from clipwise.plans.ranker import train_ranker
from clipwise.settings import FeatureSettings, RankerSettings
from clipwise.sources import task_files
from clipwise.sources.store import Store
from tests.shuffles import measure_shuffle


def test_epoch_with_history_does_not_shuffle_input_vectors(
    spark, tmp_path, monkeypatch
):
    rng, n_views = np.random.default_rng(0), 400
    dims = {"user_embedding": 128, "context_features": 32}
    dims |= dict.fromkeys(["video_embedding", "history_vector", "session_vector"], 768)
    vectors = {
        name: to_vectors(rng.normal(size=(n_views, dim))) for name, dim in dims.items()
    }
    views_df = spark.createDataFrame(
        pa.table({"n": np.arange(n_views), **vectors})
    ).selectExpr(
        *dims,
        *(
            "string(n) interaction_id",
            "0 chunk_no",
            "'u' user_id",
            "string(n div 4) session_id",
            "string(n) video_id",
        ),
        *(
            "double(n % 2) label_ctr",
            "n n_history",
            "n % 4 n_session",
            "0.9D history_distance",
            "1D session_distance",
        ),
    )
    feature_store = Store(spark, f"{tmp_path}/sets")
    for name in ("train", WATCH_HISTORIES_TABLE):
        feature_store.replace(name, views_df)
    feature_store.commit(settings=asdict(FeatureSettings()))
    settings = RankerSettings(n_layers=1, hidden_dim=8, n_shards=1, syncs_per_epoch=1)

    def train_one_epoch(name):
        model = train_ranker(
            spark,
            feature_store.folder,
            f"{tmp_path}/{name}",
            settings,
            max_epochs=1,
            history_dir=feature_store.folder,
        )
        return sorted(model.read("latest").collect())

    state, shuffle_bytes, _ = measure_shuffle(
        spark, lambda: train_one_epoch("by_ticket")
    )
    assert shuffle_bytes < 0.25 * 4 * n_views * sum(dims.values())
    monkeypatch.setattr(task_files, "_SEEKABLE_SCHEMES", ())
    assert state == train_one_epoch("shuffled")
