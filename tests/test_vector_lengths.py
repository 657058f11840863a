"""Tests that training rows are written with the L2 norms of their full embeddings."""

import pytest
from pyspark.sql.functions import col

from clipwise.functions.arrays import norm
from clipwise.operators import joins
from clipwise.plans import features


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 8 * 768])
def test_stored_norms_match_stored_embeddings(
    spark, odd_dir, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    training_df = features.read_training_sets(
        features.build_features(spark, odd_dir, str(tmp_path))
    )
    for entity in ("user", "video"):
        stored, computed = zip(
            *training_df.select(
                col(f"{entity}_norm"), norm(f"{entity}_embedding")
            ).collect(),
            strict=True,
        )
        assert stored == computed and any(stored) and None in stored
