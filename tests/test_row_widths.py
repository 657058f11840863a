"""Tests that wide columns stay out of large-table shuffles and are processed in small chunks."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa

from clipwise.functions.matrices import from_bytes, to_vectors, normalize_rows
from clipwise.operators import clustering, joins, tiles
from clipwise.plans import features, models
from clipwise.session import configured
from clipwise.sources import task_files
from clipwise.sources.store import Store
from tests.compare import assert_same_rows
from tests.tables import make_edge_case_rows, write_tables


def _get_shuffled_columns(df, capsys) -> list[set[str]]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\d\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def _spy_on_writes(monkeypatch) -> dict:
    written_dfs, original_replace = {}, Store.replace
    monkeypatch.setattr(
        Store,
        "replace",
        lambda *args: written_dfs.update({args[1]: args[2]}) or original_replace(*args),
    )
    return written_dfs


def test_view_shuffles_exclude_full_history_columns(
    spark, odd_dir, without_broadcasts, capsys
):
    shuffles = _get_shuffled_columns(
        models.watch_ratio_prediction(spark, odd_dir), capsys
    )
    shuffled_columns = set().union(
        *(columns for columns in shuffles if "event_time" in columns)
    )
    assert shuffled_columns and not shuffled_columns & {
        "users_history",
        "videos_history",
        "tastes_history",
        "quality_score",
    }


def test_video_features_are_broadcast_joined_to_candidates(
    spark, odd_dir, monkeypatch, capsys
):
    written_dfs = _spy_on_writes(monkeypatch)
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        models.recall_then_rank(spark, odd_dir)
        shuffles = _get_shuffled_columns(written_dfs["ranked"], capsys)
    assert shuffles and not any("quality_score" in columns for columns in shuffles)


def test_vector_normalization_processes_batches_in_small_chunks(spark, monkeypatch):
    batch = pa.record_batch({"vector": to_vectors(np.ones((5000, 768)))})
    df = spark.createDataFrame(pa.table(batch[:1]))
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda self, func, schema: func(iter([batch]))
    )
    tracemalloc.start()
    n_normalized = sum(map(len, clustering.with_unit_vectors(df, 768, np.eye(2, 768))))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_normalized == len(batch) and peak_bytes < batch.nbytes


def test_packing_vectors_for_clustering_avoids_full_copy(monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(5000, 768))
    vectors = to_vectors(matrix)
    monkeypatch.setattr(
        tiles.F,
        "arrow_udf",
        lambda return_type: lambda func: lambda column: func(vectors),
    )
    tracemalloc.start()
    packed = tiles.pack_vector(768, unit=True, dtype=np.float32)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(
        from_bytes(packed, 768, np.float32), normalize_rows(matrix).astype(np.float32)
    )
    assert peak_bytes < 0.75 * matrix.nbytes


def test_embeddings_are_added_to_training_rows_after_last_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    rows = make_edge_case_rows()
    rows["users"][::3] = [
        user | {"initial_embedding": [None, *[0.5] * 127]}
        for user in rows["users"][::3]
    ]
    raw_dir = write_tables(tmp_path / "raw", **rows)
    written_dfs = _spy_on_writes(monkeypatch)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 8 * 768)
    actual_df = features.read_training_sets(
        features.build_features(spark, raw_dir, f"{tmp_path}/by_address")
    )
    shuffled_columns = set().union(
        *(
            names
            for names in _get_shuffled_columns(written_dfs["train"], capsys)
            if "session_id" in names
        )
    )
    assert shuffled_columns and not shuffled_columns & {
        "user_embedding",
        "video_embedding",
    }

    monkeypatch.setattr(task_files, "_SEEKABLE_SCHEMES", ())
    fallback_df = features.read_training_sets(
        features.build_features(spark, raw_dir, f"{tmp_path}/joined")
    )
    assert not actual_df.filter("user_dim > 0 AND user_embedding[0] IS NULL").isEmpty()
    assert_same_rows(actual_df.toArrow(), fallback_df.toArrow())
