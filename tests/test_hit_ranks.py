"""Tests that search hits are ranked within the task that computes them."""

import numpy as np
import pyarrow as pa
import pytest

from clipwise.functions.matrices import to_vectors
from clipwise.operators import cell_scan
from clipwise.operators.search import VectorIndex
from tests.shuffles import measure_shuffle

K = 120


@pytest.fixture
def index(spark):
    """Return a vector index with many distance ties and ids in random order."""
    rng = np.random.default_rng(0)
    table = pa.table(
        {
            "id": rng.permutation(300),
            "vector": to_vectors(rng.integers(-1, 2, (300, 4)).astype(float)),
        }
    )
    return VectorIndex(spark.createDataFrame(table), "id", 4)


def test_ranked_hits_are_not_shuffled(spark, index, monkeypatch):
    expected = sorted(index.search(index.as_queries(), K).collect())
    monkeypatch.setattr(cell_scan, "BROADCAST_QUERIES", 0)
    hits, _, n_shuffled_rows = measure_shuffle(
        spark, lambda: index.search(index.as_queries(), K).collect()
    )
    assert sorted(hits) == expected and n_shuffled_rows < len(hits) / 10


def test_duplicate_query_ids_share_one_result_list(index, monkeypatch):
    queries_df = index.rows.filter("id < 6").selectExpr(
        "nullif(id % 3, 0) AS query_id", "vector"
    )
    expected = sorted(index.search(queries_df, K).collect(), key=repr)
    monkeypatch.setattr(cell_scan, "BROADCAST_QUERIES", 0)
    assert (
        sorted(index.search(queries_df, K).collect(), key=repr) == expected
        and len(expected) == 3 * K
    )
