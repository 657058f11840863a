"""The helpers that run inside tasks."""

import numpy as np
import pyarrow as pa
import pytest

from clipwise.functions import matrices

MATRIX = np.arange(30.0).reshape(10, 3)


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
@pytest.mark.parametrize("dtype", [np.float64, np.float32])
def test_bytes_survive_slicing_and_chunking(kind, dtype):
    packed = matrices.to_bytes(MATRIX.astype(dtype)).cast(kind)
    chunked = pa.chunked_array([packed[:4], packed[:0], packed[4:]])
    for rows in (slice(None), slice(2, 7), slice(5, 6), slice(0, 0)):
        for column in (packed, chunked):
            np.testing.assert_array_equal(
                matrices.from_bytes(column[rows], 3, dtype), MATRIX[rows]
            )


def test_lists_survive_slicing():
    np.testing.assert_array_equal(
        matrices.to_matrix(matrices.to_vectors(MATRIX)[3:5], 3), MATRIX[3:5]
    )


@pytest.mark.parametrize(
    "vectors", [[[1.0, 2.0], [3.0, 4.0, 5.0, 6.0]], [[1.0, 2.0, 3.0], None]]
)
def test_vectors_of_other_sizes_are_refused(vectors):
    with pytest.raises(ValueError, match="must have 3 values"):
        matrices.to_matrix(pa.array(vectors), 3)


def test_unit_length_survives_extreme_values():
    scaled = matrices.normalize_rows(
        np.array([[3e200, -4e200], [3e-200, -4e-200], [0, 0]])
    )
    np.testing.assert_allclose(scaled, [[0.6, -0.8], [0.6, -0.8], [0, 0]])


def test_runs_end_where_any_column_changes():
    rows = pa.table({"a": ["x", "x", "x", "y"], "b": [1, 1, 2, 2]})
    assert [edges.tolist() for edges in matrices.find_run_bounds(rows, ["a", "b"])] == [
        [0, 2, 3],
        [2, 3, 4],
    ]
    assert [edges.tolist() for edges in matrices.find_run_bounds(rows[:0], ["a"])] == [
        [],
        [],
    ]
