"""Tests that probe cells are selected for one slice of an Arrow batch at a time."""

import tracemalloc

import numpy as np

from clipwise.functions.matrices import to_vectors
from clipwise.operators import clustering


def test_probe_cell_selection_does_not_copy_full_batch(monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(40_000, 128))
    vectors = to_vectors(matrix)
    monkeypatch.setattr(
        clustering.F,
        "arrow_udf",
        lambda return_type: lambda func: lambda column: func(vectors),
    )
    tracemalloc.start()
    cells = clustering.probe_cells_column(np.eye(8, 128), 1)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        np.array_equal(cells.flatten(), matrix[:, :8].argmax(axis=1))
        and peak_bytes < matrix.nbytes / 2
    )
