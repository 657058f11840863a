"""Tests that probe cell selection uses bounded memory when there are many cells."""

import tracemalloc

import numpy as np
import pytest

from clipwise.functions.matrices import normalize_rows
from clipwise.operators.clustering import select_probe_cells


@pytest.mark.parametrize("margin", [0.0, 0.5])
def test_centroid_distances_are_computed_in_small_batches(margin):
    centroids = normalize_rows(np.random.default_rng(0).normal(size=(4096, 16)))
    select_probe_cells(centroids[:1], centroids, 1, margin)
    tracemalloc.start()
    cells = select_probe_cells(centroids[:1024], centroids, 1, margin)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        cells.to_pylist() == [[cell] for cell in range(1024)] and peak_bytes < 24 << 20
    )
