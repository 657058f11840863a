"""Tests that trimming a block's search hits to the top k uses bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from clipwise.functions.matrices import normalize_rows
from clipwise.operators import block_scan


def test_top_k_trim_allocates_under_four_values_per_hit():
    rng, k = np.random.default_rng(0), 20
    queries, items = (
        normalize_rows(rng.normal(size=(count, 4))) for count in (20_000, 2 * k)
    )
    accumulator = block_scan._TopKAccumulator(queries, k)
    trim, accumulator.trim = accumulator.trim, lambda: None
    for page in np.split(np.arange(len(items)), 2):
        accumulator.meet(np.arange(len(queries)), pa.array(page), items[page])
    tracemalloc.start()
    trim()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 4 * 8 * len(queries) * len(items)

    hits = pa.Table.from_batches(accumulator.hits(pa.array(range(len(queries)))))
    expected = np.round(2 - 2 * queries @ items.T, 9).argsort(kind="stable")[:, :k]
    assert np.array_equal(hits["item_id"], expected.ravel())
    assert np.array_equal(hits["rank_no"], np.tile(np.arange(1, k + 1), len(queries)))
