"""Tests that writing vectors for a search keeps only one page in memory at a time."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from clipwise.functions.matrices import to_vectors, normalize_rows
from clipwise.operators.block_scan import StoredCells
from clipwise.sources import task_files


def test_stored_cells_write_uses_bounded_memory(tmp_path, monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30_000, 128))
    ids = rng.permutation(30_000)
    batch = pa.record_batch(
        {"item_id": ids, "vector": to_vectors(matrix[ids]), "cell_no": 0 * ids}
    )

    def fake_map_in_arrow(func, schema):
        rows = [
            tuple(row.values())
            for output_batch in func(iter([batch]))
            for row in output_batch.to_pylist()
        ]
        return SimpleNamespace(collect=lambda: rows)

    monkeypatch.setattr(
        task_files.TaskContext, "get", lambda: SimpleNamespace(taskAttemptId=lambda: 0)
    )
    fake_items_df = SimpleNamespace(
        mapInArrow=fake_map_in_arrow, dtypes=[("item_id", "bigint")]
    )
    tracemalloc.start()
    stored_cells = StoredCells.write(
        fake_items_df,
        [len(matrix)],
        128,
        task_files.TaskScratchDir(tmp_path.as_uri()),
        None,
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < matrix.nbytes / 4

    _, id_pages, vector_pages = zip(
        *stored_cells._read([(0, np.arange(1))]), strict=True
    )
    assert all((np.diff(page) > 0).all() for page in id_pages)
    assert np.array_equal(
        np.vstack(vector_pages)[np.concatenate(id_pages).argsort()],
        normalize_rows(matrix),
    )
