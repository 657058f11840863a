"""Executor-side helpers for processing batches of vectors and converting them between Arrow and NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distances are quantized to 1e-9 so that the order of floating-point operations does not affect tie-breaking.
DISTANCE_SCALE = 1e9


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with one row each. Raise ``ValueError`` if any is null or not of length ``dim``."""
    if vectors.null_count or (pc.list_value_length(vectors).to_numpy() != dim).any():
        raise ValueError(f"every vector must have {dim} values")
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), dim)
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, matrix.ravel()
    )


def to_bytes(matrix: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array holding the raw bytes of each row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * (
        matrix.shape[1] * matrix.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(matrix),
        [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())],
    )


def from_bytes(
    binary_rows: pa.Array | pa.ChunkedArray, dim: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert the output of ``to_bytes`` back to a matrix. Data is copied only to concatenate multiple chunks."""
    parts = []
    for chunk in filter(len, getattr(binary_rows, "chunks", [binary_rows])):
        _, offsets, data = chunk.buffers()
        start = np.frombuffer(
            offsets,
            np.int32 if chunk.type == pa.binary() else np.int64,
            chunk.offset + 1,
        )[-1]
        parts.append(
            np.frombuffer(data, dtype, len(chunk) * dim, start).reshape(-1, dim)
        )
    return (
        parts[0]
        if len(parts) == 1
        else np.concatenate([np.empty((0, dim), dtype), *parts])
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged. Rows are pre-scaled to avoid overflow and underflow."""
    max_abs = np.maximum(matrix.max(axis=1), -matrix.min(axis=1))
    scaled = matrix / np.where(max_abs > 0, max_abs, 1.0)[:, None]
    scaled /= np.sqrt(np.maximum(squared_norms(scaled), 1.0))[:, None]
    return scaled


def quantized_squared_distances(
    left: np.ndarray, right: np.ndarray, right_squared_norms: np.ndarray
) -> np.ndarray:
    """Return pairwise squared Euclidean distances between rows, multiplied by ``DISTANCE_SCALE`` and rounded."""
    distances = (left * (-2 * DISTANCE_SCALE)) @ right.T
    distances += (squared_norms(left) * DISTANCE_SCALE)[:, None]
    distances += right_squared_norms * DISTANCE_SCALE
    return np.rint(distances, out=distances)


def row_batches(
    n_rows: int, values_per_row: int, max_values: int = 1 << 21
) -> list[slice]:
    """Return row slices sized to keep an intermediate matrix within ``max_values`` elements."""
    batch_size = max(max_values // max(values_per_row, 1), 1)
    return [slice(start, start + batch_size) for start in range(0, n_rows, batch_size)]


def find_run_bounds(
    sorted_table: pa.Table, columns: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of rows with equal ``columns``, which must be non-null."""
    is_boundary = np.zeros(len(sorted_table) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        values = sorted_table[column]
        is_boundary[1:-1] |= pc.not_equal(values[1:], values[:-1]).to_numpy()
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]
