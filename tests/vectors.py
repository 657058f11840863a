"""Brute-force vector search, used as ground truth for the library's implementation."""

import numpy as np

from tests.compare import run_sql


def l2_normalize(matrix) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def load_unit_vectors(data_dir, table_name, vector_col, dim) -> dict:
    """Return a table's ``dim``-dimensional vectors, L2-normalized and keyed by its first column."""
    rows = run_sql(
        data_dir,
        f"SELECT #1, {vector_col} FROM {table_name} WHERE len({vector_col}) = {dim}",
    )
    return dict(
        zip(
            rows[0].to_pylist(), l2_normalize(np.stack(rows[1].to_numpy())), strict=True
        )
    )


def pairwise_squared_distances(queries: dict, items: dict) -> np.ndarray:
    """Return a matrix of rounded squared distances, with one row per query and one column per item."""
    left, right = (np.stack(list(vectors.values())) for vectors in (queries, items))
    return np.round(
        (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T, 9
    )


def recall(hits, queries: dict, items: dict, k: int, others_only=False) -> float:
    """Validate the distances and ranking of (query, item, rank_no, distance) hits and return their mean recall@k."""
    true_distances = pairwise_squared_distances(queries, items)
    item_index = {item: i for i, item in enumerate(items)}
    if others_only:
        np.fill_diagonal(true_distances, np.inf)
    hits_by_query = {query: [] for query in queries}
    for query, item, rank_no, distance in zip(
        *hits.toArrow().to_pydict().values(), strict=True
    ):
        hits_by_query[query].append((distance, item, rank_no))

    recalls = []
    for (query, vector), row in zip(queries.items(), true_distances, strict=True):
        distances, ids, ranks = zip(*sorted(hits_by_query[query]), strict=True)
        assert list(ranks) == list(range(1, len(set(ids)) + 1)) and len(ranks) <= k
        assert np.abs(row[[item_index[item] for item in ids]] - distances).max() < 2e-9
        n_expected = min(k, np.isfinite(row).sum())
        if vector.any():
            recalls.append(
                (
                    np.array(distances)
                    <= np.partition(row, n_expected - 1)[n_expected - 1] + 2e-9
                ).sum()
                / n_expected
            )
    return float(np.mean(recalls))
