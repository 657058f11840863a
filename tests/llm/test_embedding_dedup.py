from collections import Counter

import numpy as np
import pytest

from clipwise.functions.matrices import normalize_rows
from clipwise.llm import cover_tree, embedding_dedup
from clipwise.session import create_local_df
from tests.llm.corpora import collect_row_counts, reference_component_ids


def make_clustered_vectors(seed, dim, n_rows=300):
    """Generate outliers and clusters of varying spread, so many pairs fall on each side of the similarity threshold."""
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(6, dim))
    spreads = np.array([0, 0.01, 0.1, 0.3, 0.4, 9])
    cluster_ids = rng.integers(6, size=n_rows)
    return centers[cluster_ids] + spreads[cluster_ids, None] * rng.normal(
        size=(n_rows, dim)
    )


def tree_of(vectors):
    order, depths, radii = cover_tree.build(normalize_rows(vectors))
    return cover_tree.CoverTree(vectors[order], depths, radii)


def test_cover_tree_satisfies_nesting_and_covering_invariants():
    tree = tree_of(make_clustered_vectors(0, 3, 700))
    for level, radius in enumerate(cover_tree.RADII):
        assert set(tree.edges[level]) <= set(tree.edges[level + 1])
        centers = np.repeat(
            tree.points[tree.edges[level][:-1]], np.diff(tree.edges[level]), axis=0
        )
        assert (
            np.linalg.norm(tree.points - centers, axis=1).max()
            == tree.radii[level].max()
            <= radius + 1e-9
        )


@pytest.mark.parametrize("min_cosine", [-0.5, 0.9, 0.999])
@pytest.mark.parametrize("dim", [2, 5, 64])
def test_traversal_link_counts_and_components_match_brute_force(dim, min_cosine):
    left, right = map(tree_of, np.split(make_clustered_vectors(dim, dim), [170]))
    is_linked = np.zeros((300, 300), bool)
    is_linked[:170, 170:] = left.points @ right.points.T >= min_cosine
    is_linked |= is_linked.T
    n_links, component_ids = cover_tree.link_trees(left, right, min_cosine)
    assert n_links.tolist() == is_linked.sum(axis=1).tolist()
    assert component_ids.tolist() == reference_component_ids(
        range(300), lambda a, b: is_linked[a, b]
    )


def test_dense_cluster_resolves_to_single_node_pair():
    tree = tree_of(1 + 0.02 * np.random.default_rng(0).normal(size=(500, 32)))
    assert [
        len(rows) for _, rows, _ in cover_tree.iter_linked_node_pairs(tree, tree, 0.9)
    ] == [1]


def test_upper_levels_prune_distant_blocks_and_fully_link_dense_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = np.eye(6)[rng.integers(6, size=900)] + 0.01 * rng.normal(size=(900, 6))
    members = create_local_df(
        spark, enumerate(vectors.tolist()), "row long, vector array<double>"
    )
    nodes, members = embedding_dedup.build_upper_levels(members, block_rows=80)
    sizes = [size for _, size in members.groupBy("node").count().collect()]
    assert sum(sizes) == 900 and max(sizes) <= 80
    assert [
        (pair.a == pair.b, pair.whole)
        for pair in embedding_dedup.find_candidate_node_pairs(nodes, 0.9).collect()
    ] == [(1, 1)] * 6


def test_tight_clusters_prune_most_block_pairs_without_losing_links(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_routed_by_nodes = embedding_dedup.routed_by_nodes
    counts = []
    centers = normalize_rows(rng.normal(size=(1000, 64)))
    # Place some clusters about the threshold distance from another, so only some of their members are linked.
    centers[:30] = normalize_rows(centers[30:60] + 0.06 * rng.normal(size=(30, 64)))
    vectors = normalize_rows(
        np.tile(centers, (12, 1)) + 0.01 * rng.normal(size=(12_000, 64))
    )

    def spy_routed_by_nodes(pairs, block_ids, *args):
        block_pairs = original_routed_by_nodes(pairs, block_ids, *args)
        counts.extend([block_ids.count(), block_pairs.count()])
        return block_pairs

    monkeypatch.setattr(embedding_dedup, "routed_by_nodes", spy_routed_by_nodes)
    vectors_df = create_local_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )
    actual = sorted(
        embedding_dedup.find_near_duplicates(vectors_df, block_rows=500).collect()
    )
    expected = np.concatenate(
        [(chunk @ vectors.T >= 0.9).sum(axis=1) - 1 for chunk in np.split(vectors, 24)]
    )
    assert [row.n_links for row in actual] == expected.tolist() and len(
        set(expected)
    ) > 3
    n_blocks, n_block_pairs = counts
    assert n_block_pairs < 0.1 * n_blocks * (n_blocks + 1) / 2


@pytest.mark.parametrize(("kind", "block_rows"), [("float", 4096), ("double", 40)])
def test_near_duplicates_match_brute_force(spark, kind, block_rows):
    valid_vectors = [
        *make_clustered_vectors(1, 6).astype(np.float32).tolist(),
        [3.0, 1.0, 0.0],
        [3.0, 0.0, 1.0],
        [1e30, 0.0],
        [1e-30, 0.0],
    ]
    ids = [*range(1000, 1000 - len(valid_vectors), -1), 1000, None]
    valid_vectors += [valid_vectors[0], valid_vectors[1]]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [float("-inf"), 0.0],
    ] * 2

    def is_linked(a, b):
        x = np.array(valid_vectors[a])
        y = np.array(valid_vectors[b])
        return a != b and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.9

    links = np.array(
        [[is_linked(a, b) for b in range(len(ids))] for a in range(len(ids))]
    )
    groups = reference_component_ids(ids, lambda a, b: links[a, b])
    expected = [
        (vec_id, n, group, vec_id == group)
        for vec_id, n, group in zip(ids, links.sum(axis=1), groups, strict=True)
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))]

    rows = [*zip(ids, valid_vectors, strict=True), *enumerate(invalid_vectors)]
    vectors = create_local_df(
        spark, rows, f"vec_id long, embedding array<{kind}>"
    ).selectExpr("*", "1 AS row", "2 AS node")
    assert collect_row_counts(
        embedding_dedup.find_near_duplicates(vectors, block_rows=block_rows)
    ) == Counter(expected)
