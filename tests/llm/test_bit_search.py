from collections import Counter, defaultdict

import numpy as np
import pytest

from clipwise.functions.matrices import normalize_rows
from clipwise.llm import bit_search
from clipwise.llm.bit_search import BitIndex, QuantizedVectors, BinaryQuantizer
from clipwise.llm.corpus import read_table
from clipwise.llm.queries import nearest_embeddings
from clipwise.session import create_local_df
from tests.llm.corpora import collect_row_counts


def make_vectors_df(spark, rows, element_type="double"):
    vectors_df = create_local_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    )
    return vectors_df.repartition(3).selectExpr(
        "*", "'clash' AS id", "'clash' AS vector", "'clash' AS tile"
    )


def brute_force_search(queries, rows, k):
    hits = Counter()
    for query_id, query in queries:
        candidates = (
            row for row in rows if row[0] != query_id and len(row[1]) == len(query)
        )
        top_k = sorted(
            (-float(np.dot(query, vector)), vec_id) for vec_id, vector in candidates
        )[:k]
        hits.update(
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        )
    return hits


def test_estimates_are_unbiased_and_within_error_bound():
    rng = np.random.default_rng(0)
    rotation = BinaryQuantizer().rotation(48)
    vectors = 3 + rng.normal(size=(2000, 48)) * rng.lognormal(size=(2000, 1))
    queries = normalize_rows(rng.normal(size=(200, 48)))
    codes = QuantizedVectors.encode(np.arange(2000), vectors, rotation)
    ((_, estimates),) = codes.estimates(queries, rotation)
    deviations = (estimates - queries @ vectors.T) / codes.errors
    assert codes.bits.shape == (2000, 32)
    assert (
        abs(deviations.mean()) < 0.02
        and deviations.std() < 1.02
        and (deviations < -2.5).mean() < 0.01
    )


def test_error_bounds_prune_rerank_candidates_with_high_recall():
    vectors = normalize_rows(np.random.default_rng(1).normal(size=(20_000, 64)))
    rotation = BinaryQuantizer().rotation(64)
    codes = QuantizedVectors.encode(np.arange(20_000), vectors, rotation)
    is_reranked = np.zeros((100, 20_000), bool)
    for query, ids, _ in codes.reranked(
        np.arange(100), vectors[:100], rotation, 20, 2.5
    ):
        is_reranked[query, ids] = True
    top_k = np.argsort(-vectors[:100] @ vectors.T)[:, 1:21]
    assert (
        is_reranked.mean() < 0.05
        and np.take_along_axis(is_reranked, top_k, axis=1).mean() > 0.99
    )


def test_score_threshold_reduces_reranking_with_high_recall():
    vectors = normalize_rows(np.random.default_rng(5).normal(size=(65_000, 64)))
    rotation = BinaryQuantizer().rotation(64)
    codes = QuantizedVectors.encode(np.arange(4000), vectors[:4000], rotation)
    queries = vectors[-500:]
    thresholds = np.sort(queries @ vectors[4000:-500].T)[:, -20]
    is_reranked = np.zeros((2, 500, 4000), bool)
    for mask, threshold in zip(is_reranked, (-np.inf, thresholds), strict=True):
        for query, ids, _ in codes.reranked(
            np.full(500, -1), queries, rotation, 20, 2.5, threshold
        ):
            mask[query, ids] = True
    assert is_reranked[1].sum() < is_reranked[0].sum() / 3
    assert (
        is_reranked[1][queries @ vectors[:4000].T >= thresholds[:, None]].mean() > 0.99
    )


def test_later_rounds_emit_only_hits_meeting_score_threshold(spark, monkeypatch):
    emitted_hits = spark.sparkContext.accumulator(0)
    original_tile_hits = bit_search._tile_hits

    def spy_tile_hits(*args):
        hits = original_tile_hits(*args)
        emitted_hits.add(len(hits))
        return hits

    for name, value in {
        "TILE_VALUES": 800,
        "task_slots": lambda _: 2,
        "_tile_hits": spy_tile_hits,
    }.items():
        monkeypatch.setattr(bit_search, name, value)
    rows = list(
        enumerate(
            np.random.default_rng(6).integers(1, 9, (12_000, 4)).astype(float).tolist()
        )
    )
    hits_df = BitIndex.build(make_vectors_df(spark, rows)).search(
        make_vectors_df(spark, rows[:20]), k=5, confidence=6
    )
    assert collect_row_counts(hits_df) == brute_force_search(rows[:20], rows, 5)
    n_unpruned_hits = 20 * 5 * len(rows) // 256
    assert 20 * 5 <= emitted_hits.value < n_unpruned_hits / 2


def test_search_handles_ties_duplicates_and_invalid_rows_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(bit_search, "TILE_VALUES", 500)
    matrix = np.random.default_rng(2).integers(1, 5, (300, 6)) * [1.0, -1, 1, 1, -1, 1]
    matrix[::3] = matrix[0]
    valid_rows = [
        *enumerate(matrix.tolist(), -20),
        (5, matrix[25].tolist()),
        (900, [2.0**90, 1.0]),
        (901, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            *valid_rows,
            (902, [1.0]),
            *enumerate(invalid_vectors, 1000),
            (None, [1.0, 1.0]),
        ],
    )
    assert collect_row_counts(
        BitIndex.build(vectors_df).search(vectors_df, k=7, confidence=6)
    ) == brute_force_search(valid_rows, valid_rows, 7)


def test_identical_vectors_break_ties_by_id_and_exclude_self(spark):
    vectors_df = make_vectors_df(
        spark, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(900)], "float"
    )
    hits_df = (
        BitIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id IN (1, 800)"), k=3)
        .orderBy("query_id", "rank")
    )
    assert [hit.vec_id for hit in hits_df.collect()] == [0, 2, 3, 0, 1, 2]


def test_search_returns_k_hits_at_zero_confidence(spark):
    vectors_df = make_vectors_df(
        spark, enumerate(np.random.default_rng(4).normal(size=(200, 30)).tolist())
    )
    assert (
        BitIndex.build(vectors_df, BinaryQuantizer(min_bits=8))
        .search(vectors_df, k=5, confidence=0)
        .count()
        == 200 * 5
    )


def test_appends_batches_to_saved_index(spark, tmp_path):
    rows = list(
        enumerate(
            np.random.default_rng(3).integers(1, 99, (80, 9)).astype(float).tolist()
        )
    )
    for batch, element_type in ((rows[:50], "float"), (rows[50:], "double")):
        BitIndex.build(make_vectors_df(spark, batch, element_type)).add_to(
            str(tmp_path)
        )
    assert collect_row_counts(
        BitIndex.load(spark, str(tmp_path)).search(make_vectors_df(spark, rows), 100)
    ) == brute_force_search(rows, rows, 100)
    with pytest.raises(ValueError, match="another coding"):
        BitIndex.build(make_vectors_df(spark, rows), BinaryQuantizer(seed=1)).add_to(
            str(tmp_path)
        )


def test_recall_on_sample_embeddings(spark, large_dir):
    ids, vectors = map(
        np.array,
        zip(
            *read_table(spark, large_dir, "embeddings").drop("label").collect(),
            strict=True,
        ),
    )
    hits_by_query = defaultdict(dict)
    for hit in nearest_embeddings(spark, large_dir).orderBy("rank").collect():
        hits_by_query[hit.query_id][hit.vec_id] = hit.score
    assert sorted(hits_by_query) == sorted(ids[ids % 20 == 0])
    n_correct = 0
    for query_id, hits in hits_by_query.items():
        scores = dict(
            zip(
                ids,
                np.where(
                    ids == query_id, -np.inf, vectors @ vectors[ids == query_id][0]
                ),
                strict=True,
            )
        )
        assert list(hits.values()) == pytest.approx(
            sorted(map(scores.get, hits), reverse=True), abs=1e-14
        )
        n_correct += len(hits.keys() & sorted(scores, key=scores.get)[-20:])
    assert n_correct >= 0.99 * 20 * len(hits_by_query)


def test_update_applies_upserts_and_deletes_to_saved_index(spark, tmp_path):
    rng = np.random.default_rng(7)
    index_dir = str(tmp_path)
    rows = [
        *enumerate(rng.integers(1, 99, (900, 9)).astype(float).tolist()),
        (900, [1.0, 2.0]),
        (5, [3.0] * 9),
    ]
    valid_upserts = [(5, [99.0] * 9), (1000, [98.0] * 9)]
    removed_ids = [*range(100, 900, 2), 900, 900, None, -404]
    BitIndex.build(make_vectors_df(spark, rows, "float")).add_to(index_dir)
    upserts_df = make_vectors_df(spark, [*valid_upserts, (6, None)])
    removed_df = create_local_df(spark, zip(removed_ids), "vec_id long")
    BitIndex.load(spark, index_dir).updated(upserts_df, removed_df).save(index_dir)

    index = BitIndex.load(spark, index_dir)
    expected_rows = [
        row for row in rows if row[0] not in {5, 6, *removed_ids}
    ] + valid_upserts
    assert collect_row_counts(index.blocks.selectExpr("explode_outer(ids)")) == Counter(
        (vec_id,) for vec_id, _ in expected_rows
    )
    assert collect_row_counts(
        index.search(make_vectors_df(spark, rows[-40:]), 10, confidence=6)
    ) == brute_force_search(rows[-40:], expected_rows, 10)


def test_recall_is_fraction_of_brute_force_hits_found(spark):
    rows = list(
        enumerate(
            np.random.default_rng(8).integers(-99, 99, (700, 8)).astype(float).tolist()
        )
    )
    index = BitIndex.build(make_vectors_df(spark, rows), BinaryQuantizer(min_bits=8))
    queries_df = make_vectors_df(spark, rows[:30])
    expected_recall = (
        collect_row_counts(index.search(queries_df, 1, confidence=0))
        & brute_force_search(rows[:30], rows, 1)
    ).total() / 30
    assert (
        index.recall(queries_df, 1, confidence=0) == pytest.approx(expected_recall)
        and expected_recall < 1
    )
    assert index.recall(queries_df.limit(0)) == 1
