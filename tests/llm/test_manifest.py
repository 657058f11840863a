from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from clipwise.llm import manifest as manifests
from clipwise.llm.manifest import MerkleLayout, Manifest, fold
from clipwise.session import configured, create_local_df
from tests.llm import merkle
from tests.llm.corpora import make_edge_case_documents

CONFLICTING_COLUMNS = ("id", "tree", "digest", "position", "proof", "root")


def make_documents_df(spark, rows):
    docs = create_local_df(
        spark,
        rows,
        "doc_id long, source string, lang string, n_chars long, text string",
    )
    return docs.repartition(3).selectExpr(
        "*", *(f"'clash' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def make_document_rows(n_rows, lang="en"):
    return [(i, "web", lang, i, f"text {i}") for i in range(n_rows)]


def collect_entries(proofs_df):
    return Counter(
        (*row[:4], tuple(map(tuple, row.proof))) for row in proofs_df.collect()
    )


@pytest.fixture(scope="module")
def odd_rows():
    langs = [None, "", "é", "\N{GRINNING FACE}", "\N{FULLWIDTH LATIN CAPITAL LETTER A}"]
    edge_cases = [
        (doc_id, None, langs[i % 5], None, text)
        for i, (doc_id, text) in enumerate(make_edge_case_documents())
    ]
    single_row_groups = [(i, "-", f"lang {i}", -1, "1:a") for i in range(70)]
    return [
        *edge_cases,
        *single_row_groups,
        *make_document_rows(129),
        *make_document_rows(64, "de"),
        *[(5, "copied", "fr", 0, "")] * 150,
    ]


@pytest.mark.parametrize("fanout", [2, 9])
def test_proofs_match_reference_tree(spark, odd_rows, fanout):
    with configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        proofs_df = Manifest.build(
            make_documents_df(spark, odd_rows), MerkleLayout(fanout=fanout)
        ).proofs()
    assert collect_entries(proofs_df) == Counter(
        merkle.reference_manifest_entries(odd_rows, fanout)
    )
    assert proofs_df.filter(fold(col("leaf"), col("proof")) != col("root")).isEmpty()


def test_proofs_for_selected_ids_match_full_manifest(spark, odd_rows):
    selected_ids = [5, 5, 128, None, -404]
    ids_df = make_documents_df(
        spark, [(doc_id, None, None, None, None) for doc_id in selected_ids]
    )
    manifest = Manifest.build(make_documents_df(spark, odd_rows))
    expected = Counter(
        entry
        for entry in merkle.reference_manifest_entries(odd_rows, 2)
        if entry[0] in selected_ids
    )
    assert (
        collect_entries(manifest.proofs(ids_df)) == expected and expected.total() > 150
    )
    assert manifest.proofs(ids_df.limit(0)).isEmpty()


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [
        *make_document_rows(9),
        *[(9, "web", "en", 1, "copied")] * 3,
        (None, None, None, None, None),
    ]
    Manifest.build(make_documents_df(spark, rows)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    changed = (0, "web", "en", 0, "text 0 ")
    moved = (1, "web", "de", 1, "text 1")
    added = (77, "web", "en", 0, "")
    results = manifest.verify(
        make_documents_df(spark, [changed, moved, added, *rows[3:11], rows[-1]])
    ).collect()

    assert len(results) == len(rows) + 1
    failed = {row.doc_id: row for row in results if not row.verified}
    assert Counter(row.doc_id for row in results if not row.verified) == Counter(
        [0, 1, 2, 9, 77]
    )
    assert (
        failed[0].folded_root
        == merkle.compute_root_from_proof(merkle.leaf(changed), failed[0].proof)
        != manifest.root()
    )
    assert failed[2].folded_root is failed[9].folded_root is failed[77].leaf is None


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    (row,) = make_document_rows(1)
    single_row_manifest, empty_manifest = (
        Manifest.build(make_documents_df(spark, rows)) for rows in ([row], [])
    )
    assert single_row_manifest.proofs().collect() == [(0, *[merkle.leaf(row)] * 3, [])]
    assert empty_manifest.root() is None and empty_manifest.proofs().isEmpty()
    assert [
        (result.doc_id, result.verified)
        for result in empty_manifest.verify(make_documents_df(spark, [row])).collect()
    ] == [(0, False)]


def test_large_group_spans_partitions_without_shuffling_proofs(
    spark, without_broadcasts, capsys
):
    rows = make_document_rows(9000)
    manifest = Manifest.build(make_documents_df(spark, rows))
    assert manifest.root() == merkle.tree(list(map(merkle.leaf, rows)), 2)[0]
    manifest.proofs().explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    valid_df = manifest.proofs().filter(
        fold(col("leaf"), col("proof")) == manifest.root()
    )
    partition_sizes = [
        size for _, size in valid_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 4


def test_incremental_update_matches_full_rebuild(spark, odd_rows, tmp_path):
    group_sizes = {
        "untouched": 70,
        "appended": 64,
        "cut": 65,
        "changed late": 200,
        "emptied": 2,
    }
    start_ids = {lang: 10_000 * i for i, lang in enumerate(group_sizes, 1)}
    rows = [
        (start_ids[lang] + n, "web", lang, n, "text")
        for lang, size in group_sizes.items()
        for n in range(size)
    ] + odd_rows
    duplicates = [(29_999, "web", "appended", 0, "copied")] * 3
    moved = (40_150, "web", "a new group", 0, None)
    upserts = [
        *duplicates,
        moved,
        (None, None, "en", None, "no id"),
        (-7, "web", None, 0, ""),
    ]
    removed_ids = [30_064, 50_000, 50_001, 50_001, 5, -404]
    affected_ids = {*removed_ids, *(row[0] for row in upserts)}
    expected_rows = [row for row in rows if row[0] not in affected_ids] + upserts

    Manifest.build(make_documents_df(spark, rows)).save(str(tmp_path))
    removed_df = create_local_df(spark, zip(removed_ids), "doc_id long")
    Manifest.load(spark, str(tmp_path)).updated(
        make_documents_df(spark, upserts), removed_df
    ).save(str(tmp_path))
    results_df = Manifest.load(spark, str(tmp_path)).verify(
        make_documents_df(spark, expected_rows)
    )
    assert collect_entries(results_df.filter("verified")) == Counter(
        merkle.reference_manifest_entries(expected_rows)
    ) and results_df.count() == len(expected_rows)


def test_append_skips_rehashing_full_blocks_and_deleting_all_rows_clears_root(
    spark, without_broadcasts, monkeypatch
):
    rows = make_document_rows(1000)
    original_blocks = manifests._blocks
    hashed_counts = []
    initial_manifest = Manifest.build(
        make_documents_df(spark, rows[:990]), MerkleLayout(fanout=9)
    )
    monkeypatch.setattr(
        manifests,
        "_blocks",
        lambda nodes, *args: hashed_counts.append(nodes.count())
        or original_blocks(nodes, *args),
    )
    updated_manifest = initial_manifest.updated(make_documents_df(spark, rows[990:]))
    assert hashed_counts[0] == 10 and collect_entries(
        updated_manifest.proofs()
    ) == Counter(merkle.reference_manifest_entries(rows, 9))
    assert (
        updated_manifest.updated(
            make_documents_df(spark, []), removed=make_documents_df(spark, rows)
        ).root()
        is None
    )
