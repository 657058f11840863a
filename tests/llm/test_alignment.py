import os
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clipwise.llm import alignment
from clipwise.llm.alignment import Alignment
from clipwise.llm.corpus import read_table
from clipwise.llm.queries import token_alignments
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    prose,
)
from tests.llm.merkle import hash_parts

ROWS = [
    *make_edge_case_documents(),
    (100, "a \N{LOWER ONE EIGHTH BLOCK}block"),
    (101, "a;\r\nb.\r\n"),
    (102, "yx" + "ab" * 9000),
]


@pytest.fixture(scope="module")
def groups_of():
    """Return a reference aligner that splits a text into (A ids, B ids) groups using the two tokenizer libraries."""
    tokenizer_a = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )

    def decode_piece(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(decode_piece, b_ids)) != f" {text}".encode():
            return []
        a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        a_ends = {
            end: n
            for n, end in enumerate(
                accumulate((len(tokenizer_a.id_to_token(n)) for n in a_ids), initial=0)
            )
        }
        b_ends = {
            end: n
            for n, end in enumerate(
                accumulate((len(decode_piece(n)) for n in b_ids), initial=0)
            )
        }
        spans = pairwise(sorted(a_ends.keys() & b_ends.keys()))
        return [
            (a_ids[a_ends[start] : a_ends[stop]], b_ids[b_ends[start] : b_ends[stop]])
            for start, stop in spans
        ]

    return align


def build_links(groups):
    links = Counter()
    for a_ids, b_ids in groups:
        links.update(
            {
                (a, b): m * n
                for a, m in Counter(a_ids).items()
                for b, n in Counter(b_ids).items()
            }
        )
    return links


def reference_results(rows, groups_of, counted_rows=None):
    """Return the expected token id pair counts and per-document result rows."""
    counts = Counter(
        pair
        for _, text in counted_rows or rows
        for pair in build_links(groups_of(text))
    )
    max_counts = {
        a: n for (a, _), n in sorted(counts.items(), key=lambda item: item[1])
    }
    results = Counter()
    for doc_id, text in rows:
        groups = groups_of(text)
        links, token_counts = build_links(groups), (
            sum(len(group[side]) for group in groups) for side in (0, 1)
        )
        n_best = sum(
            n for pair, n in links.items() if counts[pair] == max_counts.get(pair[0])
        )
        total = sum(n * counts[pair] for pair, n in links.items())
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        results[
            doc_id, *token_counts, len(groups), links.total(), n_best, total, serialized
        ] += 1
    return (
        Counter((a, b, n, n == max_counts[a]) for (a, b), n in counts.items()),
        results,
    )


@pytest.fixture(scope="module")
def aligned(spark):
    return Alignment.of(documents(spark, ROWS, ("a", "b", "groups", "row")))


@pytest.mark.parametrize("max_broadcast_pairs", [0, 100, 10**6])
def test_results_match_reference(aligned, groups_of, monkeypatch, max_broadcast_pairs):
    if max_broadcast_pairs == 100:
        monkeypatch.setattr(alignment, "_ALIGNED_BYTES", 300)
        monkeypatch.setattr(alignment, "_PARTIAL_COUNTS", 200)
    expected_counts, expected_results = reference_results(ROWS, groups_of)
    counts_df = aligned.link_counts()
    assert collect_row_counts(counts_df) == expected_counts
    assert (
        collect_row_counts(
            aligned.documents(counts_df, max_broadcast_pairs=max_broadcast_pairs)
        )
        == expected_results
    )


def test_scores_new_documents_with_existing_link_counts(spark, aligned, groups_of):
    new_rows = [(1, prose(1234)), (2, "Words that the first corpus lacks")]
    scored_df = Alignment.of(documents(spark, new_rows)).documents(
        aligned.link_counts()
    )
    assert (
        collect_row_counts(scored_df) == reference_results(new_rows, groups_of, ROWS)[1]
    )


def test_texts_that_do_not_round_trip_have_no_tokens(spark):
    # The last text is deliberately invalid UTF-8.
    docs = spark.sql(
        "SELECT 1 AS doc_id, explode(array(NULL, '', '▁', string(X'61FF'))) AS text"
    )
    empty_alignment = Alignment.of(docs)
    assert collect_row_counts(
        empty_alignment.documents(empty_alignment.link_counts())
    ) == {(1, 0, 0, 0, 0, 0, 0, ""): 4}


def test_counts_billion_link_group_without_materializing_links(spark, groups_of):
    rows = [
        (1, "x" * 400_001),
        (2, "ha" * 100_000),
        (3, "=" + "ab" * 100_000),
        (4, "er" * 100_000),
    ]
    _, expected = reference_results(rows, groups_of)
    assert max(n_links for _, _, _, _, n_links, *_ in expected) > 10**9
    large_alignment = Alignment.of(documents(spark, rows))
    assert (
        collect_row_counts(large_alignment.documents(large_alignment.link_counts()))
        == expected
    )


def test_sample_corpus_results_and_digests_match_reference(spark, data_root, groups_of):
    data_dir = f"{data_root}/sf0.001"
    _, expected = reference_results(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect(),
        groups_of,
    )
    assert collect_row_counts(token_alignments(spark, data_dir)) == Counter(
        (*row, text and hash_parts(text)) for *row, text in expected
    )


def test_merge_link_counts_applies_inserts_and_deletes_incrementally(spark, groups_of):
    initial_rows = [(1, prose(1)), (2, prose(2)), (3, "Only here"), (4, None)]
    new_rows = [(5, prose(5)), (5, prose(5))]
    *added_counts, removed_counts = (
        Alignment.of(documents(spark, rows)).link_counts()
        for rows in (initial_rows, new_rows, initial_rows[1:])
    )
    assert (
        collect_row_counts(alignment.merge_link_counts(added_counts, [removed_counts]))
        == reference_results([initial_rows[0], *new_rows], groups_of)[0]
    )
    assert alignment.merge_link_counts([removed_counts], [removed_counts]).isEmpty()
