"""Tests for byte-pair encoding, token counts and sequence packing."""

from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import array, col, lit, struct, when
from tokenizers import Tokenizer

from clipwise.llm import packing, token_counts, tokens
from clipwise.llm.texts import TextBuffer
from clipwise.session import create_local_df
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    prose,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,'é٣日🙂",
    "  ",
    "a",
    "Word",
    "'s",
    "'ll",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        tokens.resolve_vocabulary_path(None, "byte_bpe_50k.json")
    )


@pytest.fixture(scope="module")
def encoder():
    return tokens.BytePairEncoder(
        Path(tokens.resolve_vocabulary_path(None, "byte_bpe_50k.json")).read_bytes()
    )


def encoded(encoder, texts):
    ids, offsets = encoder.encode(TextBuffer.of(pa.array(texts, pa.string())))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_chunked_encoding_matches_reference_tokenizer(library, encoder, texts):
    assert encoded(encoder, texts) == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_chunk_cache_eviction_does_not_change_token_ids(library, encoder, monkeypatch):
    monkeypatch.setattr(encoder, "max_known_chunks", 10)
    assert all(
        encoded(encoder, [prose(seed)]) == [library.encode(prose(seed)).ids]
        for seed in range(40)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.BytePairEncoder(
            Path(tokens.resolve_vocabulary_path(None, "word_bpe_49k.json")).read_bytes()
        )


def reference_token_counts(tokenizer, text, sizes, rule):
    """Return each section's start, stop, token count and boundary-crossing token count, using the tokenizer's character offsets."""
    boundaries = [min(boundary, len(text)) for boundary in accumulate(sizes, initial=0)]
    section_by_char = [i for i, size in enumerate(sizes) for _ in range(size)]
    counts = [
        [start, stop, 0, 0]
        for start, stop in zip(boundaries, boundaries[1:], strict=False)
    ]
    for start, stop in tokenizer.encode(text).offsets:
        overlaps = Counter(section_by_char[start:stop])
        section = {
            "first": min(overlaps),
            "last": max(overlaps),
            "most": overlaps.most_common(1)[0][0],
        }[rule]
        counts[section][2] += 1
        counts[section][3] += len(overlaps) > 1
    return counts


def test_line_token_counts_match_whole_document_tokenization(spark, library):
    docs = documents(spark, make_edge_case_documents(), ("sections", "n_tokens"))
    expected = Counter()
    for doc_id, text in make_edge_case_documents():
        counts = reference_token_counts(
            library,
            text or "",
            [len(line) + 1 for line in (text or "").split("\n")],
            "most",
        )
        total = len(library.encode(text or ""))
        expected.update(
            (doc_id, n, "body" if n else "title", *count, total)
            for n, count in enumerate(counts)
        )
    assert (
        collect_row_counts(
            token_counts.count_by_section(
                docs, col("text"), token_counts.line_sections(col("text"))
            )
        )
        == expected
    )


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_boundary_crossing_tokens_are_assigned_by_rule(spark, library, rule):
    text = "An international 日本語🙂 understanding, nevertheless"
    sizes = [4, 0, 2, 9, 3, 1, 2, 7, 7]
    sections = array(*(struct(lit("part"), lit(size)) for size in sizes))
    actual = token_counts.count_by_section(
        documents(spark, [(1, text)]), col("text"), sections, rule
    ).collect()
    assert [list(row[3:7]) for row in actual] == reference_token_counts(
        library, text, [*sizes, 99], rule
    )
    assert [row.name for row in actual] == ["part"] * len(sizes) + [None]


def test_handles_null_fields_and_missing_sections(spark):
    rows = [(1, "Hello", "big world"), (2, None, "world"), (3, None, None)]
    df = create_local_df(spark, rows, "doc_id long, a string, b string")
    text, sections = token_counts.fields({"head": col("a"), "tail": col("b")}, " ")
    counts_df = token_counts.count_by_section(df, text, sections).orderBy(
        "doc_id", "section"
    )
    assert [row.n_tokens for row in counts_df.collect()] == [1, 2, 0, 1, 0, 0]
    unsectioned_df = token_counts.count_by_section(df, text, lit(None)).select(
        "doc_id", "name", "n_tokens"
    )
    assert collect_row_counts(unsectioned_df) == Counter(
        [(1, None, 3), (2, None, 1), (3, None, 0)]
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.booleans())
def test_each_placement_minimises_sum_of_squares(lengths, prefer_open_sequences):
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 12)

    gaps = [12] * len(lengths)
    placements = packing.pack_by_sum_of_squares(
        np.array(lengths), 12, prefer_open_sequences
    )
    for length, sequence, offset in zip(lengths, *placements, strict=True):
        max_gap = (
            11
            if prefer_open_sequences and any(length <= gap < 12 for gap in gaps)
            else 12
        )
        candidates = [
            [*gaps[:n], gap - length, *gaps[n + 1 :]]
            for n, gap in enumerate(gaps)
            if length <= gap <= max_gap
        ]
        assert offset == 12 - gaps[sequence]
        gaps[sequence] -= length
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


def test_packing_preserves_all_token_ids_and_nearly_fills_sequences(spark, library):
    rows = [
        *make_edge_case_documents(),
        *((100 + seed, prose(seed, seed % 90)) for seed in range(600)),
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*library.encode(text or "").ids, 2], "<u4")
        pieces = np.split(ids, range(len(ids) % 128 or 128, len(ids), 128))
        starts = accumulate(map(len, pieces), initial=0)
        expected.update(
            (doc_id, n, next(starts), len(piece), piece.tobytes())
            for n, piece in enumerate(pieces)
        )

    pieces = packing.split_into_pieces(documents(spark, rows, ("ids", "length")), 128)
    packed_df = packing.pack_pieces(
        pieces.withColumn("offset", lit("clash")), 128, shard_pieces=300
    )
    packed_rows = packed_df.collect()
    sequence_bytes = defaultdict(bytes)
    assert Counter(row[:5] for row in packed_rows) == expected
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert 4 * row.offset == len(sequence_bytes[row.sequence_id])
        sequence_bytes[row.sequence_id] += row.ids
    assert max(map(len, sequence_bytes.values())) == 4 * 128
    assert sum(row.length for row in packed_rows) > 0.985 * 128 * len(sequence_bytes)
    assert (
        dict(packing.build_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequence_bytes
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    is_duplicate = col("id") % 3 == 0
    doc_id = when(~is_duplicate, col("id"))
    length = when(is_duplicate, 6).otherwise(2)
    pieces = spark.range(6000).select(
        doc_id.alias("doc_id"), lit(0).alias("piece"), length.alias("length")
    )
    sequence_ids = [
        row.sequence_id
        for row in packing.pack_pieces(pieces, 10, shard_pieces=500).collect()
    ]
    assert (
        len(sequence_ids) == 6000
        and max(Counter(sequence_id >> 32 for sequence_id in sequence_ids).values())
        < 600
    )
    assert len(set(sequence_ids)) < 1.05 * 2000


def test_document_at_exact_capacity_is_not_split(spark):
    pieces = packing.split_into_pieces(documents(spark, [(1, "!")]), capacity=2)
    assert pieces.collect() == [(1, 0, 0, 2, np.array([0, 2], "<u4").tobytes())]


@pytest.mark.parametrize("length", [None, 11])
def test_null_or_oversized_piece_length_raises(spark, length):
    with pytest.raises(PythonException, match="from 1 to 10"):
        packing.pack_pieces(
            create_local_df(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            10,
        ).collect()
