"""Token counts per document section or field, computed by tokenizing each document as a whole.

Tokenizing sections separately would change the tokens at each boundary, so counts wouldn't sum to the document total.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    split,
    struct,
    transform,
    when,
)

from clipwise.llm.texts import (
    TextBuffer,
    as_text,
    iter_text_groups,
    sizes_to_offsets,
    owners,
    concat_ranges,
)
from clipwise.llm.tokens import BytePairEncoder, resolve_vocabulary_path

AllocationRule = Literal["first", "last", "most"]

COUNTS_SCHEMA = "doc_id long, section int, name string, start long, stop long, n_tokens long, n_crossing long, doc_tokens long"

_SECTIONS_SCHEMA = "array<struct<name: string, n_chars: long>>"
_UNBOUNDED_LENGTH = 1 << 31
_UTF8_START_BYTES = bytes(value for value in range(0x100) if value >> 6 != 0b10)


def line_sections(text: Column) -> Column:
    """Build one section per line, including its line break. The first is named ``title`` and the rest ``body``."""

    def to_section(line: Column, index: Column) -> Column:
        return struct(when(index == 0, "title").otherwise("body"), length(line) + 1)

    return transform(split(coalesce(text, lit("")), "\n"), to_section)


def fields(
    values: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the non-null ``values`` joined by ``separator``, and one section per value including its separator."""
    sizes = {
        name: coalesce(length(value) + len(separator), lit(0))
        for name, value in values.items()
    }
    sections = (
        struct(lit(name).alias("name"), size.alias("n_chars"))
        for name, size in sizes.items()
    )
    return concat_ws(separator, *values.values()), array(*sections)


def count_by_section(
    docs: DataFrame,
    text: Column,
    sections: Column,
    rule: AllocationRule = "most",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per document section with its token count. A document's counts sum to ``doc_tokens``.

    ``sections`` is an array of (name, character count) pairs describing consecutive spans from the start of ``text``.
    Sections are truncated at the end of the text, and any remaining text becomes an extra unnamed section. If the array
    is null or empty, the whole text is one unnamed section. Null text is treated as empty, and null or negative sizes
    as 0. Duplicate rows and rows with a null ``doc_id`` are counted normally, extra columns are ignored, and empty
    input returns no rows.

    Token spans are joined to section spans by character offset within each task, so no shuffle is required.
    ``rule`` allocates a token that overlaps several sections to the ``first``, the ``last``, or the one containing
    ``most`` of its characters (the first on ties). The token is also counted in that section's ``n_crossing``.
    """
    if rule not in get_args(AllocationRule):
        raise ValueError(f"rule must be one of {get_args(AllocationRule)}")
    get_encoder = BytePairEncoder.for_tasks(
        docs.sparkSession, resolve_vocabulary_path(tokenizer_path, "byte_bpe_50k.json")
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_groups(batches):
            yield _count_batch_tokens(batch, texts, get_encoder(), rule)

    remainder = array(struct(lit(None), lit(_UNBOUNDED_LENGTH))).cast(_SECTIONS_SCHEMA)
    all_sections = coalesce(
        concat(sections.cast(_SECTIONS_SCHEMA), remainder), remainder
    )
    input_df = docs.select(
        col("doc_id").cast("long"), as_text(text), all_sections.alias("sections")
    )
    return input_df.mapInArrow(count_tokens, COUNTS_SCHEMA)


def _count_batch_tokens(
    batch: pa.RecordBatch,
    texts: TextBuffer,
    encoder: BytePairEncoder,
    rule: AllocationRule,
) -> pa.RecordBatch:
    """Count tokens per section, using batch-wide character offsets so a single range join covers all texts."""
    ids, id_offsets = encoder.encode(texts)
    chars_before = sizes_to_offsets(texts.is_in(_UTF8_START_BYTES))
    token_byte_offsets = sizes_to_offsets(encoder.token_bytes[ids])
    text_offsets = chars_before[texts.offsets]
    # A token may contain only part of a multi-byte character, in which case its span includes the whole character.
    token_starts = chars_before[token_byte_offsets[:-1] + 1] - 1
    token_stops = chars_before[token_byte_offsets[1:]]

    names, sizes = batch["sections"].flatten().flatten()
    list_offsets = sizes_to_offsets(batch["sections"].value_lengths().to_numpy())
    doc_idx = owners(list_offsets)
    section_offsets = sizes_to_offsets(
        sizes.fill_null(0).to_numpy().clip(0, _UNBOUNDED_LENGTH)
    )
    section_number = np.arange(len(doc_idx)) - list_offsets[doc_idx]
    n_chars = np.diff(text_offsets)[doc_idx]
    start, stop = (
        np.minimum(bounds - section_offsets[list_offsets[doc_idx]], n_chars)
        for bounds in (section_offsets[:-1], section_offsets[1:])
    )

    section_idx, crossing = _allocate_tokens(
        token_starts,
        token_stops,
        start + text_offsets[doc_idx],
        stop + text_offsets[doc_idx],
        rule,
    )
    counts = {
        "doc_id": batch["doc_id"].take(doc_idx),
        "section": section_number.astype(np.int32),
        "name": names,
        "start": start,
        "stop": stop,
        "n_tokens": np.bincount(section_idx, minlength=len(doc_idx)),
        "n_crossing": np.bincount(section_idx[crossing], minlength=len(doc_idx)),
        "doc_tokens": np.diff(id_offsets)[doc_idx],
    }
    is_explicit = section_number < np.diff(list_offsets)[doc_idx] - 1
    return pa.record_batch(counts).filter(
        is_explicit | (start < stop) | (section_number == 0)
    )


def _allocate_tokens(
    token_starts: np.ndarray,
    token_stops: np.ndarray,
    section_starts: np.ndarray,
    section_stops: np.ndarray,
    rule: AllocationRule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index and the indices of boundary-crossing tokens. Both span sets must be sorted."""
    first = np.searchsorted(section_stops, token_starts, "right")
    last = np.searchsorted(section_stops, token_stops, "left")
    crossing = np.flatnonzero(first < last)
    if rule == "most":
        n_overlaps = (last - first + 1)[crossing]
        token_idx = np.repeat(crossing, n_overlaps)
        section_idx = concat_ranges(first[crossing], n_overlaps)
        overlap = np.minimum(
            token_stops[token_idx], section_stops[section_idx]
        ) - np.maximum(token_starts[token_idx], section_starts[section_idx])
        first[crossing] = section_idx[np.lexsort((section_idx, -overlap, token_idx))][
            sizes_to_offsets(n_overlaps)[:-1]
        ]
    return last if rule == "last" else first, crossing
