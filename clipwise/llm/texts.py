"""Vectorised word splitting and hashing over a contiguous UTF-8 buffer of texts, avoiding Python loops in tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from clipwise.session import configured
from clipwise.sources.scratch import materialize

# Texts are processed in groups of roughly this size to limit task memory. A text is never split across groups.
GROUP_BYTES = 1 << 20

WHITESPACE = b" \t\n\v\f\r"
DIGITS = b"0123456789"
LOWER_CASE = b"abcdefghijklmnopqrstuvwxyz"
UPPER_CASE = LOWER_CASE.upper()
NON_ASCII = bytes(range(0x80, 0x100))
ALPHANUMERIC = DIGITS + LOWER_CASE + UPPER_CASE + NON_ASCII
NON_WHITESPACE = bytes(value for value in range(0x100) if value not in WHITESPACE)

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBuffer:
    """Texts stored in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty texts."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> TextBuffer:
        """Return a copy with ASCII letters lowercased."""
        return TextBuffer(self.data.lower(), self.offsets)

    def is_in(self, alphabet: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``alphabet``."""
        return np.frombuffer(
            self.data.translate(bytes(value in alphabet for value in range(0x100))),
            bool,
        )

    def words(self, alphabet: bytes) -> Words:
        """Split each text into words, defined as maximal runs of bytes in ``alphabet``."""
        in_word = self.is_in(alphabet)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        stops = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return Words(self.data, starts, stops, np.searchsorted(starts, self.offsets))


@dataclass(frozen=True)
class Words:
    """Word spans. Word ``j`` is ``data[starts[j]:stops[j]]``, and text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    data: bytes
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return owners(self.offsets)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, using only its first ``max_bytes`` bytes if given."""
        lengths = (self.stops - self.starts).clip(max=max_bytes)
        n_blocks = (lengths + 7) >> 3
        block_offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
        uint64_windows = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        blocks = uint64_windows[np.repeat(self.starts, n_blocks) + block_offsets]
        remaining = np.repeat(lengths, n_blocks) - block_offsets
        blocks &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        blocks += remaining.astype(np.uint64) * _GOLDEN
        return segment_sums(mix_bits(blocks), sizes_to_offsets(n_blocks))


def as_text(value: Column) -> Column:
    """Cast ``value`` to a string column named ``text``. Invalid UTF-8, which can occur in crawls, becomes U+FFFD."""
    return make_valid_utf8(value.cast("string")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and can't collide with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), as_text(col("text")))


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with small Arrow batches. Each task would hold several copies of Spark's default 64 MB batch."""
    with configured(
        df.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(4 * GROUP_BYTES),
    ):
        return materialize(df)


def iter_text_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    """Split ``batches`` into small groups of rows and yield each with a buffer of its ``text`` column."""
    for batch in batches:
        for row_slice in group_slices(batch["text"]):
            yield batch[row_slice], TextBuffer.of(batch["text"][row_slice])


def group_slices(column: pa.Array) -> list[slice]:
    """Split a text column into consecutive slices that exceed ``GROUP_BYTES`` by at most one text."""
    byte_offsets = sizes_to_offsets(
        pc.fill_null(pc.binary_length(column), 0).to_numpy()
    )[:-1]
    group_starts = np.flatnonzero(np.diff(byte_offsets // GROUP_BYTES, prepend=-1))
    return [
        slice(start, stop)
        for start, stop in pairwise([*group_starts.tolist(), len(column)])
    ]


def rolling_hashes(
    word_hashes: np.ndarray, text_idx: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram of ``k`` words that lies within a single text."""
    n_grams = max(len(word_hashes) - k + 1, 0)
    ngram_hashes = word_hashes[:n_grams]
    for step in range(1, k):
        ngram_hashes = ngram_hashes * _GOLDEN + word_hashes[step : step + n_grams]
    in_same_text = text_idx[:n_grams] == text_idx[k - 1 : k - 1 + n_grams]
    return ngram_hashes[in_same_text], text_idx[:n_grams][in_same_text]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values, so every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments. The segments must cover all values."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
