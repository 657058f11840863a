"""SentencePiece encoding (by streaming Viterbi search) and decoding, with ids matching the ``sentencepiece`` library.

In a unigram model, a path's score is the sum of its piece scores. BPE scores are merge ranks, so summing them is
meaningless. However, the BPE encoding is the unique path on which every adjacent pair of pieces is also the encoding
of its own text (Berglund and van der Merwe, 2023). The same search therefore handles BPE: a transition scores 0 if
that condition holds and -inf otherwise.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from clipwise.llm.texts import (
    TextBuffer,
    select_id_and_text,
    iter_text_groups,
    sizes_to_offsets,
    to_list_array,
)
from clipwise.llm.tokens import ChunkEncoder, resolve_vocabulary_path

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECE, _TRAINER, _TYPE = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

_UNKNOWN_PENALTY = 10.0
_NEIGHBOUR_CACHE_SIZE = 200_000
_DECODE_BATCH_ROWS = 256


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id``, ``ids`` and whether the round trip is ``lossless``.

    Null text is treated as empty and produces no ids. Duplicate rows and rows with a null id are encoded normally,
    extra columns are ignored, and empty input returns no rows. No shuffle is required.
    """
    get_model = PieceModel.for_tasks(
        docs.sparkSession, resolve_vocabulary_path(model_path, "piece_bpe_32k.model")
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_groups(batches):
            ids, offsets = get_model().encode(texts)
            lossless = pc.equal(
                get_model().decode(ids, offsets), batch["text"].fill_null("")
            )
            columns = [
                batch["doc_id"],
                to_list_array(ids.astype(np.int32), offsets),
                lossless,
            ]
            yield pa.record_batch(columns, names=["doc_id", "ids", "lossless"])

    return select_id_and_text(docs).mapInArrow(
        encode_batches, "doc_id long, ids array<int>, lossless boolean"
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    A null list is treated as empty. Control ids produce no text, null or out-of-vocabulary ids map to the unknown
    piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_model = PieceModel.for_tasks(
        encoded.sparkSession, resolve_vocabulary_path(model_path, "piece_bpe_32k.model")
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                doc_ids, id_lists = batch.slice(start, _DECODE_BATCH_ROWS).columns
                ids = id_lists.flatten().fill_null(-1).to_numpy()
                sizes = id_lists.value_lengths().fill_null(0).to_numpy()
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "text": get_model().decode(ids, sizes_to_offsets(sizes)),
                    }
                )

    input_df = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return input_df.mapInArrow(decode_batches, "doc_id long, text string")


@dataclass(slots=True, eq=False)
class _ViterbiPath:
    """The best path ending at position ``stop``, stored as its last piece and a backpointer to the preceding path."""

    stop: int
    score: float
    piece: str
    back: _ViterbiPath | None


class PieceModel(ChunkEncoder):
    """A unigram or BPE model. The ``sentencepiece`` library is used only to read the vocabulary and normalise text."""

    def __init__(self, file: bytes):
        super().__init__(max_known_chunks=600_000)
        self._library = processor = SentencePieceProcessor(model_proto=file)
        model_type = dict(
            _iter_protobuf_fields(dict(_iter_protobuf_fields(file)).get(_TRAINER, b""))
        ).get(_TYPE, _UNIGRAM)
        piece_types = [
            dict(_iter_protobuf_fields(value)).get(_TYPE, _NORMAL)
            for field, value in _iter_protobuf_fields(file)
            if field == _PIECE
        ]
        if model_type not in (_UNIGRAM, _BPE) or not set(piece_types) <= {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "expected a unigram or BPE model without user-defined or unused pieces"
            )

        pieces = processor.id_to_piece(list(range(len(piece_types))))
        self._ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        self._byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _BYTE
        }
        self._scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:size] for piece in self._ids for size in range(1, len(piece))
        }
        self.max_piece_chars = max(map(len, self._ids))
        self._step_score = (
            lru_cache(_NEIGHBOUR_CACHE_SIZE)(self._merge_score)
            if model_type == _BPE
            else self._unigram_score
        )

        self._never_in_a_piece = np.ones((0x100, 0x100), bool)
        self._never_in_a_piece[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._never_in_a_piece[pair] = False

        id_to_bytes = {
            piece_id: piece.replace(SPACE, " ").encode()
            for piece, piece_id in self._ids.items()
        }
        id_to_bytes |= {
            piece_id: bytes([value]) for value, piece_id in self._byte_ids.items()
        }
        id_to_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(pieces))],
            pa.large_binary(),
        )
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE)
        self._has_added_space = np.array(
            [adds_dummy_prefix and piece.startswith(SPACE) for piece in pieces]
        )

    def pieces(self, chars: Iterable[str]) -> Iterator[str]:
        """Yield the best segmentation of a normalised character stream, emitting pieces once later input can't change them.

        Only paths whose next piece may still be incomplete are kept, i.e. those that end within ``max_piece_chars``
        of the current position.
        """
        scores = self._scores
        prefixes = self._prefixes
        step_score = self._step_score
        best_path, active_paths = _ViterbiPath(0, 0.0, "", None), []
        for stop, char in enumerate(chars, 1):
            active_paths.append(("", best_path))
            best_path = _ViterbiPath(stop, -math.inf, "", None)
            next_active_paths = []
            for prefix, path in active_paths:
                piece = prefix + char
                if piece in prefixes:
                    next_active_paths.append((piece, path))
                if piece in scores or not prefix:
                    score = path.score + step_score(path.piece, piece)
                    if score > best_path.score:
                        best_path.score, best_path.piece, best_path.back = (
                            score,
                            piece,
                            path,
                        )
            active_paths = next_active_paths
            if stop % self.max_piece_chars == 0:
                yield from _commit_path(
                    _find_common_ancestor(
                        {best_path, *(path for _, path in active_paths)}
                    )
                )
        yield from _commit_path(best_path)

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        normalised = [self._library.normalize(text) for text in texts]
        ids, offsets = super().encode(
            TextBuffer.of(pa.array(normalised, pa.large_binary()))
        )
        # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
        unknown_indices = np.flatnonzero(ids == self._library.unk_id())
        drop_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return np.delete(ids, drop_indices), offsets - np.searchsorted(
            drop_indices, offsets
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._library.unk_id()
        )
        piece_bytes = TextBuffer.of(self._spellings.take(ids))
        text_offsets = piece_bytes.offsets[offsets]
        first_nonempty = (
            np.searchsorted(piece_bytes.offsets, text_offsets[:-1], "right") - 1
        )
        texts = (
            text[1:] if text and self._has_added_space[ids[first_idx]] else text
            for text, first_idx in zip(
                TextBuffer(piece_bytes.data, text_offsets), first_nonempty, strict=True
            )
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def safe_cuts(self, texts: TextBuffer) -> np.ndarray:
        """Return a mask of safe split points. All paths converge between characters that are never adjacent in a piece."""
        data = np.frombuffer(texts.data, np.uint8)
        is_split_point = np.zeros(len(data) + 1, bool)
        is_split_point[1:-1] = self._never_in_a_piece.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_split_point

    def encode_chunks(self, chunks: list[bytes]) -> Iterator[bytes]:
        for chunk in chunks:
            ids = array("I")
            for piece in self.pieces(chunk.decode()):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids.extend(
                        self._byte_ids.get(value, self._library.unk_id())
                        for value in piece.encode()
                    )
            yield ids.tobytes()

    def _unigram_score(self, _: str, piece: str) -> float:
        return self._scores.get(piece, self._unknown_score)

    def _merge_score(self, prev_piece: str, piece: str) -> float:
        """Return 0 if BPE merging (best pair first, leftmost on ties) reproduces both pieces from their text, else -inf."""
        parts = list(prev_piece + piece)
        while len(parts) > 1:
            pair_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(pair_scores)) == -math.inf:
                break
            idx = pair_scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return (
            0.0
            if parts == ([prev_piece, piece] if prev_piece else [piece])
            else -math.inf
        )


def _find_common_ancestor(paths: set[_ViterbiPath]) -> _ViterbiPath:
    """Return the last node shared by all ``paths``."""
    while len(paths) > 1:
        farthest = max(paths, key=lambda path: path.stop)
        paths = paths - {farthest} | {farthest.back}
    return paths.pop()


def _commit_path(path: _ViterbiPath) -> list[str]:
    """Return the pieces since the last commit, clearing the backpointer so earlier nodes can be garbage collected."""
    pieces, node = [], path
    while node.back:
        pieces.append(node.piece)
        node = node.back
    path.back = None
    return pieces[::-1]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` pairs from a protobuf. Needed because the library doesn't expose the model type."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] & 0x80:
            pos += 1
        pos += 1
        return sum(
            (byte & 0x7F) << 7 * shift for shift, byte in enumerate(message[start:pos])
        )

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field, message[pos : pos + size]
            pos += size
