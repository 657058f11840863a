"""Encode texts with a byte-level BPE tokenizer (A) and a SentencePiece model (B) in a single pass."""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from clipwise.llm.sentence_pieces import SPACE
from clipwise.llm.texts import TextBuffer, sizes_to_offsets, segment_sums, to_list_array
from clipwise.llm.tokens import ID_TYPE, BytePairEncoder, ChunkEncoder

# Both tokenizers' ids for a chunk are cached together. Ids from B are marked by setting the highest bit.
_SIDE_B_FLAG = ID_TYPE.type(1 << 31)

# Sentinel that replaces the ids of a chunk whose tokens don't decode to its original bytes.
_MISMATCH_ID = ID_TYPE.type(np.iinfo(ID_TYPE).max)

# Serialized protobuf for normalizer_spec { add_dummy_prefix: false }. Appending it to a model overrides that setting.
_NO_DUMMY_PREFIX_PROTO = bytes([0x1A, 0x02, 0x18, 0x00])


class TokenizerPair(ChunkEncoder):
    """Two tokenizers sharing one chunk cache. Neither adds a prefix space or matches special tokens in the text."""

    def __init__(self, a_file: bytes, b_file: bytes):
        super().__init__(max_known_chunks=400_000)
        spec = json.loads(a_file)
        spec["added_tokens"] = [
            token for token in spec["added_tokens"] if not token["special"]
        ]
        self._a = BytePairEncoder(json.dumps(spec).encode())
        if np.count_nonzero(self._a.token_bytes == 1) < 0x100:
            raise ValueError(
                "expected a byte-level BPE tokenizer with a token for every byte"
            )
        self._b = SentencePieceProcessor(model_proto=b_file + _NO_DUMMY_PREFIX_PROTO)
        if (
            self._b.normalize("  \N{LATIN SMALL LIGATURE FI}")
            != f"{SPACE}{SPACE}\N{LATIN SMALL LIGATURE FI}"
        ):
            raise ValueError(
                "expected a SentencePiece model that leaves the text as it is"
            )

        piece_bytes = list(map(self._spelling, range(len(self._b))))
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._in_a_piece = np.zeros((0x100, 0x100), bool)
        for byte_pair in set(chain.from_iterable(map(pairwise, piece_bytes))):
            self._in_a_piece[byte_pair] = True
        self.token_bytes = pa.array(self._a.token_bytes, pa.int64()), pc.binary_length(
            self._spellings
        )

    def encode_both(self, texts: TextBuffer) -> tuple[pa.Array, pa.Array]:
        """Return each text's A ids and B ids. Both lists are empty unless both decode to the text's exact bytes."""
        ids, offsets = self.encode(texts)
        is_lossless = np.repeat(
            segment_sums(ids == _MISMATCH_ID, offsets) == 0, np.diff(offsets)
        )
        side_masks = (
            is_lossless & (ids < _SIDE_B_FLAG),
            is_lossless & (ids >= _SIDE_B_FLAG),
        )
        return tuple(
            to_list_array(
                ids[mask] & ~_SIDE_B_FLAG, sizes_to_offsets(segment_sums(mask, offsets))
            )
            for mask in side_masks
        )

    def safe_cuts(self, texts: TextBuffer) -> np.ndarray:
        """Return a mask of A's safe split points, limited to those between bytes that are never adjacent in a B piece."""
        is_split_point = self._a.safe_cuts(texts)
        data = np.frombuffer(texts.data, np.uint8)
        split_points = np.flatnonzero(is_split_point)
        is_split_point[split_points] = ~self._in_a_piece[
            data[split_points - 1], data[split_points]
        ]
        return is_split_point

    def encode_chunks(self, chunks: list[bytes]) -> Iterable[bytes]:
        id_lists = self._b.encode(chunks, num_threads=1) if chunks else []
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        offsets = sizes_to_offsets(list(map(len, id_lists)))
        pieces = TextBuffer.of(self._spellings.take(ids))
        a_ids = self._a.encode_chunks(chunks)
        b_ids = TextBuffer((ids | _SIDE_B_FLAG).tobytes(), offsets * ID_TYPE.itemsize)
        encodings = zip(
            chunks,
            TextBuffer(pieces.data, pieces.offsets[offsets]),
            a_ids,
            b_ids,
            strict=True,
        )
        return (
            a + b if decoded == chunk else _MISMATCH_ID.tobytes()
            for chunk, decoded, a, b in encodings
        )

    def _spelling(self, piece_id: int) -> bytes:
        piece = self._b.id_to_piece(piece_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if self._b.is_byte(piece_id)
            else piece.replace(SPACE, " ").encode()
        )
