"""Corpus-scale tokenization that caches token ids, so each distinct word is encoded once per worker."""

from __future__ import annotations

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clipwise.llm.texts import (
    LOWER_CASE,
    UPPER_CASE,
    WHITESPACE,
    TextBuffer,
    sizes_to_offsets,
)

ID_TYPE = np.dtype("<u4")

# Longer chunks are not cached, which keeps each cache entry at about 170 bytes.
_MAX_CACHED_CHUNK_BYTES = 32

# UTF-8 lead bytes of U+00C0 to U+07FF. None of these characters is whitespace.
_TWO_BYTE_LEAD_BYTES = bytes(range(0xC3, 0xE0))


def resolve_vocabulary_path(path: str | None, default_name: str) -> str:
    """Return ``path`` if given, otherwise the path of ``default_name`` under ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a vocabulary, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)


class ChunkEncoder(ABC):
    """Base encoder that splits texts at boundaries that don't affect tokenization and caches each chunk's token ids."""

    def __init__(self, max_known_chunks: int):
        self.max_known_chunks = max_known_chunks
        self._known: dict[bytes, bytes] = {}

    @classmethod
    def for_tasks(cls, spark: SparkSession, path: str) -> Callable[[], Self]:
        """Broadcast the vocabulary file and return a function that tasks call to get their worker's cached encoder."""
        broadcast_state = spark.sparkContext.broadcast(
            {"file": Path(path).read_bytes()}
        )

        def get_encoder() -> Self:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = cls(broadcast_state.value["file"])
            return broadcast_state.value["encoder"]

        return get_encoder

    @abstractmethod
    def safe_cuts(self, texts: TextBuffer) -> np.ndarray:
        """Return a mask over all byte boundaries, including both ends, where each side can be encoded independently."""

    @abstractmethod
    def encode_chunks(self, chunks: list[bytes]) -> Iterable[bytes]:
        """Return each chunk's token ids as packed ``ID_TYPE`` bytes."""

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        is_boundary = self.safe_cuts(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = TextBuffer(texts.data, boundaries).to_arrow().dictionary_encode()
        encoded = self._encode_distinct(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = TextBuffer.of(pa.array(encoded, pa.large_binary()).take(chunks.indices))
        return (
            np.frombuffer(ids.data, ID_TYPE),
            ids.offsets[np.searchsorted(boundaries, texts.offsets)] // ID_TYPE.itemsize,
        )

    def _encode_distinct(self, chunks: list[bytes]) -> list[bytes]:
        cache = self._known
        encoded = list(map(cache.get, chunks))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index, ids in zip(
            cache_misses,
            self.encode_chunks([chunks[index] for index in cache_misses]),
            strict=True,
        ):
            encoded[index] = ids
            if len(chunks[index]) <= _MAX_CACHED_CHUNK_BYTES:
                cache[chunks[index]] = ids
        if len(cache) > self.max_known_chunks:
            # Evict the newest entries, since the chunks first seen most recently tend to be the rarest.
            for _ in range(len(cache) // 4):
                cache.popitem()
        return encoded


class BytePairEncoder(ChunkEncoder):
    """Encoder for a ``tokenizers`` byte-level BPE file. Produces the library's ids without adding special tokens.

    Special token strings in the input are encoded as those tokens, matching the library's default.
    """

    def __init__(self, file: bytes):
        super().__init__(max_known_chunks=300_000)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        spec = json.loads(file)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        is_supported = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        if (
            not is_supported
            or spec["normalizer"]
            or any(map(self._reaches_over_cuts, added_tokens))
        ):
            raise ValueError(
                "expected a byte-level BPE tokenizer that leaves the text as it is"
            )
        self._tokenizer = Tokenizer.from_buffer(file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        token_sizes = {
            token_id: len(token) for token, token_id in spec["model"]["vocab"].items()
        }
        token_sizes |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        self.token_bytes = np.array(
            [token_sizes.get(token_id, 0) for token_id in range(max(token_sizes) + 1)],
            np.int32,
        )

    def safe_cuts(self, texts: TextBuffer) -> np.ndarray:
        """Mark where the pre-tokenizer always splits: whitespace after a visible character, and . or , after a letter."""
        ends_visible_char = texts.is_in(bytes(range(0x21, 0x7F))).copy()
        ends_visible_char[1:] |= texts.is_in(_TWO_BYTE_LEAD_BYTES)[:-1]
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ends_visible_char[:-1] & texts.is_in(WHITESPACE)[1:]
        is_boundary[1:-1] |= (
            texts.is_in(LOWER_CASE + UPPER_CASE)[:-1] & texts.is_in(b".,")[1:]
        )
        return is_boundary

    def encode_chunks(self, chunks: list[bytes]) -> Iterable[bytes]:
        # Tokenizer calls are expensive, so concatenate adjacent chunks that meet at a safe boundary.
        concatenated = TextBuffer.of(pa.array(chunks, pa.large_binary()))
        segments = TextBuffer(
            concatenated.data,
            concatenated.offsets[~self.safe_cuts(concatenated)[concatenated.offsets]],
        )
        encodings = self._tokenizer.encode_batch_fast(
            [segment.decode() for segment in segments], add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]), concatenated.offsets
        )
        return TextBuffer(ids.tobytes(), token_offsets * ID_TYPE.itemsize)

    def _reaches_over_cuts(self, added_token: dict) -> bool:
        content = TextBuffer.of(pa.array([added_token["content"]]))
        return self.safe_cuts(content).any() or any(
            added_token[flag] for flag in ("lstrip", "rstrip", "single_word")
        )
