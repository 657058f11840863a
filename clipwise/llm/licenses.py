"""Detect license names and notices in documents using n-gram diagonal voting.

Each word n-gram in a document is hashed and joined to the positions of that hash in the templates. Each hit votes for
a diagonal: its document position minus its template position. An exact copy of a template puts all its votes on one
diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one. Nearby diagonals are
therefore merged into bands, and the span of each band with enough votes is verified by word-level edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    lag,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from clipwise.llm import texts as tx
from clipwise.llm.license_templates import TEMPLATES, Template
from clipwise.operators.joins import join_lookup_tables
from clipwise.session import create_local_df

MATCHES_SCHEMA = "array<struct<label: string, start_word: long, stop_word: long, similarity: double>>"

# Limits the size of the broadcast table of template hashes, which has about one row per word.
MAX_TEMPLATE_WORDS = 1_000_000

_GRAM_POSITIONS_SCHEMA = (
    "gram long, template int, place int, size int, edits int, least int"
)
_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")


@dataclass(frozen=True)
class _CompiledTemplate:
    """A tokenized and hashed template.

    One edit changes at most ``k`` n-grams, and ``k`` is chosen so that at least one is intact after ``max_edits``.
    """

    label: str
    words: list[bytes]
    max_edits: int
    k: int
    grams: list[int]

    @classmethod
    def of(cls, template: Template, max_k: int) -> _CompiledTemplate:
        words = _WORD_PATTERN.findall(template.wording.encode().lower())
        max_edits = int(len(words) * (1 - template.min_similarity) + 1e-9)
        if not 0 <= max_edits < len(words):
            raise ValueError(
                f"template {template.label} needs words, and a min_similarity above 0 and up to 1"
            )
        k = min(max_k, len(words) // (max_edits + 1))
        tokens = _tokenize(tx.TextBuffer.of(pa.array([template.wording])))
        grams, _ = tx.rolling_hashes(tokens.hashes(), tokens.owners(), k)
        return cls(template.label, words, max_edits, k, grams.view(np.int64).tolist())

    @property
    def min_votes(self) -> int:
        return len(self.grams) - self.k * self.max_edits


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, k: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and all license ``matches`` in its ``text``, ordered by position.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters; word positions are zero-based.
    Every span that meets a template's similarity threshold is found, but only the best of a template's overlapping
    fuzzy matches is returned. Null text is treated as empty. Duplicate rows and rows with a null id are scanned like
    any other, other columns are ignored, and empty input returns no rows. Templates too short for n-grams of ``k``
    words use shorter n-grams. Texts are never truncated.
    """
    patterns = [_CompiledTemplate.of(template, k) for template in templates]
    if not 0 < sum(len(pattern.words) for pattern in patterns) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have from 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    match_type = to_arrow_type(DataType.fromDDL(MATCHES_SCHEMA))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.iter_text_groups(batches):
            rows = zip(texts.lowered(), batch["bands"].to_pylist(), strict=True)
            matches = pa.array(
                [
                    _verify_matches(text, bands, patterns) if bands else []
                    for text, bands in rows
                ],
                match_type,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": batch["n_words"],
                    "matches": matches,
                }
            )

    keyed_docs = tx.select_id_and_text(docs).withColumn(
        "key", xxhash64("doc_id", "text")
    )
    # Duplicate rows share a join key, as do identical texts with a null id. A plain join would be skewed, verifying
    # them all in one task.
    prefiltered = tx.materialize_in_small_batches(
        _prefilter_documents(keyed_docs, patterns)
    )
    candidates = join_lookup_tables(
        prefiltered,
        {"key": _find_candidate_bands(keyed_docs, patterns)},
        spread_by="key",
    )
    return candidates.mapInArrow(
        verify_candidates, f"doc_id long, n_words long, matches {MATCHES_SCHEMA}"
    )


def _find_candidate_bands(
    docs: DataFrame, patterns: list[_CompiledTemplate]
) -> DataFrame:
    """Return, for each ``key``, the word spans where a template reaches its minimum vote count."""
    ngram_sizes = {pattern.k for pattern in patterns}

    def hash_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.iter_text_groups(batches):
            for grams, doc_indices in _iter_ngram_hashes(_tokenize(texts), ngram_sizes):
                offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
                yield pa.record_batch(
                    {"key": batch["key"], "grams": tx.to_list_array(grams, offsets)}
                )

    gram_positions = [
        (
            gram,
            template_id,
            position,
            len(pattern.words),
            pattern.max_edits,
            pattern.min_votes,
        )
        for template_id, pattern in enumerate(patterns)
        for position, gram in enumerate(pattern.grams)
    ]
    hashed_docs = docs.mapInArrow(hash_ngrams, "key long, grams array<long>")
    grams = hashed_docs.select("key", posexplode("grams").alias("at", "gram"))
    hits = grams.join(
        broadcast(
            create_local_df(docs.sparkSession, gram_positions, _GRAM_POSITIONS_SCHEMA)
        ),
        "gram",
    )
    group_cols = ("key", "template", "size", "edits", "least")
    votes = hits.groupBy(*group_cols, expr("at - place AS diagonal")).agg(
        F.count("*").alias("votes")
    )

    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = col("diagonal") - lag("diagonal").over(window) > col("edits")
    banded_votes = votes.withColumn("apart", is_new_band).withColumn(
        "band", count_if("apart").over(window)
    )
    bands = banded_votes.groupBy(*group_cols, "band").agg(
        greatest(F.min("diagonal") - col("edits"), lit(0)).alias("start"),
        (F.max("diagonal") + col("size") + col("edits")).alias("stop"),
        F.sum("votes").alias("votes"),
    )
    candidate_bands = bands.where("votes >= least")
    return candidate_bands.groupBy("key").agg(
        collect_list(struct("template", "start", "stop")).alias("bands")
    )


def _prefilter_documents(
    docs: DataFrame, patterns: list[_CompiledTemplate]
) -> DataFrame:
    """Add ``n_words``, and null out texts with too few hits for any band to reduce shuffle size."""
    ngram_sizes = {pattern.k for pattern in patterns}
    gram_weights = Counter()
    for pattern in patterns:
        gram_weights |= {
            gram: count / pattern.min_votes
            for gram, count in Counter(pattern.grams).items()
        }
    template_grams = pa.array(list(gram_weights), pa.int64())
    weights = np.array([*gram_weights.values(), 0.0])

    def prefilter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.iter_text_groups(batches):
            words = _tokenize(texts)
            scores = np.zeros(len(texts))
            for grams, doc_indices in _iter_ngram_hashes(words, ngram_sizes):
                scores += np.bincount(
                    doc_indices,
                    weights[
                        pc.index_in(grams, template_grams).fill_null(-1).to_numpy()
                    ],
                    len(texts),
                )
            text = batch["text"].take(
                pa.array(np.arange(len(texts)), mask=scores < 1 - 1e-9)
            )
            columns = [batch["key"], batch["doc_id"], np.diff(words.offsets), text]
            yield pa.record_batch(columns, names=["key", "doc_id", "n_words", "text"])

    return docs.mapInArrow(
        prefilter, "key long, doc_id long, n_words long, text string"
    )


def _tokenize(texts: tx.TextBuffer) -> tx.Words:
    return texts.lowered().words(tx.ALPHANUMERIC)


def _iter_ngram_hashes(
    words: tx.Words, ngram_sizes: set[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    hashes = words.hashes()
    word_doc_indices = words.owners()
    for k in ngram_sizes:
        grams, doc_indices = tx.rolling_hashes(hashes, word_doc_indices, k)
        yield grams.view(np.int64), doc_indices


def _verify_matches(
    text: bytes, bands: list[dict], patterns: list[_CompiledTemplate]
) -> list[tuple[str, int, int, float]]:
    words, spans = _WORD_PATTERN.findall(text), set()
    for band in bands:
        template_id, offset = band["template"], band["start"]
        band_spans = _find_matching_spans(
            patterns[template_id], words[offset : band["stop"]]
        )
        spans |= {
            (edits, offset + start, offset + stop, template_id)
            for edits, start, stop in band_spans
        }

    matches, matched_positions = [], set()
    for edits, start, stop, template_id in sorted(spans):
        positions = {(template_id, position) for position in range(start, stop)}
        if not edits or matched_positions.isdisjoint(positions):
            matched_positions |= positions
            matches.append(
                (
                    patterns[template_id].label,
                    start,
                    stop,
                    1 - edits / len(patterns[template_id].words),
                )
            )
    return sorted(matches, key=lambda match: (match[1], match[2], match[0]))


def _find_matching_spans(
    pattern: _CompiledTemplate, words: list[bytes]
) -> list[tuple[int, int, int]]:
    """Return ``(edits, start, stop)`` for the best span ending at each position, if it is within ``max_edits``."""
    size = len(pattern.words)
    if not pattern.max_edits:
        return [
            (0, start, start + size)
            for start in range(len(words))
            if words[start : start + size] == pattern.words
        ]
    # Each DP cell encodes edits * edit_cost + start, so one minimum selects both the edit count and the start.
    edit_cost = len(words) + 1
    tokens = np.array(words, object)
    costs = np.arange(edit_cost)
    insertion_costs = edit_cost * costs
    for word in pattern.words:
        best = costs + edit_cost
        best[1:] = np.minimum(best[1:], costs[:-1] + edit_cost * (tokens != word))
        costs = np.minimum.accumulate(best - insertion_costs) + insertion_costs
    spans = (
        (*divmod(cost, edit_cost), stop) for stop, cost in enumerate(costs.tolist())
    )
    return [span for span in spans if span[0] <= pattern.max_edits]
