"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle (Qin and Xiao, 2018).

The fingerprint bits are split into a ring of ``d + 1`` segments. If two fingerprints differ in at most ``d`` bits,
some segment starts a chain whose first ``n`` segments differ in at most ``n * d / (d + 1)`` bits, for every ``n``.
The first segment and one half of the second must therefore match exactly, and together they form the bucket key.
Within a bucket, the rest of the chain prunes candidate pairs before the full Hamming distance check.

Oversized buckets are split recursively in the same way, on the bits not yet in their key, instead of being compared
pairwise. No pairs are missed, and because the fingerprints are distinct, every bucket fits the size limit after a
few iterations.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    expr,
    from_json,
    inline,
    lit,
    size,
)

from clipwise.llm.components import LINKS_SCHEMA, to_star_edges, with_component_ids
from clipwise.llm.texts import (
    select_id_and_text,
    iter_text_groups,
    materialize_in_small_batches,
    sizes_to_offsets,
    owners,
)
from clipwise.operators.joins import KEY_BYTES, join_lookup_tables, with_join_hint
from clipwise.sources.scratch import materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
MAX_DISTANCE = 6

_BUCKET_COLUMNS = ("start", "mask", "key")
_STEPS_SCHEMA = "map<string, array<struct<segment: int, mask: long>>>"
_BUCKETS_PER_BATCH = 500
_SHINGLES_PER_BATCH = 65_535


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched normally. Duplicate rows are preserved, a row with a null id gets its group's
    ``component_id`` (null if no member has an id), extra columns are ignored, and empty input returns no rows.
    ``max_bucket_size`` limits how many fingerprints are compared pairwise and affects only the execution plan. Texts
    are never truncated before hashing.
    """
    fingerprints = materialize_in_small_batches(
        compute_fingerprints(docs, shingle_words)
    )
    edges = find_spanning_edges(
        fingerprints.select("fingerprint").distinct(), max_distance, max_bucket_size
    )
    return with_component_ids(fingerprints, "fingerprint", "doc_id", edges)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each ``near_duplicates`` group, with all columns.

    Rows with the same id are kept or dropped together, and rows with the same id and text are reduced to one. Rows
    with a null id can't be distinguished, so they are all kept.
    """
    groups = near_duplicates(docs, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        expr("bool_or(doc_id = component_id) AS stays"), count("*").alias("rows")
    )
    affected_ids = materialize(id_stats.filter("NOT stays OR rows > 1"))

    def join_on_doc_id(ids_df: DataFrame, how: str) -> DataFrame:
        ids_df = with_join_hint(ids_df.select(col("doc_id").alias("chosen")))
        return docs.join(ids_df, docs["doc_id"] == ids_df["chosen"], how)

    unaffected_docs = join_on_doc_id(affected_ids, "anti")
    duplicate_ids = affected_ids.filter("stays")
    return (
        unaffected_docs
        if duplicate_ids.isEmpty()
        else unaffected_docs.union(
            join_on_doc_id(duplicate_ids, "semi").dropDuplicates(["doc_id", "text"])
        )
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, whose bits are those set in over half of the text's XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle is used as a single shingle.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_groups(batches):
            fingerprint_bytes = b"".join(
                _compute_simhash(text.split(), shingle_words)
                for text in texts.lowered()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.frombuffer(fingerprint_bytes, "<i8"),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        hash_batches, "doc_id long, fingerprint long"
    )


def find_spanning_edges(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 256
) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within ``max_distance`` bits."""
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket_size < 2**max_distance:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, and max_bucket at least 2 ** max_distance"
        )

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _BUCKETS_PER_BATCH):
                pairs = _find_close_pairs(
                    batch.slice(offset, _BUCKETS_PER_BATCH), max_distance
                )
                yield pa.record_batch(
                    list(to_star_edges(*pairs)), names=["node", "parent"]
                )

    bucketed = reduce(
        DataFrame.union,
        _iter_small_buckets(
            materialize(distinct_fingerprints), max_distance, max_bucket_size
        ),
    )
    buckets = bucketed.groupBy(*_BUCKET_COLUMNS).agg(
        collect_set("fingerprint").alias("members")
    )
    return (
        buckets.filter(size("members") > 1)
        .select("start", "members")
        .mapInArrow(find_bucket_edges, LINKS_SCHEMA)
    )


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _iter_small_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Yield the fingerprints in buckets within the size limit, per iteration. ``start`` is the chain's first segment."""
    pending, masks = distinct_fingerprints.selectExpr(
        "fingerprint", "CAST(NULL AS int) AS start", "0L AS mask"
    ), [0]
    while masks:
        # The mask count is bounded by the distance alone: each iteration multiplies it by at most 2 * (max_distance + 1).
        expansions = from_json(
            lit(
                json.dumps(
                    {mask: _expand_key_masks(mask, max_distance) for mask in masks}
                )
            ),
            _STEPS_SCHEMA,
        )
        keyed = pending.select(
            "start", "fingerprint", inline(expansions[col("mask").cast("string")])
        ).selectExpr(
            "coalesce(start, segment) AS start",
            "mask",
            "fingerprint & mask AS key",
            "fingerprint",
        )
        if masks != [0]:
            keyed = materialize(keyed.distinct())
        oversized = materialize(
            keyed.groupBy(*_BUCKET_COLUMNS)
            .count()
            .filter(col("count") > max_bucket_size)
        )
        flagged = join_lookup_tables(
            keyed,
            {_BUCKET_COLUMNS: oversized},
            "fingerprint",
            row_bytes={_BUCKET_COLUMNS: KEY_BYTES},
        )
        yield flagged.filter("count IS NULL").drop("count")
        pending = flagged.filter("count IS NOT NULL")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]


def _split_into_segments(bits: int, n_segments: int) -> list[int]:
    """Split the set bits of ``bits`` into masks of roughly equal size. Masks are signed, like fingerprints."""
    bit_values = [
        1 << pos if pos < FINGERPRINT_BITS - 1 else -(1 << pos)
        for pos in range(FINGERPRINT_BITS)
        if bits >> pos & 1
    ]
    return [
        sum(
            bit_values[
                len(bit_values)
                * i
                // n_segments : len(bit_values)
                * (i + 1)
                // n_segments
            ]
        )
        for i in range(n_segments)
    ]


def _expand_key_masks(mask: int, max_distance: int) -> list[dict[str, int]]:
    """Return wider masks and their chain starts. Near duplicates that match on ``mask`` match on at least one of them."""
    ring = _split_into_segments(~mask, max_distance + 1)
    return [
        {"segment": start, "mask": mask | segment | half}
        for start, segment in enumerate(ring)
        for half in _split_into_segments(ring[(start + 1) % len(ring)], 2)
    ]


def _find_close_pairs(
    buckets: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in each bucket that meet every chain threshold. The longest chain is the full Hamming check."""
    ring = _split_into_segments(-1, max_distance + 1)
    chain_masks = np.array(
        [list(accumulate(ring[start:] + ring[:start])) for start in range(len(ring))]
    )
    fingerprints = buckets["members"].flatten().to_numpy()
    sizes = buckets["members"].value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    bucket_idx = owners(offsets)
    chain_start = buckets["start"].to_numpy()[bucket_idx]
    bucket_stop = offsets[1:][bucket_idx]

    indices, pairs = np.arange(len(fingerprints)), []
    for step in range(1, sizes.max()):
        left = indices = indices[indices + step < bucket_stop[indices]]
        for length in range(2, len(ring) + 1):
            diff_bits = (fingerprints[left] ^ fingerprints[left + step]) & chain_masks[
                chain_start[left], length - 1
            ]
            left = left[
                np.bitwise_count(diff_bits.view(np.uint64))
                <= length * max_distance // len(ring)
            ]
        pairs.append(fingerprints[np.stack([left, left + step])])
    return tuple(np.concatenate(pairs, axis=1))
