"""Pack tokenised documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

The algorithm counts open sequences by remaining capacity and places each piece so as to minimise the sum of the
squared counts. This keeps gaps of every size available, so most sequences end up filled exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from clipwise.llm.texts import (
    TextBuffer,
    select_id_and_text,
    iter_text_groups,
    materialize_in_small_batches,
    sizes_to_offsets,
    owners,
    concat_ranges,
)
from clipwise.llm.tokens import ID_TYPE, BytePairEncoder, resolve_vocabulary_path
from clipwise.operators.joins import repartition_for_fan_out

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def split_into_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    eos_id: int = 2,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each ``text``, append ``eos_id``, and split the result into pieces of ``capacity`` tokens.

    The remainder goes in the first piece, so the end of a long document always has a full context window. ``ids`` holds
    little-endian 32-bit token ids, and ``start`` is the piece's token offset in the document. Null or empty text yields
    only ``eos_id``. Duplicate rows and rows with a null id are processed normally, and other columns are ignored.
    """
    get_encoder = BytePairEncoder.for_tasks(
        docs.sparkSession, resolve_vocabulary_path(tokenizer_path, "byte_bpe_50k.json")
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_groups(batches):
            ids, offsets = get_encoder().encode(texts)
            ids = np.insert(ids, offsets[1:], eos_id)
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // capacity)
            doc_idx = owners(sizes_to_offsets(n_pieces))
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            stop = n_tokens[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            length = np.minimum(stop, capacity)
            token_bytes = (
                TextBuffer(ids.tobytes(), sizes_to_offsets(length) * ID_TYPE.itemsize)
                .to_arrow()
                .cast(pa.binary())
            )
            columns = [
                batch["doc_id"].take(doc_idx),
                piece_idx.astype(np.int32),
                stop - length,
                length,
                token_bytes,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    return select_id_and_text(docs).mapInArrow(split_batches, PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, shard_pieces: int = 4000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting any existing columns with those names.

    Requires ``doc_id``, ``piece`` and ``length`` columns. A full-length piece becomes its own sequence and skips the
    shuffle. The rest are distributed into shards of about ``shard_pieces`` rows, which have the same length
    distribution and are packed independently. Sharding is by row position, because hashing the content would send all
    duplicates of a row to the same shard. Other columns pass through the shuffle, so drop ``ids`` first if you only
    need the packing plan.

    Duplicate rows are placed separately, and empty input returns no rows. A length that is null, below 1 or above
    ``capacity`` raises an error. The input partitioning affects which pieces share a sequence, and so can slightly
    change the number of sequences.
    """
    pieces = materialize_in_small_batches(pieces.drop("sequence_id", "offset"))
    is_full = col("length").eqNullSafe(capacity)
    n_shards = pieces.filter(~is_full).count() // shard_pieces + 1

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = shard["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"the length of every piece must be from 1 to {capacity}")
        sequence_idx, offset = pack_lengths(lengths, capacity)
        sequence_id = (shard["sequence_id"].to_numpy() << 32) + 2 * sequence_idx
        return (
            shard.drop("sequence_id")
            .append_column("sequence_id", [sequence_id])
            .append_column("offset", [offset])
        )

    # Before packing, sequence_id holds the shard id. Packed sequences get even ids and full-length pieces get odd ids.
    # The checkpoint fixes the row order, so a retried task generates the same row ids.
    row_id = monotonically_increasing_id()
    sharded = pieces.filter(~is_full).withColumn(
        "sequence_id", pmod(xxhash64(row_id), lit(n_shards))
    )
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    packed = (
        repartition_for_fan_out(sharded, "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_shard, schema)
    )
    return packed.union(pieces.filter(is_full).select("*", 2 * row_id + 1, lit(0)))


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, total ``length`` and the offsets of its ``pieces``."""
    pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        aggregate(pieces, lit(b""), lambda acc, piece: concat(acc, piece["ids"])).alias(
            "ids"
        ),
        F.sum("length").alias("length"),
        transform(pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence index and offset, using whichever packing variant needs fewer sequences.

    The standard variant opens new sequences to keep gaps available for later pieces, and that space is wasted when the
    input ends. The any-fit variant opens a new sequence only when no open one has room.
    """
    standard, any_fit = (
        pack_by_sum_of_squares(lengths, capacity, prefer_open)
        for prefer_open in (False, True)
    )
    return min(standard, any_fit, key=lambda placements: placements[0].max(initial=0))


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int, prefer_open: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in input order and return their sequence indices and offsets. Ties go to the tightest fit."""
    # Change in the sum of squares from removing or adding a sequence with each gap. New and full sequences don't count.
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost = np.ones(capacity + 1)
    remove_cost[capacity], add_cost[0] = 4 * len(lengths) if prefer_open else 0, 0
    sequences_by_gap = defaultdict(list)
    n_sequences = 0
    placements = []
    for length in lengths.tolist():
        new_gap = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        old_gap = new_gap + length
        sequence_idx = (
            n_sequences if old_gap == capacity else sequences_by_gap[old_gap].pop()
        )
        n_sequences += old_gap == capacity
        sequences_by_gap[new_gap].append(sequence_idx)
        placements.append((sequence_idx, capacity - old_gap))
        for gap in (old_gap, new_gap):
            if 0 < gap < capacity:
                count = len(sequences_by_gap[gap])
                remove_cost[gap], add_cost[gap] = (
                    1 - 2 * count if count else np.inf
                ), 1 + 2 * count
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T.copy())
