"""Align the output of two tokenizers over a corpus and count co-occurring token ids.

A document is split into groups at the byte offsets where tokenizers A and B both end a token. Each token is linked to
every token of the other tokenizer in its group. Tasks operate on Arrow tables: id lists are flattened, a per-document
cumulative sum gives token end offsets, hash joins on (document, end offset) keys produce groups and links, and
``Table.group_by`` counts them. Spark then merges the partial counts. Texts are encoded once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    nullif,
    try_validate_utf8,
)

from clipwise.llm.texts import (
    GROUP_BYTES,
    TextBuffer,
    iter_text_groups,
    sizes_to_offsets,
    concat_ranges,
    to_list_array,
)
from clipwise.llm.token_pairs import TokenizerPair
from clipwise.llm.tokens import resolve_vocabulary_path
from clipwise.operators.joins import join_lookup_tables
from clipwise.session import configured
from clipwise.sources.scratch import materialize, new_scratch_path

# Broadcast the counts of at most this many of the most frequent id pairs (34 MB). The rest are looked up with a join.
MAX_BROADCAST_PAIRS = 2_000_000

# Approximate bytes of token ids per alignment batch, chosen so that the hash tables fit in the CPU cache.
_ALIGNED_BYTES = 1 << 19

# Number of buffered partial counts at which a task merges them, flushing the result if it is still large.
_PARTIAL_COUNTS = 1 << 20

# Bits per token id when an id pair is packed into a single integer.
_ID_BITS = 20


@dataclass(frozen=True)
class Alignment:
    """A corpus encoded with two tokenizers.

    ``encoded`` holds ``doc_id`` and the packed token ids ``a`` and ``b``. ``token_bytes`` holds the byte length of
    every token in each vocabulary.
    """

    encoded: DataFrame
    token_bytes: tuple[pa.Array, pa.Array]

    @classmethod
    def of(
        cls, docs: DataFrame, a_path: str | None = None, b_path: str | None = None
    ) -> Alignment:
        """Encode each full ``text``, prefixed with a space, with a byte-level BPE (A) and a SentencePiece model (B).

        A text yields no tokens if it is null, empty or invalid UTF-8, or if either tokenizer fails to round-trip its
        bytes. Duplicate rows and rows with a null id are treated as regular documents, other columns are ignored, and
        empty input yields no rows. Task memory usage is determined by the longest text.
        """
        spark = docs.sparkSession
        paths = resolve_vocabulary_path(
            a_path, "byte_bpe_50k.json"
        ), resolve_vocabulary_path(b_path, "piece_bpe_32k.model")
        files = [Path(path).read_bytes() for path in paths]
        token_bytes = TokenizerPair(*files).token_bytes
        tokenizers_bc = spark.sparkContext.broadcast({"files": files})
        if max(map(len, token_bytes)) > 1 << _ID_BITS:
            raise ValueError(f"a vocabulary may have at most {1 << _ID_BITS} ids")

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if "pair" not in tokenizers_bc.value:
                tokenizers_bc.value["pair"] = TokenizerPair(
                    *tokenizers_bc.value["files"]
                )
            for batch, texts in iter_text_groups(batches):
                packed = map(
                    _pack_ids,
                    tokenizers_bc.value["pair"].encode_both(texts),
                    token_bytes,
                )
                yield pa.record_batch(
                    [batch["doc_id"], *packed], names=["doc_id", "a", "b"]
                )

        text = concat(
            lit(" "), nullif(try_validate_utf8(col("text").cast("string")), lit(""))
        )
        schema = "doc_id long, a binary, b binary"
        scratch_path = new_scratch_path(spark, "token-ids")
        encoded_df = docs.select(
            col("doc_id").cast("long"), text.alias("text")
        ).mapInArrow(encode, schema)
        with configured(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(4 * GROUP_BYTES)
        ):
            encoded_df.write.option("parquet.block.size", 4 * GROUP_BYTES).parquet(
                scratch_path, compression="zstd"
            )
        return cls(spark.read.schema(schema).parquet(scratch_path), token_bytes)

    def link_counts(self) -> DataFrame:
        """Return the document frequency ``n_docs`` of each linked (``a_id``, ``b_id``) pair.

        ``is_best`` flags the most frequent pairs for each ``a_id``.
        """
        token_bytes = self.token_bytes

        def merge_partials(partials: list[pa.Table]) -> pa.Table:
            return _aggregate_by_key(
                pa.concat_tables(partials), ["pair"], ("n", "sum")
            ).rename_columns(["pair", "n"])

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partials = []
            for _, groups in _iter_aligned_batches(batches, token_bytes):
                partials.append(groups.documents_by_pair())
                if sum(map(len, partials)) >= _PARTIAL_COUNTS:
                    partials = [merge_partials(partials)]
                    if 2 * len(partials[0]) >= _PARTIAL_COUNTS:
                        yield from partials.pop().to_batches()
            yield from merge_partials(partials).to_batches() if partials else ()

        totals_df = (
            self.encoded.mapInArrow(count_pairs, "pair long, n long")
            .groupBy("pair")
            .agg(F.sum("n").alias("n_docs"))
        )
        id_exprs = (
            f"int(pair >> {_ID_BITS}) AS a_id",
            f"int(pair % {1 << _ID_BITS}) AS b_id",
        )
        return _with_best_flag(totals_df.selectExpr(*id_exprs, "n_docs"))

    def documents(
        self,
        counts_df: DataFrame,
        transform_groups: Callable[[Column], Column] = lambda groups: groups,
        max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    ) -> DataFrame:
        """Return each document's alignment and link statistics, using the ``link_counts`` of this or another corpus.

        ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens, groups and links. ``n_best`` counts the links
        between an A id and one of its most frequent B ids, and ``count_sum`` is the sum of ``n_docs`` over all links.
        ``groups`` serializes the ids as ``a1,a2|b1;a3|b2,b3``. It is longer than the text, so ``transform_groups`` can
        shrink it before anything is materialized. A text without tokens has zero counts and no groups.
        """
        pair = expr(f"shiftleft(bigint(a_id), {_ID_BITS}) + b_id AS pair")
        frequent, rare_df = _split_by_frequency(
            counts_df.select(pair, "n_docs", "is_best"), max_broadcast_pairs
        )
        frequent_bc = counts_df.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in frequent.sort_by("pair")]
        )
        token_bytes = self.token_bytes

        def compute_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            id_strings = build_id_strings(max(map(len, token_bytes)))
            for doc_id, groups in _iter_aligned_batches(batches, token_bytes):
                stats = {
                    **groups.sizes(),
                    **_compute_link_stats(
                        groups.links(), len(doc_id), *frequent_bc.value
                    ),
                }
                yield pa.record_batch(
                    {"doc_id": doc_id, **stats, "groups": groups.spelled(id_strings)}
                )

        numeric_cols = (
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
        )
        schema = [
            *(f"{name} long" for name in numeric_cols),
            "others array<struct<pair: long, n: long>>",
            "groups string",
        ]
        stats_df = self.encoded.mapInArrow(compute_stats, ", ".join(schema)).withColumn(
            "groups", transform_groups(col("groups"))
        )
        return (
            stats_df if rare_df is None else _add_rare_link_stats(stats_df, rare_df)
        ).select(*numeric_cols, "groups")


@dataclass(frozen=True)
class TokenBatch:
    """One tokenizer's flattened token ``ids`` for a batch of documents, with document and group offsets."""

    ids: np.ndarray
    doc_offsets: np.ndarray
    group_offsets: np.ndarray

    def of_groups(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids in the given groups and the group index of each token."""
        starts = self.group_offsets[groups]
        sizes = self.group_offsets[groups + 1] - starts
        return self.ids[concat_ranges(starts, sizes)], np.repeat(groups, sizes)

    def counted(
        self, groups: np.ndarray, group_keys: np.ndarray, name: str
    ) -> pa.Table:
        """Count tokens by group and id, returning the columns ``key``, ``<name>`` (the id) and ``n_<name>``."""
        ids, group_indices = self.of_groups(groups)
        counts = _aggregate_by_key(
            pa.table({"key": group_keys[group_indices], name: ids}),
            ["key", name],
            ([], "count_all"),
        )
        return counts.rename_columns({"count_all": f"n_{name}"})


@dataclass(frozen=True)
class AlignedGroups:
    """Aligned tokens for a batch of documents.

    Each group key packs the document index into its high 32 bits and the group's end offset into its low 32 bits.
    """

    a: TokenBatch
    b: TokenBatch
    keys: np.ndarray

    @classmethod
    def of(
        cls, lists: list[pa.Array], token_bytes: tuple[pa.Array, pa.Array]
    ) -> AlignedGroups:
        """Align each document's A ids with its B ids. Both lists must decode to the same bytes."""
        end_keys = list(map(_end_offset_keys, lists, token_bytes))
        a, b = (
            pa.table({"key": keys, "stop": np.arange(1, len(keys) + 1, dtype="i4")})
            for keys in end_keys
        )
        boundaries = a.join(
            b,
            "key",
            join_type="inner",
            left_suffix="_a",
            right_suffix="_b",
            use_threads=False,
        )
        # Tokens on both sides are ordered by key, so sorting each column independently preserves the pairing.
        group_offsets = [
            np.append(0, np.sort(boundaries[stop_col].to_numpy()))
            for stop_col in ("stop_a", "stop_b")
        ]
        sides = zip(lists, group_offsets, strict=True)
        a, b = (
            TokenBatch(ids.flatten().to_numpy(), ids.offsets.to_numpy(), offsets)
            for ids, offsets in sides
        )
        return cls(a, b, end_keys[0].to_numpy()[group_offsets[0][1:] - 1])

    def sizes(self) -> dict[str, np.ndarray]:
        n_a, n_b = (
            np.diff(side.doc_offsets).astype(np.int64) for side in (self.a, self.b)
        )
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.diff(
                np.searchsorted(self.a.group_offsets, self.a.doc_offsets)
            ),
        }

    def links(self) -> pa.Table:
        """Return rows of document index ``doc``, packed id ``pair`` and link count ``n``. Pairs may repeat.

        Most groups have a single token on one side, which links to every token on the other. The remaining groups
        are pre-aggregated by id and then joined on the group key, because a repeated syllable can form a single group
        of unbounded length.
        """
        a, b = self.a, self.b
        is_single_a, is_single_b = (np.diff(side.group_offsets) == 1 for side in (a, b))
        b_ids, single_a_groups = b.of_groups(np.flatnonzero(is_single_a))
        a_ids, single_b_groups = a.of_groups(np.flatnonzero(is_single_b & ~is_single_a))
        many_to_many = np.flatnonzero(~is_single_a & ~is_single_b)
        left = a.counted(many_to_many, self.keys, "a")
        right = b.counted(many_to_many, self.keys, "b")
        joined = left.join(right, "key", join_type="inner", use_threads=False)

        key = np.concatenate(
            [self.keys[single_a_groups], self.keys[single_b_groups], joined["key"]]
        )
        pair = (
            np.concatenate(
                [a.ids[a.group_offsets[single_a_groups]], a_ids, joined["a"]],
                dtype=np.int64,
            )
            << _ID_BITS
        )
        pair |= np.concatenate(
            [b_ids, b.ids[b.group_offsets[single_b_groups]], joined["b"]]
        )
        n = np.append(
            np.ones(len(single_a_groups) + len(single_b_groups), np.int64),
            pc.multiply(joined["n_a"], joined["n_b"]),
        )
        return pa.table({"doc": key >> 32, "pair": pair, "n": n})

    def documents_by_pair(self) -> pa.Table:
        """Return the document frequency ``n`` of each linked id ``pair``."""
        links = self.links()
        distinct_doc_pairs = pc.unique(
            pc.add(pc.shift_left(links["doc"], 2 * _ID_BITS), links["pair"])
        )
        pairs = pa.table(
            {"pair": pc.bit_wise_and(distinct_doc_pairs, (1 << 2 * _ID_BITS) - 1)}
        )
        return _aggregate_by_key(pairs, ["pair"], ([], "count_all")).rename_columns(
            ["pair", "n"]
        )

    def spelled(self, id_strings: pa.Array) -> pa.Array:
        """Serialize each document's groups to a string, using the lookup table from ``build_id_strings``."""
        a, b = self.a, self.b
        sizes = np.column_stack(
            [np.diff(a.group_offsets), np.diff(b.group_offsets)]
        ).ravel()
        is_a_token = np.repeat(np.tile([True, False], len(self.keys)), sizes)
        indices = np.empty(len(is_a_token), np.int32)
        doc_offsets = a.doc_offsets + b.doc_offsets
        indices[np.flatnonzero(is_a_token)], indices[np.flatnonzero(~is_a_token)] = (
            a.ids,
            b.ids,
        )
        indices *= 4
        # Boundaries are nested: a document end is also a group end, which is also the end of a side.
        # Each level advances the lookup index to the next delimiter.
        for stops in (
            np.cumsum(sizes),
            (a.group_offsets + b.group_offsets)[1:],
            np.unique(doc_offsets)[1:],
        ):
            indices[stops - 1] += 1
        parts = TextBuffer.of(id_strings.take(indices))
        return (
            TextBuffer(parts.data, parts.offsets[doc_offsets])
            .to_arrow()
            .cast(pa.string())
        )


def merge_link_counts(
    count_dfs: Sequence[DataFrame], removed: Sequence[DataFrame] = ()
) -> DataFrame:
    """Sum the ``link_counts`` of several corpus shards and subtract those of ``removed`` documents.

    All inputs must come from the same two tokenizers. No text is re-encoded, and pairs with no remaining documents
    are dropped.
    """
    deltas = [df.select("a_id", "b_id", "n_docs") for df in count_dfs]
    deltas += [df.selectExpr("a_id", "b_id", "-n_docs AS n_docs") for df in removed]
    totals_df = (
        reduce(DataFrame.union, deltas)
        .groupBy("a_id", "b_id")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    return _with_best_flag(totals_df.filter("n_docs > 0"))


def build_id_strings(n_ids: int) -> pa.Array:
    """Build a lookup table with four strings per id, one per delimiter.

    In order, they are used within a side, at the end of side A, at the end of a group and at the end of a document.
    """
    return pa.array(
        [
            f"{token_id}{sep}"
            for token_id in range(n_ids)
            for sep in (",", "|", ";", "")
        ],
        pa.large_binary(),
    )


def _with_best_flag(totals_df: DataFrame) -> DataFrame:
    counts_df = materialize(totals_df)
    # Small enough to broadcast: at most one row per vocabulary id.
    max_counts_df = broadcast(
        counts_df.groupBy("a_id").agg(F.max("n_docs").alias("highest"))
    )
    return materialize(
        counts_df.join(max_counts_df, "a_id").selectExpr(
            *counts_df.columns, "n_docs = highest AS is_best"
        )
    )


def _end_offset_keys(lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Return a join key per token: the document index in the high 32 bits, its end offset within it in the low 32."""
    cumulative_bytes = pc.cumulative_sum(token_bytes.take(pc.list_flatten(lists)))
    doc_starts = pa.concat_arrays([pa.array([0]), cumulative_bytes]).take(
        lists.offsets[:-1]
    )
    key_adjustments = pc.subtract(np.arange(len(lists)) << 32, doc_starts)
    return pc.add(cumulative_bytes, key_adjustments.take(pc.list_parent_indices(lists)))


def _aggregate_by_key(rows: pa.Table, key: list[str], aggregation: tuple) -> pa.Table:
    return rows.group_by(key, use_threads=False).aggregate([aggregation])


def _id_dtype(token_bytes: pa.Array) -> np.dtype:
    return np.min_scalar_type(len(token_bytes) - 1).newbyteorder("<")


def _pack_ids(lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    """Pack each id list into a binary value, which Spark copies in bulk rather than element by element."""
    ids = lists.flatten().to_numpy().astype(_id_dtype(token_bytes))
    return (
        TextBuffer(
            ids.tobytes(), lists.offsets.to_numpy().astype(np.int64) * ids.itemsize
        )
        .to_arrow()
        .cast(pa.binary())
    )


def _unpack_ids(column: pa.Array, token_bytes: pa.Array) -> pa.Array:
    packed = TextBuffer.of(column)
    dtype = _id_dtype(token_bytes)
    return to_list_array(
        np.frombuffer(packed.data, dtype), packed.offsets // dtype.itemsize
    )


def _iter_aligned_batches(
    batches: Iterator[pa.RecordBatch], token_bytes: tuple[pa.Array, pa.Array]
) -> Iterator[tuple[pa.Array, AlignedGroups]]:
    """Yield the ``doc_id`` array and the alignment for each sub-batch of encoded documents."""
    for batch in batches:
        sizes = sum(pc.binary_length(batch[side]).to_numpy() for side in "ab") + 1
        starts = np.flatnonzero(
            np.diff(sizes_to_offsets(sizes)[:-1] // _ALIGNED_BYTES, prepend=-1)
        )
        for start, stop in pairwise([*starts.tolist(), len(batch)]):
            doc_id, *sides = batch[start:stop].columns
            yield doc_id, AlignedGroups.of(
                list(map(_unpack_ids, sides, token_bytes)), token_bytes
            )


def _split_by_frequency(
    counts_df: DataFrame, max_pairs: int
) -> tuple[pa.Table, DataFrame | None]:
    """Return up to ``max_pairs`` of the most frequent pairs, and the remaining pairs or ``None`` if there are none.

    The remaining pairs contain no hot keys.
    """
    frequency_bucket = floor(4 * log2("n_docs"))
    capacity = max_pairs
    for bucket, n_pairs in sorted(
        counts_df.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (capacity := capacity - n_pairs) < 0:
            return counts_df.filter(
                frequency_bucket > bucket
            ).toArrow(), counts_df.filter(frequency_bucket <= bucket)
    return counts_df.toArrow(), None


def _compute_link_stats(
    links: pa.Table,
    n_documents: int,
    sorted_pairs: np.ndarray,
    n_docs: np.ndarray,
    is_best: np.ndarray,
) -> dict[str, pa.Array | np.ndarray]:
    """Compute per-document link statistics by looking up each link in ``sorted_pairs``.

    Unmatched links count only toward ``n_links`` and are returned in ``others``.
    """
    dict_encoded = links["pair"].combine_chunks().dictionary_encode()
    distinct_pairs = dict_encoded.dictionary.to_numpy()
    codes = dict_encoded.indices.to_numpy()
    positions = np.searchsorted(sorted_pairs, distinct_pairs)
    is_matched = positions < len(sorted_pairs)
    is_matched[is_matched] = (
        sorted_pairs[positions[is_matched]] == distinct_pairs[is_matched]
    )
    weights = np.zeros((2, len(distinct_pairs)), np.int64)
    weights[:, is_matched] = (
        is_best[positions[is_matched]],
        n_docs[positions[is_matched]],
    )

    doc_indices = links["doc"].to_numpy()
    n = links["n"].to_numpy()
    stats = {}
    for name, values in (
        ("n_links", n),
        ("n_best", n * weights[0].take(codes)),
        ("count_sum", n * weights[1].take(codes)),
    ):
        stats[name] = np.zeros(n_documents, np.int64)
        np.add.at(stats[name], doc_indices, values)
    unmatched = _aggregate_by_key(
        links.filter(~is_matched.take(codes)), ["doc", "pair"], ("n", "sum")
    ).sort_by("doc")
    entries = pa.StructArray.from_arrays(
        [unmatched[name].combine_chunks() for name in ("pair", "n_sum")], ["pair", "n"]
    )
    return stats | {
        "others": to_list_array(
            entries,
            np.searchsorted(unmatched["doc"].to_numpy(), range(n_documents + 1)),
        )
    }


def _add_rare_link_stats(rows: DataFrame, rare_df: DataFrame) -> DataFrame:
    rows = materialize(rows.withColumn("row", monotonically_increasing_id()))
    links_df = join_lookup_tables(
        rows.select("row", inline("others")), {"pair": rare_df}, "row", how="inner"
    )
    rare_stats_df = links_df.groupBy("row").agg(
        expr("sum(IF(is_best, n, 0)) AS best"), expr("sum(n * n_docs) AS total")
    )
    updated_cols = {
        "n_best": expr("n_best + coalesce(best, 0)"),
        "count_sum": expr("count_sum + coalesce(total, 0)"),
    }
    return rows.join(rare_stats_df, "row", "left").withColumns(updated_cols)
