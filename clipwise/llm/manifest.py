"""A Merkle manifest of a dataset: a root hash that commits to every row, plus an inclusion proof for each row.

Each group of rows has its own tree, and the group subroots are the leaves of a top-level tree. Each level is built
with a pivot: conditional aggregates spread a parent's children across ``fanout`` columns. Hashing all the columns
gives the parent, and a child's siblings are the columns other than its own.

One shuffle co-locates blocks of a few dozen consecutive nodes, whose levels are then pivoted without further shuffles.
As a result, large groups are spread over many tasks, only digests are shuffled, and each row's proof is assembled in
the task that uses it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    transform,
)

from clipwise.operators.joins import KEY_BYTES, join_lookup_tables, with_join_hint
from clipwise.session import get_target_parallelism
from clipwise.sources.scratch import materialize
from clipwise.sources.store import Store

# Target block size. A block spans as many full levels as fit in this many nodes, and always at least one.
_BLOCK_NODES = 64

# A proof has one step per level, bottom-up. Each step holds the concatenated digests of the left and right siblings.
_EMPTY_PROOF = "CAST(array() AS array<struct<before: string, after: string>>)"


@dataclass(frozen=True)
class MerkleLayout:
    """Tree configuration: the ``columns`` hashed into each leaf, the sort and grouping columns, and the fanout."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "lang"
    fanout: int = 2

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("a parent needs at least two children")

    def leaf(self) -> Column:
        """Return the SHA-256 of a row's values, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
        values = (col(name).cast("string") for name in self.columns)
        fields = (
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        )
        return sha2(concat(*fields), 256)

    def tree(self) -> Column:
        """Return the key of a row's tree. It is never null and preserves the sort order of the groups."""
        return coalesce(
            concat(lit("+"), col(self.group_column).cast("string")), lit("")
        ).alias("tree")


@dataclass(frozen=True)
class Manifest:
    """The ``leaves`` with their positions, and the ``blocks`` with a proof from each block root to the global root."""

    layout: MerkleLayout
    leaves: DataFrame
    blocks: DataFrame

    @classmethod
    def build(cls, rows: DataFrame, layout: MerkleLayout = MerkleLayout()) -> Manifest:
        """Build a manifest in a single scan of ``rows``.

        Leaves are sorted by id (nulls first), then by digest, and each duplicate row gets its own leaf. Groups are
        sorted in byte order, nulls first. The last parent of a level may have fewer children, even just one, but a
        level with a single node is the root of its tree. Text is hashed as stored, without truncation, and null hashes
        differently from an empty string. Columns outside the layout are ignored. Empty input produces a manifest with
        no leaves and no root.
        """
        leaves = _with_group_positions(
            _hash_leaves(rows, layout, layout.tree()), "tree", ["id", "digest"]
        )
        block_roots = materialize(_blocks(leaves, layout.fanout).drop("members"))
        return cls(
            layout,
            leaves,
            _with_proofs(
                block_roots,
                layout.fanout,
                partial(_merge_subroots, fanout=layout.fanout),
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        store = Store(spark, folder)
        leaves = store.read("leaves")
        blocks = store.read("blocks")
        return cls(MerkleLayout(**store.notes["layout"]), leaves, blocks)

    def save(self, folder: str) -> None:
        """Write both tables, the layout and the root in one commit."""
        store = Store(self.leaves.sparkSession, folder)
        store.replace("leaves", self.leaves)
        store.replace("blocks", self.blocks)
        store.commit(layout=asdict(self.layout), root=self.root())

    def updated(self, rows: DataFrame, removed: DataFrame | None = None) -> Manifest:
        """Apply upserts and deletes incrementally, matching a full ``build`` without reading the unchanged rows.

        Deletes every leaf whose id appears in ``rows`` or ``removed`` (null-safe), then inserts all of ``rows``.
        Unknown ids delete nothing. Within each group, full blocks before the first change keep their positions and
        roots, so appending higher ids only sorts and hashes the new leaves and those of one existing block.
        """
        layout, fanout = self.layout, self.layout.fanout
        block_size = fanout ** _count_block_levels(fanout)
        added = _hash_leaves(rows, layout, layout.tree())
        ids = (
            added.select("id")
            if removed is None
            else added.select("id").union(removed.select(layout.id_column))
        )
        ids, id_matches = with_join_hint(
            materialize(ids.distinct().toDF("named"))
        ), expr("id <=> named")
        retained, deleted = (
            self.leaves.drop("width").join(ids, id_matches, how)
            for how in ("left_anti", "left_semi")
        )
        current = materialize(retained.unionByName(added, allowMissingColumns=True))
        tree_stats = _count_unchanged_leaves(
            current, deleted.unionByName(added, allowMissingColumns=True), block_size
        )

        with_stats = _with_tree_metadata(current, tree_stats)
        is_unchanged = expr("(position < n_settled) IS TRUE")
        reindexed = _with_group_positions(
            with_stats.filter(~is_unchanged).drop("position"), "tree", ["id", "digest"]
        )
        reindexed = reindexed.selectExpr(
            *added.columns, "n_settled + position AS position", "n_leaves AS width"
        )
        leaves = (
            with_stats.filter(is_unchanged)
            .selectExpr(*added.columns, "position", "n_leaves AS width")
            .union(reindexed)
        )

        block_roots = _with_tree_metadata(self.blocks, tree_stats).filter(
            f"position < n_settled div {block_size}"
        )
        n_blocks = f"(n_leaves + {block_size - 1}) div {block_size} AS width"
        block_roots = block_roots.selectExpr(
            "tree", "position", n_blocks, "digest"
        ).union(_blocks(reindexed, fanout).drop("members"))
        blocks = _with_proofs(
            materialize(block_roots), fanout, partial(_merge_subroots, fanout=fanout)
        )
        return Manifest(layout, materialize(leaves), blocks)

    def root(self) -> str | None:
        return next((block.root for block in self.blocks.select("root").take(1)), None)

    def proofs(self, of: DataFrame | None = None) -> DataFrame:
        """Return each row's id, ``leaf`` hash, group ``subroot``, ``root`` and inclusion ``proof``.

        If ``of`` is given, only rows matching its ids (null-safe) are returned and only their blocks are hashed. The
        requested ids are deduplicated, and unknown ids produce no rows.
        """
        leaves, fanout = self.leaves, self.layout.fanout
        if of is not None:
            ids = materialize(
                of.select(col(self.layout.id_column).alias("wanted")).distinct()
            )
            id_matches = expr("id <=> wanted")
            with_block = leaves.withColumn(
                "block", expr(f"position div {fanout ** _count_block_levels(fanout)}")
            )
            block_keys = (
                with_block.join(ids, id_matches, "left_semi")
                .select("tree", "block")
                .distinct()
            )
            leaves = with_block.join(block_keys, block_keys.columns, "left_semi").drop(
                "block"
            )
        leaf_proofs = _expand_block_proofs(_blocks(leaves, fanout), self.blocks)
        leaf_proofs = (
            leaf_proofs
            if of is None
            else leaf_proofs.join(ids, id_matches, "left_semi")
        )
        return leaf_proofs.select(*self._id_and_leaf(), "subroot", "root", "proof")

    def verify(self, rows: DataFrame) -> DataFrame:
        """Return ``proofs`` plus the ``folded_root`` recomputed from each row in ``rows`` and a ``verified`` flag.

        Rows are joined to leaves on id, with duplicate or null ids matched in digest order. A leaf with no matching row
        has a null folded root, and a row missing from the manifest has only its id. Both fail verification.
        """
        actual = _hash_leaves(rows, self.layout).selectExpr(
            "id AS found_id", "copy_no AS found_no", "digest AS found"
        )
        joined = self.leaves.join(
            actual, expr("id <=> found_id AND copy_no = found_no"), "full"
        )
        joined = materialize(
            joined.withColumn("id", coalesce("id", "found_id")).drop(
                "found_id", "copy_no", "found_no"
            )
        )
        leaf_proofs = _expand_block_proofs(
            _blocks(joined.filter("digest IS NOT NULL"), self.layout.fanout),
            self.blocks,
        )
        return (
            leaf_proofs.withColumn("folded_root", fold(col("found"), col("proof")))
            .unionByName(joined.filter("digest IS NULL"), allowMissingColumns=True)
            .select(*self._id_and_leaf(), "subroot", "root", "proof", "folded_root")
            .withColumn("verified", expr("(folded_root = root) IS TRUE"))
        )

    def _id_and_leaf(self) -> list[Column]:
        return [col("id").alias(self.layout.id_column), col("digest").alias("leaf")]


def fold(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a ``leaf`` hash and its ``proof``."""
    return aggregate(
        proof,
        leaf,
        lambda digest, step: sha2(concat(step["before"], digest, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all sibling digests in ``proof``, concatenated level by level, left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["before"], step["after"])), ""
        ),
        256,
    )


def _hash_leaves(
    rows: DataFrame, layout: MerkleLayout, *extra_cols: Column
) -> DataFrame:
    """Return each row's ``id``, leaf ``digest`` and ``copy_no``, its index among the rows with the same id."""
    hashed = materialize(
        rows.select(
            col(layout.id_column).alias("id"),
            layout.leaf().alias("digest"),
            *extra_cols,
        )
    )
    if hashed.groupBy("id").count().filter("count > 1").isEmpty():
        return hashed.withColumn("copy_no", lit(0).cast("long"))
    numbered = _with_group_positions(
        hashed.withColumn("same_id", array("id")), "same_id", ["digest"]
    )
    return numbered.select(*hashed.columns, col("position").alias("copy_no"))


def _with_group_positions(
    rows: DataFrame, group_col: str, order_by: list[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the group size as ``width``.

    ``group_col`` must be non-null. Rows are sorted into evenly sized range partitions, which split large groups to
    avoid skew. The running total is computed only over the per-partition counts.
    """
    sort_keys = [group_col, *order_by, "serial"]
    partitioned = rows.withColumn(
        "serial", monotonically_increasing_id()
    ).repartitionByRange(*sort_keys)
    index_cols = {
        "serial": monotonically_increasing_id(),
        "range": spark_partition_id(),
    }
    partitioned = materialize(
        partitioned.sortWithinPartitions(*sort_keys).withColumns(index_cols)
    )

    stats = partitioned.groupBy(group_col, "range").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    window = Window.partitionBy(group_col)
    offset = F.sum("size").over(window.orderBy("range")) - 1 - col("last")
    stats = stats.select(
        group_col,
        "range",
        offset.alias("shift"),
        F.sum("size").over(window).alias("width"),
    )
    join_key = (group_col, "range")
    joined = join_lookup_tables(
        partitioned,
        {join_key: materialize(stats)},
        "serial",
        how="inner",
        row_bytes={join_key: KEY_BYTES},
    )
    return materialize(
        joined.select(*rows.columns, expr("serial + shift AS position"), "width")
    )


def _count_unchanged_leaves(
    leaves: DataFrame, changes: DataFrame, block_size: int
) -> DataFrame:
    """Count each tree's leaves (``n_leaves``) and those in full blocks before its first change (``n_settled``)."""
    first_changes = materialize(
        changes.groupBy("tree").agg(F.min(struct("id")).alias("first_change"))
    )
    n_before = "count_if(first_change IS NULL OR struct(id) < first_change)"
    aggs = expr("count(*) AS n_leaves"), expr(
        f"{n_before} div {block_size} * {block_size} AS n_settled"
    )
    return materialize(
        _with_tree_metadata(leaves, first_changes).groupBy("tree").agg(*aggs)
    )


def _with_tree_metadata(nodes: DataFrame, tree_metadata: DataFrame) -> DataFrame:
    return join_lookup_tables(
        nodes, {"tree": tree_metadata}, "digest", row_bytes={"tree": KEY_BYTES}
    )


def _build_parent_level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Pivot ``nodes`` into their parent level, appending each child's siblings to the proofs of its ``members``."""
    digest_cols = [f"digest_{slot}" for slot in range(fanout)]
    pivot_aggs = (
        expr(
            f"any_value({column}) FILTER (WHERE position % {fanout} = {slot}) AS {column}_{slot}"
        )
        for column in ("digest", "members")
        for slot in range(fanout)
    )
    pivoted = nodes.groupBy(
        "tree", "block", "width", expr(f"position div {fanout} AS parent")
    ).agg(*pivot_aggs)

    def concat_sql(columns: list[str]) -> str:
        return f"concat_ws({', '.join(["''", *columns])})"

    def append_siblings(slot: int) -> str:
        step = f"struct({concat_sql(digest_cols[:slot])} AS before, {concat_sql(digest_cols[slot + 1 :])} AS after)"
        member = f"struct(member.node AS node, member.proof || array({step}) AS proof)"
        return f"transform(coalesce(members_{slot}, array()), member -> {member})"

    return pivoted.selectExpr(
        "tree",
        "block",
        "parent AS position",
        f"(width + {fanout - 1}) div {fanout} AS width",
        f"IF(width = 1, digest_0, sha2({concat_sql(digest_cols)}, 256)) AS digest",
        f"IF(width = 1, members_0, {' || '.join(map(append_siblings, range(fanout)))}) AS members",
    )


def _count_block_levels(fanout: int, widest: int = _BLOCK_NODES) -> int:
    return next(
        n for n in count(1) if fanout**n >= widest or fanout ** (n + 1) > _BLOCK_NODES
    )


def _blocks(nodes: DataFrame, fanout: int, widest: int = _BLOCK_NODES) -> DataFrame:
    """Return the root of each block of ``nodes``. ``members`` lists the block's nodes and their proofs to that root."""
    n_levels = _count_block_levels(fanout, widest)
    level = nodes.selectExpr("*", f"position div {fanout**n_levels} AS block")
    level = level.repartition(
        get_target_parallelism(nodes.sparkSession), "tree", "block"
    )
    node_struct = f"struct({', '.join(nodes.columns)})"
    level = level.selectExpr(
        "*", f"array(struct({node_struct} AS node, {_EMPTY_PROOF} AS proof)) AS members"
    )
    for _ in range(n_levels):
        level = _build_parent_level(level, fanout)
    return level.selectExpr("tree", "block AS position", "width", "digest", "members")


def _expand_block_proofs(blocks: DataFrame, block_roots: DataFrame) -> DataFrame:
    """Explode ``blocks`` into nodes, completing each node's ``proof`` and root columns from ``block_roots``."""
    root_cols = [name for name in ("subroot", "root") if name in block_roots.columns]
    block_proofs = block_roots.select("tree", "position", "proof", *root_cols)
    members = blocks.join(block_proofs, ["tree", "position"]).selectExpr(
        "explode(members) AS member", "proof", *root_cols
    )
    return members.selectExpr(
        "member.node.*", "member.proof || proof AS proof", *root_cols
    )


def _with_proofs(
    nodes: DataFrame, fanout: int, root_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Recursively add ``proof`` and root columns to ``nodes``. ``root_fn`` supplies them for each tree's root node."""
    max_width = nodes.agg(F.max("width")).first()[0] or 1
    if max_width == 1:
        return root_fn(nodes)
    blocks = _blocks(nodes, fanout, max_width)
    return materialize(
        _expand_block_proofs(
            blocks, _with_proofs(materialize(blocks.drop("members")), fanout, root_fn)
        )
    )


def _merge_subroots(subroots: DataFrame, fanout: int) -> DataFrame:
    nodes = _with_group_positions(
        subroots.selectExpr("'' AS tree", "tree AS subtree", "digest"),
        "tree",
        ["subtree"],
    )
    proofs = _with_proofs(
        nodes,
        fanout,
        lambda df: df.selectExpr("*", f"{_EMPTY_PROOF} AS proof", "digest AS root"),
    )
    return proofs.selectExpr(
        "subtree AS tree", "0L AS position", "proof", "digest AS subroot", "root"
    )
