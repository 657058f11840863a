"""Exact near-duplicate detection for embeddings using dual-tree traversal of a cover tree.

The upper levels of the tree are stored as DataFrames. A node that is too large for one task is covered by an
epsilon-net of half its radius. In high dimensions this produces thousands of small nodes, which are grouped around a
few centres without being split, until every group is a block of bounded size. Each block builds its own lower levels.
Node pairs are traversed from the root, using joins for the upper levels and in-task traversal for the lower ones. A
pair is pruned when the covering radii rule out any link, and accepted without further comparison when they prove that
all its members link. A block's own radius is a loose bound on the nodes it contains, so the centres and radii of those
nodes are checked first to decide whether two blocks' vectors need to be compared.

Pruning effectiveness depends on the data. For uniformly distributed high-dimensional vectors, no bound rules out a
pair of large nodes, and the cost is quadratic in the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from clipwise.functions.matrices import (
    row_batches,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from clipwise.llm import cover_tree
from clipwise.llm.components import with_component_ids
from clipwise.llm.cover_tree import DISTANCE_TOLERANCE, CoverTree, chord_distance
from clipwise.operators.joins import (
    KEY_BYTES,
    repartition_for_fan_out,
    join_lookup_tables,
)
from clipwise.operators.ranking import with_global_row_number
from clipwise.session import task_slots
from clipwise.sources.scratch import materialize

# Maximum number of scalar values per block, regardless of vector dimension.
MAX_BLOCK_VALUES = 1 << 19
MAX_CHILDREN = 64

# Approximate sample size for building a node's net. Sampling only affects the tree's shape: radii use all members.
_NET_CANDIDATES = 8192
# Minimum average size of the nodes used to prune block pairs. Smaller nodes would not save any work.
_ROUTED_NODE_SIZE = 3
# Approximate number of blocks on each side of a tile. A block is shuffled once per tile rather than once per pair.
_TILE_BLOCKS = 8

_PARTIAL_LINKS_SCHEMA = "row long, n_links long, connected long"


def find_near_duplicates(
    vectors: DataFrame, min_cosine: float = 0.9, block_rows: int = 4096
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each input row of ``vec_id`` and ``embedding``.

    Two rows are linked if their cosine similarity, in double precision, is at least ``min_cosine``. ``component_id``
    is the smallest id in the connected component, and that row is the one kept. Null, empty and zero vectors, and
    vectors containing a null or non-finite value, have no links. Vectors of different dimensions never link. Duplicate
    rows link to each other. A row with a null id gets the id of its component, or null if there is none, and is kept
    only in the latter case. Other columns are ignored, and empty input returns no rows. ``block_rows`` affects only
    the execution plan.
    """
    is_float32 = dict(vectors.select("embedding").dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )
    columns = (
        monotonically_increasing_id().alias("row"),
        when(is_valid, vector).alias("vector"),
    )
    rows = materialize(vectors.select(col("vec_id").cast("long"), *columns))

    links = _find_partial_links(
        rows.select("row", "vector").dropna(), min_cosine, block_rows
    )
    link_counts = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    components = with_component_ids(
        rows.drop("vector"), "row", "vec_id", links.select("row", "connected")
    )
    return components.join(link_counts, "row", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "component_id",
        "vec_id <=> component_id AS kept",
    )


def build_upper_levels(
    members: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes down to block level, and the ``members`` (``row``, ``vector``) with their block as ``node``.

    A node is identified by its path from the root. The first element of the path is the vector dimension.
    """
    members = members.withColumn("node", array(size("vector")))
    origin = expr("array_repeat(0D, node[0])")
    nodes = _compute_node_stats(members.withColumn("distance", lit(1.0))).withColumn(
        "centre", origin
    )
    max_rows = expr(f"greatest(least({block_rows}, {MAX_BLOCK_VALUES} div node[0]), 1)")
    levels, leaves = [], []
    while True:
        levels.append(
            materialize(nodes.withColumn("n_blocks", ceil(col("size") / max_rows)))
        )
        oversized = (
            levels[-1]
            .filter("n_blocks > 1")
            .select("node", "size", "radius", "n_blocks")
        )
        if oversized.isEmpty():
            leaves.append(members.select("row", "vector", "node"))
            return reduce(DataFrame.unionByName, levels), reduce(
                DataFrame.union, leaves
            )
        members = join_lookup_tables(
            members, {"node": oversized}, "row", row_bytes={"node": KEY_BYTES}
        )
        leaves.append(
            members.filter("n_blocks IS NULL").select("row", "vector", "node")
        )
        members, centres = _split_nodes(members.filter("n_blocks IS NOT NULL"))
        nodes = _compute_node_stats(members).join(centres, "node")


def find_candidate_node_pairs(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Return node pairs ``a <= b`` that are fully linked (``whole``), and other block pairs that may contain a link."""
    is_block = col("n_blocks") == 1
    children = nodes.withColumn("above", expr("slice(node, 1, size(node) - 1)"))
    children = children.union(nodes.filter(is_block).withColumn("above", col("node")))
    children = children.select(
        "above", struct("node", "centre", "radius", is_block.alias("is_block"))
    )

    squared_diffs = zip_with(
        "left.centre", "right.centre", lambda x, y: (x - y) * (x - y)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    threshold = float(chord_distance(min_cosine))
    margin = col("left.radius") + col("right.radius") + DISTANCE_TOLERANCE
    pairs = nodes.filter(size("node") == 1).selectExpr("node AS a", "node AS b")
    final_pairs = []
    while not final_pairs or not pairs.isEmpty():
        child_pairs = pairs.join(children.toDF("a", "left"), "a").join(
            children.toDF("b", "right"), "b"
        )
        candidates = child_pairs.filter("left.node <= right.node").filter(
            distance - margin <= threshold
        )
        is_full_match = (distance + margin <= threshold).alias("whole")
        is_final = (is_full_match | expr("left.is_block AND right.is_block")).alias(
            "is_final"
        )
        pairs = materialize(
            candidates.select(
                col("left.node").alias("a"),
                col("right.node").alias("b"),
                is_full_match,
                is_final,
            )
        )
        final_pairs.append(pairs.filter("is_final").drop("is_final"))
        pairs = pairs.filter("NOT is_final").select("a", "b")
    return reduce(DataFrame.union, final_pairs)


def build_blocks(members: DataFrame) -> DataFrame:
    """Return one row per block with its vectors, its lower tree levels and an ``outline`` (a coarse tree level)."""

    def build_block(block: pa.Table) -> pa.Table:
        vectors = (
            block["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block), -1)
        )
        order, depths, radii = cover_tree.build(
            normalize_rows(vectors.astype(np.float64))
        )
        tree = {
            "vectors": [vectors[order].tobytes()],
            "depths": [depths.tobytes()],
            "radii": [radii.tobytes()],
        }
        outline = CoverTree(vectors[order], depths, radii).finest_nodes(
            len(block) // _ROUTED_NODE_SIZE
        )
        tree["outline"] = pa.array(
            [None if outline is None else outline.tobytes()], pa.binary()
        )
        return pa.table(
            {
                "node": block["node"][:1],
                "rows": [block["row"].to_numpy()[order]],
                **tree,
            }
        )

    schema = "node array<int>, rows array<long>, vectors binary, depths binary, radii binary, outline binary"
    return members.groupBy("node").applyInArrow(build_block, schema)


def assign_block_numbers(nodes: DataFrame) -> DataFrame:
    """Return each block's ``node``, ``number`` and ``band``. Bands are balanced by round-robin assignment by size."""
    blocks = nodes.filter("n_blocks = 1").select("node", "size")
    # Each pair of bands forms a tile. Use enough bands to give every task slot a tile.
    n_bands = math.ceil(
        max(
            blocks.count() / _TILE_BLOCKS, math.sqrt(2 * task_slots(nodes.sparkSession))
        )
    )
    numbered = with_global_row_number(blocks, ["size", "node"])
    return materialize(
        numbered.selectExpr("node", "rank_no AS number", f"rank_no % {n_bands} AS band")
    )


def routed_by_nodes(
    pairs: DataFrame, numbers: DataFrame, blocks: DataFrame, min_cosine: float
) -> DataFrame:
    """Prune the block ``pairs`` whose outline radii rule out a link between every pair of their nodes."""
    outlines = materialize(blocks.select("node", "outline").dropna())
    if outlines.limit(2).count() < 2:
        return pairs.select("a", "b")

    def may_link(left: np.ndarray, right: np.ndarray) -> bool:
        lower_bounds = (
            chord_distance(left[:, 1:] @ right[:, 1:].T) - left[:, :1] - right[:, 0]
        )
        return lower_bounds.min() <= chord_distance(min_cosine) + DISTANCE_TOLERANCE

    def prune_pairs(tile: pa.Table) -> pa.Table:
        width = 1 + tile["node"][0][0].as_py()
        nodes = [
            np.frombuffer(raw).reshape(-1, width) for raw in tile["outline"].to_pylist()
        ]
        candidates = np.array(
            [
                (a, b)
                for a, b in _iter_block_pairs(tile)
                if may_link(nodes[a], nodes[b])
            ],
            int,
        ).reshape(-1, 2)
        return pa.table(
            [tile["node"].take(indices) for indices in candidates.T], names=["a", "b"]
        )

    pairs = pairs.select("a", "b")
    outline_keys = outlines.select("node")
    pairs_to_check = pairs.join(outline_keys.toDF("a"), "a", "semi").join(
        outline_keys.toDF("b"), "b", "semi"
    )
    remaining = _in_tiles(
        pairs_to_check, numbers, outlines, prune_pairs, "a array<int>, b array<int>"
    )
    return materialize(
        pairs.join(pairs_to_check, ["a", "b"], "anti").unionByName(remaining)
    )


def _find_partial_links(
    members: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return rows with a partial link count and a row they are ``connected`` to. A row may appear more than once."""
    nodes, members = build_upper_levels(members, block_rows)
    blocks = materialize(build_blocks(members))
    pairs = find_candidate_node_pairs(nodes, min_cosine)
    numbers = assign_block_numbers(nodes)
    block_pairs = routed_by_nodes(
        pairs.filter("NOT whole"), numbers, blocks, min_cosine
    )
    block_links = materialize(
        _link_block_pairs(block_pairs, numbers, blocks, min_cosine)
    )
    return block_links.union(
        materialize(_link_fully_matched_nodes(pairs.filter("whole"), nodes, blocks))
    )


def _compute_node_stats(members: DataFrame) -> DataFrame:
    aggregations = (
        count("*").alias("size"),
        F.min("row").alias("first"),
        F.max("distance").alias("radius"),
    )
    return members.groupBy("node").agg(*aggregations)


def _split_nodes(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign each member to a child of its node. Return the reassigned members and the ``centre`` of each child.

    Child centres are a subset of the net. A member is assigned to the child nearest to its covering net centre, which
    keeps small nodes intact. An uncovered member is assigned to the child nearest to itself. If a child centre is
    dense, the members it does not cover form a second child, which limits the first to half the radius.
    """

    def select_centres(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("draw")
        path, radius, n_blocks = (
            candidates[name][0].as_py() for name in ("node", "radius", "n_blocks")
        )
        points = normalize_rows(to_matrix(candidates["vector"], path[0]))
        n_children = min(2 * n_blocks, MAX_CHILDREN)
        centres, n_covered = np.unique(
            cover_tree.build_greedy_net(points, radius / 2), return_counts=True
        )
        selected = np.argsort(-n_covered, kind="stable")[:n_children]
        cover_radii = np.where(
            2 * n_children * n_covered[selected] >= len(points), radius / 2, np.inf
        )
        net = {
            "n_blocks": [n_blocks],
            "centres": [points[centres[selected]].ravel()],
            "covers": [cover_radii],
        }
        net_indices = np.union1d(centres[selected], centres[n_covered > 1])
        return pa.table(
            {
                "node": candidates["node"][:1],
                **net,
                "net": [points[net_indices].astype(np.float32).tobytes()],
            }
        )

    def assign_children(bucket: pa.Table, net: pa.Table) -> pa.Table:
        path = net["node"][0].as_py()
        cover_radii = net["covers"][0].values.to_numpy()
        centres = net["centres"][0].values.to_numpy().reshape(len(cover_radii), -1)
        points = normalize_rows(to_matrix(bucket["vector"], path[0]))
        net_points = np.frombuffer(net["net"][0].as_buffer(), np.float32).reshape(
            -1, path[0]
        )
        covering_centres = _assign_covering_centres(
            points, net_points, bucket["radius"].to_numpy() / 2
        )
        nearest = (covering_centres @ centres.T).argmax(axis=1)
        distance, centre_distance = (
            np.linalg.norm(vectors - centres[nearest], axis=1)
            for vectors in (points, covering_centres)
        )
        # Identical vectors cannot be separated by distance, so split them into blocks by their salt (``lane``).
        subgroup = np.where(
            bucket["radius"].to_numpy() <= DISTANCE_TOLERANCE,
            bucket["lane"].to_numpy(),
            centre_distance > cover_radii[nearest],
        )
        paths = np.column_stack(
            [np.tile(path, (len(points), 1)), nearest + MAX_CHILDREN * subgroup]
        ).astype(np.int32)
        return pa.table(
            {
                "row": bucket["row"],
                "vector": bucket["vector"],
                "node": to_vectors(paths),
                "distance": distance,
            }
        )

    n_candidates = expr(
        f"greatest(least({_NET_CANDIDATES}, {4 * MAX_BLOCK_VALUES} div node[0]), {MAX_CHILDREN})"
    )
    sampled = members.withColumn("draw", xxhash64("row")).filter(
        pmod("draw", "size") < n_candidates
    )
    nets = "node array<int>, n_blocks long, centres array<double>, covers array<double>, net binary"
    nets = materialize(sampled.groupBy("node").applyInArrow(select_centres, nets))

    n_salts = 2 * col("n_blocks")
    salted = members.select(
        "row",
        "vector",
        "node",
        "radius",
        pmod(xxhash64("row", "node"), n_salts).alias("lane"),
    )
    replicated_nets = nets.withColumn(
        "lane", explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    schema = f"row long, vector {dict(members.dtypes)['vector']}, node array<int>, distance double"
    cogrouped = salted.groupBy("node", "lane").cogroup(
        replicated_nets.groupBy("node", "lane")
    )
    assigned = materialize(cogrouped.applyInArrow(assign_children, schema))

    children = (
        assigned.select("node")
        .distinct()
        .withColumn("above", expr("slice(node, 1, size(node) - 1)"))
    )
    centre = expr(
        f"slice(centres, element_at(node, -1) % {MAX_CHILDREN} * node[0] + 1, node[0])"
    )
    return assigned, children.join(
        nets.withColumnRenamed("node", "above"), "above"
    ).select("node", centre.alias("centre"))


def _assign_covering_centres(
    points: np.ndarray, net: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return each point's nearest centre in ``net`` if it is within the radius, otherwise the point itself."""
    nearest = np.zeros(len(points), int)
    for rows in row_batches(len(points), len(net)):
        nearest[rows] = (points[rows].astype(np.float32) @ net.T).argmax(axis=1)
    is_covered = np.linalg.norm(points - net[nearest], axis=1) <= radii
    return np.where(
        is_covered[:, None], normalize_rows(net[nearest].astype(np.float64)), points
    )


def _in_tiles(
    pairs: DataFrame,
    numbers: DataFrame,
    blocks: DataFrame,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to each tile: the ``blocks`` used by ``pairs`` between two bands. See ``_iter_block_pairs``."""
    pairs = pairs.join(numbers.toDF("a", "left", "a_band"), "a").join(
        numbers.toDF("b", "right", "b_band"), "b"
    )
    pair_sides = pairs.selectExpr(
        "sort_array(array(a_band, b_band)) AS tile",
        "stack(2, a, `left`, `right`, b, `right`, CAST(NULL AS int)) AS (node, number, partner)",
    )
    tile_blocks = pair_sides.groupBy("tile", "node", "number").agg(
        collect_list("partner").alias("partners")
    )
    return (
        repartition_for_fan_out(tile_blocks.join(blocks, "node"), "tile")
        .groupBy("tile")
        .applyInArrow(kernel, schema)
    )


def _iter_block_pairs(tile: pa.Table) -> Iterator[tuple[int, int]]:
    """Yield the row indices of each pair of blocks to compare within a tile."""
    row_by_number = {
        number: row for row, number in enumerate(tile["number"].to_pylist())
    }
    return (
        (row, row_by_number[number])
        for row, partners in enumerate(tile["partners"].to_pylist())
        for number in partners
    )


def _link_block_pairs(
    pairs: DataFrame, numbers: DataFrame, blocks: DataFrame, min_cosine: float
) -> DataFrame:
    def deserialize_tree(block: pa.Table) -> tuple[np.ndarray, CoverTree]:
        rows = block["rows"][0].values.to_numpy()
        dim = block["node"][0][0].as_py()
        vectors, depths, radii = (
            block[name][0].as_buffer() for name in ("vectors", "depths", "radii")
        )
        vectors = np.frombuffer(
            vectors, f"f{len(vectors) // (len(rows) * dim)}"
        ).reshape(-1, dim)
        return rows, CoverTree(
            vectors, np.frombuffer(depths, np.int8), np.frombuffer(radii)
        )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        trees = [deserialize_tree(tile.slice(row, 1)) for row in range(len(tile))]
        links = []
        for a, b in _iter_block_pairs(tile):
            (left_rows, left), (right_rows, right) = trees[a], trees[b]
            rows, (n_links, connected) = np.append(
                left_rows, right_rows
            ), cover_tree.link_trees(left, right, min_cosine)
            if a == b:
                n_links = n_links[: len(left_rows)] - 1
            linked = np.flatnonzero(n_links)
            links.append([rows[linked], n_links[linked], rows[connected[linked]]])
        return pa.table(
            list(np.concatenate(links, axis=1)), names=["row", "n_links", "connected"]
        )

    return _in_tiles(
        pairs, numbers, blocks.drop("outline"), find_tile_links, _PARTIAL_LINKS_SCHEMA
    )


def _link_fully_matched_nodes(
    pairs: DataFrame, nodes: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return partial links for fully linked node pairs.

    Each member gets the other node's size as its link count, excluding itself, and is connected through that node's
    first member.
    """
    symmetric_pairs = pairs.selectExpr("a AS node", "b").union(
        pairs.filter("a != b").select("b", "a")
    )
    partners = symmetric_pairs.join(
        nodes.selectExpr("node AS b", "size", "first AS connected"), "b"
    )
    link_count = F.sum(col("size") - (col("node") == col("b")).cast("long")).alias(
        "n_links"
    )
    node_links = partners.groupBy("node").agg(
        link_count, F.min("connected").alias("connected")
    )

    path_prefixes = expr("transform(node, (step, depth) -> slice(node, 1, depth + 1))")
    block_links = blocks.select("rows", explode(path_prefixes).alias("node")).join(
        node_links, "node"
    )
    node_edges = partners.join(nodes.select("node", "first"), "node").select(
        "first", lit(0), "connected"
    )
    return block_links.select(explode("rows"), "n_links", "connected").union(node_edges)
