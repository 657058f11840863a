"""Retrieval by tag overlap with a user's liked videos.

A join on tag would pair nearly every user with nearly every video that has a common tag. Instead, tags are encoded as
integers, rarest first, and a video is retrieved from the posting list of the rarest tag it shares with a user. The
overlap is then at most the number of tags that either side has from that tag onwards; ``room`` holds this upper bound.
Posting lists are sorted by upper bound and id, so a scan terminates early once no entry can beat the user's ``k``-th
match, and the long lists of their most frequent tags are mostly skipped (as in MaxScore; Turtle and Flood, 1995). The
result is exact.

The posting lists are concatenated and split into shards, which are written once to shared storage. Each task scans the
shards sequentially for a block of users, so a user's tags are shuffled once and ``k`` matches are returned regardless of
the shard count. Tasks emit final output rows. Only results shared by several users are shuffled, to fan them out.

If tasks can't access shared storage, each user is routed to the shards whose posting list segments could improve their
results. The search runs in batches: the first reads the head of each list, and later ones read deeper, using the matches
found so far as a pruning threshold.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sort_array,
    xxhash64,
)

from clipwise.operators.joins import fan_out_join, join_lookup_tables
from clipwise.operators.posting_lists import search_all_shards, search_shard
from clipwise.operators.ranking import with_global_row_number, top_k
from clipwise.operators.tiles import (
    TILE_COLUMN,
    apply_by_group,
    get_tile_count,
    hash_to_tile,
)
from clipwise.session import run_in_parallel
from clipwise.sources.profiles import (
    propagate_row_bound,
    materialize_with_profile,
    get_profile,
)
from clipwise.sources.scratch import materialize
from clipwise.sources.task_files import TaskScratchDir, read_part, write_partition_files

SHARD_ENTRIES = 1 << 16

# Number of (user, tag) rows per tile.
TILE_ROWS = 1 << 18

# Combined number of tags and matches per block of users.
BLOCK_VALUES = 1 << 20

_SHARD_BATCH_GROWTH_FACTOR = 4

# Routing computes a user's overlap bound for this many of their most frequent tags and treats the rest as unbounded.
_RANKED_TAGS = 64


def find_top_tag_matches(
    users: DataFrame,
    interactions: DataFrame,
    videos: DataFrame,
    k: int,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return, for each user, the ``k`` videos that share the most distinct tags with the videos they liked.

    Each distinct tag set is searched once. ``compared`` accumulates the number of user-video tag comparisons.
    """
    spark = users.sparkSession
    tagged = encode_tags_by_rarity(videos)
    (liked, representatives, duplicate_users), (entries, segments) = run_in_parallel(
        spark,
        partial(_deduplicate_tag_sets, users, interactions, tagged),
        partial(posting_lists, tagged, k),
    )
    n_shards, n_depths = (
        1 + (max_index or 0)
        for max_index in segments.agg(F.max("shard"), F.max("depth")).first()
    )
    if n_shards > 1 and (folder := TaskScratchDir.new(spark, "posting-lists")):
        top_matches = _search_stored_shards(
            liked, representatives, entries, tagged, n_shards, folder, k, compared
        )
    else:
        query_tags = materialize_with_profile(
            join_lookup_tables(
                liked, {"user_id": representatives}, "tag", how="left_semi"
            ),
            "user_id",
            "tag",
        )
        top_matches, start_depth, stop_depth = None, 0, 1
        while start_depth < n_depths:
            batch = segments.filter(col("depth").between(start_depth, stop_depth - 1))
            input_jobs = partial(visits, query_tags, batch, top_matches, k), partial(
                _materialize_shard_batch, entries, batch, tagged
            )
            matches = _find_shard_matches(
                *run_in_parallel(spark, *input_jobs), query_tags, k, compared
            )
            # Take the max, because any posting list except that of the rarest shared tag may undercount the overlap.
            matches = (
                matches
                if top_matches is None
                else matches.union(top_matches.drop("rank_no", "is_followed"))
            )
            matches = matches.groupBy("user_id", "video_id").agg(
                F.max("n_shared_tags").alias("n_shared_tags")
            )
            ranked = top_k(matches, ["user_id"], [desc("n_shared_tags"), "video_id"], k)
            top_matches = materialize(ranked.join(representatives, "user_id"))
            start_depth = stop_depth
            stop_depth = stop_depth * _SHARD_BATCH_GROWTH_FACTOR
    shared_matches = top_matches.filter("is_followed").withColumnRenamed(
        "user_id", "leader"
    )
    all_matches = top_matches.unionByName(
        fan_out_join(
            duplicate_users, shared_matches, "leader", spread_by="user_id"
        ).drop("leader")
    )
    return all_matches.select("user_id", "rank_no", "video_id", "n_shared_tags")


def encode_tags_by_rarity(videos: DataFrame) -> DataFrame:
    """Return (video_id, tags) with tags as sorted integer ids, the lowest being the rarest. Omits untagged videos."""
    video_tags = videos.select(
        "video_id", explode(array_distinct("tags")).alias("name")
    ).filter("name != ''")
    tag_ids = materialize(
        with_global_row_number(
            materialize_with_profile(video_tags.groupBy("name").count()),
            ["count", "name"],
        ).drop("count")
    )
    encoded = join_lookup_tables(video_tags, {"name": tag_ids}, spread_by="video_id")
    return materialize(
        encoded.groupBy("video_id").agg(
            sort_array(collect_list("rank_no")).alias("tags")
        )
    )


def posting_lists(tagged: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Build posting list entries (shard, tag, video_id) and segments (shard, tag, depth, most_room, first_id).

    A segment is the part of a posting list within one shard. Only the first ``k`` videos per tag set are indexed.
    """
    indexed_videos = top_k(tagged, ["tags"], ["video_id"], k)
    tag_positions = indexed_videos.selectExpr(
        "video_id", "size(tags) AS n_tags", "posexplode(tags) AS (place, tag)"
    )
    postings = materialize_with_profile(
        tag_positions.selectExpr("tag", "n_tags - place AS room", "video_id")
    )
    shard = expr(f"int((rank_no - 1) div {SHARD_ENTRIES})")
    entries = materialize(
        with_global_row_number(
            postings, ["tag", desc("room"), "video_id"], "long"
        ).withColumn("shard", shard)
    )
    segments = entries.groupBy("shard", "tag").agg(
        F.max("room").alias("most_room"), F.min("video_id").alias("first_id")
    )
    segments = segments.withColumn(
        "depth", expr("shard - min(shard) OVER (PARTITION BY tag)")
    )
    return entries.select("shard", "tag", "video_id"), materialize(segments)


def visits(
    wanted: DataFrame, wave: DataFrame, best: DataFrame | None, k: int
) -> DataFrame:
    """Route users to the shards that could improve their top ``k``, as (user_id, shard, floor, floor_id).

    ``wanted`` holds the query tags, ``wave`` the current batch of segments and ``best`` the top matches so far.
    ``floor`` and ``floor_id`` are the pruning threshold: the score and video id of the user's ``k``-th match.
    """
    if best is None:
        candidates = wanted.selectExpr(
            "*", "int(NULL) AS room", "0 AS floor", "'' AS floor_id"
        )
    else:
        upper_bounds = top_k(
            wanted, ["user_id"], [desc("tag")], _RANKED_TAGS
        ).withColumnRenamed("rank_no", "room")
        thresholds = best.filter(col("rank_no") == k).selectExpr(
            "user_id", "n_shared_tags floor", "video_id floor_id"
        )
        candidates = join_lookup_tables(
            wanted.join(upper_bounds, wanted.columns, "left"),
            {"user_id": thresholds},
            "tag",
            skewed_like=wanted,
        )
        candidates = candidates.fillna({"floor": 0, "floor_id": ""}).filter(
            "room IS NULL OR room >= floor"
        )
    routed = join_lookup_tables(
        candidates, {"tag": wave}, spread_by="user_id", how="inner", skewed_like=wanted
    )
    bounded = routed.withColumn("bound", least("room", "most_room"))
    routes = bounded.filter("bound > floor OR bound = floor AND first_id < floor_id")
    return materialize_with_profile(
        routes.select("user_id", "shard", "floor", "floor_id").distinct(), "user_id"
    )


def _deduplicate_tag_sets(
    users: DataFrame, interactions: DataFrame, tagged: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return liked tags (user_id, tag), representatives (user_id, is_followed) and duplicate users (user_id, leader).

    Users with the same liked tags are represented by the lowest ``user_id``, which ``leader`` refers to.
    ``is_followed`` marks representatives that have duplicates.
    """
    likes = interactions.filter("liked").select("user_id", "video_id")
    lookup_tables = {"user_id": users.select("user_id"), "video_id": tagged}
    valid_likes = join_lookup_tables(
        likes.distinct(),
        lookup_tables,
        spread_by=("user_id", "video_id"),
        how="inner",
        skewed_like=likes,
    )
    liked = materialize_with_profile(
        valid_likes.select("user_id", explode("tags").alias("tag")).distinct(),
        "user_id",
    )

    # A very active user's tags may not fit in one row, so identify each tag set by a 128-bit hash.
    tag_set_hash = array(
        *(bit_xor(xxhash64(lit(seed), "tag")) for seed in range(2))
    ).alias("taste")
    user_hashes = materialize_with_profile(
        liked.groupBy("user_id").agg(tag_set_hash), "taste"
    )
    tag_sets = materialize_with_profile(
        user_hashes.groupBy("taste").agg(
            F.min("user_id").alias("leader"), count("*").alias("n_users")
        )
    )
    representatives = propagate_row_bound(
        tag_sets.selectExpr("leader AS user_id", "n_users > 1 AS is_followed"), tag_sets
    )
    group_members = join_lookup_tables(
        user_hashes,
        {"taste": tag_sets.filter("n_users > 1")},
        spread_by="user_id",
        how="inner",
    )
    return (
        liked,
        representatives,
        materialize_with_profile(
            group_members.filter("user_id != leader").select("user_id", "leader"),
            "leader",
        ),
    )


def _build_shards(entries: DataFrame, tagged: DataFrame) -> DataFrame:
    """Return (shard, video_id, listed, tags) for each video in each shard.

    ``listed`` holds the tags the shard indexes the video under, and ``tags`` the video's tags from the rarest of those on.
    """
    # Repartition by video once so that the aggregation and the following joins share one shuffle.
    grouped = entries.repartition("video_id").groupBy("video_id", "shard")
    videos = grouped.agg(
        collect_list("tag").alias("listed"), F.min("tag").alias("rarest")
    )
    tag_suffix = expr(
        "slice(tags, int(array_position(tags, rarest)), size(tags)) AS tags"
    )
    return videos.join(tagged, "video_id").select(
        "shard", "video_id", "listed", tag_suffix
    )


def _materialize_shard_batch(
    entries: DataFrame, wave: DataFrame, tagged: DataFrame
) -> DataFrame:
    segment_key = ("shard", "tag")
    batch_entries = join_lookup_tables(
        entries,
        {segment_key: wave.select(*segment_key)},
        spread_by="video_id",
        how="left_semi",
    )
    return materialize(_build_shards(batch_entries, tagged))


def _search_stored_shards(
    liked: DataFrame,
    representatives: DataFrame,
    entries: DataFrame,
    tagged: DataFrame,
    n_shards: int,
    folder: TaskScratchDir,
    k: int,
    compared: Accumulator | None,
) -> DataFrame:
    """Return each representative's ranked top ``k`` matches across all shards.

    During the search, video ids are encoded as their position in sort order, which is used to break ties.
    """
    ids = with_global_row_number(
        materialize_with_profile(entries.select("video_id").distinct()),
        ["video_id"],
        "long",
    )
    ids = materialize(ids.withColumnRenamed("rank_no", "video_no"))
    shards = _build_shards(entries, tagged).join(ids, "video_id")
    encoded_shards = shards.selectExpr(
        "shard", "video_no AS video_id", "listed", "tags"
    )
    shard_files = write_partition_files(encoded_shards, n_shards, col("shard"), folder)
    id_files = write_partition_files(
        ids, n_shards, expr(f"int((video_no - 1) div {SHARD_ENTRIES})"), folder
    )
    read_file = partial(read_part, folder=folder)

    def search_block(block: pa.Table) -> pa.Table:
        top_matches = search_all_shards(
            block, map(read_file, shard_files.values()), k, compared
        )
        has_duplicates = pc.is_in(
            top_matches["user_id"], block["user_id"].filter(block["is_followed"])
        )
        return _with_video_ids(
            top_matches, map(read_file, id_files.values())
        ).append_column("is_followed", has_duplicates)

    n_blocks = get_tile_count(
        liked.sparkSession,
        get_profile(liked).n_rows + k * get_profile(representatives).n_rows,
        BLOCK_VALUES,
    )
    # Co-partition both sides by block, so that filtering the tags to the representatives needs no extra shuffle.
    block_id = hash_to_tile(n_blocks, "user_id")
    liked, representatives = (
        df.withColumn(TILE_COLUMN, block_id).repartitionById(n_blocks, TILE_COLUMN)
        for df in (liked, representatives)
    )
    blocks = liked.join(
        representatives.hint("merge"), [TILE_COLUMN, "user_id"]
    ).groupBy(TILE_COLUMN)
    schema = "user_id string, rank_no int, n_shared_tags int, video_id string, is_followed boolean"
    return materialize(blocks.applyInArrow(search_block, schema))


def _with_video_ids(matches: pa.Table, ids: Iterable[pa.Table]) -> pa.Table:
    """Replace ``video_no`` with ``video_id`` in ``matches``, retaining only the referenced rows of each ``ids`` part."""
    video_nos = pc.unique(matches["video_no"])
    id_lookup = pa.concat_tables(
        part.filter(pc.is_in(part["video_no"], video_nos)) for part in ids
    )
    indices = pc.index_in(matches["video_no"], id_lookup["video_no"])
    return matches.drop_columns("video_no").append_column(
        "video_id", id_lookup["video_id"].take(indices)
    )


def _find_shard_matches(
    routes: DataFrame,
    shards: DataFrame,
    wanted: DataFrame,
    k: int,
    compared: Accumulator | None,
) -> DataFrame:
    """Return each routed user's top matches per shard. Only query tags that occur in a shard are sent to it."""
    routed_tags = fan_out_join(
        wanted, routes, "user_id", spread_by="tag", table_spread_by="shard"
    )
    shard_tags = materialize(
        shards.select("shard", explode("tags").alias("tag")).distinct()
    )
    return apply_by_group(
        materialize(
            join_lookup_tables(
                routed_tags,
                {("shard", "tag"): shard_tags},
                spread_by="user_id",
                how="left_semi",
            )
        ),
        shards,
        "shard",
        "user_id",
        TILE_ROWS,
        lambda queries, shard: search_shard(queries, shard, k, compared),
        "user_id string, video_id string, n_shared_tags int",
    )
