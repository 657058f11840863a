"""Top-k search over sharded posting lists for a tile of users, in upper-bound order with early termination."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator

from clipwise.functions.matrices import row_batches

_TAGS_PER_BATCH = 1 << 21

# Bit widths of the video number and the shared-tag count when a match is packed into one integer.
_VIDEO_BITS, _SHARED_BITS = 40, 23


def search_shard(
    user_tags: pa.Table, shard: pa.Table, k: int, comparisons: Accumulator | None = None
) -> pa.Table:
    """Return each user's top ``k`` videos in ``shard`` that outrank the user's threshold.

    ``user_tags`` has the columns (user_id, tag, floor, floor_id). The last two are the shared-tag count and the
    video ID of the match to outrank.
    """
    postings = _PostingLists(shard)
    user_tags = user_tags.sort_by([("user_id", "ascending"), ("tag", "ascending")])
    user = (
        user_tags["user_id"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    tag = np.searchsorted(postings.names, user_tags["tag"])
    users = user_tags.take(np.unique(user, return_index=True)[1])
    thresholds = postings.cost(
        users["floor"].to_numpy(),
        np.searchsorted(postings.video_ids, users["floor_id"]),
    )

    hits = [np.empty((3, 0), np.int64)]
    for batch in row_batches(
        len(users), max(len(postings.names), 32 * k), max_values=1 << 23
    ):
        batch_rows = slice(*np.searchsorted(user, [batch.start, batch.stop]))
        search = _TopKSearch(
            postings,
            user[batch_rows] - batch.start,
            tag[batch_rows],
            thresholds[batch],
            k,
        )
        for user_idx, entry_idx in search.entries_to_read():
            search.compare(user_idx, postings.video[entry_idx])
            if comparisons is not None:
                comparisons.add(len(entry_idx))
        hits.append(search.hits() + [[batch.start], [0], [0]])
    user_no, video_no, n_shared = np.hstack(hits)
    columns = [
        users["user_id"].take(user_no),
        postings.video_ids.take(video_no),
        n_shared.astype(np.int32),
    ]
    return pa.table(columns, names=["user_id", "video_id", "n_shared_tags"])


def search_all_shards(
    user_tags: pa.Table,
    shards: Iterable[pa.Table],
    k: int,
    comparisons: Accumulator | None = None,
) -> pa.Table:
    """Return the top ``k`` videos across ``shards`` for each user in the (user_id, tag) table ``user_tags``.

    Video IDs must be integers starting at 1. A user's k-th best match so far is the threshold for the next shard.
    """
    user_tags = user_tags.sort_by([("user_id", "ascending"), ("tag", "ascending")])
    encoded_users = user_tags["user_id"].combine_chunks().dictionary_encode()
    tag = user_tags["tag"].to_numpy()
    user = encoded_users.indices.to_numpy()
    videos, n_shared = np.zeros((2, len(encoded_users.dictionary), k), np.int64)
    for shard in shards:
        is_indexed, is_in_shard = (
            np.isin(tag, pc.list_flatten(shard[name])) for name in ("listed", "tags")
        )
        if len(rows := np.flatnonzero(is_in_shard & np.isin(user, user[is_indexed]))):
            thresholds = {
                "floor": n_shared[user[rows], -1],
                "floor_id": videos[user[rows], -1],
            }
            hits = search_shard(
                pa.table({"user_id": user[rows], "tag": tag[rows], **thresholds}),
                shard,
                k,
                comparisons,
            )
            _merge_top_k(
                videos, n_shared, *(column.to_numpy() for column in hits.columns)
            )
    user_no, position = filled = np.nonzero(n_shared)
    ranked = {
        "user_id": encoded_users.dictionary.take(user_no),
        "rank_no": (position + 1).astype(np.int32),
    }
    return pa.table(
        {
            **ranked,
            "video_no": videos[filled],
            "n_shared_tags": n_shared[filled].astype(np.int32),
        }
    )


def _merge_top_k(
    videos: np.ndarray,
    n_shared: np.ndarray,
    user: np.ndarray,
    video: np.ndarray,
    n: np.ndarray,
) -> None:
    """Merge matches, sorted by ``user``, into each user's top-k row in place. Zeros mark empty slots."""
    unique_users, starts, row = np.unique(user, return_index=True, return_inverse=True)
    k = videos.shape[1]
    matches = np.pad(
        videos[unique_users] << _SHARED_BITS | n_shared[unique_users], ((0, 0), (k, 0))
    )
    matches[row, np.arange(len(user)) - starts[row]] = video << _SHARED_BITS | n
    video, n = np.divmod(np.sort(matches), 1 << _SHARED_BITS)
    # Keep each video's highest count: any posting list except the rarest shared tag's may undercount.
    is_max_count = np.diff(video, append=-1) != 0
    costs = np.sort(np.where(is_max_count, video - (n << _VIDEO_BITS), 0))[:, :k]
    videos[unique_users], n_shared[unique_users] = costs & ((1 << _VIDEO_BITS) - 1), -(
        costs >> _VIDEO_BITS
    )


class _PostingLists:
    """An inverted index over one shard, with videos numbered in ID order.

    Entries are grouped into runs by tag and suffix length (the number of the video's tags from that tag onward).
    Each run is sorted by video.
    """

    def __init__(self, shard: pa.Table):
        shard = shard.sort_by("video_id")
        tags, indexed_tags = (
            shard[name].combine_chunks() for name in ("tags", "listed")
        )
        self.video_ids = shard["video_id"]
        self.stride = len(shard) + 1
        self.offsets = tags.offsets.to_numpy()
        self.names, self.tags = np.unique(tags.flatten(), return_inverse=True)
        self.sizes = np.diff(self.offsets)

        tag_video, video = (
            pc.list_parent_indices(column).to_numpy() for column in (tags, indexed_tags)
        )
        tag = np.searchsorted(self.names, indexed_tags.flatten())
        suffix_len = self.offsets[video + 1] - np.searchsorted(
            tag_video << 32 | self.tags, video << 32 | tag
        )
        order = np.lexsort((video, suffix_len, tag))
        runs, self.run_starts, run = np.unique(
            (tag << 32 | suffix_len)[order], return_index=True, return_inverse=True
        )
        self.run_tags, self.run_rooms = np.divmod(runs, 1 << 32)
        self.video, self.keys = video[order], run * self.stride + video[order]
        self.tags_before = np.append(0, np.cumsum(self.sizes[self.video]))

    def cost(self, n_shared: np.ndarray | int, video: np.ndarray | int) -> np.ndarray:
        """Return an integer sort key that orders by shared-tag count descending, then by video ascending."""
        return video - np.int64(self.stride) * n_shared


class _TopKSearch:
    """Tracks the top-k matches for a batch of users, and each user's cost threshold for accepting a new match."""

    def __init__(
        self,
        postings: _PostingLists,
        user: np.ndarray,
        tag: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ):
        self.lists = postings
        self.user = user
        self.tag = tag
        self.floors = thresholds
        self.k = k
        self.likes = np.zeros((len(thresholds), len(postings.names)), bool)
        self.likes[user, tag] = True
        # Each match is packed into one integer that sorts by user, then by cost.
        self.span = postings.stride * int(postings.sizes.max())
        self.best = np.empty(0, np.int64)

    def entries_to_read(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (user, entry) index arrays, scanning runs in doubling steps so thresholds can tighten in between."""
        postings = self.lists
        suffix_len = np.searchsorted(self.user, self.user, "right") - np.arange(
            len(self.user)
        )
        first, stop = (
            np.searchsorted(postings.run_tags, self.tag, side)
            for side in ("left", "right")
        )
        row, runs = _expand_ranges(first, stop - first)
        upper_bounds = np.minimum(suffix_len[row], postings.run_rooms[runs])
        for bound in np.unique(upper_bounds)[::-1]:
            user = self.user[row[upper_bounds == bound]]
            run = runs[upper_bounds == bound]
            step = self.k
            start = postings.run_starts[run]
            while len(user):
                video_cutoff = (self.floors[user] - postings.cost(bound, 0)).clip(
                    0, postings.stride
                )
                end = np.searchsorted(
                    postings.keys, run * postings.stride + video_cutoff
                )
                stop = end.clip(start, start + step)
                batch_ids = (
                    np.cumsum(postings.tags_before[stop] - postings.tags_before[start])
                    // _TAGS_PER_BATCH
                )
                for batch in np.split(
                    np.arange(len(user)), np.flatnonzero(np.diff(batch_ids)) + 1
                ):
                    range_idx, entry_idx = _expand_ranges(
                        start[batch], stop[batch] - start[batch]
                    )
                    yield user[batch][range_idx], entry_idx
                user = user[stop < end]
                run = run[stop < end]
                start = stop[stop < end]
                step = 2 * step

    def compare(self, user: np.ndarray, video: np.ndarray) -> None:
        postings = self.lists
        pair, pos = _expand_ranges(postings.offsets[video], postings.sizes[video])
        cost = postings.cost(
            np.bincount(
                pair[self.likes[user[pair], postings.tags[pos]]], minlength=len(user)
            ),
            video,
        )
        if (is_better := cost < self.floors[user]).any():
            matches = np.sort(
                np.append(self.best, ((user + 1) * self.span + cost)[is_better])
            )
            matches = matches[np.diff(matches, prepend=-1) > 0]
            user_idx = matches // self.span
            rank = (
                np.arange(1, len(user_idx) + 1)
                - np.searchsorted(user_idx, np.arange(len(self.floors)))[user_idx]
            )
            self.best = matches[rank <= self.k]
            self.floors[user_idx[rank == self.k]] = (
                matches[rank == self.k] % self.span - self.span
            )

    def hits(self) -> np.ndarray:
        """Return an array with three rows: user indices, video indices and shared-tag counts."""
        user, remainder = np.divmod(self.best, self.span)
        neg_n_shared, video = np.divmod(remainder - self.span, self.lists.stride)
        return np.stack([user, video, -neg_n_shared])


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate every ``range(start, start + size)`` and return each element's range index and value."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, (starts + sizes - np.cumsum(sizes))[range_idx] + np.arange(
        len(range_idx)
    )
