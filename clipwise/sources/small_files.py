"""Tiered compaction of the small files produced by jobs that append to their tables on every commit.

Every 16th commit compacts the writes of the last 16 commits, every 256th those of the last 256, and so on. After n
commits, a row has been rewritten at most log16(n) times, and a partition has at most 15 small folders for each base-16
digit of n. Folders that are already large are not rewritten.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

from clipwise.sources import files
from clipwise.sources.store import Store

WRITES_PER_MERGE = 16
LARGE_FOLDER_BYTES = 1 << 30
TARGET_FILE_BYTES = 128 << 20


def compact_small_files(store: Store) -> None:
    """Run any compaction due at the store's next commit. Like any write, it only takes effect once committed."""
    next_version = store.version + 1
    n_commits = next(
        WRITES_PER_MERGE**level
        for level in count()
        if next_version % WRITES_PER_MERGE ** (level + 1)
    )
    if n_commits == 1:
        return
    folders_by_partition = defaultdict(list)
    to_compact = defaultdict(dict)
    for name, partition, folder in store.written_since(next_version - n_commits):
        folders_by_partition[name, partition].append(folder)
    for (name, _), folders in folders_by_partition.items():
        if (
            len(folders) > 1
            and len(small_folders := _find_small_folders(store, folders)) > 1
        ):
            to_compact[name] |= small_folders
    for name, folder_sizes in to_compact.items():
        store.rewrite(
            name,
            list(folder_sizes),
            n_tasks=sum(folder_sizes.values()) // TARGET_FILE_BYTES + 1,
        )


def _find_small_folders(store: Store, folders: list[str]) -> dict[str, int]:
    folder_sizes = {
        folder: files.get_total_bytes(store.spark, f"{store.folder}/{folder}")
        for folder in folders
    }
    return {
        folder: size
        for folder, size in folder_sizes.items()
        if size < LARGE_FOLDER_BYTES
    }
