"""A job's output folder: named Parquet tables that are committed together atomically.

Every write goes to a new subfolder, ``<table>/write=<id>``. A commit is a small JSON manifest in ``_commits``
that lists each table's current subfolders along with the job's progress. Readers use the latest commit, so an
interrupted job leaves the previous output readable, and data and progress are always committed together.
Nothing is overwritten or deleted; ``unused_folders`` lists what a retention policy may remove, and commit
files must be kept. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from clipwise.session import create_local_df, get_observed_metrics
from clipwise.sources import files
from clipwise.sources.profiles import TableProfile, attach_profile

_WRITE = "write"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class _Table:
    schema: dict
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    n_rows: int | None = None

    def folders_of(self, partitions: Iterable[Any]) -> list[str]:
        partition_dirs = {
            f"{self.partition_by}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_dirs
        ]


class Store:
    """A folder's tables as of the latest commit. Writes are visible to this instance immediately, to others on commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version = self._newest_version()
        manifest = (
            json.loads(files.read_bytes(spark, self._commit_path(self.version)))
            if self.version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._texts: dict[str, str] = manifest.get("texts", {})
        self._tables = {
            name: _Table(**table) for name, table in manifest.get("tables", {}).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables or name in self._texts

    def read(self, name: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a table. If ``partitions`` is given, all other partitions are pruned before file listing."""
        if name not in self._tables:
            raise FileNotFoundError(f"{self.folder} holds no table {name!r}")
        table = self._tables[name]
        df = self._scan(
            name, table.folders if partitions is None else table.folders_of(partitions)
        )
        return attach_profile(
            df, None if table.n_rows is None else TableProfile(table.n_rows)
        )

    def read_text(self, name: str) -> str:
        return files.read_bytes(
            self.spark, f"{self.folder}/{self._texts[name]}/{name}"
        ).decode()

    def count(self, name: str) -> int:
        """Return a table's row count, reusing the count recorded at write time if it was written in full."""
        n_rows = self._tables[name].n_rows
        return self.read(name).count() if n_rows is None else n_rows

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Replace the entire table with ``rows``."""
        self._tables[name] = _Table(
            rows.schema.jsonValue(),
            partition_by,
            *self._write(name, rows, partition_by),
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> int:
        """Append ``rows`` without rewriting existing data, and return the number of rows written."""
        folders, n_rows = self._write(name, rows, partition_by)
        table = self._tables.setdefault(
            name, _Table(rows.schema.jsonValue(), partition_by)
        )
        table.folders, table.n_rows = table.folders + folders, None
        return n_rows

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: str, partitions: Iterable[Any]
    ) -> int:
        """Drop ``partitions`` from the table, append ``rows``, and return the number of rows written."""
        stale_folders = (
            set(self._tables[name].folders_of(partitions)) if name in self else set()
        )
        n_rows = self.append(name, rows, partition_by)
        self._tables[name].folders = [
            folder
            for folder in self._tables[name].folders
            if folder not in stale_folders
        ]
        return n_rows

    def route(
        self,
        rows: DataFrame,
        destination: Column,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Append each row to the table named by ``destination`` in a single pass, exposing only that table's columns."""
        all_columns = dict.fromkeys(
            column for columns in columns_by_table.values() for column in columns
        )
        folders, _ = self._write(
            "_or_".join(columns_by_table),
            rows.select(*all_columns, destination.alias("table")),
            "table",
        )
        for name, columns in columns_by_table.items():
            table = self._tables.setdefault(
                name, _Table(rows.select(*columns).schema.jsonValue())
            )
            table.folders += [
                folder for folder in folders if folder.endswith(f"/table={name}")
            ]
            table.n_rows = None

    def compact(self, name: str) -> None:
        """Rewrite the entire table to compact the small files left by repeated appends."""
        self.replace(name, self.read(name), self._tables[name].partition_by)

    def written_since(self, version: int) -> Iterator[tuple[str, str, str]]:
        """Yield (table, partition, folder) for each active folder written after commit ``version``."""
        for name, table in self._tables.items():
            recent_folders = (
                folder
                for folder in table.folders
                if folder.split("/")[1] > f"{_WRITE}=v{version + 1:010d}"
            )
            yield from (
                (name, folder.rpartition("/")[2] if table.partition_by else "", folder)
                for folder in recent_folders
            )

    def rewrite(self, name: str, folders: list[str], n_tasks: int) -> None:
        """Compact the given ``folders`` of a table into a single write."""
        table = self._tables[name]
        self.append(
            name, self._scan(name, folders).coalesce(n_tasks), table.partition_by
        )
        table.folders = sorted(set(table.folders).difference(folders))

    def write_text(self, name: str, text: str) -> None:
        self._texts[name] = self._new_folder(name.partition(".")[0])
        files.create_text_file(
            self.spark, f"{self.folder}/{self._texts[name]}/{name}", text
        )

    def reset(self) -> None:
        """Clear all tables, texts and ``notes`` metadata. Existing files are not deleted."""
        self._tables, self._texts, self.notes = {}, {}, {}

    def commit(self, **notes: Any) -> Store:
        """Commit all pending writes along with the metadata in ``notes``, such as the job's progress."""
        self.notes.update(notes)
        tables = {name: asdict(table) for name, table in self._tables.items()}
        manifest = {"notes": self.notes, "texts": self._texts, "tables": tables}
        files.create_text_file(
            self.spark,
            self._commit_path(self.version + 1),
            json.dumps(manifest, indent=1),
        )
        self.version += 1
        return self

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or incomplete writes, which are safe to delete once no job is using the store."""
        active_folders = [
            *self._texts.values(),
            *(folder for table in self._tables.values() for folder in table.folders),
        ]
        active_writes = {tuple(folder.split("/")[:2]) for folder in active_folders}
        return [
            f"{self.folder}/{name}/{write_dir}"
            for name in files.list_child_names(self.spark, self.folder)
            for write_dir in files.list_child_names(self.spark, f"{self.folder}/{name}")
            if write_dir.startswith(f"{_WRITE}=")
            and (name, write_dir) not in active_writes
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by binary search. Versions are contiguous from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_path(version))

        upper_bound = next(
            version for power in count() if is_missing(version := 2**power)
        )
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _new_folder(self, name: str) -> str:
        return f"{name}/{_WRITE}=v{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None
    ) -> tuple[list[str], int]:
        folder = self._new_folder(name)
        observation = Observation()
        path = f"{self.folder}/{folder}"
        rows.observe(observation, expr("count(*) AS n_rows")).write.parquet(
            path, partitionBy=partition_by
        )
        folders = (
            [
                f"{folder}/{partition_dir}"
                for partition_dir in files.list_child_names(self.spark, path)
            ]
            if partition_by
            else [folder]
        )
        return folders, get_observed_metrics(observation).get("n_rows", 0)

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        if not folders:
            return create_local_df(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema)
        columns = schema.fieldNames()
        if table.partition_by:
            reader = reader.schema(schema.add(_WRITE, "string")).option(
                "basePath", f"{self.folder}/{name}"
            )
        return reader.parquet(
            *(f"{self.folder}/{folder}" for folder in folders)
        ).select(*columns)


def publish_table(
    rows: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Replace one table in ``folder`` with ``rows``, commit, and return the stored table."""
    store = Store(rows.sparkSession, folder)
    store.replace(name, rows, partition_by)
    return store.commit().read(name)
