"""Write-once files in the shared scratch directory that other tasks can read selectively.

A shuffle writes a copy of a vector for every task that needs it, whereas a shared file stores it only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession

from clipwise.functions.matrices import row_batches, to_matrix, normalize_rows
from clipwise.sources.files import get_qualified_uri, locate_in_task
from clipwise.sources.scratch import materialize, new_scratch_path

# Object stores are excluded because every small read costs a separate request.
_SEEKABLE_SCHEMES = ("file", "hdfs")

# An address packs the file number into its high bits and the row index into this many low bits.
_ROW_BITS = 32
_ROWS_PER_READ = 256


@dataclass(frozen=True)
class TaskScratchDir:
    """A scratch directory accessible from Python in every task. Files are named by the writer's task attempt ID."""

    uri: str

    @classmethod
    def new(cls, spark: SparkSession, purpose: str) -> TaskScratchDir | None:
        """Create an empty scratch directory, or return None if Python can't use the shared filesystem directly."""
        uri = get_qualified_uri(spark, new_scratch_path(spark, purpose))
        if uri.partition(":")[0] not in _SEEKABLE_SCHEMES:
            return None
        try:
            fs, folder = locate_in_task(uri)
            fs.create_dir(folder)
        except (pa.ArrowException, OSError):
            return None
        return cls(uri)

    def create(self) -> tuple[int, pa.NativeFile]:
        """Return the current task's file number and output stream. Retries get a new file, so none is written twice."""
        file_no, (fs, folder) = TaskContext.get().taskAttemptId(), locate_in_task(
            self.uri
        )
        return file_no, fs.open_output_stream(f"{folder}/{file_no}")

    def open(self, file_no: int) -> pa.NativeFile:
        fs, folder = locate_in_task(self.uri)
        return fs.open_input_file(f"{folder}/{file_no}")


def write_partition_files(
    rows: DataFrame, n_partitions: int, part: Column, folder: TaskScratchDir
) -> dict[int, int]:
    """Write one file per partition ID ``part`` (below ``n_partitions``) and return a sorted map of ID to file number."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            file_no, file = folder.create()
            with file, pa.ipc.new_file(file, buffered_batches[0].schema) as writer:
                writer.write_batch(pa.concat_batches(buffered_batches))
            yield pa.record_batch(
                {"part": [TaskContext.get().partitionId()], "file_no": [file_no]}
            )

    return dict(
        sorted(
            rows.repartitionById(n_partitions, part)
            .mapInArrow(write_partition, "part long, file_no long")
            .collect()
        )
    )


def read_part(file_no: int, folder: TaskScratchDir) -> pa.Table:
    with folder.open(file_no) as file:
        return pa.ipc.open_file(file).read_all()


def write_vectors(
    rows: DataFrame, folder: TaskScratchDir, dim: int, unit: bool
) -> DataFrame:
    """Write each row's ``vector`` to ``folder``, L2-normalized if ``unit`` is set, and replace it with its ``address``."""
    passthrough_schema = rows.drop("vector").schema

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_no, file = folder.create()
        address = file_no << _ROW_BITS
        with file:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in row_batches(len(batch), dim)
            ):
                matrix = to_matrix(chunk["vector"], dim)
                file.write(
                    pa.py_buffer((normalize_rows(matrix) if unit else matrix).ravel())
                )
                yield chunk.select(passthrough_schema.names).append_column(
                    "address", pa.array(address + np.arange(len(chunk)))
                )
                address += len(chunk)

    return materialize(
        rows.mapInArrow(
            write_partition, f"{passthrough_schema.toNullable().toDDL()}, address long"
        )
    )


def read_vectors(addresses: np.ndarray, folder: TaskScratchDir, dim: int) -> np.ndarray:
    """Read one matrix row per address. With sorted addresses, each file is opened once and adjacent reads are coalesced."""
    matrix = np.empty((len(addresses), dim))
    row_bytes = 8 * dim
    file_nos, row_nos = np.divmod(addresses, 1 << _ROW_BITS)
    run_starts = np.flatnonzero(
        (np.diff(addresses, prepend=-2) != 1) | (row_nos % _ROWS_PER_READ == 0)
    )
    byte_ranges = (
        np.column_stack(
            [
                row_nos[run_starts],
                run_starts,
                np.diff(run_starts, append=len(addresses)),
            ]
        )
        * row_bytes
    )
    file_starts = np.flatnonzero(np.diff(file_nos[run_starts], prepend=-1))
    output_buffer = memoryview(matrix.ravel().view(np.uint8))
    for file_no, file_ranges in zip(
        file_nos[run_starts[file_starts]],
        np.split(byte_ranges, file_starts)[1:],
        strict=True,
    ):
        with folder.open(file_no) as file:
            for offset, start, length in file_ranges.tolist():
                output_buffer[start : start + length] = file.read_at(length, offset)
    return matrix
