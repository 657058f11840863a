"""Read and write WARC archives as seekable Zstandard bundles on the executors.

A bundle is a ``.warc.zst`` file: whole records grouped into independent frames, followed by a seek table in
Zstandard's seekable format. Any Zstandard decoder decompresses it to a plain WARC 1.1 file. An archive is a folder
with ``bundles/`` and the Parquet table ``index/``, which maps each record id to its bundle, frame and in-frame offset.

Each task attempt writes bundles under unique names, and only the attempt that Spark commits is indexed.
Readers use the index, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import string
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    sha2,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipwise.llm.texts import group_slices
from clipwise.operators.joins import repartition_for_fan_out, join_lookup_tables
from clipwise.sources import files
from clipwise.sources.scratch import materialize

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload_digest string, "
    "refers_to_record string, payload binary"
)
_FRAMES_SCHEMA = "bundle string, frame int, position long, size long, checksum long"

# Zstandard's seekable format: a skippable frame with one entry per data frame, followed by a footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SEEK_TABLE_HEADER_FORMAT = "<II"  # magic number, body size
_SEEK_TABLE_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_SEEK_TABLE_FOOTER_FORMAT = "<IBI"  # frame count, flags, magic number

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URL = "urn:unknown"
_BLANK_LINE = b"\r\n\r\n"
_ORIGINAL_BYTES = 256
_FRAMES_PER_READ = 16

Row = dict[str, Any]

# Resolves a URI to a pyarrow file system and a path. Needed because Python tasks can't call the Hadoop API.
FileSystemResolver = Callable[[str], tuple[pyarrow.fs.FileSystem, str]]


class ArchiveError(ValueError):
    """Raised when a bundle is truncated or corrupt."""


def write_archive(
    pages: DataFrame,
    folder: str,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    locate: FileSystemResolver = files.locate_in_task,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive, and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets the response record, and
    the others get revisit records that refer to it. A null ``html`` is written as an empty payload. A null ``page_id``
    sorts last, and null ``page_id`` and ``url`` values round-trip as null. Spaces, control and non-ASCII characters in
    URLs are percent-encoded. Duplicate rows are all written, with the same record id. Other columns are ignored, and
    empty input produces an archive with no bundles.

    Args:
        frame_bytes: Uncompressed size at which a frame is flushed. Records are never split across frames.
        bundle_bytes: Compressed size at which the writer rolls over to a new bundle.
        captured_at: Capture timestamp of the records. Defaults to the current time.
        locate: File system resolver, required if pyarrow can't open the folder from its URI. Readers then need it too.
    """
    spark = pages.sparkSession
    bundles_uri = _resolve_bundle_folder(spark, folder, locate)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    schema = _arrow_schema(INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in group_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        frames = _build_frames(rows, warc_date, frame_bytes)
        for first_frame in frames:
            for entries in _write_bundle(
                *locate(bundles_uri), chain([first_frame], frames), bundle_bytes
            ):
                yield pa.RecordBatch.from_pylist(entries, schema)

    _with_revisits(pages, min_revisit_bytes).mapInArrow(
        write_partition, INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, with one row per record. ``offset`` and ``length`` are in bytes of the decompressed frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, locate: FileSystemResolver = files.locate_in_task
) -> DataFrame:
    """Read all records, using the seek tables to split bundles across tasks. Revisits have a null ``payload``."""
    frames = _read_seek_tables(read_index(spark, folder), folder, locate)
    return _read_frames(
        frames.withColumn("offsets", lit(None).cast("array<long>")), folder, locate
    )


def fetch_records(
    record_ids: DataFrame,
    folder: str,
    locate: FileSystemResolver = files.locate_in_task,
) -> DataFrame:
    """Look up records by ``record_id``, reading only the frames that contain them. Unknown ids are ignored."""
    entries = read_index(record_ids.sparkSession, folder).join(
        record_ids.select("record_id").distinct(), "record_id", "semi"
    )
    frame_offsets = entries.groupBy("bundle", "frame").agg(
        collect_list("offset").alias("offsets")
    )
    return _read_frames(
        _read_seek_tables(frame_offsets, folder, locate).join(
            frame_offsets, ["bundle", "frame"]
        ),
        folder,
        locate,
    )


def _resolve_bundle_folder(
    spark: SparkSession, folder: str, locate: FileSystemResolver
) -> str:
    """Return the URI of the archive's bundle folder, failing fast if tasks would be unable to open it."""
    uri = files.get_qualified_uri(spark, f"{folder}/bundles")
    try:
        locate(uri)
    except (OSError, pa.ArrowException) as error:
        raise ValueError(
            f"pyarrow can't open {uri}; pass locate, to give tasks a file system for it"
        ) from error
    return uri


def _with_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``record_id``. For revisits, set ``original`` to the response record's id and null out the payload."""
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    df = pages.select(col("page_id").cast("long"), col("url").cast("string"), payload)
    df = df.withColumn("digest", sha2("payload", 256)).withColumn(
        "record_id", _record_id()
    )

    original_id = F.min(F.struct(isnull("page_id"), "page_id", "record_id"))[
        "record_id"
    ].alias("original")
    digest_counts = (
        df.where(length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(original_id, count("*").alias("copies"))
    )
    originals = materialize(digest_counts.where("copies > 1").drop("copies"))
    df = join_lookup_tables(
        df, {"digest": originals}, "record_id", row_bytes={"digest": _ORIGINAL_BYTES}
    )
    df = df.withColumn("original", nullif("original", "record_id"))
    return df.withColumn("payload", when(isnull("original"), col("payload")))


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that a page's record id is stable across runs."""
    hex_digest = sha2(to_json(F.struct("page_id", "url", "digest")), 256)
    return regexp_replace(
        hex_digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _serialize_record(page: Row, warc_date: str) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        + _BLANK_LINE
        + (page["payload"] or b"")
    )
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": (
            _UNKNOWN_URL
            if page["url"] is None
            else quote(page["url"], safe=string.punctuation)
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": page["original"] and f"<{page['original']}>",
        "WARC-Profile": page["original"] and _REVISIT_PROFILE,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(frame: bytes, offset: int) -> tuple[Row, int]:
    """Parse the record at ``offset`` and return it with the offset of the next record."""
    header_end = frame.index(_BLANK_LINE, offset)
    version, *lines = frame[offset:header_end].decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ArchiveError(f"no record starts at offset {offset} of its frame")
    headers = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(headers["Content-Length"])
    is_revisit = headers["WARC-Type"] == "revisit"
    record = {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": (
            None
            if headers["WARC-Target-URI"] == _UNKNOWN_URL
            else headers["WARC-Target-URI"]
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to_record": (
            headers["WARC-Refers-To"].strip("<>") if is_revisit else None
        ),
        "payload": (
            None
            if is_revisit
            else frame[block_start:block_end].partition(_BLANK_LINE)[2]
        ),
    }
    return record, block_end + len(_BLANK_LINE)


def _build_frames(
    pages: Iterable[Row], warc_date: str, frame_bytes: int
) -> Iterator[tuple[bytearray, list[Row]]]:
    """Yield each frame's uncompressed content with the offset and length of each of its records."""
    content, entries = bytearray(), []
    for page in pages:
        record = _serialize_record(page, warc_date)
        byte_range = {"offset": len(content), "length": len(record)}
        entries.append(
            {"record_id": page["record_id"], "page_id": page["page_id"], **byte_range}
        )
        content += record
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundle(
    filesystem: pyarrow.fs.FileSystem,
    folder: str,
    frames: Iterator[tuple[bytearray, list[Row]]],
    max_bytes: int,
) -> Iterator[list[Row]]:
    """Write ``frames`` to one bundle until it reaches ``max_bytes``, and yield their index entries."""
    filesystem.create_dir(folder)
    bundle_name = f"{uuid.uuid4().hex}.warc.zst"
    compressor = zstandard.ZstdCompressor()
    seek_table = []
    with filesystem.open_output_stream(
        f"{folder}/{bundle_name}", compression=None
    ) as file:
        for frame_index, (content, entries) in enumerate(frames):
            compressed_size = file.write(compressor.compress(content))
            seek_table.append(
                struct.pack(
                    _SEEK_TABLE_ENTRY_FORMAT,
                    compressed_size,
                    len(content),
                    _checksum(content),
                )
            )
            yield [
                {"bundle": bundle_name, "frame": frame_index, **entry}
                for entry in entries
            ]
            if file.tell() >= max_bytes:
                break
        body = b"".join(seek_table) + struct.pack(
            _SEEK_TABLE_FOOTER_FORMAT, len(seek_table), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        file.write(
            struct.pack(_SEEK_TABLE_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(body)) + body
        )


def _read_seek_tables(
    entries: DataFrame, folder: str, locate: FileSystemResolver
) -> DataFrame:
    """Read the seek table of each bundle referenced in ``entries`` and return one row per frame."""
    bundles_uri = _resolve_bundle_folder(entries.sparkSession, folder, locate)
    schema = _arrow_schema(_FRAMES_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = locate(bundles_uri)
        for bundle_name in (
            name for batch in batches for name in batch["bundle"].to_pylist()
        ):
            with filesystem.open_input_file(f"{path}/{bundle_name}") as file:
                yield pa.RecordBatch.from_pylist(
                    list(_read_seek_table(file, bundle_name)), schema
                )

    return (
        entries.select("bundle").distinct().mapInArrow(read_partition, _FRAMES_SCHEMA)
    )


def _read_seek_table(file: pa.NativeFile, bundle_name: str) -> Iterator[Row]:
    footer_bytes = struct.calcsize(_SEEK_TABLE_FOOTER_FORMAT)
    footer = file.read_at(footer_bytes, max(file.size() - footer_bytes, 0)).rjust(
        footer_bytes
    )
    n_frames, flags, magic = struct.unpack(_SEEK_TABLE_FOOTER_FORMAT, footer)
    if (flags, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
        raise ArchiveError(f"{bundle_name} doesn't end in a seek table")
    table_bytes = n_frames * struct.calcsize(_SEEK_TABLE_ENTRY_FORMAT)
    position = 0
    seek_table = file.read_at(table_bytes, file.size() - footer_bytes - table_bytes)
    for frame_index, (compressed_size, _, checksum) in enumerate(
        struct.iter_unpack(_SEEK_TABLE_ENTRY_FORMAT, seek_table)
    ):
        yield {
            "bundle": bundle_name,
            "frame": frame_index,
            "position": position,
            "size": compressed_size,
            "checksum": checksum,
        }
        position += compressed_size


def _read_frames(
    frames: DataFrame, folder: str, locate: FileSystemResolver
) -> DataFrame:
    """Read the records at each frame's ``offsets``, or all of the frame's records if ``offsets`` is null."""
    bundles_uri = _resolve_bundle_folder(frames.sparkSession, folder, locate)
    schema = _arrow_schema(RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = locate(bundles_uri)
        rows = (row for batch in batches for row in batch.to_pylist())
        for bundle_name, bundle_frames in groupby(rows, lambda frame: frame["bundle"]):
            with filesystem.open_input_file(f"{path}/{bundle_name}") as file:
                for frame in bundle_frames:
                    yield pa.RecordBatch.from_pylist(
                        list(
                            _iter_records(
                                _read_frame_content(file, frame), frame["offsets"]
                            )
                        ),
                        schema,
                    )

    bucketed_frames = frames.withColumn("run", expr(f"frame div {_FRAMES_PER_READ}"))
    return (
        repartition_for_fan_out(bucketed_frames, "bundle", "run")
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read_partition, RECORDS_SCHEMA)
    )


def _read_frame_content(file: pa.NativeFile, frame: Row) -> bytes:
    error_message = f"frame {frame['frame']} of {frame['bundle']} is damaged"
    try:
        content = zstandard.decompress(file.read_at(frame["size"], frame["position"]))
    except zstandard.ZstdError as error:
        raise ArchiveError(error_message) from error
    if _checksum(content) != frame["checksum"]:
        raise ArchiveError(error_message)
    return content


def _iter_records(content: bytes, offsets: list[int] | None) -> Iterator[Row]:
    if offsets is not None:
        yield from (_parse_record(content, offset)[0] for offset in offsets)
        return
    offset = 0
    while offset < len(content):
        record, offset = _parse_record(content, offset)
        yield record


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
