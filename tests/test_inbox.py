"""Tests for per-file schema validation and nanosecond timestamp support in streaming sources."""

import re
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clipwise.cli import main
from clipwise.session import configured
from clipwise.sources.inbox import read_inbox
from clipwise.sources.store import Store
from clipwise.streaming.ingest import ingest_interactions
from tests.compare import assert_same_rows
from tests.tables import make_arrow_table, view


def make_views(*view_ids, time=pa.timestamp("us")) -> pa.Table:
    table = make_arrow_table(
        "interactions", [view(view_id, view_id) for view_id in view_ids]
    )
    return with_column(table, "event_time", table["event_time"].cast(time))


def with_column(table: pa.Table, name: str, values) -> pa.Table:
    return table.set_column(table.column_names.index(name), name, values)


def drain_stream(stream_df, tmp_path) -> pa.Table:
    batches = []
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.toArrow())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/{uuid.uuid4().hex}"
    ).awaitTermination()
    return pa.concat_tables(batches)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "interactions").mkdir()
    return tmp_path / "interactions"


def test_stream_fails_on_missing_id_column_and_recovers_without_data_loss(
    spark, inbox, tmp_path
):
    def start_query(trigger_interval=None):
        return ingest_interactions(
            read_inbox(spark, str(inbox), "interactions"),
            f"{tmp_path}/output",
            trigger_interval,
        )

    pq.write_table(make_views(1, 2), inbox / "first.parquet")
    query = start_query("200 milliseconds")
    try:
        query.processAllAvailable()
        pq.write_table(
            make_views(2, 3).drop_columns("interaction_id"), inbox / ".arriving"
        )
        (inbox / ".arriving").rename(inbox / "second.parquet")
        with pytest.raises(
            StreamingQueryException,
            match="column interaction_id is missing in .*second.parquet",
        ):
            query.awaitTermination(60)
    finally:
        query.stop()
    assert_same_rows(
        Store(spark, f"{tmp_path}/output").read("interactions").toArrow(),
        make_views(1, 2),
    )

    pq.write_table(make_views(2, 3), inbox / "second.parquet", row_group_size=1)
    start_query().awaitTermination()
    assert_same_rows(
        Store(spark, f"{tmp_path}/output").read("interactions").toArrow(),
        make_views(1, 2, 3),
    )


@pytest.mark.parametrize(
    ("rows", "nanoseconds", "fault"),
    [
        (make_views(1).drop_columns("user_id"), False, "user_id is missing"),
        (make_views(1).drop_columns("watch_time"), False, "watch_time is missing"),
        (
            make_views(1)
            .drop_columns("liked")
            .append_column("more", [[{"liked": True}]]),
            False,
            "liked is missing",
        ),
        (
            make_views(1, time=pa.timestamp("us", "UTC")),
            False,
            "event_time is not a time in microseconds without a zone",
        ),
        (make_views(1), True, "event_time is not a time in nanoseconds without a zone"),
    ],
    ids=["filtered", "unread", "nested", "zoned", "micros"],
)
def test_schema_errors_are_reported_regardless_of_filters_and_projections(
    spark, inbox, tmp_path, rows, nanoseconds, fault
):
    pq.write_table(rows, inbox / "bad.parquet")
    stream_df = read_inbox(spark, str(inbox), "interactions", nanoseconds=nanoseconds)
    with pytest.raises(
        StreamingQueryException,
        match=f"table interactions: column {fault} in .*bad.parquet",
    ):
        drain_stream(
            stream_df.filter("user_id IS NOT NULL").select("event_time"), tmp_path
        )


def test_reads_compatible_schemas_from_hadoop_only_filesystem(spark, tmp_path):
    input_dir = tmp_path / "new + 100% files"
    mount_table = uuid.uuid4().hex
    write_options = {"root_path": input_dir, "partition_cols": ["chunk_no"]}
    pq.write_to_dataset(
        make_views(1, 2).append_column("_path", [["extra", None]]), **write_options
    )
    pq.write_to_dataset(
        make_views(3, time=pa.timestamp("ms")).select(make_views(3).column_names[::-1]),
        **write_options,
    )
    pq.write_to_dataset(
        make_views(4), **write_options, use_deprecated_int96_timestamps=True
    )
    with configured(
        spark, f"fs.viewfs.mounttable.{mount_table}.link./mount", tmp_path.as_uri()
    ):
        actual = drain_stream(
            read_inbox(
                spark, f"viewfs://{mount_table}/mount/{input_dir.name}", "interactions"
            ),
            tmp_path,
        )
    assert_same_rows(actual, make_views(1, 2, 3, 4))


def test_cli_truncates_nanoseconds_to_microseconds(spark, inbox, tmp_path):
    table = make_views(1, 2, time=pa.timestamp("ns"))
    shifted_times = pc.add(table["event_time"], pa.scalar(999, pa.duration("ns")))
    pq.write_table(
        with_column(table, "event_time", shifted_times), inbox / "first.parquet"
    )
    main(["stream", str(tmp_path), f"{tmp_path}/output", "ingest", "--nanoseconds"])
    assert_same_rows(
        Store(spark, f"{tmp_path}/output").read("interactions").toArrow(),
        make_views(1, 2),
    )


def test_schema_validation_preserves_column_pruning(spark, inbox, tmp_path, capsys):
    pq.write_table(make_views(1), inbox / "first.parquet")
    writer = (
        read_inbox(spark, str(inbox), "interactions")
        .select("liked")
        .writeStream.format("noop")
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    query.explain()
    read_schema = re.search("ReadSchema: struct<(.*)>", capsys.readouterr().out)[1]
    assert [
        column for column in read_schema.split(",") if not column.startswith("_")
    ] == ["liked:boolean"]
