"""Tests for raw table reads, the versioned store and scratch directories."""

import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from clipwise.cli import main
from clipwise.plans import candidates, candidates_sql, features, features_sql
from clipwise.session import create_local_df
from clipwise.sources.deliveries import as_deliveries
from clipwise.sources.raw import RawData, SchemaError
from clipwise.sources.schemas import SCHEMAS
from clipwise.sources.scratch import new_scratch_path, get_checkpoint_dir
from clipwise.sources.store import Store, publish_table
from tests.compare import assert_same_rows, run_sql
from tests.tables import make_edge_case_rows, make_arrow_table, view, write_tables


def _make_users_table(**overrides) -> pa.Table:
    users = make_arrow_table("users", [{"user_id": "a", "age": 30}, {"user_id": "b"}])
    return pa.table(
        dict(zip(users.column_names, users.columns, strict=True)) | overrides
    )


def _write_parts(folder, *parts) -> str:
    (folder / "users.parquet").mkdir(parents=True)
    for i, part in enumerate(parts):
        pq.write_table(part, folder / "users.parquet" / f"part-{i}.parquet")
    return str(folder)


def _make_pairs_df(spark, *rows):
    return create_local_df(spark, rows, "id int, value string")


def test_extra_columns_are_ignored_and_narrow_types_widened(spark, tmp_path):
    vectors = pa.array([[0.5], []], pa.list_(pa.float32()))
    narrow_columns = {
        "age": pa.array([30, None], pa.int8()),
        "initial_embedding": vectors,
    }
    raw_dir = _write_parts(
        tmp_path / "with space",
        _make_users_table(**narrow_columns, seen=pa.array([1, 2], pa.timestamp("ns"))),
    )
    users_df = RawData(spark, raw_dir)["users"]
    assert users_df.schema == SCHEMAS["users"]
    assert [(row.age, row.initial_embedding) for row in users_df.collect()] == [
        (30, [0.5]),
        (None, []),
    ]


@pytest.mark.parametrize("odd_name", ["a", "z"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (candidates.popular_videos, candidates_sql.POPULAR_VIDEOS),
        (features.feature_store_build, features_sql.TRAINING_SET_SUMMARY),
    ],
    ids=["popular", "features"],
)
def test_jobs_validate_schema_of_every_file(
    spark, odd_dir, tmp_path, query, sql, odd_name
):
    rows = make_edge_case_rows()
    views = make_arrow_table("interactions", rows.pop("interactions"))
    table_dir = tmp_path / "interactions.parquet"
    table_dir.mkdir()
    pq.write_table(views[:900], table_dir / "m.parquet")
    pq.write_table(views[900:].drop_columns("liked"), table_dir / f"{odd_name}.parquet")
    with pytest.raises(SchemaError, match="column liked is missing"):
        query(spark, write_tables(tmp_path, **rows))

    nanos_schema = views.schema.set(4, pa.field("event_time", pa.timestamp("ns")))
    pq.write_table(views[900:].cast(nanos_schema), table_dir / f"{odd_name}.parquet")
    assert_same_rows(query(spark, str(tmp_path)).toArrow(), run_sql(odd_dir, sql))


def test_nanoseconds_are_truncated_to_microseconds_in_mixed_precision_table(
    spark, tmp_path
):
    nanos_table = _make_users_table(
        registration_date=pa.array([1_741_487_400_123_456_789, -1], pa.timestamp("ns"))
    )
    micros_table = _make_users_table(registration_date=[datetime(2025, 1, 1), None])
    users_df = RawData(spark, _write_parts(tmp_path, nanos_table, micros_table))[
        "users"
    ]
    assert users_df.schema == SCHEMAS["users"]
    assert {row.registration_date for row in users_df.collect()} == {
        datetime(2025, 3, 9, 2, 30, 0, 123456),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 1, 1),
        None,
    }


def test_int96_timestamps_are_read_unchanged(spark, tmp_path):
    users = _make_users_table(registration_date=[datetime(2025, 3, 9, 2, 30), None])
    pq.write_table(
        users,
        tmp_path / "users.parquet",
        use_deprecated_int96_timestamps=True,
        store_schema=False,
    )
    assert_same_rows(RawData(spark, str(tmp_path))["users"].toArrow(), users)


def test_partition_column_is_discovered_from_directory_names(spark, tmp_path):
    interactions = make_arrow_table(
        "interactions", [view(1, chunk_no=3), view(2, chunk_no=4)]
    )
    pq.write_to_dataset(
        interactions, tmp_path / "interactions.parquet", partition_cols=["chunk_no"]
    )
    assert_same_rows(
        RawData(spark, str(tmp_path))["interactions"].toArrow(), interactions
    )


def test_writes_are_invisible_until_committed(spark, tmp_path):
    publish_table(_make_pairs_df(spark, (1, "old")), str(tmp_path), "pairs")
    writer = Store(spark, str(tmp_path))
    writer.replace("pairs", _make_pairs_df(spark, (1, "new")))
    assert writer.read("pairs").first().value == "new"
    reader = Store(spark, str(tmp_path))
    assert reader.read("pairs").first().value == "old"
    (orphaned_dir,) = reader.unused_folders()
    assert spark.read.parquet(orphaned_dir).first().value == "new"


def test_column_named_write_does_not_collide_with_write_directories(spark, tmp_path):
    assert publish_table(
        spark.sql("SELECT 7 AS write"), str(tmp_path), "rows"
    ).collect() == [(7,)]


def test_store_opens_latest_commit(spark, tmp_path):
    for version in range(20):
        store = Store(spark, str(tmp_path))
        assert (store.version, store.notes.get("count", 0)) == (version, version)
        store.commit(count=version + 1)


def test_second_concurrent_commit_fails(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.commit(by="first")
    with pytest.raises(FileExistsError):
        second.commit(by="second")
    assert Store(spark, str(tmp_path)).notes == {"by": "first"}


def test_partitions_are_read_and_overwritten_independently(spark, tmp_path):
    monday = date(2025, 3, 3)
    tuesday = date(2025, 3, 4)
    store = Store(spark, str(tmp_path))
    store.append(
        "days",
        create_local_df(
            spark, [(monday, 1), (tuesday, 2), (None, 3)], "day date, n int"
        ),
        "day",
    )
    store.replace_partitions(
        "days",
        create_local_df(spark, [(monday, 4)], "day date, n int"),
        "day",
        [monday, tuesday],
    )
    assert set(store.read("days").collect()) == {(monday, 4), (None, 3)}
    assert store.read("days", [None]).collect() == [(None, 3)]
    assert len(store.read("days", [monday]).inputFiles()) == 1
    assert store.read("days", [tuesday]).collect() == []


def test_route_writes_matching_rows_and_columns_to_each_table(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    columns_by_table = {"a": ["id"], "b": ["id", "value"], "c": ["id"]}
    for i in (1, 2):
        store.route(
            _make_pairs_df(spark, (i, "a"), (-i, "b")), col("value"), columns_by_table
        )
    assert [sorted(store.read(name).collect()) for name in columns_by_table] == [
        [(1,), (2,)],
        [(-2, "b"), (-1, "b")],
        [],
    ]
    assert store.commit().unused_folders() == []


def test_reset_does_not_delete_files(spark, tmp_path):
    publish_table(_make_pairs_df(spark, (1, "kept")), str(tmp_path), "pairs")
    files = set(Path(tmp_path).rglob("*"))
    store = Store(spark, str(tmp_path))
    store.reset()
    assert "pairs" not in store.commit()
    assert files <= set(Path(tmp_path).rglob("*"))


@pytest.mark.parametrize("name", ["interactions", "playbacks"])
def test_union_of_incremental_batches_equals_source_table(spark, odd_dir, name):
    batches = [df.toArrow() for df in as_deliveries(RawData(spark, odd_dir)[name])]
    assert len(batches) == 3 and all(map(len, batches))
    assert_same_rows(pa.concat_tables(batches), run_sql(odd_dir, f"FROM {name}"))


def test_scratch_path_is_under_configured_checkpoint_dir():
    context = SimpleNamespace(applicationId="app")
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(session, "index").startswith(
        "hdfs:///shared/clipwise-app/index-"
    )


def test_missing_checkpoint_dir_on_cluster_raises():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
