"""Tests that schema validation and reads are independent of file count, on a file system only Spark can access."""

import uuid
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clipwise.session import configured
from clipwise.sources import footers
from clipwise.sources.raw import RawData, SchemaError
from tests.compare import assert_same_rows
from tests.tables import make_arrow_table

FILE_COUNTS = [1, 16, 17, 200]


@pytest.fixture
def mounted(spark, tmp_path):
    """Yield a users table directory and its parent's URI in a ViewFS mount table configured only in this session."""
    folder = tmp_path / "raw data" / "users.parquet"
    mount_table = uuid.uuid4().hex
    folder.mkdir(parents=True)
    with configured(
        spark, f"fs.viewfs.mounttable.{mount_table}.link./mount", tmp_path.as_uri()
    ):
        yield folder, f"viewfs://{mount_table}/mount/raw data"


def _make_user_table(number, unit="us") -> pa.Table:
    registered_at = datetime(2025, 3, 9, 2, 30) + timedelta(microseconds=number)
    users = make_arrow_table(
        "users",
        [{"user_id": f"u{number}", "age": number, "registration_date": registered_at}],
    )
    return users.set_column(
        4, "registration_date", users["registration_date"].cast(pa.timestamp(unit))
    )


def _write(folder, parts) -> None:
    for i, part in enumerate(parts):
        pq.write_table(part, folder / f"part-{i}.parquet")


@pytest.mark.parametrize("n_files", FILE_COUNTS)
@pytest.mark.parametrize("units", [["us"], ["ns", "us", "us"]], ids=["micros", "mixed"])
def test_reads_all_rows_for_any_file_count(spark, mounted, n_files, units):
    folder, uri = mounted
    _write(folder, [_make_user_table(i, units[i % len(units)]) for i in range(n_files)])
    assert_same_rows(
        RawData(spark, uri)["users"].toArrow(),
        pa.concat_tables(map(_make_user_table, range(n_files))),
    )


@pytest.mark.parametrize("n_files", FILE_COUNTS)
def test_schema_error_names_invalid_file_for_any_file_count(spark, mounted, n_files):
    folder, uri = mounted
    _write(folder, map(_make_user_table, range(n_files)))
    invalid_file = folder / f"part-{n_files // 2}.parquet"
    tables_by_error = {
        "column age is missing": _make_user_table(0).drop_columns("age"),
        "column interests is missing": _make_user_table(0).drop_columns("interests")[
            :0
        ],
        "column age is string instead of int": _make_user_table(0).set_column(
            1, "age", [["30"]]
        ),
    }
    for error, table in tables_by_error.items():
        pq.write_table(table, invalid_file)
        with pytest.raises(
            SchemaError, match=f"table users: {error} in viewfs.*{invalid_file.name}$"
        ):
            RawData(spark, uri)["users"]


def test_schema_error_names_non_parquet_file(spark, mounted):
    folder, uri = mounted
    _write(folder, map(_make_user_table, range(3)))
    (folder / "part-1.parquet").write_text("user_id,age\nu1,30\n")
    with pytest.raises(SchemaError, match="part-1.parquet.* is not a Parquet file"):
        RawData(spark, uri)["users"]


def test_executors_read_only_footers_and_driver_opens_one_file_per_schema(
    spark, mounted, monkeypatch
):
    (folder, uri), opened_paths, original_arrow_schema = (
        mounted,
        [],
        footers.arrow_schema,
    )
    _write(
        folder,
        [_make_user_table(0), _make_user_table(1).append_column("more", [[1]])] * 20,
    )
    for file in folder.iterdir():
        # Corrupt the first data page so that reading any row would fail.
        file.write_bytes(b"PAR1" + bytes(30) + file.read_bytes()[34:])
    monkeypatch.setattr(
        footers,
        "arrow_schema",
        lambda spark, path: opened_paths.append(path)
        or original_arrow_schema(spark, path),
    )
    assert RawData(spark, uri)["users"].columns == _make_user_table(0).column_names
    assert len(opened_paths) == 2


@pytest.mark.parametrize("units", [["ns", "ns"], ["ns", "us"]], ids=["nanos", "mixed"])
def test_partition_column_is_preserved_with_nanosecond_timestamps(
    spark, mounted, units
):
    folder, uri = mounted
    for i, unit in enumerate(units):
        pq.write_to_dataset(_make_user_table(i, unit), folder, partition_cols=["age"])
    assert_same_rows(
        RawData(spark, uri)["users"].toArrow(),
        pa.concat_tables(map(_make_user_table, range(2))),
    )


def test_empty_directory_reads_as_empty_table(spark, mounted):
    assert RawData(spark, mounted[1])["users"].isEmpty()
