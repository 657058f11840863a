"""Helpers for comparing Spark results with DuckDB results."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipwise.sources.schemas import SCHEMAS


def run_sql(data_dir, sql, **tables) -> pa.Table:
    """Run ``sql`` over the input tables in ``data_dir`` and any additional Arrow ``tables``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name])


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    return table.sort_by([(name, "ascending") for name in sort_columns])


def _assert_same_values(name, actual, expected) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name}: lengths differ"
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert (
        actual.type == expected.type
    ), f"{name}: {actual.type} instead of {expected.type}"
    if pa.types.is_floating(actual.type):
        values = (column.drop_null().to_numpy() for column in (actual, expected))
        np.testing.assert_allclose(
            *values, rtol=1e-9, atol=1e-12, equal_nan=False, err_msg=name
        )
    else:
        mismatch_index = pc.index(pc.not_equal(actual, expected), True).as_py()
        assert (
            mismatch_index < 0
        ), f"{name}, row {mismatch_index}: {actual[mismatch_index]} instead of {expected[mismatch_index]}"
