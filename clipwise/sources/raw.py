"""Read input tables and validate them against their declared schemas."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from clipwise.session import get_target_parallelism
from clipwise.sources import files, footers
from clipwise.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS
from clipwise.sources.store import Store

ColumnNames = tuple[str, ...]


class SchemaError(ValueError):
    """Raised when a file is missing a declared column or stores it with an incompatible type."""


class RawData:
    """A folder of input tables, stored as ``<name>.parquet`` files or folders, or published by a job.

    ``data["users"]`` returns exactly the declared columns; extra ones are ignored. Every file is validated against the
    declared schema first. Published tables were already validated at publish time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType] = SCHEMAS | OPTIONAL_SCHEMAS,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._schemas = schemas
        self._published = Store(spark, folder)
        self._tables: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._published or f"{name}.parquet" in files.list_child_names(
            self.spark, self.folder
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            df = (
                self._published.read(name)
                if name in self._published
                else self._read_files(name)
            )
            self._tables[name] = df.select(*self._schemas[name].names)
        return self._tables[name]

    def _read_files(self, name: str) -> DataFrame:
        declared_schema = self._schemas[name]
        table_path = f"{self.folder}/{name}.parquet"
        df = self.spark.read.schema(declared_schema).parquet(table_path)
        schemas_by_nanos_cols = defaultdict(list)
        for path, schema in _find_distinct_schemas(self.spark, table_path):
            schemas_by_nanos_cols[
                _validate_file_schema(
                    name, declared_schema, path, footers.arrow_schema(self.spark, path)
                )
            ].append(schema)
        if not any(schemas_by_nanos_cols):
            return df
        if len(schemas_by_nanos_cols) == 1:
            return self._read_nanos(
                declared_schema, table_path, *schemas_by_nanos_cols, [table_path]
            )

        # One scan can't read mixed timestamp units, so each scan gets an explicit file list. Collecting the paths is
        # acceptable because Spark's own file listing holds them too.
        file_schemas_df = footers.read_file_schemas(self.spark, table_path)
        paths_by_schema = dict(
            file_schemas_df.groupBy("schema").agg(collect_list("path")).collect()
        )
        scans = (
            self._read_nanos(
                declared_schema,
                table_path,
                nanos_cols,
                [path for schema in schemas for path in paths_by_schema[schema]],
            )
            for nanos_cols, schemas in schemas_by_nanos_cols.items()
        )
        return reduce(DataFrame.unionByName, scans)

    def _read_nanos(
        self,
        declared_schema: StructType,
        table_path: str,
        nanos_cols: ColumnNames,
        paths: list[str],
    ) -> DataFrame:
        reader = self.spark.read.schema(with_nanos_as_long(declared_schema, nanos_cols))
        if _parse_partition_columns(paths[0]) & set(declared_schema.names):
            reader = reader.option("basePath", table_path)
        return reader.parquet(*paths).withColumns(
            {column: nanos_to_timestamp(column) for column in nanos_cols}
        )


def with_nanos_as_long(schema: StructType, nanos_cols: ColumnNames) -> StructType:
    """Return ``schema`` with ``nanos_cols`` as longs, since Spark can only read nanosecond timestamps as integers."""
    return StructType(
        [
            StructField(field.name, LongType()) if field.name in nanos_cols else field
            for field in schema
        ]
    )


def nanos_to_timestamp(column: str) -> Column:
    micros = f"({column} - pmod({column}, 1000)) div 1000"
    seconds = f"CAST({micros} AS DECIMAL(19, 0)) * 0.000001"
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {seconds})"
    )


def _find_distinct_schemas(
    spark: SparkSession, table_path: str
) -> list[tuple[str, str]]:
    """Return a (sample path, schema string) pair for each distinct schema, reading the footers on the executors."""
    if files.is_file(spark, table_path):
        return [(table_path, "")]
    file_schemas_df = footers.read_file_schemas(spark, table_path).coalesce(
        get_target_parallelism(spark)
    )
    try:
        return sorted(
            (path, schema)
            for schema, path in file_schemas_df.groupBy("schema")
            .agg(F.min("path"))
            .collect()
        )
    except Py4JJavaError as error:
        if error_match := re.search(
            "RuntimeException: (.* is not a Parquet file)", str(error)
        ):
            raise SchemaError(error_match[1]) from error
        raise


def _validate_file_schema(
    table_name: str,
    declared_schema: StructType,
    path: str,
    file_schema: pa.Schema | None,
) -> ColumnNames:
    """Return the file's nanosecond timestamp columns, or raise ``SchemaError`` if it doesn't match the declared schema."""
    if file_schema is None:
        raise SchemaError(f"{path} is not a Parquet file")
    nanos_cols = []
    for field in declared_schema:
        if field.name not in file_schema.names:
            if field.name in _parse_partition_columns(path):
                continue
            raise SchemaError(
                f"table {table_name}: column {field.name} is missing in {path}"
            )
        actual_type = file_schema.field(field.name).type
        if not _is_compatible_type(actual_type, to_arrow_type(field.dataType)):
            expected_type = field.dataType.simpleString()
            raise SchemaError(
                f"table {table_name}: column {field.name} is {actual_type} instead of {expected_type} in {path}"
            )
        if actual_type == pa.timestamp("ns"):
            nanos_cols.append(field.name)
    return tuple(nanos_cols)


def _parse_partition_columns(path: str) -> set[str]:
    return set(re.findall(r"/(\w+)=", path))


def _is_compatible_type(actual: pa.DataType, expected: pa.DataType) -> bool:
    """Return whether ``actual`` is the expected type, or one that Spark can losslessly widen to it."""
    types = pa.types
    if types.is_dictionary(actual):
        return _is_compatible_type(actual.value_type, expected)
    if types.is_list(expected):
        is_list = (
            types.is_list(actual)
            or types.is_large_list(actual)
            or types.is_fixed_size_list(actual)
        )
        return is_list and _is_compatible_type(actual.value_type, expected.value_type)
    if types.is_struct(expected):
        field_types = (
            {actual_field.name: actual_field.type for actual_field in actual}
            if types.is_struct(actual)
            else {}
        )
        return all(
            field.name in field_types
            and _is_compatible_type(field_types[field.name], field.type)
            for field in expected
        )
    if types.is_timestamp(expected):
        return types.is_timestamp(actual) and actual.tz is None
    if types.is_integer(expected):
        return (
            types.is_signed_integer(actual) and actual.bit_width <= expected.bit_width
        )
    if types.is_floating(expected):
        return actual in (pa.float32(), pa.float64())
    return actual == expected or (
        types.is_string(expected) and actual in (pa.large_string(), pa.string_view())
    )
