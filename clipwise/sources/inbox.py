"""Stream Parquet files from a folder, validating each file's schema on arrival.

Spark fills columns missing from a file with nulls. A stream would count those rows, or drop them for having null ids,
and never reprocess the file. To prevent this, the task that reads a file's first row also validates its footer. An
invalid file fails its micro-batch before anything is committed, and the stream can resume from that batch once the
file is rewritten under the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    assert_true,
    col,
    concat_ws,
    format_string,
    input_file_name,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    str_to_map,
    url_decode,
    when,
)
from pyspark.sql.types import TimestampNTZType

from clipwise.sources import footers
from clipwise.sources.raw import ColumnNames, nanos_to_timestamp, with_nanos_as_long
from clipwise.sources.schemas import SCHEMAS

_UNLIMITED_DURATION = f"{2**62}ms"

# Match timezone-naive timestamps in a Parquet schema string. Spark converts millisecond and INT96 values to microseconds.
_TIMESTAMP_PATTERNS = {
    "microseconds": r"{0}(?= \(TIMESTAMP\((?:MICROS|MILLIS),false\))|(?<= int96 ){0}(?=;| =)",
    "nanoseconds": r"{0}(?= \(TIMESTAMP\(NANOS,false\))",
}


def read_inbox(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_files: int | None = None,
    nanoseconds: bool = False,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, oldest first, using the declared schema of ``table_name``.

    Every non-empty file must contain all declared columns, even those the job doesn't read, and its timestamps must be
    timezone-naive. Spark itself rejects incompatible types in the columns the job reads. Extra columns are ignored. With
    ``nanoseconds``, all files must store nanosecond timestamps, as pandas does, and these are truncated to microseconds.
    """
    schema = SCHEMAS[table_name]
    timestamp_cols = tuple(
        field.name for field in schema if field.dataType == TimestampNTZType()
    )
    nanos_cols = timestamp_cols if nanoseconds else ()
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    options = {"maxFileAge": _UNLIMITED_DURATION} | (
        {"maxFilesPerTrigger": max_files} if max_files else {}
    )
    stream_df = (
        spark.readStream.schema(with_nanos_as_long(schema, nanos_cols))
        .options(**options)
        .parquet(folder)
    )
    validated_df = _validate_file_schemas(
        stream_df,
        table_name,
        timestamp_cols,
        "nanoseconds" if nanoseconds else "microseconds",
    )
    return validated_df.withColumns(
        {column: nanos_to_timestamp(column) for column in nanos_cols}
    )


def _validate_file_schemas(
    df: DataFrame, table_name: str, timestamp_cols: ColumnNames, time_unit: str
) -> DataFrame:
    # The path is a URI, so escape plus signs to keep them from being decoded as spaces.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    with_metadata_df = df.select(
        path.alias("_path"), col("_metadata.row_index").alias("_row_no"), "*"
    )
    path_and_schema = concat_ws(
        "\n", "_path", footers.footer_schema_expr(with_metadata_df)
    )
    matched_cols = regexp_extract_all(
        path_and_schema,
        lit(_build_column_pattern(df.columns, timestamp_cols, time_unit)),
    )
    missing_cols = array_except(split(lit(",".join(df.columns)), ","), matched_cols)

    errors = dict.fromkeys(df.columns, "is missing") | dict.fromkeys(
        timestamp_cols, f"is not a time in {time_unit} without a zone"
    )
    error = str_to_map(
        lit(
            ",".join(
                f"{name}:column {name} {reason}" for name, reason in errors.items()
            )
        )
    )[missing_cols[0]]
    # ``input_file_name`` is nondeterministic, so later filters can't be pushed below this check and drop a file's first row.
    message = format_string(f"table {table_name}: %s in %s", error, input_file_name())
    is_valid = when(col("_row_no") > 0, True).otherwise(
        assert_true(size(missing_cols) == 0, message).isNull()
    )
    return with_metadata_df.where(is_valid).drop("_path", "_row_no")


def _build_column_pattern(
    columns: list[str], timestamp_cols: ColumnNames, time_unit: str
) -> str:
    """Build a regex matching ``columns`` as top-level fields of a schema string or as partition folders in a path."""
    patterns = (
        (
            _TIMESTAMP_PATTERNS[time_unit].format(name)
            if name in timestamp_cols
            else f"{name}(?=[;=]| [({{=])"
        )
        for name in columns
    )
    return rf"(?m)(?:^  \w+ \S+ |/(?=\w+=))({'|'.join(patterns)})"
