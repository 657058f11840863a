"""Read schemas from Parquet file footers, on any file system Spark supports.

Spark's Parquet source fills missing columns with nulls and doesn't expose per-file schemas, and Python tasks can't
call Hadoop. Executors therefore call the footer reader that Spark itself uses, with the session's Hadoop configuration.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from clipwise.sources import files

_PARQUET_MAGIC = b"PAR1"
_TRAILER_BYTES = 8

# The chain of method calls from a footer to its schema string, each mapped to its return class.
_FOOTER_TO_SCHEMA = {
    "getFileMetaData": "org.apache.parquet.hadoop.metadata.FileMetaData",
    "getSchema": "org.apache.parquet.schema.MessageType",
    "toString": "java.lang.String",
}


def read_file_schemas(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path`` and Parquet ``schema`` string of each file in a table, reading only the footers."""
    paths_df = spark.read.format("binaryFile").load(location).select("path")
    return paths_df.withColumn("schema", footer_schema_expr(paths_df))


def arrow_schema(spark: SparkSession, path: str) -> pa.Schema | None:
    """Return a file's Arrow schema, or None if it isn't Parquet. Spark's inference rejects nanosecond timestamps."""
    trailer = files.read_bytes(spark, path, last=_TRAILER_BYTES)
    if not trailer.endswith(_PARQUET_MAGIC):
        return None
    footer = files.read_bytes(
        spark, path, last=int.from_bytes(trailer[:4], "little") + _TRAILER_BYTES
    )
    # Spark reads INT96 timestamps natively, so they must not be mistaken for nanosecond integers.
    return pq.ParquetFile(
        pa.BufferReader(_PARQUET_MAGIC + footer), coerce_int96_timestamp_unit="us"
    ).schema_arrow


def footer_schema_expr(paths_df: DataFrame) -> Column:
    """Build an expression for the Parquet schema string of the file whose path is in the first column of ``paths_df``.

    Each evaluation calls ``ParquetFileReader.readFooter``. SQL's ``java_method`` can't pass it a Hadoop ``Path`` or
    ``Configuration``.
    """
    spark = paths_df.sparkSession
    spark_pkg = spark._jvm.org.apache.spark
    scala_none = spark._jvm.scala.Option.empty()
    expressions = spark_pkg.sql.catalyst.expressions
    to_seq = spark._jvm.PythonUtils.toSeq

    def object_type(class_name: str):
        return spark_pkg.sql.types.ObjectType(
            spark._jvm.java.lang.Class.forName(class_name)
        )

    def invoke(target, method: str, return_type):
        return expressions.objects.Invoke(
            target, method, return_type, to_seq([]), to_seq([]), True, True, True
        )

    def invoke_static(class_name: str, method: str, return_type, *args):
        defaults = to_seq([]), True, True, True, scala_none
        return expressions.objects.StaticInvoke(
            object_type(class_name).cls(),
            return_type,
            method,
            to_seq(list(args)),
            *defaults,
        )

    serializable_conf = spark_pkg.util.SerializableConfiguration(
        files.get_hadoop_conf(spark)
    )
    hadoop_conf = invoke(
        expressions.Literal.fromObject(serializable_conf),
        "value",
        object_type("org.apache.hadoop.conf.Configuration"),
    )
    path_attr = paths_df._jdf.logicalPlan().output().head()
    path_type = object_type("org.apache.hadoop.fs.Path")
    path_str = invoke(path_attr, "toString", object_type("java.lang.String"))
    hadoop_path = expressions.objects.NewInstance(
        path_type.cls(), to_seq([path_str]), to_seq([]), True, path_type, scala_none
    )
    footer_type = object_type("org.apache.parquet.hadoop.metadata.ParquetMetadata")
    expr = invoke_static(
        "org.apache.parquet.hadoop.ParquetFileReader",
        "readFooter",
        footer_type,
        hadoop_conf,
        hadoop_path,
    )
    for method, return_class in _FOOTER_TO_SCHEMA.items():
        expr = invoke(expr, method, object_type(return_class))
    schema_expr = invoke_static(
        "org.apache.spark.unsafe.types.UTF8String",
        "fromString",
        path_attr.dataType(),
        expr,
    )
    return Column(spark_pkg.sql.classic.ExpressionUtils.column(schema_expr))
