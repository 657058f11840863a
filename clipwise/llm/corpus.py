"""Readers for the tables in a corpus directory, and the train/holdout split of their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, crc32, xxhash64

from clipwise.llm.texts import select_id_and_text
from clipwise.operators.joins import with_join_hint

N_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def files_checksum(spark: SparkSession, data_dir: str, name: str) -> int | None:
    """Return a checksum that changes when a table file is added, deleted or rewritten. Reads only file metadata."""
    table = read_table(spark, data_dir, name)
    metadata = table.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return (
        table.select(file_hash.alias("file")).distinct().agg(bit_xor("file")).first()[0]
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return crc32(doc_id.cast("string").cast("binary")) % N_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def filter_trusted_documents(docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the id and text of the ``docs`` with a positive quality label in the training set."""
    trusted_ids = (
        read_training_labels(docs.sparkSession, data_dir)
        .filter(col("quality") == 1)
        .select("doc_id")
    )
    return select_id_and_text(docs).join(with_join_hint(trusted_ids), "doc_id", "semi")
