"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return configured_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clipwise-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/clipwise-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return df.checkpoint()
