"""Small-file I/O and directory listings via the Hadoop FileSystem API, for any file system Spark supports."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

import pyarrow.fs
from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by Spark's readers: the SparkContext's, with session overrides applied."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the non-hidden entries in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str, last: int | None = None) -> bytes:
    """Read a small file in full, or only the ``last`` bytes of a large one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        if last is not None:
            stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - last, 0))
        return bytes(stream.readAllBytes())


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises ``FileExistsError`` if the path already exists."""
    folder, _, name = path.rpartition("/")
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default scheme and working directory, so that tasks can resolve it too."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def locate_in_task(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve ``uri`` to a PyArrow file system and path, for Python tasks, which can't call Hadoop."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
