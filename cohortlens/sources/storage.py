"""Hadoop file system operations that Spark's readers and writers do not provide."""

import json
from contextlib import closing
from typing import Any
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or under the matching paths, or 0 if none match."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in matches
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, in the form Spark uses to report file paths."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which appears atomically on every store. Fails if it already exists."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value to a small JSON file. Fails if the file already exists."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by ``write_json``. Tuples are returned as lists."""
    file_system, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def open_executor_filesystem(folder: str) -> fs.FileSystem:
    """Open a PyArrow file system rooted at ``folder``, which must be fully qualified (see ``qualify_path``).

    Intended for use inside tasks, where Python cannot access the Hadoop classes.
    """
    scheme, _, location = folder.partition(":")
    file_system, path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
    return fs.SubTreeFileSystem(path, file_system)


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
