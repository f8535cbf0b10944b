"""Hadoop FileSystem helpers for commit markers and small metadata files stored alongside the tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path objects, for which PySpark has no wrapper."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def from_uri(uri: str) -> str:
    """Decode a percent-encoded URI from Spark's file listings into a path."""
    return unquote(uri)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def version(spark: SparkSession, path: str) -> str:
    """Return a version string that changes when the file or folder is replaced or appended to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return f"{qualify_path(spark, path)}:{size(spark, path)}:{fs.getFileStatus(hadoop_path).getModificationTime()}"


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in a folder that match a glob pattern, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder.rstrip('/')}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete it recursively on exit."""
    folder = f"{parent.rstrip('/')}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create or overwrite a JSON file. Dates and decimals are serialized as strings."""
    write_bytes(spark, path, json.dumps(document, indent=1, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON file, returning None if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
