"""Helpers for small files on any Spark-accessible file system, using the Hadoop FileSystem API."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List the entry names in `folder` that start with `prefix`. Return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [
        name
        for entry in entries
        if (name := entry.getPath().getName()).startswith(prefix)
    ]


class ManagedFolder:
    """A directory created by this run, the only kind the library deletes. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location) or not self._file_system.mkdirs(
            self._location
        ):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)


def write_note(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON value to a single UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(
            json.dumps(content, ensure_ascii=False, indent=2, default=str).encode()
        )
    finally:
        stream.close()


def read_note(spark: SparkSession, path: str) -> Any:
    """Read a JSON value written by `write_note`. Return None if the file is missing or truncated."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except ValueError:
        return None
    finally:
        stream.close()


def hash_file_listing(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the path, size and modification time of every file under `paths`, without reading file contents."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if not existing_paths:
        return ""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(existing_paths)
    )
    return str(
        files_df.selectExpr(
            "sum(cast(xxhash64(path, length, modificationTime) as decimal(38, 0)))"
        ).first()[0]
    )
