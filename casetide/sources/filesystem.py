"""Helpers for small metadata files on any file system that Spark is configured to use."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, with the scheme and host that Spark would use."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _locate(spark, f"{escaped_folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` that match the glob ``pattern``, including hidden files."""
    return [
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    ]


def find_last_file_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the lexicographically last name in ``folder`` that matches the glob, or None."""
    sorted_statuses = _glob_status(spark, folder, pattern)
    return sorted_statuses[-1].getPath().getName() if sorted_statuses else None


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    conf = spark._jsc.hadoopConfiguration()
    copy(*_locate(spark, source), *_locate(spark, target), False, conf)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(
            json.dumps(document, indent=2, ensure_ascii=False, default=str).encode()
        )
    finally:
        stream.close()


class ScratchFolder:
    """A uniquely named temporary folder under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._system, self._location = _locate(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the folder immediately instead of on exit."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class Journal:
    """A log of job progress, stored as numbered JSON entries that are written atomically.

    Each entry holds the full state, so a restart needs only the latest. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        name = find_last_file_name(spark, folder, "[0-9]*.json")
        self._number = int(name.removesuffix(".json")) if name else 0
        self.latest: dict[str, Any] = (
            read_json(spark, f"{folder}/{name}") if name else {}
        )

    def append(self, entry: dict[str, Any]) -> None:
        temp_path = f"{self._folder}/draft-{uuid.uuid4().hex}"
        write_json(self._spark, temp_path, entry)
        fs, source = _locate(self._spark, temp_path)
        _, target = _locate(self._spark, f"{self._folder}/{self._number + 1:012d}.json")
        if fs.exists(target) or not fs.rename(source, target):
            raise RuntimeError(f"another job is writing to {self._folder}")
        self._number += 1
        self.latest = entry
