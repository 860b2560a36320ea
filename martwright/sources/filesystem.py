"""Helpers for small metadata files on any file system Spark is configured to use."""

from __future__ import annotations

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder within its file system. Never overwrites."""
    file_system, source_path = locate(spark, source)
    _, destination_path = locate(spark, destination)
    file_system.mkdirs(destination_path.getParent())
    if file_system.exists(destination_path) or not file_system.rename(
        source_path, destination_path
    ):
        raise OSError(f"{source} could not be moved to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Never overwrites."""
    folder, name = path.rsplit("/", 1)
    file_system, target_path = locate(spark, path)
    _, temp_path = locate(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{path} was created by another run")
