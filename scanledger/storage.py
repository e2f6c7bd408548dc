"""Metadata lookups and small-file I/O on any file system that Spark can access."""

from __future__ import annotations

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(path)]


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def get_qualified_paths(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Return a folder's fully qualified path, both as Spark prints it and as a URI."""
    file_system, path = resolve_hadoop_path(spark, folder)
    qualified = file_system.makeQualified(path)
    return qualified.toString(), qualified.toUri().toASCIIString()


def read_file(spark: SparkSession, file_path: str) -> str:
    file_system, path = resolve_hadoop_path(spark, file_path)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_file(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a file atomically by renaming a temp file. Raise if it already exists."""
    file_system, path = resolve_hadoop_path(spark, file_path)
    temp_path = path.suffix(f".{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{file_path} was written by someone else")


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
