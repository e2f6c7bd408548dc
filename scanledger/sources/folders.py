"""List and read a landing folder on the executors.

Spark's file sources hold their listing on the driver, and skip empty files and names that start
with `_` or `.`. Ingestion must account for every file, so this module uses Arrow's file systems
instead: a mount shared by all nodes, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    lit,
    nullif,
    regexp_extract,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from scanledger.operators.shaping import create_values_df
from scanledger.session import configure_session, write_work_table
from scanledger.sources.landed import file_id
from scanledger.sources.tables import FILE_VERSION
from scanledger.storage import get_qualified_paths

# Target input size per task. Each file counts as at least FILE_OPEN_COST_BYTES.
BYTES_PER_TASK = 1 << 27
FILE_OPEN_COST_BYTES = 1 << 16

_BATCH_BYTES = 1 << 23
_ENTRY_SCHEMA = (
    "name string, is_folder boolean, size_bytes long, landed_at timestamp_ntz"
)


class LandingFolder:
    """A folder with one subfolder per feed, each of which may contain nested folders."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure_session(spark)
        self.path, self._uri = get_qualified_paths(spark, path)

    def listing(self) -> DataFrame:
        """List each file's id, `feed`, path, size, mtime and `file_version` without opening it.

        Folders at the same depth are listed in parallel. Top-level files have a null feed.
        """
        folders_df = create_values_df(self.spark, "name", [""])
        level_dfs = []
        while not folders_df.isEmpty():
            level_dfs.append(write_work_table(self._entries(folders_df)))
            folders_df = level_dfs[-1].where("is_folder").select("name")
            folders_df = folders_df.repartition(
                self.spark.sparkContext.defaultParallelism, "name"
            )
        path = concat(lit(self.path), "name")
        return (
            reduce(DataFrame.union, level_dfs)
            .where(~col("is_folder"))
            .select(
                file_id(path).alias("file_id"),
                nullif(regexp_extract("name", r"\A/([^/]+)/", 1), lit("")).alias(
                    "feed"
                ),
                path.alias("file_path"),
                "landed_at",
                "size_bytes",
                xxhash64(path, "size_bytes", "landed_at").alias(FILE_VERSION),
            )
        )

    def read(self, files_df: DataFrame, binary_feeds: Sequence[str]) -> DataFrame:
        """Add file contents to rows from `listing`, as UTF-8 text in `body` or as `raw_bytes`.

        Both are null for a file that was deleted after it was listed.
        """
        uri, prefix_length = self._uri, len(self.path)

        def read_contents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            for chunk in (
                chunk for batch in batches for chunk in _split_batch_by_size(batch)
            ):
                paths = (
                    root + path[prefix_length:]
                    for path in chunk["file_path"].to_pylist()
                )
                contents = [_read_file_bytes(file_system, path) for path in paths]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))

        (total_bytes,) = files_df.agg(
            F.sum(greatest("size_bytes", lit(FILE_OPEN_COST_BYTES)))
        ).first()
        num_tasks = max(
            math.ceil((total_bytes or 0) / BYTES_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        schema = StructType([*files_df.schema]).add("content", BinaryType())
        content = col("content")
        is_binary = col("feed").isin(list(binary_feeds))
        return (
            files_df.repartition(num_tasks, FILE_VERSION)
            .mapInArrow(read_contents, schema)
            .select(
                *files_df.columns,
                when(~is_binary, content.cast("string")).alias("body"),
                when(is_binary, content).alias("raw_bytes"),
            )
        )

    def _entries(self, folders_df: DataFrame) -> DataFrame:
        """List each folder's direct children. Each `name` is relative to the landing folder."""
        uri = self._uri
        schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            for folder in (
                name for batch in batches for name in batch["name"].to_pylist()
            ):
                rows = [
                    {
                        "name": f"{folder}/{entry.base_name}",
                        "is_folder": entry.type == FileType.Directory,
                        "size_bytes": entry.size,
                        "landed_at": entry.mtime,
                    }
                    for entry in file_system.get_file_info(FileSelector(root + folder))
                    if entry.type in (FileType.File, FileType.Directory)
                ]
                yield from pa.Table.from_pylist(rows, schema).to_batches(
                    max_chunksize=10_000
                )

        return folders_df.mapInArrow(list_entries, _ENTRY_SCHEMA)


def _split_batch_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = chunk_bytes = 0
    for end, file_size in enumerate(batch["size_bytes"].to_pylist(), start=1):
        chunk_bytes += file_size
        if chunk_bytes >= _BATCH_BYTES or end == len(batch):
            yield batch[start:end]
            start, chunk_bytes = end, 0


def _read_file_bytes(file_system: FileSystem, path: str) -> bytes | None:
    try:
        with file_system.open_input_stream(path, compression=None) as file:
            return file.read()
    except FileNotFoundError:
        return None
