"""The target folder where jobs store their tables, exports and streaming checkpoints."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scanledger.operators.shaping import create_values_df, with_load_metadata
from scanledger.run import Run
from scanledger.session import new_temp_path, configure_session, get_size_setting_bytes
from scanledger.sinks.exports import write_csv
from scanledger.sinks.index import KEY, KeyIndex
from scanledger.sinks.loads import replace_all
from scanledger.sinks.parsed import ParsedFileCache
from scanledger.sinks.ranges import HashPartitionedTable, SortedTable
from scanledger.sinks.table import DatePartitionedTable, RunPartitionedTable, Table

log = logging.getLogger(__name__)

# Initial bucket count of a hash-partitioned table. Must not change for an existing target.
BUCKETS_SETTING = "spark.scanledger.buckets"
DEFAULT_BUCKETS = 16

# Partition split threshold for hash-partitioned and sorted tables. Safe to change at any time.
SPLIT_SIZE_SETTING = "spark.scanledger.splitSize"
DEFAULT_SPLIT_SIZE = "256m"


class Warehouse:
    """Resolves tables and paths under a target folder, or a new temp folder for trial runs."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = configure_session(spark)
        self.folder = str(folder) if folder else new_temp_path(spark)

    def whole(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def dated(
        self, name: str, date_column: str, period: str = "day"
    ) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.spark, f"{self.folder}/{name}", date_column, period
        )

    def keyed(self, name: str, keys: Sequence[str]) -> HashPartitionedTable:
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        return HashPartitionedTable(
            self.spark, f"{self.folder}/{name}", keys, num_buckets, self._split_size()
        )

    def sorted(self, name: str, key: str) -> SortedTable:
        return SortedTable(self.spark, f"{self.folder}/{name}", key, self._split_size())

    def index_of(self, table: Table, keys: Sequence[str]) -> KeyIndex:
        index_table = SortedTable(
            self.spark, f"{table.path}_keys", KEY, self._split_size()
        )
        return KeyIndex(table, keys, index_table)

    def parsed(self, name: str, keys: Sequence[str]) -> ParsedFileCache:
        return ParsedFileCache(self.keyed(name, keys), self.whole(f"{name}_files"))

    def by_run(self, name: str) -> RunPartitionedTable:
        return RunPartitionedTable(self.spark, f"{self.folder}/{name}")

    def progress_folder(self, stream_name: str) -> str:
        return f"{self.folder}/progress/{stream_name}"

    def export(
        self,
        name: str,
        df: DataFrame,
        run: Run,
        separator: str = ",",
        by: str | None = None,
        order: Sequence[str] = (),
    ) -> str:
        """Write `df` as CSV under `exports/<name>` and return the output folder.

        Each export goes to a new folder, so published exports are immutable. On completion, the
        `folder` column of the one-row table `current_exports/<name>` is updated to point to it.
        """
        folder = f"{self.folder}/exports/{name}/{run.as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        write_csv(df, folder, separator, by, order)
        pointer_df = with_load_metadata(
            create_values_df(self.spark, "folder", [folder]), run
        )
        replace_all(self.whole(f"current_exports/{name}"), pointer_df)
        log.info("exported %s to %s", name, folder)
        return folder

    def current_export(self, name: str) -> str:
        """Return the folder of the latest completed export with this name."""
        return self.whole(f"current_exports/{name}").read().first().folder

    def _split_size(self) -> int:
        return get_size_setting_bytes(
            self.spark, SPLIT_SIZE_SETTING, DEFAULT_SPLIT_SIZE
        )
