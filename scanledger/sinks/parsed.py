"""Incremental cache of parsed source files, so each file version is read only once."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, lit
from pyspark.sql.types import StructType

from scanledger.functions.columns import is_true
from scanledger.operators.joins import lookup_join, prefiltered_semi_join
from scanledger.session import write_work_table
from scanledger.sinks.loads import compact, replace_all
from scanledger.sinks.table import Table
from scanledger.sources.tables import FILE_VERSION

log = logging.getLogger(__name__)

# Parses the files in a listing into rows, each tagged with its `file_version`.
Parser = Callable[[DataFrame], DataFrame]

_FILE_MANIFEST_SCHEMA = f"{FILE_VERSION} long, is_whole boolean"


@dataclass(frozen=True)
class ParsedFileCache:
    """A table of parsed `rows` with a manifest of their source `files`.

    A file is marked incomplete before any of its rows are added or deleted, and complete only
    afterwards. This lets the next refresh detect partial writes from an interrupted one.
    """

    rows: Table
    files: Table

    def refresh(
        self, listing_df: DataFrame, parse: Parser, full_refresh: bool = False
    ) -> None:
        """Sync `rows` with the parsed files in `listing_df`, which has one row per `file_version`.

        Only uncached versions are parsed unless `full_refresh` is set. Rows from modified or
        removed files are deleted.
        """
        if self.files.exists():
            if not self._catch_up(
                listing_df, parse, full_refresh or not self.rows.exists()
            ):
                return
        else:
            replace_all(self.rows, parse(listing_df))
        compact(self.rows, self.rows.partitions())
        replace_all(
            self.files, listing_df.select(FILE_VERSION, lit(True).alias("is_whole"))
        )

    def is_settled(self) -> bool:
        """Return whether the cache has been refreshed and the latest refresh completed."""
        return self.files.exists() and self._listed().filter(~col("is_whole")).isEmpty()

    def _catch_up(
        self, listing_df: DataFrame, parse: Parser, full_refresh: bool
    ) -> bool:
        """Delete stale rows and parse pending files. Return whether any update was needed."""
        source_files_df = listing_df.select(FILE_VERSION, lit(True).alias("is_present"))
        is_current = is_true("is_present") & is_true("is_whole") & lit(not full_refresh)
        status_df = write_work_table(
            source_files_df.join(self._listed(), FILE_VERSION, "full").select(
                FILE_VERSION,
                is_current.alias("is_current"),
                (~is_current & is_true("is_present")).alias("is_due"),
                (~is_current & isnotnull("is_whole")).alias("is_stale"),
            )
        )
        num_pending, num_stale = status_df.agg(
            count_if("is_due"), count_if("is_stale")
        ).first()
        log.info(
            "%s: %d files to parse, %d to drop", self.rows.path, num_pending, num_stale
        )
        if not num_pending and not num_stale:
            return False

        replace_all(
            self.files,
            status_df.select(FILE_VERSION, col("is_current").alias("is_whole")),
        )
        if full_refresh:
            replace_all(self.rows, parse(listing_df))
            return True
        if num_stale:
            self._drop(status_df.filter("is_stale").select(FILE_VERSION))
        if num_pending:
            self.rows.append(
                parse(
                    listing_df.join(
                        status_df.filter("is_due"), FILE_VERSION, "left_semi"
                    )
                )
            )
        return True

    def _drop(self, versions_df: DataFrame) -> None:
        if affected := self.rows.partitions_of(
            prefiltered_semi_join(self.rows.read(), versions_df, [FILE_VERSION])
        ):
            existing_df = self.rows.read(partitions=affected)
            self.rows.overwrite(
                lookup_join(existing_df, versions_df, [FILE_VERSION], "left_anti"),
                also=affected,
            )

    def _listed(self) -> DataFrame:
        return self.files.read(StructType.fromDDL(_FILE_MANIFEST_SCHEMA))
