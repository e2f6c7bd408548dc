"""Finding the partitions that hold a key, in a table that is partitioned by something else."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    collect_set,
    concat_ws,
    explode,
    lit,
    size,
    sort_array,
    zeroifnull,
)
from pyspark.sql.types import StructType

from scanledger.operators.joins import KeyFilter
from scanledger.operators.merging import normalise_null_keys
from scanledger.session import cached, write_work_table
from scanledger.sinks.changes import ChangeLog
from scanledger.sinks.loads import Combine, compact, merge, replace_all
from scanledger.sinks.ranges import SortedTable
from scanledger.sinks.table import Table

KEY = "key"

_ENTRY_SCHEMA = f"{KEY} string, partitions array<string>, revision long"


class KeyIndex:
    """An index mapping each key of `table` to the partitions that may contain it.

    Partitions are added to an entry before the table is written and removed only afterwards. An
    interrupted load can therefore leave false positives but never false negatives, and the next
    load of those keys corrects their entries.
    """

    def __init__(self, table: Table, keys: Sequence[str], entries: SortedTable) -> None:
        self.table = table
        self.keys = keys
        self.log = ChangeLog(entries, ["revision"])

    def merge(self, batch: DataFrame, combine: Combine) -> set[str]:
        """Merge like `loads.merge`, reading only the batch keys' existing and target partitions."""
        if not (self.table.exists() and self.log.table.exists()):
            affected = merge(self.table, batch, self.keys, combine)
            self.rebuild(batch.schema)
            return affected
        with cached(batch):
            candidates_df = write_work_table(self._claims(batch))
            affected = _collect_partition_names(candidates_df)
            if not affected:
                return affected
            self.log.add(candidates_df.filter("is_wider").drop("is_wider"))
            self.table.overwrite(
                combine(self.table.read(partitions=affected), batch), also=affected
            )
        self._narrow(candidates_df.filter(size("partitions") > 1), batch.schema)
        return affected

    def rebuild(self, schema: StructType) -> None:
        """Index the whole table anew, as is due after something else has written to it."""
        entries_df = self._places(self._named(self.table.read(schema)))
        replace_all(
            self.log.table, entries_df.withColumn("revision", lit(0).cast("long"))
        )
        compact(self.log.table, self.log.table.partitions())

    def _claims(self, batch: DataFrame) -> DataFrame:
        """Build each batch key's next index entry from its existing and incoming partitions."""
        incoming_df = self._places(self._named(batch)).withColumnRenamed(
            "partitions", "new"
        )
        existing_df = self.log.current_for(
            incoming_df, StructType.fromDDL(_ENTRY_SCHEMA)
        )
        all_partitions = sort_array(array_union("new", coalesce("partitions", "new")))
        return incoming_df.join(existing_df, KEY, "left").select(
            KEY,
            all_partitions.alias("partitions"),
            (zeroifnull("revision") + 1).alias("revision"),
            (~all_partitions.eqNullSafe(F.col("partitions"))).alias("is_wider"),
        )

    def _narrow(self, candidates_df: DataFrame, schema: StructType) -> None:
        """Record the actual partitions of keys that had multiple candidate partitions."""
        if partitions := _collect_partition_names(candidates_df):
            df = KeyFilter(candidates_df, [KEY]).sift(
                self._named(self.table.read(schema, partitions))
            )
            revisions_df = candidates_df.select(
                KEY, (F.col("revision") + 1).alias("revision")
            )
            self.log.add(self._places(df).join(revisions_df, KEY))

    def _named(self, df: DataFrame) -> DataFrame:
        """Return each row's index key and partition. Key collisions only add false positives."""
        key = concat_ws(
            "|", *(col.cast("string") for col in normalise_null_keys(df, self.keys))
        )
        return df.select(
            key.alias(KEY), self.table.partition_value(df).alias("partition")
        )

    @staticmethod
    def _places(df: DataFrame) -> DataFrame:
        return df.groupBy(KEY).agg(
            sort_array(collect_set("partition")).alias("partitions")
        )


def _collect_partition_names(entries: DataFrame) -> set[str]:
    names_df = entries.select(explode("partitions").alias("name"))
    return set(names_df.agg(collect_set("name")).first()[0])
