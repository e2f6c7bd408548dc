"""Range-partitioned tables for key lookups, with partitions that split as they grow.

Each partition covers a range of positions, where a position is either the key's hash or the key
itself. A split writes new partitions, commits their ranges to a small metadata file, and only then
truncates the old partition. Readers see every row exactly once, even if a split is interrupted.
"""

from __future__ import annotations

import copy
import json
import math
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import chain, count
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StringType, StructType

from scanledger.functions.columns import constant_array, count_at_most, is_true
from scanledger.operators.merging import normalise_null_keys
from scanledger.sinks.table import Table
from scanledger.storage import create_file, get_folder_size_bytes, list_names, read_file

Position = int | str

# Rows to sample per new partition when choosing split points.
SAMPLES_PER_PARTITION = 64

# Lookups spanning more ranges than this read them in full, to limit the size of the predicate.
MAX_PUSHED_RANGES = 64


class _RangeLayout(NamedTuple):
    """Range boundaries: partition `names[n]` covers positions in `[cuts[n - 1], cuts[n])`."""

    cuts: list[Position]
    names: list[str]
    retired: list[
        str
    ]  # Partition directories with no assigned range after the last split.

    def ranges(self) -> dict[str, tuple[Position | None, Position | None]]:
        return dict(zip(self.names, zip([None, *self.cuts], [*self.cuts, None])))


class RangePartitionedTable(Table):
    """A table whose partitions stay within `max_bytes`, unless a single key exceeds it."""

    batches_span_partitions = True

    def __init__(
        self, spark: SparkSession, path: str, cuts: list[int], max_bytes: int
    ) -> None:
        super().__init__(spark, path)
        self.max_bytes = max_bytes
        self._first = _RangeLayout(cuts, [str(i) for i in range(len(cuts) + 1)], [])
        self._draft: _RangeLayout | None = None

    def position(self, df: DataFrame) -> Column:
        """Return the non-null value used to assign each row to a range."""
        raise NotImplementedError

    def partition_value(self, df: DataFrame) -> Column:
        cuts, names, _ = self._layout()
        return get(constant_array(names), count_at_most(cuts, self.position(df)))

    def partitions(self) -> set[str]:
        return super().partitions().intersection(self._layout().names)

    def oversized(self, partitions: Collection[str]) -> set[str]:
        ranges = self._layout().ranges()
        return {
            name
            for name in self.partitions().intersection(partitions)
            if not _is_single_position(*ranges[name])
            and self._bytes(name) > self.max_bytes
        }

    def split(self, partitions: Collection[str]) -> None:
        """Split `partitions` to about half of `max_bytes` each and clean up interrupted splits."""
        parts = {
            name: math.ceil(2 * self._bytes(name) / self.max_bytes)
            for name in partitions
        }
        if cuts := self._choose_cuts({name: n for name, n in parts.items() if n > 1}):
            staged_table = copy.copy(self)
            staged_table._draft = self._layout_with(cuts)
            staged_table.append(self.read(partitions=cuts))
            layout_path = f"{self.path}/_ranges/{len(self._records()):08d}.json"
            create_file(
                self.spark, layout_path, json.dumps(staged_table._draft._asdict())
            )
        if orphaned := [
            name for name in self._layout().retired if not self._is_emptied(name)
        ]:
            schema = self.read(partitions=()).schema
            for name in orphaned:
                self._empty(name, schema)

    def _choose_cuts(self, parts: dict[str, int]) -> dict[str, list[Position]]:
        """Choose split points from sample quantiles, giving hot positions their own ranges."""
        if not parts:
            return {}
        df = self.read(partitions=parts)
        samples = defaultdict(list)
        fraction = min(
            SAMPLES_PER_PARTITION * sum(parts.values()) / max(df.count(), 1), 1.0
        )
        sample_df = df.sample(fraction, seed=0).select(
            self.partition_value(df), self.position(df)
        )
        for name, position in sorted(sample_df.collect()):
            samples[name].append(position)

        ranges = self._layout().ranges()
        cuts_by_partition = {}
        for name, sample in samples.items():
            num_parts, frequencies = parts[name], Counter(sample)
            cuts = {sample[len(sample) * i // num_parts] for i in range(1, num_parts)}
            cuts |= {
                _after(cut)
                for cut in cuts
                if frequencies[cut] * num_parts >= len(sample)
            }
            if interior_cuts := sorted(cuts.difference(ranges[name])):
                cuts_by_partition[name] = interior_cuts
        return cuts_by_partition

    def _layout_with(self, cuts: dict[str, list[Position]]) -> _RangeLayout:
        """Return the layout after `cuts`, using new names to exclude interrupted splits' files."""
        layout, partition_dirs = self._layout(), super().partitions()
        unused_names = map(
            str, count(max(map(int, {*partition_dirs, *layout.names})) + 1)
        )
        names = []
        for name in layout.names:
            names += (
                [next(unused_names) for _ in range(len(cuts[name]) + 1)]
                if name in cuts
                else [name]
            )
        retired = [
            name
            for name in partition_dirs.difference(names)
            if not self._is_emptied(name)
        ]
        return _RangeLayout(
            sorted(chain(layout.cuts, *cuts.values())), names, sorted(retired)
        )

    def _layout(self) -> _RangeLayout:
        if self._draft:
            return self._draft
        if not (layout_files := self._records()):
            return self._first
        return _RangeLayout(
            **json.loads(
                read_file(self.spark, f"{self.path}/_ranges/{max(layout_files)}")
            )
        )

    def _records(self) -> list[str]:
        names = list_names(self.spark, f"{self.path}/_ranges")
        return [name for name in names if name.endswith(".json")]

    def _bytes(self, partition: str) -> int:
        return get_folder_size_bytes(self.spark, self._folder(partition))


class HashPartitionedTable(RangePartitionedTable):
    """A table hash-partitioned by its keys, with `buckets` initial partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int,
        max_bytes: int,
    ) -> None:
        super().__init__(
            spark, path, [bucket << 40 for bucket in range(1, buckets)], max_bytes
        )
        self.buckets = buckets
        self.layout_columns = tuple(keys)
        # Include the bucket count in the name so the table cannot be opened with the wrong count.
        self.partition_column = f"p_bucket_of_{buckets}"

    def position(self, df: DataFrame) -> Column:
        key_hash = xxhash64(*normalise_null_keys(df, self.layout_columns))
        bucket = pmod(key_hash, lit(self.buckets))
        return shiftleft(bucket, 40) + shiftrightunsigned(key_hash, 24)


class SortedTable(RangePartitionedTable):
    """A table sorted by a single string or integer key.

    IDs tend to increase over time, so a batch's keys are clustered and a lookup reads only a few
    ranges regardless of table size.
    """

    partition_column = "p_range"

    def __init__(
        self, spark: SparkSession, path: str, key: str, max_bytes: int
    ) -> None:
        super().__init__(spark, path, [], max_bytes)
        self.key = key
        self.layout_columns = (key,)

    def position(self, df: DataFrame) -> Column:
        is_string = isinstance(df.schema[self.key].dataType, StringType)
        return coalesce(self.key, lit("" if is_string else -(1 << 63)))

    def rows_near(
        self, batch: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows between the batch's min and max key in each range it touches.

        Files are sorted, so pushing down these bounds also lets the scan skip most pages.
        """
        key = col(self.key)
        is_valid_utf8 = is_true(F.is_valid_utf8(key.cast("string")))
        key_bounds = (
            batch.groupBy(self.partition_value(batch).alias("name"))
            .agg(
                F.min(key).alias("low"),
                F.max(key).alias("high"),
                F.min(is_valid_utf8).alias("plain"),
            )
            .collect()
        )
        df = self.read(schema, [row.name for row in key_bounds])
        if not 0 < len(key_bounds) <= MAX_PUSHED_RANGES or not all(
            row.plain for row in key_bounds
        ):
            return df
        return df.filter(
            reduce(or_, (key.between(row.low, row.high) for row in key_bounds))
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Repartition evenly by key range and sort, so the files of a write do not overlap.

        An initial load or a batch of increasing IDs lands in one table partition, so shuffling by
        partition would leave the sort to a single task. The row hash splits hot keys across tasks.
        """
        hashable_cols = (
            f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype
        )
        repartitioned_df = df.repartitionByRange(self.key, xxhash64(*hashable_cols))
        return repartitioned_df.sortWithinPartitions(self.partition_column, self.key)


def _after(position: Position) -> Position:
    """Return the next possible position, capping integers at the maximum long value."""
    return (
        position + "\0"
        if isinstance(position, str)
        else min(position + 1, (1 << 63) - 1)
    )


def _is_single_position(low: Position | None, high: Position | None) -> bool:
    return low is not None and _after(low) in (low, high)
