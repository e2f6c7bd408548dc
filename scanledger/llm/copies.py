"""Exact deduplication using a tree merge of sorted digest runs and only built-in Spark functions.

Each partition sorts its digests into a run with one entry per digest. In each round, groups of
`fan_in` partitions split their runs into `fan_in` ranges and shuffle them, so each partition merges
one range from all runs in its group. This forms a binomial tree per range: load is balanced across
partitions, each exchanges data with at most `fan_in` others, and a text takes one entry per run
however often it is duplicated. Each merge keeps the first id in sort order and sums the counts.

Different digests imply different texts, so a digest-only pass resolves rows with a unique digest.
Rows with a repeated digest go through the tree again with their texts, and at every level entries
merge only if their bytes are equal. An entry drops its text once it covers all rows with its
digest. The result is exact even with hash collisions, and most of the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    isnotnull,
    isnull,
    lit,
    rpad,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
)

from scanledger.functions.columns import prevent_inlining
from scanledger.llm.frames import named, materialize
from scanledger.operators.joins import KeyFilter, lookup_join


@dataclass(frozen=True)
class ExactDedupConfig:
    """Settings for exact deduplication, which compares bytes after the optional `normalise`.

    Each group keeps its smallest id, or its largest if `keep_greatest` is set. `fan_in` and
    `digest_bytes` (the length of the SHA-256 prefix) affect performance but not the groups.
    """

    keep_greatest: bool = False
    normalise: Callable[[Column], Column] | None = None
    fan_in: int = 4
    digest_bytes: int = 32

    def __post_init__(self) -> None:
        if self.fan_in < 2 or not 1 <= self.digest_bytes <= 32:
            raise ValueError(
                "at least 2 runs are merged at a time, and a digest has 1 to 32 bytes"
            )

    def strides(self, num_runs: int) -> list[int]:
        """Return how many partitions may share a digest at each level, from all down to one."""
        strides = [1]
        while strides[-1] < num_runs:
            strides.append(strides[-1] * min(self.fan_in, -(-num_runs // strides[-1])))
        return strides[::-1]


def find_exact_duplicate_groups(
    docs: DataFrame,
    method: ExactDedupConfig = ExactDedupConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, group `keep_id`, `group_size`, `kept` flag and text `digest`.

    Texts are compared in full regardless of length, and null text is treated as empty. A null id is
    kept only if its group has no other id. Duplicate rows are each counted and get the same result.
    Empty input produces empty output, and other columns are ignored.
    """
    hashed_df = _with_digest(docs, method, doc_id, text).drop("row")
    digests_df = _merge_digests(hashed_df, method)
    unique_df = digests_df.filter("size = 1").withColumn("doc_id", col("keep_id"))
    verified_df = _verify_duplicates(hashed_df, digests_df, method).drop("data")
    return unique_df.unionByName(verified_df).select(
        "doc_id",
        "keep_id",
        col("size").alias("group_size"),
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    method: ExactDedupConfig = ExactDedupConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per group, as chosen by `find_exact_duplicate_groups`, with all its columns.

    If several duplicates share the retained id, the smallest row breaks the tie.
    """
    hashed_df = _with_digest(docs, method, doc_id, text)
    digests_df = _merge_digests(hashed_df, method)
    unique_df = lookup_join(
        hashed_df,
        digests_df.filter("size > 1").select("digest"),
        ["digest"],
        "left_anti",
    )
    retained_df = _verify_duplicates(hashed_df, digests_df, method).filter(
        "doc_id <=> keep_id"
    )
    deduped_df = retained_df.groupBy("digest", "data").agg(F.min("row").alias("row"))
    return unique_df.select("row.*").union(deduped_df.select("row.*"))


def merge_runs(entries_df: DataFrame, method: ExactDedupConfig) -> DataFrame:
    """Aggregate entries by `digest` and `data`, returning each group's `size` and `keep_id`.

    `entries_df` must be materialized. Each partition is one run, so the tree scales with the input
    size in bytes. `expected` is the row count for the digest, and `data` is set to null once `size`
    reaches it.
    """
    entries_df = entries_df.withColumn("run", spark_partition_id())
    strides = method.strides(1 + (entries_df.agg(F.max("run")).first()[0] or 0))
    digest_prefix = conv(rpad(F.hex(substring("digest", 1, 4)), 8, "0"), 16, 10).cast(
        "long"
    )
    target_run = shiftright(digest_prefix * strides[0], 32).cast("int")

    # Spark cannot hash-aggregate a struct, so each level uses a streaming sort aggregation.
    if method.keep_greatest:
        keep_id_agg = F.max(struct(isnotnull("keep_id"), "keep_id"))
    else:
        keep_id_agg = F.min(struct(isnull("keep_id"), "keep_id"))
    entries_df = entries_df.withColumns({"keep_id": col("doc_id"), "size": lit(1)})
    for stride in strides:
        entries_df = (
            entries_df.withColumn(
                "run", target_run - target_run % stride + col("run") % stride
            )
            .repartitionById(strides[0], "run")
            .groupBy("run", "digest", "data", "expected")
            .agg(keep_id_agg.keep_id.alias("keep_id"), F.sum("size").alias("size"))
            .withColumn("data", when(col("size") < col("expected"), col("data")))
        )
    return entries_df.drop("run", "expected")


def _with_digest(
    docs: DataFrame, method: ExactDedupConfig, doc_id: str, text: str
) -> DataFrame:
    content = coalesce(named(text), lit(""))
    data = (method.normalise(content) if method.normalise else content).cast("binary")
    digest = unhex(substring(sha2("data", 256), 1, 2 * method.digest_bytes))
    df = docs.select(struct("*"), named(doc_id), data).toDF("row", "doc_id", "data")
    return df.withColumn("digest", prevent_inlining(digest))


def _merge_digests(df: DataFrame, method: ExactDedupConfig) -> DataFrame:
    null_columns = {
        "data": lit(None).cast("binary"),
        "expected": lit(None).cast("long"),
    }
    entries_df = materialize(df.select("doc_id", "digest")).withColumns(null_columns)
    return materialize(merge_runs(entries_df, method).drop("data"))


def _verify_duplicates(
    df: DataFrame, digests_df: DataFrame, method: ExactDedupConfig
) -> DataFrame:
    """Return rows with a repeated digest, adding `size` and `keep_id` computed per exact text."""
    repeated_df = materialize(
        digests_df.filter("size > 1").select("digest", col("size").alias("expected"))
    )
    candidates_df = KeyFilter(repeated_df, ["digest"]).sift(df)
    candidates_df = materialize(
        lookup_join(candidates_df, repeated_df, ["digest"], "inner")
    )
    groups_df = materialize(merge_runs(candidates_df, method))
    collision_free_df = groups_df.filter(isnull("data"))
    collisions_df = groups_df.filter(isnotnull("data"))
    verified_df = lookup_join(
        candidates_df, collision_free_df.drop("data"), ["digest"], "inner"
    )
    if not collisions_df.isEmpty():
        verified_df = verified_df.unionByName(
            lookup_join(candidates_df, collisions_df, ["digest", "data"], "inner")
        )
    return verified_df.drop("expected")
