"""Skew-tolerant equi-joins that preserve row counts, and pre-filters that reduce join input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    collect_list,
    expr,
    flatten,
    floor,
    get,
    isnotnull,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from scanledger.functions.columns import (
    ColumnOrName,
    as_column,
    prevent_inlining,
    is_true,
)
from scanledger.session import (
    estimate_size_bytes,
    is_broadcastable,
    get_size_setting_bytes,
    write_work_table,
)

# Maximum size of the Bloom filter that is sent to every task.
FILTER_SIZE_SETTING = "spark.scanledger.maxFilterSize"
DEFAULT_FILTER_SIZE = "32m"

# The false positive rate is about 1 in 200 at 16 bits per key, and 1 in 6 at 4 bits.
BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 4

_HASH_COLUMN = "_key_hash"
_PAGE_WORDS = 4096


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts `lookup_df` if it is small at runtime, and otherwise
    splits skewed partitions of `df`. It does neither when the join shares its shuffle with an
    upstream or downstream aggregation on the same key, which leaves the hot key in one task.
    Joining on derived copies of the keys forces separate shuffles for the join. If both sides are
    unique on the key, a plain join is cheaper.
    """

    def derive_key(name: str) -> Column:
        return when(isnotnull(name), col(name))

    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        derive_key(key) == derive_key(name) for key, name in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class KeyFilter:
    """A reusable pre-filter that restricts historical tables to the keys of a window or batch.

    The keys are computed once as 64-bit hashes, and their measured size determines the strategy.
    Small key sets are broadcast. Larger ones use a Bloom filter, which drops rows before any
    shuffle. Only key sets too large for the maximum filter size require shuffling the full table.

    A key containing a null never matches, unless `nulls_match` is set.
    """

    def __init__(
        self, keys_df: DataFrame, keys: Sequence[str], nulls_match: bool = False
    ) -> None:
        keys_df = keys_df.select(*keys)
        self._fields, self._bloom = keys_df.schema, None
        if not nulls_match:
            keys_df = keys_df.dropna()
        self._hashes = keys_df.select(self._hash().alias(_HASH_COLUMN)).distinct()
        if not is_broadcastable(self._hashes):
            self._hashes = write_work_table(self._hashes)
            if not is_broadcastable(self._hashes):
                self._bloom = _build_bloom_predicate(self._hashes)

    def sift(self, df: DataFrame) -> DataFrame:
        """Return all rows of `df` with a matching key, possibly with some false positives.

        Rows that share a key are kept or dropped together, so this is safe before parsing, ranking
        or aggregating as long as the result is then joined on the key.
        """
        hashed_df = df.withColumn(_HASH_COLUMN, prevent_inlining(self._hash()))
        if self._bloom is None:
            return lookup_join(
                hashed_df, self._hashes, [_HASH_COLUMN], "left_semi"
            ).drop(_HASH_COLUMN)
        return hashed_df.filter(self._bloom).drop(_HASH_COLUMN)

    def _hash(self) -> Column:
        return xxhash64(
            *(col(field.name).try_cast(field.dataType) for field in self._fields)
        )


def _build_bloom_predicate(hashes_df: DataFrame) -> Column | None:
    """Build a Bloom filter predicate from stored hashes, or return None if there are too many.

    Each hash sets four bits of one 64-bit word. The filter is built in pages with regular
    aggregations and sent to tasks as a scalar subquery, so the predicate stays in generated code.
    """
    spark = hashes_df.sparkSession
    n_keys = estimate_size_bytes(hashes_df) // 8
    max_words = (
        get_size_setting_bytes(spark, FILTER_SIZE_SETTING, DEFAULT_FILTER_SIZE) // 8
    )
    n_words = min(max(n_keys * BITS_PER_KEY // 64, _PAGE_WORDS), max_words)
    if n_words * 64 <= n_keys * MIN_BITS_PER_KEY:
        return None

    def collect_ordered(order_col: str, value_col: str) -> Column:
        return sort_array(collect_list(struct(order_col, value_col)))[value_col]

    word_index = pmod(shiftright(_HASH_COLUMN, 24), lit(n_words))
    bit_positions = (
        f"int(shiftright({_HASH_COLUMN}, {shift}) & 63)" for shift in range(0, 24, 6)
    )
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    pages_df = write_work_table(
        hashes_df.select(word_index.alias("word"), bit_mask.alias("bits"))
        .union(spark.range(n_words).withColumn("bits", lit(0)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy(floor(col("word") / _PAGE_WORDS).alias("page"))
        .agg(collect_ordered("word", "bits").alias("words"))
    )
    words = pages_df.agg(flatten(collect_ordered("page", "words"))).scalar()
    return bitwise_not(get(words, word_index.cast("int"))).bitwiseAND(bit_mask) == 0


def prefiltered_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an exact semi join on `keys_df`, pre-filtering to avoid shuffling unmatched rows."""
    prefiltered_df = KeyFilter(keys_df, keys).sift(df)
    return lookup_join(
        prefiltered_df, keys_df.select(*keys).distinct(), keys, "left_semi"
    )


def filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[ColumnOrName], how: str
) -> DataFrame:
    """Run a null-safe semi or anti join on key expressions that both sides can evaluate."""
    keys = [as_column(key) for key in keys]
    keys_df = other_df.select(
        *(key.alias(f"_key_{index}") for index, key in enumerate(keys))
    )
    condition = [key.eqNullSafe(col(name)) for key, name in zip(keys, keys_df.columns)]
    return df.join(keys_df, condition, how)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return keys with over `threshold` rows for separate handling, or None if there are none."""
    hot_keys_df = (
        df.groupBy(*keys).count().filter(col("count") > threshold).select(*keys)
    )
    return None if hot_keys_df.isEmpty() else write_work_table(hot_keys_df)


def flag_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a non-null boolean `flag_col` indicating whether the row's key exists in `other_df`."""
    keys_df = other_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, keys_df, keys).withColumn(flag_col, is_true(flag_col))


def with_global_aggregate(df: DataFrame, name: str, aggregate: Column) -> DataFrame:
    """Add an aggregate over all of `df` as a column on every row. `df` is read twice."""
    return df.withColumn(name, df.agg(aggregate).scalar())
