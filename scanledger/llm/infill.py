"""Fill-in-the-middle (FIM): split texts into three parts and reorder them for infill training.

Based on Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022).
Split points are sampled in tokens or code points and applied as UTF-8 byte offsets. Most text is
ASCII, where code point and byte offsets match, so only multibyte characters and their extra bytes
are indexed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    conv,
    greatest,
    length,
    lit,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from scanledger.llm.arrays import TextBuffer, counts_to_offsets
from scanledger.llm.frames import (
    columns_except,
    named,
    sanitized_text,
    with_arrow_columns,
)

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_SPLIT_POINTS_SCHEMA = (
    "n long, first_char long, last_char long, first_byte int, last_byte int"
)


class Utf8OffsetIndex:
    """An index for converting between code point and byte offsets in valid UTF-8.

    Memory and lookup time scale with the number of multibyte characters. Offsets after the n-th
    multibyte character are shifted by `excess[n]` bytes, and n is found by binary search.
    """

    def __init__(self, data: np.ndarray):
        self.byte_places = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[self.byte_places]
        self.excess = counts_to_offsets(1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0))
        self.char_places = self.byte_places - self.excess[:-1]

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        return (
            char_offsets + self.excess[np.searchsorted(self.char_places, char_offsets)]
        )

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to code point offsets."""
        return (
            byte_offsets - self.excess[np.searchsorted(self.byte_places, byte_offsets)]
        )


@dataclass(frozen=True)
class InfillConfig:
    """Settings for the fill-in-the-middle transformation.

    `percent` of the texts are transformed, and `suffix_first_percent` of those put the suffix
    first. Splits fall on `unit` boundaries: `chars` are code points, and `tokens` are runs of ASCII
    letters or any other single code point. Change `seed` to get different splits, for example per
    epoch. The `sentinels` precede the prefix, suffix and middle, respectively.
    """

    unit: Literal["tokens", "chars"] = "tokens"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        """Reject overlapping sentinels, which could falsely match across a segment boundary."""
        for (i, sentinel), (j, other) in product(enumerate(self.sentinels), repeat=2):
            overlaps = any(
                other.startswith(sentinel[start:]) for start in range(1, len(sentinel))
            )
            if overlaps or (i != j and other in sentinel):
                raise ValueError(
                    f"the sentinels {sentinel!r} and {other!r} can overlap"
                )


def fill_in_middle(
    docs: DataFrame,
    method: InfillConfig = InfillConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply FIM, adding `n` (length in units), `form`, `prefix_chars`, `middle_chars` and `output`.

    Two split points are sampled uniformly over the text using the SHA-256 of the seed and id, so
    results are deterministic across runs and task retries. If the points coincide, the middle is
    empty. Texts that are not sampled, are empty or contain a sentinel stay in plain form, with null
    `prefix_chars` and `middle_chars`.

    Null texts and ids are treated as empty strings. Duplicate rows get the same result, and empty
    input produces empty output. Other columns pass through, including nulls, unless replaced by a
    new column. Each task needs memory of about ten times the byte size of its longest text.
    """
    output_cols = ["n", "form", "prefix_chars", "middle_chars", "output"]
    hash_key = concat(
        lit(f"{method.seed}:"), coalesce(named(doc_id).cast("string"), lit(""))
    )
    split_hash_a, split_hash_b, sample_hash, order_hash = (
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )
    df = docs.select(
        struct(*columns_except(docs, *output_cols)).alias("row"),
        sanitized_text(text).alias("text"),
        sha2(hash_key, 256).alias("digest"),
    )
    df = with_arrow_columns(
        df,
        lambda *columns: _sample_split_points(*columns, method.unit),
        _SPLIT_POINTS_SCHEMA,
        col("text"),
        split_hash_a,
        split_hash_b,
    )

    has_sentinel = greatest(
        *(contains("text", lit(sentinel)) for sentinel in method.sentinels)
    )
    is_plain = (col("n") == 0) | (sample_hash % 100 >= method.percent) | has_sentinel
    form = when(is_plain, PLAIN).when(
        order_hash % 100 < method.suffix_first_percent, SUFFIX_FIRST
    )
    data = col("text").cast("binary")
    middle_start = col("first_byte")
    middle_end = col("last_byte")
    prefix, suffix, middle = (
        concat(lit(sentinel), substring(data, start + 1, end - start).cast("string"))
        for sentinel, (start, end) in zip(
            method.sentinels,
            [(0, middle_start), (middle_end, length(data)), (middle_start, middle_end)],
        )
    )
    is_split = col("form") != PLAIN
    return df.withColumn("form", form.otherwise(PREFIX_FIRST)).select(
        "row.*",
        "n",
        "form",
        when(is_split, col("first_char")).alias("prefix_chars"),
        when(is_split, col("last_char") - col("first_char")).alias("middle_chars"),
        when(col("form") == PREFIX_FIRST, concat(prefix, suffix, middle))
        .when(col("form") == SUFFIX_FIRST, concat(suffix, prefix, middle))
        .otherwise(col("text"))
        .alias("output"),
    )


def restore_text(
    output: Column, form: Column, method: InfillConfig = InfillConfig()
) -> Column:
    """Reconstruct the original text from the `output` and `form` columns of `fill_in_middle`."""
    prefix_sentinel, suffix_sentinel, middle_sentinel = method.sentinels

    def extract_between(opening: str, closing: str) -> Column:
        return substring_index(substring_index(output, closing, 1), opening, -1)

    def reassemble(prefix_end: str, suffix_end: str) -> Column:
        middle = substring_index(output, middle_sentinel, -1)
        return concat(
            extract_between(prefix_sentinel, prefix_end),
            middle,
            extract_between(suffix_sentinel, suffix_end),
        )

    return (
        when(form == PREFIX_FIRST, reassemble(suffix_sentinel, middle_sentinel))
        .when(form == SUFFIX_FIRST, reassemble(middle_sentinel, prefix_sentinel))
        .otherwise(output)
    )


def _sample_split_points(
    column: pa.Array, split_hash_a: pa.Array, split_hash_b: pa.Array, unit: str
) -> list[np.ndarray]:
    """Compute the `_SPLIT_POINTS_SCHEMA` columns, using one index over the concatenated texts."""
    texts = TextBuffer.of(column)
    index = Utf8OffsetIndex(texts.data)
    char_bounds = unit_bounds = index.to_chars(texts.bounds)
    if unit == "tokens":
        token_starts = _find_token_starts(texts)
        unit_bounds = np.searchsorted(token_starts, texts.bounds)
    num_units = np.diff(unit_bounds)
    split_points = unit_bounds[:-1] + np.sort(
        np.array([split_hash_a, split_hash_b]) % (num_units + 1), axis=0
    )
    byte_offsets = (
        token_starts[split_points] if unit == "tokens" else index.to_bytes(split_points)
    )
    return [
        num_units,
        *(index.to_chars(byte_offsets) - char_bounds[:-1]),
        *(byte_offsets - texts.bounds[:-1]),
    ]


def _find_token_starts(texts: TextBuffer) -> np.ndarray:
    """Return the byte offset of each token, followed by the end offset of the last text."""
    is_letter = (texts.data | 0x20) - np.uint8(ord("a")) < 26
    is_start = np.append(texts.char_starts(), True)
    is_start[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_start[texts.bounds] = True
    return np.flatnonzero(is_start)
