"""Remove repeated passages using block-wise suffix arrays.

A window is the first `length` bytes of a suffix. Equal windows are adjacent in a suffix array, so
only suffixes that could have equal windows need to be sorted together. Each window is therefore
bucketed by its anchor (minimizer): its fixed-size substring with the smallest hash. Equal windows
have equal anchors, so no repeat is missed. Consecutive windows usually share an anchor and are
shuffled as one text segment rather than as one row per byte.

Whole buckets are grouped into blocks of bounded size, and each block is sorted by `SuffixSorter`.
Three optimizations limit the number and size of blocks:

- A bucket whose anchor occurs once in the corpus has no repeats, so its bytes are never shuffled.
- Duplicate segments are shuffled once and are repeats by definition.
- A bucket that is still oversized, e.g. at the ends of a widely quoted passage, is split
  recursively using longer anchors, and ultimately whole windows.

Word windows use the same algorithm, with each word encoded as its 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from scanledger.llm.arrays import (
    TextBuffer,
    binary_array,
    counts_to_offsets,
    iter_chunk_slices,
    ranges,
)
from scanledger.llm.frames import (
    Materializer,
    columns_except,
    content_hash,
    group_evenly,
    let,
    named,
    materialize,
    settling_briefly,
    with_arrow_columns,
)
from scanledger.llm.suffix_array import SuffixSorter
from scanledger.operators.joins import KeyFilter, lookup_join

SPANS_TYPE = "array<struct<start: int, end: int>>"

_SEGMENTS_SCHEMA = (
    "bucket long, segment binary, key binary, first int, count int, anchors int"
)
_SLICE_WINDOWS = 1 << 16


@dataclass(frozen=True)
class PassageWindow:
    """A window size in UTF-8 bytes, or in words regardless of the whitespace between them.

    The `hashes` unit is for text whose words have already been encoded as hashes.
    """

    length: int
    unit: Literal["bytes", "words", "hashes"] = "bytes"

    @property
    def width(self) -> int:
        return 1 if self.unit == "bytes" else 8

    def spell(self, column: pa.Array) -> TextBuffer:
        """Encode the texts using `width` bytes per unit."""
        if self.unit != "words":
            return TextBuffer.of(column)
        words = TextBuffer.of(column).words()
        return TextBuffer(words.hashes().view(np.uint8), words.bounds * self.width)


# Fifty words of prose are usually under 400 bytes, and text without whitespace has few words, so
# neither rule subsumes the other.
LONG_STRING_WINDOW = PassageWindow(400)
LONG_PASSAGE_WINDOW = PassageWindow(50, "words")


def remove_repeated_passages(
    docs: DataFrame,
    window: PassageWindow = LONG_STRING_WINDOW,
    text: str = "text",
    block_segments: int = 4096,
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` and add the columns of `remove_spans`."""
    return remove_spans(
        docs, find_repeated_spans(docs, window, text, block_segments), text
    )


def find_repeated_spans(
    docs: DataFrame,
    window: PassageWindow,
    text: str = "text",
    block_segments: int = 4096,
) -> DataFrame:
    """Return the `key` and `spans` of each distinct text that contains a repeated window.

    Spans are the maximal runs covered by repeated windows, as half-open (start, end) byte offsets.
    Texts are searched in full and every occurrence counts, including overlapping ones and those
    within the same text. Windows never cross text boundaries.

    Null text is treated as empty, and text shorter than a window has no repeats. Duplicate rows
    count as repeats of each other. Empty input gives empty output, and other columns are ignored.
    `block_segments` bounds the memory used for sorting and does not affect the result. Segmentation
    needs memory of about ten times the size of the longest text.
    """
    length = window.length
    texts = _select_keyed_texts(docs, text)
    anchor_sizes = sorted({length - length // 2, length - length // 16, length})
    covered_span = struct("first", col("first") + col("count") + length - 1)
    with settling_briefly(docs.sparkSession) as materializer:
        runs = _find_repeated_windows(
            texts, window, anchor_sizes, block_segments, materializer
        )
        spans_df = materialize(
            runs.groupBy("key").agg(
                _merge_spans(collect_set(covered_span)).alias("spans")
            )
        )
    if window.unit == "bytes":
        return spans_df
    spans_df = _prefilter_texts(texts, spans_df).join(spans_df, "key")
    input_cols = col("data"), col("spans.start"), col("spans.end")
    return materialize(
        with_arrow_columns(
            spans_df, _to_byte_spans, f"spans {SPANS_TYPE}", *input_cols
        ).drop("data")
    )


def remove_spans(docs: DataFrame, spans_df: DataFrame, text: str = "text") -> DataFrame:
    """Remove from each text all `spans` listed under its `key` in `spans_df`. Adds the columns:

    - `n_bytes`, `n_removed`, and `spans`: the removed ranges as half-open (start, end) offsets.
    - `kept`: the remaining bytes. `kept_text`: the same, with partial UTF-8 characters dropped.

    Null text is treated as empty. Duplicate rows are preserved, and empty input gives empty output.
    Other columns pass through, including nulls, unless an added column has the same name.
    """
    added_cols = ["n_bytes", "n_removed", "spans", "kept", "kept_text"]
    keyed_docs = _select_keyed_texts(
        docs, text, struct(*columns_except(docs, *added_cols)).alias("row")
    )
    spans_by_key = spans_df.groupBy("key").agg(
        _merge_spans(flatten(collect_list("spans"))).alias("spans")
    )
    return (
        lookup_join(keyed_docs, materialize(spans_by_key), ["key"])
        .withColumn("spans", coalesce("spans", array().cast(SPANS_TYPE)))
        .select(
            "row",
            F.length("data").cast("long").alias("n_bytes"),
            total_span_bytes(col("spans")).alias("n_removed"),
            "spans",
            _bytes_outside_spans(col("spans")).cast("binary").alias("kept"),
            let(
                transform("spans", _expand_to_char_boundaries), _bytes_outside_spans
            ).alias("kept_text"),
        )
        .select("row.*", *added_cols)
    )


def get_matched_texts(
    docs: DataFrame, matches: DataFrame, text: str = "text"
) -> DataFrame:
    """Return the `key` and bytes (`data`) of each distinct text whose key is in `matches`."""
    return _prefilter_texts(_select_keyed_texts(docs, text), matches).join(
        matches, "key", "left_semi"
    )


def text_key(text: str = "text") -> Column:
    """Return the content hash that `find_repeated_spans` uses as a text's `key`."""
    return content_hash(_text_as_binary(text)).alias("key")


def total_span_bytes(spans: Column) -> Column:
    total = aggregate(spans, lit(0), lambda acc, span: acc + span.end - span.start)
    return zeroifnull(total).cast("long")


def _text_as_binary(text: str) -> Column:
    return coalesce(named(text), lit("")).cast("binary")


def _select_keyed_texts(docs: DataFrame, text: str, *extra_cols: Column) -> DataFrame:
    return docs.select(*extra_cols, text_key(text), _text_as_binary(text).alias("data"))


def _prefilter_texts(texts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter texts by key before the shuffle, then deduplicate. May include false positives."""
    return KeyFilter(keys_df, ["key"]).sift(texts).dropDuplicates(["key"])


def _to_byte_spans(data: pa.Array, firsts: pa.Array, ends: pa.Array) -> list[pa.Array]:
    """Convert word spans to byte spans, from the start of the first word to the end of the last."""
    texts = TextBuffer.of(data)
    counts = firsts.value_lengths().to_numpy()
    words = texts.words()
    word_offsets, byte_offsets = (
        np.repeat(bounds[:-1], counts) for bounds in (words.bounds, texts.bounds)
    )
    start = words.starts[word_offsets + firsts.flatten().to_numpy()] - byte_offsets
    end = words.ends[word_offsets + ends.flatten().to_numpy() - 1] - byte_offsets
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return [pa.ListArray.from_arrays(counts_to_offsets(counts), spans)]


def _find_repeated_windows(
    texts: DataFrame,
    window: PassageWindow,
    anchor_sizes: Sequence[int],
    block_segments: int,
    materializer: Materializer,
) -> DataFrame:
    """Find runs of `count` repeated windows starting at `first` in each (`key`, `data`) text."""
    anchor_size, *larger_sizes = anchor_sizes
    segments = materializer(
        texts.mapInArrow(
            lambda batches: _split_into_segments(batches, window, anchor_size),
            _SEGMENTS_SCHEMA,
        )
    )
    candidate_buckets = materializer(
        segments.groupBy("bucket").agg(F.sum("anchors").alias("n")).filter("n > 1")
    )
    candidates = materializer(KeyFilter(candidate_buckets, ["bucket"]).sift(segments))
    distinct_segments = materializer(
        candidates.groupBy("bucket", "segment", "count", "anchors").agg(
            count("*").alias("copies"), F.min(struct("key", "first")).alias("home")
        )
    )
    segments_to_sort = materializer(
        _with_segment_bytes(distinct_segments, texts, window, materializer)
    )

    window = replace(window, unit="hashes") if window.unit == "words" else window
    is_oversized = lit(bool(larger_sizes)) & (col("size") > block_segments)
    repeats = _sort_in_blocks(
        segments_to_sort.filter(~is_oversized), window, block_segments
    )
    oversized = segments_to_sort.filter(is_oversized).select("key", "data")
    if not oversized.isEmpty():
        repeats = repeats.unionByName(
            _find_repeated_windows(
                oversized, window, larger_sizes, block_segments, materializer
            )
        )

    duplicates = distinct_segments.filter("copies > 1").select(
        "segment", lit(0).alias("shift"), "count"
    )
    repeats = repeats.toDF("segment", "shift", "count").join(
        duplicates, "segment", "left_anti"
    )
    return lookup_join(
        candidates.drop("count"), repeats.union(duplicates), ["segment"], "inner"
    ).select("key", (col("first") + col("shift")).alias("first"), "count")


def _with_segment_bytes(
    segments: DataFrame,
    texts: DataFrame,
    window: PassageWindow,
    materializer: Materializer,
) -> DataFrame:
    """Return the segments that need sorting as keyed texts, with their `bucket` and its `size`."""
    needs_sorting = (F.sum("anchors") > 1) & (F.min("copies") == 1)
    buckets_to_sort = (
        segments.groupBy("bucket")
        .agg(count("*").alias("size"), needs_sorting.alias("undecided"))
        .filter("undecided")
    )
    segments_by_key = materializer(
        lookup_join(segments, buckets_to_sort, ["bucket"], "inner")
        .groupBy("home.key")
        .agg(collect_list(struct("bucket", "size", "segment", "home.first", "count")))
        .toDF("key", "parts")
    )

    def encode_words(column: pa.Array) -> list[pa.Array]:
        encoded = window.spell(column)
        return [binary_array(encoded.data, encoded.bounds)]

    def extract_segment(segment: Column) -> Column:
        n_units = segment["count"] + window.length - 1
        data = substring(
            "data", segment["first"] * window.width + 1, n_units * window.width
        )
        return struct(segment["bucket"], segment["size"], segment["segment"], data)

    source_texts = _prefilter_texts(texts, segments_by_key).join(segments_by_key, "key")
    if window.unit == "words":
        source_texts = with_arrow_columns(
            source_texts, encode_words, "data binary", col("data")
        )
    return source_texts.select(inline(transform("parts", extract_segment))).toDF(
        "bucket", "size", "key", "data"
    )


def _sort_in_blocks(
    segments: DataFrame, window: PassageWindow, block_segments: int
) -> DataFrame:
    length, width = window.length, window.width

    def sort_block(block):
        texts = TextBuffer.of(block["data"].combine_chunks())
        units = _view_as_units(texts, width)
        starts = width * ranges(units.bounds[:-1], np.diff(units.bounds) - length + 1)
        runs = units.runs(
            SuffixSorter(texts.data).repeated(starts, length * width)[::width]
        )
        row_indices = runs.owners()
        return pa.table(
            {
                "key": block["key"].take(row_indices),
                "first": (runs.starts - units.bounds[row_indices]).astype(np.int32),
                "count": (runs.ends - runs.starts).astype(np.int32),
            }
        )

    blocks = group_evenly(segments.drop("size"), "bucket", block_segments)
    return blocks.applyInArrow(sort_block, "key binary, first int, count int")


def _view_as_units(texts: TextBuffer, width: int) -> TextBuffer:
    return TextBuffer(texts.data.view(f"<u{width}"), texts.bounds // width)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], window: PassageWindow, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    """Split each text into segments of `count` windows that start at `first` and share a `bucket`.

    `segment` is a 128-bit digest of the segment's bytes. `anchors` is the number of anchor
    positions in the segment, which exceeds one only in periodic text.
    """
    length = window.length
    finder = _AnchorFinder(window.length, anchor_size)
    for batch in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["data"])
    ):
        texts = _view_as_units(window.spell(batch["data"]), window.width)
        change_points, buckets = finder.changes(texts.data)
        if not len(change_points):
            continue
        # Exclude windows that extend past the end of their text.
        limits = np.maximum(texts.bounds[1:] - length + 1, texts.bounds[:-1])
        splits = np.union1d(change_points, np.concatenate([texts.bounds, limits]))
        row_indices = np.searchsorted(texts.bounds, splits[:-1], "right") - 1
        is_valid = splits[:-1] < limits[row_indices]
        starts = splits[:-1][is_valid]
        ends = splits[1:][is_valid]
        row_indices = row_indices[is_valid]
        buckets = buckets[np.searchsorted(change_points, starts, "right") - 1]

        # In periodic text the anchor position keeps changing while the bucket stays the same.
        stride_indices = (starts - texts.bounds[row_indices]) // finder.choices
        changed = np.diff(
            [buckets, row_indices, stride_indices], prepend=-1, append=-1
        ).any(axis=0)
        group_bounds = np.flatnonzero(changed)
        group_starts = group_bounds[:-1]
        starts = starts[group_starts]
        ends = ends[group_bounds[1:] - 1]
        row_indices = row_indices[group_starts]
        view = memoryview(texts.data)
        spans = zip(starts.tolist(), (ends + length - 1).tolist())
        digests = [xxhash.xxh3_128_digest(view[start:end]) for start, end in spans]
        yield pa.record_batch(
            {
                "bucket": buckets[group_starts],
                "segment": pa.array(digests, pa.binary()),
                "key": batch["key"].take(row_indices),
                "first": (starts - texts.bounds[row_indices]).astype(np.int32),
                "count": (ends - starts).astype(np.int32),
                "anchors": np.diff(group_bounds).astype(np.int32),
            }
        )


class _AnchorFinder:
    """Finds the leftmost minimum rolling hash of `anchor_size` units in each `length`-unit window."""

    def __init__(self, length: int, anchor_size: int):
        self.length = length
        self.anchor = anchor_size
        self.choices = length - anchor_size + 1
        size = _SLICE_WINDOWS + length
        self.powers = np.cumprod(np.full(size, 0x9E3779B97F4A7C15, np.uint64))
        self.places = np.arange(size, dtype=np.uint64)
        self.place_bits = np.uint64((1 << size.bit_length()) - 1)

    def changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window offsets at which the anchor changes, and each new anchor's hash."""
        chunks = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(data) - self.length + 1, _SLICE_WINDOWS):
            hashes = self._hashes(
                data[start : start + _SLICE_WINDOWS + self.length - 1]
            )
            minima = self._least(hashes)
            change_points = np.flatnonzero(
                np.concatenate([[True], minima[1:] != minima[:-1]])
            )
            positions = (minima[change_points] & self.place_bits).view(np.int64)
            chunks.append(
                np.stack(
                    [
                        start + change_points,
                        start + positions,
                        hashes[positions].view(np.int64),
                    ]
                )
            )
        change_points, positions, hashes = np.concatenate(chunks, axis=1)
        changed = np.diff(positions, prepend=-1) != 0
        return change_points[changed], hashes[changed]

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self.powers[: len(data)], out=prefix_sums[1:])
        hashes = prefix_sums[self.anchor :] - prefix_sums[: -self.anchor]
        # Multiply by descending powers to make each hash independent of its position.
        return hashes * self.powers[::-1][: len(hashes)]

    def _least(self, hashes: np.ndarray) -> np.ndarray:
        """Compute sliding-window hash minima by doubling, with positions packed in the low bits."""
        minima = (hashes & ~self.place_bits) | self.places[: len(hashes)]
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. A gap is where the n-th end precedes the next start."""
    starts, ends = (
        sort_array(spans.cast(SPANS_TYPE)[field]) for field in ("start", "end")
    )

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(get(ends, i - 1) < start, lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    return let(
        starts, lambda starts: let(ends, lambda ends: merge_sorted(starts, ends))
    )


def _expand_to_char_boundaries(span: Column) -> Column:
    """Expand a span of `data` to the enclosing UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        positions = [offset + direction * distance for distance in range(4)]
        continuation_flags = [
            substring("data", pos + 1, 1).between(b"\x80", b"\xbf") for pos in positions
        ]
        return coalesce(
            *(when(~flag, pos) for flag, pos in zip(continuation_flags, positions)),
            offset,
        )

    return struct(
        find_boundary(span.start, -1).alias("start"),
        find_boundary(span.end, 1).alias("end"),
    )


def _bytes_outside_spans(spans: Column) -> Column:
    """Return the bytes of `data` outside `spans`, as a string that may not be valid UTF-8."""
    gaps = zip_with(
        array_prepend(spans.end, 0),
        array_append(spans.start, F.length("data")),
        lambda start, end: substring("data", start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")
