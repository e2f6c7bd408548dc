"""NumPy views over text batches for vectorised tokenization and hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

# Character classes. BLANK covers only the space character and U+0009 to U+000D.
BLANK, OTHER, DIGIT, MARK, LETTER = range(5)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO_64
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine each sliding window of `ngram_size` hashes into one n-gram hash."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        combined *= _GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_ngrams]
    return mix64(combined)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(starts[i], starts[i] + counts[i])` for every i."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` delimited by `offsets`. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def sliding_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view with one `dtype` value per byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, in 8-byte blocks."""
    blocks = sliding_view(data, "<u8")
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    block_offsets = 8 * ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_indices] + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - block_offsets, 8)]
    )
    hashes[long_spans] += segment_sum(
        mix64(tail_blocks ^ mix64(block_offsets)), counts_to_offsets(tail_counts)
    )
    return mix64(hashes + lengths.astype(np.uint64))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap `data` as a zero-copy Arrow binary array with values delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _classify_char(char: str) -> int:
    if char in " \t\n\v\f\r":
        return BLANK
    return {"L": LETTER, "M": MARK, "N": DIGIT}.get(
        unicodedata.category(char)[0], OTHER
    )


_ASCII_CLASSES = bytes(_classify_char(chr(code)) for code in range(128)).ljust(
    256, b"\0"
)


@dataclass(frozen=True)
class TextBuffer:
    """Texts stored in a contiguous byte buffer. Text i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def char_starts(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 code point."""
        return self.data & 0xC0 != 0x80

    def non_blank(self) -> np.ndarray:
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def classes(self) -> np.ndarray:
        """Label each byte with the class of its character. Requires valid UTF-8."""
        classes = np.frombuffer(
            bytearray(self.data).translate(_ASCII_CLASSES), np.uint8
        )
        non_ascii = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        encoded = pa.array(code_points).dictionary_encode()
        class_lookup = np.array(
            [_classify_char(chr(code)) for code in encoded.dictionary.to_numpy()],
            np.uint8,
        )
        byte_widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        classes[non_ascii] = np.repeat(
            class_lookup[encoded.indices.to_numpy()], byte_widths
        )
        return classes

    def runs(self, labels: np.ndarray) -> TokenSpans:
        """Find maximal runs of bytes with the same non-zero label within each text."""
        is_boundary = np.ones(len(labels) + 1, bool)
        is_boundary[1:-1] = labels[1:] != labels[:-1]
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(labels[boundaries[:-1]] != 0)
        starts = boundaries[nonzero_runs]
        return TokenSpans(
            self.data,
            starts,
            boundaries[nonzero_runs + 1],
            np.searchsorted(starts, self.bounds),
        )

    def words(self) -> TokenSpans:
        """Split each text on ASCII whitespace."""
        return self.runs(self.non_blank())


@dataclass(frozen=True)
class TokenSpans:
    """Ordered byte spans of tokens. Text i has span indices `bounds[i]` to `bounds[i + 1] - 1`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the tokens, returning the distinct strings and each token's index."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        tokens = binary_array(self.data, offsets).take(2 * np.arange(len(self.starts)))
        encoded = tokens.dictionary_encode()
        return encoded.dictionary.view(pa.large_string()), encoded.indices.to_numpy()


def iter_chunk_slices(
    column: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `chunk_bytes` to limit scratch memory. Texts are never split."""
    boundaries = (
        np.flatnonzero(np.diff(TextBuffer.of(column).bounds[:-1] // chunk_bytes)) + 1
    )
    return map(slice, [0, *boundaries], [*boundaries, len(column)])
