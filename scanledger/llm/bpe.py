"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap rank queue.

Rescanning for the best pair after every merge is quadratic in pre-token length, and pre-tokens can
be megabytes long (base64, separator lines, scripts without spaces). Instead, the parts of all
pre-tokens in a batch are stored as linked lists in shared arrays. Mergeable pairs are bucketed by
rank, a bitmap locates the lowest non-empty bucket, and that bucket's pairs are merged in one step.

Token ids are packed into one binary value as little-endian uint32, the format trainers read.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from scanledger.llm.arrays import TextBuffer, TokenSpans, binary_array, ranges
from scanledger.llm.frames import (
    named,
    cache_per_worker,
    sanitized_text,
    with_arrow_columns,
)

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")

_NONE = -1

# Code points of letters and digits added after Unicode 16.0. The tokenizers used to train models
# treat them as unassigned, so newer Unicode tables must not change pre-token boundaries.
_POST_UNICODE_16_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3
    187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_DIGITS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"
_POST_UNICODE_16_PATTERN = regex.sub(
    r"\s*(\w+)",
    lambda match: chr(int(match[1], 16)),
    f"[{_POST_UNICODE_16_LETTERS}{_POST_UNICODE_16_DIGITS}]",
)
_NONCHARACTER = "\uffff"

# Larger chunks deduplicate more words and amortise queue steps, but use ~40x their size in memory.
_CHUNK_BYTES = 3 << 20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64 token and its rank per line. The rank is the token id."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Add `ids` and `n_tokens` by encoding each match of `pattern` in the full text independently.

    No special tokens are used, and null or empty texts produce no ids. Pairs of equal rank merge
    left to right. Letter and digit classes follow Unicode 16.0. Each row is encoded independently,
    including duplicates, and empty input produces empty output. Other columns pass through,
    including nulls, unless their names collide with an output column. Task memory is about 35
    times the byte length of the longest match.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("the split pattern must not have capturing groups")
    get_encoder = cache_per_worker(docs.sparkSession, BpeEncoder, dict(ranks))

    def split_and_merge(texts: pa.Array) -> pa.Array:
        matches = split_texts(texts, splitter)
        pre_tokens = matches.values.dictionary_encode()
        return _gather_and_concat(
            get_encoder().encode(pre_tokens.dictionary),
            pre_tokens.indices,
            matches.offsets,
        )

    def encode(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        by_word = pattern == SPLIT_PATTERN
        ids = (
            encode_by_word(texts, split_and_merge)
            if by_word
            else split_and_merge(texts)
        )
        return ids, np.diff(TextBuffer.of(ids).bounds) // ID_TYPE.itemsize

    schema = "ids binary, n_tokens long"
    return with_arrow_columns(
        docs, encode, schema, sanitized_text(text_col), chunk_bytes=_CHUNK_BYTES
    )


def decode_ids(
    df: DataFrame, ranks: Mapping[bytes, int], ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column, which may end mid-character.

    Null ids decode to empty bytes, and out-of-vocabulary ids decode to U+FFFD. Other columns and
    duplicate rows are handled as in `encode_texts`.
    """
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    unknown_id = max(tokens_by_id) + 1
    replacement = "\N{REPLACEMENT CHARACTER}".encode()
    tokens = pa.array(
        [tokens_by_id.get(rank, replacement) for rank in range(unknown_id + 1)]
    )

    def decode(column: pa.Array) -> list[pa.Array]:
        packed = TextBuffer.of(column)
        offsets, remainders = np.divmod(packed.bounds, ID_TYPE.itemsize)
        if remainders.any():
            raise ValueError(f"{ids_col} must hold whole 32-bit integers")
        return [
            _gather_and_concat(
                tokens, np.minimum(packed.data.view(ID_TYPE), unknown_id), offsets
            )
        ]

    return with_arrow_columns(df, decode, "decoded binary", named(ids_col))


def split_texts(texts: pa.Array, splitter: regex.Pattern) -> pa.ListArray:
    """Find all matches of `splitter` in each text, using Unicode 16.0 letter and digit classes."""

    def split_masked(text: str) -> list[str]:
        masked = regex.sub(_POST_UNICODE_16_PATTERN, _NONCHARACTER, text)
        return [
            text[match.start() : match.end()] for match in splitter.finditer(masked)
        ]

    needs_masking = pc.any(
        pc.match_substring_regex(texts, _POST_UNICODE_16_PATTERN)
    ).as_py()
    split = split_masked if needs_masking else splitter.findall
    return pa.array(map(split, texts.to_numpy(False)), pa.list_(pa.string()))


def encode_by_word(
    column: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return the packed ids of each text, calling `encode` only on distinct words.

    A word starts at a space that is not followed by whitespace. `SPLIT_PATTERN` always starts a
    match there, so concatenating the words' ids is equivalent to encoding the full text.
    """
    texts = TextBuffer.of(column)
    spaces = np.flatnonzero(texts.data[:-1] == ord(" "))
    next_bytes = texts.data[spaces + 1]
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    may_be_whitespace = (next_bytes <= ord(" ")) | np.isin(
        next_bytes, [0xC2, 0xE1, 0xE2, 0xE3]
    )
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[spaces[~may_be_whitespace]] = is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    words = TokenSpans(
        texts.data,
        boundaries[:-1],
        boundaries[1:],
        np.searchsorted(boundaries, texts.bounds),
    )
    vocabulary, indices = words.vocabulary()
    return _gather_and_concat(encode(vocabulary), indices, words.bounds)


def _gather_and_concat(
    values: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather binary `values` at `indices` and concatenate each segment delimited by `offsets`."""
    gathered = TextBuffer.of(values.take(indices))
    return binary_array(gathered.data, gathered.bounds[np.asarray(offsets)])


class RankQueue:
    """Bucket priority queue of positions keyed by merge rank. `pop` removes the lowest bucket.

    Each set bit marks a non-empty bucket in `low`, a non-zero 64-bit `low` word in `middle`, and a
    non-zero `middle` word in `top`. Finding the next rank takes three find-first-set operations.
    """

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.low = [0] * ((n_ranks >> 6) + 1)
        self.middle = [0] * ((n_ranks >> 12) + 1)
        self.top = 0

    def __bool__(self) -> bool:
        return self.top != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position under its rank, skipping those whose rank is `_NONE`."""
        entries = np.sort(ranks.astype(np.int64) << 32 | positions)
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()][
            : len(ranks)
        ]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:end])
            elif rank != _NONE:
                self.buckets[rank] = [positions[start:end]]
                self.low[rank >> 6] |= 1 << (rank & 63)
                self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
                self.top |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, np.ndarray]:
        middle_index = _lowest_set_bit(self.top)
        low_index = middle_index << 6 | _lowest_set_bit(self.middle[middle_index])
        rank = low_index << 6 | _lowest_set_bit(self.low[low_index])
        self.low[low_index] &= self.low[low_index] - 1
        if not self.low[low_index]:
            self.middle[middle_index] &= self.middle[middle_index] - 1
            if not self.middle[middle_index]:
                self.top &= self.top - 1
        return rank, np.concatenate(self.buckets.pop(rank), dtype=np.int64)


def _lowest_set_bit(word: int) -> int:
    return (word & -word).bit_length() - 1


class BpeEncoder:
    """Encodes pre-tokens by repeatedly merging the adjacent pair with the lowest rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.n_ranks = max(ranks.values()) + 1
        self.tokens = pa.array(list(ranks), pa.large_binary())
        self.token_ranks = np.array([*ranks.values(), _NONE], np.int32)
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self.pairs, self.pair_ranks = np.array(
            [*pairs, (np.iinfo(np.int64).max, _NONE)]
        ).T.copy()
        byte_pairs = np.meshgrid(self.byte_ranks, self.byte_ranks, indexing="ij")
        self.byte_pair_ranks = self._rank(*byte_pairs).astype(np.int32)

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the packed ids of each pre-token. Exact vocabulary matches map to a single id."""
        pre_tokens = pre_tokens.cast(pa.large_binary())
        exact_match_ids = self.token_ranks[
            pc.index_in(pre_tokens, self.tokens).fill_null(_NONE).to_numpy()
        ]
        texts = TextBuffer.of(pre_tokens)
        # Sentinel slots before and after each pre-token prevent merges across boundaries.
        data = np.insert(texts.data, texts.bounds, 0)
        sentinels = texts.bounds + np.arange(len(texts.bounds))
        parts = self.byte_ranks[data]
        is_token = exact_match_ids != _NONE
        parts[sentinels] = parts[
            ranges(sentinels[:-1][is_token], np.diff(sentinels)[is_token])
        ] = _NONE
        parts[sentinels[:-1][is_token] + 1] = exact_match_ids[is_token]
        pending_ranks = self.byte_pair_ranks[data[:-1], data[1:]]
        pending_ranks[(parts[:-1] == _NONE) | (parts[1:] == _NONE)] = _NONE
        self._merge(parts, pending_ranks)
        occupied_slots = np.flatnonzero(parts != _NONE)
        return binary_array(
            parts[occupied_slots].astype(ID_TYPE),
            np.searchsorted(occupied_slots, sentinels),
        )

    def _merge(self, parts: np.ndarray, pending_ranks: np.ndarray) -> None:
        """Apply BPE merges in place.

        Each part is stored in its leftmost slot. The same slot in `pending_ranks` holds the rank
        for merging that part with the next one.
        """
        slots = np.arange(len(parts), dtype=np.int32)
        next_links, prev_links = slots + 1, slots - 1
        queue = RankQueue(self.n_ranks)
        queue.push(pending_ranks, slots[:-1])
        while queue:
            rank, candidates = queue.pop()
            # An entry is stale if either of its parts has been merged since it was queued.
            candidates = np.sort(candidates[pending_ranks[candidates] == rank])
            if not len(candidates):
                continue
            left_slots = _select_non_overlapping_pairs(candidates, next_links)
            right_slots = next_links[left_slots]
            prev_slots = prev_links[left_slots]
            next_slots = next_links[right_slots]
            prev_parts = parts[prev_slots]
            merged = np.full(len(left_slots), rank)
            if len(adjacent := (next_slots[:-1] == left_slots[1:]).nonzero()[0]):
                prev_slots[adjacent + 1], prev_parts[adjacent + 1] = (
                    left_slots[adjacent],
                    rank,
                )
            new_ranks = self._rank(
                np.array([merged, prev_parts]), np.array([parts[next_slots], merged])
            )

            # A token can have a lower rank than one of its parts, so that pair must merge next.
            if (has_lower_rank := (new_ranks != _NONE) & (new_ranks < rank)).any():
                prefix = slice(has_lower_rank.any(axis=0).argmax() + 1)
                left_slots = left_slots[prefix]
                right_slots = right_slots[prefix]
                prev_slots = prev_slots[prefix]
                next_slots = next_slots[prefix]
                new_ranks = new_ranks[:, prefix]
                queue.push(np.full(len(candidates), rank), candidates)

            parts[left_slots], parts[right_slots], pending_ranks[right_slots] = (
                rank,
                _NONE,
                _NONE,
            )
            next_links[left_slots], prev_links[next_slots] = next_slots, left_slots
            pending_ranks[left_slots], pending_ranks[prev_slots] = new_ranks
            queue.push(new_ranks.ravel(), np.concatenate([left_slots, prev_slots]))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.pair_ranks[indices], _NONE)


def _select_non_overlapping_pairs(
    left_slots: np.ndarray, next_links: np.ndarray
) -> np.ndarray:
    """Select every other pair in each run of identical parts, starting from the left."""
    overlaps = next_links[left_slots[:-1]] == left_slots[1:]
    if not overlaps.any():
        return left_slots
    indices = np.arange(len(left_slots))
    run_starts = np.maximum.accumulate(indices * np.concatenate([[True], ~overlaps]))
    return left_slots[(indices - run_starts) % 2 == 0]
