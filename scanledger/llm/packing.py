"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which under a per-document
mask is the sum of the squared lengths. Pieces are placed longest first. Among the sequences that
satisfy every constraint, a piece is assigned to the one that minimizes the weighted norm of the
residual capacities (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    zeroifnull,
)
from tokenizers import Tokenizer

from scanledger.llm.arrays import TextBuffer, binary_array, counts_to_offsets
from scanledger.llm.bpe import ID_TYPE, SPLIT_PATTERN, encode_by_word
from scanledger.llm.frames import (
    BATCH_BYTES,
    columns_except,
    group_evenly,
    named,
    cache_per_worker,
    configure_arrow_batch_size,
    sanitized_text,
    with_arrow_columns,
)
from scanledger.session import checkpoint

# `tiktoken` fails on very long runs of whitespace, so only pass it words up to this many bytes.
_MAX_ORDINARY_WORD_LENGTH = 256


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits and the best-fit weight of each normalized residual capacity.

    By default tokens dominate the score, and documents and attention only break ties.
    """

    tokens: int = 2048
    documents: int = 512
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.attention))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    capacity: SequenceCapacity = SequenceCapacity(),
    eos_token_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize full texts into rows of `doc_id`, `piece`, `start`, `length` and serialized `ids`.

    `tokenizer_path` points to a `tokenizers` JSON file. Special tokens that appear in a text are
    encoded as ordinary text. `eos_token_id` is appended to every document, so a null or empty text
    yields a single one-token piece. A document is split only if it is too long for a sequence; the
    first piece then holds the remainder and the rest are full length. Duplicate rows and null ids
    are processed like any others, empty input returns empty output, and other columns are ignored.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _build_encoder, Path(tokenizer_path).read_text("utf-8")
    )
    encoded = with_arrow_columns(
        docs.select(named(doc_id).alias("doc_id"), sanitized_text(text).alias("text")),
        lambda column: [get_encoder()(column)],
        "body binary",
        col("text"),
        chunk_bytes=BATCH_BYTES,
    )
    max_length = capacity.longest_piece
    bytes_per_id = ID_TYPE.itemsize
    last_piece = floor((col("n") - 1) / max_length)
    remainder = (col("n") - 1) % max_length + 1
    end = remainder + col("piece").cast("long") * max_length
    start = greatest(end - max_length, lit(0))
    return (
        encoded.select(
            "doc_id", concat("body", lit(_serialize_ids([eos_token_id]))).alias("ids")
        )
        .withColumn("n", (length("ids") / bytes_per_id).cast("long"))
        .withColumn("piece", explode(sequence(lit(0), last_piece.cast("int"))))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            substring(
                "ids", bytes_per_id * start + 1, bytes_per_id * (end - start)
            ).alias("ids"),
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_shard: int = 8192,
) -> DataFrame:
    """Pack pieces by `length`, adding `sequence_id` and a contiguous `offset` in that sequence.

    Pieces that fill a whole sequence skip the shuffle. The rest are distributed evenly into shards
    of about `pieces_per_shard`, regardless of id or source, so each shard has the corpus's length
    distribution and wastes about one sequence. Equal-length pieces are placed in input order, and
    ties between sequences go to the oldest. A null length counts as 0, and a piece that fits
    nowhere gets its own sequence. Other columns pass through, but existing `sequence_id` and
    `offset` columns are replaced.
    """
    configure_arrow_batch_size(pieces.sparkSession)
    indexed_pieces = checkpoint(
        pieces.select(
            struct(*columns_except(pieces, "sequence_id", "offset")).alias("piece"),
            zeroifnull("length").cast("long").alias("length"),
            monotonically_increasing_id().alias("number"),
        )
    )
    is_full = col("length") >= capacity.tokens
    full_pieces = indexed_pieces.filter(is_full).select(
        "piece", col("number").alias("sequence_id"), lit(0).cast("long").alias("offset")
    )

    def pack_shard(shard):
        shard = shard.sort_by([("length", "descending"), ("number", "ascending")])
        first_pieces, offsets = pack_best_fit(shard["length"].to_numpy(), capacity)
        sequence_ids = shard["number"].take(first_pieces)
        return pa.table(
            {"piece": shard["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    shards = group_evenly(indexed_pieces.filter(~is_full), "number", pieces_per_shard)
    packed = shards.applyInArrow(pack_shard, full_pieces.schema)
    return packed.unionByName(full_pieces).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return concatenated `ids` and piece `lengths` (for the attention mask) per `sequence_id`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    concatenated_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece, in input order, to the best-fitting sequence.

    For each piece, return the index of the first piece in its sequence and its own token offset.
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    scale = np.array(capacity.weights) / limits**2
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    residual = np.tile(limits[:, None], len(lengths))
    first_pieces, assignments, offsets = [], [], []
    for piece_index, demand in enumerate(demands):
        candidates = np.flatnonzero(residual[0, : len(first_pieces)] >= demand[0])
        remaining = residual.take(candidates, axis=1) - demand[:, None]
        feasible = np.flatnonzero(remaining.min(axis=0) >= 0)
        if len(feasible):
            sequence_index = candidates[
                feasible[(scale @ remaining**2)[feasible].argmin()]
            ]
        else:
            sequence_index = len(first_pieces)
            first_pieces.append(piece_index)
        assignments.append(sequence_index)
        offsets.append(capacity.tokens - residual[0, sequence_index])
        residual[:, sequence_index] -= demand
    return np.array(first_pieces, np.int64)[assignments], np.array(offsets, np.int64)


def _build_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes texts as serialized token ids, given a tokenizer's JSON."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_individually(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [_serialize_ids(encoding.ids) for encoding in encodings], pa.large_binary()
        )

    ranks = _to_tiktoken_ranks(json.loads(definition))
    if ranks is None:
        return encode_individually
    fast_encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_lengths = np.array([len(token) for token in sorted(ranks, key=ranks.get)])

    def encode_words(words: pa.Array) -> pa.Array:
        # Ordinary words start a new pre-token in any context, so they can be encoded in one call.
        is_ordinary = np.asarray(pc.match_substring_regex(words, r"^ [^\pZ\pC]"))
        is_ordinary = is_ordinary & (
            np.diff(TextBuffer.of(words).bounds) <= _MAX_ORDINARY_WORD_LENGTH
        )
        texts = TextBuffer.of(words.filter(is_ordinary))
        ids = fast_encoder.encode_to_numpy(
            texts.data.tobytes().decode(), disallowed_special=()
        )
        batch_encoded = binary_array(
            ids, np.searchsorted(counts_to_offsets(token_lengths[ids]), texts.bounds)
        )
        encoded = pa.concat_arrays(
            [batch_encoded, encode_individually(words.filter(~is_ordinary))]
        )
        positions = np.where(
            is_ordinary,
            np.cumsum(is_ordinary),
            len(batch_encoded) + np.cumsum(~is_ordinary),
        )
        return encoded.take(positions - 1)

    return lambda texts: encode_by_word(texts, encode_words)


def _to_tiktoken_ranks(config: dict) -> dict[bytes, int] | None:
    """Convert a plain byte-level BPE tokenizer with ids in merge order to `tiktoken` ranks.

    Return None for any other tokenizer. With these ranks, `tiktoken` produces the same ids in a
    tenth of the time.
    """
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or not all(token["special"] for token in config.get("added_tokens", []))
        or not model.get("merges")
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = sorted(model["vocab"], key=model["vocab"].get)[: 256 + len(merged_tokens)]
    if tokens[256:] != merged_tokens:
        return None
    # The tokenizer file stores printable bytes as is and maps the rest to code points from U+0100.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate(sorted(set(range(0x100)) - set(printable_bytes)), 0x100)
    )
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def _serialize_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()
