import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from scanledger.llm.frames import resolve_tokenizer_path
from scanledger.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from scanledger.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support.tables import make_df


def expected_pieces(texts, max_length, tokenizer_name=PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(token_ids), 0, -max_length)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def validate_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        assert sum(piece.length for piece in pieces) <= capacity.tokens
        assert len(pieces) <= capacity.documents
        assert sum(piece.length**2 for piece in pieces) <= capacity.attention
    return sequences


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_texts_are_split_packed_and_assembled_within_capacity(spark, name):
    texts = [
        *EDGE_CASE_TEXTS * 5,
        "a " * 48,
        " " * 2_000,
        *(prose(n, n) for n in range(60)),
    ]
    capacity = SequenceCapacity(tokens=64, documents=4, attention=48**2)
    docs = documents(spark, texts, clashing=["ids", "piece", "n", "body", "length"])
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(name), capacity), capacity, 50
    )
    rows = packed_df.collect()
    assert sorted(row[:5] for row in rows) == list(expected_pieces(texts, 48, name))
    assert {row[0]: row[1:] for row in assemble_sequences(packed_df).collect()} == {
        sequence_id: (
            b"".join(piece.ids for piece in pieces),
            [piece.length for piece in pieces],
        )
        for sequence_id, pieces in validate_sequences(rows, capacity).items()
    }


def test_tokenizes_megabyte_of_whitespace(spark):
    texts = ["\n" * 1_200_000 + " end"]
    pieces_df = tokenize_into_pieces(
        documents(spark, texts), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    assert sorted(map(tuple, pieces_df.collect())) == list(expected_pieces(texts, 2048))


def test_weights_determine_best_fit_sequence():
    lengths = np.array([7, 4, 4, 1])
    default_packing = pack_best_fit(lengths, SequenceCapacity(10, 9, 100))
    attention_packing = pack_best_fit(
        lengths, SequenceCapacity(10, 9, 100, weights=(0, 0, 1))
    )
    assert [part.tolist() for part in default_packing] == [[0, 1, 1, 1], [0, 0, 4, 8]]
    assert [part.tolist() for part in attention_packing] == [[0, 1, 1, 0], [0, 0, 4, 7]]
    assert pack_best_fit(np.array([6, 6, 4]), SequenceCapacity(10))[0].tolist() == [
        0,
        1,
        0,
    ]


def test_packs_duplicate_null_and_oversized_pieces(spark):
    rows = [(None, 5, "old", "kept")] * 40 + [
        (1, None, None, None),
        (2, 99, None, None),
    ]
    pieces_df = make_df(
        spark, "doc_id long, length long, offset string, number string", rows
    )
    packed_df = pack_pieces(pieces_df, SequenceCapacity(10))
    assert packed_df.columns == ["doc_id", "length", "number", "sequence_id", "offset"]
    assert (packed_df.count(), packed_df.select("sequence_id").distinct().count()) == (
        42,
        21,
    )


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(
    spark, corpus, corpus_texts
):
    rows = packed_pieces(spark, corpus).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(corpus_texts, 2048)
    ]
    assert sorted(row[:5] for row in rows) == expected
    min_sequences = math.ceil(sum(row.length for row in rows) / 2048)
    assert len(validate_sequences(rows, SequenceCapacity())) <= min_sequences + 1


def test_packing_matches_reference_best_fit_decreasing(spark):
    capacity = SequenceCapacity(
        tokens=64, documents=4, attention=2048, weights=(1.0, 0.5, 0.25)
    )
    limits = capacity.tokens, capacity.documents, capacity.attention
    lengths = np.random.default_rng(0).integers(1, 45, 300).tolist()

    def compute_residuals(pieces):
        used = (sum(lengths[piece] ** power for piece in pieces) for power in (1, 0, 2))
        return [1 - amount / limit for amount, limit in zip(used, limits)]

    def compute_norm(pieces):
        return sum(
            weight * residual**2
            for weight, residual in zip(capacity.weights, compute_residuals(pieces))
        )

    sequences = []
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        if candidates := [
            sequence
            for sequence in sequences
            if min(compute_residuals([*sequence, piece])) >= 0
        ]:
            min(
                candidates, key=lambda sequence: compute_norm([*sequence, piece])
            ).append(piece)
        else:
            sequences.append([piece])

    pieces_df = make_df(spark, "id long, length long", enumerate(lengths))
    actual = defaultdict(list)
    for row in pack_pieces(pieces_df, capacity).orderBy("offset").collect():
        actual[row.sequence_id].append(row.id)
    assert sorted(actual.values()) == sorted(sequences)
