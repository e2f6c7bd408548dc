import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from scanledger.llm.bpe import (
    SPLIT_PATTERN,
    BpeEncoder,
    decode_ids,
    encode_texts,
    read_ranks,
    split_texts,
)
from scanledger.llm.frames import resolve_tokenizer_path
from scanledger.llm.queries import MULTILINGUAL_RANKS, token_round_trip
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, prose
from tests.support.tables import make_df


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(MULTILINGUAL_RANKS))


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\S+\s*|\s+"])
def test_edge_case_long_and_duplicate_texts_match_tiktoken_and_round_trip(
    spark, ranks, pattern
):
    rng = random.Random(0)
    noise = [
        "".join(rng.choices(" \n\t's1é😀.\u00a0\u2003—", k=40)) for _ in range(200)
    ]
    long_word = prose(0, 20_000).replace(" ", "")
    recent_unicode = "\ua7ce's \U000323b0're 1\U00011de0'll"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *noise,
        "a" * 100_001,
        " " * 5_000 + "x",
        long_word,
        recent_unicode,
    ]
    docs = documents(spark, texts, clashing=["ids", "N_TOKENS", "decoded"])
    rows = collect_sorted(decode_ids(encode_texts(docs, ranks, pattern), ranks))
    assert [row.ids for row in rows] == list(
        map(make_reference_encoder(ranks, pattern), texts)
    )
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert all(4 * row.n_tokens == len(row.ids) for row in rows)


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_every_code_point(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ids = make_reference_encoder({bytes([byte]): byte for byte in range(256)}, kind)(
        all_chars
    )
    expected = np.frombuffer(ids, "<u4").astype(np.uint8).tobytes().decode()
    actual = split_texts(pa.array([all_chars]), regex.compile(kind)).values.to_pylist()
    assert not set(actual) ^ set(expected)


@pytest.mark.parametrize("seed", range(10))
def test_merges_in_rank_order_even_if_tokens_rank_before_their_parts(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token)
        for n in range(2, 6)
        for token in itertools.product(b"ab", repeat=n)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    ranks = dict(zip(tokens, rng.sample(range(300_000), len(tokens))))
    pieces = ["".join(rng.choices("aab", k=rng.randrange(1, 30))) for _ in range(60)]
    actual = BpeEncoder(ranks).encode(pa.array(pieces)).to_pylist()
    assert actual == list(map(make_reference_encoder(ranks), pieces))


def test_decodes_null_and_unknown_ids(spark, ranks):
    df = make_df(spark, "place int, ids binary", [(0, None), (1, b"\xff\xff\xff\xff")])
    assert [row.decoded for row in collect_sorted(decode_ids(df, ranks))] == [
        b"",
        b"\xef\xbf\xbd",
    ]


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        encode_texts(documents(spark, ["a"]), {b"a": 0})


def test_round_trip_report_matches_tiktoken_on_sample(
    spark, ranks, corpus, corpus_texts
):
    encoded_texts = list(map(make_reference_encoder(ranks), corpus_texts))
    assert [row[1:] for row in collect_sorted(token_round_trip(spark, corpus))] == [
        (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for ids, text in zip(encoded_texts, corpus_texts)
    ]
