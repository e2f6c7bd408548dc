import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scanledger.llm.passages import PassageWindow, remove_repeated_passages
from scanledger.llm.queries import repeated_passages
from scanledger.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    collect_sorted,
    make_near_duplicates,
    prose,
)


def brute_force_span_removal(texts, length):
    """Yield the byte length, removed spans and retained segments of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[i : i + length])
        for text in texts
        for i in range(len(text) - length + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[hash(text[i : i + length])] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        yield len(text), spans, [
            text[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        ]


def check(spark, texts, length, **options):
    docs = documents(spark, texts, clashing=["key", "data", "row", "spans", "kept"])
    rows = collect_sorted(
        remove_repeated_passages(docs, PassageWindow(length), **options)
    )
    for row, (size, spans, retained) in zip(
        rows, brute_force_span_removal(texts, length), strict=True
    ):
        assert (row.n_bytes, list(map(tuple, row.spans)), row.kept) == (
            size,
            spans,
            b"".join(retained),
        )
        assert row.n_removed == size - len(row.kept)
        assert row.kept_text == "".join(
            segment.decode(errors="ignore") for segment in retained
        )
        assert (row.key, row.data, row.row) == (None, None, None)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(
        st.tuples(st.binary(max_size=70) | st.just(b"\0"), st.integers(1, 90)),
        max_size=3,
    )
)
def test_concatenated_buckets_form_suffix_array(patterns):
    text = b"".join(pattern * repeats for pattern, repeats in patterns)[:1500] * 2
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), bucket_size=200)
    buckets = list(sorter.buckets(np.arange(len(text))))
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    assert max(map(len, buckets)) < 700


def test_span_removal_handles_boundary_lengths_edge_cases_and_duplicates(spark):
    long_text = prose(7, 30_000)
    passage = prose(8, 100)
    digits = "".join(random.Random(0).choices("0123456789", k=1300))
    at_threshold = digits[:400]
    below_threshold = digits[400:799]
    split_text = digits[800:]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"a{at_threshold}b",
            f"c{at_threshold}d",
            f"e{below_threshold}f",
            f"g{below_threshold}h",
        ),
        *(split_text, split_text[:250], split_text[250:]),
        *(f"é{passage}é", f"ĩ{passage}è and again {passage}"),
        *("z" * 400, "y" * 401, "ab" * 3_000, "\0" * 500),
        *(long_text, edited(long_text, 0, 200)),
        *make_near_duplicates(),
    ]
    check(spark, texts, 400)


@pytest.mark.parametrize("length", [5, 32])
def test_splits_skewed_buckets_without_missing_duplicates(spark, length):
    rng = random.Random(length)
    alphabet = "abcdeéè" if length == 5 else "ab"
    shared_text = prose(0, 9)[: length - 2]
    affixes = ["".join(rng.choices(alphabet, k=12)) for _ in range(300)]
    texts = [
        prefix + shared_text + suffix
        for prefix, suffix in zip(affixes[::2], affixes[1::2])
    ]
    check(spark, texts, length, block_segments=8)


def brute_force_passages(texts, length):
    """Yield the byte spans covered by repeated word windows in each text."""
    word_matches = [list(re.finditer(rb"\S+", (text or "").encode())) for text in texts]
    token_lists = [[word[0] for word in words] for words in word_matches]
    window_hashes = [
        list(map(hash, zip(*(tokens[i:] for i in range(length)))))
        for tokens in token_lists
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    for words, hashes in zip(word_matches, window_hashes):
        removal_mask = bytearray(len(words))
        for i, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                removal_mask[i : i + length] = b"\1" * length
        runs = re.finditer(b"\1+", removal_mask)
        yield [(words[run.start()].start(), words[run.end() - 1].end()) for run in runs]


def check_word_spans(spark, texts, length, **options):
    result_df = remove_repeated_passages(
        documents(spark, texts), PassageWindow(length, "words"), **options
    )
    spans = [list(map(tuple, row.spans)) for row in collect_sorted(result_df)]
    assert spans == list(brute_force_passages(texts, length))
    return spans


def test_word_windows_match_short_words_regardless_of_whitespace(spark):
    at_threshold = " ".join(f"é{n}" for n in range(50))
    below_threshold = " ".join(map(str, range(49)))
    long_text = prose(7, 30_000)
    texts = [
        *(
            f"one {at_threshold} two",
            at_threshold.replace(" ", "\n\t"),
            f"{below_threshold} x",
            f"{below_threshold} y",
        ),
        *(
            *EDGE_CASE_TEXTS * 2,
            "z " * 50,
            "y " * 51,
            "a b " * 3_000,
            long_text,
            edited(long_text, 0, 400),
        ),
        *make_near_duplicates(),
    ]
    assert len(at_threshold.encode()) < 400
    assert list(map(len, check_word_spans(spark, texts, 50)[:4])) == [1, 1, 0, 0]


def test_splits_skewed_word_buckets_without_missing_duplicates(spark):
    rng, shared_text = random.Random(0), prose(0, 30)
    affixes = [" ".join(rng.choices("ab", k=12)) for _ in range(300)]
    texts = [
        f"{prefix} {shared_text} {suffix}"
        for prefix, suffix in zip(affixes[::2], affixes[1::2])
    ]
    check_word_spans(spark, texts, 32, block_segments=8)


def test_report_matches_brute_force_on_sample_corpus(spark, corpus, corpus_texts):
    rows = collect_sorted(repeated_passages(spark, corpus))
    assert [row[1:5] for row in rows] == [
        (
            size,
            size - sum(map(len, retained)),
            len(spans),
            hashlib.sha256(b"".join(retained)).hexdigest(),
        )
        for size, spans, retained in brute_force_span_removal(corpus_texts, 400)
    ]
    assert [row[5:] for row in rows] == [
        (bool(spans), sum(end - start for start, end in spans))
        for spans in brute_force_passages(corpus_texts, 50)
    ]
