import string

import pytest

from scanledger.llm import minhash
from scanledger.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from scanledger.llm.queries import near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    collect_sorted,
    brute_force_jaccard_components,
    make_near_duplicates,
    prose,
    words,
)
from tests.support.tables import to_multiset, make_df

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(texts):
    shingle_sets = []
    for text in texts:
        tokens = tuple(word.translate(ASCII_LOWERCASE_MAP) for word in words(text))
        shingle_sets.append(
            {tokens[i : i + 5] for i in range(max(len(tokens) - 4, 1))} - {()}
        )
    cluster_ids = brute_force_jaccard_components(shingle_sets)
    return [
        (n, len(shingle_sets[n]), cluster_ids[n], cluster_ids[n] == n)
        for n in range(len(texts))
    ]


@pytest.mark.parametrize(
    "method", [MinHashConfig(), MinHashConfig(block_texts=8)], ids=["whole", "tiled"]
)
def test_clusters_match_brute_force(spark, method):
    tokens = [f"w{n}" for n in range(44)]
    long_text = prose(9, 100_000)
    threshold_texts = [" ".join(tokens[:34]), " ".join(tokens), " ".join(tokens[11:])]
    short_texts = ["One two", "one\tTWO ", "one two three", "É", "é"]
    texts = [
        *make_near_duplicates(),
        *threshold_texts,
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        edited(long_text, 0, 100),
    ]
    docs = documents(spark, texts, clashing=["key", "node", "signature", "kept"])
    assert list(
        map(tuple, collect_sorted(find_near_duplicate_groups(docs, method)))
    ) == brute_force_clusters(texts)


def test_report_matches_brute_force_on_sample_corpus(spark, corpus, corpus_texts):
    assert list(
        map(tuple, collect_sorted(near_duplicates(spark, corpus)))
    ) == brute_force_clusters(corpus_texts)


def test_templated_texts_scale_linearly_without_missing_matches(spark, monkeypatch):
    template = prose(0, 160)
    make_tiles = minhash._tiles_by_prefix
    row_counts = []

    def spy_on_tiles(*args):
        tiles_df = make_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(minhash, "_tiles_by_prefix", spy_on_tiles)
    for n_texts in (200, 400):
        texts = [f"{template} {prose(seed, 45)}" for seed in range(1, n_texts)]
        texts += [
            edited(texts[0], 0, 1),
            *(f"{template} {prose(999 + n, n)}" for n in (20, 30)),
        ]
        clusters_df = find_near_duplicate_groups(
            documents(spark, texts), MinHashConfig(block_texts=16)
        )
        assert list(map(tuple, collect_sorted(clusters_df))) == brute_force_clusters(
            texts
        )
    assert 0 < row_counts[1] < 2.2 * row_counts[0]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a = prose(1, 200)
    text_b = prose(2, 200)
    text_c = prose(3, 200)
    expected_rows = [
        (3, text_a, "a"),
        (3, text_b, None),
        (None, text_c, "b"),
        (7, None, "c"),
        (8, "", "d"),
    ]
    duplicate_rows = [
        (3, text_a, "a"),
        (None, text_a, "e"),
        (5, edited(text_a, 0, 1), "f"),
        (None, text_c, "b"),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, identity string",
        duplicate_rows + expected_rows,
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(expected_rows)


def test_collision_threshold_is_derived_from_false_negative_rate():
    assert (
        MinHashConfig(coordinates=4, percent=50, miss_chance=5 / 16).min_collisions == 2
    )
    assert MinHashConfig().min_collisions == 30
