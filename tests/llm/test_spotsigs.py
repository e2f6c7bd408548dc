import hashlib
import random
import zlib

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring

from scanledger.llm import spotsigs
from scanledger.llm.spotsigs import (
    COMMON_WORDS,
    SpotSigsConfig,
    compare_revisions,
    fingerprint,
    is_match,
    jaccard_similarity,
    match_documents,
    with_signatures,
)
from scanledger.llm.successors import with_successor
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    brute_force_jaccard_components,
    make_near_duplicates,
    prose,
)
from tests.support.tables import to_multiset, make_df


def chains(text, distance=1):
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    signatures, lookahead = set(), []
    start_anchor = [(-1, "^")] if tokens and tokens[0] not in COMMON_WORDS else []
    for i, word in reversed([*start_anchor, *enumerate(tokens)]):
        no_recent_stopword = i >= 4 and set(tokens[i - 4 : i]).isdisjoint(COMMON_WORDS)
        if (
            i < 0
            or word in COMMON_WORDS
            or (no_recent_stopword and zlib.crc32(word.encode()) % 3 == 0)
        ):
            signatures.add((word, *lookahead[distance - 1 :: distance]))
        if word not in COMMON_WORDS:
            lookahead = [word, *lookahead][: 3 * distance]
    return signatures or {text or ""}


def test_chains_skip_stopwords():
    assert chains("At the rally, to kick off a weeklong campaign") == {
        ("^", "at", "rally", "kick"),
        ("the", "rally", "kick", "off"),
        ("to", "kick", "off", "weeklong"),
        ("a", "weeklong", "campaign"),
    }


@pytest.mark.parametrize("distance", [1, 2])
def test_similarity_matches_jaccard_index_of_chains(spark, distance):
    texts = [
        *EDGE_CASE_TEXTS,
        "!",
        "?",
        "no anchors here",
        "No anchors here, either",
        *make_near_duplicates(),
    ]
    pairs_df = make_df(spark, "one string, other string", zip(texts, texts[1:]))
    left_sigs, right_sigs = (
        SpotSigsConfig(distance=distance).signatures(pairs_df[name])
        for name in pairs_df.columns
    )
    for row in pairs_df.select(
        "*", jaccard_similarity(left_sigs, right_sigs), is_match(left_sigs, right_sigs)
    ).collect():
        left = chains(row.one, distance)
        right = chains(row.other, distance)
        jaccard = len(left & right) / len(left | right)
        assert row[2:] == (jaccard, jaccard >= 0.75)


def test_fingerprints_cover_full_text_without_python_udfs(spark):
    long_text = prose(0, 200_000)
    docs = documents(
        spark,
        [long_text, long_text, long_text + " the end", None, ""],
        clashing=["signatures"],
    )
    fingerprints_df = with_signatures(docs).select(
        "doc_id", fingerprint(col("signatures"))
    )
    original, duplicate, extended, null, empty = (
        row[1] for row in collect_sorted(fingerprints_df)
    )
    assert original == duplicate != extended and null == empty
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )


def test_repeated_anchors_before_long_word_produce_one_signature(spark):
    docs = documents(spark, ["a " * 500_000 + "f" * 5_000_000])
    assert len(with_signatures(docs).first().signatures) == 1


def test_clusters_match_brute_force(spark, corpus_texts):
    texts = [*make_near_duplicates(), *EDGE_CASE_TEXTS * 2, *corpus_texts]
    signature_sets = list(map(chains, texts))
    rows = collect_sorted(
        match_documents(documents(spark, texts, clashing=["node", "set", "size"]))
    )
    assert [row[1:] for row in rows] == list(
        zip(map(len, signature_sets), brute_force_jaccard_components(signature_sets))
    )


def test_single_word_edit_keeps_high_similarity_across_anchor_densities(spark):
    pairs = []
    for spacing in (2, 4, 6, 7, 8, 12, 19, 20, 21, 50, 1000):
        words = prose(spacing, 200, common=["lo"]).split()
        words[spacing::spacing] = ["the"] * len(words[spacing::spacing])
        for i in range(0, 200, 3):
            replacement = "new" if words[i] == "the" else "the"
            pairs.append(
                (" ".join(words), " ".join([*words[:i], replacement, *words[i + 1 :]]))
            )
    pairs_df = make_df(spark, "one string, other string", pairs)
    similarity = jaccard_similarity(
        *(SpotSigsConfig().signatures(pairs_df[name]) for name in pairs_df.columns)
    )
    assert pairs_df.agg(F.min(similarity)).first()[0] >= 0.8


def test_prefix_filter_prunes_candidates_with_shared_paragraphs(spark, monkeypatch):
    rng = random.Random(0)
    paragraphs = [prose(seed, 60) for seed in range(40)]
    texts = [" ".join(rng.sample(paragraphs, 5)) for _ in range(600)]
    list_pairs = spotsigs._unconnected_pairs
    pair_counts = []

    def spy_on_pairs(*args):
        pair_counts.append(list_pairs(*args).count())
        return list_pairs(*args)

    monkeypatch.setattr(spotsigs, "_unconnected_pairs", spy_on_pairs)
    rows = collect_sorted(match_documents(documents(spark, texts)))
    assert [row.class_id for row in rows] == brute_force_jaccard_components(
        list(map(chains, texts))
    )
    assert pair_counts[0] < len(texts) / 10


EDGE_CASE_IDS = [-(2**63), -1, 0, 5, 2**62, 2**62 + 1, 2**62 + 2, 2**63 - 2, 2**63 - 1]
TABLES = {
    "empty": [],
    "one": [(7, prose(0, 50_000))],
    "odd": [
        *zip(EDGE_CASE_IDS, EDGE_CASE_TEXTS),
        *((n, prose(n // 2, 90)) for n in range(10, 60)),
    ],
    "null and repeated ids": [
        (None, prose(1, 30)),
        *[(3, prose(2, 40))] * 2,
        (3, prose(3, 9)),
    ],
    "null ids only": [(None, "one"), (None, "other")],
}


@pytest.mark.parametrize("name", TABLES)
def test_revisions_and_successors_match_python_reference(spark, name):
    docs = make_df(spark, "doc_id long, text string", TABLES[name])
    docs = with_signatures(
        docs.withColumns(dict.fromkeys(["id", "row", "next"], lit("mine")))
    )
    paired_df = with_successor(docs, ["text", "signatures"], task_rows=3)
    result_df = compare_revisions(
        paired_df.withColumn("edited_text", substring("text", 10, 10**6))
    )

    def jaccard(left, right):
        return len(chains(left) & chains(right)) / len(chains(left) | chains(right))

    rows = [
        (doc_id is not None, doc_id or 0, text or "", doc_id)
        for doc_id, text in TABLES[name]
    ]
    rows.sort(reverse=True)
    assert to_multiset(
        result_df.select("doc_id", "edited_sha256", "near_edited", "near_next")
    ) == to_multiset(
        (doc_id, hashlib.sha256(text[9:].encode()).hexdigest())
        + (jaccard(text, text[9:]), jaccard(text, next_text))
        for (*_, text, doc_id), (*_, next_text, _) in zip(rows, rows[1:] + rows[:1])
    )
