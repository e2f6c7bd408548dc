import math
import random
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import regex

from scanledger.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    select_trusted_docs,
)
from scanledger.llm.queries import quality_verdicts
from scanledger.operators.joins import FILTER_SIZE_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    words,
    write_corpus,
)
from tests.support.tables import read_records


def by_brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        i + n
        for i, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


def test_metrics_match_brute_force_on_edge_case_long_and_borderline_texts(spark):
    nine_words = " ".join("abcdefghi")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("a\na\n \n \na\r\n\nb\na", "w " * 8, "w " * 9, prose(0, 19), prose(0, 20)),
        *(f"{nine_words} {prose(1, n)} {nine_words}" for n in (41, 42)),
        prose(2, 400_000),
    ]
    docs = documents(spark, texts, clashing=["kept", "n_words"])
    rows = collect_sorted(
        score_quality(docs, QualityModel(np.zeros(16), min_score=0.0))
    )
    assert [row[2:8] for row in rows] == list(map(by_brute_force, texts))
    assert all(row.kept != row.base_failed for row in rows)


def test_filter_keeps_documents_matching_trusted_corpus(spark):
    prose_texts = [prose(seed, 300) for seed in range(20)]
    numeric_texts = [
        " ".join(str(n * seed) for n in range(100)) for seed in range(1, 20)
    ]
    docs = documents(spark, prose_texts + numeric_texts, clashing=["kept", "row"])
    for trusted_texts in (prose_texts, numeric_texts):
        filtered_df = drop_low_quality(docs, documents(spark, trusted_texts))
        assert filtered_df.columns == docs.columns
        assert [row.text for row in collect_sorted(filtered_df)] == trusted_texts


def test_only_base_rules_apply_without_trusted_text(spark):
    assert not fit_quality_model(documents(spark, [None, "too short"])).log_ratios.any()


def test_verdicts_agree_with_sample_corpus_labels(spark, corpus, corpus_texts):
    rows = collect_sorted(quality_verdicts(spark, corpus))
    assert [row[1:7] for row in rows] == list(map(by_brute_force, corpus_texts))
    labels = {
        label["doc_id"]: label["quality"] for label in read_records(corpus, "labels")
    }
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in rows if not row.base_failed
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] >= 10 * confusion_matrix[0, True]


def test_trusted_selection_is_exact_despite_filter_false_positives(cluster):
    cluster.conf.set(FILTER_SIZE_SETTING, "2k")
    docs = cluster.range(6000).selectExpr(
        "nullif(id, 3) doc_id", "'' text", "id % 3 + 1 quality"
    )
    trusted_df = select_trusted_docs(docs, docs.union(docs))
    assert [row.doc_id for row in collect_sorted(trusted_df)] == [0, *range(6, 6000, 3)]


def ngrams(text):
    tokens = regex.findall(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+", text.lower())
    return Counter(
        tokens
        + [(left, right) if left != right else () for left, right in pairwise(tokens)]
    )


def test_scores_and_threshold_match_unhashed_ngram_reference(spark):
    trusted_texts = [prose(0, 20) + f", and {prose(seed, 5)}." for seed in range(4)]
    texts = [*trusted_texts, prose(0, 30), prose(9, 25), "NO no no !! 42", "short"]
    buckets = 1 << 20
    trusted_counts, raw_counts = (
        sum(map(ngrams, dataset), Counter()) for dataset in (trusted_texts, texts)
    )

    def log_ratio(ngram, target_counts=trusted_counts):
        total = target_counts.total()
        smoothing = 1 + target_counts.total() / buckets
        target_prob = (target_counts[ngram] + smoothing / 5) / (
            total + buckets * smoothing / 5
        )
        raw_prob = (raw_counts[ngram] * total / raw_counts.total() + smoothing) / (
            total + buckets * smoothing
        )
        return math.log(target_prob / raw_prob)

    def score(doc_counts, target_counts=trusted_counts):
        return (
            sum(n * log_ratio(ngram, target_counts) for ngram, n in doc_counts.items())
            / doc_counts.total()
        )

    docs = documents(spark, texts)
    model = fit_quality_model(
        docs, documents(spark, [*trusted_texts, "short"]), buckets=buckets
    )
    scores = [row.quality_score for row in collect_sorted(score_quality(docs, model))]
    assert scores == pytest.approx([score(ngrams(text)) for text in texts])
    min_held_out_score = min(
        score(ngrams(text), trusted_counts - ngrams(text)) for text in trusted_texts
    )
    assert model.min_score == pytest.approx(
        (min_held_out_score + log_ratio(None)) / 2, abs=0.001
    )


def test_drops_noise_and_keeps_held_out_prose_in_all_languages(
    spark, corpus, corpus_docs, tmp_path
):
    rng = random.Random(0)
    noise = [
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
        )
        for alphabet in (string.ascii_lowercase, string.digits, "!?.,;:-()[]/")
        for n_words in (30, 300)
    ]
    docs = [
        *corpus_docs,
        *({"doc_id": 10**6 + n, "text": text} for n, text in enumerate(noise)),
    ]
    labels = read_records(corpus, "labels")
    rows = collect_sorted(
        quality_verdicts(spark, write_corpus(tmp_path, documents=docs, labels=labels))
    )
    assert not any(row.kept or row.base_failed for row in rows[-len(noise) :])
    high_quality_ids = {label["doc_id"] for label in labels if label["quality"] == 1}
    assert {
        (doc["lang"], row.kept)
        for doc, row in zip(docs, rows, strict=True)
        if row.held_out and row.doc_id in high_quality_ids and not row.base_failed
    } == {(lang, True) for lang in ("de", "en", "es", "fr")}
