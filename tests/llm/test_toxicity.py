"""Tests for toxicity scoring. The toxic terms are synthetic nonsense words."""

import itertools
import zlib

import numpy as np
import pytest

from scanledger.llm.arrays import hash_spans
from scanledger.llm.crf import forward_backward
from scanledger.llm.queries import toxicity_scores
from scanledger.llm.toxicity import (
    STEM_LENGTHS,
    TOP_K_MARGINALS,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    prose,
    write_corpus,
)
from tests.support.tables import make_df, read_records


def train(spark, n_toxic, **options):
    texts = [
        f"{prose(n, 20)} grobnak{n % 9} zlurp {prose(-n, 20)} zlurp"
        for n in range(n_toxic)
    ]
    texts += [*EDGE_CASE_TEXTS, *(prose(n, 10 + n) for n in range(100, 200))]
    labels = [(n, int(n < n_toxic)) for n in range(len(texts))] * 2 + [
        (None, 1),
        (50, None),
    ]
    docs = documents(spark, texts, clashing=["toxic", "id", "draw"])
    return train_toxicity_model(
        docs, make_df(spark, "doc_id long, toxic int", labels), **options
    )


@pytest.mark.parametrize("size", range(9))
def test_marginals_match_brute_force(size):
    scores, transitions = np.random.default_rng(size).normal(0, 2, (2, size))
    transitions[::5] = 0
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=size)))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = np.exp(tag_sequences @ scores + pairs @ transitions[1:])
    posterior = forward_backward(scores, transitions)
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))
    assert posterior.inside == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.continued == pytest.approx(weights @ pairs / weights.sum())


def test_log_partition_is_accurate_for_extreme_scores():
    posterior = forward_backward(np.array([900.0, -900.0, 70.0]), np.zeros(3))
    assert posterior.log_partition == pytest.approx(970)
    assert posterior.inside == pytest.approx([1, 0, 1])


def test_detects_spans_at_any_offset_and_for_unseen_word_forms(spark):
    insult = "😀 GROBNAKest, zlurp the zlurp"
    texts = [
        insult,
        insult,
        f"{prose(1, 300_000)} {insult}",
        prose(2, 300_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, clashing=["score", "toxic_spans"])
    rows = collect_sorted(score_toxicity(docs, train(spark, n_toxic=40)))
    for row in rows[:3]:
        assert [row.text[slice(*span)] for span in row.toxic_spans] == [
            "GROBNAKest, zlurp",
            "zlurp",
        ]
        assert 0.5 < row.score <= 1
    assert all(0 <= row.score < 0.5 and not row.toxic_spans for row in rows[3:])


@pytest.mark.parametrize("n_toxic, options", [(0, {}), (40, {"max_bytes": 10})])
def test_predicts_non_toxic_without_toxic_training_examples(spark, n_toxic, options):
    row = score_toxicity(
        documents(spark, ["zlurp zlurp"]), train(spark, n_toxic, **options)
    ).first()
    assert row.score < 0.5 and not row.toxic_spans


def test_document_scores_match_brute_force(spark):
    model = train(spark, n_toxic=40)
    weights, (bias, transition) = (
        dict(zip(model.features, model.weights)),
        model.weights[-2:],
    )

    def score_word(word):
        stems = [
            f"{word} ",
            *(word[:size] for size in STEM_LENGTHS if size <= len(word)),
        ]
        encoded = [np.frombuffer(stem.lower().encode(), np.uint8) for stem in stems]
        features = [
            hash_spans(buf, np.array([0]), np.array([len(buf)]))[0] for buf in encoded
        ]
        return bias + sum(weights.get(feature, 0) for feature in features)

    texts = [
        "zlurp",
        "the Grobnak7 zlurp of bakeli",
        f"{prose(3, 8)} grobnakish",
        prose(4, 10),
    ]
    for row in score_toxicity(documents(spark, texts), model).collect():
        words = row.text.split()
        tags = np.array(list(itertools.product([0, 1], repeat=len(words))))
        n_toxic_pairs = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        potentials = np.exp(
            tags @ list(map(score_word, words)) + transition * n_toxic_pairs
        )
        marginals = potentials @ tags / potentials.sum()
        ranked = sorted(
            [*marginals[marginals > 0.01], *[0] * TOP_K_MARGINALS], reverse=True
        )
        summary = [
            *ranked[:TOP_K_MARGINALS],
            np.log1p(marginals.sum()),
            np.log1p(len(words)),
            1,
        ]
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-model.document_weights @ summary))
        )


def test_held_out_labels_do_not_affect_scores(spark, corpus, corpus_docs, tmp_path):
    labels = [
        {**label, "toxic": 1} if zlib.crc32(b"%d" % label["doc_id"]) % 5 == 0 else label
        for label in read_records(corpus, "labels")
    ]
    actual = toxicity_scores(
        spark, write_corpus(tmp_path, documents=corpus_docs, labels=labels)
    )
    assert collect_sorted(actual) == collect_sorted(toxicity_scores(spark, corpus))


def test_held_out_precision_and_recall(spark, samples):
    corpus = str(samples / "sf0.1")
    labels = {
        label["doc_id"]: label["toxic"] for label in read_records(corpus, "labels")
    }
    rows = toxicity_scores(spark, corpus).filter("held_out").collect()
    pairs = [
        (row.predicted, labels[row.doc_id]) for row in rows if row.doc_id in labels
    ]
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.95 * (true_positives + pairs.count((1, 0)))
    assert true_positives >= 0.9 * (true_positives + pairs.count((0, 1)))
