import math
import zlib
from collections import Counter
from itertools import product

import pytest
import regex

from scanledger.llm.language import (
    GAIN_SCALE,
    UNSEEN_FREQUENCY,
    identify_language,
    train_language_model,
)
from scanledger.llm.queries import document_languages
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, write_corpus
from tests.support.costs import measured
from tests.support.tables import make_df

TRAINING_TEXTS = {
    "en": "the house is there and the weather is nothing to think about",
    "de": "das schöne haus ist nicht schlecht und schwer",
    "ru": "это очень хороший дом",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_TEXTS.items(), (None, "zzz zzz"), ("fr", None), ("es", "123")]
    return train_language_model(make_df(spark, "lang string, text string", rows))


def features(word, order):
    padded = f" {word} "
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def extract_words(text):
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def make_reference_scorer(texts):
    """Build a scorer that returns a word's per-language gains, given one training text per language."""
    counts = {
        order: [
            Counter(
                feature
                for word in extract_words(text)
                for feature in features(word, order)
            )
            for text in texts
        ]
        for order in (0, 5, 4, 3, 2, 1)
    }
    totals = {
        order: [table.total() for table in tables] for order, tables in counts.items()
    }

    def score_word(word):
        for order, tables in counts.items():
            if known := [
                feature
                for feature in features(word, order)
                if any(feature in table for table in tables)
            ]:
                return [
                    sum(
                        math.log1p(table[feature] / total / UNSEEN_FREQUENCY)
                        for feature in known
                    )
                    / len(known)
                    for table, total in zip(tables, totals[order])
                ]
        return [0] * len(texts)

    return score_word


def test_words_back_off_to_longest_known_ngrams(spark, model):
    words = ["the", "haus", "weatherproof", "schönste", "hx", "домик", "zzz"]
    assert model.languages == ["en", "de", "ru"]
    scored_df = model.score_words(
        make_df(spark, "word_id long, word string", enumerate(words))
    )
    for word, row in zip(words, collect_sorted(scored_df), strict=True):
        gains = [dict(row.gains).get(language, 0) / GAIN_SCALE for language in range(3)]
        assert gains == pytest.approx(
            make_reference_scorer(TRAINING_TEXTS.values())(word)
        )


@pytest.mark.parametrize("task_entries", [0, 500])
def test_scores_use_full_model_regardless_of_task_entry_limit(
    spark, corpus_docs, task_entries
):
    training_rows = [(doc["lang"], doc["text"]) for doc in corpus_docs[:100]]
    training_df = make_df(spark, "lang string, text string", training_rows)
    model = train_language_model(training_df, task_entries=task_entries)
    assert task_entries * 0.9 <= len(model.frequent.features) <= task_entries
    score_word = make_reference_scorer(
        [
            " ".join(text for lang, text in training_rows if lang == name)
            for name in model.languages
        ]
    )
    texts = [doc["text"] for doc in corpus_docs[90:150]]
    texts += [f"{left[:20]} {right[:20]}" for left, right in zip(texts, texts[1:])]
    for row in identify_language(documents(spark, texts), model).collect():
        words = extract_words(row.text)
        scores = list(map(sum, zip(*map(score_word, words))))
        confidence = 1 / sum(
            math.exp((score - max(scores)) / math.sqrt(len(words))) for score in scores
        )
        assert row[2:] == (
            model.languages[scores.index(max(scores))],
            pytest.approx(confidence),
        )


def test_joins_only_rare_words_and_shuffles_ngrams_once_for_all_languages(
    cluster, tmp_path
):
    cluster.conf.set("spark.sql.shuffle.partitions", 2)
    # The synthetic languages share one 3,125-word vocabulary, so every tie resolves to the first.
    vocabulary = ["".join(letters) for letters in product("abcde", repeat=5)]
    training_rows = [(f"l{i:02}", " ".join(vocabulary)) for i in range(20)]
    model = train_language_model(
        make_df(cluster, "lang string, text string", training_rows)
    )
    rare_words = [f"{word}a" for word in vocabulary[:1000]]
    texts = [
        (1, " ".join(rare_words)),
        (1, " ".join(rare_words)),
        (1, vocabulary[0]),
        (None, None),
        (2, ""),
    ]
    docs = make_df(cluster, "doc_id long, text string", texts)
    with measured(cluster, tmp_path) as metrics:
        rows = identify_language(docs, model).drop("text").collect()
    assert Counter(map(tuple, rows)) == {
        (1, "l00", 0.05): 3,
        (None, "und", 0): 1,
        (2, "und", 0): 1,
    }
    n_ngrams = model.table.filter("order = 5").count()
    # Each rare word's four 5-grams are shuffled twice, and the word itself seven times.
    assert metrics["shuffled"] < n_ngrams + 16 * len(rare_words)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    texts = [
        "THE Weather!",
        "the " * 50_000 + "nicht " * 60_000,
        "\u0301",
        *EDGE_CASE_TEXTS,
        "x",
    ]
    docs = documents(spark, texts, clashing=["score", "lang_pred", "lang"])
    rows = collect_sorted(identify_language(docs, model))
    assert [row.lang_pred for row in rows[:2]] == ["en", "de"]
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (TRAINING_TEXTS if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0


def test_breaks_ties_by_training_size_and_respects_task_entry_limit(spark):
    training_df = make_df(
        spark, "lang string, text string", [("a", "same"), *[("b", "same")] * 2]
    )
    model = train_language_model(training_df, task_entries=1)
    assert len(model.frequent.features) <= 1
    assert identify_language(training_df, model).select(
        "lang_pred", "score"
    ).first() == ("b", 0.5)


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_model(make_df(spark, "lang string, text string", []))
    assert (
        identify_language(documents(spark, ["words"]), model).first().lang_pred == "und"
    )


def test_held_out_accuracy_without_label_leakage(spark, corpus_docs, tmp_path):
    mislabeled_docs = [
        {**doc, "lang": "xx"} if zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1 else doc
        for doc in corpus_docs
    ]
    predictions = collect_sorted(
        document_languages(spark, write_corpus(tmp_path, documents=mislabeled_docs))
    )
    assert "xx" not in {row.lang_pred for row in predictions}
    pairs = zip(predictions, corpus_docs, strict=True)
    correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert len(correct) > 300 and sum(correct) / len(correct) >= 0.98
