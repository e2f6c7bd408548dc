"""Language identification using word-based backoff.

Based on Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016).
A word is a lowercased run of letters. If it is in any language's vocabulary, each language scores
it by its log frequency in that language. Otherwise its character n-grams are scored the same way,
starting with the longest and backing off to shorter ones only if none match. The prediction is the
language with the highest total score over all words.

The model is a table of all observed features, so it grows with the corpus. Only the most frequent
words are sent to the tasks, which use them to score most of each text locally. The remaining
distinct words are scored by joining to the table. Scores are integers, so their sums do not depend
on partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    collect_list,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    lit,
    log1p,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from scanledger.functions.columns import prevent_inlining, is_true
from scanledger.llm.arrays import (
    LETTER,
    MARK,
    TextBuffer,
    counts_to_offsets,
    iter_chunk_slices,
    hash_spans,
    ranges,
    segment_sum,
)
from scanledger.llm.frames import (
    columns_except,
    content_hash,
    let,
    named,
    configure_arrow_batch_size,
    materialize,
    sanitized_text,
    with_arrow_columns,
)
from scanledger.operators.joins import lookup_join

UNDETERMINED = "und"

# Feature order reserved for whole words. All other orders are n-gram lengths.
WORD_FEATURE_ORDER = 0

# Smoothing: the relative frequency assumed for a feature not observed in a language.
UNSEEN_FREQUENCY = 1e-7

# Fixed-point scale for gains. A gain is a feature's log frequency minus that of an unseen feature.
GAIN_SCALE = 1 << 24


class FrequentWords(NamedTuple):
    """Lookup table sorted by word hash, with one entry per observed (word, language) pair."""

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Trained model whose `table` holds `gains` by language index for each `order` and `feature`.

    Words that also appear in `frequent` are flagged with `is_frequent`.
    """

    languages: list[str]  # Sorted by training word count, descending.
    orders: list[int]  # In backoff order.
    table: DataFrame
    frequent: FrequentWords

    def score_words(self, words: DataFrame) -> DataFrame:
        """Return `word_id` and `gains` for each distinct `word` with at least one known feature."""
        scored = []
        for order in self.orders:
            words = materialize(
                words.join(scored[-1], "word_id", "left_anti") if scored else words
            )
            if scored and words.isEmpty():
                break
            scored.append(materialize(self._mean_gains(words, order)))
        return reduce(DataFrame.union, scored)

    def _mean_gains(self, words: DataFrame, order: int) -> DataFrame:
        def build_feature_lists(column: pa.Array) -> list[pa.Array]:
            features, word_indices = _extract_features(column, order)
            offsets = counts_to_offsets(
                np.bincount(word_indices, minlength=len(column))
            )
            return [pa.ListArray.from_arrays(offsets, features)]

        featurized = with_arrow_columns(
            words, build_feature_lists, "features array<long>", F.col("word")
        )
        features = featurized.select("word_id", explode("features").alias("feature"))
        mean_sql = "transform(sums, it -> named_struct('language', it.language, 'gain', it.sum div n))"
        # The join spreads a word's features across partitions, so partial aggregation merges few
        # rows. Repartition before exploding by language; both aggregations reuse that shuffle.
        return (
            lookup_join(
                features,
                self.table.filter(F.col("order") == order),
                ["feature"],
                "inner",
            )
            .repartition("word_id")
            .select("word_id", posexplode("gains").alias("place", "entry"))
            .groupBy("word_id", "entry.language")
            .agg(
                F.sum("entry.gain").alias("sum"),
                count_if(F.col("place") == 0).alias("n"),
            )
            .groupBy("word_id")
            .agg(
                collect_list(struct("language", "sum")).alias("sums"),
                F.sum("n").alias("n"),
            )
            .select("word_id", expr(mean_sql).alias("gains"))
        )


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_ngram_length: int = 5,
    task_entries: int = 1_000_000,
) -> LanguageModel:
    """Train a model on the word and n-gram counts of all labeled `docs`, including duplicate rows.

    No features are pruned. Up to `task_entries` (word, language) pairs, at 20 bytes each, are also
    sent to the tasks. This limit affects performance only, never the results.
    """
    configure_arrow_batch_size(docs.sparkSession)
    orders = [WORD_FEATURE_ORDER, *range(max_ngram_length, 0, -1)]
    total_count = F.sum("n").alias("n")
    counts = materialize(
        docs.select(
            named(lang).cast("string").alias("lang"), sanitized_text(text).alias("text")
        )
        .filter(isnotnull("lang"))
        .mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(total_count)
        .mapInArrow(
            lambda batches: _explode_features(batches, orders),
            "lang string, order long, feature long, n long",
        )
        .groupBy("lang", "order", "feature")
        .agg(total_count)
    )
    totals = materialize(counts.groupBy("lang", "order").agg(F.sum("n").alias("total")))
    word_totals = totals.filter(F.col("order") == WORD_FEATURE_ORDER).collect()
    languages = [
        row.lang for row in sorted(word_totals, key=lambda row: (-row.total, row.lang))
    ]
    lang_index = (array_position(_language_array(languages), F.col("lang")) - 1).cast(
        "int"
    )
    gain = floor(log1p(F.col("n") / F.col("total") / UNSEEN_FREQUENCY) * GAIN_SCALE)
    entry = struct(lang_index.alias("language"), gain.alias("gain"))
    table = materialize(
        lookup_join(counts, totals, ["lang", "order"], "inner")
        .groupBy("order", "feature")
        .agg(collect_list(entry).alias("gains"), total_count)
    )
    table = table.withColumn("is_frequent", _is_frequent(table, task_entries)).drop("n")
    return LanguageModel(languages, orders, table, _collect_frequent_words(table))


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, predicted from the full text, and its confidence `score` from 0 to 1.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has
    no languages. Ties go to the language with the most training words. Duplicate rows get the same
    prediction, and empty input returns empty output. Other columns pass through, including nulls,
    but existing `lang_pred` and `score` columns are replaced. A task needs memory of about 20 times
    the byte size of its longest text.
    """
    key = content_hash(sanitized_text(text))
    passthrough_cols = columns_except(docs, "lang_pred", "score")
    if not model.languages:
        defaults = {"lang_pred": lit(UNDETERMINED), "score": lit(0.0)}
        return docs.select(*passthrough_cols).withColumns(defaults)
    partial_scores = with_arrow_columns(
        docs.select(key.alias("key"), sanitized_text(text).alias("text")),
        partial(
            _score_frequent_words,
            frequent=model.frequent,
            n_languages=len(model.languages),
        ),
        "has_letter boolean, n_words long, sums array<long>, rest array<string>",
        F.col("text"),
    )
    partial_scores = partial_scores.drop("text").dropDuplicates(["key"])
    partial_scores = materialize(
        partial_scores.withColumn("node", monotonically_increasing_id())
    )
    rare_words = partial_scores.select("node", explode("rest").alias("word"))
    rare_words = rare_words.withColumn("word_id", xxhash64("word"))
    rare_model = replace(model, table=model.table.filter(~F.col("is_frequent")))
    word_scores = rare_model.score_words(
        rare_words.select("word_id", "word").distinct()
    )
    rare_scores = (
        lookup_join(rare_words.drop("word"), word_scores, ["word_id"], "inner")
        .select("node", inline("gains"))
        .groupBy("node", "language")
        .agg(F.sum("gain").alias("gain"))
        .groupBy("node")
        .agg(
            map_from_entries(collect_list(struct("language", "gain"))).alias("further")
        )
    )
    sums = transform("sums", lambda x, i: x + coalesce(F.col("further")[i], lit(0)))
    total_scores = partial_scores.join(rare_scores, "node", "left").withColumn(
        "sums", prevent_inlining(sums)
    )
    predictions = materialize(
        total_scores.select("key", *_prediction_columns(model.languages))
    )
    keyed_docs = docs.select(struct(*passthrough_cols).alias("row"), key.alias("key"))
    return lookup_join(keyed_docs, predictions, ["key"]).select(
        "row.*", "lang_pred", "score"
    )


def _language_array(languages: list[str]) -> Column:
    return lit(languages).cast("array<string>")


def _prediction_columns(languages: list[str]) -> list[Column]:
    def softmax_denominator(max_score: Column) -> Column:
        # Words in a text are not independent, so scale scores by the square root of the word count.
        temperature = sqrt("n_words") * GAIN_SCALE
        return aggregate(
            "sums", lit(0.0), lambda acc, x: acc + exp((x - max_score) / temperature)
        )

    max_score = array_max("sums")
    has_letter = F.col("has_letter")
    label = element_at(
        _language_array(languages), array_position("sums", max_score).cast("int")
    )
    return [
        when(has_letter, label).otherwise(UNDETERMINED).alias("lang_pred"),
        when(has_letter, 1 / let(max_score, softmax_denominator))
        .otherwise(0.0)
        .alias("score"),
    ]


def _is_frequent(table: DataFrame, max_entries: int) -> Column:
    """Return a predicate selecting the most frequent words that fit within `max_entries`.

    The cutoff comes from a histogram of word counts, using the feature hash to break ties.
    """
    bucket = F.col("n") * 256 + pmod("feature", lit(256))
    is_word = F.col("order") == WORD_FEATURE_ORDER
    (cutoff,) = (
        table.filter(is_word)
        .groupBy(bucket.alias("level"))
        .agg(F.sum(size("gains")).alias("entries"))
        .withColumn("entries", F.sum("entries").over(Window.orderBy(desc("level"))))
        .filter(F.col("entries") <= max_entries)
        .agg(F.min("level"))
        .first()
    )
    return is_word & is_true(bucket >= cutoff)


def _collect_frequent_words(table: DataFrame) -> FrequentWords:
    entries = table.filter("is_frequent").select("feature", inline("gains"))
    return FrequentWords(
        *(col.to_numpy() for col in entries.toArrow().sort_by("feature").columns)
    )


def _score_frequent_words(
    column: pa.Array, frequent: FrequentWords, n_languages: int
) -> list:
    """Return each text's has-letter flag, word count, partial language scores and unscored words."""
    texts = TextBuffer.of(column)
    char_classes = texts.classes()
    words = texts.runs(char_classes >= MARK)
    vocabulary, word_ids = words.vocabulary()
    vocabulary = pc.utf8_lower(vocabulary)

    features, word_indices = _extract_features(vocabulary, WORD_FEATURE_ORDER)
    match_starts = np.searchsorted(frequent.features, features)
    match_counts = np.searchsorted(frequent.features, features, "right") - match_starts
    entries = ranges(match_starts, match_counts)
    gains = np.zeros((n_languages, len(vocabulary)), np.int64)
    gains[frequent.languages[entries], np.repeat(word_indices, match_counts)] = (
        frequent.gains[entries]
    )
    sums = np.column_stack([segment_sum(row[word_ids], words.bounds) for row in gains])

    unmatched = np.flatnonzero(match_counts[word_ids] == 0)
    return [
        segment_sum(char_classes == LETTER, texts.bounds) > 0,
        words.counts(),
        pa.ListArray.from_arrays(np.arange(len(sums) + 1) * n_languages, sums.ravel()),
        pa.ListArray.from_arrays(
            unmatched.searchsorted(words.bounds), vocabulary.take(word_ids[unmatched])
        ),
    ]


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes of the given order and the index of each one's source word."""
    texts = TextBuffer.of(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
    )
    if order == WORD_FEATURE_ORDER:
        starts = texts.bounds[:-1]
        ends = texts.bounds[1:]
        counts = 1
    else:
        char_offsets = np.append(np.flatnonzero(texts.char_starts()), len(texts.data))
        word_bounds = np.searchsorted(char_offsets, texts.bounds)
        counts = np.maximum(np.diff(word_bounds) - order + 1, 0)
        positions = ranges(word_bounds[:-1], counts)
        starts = char_offsets[positions]
        ends = char_offsets[positions + order]
    word_indices = np.repeat(np.arange(len(words)), counts)
    return hash_spans(texts.data, starts, ends).view(np.int64), word_indices


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[span] for batch in batches for span in iter_chunk_slices(batch["text"])
    ):
        texts = TextBuffer.of(chunk["text"])
        languages = chunk["lang"].dictionary_encode()
        words = texts.runs(texts.classes() >= MARK)
        vocabulary, word_ids = words.vocabulary()
        lang_ids = np.repeat(
            languages.indices.to_numpy().astype(np.int64), words.counts()
        )
        packed_keys, counts = np.unique(lang_ids << 32 | word_ids, return_counts=True)
        lowercase_words = (
            pc.utf8_lower(vocabulary).cast(pa.string()).take(packed_keys & 0xFFFFFFFF)
        )
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(packed_keys >> 32),
                "word": lowercase_words,
                "n": counts,
            }
        )


def _explode_features(
    batches: Iterator[pa.RecordBatch], orders: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for order in orders:
            features, word_indices = _extract_features(batch["word"], order)
            exploded = (
                batch.drop_columns("word")
                .take(word_indices)
                .append_column("feature", features)
            )
            sums = pa.table(exploded).group_by(["lang", "feature"], use_threads=False)
            sums = sums.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})
            yield from sums.add_column(
                1, "order", pa.repeat(order, len(sums))
            ).to_batches()
