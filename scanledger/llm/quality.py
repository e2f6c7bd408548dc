"""Quality filtering by the likelihood ratio of hashed n-grams.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Unigrams
and bigrams are hashed into buckets. One multinomial over the buckets is fitted on trusted text and
another on the whole raw corpus. A document's score is the mean log ratio of the two over its
n-grams, and a single global threshold replaces resampling.

A raw corpus can contain anything, so its counts are smoothed more than the trusted counts. An
n-gram absent from the trusted text therefore lowers the score even if it is rare in the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, isnotnull, struct

from scanledger.llm.arrays import (
    DIGIT,
    TextBuffer,
    TokenSpans,
    iter_chunk_slices,
    hash_ngrams,
    mix64,
    segment_sum,
)
from scanledger.llm.frames import (
    configure_arrow_batch_size,
    materialize,
    settling_briefly,
    sanitized_text,
    with_arrow_columns,
)
from scanledger.operators.joins import KeyFilter, lookup_join

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Plain prose must pass the base rules and have at most this many symbols per 100 words.
PLAIN_SYMBOL_PERCENT = 5

# An n-gram unseen in both datasets is this many times likelier in the corpus than in trusted text.
UNSEEN_ODDS = 5

# Fraction of trusted texts that can be outliers or mislabelled without lowering the threshold.
OUTLIER_SHARE = 0.01

_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))


class _QualityMetrics(NamedTuple):
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray

    def failed(self) -> np.ndarray:
        is_repetitive = 100 * self.n_repeat_words > MAX_REPEAT_PERCENT * self.n_words
        return (self.n_words < MIN_WORDS) | is_repetitive

    def passed(self) -> np.ndarray:
        return ~self.failed()

    def plain(self) -> np.ndarray:
        return self.passed() & (
            100 * self.n_symbols <= PLAIN_SYMBOL_PERCENT * self.n_words
        )


# A predicate that selects texts by their quality metrics.
_Rule = Callable[[_QualityMetrics], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of trusted to raw probability, and the minimum score to keep a text."""

    log_ratios: np.ndarray
    min_score: float


def select_trusted_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `docs` whose `doc_id` has a `quality` of 1 in `labels`, for use as trusted text.

    Joining on a large set of ids would shuffle all their texts. Instead, a key filter is applied at
    scan time, and its few false positives are identified using only their ids and then removed.
    """
    join_keys = ["doc_id"]
    positive_labels = labels.filter("quality = 1")
    candidates = KeyFilter(positive_labels, join_keys).sift(
        docs.select(*join_keys, "text").filter(isnotnull("doc_id"))
    )
    false_positives = materialize(
        candidates.select(join_keys)
        .distinct()
        .join(positive_labels, join_keys, "left_anti")
    )
    return lookup_join(candidates, false_positives, join_keys, "left_anti")


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame | None = None,
    text: str = "text",
    buckets: int = 1 << 18,
) -> QualityModel:
    """Fit on all `docs` and the `trusted` texts that pass the base rules, including duplicate rows.

    The threshold is halfway from the low end of the trusted texts' leave-one-out scores down to the
    score of random n-grams. It therefore needs no negative examples and works with any amount of
    trusted text.

    If `trusted` is omitted, the corpus's own plain prose is used instead. If either dataset has no
    n-grams, all log ratios are 0 and only the base rules can reject a text.
    """
    text_col = sanitized_text(text).alias("text")
    if trusted is None:
        return _fit_model(
            docs.select(text_col), docs.select(text_col), _QualityMetrics.plain, buckets
        )
    with settling_briefly(docs.sparkSession) as materializer:
        return _fit_model(
            docs.select(text_col),
            materializer(trusted.select(text_col)),
            _QualityMetrics.passed,
            buckets,
        )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add full-text quality metrics, `base_failed`, `quality_score` and the `kept` flag.

    - `n_words`, `word_chars`: whitespace-delimited words, and the code points in them.
    - `n_symbols`: characters in `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a `REPEAT_WINDOW`-word sequence that repeats in the text.

    A text fails the base rules if it has too few words or too many repeated ones. It is kept if it
    passes them and scores at least the model's `min_score`. Null text is treated as empty: its
    metrics and score are 0, and it fails. Duplicate rows get the same result, and empty input gives
    empty output. Other columns pass through, including nulls, unless an added column has the same
    name. A task needs memory of about fifteen times the size of its longest text.
    """

    def score_batch(column: pa.Array) -> list[np.ndarray]:
        metrics = _measure(TextBuffer.of(column))
        bucket_ids, row_indices = _hash_ngrams_to_buckets(column, len(model.log_ratios))
        n_ngrams = np.bincount(row_indices, minlength=len(column))
        scores = np.bincount(
            row_indices, model.log_ratios[bucket_ids], len(column)
        ) / np.maximum(n_ngrams, 1)
        is_kept = metrics.passed() & (scores >= model.min_score)
        return [*metrics, metrics.failed(), is_kept, scores]

    metrics_schema = ", ".join(f"{name} long" for name in _QualityMetrics._fields)
    schema = (
        f"{metrics_schema}, base_failed boolean, kept boolean, quality_score double"
    )
    return with_arrow_columns(docs, score_batch, schema, sanitized_text(text))


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame | None = None, text: str = "text"
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with their columns unchanged."""
    wrapped_docs = docs.select(
        struct("*").alias("row"), sanitized_text(text).alias("text")
    )
    return (
        score_quality(wrapped_docs, fit_quality_model(docs, trusted, text))
        .filter("kept")
        .select("row.*")
    )


def _fit_model(
    docs: DataFrame, trusted: DataFrame, rule: _Rule, buckets: int
) -> QualityModel:
    raw_counts = _count_ngrams(docs, buckets)
    trusted_counts = _count_ngrams(trusted, buckets, rule)
    if not raw_counts.any() or not trusted_counts.any():
        return QualityModel(np.zeros(1), 0.0)
    log_ratios = _compute_log_ratios(
        trusted_counts, trusted_counts.sum(), raw_counts / raw_counts.sum(), buckets
    )
    min_trusted_score = _estimate_min_trusted_score(
        trusted, rule, trusted_counts, raw_counts / raw_counts.sum()
    )
    return QualityModel(
        log_ratios, min(min_trusted_score, (min_trusted_score + log_ratios.mean()) / 2)
    )


def _count_ngrams(
    texts: DataFrame, buckets: int, rule: _Rule | None = None
) -> np.ndarray:
    """Count n-grams per bucket, optionally filtering texts by `rule`. Pre-aggregates per task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for column in (
            batch[0][chunk]
            for batch in batches
            for chunk in iter_chunk_slices(batch[0])
        ):
            selected = (
                column.filter(rule(_measure(TextBuffer.of(column)))) if rule else column
            )
            counts += np.bincount(
                _hash_ngrams_to_buckets(selected, buckets)[0], minlength=buckets
            )
        bucket_ids = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": bucket_ids, "n": counts[bucket_ids]})

    configure_arrow_batch_size(texts.sparkSession)
    partial_counts = texts.mapInArrow(count_partition, "bucket long, n long")
    bucket_ids, counts = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    totals = np.zeros(buckets, np.int64)
    totals[bucket_ids.to_numpy()] = counts.to_numpy()
    return totals


def _compute_log_ratios(
    counts: np.ndarray, total: np.ndarray | int, raw_probs: np.ndarray, buckets: int
) -> np.ndarray:
    """Compute log ratios of trusted `counts` to `raw_probs`, smoothed at the scale of `total`."""
    pseudocount = 1 + total / buckets
    trusted_probs = (counts + pseudocount / UNSEEN_ODDS) / (
        total + buckets * pseudocount / UNSEEN_ODDS
    )
    return np.log(
        trusted_probs
        * (total + buckets * pseudocount)
        / (raw_probs * total + pseudocount)
    )


def _estimate_min_trusted_score(
    trusted: DataFrame, rule: _Rule, counts: np.ndarray, raw_probs: np.ndarray
) -> float:
    """Return the `OUTLIER_SHARE` quantile of trusted leave-one-out scores, floored to 3 decimals."""

    def score_leave_one_out(column: pa.Array) -> list[np.ndarray]:
        is_counted = rule(_measure(TextBuffer.of(column)))
        buckets = len(counts)
        bucket_ids, row_indices = _hash_ngrams_to_buckets(column, buckets)
        n_ngrams = np.bincount(row_indices, minlength=len(column))
        flat_indices, doc_counts = np.unique(
            (row_indices * buckets + bucket_ids)[is_counted[row_indices]],
            return_counts=True,
        )
        row_indices, bucket_ids = np.divmod(flat_indices, buckets)
        remaining_counts = (
            counts[bucket_ids] - doc_counts,
            counts.sum() - n_ngrams[row_indices],
        )
        sums = np.bincount(
            row_indices,
            doc_counts
            * _compute_log_ratios(*remaining_counts, raw_probs[bucket_ids], buckets),
            len(column),
        )
        return [is_counted, sums / np.maximum(n_ngrams, 1)]

    scores = with_arrow_columns(
        trusted, score_leave_one_out, "is_counted boolean, score double", col("text")
    )
    histogram = (
        scores.filter("is_counted").groupBy(floor(col("score") * 1000) / 1000).count()
    )
    score_bins, counts = zip(*sorted(histogram.collect()))
    max_outliers = OUTLIER_SHARE * sum(counts)
    return next(
        score for score, n in zip(score_bins, accumulate(counts)) if n > max_outliers
    )


def _hash_ngrams_to_buckets(
    column: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket id and row index of every unigram and bigram.

    A token is a run of letters and digits, or of punctuation. All bigrams of two identical tokens
    share a bucket, so token repetition is one strong feature rather than thousands of weak ones.
    """
    texts = TextBuffer.of(pc.ascii_lower(column))
    tokens = texts.runs(np.minimum(texts.classes(), DIGIT))
    unigrams = tokens.hashes()
    row_indices = tokens.owners()
    bigrams = hash_ngrams(unigrams, 2) * (unigrams[1:] != unigrams[:-1])
    same_row = row_indices[1:] == row_indices[:-1]
    bucket_ids = (np.concatenate([unigrams, bigrams[same_row]]) >> 32) * np.uint64(
        buckets
    ) >> 32
    return bucket_ids.view(np.int64), np.concatenate(
        [row_indices, row_indices[1:][same_row]]
    )


def _measure(texts: TextBuffer) -> _QualityMetrics:
    words = texts.words()
    is_symbol = np.frombuffer(texts.data.tobytes().translate(_IS_SYMBOL), bool)
    return _QualityMetrics(
        n_words=words.counts(),
        word_chars=segment_sum(texts.non_blank() & texts.char_starts(), texts.bounds),
        n_symbols=segment_sum(is_symbol, texts.bounds),
        n_dup_lines=_count_repeated_lines(texts, words),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_repeated_lines(texts: TextBuffer, words: TokenSpans) -> np.ndarray:
    lines = texts.runs(texts.data != ord("\n"))
    start_word_indices, end_word_indices = np.searchsorted(
        words.starts, [lines.starts, lines.ends]
    )
    is_duplicate = end_word_indices > start_word_indices
    _, first_indices = np.unique(
        lines.hashes() + mix64(lines.owners()), return_index=True
    )
    is_duplicate[first_indices] = False
    return segment_sum(is_duplicate, lines.bounds)


def _count_repeated_words(words: TokenSpans) -> np.ndarray:
    row_indices = words.owners()
    window_hashes = hash_ngrams(words.hashes(), REPEAT_WINDOW)
    starts = np.flatnonzero(
        row_indices[: len(window_hashes)] == row_indices[REPEAT_WINDOW - 1 :]
    )
    keys = window_hashes[starts] + row_indices[starts].view(np.uint64)
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(
        keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    is_covered = np.zeros(len(row_indices), bool)
    is_covered[starts[np.asarray(is_repeated), None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sum(is_covered, words.bounds)
