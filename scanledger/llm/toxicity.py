"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each token based on its surface form, its stems and the neighbouring tags. Training
needs token labels, but annotators usually label whole documents, so token labels are inferred
first: a token in a toxic document is tagged if it has one of the few features that best explain the
document labels. The forward-backward marginals of a text then give its toxic spans, and a logistic
regression on the top marginals, the sum of marginals and the text length gives its score.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    octet_length,
    xxhash64,
)

from scanledger.llm.arrays import DIGIT, TextBuffer, hash_spans, segment_sum
from scanledger.llm.crf import forward_backward, minimise_lbfgs
from scanledger.llm.frames import (
    named,
    configure_arrow_batch_size,
    materialize,
    sanitized_text,
    with_arrow_columns,
)

STEM_LENGTHS = (4, 5, 6, 7, 8)
TOP_K_MARGINALS = 3

# A feature can mark words as toxic if it occurs in at least MIN_SUPPORT toxic documents, and one
# such word makes a document toxic at a rate of at least MIN_RATE.
MIN_SUPPORT = 3
MIN_RATE = 0.1


class _WordFeatures:
    """Alphanumeric tokens of a batch of texts, with hashed lowercase word and stem features."""

    def __init__(self, texts: pa.Array):
        self.texts = TextBuffer.of(texts)
        self.tokens = self.texts.runs(self.texts.classes() >= DIGIT)
        self.owners = self.tokens.owners()
        self.continues = np.diff(self.owners, prepend=-1) == 0
        vocabulary, self.numbers = self.tokens.vocabulary()
        self.n_distinct = len(vocabulary)

        # Append a space as an end-of-word marker, so a full word can be treated as its longest stem.
        terms = pc.utf8_lower(vocabulary).cast(pa.string())
        terms = TextBuffer.of(pc.binary_join_element_wise(terms, " ", ""))
        char_offsets = np.append(np.flatnonzero(terms.char_starts()), len(terms.data))
        word_bounds = np.searchsorted(char_offsets, terms.bounds)
        word_ids, stem_indices = np.nonzero(
            np.diff(word_bounds)[:, None] > np.array(STEM_LENGTHS)
        )
        self.holders = np.concatenate([np.arange(self.n_distinct), word_ids])
        ends = char_offsets[
            np.concatenate(
                [
                    word_bounds[1:],
                    word_bounds[word_ids] + np.take(STEM_LENGTHS, stem_indices),
                ]
            )
        ]
        self.features = hash_spans(terms.data, terms.bounds[self.holders], ends)

    def per_word(self, feature_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.holders, feature_values, self.n_distinct)


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: (
        np.ndarray
    )  # One weight per feature, then the token bias, then the transition weight.
    document_weights: np.ndarray

    def slots(self, words: _WordFeatures) -> np.ndarray:
        """Return the model's index for each feature in `words`, or -1 for unknown features."""
        return (
            pc.index_in(words.features, pa.array(self.features))
            .fill_null(-1)
            .to_numpy()
        )

    def marginals(self, words: _WordFeatures) -> np.ndarray:
        return forward_backward(
            *_compute_potentials(words, self.slots(words), self.weights)
        ).inside


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    max_rows: int = 5_000,
    max_bytes: int = 5_000_000,
) -> ToxicityModel:
    """Train on a sample of labelled full texts, capped at `max_rows` and `max_bytes` per class.

    Labels are 0 or 1. Rows with a null id or label are dropped, an id with conflicting labels counts
    as toxic, and texts are deduplicated within each class. Sampling is deterministic and depends
    only on ids and texts. Without toxic examples the model scores every text below 0.5 and finds no
    spans.
    """
    configure_arrow_batch_size(docs.sparkSession)
    doc_labels = materialize(
        labels.select(
            named(doc_id).alias("id"), named(toxic).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_filters = [col("toxic"), ~col("toxic")]
    sampled_labels = [
        doc_labels.filter(in_class).orderBy(xxhash64("id"), "id").limit(max_rows)
        for in_class in class_filters
    ]
    examples = materialize(
        docs.select(named(doc_id).alias("id"), sanitized_text(text).alias("text"))
        .join(broadcast(sampled_labels[0].union(sampled_labels[1])), "id")
        .select("toxic", "text", xxhash64("text", "toxic").alias("draw"))
        .dropDuplicates(["draw"])
        .withColumn("size", octet_length("text"))
        .filter(col("size") <= max_bytes)
    )
    class_samples = []
    for in_class in class_filters:
        sorted_examples = (
            examples.filter(in_class).select("draw", "size").orderBy("draw")
        )
        sizes = sorted_examples.limit(max_rows).toArrow()
        sample_keys = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= max_bytes
        ]
        within_limits = col("draw") <= lit(
            int(sample_keys[-1]) if len(sample_keys) else None
        )
        class_samples.append(examples.filter(in_class & within_limits).toArrow())
    sample = pa.concat_tables(class_samples).sort_by("draw")
    n_toxic, n_total = doc_labels.agg(count_if("toxic"), count("*")).first()
    return fit_toxicity_model(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy(),
        (n_toxic + 1) / (n_total + 3),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and the `toxic_spans` of the full text.

    A span is a run of tokens with a toxic probability above 0.5, given as (start, end) code point
    offsets with an exclusive end. A text that is null or has no words scores 0. Rows are scored
    independently, including duplicates, and empty input gives empty output. Existing `score` and
    `toxic_spans` columns are replaced, and other columns pass through unchanged, including nulls.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        words = _WordFeatures(texts)
        marginals = model.marginals(words)
        scores = _sigmoid(
            _summarise_marginals(words, marginals) @ model.document_weights
        )
        return scores * (words.tokens.counts() > 0), _extract_toxic_spans(
            words, marginals > 0.5
        )

    schema = "score double, toxic_spans array<struct<start: long, end: long>>"
    return with_arrow_columns(docs, score_batch, schema, sanitized_text(text))


def fit_toxicity_model(
    texts: pa.Array, toxic: np.ndarray, base_rate: float
) -> ToxicityModel:
    """Fit to a stratified sample of labelled `texts` from a corpus with toxic fraction `base_rate`."""
    words = _WordFeatures(texts)
    tagger = _fit_tagger(words, _infer_tags(words, toxic))
    doc_features = _summarise_marginals(words, tagger.marginals(words))
    # Reweight the classes to match their proportions in the corpus.
    sample_weights = np.where(toxic, base_rate, 1 - base_rate) * len(toxic)
    sample_weights /= np.where(toxic, toxic.sum(), (~toxic).sum())
    prior = np.append(
        np.zeros(doc_features.shape[1] - 1), np.log(base_rate / (1 - base_rate))
    )

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = doc_features @ weights
        l2_grad = 0.1 * (weights - prior)
        value = (
            sample_weights @ (np.logaddexp(0, logits) - toxic * logits)
            + l2_grad @ (weights - prior) / 2
        )
        return (
            value,
            (sample_weights * (_sigmoid(logits) - toxic)) @ doc_features + l2_grad,
        )

    return replace(tagger, document_weights=minimise_lbfgs(loss, prior, steps=200))


def _infer_tags(words: _WordFeatures, toxic: np.ndarray) -> np.ndarray:
    """Infer token labels from document labels, using a noisy-OR model fitted with EM.

    Each feature has its own rate of making a document toxic. Features that merely co-occur with the
    real causes, such as benign words in a heavily duplicated toxic text, are explained away.
    """
    doc_word_keys = np.sort(words.owners << 32 | words.numbers)
    doc_indices, word_ids = np.divmod(
        doc_word_keys[np.diff(doc_word_keys, prepend=-1) != 0], 1 << 32
    )
    _, feature_indices = np.unique(words.features, return_inverse=True)

    def count_by_feature(
        word_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(
            feature_indices,
            np.bincount(word_ids, weights, words.n_distinct)[words.holders],
        )

    smoothed_counts = count_by_feature(word_ids) + 1
    doc_indices, word_ids = (
        doc_indices[toxic[doc_indices]],
        word_ids[toxic[doc_indices]],
    )
    support = count_by_feature(word_ids)
    rates = (support >= MIN_SUPPORT) * (support / smoothed_counts) ** 10
    for _ in range(100):
        doc_rates = np.bincount(
            doc_indices, words.per_word(rates[feature_indices])[word_ids], len(toxic)
        )
        posterior_scale = -1 / np.expm1(-doc_rates - 1e-3)
        rates = (
            rates
            * count_by_feature(word_ids, posterior_scale[doc_indices])
            / smoothed_counts
        )
    return (words.per_word(rates[feature_indices]) >= MIN_RATE)[words.numbers] & toxic[
        words.owners
    ]


def _fit_tagger(words: _WordFeatures, tags: np.ndarray) -> ToxicityModel:
    """Fit the CRF to `tags` by L2-penalised maximum likelihood, using only toxic words' features."""
    is_tagged = np.bincount(words.numbers, tags, words.n_distinct) > 0
    features = np.unique(words.features[is_tagged[words.holders]])
    prior = np.append(
        np.zeros(len(features)), [np.log((tags.sum() + 1) / (len(tags) + 2)), 0]
    )
    model = ToxicityModel(features, prior, document_weights=np.zeros(0))
    feature_indices = model.slots(words)

    def compute_sufficient_stats(
        token_marginals: np.ndarray, pair_marginals: np.ndarray
    ) -> np.ndarray:
        word_counts = np.bincount(words.numbers, token_marginals, words.n_distinct)
        feature_counts = np.bincount(
            feature_indices + 1, word_counts[words.holders], len(features) + 1
        )[1:]
        return np.append(
            feature_counts,
            [token_marginals.sum(), pair_marginals[words.continues[1:]].sum()],
        )

    observed = compute_sufficient_stats(tags, tags[1:] & tags[:-1])
    # Rescale the parameters so that rare and frequent features converge at a similar rate.
    scale = 1 / np.sqrt(observed + 1)

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        delta = params * scale
        posterior = forward_backward(
            *_compute_potentials(words, feature_indices, prior + delta)
        )
        value = (
            posterior.log_partition
            - observed @ (prior + delta)
            + 0.05 * (delta @ delta)
        )
        expected = compute_sufficient_stats(posterior.inside, posterior.continued)
        return value, (expected - observed + 0.1 * delta) * scale

    return replace(
        model,
        weights=prior + scale * minimise_lbfgs(loss, np.zeros(len(prior)), steps=30),
    )


def _compute_potentials(
    words: _WordFeatures, feature_indices: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    bias, transition = weights[-2:]
    scores = bias + words.per_word(
        np.where(feature_indices >= 0, weights[feature_indices], 0)
    )
    return scores[words.numbers], transition * words.continues


def _summarise_marginals(words: _WordFeatures, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: top-k marginals, log marginal sum, log token count and intercept."""
    token_counts = words.tokens.counts()
    candidates = np.flatnonzero(marginals > 0.01)
    candidates = candidates[
        np.lexsort((-marginals[candidates], words.owners[candidates]))
    ]
    doc_indices = words.owners[candidates]
    ranks = np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
    top_marginals = np.zeros((len(token_counts), TOP_K_MARGINALS))
    is_top_k = ranks < TOP_K_MARGINALS
    top_marginals[doc_indices[is_top_k], ranks[is_top_k]] = marginals[
        candidates[is_top_k]
    ]
    marginal_sums = segment_sum(marginals, words.tokens.bounds)
    return np.column_stack(
        [
            top_marginals,
            np.log1p(marginal_sums),
            np.log1p(token_counts),
            np.ones(len(token_counts)),
        ]
    )


def _extract_toxic_spans(words: _WordFeatures, is_toxic: np.ndarray) -> pa.Array:
    extends_span = np.append(is_toxic & np.roll(is_toxic, 1) & words.continues, False)
    first_tokens = np.flatnonzero(is_toxic & ~extends_span[:-1])
    last_tokens = np.flatnonzero(is_toxic & ~extends_span[1:])
    tokens = words.tokens
    continuation_bytes = np.flatnonzero(~words.texts.char_starts())
    doc_start, start, end = (
        byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
        for byte_offsets in (
            words.texts.bounds[words.owners[first_tokens]],
            tokens.starts[first_tokens],
            tokens.ends[last_tokens],
        )
    )
    spans = pa.StructArray.from_arrays(
        [start - doc_start, end - doc_start], ["start", "end"]
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(first_tokens, tokens.bounds), spans
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
