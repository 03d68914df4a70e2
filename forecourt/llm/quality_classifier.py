"""Score document quality using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    to_list_array,
    from_list_array,
    mix64,
    rabin_karp,
    run_starts,
    window_starts,
)
from forecourt.llm.bit_filter import build_bloom_filter
from forecourt.llm.svm import Example, fit_svm, logistic, sample_examples
from forecourt.llm.texts import Words, iter_slices, make_text_udf
from forecourt.sources.scratch import materialize

_FEATURE_BITS = 20
_FEATURES = 1 << _FEATURE_BITS
_WORD_NGRAMS, _SHAPE_NGRAMS = (1, 2), (1, 2, 3)
# N-grams that occur in fewer labelled documents would only let the SVM overfit to those documents.
_MIN_DOC_FREQUENCY = 3
_CALIBRATION_EVERY, _NEWTON_STEPS = 5, 50


def _build_byte_shape_table() -> np.ndarray:
    """Build a byte-to-shape lookup table: digits map to "0", uppercase to "A", lowercase and non-ASCII to "a"."""
    shapes = np.arange(256, dtype=np.uint32)
    shapes[ord("0") : ord("9") + 1] = ord("0")
    shapes[ord("A") : ord("Z") + 1] = ord("A")
    shapes[ord("a") : ord("z") + 1] = shapes[128:] = ord("a")
    return shapes


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashed features for each text's distinct word and word-shape n-grams.

    A shape encodes how a word begins and ends and whether it repeats the previous word, so it generalises to
    unseen words.
    """
    words = Words(texts)
    byte_shapes = _build_byte_shape_table()
    hashes = words.hashes()
    start_shapes = byte_shapes[words.data[words.starts]]
    end_shapes = byte_shapes[words.data[words.ends - 1]]
    shapes = mix64(start_shapes << 9 | end_shapes << 1 | words.echoes(hashes))
    keys = []
    for tokens, widths in ((hashes, _WORD_NGRAMS), (shapes, _SHAPE_NGRAMS)):
        for width in widths:
            starts, rows = window_starts(words.sizes, width)
            features = (rabin_karp(tokens, starts, width) >> 64 - _FEATURE_BITS).astype(
                np.int32
            )
            keys.append(rows << _FEATURE_BITS | features)
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[run_starts(sorted_keys)]
    return distinct_keys >> _FEATURE_BITS, distinct_keys & _FEATURES - 1


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    rows, features = _extract_features(texts)
    return to_list_array(features, np.bincount(rows, minlength=len(texts)))


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that have a `label`. A Bloom filter prunes unlabelled texts before the shuffle."""
    id_hash = F.xxhash64(F.col("doc_id").cast("bigint"))
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = materialize(
        labels_by_doc.agg(F.min("quality").cast("int").alias("label"))
    )
    may_be_labelled = build_bloom_filter(doc_labels.select(id_hash.alias("hash")))

    @F.arrow_udf("boolean")
    def passes_bloom_filter(hashes: pa.Array) -> pa.Array:
        return pa.array(may_be_labelled(hashes.to_numpy()))

    candidate_docs = docs.select("doc_id", "text").filter(passes_bloom_filter(id_hash))
    return materialize(candidate_docs.join(doc_labels, "doc_id"), free_shuffles=True)


def _count_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each feature's document frequency per class (`bad`, `good`) within a partition."""
    counts = np.zeros(2 * _FEATURES, np.int64)
    for batch in batches:
        labels = batch["label"].to_numpy().astype(np.intp)
        for texts in iter_slices(batch["text"]):
            rows, features = _extract_features(texts)
            np.add.at(counts, labels[rows] * _FEATURES + features, 1)
            labels = labels[len(texts) :]
    neg_counts, pos_counts = counts.reshape(2, -1)
    seen = np.flatnonzero(neg_counts + pos_counts)
    yield pa.record_batch(
        {
            "feature": seen.astype(np.int32),
            "bad": neg_counts[seen],
            "good": pos_counts[seen],
        }
    )


def _compute_log_count_ratios(labelled_docs: DataFrame) -> np.ndarray:
    """Compute each feature's naive Bayes log-count ratio of good to bad documents over all labelled rows."""
    partial_counts = labelled_docs.select("label", "text").mapInArrow(
        _count_doc_frequencies, "feature int, bad long, good long"
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    feature_counts = totals.filter(
        F.col("bad") + F.col("good") >= _MIN_DOC_FREQUENCY
    ).toArrow()
    features, neg_counts, pos_counts = (
        column.to_numpy() for column in feature_counts.columns
    )
    # Smooth in proportion to each class's share of the counts so that rare features stay neutral.
    pos_share = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    ratios = np.zeros(_FEATURES, np.float32)
    ratios[features] = np.log(
        (pos_counts / pos_share + 2) / (neg_counts / (1 - pos_share) + 2)
    )
    return ratios


def _fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds (Platt scaling)."""
    targets = np.where(
        is_positive,
        (is_positive.sum() + 1) / (is_positive.sum() + 2),
        1 / ((~is_positive).sum() + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # Weak L2 regularisation towards the uncalibrated margin keeps the fit well defined with few or no rows.
    prior = np.array([2.0, 0.0])
    reg_strength = 0.1
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        fitted = logistic(inputs @ coefficients)
        gradient = inputs.T @ (sample_weights * (fitted - targets)) + reg_strength * (
            coefficients - prior
        )
        hessian = (
            inputs.T * sample_weights * fitted * (1 - fitted)
        ) @ inputs + reg_strength * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients


class QualityModel(NamedTuple):
    """Log-count ratios, plus the weights and bias that map scaled binary features to log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.Array:
        rows, features = (
            indices.astype(np.intp) for indices in _extract_features(texts)
        )
        values = self.ratios[features]
        norms = np.sqrt(1 + np.bincount(rows, values * values, len(texts)))
        dot_products = np.bincount(rows, values * self.weights[features], len(texts))
        return pa.array(logistic(dot_products / norms + self.bias))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12000,
    max_bytes: int = 48 << 20,
    cost: float = 1.0,
) -> QualityModel:
    """Train a model on the documents with a quality of 0 or 1 in `labels` (`doc_id`, `quality`).

    Log-count ratios are computed over all labelled documents. The SVM is fitted on a deterministic sample of
    at most `max_rows` untruncated texts and about `max_bytes`, with a fifth held out to calibrate its margins.
    Null labels and ids are ignored, and conflicting labels resolve to 0. With no labels, every score is 0.5.
    """
    labelled_docs = _join_labels(docs, labels)
    ratios = _compute_log_count_ratios(labelled_docs)
    features_udf = make_text_udf(_extract_feature_lists, "array<int>")
    sample = sample_examples(labelled_docs, features_udf("text"), max_rows, max_bytes)

    def scale_features(features: np.ndarray) -> Example:
        values = ratios[features]
        return Example(features, values / np.sqrt(1 + values @ values))

    examples = [
        scale_features(features) for features in from_list_array(sample["example"])
    ]
    is_positive = sample["label"].to_numpy() == 1
    rates = sample["rate"].to_numpy()
    is_holdout = np.arange(len(examples)) % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
    weights, bias = fit_svm(
        [examples[i] for i in np.flatnonzero(~is_holdout)],
        is_positive[~is_holdout],
        _FEATURES,
        cost,
    )
    margins = [
        weights[examples[i].features] @ examples[i].values + bias
        for i in np.flatnonzero(is_holdout)
    ]
    slope, intercept = _fit_platt_scaling(
        np.array(margins),
        is_positive[is_holdout],
        rates.max(initial=0) / rates[is_holdout],
    )
    return QualityModel(
        ratios, (slope * weights).astype(np.float32), float(slope * bias + intercept)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability that a document is high quality, based only on its full text.

    Null and empty texts have no n-grams, so their score depends only on the model's bias. Duplicate rows get
    the same score, empty input returns no rows, and other columns pass through, including nulls. The model
    sent to the executors has a fixed size of 8 MB.
    """
    return docs.withColumn("score", make_text_udf(model.score, "double")("text"))
