"""Hierarchical language identification: predict the family first, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    to_list_array,
    to_struct_array,
    from_list_array,
    parent_indices,
    run_starts,
)
from forecourt.llm.documents import add_struct_fields
from forecourt.llm.svm import Example, fit_svm, logistic, sample_examples
from forecourt.llm.texts import ACCENT, LOWER, Characters, decode_texts, make_text_udf

UNDETERMINED = "und"

# ISO 639 codes of closely related languages. A language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Baltic": ("lt", "lv"),
    "Finnic": ("et", "fi"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Indo-Aryan": ("hi", "mr", "ne"),
    "Malayic": ("id", "ms"),
}

_FEATURE_BITS = 16
_LONGEST_NGRAM = 4
_HASH_FACTOR = 0x9E3779B1
# Each SVM takes 256 kB, so the model sent to the executors stays within 256 MB.
_MAX_MACHINES = 1024
# Lengths, in words, of the excerpts that augment each full text so the SVMs also train on short inputs.
_EXCERPT_WORDS = (2, 4, 12)
# Log odds per unit of margin: a text exactly on an SVM's margin gets a confidence of 0.98.
_SCORE_SCALE = 4


class _SparseVectors(NamedTuple):
    """Sparse unit vectors in coordinate (COO) format, one vector per text."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def _vectorize(characters: Characters) -> _SparseVectors:
    """Compute the square roots of relative n-gram frequencies within words, including word boundaries."""
    is_letter = characters.kinds >= ACCENT
    code_points = np.where(is_letter, characters.lower, ord(" "))
    row_bits = parent_indices(characters.sizes).astype(np.uint32) << _FEATURE_BITS
    hashes = code_points * _HASH_FACTOR
    is_valid = is_letter
    keys = []
    for offset in range(_LONGEST_NGRAM):
        if offset:
            hashes = (hashes[:-1] ^ code_points[offset:]) * _HASH_FACTOR
            is_valid = (
                is_valid[:-1] | is_letter[1:]
                if offset == 1
                else is_valid[:-1] & is_letter[offset - 1 : -1]
            )
        keys.append((row_bits[: len(hashes)] | hashes >> 32 - _FEATURE_BITS)[is_valid])
    sorted_keys = np.sort(np.concatenate(keys))
    starts = run_starts(sorted_keys)
    unique_keys = sorted_keys[starts].astype(np.intp)
    counts = np.diff(starts, append=len(sorted_keys))
    rows = unique_keys >> _FEATURE_BITS
    features = unique_keys & (1 << _FEATURE_BITS) - 1
    return _SparseVectors(
        rows, features, np.sqrt(counts / np.bincount(rows, counts)[rows])
    )


class OneVsOneClassifier:
    """A multiclass classifier that fits one SVM per pair of classes and predicts the class with most votes."""

    def __init__(self, examples: Sequence[Example], labels: Sequence[str], cost: float):
        self.classes = sorted(set(labels))
        self._machines = {}
        for (a, class_a), (b, class_b) in combinations(enumerate(self.classes), 2):
            example_indices = [
                i for i, label in enumerate(labels) if label in (class_a, class_b)
            ]
            is_positive = [labels[i] == class_a for i in example_indices]
            weights, bias = fit_svm(
                [examples[i] for i in example_indices],
                is_positive,
                1 << _FEATURE_BITS,
                cost,
            )
            self._machines[a, b] = weights.astype(np.float32), bias

    def play(
        self, vectors: _SparseVectors, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted class and its lowest pairwise confidence, which also breaks ties."""
        votes = np.zeros((len(self.classes), n_texts))
        min_margins = np.full((len(self.classes), n_texts), np.inf)
        for (a, b), (weights, bias) in self._machines.items():
            margin = (
                np.bincount(
                    vectors.rows, weights[vectors.features] * vectors.values, n_texts
                )
                + bias
            )
            for class_index, class_margin in ((a, margin), (b, -margin)):
                votes[class_index] += class_margin > 0
                min_margins[class_index] = np.minimum(
                    min_margins[class_index], class_margin
                )
        confidence = logistic(_SCORE_SCALE * min_margins)
        predicted_indices = np.argmax(2 * votes + confidence, axis=0)
        return (
            np.array(self.classes, object)[predicted_indices],
            confidence[predicted_indices, np.arange(n_texts)],
        )


class LanguageModel(NamedTuple):
    between_families: OneVsOneClassifier
    within_family: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> pa.Array:
        characters = Characters(decode_texts(texts))
        n_texts = len(texts)
        languages = np.full(n_texts, UNDETERMINED, object)
        scores = np.zeros(n_texts)
        families = np.full(n_texts, None, object)
        if self.within_family:
            vectors = _vectorize(characters)
            families, family_confidence = self.between_families.play(vectors, n_texts)
            families[characters.count(characters.kinds >= LOWER) == 0] = None
            for family in set(families) - {None}:
                in_family = families == family
                family_vectors = _SparseVectors(
                    *(array[in_family[vectors.rows]] for array in vectors)
                )
                predictions, confidence = self.within_family[family].play(
                    family_vectors, n_texts
                )
                languages[in_family], scores[in_family] = (
                    predictions[in_family],
                    (family_confidence * confidence)[in_family],
                )
        languages = pa.array(languages, pa.string())
        families = pa.array(families, pa.string())
        return to_struct_array(lang_pred=languages, score=scores, family_pred=families)


def _build_training_examples(texts: pa.Array) -> pa.Array:
    augmented_texts = []
    for text in decode_texts(texts):
        words = text.split()
        starts = (
            len(words) * i // len(_EXCERPT_WORDS) for i in range(len(_EXCERPT_WORDS))
        )
        augmented_texts += [
            text,
            *(
                " ".join(words[start : start + size])
                for start, size in zip(starts, _EXCERPT_WORDS)
            ),
        ]
    rows, features, values = _vectorize(Characters(augmented_texts))
    sizes = np.bincount(rows, minlength=len(augmented_texts))
    features = to_list_array(features.astype(np.int32), sizes)
    values = to_list_array(values.astype(np.float32), sizes)
    return to_list_array(
        to_struct_array(features=features, values=values),
        np.full(len(texts), 1 + len(_EXCERPT_WORDS)),
    )


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_rows: int = 4000,
    max_bytes: int = 16 << 20,
    cost: float = 1.0,
) -> LanguageModel:
    """Train on the documents that have a non-null `lang` and at least one letter in `text`.

    The SVMs are fitted on a deterministic sample of at most `max_rows` full texts and about `max_bytes`,
    split equally across languages. If no documents are eligible, the model has no classes.
    """
    eligible_docs = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    labelled = eligible_docs.select("doc_id", "text", F.col("lang").alias("label"))
    featurize_udf = make_text_udf(
        _build_training_examples,
        "array<struct<features: array<int>, values: array<float>>>",
    )
    sample = sample_examples(labelled, featurize_udf("text"), max_rows, max_bytes)
    vectors = sample["example"].combine_chunks().flatten()
    examples = list(
        map(
            Example,
            from_list_array(vectors.field("features")),
            from_list_array(vectors.field("values")),
        )
    )
    languages = [
        label
        for label in sample["label"].to_pylist()
        for _ in range(1 + len(_EXCERPT_WORDS))
    ]

    family_by_language = {
        code: family for family, codes in families.items() for code in codes
    }
    family_labels = [
        family_by_language.get(language, language) for language in languages
    ]
    indices_by_family = {
        family: [i for i, label in enumerate(family_labels) if label == family]
        for family in set(family_labels)
    }
    class_counts = [
        len(indices_by_family),
        *(
            len({languages[i] for i in indices})
            for indices in indices_by_family.values()
        ),
    ]
    if sum(comb(count, 2) for count in class_counts) > _MAX_MACHINES:
        raise ValueError(
            f"These languages need over {_MAX_MACHINES} machines; group them into families."
        )
    language_classifiers = {
        family: OneVsOneClassifier(
            [examples[i] for i in indices], [languages[i] for i in indices], cost
        )
        for family, indices in indices_by_family.items()
    }
    return LanguageModel(
        OneVsOneClassifier(examples, family_labels, cost), language_classifiers
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1 and `family_pred`, based only on each document's full text.

    Null, empty and letterless texts get `und` with score 0 and a null family, as does every text if the
    model has no classes. Exact ties go to the label that sorts first. Duplicate rows get identical results,
    empty input returns no rows, and other columns pass through, including null values.
    """
    predict_udf = make_text_udf(
        model.predict, "lang_pred string, score double, family_pred string"
    )
    return add_struct_fields(docs, predict_udf("text"))
