"""Test the array helpers against pure Python reference implementations."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.arrays import first_occurrence_indices, mix64, rabin_karp
from forecourt.llm.svm import Example, fit_svm
from forecourt.llm.texts import SLICE_ROWS, Words, iter_slices
from tests.llm.corpus import split_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é😀 \n ", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array(texts, pa.string()))
    assert words.sizes.tolist() == [len(split_words(text)) for text in texts]
    expected_words = [word for text in texts for word in split_words(text)]
    assert first_occurrence_indices(words.hashes()).tolist() == [
        expected_words.index(word) for word in expected_words
    ]


def test_long_word_hashes_depend_on_chunk_order():
    chunks = ["aaaaaaaa", "bbbbbbbb", "cccccccc"]
    text = " ".join(a + b + c for a in chunks for b in chunks for c in chunks)
    assert len(set(Words(pa.array([text])).hashes())) == 27


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 5))
def test_rolling_hashes_match_iff_windows_are_equal(tokens, width):
    starts = np.arange(max(len(tokens) - width + 1, 0))
    hashes = rabin_karp(mix64(np.array(tokens, int)), starts, width)
    for a, b in combinations(starts, 2):
        assert (hashes[a] == hashes[b]) == (
            tokens[a : a + width] == tokens[b : b + width]
        )


def test_slices_preserve_texts_and_respect_row_limit():
    texts = ["x" * 3_000_000, *[None] * 5000, "y" * 100, *[""] * 5000]
    batches = list(iter_slices(pa.array(texts)))
    assert [text for batch in batches for text in batch.to_pylist()] == texts
    assert max(map(len, batches)) <= SLICE_ROWS


def test_coordinate_descent_matches_grid_search_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 2))
    labels = np.where(points @ [1, -2] + rng.normal(size=40) > 0.5, 1, -1)

    def objective(coefficients):
        margins = labels * (coefficients @ np.column_stack([points, np.ones(40)]).T)
        return (coefficients**2).sum(axis=-1) / 2 + np.maximum(1 - margins, 0).sum(
            axis=-1
        )

    weights, bias = fit_svm(
        [Example(np.arange(2), point) for point in points], labels > 0, 2, cost=1.0
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-3, 3, 61)] * 3), axis=-1)
    assert objective(np.append(weights, bias)) < 1.02 * objective(grid).min()
