"""Tests for quality signals against brute force, and for the label model against known accuracies and labels."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.llm.jobs import quality_rules
from forecourt.llm.label_model import fit_label_model
from forecourt.llm.quality_rules import RULES, evaluate_quality, measure_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    split_words,
)


def counted_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_signal_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aa😀|é  \n\r", k=rng.randrange(150))) for _ in range(400)
    ]
    results = collect_sorted(measure_quality(make_documents_df(spark, texts)))
    counts = [
        (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        for row in results
    ]
    assert counts == list(map(counted_by_brute_force, texts))


def test_label_model_recovers_accuracies_from_unlabeled_votes(spark):
    rng = np.random.default_rng(2)
    accuracy_on_good = [0.99, 0.95, 0.9, 0.97, 0.6]
    accuracy_on_bad = [0.5, 0.9, 0.8, 0.7, 0.45]
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    votes_df = spark.createDataFrame(pd.DataFrame(votes, columns=list("abcde")))
    model = fit_label_model(votes_df, [F.col(name) for name in "abcde"])
    assert np.hstack(model) == pytest.approx(
        [0.7, *accuracy_on_good, *accuracy_on_bad], abs=0.02
    )


def test_rejects_corrupted_documents_but_tolerates_one_negative_vote(spark):
    # Synthetic texts, deliberately corrupted.
    corrupted = [
        generate_text(1, 80).replace(" ", " | "),
        generate_text(2, 80).upper(),
        generate_text(3, 80).replace(" ", "$$$ "),
    ]
    unpunctuated = generate_text(4, 400).replace(".", "")
    texts = [
        *corrupted,
        unpunctuated,
        *[generate_text(i, 60 + i) for i in range(5, 60)],
    ]
    evaluated_df = evaluate_quality(measure_quality(make_documents_df(spark, texts)))
    results = collect_sorted(
        evaluated_df.withColumn(
            "objections", sum((rule.vote() < 0).cast("int") for rule in RULES)
        )
    )
    assert not any(row.base_failed for row in results)
    assert [row.kept for row in results] == [False] * 3 + [True] * 56
    assert results[3].objections == 1


def test_hard_thresholds_are_exact_and_other_clean_documents_are_kept(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        half_repeated.replace(generate_text(2, 30), generate_text(2, 29)),
        None,
    ]
    results = collect_sorted(
        evaluate_quality(measure_quality(make_documents_df(spark, texts)))
    )
    assert [row.base_failed for row in results] == [True, False, False, True, True]
    assert all(row.kept != row.base_failed for row in results)


def test_predictions_match_held_out_labels(spark, corpus_dir, sample):
    pairs = zip(collect_sorted(quality_rules(spark, corpus_dir)), sample, strict=True)
    is_correct = [
        row.kept == doc["quality"]
        for row, doc in pairs
        if doc["quality"] is not None and row.n_words >= 50
    ]
    assert np.mean(is_correct) > 0.99
