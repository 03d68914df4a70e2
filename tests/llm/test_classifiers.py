"""Test the accuracy of the language and quality classifiers on held-out documents."""

import zlib

import numpy as np
from pyspark.sql import functions as F

from forecourt.llm.jobs import language_id, quality_classifier
from forecourt.llm.languages import fit_language_model, identify_languages
from forecourt.llm.quality_classifier import fit_quality_model, score_quality
from forecourt.llm.svm import sample_examples
from tests.llm.corpus import (
    make_documents_df,
    collect_sorted,
    generate_text,
    write_corpus,
)

# Synthetic languages. The three Slavic ones differ by a single syllable.
SYLLABLES = {
    "cs": "za vo pre ski do ne řa",
    "sk": "za vo pre ski do ne ľa",
    "pl": "za vo pre ski do ne ła",
    "it": "ci lla zzo ne gli tto",
    "unlisted": "ка ро ми ту сэ",
}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir, sample):
    pairs = list(
        zip(collect_sorted(language_id(spark, corpus_dir)), sample, strict=True)
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row, _ in pairs
    )
    assert (
        np.mean([row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out])
        > 0.98
    )


def test_distinguishes_similar_languages_within_a_family(spark):
    rows = [
        (i, generate_text(i, 40, syllables), code)
        for code, syllables in SYLLABLES.items()
        for i in range(40)
    ]
    model = fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    assert model.between_families.classes == ["Romance", "Slavic", "unlisted"]
    test_texts = [
        generate_text(f"new{i}", 40, syllables).upper()
        for syllables in SYLLABLES.values()
        for i in range(10)
    ]
    predictions = collect_sorted(
        identify_languages(
            make_documents_df(spark, [*test_texts, None, "", "12 + 3 ́"]), model
        )
    )
    assert [row.lang_pred for row in predictions] == [
        code for code in SYLLABLES for _ in range(10)
    ] + ["und"] * 3
    assert {row.family_pred for row in predictions[:30]} == {"Slavic"}
    assert {(row.score, row.family_pred) for row in predictions[-3:]} == {(0, None)}
    assert (
        collect_sorted(
            identify_languages(make_documents_df(spark, test_texts[7:8]), model)
        )[0].score
        == predictions[7].score
    )


def test_quality_classifier_accuracy_on_held_out_documents(spark, corpus_dir, sample):
    pairs = list(
        zip(collect_sorted(quality_classifier(spark, corpus_dir)), sample, strict=True)
    )
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row, _ in pairs
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row, doc in pairs
            if row.held_out and doc["quality"] == label
        ]
        assert np.mean(correct) > 0.9


def test_quality_model_learns_from_word_order(spark):
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(i, 12)} {'well not' if i % 2 else 'not well'}" + " so"
            for i in range(300)
        ],
    )
    labels = docs.filter("doc_id < 200").select(
        "doc_id", (F.col("doc_id") % 2).alias("quality")
    )
    predictions = collect_sorted(score_quality(docs, fit_quality_model(docs, labels)))[
        200:
    ]
    assert [round(row.score) for row in predictions] == [0, 1] * 50


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def run_classifiers(held_out_lang, held_out_quality):
        docs = [
            (i, generate_text(i, 20), held_out_lang if is_held_out(i) else "ab"[i % 2])
            for i in range(60)
        ]
        labels = [(i, held_out_quality if is_held_out(i) else i % 2) for i in range(60)]
        source_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return collect_sorted(language_id(spark, source_dir)), collect_sorted(
            quality_classifier(spark, source_dir)
        )

    assert run_classifiers("a", 0) == run_classifiers("c", 1)


def test_models_return_defaults_without_training_data(spark):
    docs = make_documents_df(spark, ["some words"]).withColumn(
        "lang", F.lit(None).cast("string")
    )
    assert identify_languages(docs, fit_language_model(docs)).first().lang_pred == "und"
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    assert score_quality(docs, fit_quality_model(docs, labels)).first().score == 0.5


def test_sampling_respects_row_limit_and_keeps_all_minority_class_rows(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id < 7) AS label"
    )
    labels = sample_examples(df, F.col("text"), max_rows=100, max_bytes=1 << 20)[
        "label"
    ].to_pylist()
    assert labels.count(1) == 7 and 30 < len(labels) <= 100
