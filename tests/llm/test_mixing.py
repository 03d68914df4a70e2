"""Tests for source mixing targets and copy counts against hand-computed values."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm.jobs import source_mix
from forecourt.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.building import to_multiset, rows_of
from tests.llm.corpus import collect_sorted, split_words


def make_source_documents(spark, counts):
    """Build a DataFrame with the given number of two-word documents per source."""
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(doc_id, "two\twords", source) for doc_id, source in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs = make_source_documents(
        spark, dict.fromkeys([None, "😀", "￮", "a", "Z", ""], 2)
    )
    assert rows_of(assign_cyclic_weights(docs, (1, 2, 3))) == to_multiset(
        ("", 1), ("Z", 2), ("a", 3), ("￮", 1), ("😀", 2), (None, 3)
    )


def test_redistributes_excess_budget_from_capped_sources(spark):
    # With a 2,000-word budget, source a hits its cap immediately; b does only after a's excess is redistributed.
    docs = make_source_documents(
        spark, {"a": 10, "b": 90, "c": 500, None: 350, "unweighted": 50, "wordless": 5}
    )
    docs = docs.withColumn(
        "text", F.when(~F.col("source").eqNullSafe("wordless"), F.col("text"))
    )
    plan_df = plan_mix(
        docs,
        make_weights_df(
            spark, {"a": 4, "b": 2, "c": 1, None: 3, "wordless": 5, "absent": 9}
        ),
    )
    targets = {row.source: row.target for row in plan_df.collect()}
    assert targets == pytest.approx(
        {"a": 60, "b": 540, "c": 350, None: 1050, "unweighted": 0, "wordless": 0}
    )
    assert set(rows_of(plan_df, "source", "copies")) == {
        *[
            ("a", 3),
            ("b", 3),
            ("c", 0),
            ("c", 1),
            (None, 1),
            (None, 2),
            ("unweighted", 0),
            ("wordless", 0),
        ]
    }


def test_all_sources_reach_cap_when_budget_exceeds_capacity(spark):
    mixed_df = mix_sources(
        make_source_documents(spark, {"a": 1, "b": 2}),
        make_weights_df(spark, {"a": 1, "b": 1}),
        share=10,
    )
    assert rows_of(mixed_df, "doc_id", "copy") == to_multiset(
        *[(doc_id, copy) for doc_id in range(3) for copy in (1, 2, 3)]
    )


def test_single_seed_samples_extra_copy_at_fractional_rate(spark):
    docs = make_source_documents(spark, {"a": 10_000, "b": 10_000})
    weights = make_weights_df(spark, {"a": 13, "b": 7})
    copies = rows_of(mix_sources(docs, weights, seeds=[5]), "source", "copy")
    assert copies == pytest.approx(
        {("a", 1): 10_000, ("a", 2): 3000, ("b", 1): 7000}, abs=150
    )


def test_report_matches_emitted_counts_regardless_of_row_order(
    spark, corpus_dir, sample
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").repartition(5)
    copy_counts = rows_of(
        mix_sources(docs, assign_cyclic_weights(docs, (1, 2, 3))), "doc_id"
    )
    word_counts = Counter()
    for row, doc in zip(
        collect_sorted(source_mix(spark, corpus_dir)), sample, strict=True
    ):
        assert row.size == len(split_words(doc["text"]))
        assert row.taken == copy_counts[row.doc_id,] * row.size <= 3 * row.size
        word_counts[doc["source"], row.target] += row.taken
    assert all(
        count == pytest.approx(target, rel=0.1)
        for (_, target), count in word_counts.items()
    )
