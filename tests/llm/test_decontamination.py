"""Test benchmark contamination detection with synthetic documents and questions."""

import re

from pyspark.sql import functions as F

from forecourt.llm.decontamination import drop_contaminated, find_benchmark_leaks
from forecourt.llm.jobs import benchmark_leaks
from tests.building import to_multiset, read_rows, rows_of
from tests.llm.corpus import make_documents_df, collect_sorted, generate_text

QUESTION_TEMPLATE = (
    "{} walks {} with {} and then rests for {}. How far does {} walk before {} rests?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", "5 km", "Boris", "20 minutes", "Anna", "she"
)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, "Which river is the longest one?"),
    (3, "Yes, please."),
    (4, "12 + 7 * 3 - 8 / 2 + 40 - 6 * 5 + 91 - 17"),
    (5, None),
    (6, ""),
    (7, ORIGINAL_QUESTION),
]


def test_detects_copies_and_consistent_substitutions(spark):
    cases = {
        ORIGINAL_QUESTION: [1],
        ORIGINAL_QUESTION.upper().replace(" ", "\n "): [1],
        ORIGINAL_QUESTION.title(): [1],
        ORIGINAL_QUESTION.lower().replace("5", "6").replace("20", "30"): [1],
        QUESTION_TEMPLATE.format(
            "Carl", "1,250.5 miles", "Dora Lee", "two hours", "Carl", "he"
        ): [1],
        QUESTION_TEMPLATE.format(
            "Émile", "7m", "Zoë", "twenty-one days", "Émile", "he"
        ): [1],
        # Inconsistent substitutions: one name maps to two, then two names map to one.
        QUESTION_TEMPLATE.format("Carl", "9 km", "Dora", "3 hours", "Egon", "he"): [],
        QUESTION_TEMPLATE.format("Carl", "9 km", "Carl", "3 hours", "Carl", "he"): [],
        "Anna walks 5 km with Boris and then goes home.": [],
        "which river is the longest one": [2],
        "Yes, please.": [],
        BENCHMARK_ITEMS[3][1]: [4],
        "1 + 2 * 3 - 4 / 5 + 6 - 7 * 8 + 9 - 10": [],
    }
    texts = [
        f"{generate_text(i, 30)} {text} {generate_text(-i, 30)}"
        for i, text in enumerate(cases)
    ] + ["yes please", None]
    actual = collect_sorted(
        find_benchmark_leaks(
            make_documents_df(spark, texts),
            make_documents_df(spark, BENCHMARK_ITEMS, "item_id"),
        )
    )
    assert [row.item_ids for row in actual] == [*cases.values(), [3], []]
    assert all(row.contaminated == bool(row.item_ids) for row in actual)
    assert actual[3].n_verbatim_windows == 0 < actual[3].n_template_windows


def test_detects_slot_heavy_items_with_substituted_values(spark):
    items = [
        (1, "What is 15% of $240 plus 30% of $80?"),
        (2, "What is 12 + 7 * 3 - 8 / 2 + 40 - 6 * 5 + 12?"),
        (3, "Is 5 km over 3 miles?"),
        (
            4,
            "Mix 2 kg, 3 kg or 4 kg with 5 l, 6 l or 7 l for 8 min, 9 min or 10 min at 11°, 12° or 13°.",
        ),
        (5, "Anna, Boris, Carl, Dora and Egon"),
    ]
    cases = {
        "What is 20% of $360 plus 45% of $90?": [1],
        "What is 20% of $360 plus 45% of €90?": [],
        "What is 20% of $360 minus 45% of $90?": [],
        "What is 1 + 2 * 3 - 4 / 5 + 6 - 7 * 8 + 1?": [2],
        "What is 1 + 2 * 3 - 4 / 5 + 6 - 7 * 8 + 9?": [],
        "Is 9 feet over 2 yards?": [3],
        "1 g or 2 g with 3 ml, 4 ml or 5 ml for 6 h, 7 h or 8 h.": [4],
        "Fay, Gus, Hal, Ida and Jo": [],
        items[4][1]: [5],
    }
    texts = [
        f"{generate_text(i, 30)} {text} {generate_text(-i, 30)}"
        for i, text in enumerate(cases)
    ] + list(cases)
    actual = collect_sorted(
        find_benchmark_leaks(
            make_documents_df(spark, texts), make_documents_df(spark, items, "item_id")
        )
    )
    assert [row.item_ids for row in actual] == [*cases.values()] * 2


def test_items_sharing_a_template_are_matched_by_their_own_slots(spark):
    items = [
        (1, ORIGINAL_QUESTION),
        (
            2,
            QUESTION_TEMPLATE.format(
                "Anna", "5 km", "Boris", "20 minutes", "Boris", "he"
            ),
        ),
    ]
    docs = make_documents_df(
        spark,
        [QUESTION_TEMPLATE.format("Carl", "9 km", "Dora", "3 hours", "Dora", "she")],
    )
    assert find_benchmark_leaks(
        docs, make_documents_df(spark, items, "item_id")
    ).first().item_ids == [2]


def test_duplicate_rows_and_items_do_not_inflate_window_counts(spark):
    def count_windows(n_copies):
        leaks_df = find_benchmark_leaks(
            make_documents_df(spark, BENCHMARK_ITEMS[:1] * n_copies),
            make_documents_df(spark, BENCHMARK_ITEMS[:1] * n_copies, "item_id"),
        )
        return set(rows_of(leaks_df, "n_verbatim_windows", "n_template_windows"))

    # The question has 20 tokens, giving 11 windows of 10 tokens.
    assert count_windows(1) == count_windows(3) == {(11, 11)}


def test_null_id_item_still_matches_and_empty_benchmark_drops_nothing(spark):
    docs = make_documents_df(
        spark,
        [(1, ORIGINAL_QUESTION), (1, "clean"), (None, ORIGINAL_QUESTION), (None, None)],
    )
    null_id_benchmark = make_documents_df(spark, [(None, ORIGINAL_QUESTION)], "item_id")
    assert rows_of(drop_contaminated(docs, null_id_benchmark)) == to_multiset(
        (1, "clean"), (None, None)
    )
    assert rows_of(drop_contaminated(docs, null_id_benchmark.limit(0))) == rows_of(docs)


def test_skewed_join_key_is_split_across_partitions_without_broadcast(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    setting("spark.sql.leafNodeDefaultParallelism", 8)
    docs = make_documents_df(
        spark, [(None, generate_text(1, 120))] * 8000 + [(1, ORIGINAL_QUESTION)]
    )
    clean_df = drop_contaminated(
        docs, make_documents_df(spark, BENCHMARK_ITEMS, "item_id")
    )
    rows_per_partition = rows_of(
        clean_df.select(F.spark_partition_id().alias("task"), "text")
    )
    assert rows_per_partition.total() == 8000
    assert max(rows_per_partition.values()) < 4000


def test_sample_leaks_match_brute_force(spark, corpus_dir, sample):
    def extract_ngrams(text):
        tokens = re.findall(r"[^\W\d_]+|\d+", text.lower())
        return {tuple(tokens[i : i + 10]) for i in range(len(tokens) - 9)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_rows(corpus_dir, "benchmark"))
    )
    expected = [
        not benchmark_ngrams.isdisjoint(extract_ngrams(doc["text"])) for doc in sample
    ]
    assert any(expected)
    assert [
        row.contaminated for row in collect_sorted(benchmark_leaks(spark, corpus_dir))
    ] == expected
