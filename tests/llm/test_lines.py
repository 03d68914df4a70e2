"""Tests for patience diff and cross-document deduplication of line blocks."""

import random
from difflib import SequenceMatcher
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.lines import remove_common_blocks
from forecourt.llm.patience import IndexedSequence
from tests.building import to_multiset, rows_of
from tests.llm.corpus import make_documents_df, collect_sorted, generate_text


def make_page(*lines) -> str:
    """Join lines into a document, replacing each integer with a line generated from that seed."""
    return "\n".join(
        generate_text(line, 8) if isinstance(line, int) else line for line in lines
    )


@settings(deadline=None)
@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_alignment_matches_equal_lines_in_order(earlier, later):
    matches = IndexedSequence(earlier).matches(later)
    assert all(earlier[a] == later[b] for a, b in matches)
    assert all(
        a < next_a and b < next_b for (a, b), (next_a, next_b) in pairwise(matches)
    )
    assert IndexedSequence(earlier).matches(earlier) == [
        (i, i) for i in range(len(earlier))
    ]


@settings(deadline=None)
@given(st.permutations(range(12)))
def test_alignment_of_unique_lines_has_maximum_length(later):
    subsequence_lengths = []
    for line in later:
        subsequence_lengths.append(
            1
            + max(
                (
                    size
                    for size, other in zip(subsequence_lengths, later)
                    if other < line
                ),
                default=0,
            )
        )
    assert len(IndexedSequence(range(12)).matches(later)) == max(subsequence_lengths)


def test_alignment_prefers_unique_lines_over_repeated_lines():
    earlier, later = "aU}}}b", "c}}}Ud"
    assert SequenceMatcher(None, earlier, later).find_longest_match().size == 3
    assert IndexedSequence(earlier).common_blocks(later) == [range(4, 5)]


def test_aligns_blocks_without_unique_lines():
    assert IndexedSequence("xyxy").common_blocks("axyxyb") == [range(1, 5)]


def test_removes_common_blocks_from_later_documents(spark):
    cases = [
        (make_page(1, 2, "}", 3, 4, "end"), make_page(1, 2, "}", 3, 4, "end")),
        (make_page(10, 11), make_page(10, 11)),
        (make_page(20, 2, "}", 3, 21, "end"), make_page(20, 21, "end")),
        (make_page(1, 30, "", 11, 31), make_page(30, "", 31)),
        (f"  {make_page(10)}\r\n{make_page(40)}", make_page(40)),
        (make_page(50, "}", 51), make_page(50, "}", 51)),
        (make_page(10, 11), ""),
        ("Hi", "Hi"),
        ("Hi", ""),
        *[(None, None), ("", ""), ("\n \n", "\n \n")] * 2,
    ]
    results = collect_sorted(
        remove_common_blocks(make_documents_df(spark, [text for text, _ in cases]))
    )
    assert [row.text for row in results] == [expected for _, expected in cases]
    assert results[2].removed_lines == [1, 2, 3]


def test_deduplicates_high_frequency_passages_and_single_lines(spark):
    passage = make_page(*range(1000, 1005))
    notice = "All rights reserved by the made-up publisher."
    texts = [make_page(i, passage if i % 2 else notice) for i in range(300)]
    results = collect_sorted(remove_common_blocks(make_documents_df(spark, texts)))
    assert [row.text for row in results] == [
        make_page(i) if i > 1 else texts[i] for i in range(300)
    ]


@pytest.mark.parametrize("width", [8, 60])
def test_deduplicates_full_passage_despite_earlier_partial_matches(spark, width):
    passage = [f"{i}".ljust(width, "x") for i in range(6)]
    texts = [
        make_page(1000, *passage[:3]),
        make_page(1001, passage[4]),
        *[make_page(i, *passage) for i in range(2, 50)],
    ]
    results = collect_sorted(remove_common_blocks(make_documents_df(spark, texts)))
    assert [row.text for row in results[:2]] == texts[:2]
    assert [row.text for row in results[3:]] == [make_page(i) for i in range(3, 50)]


def test_removed_blocks_match_brute_force(spark):
    rng = random.Random(1)
    line_pool = [
        letter * size for letter, size in zip("abcdefgh", (1, 2, 7, 9, 14, 29, 30, 45))
    ]
    pages = [rng.choices(line_pool, k=rng.randint(1, 12)) for _ in range(200)]
    results = collect_sorted(
        remove_common_blocks(
            make_documents_df(spark, [make_page(*lines) for lines in pages])
        )
    )
    seen_blocks = set()
    for row, lines in zip(results, pages, strict=True):
        blocks = {
            range(a, b): tuple(lines[a:b])
            for a, b in combinations(range(len(lines) + 1), 2)
        }
        expected = {
            i
            for indices, block in blocks.items()
            if block in seen_blocks
            for i in indices
        }
        assert row.removed_lines == sorted(
            range(len(lines)) if lines in pages[: row.doc_id] else expected
        )
        seen_blocks.update(
            block for block in blocks.values() if len("".join(block)) >= 30
        )


def test_compilation_of_many_documents_keeps_only_unique_lines(spark):
    texts = [make_page(i, i + 10_000) for i in range(1, 8000)]
    compilation = make_page("Preface", *texts[:4000], "Interlude", *texts[4000:])
    modified_df = remove_common_blocks(
        make_documents_df(spark, [*texts, compilation])
    ).filter("size(removed_lines) > 0")
    assert rows_of(modified_df, "text") == to_multiset(
        (make_page("Preface", "Interlude"),)
    )


def test_deduplication_skips_equal_ids_and_orders_null_ids_last(spark):
    docs = make_documents_df(
        spark,
        [
            (None, make_page(1, 2)),
            (5, make_page(1)),
            (5, make_page(1)),
            (5, make_page(1, 3)),
            (6, make_page(3, 4)),
        ],
    )
    assert rows_of(remove_common_blocks(docs), "doc_id", "text") == to_multiset(
        (None, make_page(2)),
        (5, make_page(1)),
        (5, make_page(1)),
        (5, make_page(1, 3)),
        (6, make_page(4)),
    )


def test_many_texts_sharing_an_id_match_only_their_own_duplicates(spark):
    seeds = range(1, 10_000)
    docs = make_documents_df(
        spark,
        [
            *[(0, make_page(i)) for i in seeds],
            *[(i, make_page(i, "own")) for i in seeds],
        ],
    )
    modified_df = remove_common_blocks(docs).filter("size(removed_lines) > 0")
    assert rows_of(modified_df, "doc_id", "text") == to_multiset(
        *[(i, "own") for i in seeds]
    )


def test_every_removed_line_is_retained_in_an_earlier_document(
    spark, corpus_dir, sample
):
    results = collect_sorted(
        remove_common_blocks(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    )
    retained_lines, seen_texts = set(), set()
    for row, doc in zip(results, sample, strict=True):
        lines = doc["text"].split("\n")
        assert row.text == "\n".join(
            line for i, line in enumerate(lines) if i not in row.removed_lines
        )
        assert {lines[i].strip() for i in row.removed_lines} <= retained_lines
        assert doc["text"] not in seen_texts or not row.text.strip()
        retained_lines.update(line.strip() for line in row.text.split("\n"))
        seen_texts.add(doc["text"])
