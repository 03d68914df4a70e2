"""Tests for PII seed matches against reference regexes and for context-based discovery. All PII is synthetic."""

import hashlib
import random
import re

from forecourt.llm.jobs import personal_data
from forecourt.llm.mentions import find_mentions
from forecourt.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    write_corpus,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    luhn_digits = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return (
        13 <= len(extract_digits(text)) <= 19
        and sum(extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    "_",
    "+1",
    "1.",
    "0007.",
    "255.",
    "256",
    "4242",
    "42424242",
    " ",
    "-",
    "(",
    "😀",
    "٣",
]


def get_detected_texts(rows):
    spans = [
        (row.text, span)
        for row in rows
        for span in row.personal_data
        if span.kind == "identifier"
    ]
    return [text[span.start : span.end] for text, span in spans]


def test_seed_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *["".join(rng.choices(TEXT_FRAGMENTS, k=120)) for _ in range(400)],
    ]
    results = collect_sorted(
        personal_data(spark, write_corpus(tmp_path, documents=list(enumerate(texts))))
    )
    for row, text in zip(results, texts, strict=True):
        expected_spans = ",".join(
            f"{kind}:{match.start()}:{match.end()}"
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert row.spans.startswith(expected_spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            expected_spans.count(kind) for kind in REFERENCE_RULES
        ]
    assert all(
        sum(row[f"n_{kind}"] for row in results) > 20 for kind in REFERENCE_RULES
    )


def test_long_runs_are_scanned_in_linear_time():
    for text in (
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 150_000,
        "+1" + "(" * 300_000,
        "0" * 9000 + ".1.1.",
    ):
        assert [kind for _, _, kind in find_mentions(text) if kind] == []


def test_discovers_identifiers_iteratively_from_seed_contexts(spark):
    handles = [f"user_{i:03d}" for i in range(20)]
    badges = ["BX-7001", "BX-7002"]
    texts = [
        f"{generate_text(i, 5)} Write to p{i}@example.com today." for i in range(40)
    ]
    texts += [f"Write to {handle} today." for handle in handles]
    texts += [f"The account of {name} was closed." for name in handles + badges]
    texts += [f"Part number PN-{i:04d} is in stock." for i in range(30)]
    texts += ["Write to 2021-05-03 today.", "Nobody has seen BX-7001."]
    docs = make_documents_df(spark, texts)
    assert set(
        get_detected_texts(find_personal_data(docs, iterations=1).collect())
    ) == set(handles)
    results = collect_sorted(find_personal_data(docs))
    assert set(get_detected_texts(results)) == {*handles, *badges}
    assert get_detected_texts(results[-1:]) == ["BX-7001"]


def test_duplicate_documents_do_not_affect_detections_or_confidence(spark):
    # The email addresses and the handle are synthetic.
    texts = [f"Write to p{i}@example.com today." for i in range(40)] + [
        "Write to user_007 today.",
        "Write to us",
    ]
    baseline = collect_sorted(
        find_personal_data(make_documents_df(spark, texts), iterations=1)
    )
    duplicates = [texts[-1]] * 2000 + [texts[0]] * 500
    with_duplicates = collect_sorted(
        find_personal_data(make_documents_df(spark, texts + duplicates), iterations=1)
    )
    assert get_detected_texts(with_duplicates) == ["user_007"]
    assert with_duplicates[: len(texts)] == baseline


def test_does_not_learn_patterns_from_duplicates_or_generic_contexts(spark):
    texts = ["Ask for one@example.com now."] * 50 + ["Ask for ZX-9000 now."]
    texts += [f"Open since p{i}@example.com" for i in range(5)] + ["Open since QQ-1234"]
    texts += [f"Open since 2020-01-{day}" for day in range(10, 30)]
    texts += [f"{generate_text(i, 1)} the p{i}@example.com" for i in range(20)] + [
        "Buy the RT-5500"
    ]
    texts += [" the ".join(generate_text(i, 10).split()) for i in range(30)]
    assert (
        get_detected_texts(
            find_personal_data(make_documents_df(spark, texts)).collect()
        )
        == []
    )
