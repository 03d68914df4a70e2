"""The secret scan against plain regular expressions. Every credential here is made up for the test."""

import hashlib
import random
import re

from forecourt.llm.jobs import secret_scan
from forecourt.llm.secret_scan import (
    RULES,
    SecretRule,
    find_secrets,
    read_ledger,
    update_ledger,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    write_corpus,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "paſſword",
    "=",
    " : ",
    '"',
    " ",
    "\n",
    "AKIA",
    "0123456789",
    "abcdef0",
    "XYZ",
    "😀",
]


def spans_by_brute_force(text):
    spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        f"{kind}:{start}:{end}"
        for start, kind, end in sorted(spans, key=lambda span: span[0])
    ]


def test_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, [1] * 9 + [4, 2, 1, 1], k=60))
        for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token =abcdefgh",
        "a" * 23,
        "a" * 24,
        "f" * 500_000,
        "token=123456 " * 20_000,
    ]
    results = collect_sorted(
        secret_scan(spark, write_corpus(tmp_path, documents=list(enumerate(texts))))
    )
    for row, expected_spans in zip(
        results, map(spans_by_brute_force, texts), strict=True
    ):
        assert row.spans == ",".join(expected_spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            row.spans.count(kind) for kind in REFERENCE_RULES
        ]
    assert all(
        sum(row[f"n_{kind}"] for row in results) > 50 for kind in REFERENCE_RULES
    )


def test_detects_known_secret_formats(spark, target):
    texts = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nTm90IGEga2V5\n-----END TEST PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "url_password": "https://nobody:nothing@example.com/",
    }
    results = collect_sorted(
        find_secrets(
            make_documents_df(spark, [*texts.values(), "https://example.com:80/@x"]),
            target,
        )
    )
    assert [[span.kind for span in row.secrets] for row in results] == [
        *[[kind] for kind in texts],
        [],
    ]


def test_scans_only_new_content_and_rule_versions(spark, target):
    secret_text = "token=abcdef pin 1234"
    history_df = make_documents_df(
        spark,
        [
            (1, secret_text),
            (1, "mended"),
            (2, secret_text),
            (2, secret_text),
            (None, None),
        ],
    )
    assert update_ledger(history_df, target) == 3 * len(RULES)
    assert update_ledger(history_df, target) == 0
    history_df = history_df.union(
        make_documents_df(spark, [(3, secret_text), (4, "new")])
    )
    assert update_ledger(history_df, target) == len(RULES)

    for pattern, start in ((r"pin \d+", 13), (r"\d{4}", 17)):
        rules = (*RULES, SecretRule("pin", pattern))
        assert update_ledger(history_df, target, rules) == 4
        result_df = find_secrets(history_df, target, rules).filter("size(secrets) > 0")
        expected = [("assign", 0, 12), ("pin", start, 21)]
        assert [(row.doc_id, row.secrets) for row in collect_sorted(result_df)] == [
            (doc_id, expected) for doc_id in (1, 2, 2, 3)
        ]


def test_duplicate_ledger_entries_do_not_duplicate_findings(spark, target):
    docs = make_documents_df(spark, ["token=abcdef"])
    update_ledger(docs, target)
    read_ledger(spark, target).write.mode("append").parquet(f"{target}/scans")
    assert [row.secrets for row in find_secrets(docs, target).collect()] == [
        [("assign", 0, 12)]
    ]
