"""Jobs that run each operator on a source directory's full `documents` table with production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.decontamination import find_benchmark_leaks
from forecourt.llm.documents import WHITESPACE_PATTERN, text_or_empty
from forecourt.llm.jaccard import link_similar
from forecourt.llm.languages import fit_language_model, identify_languages
from forecourt.llm.lines import remove_common_blocks
from forecourt.llm.mentions import SEED_KINDS
from forecourt.llm.mixing import (
    assign_cyclic_weights,
    emit_copies,
    plan_mix,
    word_count,
)
from forecourt.llm.personal_data import find_personal_data
from forecourt.llm.quality_classifier import fit_quality_model, score_quality
from forecourt.llm.quality_rules import evaluate_quality, measure_quality
from forecourt.llm.secret_scan import GENERIC_RULES, find_secrets
from forecourt.llm.substrings import remove_repeated_passages
from forecourt.operators.groups import join_group_stats
from forecourt.sources.scratch import materialize, create_scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY_SCORE = 0.3


def read_table(
    spark: SparkSession, source_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir).select("doc_id", "text")


def held_out() -> Column:
    """Flag the holdout set, which no model trains on: a deterministic 20% of ids, plus null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    ).alias("held_out")


def _build_span_report(
    findings: DataFrame, spans_column: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's span count per base kind, a digest of those spans, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_column, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    counts = [
        F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256")
    return findings.select(
        "doc_id", *counts, digest, format_spans(spans_column).alias("spans")
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove duplicate 20-word passages and report per-document word counts and a digest of the remainder."""
    deduplicated = remove_repeated_passages(_read_texts(spark, source_dir), window=20)
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), f"{WHITESPACE_PATTERN}+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_table(spark, source_dir)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score", "family_pred")


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    deduplicated = remove_common_blocks(_read_texts(spark, source_dir))
    return deduplicated.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("bigint")
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's basic counts and the result of the weighted quality rules."""
    evaluated = evaluate_quality(
        materialize(measure_quality(_read_texts(spark, source_dir)).drop("text"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def secret_scan(
    spark: SparkSession, source_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report the credentials in each document. Without a `ledger` from earlier runs, do a full scan."""
    findings = find_secrets(
        _read_texts(spark, source_dir), ledger or create_scratch_folder(spark)
    )
    return _build_span_report(
        findings, "secrets", [rule.kind for rule in GENERIC_RULES]
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the PII in each document, detected from known patterns and the contexts they appear in."""
    return _build_span_report(
        find_personal_data(_read_texts(spark, source_dir)), "personal_data", SEED_KINDS
    )


def jaccard_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's cluster and link count at a Jaccard threshold of 0.9 over three-word shingles."""
    return link_similar(
        _read_texts(spark, source_dir), shingle_words=3, similarity=0.9
    ).drop("text")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which items of the `benchmark` table, if any, each document contains."""
    benchmark = read_table(spark, source_dir, "benchmark")
    return find_benchmark_leaks(_read_texts(spark, source_dir), benchmark).drop("text")


def quality_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the `labels` that are not held out."""
    docs = _read_texts(spark, source_dir)
    labels = read_table(spark, source_dir, "labels")
    scored = score_quality(
        docs, fit_quality_model(docs.filter(~held_out()), labels.filter(~held_out()))
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix the same size as the corpus."""
    doc_sizes = materialize(
        read_table(spark, source_dir).select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    mix_plan = plan_mix(
        doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS), size=F.col("size")
    )
    copy_counts = (
        emit_copies(mix_plan)
        .groupBy(doc_sizes.columns)
        .agg(F.max("copy").alias("emitted"))
    )
    sampled_words = (F.zeroifnull("emitted") * F.col("size")).alias("taken")
    return join_group_stats(mix_plan, copy_counts, doc_sizes.columns).select(
        "doc_id", "size", "source_size", "target", sampled_words
    )
