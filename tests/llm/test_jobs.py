"""Test every job, operator and stage on edge-case and empty tables, and the pipeline end to end."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from forecourt.llm import jobs
from forecourt.llm.decontamination import find_benchmark_leaks
from forecourt.llm.jaccard import link_similar
from forecourt.llm.languages import fit_language_model, identify_languages
from forecourt.llm.lines import remove_common_blocks
from forecourt.llm.mixing import assign_cyclic_weights, plan_mix
from forecourt.llm.personal_data import find_personal_data
from forecourt.llm.quality_classifier import fit_quality_model, score_quality
from forecourt.llm.quality_rules import evaluate_quality, measure_quality
from forecourt.llm.secret_scan import find_secrets
from forecourt.llm.substrings import remove_repeated_passages
from forecourt.plain_sql import render_statement
from forecourt.sources.scratch import materialize, create_scratch_folder
from tests.building import to_multiset, rows_of
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, mutate_text, generate_text, write_corpus
from tests.losing import losing_shuffles

JOBS = [
    jobs.substring_dedup,
    jobs.language_id,
    jobs.line_dedup,
    jobs.quality_rules,
    jobs.secret_scan,
    jobs.jaccard_join,
    jobs.benchmark_leaks,
    jobs.personal_data,
    jobs.quality_classifier,
    jobs.source_mix,
]
# Operators, keyed by one of the columns each adds.
OPERATORS = {
    "n_removed": lambda docs, load_table: remove_repeated_passages(docs),
    "lang_pred": lambda docs, load_table: identify_languages(
        docs, fit_language_model(docs)
    ),
    "removed_lines": lambda docs, load_table: remove_common_blocks(docs),
    "kept": lambda docs, load_table: evaluate_quality(measure_quality(docs)),
    "secrets": lambda docs, load_table: find_secrets(
        docs, create_scratch_folder(docs.sparkSession)
    ),
    "n_links": lambda docs, load_table: link_similar(docs),
    "contaminated": lambda docs, load_table: find_benchmark_leaks(
        docs, load_table("benchmark")
    ),
    "personal_data": lambda docs, load_table: find_personal_data(docs),
    "score": lambda docs, load_table: score_quality(
        docs, fit_quality_model(docs, load_table("labels"))
    ),
    "copies": lambda docs, load_table: plan_mix(
        docs, assign_cyclic_weights(docs, [1, 2])
    ),
}
INTERNAL_COLUMN_NAMES = """rank Text_Hash own_rank fact_rank record shard other_2 document lines line partner blob place
    rules digest node label quality example seed weight kind start hash item_id count a.b""".split()
EDGE_CASE_DOCUMENTS = [
    *[(i, text, "en", "a") for i, text in enumerate(EDGE_CASE_TEXTS)],
    *[(20, generate_text(1, 80), "fr", None)] * 2,
    (20, generate_text(2, 80), None, "b"),
    (None, generate_text(3, 80), "en", "b"),
    (None, None, None, None),
    (2**63 - 1, generate_text(4, 150_000), "en", "a"),
    (-(2**63), "x" * 1_000_000, "en", "a"),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    labels = [(20, 1), (20, 1), (20, None), (None, 0), *[(i, i % 2) for i in range(9)]]
    benchmark = [(None, None), (1, ""), (1, generate_text(2, 24))]
    source_dir = tmp_path_factory.mktemp("odd")
    return write_corpus(
        source_dir, documents=EDGE_CASE_DOCUMENTS, labels=labels, benchmark=benchmark
    )


@pytest.fixture(scope="module")
def crowded(spark, odd_dir):
    """Return the edge-case documents with extra columns that collide with the operators' internal names."""
    extra_columns = {name: F.lit(name) for name in INTERNAL_COLUMN_NAMES} | {
        "tags": F.expr("map(1, array(DATE'2020-01-01'))")
    }
    return materialize(jobs.read_table(spark, odd_dir).withColumns(extra_columns))


def run_checks_concurrently(check, cases):
    with ThreadPoolExecutor(5) as pool:
        return list(pool.map(check, cases))


def collect_extra_columns(docs):
    extra_json = F.to_json(
        F.struct("tags", *[f"`{name}`" for name in INTERNAL_COLUMN_NAMES])
    )
    return rows_of(docs.select("doc_id", extra_json.alias("others")))


@pytest.mark.parametrize("job", [jobs.substring_dedup, jobs.jaccard_join])
def test_job_matches_reference_sql(spark, corpus_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            job(spark, corpus_dir),
            pa.table(connection.sql(render_statement(job.__name__))),
        )


def test_jobs_return_one_row_per_edge_case_document(spark, odd_dir):
    def check(job):
        assert rows_of(materialize(job(spark, odd_dir)), "doc_id") == to_multiset(
            *[row[:1] for row in EDGE_CASE_DOCUMENTS]
        )

    run_checks_concurrently(check, JOBS)


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_jobs_and_pipeline_handle_empty_input_and_null_text(spark, tmp_path, documents):
    source_dir = write_corpus(tmp_path, documents=documents)

    def check(job):
        assert len(job(spark, source_dir).collect()) == (
            0 if job is run else len(documents)
        )

    run_checks_concurrently(check, [run, *JOBS])


def test_jobs_and_pipeline_are_deterministic_under_shuffle_output_loss(
    spark, small_dir
):
    def run_jobs():
        return run_checks_concurrently(
            lambda job: job(spark, small_dir).toArrow(), [run, *JOBS]
        )

    baseline_results = run_jobs()
    with losing_shuffles(spark):
        recovered_results = run_jobs()
    for actual, expected in zip(recovered_results, baseline_results, strict=True):
        assert_same_rows(actual, expected)


def test_operators_preserve_extra_columns_and_overwrite_output_columns(
    spark, odd_dir, crowded
):
    def check(output_column):
        input_df = crowded.withColumn(output_column, F.lit(b"stale"))
        result_df = materialize(
            OPERATORS[output_column](
                input_df, lambda table: jobs.read_table(spark, odd_dir, table)
            )
        )
        assert collect_extra_columns(result_df) == collect_extra_columns(crowded)
        assert dict(result_df.dtypes)[output_column] != "binary"

    run_checks_concurrently(check, OPERATORS)


def test_stages_preserve_input_columns(spark, odd_dir, crowded):
    def check(stage):
        result_df = materialize(stage[1](spark, crowded, odd_dir))
        assert (
            set()
            < set(collect_extra_columns(result_df))
            <= set(collect_extra_columns(crowded))
        )
        assert result_df.dtypes == crowded.dtypes or stage == STAGES[-1]

    run_checks_concurrently(check, STAGES)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # Synthetic documents: three clean ones, then one for each reason to drop or trim a document.
    clean_texts = [generate_text(i, 120) for i in range(3)]
    question = generate_text("question", 24)
    texts = [
        *clean_texts,
        generate_text(3, 120).replace(" ", " | "),
        clean_texts[0],
        f"{clean_texts[1]}\n{generate_text(4, 70)}",
        mutate_text(clean_texts[2], 1, 1),
        f"{generate_text(5, 60)} {question}",
    ]
    documents = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
    ]
    result_df = run(
        spark, write_corpus(tmp_path, documents=documents, benchmark=[(1, question)])
    )
    expected = [*enumerate(clean_texts), (5, generate_text(4, 70))]
    assert rows_of(result_df, "doc_id", "text", "n_chars") == to_multiset(
        *[(doc_id, text, len(text)) for doc_id, text in expected]
    )
