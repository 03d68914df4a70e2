"""Declarative column tests for the six models. Each model's tests run in a single pass."""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.eras import COUNTRY_DATE
from forecourt.models.graph import PriceModels
from forecourt.models.long_table import LONG_COLUMNS, LONG_MODEL, LONG_TABLE
from forecourt.operators.parallel import run_concurrently
from forecourt.products import ARCHIVE_NUMBERS, RECENT_NUMBERS
from forecourt.sources.dataset import Dataset, open_target
from forecourt.sources.scratch import materialize


class Rule(NamedTuple):
    """A column validation rule.

    `fails` is a SQL predicate on `{column}` that matches invalid rows. If `binding` is false,
    violations are counted but do not fail the test.
    """

    name: str
    fails: str
    binding: bool = True

    def on(self, columns: Sequence[str]) -> list["ColumnTest"]:
        return [ColumnTest(column, self) for column in columns]


class ColumnTest(NamedTuple):
    column: str
    rule: Rule

    @property
    def name(self) -> str:
        return f"{self.column}_{self.rule.name}"

    @property
    def fails(self) -> str:
        return self.rule.fails.format(column=self.column)


NOT_NULL = Rule("not_null", "{column} IS NULL")
NON_NEGATIVE = Rule("non_negative", "{column} < 0")
# Declared as `>= 0 or null`, which evaluates to NULL rather than false for a negative value and so
# can never fail. Negative values are still counted.
NON_NEGATIVE_OR_NULL = Rule("non_negative_or_null", "{column} < 0", binding=False)

KEY_TESTS = NOT_NULL.on(COUNTRY_DATE)
RECENT_TESTS = KEY_TESTS + NON_NEGATIVE_OR_NULL.on(RECENT_NUMBERS)
ARCHIVE_TESTS = KEY_TESTS + NON_NEGATIVE_OR_NULL.on(ARCHIVE_NUMBERS)
STAGED_ARCHIVE_TESTS = ARCHIVE_TESTS + NOT_NULL.on(
    ["bulletin_number", "price_in_euros"]
)
LONG_TESTS = NOT_NULL.on(LONG_COLUMNS) + NON_NEGATIVE.on(["euro_exch_rate", "price"])


def with_failed_tests(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Add a `failed_tests` column with the sorted, comma-separated names of the tests each row fails."""
    sorted_tests = sorted(tests, key=lambda test: test.name)
    failed_names_sql = ", ".join(
        f"if({test.fails}, '{test.name}', NULL)" for test in sorted_tests
    )
    return df.withColumn("failed_tests", F.expr(f"concat_ws(',', {failed_names_sql})"))


def get_failing_rows(df: DataFrame, tests: Sequence[ColumnTest]) -> DataFrame:
    """Return the rows that fail at least one test."""
    return df.filter(" OR ".join(test.fails for test in tests))


def count_failures(
    model_name: str, df: DataFrame, tests: Sequence[ColumnTest]
) -> DataFrame:
    """Return one row per test with its failing row count."""
    results_sql = ", ".join(
        f"struct('{test.column}' AS column_name, '{test.rule.name}' AS rule, "
        f"{test.rule.binding} AS binding, count_if({test.fails}) AS failing_rows)"
        for test in tests
    )
    counts_df = df.selectExpr(
        f"array({results_sql}) AS results", "count(*) AS tested_rows"
    )
    return counts_df.selectExpr("inline(results)", "tested_rows").selectExpr(
        f"'{model_name}' AS model",
        "column_name",
        "rule",
        "tested_rows",
        "failing_rows",
        "if(binding, failing_rows, 0) AS failing_as_declared",
        "NOT binding OR failing_rows = 0 AS passed",
    )


def check_models(
    spark: SparkSession, models: PriceModels, stored_df: DataFrame | None = None
) -> DataFrame:
    """Run all 87 tests and return the results.

    Models are tested concurrently, and a failing test does not stop the others. The long table is
    computed unless `stored_df` is provided.
    """

    def make_task(
        model_name: str, get_model: Callable[[], DataFrame], tests: Sequence[ColumnTest]
    ) -> Callable:
        return lambda: materialize(count_failures(model_name, get_model(), tests))

    results = run_concurrently(
        spark,
        make_task(
            "stage_archive_prices", lambda: models.staged_archive, STAGED_ARCHIVE_TESTS
        ),
        make_task(
            "stage_recent_prices_with_taxes",
            lambda: models.staged_with_taxes,
            RECENT_TESTS,
        ),
        make_task(
            "stage_recent_prices_wo_taxes", lambda: models.staged_wo_taxes, RECENT_TESTS
        ),
        make_task(
            "archive_prices_in_euros", lambda: models.archive_in_euros, ARCHIVE_TESTS
        ),
        # Filtering first lets Spark test this model's keys without executing its join.
        make_task(
            "recent_prices_wide",
            lambda: get_failing_rows(models.recent_wide, KEY_TESTS),
            KEY_TESTS,
        ),
        make_task(
            LONG_MODEL,
            lambda: models.long_prices if stored_df is None else stored_df,
            LONG_TESTS,
        ),
    )
    return reduce(DataFrame.unionByName, results).drop("tested_rows").coalesce(1)


def all_passed(results_df: DataFrame) -> bool:
    """Return whether every test in the run passed."""
    return results_df.filter("NOT passed").isEmpty()


def run_data_tests(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Run every declared column test and store the failing row count per test.

    If the source directory is a dataset with a long table, that stored table is tested. Use `all_passed`
    to reduce the results to an overall status, as the `test` command does for its exit code.
    """
    source_dataset = Dataset(spark, source_dir)
    stored_df = source_dataset[LONG_TABLE] if LONG_TABLE in source_dataset else None
    results_df = check_models(spark, PriceModels.of(spark, source_dir), stored_df)
    return open_target(spark, target).replace("data_test_results", results_df)


def long_price_test_failures(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Store the long-table rows that fail a declared test, with the names of the failed tests."""
    failing_df = get_failing_rows(
        PriceModels.of(spark, source_dir).long_prices, LONG_TESTS
    )
    annotated_df = with_failed_tests(failing_df, LONG_TESTS)
    return open_target(spark, target).replace("long_price_test_failures", annotated_df)
