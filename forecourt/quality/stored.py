"""Run the declared data quality tests on the persisted long table, to validate what consumers read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.long_table import LONG_MODEL, LONG_TABLE
from forecourt.plans.restate import backfill_long_prices, incremental_long_prices
from forecourt.quality.declared import LONG_TESTS, count_failures
from forecourt.sources.dataset import open_target
from forecourt.sources.tables import SourceError


def check_long_table(spark: SparkSession, target: str) -> DataFrame:
    """Return one result row per declared test of the target's long table, whichever job wrote it.

    The check is read-only. Use `all_passed` to reduce the results to an overall status.
    """
    dataset = open_target(spark, target)
    if LONG_TABLE not in dataset:
        raise SourceError(f"{dataset.path} has no stored long table.")
    results = count_failures(LONG_MODEL, dataset[LONG_TABLE], LONG_TESTS)
    return results.select(
        "column_name", "rule", "tested_rows", "failing_rows", "passed"
    )


def check_stored_long_prices(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write one long table by backfill and another by incremental load, then validate the persisted rows.

    The datasets are written to the target's `backfilled` and `updated` directories. They are built
    sequentially so that only one job's temporary files are on disk at a time.
    """
    path = open_target(spark, target).path
    backfill_long_prices(spark, source_dir, f"{path}/backfilled")
    incremental_long_prices(spark, source_dir, f"{path}/updated")
    backfill_results, incremental_results = (
        check_long_table(spark, f"{path}/{state}").select(
            F.lit(state).alias("state"), "*"
        )
        for state in ("backfilled", "updated")
    )
    return backfill_results.union(incremental_results)
