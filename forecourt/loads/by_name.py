"""The loader's entry point: load one source, chosen by name, into a dataset."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.loads.archive import FILE_VALIDATION_RESULTS, load_archive
from forecourt.loads.workbooks import (
    IS_ACCEPTED,
    WORKBOOK_VALIDATION_RESULTS,
    load_workbooks,
)
from forecourt.operators.parallel import run_concurrently
from forecourt.sources.dataset import Dataset, open_target
from forecourt.sources.tables import ARCHIVE, RAW_TABLES, Sources

ARCHIVE_SOURCE = "raw_prices_1994"
SOURCE_NAMES = (ARCHIVE_SOURCE, "raw_prices_2005")


def load_source(
    spark: SparkSession,
    target: str,
    source: str | None = None,
    input_dir: str | None = None,
) -> None:
    """Overwrite the named source's raw tables in the target. Do nothing if `source` is None.

    The archive source requires `input_dir`. Downloaded workbooks are read from the target's
    `landing` directory by default. All arguments are validated before anything is written.
    """
    if not target:
        raise ValueError("A target dataset is required.")
    if source is None:
        return
    if source not in SOURCE_NAMES:
        raise ValueError(
            f"Unknown source {source!r}; choose from {', '.join(SOURCE_NAMES)}."
        )
    if source == ARCHIVE_SOURCE and not input_dir:
        raise ValueError(f"Source {ARCHIVE_SOURCE} needs an input location.")

    dataset = open_target(spark, target)
    sources = Sources(spark, input_dir or f"{dataset.path}/landing")
    if source == ARCHIVE_SOURCE:
        load_archive(sources["archive_rows"], dataset)
    else:
        load_workbooks(sources, dataset)


def describe_raw_tables(dataset: Dataset) -> DataFrame:
    """Return one row per loaded raw table, with summary statistics and counts of loaded and rejected files."""
    stats_dfs = []
    for name in RAW_TABLES:
        if name not in dataset:
            continue
        if name == ARCHIVE:
            files_df = dataset[FILE_VALIDATION_RESULTS].select("accepted")
        else:
            files_df = dataset[WORKBOOK_VALIDATION_RESULTS].selectExpr(
                f"{IS_ACCEPTED} AS accepted"
            )
        table_name_expr = f"'{name}' AS table_name"
        stats_dfs += [
            dataset[name].selectExpr(
                table_name_expr,
                "count(*) AS row_count",
                "count_if(date IS NULL) AS undated_rows",
                "count(DISTINCT country_code) AS countries",
                "min(date) AS first_date",
                "max(date) AS last_date",
            ),
            files_df.selectExpr(
                table_name_expr,
                "count_if(accepted) AS files_loaded",
                "count_if(NOT accepted) AS files_rejected",
            ),
        ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stats_dfs
    )
    agg_exprs = [F.max(name).alias(name) for name in combined_df.columns[1:]]
    return combined_df.groupBy("table_name").agg(*agg_exprs)


def load_source_by_name(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load both sources by name and return summary statistics for each raw table."""
    path = open_target(spark, target).path
    run_concurrently(
        spark,
        *[
            partial(load_source, spark, path, source, source_dir)
            for source in SOURCE_NAMES
        ],
    )
    return describe_raw_tables(Dataset(spark, path))
