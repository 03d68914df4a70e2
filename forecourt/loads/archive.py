"""Load the legacy wide-format extract files. Validation is strict: one invalid cell rejects the whole file."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import (
    parse_date_sql,
    parse_integer_sql,
    null_if_missing_sql,
)
from forecourt.operators.groups import join_group_stats
from forecourt.products import ARCHIVE_MEASURES
from forecourt.sources.dataset import Dataset, open_target
from forecourt.sources.progress import ALL_STALE_KEY
from forecourt.sources.tables import ARCHIVE, EXTRACT_MEASURES, Sources

FILE_VALIDATION_RESULTS = "archive_file_verdicts"

# For each strictly typed column, a SQL expression giving the rejection reason, or null if the cell is valid.
_COLUMN_CHECKS = {
    "bulnum": f"""CASE WHEN {null_if_missing_sql("bulnum")} IS NULL THEN 'missing'
                       WHEN {parse_integer_sql("bulnum")} IS NULL THEN 'not_integer' END""",
    "price_date": f"""CASE WHEN {null_if_missing_sql("price_date")} IS NOT NULL
                            AND {parse_date_sql("price_date")} IS NULL THEN 'not_date' END""",
}

_log = logging.getLogger(__name__)


def validate_files(extract_df: DataFrame) -> DataFrame:
    """Return one row per file with its total and invalid row counts, first invalid row and `accepted` flag."""
    invalid_row_no = F.expr(
        f"if(coalesce({', '.join(_COLUMN_CHECKS.values())}) IS NULL, NULL, row_no)"
    )
    return extract_df.groupBy("file_id").agg(
        F.count("*").alias("file_rows"),
        F.count(invalid_row_no).alias("bad_rows"),
        F.min(invalid_row_no).alias("first_bad_row"),
        (F.count(invalid_row_no) == 0).alias("accepted"),
    )


def find_invalid_cells(extract_df: DataFrame) -> DataFrame:
    """Return one row per cell that fails validation, with the row count of its file."""
    stack_args = ", ".join(
        f"'{name}', {reason_sql}, {name}" for name, reason_sql in _COLUMN_CHECKS.items()
    )
    stack_expr = f"stack({len(_COLUMN_CHECKS)}, {stack_args}) AS (column_name, reason, cell_text)"
    invalid_df = extract_df.selectExpr("file_id", "row_no", stack_expr).filter(
        "reason IS NOT NULL"
    )
    return join_group_stats(
        invalid_df,
        validate_files(extract_df).select("file_id", "file_rows"),
        ["file_id"],
    )


def to_raw_table(extract_df: DataFrame) -> DataFrame:
    """Rename and cast extract columns to the raw table schema. Measures and the exchange rate remain strings."""
    return extract_df.selectExpr(
        "file_id",
        "row_no",
        f"{parse_integer_sql('bulnum')} AS bulletin_number",
        f"{null_if_missing_sql('country_id')} AS country_code",
        *[
            f"{null_if_missing_sql(old)} AS {new}"
            for old, new in zip(EXTRACT_MEASURES, ARCHIVE_MEASURES)
        ],
        f"{null_if_missing_sql('taux')} AS exchange_rate",
        f"{parse_date_sql('price_date')} AS date",
        "euro_price <=> 'True' AS price_in_euros",
    )


def load_archive(extract_df: DataFrame, dataset: Dataset) -> None:
    """Overwrite the raw archive table with the accepted files and record each file's validation result."""
    staged_results = dataset.stage(FILE_VALIDATION_RESULTS, validate_files(extract_df))
    rejected_df = dataset.read(staged_results).filter("NOT accepted")
    raw_df = to_raw_table(extract_df.join(rejected_df, "file_id", "left_anti"))
    dataset.commit(
        {
            ARCHIVE: dataset.stage(ARCHIVE, raw_df),
            FILE_VALIDATION_RESULTS: staged_results,
        },
        {ALL_STALE_KEY: True},
    )
    if num_rejected := rejected_df.count():
        _log.warning(
            "Rejected %d extract files; see table %s.",
            num_rejected,
            FILE_VALIDATION_RESULTS,
        )


def load_archive_extract(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the legacy extract files into the renamed, typed raw table, overwriting its contents."""
    dataset = open_target(spark, target)
    load_archive(Sources(spark, source_dir)["archive_rows"], dataset)
    return dataset[ARCHIVE]


def archive_load_rejects(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every cell that causes an extract file to be rejected, so all can be fixed in one pass."""
    invalid_cells_df = find_invalid_cells(Sources(spark, source_dir)["archive_rows"])
    return open_target(spark, target).replace("archive_load_rejects", invalid_cells_df)
