"""Validate that sheets still have the layout the loader expects.

The loader matches labels to tables by ordinal position and headers by exact text. Neither match raises
an error when a publisher changes the layout: prices are silently assigned to the wrong country or dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.expressions import text_sql
from forecourt.functions.text import SHEET_NULL_MARKERS
from forecourt.sheets.blocks import (
    ROW_DAY,
    ROW_LABEL,
    find_blocks,
    with_dated_row_count,
)
from forecourt.sheets.grid import (
    BELOW_TITLE,
    IN_BLOCK_SHEET,
    IS_BLOCK_SHEET,
    IS_RANGE_HEADER,
    SHEET_KEYS,
)
from forecourt.sheets.headers import HeaderAlias, read_aliases
from forecourt.sources.tables import Sources

_IS_BLOCK_HEADER = f"{IN_BLOCK_SHEET} AND get(cells, 1) = 'Date'"


class LayoutError(ValueError):
    """Raised when a sheet's labels, header rows and blocks are inconsistent."""


def audit_layout(grid: DataFrame) -> DataFrame:
    """Count the labels, header rows and blocks in each block sheet and flag whether they are consistent."""
    daily_stats = (
        grid.filter(IS_BLOCK_SHEET)
        .groupBy(*SHEET_KEYS, F.expr(f"if({BELOW_TITLE}, {ROW_DAY}, NULL) AS day"))
        .agg(
            F.count("*").alias("rows"),
            F.min("row_idx").alias("first_row"),
            F.expr(f"count_if({BELOW_TITLE} AND {ROW_LABEL} IS NOT NULL) AS labels"),
            F.expr(f"count_if({_IS_BLOCK_HEADER}) AS header_rows"),
        )
    )
    first_dated_row = F.when(F.isnotnull("day"), F.col("first_row"))
    sheet_stats = daily_stats.groupBy(*SHEET_KEYS).agg(
        F.sum("labels").alias("labels"),
        F.sum("header_rows").alias("header_rows"),
        F.zeroifnull(F.min_by("rows", first_dated_row)).alias("blocks"),
        F.min_by("day", first_dated_row).alias("first_date"),
        F.max("day").alias("newest_date"),
    )
    is_valid = "blocks > 0 AND labels = blocks AND header_rows = blocks AND first_date = newest_date"
    return sheet_stats.withColumn("sound", F.expr(is_valid))


def find_mislabelled_blocks(grid: DataFrame) -> DataFrame:
    """Return blocks whose positionally assigned label is missing or differs from the label above them."""
    labels_match = F.coalesce(F.col("label") == F.col("nearest_label"), F.lit(False))
    blocks = (
        find_blocks(grid)
        .filter(~labels_match)
        .withColumnRenamed("label", "assigned_label")
    )
    columns = [*SHEET_KEYS, "block_no", "assigned_label", "nearest_label", "start_row"]
    return with_dated_row_count(blocks.select(*columns, "end_row"), grid).drop(
        "end_row"
    )


def find_header_drift(grid: DataFrame, aliases: list[HeaderAlias]) -> DataFrame:
    """Return headers missing from the alias map, each with the closest known header by Levenshtein distance."""
    ignored_headers = [*SHEET_NULL_MARKERS, *[alias.header for alias in aliases]]
    unknown_headers = (
        grid.filter(f"{_IS_BLOCK_HEADER} OR {IS_RANGE_HEADER}")
        .select("workbook_id", F.explode("cells").alias("header"))
        .filter(~F.col("header").isin(ignored_headers))
        .groupBy("header")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("workbook_id").alias("workbook_count"),
        )
    )
    candidates = ", ".join(
        f"struct(levenshtein(header, {text_sql(known_header)}) AS distance, {priority} AS priority, "
        f"{text_sql(known_header)} AS header, {text_sql(column_name)} AS column_name)"
        for priority, known_header, column_name in aliases
    )
    candidate_schema = (
        "struct<distance: int, priority: int, header: string, column_name: string>"
    )
    closest_match = F.expr(
        f"array_min(cast(array({candidates}) AS array<{candidate_schema}>))"
    )
    return unknown_headers.withColumn("closest", closest_match).select(
        *unknown_headers.columns,
        F.col("closest.header").alias("closest_header"),
        F.col("closest.column_name").alias("closest_column"),
        "closest.distance",
    )


def sheet_layout_audit(
    spark: SparkSession, source_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each block sheet has matching label, header row and block counts.

    If `strict` is set, raise `LayoutError` for the first invalid sheet.
    """
    audit = audit_layout(Sources(spark, source_dir)["sheet_rows"])
    first_invalid = (
        audit.filter("NOT sound").orderBy(*SHEET_KEYS).first() if strict else None
    )
    if first_invalid:
        raise LayoutError(f"First unsound sheet: {first_invalid.asDict()}")
    return audit


def mislabelled_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find country tables that the loader drops or assigns to the wrong country."""
    return find_mislabelled_blocks(Sources(spark, source_dir)["sheet_rows"])


def header_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report headers missing from the alias map, with occurrence counts and the closest known match."""
    sources = Sources(spark, source_dir)
    return find_header_drift(
        sources["sheet_rows"], read_aliases(sources["header_aliases"])
    )
