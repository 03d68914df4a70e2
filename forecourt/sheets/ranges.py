"""Parse range sheets, which hold a single country's table in a fixed row range."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.sheets.grid import (
    GROSS_LAYOUT,
    DATA_ROW_OFFSET,
    IS_RANGE_HEADER,
    IS_RANGE_SHEET,
    NET_LAYOUT,
    RANGE_DATA_ROWS,
    RANGE_HEADER_ROW,
    SHEET_KEYS,
)
from forecourt.sheets.headers import HeaderAlias, column_positions, read_aliases
from forecourt.sheets.tables import TABLE_COLUMNS, read_tables
from forecourt.sources.tables import Sources


def get_range_tables(
    workbooks: DataFrame, grid: DataFrame, aliases: list[HeaderAlias]
) -> DataFrame:
    """Return table definitions for both range sheets of each workbook, even if the header row is missing."""
    headers = grid.filter(IS_RANGE_HEADER).withColumn(
        "positions", column_positions(aliases)
    )
    sheet_expr = f"explode(array('{GROSS_LAYOUT.range_sheet}', '{NET_LAYOUT.range_sheet}')) AS sheet"
    start_row = f"bigint({RANGE_HEADER_ROW} + {DATA_ROW_OFFSET})"
    return (
        workbooks.selectExpr("workbook_id", "range_code AS country_code", sheet_expr)
        .selectExpr(
            "*",
            f"{start_row} AS start_row",
            f"{start_row} + {RANGE_DATA_ROWS - 1} AS end_row",
        )
        .join(headers, SHEET_KEYS, "left")
        .select(*TABLE_COLUMNS)
    )


def range_sheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read each single-country sheet's fixed row range, tagged with the workbook's country."""
    sources = Sources(spark, source_dir)
    grid = sources["sheet_rows"].filter(IS_RANGE_SHEET)
    tables = get_range_tables(
        sources["workbooks"], grid, read_aliases(sources["header_aliases"])
    )
    return read_tables(tables.hint("shuffle_hash"), grid)
