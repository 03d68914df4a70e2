"""Join grid rows to the tables that contain them.

A table spans the sheet rows from `start_row` to `end_row`. The range join is implemented as an equi-join
on fixed-size row bins ("pages"). This spreads even a skewed sheet with a third of all rows across all
tasks and avoids comparing rows with distant tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.sheets.grid import BELOW_TITLE, IS_PRICE_SHEET, SHEET_KEYS
from forecourt.sheets.headers import read_by_position

# Columns of a table definition, shared by block and range sheets.
TABLE_COLUMNS = [*SHEET_KEYS, "country_code", "start_row", "end_row", "positions"]
HAS_COUNTRY = "country_code IS NOT NULL"
PAGE_ROWS = 256


def join_grid_rows(tables: DataFrame, rows: DataFrame, how: str = "inner") -> DataFrame:
    """Join each table to the grid rows within its row range."""
    pages = f"sequence(start_row div {PAGE_ROWS}, greatest(start_row, end_row) div {PAGE_ROWS})"
    join_conditions = [
        *[f"{key} = row_{key}" for key in SHEET_KEYS],
        f"page = row_idx div {PAGE_ROWS}",
        "row_idx BETWEEN start_row AND end_row",
    ]
    table_pages = tables.selectExpr("*", f"explode({pages}) AS page")
    rows = rows.withColumnsRenamed({key: f"row_{key}" for key in SHEET_KEYS})
    return table_pages.join(rows, F.expr(" AND ".join(join_conditions)), how)


def read_tables(tables: DataFrame, grid: DataFrame) -> DataFrame:
    """Read all grid rows of the given tables, using canonical column names."""
    rows = grid.filter(f"{IS_PRICE_SHEET} AND {BELOW_TITLE}")
    return read_by_position(join_grid_rows(tables, rows))
