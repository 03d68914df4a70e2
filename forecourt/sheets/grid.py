"""Cell grid helpers and fixed layouts for the four price sheets in the history workbooks.

A grid has one row per sheet row: `workbook_id`, `sheet`, `row_idx` and the string array `cells`. Row
predicates are defined as SQL strings.
"""

from typing import NamedTuple

from forecourt.functions.text import SHEET_NULL_MARKERS, null_if_missing_sql

SHEET_KEYS = ["workbook_id", "sheet"]


class SideLayout(NamedTuple):
    block_sheet: str
    rows_between_blocks: int
    range_sheet: str
    range_header_row: int


# Source layouts for gross and net prices: the block sheet (one table per country), the offset from
# a table's last row to the next table's first, the single-country range sheet and its header row.
GROSS_LAYOUT = SideLayout("Prices with taxes, per CTR", 6, "Prices with taxes, UK", 5)
NET_LAYOUT = SideLayout("Prices wo taxes, per CTR", 7, "Prices wo taxes, UK", 7)
# Data starts after the header and units rows. Range sheets are read up to a fixed row limit.
DATA_ROW_OFFSET = 2
RANGE_DATA_ROWS = 790

IS_BLOCK_SHEET = f"sheet IN ('{GROSS_LAYOUT.block_sheet}', '{NET_LAYOUT.block_sheet}')"
IS_RANGE_SHEET = f"sheet IN ('{GROSS_LAYOUT.range_sheet}', '{NET_LAYOUT.range_sheet}')"
IS_GROSS_SHEET = (
    f"sheet IN ('{GROSS_LAYOUT.block_sheet}', '{GROSS_LAYOUT.range_sheet}')"
)
IS_PRICE_SHEET = f"({IS_BLOCK_SHEET} OR {IS_RANGE_SHEET})"
BELOW_TITLE = "row_idx > 0"
IN_BLOCK_SHEET = f"{IS_BLOCK_SHEET} AND {BELOW_TITLE}"


def by_side_sql(gross: str | int, net: str | int) -> str:
    return f"if({IS_GROSS_SHEET}, {gross}, {net})"


RANGE_HEADER_ROW = by_side_sql(
    GROSS_LAYOUT.range_header_row, NET_LAYOUT.range_header_row
)
IS_RANGE_HEADER = f"{IS_RANGE_SHEET} AND row_idx = {RANGE_HEADER_ROW}"


def cell_sql(position: int | str, cells_col: str = "cells") -> str:
    """Build SQL for the cell at a zero-based position. Out-of-bounds positions and null markers yield null."""
    return null_if_missing_sql(f"get({cells_col}, {position})", SHEET_NULL_MARKERS)
