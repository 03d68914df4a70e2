"""Helpers for building small synthetic workbooks in the publishers' layout."""

from forecourt.sheets.grid import GROSS_LAYOUT, NET_LAYOUT
from tests.building import make_timestamp, week

ALIASES = [
    {"header": header, "column_name": column, "priority": priority}
    for priority, (header, column) in enumerate(
        {
            "Date": "date",
            "Rate\r€": "exchange_rate",
            "Gas oil": "diesel",
            "Derv": "diesel",
        }.items()
    )
]


def table(*prices: str, headers=("Date", "Gas oil")) -> list[list]:
    """Build a header row, a units row and one row per price from week 9 backwards, leaving column 0 empty."""
    data_rows = [
        [None, str(week(9 - weeks_ago)), price]
        for weeks_ago, price in enumerate(prices)
    ]
    return [[None, *headers], [None, None, "1000L"], *data_rows]


def make_block_sheet(taxes: bool, **tables: list[list]) -> list[list]:
    """Build a block sheet: a title, then each country's label and table with the standard blank rows."""
    rows = [[None, None, "Price history by country"]]
    for label, table_rows in tables.items():
        rows += [[None, label], []] if taxes else [[label], [], []]
        rows += [*table_rows, [], []]
    return rows


def make_sheet_rows(
    sheet_name: str, rows: list[list], workbook_id: int = 1
) -> list[dict]:
    return [
        {
            "workbook_id": workbook_id,
            "sheet": sheet_name,
            "row_idx": row_idx,
            "cells": cells,
        }
        for row_idx, cells in enumerate(rows)
    ]


def make_price_sheets(*prices: str) -> dict[str, list[list]]:
    """Build all four price sheets from the same table: two block sheets for AA and two single-country range sheets."""
    sheets = {}
    for taxes, layout in ((True, GROSS_LAYOUT), (False, NET_LAYOUT)):
        sheets[layout.block_sheet] = make_block_sheet(taxes, AA=table(*prices))
        sheets[layout.range_sheet] = [[]] * layout.range_header_row + table(*prices)
    return sheets


def grid(workbook_id: int, sheets: dict[str, list[list]]) -> list[dict]:
    return [
        row
        for sheet_name, rows in sheets.items()
        for row in make_sheet_rows(sheet_name, rows, workbook_id)
    ]


def make_workbook_metadata(
    workbook_id: int, hours: int = 0, publisher_id: int = 1
) -> dict:
    return {
        "workbook_id": workbook_id,
        "publisher_id": publisher_id,
        "fetched_at": make_timestamp(hours),
        "file_name": "history.xlsx",
        "range_code": "GB",
    }
