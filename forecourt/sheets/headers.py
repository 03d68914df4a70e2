"""Map a table's cells to canonical columns using its header row."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.expressions import text_sql, string_array_sql
from forecourt.products import RECENT_NUMBERS
from forecourt.sheets.grid import IS_GROSS_SHEET, SHEET_KEYS, cell_sql

# The string columns extracted from a sheet table, keyed by their names in the alias map.
FIELDS = {"date": "date_text", **{name: name for name in RECENT_NUMBERS}}


class HeaderAlias(NamedTuple):
    priority: int
    header: str
    column_name: str


def read_aliases(header_aliases: DataFrame) -> list[HeaderAlias]:
    """Collect the header-to-column aliases in priority order. The table is hand-maintained configuration."""
    return sorted(
        HeaderAlias(*row)
        for row in header_aliases.select(*HeaderAlias._fields).collect()
    )


def has_known_header_sql(aliases: list[HeaderAlias]) -> str:
    return (
        f"arrays_overlap(cells, {string_array_sql(alias.header for alias in aliases)})"
    )


def column_positions(aliases: list[HeaderAlias]) -> Column:
    """Return a struct of the source cell positions for each column, treating `cells` as a header row.

    Positions are ordered by priority, then left to right. They are computed once per table, so data
    rows only need an index lookup.
    """

    def positions_sql(column_name: str) -> str:
        column_aliases = [
            alias for alias in aliases if alias.column_name == column_name
        ]
        entries = ", ".join(
            f"{text_sql(alias.header)}, {alias.priority}" for alias in column_aliases
        )
        priority = f"try_element_at(cast(map({entries}) AS map<string, int>), header)"
        candidates = f"transform(cells, (header, at) -> struct({priority} AS priority, at AS position))"
        return f"sort_array(filter({candidates}, each -> each.priority IS NOT NULL)).position"

    fields = ", ".join(
        f"{positions_sql(name)} AS {field}" for name, field in FIELDS.items()
    )
    return F.expr(f"struct({fields})")


def read_by_position(rows: DataFrame) -> DataFrame:
    """Extract named string columns from grid rows that have `positions` and a `country_code`.

    Each column takes the first non-missing cell among its positions.
    """

    def first_non_null_sql(field: str) -> str:
        positions = f"positions.{field}"
        coalesced = (
            f"get(array_compact(transform({positions}, at -> {cell_sql('at')})), 0)"
        )
        return f"if(size({positions}) > 1, {coalesced}, {cell_sql(f'get({positions}, 0)')}) AS {field}"

    fields = map(first_non_null_sql, FIELDS.values())
    return rows.selectExpr(
        *SHEET_KEYS, "row_idx", f"{IS_GROSS_SHEET} AS taxes", "country_code", *fields
    )
