"""Parse block sheets, which stack one table per country.

Each table ("block") lists its latest date first, so a new block starts wherever the sheet's first date
repeats. Country labels are separate from the tables and are matched to them by ordinal position.

Only narrow marker rows are sorted. The resulting index is materialized before it is joined to the
cells, so Spark has size statistics and shuffles the grid only if the index is large.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import (
    SHEET_NULL_MARKERS,
    parse_date_sql,
    null_if_missing_sql,
)
from forecourt.operators.groups import (
    with_join_hint,
    join_group_stats,
    has_skewed_group,
)
from forecourt.operators.ordered import (
    next_non_null,
    previous_non_null,
    scan,
    preceding_sum,
)
from forecourt.sheets.grid import (
    GROSS_LAYOUT,
    DATA_ROW_OFFSET,
    IN_BLOCK_SHEET,
    NET_LAYOUT,
    SHEET_KEYS,
    by_side_sql,
    cell_sql,
)
from forecourt.sheets.headers import (
    HeaderAlias,
    column_positions,
    has_known_header_sql,
    read_aliases,
)
from forecourt.sheets.tables import (
    HAS_COUNTRY,
    TABLE_COLUMNS,
    join_grid_rows,
    read_tables,
)
from forecourt.sources.scratch import Materializer, materialize
from forecourt.sources.tables import Sources

# The parsed value of a row's date column, or null if the row has no date.
ROW_DAY = parse_date_sql("get(cells, 1)")
# A row's country label. The net sheet has a dedicated column; the gross sheet reuses the date column.
ROW_LABEL = by_side_sql(
    f"if(get(cells, 1) RLIKE '^[A-Z]{{2}}', {cell_sql(1)}, NULL)", cell_sql(0)
)


def _find_marker_rows(
    grid: DataFrame, header_condition: str, materializer: Materializer
) -> DataFrame:
    """Return block start, label and candidate header rows, with running counts and neighbouring markers.

    Each sheet's first date is computed up front so that non-marker rows, the vast majority, are never sorted.
    """
    parsed_rows = grid.filter(IN_BLOCK_SHEET).selectExpr(
        *SHEET_KEYS,
        "row_idx",
        f"{ROW_DAY} AS day",
        f"{ROW_LABEL} AS label",
        f"if({header_condition}, cells, NULL) AS cells",
    )
    dated_row_idx = "if(day IS NULL, NULL, row_idx)"
    sheet_stats = parsed_rows.groupBy(*SHEET_KEYS).agg(
        F.expr(f"min_by(day, {dated_row_idx}) AS first_day"),
        F.expr(f"max({dated_row_idx}) AS last_dated"),
    )
    markers = materializer(
        join_group_stats(
            parsed_rows,
            with_join_hint(materializer(sheet_stats)),
            SHEET_KEYS,
            filled=["sheet"],
        )
        .filter("day = first_day OR label IS NOT NULL OR cells IS NOT NULL")
        .selectExpr(
            "* EXCEPT (day, first_day)",
            "if(day = first_day, row_idx, NULL) AS start_row",
        )
    )

    def marker_struct(col_name: str, condition: str = "true") -> Column:
        return F.expr(
            f"if({col_name} IS NOT NULL AND {condition}, struct(row_idx, {col_name}), NULL)"
        )

    return scan(
        markers,
        SHEET_KEYS,
        ["row_idx"],
        hot=has_skewed_group(markers, SHEET_KEYS),
        starts_before=preceding_sum(F.isnotnull("start_row")),
        labels_before=preceding_sum(F.isnotnull("label")),
        next_start=next_non_null(F.col("start_row")),
        last_start=previous_non_null(F.col("start_row")),
        last_label=previous_non_null(marker_struct("label")),
        # Track even and odd rows separately so that a units row cannot mask the header above it.
        even_header=previous_non_null(marker_struct("cells", "row_idx % 2 = 0")),
        odd_header=previous_non_null(marker_struct("cells", "row_idx % 2 = 1")),
    )


def find_blocks(
    grid: DataFrame,
    header_condition: str = "false",
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return one row per block with its number, header row, row range and labels.

    `label` and `label_row` come from the nth label for the nth block; `nearest_label` is the last label
    between the previous block's start and this block's. `cells` holds the header row if it satisfies the
    SQL predicate `header_condition`. `materializer` persists the small intermediate results.
    """
    gap = by_side_sql(GROSS_LAYOUT.rows_between_blocks, NET_LAYOUT.rows_between_blocks)
    block_struct = f"""struct(
        start_row - {DATA_ROW_OFFSET} AS header_row,
        start_row,
        coalesce(next_start - {gap}, last_dated + 1) AS end_row,
        if(last_label.row_idx > zeroifnull(last_start), last_label.label, NULL) AS nearest_label,
        CASE start_row - {DATA_ROW_OFFSET}
            WHEN even_header.row_idx THEN even_header.cells
            WHEN odd_header.row_idx THEN odd_header.cells END AS cells)"""
    # A row can be both a block start and a label, with a different block number for each.
    stack_expr = f"""stack(2,
        int(starts_before + 1), if(start_row IS NULL, NULL, {block_struct}), NULL,
        int(labels_before + 1), NULL, if(label IS NULL, NULL, struct(label, row_idx AS label_row))
    ) AS (block_no, block, labelled)"""
    return (
        _find_marker_rows(grid, header_condition, materializer)
        .selectExpr(*SHEET_KEYS, stack_expr)
        .groupBy(*SHEET_KEYS, "block_no")
        .agg(F.expr("max(block) AS block"), F.expr("max(labelled) AS labelled"))
        .filter("block IS NOT NULL")
        .selectExpr(*SHEET_KEYS, "block_no", "labelled.*", "block.*")
    )


def with_dated_row_count(blocks: DataFrame, grid: DataFrame) -> DataFrame:
    """Add `dated_rows`, the number of weekly rows in each block."""
    dated_rows = grid.filter(f"{IN_BLOCK_SHEET} AND {ROW_DAY} IS NOT NULL").select(
        *SHEET_KEYS, "row_idx"
    )
    joined = join_grid_rows(blocks.hint("shuffle_hash"), dated_rows, "left")
    return joined.groupBy(*blocks.columns).agg(F.count("row_idx").alias("dated_rows"))


def get_block_tables(
    grid: DataFrame,
    aliases: list[HeaderAlias],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return a table definition for each block. Unlabelled blocks have a null country."""
    table_cols = {
        "country_code": F.col("label"),
        "positions": column_positions(aliases),
    }
    return (
        find_blocks(grid, has_known_header_sql(aliases), materializer)
        .withColumns(table_cols)
        .select(*TABLE_COLUMNS)
    )


def extract_block_cells(grid: DataFrame, header_aliases: DataFrame) -> DataFrame:
    """Return one row per non-null value under a header in a labelled block, including unmapped headers."""
    rows = grid.filter(IN_BLOCK_SHEET)
    header_ranges = (
        find_blocks(grid)
        .filter("label IS NOT NULL")
        .selectExpr(
            *SHEET_KEYS,
            "struct(label AS country_code, start_row, end_row) AS body",
            "header_row AS start_row",
            "header_row + 1 AS end_row",
        )
    )
    tables = (
        join_grid_rows(materialize(header_ranges), rows)
        .groupBy(*SHEET_KEYS, "body")
        .agg(
            F.expr("max(if(row_idx = start_row, cells, NULL)) AS headers"),
            F.expr("max(if(row_idx = end_row, cells, NULL)) AS units"),
        )
        .select(*SHEET_KEYS, "body.*", "headers", "units")
    )
    id_cols = [*SHEET_KEYS, "row_idx", "position", "country_code"]
    return (
        join_grid_rows(materialize(tables), rows)
        .selectExpr("*", "posexplode(cells) AS (position, text)")
        .selectExpr(
            *id_cols,
            f"{cell_sql('position', 'headers')} AS header",
            f"{cell_sql('position', 'units')} AS unit",
            f"{null_if_missing_sql('text', SHEET_NULL_MARKERS)} AS value",
        )
        .filter("header IS NOT NULL AND value IS NOT NULL")
        .join(header_aliases, "header", "left")
        .select(*id_cols, "header", "column_name", "unit", "value")
    )


def block_sheet_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse block sheets into country-labelled rows, mapping each table's columns from its own header."""
    sources = Sources(spark, source_dir)
    grid = sources["sheet_rows"].filter(IN_BLOCK_SHEET)
    tables = get_block_tables(grid, read_aliases(sources["header_aliases"]))
    return read_tables(materialize(tables.filter(HAS_COUNTRY)), grid)


def sheet_block_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build an index of the country tables in each block sheet, with label, header row and row range."""
    grid = Sources(spark, source_dir)["sheet_rows"]
    return with_dated_row_count(find_blocks(grid).drop("nearest_label", "cells"), grid)


def sheet_cells_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpivot block sheets to one row per value, with its header and unit."""
    sources = Sources(spark, source_dir)
    return extract_block_cells(sources["sheet_rows"], sources["header_aliases"])
