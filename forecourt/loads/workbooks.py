"""Load the rolling history workbooks. Validation is strict: any error rejects the whole workbook."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.upsert import APPLIED_UPDATES
from forecourt.functions.text import parse_date_sql
from forecourt.operators.groups import with_join_hint, get_latest_records
from forecourt.operators.parallel import run_concurrently
from forecourt.products import RECENT_NUMBERS
from forecourt.sheets.blocks import get_block_tables
from forecourt.sheets.grid import (
    IS_BLOCK_SHEET,
    IS_PRICE_SHEET,
    IS_RANGE_SHEET,
    SHEET_KEYS,
)
from forecourt.sheets.headers import HeaderAlias, has_known_header_sql, read_aliases
from forecourt.sheets.ranges import get_range_tables
from forecourt.sheets.tables import HAS_COUNTRY, read_tables
from forecourt.sources.dataset import Dataset, open_target
from forecourt.sources.progress import ALL_STALE_KEY
from forecourt.sources.scratch import Materializer, materialize
from forecourt.sources.tables import WITH_TAXES, WO_TAXES, Sources, Tables

WORKBOOK_VALIDATION_RESULTS = "workbook_verdicts"
EDITION_ORDER = ["fetched_at", "workbook_id"]
IS_ACCEPTED = "verdict = 'accepted'"

_RAW_COLUMNS = [
    *SHEET_KEYS,
    "row_idx",
    "taxes",
    "date",
    "country_code",
    *RECENT_NUMBERS,
]
_OUTLINE_CELLS = 2

_log = logging.getLogger(__name__)


def _outline(grid_df: DataFrame, aliases: list[HeaderAlias]) -> DataFrame:
    """Prune the grid to the cells needed to find tables and dates. Block data rows keep their label and date cells."""
    cells_sql = f"""CASE WHEN {IS_RANGE_SHEET} OR {has_known_header_sql(aliases)} THEN cells
                     WHEN {IS_BLOCK_SHEET} THEN slice(cells, 1, {_OUTLINE_CELLS}) END AS cells"""
    return grid_df.selectExpr(*SHEET_KEYS, "row_idx", cells_sql)


def _read_dated_tables(tables_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    return read_tables(tables_df.hint("shuffle_hash"), grid_df).withColumn(
        "date", F.expr(parse_date_sql("date_text"))
    )


class WorkbookLoad:
    """Validates a set of workbooks and extracts the rows for both raw tables.

    The grid is scanned twice: once for a narrow outline used to locate tables and validate workbooks, and once
    for the prices of the requested editions. A third scan is needed only if a block's header puts the date in a
    non-standard column. `materializer` materializes the outline and the detected tables.
    """

    def __init__(
        self,
        workbooks: DataFrame,
        grid_df: DataFrame,
        aliases: list[HeaderAlias],
        materializer: Materializer = materialize,
    ):
        self._workbooks = workbooks
        self._grid = grid_df
        self._outline = materializer(_outline(grid_df, aliases))
        ranges_df = get_range_tables(workbooks, self._outline, aliases)
        self._tables = materializer(
            get_block_tables(self._outline, aliases, materializer).unionByName(
                ranges_df
            )
        )

    @classmethod
    def of(cls, tables: Tables) -> WorkbookLoad:
        aliases = read_aliases(tables["header_aliases"])
        return cls(tables["workbooks"], tables["sheet_rows"], aliases)

    def _dates(self) -> DataFrame:
        """Return the `date_text` and parsed `date` of every loadable row."""
        tables_df = self._tables.filter(HAS_COUNTRY)
        is_date_pruned = F.expr(
            f"({IS_BLOCK_SHEET} AND array_max(positions.date_text) >= {_OUTLINE_CELLS}) IS TRUE"
        )
        rows_df = _read_dated_tables(tables_df.filter(~is_date_pruned), self._outline)
        if not tables_df.filter(is_date_pruned).isEmpty():
            rows_df = rows_df.unionByName(
                _read_dated_tables(tables_df.filter(is_date_pruned), self._grid)
            )
        return rows_df.select(*SHEET_KEYS, "row_idx", "date_text", "date")

    def _findings(self) -> DataFrame:
        """Summarize the sheets, loadable rows and unparseable dates of each non-empty workbook."""
        invalid_date_sql = "date_text IS NOT NULL AND date IS NULL"
        loadable_df = self._dates().selectExpr(
            *SHEET_KEYS,
            "true AS taken",
            f"if({invalid_date_sql}, struct(sheet, row_idx, date_text), NULL) AS bad",
        )
        sheets_df = self._outline.selectExpr(*SHEET_KEYS, f"{IS_PRICE_SHEET} AS priced")
        blocks_df = self._tables.filter(IS_BLOCK_SHEET).selectExpr(
            *SHEET_KEYS, "true AS started"
        )
        flags_df = loadable_df.unionByName(sheets_df, True).unionByName(blocks_df, True)
        return (
            flags_df.groupBy(*flags_df.columns)
            .count()
            .groupBy("workbook_id")
            .agg(
                F.expr("count_if(priced) AS price_sheets"),
                F.expr("count_if(started) AS sheets_with_blocks"),
                F.expr("sum(if(taken, count, 0)) AS taken"),
                F.expr("count(bad) AS bad"),
                F.expr("min(bad) AS first_bad"),
            )
        )

    def verdicts(self) -> DataFrame:
        """Return each workbook's validation result (`verdict`), row counts and first invalid date location."""
        return self._workbooks.join(self._findings(), "workbook_id", "left").selectExpr(
            "workbook_id",
            "publisher_id",
            "fetched_at",
            """CASE WHEN price_sheets IS NULL THEN 'no_rows'
                    WHEN price_sheets < 4 THEN 'missing_sheet'
                    WHEN sheets_with_blocks < 2 THEN 'no_blocks'
                    WHEN bad > 0 THEN 'bad_date'
                    ELSE 'accepted' END AS verdict""",
            "zeroifnull(taken) AS taken_rows",
            "zeroifnull(bad) AS bad_rows",
            "first_bad.sheet AS first_bad_sheet",
            "first_bad.row_idx AS first_bad_row",
            "first_bad.date_text AS first_bad_text",
        )

    def rows_of(self, editions_df: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the raw rows of the given workbooks, passing through `extra_columns` from `editions_df`."""
        selected_df = with_join_hint(editions_df.select("workbook_id", *extra_columns))
        tables_df, grid_df = (
            df.join(selected_df, "workbook_id", "left_semi")
            for df in (self._tables, self._grid)
        )
        return (
            _read_dated_tables(tables_df.filter(HAS_COUNTRY), grid_df)
            .join(selected_df, "workbook_id")
            .select(*_RAW_COLUMNS, *extra_columns)
        )


def get_latest_editions(validation_df: DataFrame) -> DataFrame:
    """Return the most recently fetched accepted workbook for each publisher."""
    accepted_df = validation_df.filter(IS_ACCEPTED).select(
        "publisher_id", *EDITION_ORDER
    )
    return get_latest_records(accepted_df, ["publisher_id"], EDITION_ORDER)


def load_workbooks(
    tables: Tables, dataset: Dataset, *, newest_only: bool = False
) -> None:
    """Overwrite both recent raw tables in one commit and record each workbook's validation result."""
    load = WorkbookLoad.of(tables)
    staged_validation = dataset.stage(WORKBOOK_VALIDATION_RESULTS, load.verdicts())
    validation_df = dataset.read(staged_validation)
    editions_df = (
        get_latest_editions(validation_df)
        if newest_only
        else validation_df.filter(IS_ACCEPTED)
    )
    prices_df = load.rows_of(editions_df, "publisher_id")
    route_sql = f"if(taxes, '{WITH_TAXES}', '{WO_TAXES}')"
    staged_raw, rejected_count = run_concurrently(
        dataset.spark,
        lambda: dataset.stage_routed(
            prices_df,
            route_sql,
            dict.fromkeys([WITH_TAXES, WO_TAXES], prices_df.columns),
        ),
        validation_df.filter(f"NOT {IS_ACCEPTED}").count,
    )
    # Clear the applied updates, since the new tables contain none of those merged into the old ones.
    dataset.commit(
        {
            **staged_raw,
            WORKBOOK_VALIDATION_RESULTS: staged_validation,
            APPLIED_UPDATES: None,
        },
        {ALL_STALE_KEY: True},
    )
    if rejected_count:
        _log.warning(
            "Rejected %d workbooks; see table %s.",
            rejected_count,
            WORKBOOK_VALIDATION_RESULTS,
        )


def load_workbook_prices(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load every valid workbook into the two recent raw tables, overwriting their contents."""
    dataset = open_target(spark, target)
    load_workbooks(Sources(spark, source_dir), dataset)
    return dataset[WITH_TAXES].unionByName(dataset[WO_TAXES]).select(_RAW_COLUMNS)


def workbook_load_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each workbook passes validation and where its first error occurs."""
    return (
        WorkbookLoad.of(Sources(spark, source_dir))
        .verdicts()
        .drop("publisher_id", "fetched_at")
    )
