"""Ingest downloaded files into the source tables used by downstream loads.

<folder>/workbooks/<publisher>/*.xlsx   editions of a publisher's history workbook
<folder>/extracts/*.xls                 wide archive extracts, headers in the first row
<folder>/countries/*.csv                lookup files; later file names take precedence
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.groups import first_rows, has_skewed_group
from forecourt.operators.ordered import scan, preceding_sum
from forecourt.sources.dataset import Dataset, open_target
from forecourt.sources.files import Folder
from forecourt.sources.tables import (
    COUNTRIES,
    EXTRACT_COLUMNS,
    SourceError,
    get_declared_schema,
)
from forecourt.spreadsheets.reader import Spreadsheets, read_spreadsheets

UNREADABLE_FILES = "unreadable_files"

# Maps the history workbook headers, exactly as published, to column names.
PUBLISHED_HEADERS = {
    "Date": "date",
    "Exchange\rRate\rTo €": "exchange_rate",
    "Euro-super 95  (I)": "euro_super",
    " Gas oil automobile Automotive gas oil Dieselkraftstoff (I)": "diesel",
    " Gas oil de chauffage Heating gas oil Heizöl (II)": "heating_gasoil",
    " Fuel oil - Schweres Heizöl (III) Soufre <= 1% Sulphur <= 1% Schwefel <= 1%": "fueloil_sulfur_lt_1",
    " Fuel oil - Schweres Heizöl (III) Soufre ": "fueloil_sulfur_lt_1",
    "GPL pour moteur LPG motor fuel": "lpg",
    " Fuel oil -Schweres Heizöl (III) Soufre > 1% Sulphur > 1% Schwefel > 1%": "fueloil_sulfur_ht_1",
}

_log = logging.getLogger(__name__)


def build_workbook_tables(
    spreadsheets: Spreadsheets, range_code: str
) -> dict[str, DataFrame]:
    """Build `workbooks` and `sheet_rows`, using each file's folder as publisher and its mtime as fetch time."""
    workbook_id = F.xxhash64("file").alias("workbook_id")
    workbooks_df = spreadsheets.files.select(
        workbook_id,
        F.xxhash64(F.regexp_replace("file", "/[^/]*$", "")).alias("publisher_id"),
        F.col("modified_at").alias("fetched_at"),
        F.col("file").alias("file_name"),
        F.lit(range_code).alias("range_code"),
    )
    rows_df = spreadsheets.grid.select(workbook_id, "sheet", "row_idx", "cells")
    return {"workbooks": workbooks_df, "sheet_rows": rows_df}


def build_extract_rows(spreadsheets: Spreadsheets) -> DataFrame:
    """Return `file`, `row_no` and the 29 extract columns, matched by header in any order.

    Headers are normalized, so `EURO HT` maps to `euro_ht`. For each file, the sheet with the most matching
    headers is read. Raises `SourceError` if that sheet is missing any column or the file has no header row.
    """
    grid_df = spreadsheets.grid
    files_df = spreadsheets.files.filter("fault IS NULL").select("file")
    names_sql = "transform(cells, header -> lower(replace(header, ' ', '_'))) AS names"
    headers_df = grid_df.filter("row_idx = 0").selectExpr("file", "sheet", names_sql)
    missing_columns = F.array_except(
        F.lit(EXTRACT_COLUMNS), F.coalesce("names", F.array())
    )
    sheets_df = first_rows(
        files_df.join(headers_df, "file", "left"),
        ["file"],
        [F.size(missing_columns), "sheet"],
        1,
    )
    if (
        invalid_file := sheets_df.select("file", missing_columns)
        .filter(F.size(missing_columns) > 0)
        .first()
    ):
        raise SourceError(
            f"{invalid_file[0]} lacks these columns: {', '.join(invalid_file[1])}"
        )

    positions = F.transform(
        F.lit(EXTRACT_COLUMNS),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    positions_df = sheets_df.select("file", "sheet", positions.alias("positions"))
    columns = [
        f"get(cells, positions[{index}]) AS {name}"
        for index, name in enumerate(EXTRACT_COLUMNS)
    ]
    rows_df = grid_df.filter("row_idx > 0").join(positions_df, ["file", "sheet"])
    return rows_df.selectExpr("file", "row_idx AS row_no", *columns)


def read_lookup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manually maintained CSV files as numbered lines, assigning file IDs in file name order."""
    contents_df = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.[cC][sS][vV]"
    )
    contents_df = contents_df.selectExpr("_metadata.file_path AS file", "value")
    files_df = contents_df.select("file", F.lit(folder).alias("folder"))
    is_skewed = has_skewed_group(files_df, ["folder"])
    numbered_files_df = scan(
        files_df, ["folder"], ["file"], hot=is_skewed, earlier=preceding_sum(F.lit(1))
    )
    lines_df = contents_df.select(
        "file", F.posexplode(F.split("value", r"\r\n?|\n")).alias("at", "line")
    )
    return lines_df.join(numbered_files_df, "file").selectExpr(
        "earlier + 1 AS file_id", "bigint(at + 1) AS line_no", "line"
    )


def land_files(
    spark: SparkSession, folder: str, target: str, range_code: str = "GB"
) -> Dataset:
    """Overwrite the target's source tables with the files from whichever subfolders exist.

    The target can then be used as the source folder of any job. `range_code` is the country code for
    single-country sheets. Default header aliases and an empty lookup are created if missing; builds
    fail until that lookup has been populated from country files.
    """
    downloads = Folder(spark, folder)
    dataset = open_target(spark, target)
    tables, file_listings = {}, []
    if downloads.has("workbooks"):
        spreadsheets = read_spreadsheets(spark, f"{downloads.path}/workbooks")
        tables.update(build_workbook_tables(spreadsheets, range_code))
        file_listings.append(spreadsheets.files)
    if downloads.has("extracts"):
        spreadsheets = read_spreadsheets(spark, f"{downloads.path}/extracts")
        rows = build_extract_rows(spreadsheets).withColumn("file", F.xxhash64("file"))
        tables["archive_rows"] = rows.withColumnRenamed("file", "file_id")
        file_listings.append(spreadsheets.files)
    if downloads.has("countries"):
        tables["country_file_lines"] = read_lookup_lines(
            spark, f"{downloads.path}/countries"
        )
    if not tables:
        raise SourceError(
            f"{folder} has none of the folders workbooks, extracts and countries."
        )

    if file_listings:
        tables[UNREADABLE_FILES] = reduce(DataFrame.union, file_listings).filter(
            "fault IS NOT NULL"
        )
    aliases = [
        (*alias, priority)
        for priority, alias in enumerate(PUBLISHED_HEADERS.items(), 1)
    ]
    for name, rows in {"header_aliases": aliases, COUNTRIES: []}.items():
        if name not in dataset:
            tables[name] = spark.createDataFrame(
                rows, get_declared_schema(name)
            ).coalesce(1)
    dataset.commit({name: dataset.stage(name, df) for name, df in tables.items()})
    if file_listings and (unreadable_count := dataset[UNREADABLE_FILES].count()):
        _log.warning(
            "Could not decode %d files; see table %s.",
            unreadable_count,
            UNREADABLE_FILES,
        )
    return dataset
