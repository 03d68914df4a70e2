"""Staging models: the raw tables with price and rate strings parsed as exact decimals."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import parse_number_sql
from forecourt.products import ARCHIVE_MEASURES, RECENT_NUMBERS
from forecourt.sources.tables import RAW_TABLES, Tables


def _parse_numbers_sql(columns: list[str]) -> list[str]:
    return [f"{parse_number_sql(name)} AS {name}" for name in columns]


STAGED_ARCHIVE_COLUMNS = [
    "bulletin_number",
    "date",
    *_parse_numbers_sql(["exchange_rate"]),
    "price_in_euros",
    "country_code",
    *_parse_numbers_sql(ARCHIVE_MEASURES),
]
STAGED_RECENT_COLUMNS = ["country_code", "date", *_parse_numbers_sql(RECENT_NUMBERS)]


def stage_archive(raw_df: DataFrame) -> DataFrame:
    """Parse the archive's numeric columns, keeping every row. Invalid numbers become null."""
    return raw_df.selectExpr(*STAGED_ARCHIVE_COLUMNS)


def stage_recent(raw_df: DataFrame) -> DataFrame:
    """Parse a recent table's numeric columns, keeping every row. Invalid numbers become null."""
    return raw_df.selectExpr(*STAGED_RECENT_COLUMNS)


def union_tax_sides(gross_df: DataFrame, net_df: DataFrame) -> DataFrame:
    """Union the gross and net tables, with a leading `taxes` flag to distinguish them."""
    flagged_gross_df = gross_df.drop("taxes").selectExpr("true AS taxes", "*")
    flagged_net_df = net_df.drop("taxes").selectExpr("false AS taxes", "*")
    return flagged_gross_df.unionByName(flagged_net_df, allowMissingColumns=True)


def union_raw_keys(tables: Tables) -> DataFrame:
    """Return `source_table`, `date` and `country_code` for every row of the three raw tables."""
    key_dfs = [
        tables[name].select(F.lit(name).alias("source_table"), "date", "country_code")
        for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, key_dfs)
