"""Source table schemas and lookup by logical name."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from forecourt.products import ARCHIVE_MEASURES, PRODUCT_KEYS, RECENT_NUMBERS, SIDES
from forecourt.session import max_batch_bytes
from forecourt.sources.dataset import Dataset
from forecourt.sources.files import Folder

ARCHIVE = "raw_prices_1994"
RECENT = {taxes: f"raw_prices_2005_{side}" for taxes, side in SIDES.items()}
WITH_TAXES, WO_TAXES = RECENT[True], RECENT[False]
RAW_TABLES = (ARCHIVE, WITH_TAXES, WO_TAXES)
COUNTRIES = "country_codes"
MODEL_SOURCES = (*RAW_TABLES, COUNTRIES)
UPDATES = "price_updates"

# Abbreviations for the products and their four measures in the legacy extracts, in catalogue order.
_EXTRACT_STEMS = ("euro", "diesel", "hgasoil", "rfo_1", "rfo_2", "lpg_1")
_EXTRACT_PARTS = ("ht", "ttc", "tva", "excise")
EXTRACT_MEASURES = [
    f"{product}_{measure}" for product in _EXTRACT_STEMS for measure in _EXTRACT_PARTS
]
EXTRACT_COLUMNS = [
    "bulnum",
    "country_id",
    *EXTRACT_MEASURES,
    "taux",
    "price_date",
    "euro_price",
]

# Any lookup from table name to DataFrame: `Sources`, a `Dataset`, a dict or a ChainMap of them.
Tables = Mapping[str, DataFrame]


def _string_columns(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_RECENT_COLUMNS = {
    "date": "date",
    **_string_columns(["exchange_rate", "country_code", *PRODUCT_KEYS]),
}

# Required columns for each source. Extra columns are allowed and passed through.
SCHEMAS = {
    ARCHIVE: {
        "bulletin_number": "bigint",
        **_string_columns(["country_code", *ARCHIVE_MEASURES, "exchange_rate"]),
        "date": "date",
        "price_in_euros": "boolean",
    },
    WITH_TAXES: _RECENT_COLUMNS,
    WO_TAXES: _RECENT_COLUMNS,
    COUNTRIES: {
        **_string_columns(["country_code", "country_name", "currency_code"]),
        "euro_year": "int",
    },
    UPDATES: {
        "update_id": "bigint",
        "received_at": "timestamp",
        "date": "date",
        "country_code": "string",
        "taxes": "boolean",
        "withdrawn": "boolean",
        **_string_columns(RECENT_NUMBERS),
    },
    "archive_rows": {
        "file_id": "bigint",
        "row_no": "bigint",
        **_string_columns(EXTRACT_COLUMNS),
    },
    "country_file_lines": {"file_id": "bigint", "line_no": "bigint", "line": "string"},
    "header_aliases": {"header": "string", "column_name": "string", "priority": "int"},
    "sheet_rows": {
        "workbook_id": "bigint",
        "sheet": "string",
        "row_idx": "bigint",
        "cells": "array<string>",
    },
    "workbooks": {
        "workbook_id": "bigint",
        "publisher_id": "bigint",
        "fetched_at": "timestamp",
        **_string_columns(["file_name", "range_code"]),
    },
}


class SourceError(ValueError):
    """A source table is missing or does not match its declared schema."""


def get_declared_schema(name: str) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def require_columns(name: str, df: DataFrame) -> DataFrame:
    """Return `df` if it has the source's required columns and types; otherwise raise SourceError."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} {dtype}"
        for column, dtype in SCHEMAS[name].items()
        if actual_types.get(column) != dtype
    ]
    if mismatches:
        raise SourceError(f"Source {name} lacks these columns: {', '.join(mismatches)}")
    return df


class Sources:
    """Reader for the source tables in a directory, stored as `<name>.parquet` or as dataset tables."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self._folder = Folder(spark, source_dir)
        self._dataset = Dataset(spark, source_dir)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = require_columns(name, self._open(name))
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        if name in self._dataset:
            return self._dataset[name]
        return self.spark.read.parquet(f"{self._folder.path}/{self._landed(name)}")

    def _landed(self, name: str) -> str:
        if not self._folder.has(f"{name}.parquet"):
            raise SourceError(f"Source {name} is not in {self._folder.path}")
        return f"{name}.parquet"

    def stream(self, name: str) -> DataFrame:
        """Read the source as a file stream using its declared schema."""
        reader = self.spark.readStream.schema(get_declared_schema(name))
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes(self.spark))
        # Pick up newly copied files even if they have an old modification time.
        reader = reader.option("maxFileAge", "36500d")
        # Use a glob so the path can match either a directory or a single file.
        return reader.parquet(f"{self._folder.path}/{{{self._landed(name)}}}")
