"""Test data builders for handwritten source rows and a deliberately corrupted copy of the sample tables."""

import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from forecourt.sources.tables import (
    ARCHIVE,
    RAW_TABLES,
    SCHEMAS,
    UPDATES,
    WITH_TAXES,
    WO_TAXES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
# Tables eligible for null injection, mapped to their non-nullable columns.
_NON_NULL_COLUMNS = {
    ARCHIVE: {"bulletin_number", "price_in_euros"},
    WITH_TAXES: {"country_code"},
    WO_TAXES: {"country_code"},
    UPDATES: {"update_id", "received_at", "taxes", "withdrawn"},
    "archive_rows": {"file_id", "row_no", "bulnum"},
    "country_file_lines": {"file_id", "line_no"},
    "sheet_rows": {"workbook_id", "sheet", "row_idx"},
}


def week(offset: int) -> date:
    """Return the Monday `offset` weeks after the first Monday of 2021."""
    return date(2021, 1, 4) + timedelta(weeks=offset)


def make_timestamp(hours: float) -> datetime:
    return datetime(2021, 1, 4, tzinfo=UTC) + timedelta(hours=hours)


def make_recent_row(
    day: date | None, code: str = "AA", rate: str | None = "1", **prices
) -> dict:
    return {"date": day, "country_code": code, "exchange_rate": rate, **prices}


def make_diesel_series(*prices, code: str = "AA") -> list[dict]:
    """Build one recent-era row per weekly diesel price, skipping weeks whose price is None."""
    indexed_prices = enumerate(prices)
    return [
        make_recent_row(week(i), code, diesel=str(price))
        for i, price in indexed_prices
        if price is not None
    ]


def make_archive_row(
    day, code="AA", rate="1", in_euros=True, net=None, gross=None, vat=None, excise=None
):
    """Build an archive row with diesel measures only."""
    return {
        "bulletin_number": 1,
        "date": day,
        "country_code": code,
        "exchange_rate": rate,
        "price_in_euros": in_euros,
        "diesel_wo_taxes": net,
        "diesel_with_taxes": gross,
        "diesel_vat": vat,
        "diesel_excise": excise,
    }


def country(
    code: str, name: str | None = None, currency: str = "CRN", euro_year=None
) -> dict:
    name = f"Land {code}" if name is None else name
    return dict(zip(SCHEMAS["country_codes"], (code, name, currency, euro_year)))


def update(
    update_number: int, hours: float, diesel: str | None = None, **overrides
) -> dict:
    return {
        "update_id": update_number,
        "received_at": make_timestamp(hours),
        "taxes": True,
        "withdrawn": False,
        **make_recent_row(week(0), diesel=diesel),
        **overrides,
    }


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def read_rows(source_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(source_dir, f"{name}.parquet")).to_pylist()


def write_sources(output_dir: Path, **tables: list[dict]) -> str:
    """Write each source table as a Parquet directory that `append_source_file` can append to."""
    for name in SCHEMAS:
        append_source_file(output_dir, name, tables.get(name, []))
    return str(output_dir)


def append_source_file(source_dir: str | Path, name: str, rows: list[dict]) -> None:
    table_dir = Path(source_dir, f"{name}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        to_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def write_corrupted_sources(source_dir: Path, output_dir: Path) -> str:
    """Copy the source tables, injecting nulls, duplicate rows and duplicate keys with conflicting values."""
    rng = random.Random(7)
    tables = {name: read_rows(source_dir, name) for name in SCHEMAS}
    for name, non_null_columns in _NON_NULL_COLUMNS.items():
        for row in tables[name]:
            # Redelivered updates are always identical, so seed by row content to give duplicates the same nulls.
            row_rng = random.Random(str(row))
            row.update(
                {
                    key: None
                    for key in row
                    if key not in non_null_columns and row_rng.random() < 0.01
                }
            )
    for name in (*RAW_TABLES, UPDATES):
        rows = tables[name]
        for i, row in enumerate(rng.sample(rows, len(rows) // 20)):
            key_values = {
                key: row[key]
                for key in ("date", "country_code", "received_at")
                if key in row
            }
            rows += [row, {**rng.choice(rows), **key_values, "update_id": -1 - i}]
    return write_sources(output_dir, **tables)


def rows_of(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of plain tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def to_multiset(*rows: tuple) -> Counter:
    return Counter(rows)
