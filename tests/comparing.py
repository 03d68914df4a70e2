"""Helpers for comparing a job's output with its reference SQL query run in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.plain_sql import render_statement
from forecourt.sources.tables import SCHEMAS


def run_sql(source_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(source_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(sql))


def run_reference_query(source_dir: str | Path, name: str) -> pa.Table:
    return run_sql(source_dir, render_statement(name))


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match in any order, comparing floats within a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), actual.column_names
    schema = pa.schema(zip(actual.column_names, actual.schema.types))
    actual = _to_sortable_table(actual.cast(schema))
    expected = _to_sortable_table(expected.select(schema.names).cast(schema))
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    exact_columns = [name for name in schema.names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    assert actual.select(exact_columns).equals(
        expected.select(exact_columns)
    ), _format_differences(actual, expected, exact_columns)
    for name in float_columns:
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-8,
            atol=1e-7,
            err_msg=name,
        )


def _to_sortable_table(table: pa.Table) -> pa.Table:
    columns = [
        (
            pa.array(map(repr, column.to_pylist()), pa.string())
            if pa.types.is_list(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def _format_differences(
    actual: pa.Table, expected: pa.Table, columns: list[str]
) -> str:
    with duckdb.connect() as connection:
        connection.register("got", actual.select(columns))
        connection.register("wanted", expected.select(columns))
        extra, missing = (
            connection.execute(
                f"FROM {left} EXCEPT ALL FROM {right} ORDER BY ALL"
            ).fetchall()
            for left, right in (("got", "wanted"), ("wanted", "got"))
        )
    return f"{len(extra)} rows too many: {extra[:2]}\n{len(missing)} rows absent: {missing[:2]}"
