"""Helpers for building Spark SQL expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression for `withColumn` so it is evaluated once per row, however often it is referenced.

    Spark inlines a regular column's expression into every filter on it, but does not inline generators.
    """
    return F.explode(F.array(expr))


def text_sql(text: str) -> str:
    """Return an escaped SQL string literal. Braces are also escaped to prevent `${name}` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def string_array_sql(values: Iterable[str]) -> str:
    """Return a SQL literal for a possibly empty array of strings."""
    return f"cast(array({', '.join(map(text_sql, values))}) AS array<string>)"
