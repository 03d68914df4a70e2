"""Date expressions that do not depend on the session's time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def week_start(date_col: str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date_col, F.weekday(date_col))


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = f"unix_micros({timestamp_col})"
    midnight = f"{micros} - pmod({micros}, {MICROS_PER_DAY})"
    return F.expr(f"date_from_unix_date(int(({midnight}) div {MICROS_PER_DAY}))")


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct `date` values to the driver; the result is bounded by the number of calendar days."""
    return [day for (day,) in df.select("date").distinct().collect()]


def is_in_dates(date_col: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate on a date column that can be pushed down to the Parquet scan."""
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return F.expr(f"{date_col} IN ({literals})") if literals else F.lit(False)
