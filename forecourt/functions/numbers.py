"""Lenient number parsing and exact arithmetic over the full range of decimal(38,9).

Spark reduces the scale when a result could exceed 38 digits: the quotient or product of two
decimal(38,9) values has scale 6. Six decimal places in thousandths equal the nine required, so these
helpers compute in thousandths and rescale at the end. Rounding is always half away from zero, and
overflow returns null rather than raising an error.

Each helper takes column names or SQL expressions and builds a single SQL expression, which keeps
plan construction fast. Helpers ending in `_sql` return a SQL string so they can be nested.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(38,9)"

_MANTISSA = r"(?:\d++\.?+\d*+|\.\d++)"
_NUMBER_PATTERN = rf"\s*+[+-]?+(?![0.]++[eE]){_MANTISSA}(?:[eE][+-]?+0*\d{{1,5}})?+\s*+"
# Try the common format first because it is much faster to match.
_CASTABLE_PATTERN = rf"^(?:\d+\.\d+|{_NUMBER_PATTERN})\z"
# Zero with an exponent, or a value that underflows to zero. The cast rejects both.
_UNDERFLOW_PATTERN = (
    rf"^\s*+[+-]?+(?={_MANTISSA}[eE])(?:[0.]++[eE][+-]?+|[\d.]++[eE]-)\d++\s*+\z"
)


def parse_number_sql(text: str) -> str:
    """Build SQL that parses a string as a decimal, returning null for invalid input.

    Commas in any position are treated as thousands separators. Surrounding ASCII whitespace, a sign and
    an exponent are allowed; non-ASCII digits, footnote markers and more than 29 integer digits are not.
    """
    cleaned = f"replace({text}, ',')"
    return (
        f"CASE WHEN {cleaned} RLIKE r'{_CASTABLE_PATTERN}' THEN try_cast({cleaned} AS {DECIMAL_TYPE}) "
        f"WHEN {cleaned} RLIKE r'{_UNDERFLOW_PATTERN}' THEN cast(0 AS {DECIMAL_TYPE}) END"
    )


def parse_number(text: str) -> Column:
    return F.expr(parse_number_sql(text))


def parse_number_columns(columns: list[str]) -> list[Column]:
    """Parse each column as in `parse_number`, preserving its name."""
    return [F.expr(f"{parse_number_sql(name)} AS {name}") for name in columns]


def count_non_null(columns: list[str]) -> Column:
    """Count the non-null values across the given columns in each row."""
    return F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in columns))


def _from_thousandths(thousandths: str, scale: int) -> str:
    return f"try_cast(round({thousandths}, {scale - 3}) * 0.001 AS {DECIMAL_TYPE})"


def quotient_sql(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL for a quotient rounded to nine decimals, then to `scale` (at most six); null for a zero divisor."""
    thousandths = f"try_divide(cast({dividend} AS {DECIMAL_TYPE}) * 1000, {divisor})"
    return _from_thousandths(thousandths, scale)


def gross_price_sql(net: str, excise: str, vat_percent: str) -> str:
    """Build SQL for (net + excise) x (1 + vat / 100), rounding each step to nine decimals and the result to two."""
    taxable = f"try_add({net} * 1000, {excise} * 1000)"
    factor = f"cast({vat_percent} / 100 AS decimal(37,9)) + 1"
    return _from_thousandths(f"try_multiply({taxable}, {factor})", 2)


def difference(minuend: str, subtrahend: str) -> Column:
    """Return the exact difference. Plain subtraction would lose the ninth decimal place."""
    direct_diff = f"try_cast({minuend} AS decimal(37,9)) - try_cast({subtrahend} AS decimal(37,9))"
    overflow_fallback = (
        f"concat(try_subtract({minuend} * 1000, {subtrahend} * 1000), 'e-3')"
    )
    return F.expr(
        f"coalesce({direct_diff}, try_cast({overflow_fallback} AS {DECIMAL_TYPE}))"
    )


def exceeds_multiple(value: str, multiple: Fraction, base: str) -> Column:
    """Check value > multiple x base exactly, splitting integer and fractional parts to avoid overflow."""

    def excess_sql(template: str) -> str:
        return f"{template.format(value)} * {multiple.denominator} - {template.format(base)} * {multiple.numerator}"

    integer_part = "cast(({0}) - ({0}) % 1 AS decimal(30,0))"
    fractional_part = "(({0}) % 1)"
    return F.expr(
        f"{excess_sql(integer_part)} + ceil({excess_sql(fractional_part)}) > 0"
    )


def exceeds_tolerance(value: str, tolerance: Fraction, base: str) -> Column:
    """Check exactly whether `value` deviates from a positive `base` by more than the relative `tolerance`."""
    return exceeds_multiple(value, 1 + tolerance, base) | exceeds_multiple(
        base, 1 / (1 - tolerance), value
    )


def ratio(dividend: str, divisor: str) -> Column:
    """Return the unrounded quotient of two numbers as a double."""
    return F.expr(f"try_divide(double({dividend}), double({divisor}))")


def lower_median(values: str) -> Column:
    """Return the median of an array, using the lower middle value if its length is even."""
    return F.expr(f"get(sort_array({values}), shiftright(size({values}) - 1, 1))")
