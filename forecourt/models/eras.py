"""Era models: wide-format euro prices from the archive source (before 2005) and the recent source."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import gross_price_sql, quotient_sql
from forecourt.operators.salting import salted_join_with_duplicates
from forecourt.products import ARCHIVE_MEASURES, PRODUCT_KEYS, SIDES

CUTOFF = date(2005, 1, 1)
BEFORE_CUTOFF = f"date < DATE'{CUTOFF}'"
COUNTRY_DATE = ["date", "country_code"]


def before_cutoff() -> Column:
    """Return the archive-era date filter. A range predicate is pushed down to the scan; `year()` is not."""
    return F.expr(BEFORE_CUTOFF)


def zero_rate_sql(rate: str = "exchange_rate") -> str:
    return f"{rate} <=> 0"


def has_zero_rate(rate: str = "exchange_rate") -> Column:
    """Match archive rows with a zero exchange rate, which cannot be converted and are quarantined."""
    return F.expr(zero_rate_sql(rate))


def to_euros_sql(amount: str, already_in_euros: str, rate: str) -> str:
    """Return SQL that divides a local-currency amount by the rate, rounded to cents. Euro amounts stay unrounded."""
    return f"if({already_in_euros}, {amount}, {quotient_sql(amount, rate, 2)})"


def euro_rate_sql(rate: str) -> str:
    """Return SQL that inverts the archive's units-per-euro rate to euros per local currency unit."""
    return quotient_sql("1", rate, 5)


def _convert_measure_sql(measure: str) -> str:
    amount_sql = to_euros_sql(measure, "price_in_euros", "exchange_rate")
    return measure if measure.endswith("_vat") else f"{amount_sql} AS {measure}"


def _impute_measure_sql(measure: str) -> str:
    key = measure.removesuffix("_with_taxes")
    gross_sql = gross_price_sql(f"{key}_wo_taxes", f"{key}_excise", f"{key}_vat")
    return (
        f"coalesce({measure}, {gross_sql}) AS {measure}"
        if key in PRODUCT_KEYS
        else measure
    )


_EURO_RATE = f"{euro_rate_sql('exchange_rate')} AS exchange_rate"
EURO_COLUMNS = [*COUNTRY_DATE, _EURO_RATE, *map(_convert_measure_sql, ARCHIVE_MEASURES)]
IMPUTED_COLUMNS = [
    *COUNTRY_DATE,
    "exchange_rate",
    *map(_impute_measure_sql, ARCHIVE_MEASURES),
]


def convert_to_euros(staged_df: DataFrame) -> DataFrame:
    """Convert archive amounts and exchange rates to euros. VAT is a percentage and is left unchanged."""
    return staged_df.filter(~has_zero_rate()).selectExpr(*EURO_COLUMNS)


def impute_gross(converted_df: DataFrame) -> DataFrame:
    """Impute missing gross prices from the net price, excise duty and VAT rate."""
    return converted_df.selectExpr(*IMPUTED_COLUMNS)


def alias_side_prices_sql(taxes: bool) -> list[str]:
    """Return SQL expressions that alias the six product columns with their tax-side suffix."""
    return [f"{key} AS {key}_{SIDES[taxes]}" for key in PRODUCT_KEYS]


def join_gross_and_net(with_taxes_df: DataFrame, wo_taxes_df: DataFrame) -> DataFrame:
    """Join the staged gross and net rows on country and date, keeping the gross row's exchange rate.

    Unmatched rows are dropped, and duplicate join keys produce one row per combination. This fan-out
    is intended for this model, but the long table is built without it.
    """
    gross_df = with_taxes_df.selectExpr(
        *COUNTRY_DATE, "exchange_rate", *alias_side_prices_sql(True)
    )
    net_df = wo_taxes_df.selectExpr(*COUNTRY_DATE, *alias_side_prices_sql(False))
    return salted_join_with_duplicates(gross_df, net_df, COUNTRY_DATE)
