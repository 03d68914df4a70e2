"""The long table: one distinct row per date, country, product, tax side and price."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.expressions import evaluate_once
from forecourt.functions.numbers import DECIMAL_TYPE
from forecourt.models.eras import COUNTRY_DATE
from forecourt.models.reshape import get_product_attribute
from forecourt.models.sides import (
    melted_to_sides,
    get_distinct_gross_rates,
    find_irregular_weeks,
    melt_sides,
    join_prices_to_rates,
    drop_unpaired_sides,
)
from forecourt.operators.groups import flag_candidate_rows
from forecourt.sources.scratch import Materializer

# The name of the stored table and of the model that builds it.
LONG_TABLE = "long_prices"
LONG_MODEL = "build_long_prices"
_COLUMN_TYPES = {
    "date": "date",
    "country_name": "string",
    "country_code": "string",
    "product_name": "string",
    "price_units": "string",
    "currency_code": "string",
    "euro_exch_rate": DECIMAL_TYPE,
    "price": DECIMAL_TYPE,
    "taxes": "boolean",
}
LONG_COLUMNS = list(_COLUMN_TYPES)
LONG_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _COLUMN_TYPES.items()
)

_DIMENSION_COLUMNS = [
    "date",
    "country_name",
    "country_code",
    "currency_code",
    "euro_exch_rate",
    "taxes",
]
_LOOKUP_COLUMNS = ["listed_code", "country_name", "currency_code"]


def _join_country_lookup(
    sides_df: DataFrame, countries_df: DataFrame, how: str = "left"
) -> DataFrame:
    lookup_df = countries_df.selectExpr(
        "country_code", "country_code AS listed_code", *_LOOKUP_COLUMNS[1:]
    )
    return sides_df.join(lookup_df, "country_code", how)


def _apply_country_labels(joined_df: DataFrame) -> DataFrame:
    return joined_df.selectExpr(
        "* EXCEPT (country_code, listed_code, currency_code, exchange_rate)",
        "listed_code AS country_code",
        "if(exchange_rate = 1, 'EUR', currency_code) AS currency_code",
        "exchange_rate AS euro_exch_rate",
    )


def enrich_with_countries(sides_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Add the lookup's country code, name and currency to each row, or nulls for unmatched codes.

    An exchange rate of exactly 1 sets the currency to EUR, overriding the lookup.
    """
    return _apply_country_labels(_join_country_lookup(sides_df, countries_df))


def pair_and_enrich(sides_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Enrich archive rows and paired recent rows with country data, ensuring unique long-table rows.

    Nearly every country-date key matches the lookup and has one row per tax side, so it cannot
    contain duplicate prices. Only the remaining keys and the unmatched countries, which all share
    a null code, need to be unpivoted and shuffled for deduplication.
    """
    joined_df = _join_country_lookup(drop_unpaired_sides(sides_df), countries_df)
    # Evaluate the route as one value to block predicate pushdown, so all branches reuse the same shuffles.
    route_sql = "CASE WHEN lanes IS NOT NULL THEN 'borrowing' WHEN alone AND listed_code IS NOT NULL THEN 'plain' END"
    routed_df = joined_df.withColumn("route", evaluate_once(F.expr(route_sql)))
    id_columns = [*_LOOKUP_COLUMNS, "taxes"]
    regular_df = _apply_country_labels(
        routed_df.filter("route = 'plain'").drop("route", "alone", "lanes")
    )
    with_rates_df = join_prices_to_rates(
        routed_df.filter("route = 'borrowing'"),
        get_distinct_gross_rates(sides_df),
        id_columns,
    )
    remaining_df = melt_sides(
        routed_df.filter("route IS NULL"), [*COUNTRY_DATE, "exchange_rate", *id_columns]
    )
    deduplicated_df = (
        _apply_country_labels(remaining_df.unionByName(with_rates_df))
        .select(*_DIMENSION_COLUMNS, "position", "price")
        .distinct()
    )
    return regular_df.unionByName(
        melted_to_sides(deduplicated_df), allowMissingColumns=True
    )


def build_enriched_sides(
    source_dfs: Sequence[DataFrame], countries_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the same result as `pair_and_enrich` over all sources, shuffling only a small subset of rows.

    Regular weeks of countries in the lookup only need enrichment, so they are read directly from their source.
    The remaining weeks are paired eagerly and stored by `materializer`. Each source is filtered before the
    union so that Spark does not copy the prices of rows it then drops.
    """
    flagged_dfs = flag_candidate_rows(
        source_dfs,
        find_irregular_weeks(reduce(DataFrame.unionByName, source_dfs)),
        COUNTRY_DATE,
    )
    codes_df = countries_df.selectExpr("country_code", "true AS listed").distinct()
    irregular_dfs = [
        sides_df.join(codes_df, "country_code", "left")
        .filter("suspect OR listed IS NULL")
        .drop("suspect", "listed")
        for sides_df in flagged_dfs
    ]
    regular_dfs = [
        _apply_country_labels(
            _join_country_lookup(
                sides_df.filter("NOT suspect").drop("suspect", "archived"),
                countries_df,
                "inner",
            )
        )
        for sides_df in flagged_dfs
    ]
    paired_df = pair_and_enrich(
        materializer(reduce(DataFrame.unionByName, irregular_dfs)), countries_df
    )
    return reduce(DataFrame.unionByName, regular_dfs, materializer(paired_df))


def to_long_format(enriched_df: DataFrame) -> DataFrame:
    """Unpivot the enriched tax-side rows to one row per price, preserving their order."""
    product_attributes = {
        "product_name": get_product_attribute("name"),
        "price_units": get_product_attribute("units"),
    }
    return (
        melt_sides(enriched_df, _DIMENSION_COLUMNS)
        .withColumns(product_attributes)
        .select(*LONG_COLUMNS)
    )
