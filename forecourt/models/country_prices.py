"""The country price grid: one row per lookup country and date, with twelve price columns.

If the long table has several prices for one cell, the maximum is used. Most reports build on this
model because it has at most one row per country and calendar day, regardless of duplicates in the
sources, so a country's history safely fits in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import DECIMAL_TYPE, count_non_null
from forecourt.models.eras import COUNTRY_DATE
from forecourt.models.reshape import stack_columns
from forecourt.models.sides import euro_prices
from forecourt.products import PRICE_COLUMNS, PRODUCTS, SIDES, Product

# `measure` is the index of a price column, used instead of the longer labels until the final output.
SERIES_KEY = ["country_code", "measure"]
PRODUCT_AND_SIDE = ["product_name", "taxes"]

_PRODUCT_AND_SIDE_BY_MEASURE = {
    f"{product.key}_{side}": (product, taxes)
    for taxes, side in SIDES.items()
    for product in PRODUCTS
}


def grid_from_long_table(long_prices_df: DataFrame) -> DataFrame:
    """Pivot an already stored long table into the price grid."""
    min_max_exprs = [
        F.expr(
            f"{agg_func}(if(product_name = '{product.name}' AND taxes = {taxes}, price, NULL))"
        ).alias(f"{agg_func}_{name}")
        for name, (product, taxes) in _PRODUCT_AND_SIDE_BY_MEASURE.items()
        for agg_func in ("min", "max")
    ]
    matched_df = long_prices_df.filter("country_code IS NOT NULL")
    return _grid(matched_df.groupBy(*COUNTRY_DATE, "country_name").agg(*min_max_exprs))


def grid_from_sides(sides_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Build the price grid directly from the tax-side rows of both eras, bypassing the long table.

    Duplicates do not affect min and max, so one aggregation of the wide rows replaces pairing,
    unpivoting and deduplication. Recent rows are included only if both tax sides are present.
    """
    has_both_sides = (
        "bool_or(taxes AND NOT archived) AND bool_or(NOT taxes AND NOT archived)"
    )

    def aggregate_price(agg_func: str, product: Product, taxes: bool) -> Column:
        agg_template = f"{agg_func}(euros[{PRODUCTS.index(product)}]) FILTER (WHERE taxes = {taxes} AND {{}})"
        return F.expr(
            f"if({has_both_sides}, {agg_template.format('true')}, {agg_template.format('archived')})"
        )

    min_max_exprs = [
        aggregate_price(agg_func, *product_and_side).alias(f"{agg_func}_{name}")
        for name, product_and_side in _PRODUCT_AND_SIDE_BY_MEASURE.items()
        for agg_func in ("min", "max")
    ]
    daily_df = (
        sides_df.withColumn("euros", euro_prices())
        .groupBy(*COUNTRY_DATE)
        .agg(*min_max_exprs)
    )
    return _grid(
        daily_df.join(
            countries_df.select("country_code", "country_name"), "country_code"
        )
    )


def _grid(min_max_df: DataFrame) -> DataFrame:
    has_conflict = " OR ".join(f"min_{name} < max_{name}" for name in PRICE_COLUMNS)
    max_columns = [f"max_{name}" for name in PRICE_COLUMNS]
    return min_max_df.select(
        *COUNTRY_DATE,
        "country_name",
        *[
            F.col(source).alias(name)
            for source, name in zip(max_columns, PRICE_COLUMNS)
        ],
        count_non_null(max_columns).alias("prices"),
        F.expr(f"coalesce({has_conflict}, false)").alias("ambiguous"),
    )


def keep_positive_prices(
    grid_df: DataFrame, data_type: str = DECIMAL_TYPE
) -> DataFrame:
    """Cast the grid's positive prices to `data_type` and set all other prices to null."""
    price_exprs = [
        f"if({name} > 0, cast({name} AS {data_type}), NULL) AS {name}"
        for name in PRICE_COLUMNS
    ]
    return grid_df.selectExpr(*COUNTRY_DATE, "country_name", *price_exprs)


def unpivot_measures(**templates: str) -> Column:
    """Unpivot into twelve rows with `measure` and one column per SQL template, where `{}` is the price column."""
    return stack_columns("measure", dict(enumerate(PRICE_COLUMNS)), templates)


def add_measure_labels(df: DataFrame) -> DataFrame:
    """Add the `product_name`, `price_units` and `taxes` for each row's `measure`."""
    label_structs = ", ".join(
        f"struct('{product.name}' AS product_name, '{product.units}' AS price_units, {taxes} AS taxes)"
        for product, taxes in _PRODUCT_AND_SIDE_BY_MEASURE.values()
    )
    return df.selectExpr("*", f"inline(array(array({label_structs})[measure]))")
