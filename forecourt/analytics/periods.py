"""Time-based summaries of country prices: latest prices, period averages and seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import difference, lower_median
from forecourt.models.country_prices import (
    PRODUCT_AND_SIDE,
    SERIES_KEY,
    add_measure_labels,
    unpivot_measures,
    keep_positive_prices,
)
from forecourt.models.graph import PriceModels
from forecourt.models.series import partition_by_country
from forecourt.products import PRICE_COLUMNS

PERIODS = ("month", "quarter", "year")


def summarize_latest_prices(country_prices: DataFrame) -> DataFrame:
    """Return the latest price, previous price and 52-week range for each series."""
    window_sql = "PARTITION BY country_code ORDER BY date"
    unbounded_window_sql = (
        f"{window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    daily_prices = partition_by_country(
        keep_positive_prices(country_prices)
    ).selectExpr(
        "*",
        *[
            f"max(nvl2({name}, day, NULL)) OVER ({unbounded_window_sql}) AS {name}_last"
            for name in PRICE_COLUMNS
        ],
        *[
            f"lead(nvl2({name}, day, NULL)) IGNORE NULLS OVER ({window_sql}) AS {name}_next"
            for name in PRICE_COLUMNS
        ],
    )
    unpivot_expr = unpivot_measures(
        price="{}", age="{}_last - day", is_previous="{}_next = {}_last"
    )
    is_recent_sql = f"age < {52 * 7}"
    latest_sql, previous_sql = (
        f"max(price) FILTER (WHERE {condition})"
        for condition in ("age = 0", "is_previous")
    )
    summary = (
        daily_prices.select("country_code", "country_name", "date", unpivot_expr)
        .filter(f"price IS NOT NULL AND ({is_recent_sql} OR is_previous)")
        .groupBy(*SERIES_KEY, "country_name")
        .agg(
            F.max("date").alias("date"),
            F.expr(latest_sql).alias("price"),
            F.expr("max(date) FILTER (WHERE is_previous)").alias("previous_date"),
            F.expr(previous_sql).alias("previous_price"),
            difference(latest_sql, previous_sql).alias("change"),
            F.expr(f"min(price) FILTER (WHERE {is_recent_sql})").alias("low_52_weeks"),
            F.expr(f"max(price) FILTER (WHERE {is_recent_sql})").alias("high_52_weeks"),
        )
    )
    metric_columns = summary.drop(*SERIES_KEY, "country_name").columns
    return add_measure_labels(summary).select(
        "country_code",
        *PRODUCT_AND_SIDE,
        "country_name",
        "price_units",
        *metric_columns,
    )


def compute_period_averages(country_prices: DataFrame) -> DataFrame:
    """Compute monthly, quarterly and yearly averages per country and overall (null country code).

    Prices are pre-aggregated once by country and month, then rolled up to the five coarser groupings.
    """
    monthly_totals = (
        partition_by_country(keep_positive_prices(country_prices))
        .select(
            "country_code",
            F.trunc("date", "month").alias("month"),
            unpivot_measures(price="{}"),
        )
        .filter("price IS NOT NULL")
        .groupBy(*SERIES_KEY, "month")
        .agg(
            F.count("*").alias("prices"),
            F.sum(F.col("price").cast("double")).alias("total"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )
    groupings = [
        f"'{period}', trunc(month, '{period}'), {scope}"
        for period in PERIODS
        for scope in ("country_code", "NULL")
    ]
    stack_sql = f"stack({len(groupings)}, {', '.join(groupings)}) AS (period, period_start, scope)"
    aggregations = {
        "prices": F.sum("prices"),
        "mean_price": F.sum("total") / F.sum("prices"),
        "min_price": F.min("min_price"),
        "max_price": F.max("max_price"),
    }
    grouped = monthly_totals.selectExpr("*", stack_sql).groupBy(
        "period", "period_start", "measure", "scope"
    )
    averages = grouped.agg(*[expr.alias(name) for name, expr in aggregations.items()])
    return add_measure_labels(averages).selectExpr(
        "period",
        "period_start",
        *PRODUCT_AND_SIDE,
        "scope AS country_code",
        *aggregations,
    )


def compute_seasonal_profile(country_prices: DataFrame) -> DataFrame:
    """Average the ratio of each monthly median price to its year's mean of medians, over complete years."""
    year_window = Window.partitionBy(*SERIES_KEY, "year")
    medians = [
        lower_median(f"collect_list({name})").alias(name) for name in PRICE_COLUMNS
    ]
    factors = (
        partition_by_country(keep_positive_prices(country_prices, "double"))
        .groupBy(
            "country_code", F.year("date").alias("year"), F.month("date").alias("month")
        )
        .agg(*medians)
        .select("country_code", "year", "month", unpivot_measures(typical="{}"))
        .filter("typical IS NOT NULL")
        .withColumns(
            {
                "months": F.count("*").over(year_window),
                "level": F.avg("typical").over(year_window),
            }
        )
        .filter("months = 12")
        .groupBy("measure", "month")
        .agg(
            F.expr("count(*) AS country_years"),
            F.expr("avg(typical / level) AS seasonal_factor"),
        )
    )
    return add_measure_labels(factors).select(
        *PRODUCT_AND_SIDE, "month", "country_years", "seasonal_factor"
    )


def latest_price_board(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each country's latest price per product, with its latest change and 52-week range."""
    return summarize_latest_prices(PriceModels.of(spark, source_dir).country_prices)


def period_average_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly, quarterly and yearly average prices per country and across all countries."""
    return compute_period_averages(PriceModels.of(spark, source_dir).country_prices)


def seasonal_price_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly seasonal price factors per product and tax side."""
    return compute_seasonal_profile(PriceModels.of(spark, source_dir).country_prices)
