"""Exchange rates per currency and price conversion to national currencies."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import ratio, exceeds_tolerance
from forecourt.models.eras import COUNTRY_DATE
from forecourt.models.graph import PriceModels
from forecourt.models.reshape import get_product_attribute
from forecourt.models.series import partition_by_date
from forecourt.models.sides import has_price, melt_sides
from forecourt.operators.groups import (
    join_group_stats,
    has_skewed_group,
    with_group_aggregates,
)
from forecourt.operators.parallel import repartition_for_compute, estimate_task_count
from forecourt.operators.ranks import MEDIAN, quantile, build_frequency_table
from forecourt.sources.scratch import materialize


def compute_currency_rates(staged: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the median rate per currency and date, and count the countries deviating from it by over 1%."""
    # A rate of 1 indicates a euro quote, not a national currency rate.
    rates = (
        staged.filter("date IS NOT NULL AND exchange_rate > 0 AND exchange_rate <> 1")
        .groupBy(*COUNTRY_DATE)
        .agg(F.max("exchange_rate").alias("quoted"))
        .join(countries.select("country_code", "currency_code"), "country_code")
    )
    group_keys = ["currency_code", "date"]
    is_skewed = has_skewed_group(staged, ["date"])
    frequencies = build_frequency_table(
        rates if is_skewed else partition_by_date(rates),
        group_keys,
        "quoted",
        hot=is_skewed,
    )
    frequencies = with_group_aggregates(
        frequencies, group_keys, hot=is_skewed, rate=quantile("quoted", MEDIAN)
    )
    is_outlier = exceeds_tolerance("quoted", Fraction(1, 100), "rate")
    return frequencies.groupBy(*group_keys).agg(
        F.sum("copies").alias("countries"),
        F.max("rate").alias("rate"),
        F.min("quoted").alias("min_rate"),
        F.max("quoted").alias("max_rate"),
        F.sum(F.when(is_outlier, F.col("copies")).otherwise(0)).alias("dissenters"),
    )


def convert_to_national_currency(
    labelled_sides: DataFrame, max_age_days: int = 28
) -> DataFrame:
    """Divide each known country's prices by their rate, falling back to its latest rate for that currency."""
    known_country_rows = materialize(
        labelled_sides.filter("country_code IS NOT NULL"), free_shuffles=True
    )
    reported_rate = F.when(
        F.col("euro_exch_rate") > 0,
        F.struct(
            F.col("euro_exch_rate").alias("rate_used"), F.col("date").alias("rate_date")
        ),
    )
    # Run the as-of lookup on one row per country, currency and day instead of on every price.
    currency_keys = ["country_code", "currency_code"]
    daily_rates = (
        known_country_rows.filter(has_price())
        .groupBy(*currency_keys, "date")
        .agg(
            F.max("euro_exch_rate").alias("euro_exch_rate"),
            F.expr("bool_or((euro_exch_rate > 0) IS NOT TRUE) AS needed"),
        )
    )
    latest_rate = F.last(reported_rate, ignorenulls=True).over(
        Window.partitionBy(*currency_keys).orderBy("date")
    )
    fallback_rates = (
        repartition_for_compute(
            daily_rates,
            *currency_keys,
            at_least=estimate_task_count(known_country_rows),
        )
        .select(*currency_keys, "date", "needed", latest_rate.alias("borrowed"))
        .filter(
            F.col("needed") & (F.datediff("date", "borrowed.rate_date") <= max_age_days)
        )
        .drop("needed")
    )
    # Only the few rows with no reported rate are shuffled for the fallback join.
    filled_rows = join_group_stats(
        known_country_rows.filter(reported_rate.isNull()),
        fallback_rates,
        [*currency_keys, "date"],
    ).withColumnRenamed("borrowed", "rate")
    with_rates = (
        known_country_rows.filter(reported_rate.isNotNull())
        .withColumn("rate", reported_rate)
        .unionByName(filled_rows)
    )
    return melt_sides(with_rates, [*currency_keys, "date", "taxes", "rate"]).select(
        *COUNTRY_DATE,
        get_product_attribute("name").alias("product_name"),
        "taxes",
        "currency_code",
        "price",
        "rate.*",
        ratio("price", "rate.rate_used").alias("national_price"),
    )


def weekly_currency_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive one exchange rate per currency and date from the countries that share it."""
    models = PriceModels.of(spark, source_dir)
    return compute_currency_rates(models.staged_with_taxes, models.countries)


def national_currency_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Express long-table prices in national money, borrowing a recent rate where one is absent."""
    return convert_to_national_currency(
        PriceModels.of(spark, source_dir).with_counted_lookup().labelled_sides
    )
