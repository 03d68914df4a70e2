"""Checks on the euro flag and exchange rate that control an archive row's conversion to euros.

An error in either can corrupt all twelve prices in the row, even if each was entered correctly.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import lower_median
from forecourt.models.eras import COUNTRY_DATE
from forecourt.models.graph import PriceModels
from forecourt.models.reshape import stack_products
from forecourt.models.series import series_window, partition_by_country
from forecourt.operators.groups import join_group_stats
from forecourt.products import PRODUCT_KEYS

# Log-distance thresholds: values within about 22% are a match, and beyond about 49% a mismatch.
_AGREES, _CLASHES = 0.2, 0.4


def _log_distance(left: str, right: str) -> Column:
    return F.expr(f"abs(ln({left}) - ln({right}))")


def find_wrong_flags(staged_archive_df: DataFrame, window_days: int = 56) -> DataFrame:
    """Return country-weeks where most net prices match their series with the euro flag inverted.

    Each price is compared with the median of at least three prices within `window_days`. `misfits` counts
    outliers that would match the median with the flag inverted. At an exchange rate near 1 both flag values
    match, so a flag is reported only if it differs from both the previous and the next flag. Duplicates with
    the same flag are aggregated to their maximum values, leaving at most two rows per country and date.
    """
    key_columns = [*COUNTRY_DATE, "price_in_euros"]
    max_prices = [
        F.max(f"{key}_wo_taxes").cast("double").alias(key) for key in PRODUCT_KEYS
    ]
    daily_df = (
        staged_archive_df.dropna(subset=COUNTRY_DATE)
        .groupBy(*key_columns)
        .agg(F.max("exchange_rate").alias("exchange_rate"), *max_prices)
        .filter("exchange_rate > 0")
    )
    candidate_prices = stack_products(
        as_flagged="try_divide({}, if(price_in_euros, 1, double(exchange_rate)))",
        otherwise="try_divide({}, if(price_in_euros, double(exchange_rate), 1))",
    )
    window_prices = F.collect_list("as_flagged").over(
        series_window().rangeBetween(-window_days, window_days)
    )
    window = Window.partitionBy("country_code").orderBy("date", "price_in_euros")
    flag = F.col("price_in_euros")
    matches_if_inverted = _log_distance("otherwise", "usual") < _AGREES
    return (
        partition_by_country(daily_df)
        .withColumn(
            "alone",
            (flag != F.lag(flag).over(window)) & (flag != F.lead(flag).over(window)),
        )
        .select(*key_columns, "exchange_rate", "alone", "day", candidate_prices)
        .filter("as_flagged > 0")
        .withColumn("nearby", window_prices)
        .filter("size(nearby) >= 3")
        .withColumn("usual", lower_median("nearby"))
        .groupBy(*key_columns, "exchange_rate", "alone")
        .agg(
            F.count("*").alias("prices"),
            F.count_if(matches_if_inverted).alias("agreeing"),
            F.count_if(
                matches_if_inverted & (_log_distance("as_flagged", "usual") > _CLASHES)
            ).alias("misfits"),
        )
        .filter("2 * if(alone, agreeing, misfits) > prices")
        .drop("alone", "agreeing")
    )


def find_invalid_rates(staged_archive_df: DataFrame) -> DataFrame:
    """Return one row per country, date and rate classified as `missing`, `zero`, `negative` or `slipped`.

    The reference rates are the highest positive rates on the nearest earlier and later dates. If they
    match within tolerance, the earlier is the `suggested_rate`, and an outlier from it is marked `slipped`.
    The reference rates differ across a currency changeover, so a changeover is not reported as an error.
    """
    rate_groups = staged_archive_df.dropna(subset=COUNTRY_DATE).groupBy(
        *COUNTRY_DATE, "exchange_rate"
    )
    counts_df = rate_groups.agg(F.count("*").alias("row_count"))
    window = Window.partitionBy("country_code").orderBy("date")
    is_stable = _log_distance("previous_rate", "next_rate") < _AGREES
    reference_df = (
        counts_df.groupBy(*COUNTRY_DATE)
        .agg(F.expr("max(exchange_rate) FILTER (WHERE exchange_rate > 0) AS usable"))
        .select(
            *COUNTRY_DATE,
            F.expr("lag(usable) IGNORE NULLS").over(window).alias("previous_rate"),
            F.expr("lead(usable) IGNORE NULLS").over(window).alias("next_rate"),
        )
        .withColumn("suggested_rate", F.when(is_stable, F.col("previous_rate")))
    )
    rate = F.col("exchange_rate")
    fault = (
        F.when(rate.isNull(), "missing")
        .when(rate == 0, "zero")
        .when(rate < 0, "negative")
        .when(_log_distance("exchange_rate", "suggested_rate") > _CLASHES, "slipped")
    )
    return (
        join_group_stats(counts_df, reference_df, COUNTRY_DATE)
        .withColumn("fault", fault)
        .filter("fault IS NOT NULL")
    )


def euro_flag_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find archive rows with an incorrect euro flag and count the affected net prices."""
    return find_wrong_flags(PriceModels.of(spark, source_dir).staged_archive)


def archive_rate_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """List invalid or mistyped archive exchange rates and suggest replacements from adjacent weeks."""
    return find_invalid_rates(PriceModels.of(spark, source_dir).staged_archive)
