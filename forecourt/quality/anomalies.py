"""Anomaly detection for prices that are valid numbers but suspicious within their time series."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.expressions import evaluate_once
from forecourt.functions.numbers import exceeds_multiple, lower_median
from forecourt.models.graph import PriceModels
from forecourt.models.series import SERIES_KEYS, series_window, build_price_series


def find_stale_runs(series_df: DataFrame, min_reports: int = 4) -> DataFrame:
    """Return runs of at least `min_reports` consecutive equal prices, with the price after each run."""
    window = series_window()
    price_changed = ~F.col("price").eqNullSafe(F.lag("price").over(window))
    runs_df = series_df.withColumns(
        {"changed": price_changed, "next_price": F.lead("price").over(window)}
    ).withColumn("run", F.count_if("changed").over(window))
    return (
        runs_df.filter("NOT changed OR price = next_price")
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("reports"),
            F.max("price").alias("price"),
            F.max_by("next_price", "date").alias("next_price"),
        )
        .filter(F.col("reports") >= min_reports)
        .drop("run")
    )


def find_spikes(
    series_df: DataFrame, window_days: int = 28, factor: Fraction = Fraction(3, 2)
) -> DataFrame:
    """Return prices that differ from the rolling median by a ratio greater than `factor`.

    The window extends `window_days` in each direction and must contain at least three prices.
    """
    window_prices = F.collect_list("price").over(
        series_window().rangeBetween(-window_days, window_days)
    )
    direction = F.when(exceeds_multiple("price", factor, "local_median"), "high").when(
        exceeds_multiple("local_median", factor, "price"), "low"
    )
    return (
        series_df.withColumn("nearby", window_prices)
        .withColumn("local_median", evaluate_once(lower_median("nearby")))
        .selectExpr(
            *SERIES_KEYS,
            "date",
            "price",
            "local_median",
            "bigint(size(nearby)) AS neighbours"
        )
        .withColumn("direction", direction)
        .filter("neighbours >= 3 AND direction IS NOT NULL")
    )


def stale_price_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find runs of unchanged net prices, which may indicate copied or regulated values."""
    return find_stale_runs(
        build_price_series(PriceModels.of(spark, source_dir).staged_wo_taxes)
    )


def price_spike_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag gross price outliers relative to the surrounding weeks, such as misplaced decimal points."""
    return find_spikes(
        build_price_series(PriceModels.of(spark, source_dir).staged_with_taxes)
    )
