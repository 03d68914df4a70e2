"""Per-series least-squares regressions, each solved from sums computed in a single aggregation."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import difference, exceeds_multiple, ratio
from forecourt.models.graph import PriceModels
from forecourt.models.series import (
    SERIES_KEYS,
    series_window,
    build_gross_net_series,
    build_price_series,
)
from forecourt.operators.groups import has_skewed_group
from forecourt.operators.ranks import compute_lower_medians
from forecourt.sources.scratch import materialize

# Prices beyond these gross-to-net and week-over-week ratios are treated as data entry errors.
MAX_MARKUP = Fraction(5)
MAX_WEEKLY_RATIO = Fraction(5, 4)


def estimate_implied_taxes(series: DataFrame, min_dates: int = 8) -> DataFrame:
    """Fit gross = slope x net + intercept per series and year, and derive VAT and excise from the fit.

    Years in which the net price range is under one euro are excluded, as they cannot determine a line.
    """
    is_plausible = (F.col("gross") > F.col("net")) & exceeds_multiple(
        "net", 1 / MAX_MARKUP, "gross"
    )
    fits = (
        series.filter(is_plausible)
        .groupBy(*SERIES_KEYS, F.year("date").alias("year"))
        .agg(
            F.count("*").alias("dates"),
            F.regr_slope("gross", "net").alias("slope"),
            F.regr_intercept("gross", "net").alias("intercept"),
            difference("max(net)", "min(net)").alias("net_span"),
        )
    )
    has_plausible_slope = F.col("slope") >= 0.5
    return (
        fits.filter((F.col("dates") >= min_dates) & (F.col("net_span") >= 1))
        .withColumn(
            "vat_percent", F.when(has_plausible_slope, 100 * (F.col("slope") - 1))
        )
        .withColumn(
            "excise", F.when(has_plausible_slope, F.col("intercept") / F.col("slope"))
        )
        .drop("net_span")
    )


def compute_weekly_log_returns(series: DataFrame) -> DataFrame:
    """Compute each price's log return from exactly one week earlier, excluding outliers."""
    window = series_window()
    is_outlier = exceeds_multiple(
        "price", MAX_WEEKLY_RATIO, "before"
    ) | exceeds_multiple("before", MAX_WEEKLY_RATIO, "price")
    return (
        series.withColumn("before", F.first("price").over(window.rangeBetween(-7, -7)))
        .filter(~is_outlier)
        .select(*SERIES_KEYS, "day", F.log(ratio("price", "before")).alias("move"))
    )


def estimate_pass_through(
    series: DataFrame, *, hot: bool, min_observations: int = 20
) -> DataFrame:
    """Regress each series' log returns on the median market return of the current and previous week."""
    log_returns = materialize(compute_weekly_log_returns(series))
    previous_week_window = (
        Window.partitionBy("product").orderBy("day").rangeBetween(-7, -7)
    )
    # Safe to broadcast: at most one row per product and calendar day.
    market_returns = compute_lower_medians(
        log_returns, ["product", "day"], "move", hot=hot
    ).select(
        "product",
        "day",
        F.col("median").alias("now"),
        F.first("median").over(previous_week_window).alias("before"),
    )
    sums = (
        log_returns.join(
            F.broadcast(market_returns.filter("before IS NOT NULL")), ["product", "day"]
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("observations"),
            F.expr("sum(now * now) AS now_now"),
            F.expr("sum(now * before) AS now_before"),
            F.expr("sum(before * before) AS before_before"),
            F.expr("sum(move * now) AS move_now"),
            F.expr("sum(move * before) AS move_before"),
        )
    )
    determinant = F.expr("now_now * before_before - now_before * now_before")
    return (
        sums.filter(F.col("observations") >= min_observations)
        .withColumn("determinant", F.when(determinant >= 1e-12, determinant))
        .selectExpr(
            *SERIES_KEYS,
            "observations",
            "(move_now * before_before - move_before * now_before) / determinant AS same_week",
            "(move_before * now_now - move_now * now_before) / determinant AS next_week",
        )
    )


def implied_vat_and_excise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate VAT and excise for the recent era, for which neither is published."""
    models = PriceModels.of(spark, source_dir)
    return estimate_implied_taxes(
        build_gross_net_series(models.staged_with_taxes, models.staged_wo_taxes)
    )


def price_pass_through(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each country's same-week and next-week pass-through of market-wide price changes."""
    staged = PriceModels.of(spark, source_dir).staged_wo_taxes.filter(
        "date IS NOT NULL"
    )
    return estimate_pass_through(
        build_price_series(staged), hot=has_skewed_group(staged, ["date"])
    )
