"""Time series analysis of recent prices: changes, rolling statistics, gap filling and smoothing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import difference, ratio
from forecourt.models.graph import PriceModels
from forecourt.models.series import (
    SERIES_KEYS,
    series_window,
    truncate_to_week,
    build_price_series,
)

# Weights double every half-life. Reset them after this many half-lives, well before they overflow.
_HALF_LIVES_PER_EPOCH = 400


def compute_price_changes(series: DataFrame) -> DataFrame:
    """Compare each price with the previous observation and with the price exactly 52 weeks earlier."""
    window = series_window()
    lag_columns = {
        "previous_date": F.lag("date").over(window),
        "previous_price": F.lag("price").over(window),
        "year_ago_price": F.first("price").over(window.rangeBetween(-364, -364)),
    }
    return series.withColumns(lag_columns).select(
        *SERIES_KEYS,
        "date",
        "price",
        "previous_date",
        difference("price", "previous_price").alias("change"),
        ratio("price", "previous_price").alias("ratio"),
        "year_ago_price",
        ratio("price", "year_ago_price").alias("year_ratio"),
    )


def compute_rolling_statistics(series: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Compute the rolling count, mean, range and sample standard deviation over `lookback_days`, inclusive."""
    window = series_window().rangeBetween(-lookback_days, 0)
    stats = series.withColumn("value", F.col("price").cast("double")).select(
        *SERIES_KEYS,
        "date",
        "price",
        F.count("*").over(window).alias("prices"),
        F.avg("value").over(window).alias("mean_price"),
        F.min("price").over(window).alias("min_price"),
        F.max("price").over(window).alias("max_price"),
        F.stddev_samp("value").over(window).alias("std_dev"),
    )
    # For a range this narrow, the standard deviation would only reflect floating-point noise.
    is_flat = (F.col("prices") > 1) & (
        difference("max_price", "min_price") < F.expr("0.001")
    )
    return stats.withColumn("std_dev", F.when(is_flat, 0.0).otherwise(F.col("std_dev")))


def fill_weekly_gaps(weekly_series: DataFrame, max_gap_weeks: int = 8) -> DataFrame:
    """Return observed weeks plus the weeks in short gaps, with forward-filled and linearly interpolated prices."""
    window = series_window()
    weeks_to_next = (F.datediff(F.lead("date").over(window), "date") / 7).cast("int")
    spans = weekly_series.withColumns(
        {
            "span": F.when(weeks_to_next <= max_gap_weeks + 1, weeks_to_next).otherwise(
                1
            ),
            "next_price": F.coalesce(F.lead("price").over(window), "price"),
        }
    )
    return spans.withColumn(
        "step", F.explode(F.expr("sequence(0, span - 1)"))
    ).selectExpr(
        *SERIES_KEYS,
        "date_add(date, 7 * step) AS week",
        "step = 0 AS observed",
        "step AS weeks_since",
        "price AS carried_price",
        "double(price) + (double(next_price) - double(price)) * step / span AS interpolated_price",
    )


def add_exponential_moving_average(
    series: DataFrame, half_life_days: int = 28
) -> DataFrame:
    """Add `level`, an exponential moving average that decays by elapsed days.

    The recurrence unrolls to a running sum of prices weighted by 2 ** (day / half-life), so a
    window replaces the loop. Only the current and previous epochs are summed: older weights have
    decayed to less than 2 ** -400, far below double precision.
    """
    epoch_days = half_life_days * _HALF_LIVES_PER_EPOCH
    # All three windows share a single sort by series, epoch and date.
    window = Window.partitionBy(*SERIES_KEYS).orderBy("epoch", "date")
    price = F.col("price").cast("double")
    decay = F.pow(0.5, F.datediff("date", F.lag("date").over(window)) / half_life_days)
    scale = F.pow(2.0, F.pmod(F.unix_date("date"), epoch_days) / half_life_days)
    terms = series.withColumn(
        "epoch", F.floor(F.unix_date("date") / epoch_days)
    ).withColumns(
        {
            "term": (1 - F.zeroifnull(decay)) * price * scale,
            "lowest": F.min(price).over(window),
            "highest": F.max(price).over(window),
        }
    )
    current_epoch_sum = F.sum("term").over(
        Window.partitionBy(*SERIES_KEYS, "epoch").orderBy("date")
    )
    previous_epoch_sum = F.sum("term").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("epoch").rangeBetween(-1, -1)
    )
    ema = (
        current_epoch_sum
        + F.zeroifnull(previous_epoch_sum) * 0.5**_HALF_LIVES_PER_EPOCH
    ) / scale
    clamped_ema = F.greatest("lowest", F.least("highest", ema))
    return terms.select(*SERIES_KEYS, "date", "price", clamped_ema.alias("level"))


def weekly_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each consumer price's change from the previous observation and year over year."""
    return compute_price_changes(
        build_price_series(PriceModels.of(spark, source_dir).staged_with_taxes)
    )


def rolling_price_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the 13-week moving average, range and volatility of every net price series."""
    return compute_rolling_statistics(
        build_price_series(PriceModels.of(spark, source_dir).staged_wo_taxes)
    )


def fill_weekly_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample each consumer price series to weekly frequency, filling short gaps."""
    return fill_weekly_gaps(
        build_price_series(
            truncate_to_week(PriceModels.of(spark, source_dir).staged_with_taxes)
        )
    )


def smoothed_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply exponential smoothing with a four-week half-life to every consumer price series."""
    return add_exponential_moving_average(
        build_price_series(PriceModels.of(spark, source_dir).staged_with_taxes)
    )
