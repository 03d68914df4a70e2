"""One-week-ahead net price forecasts.

Country prices lag the market, so the next log return is modelled as a linear function of the
series' last return and the market's last two. Two rules take precedence: a mostly constant series
is forecast to stay constant, and a last price that is an outlier is not used as the forecast base.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.estimation.scoring import write_predictions_and_score
from forecourt.functions.dates import week_start
from forecourt.models.graph import PriceModels
from forecourt.models.series import SERIES_KEYS, series_window, build_price_series
from forecourt.sources.dataset import open_target
from forecourt.sources.scratch import materialize

FORECASTS = "price_forecasts"
# Larger log returns are treated as outliers and excluded from training. Errors are capped at this value.
MAX_LOG_RETURN = 0.1

_FEATURES = ["own_move", "market_move", "older_market_move"]
_OUTLIER_THRESHOLD = 0.4
_HELD_SHARE, _HELD_REPORTS = 0.4, 8


def add_history_features(series: DataFrame) -> DataFrame:
    """Add lag features derived from each series' own history.

    `base` is the log price to forecast from, `move` is the actual log return from it, and `active`
    is false for a series whose recent prices were often unchanged.
    """
    window = series_window()
    log_price = F.log(F.col("price").cast("double"))
    with_lags = series.withColumn("log", log_price).withColumns(
        {
            "previous_price": F.first("price").over(window.rangeBetween(-7, -7)),
            **{
                f"log_{offset}": F.lag("log", offset).over(window)
                for offset in (1, 2, 3)
            },
        }
    )
    median_sql = "greatest(least(log_1, log_2), least(greatest(log_1, log_2), log_3))"
    base_sql = f"if(log_3 IS NOT NULL AND abs(log_1 - {median_sql}) > {_OUTLIER_THRESHOLD}, {median_sql}, log_1)"
    unchanged_share = F.expr("avg(int(log = log_1))").over(
        window.rowsBetween(-_HELD_REPORTS, -1)
    )
    return with_lags.withColumn(
        "active", F.zeroifnull(unchanged_share) < _HELD_SHARE
    ).selectExpr(
        *SERIES_KEYS,
        "date",
        "price",
        "previous_price",
        "active",
        f"{base_sql} AS base",
        f"log - {base_sql} AS move",
        f"if(abs(log_1 - log_2) < {MAX_LOG_RETURN}, log_1 - log_2, 0) AS own_move",
    )


def _is_ordinary_week() -> Column:
    return (
        F.isnotnull("previous_price")
        & F.col("active")
        & (F.abs("move") < MAX_LOG_RETURN)
    )


def add_market_features(history: DataFrame) -> DataFrame:
    """Add the product's mean log return across countries, lagged by one and two weeks."""
    market_returns = history.groupBy("product", "date").agg(
        F.avg(F.when(_is_ordinary_week(), F.col("move"))).alias("move")
    )
    product_window = Window.partitionBy("product").orderBy(F.unix_date("date"))
    # Round so that results do not depend on floating-point summation order.
    lag_columns = {
        name: F.zeroifnull(
            F.round(F.first("move").over(product_window.rangeBetween(-days, -days)), 8)
        )
        for name, days in (("market_move", 7), ("older_market_move", 14))
    }
    # Small enough to broadcast: at most one row per product and calendar day.
    return history.join(
        F.broadcast(market_returns.withColumns(lag_columns).drop("move")),
        ["product", "date"],
    )


def fit_weights(examples: DataFrame) -> list[float]:
    """Fit least-squares feature weights using the normal equations. Return zeros if there is no data."""
    columns = [*_FEATURES, "move"]
    cross_products = [
        f"zeroifnull(sum({feature} * {column}))"
        for feature in _FEATURES
        for column in columns
    ]
    sums = examples.filter(_is_ordinary_week()).selectExpr(*cross_products).first()
    equations = np.array(sums).reshape(len(_FEATURES), len(columns))
    return (
        np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-9)[0]
        .round(6)
        .tolist()
    )


def backtest(series: DataFrame, test_weeks: int = 52) -> DataFrame:
    """Train on all but the last `test_weeks` weeks, then forecast each held-out price one week ahead."""
    history = materialize(add_history_features(series))
    weeks_desc = (
        history.select(week_start("date").alias("week"))
        .distinct()
        .orderBy(F.desc("week"))
    )
    test_start = min((row.week for row in weeks_desc.head(test_weeks)), default=None)
    is_test = F.col("date") >= F.lit(test_start).cast("date")

    examples = add_market_features(history)
    weights = fit_weights(examples.filter(~is_test))
    predicted_return = sum(
        F.col(feature) * weight for feature, weight in zip(_FEATURES, weights)
    )
    clamped_return = F.greatest(
        F.lit(-MAX_LOG_RETURN), F.least(F.lit(MAX_LOG_RETURN), predicted_return)
    )
    return examples.filter(is_test & F.isnotnull("previous_price")).select(
        *SERIES_KEYS,
        "date",
        F.col("price").alias("actual"),
        "previous_price",
        F.exp(
            F.col("base") + F.when(F.col("active"), clamped_return).otherwise(0)
        ).alias("forecast"),
    )


def _mean_error(prediction_col: str) -> Column:
    return F.expr(
        f"avg(least(abs(ln(double({prediction_col}) / double(actual))), {MAX_LOG_RETURN}D))"
    )


def forecast_weekly_prices(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Train a one-week-ahead net price model and backtest it on the latest year.

    The `price_forecasts_score` table compares the model's error with a naive baseline (last week's price).
    """
    return write_predictions_and_score(
        FORECASTS,
        backtest(build_price_series(PriceModels.of(spark, source_dir).staged_wo_taxes)),
        open_target(spark, target),
        F.count("*").alias("tested"),
        _mean_error("forecast").alias("model_error"),
        _mean_error("previous_price").alias("baseline_error"),
    )
