"""Imputation of missing net prices from known gross prices.

While taxes are constant, each net price change is a fixed share of the gross price change. That
share is estimated per series as a median, which is robust to tax changes and data entry errors,
and is used to extrapolate from the nearest date that has both prices.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.estimation.regressions import MAX_MARKUP
from forecourt.estimation.scoring import write_predictions_and_score
from forecourt.models.graph import PriceModels
from forecourt.models.series import SERIES_KEYS, series_window, build_gross_net_series
from forecourt.sources.dataset import open_target

ESTIMATES = "net_price_estimates"

# Fallback share for a series with no usable price changes; assumes 20% VAT.
_DEFAULT_NET_SHARE = 1 / 1.2
# Smaller relative changes in the gross price are mostly noise from rounding to cents.
_MIN_SIGNIFICANT_CHANGE = 0.002


def _neighbour_values(name: str) -> dict[str, Column]:
    return {
        f"{name}_before": F.expr(f"lag({name}) IGNORE NULLS").over(series_window()),
        f"{name}_after": F.expr(f"lead({name}) IGNORE NULLS").over(series_window()),
    }


def _nearest_value(name: str) -> Column:
    """Return the value from `_neighbour_values` that is nearest in time, preferring the earlier on a tie."""
    before, after = f"{name}_before", f"{name}_after"
    return F.expr(
        f"if({after}.day - day < day - {before}.day, {after}, nvl({before}, {after}))"
    )


def estimate_net_prices(series: DataFrame, hidden: Column) -> DataFrame:
    """Compute an `estimate` for each gross price whose net price is missing or held out by `hidden`.

    `baseline` is the unmasked net price nearest in time. It is also the fallback when the gross
    price is an outlier or there is no reference date with both prices.
    """
    masked = series.withColumns(
        {
            "g": F.col("gross").cast("double"),
            "n": F.when(~hidden, F.col("net").cast("double")),
        }
    ).selectExpr(
        "*",
        "if(n IS NOT NULL, struct(day, n), NULL) AS known",
        f"if(g >= n AND g < {MAX_MARKUP} * n, struct(day, g, n), NULL) AS pair",
    )
    slope = F.expr(
        f"if(abs(pair.g - pair_before.g) > {_MIN_SIGNIFICANT_CHANGE} * g, "
        "(pair.n - pair_before.n) / (pair.g - pair_before.g), NULL)"
    )
    unbounded_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_to_impute = (
        masked.withColumns({**_neighbour_values("known"), **_neighbour_values("pair")})
        .withColumn(
            "share",
            F.coalesce(
                F.percentile(slope, 0.5).over(unbounded_window),
                F.lit(_DEFAULT_NET_SHARE),
            ),
        )
        .filter("g IS NOT NULL AND n IS NULL")
        .withColumns(
            {"anchor": _nearest_value("pair"), "baseline": _nearest_value("known")["n"]}
        )
        .filter("baseline IS NOT NULL")
        .withColumn("moved", F.expr("anchor.n + share * (g - anchor.g)"))
    )
    return rows_to_impute.selectExpr(
        *SERIES_KEYS,
        "date",
        "gross AS gross_price",
        "net IS NOT NULL AS held_out",
        "net AS actual_net",
        "if(moved / anchor.n BETWEEN 0.5 AND 2, moved, baseline) AS estimate",
        "baseline",
    )


def _median_error(prediction_col: str) -> Column:
    return F.expr(
        f"percentile_approx(abs(ln({prediction_col} / double(actual_net))), 0.5)"
    )


def impute_missing_net_prices(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Impute missing net prices, holding out the first three days of each month for evaluation.

    The `net_price_estimates_score` table compares the model's error with a nearest-price baseline.
    """
    models = PriceModels.of(spark, source_dir)
    series = build_gross_net_series(models.staged_with_taxes, models.staged_wo_taxes)
    return write_predictions_and_score(
        ESTIMATES,
        estimate_net_prices(series, hidden=F.dayofmonth("date") <= 3),
        open_target(spark, target),
        F.count_if("held_out").alias("tested"),
        _median_error("estimate").alias("model_error"),
        _median_error("baseline").alias("baseline_error"),
    ).drop("baseline")
