"""Estimate each country's relative price level, controlling for market movements.

For each product, ln price = country effect + week effect is fitted by least squares with an L2 penalty
on the country effects. Given the week effects, a country's effect is the sum of its residuals divided
by (weeks + 1). Substituting this leaves one equation per calendar week, to which each series contributes
additively. The conjugate gradient method solves the system in a few dozen passes over the materialized
series. Each pass returns only one value per product and calendar week, regardless of the number of countries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.graph import PriceModels
from forecourt.models.series import (
    SERIES_KEYS,
    cast_prices_to_double,
    truncate_to_week,
    build_price_series,
)
from forecourt.sources.scratch import materialize

# The solver converges once every week's mean residual is within this tolerance.
_CONVERGENCE_TOLERANCE = 1e-12
_WEEK_KEY = ["product", "day"]


def _sum_weekly_residuals(
    series: DataFrame, num_weeks: int, week_values: np.ndarray | None = None
) -> np.ndarray:
    """Sum residuals per week after removing country effects from `week_values` (default: the log prices)."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_weeks)
        for batch in batches:
            weeks = batch["weeks"].flatten().to_numpy()
            lengths = batch["weeks"].value_lengths().to_numpy()
            values = (
                batch["logs"].flatten().to_numpy()
                if week_values is None
                else week_values[weeks]
            )
            country_effects = np.add.reduceat(values, lengths.cumsum() - lengths) / (
                lengths + 1
            )
            totals += np.bincount(
                weeks, values - country_effects.repeat(lengths), num_weeks
            )
        yield pa.record_batch({"week": np.arange(num_weeks), "total": totals})

    partial_sums = series.select("weeks", "logs").mapInArrow(
        sum_partition, "week bigint, total double"
    )
    return np.bincount(
        *partial_sums.groupBy("week").sum("total").toArrow().columns, num_weeks
    )


def _solve_week_effects(
    series: DataFrame, weeks: pa.Table, max_passes: int
) -> np.ndarray:
    """Solve for the week effects with the conjugate gradient method, sharing each pass across all products."""
    country_counts = weeks["count"].to_numpy()
    product_idx = np.unique(weeks["product"], return_inverse=True)[1]

    def divide_product_sums(
        numerator: np.ndarray, denominator: np.ndarray
    ) -> np.ndarray:
        numerator = np.bincount(product_idx, numerator)
        denominator = np.bincount(product_idx, denominator)
        return np.divide(
            numerator, denominator, out=np.zeros(len(numerator)), where=denominator > 0
        )[product_idx]

    residual = _sum_weekly_residuals(series, len(weeks))
    effects = np.zeros(len(weeks))
    direction = residual / country_counts
    for _ in range(max_passes):
        unconverged = np.isin(
            product_idx,
            product_idx[np.abs(residual / country_counts) > _CONVERGENCE_TOLERANCE],
        )
        if not unconverged.any():
            return effects
        matvec = _sum_weekly_residuals(series, len(weeks), direction)
        scaled_sq_residual = residual**2 / country_counts
        step = unconverged * divide_product_sums(scaled_sq_residual, direction * matvec)
        effects = effects + step * direction
        residual = residual - step * matvec
        direction = residual / country_counts + direction * divide_product_sums(
            residual**2 / country_counts, scaled_sq_residual
        )
    raise ArithmeticError(
        f"The week effects did not settle within {max_passes} passes."
    )


def estimate_price_levels(
    weekly_series: DataFrame, max_passes: int = 1000
) -> DataFrame:
    """Estimate `price_level` per product and country; 1.05 means 5% above the market in the same weeks."""
    spark = weekly_series.sparkSession
    prices = materialize(weekly_series.select(*SERIES_KEYS, "day", "price"))
    weeks = (
        prices.groupBy(*_WEEK_KEY)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in _WEEK_KEY])
    )
    weeks = weeks.append_column("week", pa.array(range(len(weeks)), pa.int32()))
    grouped_prices = prices.join(
        F.broadcast(spark.createDataFrame(weeks)), _WEEK_KEY
    ).groupBy(*SERIES_KEYS)
    series = materialize(
        grouped_prices.agg(
            F.collect_list("week").alias("weeks"),
            F.collect_list(F.log("price")).alias("logs"),
        )
    )
    effects_table = weeks.append_column(
        "effect", pa.array(_solve_week_effects(series, weeks, max_passes))
    )
    week_effects = F.broadcast(spark.createDataFrame(effects_table))
    country_effect = F.sum(F.log("price") - F.col("effect")) / (F.count("*") + 1)
    return (
        prices.join(week_effects, _WEEK_KEY)
        .groupBy("product", "country_code")
        .agg(F.count("*").alias("weeks"), F.exp(country_effect).alias("price_level"))
    )


def country_price_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate a net price level, comparable across years, for each country in the lookup table."""
    models = PriceModels.of(spark, source_dir)
    weekly_series = build_price_series(
        truncate_to_week(cast_prices_to_double(models.staged_wo_taxes))
    )
    return estimate_price_levels(
        weekly_series.join(models.countries, "country_code", "left_semi")
    )
