"""Cross-country means that are robust to data entry errors, using iterative sigma clipping."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.graph import PriceModels
from forecourt.models.series import cast_prices_to_double, prices
from forecourt.sources.scratch import materialize

_MARKET_KEY = ["date", "product"]
_STAT_COLUMNS = ["kept", "removed", "rounds", "raw_mean", "clipped_mean"]
# Keep prices exactly on a clipping bound, even if rounding error puts them just outside it.
_TOLERANCE_FACTOR = 1 + 1e-12


def compute_sigma_clipped_means(
    observations: DataFrame, n_sigma: float = 2.5
) -> DataFrame:
    """Compute the mean per date and product, iteratively dropping prices beyond `n_sigma` standard deviations.

    Each iteration is one aggregation over the unconverged markets. Retained prices always form an interval,
    so only the bounds carry over to the next iteration: at most one pair per product and calendar day.
    """
    observations = materialize(observations.select(*_MARKET_KEY, "price"))
    bounds = observations.groupBy(*_MARKET_KEY).agg(
        F.count("*").alias("offered"),
        F.avg("price").alias("raw_mean"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    )
    converged_stats = []
    mean = F.avg("price")
    max_deviation = n_sigma * _TOLERANCE_FACTOR * F.stddev_pop("price")
    low = F.greatest(F.min("price"), mean - max_deviation)
    high = F.least(F.max("price"), mean + max_deviation)
    has_converged = (max_deviation == 0) | (
        (low == F.min("price")) & (high == F.max("price"))
    )
    for iteration in count():
        inliers = observations.join(F.broadcast(bounds), _MARKET_KEY).filter(
            "price BETWEEN low AND high"
        )
        stats = materialize(
            inliers.groupBy(*_MARKET_KEY, "offered", "raw_mean").agg(
                F.count("*").alias("kept"),
                (F.col("offered") - F.count("*")).alias("removed"),
                F.lit(iteration).alias("rounds"),
                mean.alias("clipped_mean"),
                low.alias("low"),
                high.alias("high"),
                has_converged.alias("done"),
            )
        )
        converged_stats.append(
            stats.filter("done").select(*_MARKET_KEY, *_STAT_COLUMNS)
        )
        bounds = stats.filter("NOT done").select(*bounds.columns)
        if bounds.isEmpty():
            return reduce(DataFrame.unionByName, converged_stats)


def clipped_weekly_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the cross-country mean consumer price per date, before and after removing outliers."""
    staged = PriceModels.of(spark, source_dir).staged_with_taxes.filter(
        "date IS NOT NULL"
    )
    return compute_sigma_clipped_means(prices(cast_prices_to_double(staged)))
