"""Change point detection: split price series into constant-level segments to date price shocks.

The segmentation has minimum cost (optimal partitioning, Jackson et al., 2005). A series has at most
one price per calendar day, so it fits in a single row, and Spark distributes the rows across tasks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.graph import PriceModels
from forecourt.models.series import (
    SERIES_KEYS,
    cast_prices_to_double,
    build_price_series,
)

_SERIES_BATCH_SIZE = 128


def _find_last_segment_starts(
    series: list[np.ndarray], penalty: float, min_length: int
) -> np.ndarray:
    """Return the start of the last segment in the optimal segmentation of each prefix of each series.

    `series` must be sorted longest first. The sum of squared values is the same for every
    segmentation, so the segment cost reduces to penalty - sum ** 2 / length.
    """
    lengths = np.array([len(values) for values in series])
    prefix_sums = np.zeros((len(series), lengths[0] + 1))
    for row, values in zip(prefix_sums, series):
        row[1 : len(values) + 1] = np.cumsum(values - values.mean())
    min_costs = np.full(prefix_sums.shape, np.inf)
    starts = np.zeros(prefix_sums.shape, dtype=int)
    min_costs[:, 0] = 0
    for end in range(min_length, lengths[0] + 1):
        num_active = np.count_nonzero(lengths >= end)
        num_starts = end - min_length + 1
        segment_sums = (
            prefix_sums[:num_active, [end]] - prefix_sums[:num_active, :num_starts]
        )
        costs = min_costs[:num_active, :num_starts] - segment_sums * segment_sums / (
            end - np.arange(num_starts)
        )
        starts[:num_active, end], min_costs[:num_active, end] = (
            costs.argmin(axis=1),
            costs.min(axis=1) + penalty,
        )
    return starts


def find_segment_bounds(
    series: list[np.ndarray], penalty: float, min_length: int
) -> list[list[int]]:
    """Return the segment start indices of each series, followed by the series length."""
    bounds = [[len(values)] for values in series]
    longest_first = sorted(range(len(series)), key=bounds.__getitem__, reverse=True)
    for offset in range(0, len(series), _SERIES_BATCH_SIZE):
        batch = longest_first[offset : offset + _SERIES_BATCH_SIZE]
        for i, starts in zip(
            batch,
            _find_last_segment_starts([series[i] for i in batch], penalty, min_length),
        ):
            while bounds[i][0]:
                bounds[i].insert(0, starts[bounds[i][0]])
    return bounds


def find_regimes(
    series: DataFrame, penalty: float = 0.05, min_length: int = 4
) -> DataFrame:
    """Return one row per segment of at least `min_length` prices, with their geometric mean as `level`.

    The cost of a segmentation is the sum of squared deviations of ln price from the segment mean,
    plus `penalty` per segment.
    """

    @F.pandas_udf("array<int>")
    def segment_bounds_udf(log_prices: pd.Series) -> pd.Series:
        return pd.Series(find_segment_bounds(log_prices.to_list(), penalty, min_length))

    history = F.sort_array(
        F.collect_list(F.struct("date", F.log("price").alias("log")))
    )
    segments_sql = """inline(zip_with(
        slice(bounds, 1, size(bounds) - 1), slice(bounds, 2, size(bounds) - 1),
        (start, stop) -> struct(
            history[start].date AS first_date,
            history[stop - 1].date AS last_date,
            bigint(stop - start) AS prices,
            exp(aggregate(slice(history, start + 1, stop - start), 0D, (sum, each) -> sum + each.log)
                / (stop - start)) AS level,
            int(array_position(bounds, start)) AS segment_no)))"""
    return (
        series.groupBy(*SERIES_KEYS)
        .agg(history.alias("history"))
        .withColumn("bounds", segment_bounds_udf("history.log"))
        .selectExpr(*SERIES_KEYS, segments_sql)
        .select(
            *SERIES_KEYS, "segment_no", "first_date", "last_date", "prices", "level"
        )
    )


def price_regime_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split every net price series into constant-level segments."""
    return find_regimes(
        build_price_series(
            cast_prices_to_double(PriceModels.of(spark, source_dir).staged_wo_taxes)
        )
    )
