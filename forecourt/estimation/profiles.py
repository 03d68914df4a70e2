"""Twelve-dimensional country feature vectors: the median relative price per product and tax side."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import lower_median
from forecourt.models.graph import PriceModels
from forecourt.models.series import cast_prices_to_double, combine_gross_and_net
from forecourt.operators.clusters import k_means
from forecourt.operators.groups import has_skewed_group
from forecourt.operators.neighbours import find_nearest_neighbours
from forecourt.operators.ranks import compute_lower_medians
from forecourt.products import PRICE_COLUMNS
from forecourt.sources.scratch import materialize


def country_profiles(models: PriceModels) -> DataFrame:
    """Build a `vector` of median ratios to the daily median price for each country (`id`) in the lookup table.

    Products for which a country has no prices default to the neutral ratio of 1.
    """
    wide_prices = combine_gross_and_net(
        cast_prices_to_double(models.staged_with_taxes),
        cast_prices_to_double(models.staged_wo_taxes),
    )
    matched_prices = wide_prices.join(models.countries, "country_code", "left_semi")
    daily_prices = materialize(
        matched_prices.select(
            "date", "country_code", F.array(*PRICE_COLUMNS).alias("own")
        )
    )

    prices = daily_prices.select(
        "date", F.posexplode("own").alias("axis", "price")
    ).dropna()
    medians = compute_lower_medians(
        prices, ["date", "axis"], "price", hot=has_skewed_group(daily_prices, ["date"])
    )
    medians_by_axis = F.map_from_entries(F.collect_list(F.struct("axis", "median")))
    # Safe to broadcast: at most one row per calendar day. This also bounds each country's lists of ratios.
    market_medians = F.broadcast(
        medians.groupBy("date").agg(medians_by_axis.alias("market"))
    )
    levels = [
        lower_median(f"collect_list(own[{axis}] / market[{axis}])")
        for axis in range(len(PRICE_COLUMNS))
    ]
    return (
        daily_prices.filter("array_max(own) IS NOT NULL")
        .join(market_medians, "date")
        .groupBy("country_code")
        .agg(F.array(*[F.coalesce(level, F.lit(1.0)) for level in levels]))
        .toDF("id", "vector")
    )


def similar_price_countries(
    spark: SparkSession, source_dir: str, peers: int = 5
) -> DataFrame:
    """Find each country's nearest neighbours by net and gross price level."""
    profiles = materialize(country_profiles(PriceModels.of(spark, source_dir)))
    neighbours = find_nearest_neighbours(profiles, peers)
    return neighbours.toDF("country_code", "peer_rank", "peer_code", "distance")


def cluster_country_profiles(
    spark: SparkSession, source_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster countries by net and gross price level, including each country's distance to its centroid."""
    profiles = materialize(country_profiles(PriceModels.of(spark, source_dir)))
    return k_means(profiles, clusters).withColumnRenamed("id", "country_code")
