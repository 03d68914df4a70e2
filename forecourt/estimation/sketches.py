"""Single-pass, fixed-memory sketches for approximate price quantiles and distinct counts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.graph import PriceModels
from forecourt.sources.tables import RAW_TABLES, Sources

PERCENTILES = (5, 25, 50, 75, 95)

# These sketch sizes give a worst-case rank error of about 0.2% and a mean distinct-count error of 0.8%.
_QUANTILE_K = 1600
_DISTINCT_LOG_K = 14


def build_yearly_sketches(long_prices: DataFrame) -> DataFrame:
    """Build a KLL `sketch` of positive prices per product, tax side and year, with the exact min and max."""
    yearly_groups = long_prices.filter("price > 0").groupBy(
        "product_name", "taxes", F.year("date").alias("year")
    )
    return yearly_groups.agg(
        F.count("*").alias("prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.kll_sketch_agg_double(F.col("price").cast("double"), _QUANTILE_K).alias(
            "sketch"
        ),
    )


def estimate_quantiles(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and all-time (null year) quantiles from sketches, without rescanning the prices.

    Sketches from separate loads can be unioned beforehand.
    """
    probabilities = F.lit([percentile / 100 for percentile in PERCENTILES])
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_K)
    summaries = (
        sketches.withColumn("year", F.explode(F.array("year", F.lit(None))))
        .groupBy("product_name", "taxes", "year")
        .agg(
            F.sum("prices").alias("prices"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            F.kll_sketch_get_quantile_double(merged_sketch, probabilities).alias(
                "quantiles"
            ),
        )
    )
    percentile_columns = {
        f"p{percentile:02d}": F.col("quantiles")[i]
        for i, percentile in enumerate(PERCENTILES)
    }
    return summaries.withColumns(percentile_columns).drop("quantiles")


def profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Compute the row count, non-null count and approximate distinct count for each column of a table."""
    profiles = []
    for name in df.columns:
        column = F.col("`{}`".format(name.replace("`", "``")))
        # Hash first so the sketch accepts any type and counts empty strings, which it would otherwise skip.
        sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _DISTINCT_LOG_K
        )
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count(column).alias("filled"),
                F.least(F.hll_sketch_estimate(sketch), F.count(column)).alias(
                    "distinct_values"
                ),
            )
        )
    column_stats = df.agg(F.array(*profiles).alias("profiles"))
    return column_stats.select(F.lit(table).alias("source_table"), F.inline("profiles"))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate yearly and all-time price quantiles per product and tax side from mergeable sketches."""
    return estimate_quantiles(
        build_yearly_sketches(PriceModels.of(spark, source_dir).long_prices)
    )


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each raw table in a single scan, returning non-null and approximate distinct counts per column."""
    sources = Sources(spark, source_dir)
    profiles = [profile_columns(table, sources[table]) for table in RAW_TABLES]
    return reduce(DataFrame.unionByName, profiles)
