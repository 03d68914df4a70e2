"""Streaming cross-country averages that account for corrections and withdrawals.

The stream emits the latest update for each changed key. These updates are upserted, and the affected
dates are re-aggregated from current prices only, so superseded prices no longer contribute.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.updates import UPDATE_KEY, winners
from forecourt.functions.dates import collect_distinct_dates, is_in_dates
from forecourt.functions.numbers import parse_number_columns, ratio
from forecourt.models.reshape import melt_products
from forecourt.products import PRODUCT_KEYS
from forecourt.sources.dataset import DATE_CLUSTERED_LAYOUT, Dataset, TableVersion
from forecourt.streaming.runner import sync_from_updates

AVERAGES_TABLE = "weekly_averages"
CURRENT_PRICES_TABLE = "standing_prices"


def compute_averages(current_prices_df: DataFrame) -> DataFrame:
    """Average positive prices by date, tax side and product. The sum and mean are null if the sum overflows."""
    prices_df = melt_products(current_prices_df, ["date", "taxes"]).filter("price > 0")
    return (
        prices_df.groupBy("date", "taxes", "product")
        .agg(F.count("*").alias("countries"), F.try_sum("price").alias("price_sum"))
        .withColumn("mean_price", ratio("price_sum", "countries"))
    )


def stage_averages(changed: DataFrame, dataset: Dataset) -> dict[str, TableVersion]:
    submissions_df = changed.filter("NOT withdrawn").select(
        *UPDATE_KEY, *parse_number_columns(PRODUCT_KEYS)
    )
    prices_version = dataset.stage_upsert(
        CURRENT_PRICES_TABLE,
        submissions_df,
        changed.select(UPDATE_KEY),
        DATE_CLUSTERED_LAYOUT,
    )
    affected_df = dataset.read(prices_version).filter(
        is_in_dates("date", collect_distinct_dates(changed))
    )
    averages_version = dataset.stage_upsert(
        AVERAGES_TABLE, compute_averages(affected_df), changed.select("date")
    )
    return {CURRENT_PRICES_TABLE: prices_version, AVERAGES_TABLE: averages_version}


def stream_weekly_averages(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the average current price per date, tax side and product as updates arrive."""
    return sync_from_updates(
        spark, source_dir, target, AVERAGES_TABLE, winners, stage_averages
    )
