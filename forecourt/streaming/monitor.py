"""Daily volume and data quality metrics for the update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.updates import HAS_KEY, deduplicate_updates
from forecourt.functions.dates import utc_day
from forecourt.functions.numbers import count_non_null, parse_number_columns
from forecourt.products import RECENT_NUMBERS
from forecourt.streaming.runner import sync_from_updates, make_upsert_step

ARRIVALS_TABLE = "daily_arrivals"
LATE_AFTER_DAYS = 7

_DAILY_KEYS = ["day", "taxes"]


def classify_deliveries(updates: DataFrame) -> DataFrame:
    """Return one narrow row per delivery, with the UTC `day` it was received and its data quality indicators."""
    parsed_df = updates.select(
        utc_day("received_at").alias("day"),
        *updates.drop(*RECENT_NUMBERS).columns,
        count_non_null(RECENT_NUMBERS).alias("texts"),
        *parse_number_columns(RECENT_NUMBERS),
    )
    return parsed_df.select(
        *_DAILY_KEYS,
        "update_id",
        "country_code",
        "withdrawn",
        (~F.expr(HAS_KEY)).alias("keyless"),
        (F.datediff("day", "date") > LATE_AFTER_DAYS).alias("late"),
        (F.col("texts") - count_non_null(RECENT_NUMBERS)).alias("unreadable_cells"),
    )


def daily_figures(updates: DataFrame) -> DataFrame:
    """Aggregate feed metrics by day and tax side. Only `deliveries` counts duplicate deliveries.

    Streaming does not support distinct aggregations, so updates and each day's countries are
    deduplicated first, then unioned in and counted as separate rows.
    """
    deliveries_df = classify_deliveries(updates)
    daily_countries_df = deliveries_df.select(*_DAILY_KEYS, "country_code").distinct()
    combined_df = (
        deliveries_df.select(*_DAILY_KEYS, F.lit(True).alias("delivered"))
        .unionByName(
            deduplicate_updates(deliveries_df.drop("country_code")),
            allowMissingColumns=True,
        )
        .unionByName(daily_countries_df, allowMissingColumns=True)
    )
    return combined_df.groupBy(*_DAILY_KEYS).agg(
        F.count("delivered").alias("deliveries"),
        F.count("update_id").alias("updates"),
        F.count_if("withdrawn").alias("withdrawals"),
        F.count_if("keyless").alias("keyless"),
        F.count_if("late").alias("late"),
        F.sum("unreadable_cells").alias("unreadable_cells"),
        F.count("country_code").alias("countries"),
    )


def stream_arrival_monitor(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Track the feed's daily volume, duplicates, late arrivals, withdrawals and unparseable cells."""
    return sync_from_updates(
        spark,
        source_dir,
        target,
        ARRIVALS_TABLE,
        daily_figures,
        make_upsert_step(ARRIVALS_TABLE, _DAILY_KEYS),
    )
