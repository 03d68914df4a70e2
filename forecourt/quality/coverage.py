"""Coverage, data freshness and reporting gaps by country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import week_start
from forecourt.models.graph import PriceModels
from forecourt.models.staging import union_raw_keys
from forecourt.products import PRODUCT_KEYS
from forecourt.sources.tables import COUNTRIES, Sources


def compute_freshness(keys_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Return each lookup country's reporting date range and its lag behind the latest date overall."""
    date_ranges_df = keys_df.groupBy("country_code").agg(
        F.count_distinct("date").alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    status = (
        F.when(F.isnull("last_date"), "never")
        .when(F.col("days_behind") < 7, "current")
        .otherwise("behind")
    )
    return (
        countries_df.select("country_code", "country_name")
        .join(date_ranges_df, "country_code", "left")
        .fillna({"dates": 0})
        .withColumn(
            "days_behind", F.datediff(keys_df.agg(F.max("date")).scalar(), "last_date")
        )
        .withColumn("status", status)
    )


def find_gaps(staged_df: DataFrame) -> DataFrame:
    """Return gaps between each country's consecutive reports, counting only weeks with published data."""
    reported_weeks_df = (
        staged_df.filter(F.isnotnull("date") & F.coalesce(*PRODUCT_KEYS).isNotNull())
        .select("country_code", week_start("date").alias("week"))
        .distinct()
    )
    next_reported_week = F.lead("week").over(
        Window.partitionBy("country_code").orderBy("week")
    )
    missing_weeks_df = (
        reported_weeks_df.withColumn("resumed", next_reported_week)
        .filter("datediff(resumed, week) > 7")
        .selectExpr(
            "country_code",
            "resumed",
            "explode(sequence(7, datediff(resumed, week) - 7, 7)) AS days",
        )
        .selectExpr("country_code", "resumed", "date_sub(resumed, days) AS week")
    )
    # Small enough to broadcast: at most one row per calendar week.
    published_weeks_df = F.broadcast(reported_weeks_df.select("week").distinct())
    return (
        missing_weeks_df.join(published_weeks_df, "week", "left_semi")
        .groupBy("country_code", "resumed")
        .agg(
            F.min("week").alias("first_missed"),
            F.max("week").alias("last_missed"),
            F.count("*").alias("weeks_missed"),
        )
        .drop("resumed")
    )


def country_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the date range and reporting lag for every country in the lookup."""
    sources = Sources(spark, source_dir)
    return compute_freshness(union_raw_keys(sources), sources[COUNTRIES])


def reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ranges of missing weeks per country, excluding weeks when no country reported."""
    return find_gaps(PriceModels.of(spark, source_dir).staged_with_taxes)
