"""Dry run of the weekly refresh.

The refresh overwrites the recent tables, so an incomplete or incorrectly parsed workbook silently drops
prices. This job previews the changes without modifying any stored table.
"""

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.loads.workbooks import load_workbooks
from forecourt.models.eras import COUNTRY_DATE
from forecourt.models.graph import PriceModels
from forecourt.products import PRICE_COLUMNS
from forecourt.sources.dataset import open_target
from forecourt.sources.tables import WITH_TAXES, Sources

_CHANGE_CONDITIONS = {
    "added": "old.{0} IS NULL AND new.{0} IS NOT NULL",
    "revised": "(old.{0} <> new.{0}) IS TRUE",
    "removed": "old.{0} IS NOT NULL AND new.{0} IS NULL",
}


def compare_grids(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return price change counts by type, and their date range, for each country whose price grids differ.

    Each grid is unique on country and date, so the join is not skewed. Prices are compared without unpivoting.
    """
    join_keys = [*COUNTRY_DATE, "country_name"]
    count_exprs = [
        " + ".join(f"int({condition.format(name)})" for name in PRICE_COLUMNS)
        + f" AS {change_type}"
        for change_type, condition in _CHANGE_CONDITIONS.items()
    ]
    return (
        old_df.alias("old")
        .join(new_df.alias("new"), join_keys, "full")
        .selectExpr(*join_keys, *count_exprs)
        .filter(F.greatest(*_CHANGE_CONDITIONS) > 0)
        .groupBy("country_code", "country_name")
        .agg(
            *[
                F.sum(change_type).alias(change_type)
                for change_type in _CHANGE_CONDITIONS
            ],
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def preview_refresh(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Count the prices that the weekly refresh would add, revise or remove, per country in the lookup.

    The current raw tables and lookup are read from the target, falling back to the source directory.
    """
    sources = Sources(spark, source_dir)
    preview_dataset = open_target(spark, None)
    current_tables = ChainMap(open_target(spark, target), sources)
    load_workbooks(sources, preview_dataset, newest_only=True)
    # Nothing can change before the earliest recent date, so most of the archive is never read.
    recent_dates_df = (
        current_tables[WITH_TAXES]
        .select("date")
        .union(preview_dataset[WITH_TAXES].select("date"))
    )
    (min_date,) = recent_dates_df.selectExpr("string(min(date))").first()
    date_filter = F.col("date") >= F.lit(min_date).cast("date")
    old_models, new_models = (
        PriceModels(tables).on_dates(date_filter)
        for tables in (current_tables, current_tables.new_child(preview_dataset))
    )
    return compare_grids(old_models.country_prices, new_models.country_prices)
