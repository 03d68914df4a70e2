"""Row count reconciliation between the raw tables and the long table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import count_non_null
from forecourt.models.eras import COUNTRY_DATE, before_cutoff, has_zero_rate
from forecourt.models.graph import PriceModels
from forecourt.models.sides import melt_sides
from forecourt.products import PRODUCT_KEYS


def _count_archive_rows(staged_df: DataFrame) -> DataFrame:
    return staged_df.agg(
        F.count("*").alias("old_raw"),
        F.count_if(F.isnull("date")).alias("old_no_date"),
        F.count_if(~before_cutoff()).alias("old_after_cutoff"),
        F.count_if(before_cutoff() & has_zero_rate()).alias("old_zero_rate"),
        F.count_if(before_cutoff() & ~has_zero_rate()).alias("old_kept"),
    )


def _count_recent_rows(staged_df: DataFrame) -> DataFrame:
    """Count gross/net pairs and their prices by multiplying per-key counts, without running the join."""
    key_counts_df = (
        staged_df.withColumn("prices", count_non_null(PRODUCT_KEYS))
        .groupBy(*COUNTRY_DATE)
        .agg(
            F.expr("count_if(taxes) AS gross_rows"),
            F.expr("count_if(NOT taxes) AS net_rows"),
            F.expr("sum(if(taxes, prices, 0)) AS gross_prices"),
            F.expr("sum(if(taxes, 0, prices)) AS net_prices"),
        )
    )
    non_null_key_filter = "FILTER (WHERE date IS NOT NULL AND country_code IS NOT NULL)"
    return key_counts_df.selectExpr(
        "sum(gross_rows) AS recent_with_raw",
        "sum(net_rows) AS recent_wo_raw",
        f"sum(gross_rows * net_rows) {non_null_key_filter} AS recent_pairs",
        f"sum(gross_prices * net_rows + net_prices * gross_rows) {non_null_key_filter} AS recent_prices",
    )


def reconcile_row_counts(models: PriceModels) -> DataFrame:
    """Return twelve row counts, one per `stage`, that reconcile the raw tables with the long table."""
    stage_counts = [
        _count_archive_rows(models.staged_archive),
        melt_sides(models.archive_sides.filter(before_cutoff()), []).agg(
            F.count("*").alias("old_prices")
        ),
        _count_recent_rows(models.staged_recent),
        models.long_prices.agg(F.count("*").alias("long_rows")),
    ]
    counts_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_counts
    )
    totals_df = counts_df.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns]
    )
    totals_df = totals_df.selectExpr(
        "*", "old_prices + recent_prices - long_rows AS duplicates_removed"
    )
    return totals_df.unpivot([], totals_df.columns, "stage", "row_count")


def build_row_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many rows are retained, dropped, fanned out or deduplicated during the build."""
    return reconcile_row_counts(PriceModels.of(spark, source_dir))
