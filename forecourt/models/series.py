"""Price series from the recent tables: the maximum positive price per country, product and date.

Duplicate rows are partially aggregated before the first shuffle. Each country ends up with at most
one row per calendar day, so windows and arrays over a series are bounded regardless of data volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.dates import week_start
from forecourt.models.eras import COUNTRY_DATE, alias_side_prices_sql
from forecourt.models.reshape import melt_products, stack_products
from forecourt.models.staging import union_tax_sides
from forecourt.operators.parallel import repartition_for_compute, estimate_task_count
from forecourt.products import PRICE_COLUMNS, PRODUCT_KEYS

SERIES_KEYS = ["country_code", "product"]


def get_daily_max(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return each column's maximum per country and date, or null if the maximum is not positive."""
    max_exprs = [
        F.expr(f"if(max({name}) > 0, max({name}), NULL) AS {name}") for name in columns
    ]
    return df.filter("date IS NOT NULL").groupBy(*COUNTRY_DATE).agg(*max_exprs)


def partition_by_country(daily_df: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Partition wide rows by country, sort them by country and date, and add the epoch `day`.

    Per-series operations then need no further shuffle, and the unpivoted rows are nearly sorted.
    """
    sorted_df = repartition_for_compute(
        daily_df, "country_code", at_least=min_partitions
    ).sortWithinPartitions("country_code", "date")
    return sorted_df.withColumn("day", F.unix_date("date"))


def partition_by_date(daily_df: DataFrame) -> DataFrame:
    """Partition and sort by date for cross-country operations. The input must not be skewed by date."""
    return repartition_for_compute(daily_df, "date").sortWithinPartitions("date")


def cast_prices_to_double(staged_df: DataFrame) -> DataFrame:
    """Cast prices to double, for statistics that do not need exact decimals."""
    return staged_df.withColumns(
        {key: F.expr(f"double({key})") for key in PRODUCT_KEYS}
    )


def truncate_to_week(staged_df: DataFrame) -> DataFrame:
    """Truncate each date to the Monday of its week."""
    return staged_df.withColumn("date", week_start("date"))


def prices(staged_df: DataFrame) -> DataFrame:
    """Unpivot a staged table's daily maximums to `date`, `country_code`, `product` and `price`."""
    return melt_products(get_daily_max(staged_df, PRODUCT_KEYS), COUNTRY_DATE)


def build_price_series(staged_df: DataFrame) -> DataFrame:
    """Return the same rows as `prices` with the epoch `day` added, ready for `series_window`."""
    return melt_products(
        partition_by_country(
            get_daily_max(staged_df, PRODUCT_KEYS), estimate_task_count(staged_df)
        ),
        [*COUNTRY_DATE, "day"],
    )


def combine_gross_and_net(gross_df: DataFrame, net_df: DataFrame) -> DataFrame:
    """Combine both staged tables into twelve price columns per country and date, keeping unpaired rows."""
    combined_df = union_tax_sides(
        gross_df.selectExpr(*COUNTRY_DATE, *alias_side_prices_sql(True)),
        net_df.selectExpr(*COUNTRY_DATE, *alias_side_prices_sql(False)),
    )
    return get_daily_max(combined_df, PRICE_COLUMNS)


def build_gross_net_series(gross_df: DataFrame, net_df: DataFrame) -> DataFrame:
    """Like `build_price_series`, but with `gross` and `net` columns, at least one of which is non-null."""
    stack_expr = stack_products(gross="{}_with_taxes", net="{}_wo_taxes")
    num_tasks = estimate_task_count(union_tax_sides(gross_df, net_df))
    melted_df = partition_by_country(
        combine_gross_and_net(gross_df, net_df), num_tasks
    ).select(*COUNTRY_DATE, "day", stack_expr)
    return melted_df.filter("gross IS NOT NULL OR net IS NOT NULL")


def series_window() -> WindowSpec:
    """Return a window over each series in date order. Range frames are measured in days."""
    return Window.partitionBy(*SERIES_KEYS).orderBy("day")
