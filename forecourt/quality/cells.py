"""Profiling of values that the permissive numeric cast silently converts to null."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import parse_number
from forecourt.products import ARCHIVE_NUMBERS, RECENT_NUMBERS
from forecourt.sources.tables import ARCHIVE, WITH_TAXES, WO_TAXES, Sources

NUMBER_COLUMNS = {
    ARCHIVE: ARCHIVE_NUMBERS,
    WITH_TAXES: RECENT_NUMBERS,
    WO_TAXES: RECENT_NUMBERS,
}


def profile_number_cells(
    table_name: str, raw_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Count null, numeric and unparseable values per column and find the most common unparseable string."""
    cells_df = raw_df.unpivot([], columns, "column_name", "text").withColumn(
        "value", parse_number("text")
    )
    # Per column, numbers and nulls share one group and each distinct unparseable string gets its own.
    group_stats_df = cells_df.groupBy(
        "column_name", F.when(F.isnull("value"), F.col("text")).alias("unreadable")
    ).agg(
        F.count_if(F.isnull("text")).alias("null_cells"),
        F.count("value").alias("number_cells"),
        (F.count("text") - F.count("value")).alias("unreadable_cells"),
        F.count_if(F.col("value") == 0).alias("zero_cells"),
        F.count_if(F.col("value") < 0).alias("negative_cells"),
        F.min("value").alias("min_number"),
        F.max("value").alias("max_number"),
    )
    # Report every column, even if the table is empty.
    column_names_df = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(columns)).alias("column_name")
    )

    def sum_or_zero(name: str) -> Column:
        return F.zeroifnull(F.sum(name)).alias(name)

    frequency_sort_key = F.when(
        F.isnotnull("unreadable"), F.struct(-F.col("unreadable_cells"), "unreadable")
    )
    return (
        group_stats_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy(F.lit(table_name).alias("source_table"), "column_name")
        .agg(
            *[
                sum_or_zero(name)
                for name in group_stats_df.columns
                if name.endswith("_cells")
            ],
            F.min("min_number").alias("min_number"),
            F.max("max_number").alias("max_number"),
            F.min(frequency_sort_key)["unreadable"].alias("top_unreadable"),
            F.zeroifnull(F.max("unreadable_cells")).alias("top_count"),
        )
    )


def unreadable_number_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each raw numeric column's value range and the values that staging will convert to null."""
    sources = Sources(spark, source_dir)
    profiles = [
        profile_number_cells(table_name, sources[table_name], columns)
        for table_name, columns in NUMBER_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
