"""Checks for duplicate (country, date) keys and country codes missing from the lookup."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import parse_number_columns
from forecourt.models.eras import COUNTRY_DATE
from forecourt.models.staging import union_raw_keys
from forecourt.operators.groups import join_group_stats
from forecourt.quality.cells import NUMBER_COLUMNS
from forecourt.sources.tables import ARCHIVE, COUNTRIES, RAW_TABLES, Sources


def find_repeated_keys(table_name: str, raw_df: DataFrame) -> DataFrame:
    """Return the duplicate keys in a raw table. Keys are counted first so only duplicates are parsed."""
    keyed_df = raw_df.dropna(subset=COUNTRY_DATE)
    duplicate_keys_df = keyed_df.groupBy(*COUNTRY_DATE).count().filter("count > 1")
    flag_columns = ["price_in_euros"] if table_name == ARCHIVE else []
    parsed_df = join_group_stats(
        keyed_df, duplicate_keys_df, COUNTRY_DATE, "left_semi"
    ).select(
        *COUNTRY_DATE, *flag_columns, *parse_number_columns(NUMBER_COLUMNS[table_name])
    )
    variants_df = parsed_df.groupBy(*parsed_df.columns).count()
    return variants_df.groupBy(
        F.lit(table_name).alias("source_table"), *COUNTRY_DATE
    ).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("variants"),
        (F.count("*") > 1).alias("conflicting"),
    )


def find_unknown_codes(keys_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Return unknown country codes per table, with any lookup match after trimming and uppercasing."""
    code_stats_df = (
        keys_df.filter("country_code IS NOT NULL")
        .groupBy("source_table", "country_code")
        .agg(
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    normalised_code = F.translate(
        F.trim("country_code"), ascii_lowercase, ascii_uppercase
    )
    suggestions_df = countries_df.selectExpr(
        "country_code AS suggested_code", "country_name AS suggested_name"
    )
    return (
        code_stats_df.join(countries_df, "country_code", "left_anti")
        .join(suggestions_df, normalised_code == F.col("suggested_code"), "left")
        .select(*code_stats_df.columns, *suggestions_df.columns)
    )


def repeated_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report duplicate (country, date) keys and whether their values are identical or conflicting."""
    sources = Sources(spark, source_dir)
    reports = [
        find_repeated_keys(table_name, sources[table_name]) for table_name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, reports)


def unknown_country_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List country codes that fail the long table's lookup join and suggest corrections."""
    sources = Sources(spark, source_dir)
    return find_unknown_codes(union_raw_keys(sources), sources[COUNTRIES])
