"""Checks for unmatched rows and conflicting values in the join of the gross and net tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import count_non_null, parse_number_columns
from forecourt.models.eras import COUNTRY_DATE
from forecourt.models.staging import union_tax_sides
from forecourt.operators.groups import join_group_stats
from forecourt.operators.salting import salted_join
from forecourt.products import PRODUCT_KEYS, RECENT_NUMBERS
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import WITH_TAXES, WO_TAXES, Sources


def find_unmatched(with_taxes_df: DataFrame, wo_taxes_df: DataFrame) -> DataFrame:
    """Return unmatched raw rows. Join keys are compared first so only those rows are parsed."""
    combined_df = union_tax_sides(with_taxes_df, wo_taxes_df)
    keys_df = combined_df.groupBy(*COUNTRY_DATE).agg(
        F.bool_or("taxes").alias("in_gross"), F.bool_or(~F.col("taxes")).alias("in_net")
    )
    country_window = Window.partitionBy("country_code")
    country_in_both = F.bool_or("in_gross").over(country_window) & F.bool_or(
        "in_net"
    ).over(country_window)
    reason = (
        F.when(F.isnull("date"), "null_date")
        .when(~country_in_both, "country_absent")
        .when(F.col("in_gross") != F.col("in_net"), "date_absent")
    )
    unmatched_keys_df = keys_df.select(*COUNTRY_DATE, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )
    output_columns = ["taxes", "country_code", "date", "reason"]
    unmatched_df = join_group_stats(
        combined_df, materialize(unmatched_keys_df), COUNTRY_DATE, "inner"
    )
    return unmatched_df.select(
        *output_columns, *parse_number_columns(PRODUCT_KEYS)
    ).select(*output_columns, count_non_null(PRODUCT_KEYS).alias("prices_lost"))


def _may_conflict(field: str) -> Column:
    """Build a per-key aggregate that detects a conflict from the min and max of the gross and net values."""
    gross_sql = f"if(taxes, {field}, NULL)"
    net_sql = f"if(taxes, NULL, {field})"
    below_net = f"min({gross_sql}) < max({net_sql})"
    return F.expr(
        f"{below_net} OR max({gross_sql}) > min({net_sql})"
        if field == "exchange_rate"
        else below_net
    )


def find_conflicts(with_taxes_df: DataFrame, wo_taxes_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of conflicting gross and net values per date, country and field.

    A single aggregation identifies the few fields with conflicts. Only their distinct values are
    then joined, so duplicate rows cannot cause join fan-out.
    """
    combined_df = union_tax_sides(with_taxes_df, wo_taxes_df).dropna(
        subset=COUNTRY_DATE
    )
    parsed_columns = parse_number_columns(RECENT_NUMBERS)
    conflicting_fields = F.array(
        *[F.when(_may_conflict(field), field) for field in RECENT_NUMBERS]
    )
    conflicting_keys_df = materialize(
        combined_df.select(*COUNTRY_DATE, "taxes", *parsed_columns)
        .groupBy(*COUNTRY_DATE)
        .agg(conflicting_fields.alias("fields"))
        .filter("array_max(fields) IS NOT NULL")
    )
    join_keys = [*COUNTRY_DATE, "field"]
    values_df = materialize(
        join_group_stats(combined_df, conflicting_keys_df, COUNTRY_DATE, "inner")
        .select(*COUNTRY_DATE, "taxes", "fields", *parsed_columns)
        .unpivot([*COUNTRY_DATE, "taxes", "fields"], RECENT_NUMBERS, "field", "value")
        .filter("value IS NOT NULL AND array_contains(fields, field)")
        .select(*join_keys, "taxes", "value")
        .distinct()
    )
    gross_df = values_df.filter("taxes").selectExpr(*join_keys, "value AS with_value")
    net_df = values_df.filter("NOT taxes").selectExpr(*join_keys, "value AS wo_value")
    conflict_condition = (
        "with_value < wo_value OR field = 'exchange_rate' AND with_value > wo_value"
    )
    return salted_join(gross_df, net_df, join_keys).filter(conflict_condition)


def unmatched_tax_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """List recent rows with no match on the other tax side and count the prices dropped by the join."""
    sources = Sources(spark, source_dir)
    return find_unmatched(sources[WITH_TAXES], sources[WO_TAXES])


def tax_sheet_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find weeks where the two tax tables have different exchange rates or a gross price below the net."""
    sources = Sources(spark, source_dir)
    return find_conflicts(sources[WITH_TAXES], sources[WO_TAXES])
