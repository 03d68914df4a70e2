"""Exact ranks and quantiles within groups of any size."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import lower_median
from forecourt.operators.groups import join_group_stats, with_group_aggregates
from forecourt.operators.ordered import group_sum, scan, preceding_sum

MEDIAN = Fraction(1, 2)


def _approx_sort_key(column: str) -> Column:
    """Return a leading sort key for the column, as doubles compare much faster than high-precision decimals."""
    return F.col(column).cast("double")


def build_frequency_table(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    *extra_aggregates: Column,
    hot: bool,
) -> DataFrame:
    """Return one row per group and distinct non-null value, with any `extra_aggregates` of its rows.

    `copies` is the value's frequency, `below` is the number of rows in the group with a smaller value,
    and `peers` is the group's total count of non-null values.
    """
    grouped = df.filter(F.isnotnull(column)).groupBy(
        *keys, _approx_sort_key(column).alias("_rough"), column
    )
    frequency_df = grouped.agg(F.count("*").alias("copies"), *extra_aggregates)
    frequency = F.col("copies")
    window_aggregates = {
        "below": preceding_sum(frequency),
        "peers": group_sum(frequency),
    }
    return scan(
        frequency_df, keys, ["_rough", column], hot=hot, **window_aggregates
    ).drop("_rough")


def quantile(column: str, probability: Fraction) -> Column:
    """Aggregate a group's frequency table to the value at 1-based position ceil(probability x peers)."""
    position_sql = (
        f"((peers * {probability.numerator} - 1) div {probability.denominator})"
    )
    return F.expr(
        f"max(if({position_sql} - below BETWEEN 0 AND copies - 1, {column}, NULL))"
    )


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], column: str, *, hot: bool
) -> DataFrame:
    """Return one row per group, with the lower median of `column` in `median`."""
    if hot:
        frequency_df = build_frequency_table(df, keys, column, hot=True)
        return frequency_df.groupBy(*keys).agg(quantile(column, MEDIAN).alias("median"))
    return df.groupBy(*keys).agg(
        lower_median(f"collect_list({column})").alias("median")
    )


def with_group_rank(
    df: DataFrame, keys: Sequence[str], column: str, *, hot: bool, **aggregates: Column
) -> DataFrame:
    """Add the named group aggregates and the `rank` of each row's non-null value within its group.

    The smallest value has rank 1; ties share a rank and leave a gap after it.
    """
    if hot:
        enriched_df = (
            with_group_aggregates(df, keys, hot=True, **aggregates)
            if aggregates
            else df
        )
        frequency_df = build_frequency_table(df, keys, column, hot=True)
        ranks_df = frequency_df.select(
            *keys, column, (F.col("below") + 1).alias("rank")
        )
        return join_group_stats(enriched_df, ranks_df, [*keys, column])
    rank_window = Window.partitionBy(*keys).orderBy("_rough", column)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        name: aggregate.over(group_window) for name, aggregate in aggregates.items()
    }
    window_exprs["rank"] = F.rank().over(rank_window).cast("bigint")
    return (
        df.withColumn("_rough", _approx_sort_key(column))
        .withColumns(window_exprs)
        .drop("_rough")
    )
