"""Detect price changes between a publisher's consecutive workbook editions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import parse_number_columns
from forecourt.loads.workbooks import EDITION_ORDER, IS_ACCEPTED, WorkbookLoad
from forecourt.models.reshape import stack_products
from forecourt.operators.groups import has_skewed_group
from forecourt.operators.ordered import previous_non_null, scan
from forecourt.products import PRODUCT_KEYS
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import Sources

_COMPARISON_KEY = ["publisher_id", "previous_id", "later_id"]
_ROW_KEY = ["taxes", "country_code", "date"]


def diff_editions(load: WorkbookLoad) -> DataFrame:
    """Return one row per price that an accepted edition adds, revises or removes.

    Each row is replicated for each comparison involving its edition (at most two). A single
    aggregation then aligns the old and new prices, which avoids a self-join between editions.
    """
    accepted_df = materialize(
        load.verdicts().filter(IS_ACCEPTED).select("publisher_id", *EDITION_ORDER)
    )
    editions_df = scan(
        accepted_df,
        ["publisher_id"],
        EDITION_ORDER,
        hot=has_skewed_group(accepted_df, ["publisher_id"]),
        previous_id=previous_non_null(F.col("workbook_id")),
    )
    comparisons_df = (
        editions_df.filter("previous_id IS NOT NULL")
        .withColumnRenamed("workbook_id", "later_id")
        .select(
            *_COMPARISON_KEY,
            F.explode(F.array("previous_id", "later_id")).alias("workbook_id"),
        )
    )
    prices_df = load.rows_of(comparisons_df, *_COMPARISON_KEY).filter(
        "date IS NOT NULL"
    )
    is_new = (F.col("workbook_id") == F.col("later_id")).alias("is_new")
    aligned_df = (
        prices_df.select(
            *_COMPARISON_KEY, *_ROW_KEY, is_new, *parse_number_columns(PRODUCT_KEYS)
        )
        .groupBy(*_COMPARISON_KEY, *_ROW_KEY)
        .agg(
            *[
                F.expr(f"max(if(is_new, NULL, {key})) AS old_{key}")
                for key in PRODUCT_KEYS
            ],
            *[
                F.expr(f"max(if(is_new, {key}, NULL)) AS new_{key}")
                for key in PRODUCT_KEYS
            ],
        )
    )
    change_type = (
        F.when(F.isnull("old_price"), "added")
        .when(F.isnull("new_price"), "removed")
        .otherwise("revised")
    )
    return (
        aligned_df.select(
            *_COMPARISON_KEY,
            *_ROW_KEY,
            stack_products(old_price="old_{}", new_price="new_{}"),
        )
        .filter("old_price IS DISTINCT FROM new_price")
        .select(
            F.col("later_id").alias("workbook_id"),
            *_ROW_KEY,
            "product",
            "publisher_id",
            "previous_id",
            change_type.alias("change"),
            "old_price",
            "new_price",
        )
    )


def workbook_edition_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the prices added, revised or removed from one workbook edition to the next."""
    return diff_editions(WorkbookLoad.of(Sources(spark, source_dir)))
