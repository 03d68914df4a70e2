"""Measure the reliability of each country's initial submissions against later updates in the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.updates import UPDATE_KEY, UPDATE_ORDER, filter_keyed_updates
from forecourt.functions.dates import MICROS_PER_DAY
from forecourt.functions.numbers import parse_number
from forecourt.models.reshape import stack_products
from forecourt.products import PRODUCT_KEYS
from forecourt.sources.tables import UPDATES, Sources


def compare_first_and_final(updates: DataFrame) -> DataFrame:
    """Compare positive first-submission prices with their final values, per country, tax side and product.

    A price is `revised` if the last update for its key has a different positive price, and `retracted`
    if it has no positive price. Among revised prices, `bias` is the mean of ln(final / first),
    `mean_revision` is its mean absolute value, and `longest_wait_days` is the longest time to the last
    update. Only the first and last update per key are needed, so a history of any length is partially
    aggregated before the shuffle.
    """
    update = F.struct(*UPDATE_ORDER, "withdrawn", *PRODUCT_KEYS)
    first_and_final = (
        filter_keyed_updates(updates)
        .groupBy(*UPDATE_KEY)
        .agg(
            F.min(F.when(~F.col("withdrawn"), update)).alias("opening"),
            F.max(update).alias("closing"),
        )
    )
    raw_prices = stack_products(
        first_text="opening.{}", final_text="if(closing.withdrawn, NULL, closing.{})"
    )
    elapsed_days_sql = f"(unix_micros(closing.received_at) - unix_micros(opening.received_at)) div {MICROS_PER_DAY}"
    revised_filter = "FILTER (WHERE final_price > 0 AND final_price <> first_price)"
    return (
        first_and_final.select(
            "country_code",
            "taxes",
            F.expr(f"int({elapsed_days_sql}) AS days"),
            raw_prices,
        )
        .withColumns(
            {
                f"{prefix}_price": parse_number(f"{prefix}_text")
                for prefix in ("first", "final")
            }
        )
        .filter("first_price > 0")
        .withColumn("revision", F.log("final_price") - F.log("first_price"))
        .groupBy("country_code", "taxes", "product")
        .agg(
            F.expr("count(*) AS submitted"),
            F.expr(f"count(*) {revised_filter} AS revised"),
            F.expr("count_if((final_price > 0) IS NOT TRUE) AS retracted"),
            F.expr(f"avg(revision) {revised_filter} AS bias"),
            F.expr(f"avg(abs(revision)) {revised_filter} AS mean_revision"),
            F.expr(f"max(days) {revised_filter} AS longest_wait_days"),
        )
    )


def submission_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the frequency, magnitude and delay of each country's revisions to its initial prices."""
    return compare_first_and_final(Sources(spark, source_dir)[UPDATES])
