"""Update feed history: price versions (SCD Type 2) and point-in-time snapshots at each month start."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.feed.updates import UPDATE_KEY, UPDATE_ORDER, filter_keyed_updates
from forecourt.functions.dates import utc_day
from forecourt.functions.numbers import parse_number_columns
from forecourt.models.reshape import stack_products
from forecourt.operators.groups import has_skewed_group, get_latest_records
from forecourt.operators.ordered import (
    next_non_null,
    previous_non_null,
    scan,
    preceding_sum,
)
from forecourt.products import PRODUCT_KEYS, RECENT_NUMBERS
from forecourt.sources.dataset import open_target
from forecourt.sources.tables import UPDATES, Sources

PRICE_KEY = [*UPDATE_KEY, "product"]


def unpivot_submitted_prices(updates: DataFrame, *, hot: bool) -> DataFrame:
    """Unpivot each distinct keyed update into six product rows; `price` is null if missing or withdrawn."""
    updates = filter_keyed_updates(updates).drop("exchange_rate")
    if not hot:
        # Repartition before unpivoting so the distinct and all per-price windows share one shuffle.
        updates = updates.repartition(*UPDATE_KEY)
    id_columns = [*UPDATE_KEY, *UPDATE_ORDER]
    parsed = updates.distinct().select(
        *id_columns, "withdrawn", *parse_number_columns(PRODUCT_KEYS)
    )
    return parsed.select(*id_columns, stack_products(price="if(withdrawn, NULL, {})"))


def build_revision_history(updates: DataFrame) -> DataFrame:
    """Return one row per price version, collapsing consecutive updates with the same value."""
    is_skewed = has_skewed_group(filter_keyed_updates(updates), UPDATE_KEY)
    # Wrap the price in a struct so that a null price is not skipped and closes the previous version.
    with_previous = scan(
        unpivot_submitted_prices(updates, hot=is_skewed),
        PRICE_KEY,
        UPDATE_ORDER,
        hot=is_skewed,
        before=previous_non_null(F.struct("price")),
    )
    changes = scan(
        with_previous.filter("price IS DISTINCT FROM before.price").drop("before"),
        PRICE_KEY,
        UPDATE_ORDER,
        hot=is_skewed,
        earlier_versions=preceding_sum(F.isnotnull("price")),
        valid_to=next_non_null(F.col("received_at")),
    )
    return changes.filter("price IS NOT NULL").selectExpr(
        *PRICE_KEY,
        "int(earlier_versions + 1) AS version",
        "price",
        "update_id",
        "received_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def build_month_start_snapshots(updates: DataFrame) -> DataFrame:
    """Return the latest non-withdrawn submission per country and tax side as of each month start."""
    next_month = F.add_months(F.trunc(utc_day("received_at"), "month"), 1)
    keyed_updates = filter_keyed_updates(updates).withColumn("known_from", next_month)
    # One value per calendar month in which updates arrived, regardless of feed size.
    snapshot_dates = keyed_updates.agg(F.collect_set("known_from")).scalar()

    # Keep at most one update per key and month, which bounds the window partitions below.
    monthly_latest = get_latest_records(
        keyed_updates, [*UPDATE_KEY, "known_from"], UPDATE_ORDER
    )
    known_until = F.lead("known_from").over(
        Window.partitionBy(*UPDATE_KEY).orderBy("known_from")
    )
    versions = monthly_latest.withColumns(
        {"known_until": known_until, "snapshots": snapshot_dates}
    )
    as_of_dates_sql = (
        "filter(snapshots, at -> at >= known_from AND (at < known_until) IS NOT FALSE)"
    )
    snapshot_rows = versions.filter("NOT withdrawn").selectExpr(
        f"explode({as_of_dates_sql}) AS as_of",
        *UPDATE_KEY,
        "update_id",
        *RECENT_NUMBERS,
    )
    snapshot_key = ["as_of", "country_code", "taxes"]
    latest_records = get_latest_records(snapshot_rows, snapshot_key, ["date"])
    return latest_records.select(
        *snapshot_key, "date", "update_id", *parse_number_columns(RECENT_NUMBERS)
    )


def price_revision_history(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write every version of each submitted price with its validity period."""
    history = build_revision_history(Sources(spark, source_dir)[UPDATES])
    return open_target(spark, target).replace("price_revision_history", history)


def prices_as_known_at(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconstruct each country's latest prices as known at the start of each month."""
    return build_month_start_snapshots(Sources(spark, source_dir)[UPDATES])
