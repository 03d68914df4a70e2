"""Current feed submissions, per tax side or as gross/net pairs. The latest update received takes precedence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.updates import (
    HAS_KEY,
    UPDATE_KEY,
    UPDATE_ORDER,
    deduplicate_updates,
    filter_keyed_updates,
)
from forecourt.feed.upsert import KEYLESS_UPDATES, stage_keyless
from forecourt.functions.numbers import parse_number, parse_number_columns
from forecourt.models.eras import COUNTRY_DATE
from forecourt.operators.groups import get_latest_records
from forecourt.operators.parallel import run_concurrently
from forecourt.products import PRODUCT_KEYS, RECENT_NUMBERS, SIDES
from forecourt.sources.dataset import Dataset, TableVersion
from forecourt.streaming.runner import sync_from_updates, make_upsert_step

LATEST_UPDATES_TABLE = "latest_updates"
PAIRED_UPDATES_TABLE = "paired_updates"


def last_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update and update count per key. Each update with a missing key forms its own group."""
    deduplicated_df = deduplicate_updates(updates).withColumn(
        "keyless_id", F.expr(f"if({HAS_KEY}, NULL, update_id)")
    )
    return get_latest_records(
        deduplicated_df,
        [*UPDATE_KEY, "keyless_id"],
        UPDATE_ORDER,
        F.count("*").alias("updates"),
    )


def current_submissions(last: DataFrame) -> DataFrame:
    """Drop withdrawals from the latest updates and parse the numeric columns."""
    metadata_cols = [*UPDATE_KEY, "update_id", "received_at", "updates"]
    return last.filter("NOT withdrawn").select(
        *metadata_cols, *parse_number_columns(RECENT_NUMBERS)
    )


def _current_update(taxes: bool) -> Column:
    """Build an aggregate for one tax side's latest update per country and week, or null if it is a withdrawal."""
    update = F.struct(*UPDATE_ORDER, "withdrawn", *RECENT_NUMBERS)
    latest_update = F.max(F.when(F.col("taxes") == taxes, update))
    return F.when(~latest_update["withdrawn"], latest_update).alias(SIDES[taxes])


def standing_sides(updates: DataFrame) -> DataFrame:
    return (
        filter_keyed_updates(updates)
        .groupBy(*COUNTRY_DATE)
        .agg(_current_update(True), _current_update(False))
    )


def paired_submissions(standing: DataFrame) -> DataFrame:
    """Return the current gross and net submissions per country and week, with a status showing which are present."""
    status = (
        F.when(F.isnull("wo_taxes"), "with_only")
        .when(F.isnull("with_taxes"), "wo_only")
        .otherwise("complete")
    )
    price_cols = [
        parse_number(f"{side}.{product}").alias(f"{product}_{side}")
        for side in SIDES.values()
        for product in PRODUCT_KEYS
    ]
    return standing.filter("with_taxes IS NOT NULL OR wo_taxes IS NOT NULL").select(
        *COUNTRY_DATE,
        status.alias("status"),
        F.col("with_taxes.update_id").alias("with_update_id"),
        F.col("wo_taxes.update_id").alias("wo_update_id"),
        parse_number("with_taxes.exchange_rate").alias("exchange_rate"),
        *price_cols,
    )


def _stage_latest(last: DataFrame, dataset: Dataset) -> dict[str, TableVersion]:
    upsert = make_upsert_step(LATEST_UPDATES_TABLE, UPDATE_KEY, current_submissions)
    tables, keyless_version = run_concurrently(
        dataset.spark,
        lambda: upsert(last.filter(HAS_KEY), dataset),
        lambda: stage_keyless(last, dataset),
    )
    return {**tables, KEYLESS_UPDATES: keyless_version}


def stream_latest_updates(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a typed table of the current submission per country, date and tax side.

    Updates missing a date or country are routed to the `keyless_updates` table.
    """
    return sync_from_updates(
        spark, source_dir, target, LATEST_UPDATES_TABLE, last_updates, _stage_latest
    )


def stream_pair_tax_updates(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Pair the gross and net submissions for each country and week, regardless of how far apart they arrive."""
    upsert = make_upsert_step(PAIRED_UPDATES_TABLE, COUNTRY_DATE, paired_submissions)
    return sync_from_updates(
        spark, source_dir, target, PAIRED_UPDATES_TABLE, standing_sides, upsert
    )
