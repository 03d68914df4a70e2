"""Alerts for large revisions to previously submitted prices."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.history import PRICE_KEY, unpivot_submitted_prices
from forecourt.feed.updates import (
    UPDATE_KEY,
    UPDATE_ORDER,
    deduplicate_updates,
    filter_keyed_updates,
)
from forecourt.functions.dates import collect_distinct_dates, is_in_dates
from forecourt.functions.numbers import exceeds_tolerance
from forecourt.operators.groups import has_skewed_group
from forecourt.operators.ordered import previous_non_null, scan
from forecourt.sources.dataset import DATE_CLUSTERED_LAYOUT, Dataset, TableVersion
from forecourt.streaming.runner import sync_from_updates

ALERTS_TABLE = "revision_alerts"
HISTORY_TABLE = "submission_history"


def find_large_revisions(
    updates: DataFrame, tolerance: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return positive prices whose relative change from the previous positive price exceeds `tolerance`."""
    is_skewed = has_skewed_group(updates, UPDATE_KEY)
    with_previous_df = scan(
        unpivot_submitted_prices(updates, hot=is_skewed).filter("price > 0"),
        PRICE_KEY,
        UPDATE_ORDER,
        hot=is_skewed,
        before=previous_non_null(F.struct("update_id", "price")),
    )
    return with_previous_df.filter(
        exceeds_tolerance("price", tolerance, "before.price")
    ).selectExpr(
        "update_id",
        "product",
        *UPDATE_KEY,
        "received_at",
        "before.update_id AS previous_update_id",
        "before.price AS old_price",
        "price AS new_price",
    )


def new_submissions(updates: DataFrame) -> DataFrame:
    return deduplicate_updates(filter_keyed_updates(updates).filter("NOT withdrawn"))


def stage_alerts(submitted: DataFrame, dataset: Dataset) -> dict[str, TableVersion]:
    """Append submissions to the history table and recompute alerts for the affected keys.

    History is stored in a table instead of streaming state because one key's history may be too large for one task.
    """
    history_version = dataset.stage_append(
        HISTORY_TABLE, submitted, DATE_CLUSTERED_LAYOUT
    )
    keys_df = submitted.select(UPDATE_KEY)
    pruned_history_df = dataset.read(history_version).filter(
        is_in_dates("date", collect_distinct_dates(submitted))
    )
    alerts_df = find_large_revisions(
        pruned_history_df.join(keys_df, UPDATE_KEY, "left_semi")
    )
    return {
        HISTORY_TABLE: history_version,
        ALERTS_TABLE: dataset.stage_upsert(ALERTS_TABLE, alerts_df, keys_df),
    }


def stream_revision_alerts(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Alert when a correction changes a submitted price by more than ten percent.

    An out-of-order update is evaluated at its correct position in the key's history, so it may add
    or retract alerts.
    """
    return sync_from_updates(
        spark, source_dir, target, ALERTS_TABLE, new_submissions, stage_alerts
    )
