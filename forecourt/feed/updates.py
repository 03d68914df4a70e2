"""The update feed: full-row updates to the recent tables, which may be duplicated, late or withdrawn."""

from pyspark.sql import DataFrame

from forecourt.operators.groups import get_latest_records
from forecourt.products import RECENT_NUMBERS

UPDATE_KEY = ["country_code", "date", "taxes"]
UPDATE_ORDER = ["received_at", "update_id"]
UPDATE_COLUMNS = [*UPDATE_KEY, *UPDATE_ORDER, "withdrawn", *RECENT_NUMBERS]
HAS_KEY = "date IS NOT NULL AND country_code IS NOT NULL"


def filter_keyed_updates(updates: DataFrame) -> DataFrame:
    """Keep updates with a non-null date and country code, and drop unmapped columns."""
    return updates.filter(HAS_KEY).select(*UPDATE_COLUMNS)


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Remove duplicate deliveries of the same `update_id`."""
    return updates.dropDuplicates(["update_id"])


def winners(updates: DataFrame) -> DataFrame:
    """Return the most recently received update for each key, including withdrawals."""
    return get_latest_records(filter_keyed_updates(updates), UPDATE_KEY, UPDATE_ORDER)
