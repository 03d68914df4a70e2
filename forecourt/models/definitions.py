"""Spark SQL definitions of the staging and era models, which can be stored and run in later sessions.

The queries are built from the same expressions as the DataFrame models.
"""

from collections.abc import Sequence

from forecourt.models.eras import (
    BEFORE_CUTOFF,
    COUNTRY_DATE,
    EURO_COLUMNS,
    IMPUTED_COLUMNS,
    alias_side_prices_sql,
    zero_rate_sql,
)
from forecourt.models.staging import STAGED_ARCHIVE_COLUMNS, STAGED_RECENT_COLUMNS
from forecourt.sources.tables import ARCHIVE, WITH_TAXES, WO_TAXES


def _select(columns: Sequence[str], source: str) -> str:
    return f"(SELECT {', '.join(columns)} FROM {source})"


def build_view_definitions() -> dict[str, str]:
    """Return a mapping of view name to SQL query, in dependency order."""
    gross_view = "stage_recent_prices_with_taxes"
    net_view = "stage_recent_prices_wo_taxes"
    converted_sql = _select(
        EURO_COLUMNS,
        f"stage_archive_prices WHERE {BEFORE_CUTOFF} AND NOT {zero_rate_sql()}",
    )
    gross_sql = _select(
        [*COUNTRY_DATE, "exchange_rate", *alias_side_prices_sql(True)], gross_view
    )
    net_sql = _select([*COUNTRY_DATE, *alias_side_prices_sql(False)], net_view)
    return {
        "stage_archive_prices": _select(STAGED_ARCHIVE_COLUMNS, ARCHIVE),
        gross_view: _select(STAGED_RECENT_COLUMNS, WITH_TAXES),
        net_view: _select(STAGED_RECENT_COLUMNS, WO_TAXES),
        "archive_prices_in_euros": _select(IMPUTED_COLUMNS, converted_sql),
        "recent_prices_wide": _select(
            ["*"], f"{gross_sql} JOIN {net_sql} USING (date, country_code)"
        ),
    }
