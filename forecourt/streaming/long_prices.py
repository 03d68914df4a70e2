"""Stream the feed into long format: clean, enrich, unpivot, deduplicate and append."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.long_table import enrich_with_countries, to_long_format
from forecourt.models.sides import recent_sides
from forecourt.sources.dataset import (
    DATE_CLUSTERED_LAYOUT,
    Dataset,
    TableVersion,
    open_target,
)
from forecourt.sources.tables import COUNTRIES, UPDATES, Sources
from forecourt.streaming.runner import run_stream

SUBMITTED_PRICES_TABLE = "submitted_long_prices"


def submissions_to_long_format(
    updates_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Convert dated submissions to distinct long-format rows. On a stream, deduplication is stateful."""
    submissions_df = updates_df.filter("date IS NOT NULL AND NOT withdrawn")
    return to_long_format(
        enrich_with_countries(recent_sides(submissions_df), countries_df)
    ).distinct()


def _append_submitted_prices(
    rows: DataFrame, dataset: Dataset
) -> dict[str, TableVersion]:
    return {
        SUBMITTED_PRICES_TABLE: dataset.stage_append(
            SUBMITTED_PRICES_TABLE, rows, DATE_CLUSTERED_LAYOUT
        )
    }


def stream_long_prices(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Append deduplicated submitted prices in long format as they arrive.

    Gross and net prices are not paired, and a correction adds rows without removing earlier ones.
    """
    sources = Sources(spark, source_dir)
    dataset = open_target(spark, target)
    prices_df = submissions_to_long_format(sources.stream(UPDATES), sources[COUNTRIES])
    run_stream(prices_df, dataset, SUBMITTED_PRICES_TABLE, _append_submitted_prices)
    return dataset[SUBMITTED_PRICES_TABLE]
