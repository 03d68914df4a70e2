"""Incremental updates and backfills that recompute selected dates of the stored long table.

Each long-table row depends only on raw rows with the same date. A date can therefore be rebuilt
independently and match a full build exactly, even with duplicate rows across countries or eras.
"""

from collections import ChainMap
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt.feed.upsert import merge_updates
from forecourt.functions.dates import is_in_dates
from forecourt.loads.countries import build_corrected_lookup
from forecourt.models.graph import PriceModels
from forecourt.models.long_table import LONG_TABLE
from forecourt.plans.build import build, commit_long_table, require_lookup
from forecourt.sources.dataset import Dataset, open_target
from forecourt.sources.progress import ALL_STALE_KEY, STALE_DATES_KEY
from forecourt.sources.scratch import shuffle_cleanup, materialize
from forecourt.sources.tables import COUNTRIES, UPDATES, Sources


def restate_dates(models: PriceModels, dataset: Dataset, dates: Sequence[date]) -> None:
    """Recompute and overwrite the stored rows for the given dates only."""
    if not dates:
        return
    require_lookup(models)
    iso_dates = [day.isoformat() for day in dates]
    dates_df = dataset.spark.sql(
        "SELECT explode(split(?, ' ')::array<date>) AS date", [" ".join(iso_dates)]
    )
    restated_df = (
        models.with_counted_lookup().on_dates(is_in_dates("date", dates)).long_prices
    )
    with shuffle_cleanup(dataset.spark):
        version = dataset.stage_upsert(
            LONG_TABLE, restated_df, dates_df, rebalance=False
        )
    remaining_stale = sorted(
        set(dataset.progress.get(STALE_DATES_KEY, [])).difference(iso_dates)
    )
    commit_long_table(
        dataset,
        {LONG_TABLE: version},
        {STALE_DATES_KEY: remaining_stale},
        {day.year for day in dates},
    )


def incremental_long_prices(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Update the stored long table from the feed, recomputing only the affected dates.

    Runs a full build first if the target's long table is missing or was not built from its current
    tables. The merge records which dates it invalidated, so no updates are lost if a run is
    interrupted between merging and recomputing.
    """
    sources = Sources(spark, source_dir)
    dataset = open_target(spark, target)
    tables = ChainMap(dataset, sources)
    if LONG_TABLE not in dataset or dataset.progress.get(ALL_STALE_KEY):
        build(PriceModels(tables), dataset)
    with shuffle_cleanup(spark):
        merge_updates(sources[UPDATES], sources, dataset)
    stale_dates = [date.fromisoformat(day) for day in dataset.progress[STALE_DATES_KEY]]
    restate_dates(PriceModels(tables), dataset, stale_dates)
    return dataset[LONG_TABLE]


def backfill_long_prices(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    first: date = date(2004, 7, 1),
    last: date = date(2005, 6, 30),
) -> DataFrame:
    """Backfill a date range of the stored long table using the corrected country lookup.

    Both bounds are inclusive; the default is the year around the era cutoff. If the target has no
    long table, a full build runs first using the existing lookup.
    """
    if first > last:
        raise ValueError(f"The range from {first} to {last} is empty.")
    sources = Sources(spark, source_dir)
    dataset = open_target(spark, target)
    tables = ChainMap(dataset, sources)
    if LONG_TABLE not in dataset:
        build(PriceModels(tables), dataset)
    # Materialize the lookup so it is parsed only once and Spark plans joins using its actual size.
    lookup_df = materialize(
        build_corrected_lookup(tables[COUNTRIES], sources["country_file_lines"])
    )
    dates = [first + timedelta(offset) for offset in range((last - first).days + 1)]
    restate_dates(PriceModels(tables.new_child({COUNTRIES: lookup_df})), dataset, dates)
    return dataset[LONG_TABLE]
