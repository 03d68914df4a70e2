"""Upsert the update feed into the stored recent raw tables.

The dataset tracks the last update applied to each key, including withdrawals. Only newer updates
take effect, so the merge is idempotent and a feed can be applied in batches and out of order.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.updates import (
    HAS_KEY,
    UPDATE_COLUMNS,
    UPDATE_KEY,
    UPDATE_ORDER,
    winners,
)
from forecourt.models.eras import COUNTRY_DATE
from forecourt.models.staging import union_tax_sides
from forecourt.operators.groups import has_skewed_group
from forecourt.operators.parallel import estimate_task_count, run_concurrently
from forecourt.products import RECENT_NUMBERS
from forecourt.sources.dataset import (
    DATE_CLUSTERED_LAYOUT,
    Dataset,
    TableVersion,
    open_target,
)
from forecourt.sources.progress import STALE_DATES_KEY
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import (
    RECENT,
    UPDATES,
    WITH_TAXES,
    WO_TAXES,
    Sources,
    Tables,
)

APPLIED_UPDATES = "applied_updates"
KEYLESS_UPDATES = "keyless_updates"

_ROW_COLUMNS = [*COUNTRY_DATE, *RECENT_NUMBERS]


def _filter_unapplied_updates(candidates: DataFrame, applied: DataFrame) -> DataFrame:
    new = candidates.alias("new")
    old = applied.alias("old")
    key_conditions = [
        F.col(f"new.{name}") == F.col(f"old.{name}") for name in UPDATE_KEY
    ]
    new_order, old_order = (
        F.struct(*[f"{side}.{name}" for name in UPDATE_ORDER])
        for side in ("new", "old")
    )
    return new.join(old, [*key_conditions, old_order >= new_order], "left_anti")


def _stage_side(
    taxes: bool, deciding: DataFrame, initial: Tables, dataset: Dataset
) -> TableVersion:
    """Stage one tax side's raw table; each update in `deciding` replaces or deletes all rows with its key."""
    name = RECENT[taxes]
    side_updates = deciding.filter(F.col("taxes") == taxes)
    upserts = side_updates.filter("NOT withdrawn").select(*_ROW_COLUMNS, "update_id")
    keys = side_updates.select(COUNTRY_DATE)
    if name in dataset:
        return dataset.stage_upsert(name, upserts, keys)
    # The join's shuffle also produces partitions small enough to sort by date in memory; an anti join
    # would add a second shuffle. If a key is skewed, leave partitioning to Spark, which can split that key.
    initial_rows = initial[name].select(*_ROW_COLUMNS)
    partitioned = (
        initial_rows
        if has_skewed_group(initial_rows, COUNTRY_DATE)
        else initial_rows.repartition(estimate_task_count(initial_rows), *COUNTRY_DATE)
    )
    updated_keys = keys.withColumn("touched", F.lit(True)).hint("shuffle_hash")
    unchanged_rows = (
        partitioned.join(updated_keys, COUNTRY_DATE, "left")
        .filter("touched IS NULL")
        .drop("touched")
    )
    merged = unchanged_rows.unionByName(upserts, allowMissingColumns=True)
    return dataset.stage(name, merged, DATE_CLUSTERED_LAYOUT, [F.col("date")])


def stage_keyless(updates: DataFrame, dataset: Dataset) -> TableVersion:
    """Stage an append of updates with no date or country code, skipping duplicates."""
    keyless = updates.filter(f"NOT ({HAS_KEY})").select(*UPDATE_COLUMNS).distinct()
    if KEYLESS_UPDATES in dataset:
        keyless = keyless.join(dataset[KEYLESS_UPDATES], "update_id", "left_anti")
    return dataset.stage_append(KEYLESS_UPDATES, keyless.select(*UPDATE_COLUMNS))


def merge_updates(updates: DataFrame, initial: Tables, dataset: Dataset) -> None:
    """Merge the feed into both raw tables in one commit, reading tables not yet stored from `initial`."""
    latest_updates = winners(updates)
    if APPLIED_UPDATES in dataset:
        latest_updates = _filter_unapplied_updates(
            latest_updates, dataset[APPLIED_UPDATES]
        )
    latest_updates = materialize(latest_updates)
    update_metadata = latest_updates.select(*UPDATE_KEY, *UPDATE_ORDER)

    gross, net, keyless, applied, dates = run_concurrently(
        dataset.spark,
        partial(_stage_side, True, latest_updates, initial, dataset),
        partial(_stage_side, False, latest_updates, initial, dataset),
        partial(stage_keyless, updates, dataset),
        partial(
            dataset.stage_upsert,
            APPLIED_UPDATES,
            update_metadata,
            latest_updates.select(UPDATE_KEY),
        ),
        latest_updates.selectExpr("string(date)").distinct().collect,
    )
    stale_dates = {row[0] for row in dates}.union(
        dataset.progress.get(STALE_DATES_KEY, [])
    )
    dataset.commit(
        {
            WITH_TAXES: gross,
            WO_TAXES: net,
            KEYLESS_UPDATES: keyless,
            APPLIED_UPDATES: applied,
        },
        {STALE_DATES_KEY: sorted(stale_dates)},
    )


def upsert_price_updates(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Merge new weekly prices, corrections and withdrawals into the two recent raw tables.

    Returns the union of both tables; `update_id` is null for rows that have never been updated.
    """
    sources = Sources(spark, source_dir)
    dataset = open_target(spark, target)
    merge_updates(sources[UPDATES], sources, dataset)
    return union_tax_sides(dataset[WITH_TAXES], dataset[WO_TAXES]).select(
        "taxes", *_ROW_COLUMNS, "update_id"
    )
