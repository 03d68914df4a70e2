"""Ingest workbooks as they arrive, keeping each publisher's latest valid edition."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.updates import UPDATE_KEY
from forecourt.feed.upsert import APPLIED_UPDATES
from forecourt.loads.workbooks import (
    EDITION_ORDER,
    IS_ACCEPTED,
    WORKBOOK_VALIDATION_RESULTS,
    WorkbookLoad,
    get_latest_editions,
)
from forecourt.operators.parallel import run_concurrently
from forecourt.sheets.headers import HeaderAlias, read_aliases
from forecourt.sources.dataset import Dataset, TableVersion, open_target
from forecourt.sources.progress import ALL_STALE_KEY
from forecourt.sources.tables import RECENT, WITH_TAXES, WO_TAXES, Sources
from forecourt.streaming.runner import run_stream

SEEN_WORKBOOKS_TABLE = "noticed_workbooks"


def stage_landed(
    grid: DataFrame, aliases: list[HeaderAlias], notices: DataFrame, dataset: Dataset
) -> dict[str, TableVersion]:
    """Validate new workbooks and upsert those that are now a publisher's latest valid edition.

    `grid` is scanned once for this batch's rows. Updates already applied from the feed take precedence.
    """

    def materialize(df: DataFrame) -> DataFrame:
        return dataset.read(dataset.stage("landed", df))

    if SEEN_WORKBOOKS_TABLE in dataset:
        notices = notices.join(
            dataset[SEEN_WORKBOOKS_TABLE], "workbook_id", "left_anti"
        )
    workbooks_df = materialize(notices.distinct())
    ids_df = workbooks_df.select("workbook_id")
    load = WorkbookLoad(
        workbooks_df,
        materialize(grid.join(ids_df, "workbook_id", "left_semi")),
        aliases,
        materialize,
    )
    validation_version = dataset.stage_upsert(
        WORKBOOK_VALIDATION_RESULTS, load.verdicts(), ids_df
    )

    latest_df = materialize(
        get_latest_editions(dataset.read(validation_version)).join(
            ids_df, "workbook_id", "left_semi"
        )
    )
    prices_df, publishers_df = load.rows_of(
        latest_df, "publisher_id"
    ), latest_df.select("publisher_id")
    if APPLIED_UPDATES in dataset:
        prices_df = prices_df.join(dataset[APPLIED_UPDATES], UPDATE_KEY, "left_anti")
    upserts = [
        partial(
            dataset.stage_upsert,
            name,
            prices_df.filter(F.col("taxes") == taxes),
            publishers_df,
        )
        for taxes, name in RECENT.items()
    ]
    *raw_versions, seen_version = run_concurrently(
        dataset.spark,
        *upserts,
        partial(dataset.stage_append, SEEN_WORKBOOKS_TABLE, ids_df)
    )
    return {
        **dict(zip(RECENT.values(), raw_versions)),
        WORKBOOK_VALIDATION_RESULTS: validation_version,
        SEEN_WORKBOOKS_TABLE: seen_version,
    }


def summarise_publishers(dataset: Dataset) -> DataFrame:
    """Return each publisher's edition counts, current edition, raw table row counts and latest price date."""
    is_accepted = F.expr(IS_ACCEPTED)
    edition_stats_df = (
        dataset[WORKBOOK_VALIDATION_RESULTS]
        .groupBy("publisher_id")
        .agg(
            F.count("*").alias("editions"),
            F.count_if(~is_accepted).alias("rejected"),
            F.max(F.when(is_accepted, F.struct(*EDITION_ORDER)))["workbook_id"].alias(
                "current_id"
            ),
        )
    )
    row_stats_df = (
        dataset[WITH_TAXES]
        .unionByName(dataset[WO_TAXES])
        .groupBy("publisher_id")
        .agg(
            F.count_if("taxes").alias("with_rows"),
            F.count_if(~F.col("taxes")).alias("wo_rows"),
            F.max("date").alias("newest_date"),
        )
    )
    return edition_stats_df.join(row_stats_df, "publisher_id", "left").fillna(
        0, ["with_rows", "wo_rows"]
    )


def stream_workbook_loads(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load each new workbook once. A late-arriving older edition does not overwrite a newer one."""
    sources = Sources(spark, source_dir)
    dataset = open_target(spark, target)
    batch_step = partial(
        stage_landed, sources["sheet_rows"], read_aliases(sources["header_aliases"])
    )
    run_stream(
        sources.stream("workbooks"),
        dataset,
        "workbook_loads",
        batch_step,
        **{ALL_STALE_KEY: True}
    )
    return summarise_publishers(dataset)
