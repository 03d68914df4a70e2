"""Publish a target's models so that any later session can query them by name, without a metastore.

View definitions are committed with the tables. The long table is also exported as plain Parquet to the
target's `long_prices` directory, which is refreshed by every job that changes the table.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.upsert import APPLIED_UPDATES, merge_updates
from forecourt.loads.countries import require_non_empty_lookup
from forecourt.models.definitions import build_view_definitions
from forecourt.models.graph import PriceModels
from forecourt.models.long_table import LONG_MODEL, LONG_TABLE
from forecourt.operators.parallel import run_concurrently
from forecourt.plans.build import build
from forecourt.sources.dataset import Dataset, open_target
from forecourt.sources.progress import ALL_STALE_KEY, VIEWS_KEY
from forecourt.sources.tables import (
    COUNTRIES,
    MODEL_SOURCES,
    UPDATES,
    SourceError,
    Sources,
    Tables,
)


def set_up_catalog(sources: Tables, dataset: Dataset) -> None:
    """Replace the target's raw tables and lookup, build its long table and publish its views."""
    tables = {name: sources[name] for name in MODEL_SOURCES}
    require_non_empty_lookup(tables[COUNTRIES])
    staged_tables = run_concurrently(
        dataset.spark, *[partial(dataset.stage, *table) for table in tables.items()]
    )
    dataset.commit(
        {**dict(zip(tables, staged_tables)), APPLIED_UPDATES: None},
        {ALL_STALE_KEY: True},
    )
    build(PriceModels(dataset), dataset, **{VIEWS_KEY: build_view_definitions()})


def open_catalog(spark: SparkSession, target: str) -> dict[str, str]:
    """Register the target's current tables and models as temp views, and return each model's kind by name."""
    dataset = open_target(spark, target)
    if LONG_TABLE not in dataset or not all(name in dataset for name in MODEL_SOURCES):
        raise SourceError(
            f"{dataset.path} needs its own raw tables, lookup and long table."
        )
    for name in MODEL_SOURCES:
        dataset[name].createOrReplaceTempView(name)
    views = dataset.progress.get(VIEWS_KEY) or build_view_definitions()
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    dataset[LONG_TABLE].createOrReplaceTempView(LONG_MODEL)
    return {**dict.fromkeys(views, "view"), LONG_MODEL: "table"}


def _compute_model_stats(spark: SparkSession, model_name: str, kind: str) -> DataFrame:
    return spark.table(model_name).agg(
        F.lit(model_name).alias("model"),
        F.lit(kind).alias("kind"),
        F.count("*").alias("row_count"),
        F.count_distinct("country_code").alias("countries"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def publish_model_catalog(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Set up the target's catalog, merge the update feed, and return per-model stats read from a new session.

    The views reflect the merged tables, while the long table stays as built until a job updates it.
    """
    sources = Sources(spark, source_dir)
    dataset = open_target(spark, target)
    set_up_catalog(sources, dataset)
    merge_updates(sources[UPDATES], sources, dataset)
    new_session = spark.newSession()
    stats_dfs = [
        _compute_model_stats(new_session, *model)
        for model in open_catalog(new_session, dataset.path).items()
    ]
    return spark.createDataFrame(reduce(DataFrame.union, stats_dfs).toArrow())
