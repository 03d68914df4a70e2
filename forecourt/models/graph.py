"""The model dependency graph and the models exposed as views.

    raw_prices_1994            -> staged_archive    -> archive_in_euros
    raw_prices_2005_with_taxes -> staged_with_taxes -+
    raw_prices_2005_wo_taxes   -> staged_wo_taxes   -+-> recent_wide

`long_prices` is `archive_in_euros` and `recent_wide` unpivoted, enriched and deduplicated. It applies
their rules in a cheaper order via `labelled_sides`, pairing first and parsing last.
"""

from __future__ import annotations

from collections import ChainMap
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import parse_number_sql
from forecourt.models import eras, long_table, sides
from forecourt.models.country_prices import grid_from_sides
from forecourt.models.staging import (
    union_tax_sides,
    union_raw_keys,
    stage_archive,
    stage_recent,
)
from forecourt.operators.groups import with_join_hint, has_skewed_group
from forecourt.operators.parallel import estimate_task_count
from forecourt.sources.tables import (
    ARCHIVE,
    COUNTRIES,
    RAW_TABLES,
    RECENT,
    WITH_TAXES,
    WO_TAXES,
    Sources,
    Tables,
)


class PriceModels:
    """All models over one set of raw tables, as lazy DataFrames that open only the tables they need."""

    def __init__(self, tables: Tables):
        self.tables = tables

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> PriceModels:
        return cls(Sources(spark, source_dir))

    def on_dates(self, date_filter: Column) -> PriceModels:
        """Return the same models with the raw tables filtered by a date predicate."""
        raw_tables = {
            name: self.tables[name].filter(date_filter) for name in RAW_TABLES
        }
        return PriceModels({**raw_tables, COUNTRIES: self.countries})

    def with_counted_lookup(self) -> PriceModels:
        """Return the same models with a size-based join hint on the lookup, for jobs about to execute them."""
        return PriceModels(
            ChainMap({COUNTRIES: with_join_hint(self.countries)}, self.tables)
        )

    @cached_property
    def countries(self) -> DataFrame:
        return self.tables[COUNTRIES]

    @cached_property
    def staged_archive(self) -> DataFrame:
        return stage_archive(self.tables[ARCHIVE])

    @cached_property
    def staged_with_taxes(self) -> DataFrame:
        return stage_recent(self.tables[WITH_TAXES])

    @cached_property
    def staged_wo_taxes(self) -> DataFrame:
        return stage_recent(self.tables[WO_TAXES])

    @cached_property
    def staged_recent(self) -> DataFrame:
        return union_tax_sides(self.staged_with_taxes, self.staged_wo_taxes)

    @cached_property
    def zero_rate_rows(self) -> DataFrame:
        """Raw archive rows that cannot be converted because their exchange rate is zero."""
        is_zero_rate = eras.has_zero_rate(parse_number_sql("exchange_rate"))
        return self.tables[ARCHIVE].filter(eras.before_cutoff() & is_zero_rate)

    @cached_property
    def archive_as_published(self) -> DataFrame:
        """Archive prices in euros, before missing gross prices are imputed."""
        return eras.convert_to_euros(self.staged_archive.filter(eras.before_cutoff()))

    @cached_property
    def archive_in_euros(self) -> DataFrame:
        return eras.impute_gross(self.archive_as_published)

    @cached_property
    def recent_wide(self) -> DataFrame:
        return eras.join_gross_and_net(self.staged_with_taxes, self.staged_wo_taxes)

    @cached_property
    def archive_sides(self) -> DataFrame:
        return sides.archive_sides(self.tables[ARCHIVE]).filter(
            ~eras.has_zero_rate("divisor")
        )

    @cached_property
    def recent_sides(self) -> DataFrame:
        return sides.recent_sides(
            union_tax_sides(self.tables[WITH_TAXES], self.tables[WO_TAXES])
        )

    @cached_property
    def sides_by_source(self) -> list[DataFrame]:
        """The tax-side rows of each raw table, filtered to the dates valid for that source."""
        recent_dfs = [
            self.tables[name].withColumn("taxes", F.lit(taxes))
            for taxes, name in RECENT.items()
        ]
        archive_df = self.archive_sides.filter(eras.before_cutoff())
        return [
            *(sides.recent_sides(df).filter("date IS NOT NULL") for df in recent_dfs),
            archive_df,
        ]

    @cached_property
    def dated_sides(self) -> DataFrame:
        """The union of both eras' tax-side rows, filtered to the dates valid for each source."""
        return reduce(DataFrame.unionByName, self.sides_by_source)

    @cached_property
    def labelled_sides(self) -> DataFrame:
        """The exact contents of the long table before unpivoting, with six prices per row."""
        return long_table.pair_and_enrich(self.dated_sides, self.countries)

    @cached_property
    def long_prices(self) -> DataFrame:
        return long_table.to_long_format(self.labelled_sides)

    @cached_property
    def country_prices(self) -> DataFrame:
        """The price grid. Raw keys are counted eagerly to bound the size of each partition.

        A skewed country-date key needs map-side aggregation, so in that case partitioning is left to Spark.
        """
        sides_df = self.dated_sides
        if not self.has_hot_key(*eras.COUNTRY_DATE):
            sides_df = sides_df.repartition(
                estimate_task_count(union_raw_keys(self.tables)), *eras.COUNTRY_DATE
            )
        return grid_from_sides(sides_df, with_join_hint(self.countries))

    def has_hot_key(self, *key_columns: str) -> bool:
        """Check whether any key (`date`, `country_code` or both) has too many dated raw rows for one task."""
        return has_skewed_group(
            union_raw_keys(self.tables).filter("date IS NOT NULL"), key_columns
        )

    def views(self) -> dict[str, DataFrame]:
        """Return the staging and era models by view name, in dependency order."""
        return {
            "stage_archive_prices": self.staged_archive,
            "stage_recent_prices_with_taxes": self.staged_with_taxes,
            "stage_recent_prices_wo_taxes": self.staged_wo_taxes,
            "archive_prices_in_euros": self.archive_in_euros,
            "recent_prices_wide": self.recent_wide,
        }

    def register_views(self) -> None:
        for name, model_df in self.views().items():
            model_df.createOrReplaceTempView(name)


def _register_view(name: str, model_df: DataFrame) -> DataFrame:
    model_df.createOrReplaceTempView(name)
    return model_df


def stage_archive_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the archive's 25 text columns as exact numbers and register the result as a view."""
    return _register_view(
        "stage_archive_prices", PriceModels.of(spark, source_dir).staged_archive
    )


def stage_recent_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse both recent tables into exact numbers, register each as a view and return their union."""
    models = PriceModels.of(spark, source_dir)
    _register_view("stage_recent_prices_with_taxes", models.staged_with_taxes)
    _register_view("stage_recent_prices_wo_taxes", models.staged_wo_taxes)
    return models.staged_recent


def archive_prices_in_euros(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert archive prices to euros, impute missing gross prices and register the result as a view.

    Rows excluded for a zero exchange rate are available in the `zero_rate_rows` view.
    """
    models = PriceModels.of(spark, source_dir)
    _register_view("zero_rate_rows", models.zero_rate_rows)
    return _register_view("archive_prices_in_euros", models.archive_in_euros)


def recent_prices_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join recent gross and net prices into wide format and register the result as a view."""
    return _register_view(
        "recent_prices_wide", PriceModels.of(spark, source_dir).recent_wide
    )


def harmonize_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the long table without writing it. Date filters are pushed down to the source scans."""
    return PriceModels.of(spark, source_dir).long_prices


def long_to_wide_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the long table's prices as one row per lookup country and date, across both eras.

    `prices` counts the non-null price columns; `ambiguous` flags rows where any had conflicting values.
    """
    return PriceModels.of(spark, source_dir).country_prices.filter("prices > 0")
