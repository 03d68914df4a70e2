"""Tests that partition sizes stay bounded as data grows and that jobs avoid unnecessary shuffles."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.analytics.currencies import national_currency_prices
from forecourt.analytics.trends import smoothed_price_trend
from forecourt.estimation import sampling
from forecourt.feed.upsert import upsert_price_updates
from forecourt.models.graph import harmonize_prices, long_to_wide_prices
from forecourt.models.long_table import LONG_COLUMNS
from forecourt.operators.groups import first_rows
from forecourt.plans.restate import backfill_long_prices, incremental_long_prices
from forecourt.sheets import inference
from forecourt.sources.tables import Sources
from tests.building import country, make_recent_row, rows_of, update, week
from tests.workbooks import ALIASES

CODES = [f"C{i}" for i in range(400)]
WEEKS = 5
TASK_ROWS = 40
RAW_ROW_COUNT = len(CODES) * WEEKS


@pytest.fixture
def many_countries(setting, sources):
    """Create sources far larger than the per-task row target, in a session with few shuffle partitions."""
    setting("spark.forecourt.taskRows", TASK_ROWS)
    setting("spark.sql.shuffle.partitions", 2)
    rows = [
        make_recent_row(week(week_idx), code, diesel=str(week_idx + 1))
        for code in CODES
        for week_idx in range(WEEKS)
    ]
    return sources(
        raw_prices_2005_with_taxes=rows,
        raw_prices_2005_wo_taxes=rows,
        country_codes=list(map(country, CODES)),
        price_updates=[update(1, 0, "9", country_code=CODES[0])],
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame written during the test, in order."""
    dataframe_cls, plans = type(spark.range(0)), []
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(get_executed_plan(df)) or get_writer(df)),
    )
    return plans


def test_restated_long_rows_are_written_without_a_shuffle(
    spark, many_countries, written_plans
):
    assert (
        incremental_long_prices(spark, many_countries).filter("price = 9").count() == 1
    )
    _, restatement_plan = [plan for plan in written_plans if "product_name" in plan]
    assert "Exchange" not in restatement_plan.partition("product_name")[0]


def count_rows_per_partition(df):
    return rows_of(df.selectExpr("spark_partition_id() AS task"))


def test_smoothing_sorts_once_and_bounds_partition_size(spark, many_countries):
    smoothed_df = smoothed_price_trend(spark, many_countries)
    assert (
        sum(
            "Sort [" in line and "product" in line
            for line in get_executed_plan(smoothed_df).splitlines()
        )
        == 1
    )
    partition_sizes = count_rows_per_partition(smoothed_df)
    assert partition_sizes.total() == RAW_ROW_COUNT
    assert max(partition_sizes.values()) <= 3 * TASK_ROWS


def test_initial_upsert_shuffles_each_raw_table_and_its_keys_once(
    spark, many_countries, written_plans
):
    assert upsert_price_updates(spark, many_countries).count() == 2 * RAW_ROW_COUNT
    merge_plans = [plan for plan in written_plans if "Join" in plan]
    assert [
        (plan.count("Exchange hash"), "REBALANCE" in plan) for plan in merge_plans
    ] == [(2, False)] * 2


def test_weekly_aggregates_are_computed_once(spark, setting, many_countries):
    setting("spark.sql.adaptive.enabled", False)
    assert (
        get_executed_plan(harmonize_prices(spark, many_countries)).count(
            "partial_count(1)"
        )
        == 1
    )


def test_incremental_build_avoids_sort_merge_joins(
    spark, setting, many_countries, written_plans
):
    setting("spark.sql.autoBroadcastJoinThreshold", 1)
    incremental_long_prices(spark, many_countries)
    assert not any("SortMergeJoin" in plan for plan in written_plans)


def test_backfill_parses_lookup_files_once_separately_from_prices(
    spark, many_countries, written_plans
):
    assert (
        backfill_long_prices(spark, many_countries, first=week(0), last=week(1)).count()
        == 2 * RAW_ROW_COUNT
    )
    (lookup_plan,) = [plan for plan in written_plans if "line_no" in plan]
    assert "diesel" not in lookup_plan


@pytest.mark.parametrize("size", [1, 5])
def test_stratified_sample_sorts_few_rows_and_selects_lowest_hashes(
    spark, sources, monkeypatch, size
):
    row_counts = {"AA": 2000, "BB": 3, "CC": 1, "unlisted": 500}
    rows = [
        make_recent_row(week(0), code, diesel=str(price))
        for code, count in row_counts.items()
        for price in range(count)
    ]
    countries = list(map(country, ["AA", "BB", "CC"]))
    source_dir = sources(
        raw_prices_2005_with_taxes=rows,
        raw_prices_2005_wo_taxes=rows,
        country_codes=countries,
    )
    long_df = harmonize_prices(spark, source_dir)
    ranking_inputs = []
    monkeypatch.setattr(
        sampling,
        "first_rows",
        lambda *args: ranking_inputs.append(args[0]) or first_rows(*args),
    )
    expected_df = first_rows(
        long_df, ["country_code"], [F.xxhash64(F.lit(0), *LONG_COLUMNS)], size
    )
    assert rows_of(sampling.sample_strata(long_df, size), *LONG_COLUMNS) == rows_of(
        expected_df, *LONG_COLUMNS
    )
    assert ranking_inputs[0].count() < 100


@pytest.mark.parametrize("max_group_rows", [1, 1000])
def test_layout_inference_scan_bounds_partition_size(
    spark, setting, sources, monkeypatch, max_group_rows
):
    setting("spark.forecourt.taskRows", TASK_ROWS)
    setting("spark.forecourt.maxGroupRows", max_group_rows)
    sheet = [
        ["Date", "Diesel", "Petrol"],
        *[[str(week(week_idx)), "1.5", "2.5"] for week_idx in range(3)],
    ]
    rows = [
        {
            "workbook_id": workbook_id,
            "sheet": "Prices",
            "row_idx": row_idx,
            "cells": cells,
        }
        for workbook_id in range(300)
        for row_idx, cells in enumerate(sheet)
    ]
    original_scan, scan_results = inference.scan, []
    monkeypatch.setattr(
        inference,
        "scan",
        lambda *args, **kwargs: scan_results.append(original_scan(*args, **kwargs))
        or scan_results[-1],
    )
    layout_df = inference.infer_sheet_layout(
        spark, sources(sheet_rows=rows, header_aliases=ALIASES)
    )
    assert rows_of(layout_df, "header", "data_rows") == {
        (header, 3): 300 for header in sheet[0]
    }
    assert max(scan_results[-1].rdd.glom().map(len).collect()) <= 3 * TASK_ROWS


def test_long_to_wide_pivot_bounds_partition_size(spark, setting, many_countries):
    wide_df = long_to_wide_prices(spark, many_countries)
    partition_sizes = count_rows_per_partition(wide_df)
    assert partition_sizes.total() == RAW_ROW_COUNT
    assert max(partition_sizes.values()) <= 2 * TASK_ROWS
    setting("spark.forecourt.maxGroupRows", 0)
    assert rows_of(long_to_wide_prices(spark, many_countries)) == rows_of(wide_df)


def test_prices_with_own_exchange_rate_are_converted_without_a_join(
    spark, many_countries
):
    converted_df = national_currency_prices(spark, many_countries)
    assert converted_df.count() == 2 * RAW_ROW_COUNT
    assert "Join" not in get_executed_plan(converted_df).partition("FileScan")[0]
