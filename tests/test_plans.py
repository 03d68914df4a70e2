"""Tests for builds, upserts and catalog publishing: stored output and crash recovery."""

import csv
from contextlib import contextmanager
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from forecourt.feed.upsert import KEYLESS_UPDATES, upsert_price_updates
from forecourt.loads.workbooks import load_workbook_prices
from forecourt.models.graph import PriceModels
from forecourt.plans.catalog import open_catalog, publish_model_catalog, set_up_catalog
from forecourt.plans.preview import preview_refresh
from forecourt.plans.restate import backfill_long_prices, incremental_long_prices
from forecourt.plans.resume import resume_stopped_build
from forecourt.quality.declared import all_passed, run_data_tests
from forecourt.quality.stored import check_long_table
from forecourt.sources.dataset import Dataset
from forecourt.sources.tables import ARCHIVE, UPDATES, SourceError, Sources
from forecourt.streaming.workbook_loads import stream_workbook_loads
from tests.building import (
    make_archive_row,
    to_multiset,
    country,
    append_source_file,
    make_recent_row,
    rows_of,
    update,
    week,
)
from tests.comparing import assert_same_rows
from tests.workbooks import grid


class SimulatedCrash(Exception):
    pass


@contextmanager
def crashing_at_commit(number):
    """Inject and expect a crash at the nth commit, after its data is written but before it is committed."""
    original_commit = Dataset.commit
    commit_counter = count(1)

    def failing_commit(*args):
        if next(commit_counter) == number:
            raise SimulatedCrash
        original_commit(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Dataset, "commit", failing_commit)
        yield


def test_upsert_handles_incremental_and_out_of_order_updates(spark, sources, target):
    existing_rows = [
        make_recent_row(week(week_idx), diesel="1") for week_idx in (0, 0, 1, 2, 2)
    ]
    source_dir = sources(
        raw_prices_2005_with_taxes=existing_rows,
        price_updates=[update(5, 5, "50"), update(6, 5, date=week(1), withdrawn=True)],
    )
    upsert_price_updates(spark, source_dir, target)
    late_updates = [
        update(1, 1, "10"),
        update(2, 1, "20", date=week(1)),
        update(3, 1, "30", date=week(3)),
    ]
    append_source_file(
        source_dir,
        UPDATES,
        [*late_updates, update(4, 1, date=None), update(4, 1, date=None)],
    )
    with crashing_at_commit(1):
        upsert_price_updates(spark, source_dir, target)
    for _ in range(2):
        assert rows_of(
            upsert_price_updates(spark, source_dir, target),
            "date",
            "diesel",
            "update_id",
        ) == to_multiset(
            (week(0), "50", 5),
            (week(2), "1", None),
            (week(2), "1", None),
            (week(3), "30", 3),
        )
    assert rows_of(Dataset(spark, target)[KEYLESS_UPDATES], "update_id") == to_multiset(
        (4,)
    )


def test_incremental_build_writes_only_corrected_weeks(spark, sources, target):
    rows = [make_recent_row(week(-weeks_ago), diesel="1") for weeks_ago in range(200)]
    source_dir = sources(
        raw_prices_2005_with_taxes=rows,
        raw_prices_2005_wo_taxes=rows,
        country_codes=[country("AA")],
    )
    incremental_long_prices(spark, source_dir, target)
    existing_files = set(Path(target).rglob("*.parquet"))
    corrected_dates = {week(-weeks_ago) for weeks_ago in range(0, 200, 52)}
    append_source_file(
        source_dir,
        UPDATES,
        [update(i, 0, "2", date=day) for i, day in enumerate(corrected_dates)],
    )
    assert rows_of(incremental_long_prices(spark, source_dir, target), "price") == {
        (1,): 396,
        (2,): 4,
    }
    new_files = set(Path(target).rglob("*.parquet")) - existing_files
    assert {
        day for file in new_files for day in pq.read_table(file)["date"].to_pylist()
    } == corrected_dates


def test_resume_recovers_single_month_build_and_detects_new_inputs(
    spark, sources, target
):
    rows = [make_archive_row(date(1999, 5, day), net="1") for day in (3, 10)]
    source_dir = sources(raw_prices_1994=rows, country_codes=[country("AA")])
    assert resume_stopped_build(spark, source_dir, target).first().row_count == 2
    assert any(
        "long_prices" in Path(path).name
        for path in Dataset(spark, target).unused_folders()
    )
    append_source_file(
        source_dir, ARCHIVE, [make_archive_row(date(1999, 5, 17), net="1")]
    )
    assert resume_stopped_build(spark, source_dir, target).first().row_count == 3
    commit_count = Dataset(spark, target).commits
    assert resume_stopped_build(spark, source_dir, target).first().row_count == 3
    assert Dataset(spark, target).commits == commit_count


def test_catalog_views_match_models(spark, rough_dir, target):
    set_up_catalog(Sources(spark, rough_dir), Dataset(spark, target))
    new_session = spark.newSession()
    open_catalog(new_session, target)
    for name, model_df in PriceModels.of(spark, rough_dir).views().items():
        assert_same_rows(new_session.table(name), model_df.toArrow())


def test_quality_checks_run_against_stored_long_table(spark, sources, target):
    rows = [make_recent_row(week(0), diesel="1")]
    source_dir = sources(
        raw_prices_2005_with_taxes=rows,
        raw_prices_2005_wo_taxes=rows,
        country_codes=[country("AA")],
        price_updates=[update(1, 0, "-2")],
    )
    with pytest.raises(SourceError, match="no stored long table"):
        check_long_table(spark, target)
    publish_model_catalog(spark, source_dir, target)
    assert all_passed(check_long_table(spark, target)) and all_passed(
        run_data_tests(spark, target)
    )
    incremental_long_prices(spark, source_dir, target)
    assert rows_of(check_long_table(spark, target).filter("NOT passed")) == to_multiset(
        ("price", "non_negative", 2, 1, False)
    )
    assert not all_passed(run_data_tests(spark, target))
