"""Tests that streaming results are unaffected by arrival order, micro-batch boundaries and crashes."""

import random
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.feed.upsert import KEYLESS_UPDATES
from forecourt.jobs import JOBS
from forecourt.loads.workbooks import WORKBOOK_VALIDATION_RESULTS
from forecourt.sources.dataset import Dataset
from forecourt.sources.tables import SCHEMAS, UPDATES, WITH_TAXES, WO_TAXES
from forecourt.streaming.averages import stream_weekly_averages
from forecourt.streaming.revisions import stream_revision_alerts
from forecourt.streaming.silences import stream_silence_alerts
from forecourt.streaming.submissions import (
    LATEST_UPDATES_TABLE,
    stream_latest_updates,
    stream_pair_tax_updates,
)
from forecourt.streaming.workbook_loads import stream_workbook_loads
from tests.building import (
    to_multiset,
    append_source_file,
    read_rows,
    rows_of,
    update,
    week,
)
from tests.comparing import assert_same_rows, run_reference_query
from tests.workbooks import ALIASES, grid, make_workbook_metadata, make_price_sheets


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_out_of_order_batches_and_crashes_do_not_change_result(
    spark, setting, monkeypatch, rough_dir, sources, target, name
):
    stream_table = "workbooks" if name == "stream_workbook_loads" else UPDATES
    tables = {table: read_rows(rough_dir, table) for table in SCHEMAS}
    rows = tables.pop(stream_table)
    random.Random(name).shuffle(rows)
    source_dir = sources(**tables, **{stream_table: rows[0::3]})
    append_source_file(source_dir, stream_table, rows[1::3])
    append_source_file(source_dir, stream_table, rows[2::3])
    setting("spark.forecourt.maxBatchBytes", 1)

    # Fail the second micro-batch twice: once just before its commit and once just after.
    original_commit = Dataset.commit
    attempt_counter = count(1)

    def failing_commit(*args):
        attempt = next(attempt_counter)
        if attempt != 2:
            original_commit(*args)
        if attempt in (2, 3):
            raise OSError("the job was killed")

    monkeypatch.setattr(Dataset, "commit", failing_commit)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="the job was killed"):
            JOBS[name](spark, source_dir, target)
    assert_same_rows(
        JOBS[name](spark, source_dir, target), run_reference_query(rough_dir, name)
    )
    assert Dataset(spark, target).commits == 3


@pytest.fixture
def feed(spark, sources, target):
    """Append updates to the source, run a job on the new data and return its output table."""
    source_dir = sources()

    def process_updates(job, *updates):
        append_source_file(source_dir, UPDATES, list(updates))
        return job(spark, source_dir, target)

    return process_updates


def test_older_update_does_not_undo_withdrawal(spark, feed, target):
    prior_year_update = update(9, 0, "7", date=week(-9))
    feed(
        stream_latest_updates,
        update(2, 5, withdrawn=True),
        update(3, 0, date=None),
        prior_year_update,
    )
    initial_dirs = Dataset(spark, target).versions[LATEST_UPDATES_TABLE].folders
    assert rows_of(
        feed(stream_latest_updates, update(1, 5, "10")), "update_id"
    ) == to_multiset((9,))
    latest_df = feed(
        stream_latest_updates,
        update(4, 5, "40"),
        update(1, 5, "10"),
        update(3, 0, date=None),
    )
    assert rows_of(latest_df, "update_id", "updates", "diesel") == to_multiset(
        (4, 3, 40), (9, 1, 7)
    )
    dataset = Dataset(spark, target)
    assert dataset.versions[LATEST_UPDATES_TABLE].folders == initial_dirs
    assert rows_of(dataset[KEYLESS_UPDATES], "update_id") == to_multiset((3,))


def test_tax_pair_status_tracks_submissions_and_withdrawals(feed):
    updates_by_status = {
        "with_only": update(1, 0, "10"),
        "complete": update(2, 9000, "5", taxes=False),
        "wo_only": update(3, 1, withdrawn=True),
    }
    for status, price_update in updates_by_status.items():
        assert rows_of(
            feed(stream_pair_tax_updates, price_update), "status"
        ) == to_multiset((status,))


def test_weekly_averages_exclude_superseded_prices(feed):
    feed(
        stream_weekly_averages,
        update(1, 0, "1e20", lpg="4"),
        update(2, 0, "20", country_code="BB"),
    )
    averages_df = feed(stream_weekly_averages, update(3, 1, "10"))
    assert rows_of(
        averages_df, "product", "countries", "price_sum", "mean_price"
    ) == to_multiset(("diesel", 2, 30, 15))


@pytest.mark.parametrize(
    "huge", [["12345678901234567890123456789.123456789", "20"], ["9e28", "9e28"]]
)
def test_prices_near_decimal_limit_do_not_fail_batches_or_corrupt_later_averages(
    feed, huge
):
    feed(
        stream_weekly_averages,
        update(1, 0, huge[0]),
        update(2, 0, huge[1], country_code="BB"),
    )
    feed(stream_weekly_averages, update(3, 1, "10"))
    averages_df = feed(stream_weekly_averages, update(4, 1, "20", country_code="BB"))
    assert rows_of(averages_df, "countries", "price_sum", "mean_price") == to_multiset(
        (2, 30, 15)
    )


def test_storage_stays_bounded_over_many_batches(spark, setting, sources, target):
    source_dir = sources()
    for i in range(12):
        append_source_file(source_dir, UPDATES, [update(i, i, str(i))])
    setting("spark.forecourt.maxBatchBytes", 1)
    assert rows_of(
        stream_pair_tax_updates(spark, source_dir, target), "diesel_with_taxes"
    ) == to_multiset((11,))
    assert len(list(Path(target, "data").iterdir())) <= 5


def test_late_update_with_intermediate_price_retracts_revision_alert(feed):
    alerts_df = feed(stream_revision_alerts, update(1, 0, "100"), update(3, 2, "121"))
    assert rows_of(alerts_df, "previous_update_id", "update_id") == to_multiset((1, 3))
    assert feed(stream_revision_alerts, update(2, 1, "110")).isEmpty()


def test_late_update_splits_inactivity_gap_and_any_update_advances_event_time(feed):
    def get_inactivity_alerts(*updates):
        alerts_df = feed(stream_silence_alerts, *updates)
        return rows_of(
            alerts_df.selectExpr("silent_days", "resumed_at IS NULL AS open")
        )

    assert get_inactivity_alerts(update(1, 0), update(2, 600)) == to_multiset(
        (25, False)
    )
    assert get_inactivity_alerts(update(3, 240)) == to_multiset((15, False))
    assert get_inactivity_alerts(update(4, 841, country_code=None)) == to_multiset(
        (15, False), (10, True)
    )


def test_older_or_invalid_workbook_does_not_replace_current_version(
    spark, sources, target
):
    sheets_by_workbook = {
        1: make_price_sheets("10"),
        2: make_price_sheets("20"),
        4: make_price_sheets("40", "41"),
    }
    source_dir = sources(
        workbooks=[make_workbook_metadata(2, hours=2)],
        sheet_rows=[
            row for workbook in sheets_by_workbook.items() for row in grid(*workbook)
        ],
        header_aliases=ALIASES,
    )
    stream_workbook_loads(spark, source_dir, target)
    append_source_file(
        source_dir,
        "workbooks",
        [
            make_workbook_metadata(1, hours=1),
            make_workbook_metadata(2, hours=2),
            make_workbook_metadata(3, hours=3),
        ],
    )
    publishers_df = stream_workbook_loads(spark, source_dir, target)
    assert rows_of(publishers_df, "editions", "rejected", "current_id") == to_multiset(
        (3, 1, 2)
    )

    append_source_file(source_dir, "workbooks", [make_workbook_metadata(4, hours=4)])
    stream_workbook_loads(spark, source_dir, target)
    dataset = Dataset(spark, target)
    assert dataset[WORKBOOK_VALIDATION_RESULTS].count() == 4
    for name in (WITH_TAXES, WO_TAXES):
        assert set(rows_of(dataset[name], "diesel")) == {("40",), ("41",), (None,)}
