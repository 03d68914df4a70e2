"""Tests for report edge cases not covered by the sample tables."""

from datetime import date
from decimal import Decimal as D

import pytest

from forecourt.analytics.currencies import national_currency_prices
from forecourt.analytics.markets import chained_price_index, weekly_country_ranking
from forecourt.analytics.periods import latest_price_board
from forecourt.analytics.trends import fill_weekly_calendar, smoothed_price_trend
from forecourt.feed.history import price_revision_history, prices_as_known_at
from tests.building import (
    make_archive_row,
    to_multiset,
    country,
    make_diesel_series,
    make_recent_row,
    rows_of,
    update,
    week,
)


@pytest.fixture
def both_sides(sources):
    """Return a factory for source directories with identical gross and net tables and a matching country lookup."""

    def write_sources(rows):
        countries = [country(code) for code in {row["country_code"] for row in rows}]
        return sources(
            raw_prices_2005_with_taxes=rows,
            raw_prices_2005_wo_taxes=rows,
            country_codes=countries,
        )

    return write_sources


def test_fills_gaps_of_up_to_eight_weeks(spark, sources):
    rows = make_diesel_series(10, *[None] * 8, 19, *[None] * 9, 50)
    result_df = fill_weekly_calendar(spark, sources(raw_prices_2005_with_taxes=rows))
    assert rows_of(
        result_df, "week", "weeks_since", "carried_price", "interpolated_price"
    ) == to_multiset(
        *[(week(offset), offset, 10, 10 + offset) for offset in range(9)],
        (week(9), 0, 19, 19),
        (week(19), 0, 50, 50)
    )


def test_exponential_smoothing_matches_recurrence_over_centuries(spark, sources):
    days = [
        date(1700, 1, 4),
        *[week(i) for i in range(-2800, 700, 3)],
        date(2900, 1, 1),
    ]
    prices = [100 + i * 37 % 50 for i in range(len(days))]
    rows = [make_recent_row(day, diesel=str(price)) for day, price in zip(days, prices)]
    expected_levels = prices[:1]
    for previous_day, day, price in zip(days, days[1:], prices[1:]):
        expected_levels.append(
            price
            + (expected_levels[-1] - price) * 0.5 ** ((day - previous_day).days / 28)
        )
    result_df = smoothed_price_trend(
        spark, sources(raw_prices_2005_with_taxes=rows)
    ).orderBy("date")
    assert [row.level for row in result_df.collect()] == pytest.approx(
        expected_levels, rel=1e-12
    )


def test_adding_a_country_does_not_shift_price_index(spark, both_sides):
    rows = make_diesel_series(100, 110, None, 121) + make_diesel_series(
        None, 900, None, 990, None, 5, code="BB"
    )
    rows += make_diesel_series(None, None, None, None, 7, code="CC")
    results = (
        chained_price_index(spark, both_sides(rows))
        .filter("taxes")
        .orderBy("week")
        .collect()
    )
    assert [row.matched for row in results] == [0, 1, 2, 0, 0]
    assert [row.price_index for row in results] == pytest.approx(
        [100, 110, 121, 121, 121]
    )


def test_equal_prices_share_a_rank(spark, both_sides):
    rows = (
        make_diesel_series(5, 9)
        + make_diesel_series(5, 1, code="BB")
        + make_diesel_series(8, code="CC")
    )
    result_df = weekly_country_ranking(spark, both_sides(rows)).filter("taxes")
    assert rows_of(
        result_df, "country_code", "price_rank", "previous_rank"
    ) == to_multiset(
        ("AA", 1, None), ("BB", 1, None), ("CC", 3, None), ("AA", 2, 1), ("BB", 1, 1)
    )


def test_price_board_applies_52_week_window_to_range_but_not_previous_price(
    spark, both_sides
):
    result_df = latest_price_board(
        spark, both_sides(make_diesel_series(1, 2, *[None] * 51, 7))
    ).filter("taxes")
    assert rows_of(
        result_df, "price", "previous_date", "change", "low_52_weeks"
    ) == to_multiset((7, week(1), 5, 7))


def test_forward_fills_rates_up_to_four_weeks_only_from_priced_rows(spark, sources):
    def make_row(month, day, rate, net="10"):
        return make_archive_row(date(2000, month, day), rate=rate, net=net)

    rows = [
        make_row(1, 1, "2"),
        make_row(1, 15, "4", net=None),
        make_row(1, 29, None),
        make_row(1, 30, "-1"),
    ]
    result_df = national_currency_prices(
        spark, sources(raw_prices_1994=rows, country_codes=[country("AA")])
    )
    assert rows_of(
        result_df.selectExpr("day(date) AS day", "rate_used", "national_price")
    ) == to_multiset((1, D("0.5"), 20), (29, D("0.5"), 20), (30, None, None))


def test_withdrawal_closes_version_but_reformatted_price_does_not(spark, sources):
    updates = [update(1, 0, "1,200.0"), update(2, 1, "1200")]
    updates += [update(3, 2, withdrawn=True), update(4, 2, "1200")]
    result_df = price_revision_history(spark, sources(price_updates=updates * 2))
    assert rows_of(result_df, "version", "update_id", "is_current") == to_multiset(
        (1, 1, False), (2, 4, True)
    )


def test_snapshot_falls_back_to_earlier_week_when_latest_is_withdrawn(spark, sources):
    february_start_withdrawal = update(3, 28 * 24, date=week(1), withdrawn=True)
    updates = [
        update(1, 0, "1"),
        update(2, 1, "2", date=week(1)),
        february_start_withdrawal,
    ]
    result_df = prices_as_known_at(spark, sources(price_updates=updates))
    assert rows_of(result_df, "as_of", "diesel") == to_multiset(
        (date(2021, 2, 1), 2), (date(2021, 3, 1), 1)
    )
