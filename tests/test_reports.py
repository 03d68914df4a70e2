"""Edge case tests for reports, checked against hand-computed rows."""

from datetime import date, timedelta
from decimal import Decimal as D

import pytest

from forecourt.jobs import JOBS
from tests.building import (
    make_archive_row,
    to_multiset,
    country,
    make_recent_row,
    rows_of,
    update,
    week,
)

ARCHIVE_DATE = date(1999, 5, 3)


@pytest.fixture
def report(spark, sources):
    """Run a job on the given tables and collect the named columns. The default country lookup contains AA."""

    def run_report(job_name, columns, **tables):
        source_dir = sources(
            **{"country_codes": [country("AA", euro_year=1999)], **tables}
        )
        return rows_of(JOBS[job_name](spark, source_dir), *columns.split())

    return run_report


def days_after(days):
    return week(0) + timedelta(days)


def test_tax_breakdown_flags_imputed_prices_and_propagates_nulls(report):
    rows = [
        make_archive_row(ARCHIVE_DATE, net="100", vat="20", excise="50"),
        make_archive_row(ARCHIVE_DATE, net="100", gross="0"),
        make_archive_row(ARCHIVE_DATE, rate="2", in_euros=False, gross="9", excise="1"),
        make_archive_row(ARCHIVE_DATE, net="100", vat="20"),
    ]
    actual = report(
        "archive_tax_breakdown",
        "gross_price gross_imputed tax_amount vat_amount",
        raw_prices_1994=rows,
    )
    assert actual == to_multiset(
        (180, True, 80, 30), (0, False, -100, None), (D("4.5"), False, None, None)
    )


def test_currency_labels_are_validated_against_euro_adoption_year(report):
    day_before = date(1998, 12, 31)
    adoption_date = date(1999, 1, 1)
    rows = [
        make_archive_row(day, rate=rate, net="5", gross="-1")
        for day in (day_before, adoption_date)
        for rate in ("1", "2", None)
    ]
    actual = report(
        "currency_label_audit",
        "year currency_code expected_code row_count dates",
        raw_prices_1994=rows,
    )
    assert actual == to_multiset((1998, "EUR", "CRN", 2, 1), (1999, "CRN", "EUR", 4, 1))


def test_era_reconciliation_uses_one_cent_tolerance_on_both_sides_of_cutoff(report):
    day_before = date(2004, 12, 31)
    cutoff = date(2005, 1, 1)
    actual = report(
        "era_overlap_reconciliation",
        "date difference agrees hidden_by_cutoff",
        raw_prices_1994=[
            make_archive_row(day_before, net="5"),
            make_archive_row(cutoff, net="5"),
            make_archive_row(ARCHIVE_DATE, rate="0", net="5"),
        ],
        raw_prices_2005_wo_taxes=[
            make_recent_row(day, diesel=price)
            for day, price in [
                (day_before, "5.01"),
                (day_before, "1"),
                (cutoff, "4.989"),
                (ARCHIVE_DATE, "5"),
            ]
        ],
    )
    assert actual == to_multiset(
        (day_before, D("0.01"), True, False), (cutoff, D("-0.011"), False, True)
    )


def test_gross_formula_mismatch_requires_difference_above_one_percent(report):
    cases = [
        ("60", "101"),
        ("60", "101.01"),
        ("60", "99"),
        ("60", "98.99"),
        ("-100", "-101"),
        ("-100", "-102"),
    ]
    rows = [
        make_archive_row(None, net=net, gross=gross, vat="25", excise="20")
        for net, gross in cases
    ]
    actual = report(
        "gross_formula_mismatches", "expected_gross difference", raw_prices_1994=rows
    )
    assert actual == to_multiset((100, D("1.01")), (100, D("-1.01")), (-100, -2))


def test_period_averages_include_last_day_and_weight_prices_equally(report):
    march_end = date(1999, 3, 31)
    april_start = date(1999, 4, 1)
    year_start = date(1999, 1, 1)
    prices = [
        (march_end, "AA", "1"),
        (march_end, "AA", "2"),
        (april_start, "AA", "4"),
        (april_start, "BB", "9"),
        (ARCHIVE_DATE, "AA", "0"),
    ]
    actual = report(
        "period_average_prices",
        "country_code period period_start prices mean_price",
        raw_prices_1994=[
            make_archive_row(day, code, net=price) for day, code, price in prices
        ],
        country_codes=[country("AA"), country("BB")],
    )
    assert {row[1:] for row in actual if row[0] is None} == {
        ("month", date(1999, 3, 1), 1, 2),
        ("month", april_start, 2, 6.5),
        ("quarter", year_start, 1, 2),
        ("quarter", april_start, 2, 6.5),
        ("year", year_start, 3, 5),
    }
    assert ("AA", "year", year_start, 2, 3) in actual


def test_duplicate_keys_conflict_only_if_parsed_values_differ(report):
    prices_by_date = {
        week(0): ["1,000.0", "1000"],
        week(1): ["tbc", None, "1"],
        week(2): ["1"],
        None: ["1", "2"],
    }
    rows = [
        make_recent_row(day, diesel=price)
        for day, prices in prices_by_date.items()
        for price in prices
    ]
    actual = report(
        "repeated_key_report",
        "date row_count variants conflicting",
        raw_prices_2005_wo_taxes=rows,
    )
    assert actual == to_multiset((week(0), 2, 1, False), (week(1), 3, 2, True))


def test_rolling_window_lookback_is_exactly_90_days(report):
    prices = {0: "1", 45: "3", 90: "5", 91: "7", 300: "2", 301: "2.0009"}
    rows = [
        make_recent_row(days_after(days), diesel=price)
        for days, price in prices.items()
    ]
    actual = report(
        "rolling_price_statistics",
        "date prices min_price std_dev",
        raw_prices_2005_wo_taxes=rows,
    )
    expected = [
        (1, 1, None),
        (2, 1, pytest.approx(2**0.5)),
        (3, 1, 2),
        (3, 3, 2),
        (1, 2, None),
        (2, 2, 0),
    ]
    assert [row[1:] for row in sorted(actual)] == expected


def test_seasonal_factors_use_lower_medians_from_complete_years_only(report):
    rows = [
        make_archive_row(date(1999, month, 1), net="13" if month == 7 else "1")
        for month in range(1, 13)
    ]
    rows += [
        make_archive_row(date(1999, 7, 8), net="99"),
        *[make_archive_row(date(2000, m, 1), net="5") for m in range(1, 12)],
    ]
    actual = report(
        "seasonal_price_profile",
        "month country_years seasonal_factor",
        raw_prices_1994=rows,
    )
    assert actual == to_multiset(
        *[(month, 1, 6.5 if month == 7 else 0.5) for month in range(1, 13)]
    )


def test_tax_changes_compare_numeric_values_across_gaps_within_same_currency(report):
    rows = [
        make_archive_row(week(0), in_euros=False, vat="20", excise="100"),
        make_archive_row(week(1), in_euros=False, vat="20.0", excise="110"),
        make_archive_row(week(2), rate="2", vat="-1", excise="55"),
        make_archive_row(week(3), vat="0", excise="56"),
    ]
    actual = report(
        "tax_change_events",
        "tax date previous_date old_value new_value",
        raw_prices_1994=rows,
    )
    assert actual == to_multiset(
        ("excise_national", week(1), week(0), 100, 110),
        ("vat", week(3), week(1), 20, 0),
    )


def test_tax_share_requires_net_and_gross_prices_and_can_be_negative(report):
    prices = [
        (1999, 1, "1", "4"),
        (1999, 2, "3", "12"),
        (1999, 3, "9", "0"),
        (2000, 1, "3", "2"),
    ]
    rows = [
        make_archive_row(date(year, month, 1), net=net, gross=gross)
        for year, month, net, gross in prices
    ]
    actual = report(
        "tax_share_by_year",
        "year dates net_sum gross_sum tax_share",
        raw_prices_1994=rows,
    )
    assert actual == to_multiset((1999, 2, 4, 16, 0.75), (2000, 1, 3, 2, -0.5))


def test_country_code_suggestions_normalize_only_spaces_and_case(report):
    rows = [
        make_archive_row(day, code)
        for day in (ARCHIVE_DATE, None)
        for code in ("AA", " aa ", None)
    ] + [make_archive_row(None, "AA\t")]
    actual = report(
        "unknown_country_codes",
        "country_code row_count last_date suggested_code",
        raw_prices_1994=rows,
    )
    assert actual == to_multiset(
        (" aa ", 2, ARCHIVE_DATE, "AA"), ("AA\t", 1, None, None)
    )


def test_price_changes_use_364_day_yearly_lag_and_previous_price_of_any_age(report):
    rows = [
        make_recent_row(days_after(days), diesel=price)
        for days, price in {0: "2", 7: "0", 364: "3", 365: "6"}.items()
    ]
    actual = report(
        "weekly_price_changes",
        "previous_date change ratio year_ratio",
        raw_prices_2005_with_taxes=rows,
    )
    assert actual == to_multiset(
        (None, None, None, None), (week(0), 1, 1.5, 1.5), (week(52), 3, 2, None)
    )


def test_streamed_long_prices_are_deduplicated_and_append_only(report):
    updates = [
        update(1, 0, "5"),
        update(2, 1, "5.0"),
        update(3, 2, "0", exchange_rate="2"),
        update(4, 3, "7", withdrawn=True),
        update(5, 4, "8", date=None),
        *[
            update(update_id, 5, "9", country_code=code)
            for update_id, code in ((6, "XX"), (7, None))
        ],
    ]
    actual = report(
        "stream_long_prices", "country_code currency_code price", price_updates=updates
    )
    assert actual == to_multiset(("AA", "EUR", 5), ("AA", "CRN", 0), (None, "EUR", 9))
