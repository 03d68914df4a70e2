"""Tests for data quality checks, anomaly reports and price repairs on rows with injected errors."""

import random
from datetime import date
from decimal import Decimal as D

from forecourt.quality.anomalies import price_spike_flags, stale_price_runs
from forecourt.quality.coverage import reporting_gaps
from forecourt.quality.declared import all_passed, run_data_tests
from forecourt.quality.pairing import tax_sheet_conflicts, unmatched_tax_rows
from forecourt.quality.repairs import repair_mistyped_prices
from forecourt.sources.tables import WO_TAXES
from tests.building import (
    make_archive_row,
    to_multiset,
    country,
    make_diesel_series,
    read_rows,
    make_recent_row,
    rows_of,
    week,
)

TYPO_GENERATORS = {
    "decimal_comma": lambda price: f"{price:.2f}".replace(".", ","),
    "stray_text": lambda price: f"{price:,} (p)",
    "wrong_sign": lambda price: str(-price),
    "slipped_point": lambda price: str(price * 10),
}


def test_negative_values_are_counted_in_all_models_but_fail_only_in_long_table(
    spark, sources
):
    def run_checks(**prices):
        rows = [make_archive_row(date(1999, 5, 3), **prices)]
        return run_data_tests(
            spark, sources(raw_prices_1994=rows, country_codes=[country("AA")])
        )

    passing_df = run_checks(net="1", vat="-1")
    assert all_passed(passing_df)
    assert rows_of(
        passing_df.filter("failing_rows > 0"),
        "model",
        "column_name",
        "failing_as_declared",
    ) == to_multiset(
        ("stage_archive_prices", "diesel_vat", 0),
        ("archive_prices_in_euros", "diesel_vat", 0),
    )
    failing_df = run_checks(net="-1")
    assert not all_passed(failing_df)
    assert rows_of(
        failing_df.filter("NOT passed"), "column_name", "rule"
    ) == to_multiset(("price", "non_negative"))


def test_reports_unmatched_and_conflicting_tax_rows(spark, sources):
    source_dir = sources(
        raw_prices_2005_with_taxes=[
            *[make_recent_row(week(0), rate="1.0", diesel="4", lpg="9")] * 2,
            make_recent_row(week(1), diesel="0", lpg="-"),
            make_recent_row(None),
        ],
        raw_prices_2005_wo_taxes=[
            make_recent_row(week(0), diesel="5", lpg="9"),
            make_recent_row(week(0), "BB"),
        ],
    )
    assert rows_of(
        unmatched_tax_rows(spark, source_dir), "reason", "prices_lost"
    ) == to_multiset(("date_absent", 1), ("null_date", 0), ("country_absent", 0))
    assert rows_of(tax_sheet_conflicts(spark, source_dir)) == to_multiset(
        (week(0), "AA", "diesel", 4, 5)
    )


def test_reporting_gaps_exclude_weeks_missing_for_all_countries(spark, sources):
    rows = make_diesel_series(1, None, None, None, 1, None, 1) + make_diesel_series(
        1, 1, None, 1, code="BB"
    )
    gaps_df = reporting_gaps(spark, sources(raw_prices_2005_with_taxes=rows))
    assert rows_of(gaps_df) == to_multiset(("AA", week(1), week(3), 2))


def test_stale_price_runs_span_weeks_with_missing_prices(spark, sources):
    rows = make_diesel_series(5, "5.0", None, "N.A", 5, 5, 6, 6, 6, 7, 7, 7, 7)
    stale_runs_df = stale_price_runs(spark, sources(raw_prices_2005_wo_taxes=rows))
    assert rows_of(
        stale_runs_df, "first_date", "last_date", "reports", "next_price"
    ) == to_multiset((week(0), week(5), 4, 6), (week(9), week(12), 4, None))


def test_spike_thresholds_are_exclusive(spark, sources):
    rows = make_diesel_series(90, 90, 135, 90, "135.000000001", 90, 60, 90, 59, 90, 90)
    spikes_df = price_spike_flags(spark, sources(raw_prices_2005_with_taxes=rows))
    assert rows_of(spikes_df, "date", "direction") == to_multiset(
        (week(4), "high"), (week(8), "low")
    )


def test_repairs_require_plausible_correction_and_ignore_valid_changes(spark, sources):
    euro_changeover_rows = [
        make_archive_row(
            week(week_idx),
            in_euros=week_idx >= 4,
            gross="100" if week_idx >= 4 else "1,000",
        )
        for week_idx in range(6)
    ]
    raw_prices = [1200, "1.234,56", 1210, 4100, 1220, "tbc", 0, "123.0", 1230, "1 230"]
    source_dir = sources(
        raw_prices_2005_with_taxes=make_diesel_series(*raw_prices),
        raw_prices_1994=[
            *euro_changeover_rows,
            *[make_archive_row(week(1), in_euros=False, gross="1,001*")] * 2,
        ],
    )
    repairs_df = repair_mistyped_prices(spark, source_dir)
    assert rows_of(
        repairs_df, "cell_text", "proposed_price", "slip", "cells"
    ) == to_multiset(
        ("1.234,56", D("1234.56"), "decimal_comma", 1),
        ("123.0", 1230, "slipped_point", 1),
        ("1 230", 1230, "stray_text", 1),
        ("1,001*", 1001, "stray_text", 2),
    )


def test_repairs_correct_nearly_all_injected_typos(spark, data_dir, sources):
    rows = read_rows(data_dir / "sf0.01", WO_TAXES)
    rng = random.Random(2)
    expected = set()
    for row in rng.sample(rows, 400):
        text = row["diesel"] or ""
        if (
            row["date"]
            and len(text) == 6
            and text[3] == "."
            and text.replace(".", "").isdigit()
        ):
            typo_type = rng.choice(list(TYPO_GENERATORS))
            row["diesel"] = TYPO_GENERATORS[typo_type](D(text))
            expected.add((row["country_code"], row["date"], D(text), typo_type))
    repairs_df = repair_mistyped_prices(spark, sources(**{WO_TAXES: rows})).filter(
        "product = 'diesel'"
    )
    actual = set(rows_of(repairs_df, "country_code", "date", "proposed_price", "slip"))
    assert len(expected) > 200
    assert len(expected & actual) >= 0.98 * len(expected)
    assert len(actual - expected) < 0.005 * len(rows)
