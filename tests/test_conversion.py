"""Tests for detecting incorrect euro flags and invalid exchange rates in synthetic series."""

from forecourt.quality.conversion import archive_rate_faults, euro_flag_audit
from tests.building import make_archive_row, to_multiset, rows_of, week


def test_detects_incorrect_flags_in_both_directions_and_ignores_price_typos(
    spark, sources
):
    national_rows = [
        make_archive_row(week(i), "AA", "40", i == 2, net="12,000") for i in range(6)
    ]
    euro_rows = [
        make_archive_row(week(i), "BB", "40", i != 3, net="300") for i in range(6)
    ]
    typo_rows = [
        make_archive_row(week(i), "CC", "40", False, net="1200" if i == 2 else "12000")
        for i in range(6)
    ]
    changeover_rows = [
        make_archive_row(week(i), "DD", "40", i > 2, net="300" if i > 2 else "12000")
        for i in range(6)
    ]
    edge_case_rows = [
        make_archive_row(None, "AA", "40", net="12000"),
        make_archive_row(week(7), "AA", "0", net="12000"),
        national_rows[2],
    ]
    result_df = euro_flag_audit(
        spark,
        sources(
            raw_prices_1994=national_rows
            + euro_rows
            + typo_rows
            + changeover_rows
            + edge_case_rows
        ),
    )
    assert rows_of(result_df) == to_multiset(
        (week(2), "AA", True, 40, 1, 1), (week(3), "BB", False, 40, 1, 1)
    )


def test_reports_isolated_flag_even_when_prices_are_unaffected(spark, sources):
    rows = [
        make_archive_row(week(i), in_euros=i not in (0, 1, 4), net="300")
        for i in range(7)
    ]
    result_df = euro_flag_audit(spark, sources(raw_prices_1994=rows))
    assert rows_of(result_df, "date", "misfits") == to_multiset((week(4), 0))


def test_suggests_corrections_for_invalid_rates_and_ignores_currency_changeover(
    spark, sources
):
    rates = ["N.A", "40", "41", "410", "42", "0", "-42", "43", None, "1", "1"]
    rows = [make_archive_row(week(i), rate=rate) for i, rate in enumerate(rates)]
    result_df = archive_rate_faults(
        spark,
        sources(raw_prices_1994=[*rows, rows[5], make_archive_row(None, rate="0")]),
    )
    assert rows_of(
        result_df, "date", "fault", "row_count", "suggested_rate"
    ) == to_multiset(
        (week(0), "missing", 1, None),
        (week(3), "slipped", 1, 41),
        (week(5), "zero", 2, 42),
        (week(6), "negative", 1, 42),
        (week(8), "missing", 1, None),
    )
