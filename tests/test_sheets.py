"""Tests for sheet parsing, layout audits and layout inference on small sheets."""

import pytest

from forecourt.sheets.audits import (
    LayoutError,
    header_drift_report,
    mislabelled_blocks,
    sheet_layout_audit,
)
from forecourt.sheets.blocks import (
    block_sheet_rows,
    sheet_block_index,
    sheet_cells_long,
)
from forecourt.sheets.grid import GROSS_LAYOUT, NET_LAYOUT, SHEET_KEYS
from forecourt.sheets.inference import infer_sheet_layout, inferred_sheet_rows
from forecourt.sheets.ranges import range_sheet_rows
from tests.building import to_multiset, rows_of, week
from tests.workbooks import (
    ALIASES,
    make_workbook_metadata,
    make_sheet_rows,
    make_block_sheet,
    table,
)


@pytest.mark.parametrize(("taxes", "side"), [(True, GROSS_LAYOUT), (False, NET_LAYOUT)])
def test_each_block_is_parsed_with_its_own_header(spark, sources, taxes, side):
    rows = make_block_sheet(
        taxes, AA=table("10", "N.A"), BB=table("0.5", headers=("Date", "Rate\r€"))
    )
    source_dir = sources(
        sheet_rows=make_sheet_rows(side.block_sheet, rows), header_aliases=ALIASES
    )
    columns = ["taxes", "country_code", "date_text", "diesel", "exchange_rate"]
    assert rows_of(block_sheet_rows(spark, source_dir), *columns) == to_multiset(
        (taxes, "AA", str(week(9)), "10", None),
        (taxes, "AA", str(week(8)), None, None),
        (taxes, "AA", None, None, None),
        (taxes, "BB", str(week(9)), None, "0.5"),
        (taxes, "BB", None, None, None),
    )


def test_header_aliases_are_coalesced_in_priority_order(spark, sources):
    table_rows = [
        [None, "Date", "Derv", None, "Gas oil", "gas oil"],
        [None, None, "t"],
        [None, str(week(9)), "1", "2", "3", "4"],
        [None, str(week(8)), "5", "6", "#N/A"],
    ]
    source_dir = sources(
        sheet_rows=make_sheet_rows(
            NET_LAYOUT.block_sheet, make_block_sheet(False, AA=table_rows)
        ),
        header_aliases=ALIASES,
    )
    assert rows_of(block_sheet_rows(spark, source_dir), "diesel") == to_multiset(
        ("3",), ("5",), (None,)
    )
    cells_df = sheet_cells_long(spark, source_dir).filter("header <> 'Date'")
    assert rows_of(cells_df, "header", "column_name", "unit", "value") == to_multiset(
        ("Derv", "diesel", "t", "1"),
        ("Derv", "diesel", "t", "5"),
        ("Gas oil", "diesel", None, "3"),
        ("gas oil", None, None, "4"),
    )


def test_units_row_with_header_text_is_not_parsed_as_header(spark, sources):
    table_rows = table("1")
    table_rows[1] = [None, "Date", "Rate\r€"]
    rows = make_block_sheet(True, AA=table_rows, BB=table_rows)
    source_dir = sources(
        sheet_rows=make_sheet_rows(GROSS_LAYOUT.block_sheet, rows),
        header_aliases=ALIASES,
    )
    prices_df = block_sheet_rows(spark, source_dir).dropna(subset="diesel")
    assert rows_of(prices_df, "country_code", "diesel") == to_multiset(
        ("AA", "1"), ("BB", "1")
    )


def test_block_can_span_multiple_pages(spark, sources):
    rows = make_block_sheet(False, AA=table(*["1"] * 700), BB=table("2"))
    index_df = sheet_block_index(
        spark, sources(sheet_rows=make_sheet_rows(NET_LAYOUT.block_sheet, rows))
    )
    assert rows_of(
        index_df, "label", "header_row", "start_row", "end_row", "dated_rows"
    ) == to_multiset(("AA", 4, 6, 706, 700), ("BB", 711, 713, 714, 1))


def test_spurious_label_shifts_later_labels_and_fails_audits(spark, sources):
    rows = make_block_sheet(True, AA=table("1"), BB=table("2"))
    rows[2] = [None, "VAT rate"]
    source_dir = sources(
        sheet_rows=make_sheet_rows(GROSS_LAYOUT.block_sheet, rows),
        header_aliases=ALIASES,
    )
    prices_df = block_sheet_rows(spark, source_dir).dropna(subset="diesel")
    assert rows_of(prices_df, "country_code", "diesel") == to_multiset(
        ("AA", "1"), ("VAT rate", "2")
    )
    assert rows_of(
        mislabelled_blocks(spark, source_dir), "assigned_label", "nearest_label"
    ) == to_multiset(("AA", "VAT rate"), ("VAT rate", "BB"))
    assert rows_of(
        sheet_layout_audit(spark, source_dir), "labels", "blocks", "sound"
    ) == to_multiset((3, 2, False))
    with pytest.raises(LayoutError):
        sheet_layout_audit(spark, source_dir, strict=True)


def test_strict_audit_accepts_valid_sheet(spark, sources):
    source_dir = sources(
        sheet_rows=make_sheet_rows(
            NET_LAYOUT.block_sheet, make_block_sheet(False, AA=table("1"))
        )
    )
    assert rows_of(
        sheet_layout_audit(spark, source_dir, strict=True), "sound"
    ) == to_multiset((True,))


def test_range_sheet_returns_790_rows_after_units_row(spark, sources):
    rows = [[]] * NET_LAYOUT.range_header_row + table(*map(str, range(800)))
    sheet_rows = make_sheet_rows(NET_LAYOUT.range_sheet, rows) + make_sheet_rows(
        NET_LAYOUT.range_sheet, rows, workbook_id=2
    )
    parsed_df = range_sheet_rows(
        spark,
        sources(
            workbooks=[make_workbook_metadata(1)],
            sheet_rows=sheet_rows,
            header_aliases=ALIASES,
        ),
    )
    assert rows_of(parsed_df, "row_idx", "country_code", "diesel") == to_multiset(
        *[(9 + i, "GB", str(i)) for i in range(790)]
    )


def test_header_drift_report_suggests_closest_known_header(spark, sources):
    rows = make_block_sheet(False, AA=table("1", headers=("Date", "Rate\n€", "N.A")))
    source_dir = sources(
        sheet_rows=make_sheet_rows(NET_LAYOUT.block_sheet, rows), header_aliases=ALIASES
    )
    assert rows_of(header_drift_report(spark, source_dir)) == to_multiset(
        ("Rate\n€", 1, 1, "Rate\r€", "exchange_rate", 1)
    )


@pytest.mark.parametrize("max_group_rows", [0, 1000])
def test_infers_changed_layout(spark, setting, sources, max_group_rows):
    setting("spark.forecourt.maxGroupRows", max_group_rows)
    rows = [
        ["Prices in a wholly new layout"],
        ["Issued", "2021-03-08"],
        [None, None, None, "Upper Mark"],
        ["GAS  OIL", None, "Week of", "Paraffin"],
        ["EUR/litre", None, "day", "EUR/tonne"],
        ["1.30", None, "01.03.2021", "700"],
        ["A footnote in the middle of the table"],
        ["N.A", None, "08.03.2021"],
        ["xy"],
        ["Jour", "Gazole", "Essence"],
        [],
        ["2021-03-08", "1,31", "1,52"],
    ]
    source_dir = sources(
        sheet_rows=make_sheet_rows("Blatt 1", rows), header_aliases=ALIASES
    )
    first_table = (1, "Upper Mark", 3, 4, 5, 7, 2)
    second_table = (2, "xy", 9, None, 11, 11, 1)
    assert rows_of(
        infer_sheet_layout(spark, source_dir).drop(*SHEET_KEYS)
    ) == to_multiset(
        (*first_table, 0, "GAS  OIL", "EUR/litre", "diesel", "by_spelling"),
        (*first_table, 2, "Week of", "day", "date", "by_content"),
        (*first_table, 3, "Paraffin", "EUR/tonne", None, None),
        (*second_table, 0, "Jour", None, "date", "by_content"),
        (*second_table, 1, "Gazole", None, None, None),
        (*second_table, 2, "Essence", None, None, None),
    )


def test_inference_finds_all_tables_in_valid_sample_sheets(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    valid_sheets_df = (
        sheet_layout_audit(spark, source_dir).filter("sound").select(*SHEET_KEYS)
    )
    valid_sheets_df = valid_sheets_df.join(
        mislabelled_blocks(spark, source_dir), SHEET_KEYS, "left_anti"
    )
    index_df = sheet_block_index(spark, source_dir).join(valid_sheets_df, SHEET_KEYS)
    inferred_df = (
        infer_sheet_layout(spark, source_dir)
        .filter("column_name = 'date'")
        .join(valid_sheets_df, SHEET_KEYS)
    )
    expected = rows_of(index_df, *SHEET_KEYS, "label", "header_row", "start_row")
    assert len(expected) > 100
    assert (
        rows_of(inferred_df, *SHEET_KEYS, "label", "header_row", "first_row")
        == expected
    )


def test_inference_recovers_rows_misparsed_by_fixed_layout(spark, sources):
    drifted_table = table("0", "2", headers=("Date", "GAS OIL"))
    del drifted_table[2]
    rows = make_block_sheet(True, AA=table("1"), BB=drifted_table, CC=table("3"))
    rows[2] = [None, "VAT is counted in"]
    source_dir = sources(
        sheet_rows=make_sheet_rows(GROSS_LAYOUT.block_sheet, rows),
        header_aliases=ALIASES,
    )
    columns = ["country_code", "date_text", "diesel"]
    expected = to_multiset(
        ("AA", str(week(9)), "1"), ("BB", str(week(8)), "2"), ("CC", str(week(9)), "3")
    )
    assert not expected <= rows_of(block_sheet_rows(spark, source_dir), *columns)
    assert rows_of(inferred_sheet_rows(spark, source_dir), *columns) == expected


def test_inference_keeps_tables_with_long_or_missing_labels(spark, sources):
    rows = make_block_sheet(False, **{"Upper and Lower Mark": table("1")}) + table("2")
    source_dir = sources(
        sheet_rows=make_sheet_rows(NET_LAYOUT.block_sheet, rows), header_aliases=ALIASES
    )
    inferred_df = inferred_sheet_rows(spark, source_dir)
    assert rows_of(inferred_df, "country_code", "diesel") == to_multiset(
        ("Upper and Lower Mark", "1"), (None, "2")
    )
