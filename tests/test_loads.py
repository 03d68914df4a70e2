"""Test which inputs the strict loaders accept, reject and report."""

from collections import ChainMap
from datetime import date

import pytest

from forecourt.loads.archive import (
    FILE_VALIDATION_RESULTS,
    archive_load_rejects,
    load_archive_extract,
)
from forecourt.loads.by_name import load_source
from forecourt.loads.countries import (
    REJECTED_LINES,
    load_country_lookup,
    merge_country_lookup,
)
from forecourt.loads.editions import workbook_edition_diff
from forecourt.loads.workbooks import (
    WORKBOOK_VALIDATION_RESULTS,
    load_workbook_prices,
    load_workbooks,
)
from forecourt.sheets.grid import GROSS_LAYOUT, NET_LAYOUT
from forecourt.sources.dataset import Dataset
from forecourt.sources.tables import ARCHIVE, WITH_TAXES, WO_TAXES, Sources
from tests.building import to_multiset, country, rows_of, week
from tests.workbooks import ALIASES, grid, make_workbook_metadata, make_price_sheets


def make_line_rows(file_id, *lines):
    numbered_lines = enumerate(["any header", *lines], 1)
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for line_no, line in numbered_lines
    ]


def test_invalid_cell_rejects_entire_extract_file(spark, sources, target, caplog):
    valid_fields = {
        "bulnum": " 7 ",
        "price_date": "1999-05-03 00:00:00",
        "euro_price": "True",
    }
    source_dir = sources(
        archive_rows=[
            {"file_id": 1, "row_no": 1, **valid_fields, "diesel_ht": "N.A"},
            {
                "file_id": 1,
                "row_no": 2,
                "bulnum": "8",
                "euro_price": "TRUE",
                "diesel_ht": "#N/A",
            },
            {"file_id": 2, "row_no": 1, **valid_fields},
            {"file_id": 2, "row_no": 2, "bulnum": "8.5", "price_date": "1999-02-30"},
            {"file_id": 3, "row_no": 1, "bulnum": "NaN"},
        ]
    )
    columns = ["bulletin_number", "date", "price_in_euros", "diesel_wo_taxes"]
    for _ in range(2):
        loaded = rows_of(load_archive_extract(spark, source_dir, target), *columns)
        assert loaded == to_multiset(
            (7, date(1999, 5, 3), True, "N.A"), (8, None, False, None)
        )
    validation_results = rows_of(
        Dataset(spark, target)[FILE_VALIDATION_RESULTS], "file_id", "accepted"
    )
    assert validation_results == to_multiset((1, True), (2, False), (3, False))
    assert "Rejected 2 extract files" in caplog.text
    assert rows_of(archive_load_rejects(spark, source_dir)) == to_multiset(
        (2, 2, "bulnum", "not_integer", "8.5", 2),
        (2, 2, "price_date", "not_date", "1999-02-30", 2),
        (3, 1, "bulnum", "missing", "NaN", 1),
    )


def test_each_validation_failure_rejects_entire_workbook(spark, sources, target):
    valid_sheets = make_price_sheets("1")
    bad_date_sheets = make_price_sheets("1", "2")
    bad_date_sheets[NET_LAYOUT.range_sheet][-1][1] = "last week"
    editions = {
        1: valid_sheets,
        2: {
            name: rows
            for name, rows in valid_sheets.items()
            if name != NET_LAYOUT.range_sheet
        },
        3: {
            **valid_sheets,
            GROSS_LAYOUT.block_sheet: [["Title"], ["No tables this week"]],
        },
        4: bad_date_sheets,
        5: {},
    }
    source_dir = sources(
        workbooks=[make_workbook_metadata(workbook_id) for workbook_id in editions],
        sheet_rows=[
            row
            for edition in {**editions, 6: valid_sheets}.items()
            for row in grid(*edition)
        ],
        header_aliases=ALIASES,
    )
    assert set(
        rows_of(load_workbook_prices(spark, source_dir, target), "workbook_id")
    ) == {(1,)}
    dataset = Dataset(spark, target)
    assert rows_of(
        dataset[WORKBOOK_VALIDATION_RESULTS], "workbook_id", "verdict", "first_bad_text"
    ) == to_multiset(
        (1, "accepted", None),
        (2, "missing_sheet", None),
        (3, "no_blocks", None),
        (4, "bad_date", "last week"),
        (5, "no_rows", None),
    )
    for name in (WITH_TAXES, WO_TAXES):
        assert rows_of(dataset[name], "country_code", "date", "diesel") == to_multiset(
            ("AA", week(9), "1"), ("AA", None, None), ("GB", week(9), "1")
        )


def test_edition_diff_compares_with_previous_accepted_edition(spark, sources):
    old_sheets = make_price_sheets("1,000", "2", "3", "-")
    new_sheets = make_price_sheets("1e3", "5", "-", "4")
    source_dir = sources(
        workbooks=[
            make_workbook_metadata(3, hours=0),
            make_workbook_metadata(2, hours=1),
            make_workbook_metadata(1, hours=2),
        ],
        sheet_rows=grid(3, old_sheets) + grid(1, new_sheets),
        header_aliases=ALIASES,
    )
    changes_df = workbook_edition_diff(spark, source_dir).filter(
        "taxes AND country_code = 'AA'"
    )
    assert rows_of(
        changes_df, "previous_id", "workbook_id", "change", "old_price", "new_price"
    ) == to_multiset(
        (3, 1, "revised", 2, 5), (3, 1, "removed", 3, None), (3, 1, "added", None, 4)
    )


def test_lookup_lines_are_parsed_as_strict_csv(spark, sources, target):
    valid_lines = ['NA,"Land, ""the"" first",CRN,2002', 'b , Land\\,CRN,""']
    # Synthetic malformed lines.
    invalid_lines = [
        "A,B,C",
        "A,B,C,1,2",
        "A,,C,1",
        "A,B,C,20021",
        "A,B,C, 1",
        'A,B"b,C,1',
        'A,"B"b,C,1',
        '"",B,C,',
    ]
    source_dir = sources(
        country_file_lines=make_line_rows(1, *valid_lines, "", None, *invalid_lines)
    )
    assert rows_of(load_country_lookup(spark, source_dir, target)) == to_multiset(
        (1, 2, "NA", 'Land, "the" first', "CRN", 2002),
        (1, 3, "b ", " Land\\", "CRN", None),
    )
    assert rows_of(Dataset(spark, target)[REJECTED_LINES], "line") == to_multiset(
        *zip(invalid_lines)
    )


def test_lookup_merge_upserts_latest_valid_line_and_is_idempotent(
    spark, sources, target
):
    source_dir = sources(
        country_codes=[country("AA", euro_year=2002), country("BB"), country("CC")],
        country_file_lines=make_line_rows(2, "AA,Land AA,CRN,", "AA,broken")
        + make_line_rows(1, "DD,New,CRN,", "BB,Land BB,CRN,", "AA,Earlier,CRN,1999"),
    )
    columns = ["country_code", "country_name", "euro_year"]
    first_merge = rows_of(
        merge_country_lookup(spark, source_dir, target), *columns, "change"
    )
    assert first_merge == to_multiset(
        ("AA", "Land AA", None, "updated"),
        ("BB", "Land BB", None, "unchanged"),
        ("CC", "Land CC", None, "unchanged"),
        ("DD", "New", None, "inserted"),
    )
    second_merge = rows_of(
        merge_country_lookup(spark, source_dir, target), *columns, "change"
    )
    assert second_merge == first_merge


def test_load_source_validates_arguments_before_writing(spark, small_dir, tmp_path):
    target = str(tmp_path)
    with pytest.raises(ValueError, match="target dataset is required"):
        load_source(spark, "", "raw_prices_1994", small_dir)
    with pytest.raises(ValueError, match="Unknown source"):
        load_source(spark, target, "raw_prices_1980", small_dir)
    with pytest.raises(ValueError, match="needs an input location"):
        load_source(spark, target, "raw_prices_1994")
    load_source(spark, target, None, small_dir)
    assert not list(tmp_path.iterdir())


def test_load_source_does_not_modify_other_sources(spark, small_dir, target):
    load_source(spark, target, "raw_prices_1994", small_dir)
    before = Dataset(spark, target)
    assert WITH_TAXES not in before
    load_source(spark, target, "raw_prices_2005", small_dir)
    after = Dataset(spark, target)
    assert after.versions[ARCHIVE] == before.versions[ARCHIVE]
    assert after[WITH_TAXES].count() > 0


def test_load_scans_sheet_rows_twice_for_validation_and_both_raw_tables(
    spark, small_dir, target
):
    sources = Sources(spark, small_dir)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented_df = sources["sheet_rows"].mapInArrow(
        count_rows, sources["sheet_rows"].schema
    )
    load_workbooks(
        ChainMap({"sheet_rows": instrumented_df}, sources), Dataset(spark, target)
    )
    assert rows_scanned.value == 2 * sources["sheet_rows"].count()
