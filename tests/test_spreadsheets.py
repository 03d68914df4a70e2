"""Tests for parsing and ingesting hand-built spreadsheet files."""

import struct
import zipfile
from xml.sax.saxutils import escape

import pytest
from forecourt.loads.landing import land_files
from forecourt.sources.tables import EXTRACT_COLUMNS, SourceError
from tests.building import rows_of


def write_xlsx(path, sheets, properties="", **parts):
    """Write a minimal XLSX file. `sheets` maps sheet names to row XML; `parts` holds extra package parts."""
    indexed_sheets = list(enumerate(sheets))
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in indexed_sheets
    )
    relationships_xml = "".join(
        f'<Relationship Id="r{i}" Target="/xl/worksheets/s{i}.xml"/>'
        for i, _ in indexed_sheets
    )
    parts["workbook"] = (
        f'<workbook xmlns:r="links">{properties}<sheets>{sheets_xml}</sheets></workbook>'
    )
    for i, name in indexed_sheets:
        sheet_data_xml = f"<sheetData>{sheets[name]}</sheetData>"
        parts[f"worksheets/s{i}"] = (
            f"<worksheet>{sheet_data_xml}<rowBreaks/></worksheet>"
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as package:
        package.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        for name, xml in parts.items():
            package.writestr(f"xl/{name}.xml", xml)


def make_rows_xml(rows):
    def make_cell_xml(text):
        return (
            f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' if text else "<c/>"
        )

    return "".join(f"<row>{''.join(map(make_cell_xml, cells))}</row>" for cells in rows)


def pack_record(record_type, payload_format, *values):
    return struct.pack(
        f"<HH{payload_format}",
        record_type,
        struct.calcsize(f"<{payload_format}"),
        *values,
    )


def test_extract_with_missing_column_raises_error(spark, tmp_path, target):
    write_xlsx(
        tmp_path / "extracts/old.xlsx",
        {"Data": make_rows_xml([EXTRACT_COLUMNS[1:], ["AA"]])},
    )
    with pytest.raises(SourceError, match="old.xlsx lacks these columns: bulnum"):
        land_files(spark, str(tmp_path), target)


@pytest.mark.parametrize("rows", [[], [[], EXTRACT_COLUMNS, ["1"]]])
def test_extract_with_missing_header_row_raises_error(spark, tmp_path, target, rows):
    write_xlsx(
        tmp_path / "extracts/good.xlsx",
        {"Data": make_rows_xml([EXTRACT_COLUMNS, ["1"]])},
    )
    write_xlsx(tmp_path / "extracts/old.xlsx", {"Data": make_rows_xml(rows)})
    with pytest.raises(
        SourceError, match="old.xlsx lacks these columns: bulnum, country_id"
    ):
        land_files(spark, str(tmp_path), target)
