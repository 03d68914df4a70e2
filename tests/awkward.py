"""Generate small synthetic source tables full of edge cases that the input contract allows.

Values are drawn from short lists so that ties, duplicate keys, exact boundary values, overlapping
archive and recent date ranges, and malformed sheet layouts all occur at random.
"""

import random
from datetime import UTC, date, datetime, timedelta

from forecourt.products import ARCHIVE_MEASURES, PRODUCT_KEYS
from forecourt.sheets.grid import GROSS_LAYOUT, NET_LAYOUT
from forecourt.sources.tables import (
    ARCHIVE,
    EXTRACT_MEASURES,
    UPDATES,
    WITH_TAXES,
    WO_TAXES,
)
from tests.building import country, make_recent_row
from tests.workbooks import make_workbook_metadata, make_sheet_rows

KNOWN_CODES = ["AA", "BB", "CC", "DD", "NA", "É1", "😀x", "～z", "EE", "FF"]
CODES = [*KNOWN_CODES, "aa", "AA ", " bb", "ZZ", ""]
PRICES = [
    "100",
    "100",
    "100.0",
    "110",
    "121",
    "125",
    "80",
    "150",
    "90",
    "99",
    "101",
    "100.0005",
    "500",
]
EDGE_CASE_PRICES = [
    None,
    None,
    "N.A",
    "",
    "NaN",
    "7*",
    "0",
    "-0",
    "-5",
    "1e2",
    " 100 ",
    "1,0,0",
    "100,5",
    "+110.",
]
EDGE_CASE_PRICES += [
    "0.0000000004",
    "0.0000000005",
    "1" * 36,
    "1234567890.123456789",
    "1234567890.123456788",
]
RATES = [
    "1",
    "1",
    "1.0",
    "2",
    "0.5",
    "0.505",
    "0.495",
    "3",
    "0",
    "-2",
    None,
    "x",
    "1.000001",
    "200008",
]
VAT_RATES = ["20", "0", "19.6", "-100", "7.123456785", "N.A", None]
ALIASES = {
    "Tag": "date",
    "Date": "date",
    "Rate\r€": "exchange_rate",
    "it's ${x} \\": "lpg",
}
ALIASES |= {key.upper(): key for key in PRODUCT_KEYS}
SHEET_DATES = [
    "2005-01-03",
    "2005-01-03 00:00:00",
    "2004-12-27",
    "2005-01-17",
    "2005-01-24",
    None,
    "N.A",
]
CSV_FIELDS = [*CODES, '"a,b"', '"q""x"', '""', '"', 'a"b', " ", "\\", '"AA"', '""""']
CSV_YEARS = ["", "", "2002", '"1999"', "0", "00007", "-1", "٣", " 1", '""']


class EdgeCaseGenerator(random.Random):
    def price(self):
        return self.choice(EDGE_CASE_PRICES if self.random() < 0.2 else PRICES)

    def day(self, first_week, last_week):
        """Return a random date (usually a Monday) or None. Week 0 is the recent era's first Monday."""
        offset = timedelta(
            self.choice([0] * 9 + [1, -2, -3, 6]),
            weeks=self.randint(first_week, last_week),
        )
        return date(2005, 1, 3) + offset if self.random() < 0.97 else None

    def recent_row(self, codes, last_week):
        prices = (
            {key: self.price() for key in PRODUCT_KEYS} if self.random() < 0.93 else {}
        )
        return make_recent_row(
            self.day(-4, last_week), self.choice(codes), self.choice(RATES), **prices
        )

    def archive_row(self):
        row = make_recent_row(
            self.day(-110, 8), self.choice([*CODES, None]), self.choice(RATES)
        )
        for name in self.sample(ARCHIVE_MEASURES, 20):
            row[name] = self.choice(VAT_RATES) if name.endswith("vat") else self.price()
        return row | {
            "bulletin_number": self.randint(1, 3),
            "price_in_euros": self.random() < 0.5,
        }

    def update(self, update_id):
        days = self.choice([0, 1, 10, 11, 21, 32, 60, 120, 130, 141])
        microseconds = self.randint(-1, 1)
        return self.recent_row([*CODES, None], last_week=3) | {
            "update_id": update_id,
            "received_at": datetime(2004, 12, 31, tzinfo=UTC)
            + timedelta(days, microseconds=microseconds),
            "taxes": self.random() < 0.5,
            "withdrawn": self.random() < 0.25,
        }

    def sheet_row(self, malformed):
        dates = SHEET_DATES + ["2005-02-30", "soon"] * malformed
        data_row = [
            None,
            self.choice(dates),
            *[self.price() for _ in range(self.randint(0, 9))],
        ]
        candidates = [
            *[data_row] * 8,
            self.choice([None, [], [None]]),
            [self.choice(CODES)],
        ]
        if malformed:
            headers = self.choices(
                [*ALIASES, None, "N.A", "date", "Dätum€"], k=self.randint(0, 9)
            )
            candidates += [[None, "Date", *headers]] * 3 + [
                [None, self.choice([*CODES, "VAT x", "NULL"])]
            ] * 2
        return self.choice(candidates)

    def workbook(self, workbook_id):
        """Generate a workbook's sheet rows. About half of the workbooks get valid headers and can be loaded."""
        malformed, sheet_rows = self.random() < 0.5, []
        for layout in (GROSS_LAYOUT, NET_LAYOUT):
            for sheet_name in (layout.block_sheet, layout.range_sheet):
                rows = [
                    self.sheet_row(malformed)
                    for _ in range(self.choice([0, 3, 30, 60, 300]))
                ]
                if not malformed:
                    headers = [None, "Date", *self.choices(list(ALIASES)[2:], k=9)]
                    leading_rows = [
                        [self.choice(KNOWN_CODES[:4])] * 2,
                        headers,
                        [],
                        [None, "2005-03-07", "1", "100"],
                    ]
                    rows = (
                        [[]] * (layout.range_header_row - 1) + leading_rows + rows[:30]
                    )
                sheet_rows += [
                    row
                    for row in make_sheet_rows(sheet_name, rows, workbook_id)
                    if self.random() < 0.97
                ]
        return sheet_rows

    def lookup_line(self, index):
        fields = [
            *self.choices(CSV_FIELDS, k=self.choice([2, 3, 3, 3, 3, 4])),
            self.choice(CSV_YEARS),
        ]
        line = self.choice([None, "", " ", *[",".join(fields)] * 12])
        return {"file_id": index % 5, "line_no": index // 5 + 1, "line": line}

    def extract_row(self, index):
        dates = ["2004-01-05", "2004-12-27 10:00:00", None, "NA"] * 30 + [
            "N.A",
            "2004-01-05 25:00:00",
        ]
        return {
            name: self.price() for name in EXTRACT_MEASURES if not name.endswith("tva")
        } | {
            "file_id": index % 40,
            "row_no": index // 40 + 1,
            "country_id": self.choice(CODES),
            "taux": self.choice(RATES),
            "euro_price": self.choice(["True", "TRUE", "False", None]),
            "bulnum": self.choice(
                ["1", " +2 ", "-3"] * 40 + ["", None, "1.0", "N.A", "1" * 19]
            ),
            "price_date": self.choice(dates),
        }

    def tables(self):
        names = ["Same", "Same", 'a,"b"', " x ", "", "é\n"]
        years = [None, 2004, 2005, 2006]
        updates = [self.update(update_id) for update_id in range(-50, 650)]
        return {
            ARCHIVE: [self.archive_row() for _ in range(1500)],
            WITH_TAXES: [
                self.recent_row([*CODES, "gross only"], last_week=110)
                for _ in range(2500)
            ],
            WO_TAXES: [
                self.recent_row([*CODES, "net only"], last_week=110)
                for _ in range(2500)
            ],
            UPDATES: updates + self.sample(updates, 100),
            "country_codes": [
                country(
                    code,
                    self.choice(names),
                    self.choice(["AAA", "BBB", "EUR"]),
                    self.choice(years),
                )
                for code in (*KNOWN_CODES, "silent")
            ],
            "header_aliases": [
                {
                    "header": header,
                    "column_name": column,
                    "priority": self.randint(1, 2),
                }
                for header, column in ALIASES.items()
            ],
            "workbooks": [
                make_workbook_metadata(i, self.randint(0, 2), self.randint(1, 9))
                for i in range(2, 62)
            ],
            "sheet_rows": [row for i in range(60) for row in self.workbook(i)],
            "country_file_lines": [self.lookup_line(i) for i in range(300)],
            "archive_rows": [self.extract_row(i) for i in range(400)],
        }
