"""Null markers and strict parsing of cell text. Each helper takes and returns a SQL expression string."""

# Missing-value markers written by spreadsheet and DataFrame tools; matched exactly.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# The history workbooks use one additional null marker.
SHEET_NULL_MARKERS = (*NULL_MARKERS, "N.A")

_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_INTEGER_PATTERN = r"^ *[+-]?\d{1,18} *\z"


def null_if_missing_sql(text: str, markers: tuple[str, ...] = NULL_MARKERS) -> str:
    """Replace missing-value markers with null, leaving other text unchanged."""
    literals = ", ".join(f"'{marker}'" for marker in markers)
    return f"if({text} IN ({literals}), NULL, {text})"


def parse_date_sql(text: str) -> str:
    """Parse `YYYY-MM-DD` or `YYYY-MM-DD HH:MM:SS` as a date; null for other formats or invalid dates."""
    return (
        f"if({text} RLIKE r'{_DATE_PATTERN}', try_cast(left({text}, 10) AS date), NULL)"
    )


def parse_integer_sql(text: str) -> str:
    """Parse a signed integer of up to 18 digits, allowing surrounding spaces; null for other input."""
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"
