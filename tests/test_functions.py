"""Test parsing and arithmetic with explicit examples and against Python's decimal module."""

from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext
from fractions import Fraction
from itertools import product

from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions.dates import utc_day, week_start
from forecourt.functions.expressions import text_sql
from forecourt.functions.numbers import (
    DECIMAL_TYPE,
    difference,
    gross_price_sql,
    lower_median,
    parse_number,
    quotient_sql,
    exceeds_tolerance,
)
from forecourt.functions.text import (
    SHEET_NULL_MARKERS,
    parse_date_sql,
    parse_integer_sql,
    null_if_missing_sql,
)

EXACT_CONTEXT = Context(prec=120, rounding=ROUND_HALF_UP)
# Cover every magnitude the type can hold; uniform sampling would yield mostly huge values.
NUMBERS = (
    st.integers(1, 38)
    .flatmap(lambda digits: st.integers(1 - 10**digits, 10**digits - 1))
    .map(lambda unscaled: Decimal(unscaled).scaleb(-9, EXACT_CONTEXT))
)
MAGNITUDES = ["0", "1e-9", "5e-8", "0.005", "1", "100", "9" * 29 + "." + "9" * 9]
BOUNDARY_VALUES = [
    Decimal(sign + magnitude) for sign in "+-" for magnitude in MAGNITUDES
]


def evaluate_on_texts(spark, texts, column):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column).collect())


def round_decimal(value, scale):
    return value.quantize(Decimal(1).scaleb(-scale))


def null_on_overflow(value):
    return value if abs(value) < 10**29 else None


def test_number_parsing_is_lenient(spark):
    expected = {
        "1,234.5": "1234.5",
        "512,30": "51230",
        "1.234,56": "1.23456",
        " 12\t": "12",
        "+.5": "0.5",
        "-7.": "-7",
        "5.1E+02": "510",
        "1e-400000": "0",
        "0e99": "0",
        "0.0000000005": "0.000000001",
        "-0.0000000005": "-0.000000001",
        "9" * 29: "9" * 29,
        "0" * 60 + "1": "1",
    }
    actual = evaluate_on_texts(spark, expected, parse_number("text"))
    assert actual == {text: Decimal(value) for text, value in expected.items()}


def test_number_parsing_returns_null_for_invalid_input(spark):
    # Synthetic malformed cells: null markers, footnotes, non-ASCII digits, control characters and overflows.
    texts = [
        None,
        "",
        "N.A",
        "NaN",
        "Infinity",
        "-",
        ".",
        "7*",
        "1 2",
        "1.2.3",
        "1e",
        "0x10",
        "1_000",
    ]
    texts += ["12 ", "١٢", "\x0112", "1d", "9" * 30, "1e29", "1e99999999999"]
    assert set(evaluate_on_texts(spark, texts, parse_number("text")).values()) == {None}


def test_date_parsing_is_strict(spark):
    leap_day = date(2020, 2, 29)
    expected = {"2020-02-29": leap_day, "2020-02-29 23:59:59": leap_day}
    invalid = [
        "2021-02-29",
        "2020-2-29",
        "2020-02-29 24:00:00",
        "2020-02-29T00:00:00",
        " 2020-02-29",
    ]
    expected |= dict.fromkeys(
        [*invalid, "2020-02-29\n", "0000-01-01", "29/02/2020", None]
    )
    assert (
        evaluate_on_texts(spark, expected, F.expr(parse_date_sql("text"))) == expected
    )


def test_integer_parsing_is_strict(spark):
    expected = {" +12 ": 12, "-3": -3, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys(["868.5", "1e3", "9" * 19, "\t1", "", None])
    assert (
        evaluate_on_texts(spark, expected, F.expr(parse_integer_sql("text")))
        == expected
    )


def test_null_markers_match_exactly_and_sheets_have_extra_marker(spark):
    expected = {
        "NA": None,
        "": None,
        "#N/A": None,
        "na": "na",
        " NA": " NA",
        "N.A": "N.A",
    }
    assert (
        evaluate_on_texts(spark, expected, F.expr(null_if_missing_sql("text")))
        == expected
    )
    sheet_expr = F.expr(null_if_missing_sql("text", SHEET_NULL_MARKERS))
    assert evaluate_on_texts(spark, expected, sheet_expr) == {**expected, "N.A": None}


def test_quotient_is_rounded_to_nine_decimals_first(spark):
    quotients = [
        quotient_sql(dividend, "3", 2)
        for dividend in ("0.014999999", "0.0149988", "-0.015")
    ]
    assert list(spark.range(1).selectExpr(*quotients).first()) == [
        Decimal("0.01"),
        0,
        Decimal("-0.01"),
    ]


# Skip shrinking: it would run a Spark job per step, and the failing assertion already reports the values.
@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
)
@example(list(product(BOUNDARY_VALUES, repeat=3)))
@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS), min_size=80, max_size=80))
def test_arithmetic_is_exact_over_full_decimal_range(spark, triples):
    df = spark.createDataFrame(
        triples, f"a {DECIMAL_TYPE}, b {DECIMAL_TYPE}, c {DECIMAL_TYPE}"
    ).coalesce(1)
    result_cols = [
        F.expr(quotient_sql("a", "b", 5)),
        F.expr(gross_price_sql("a", "b", "c")),
    ]
    with localcontext(EXACT_CONTEXT):
        for a, b, c, quotient, gross, diff in df.select(
            "*", *result_cols, difference("a", "b")
        ).collect():
            assert quotient == (
                null_on_overflow(round_decimal(round_decimal(a / b, 9), 5))
                if b
                else None
            )
            assert diff == null_on_overflow(a - b)
            if null_on_overflow(a + b) is not None:
                assert gross == null_on_overflow(
                    round_decimal(
                        round_decimal((a + b) * (1 + round_decimal(c / 100, 9)), 9), 2
                    )
                )


def test_boundary_value_does_not_exceed_tolerance(spark):
    expected = {"110": False, "110.000000001": True, "90": False, "89.999999999": True}
    out_of_tolerance = exceeds_tolerance(
        f"cast(text AS {DECIMAL_TYPE})", Fraction(1, 10), f"cast(100 AS {DECIMAL_TYPE})"
    )
    assert evaluate_on_texts(spark, expected, out_of_tolerance) == expected


def test_tolerance_check_keeps_full_precision_for_large_values(spark):
    expected = {
        "88" + "0" * 27: False,
        "88" + "0" * 27 + ".000000001": True,
        "71" + "9" * 27 + ".999999999": True,
    }
    out_of_tolerance = exceeds_tolerance(
        f"cast(text AS {DECIMAL_TYPE})",
        Fraction(1, 10),
        f"cast('8e28' AS {DECIMAL_TYPE})",
    )
    assert evaluate_on_texts(spark, expected, out_of_tolerance) == expected


def test_lower_median(spark):
    arrays = ["array(3, 1, 2)", "array(4, 1, 3, 2)", "array(7)", "array()::array<int>"]
    assert list(spark.range(1).select(*map(lower_median, arrays)).first()) == [
        2,
        2,
        7,
        None,
    ]


def test_week_start_and_utc_day_ignore_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    df = spark.sql(
        "SELECT DATE'2021-01-03' AS sunday, TIMESTAMP'1969-12-31 23:59:59Z' AS late"
    )
    actual = df.select(week_start("sunday"), utc_day("late")).first()
    assert list(actual) == [date(2020, 12, 28), date(1969, 12, 31)]


def test_text_round_trips_through_sql_literal(spark):
    texts = [
        "it's",
        "back\\slash\\",
        "line\r\nbreak €",
        "${spark.app.name}",
        "100\\%",
        "",
    ]
    assert list(spark.range(1).selectExpr(*map(text_sql, texts)).first()) == texts
