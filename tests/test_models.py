"""Test the archive and recent price models and the long table against hand-computed rows."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from forecourt.models.country_prices import grid_from_long_table
from forecourt.models.graph import (
    PriceModels,
    archive_prices_in_euros,
    harmonize_prices,
    long_to_wide_prices,
    recent_prices_wide,
)
from forecourt.quality.pairing import tax_sheet_conflicts
from forecourt.sources.tables import MODEL_SOURCES, Sources
from tests.building import (
    make_archive_row,
    to_multiset,
    country,
    make_recent_row,
    rows_of,
    week,
)
from tests.comparing import assert_same_rows, run_reference_query

ARCHIVE_DATE = date(1999, 5, 3)

# Input: (rate, euro flag, net, gross, VAT, excise) as published. Expected: (net, gross, rate) in euros.
CONVERSION_CASES = {
    "national money": (
        ("1,936.27", False, "600,000", "1,800,000", "20", "1,000,000"),
        ("309.87", "929.62", "0.00052"),
    ),
    "euros stay unrounded": (
        ("1", True, "310.125", "1000.5", "19.6", "500"),
        ("310.125", "1000.5", "1"),
    ),
    "gross is computed": (("1", True, "300", None, "16", "600"), ("300", "1044", "1")),
    "from converted parts": (
        ("3", False, "1000", "N.A", "20", "500"),
        ("333.33", "600", "0.33333"),
    ),
    "but not without excise": (
        ("1", True, "300", None, "16", None),
        ("300", None, "1"),
    ),
    "unreadable net": (
        ("8.5", False, "N.A", "900", "25", "400"),
        (None, "105.88", "0.11765"),
    ),
    "no rate": ((None, False, "2000", "6000", "25", "2500"), (None, None, None)),
    "halves go away from zero": (
        ("2", False, "0.01", "-0.03", "0", "0"),
        ("0.01", "-0.02", "0.5"),
    ),
    "too large": (("1e-9", False, "1e21", "1", None, None), (None, "1e9", "1e9")),
}


def test_archive_price_conversion_is_consistent_in_view_and_long_table(spark, sources):
    source_dir = sources(
        raw_prices_1994=[
            make_archive_row(ARCHIVE_DATE, case, *inputs)
            for case, (inputs, _) in CONVERSION_CASES.items()
        ],
        country_codes=[country(case) for case in CONVERSION_CASES],
    )
    expected_wide = [
        (case, *[text and D(text) for text in euros])
        for case, (_, euros) in CONVERSION_CASES.items()
    ]
    columns = ["country_code", "diesel_wo_taxes", "diesel_with_taxes", "exchange_rate"]
    assert rows_of(archive_prices_in_euros(spark, source_dir), *columns) == to_multiset(
        *expected_wide
    )

    expected_long = [
        (case, taxes, price, rate)
        for case, net, gross, rate in expected_wide
        for taxes, price in ((False, net), (True, gross))
        if price is not None
    ]
    actual = rows_of(
        harmonize_prices(spark, source_dir),
        "country_code",
        "taxes",
        "price",
        "euro_exch_rate",
    )
    assert actual == to_multiset(*expected_long)


def test_archive_ends_in_2004_and_zero_rate_rows_are_quarantined(spark, sources):
    last_day = date(2004, 12, 31)
    rows = [
        make_archive_row(day, net="1") for day in (last_day, date(2005, 1, 1), None)
    ]
    source_dir = sources(
        raw_prices_1994=[*rows, make_archive_row(ARCHIVE_DATE, rate="0.0", net="1")]
    )
    assert rows_of(archive_prices_in_euros(spark, source_dir), "date") == to_multiset(
        (last_day,)
    )
    assert rows_of(spark.table("archive_prices_in_euros"), "date") == to_multiset(
        (last_day,)
    )
    assert rows_of(spark.table("zero_rate_rows"), "date") == to_multiset(
        (ARCHIVE_DATE,)
    )
    assert rows_of(harmonize_prices(spark, source_dir), "date") == to_multiset(
        (last_day,)
    )


def test_recent_rows_join_many_to_many_and_use_gross_exchange_rate(spark, sources):
    unmatched_rows = [
        make_recent_row(None, diesel="9"),
        make_recent_row(week(1), diesel="9"),
    ]
    source_dir = sources(
        raw_prices_2005_with_taxes=[
            make_recent_row(week(0), rate="0.5", diesel="20"),
            make_recent_row(week(0), rate=None, diesel="21"),
            *unmatched_rows,
        ],
        raw_prices_2005_wo_taxes=[make_recent_row(week(0), rate="7", diesel="10")] * 2
        + [
            make_recent_row(None, diesel="9"),
            make_recent_row(week(1), "aa", diesel="9"),
        ],
        country_codes=[country("AA")],
    )
    gross_rate = D("0.5")
    wide_rows = rows_of(
        recent_prices_wide(spark, source_dir),
        "exchange_rate",
        "diesel_with_taxes",
        "diesel_wo_taxes",
    )
    assert wide_rows == to_multiset(*[(gross_rate, 20, 10), (None, 21, 10)] * 2)
    assert rows_of(
        harmonize_prices(spark, source_dir), "euro_exch_rate", "price", "taxes"
    ) == to_multiset(
        (gross_rate, 20, True),
        (gross_rate, 10, False),
        (None, 21, True),
        (None, 10, False),
    )


def test_unknown_country_codes_become_null_and_rows_are_deduplicated_across_eras(
    spark, sources
):
    source_dir = sources(
        raw_prices_1994=[
            make_archive_row(ARCHIVE_DATE, "AA", net="5"),
            make_archive_row(ARCHIVE_DATE, "BB", rate="2", net="5"),
            make_archive_row(ARCHIVE_DATE, "XX", net="5"),
            make_archive_row(ARCHIVE_DATE, None, net="5.0"),
            make_archive_row(ARCHIVE_DATE, "YY", rate="2", net="5"),
        ],
        raw_prices_2005_with_taxes=[make_recent_row(ARCHIVE_DATE, lpg="8")],
        raw_prices_2005_wo_taxes=[make_recent_row(ARCHIVE_DATE, diesel="5.00")],
        country_codes=[country("AA"), country("BB")],
    )
    diesel = ("Automotive gas oil", "1000L")
    assert rows_of(harmonize_prices(spark, source_dir)) == to_multiset(
        (ARCHIVE_DATE, "Land AA", "AA", *diesel, "EUR", 1, 5, False),
        (ARCHIVE_DATE, "Land AA", "AA", "LPG - motor fuel", "1000L", "EUR", 1, 8, True),
        (ARCHIVE_DATE, "Land BB", "BB", *diesel, "CRN", D("0.5"), 5, False),
        (ARCHIVE_DATE, None, None, *diesel, "EUR", 1, 5, False),
        (ARCHIVE_DATE, None, None, *diesel, None, D("0.5"), 5, False),
    )


def test_duplicate_keys_do_not_cause_join_explosion(spark, sources):
    duplicates = [make_recent_row(week(0), diesel="1")] * 100_000
    source_dir = sources(
        raw_prices_2005_with_taxes=duplicates, raw_prices_2005_wo_taxes=duplicates
    )
    assert rows_of(harmonize_prices(spark, source_dir), "taxes") == to_multiset(
        (True,), (False,)
    )


def test_duplicate_net_rows_join_each_rate_only_once(spark, sources):
    source_dir = sources(
        raw_prices_2005_with_taxes=[
            make_recent_row(week(0), rate=str(rate), diesel="8")
            for rate in range(20_000)
        ],
        raw_prices_2005_wo_taxes=[make_recent_row(week(0), diesel="5")] * 20_000,
        country_codes=[country("AA")],
    )
    assert rows_of(harmonize_prices(spark, source_dir), "price") == {
        (5,): 20_000,
        (8,): 20_000,
    }


def test_skewed_week_emits_net_prices_for_every_rate(spark, sources):
    rates = [None, *map(str, range(1, 500))]
    unmatched_rows = [make_recent_row(week(2), rate=rate, diesel="9") for rate in rates]
    source_dir = sources(
        raw_prices_1994=[
            make_archive_row(ARCHIVE_DATE, net="5"),
            *[make_archive_row(ARCHIVE_DATE, None, net="6")] * 200,
        ],
        raw_prices_2005_with_taxes=[
            make_recent_row(ARCHIVE_DATE, rate=rate, diesel="8") for rate in rates * 2
        ]
        + [*unmatched_rows, make_recent_row(week(1), diesel="4")],
        raw_prices_2005_wo_taxes=[
            make_recent_row(ARCHIVE_DATE, diesel="5", lpg=lpg)
            for lpg in ("1", "1.0", "2", None)
        ]
        + [make_recent_row(week(1), diesel="3")],
        country_codes=[country("AA")],
    )
    expected = run_reference_query(source_dir, "long_prices")
    assert expected.num_rows == 4 * len(rates) + 3
    assert_same_rows(harmonize_prices(spark, source_dir), expected)


def test_price_with_many_rates_is_distributed_across_partitions(
    spark, setting, sources
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    source_dir = sources(
        raw_prices_2005_with_taxes=[
            make_recent_row(week(0), rate=str(rate)) for rate in range(2000)
        ],
        raw_prices_2005_wo_taxes=[make_recent_row(week(0), diesel="5")],
    )
    partition_sizes = rows_of(
        harmonize_prices(spark, source_dir).select(F.spark_partition_id().alias("task"))
    )
    assert partition_sizes.total() == 2000
    assert max(partition_sizes.values()) < 400


def test_lazy_long_table_matches_reference_query_and_wide_table(spark, rough_dir):
    long_prices_df = harmonize_prices(spark, rough_dir)
    assert_same_rows(long_prices_df, run_reference_query(rough_dir, "long_prices"))
    assert_same_rows(
        grid_from_long_table(long_prices_df),
        long_to_wide_prices(spark, rough_dir).toArrow(),
    )


@pytest.mark.parametrize(
    ("job", "distinct"),
    [(recent_prices_wide, 1), (recent_prices_wide, 1500), (tax_sheet_conflicts, 1500)],
)
def test_join_key_skewed_on_both_sides_is_distributed_across_partitions(
    spark, setting, sources, job, distinct
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    source_dir = sources(
        raw_prices_2005_with_taxes=[
            make_recent_row(week(0), diesel=str(i % distinct)) for i in range(200)
        ],
        raw_prices_2005_wo_taxes=[
            make_recent_row(week(0), diesel=str(900 + i % distinct))
            for i in range(1500)
        ],
    )
    partition_sizes = dict(
        job(spark, source_dir)
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(partition_sizes.values()) == 200 * 1500
    assert max(partition_sizes.values()) < 200 * 1500 / 3


def test_lazy_long_table_triggers_no_jobs_before_an_action(spark, small_dir):
    tables = Sources(spark, small_dir)
    sc = spark.sparkContext
    source_dfs = {name: tables[name] for name in MODEL_SOURCES}
    sc.setJobGroup("planning", "planning the long table")
    assert PriceModels(source_dfs).long_prices.columns
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("planning")


def test_date_filter_is_pushed_down_and_prices_are_scanned_once(
    spark, setting, small_dir, capsys
):
    setting("spark.sql.adaptive.enabled", False)
    PriceModels.of(spark, small_dir).long_prices.filter(
        F.col("date") == ARCHIVE_DATE
    ).explain("formatted")
    plan = capsys.readouterr().out
    scans = [
        node
        for node in plan.split("\n\n")
        if "ReadSchema" in node and "raw_prices" in node
    ]
    assert all("EqualTo(date,1999-05-03)" in scan for scan in scans)
    assert sum("diesel" in scan for scan in scans) == 3
    assert "remarks" not in plan
