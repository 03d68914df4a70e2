"""Tax sides: the six gross or six net price strings of one raw row, archive or recent.

Most long-table steps (pairing, labelling and ordering) operate on whole sides. Prices therefore stay
in a single string array through those steps, and are parsed and converted last, using the rules of
the staging and era models. A side has this schema:

    date, country_code, taxes
    exchange_rate   euros per national currency unit
    archived        whether the side comes from the archive
    prices          the price strings, in catalogue order
    in_euros        whether the prices are already in euros
    divisor         if not, national currency units per euro
    parts           for an archive gross side, the net, excise and VAT strings
    parsed          the position and euro value of a price that had to be parsed early; replaces the strings
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.expressions import evaluate_once
from forecourt.functions.numbers import (
    DECIMAL_TYPE,
    gross_price_sql,
    parse_number,
    parse_number_sql,
)
from forecourt.models.eras import COUNTRY_DATE, euro_rate_sql, to_euros_sql
from forecourt.operators.groups import join_group_stats
from forecourt.products import PRODUCT_KEYS

_IS_RECENT = "NOT archived AND country_code IS NOT NULL"
# Each week's gross rates are salted into buckets; a bitmask records which buckets are non-empty.
_SALT_BUCKETS = 64
_RATE_SALT = f"pmod(hash(exchange_rate), {_SALT_BUCKETS})"
_PRODUCT_POSITIONS = range(len(PRODUCT_KEYS))
# Suffixes of the columns used to derive a missing gross price.
_COMPONENT_SUFFIXES = ("_wo_taxes", "_excise", "_vat")
_NULL_PARSED_COLUMN = (
    f"cast(NULL AS struct<position: int, price: {DECIMAL_TYPE}>) AS parsed"
)


def _product_array_sql(suffix: str = "") -> str:
    return f"array({', '.join(key + suffix for key in PRODUCT_KEYS)})"


def archive_sides(raw_df: DataFrame) -> DataFrame:
    """Split each archive row into a gross side and a net side."""
    return (
        raw_df.withColumn("divisor", evaluate_once(parse_number("exchange_rate")))
        .withColumn("exchange_rate", F.expr(euro_rate_sql("divisor")))
        .withColumn("taxes", F.expr("explode(array(true, false))"))
        .selectExpr(
            *COUNTRY_DATE,
            "taxes",
            "exchange_rate",
            "true AS archived",
            f"if(taxes, {_product_array_sql('_with_taxes')}, {_product_array_sql('_wo_taxes')}) AS prices",
            "price_in_euros AS in_euros",
            "divisor",
            f"if(taxes, array({', '.join(map(_product_array_sql, _COMPONENT_SUFFIXES))}), NULL) AS parts",
            _NULL_PARSED_COLUMN,
        )
    )


def recent_sides(df: DataFrame) -> DataFrame:
    """Convert each recent raw row or update to one side. The input must have a `taxes` flag."""
    return df.selectExpr(
        *COUNTRY_DATE,
        "taxes",
        f"{parse_number_sql('exchange_rate')} AS exchange_rate",
        "false AS archived",
        f"{_product_array_sql()} AS prices",
        "true AS in_euros",
        f"cast(NULL AS {DECIMAL_TYPE}) AS divisor",
        "cast(NULL AS array<array<string>>) AS parts",
        _NULL_PARSED_COLUMN,
    )


def find_irregular_weeks(sides_df: DataFrame) -> DataFrame:
    """Return stats for each country-week that is neither one archive row nor one recent pair with equal rates."""
    stats_df = sides_df.groupBy(*COUNTRY_DATE).agg(
        F.expr("count(*) > 2 AS rivalled"),
        F.expr(
            f"bool_or({_IS_RECENT} AND taxes) AND bool_or({_IS_RECENT} AND NOT taxes) AS paired"
        ),
        F.expr(f"max(if({_IS_RECENT} AND taxes, exchange_rate, NULL)) AS gross_rate"),
        F.expr(f"max(if({_IS_RECENT} AND NOT taxes, exchange_rate, NULL)) AS net_rate"),
        F.expr(
            f"bit_or(if({_IS_RECENT} AND taxes, shiftleft(1L, {_RATE_SALT}), 0)) AS lanes"
        ),
        F.expr("bool_and(archived) AS all_old"),
    )
    irregular_df = stats_df.filter(
        "rivalled OR NOT (all_old OR paired AND gross_rate <=> net_rate)"
    )
    return irregular_df.drop("net_rate", "all_old")


def drop_unpaired_sides(sides_df: DataFrame) -> DataFrame:
    """Drop unpaired recent sides and add the `alone` flag to the rest.

    `alone` is true if the country-week has exactly one gross and one net side, as nearly all do. A net side
    then takes the matching gross rate here. Any other recent net side is joined later to all gross rates
    of its week, using the salt bucket bitmask in `lanes`. Stats are aggregated without the prices, and
    only the irregular weeks are joined back.
    """
    irregular_df = find_irregular_weeks(sides_df).hint("shuffle_hash")
    uses_gross_rate = "paired IS TRUE AND NOT archived AND NOT taxes"
    return (
        join_group_stats(sides_df, irregular_df, COUNTRY_DATE, filled=["date"])
        .filter("archived OR paired IS NOT FALSE")
        .selectExpr(
            "* EXCEPT (exchange_rate, archived, rivalled, paired, gross_rate, lanes)",
            f"if({uses_gross_rate}, gross_rate, exchange_rate) AS exchange_rate",
            "rivalled IS NOT TRUE AS alone",
            f"if({uses_gross_rate} AND rivalled, lanes, NULL) AS lanes",
        )
    )


def get_distinct_gross_rates(sides_df: DataFrame) -> DataFrame:
    """Return the distinct rates, including null, of each country-week's recent gross sides."""
    gross_df = sides_df.filter(f"{_IS_RECENT} AND taxes")
    return gross_df.selectExpr(
        *COUNTRY_DATE, f"{_RATE_SALT} AS lane", "exchange_rate AS borrowed_rate"
    ).distinct()


def join_prices_to_rates(
    sides_df: DataFrame, rates_df: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Unpivot sides that have a `lanes` bitmask and join each price to every gross rate of its country-week.

    Prices and rates are both deduplicated before the join, so repeated keys produce no redundant rows.
    Salting distributes a single week across tasks.
    """
    prices_df = melt_sides(
        sides_df, [*COUNTRY_DATE, "lanes", "exchange_rate", *keep_columns]
    ).distinct()
    active_salts_sql = (
        f"filter(sequence(0, {_SALT_BUCKETS - 1}), lane -> getbit(lanes, lane) = 1)"
    )
    salted_df = prices_df.withColumn("lane", F.explode(F.expr(active_salts_sql)))
    salted_df = salted_df.join(
        rates_df.hint("shuffle_hash"), [*COUNTRY_DATE, "lane"], "left"
    )
    return salted_df.drop("lanes", "lane", "exchange_rate").withColumnRenamed(
        "borrowed_rate", "exchange_rate"
    )


def _price_sql(position: str) -> str:
    """Build SQL for a side's euro price at a catalogue position, deriving the gross price if it is missing."""

    def parse_euros_sql(text_sql: str) -> str:
        return to_euros_sql(parse_number_sql(text_sql), "in_euros", "divisor")

    net, excise, vat = (
        f"parts[{index}][{position}]" for index in range(len(_COMPONENT_SUFFIXES))
    )
    derived_gross_sql = gross_price_sql(
        parse_euros_sql(net), parse_euros_sql(excise), parse_number_sql(vat)
    )
    return f"coalesce({parse_euros_sql(f'prices[{position}]')}, if(parts IS NULL, NULL, {derived_gross_sql}))"


def has_price() -> Column:
    """Return a predicate for sides with at least one price. Parsing stops at the first valid price."""
    any_valid_sql = f"exists(sequence(0, {_PRODUCT_POSITIONS[-1]}), at -> {_price_sql('at')} IS NOT NULL)"
    return F.expr(f"parsed IS NOT NULL OR {any_valid_sql}")


def euro_prices() -> Column:
    """Return an unparsed side's six euro prices as an array, with null for missing prices."""
    return F.expr(f"transform(prices, (text, at) -> {_price_sql('at')})")


def melt_sides(sides_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Unpivot sides to one row per `price`, with the product's `position` in the catalogue.

    The strings are exploded first and then parsed step by step. Spark generates code for these
    expressions, whereas it interprets those inside higher-order array functions.
    """

    def convert_sql(amount_sql: str) -> str:
        return to_euros_sql(amount_sql, "in_euros", "divisor")

    component_columns = ("_net", "_excise", "_vat")
    component_exprs = [
        f"if(_published IS NULL, parts[{index}][_at], NULL) AS {name}"
        for index, name in enumerate(component_columns)
    ]
    derived_gross_sql = gross_price_sql(
        convert_sql("_net"), convert_sql("_excise"), "_vat"
    )
    price_sql = f"coalesce(_published, parsed.price, if(_net IS NULL, NULL, {derived_gross_sql}))"
    return (
        sides_df.selectExpr("*", "posexplode_outer(prices) AS (_at, _text)")
        .withColumn("_amount", parse_number("_text"))
        .withColumn("_published", F.expr(convert_sql("_amount")))
        .selectExpr("*", *component_exprs)
        .withColumns({name: parse_number(name) for name in component_columns})
        .withColumn("price", evaluate_once(F.expr(price_sql)))
        .filter("price IS NOT NULL")
        .selectExpr(
            *keep_columns, "coalesce(_at, parsed.position) AS position", "price"
        )
    )


def melted_to_sides(melted_df: DataFrame) -> DataFrame:
    """Convert unpivoted prices back to sides, each holding a single price in `parsed`."""
    return melted_df.selectExpr(
        "* EXCEPT (position, price)", "struct(position, price) AS parsed"
    )
