"""Suggest corrections for mistyped prices without modifying the raw tables.

A cell is suspect if it contains digits but cannot be parsed, or is an outlier against the rolling median.
A correction is proposed only if fixing a common typo brings the value close to that median.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.expressions import evaluate_once
from forecourt.functions.numbers import (
    DECIMAL_TYPE,
    lower_median,
    parse_number,
    parse_number_sql,
)
from forecourt.models.eras import COUNTRY_DATE
from forecourt.models.reshape import get_product_attribute, stack_columns
from forecourt.models.series import partition_by_country
from forecourt.models.sides import archive_sides, recent_sides
from forecourt.models.staging import union_tax_sides
from forecourt.products import PRODUCTS
from forecourt.sources.scratch import materialize
from forecourt.sources.tables import ARCHIVE, WITH_TAXES, WO_TAXES, Sources, Tables

# Ratios to the rolling median: prices beyond the first are suspect, corrections within the second are accepted.
SUSPECT_RATIO, MENDED_RATIO = 1.5, 1.25
NEARBY_DAYS, MIN_NEARBY_PRICES = 35, 3

# Prices in national currency and in euros are separate series.
_SIDE_COLUMNS = ["country_code", "taxes", "in_euros", "source_table"]
_NUMBER_PATTERN = r"[-+]?\d[\d.,]*+(?:[eE][-+]?\d+)?"
_THOUSANDS_SEPARATOR_PATTERN = r"(?<=\d)[\h'](?=\d{3}(?!\d))"


def union_raw_prices(tables: Tables) -> DataFrame:
    """Union the price strings (six per row) of the three raw tables, dropping rows with a null date or country."""
    recent = recent_sides(union_tax_sides(tables[WITH_TAXES], tables[WO_TAXES]))
    raw_prices = archive_sides(tables[ARCHIVE]).unionByName(recent)
    return raw_prices.dropna(subset=COUNTRY_DATE).selectExpr(
        f"if(archived, '{ARCHIVE}', if(taxes, '{WITH_TAXES}', '{WO_TAXES}')) AS source_table",
        *COUNTRY_DATE,
        "taxes",
        "in_euros",
        "prices",
    )


def _is_near_median(value: Column, ratio: float) -> Column:
    return (value.cast("double") / F.col("local_median")).between(1 / ratio, ratio)


def _parse_cell(cell_expr: str) -> Column:
    """Parse a cell as a double. Unparseable text with digits becomes 0, so it is always an outlier."""
    return F.expr(
        rf"nvl(double({parse_number_sql(cell_expr)}), if({cell_expr} RLIKE r'\d', 0, NULL))"
    )


def _find_suspect_dates(raw_prices: DataFrame) -> DataFrame:
    """Return the series and dates that contain a suspect cell, with their `local_median`."""
    parsed_cols = {i: f"read_{i}" for i in range(len(PRODUCTS))}
    parsed = raw_prices.withColumns(
        {name: _parse_cell(f"prices[{i}]") for i, name in parsed_cols.items()}
    )
    min_max_aggs = [
        F.expr(f"{fn}({name}) AS {fn}_{name}")
        for name in parsed_cols.values()
        for fn in ("min", "max")
    ]
    unpivot_expr = stack_columns(
        "position", parsed_cols, {"lowest": "min_{}", "highest": "max_{}"}
    )
    window = Window.partitionBy(*_SIDE_COLUMNS, "position").orderBy("day")
    nearby_prices = F.expr("collect_list(if(highest > 0, highest, NULL))")
    in_range = [
        _is_near_median(F.col(bound), SUSPECT_RATIO) for bound in ("lowest", "highest")
    ]
    return (
        partition_by_country(parsed.groupBy(*_SIDE_COLUMNS, "date").agg(*min_max_aggs))
        .select(*_SIDE_COLUMNS, "date", "day", unpivot_expr)
        .filter("highest IS NOT NULL")
        .withColumn(
            "nearby", nearby_prices.over(window.rangeBetween(-NEARBY_DAYS, NEARBY_DAYS))
        )
        .filter(F.size("nearby") >= MIN_NEARBY_PRICES)
        .withColumn("local_median", evaluate_once(lower_median("nearby")))
        .filter(~(in_range[0] & in_range[1]))
        .select(*_SIDE_COLUMNS, "date", "position", "local_median")
    )


def _candidate_corrections() -> dict[str, Column]:
    """Map each typo type to an expression for the corrected price, most likely type first."""
    value = F.col("value")
    exponent = F.round(
        F.log10(F.try_divide("local_median", value.cast("double")))
    ).cast("int")
    rescaled = F.concat_ws("e", value, exponent).try_cast(DECIMAL_TYPE)
    return {
        "stray_text": value,
        "decimal_comma": F.when(
            F.col("figure").contains(","), parse_number("translate(figure, ',.', '.')")
        ),
        "wrong_sign": -value,
        "slipped_point": F.when(F.abs(exponent) <= 3, rescaled),
    }


def propose_repairs(raw_prices: DataFrame) -> DataFrame:
    """Return one row per distinct mistyped cell, with its `proposed_price` and typo type (`slip`)."""
    normalized_text = F.regexp_replace("cell_text", _THOUSANDS_SEPARATOR_PATTERN, "")
    suspect_cells = (
        raw_prices.join(
            materialize(_find_suspect_dates(raw_prices)), [*_SIDE_COLUMNS, "date"]
        )
        .withColumns(
            {
                "product": get_product_attribute("key"),
                "cell_text": F.expr("prices[position]"),
            }
        )
        .groupBy(
            "source_table",
            *COUNTRY_DATE,
            "product",
            "taxes",
            "cell_text",
            "local_median",
        )
        .agg(F.count("*").alias("cells"))
        .withColumn("read_price", parse_number("cell_text"))
        .withColumn("figure", F.regexp_extract(normalized_text, _NUMBER_PATTERN, 0))
        .withColumn("value", parse_number("figure"))
    )
    proposals = [
        F.when(
            _is_near_median(price, MENDED_RATIO),
            F.struct(price.alias("proposed_price"), F.lit(typo_type).alias("slip")),
        )
        for typo_type, price in _candidate_corrections().items()
    ]
    is_valid = _is_near_median(F.col("read_price"), SUSPECT_RATIO)
    proposal = F.when(is_valid, None).otherwise(F.coalesce(*proposals))
    output_cols = suspect_cells.drop("figure", "value").columns
    return suspect_cells.select(
        *output_cols, F.inline(F.array_compact(F.array(proposal)))
    )


def repair_mistyped_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Propose corrections for decimal commas, footnote markers, wrong signs and misplaced decimal points."""
    return propose_repairs(union_raw_prices(Sources(spark, source_dir)))
