"""Tax components, tax changes and the tax share of prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import difference, gross_price_sql, ratio
from forecourt.models.eras import COUNTRY_DATE
from forecourt.models.graph import PriceModels
from forecourt.models.reshape import stack_products, product_name
from forecourt.products import PRODUCT_KEYS

# Maps each tax series to its source measure and a filter for rows where that measure is stable.
# Excise duty converted to euros varies with the exchange rate, so both excise series exclude it.
_TAX_SERIES = {
    "vat": ("vat", "true"),
    "excise_national": ("excise", "NOT price_in_euros"),
    "excise_euro": ("excise", "price_in_euros AND exchange_rate = 1"),
}


def compute_tax_breakdown(archive_as_published: DataFrame) -> DataFrame:
    """Return one row per archive gross price in euros, with its net price and tax components."""
    measures = stack_products(
        net_price="{}_wo_taxes",
        excise="{}_excise",
        vat_percent="{}_vat",
        published="{}_with_taxes",
    )
    gross = F.coalesce(
        "published", F.expr(gross_price_sql("net_price", "excise", "vat_percent"))
    )
    return (
        archive_as_published.select(*COUNTRY_DATE, measures)
        .withColumns({"gross_price": gross, "gross_imputed": F.isnull("published")})
        .filter("gross_price IS NOT NULL")
        .withColumn("tax_amount", difference("gross_price", "net_price"))
        .withColumn("vat_amount", difference("tax_amount", "excise"))
        .drop("published")
    )


def detect_tax_changes(staged_archive: DataFrame) -> DataFrame:
    """Return each VAT rate or excise duty that differs from the previous value in its series."""
    tax_exprs = {
        (
            product,
            tax,
        ): f"max(if({condition} AND {product}_{measure} >= 0, {product}_{measure}, NULL))"
        for product in PRODUCT_KEYS
        for tax, (measure, condition) in _TAX_SERIES.items()
    }
    aggregations = [
        F.expr(f"{expr} AS {product}_{tax}")
        for (product, tax), expr in tax_exprs.items()
    ]
    stack_args = ", ".join(
        f"'{product}', '{tax}', {product}_{tax}" for product, tax in tax_exprs
    )
    series = (
        staged_archive.dropna(subset=COUNTRY_DATE)
        .groupBy(*COUNTRY_DATE)
        .agg(*aggregations)
        .repartition("country_code")
        .selectExpr(
            *COUNTRY_DATE,
            f"stack({len(tax_exprs)}, {stack_args}) AS (product, tax, new_value)",
        )
        .filter("new_value IS NOT NULL")
    )
    series_keys = ["country_code", "product", "tax"]
    window = Window.partitionBy(*series_keys).orderBy("date")
    return series.select(
        *series_keys,
        "date",
        F.lag("date").over(window).alias("previous_date"),
        F.lag("new_value").over(window).alias("old_value"),
        "new_value",
    ).filter("new_value <> old_value")


def compute_tax_shares(country_prices: DataFrame) -> DataFrame:
    """Compute yearly net and gross price sums and the tax share, using dates that have both prices."""
    measures = stack_products(net="{}_wo_taxes", gross="{}_with_taxes")
    return (
        country_prices.select(
            "country_code", "country_name", F.year("date").alias("year"), measures
        )
        .filter("net > 0 AND gross > 0")
        .groupBy(
            "country_code", product_name().alias("product_name"), "year", "country_name"
        )
        .agg(
            F.count("*").alias("dates"),
            F.try_sum("net").alias("net_sum"),
            F.try_sum("gross").alias("gross_sum"),
        )
        .withColumn("tax_sum", difference("gross_sum", "net_sum"))
        .withColumn("tax_share", ratio("tax_sum", "gross_sum"))
        .drop("tax_sum")
    )


def archive_tax_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return archive prices in long format with their tax components, flagging imputed gross prices."""
    return compute_tax_breakdown(PriceModels.of(spark, source_dir).archive_as_published)


def tax_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the dates on which a country's VAT rate or excise duty changed in the archive."""
    return detect_tax_changes(PriceModels.of(spark, source_dir).staged_archive)


def tax_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the tax share of consumer prices per country, product and year, for archive and recent data."""
    return compute_tax_shares(PriceModels.of(spark, source_dir).country_prices)
