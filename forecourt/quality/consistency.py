"""Consistency checks of the sources against each other, the tax formula and the country lookup."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.expressions import evaluate_once
from forecourt.functions.numbers import difference, exceeds_multiple, gross_price_sql
from forecourt.models.eras import COUNTRY_DATE, before_cutoff
from forecourt.models.graph import PriceModels
from forecourt.models.long_table import to_long_format
from forecourt.models.reshape import stack_products, get_product_attribute
from forecourt.models.sides import melt_sides


def reconcile_eras(
    archive_sides_df: DataFrame, recent_sides_df: DataFrame
) -> DataFrame:
    """Compare prices present in both the archive and recent sources, regardless of the era cutoff."""
    sides_df = archive_sides_df.unionByName(recent_sides_df).filter(
        "country_code IS NOT NULL"
    )
    archive_filter = "FILTER (WHERE archived)"
    recent_filter = "FILTER (WHERE NOT archived)"
    # The eras barely overlap. Literal bounds let Spark push the date filter down to both scans before parsing.
    bounds = sides_df.selectExpr(
        f"string(min(date) {recent_filter})", f"string(max(date) {archive_filter})"
    ).first()
    in_overlap = F.col("date").between(*[F.lit(bound).cast("date") for bound in bounds])
    return (
        melt_sides(sides_df.filter(in_overlap), [*COUNTRY_DATE, "taxes", "archived"])
        .groupBy(*COUNTRY_DATE, get_product_attribute("key").alias("product"), "taxes")
        .agg(
            F.expr(f"max(price) {archive_filter} AS old_price"),
            F.expr(f"max(price) {recent_filter} AS recent_price"),
        )
        .dropna()
        .withColumn("difference", difference("recent_price", "old_price"))
        .withColumn(
            "agrees", F.expr("coalesce(difference BETWEEN -0.01 AND 0.01, false)")
        )
        .withColumn("hidden_by_cutoff", ~before_cutoff())
    )


def find_formula_mismatches(staged_archive_df: DataFrame) -> DataFrame:
    """Return published gross prices more than 1% off the tax formula, in their original currency."""
    id_columns = ["bulletin_number", *COUNTRY_DATE, "price_in_euros"]
    measures = stack_products(
        net="{}_wo_taxes",
        published_gross="{}_with_taxes",
        vat="{}_vat",
        excise="{}_excise",
    )
    # A mismatch must be above or below both tolerance bounds, since a negative expected price swaps them.
    bounds = [Fraction(99, 100), Fraction(101, 100)]
    is_above = [
        exceeds_multiple("published_gross", bound, "expected_gross") for bound in bounds
    ]
    is_below = [
        exceeds_multiple("expected_gross", 1 / bound, "published_gross")
        for bound in bounds
    ]
    return (
        staged_archive_df.select(*id_columns, measures)
        .filter("published_gross IS NOT NULL")
        .withColumn(
            "expected_gross",
            evaluate_once(F.expr(gross_price_sql("net", "excise", "vat"))),
        )
        .filter("published_gross <> expected_gross")
        .filter((is_above[0] & is_above[1]) | (is_below[0] & is_below[1]))
        .select(*id_columns, "product", "published_gross", "expected_gross")
        .withColumn("difference", difference("published_gross", "expected_gross"))
    )


def audit_currency_labels(
    labelled_sides_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Count long-table rows labelled with the wrong currency for their year, by country, year and label."""
    lookup_df = countries_df.selectExpr(
        "country_code", "currency_code AS home_currency", "euro_year"
    )
    expected_code = F.expr("if(euro_year <= year(date), 'EUR', home_currency)")
    # All prices in a tax-side row share one label, so filter to mismatches before unpivoting.
    mislabelled_df = labelled_sides_df.join(lookup_df, "country_code").filter(
        F.col("currency_code") != expected_code
    )
    daily_counts_df = (
        to_long_format(mislabelled_df)
        .groupBy("country_code", "date", "currency_code")
        .count()
    )
    return (
        daily_counts_df.join(lookup_df, "country_code")
        .groupBy(
            "country_code",
            F.year("date").alias("year"),
            "currency_code",
            expected_code.alias("expected_code"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def era_overlap_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile archive and recent prices for the weeks covered by both sources."""
    models = PriceModels.of(spark, source_dir)
    return reconcile_eras(models.archive_sides, models.recent_sides)


def gross_formula_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate archive gross prices against the formula used to fill missing values."""
    return find_formula_mismatches(PriceModels.of(spark, source_dir).staged_archive)


def currency_label_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find long-table rows whose currency label is inconsistent with the country's euro adoption year."""
    models = PriceModels.of(spark, source_dir)
    return audit_currency_labels(models.labelled_sides, models.countries)
