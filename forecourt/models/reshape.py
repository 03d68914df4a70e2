"""Unpivot product columns to one row per product in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.products import PRODUCT_KEYS, PRODUCTS


def get_product_attribute(attribute: str) -> Column:
    """Look up a product's `key`, `name` or `units` by the catalogue index in the `position` column."""
    values = ", ".join(f"'{getattr(product, attribute)}'" for product in PRODUCTS)
    return F.expr(f"elt(position + 1, {values})")


def product_name() -> Column:
    """Map the key in the `product` column to its display name."""
    cases = " ".join(
        f"WHEN '{product.key}' THEN '{product.name}'" for product in PRODUCTS
    )
    return F.expr(f"CASE product {cases} END")


def melt_products(wide_df: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the six product columns into `product` and `price`, dropping null prices.

    Unlike `unpivot`, a generator expression lets Spark retain the input's partitioning information.
    """
    return wide_df.select(*id_columns, stack_products(price="{}")).filter(
        "price IS NOT NULL"
    )


def stack_products(**templates: str) -> Column:
    """Unpivot into six rows with `product` and one column per SQL template, where `{}` is the product key.

    For example, `stack_products(net="{}_wo_taxes", gross="{}_with_taxes")`.
    """
    return stack_columns("product", {key: key for key in PRODUCT_KEYS}, templates)


def stack_columns(
    label_column: str, base_names: Mapping[int | str, str], templates: Mapping[str, str]
) -> Column:
    """Build a `stack` expression with one labelled row per base name, substituted for `{}` in each SQL template."""
    stack_args = ", ".join(
        ", ".join(
            [
                repr(label),
                *[template.replace("{}", base_name) for template in templates.values()],
            ]
        )
        for label, base_name in base_names.items()
    )
    return F.expr(f"stack({len(base_names)}, {stack_args})").alias(
        label_column, *templates
    )
