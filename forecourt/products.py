"""The product catalogue and the column names derived from it."""

from typing import NamedTuple


class Product(NamedTuple):
    key: str
    name: str
    units: str


# The six published products: column key, display name and pricing unit.
PRODUCTS = (
    Product("euro_super", "Euro-super 95", "1000L"),
    Product("diesel", "Automotive gas oil", "1000L"),
    Product("heating_gasoil", "Heating gas oil", "1000L"),
    Product("fueloil_sulfur_lt_1", "Fuel oil - Sulphur less than 1%", "t"),
    Product("fueloil_sulfur_ht_1", "Fuel oil - Sulphur higher than 1%", "t"),
    Product("lpg", "LPG - motor fuel", "1000L"),
)
PRODUCT_KEYS = [product.key for product in PRODUCTS]

# Column suffix for each tax side, keyed by the `taxes` flag: gross first, then net.
SIDES = {True: "with_taxes", False: "wo_taxes"}

PRICE_COLUMNS = [f"{key}_{side}" for side in SIDES.values() for key in PRODUCT_KEYS]
ARCHIVE_MEASURES = [
    f"{key}_{measure}"
    for key in PRODUCT_KEYS
    for measure in ("wo_taxes", "with_taxes", "vat", "excise")
]

# Numeric columns stored as strings in each era's raw tables.
ARCHIVE_NUMBERS = ["exchange_rate", *ARCHIVE_MEASURES]
RECENT_NUMBERS = ["exchange_rate", *PRODUCT_KEYS]
