"""Declared schemas of the run's input tables.

Exports are read by column name and cast to these types, never bound by position, so a reordered
or widened export still loads correctly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_S, _D, _L, _I = StringType(), DoubleType(), LongType(), IntegerType()

_CATALOGUE_HEAD = (("sku", _S), ("product_name", _S), ("brand", _S), ("season", _S))
_CATALOGUE_STOCK = (
    ("publishing_date", _S), ("available_qty", _L), ("eur_cost_price", _D), ("net_whs_value", _D),
    ("pb_im", _D), ("pb_ce", _D), ("pb_xsln1", _D), ("pb_row1", _D), ("pb_gb", _D),
    ("private_high", _S), ("private_medium", _S), ("public_high", _S), ("public_medium", _S),
    ("online_com", _S), ("online_im", _S),
)

PRODUCTS = _schema(*_CATALOGUE_HEAD, ("season_group", _S), ("subcat", _S), ("subcat_merch", _S),
                   *_CATALOGUE_STOCK)

CARRYOVERS = _schema(*_CATALOGUE_HEAD, ("last_season", _S), ("season_group", _S), ("co_status", _S),
                     *_CATALOGUE_STOCK, ("received_lm", _L), ("returned_lm", _L), ("sold_lm", _L),
                     ("avg_ops_date", _S))

PRICE_BOOKS = _schema(("book", _S), ("sku", _S), ("amount", _D), ("currency", _S), ("brand", _S),
                      ("updated_at", TimestampType()))

PROMOS = _schema(("sku", _S), ("max_disc_b2b", _D), ("max_disc_private", _D), ("chameleon_flag", _S),
                 ("row_seq", _L))

PROMO_EXCLUSIONS = _schema(("sku", _S), ("added_on", DateType()))

PRICE_ARCHIVE = _schema(("sku", _S), ("pb_im_arc", _D), ("pb_ce_arc", _D), ("pb_xsln1_arc", _D),
                        ("calc_date", DateType()))

BRAND_EXCLUSIONS = _schema(("brand", _S), ("season_rank", _I), ("tier", _I),
                           ("updated_at", TimestampType()))

VARIABLE_COSTS = _schema(("price_column", _S), ("total", _D), ("row_seq", _L))

PROTECTED_SUBCATEGORIES = _schema(("brand_subcat", _S), ("protected", BooleanType()))

TABLES: dict[str, StructType] = {
    "products": PRODUCTS,
    "carryovers": CARRYOVERS,
    "price_books": PRICE_BOOKS,
    "promos": PROMOS,
    "promo_exclusions": PROMO_EXCLUSIONS,
    "price_archive": PRICE_ARCHIVE,
    "brand_exclusions": BRAND_EXCLUSIONS,
    "variable_costs": VARIABLE_COSTS,
    "protected_subcategories": PROTECTED_SUBCATEGORIES,
}
