"""Small invented catalogue rows for tests, with every input column present."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewright import schemas
from pricewright.sources.tables import PricingInputs

SEASONAL_DEFAULTS = dict(
    sku="T-1", product_name="test item", brand="Test Brand", season="AW25",
    season_group="3. Seasonal", subcat="Coats", subcat_merch="Ready To Wear",
    publishing_date="2025-09-15T00:00:00", available_qty=8, eur_cost_price=100.0,
    net_whs_value=-200.0, pb_im=200.0, pb_ce=215.0, pb_xsln1=200.0, pb_row1=366.0, pb_gb=314.0,
    private_high="No", private_medium="No", public_high="No", public_medium="No",
    online_com="Y", online_im="N",
)

CARRYOVER_DEFAULTS = dict(
    sku="C-1", product_name="test carry-over", brand="Test Brand", season="CO", last_season="SS25",
    season_group="1. Carry-Overs", co_status="Existing CO", publishing_date="2025-01-10T00:00:00",
    available_qty=10, eur_cost_price=100.0, net_whs_value=0.0, pb_im=200.0, pb_ce=215.0,
    pb_xsln1=200.0, pb_row1=366.0, pb_gb=314.0, private_high="No", private_medium="No",
    public_high="No", public_medium="No", online_com="Y", online_im="N", received_lm=0,
    returned_lm=0, sold_lm=0, avg_ops_date="2026-01-20",
)


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def products(spark: SparkSession, *changes: dict) -> DataFrame:
    return frame(spark, "products", [{**SEASONAL_DEFAULTS, **c} for c in changes])


def carryovers(spark: SparkSession, *changes: dict) -> DataFrame:
    return frame(spark, "carryovers", [{**CARRYOVER_DEFAULTS, **c} for c in changes])


def inputs(spark: SparkSession, **tables: DataFrame) -> PricingInputs:
    """Inputs with the given tables and empty ones for the rest."""
    frames = {name: frame(spark, name, []) for name in schemas.TABLES}
    frames.update(tables)
    return PricingInputs(**frames)
