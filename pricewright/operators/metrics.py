"""Stock metrics: stock value, sell-through, margin, cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.config import RunConfig
from pricewright.functions import days_between, ieee_divide, nan_to_null
from pricewright.functions.compiled import per_config


def _stock_value() -> Column:
    return F.col("available_qty").cast("double") * F.col("eur_cost_price")


def _sell_through() -> Column:
    """The share of stock value sold, from the signed net movement value: sales are negative movements.

    Float division: no stock and no sales is missing.
    """
    n = F.coalesce(F.col("net_whs_value"), F.lit(0.0))
    return nan_to_null(ieee_divide(n, F.col("stock_on_hand") - n) * F.lit(-1.0))


def _gross_margin() -> Column:
    """IM margin; a zero IM price gives minus infinity."""
    return nan_to_null(F.lit(1.0) - ieee_divide("eur_cost_price", "pb_im"))


def _brand_cluster(reduced_brands: tuple[str, ...]) -> Column:
    if not reduced_brands:
        return F.lit("normal")
    names = [b.lower() for b in reduced_brands]
    return F.when(F.lower("brand").isin(*names), "reduced").otherwise("normal")


def ideal_margin(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """``ideal_tm``: the protected margin where ``protected`` is true, else the default."""
    return df.withColumn("ideal_tm", F.when(F.col("protected"), F.lit(cfg.protected_ideal_tm))
                         .otherwise(F.lit(cfg.default_ideal_tm)))


def stock_metrics(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Stock value, sell-through, IM margin and brand cluster; no row is added or dropped."""
    for stage in _metric_stages(cfg):
        df = df.withColumns(stage)
    return df


@per_config
def _metric_stages(cfg: RunConfig) -> list[dict[str, Column]]:
    return [
        {"stock_on_hand": _stock_value(), "actual_gm_im": _gross_margin(),
         "ff_brand_cluster": _brand_cluster(cfg.reduced_brands)},
        {"actual_st": _sell_through()},
    ]


def stock_coverage(df: DataFrame, calc_date: str, days_in_month: int = 30) -> DataFrame:
    """Weeks of stock cover from last month's movements (carry-overs).

    ``stock_qty_lm`` is the stock a month ago; ``availability`` the average days on sale, with
    receipts on sale since ``ops_day``; ``sales_velocity`` units per day; ``coverage`` weeks of
    stock at that pace. Float division, so stock with no sales has infinite cover; a missing
    receipt date leaves availability and cover missing.
    """
    qty = F.col("available_qty")
    received = F.col("received_lm")
    stock_lm = qty - received - F.col("returned_lm") + F.col("sold_lm")
    days = days_between(F.lit(calc_date).cast("date"), F.col("ops_day")).cast("double")
    df = df.withColumn("stock_qty_lm", stock_lm)
    df = df.withColumn("availability", ieee_divide(
        nan_to_null(F.col("stock_qty_lm") * F.lit(days_in_month) + received * days),
        F.col("stock_qty_lm") + received))
    df = df.withColumn("sales_velocity", ieee_divide("sold_lm", "availability"))
    return df.withColumn("coverage",
                         ieee_divide(ieee_divide(qty, "sales_velocity"), F.lit(7.0)))
