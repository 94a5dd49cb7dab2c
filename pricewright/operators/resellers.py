"""Reseller (wholesale) prices in nine markets from a target contribution margin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.config import Market, RunConfig
from pricewright.functions import (
    contains_marker,
    days_between,
    nan_to_null,
    null_divide,
    round_half_up,
    strict_greatest,
    strict_least,
)
from pricewright.functions.compiled import per_config
from pricewright.operators.promos import promo_summary, repeat_rows
from pricewright.operators.joins import join_by_key

RESELLER_INPUT = ["sku", "season", "season_group", "publishing_day", "private_high",
                  "private_medium", "public_high", "public_medium", "eur_cost_price", "new_margin",
                  "max_reduction"]


def reseller_eligibility(df: DataFrame, promos: DataFrame, cfg: RunConfig) -> DataFrame:
    """Rows eligible for reseller prices.

    A row drops when its sale flags contain the sale marker, when it is at most
    ``min_age_days`` old, or when a promotion row gives it a positive reseller discount. A SKU
    appears once per promotion row without a positive discount, or once if it has none.
    """
    on_sale = contains_marker(["private_high", "private_medium", "public_high"],
                              cfg.reseller_sale_marker, cfg.reseller_flags_null_masks)
    age = days_between(F.lit(cfg.calc_date).cast("date"), F.col("publishing_day"))
    too_new = F.coalesce(age <= cfg.min_age_days, F.lit(False))
    kept = df.where(~on_sale & ~too_new)
    counts = promo_summary(promos).select("sku", "promo_rows", "unpromoted_rows")
    kept = join_by_key(kept, counts).withColumn(
        "_times", F.when(F.col("promo_rows").isNull(), F.lit(1)).otherwise(F.col("unpromoted_rows")))
    return repeat_rows(kept, "_times").drop("_times", "promo_rows", "unpromoted_rows")


def reseller_target_margin(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """``target_cm = new_margin - offset``; the step limit becomes unsigned."""
    return df.withColumns({
        "target_cm": nan_to_null(F.col("new_margin") - F.lit(cfg.reseller_margin_offset)),
        "max_reduction": F.abs(F.col("max_reduction")),
    })


def variable_cost_lookup(costs: DataFrame, markets: tuple[Market, ...]) -> DataFrame:
    """Variable cost share per market: the first row (smallest ``row_seq``) of its exact key."""
    spark = costs.sparkSession
    keys = spark.createDataFrame([(m.name, m.cost_key) for m in markets],
                                 "market string, price_column string")
    firsts = (costs.where(F.col("price_column").isin(*[m.cost_key for m in markets]))
              .groupBy("price_column").agg(F.min_by("total", "row_seq").alias("total")))
    return keys.join(firsts, "price_column", "left").select("market", "price_column", "total")


def variable_cost_shares(costs: DataFrame, markets: tuple[Market, ...]) -> Column:
    """Map from cost key to variable cost share, as one scalar subquery.

    The lookup is filtered to the markets' keys and reduced to one row per key, so the map holds
    at most ``len(markets)`` entries; it is computed once per query and inlined as a constant.
    """
    keys = [m.cost_key for m in markets]
    per_key = (costs.where(F.col("price_column").isin(*keys)).groupBy("price_column")
               .agg(F.min_by("total", "row_seq").alias("total")))
    return per_key.agg(F.map_from_entries(F.collect_list(F.struct("price_column", "total")))).scalar()


def _market_price(m: Market, cfg: RunConfig) -> Column:
    cost = F.col("eur_cost_price") * F.lit(m.fx)
    ab, retail = F.col(m.reseller_column), F.col(m.retail_column)
    cap = nan_to_null(F.lit(1.0) - null_divide(cost, ab)) - F.col("max_reduction")
    target_price = null_divide(cost, F.lit(1.0) - (F.col("target_cm") - F.col(f"_vc_{m.name}")))
    step_price = null_divide(cost, F.lit(1.0) - cap)
    capped = strict_least(retail * F.lit(cfg.reseller_retail_share),
                          strict_greatest(target_price, step_price))
    return round_half_up(F.when(ab > 0, capped).otherwise(target_price), 0)


@per_config
def _reseller_stages(cfg: RunConfig) -> list[dict[str, Column]]:
    prices = {f"{m.reseller_column}_new": _market_price(m, cfg) for m in cfg.markets}
    ratios = {}
    for m in cfg.markets:
        new = F.col(f"{m.reseller_column}_new")
        ratios[f"{m.reseller_column}_diff"] = round_half_up(
            nan_to_null(F.lit(1.0) - null_divide(new, F.col(m.reseller_column))), 2)
        ratios[f"{m.reseller_column}_disc"] = round_half_up(
            nan_to_null(F.lit(1.0) - null_divide(new, F.col(m.retail_column))), 2)
    return [prices, ratios]


def reseller_prices(df: DataFrame, costs: DataFrame, cfg: RunConfig) -> DataFrame:
    """New reseller price, reduction and discount in each market.

    Needs ``eur_cost_price``, ``target_cm``, an unsigned ``max_reduction`` and the wide price
    book columns. Per market ``m`` with cost ``c`` in market currency and current reseller
    price ``ab``: the price reaching the target margin (after the market's variable cost) and
    the lowest price one step may reach; with a current price the higher of the two, capped at a
    share of retail, else the target price. SQL division and rounding throughout.
    """
    df = df.withColumn("_vc_shares", variable_cost_shares(costs, cfg.markets))
    df = df.withColumns({f"_vc_{m.name}": F.try_element_at(F.col("_vc_shares"), F.lit(m.cost_key))
                         for m in cfg.markets}).drop("_vc_shares")
    for stage in _reseller_stages(cfg):
        df = df.withColumns(stage)
    return df.drop(*[f"_vc_{m.name}" for m in cfg.markets])


def reseller_summary_columns(cfg: RunConfig, mirror: str = "hk") -> list[Column]:
    """Published reseller columns; the HK price is mirrored as ``lnbx_new``."""
    names = [m.reseller_column for m in cfg.markets]
    mirror_col = next(m.reseller_column for m in cfg.markets if m.name == mirror)
    return ([F.col(c) for c in ["sku", "season", "season_group", "eur_cost_price", "new_margin",
                                "max_reduction", "target_cm"]]
            + [F.col(f"{n}_new") for n in names]
            + [F.col(f"{mirror_col}_new").alias("lnbx_new")]
            + [F.col(f"{n}_diff") for n in names]
            + [F.col(f"{n}_disc") for n in names])
