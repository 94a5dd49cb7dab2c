"""Reviews of a run's prices for the people who act on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.config import Market, RunConfig
from pricewright.functions import lookup_key, null_divide, parse_date_prefix
from pricewright.operators.catalog import fill_defaults, label_seasons
from pricewright.operators.channels import cap_at_net_list, channel_prices, margin_base_price
from pricewright.operators.consolidate import EXCLUSION_CHANNELS, season_tier
from pricewright.operators.joins import join_by_key
from pricewright.operators.metrics import stock_coverage, stock_metrics
from pricewright.operators.policies import revise_carryover, revise_seasonal_margins
from pricewright.operators.price_books import dedupe_price_book
from pricewright.operators.promos import promo_summary


def reseller_price_books(summary: DataFrame, markets: tuple[Market, ...]) -> DataFrame:
    """Reseller prices in long form: the highest new price per book and SKU, without empty ones."""
    amounts = F.array(*[F.struct(F.lit(m.reseller_book).alias("book"), F.col(f"{m.reseller_column}_new").alias("amount"))
                        for m in markets])
    return (summary.where(F.col("sku").isNotNull()).select("sku", F.inline(amounts)).where(F.col("amount").isNotNull())
            .groupBy("book", "sku").agg(F.max("amount").alias("amount")))


def price_book_update(new: DataFrame, price_books: DataFrame) -> DataFrame:
    """New price-book rows (``book``, ``sku``, ``amount``) beside the amount that the books hold now."""
    held = dedupe_price_book(price_books).withColumnRenamed("amount", "previous_amount")
    return (new.join(held, ["book", "sku"], "left")
            .select("book", "sku", "amount", "previous_amount",
                    (~F.col("amount").eqNullSafe(F.col("previous_amount"))).alias("changed")))


def sell_through_vs_goal(policy: DataFrame, cfg: RunConfig) -> DataFrame:
    """Per season and subcategory of the pace segments: how much stock sells slower than its goal to date.

    Rows count as behind once their selling start has passed. Subcategories are lower-cased, not trimmed.
    """
    rows = policy.where(F.col("segment").isin("new", "current"))
    started = F.col("adjusted_date") <= F.lit(cfg.calc_date).cast("date")
    behind = F.coalesce((F.col("actual_st") < F.col("target")) & started, F.lit(False))
    stock = F.col("stock_on_hand")
    moved = F.when(stock.isNotNull(), F.coalesce("net_whs_value", F.lit(0.0)))
    zero = F.lit(0.0)
    sums = rows.groupBy("season", F.lower("subcat").alias("subcat")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(behind).alias("rows_behind"),
        F.coalesce(F.sum(stock), zero).alias("stock_value"),
        F.coalesce(F.sum(F.when(behind, stock)), zero).alias("stock_behind"), F.coalesce(F.sum(moved), zero).alias("_moved"))
    return sums.select("season", "subcat", "rows", "rows_behind", "stock_value", "stock_behind",
                       null_divide(-F.col("_moved"), F.col("stock_value") - F.col("_moved")).alias("sell_through"))


def reseller_market_gaps(summary: DataFrame, markets: tuple[Market, ...]) -> DataFrame:
    """How far each row's reseller prices lie apart between markets, in EUR; only prices above 0 count.

    Among equal prices the market that ``markets`` names first is given.
    """
    def entries(sign: int) -> Column:
        found = [F.when(F.col(f"{m.reseller_column}_new") > 0, F.struct(
            F.round(F.col(f"{m.reseller_column}_new") / F.lit(float(m.fx)), 2).alias("eur"), F.lit(sign * i).alias("at"),
            F.lit(m.name).alias("market"))) for i, m in enumerate(markets)]
        return F.array(*found)

    low, high = F.array_min(entries(1)), F.array_max(entries(-1))
    return (summary.withColumns({"_low": low, "_high": high})
            .select("sku", F.col("_low.market").alias("low_market"), F.col("_low.eur").alias("low_eur"),
                    F.col("_high.market").alias("high_market"), F.col("_high.eur").alias("high_eur"),
                    (null_divide("_high.eur", "_low.eur") - 1).alias("gap")))


def _first_rule(rules: list[tuple[str, Column]]) -> Column:
    return F.coalesce(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in rules], F.lit("priced"))


def _outcomes(rows: DataFrame, promos: DataFrame, exclusions: DataFrame, cfg: RunConfig, seasonal: bool) -> DataFrame:
    """``sku``, ``outcome`` and ``new_pb_IM`` of rows that carry ``segment``, ``publishing_day`` and ``new_margin``."""
    blocked = (exclusions.where("tier = 0").select(lookup_key(F.col("season_rank").cast("string"), F.col("brand")).alias("_excluded"))
               .where("_excluded IS NOT NULL").distinct())
    rows = season_tier(rows if "last_season" in rows.columns else rows.withColumn("last_season", F.lit(None).cast("string")), cfg)
    rows = rows.join(blocked, lookup_key(F.col("exc_tier_season"), F.lower("brand")) == F.col("_excluded"), "left")
    rows = join_by_key(rows, promo_summary(promos).select("sku", "promo_rows"))
    rows = cap_at_net_list(channel_prices(rows, margin_base_price(), cfg), cfg)
    age = F.datediff(F.lit(cfg.calc_date).cast("date"), "publishing_day")
    rules = [
        ("future_season", F.lit(seasonal) & (F.col("season") == cfg.blocked_season)),
        ("restricted", F.col("season_group") == cfg.restricted_group),
        ("blocked_brand", F.col("brand").isin(*cfg.blocked_brands)),
        ("no_date", F.col("publishing_day").isNull()),
        ("too_new", age <= cfg.min_age_days),
        ("carryover_season", F.lit(seasonal) & (F.col("season") == cfg.carryover_season)),
        ("no_margin", F.col("segment").isin("last", "old") & F.col("new_margin").isNull()),
        ("promoted", F.col("promo_rows") > 0),
        ("no_current_price", ~F.coalesce(F.col("pb_im") > 0, F.lit(False))),
        ("excluded", F.col("_excluded").isNotNull()),
        ("no_price", F.coalesce(F.col("new_pb_IM"), F.lit(0.0)) == 0),
    ]
    return rows.select("sku", _first_rule(rules).alias("outcome"), "new_pb_IM").withColumn(
        "new_pb_IM", F.when(F.col("outcome") == "priced", F.col("new_pb_IM")))


def pricing_outcomes(products: DataFrame, carryovers: DataFrame, promos: DataFrame, exclusions: DataFrame,
                     cfg: RunConfig) -> DataFrame:
    """For every catalogue row the first rule that kept it from being priced, or its new IM price.

    All rows pass through the policies, also those that the run drops before, so the rules are tested on one
    scan of each export. A malformed date is an outcome here, not a failure.
    """
    seasonal = products.withColumn("publishing_day", parse_date_prefix("publishing_date", strict=False))
    seasonal = revise_seasonal_margins(stock_metrics(label_seasons(seasonal, cfg), cfg), cfg)
    held = fill_defaults(carryovers, {"received_lm": 0, "returned_lm": 0, "sold_lm": 0}).withColumns({
        "publishing_day": parse_date_prefix("publishing_date", strict=False),
        "ops_day": parse_date_prefix("avg_ops_date", strict=False)})
    held = stock_coverage(stock_metrics(held, cfg), cfg.calc_date, cfg.carryover.days_in_month)
    held = revise_carryover(held, cfg).withColumn("segment", F.lit("carryover"))
    parts = [_outcomes(rows, promos, exclusions, cfg, name == "products").select(F.lit(name).alias("source"), "*")
             for name, rows in (("products", seasonal), ("carryovers", held))]
    return parts[0].unionByName(parts[1])


def leaked_exclusions(consolidated: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Channel prices left open although an exclusion names the same brand in another spelling.

    Spellings are equal once lower-cased and freed of white space at both ends.
    """
    plain = lambda brand: F.lower(F.btrim(F.col(brand), F.lit(" \t\n\r\x0b\x0c")))
    channels = F.array(*[F.struct(F.lit(price.removeprefix("new_pb_")).alias("channel"), F.lit(tier).alias("tier"),
                                  F.col(flag).alias("flag"), F.col(price).alias("price"))
                         for flag, tier, price in EXCLUSION_CHANNELS])
    meant = exclusions.select(F.col("season_rank").cast("string").alias("exc_tier_season"), "tier",
                              plain("brand").alias("_brand")).dropna().distinct()
    return (consolidated.select("sku", "brand", "exc_tier_season", plain("brand").alias("_brand"), F.inline(channels))
            .where("flag = 'n'").join(meant, ["exc_tier_season", "tier", "_brand"], "left_semi")
            .select("sku", "brand", "exc_tier_season", "channel", "price"))


def compare_rules(priced: DataFrame, revise: Callable[[DataFrame, RunConfig], DataFrame], alternative: RunConfig,
                  rule: str) -> DataFrame:
    """One row with what ``alternative`` changes in the IM prices and stock value of ``priced`` rows.

    Each row is priced again in place, so repeated rows need no matching.
    """
    again = revise(priced.withColumnRenamed("new_pb_IM", "written"), alternative)
    again = cap_at_net_list(channel_prices(again, margin_base_price(), alternative), alternative)
    value = lambda price: F.coalesce(F.sum(F.col("available_qty") * F.col(price)), F.lit(0.0))
    return again.agg(F.lit(rule).alias("rule"), F.count(F.lit(1)).alias("rows"),
                     F.count_if(~F.col("written").eqNullSafe(F.col("new_pb_IM"))).alias("rows_changed"),
                     value("written").alias("value_written"), value("new_pb_IM").alias("value_alternative"))
