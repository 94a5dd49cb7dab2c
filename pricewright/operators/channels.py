"""Channel prices: from a target margin (or a promotion) to IM, CE and XSLN1 prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.config import RestrictedOverride, RunConfig
from pricewright.functions import ieee_divide, keep_if, nan_to_null, null_divide, round_half_up
from pricewright.operators.joins import distinct_keys, join_by_key
from pricewright.operators.promos import promo_summary, repeat_rows

# Columns every segment summary carries, in order.
SUMMARY_HEAD = ["sku", "brand", "ff_brand_cluster", "season", "season_group"]
SUMMARY_PRICES = ["online_com", "online_im", "pb_im", "pb_ce", "pb_xsln1", "pb_row1", "pb_gb",
                  "actual_gm_im", "available_qty", "stock_on_hand", "actual_st", "eur_cost_price"]
SUMMARY_TAIL = ["new_margin", "tm_diff", "in_promo", "promo_exc", "new_pb_IM", "new_pb_CE",
                "new_pb_XSLN1", "im_change"]

# Extra columns of each kind of summary, in the order they appear.
SUMMARY_COLUMNS = {
    "pace": (SUMMARY_HEAD + ["protected"] + SUMMARY_PRICES
             + ["online_weeks", "target", "eos_tm", "goal_perc_st_weekly", "weeks_behind_st",
                "tm_reduction"] + SUMMARY_TAIL),
    "ladder": (SUMMARY_HEAD + ["private_high"] + SUMMARY_PRICES
               + ["calculated_tm", "max_reduction"] + SUMMARY_TAIL),
    "carryover": (SUMMARY_HEAD + ["last_season", "co_status", "private_high"] + SUMMARY_PRICES
                  + ["coverage", "calculated_tm", "max_reduction"] + SUMMARY_TAIL),
}
SEGMENT_KIND = {"new": "pace", "current": "pace", "last": "ladder", "old": "ladder",
                "carryover": "carryover"}


def margin_base_price(margin: str = "new_margin") -> Column:
    """Cost-plus price at the target margin: ``cost / (1 - margin)``, NULL on a zero divisor."""
    return null_divide(F.col("eur_cost_price"), F.lit(1.0) - F.col(margin))


def promo_base_price(discount: str, cfg: RunConfig) -> Column:
    """Promotion price: net list price less the reseller discount."""
    return nan_to_null(null_divide(F.col("pb_row1"), F.lit(cfg.vat)) * (F.lit(1.0) - F.col(discount)))


def channel_prices(df: DataFrame, base: Column, cfg: RunConfig) -> DataFrame:
    """IM and XSLN1 are the rounded base; CE adds a surcharge by band of the unrounded base."""
    df = df.withColumn("_base", base)
    b = F.col("_base")
    ce = F.when(b < cfg.ce_band_limit, round_half_up(b * cfg.ce_low_factor + cfg.ce_low_add, 0)) \
          .otherwise(round_half_up(b * 1.0 + cfg.ce_high_add, 0))
    return df.withColumns({"new_pb_IM": round_half_up(b, 0), "new_pb_CE": ce,
                           "new_pb_XSLN1": round_half_up(b, 0)}).drop("_base")


def cap_at_net_list(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Cap the IM price alone at ``pb_row1 / vat``, unrounded; a missing list price makes IM NULL."""
    cap = F.col("pb_row1") / F.lit(cfg.vat)
    return df.withColumn("new_pb_IM", keep_if(F.col("new_pb_IM") < cap, "new_pb_IM", cap))


def price_change(df: DataFrame) -> DataFrame:
    """``im_change = new_pb_IM / pb_im - 1`` with float division."""
    return df.withColumn("im_change", nan_to_null(ieee_divide("new_pb_IM", "pb_im") - F.lit(1.0)))


def filter_valid_margin(df: DataFrame, segments: tuple[str, ...] = ("last", "old")) -> DataFrame:
    """Rows of the ladder segments need a revised margin; other segments pass unchanged.

    Infinite margins are kept (they price at 0 and leave the consolidated table through its
    positive-price filter); only missing margins drop. Uses the policy's ``margin_known`` flag.
    """
    if "segment" not in df.columns or "margin_known" not in df.columns:
        return df
    return df.where(~F.col("segment").isin(*segments) | F.col("margin_known"))


def price_segment(policy_output: DataFrame, promos: DataFrame, promo_exclusions: DataFrame,
                  cfg: RunConfig) -> DataFrame:
    """Segment summary rows: promoted SKUs dropped, prices from the revised margin, IM capped.

    Promoted SKUs are removed before pricing (an anti join), so their promotion prices are never
    computed here; ``in_promo`` is therefore ``N`` on every row. ``promo_exc`` flags SKUs on the
    promotion exclusion list. Last- and old-season rows without a revised margin drop. All
    columns of the input are kept.
    """
    df = filter_valid_margin(policy_output)
    df = join_by_key(df, promo_summary(promos).select("sku"), how="left_anti")
    excluded = distinct_keys(promo_exclusions).withColumn("_excluded", F.lit(True))
    df = (join_by_key(df, excluded)
            .withColumns({"in_promo": F.lit("N"),
                          "promo_exc": F.when(F.col("_excluded"), "Y").otherwise("N")})
            .drop("_excluded"))
    df = channel_prices(df, margin_base_price(), cfg)
    return price_change(cap_at_net_list(df, cfg))


def segment_summary(priced: DataFrame, segment: str) -> DataFrame:
    """The published columns of one segment's summary."""
    rows = priced.where(F.col("segment") == segment) if "segment" in priced.columns else priced
    return rows.select(*SUMMARY_COLUMNS[SEGMENT_KIND[segment]])


def promo_prices(rows: DataFrame, promos: DataFrame, cfg: RunConfig) -> DataFrame:
    """Channel prices of promoted rows from list price and the first promotion discount.

    Each row whose SKU has promotion rows appears once per promotion row; no IM cap applies.
    """
    summary = promo_summary(promos).select("sku", "promo_rows",
                                           F.col("first_disc_b2b").alias("max_disc_b2b"))
    df = repeat_rows(rows.join(summary, "sku", "inner"), "promo_rows").drop("promo_rows")
    return channel_prices(df, promo_base_price("max_disc_b2b", cfg), cfg)


def restricted_price_override(df: DataFrame, rule: RestrictedOverride = RestrictedOverride(),
                              prices: dict[str, str] | None = None) -> DataFrame:
    """Replace deeply discounted restricted-category prices by a share of list price.

    A price is kept when its discount from ``pb_row1`` is under ``rule.share`` or the row's group
    is not ``rule.label``; otherwise it becomes ``round(pb_row1 * share)`` (plus ``ce_add`` for CE).
    An unknown test takes the replacement. ``prices`` maps output column to channel
    (``im``, ``ce`` or ``xsln1``).
    """
    prices = prices or {"new_pb_IM": "im", "new_pb_CE": "ce", "new_pb_XSLN1": "xsln1"}
    row1 = F.col("pb_row1")
    outside = F.col("season_group") != F.lit(rule.label)
    out = {}
    for column, channel in prices.items():
        price = F.col(column)
        keep = (F.lit(1.0) - null_divide(price, row1) < F.lit(rule.share)) | outside
        add = rule.ce_add if channel == "ce" else 0.0
        out[column] = F.when(keep, price).otherwise(round_half_up(row1 * rule.share + add, 0))
    return df.withColumns(out)
