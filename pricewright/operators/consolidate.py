"""Consolidation: one table of all channel prices, season tiers, brand exclusions, archive rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.config import CARRY_OVERS, RunConfig
from pricewright.functions import lookup_key, select_by_rules
from pricewright.operators.catalog import union_segments
from pricewright.operators.channels import SEGMENT_KIND, SUMMARY_COLUMNS

CONSOLIDATED_COLUMNS = [
    "sku", "brand", "season", "last_season", "season_group", "co_status", "private_high",
    "pb_row1", "pb_im", "pb_ce", "pb_xsln1", "actual_gm_im", "available_qty", "eur_cost_price",
    "stock_on_hand", "actual_st", "coverage", "max_reduction", "new_margin", "tm_diff",
    "new_pb_IM", "new_pb_CE", "new_pb_XSLN1", "im_change", "protected", "online_com", "online_im",
]

# Exclusion tier of each channel: tier 0 blocks IM, 3 blocks CE, 2 blocks XSLN1.
EXCLUSION_CHANNELS = (("im_exc", 0, "new_pb_IM"), ("ce_exc", 3, "new_pb_CE"),
                      ("xs_exc", 2, "new_pb_XSLN1"))


def season_tier(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """``exc_tier_season``: '1', '2' or '3' when season or last season is the new, current or
    last season (tested in that order), else '4'. Exact comparisons; NULL matches nothing."""
    def either(season: str) -> Column:
        return (F.col("season") == season) | (F.col("last_season") == season)

    return df.withColumn("exc_tier_season", select_by_rules(
        [(either(cfg.new.season), F.lit("1")), (either(cfg.current.season), F.lit("2")),
         (either(cfg.last.season), F.lit("3"))], F.lit("4")))


def flag_brand_exclusions(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """``im_exc``, ``ce_exc``, ``xs_exc``: 'y' where the brand is excluded in its season tier.

    The row key is the tier followed by the lower-cased brand; an exclusion key is its rank as
    text followed by its brand as stored. Each channel is a left join to that channel's tier, so
    repeated exclusion rows repeat the row. The fixed exclusion list is broadcast after a size
    check.
    """
    keyed = exclusions.select(lookup_key(F.col("season_rank").cast("string"), F.col("brand")).alias("_k"),
                              "tier").where(F.col("_k").isNotNull())
    df = df.withColumn("_exc_key", lookup_key(F.col("exc_tier_season"), F.lower(F.col("brand"))))
    for flag, tier, _ in EXCLUSION_CHANNELS:
        dim = keyed.where(F.col("tier") == tier).select(F.col("_k").alias(f"_k_{flag}"),
                                                        F.lit("y").alias(flag))
        df = (df.join(dim, F.col("_exc_key") == F.col(f"_k_{flag}"), "left")
                .withColumn(flag, F.coalesce(F.col(flag), F.lit("n"))).drop(f"_k_{flag}"))
    return df.drop("_exc_key")


def apply_brand_exclusions(df: DataFrame) -> DataFrame:
    """Set each excluded channel's price to 0; ``im_change`` is not recomputed."""
    return df.withColumns({price: F.when(F.col(flag) == "n", F.col(price)).otherwise(F.lit(0.0))
                           for flag, _, price in EXCLUSION_CHANNELS})


def calculation_group(df: DataFrame, cfg: RunConfig) -> DataFrame:
    """Reporting label: carry-over status for carry-overs, else the new, current or last season
    name, else 'Old'."""
    season = F.col("season")
    named = season.isin(cfg.new.season, cfg.current.season, cfg.last.season)
    return df.withColumn("calculation_group", select_by_rules(
        [(F.col("season_group") == CARRY_OVERS, F.col("co_status")), (named, season)], F.lit("Old")))


def _published_columns(df: DataFrame) -> DataFrame:
    """Consolidated columns of a priced frame, each NULL on rows whose segment summary lacks it.

    The consolidated table is the union of the published segment summaries, so a column only
    some kinds of summary carry (such as ``max_reduction``, absent from the pace summaries) is
    NULL for the other segments. Masking by segment keeps one pass over the priced frame
    instead of one filtered copy per segment.
    """
    present = set(df.columns)
    cols = []
    for c in CONSOLIDATED_COLUMNS:
        segments = [seg for seg, kind in SEGMENT_KIND.items() if c in SUMMARY_COLUMNS[kind]]
        if c not in present or not segments:
            cols.append(F.lit(None).alias(c))
        elif len(segments) == len(SEGMENT_KIND):
            cols.append(F.col(c))
        else:
            cols.append(F.when(F.col("segment").isin(*segments), F.col(c)).alias(c))
    return df.select(*cols)


def consolidate_prices(seasonal_summary: DataFrame, carryover_summary: DataFrame,
                       exclusions: DataFrame, cfg: RunConfig) -> DataFrame:
    """All segment summaries in one table, with exclusions applied and a reporting group.

    Keeps rows with a positive current IM price. ``max_disc_b2b`` is NULL on every row: the
    summaries already exclude every promoted SKU, so a promotion lookup could never match.
    """
    df = union_segments(_published_columns(seasonal_summary), _published_columns(carryover_summary))
    df = df.where(F.col("pb_im") > 0).withColumn("max_disc_b2b", F.lit(None).cast("double"))
    df = flag_brand_exclusions(season_tier(df, cfg), exclusions)
    return calculation_group(apply_brand_exclusions(df), cfg)


def archive_prices(consolidated: DataFrame) -> DataFrame:
    """Archive rows: SKU and the three final prices, without rows whose IM price is 0."""
    return (consolidated.where(~F.col("new_pb_IM").eqNullSafe(0.0))
            .select("sku", F.col("new_pb_IM").alias("pb_im_arc"),
                    F.col("new_pb_CE").alias("pb_ce_arc"),
                    F.col("new_pb_XSLN1").alias("pb_xsln1_arc")))
