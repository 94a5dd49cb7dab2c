"""The weekly pricing run as one lazy plan per output.

``run_pricing`` declares every output table of a run from the input tables. Seasonal rows of all
four segments share one scan and one policy pass; carry-overs have their own. Nothing executes
until an output is written or collected, and nothing is collected to the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.config import RunConfig
from pricewright.operators.catalog import carryover_intake, catalogue_intake, union_segments
from pricewright.operators.channels import price_segment, segment_summary
from pricewright.operators.consolidate import archive_prices, consolidate_prices
from pricewright.operators.lookups import tag_protected
from pricewright.operators.metrics import ideal_margin, stock_coverage, stock_metrics
from pricewright.operators.policies import (
    ratchet_to_archive,
    revise_carryover,
    revise_seasonal_margins,
)
from pricewright.operators.price_books import attach_price_books, widen_price_books
from pricewright.operators.resellers import (
    RESELLER_INPUT,
    reseller_eligibility,
    reseller_prices,
    reseller_summary_columns,
    reseller_target_margin,
)
from pricewright.sources.tables import PricingInputs

SEGMENT_NAMES = ("new", "current", "last", "old", "carryover")


def seasonal_policy(inputs: PricingInputs, cfg: RunConfig) -> DataFrame:
    """Seasonal catalogue rows with metrics, protection tags and revised margins (all segments)."""
    df = stock_metrics(catalogue_intake(inputs.products, cfg), cfg)
    df = ideal_margin(tag_protected(df, inputs.protected_subcategories), cfg)
    return revise_seasonal_margins(df, cfg)


def carryover_policy(inputs: PricingInputs, cfg: RunConfig,
                     previous_archive_date: str | Column | None = None) -> DataFrame:
    """Carry-over rows with metrics, cover and revised margins.

    With ``cfg.ratchet_carryovers`` the IM price is first held at the archived price of
    ``previous_archive_date`` when that was lower.
    """
    df = carryover_intake(inputs.carryovers, cfg)
    if cfg.ratchet_carryovers:
        df = ratchet_to_archive(df, inputs.price_archive, previous_archive_date,
                                cfg.ratchet_missing_price)
    df = stock_coverage(stock_metrics(df, cfg), cfg.calc_date, cfg.carryover.days_in_month)
    return revise_carryover(df, cfg).withColumn("segment", F.lit("carryover"))


class PricingRun:
    """Every output table of one run, each declared lazily on first use.

    A job that needs one summary only plans that summary; outputs that share inputs share the
    same DataFrames, so one action over several outputs reuses their common subplans.
    """

    def __init__(self, inputs: PricingInputs, cfg: RunConfig = RunConfig(),
                 previous_archive_date: str | Column | None = None):
        self.inputs = inputs
        self.cfg = cfg
        self.previous_archive_date = previous_archive_date

    @cached_property
    def seasonal_detail(self) -> DataFrame:
        return seasonal_policy(self.inputs, self.cfg)

    @cached_property
    def carryover_detail(self) -> DataFrame:
        return carryover_policy(self.inputs, self.cfg, self.previous_archive_date)

    @cached_property
    def seasonal_priced(self) -> DataFrame:
        return price_segment(self.seasonal_detail, self.inputs.promos, self.inputs.promo_exclusions,
                             self.cfg)

    @cached_property
    def carryover_priced(self) -> DataFrame:
        return price_segment(self.carryover_detail, self.inputs.promos,
                             self.inputs.promo_exclusions, self.cfg)

    @cached_property
    def consolidated(self) -> DataFrame:
        return consolidate_prices(self.seasonal_priced, self.carryover_priced,
                                  self.inputs.brand_exclusions, self.cfg)

    @cached_property
    def reseller_detail(self) -> DataFrame:
        return reseller_run(self.seasonal_detail, self.carryover_detail, self.inputs, self.cfg)

    @cached_property
    def reseller_summary(self) -> DataFrame:
        return self.reseller_detail.select(*reseller_summary_columns(self.cfg))

    @cached_property
    def archive(self) -> DataFrame:
        return archive_prices(self.consolidated)

    def materialize(self, root: str) -> "PricingRun":
        """Write what several outputs share once under the new folder ``root`` and return a run that reads it back.

        Publishing many outputs from the written tables scans the exports and joins the promotions once
        instead of once per output, and cuts the lineage so a lost executor never recomputes the policies
        from the sources.
        """
        spark = self.inputs.products.sparkSession
        out = PricingRun(self.inputs, self.cfg, self.previous_archive_date)
        for name in ("seasonal_detail", "carryover_detail", "seasonal_priced", "carryover_priced",
                     "reseller_detail", "consolidated"):
            getattr(out, name).write.parquet(f"{root}/{name}")
            out.__dict__[name] = spark.read.parquet(f"{root}/{name}")
        return out

    def summary(self, segment: str) -> DataFrame:
        """Published summary of ``segment`` (new, current, last, old or carryover)."""
        priced = self.carryover_priced if segment == "carryover" else self.seasonal_priced
        return segment_summary(priced, segment)

    def detail(self, segment: str) -> DataFrame:
        """Policy detail of ``segment``, every intermediate column included."""
        if segment == "carryover":
            return self.carryover_detail
        return self.seasonal_detail.where(F.col("segment") == segment)


def reseller_run(seasonal: DataFrame, carryover: DataFrame, inputs: PricingInputs,
                 cfg: RunConfig) -> DataFrame:
    """Reseller detail from the policy outputs (before channel pricing) of the chosen segments."""
    parts = []
    seasonal_segments = [s for s in cfg.reseller_segments if s != "carryover"]
    if seasonal_segments:
        parts.append(seasonal.where(F.col("segment").isin(*seasonal_segments)).select(*RESELLER_INPUT))
    if "carryover" in cfg.reseller_segments:
        parts.append(carryover.select(*RESELLER_INPUT))
    rows = reseller_eligibility(union_segments(*parts), inputs.promos, cfg)
    rows = reseller_target_margin(
        rows.select("sku", "season", "season_group", "eur_cost_price", "new_margin", "max_reduction"),
        cfg)
    rows = attach_price_books(rows, widen_price_books(inputs.price_books))
    return reseller_prices(rows, inputs.variable_costs, cfg)


def run_pricing(inputs: PricingInputs, cfg: RunConfig = RunConfig(),
                previous_archive_date: str | Column | None = None) -> PricingRun:
    """Declare the whole weekly run."""
    return PricingRun(inputs, cfg, previous_archive_date)
