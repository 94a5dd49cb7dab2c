"""Jobs of the weekly run, each a function of ``(spark, tables_dir)`` returning a DataFrame.

``tables_dir`` holds the input tables as ``<name>.parquet``. Jobs that publish a table (snapshots,
the archive, quarantine) write it under the session's work folder (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.config import RestrictedOverride, RunConfig
from pricewright.functions import parse_date_prefix
from pricewright.operators import history, quality, reviews
from pricewright.operators.catalog import (
    carryover_intake as intake_carryovers,
    catalogue_intake as intake_products,
    union_segments,
)
from pricewright.operators.channels import (
    cap_at_net_list,
    channel_prices,
    margin_base_price,
    price_change,
    promo_prices,
    restricted_price_override as override_restricted,
)
from pricewright.operators.consolidate import (
    calculation_group as label_calculation_group,
    flag_brand_exclusions,
    season_tier as label_season_tier,
)
from pricewright.operators.joins import distinct_keys
from pricewright.operators.lookups import tag_protected
from pricewright.operators.metrics import ideal_margin, stock_coverage as cover
from pricewright.operators.metrics import stock_metrics as metrics
from pricewright.operators.policies import (
    previous_run_date,
    ratchet_to_archive,
    revise_carryover,
    revise_seasonal_margins,
    seasonal_start_date,
)
from pricewright.operators.price_books import (
    approx_amount_quantiles as amount_quantiles,
    approx_distinct_skus_per_book as distinct_skus_per_book,
    attach_price_books,
    dedupe_price_book,
    price_book_coverage as book_coverage,
    widen_price_books,
)
from pricewright.operators.promos import exclude_promoted, first_promo_discount as first_discount
from pricewright.operators.promos import promo_flags as flag_promos
from pricewright.operators.promos import promos_as_used
from pricewright.operators.resellers import reseller_prices, variable_cost_lookup as cost_lookup
from pricewright.plans.weekly_run import SEGMENT_NAMES, PricingRun, run_pricing
from pricewright.session import output_dir
from pricewright.sources.publishing import Publication
from pricewright.sources.sinks import read_dated, write_archive, write_dated
from pricewright.sources.tables import PricingInputs, load_inputs

DEFAULT = RunConfig()


def _inputs(spark: SparkSession, tables_dir: str) -> PricingInputs:
    return load_inputs(spark, tables_dir)


def _run(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT) -> PricingRun:
    return run_pricing(_inputs(spark, tables_dir), cfg)


def _both_catalogues(inputs: PricingInputs) -> DataFrame:
    """Every row of both catalogue exports, with ``source``."""
    return union_segments(inputs.products.withColumn("source", F.lit("products")),
                          inputs.carryovers.withColumn("source", F.lit("carryovers")))


def _catalogue_skus(inputs: PricingInputs) -> DataFrame:
    return distinct_keys(union_segments(inputs.products.select("sku"), inputs.carryovers.select("sku")))


# Intake ---------------------------------------------------------------------------------------

def catalogue_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal export as the run prices it, with parsed publishing day and season segment."""
    df = intake_products(_inputs(spark, tables_dir).products, DEFAULT)
    return df.select("sku", "brand", "season", "season_group", "subcat", "subcat_merch",
                     "publishing_day", "available_qty", "eur_cost_price", "net_whs_value", "pb_im",
                     "pb_row1", "segment")


def carryover_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry-over export as the run prices it, with parsed dates and filled movements."""
    df = intake_carryovers(_inputs(spark, tables_dir).carryovers, DEFAULT)
    return df.select("sku", "brand", "season", "last_season", "season_group", "co_status",
                     "publishing_day", "available_qty", "eur_cost_price", "pb_im", "received_lm",
                     "returned_lm", "sold_lm", "ops_day")


def catalogue_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts of both exports; rows with no SKU or a bad date go to quarantine."""
    inputs = _inputs(spark, tables_dir)
    out = output_dir(spark, "quarantine", tables_dir)
    parts = [("products", inputs.products), ("carryovers", inputs.carryovers)]
    Publication(spark, out).publish({name: quality.quarantine_rows(df, name, DEFAULT.calc_date) for name, df in parts})
    return union_segments(*[quality.validation_counts(df, name, DEFAULT.calc_date, DEFAULT.min_age_days)
                            for name, df in parts])


def duplicate_sku_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs delivered on several rows of an export, and whether those rows disagree."""
    inputs = _inputs(spark, tables_dir)
    return union_segments(quality.duplicate_sku_report(inputs.products, "products"),
                          quality.duplicate_sku_report(inputs.carryovers, "carryovers"))


# Metrics and policies -------------------------------------------------------------------------

def stock_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock value, sell-through, IM margin and brand cluster of every catalogue row."""
    df = metrics(_both_catalogues(_inputs(spark, tables_dir)), DEFAULT)
    return df.select("source", "sku", "stock_on_hand", "actual_st", "actual_gm_im", "ff_brand_cluster")


def seasonal_start_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selling start of new- and current-season rows, delayed to the subcategory's peak month."""
    cfg = DEFAULT
    df = _inputs(spark, tables_dir).products
    df = df.where(F.col("season").isin(cfg.new.season, cfg.current.season)
                  & F.col("publishing_date").isNotNull())
    df = df.withColumns({
        "publishing_day": parse_date_prefix("publishing_date"),
        "segment": F.when(F.col("season") == cfg.new.season, "new").otherwise("current"),
    })
    return seasonal_start_date(df, cfg).select("sku", "season", "subcat", "publishing_day", "adjusted_date")


def stock_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks of cover of each carry-over row from last month's movements."""
    df = intake_carryovers(_inputs(spark, tables_dir).carryovers, DEFAULT)
    return cover(df, DEFAULT.calc_date).select("sku", "stock_qty_lm", "availability",
                                               "sales_velocity", "coverage")


def protected_tagging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protected brand and merch-group tag of every seasonal row, with its ideal margin."""
    inputs = _inputs(spark, tables_dir)
    df = ideal_margin(tag_protected(inputs.products, inputs.protected_subcategories), DEFAULT)
    return df.select("sku", "brand_subcat", "protected", "ideal_tm")


def archive_ratchet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry-over IM prices held at the previous run's archived price when that was lower."""
    inputs = _inputs(spark, tables_dir)
    previous = previous_run_date(inputs.price_archive, DEFAULT.calc_date)
    df = ratchet_to_archive(inputs.carryovers, inputs.price_archive, previous,
                            DEFAULT.ratchet_missing_price)
    return df.select("sku", F.col("pb_im_before").alias("pb_im"), "pb_im_arc_used",
                     F.col("pb_im").alias("pb_im_new"))


# Promotions ----------------------------------------------------------------------------------

def promo_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue SKU: promotion rows, promoted flag and promotion-exclusion flag."""
    inputs = _inputs(spark, tables_dir)
    return flag_promos(_catalogue_skus(inputs), inputs.promos, inputs.promo_exclusions)


def first_promo_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reseller discount of each promoted SKU's first promotion row."""
    return first_discount(_inputs(spark, tables_dir).promos)


def promo_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The promotion list as the run reads it, saved as the calculation date's snapshot."""
    df = promos_as_used(_inputs(spark, tables_dir).promos)
    root = output_dir(spark, "promo_snapshot", tables_dir)
    write_dated(df, root, DEFAULT.calc_date)
    return read_dated(spark, root, [DEFAULT.calc_date]).select(
        "sku", "max_disc_b2b", "max_disc_private", "chameleon_flag", "row_seq")


def promo_exclusion_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The promotion exclusion list as the run reads it, saved as the date's snapshot."""
    df = _inputs(spark, tables_dir).promo_exclusions.where(F.col("sku").isNotNull())
    root = output_dir(spark, "promo_exclusion_snapshot", tables_dir)
    write_dated(df.select("sku", "added_on"), root, DEFAULT.calc_date)
    return read_dated(spark, root, [DEFAULT.calc_date]).select("sku", "added_on")


def promo_prices_before_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel prices computed for promoted rows, before the run drops them."""
    inputs = _inputs(spark, tables_dir)
    rows = union_segments(
        intake_products(inputs.products, DEFAULT).withColumn("source", F.lit("products")),
        intake_carryovers(inputs.carryovers, DEFAULT).withColumn("source", F.lit("carryovers")))
    priced = promo_prices(rows.select("source", "sku", "pb_row1"), inputs.promos, DEFAULT)
    return priced.select("source", "sku", "max_disc_b2b", "new_pb_IM", "new_pb_CE", "new_pb_XSLN1")


# Channel prices ------------------------------------------------------------------------------

def channel_prices_from_margin(spark: SparkSession, tables_dir: str, margin: float = 0.40) -> DataFrame:
    """Channel prices of non-promoted seasonal rows from a given target margin."""
    inputs = _inputs(spark, tables_dir)
    df = exclude_promoted(inputs.products, inputs.promos).withColumn("new_margin", F.lit(margin))
    df = price_change(cap_at_net_list(channel_prices(df, margin_base_price(), DEFAULT), DEFAULT))
    return df.select("sku", "pb_im", "pb_row1", "new_pb_IM", "new_pb_CE", "new_pb_XSLN1", "im_change")


def restricted_price_override(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restricted-category override applied to each seasonal row's current prices."""
    df = _inputs(spark, tables_dir).products.select(
        "sku", "season_group", "pb_row1", F.col("pb_im").alias("im"), F.col("pb_ce").alias("ce"),
        F.col("pb_xsln1").alias("xsln1"))
    df = override_restricted(df, RestrictedOverride(), {"im": "im", "ce": "ce", "xsln1": "xsln1"})
    return df.select("sku", "season_group", "im", "ce", "xsln1")


def current_season_prices(spark: SparkSession, tables_dir: str, calc_date: str | None = None) -> DataFrame:
    """What should current-season SKUs cost today: new IM, CE and XSLN1 prices."""
    cfg = DEFAULT if calc_date is None else DEFAULT.with_calc_date(calc_date)
    return _run(spark, tables_dir, cfg).summary("current").select(
        "sku", "new_pb_IM", "new_pb_CE", "new_pb_XSLN1")


def segment_summary_job(segment: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return _run(spark, tables_dir).summary(segment)

    job.__name__ = f"{segment}_summary"
    job.__doc__ = f"Published summary of the {segment} segment."
    return job


new_season_summary = segment_summary_job("new")
current_season_summary = segment_summary_job("current")
last_season_summary = segment_summary_job("last")
old_season_summary = segment_summary_job("old")
carryover_summary = segment_summary_job("carryover")


def consolidated_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All channel prices of the run in one table, with exclusions and reporting group."""
    return _run(spark, tables_dir).consolidated


def reseller_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reseller prices of the run in nine markets."""
    return _run(spark, tables_dir).reseller_summary


# Consolidation -------------------------------------------------------------------------------

def season_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season tier of every catalogue row, used to match brand exclusions."""
    df = label_season_tier(_both_catalogues(_inputs(spark, tables_dir)), DEFAULT)
    return df.select("source", "sku", "season", "last_season", "exc_tier_season")


def brand_exclusion_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels each catalogue row's brand is excluded from in its season tier."""
    inputs = _inputs(spark, tables_dir)
    df = flag_brand_exclusions(label_season_tier(_both_catalogues(inputs), DEFAULT),
                               inputs.brand_exclusions)
    return df.select("source", "sku", "exc_tier_season", "im_exc", "ce_exc", "xs_exc")


def calculation_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting label of every catalogue row."""
    df = label_calculation_group(_both_catalogues(_inputs(spark, tables_dir)), DEFAULT)
    return df.select("source", "sku", "calculation_group")


def price_archive_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The week's final prices saved as the archive partition of the calculation date."""
    run = _run(spark, tables_dir)
    root = output_dir(spark, "price_archive", tables_dir)
    write_archive(run.archive, root, DEFAULT.calc_date)
    return read_dated(spark, root, [DEFAULT.calc_date]).select(
        "sku", "pb_im_arc", "pb_ce_arc", "pb_xsln1_arc", "calc_date")


# Price books and resellers -------------------------------------------------------------------

def price_book_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest amount per book and SKU over the 18 books of the run."""
    return dedupe_price_book(_inputs(spark, tables_dir).price_books)


def price_book_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per SKU with each book's highest amount, saved as the dated snapshot."""
    wide = widen_price_books(_inputs(spark, tables_dir).price_books)
    root = output_dir(spark, "price_book_snapshot", tables_dir)
    write_dated(wide, root, DEFAULT.calc_date)
    return read_dated(spark, root, [DEFAULT.calc_date]).select(*wide.columns)


def price_book_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per book: catalogue SKUs with and without a usable price."""
    inputs = _inputs(spark, tables_dir)
    return book_coverage(_catalogue_skus(inputs), inputs.price_books)


def variable_cost_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variable cost share of each reseller market."""
    return cost_lookup(_inputs(spark, tables_dir).variable_costs, DEFAULT.markets)


def reseller_prices_from_margin(spark: SparkSession, tables_dir: str, target_cm: float = 0.35,
                                step: float = 0.10) -> DataFrame:
    """Reseller prices of every catalogue row from a given target margin and step limit."""
    inputs = _inputs(spark, tables_dir)
    rows = _both_catalogues(inputs).select(
        "sku", "eur_cost_price", F.lit(target_cm).alias("target_cm"), F.lit(step).alias("max_reduction"))
    rows = attach_price_books(rows, widen_price_books(inputs.price_books))
    priced = reseller_prices(rows, inputs.variable_costs, DEFAULT)
    names = [m.reseller_column for m in DEFAULT.markets]
    mirror = next(m.reseller_column for m in DEFAULT.markets if m.name == "hk")
    return priced.select("sku", *[f"{n}_new" for n in names], F.col(f"{mirror}_new").alias("lnbx_new"),
                         *[f"{n}_diff" for n in names], *[f"{n}_disc" for n in names])


def approx_distinct_skus_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct SKUs of every book present, for monitoring."""
    return distinct_skus_per_book(_inputs(spark, tables_dir).price_books)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of deduplicated amounts per book."""
    return amount_quantiles(_inputs(spark, tables_dir).price_books)


# Price history and reviews -------------------------------------------------------------------

def lowest_prior_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SKU priced this week with its lowest IM price of the past 30 days, to show beside a markdown."""
    run = _run(spark, tables_dir)
    return history.lowest_prior_price(run.consolidated, run.inputs.price_archive, DEFAULT.calc_date)


def weekly_price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs whose live IM price moves by more than a weekly step against the previous run, to check before publishing."""
    run = _run(spark, tables_dir)
    columns = ["segment", "sku", "brand", "season", "eur_cost_price", "max_reduction", "available_qty", "new_pb_IM", "pb_im"]
    rows = union_segments(run.carryover_priced.select("last_season", *columns), run.seasonal_priced.select(*columns))
    blocks_im = run.inputs.brand_exclusions.where("tier = 0")  # the other tiers would only repeat rows
    flagged = flag_brand_exclusions(label_season_tier(rows.where(F.col("pb_im") > 0), DEFAULT), blocks_im)
    return history.weekly_price_alerts(flagged.where(F.col("im_exc") == "n"), run.inputs.price_archive,
                                       previous_run_date(run.inputs.price_archive, DEFAULT.calc_date))


def price_history_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which a SKU's archived channel prices stayed the same."""
    return history.price_history_periods(_inputs(spark, tables_dir).price_archive)


def markdown_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archived IM price beside the list price of its day."""
    inputs = _inputs(spark, tables_dir)
    return history.markdown_history(inputs.price_archive, inputs.price_books)


def price_book_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This week's reseller prices as price-book rows ready to load, with those that change marked."""
    run = _run(spark, tables_dir)
    new = reviews.reseller_price_books(run.reseller_summary, DEFAULT.markets)
    return reviews.price_book_update(new, run.inputs.price_books)


def sell_through_vs_goal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subcategories of the new and current season that sell slower than their goal, with their stock value."""
    rows = metrics(intake_products(_inputs(spark, tables_dir).products, DEFAULT), DEFAULT)
    return reviews.sell_through_vs_goal(revise_seasonal_margins(rows, DEFAULT), DEFAULT)


def reseller_market_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far this week's reseller prices of a SKU lie apart between markets."""
    return reviews.reseller_market_gaps(_run(spark, tables_dir).reseller_summary, DEFAULT.markets)


def pricing_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every catalogue row: its new IM price, or the rule that kept it from being priced."""
    inputs = _inputs(spark, tables_dir)
    return reviews.pricing_outcomes(inputs.products, inputs.carryovers, inputs.promos, inputs.brand_exclusions, DEFAULT)


def leaked_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel prices that go live although an exclusion names the brand in another spelling."""
    run = _run(spark, tables_dir)
    return reviews.leaked_exclusions(run.consolidated, run.inputs.brand_exclusions)


def rule_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What two doubtful margin rules cost against what was probably meant.

    ``burn_end``: the new season's margin is spread to its own end. ``new_co_uplift``: new carry-overs that sell
    fast may end above today's margin, as existing ones do.
    """
    run = _run(spark, tables_dir)
    own_end = replace(DEFAULT, burn_end_date=DEFAULT.new.season_end)
    uplift = tuple(replace(r, exempt_from_ceiling=r.exempt_from_ceiling or r.status == "New CO" and r.cover_below is not None)
                   for r in DEFAULT.carryover.rules)
    uplifted = replace(DEFAULT, carryover=replace(DEFAULT.carryover, rules=uplift))
    new = run.seasonal_priced.where(F.col("segment") == "new")
    return (reviews.compare_rules(new, revise_seasonal_margins, own_end, "burn_end")
            .unionByName(reviews.compare_rules(run.carryover_priced, revise_carryover, uplifted, "new_co_uplift")))
