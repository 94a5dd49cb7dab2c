"""Worked examples derived by hand from the pricing rules (not from any program output).

Defaults: calculation date 2026-02-03, group '3. Seasonal', subcategory Coats, published
2025-09-15, cost 100, IM price 200, list price 366, 8 units and a net movement of -200 (so
sell-through is 0.2). Carry-overs hold 10 units with no receipts or returns.
"""

import pytest
from pyspark.sql import functions as F

from pricewright.config import RunConfig
from pricewright.operators.resellers import reseller_prices
from pricewright.plans.weekly_run import run_pricing
from tests import builders

SEASONAL = [
    # id, season, changes, new_margin, IM, CE, XSLN1
    ("current: step capped at 0.10", "AW25", {}, 0.4, 167, 176, 167),
    ("current: small shortfall", "AW25", {"available_qty": 5, "net_whs_value": -500.0}, 0.479, 192, 201, 192),
    ("current: IM capped at net list", "AW25", {"pb_row1": 183.0}, 0.4, 150, 176, 167),
    ("current: upper CE band", "AW25", {"eur_cost_price": 400.0, "pb_im": 800.0, "pb_row1": 1464.0,
                                        "net_whs_value": -800.0}, 0.4, 667, 684, 667),
    ("new: no weeks left, CE tie", "SS26", {"subcat": "Hats"}, 0.5, 200, 210, 200),
    ("new: floor raises price", "SS26", {"subcat": "Bags", "pb_im": 90.0}, 0.0, 100, 109, 100),
    ("last: one step of 0.15", "SS25", {}, 0.35, 154, 163, 154),
    ("last: below target, held", "SS25", {"pb_im": 80.0}, -0.25, 80, 88, 80),
    ("old: lifted to target", "AW23", {"pb_im": 50.0}, -0.35, 74, 82, 74),
]

CARRYOVER = [
    ("existing, no sales: infinite cover", {"co_status": "Existing CO"}, 0.4, 167, 176, 167),
    ("no receipt date: cover missing", {"co_status": "Existing CO", "avg_ops_date": None}, 0.5, 200, 210, 200),
    ("existing, selling fast: uplift", {"co_status": "Existing CO", "sold_lm": 30}, 0.55, 222, 232, 222),
    ("new, selling fast: uplift cancelled", {"co_status": "New CO", "sold_lm": 30}, 0.5, 200, 210, 200),
]


@pytest.mark.parametrize("case,season,changes,tm,im,ce,xs", SEASONAL, ids=[c[0] for c in SEASONAL])
def test_seasonal_examples(spark, case, season, changes, tm, im, ce, xs):
    run = run_pricing(builders.inputs(spark, products=builders.products(spark, {"season": season, **changes})))
    segment = {"AW25": "current", "SS26": "new", "SS25": "last"}.get(season, "old")
    row = run.summary(segment).first()
    assert row.new_margin == pytest.approx(tm, abs=1e-9)
    assert (row.new_pb_IM, row.new_pb_CE, row.new_pb_XSLN1) == (im, ce, xs)


@pytest.mark.parametrize("case,changes,tm,im,ce,xs", CARRYOVER, ids=[c[0] for c in CARRYOVER])
def test_carryover_examples(spark, case, changes, tm, im, ce, xs):
    run = run_pricing(builders.inputs(spark, carryovers=builders.carryovers(spark, changes)))
    row = run.summary("carryover").first()
    assert row.new_margin == pytest.approx(tm, abs=1e-9)
    assert (row.new_pb_IM, row.new_pb_CE, row.new_pb_XSLN1) == (im, ce, xs)


RESELLER = [
    # market, current reseller price, retail price, new, diff, disc
    ("row1", 190.0, 366.0, 160, 0.16, 0.56),
    ("row1", 190.0, 180.0, 153, 0.19, 0.15),
    ("row1", None, 366.0, 143, None, 0.61),
    ("row1", 190.0, None, None, None, None),
    ("jp", None, None, 23571, None, None),
]


@pytest.mark.parametrize("market,ab,retail,new,diff,disc", RESELLER)
def test_reseller_examples(spark, market, ab, retail, new, diff, disc):
    cfg = RunConfig()
    m = next(x for x in cfg.markets if x.name == market)
    cols = {"eur_cost_price": 100.0, "target_cm": 0.35, "max_reduction": 0.1}
    for other in cfg.markets:
        cols[other.reseller_column] = None
        cols[other.retail_column] = None
    cols[m.reseller_column], cols[m.retail_column] = ab, retail
    df = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} double" for k in cols))
    costs = builders.frame(spark, "variable_costs",
                           [{"price_column": x.cost_key, "total": 0.05, "row_seq": i}
                            for i, x in enumerate(cfg.markets)])
    row = reseller_prices(df, costs, cfg).first()
    assert row[f"{m.reseller_column}_new"] == new
    assert row[f"{m.reseller_column}_diff"] == diff
    assert row[f"{m.reseller_column}_disc"] == disc


def test_promoted_sku_leaves_channel_summary_but_not_promo_prices(spark):
    from pricewright.operators.channels import promo_prices

    prods = builders.products(spark, {"sku": "P-1"}, {"sku": "P-2"})
    promos = builders.frame(spark, "promos", [
        {"sku": "P-1", "max_disc_b2b": 0.2, "row_seq": 2},
        {"sku": "P-1", "max_disc_b2b": 0.5, "row_seq": 1},
    ])
    run = run_pricing(builders.inputs(spark, products=prods, promos=promos))
    assert [r.sku for r in run.summary("current").collect()] == ["P-2"]
    priced = promo_prices(prods, promos, RunConfig()).collect()
    # Two promotion rows: the SKU appears twice, both priced from the first row (discount 0.5).
    assert len(priced) == 2
    assert {r.max_disc_b2b for r in priced} == {0.5}
    assert {r.new_pb_IM for r in priced} == {round(366 / 1.22 * 0.5)}


def test_brand_exclusion_zeroes_channel(spark):
    prods = builders.products(spark, {"brand": "Test Brand"})
    excl = builders.frame(spark, "brand_exclusions", [
        {"brand": "test brand", "season_rank": 2, "tier": 3},
        {"brand": "test brand", "season_rank": None, "tier": 0},
    ])
    row = run_pricing(builders.inputs(spark, products=prods, brand_exclusions=excl)).consolidated.first()
    assert (row.exc_tier_season, row.im_exc, row.ce_exc, row.xs_exc) == ("2", "n", "y", "n")
    assert (row.new_pb_IM, row.new_pb_CE, row.new_pb_XSLN1) == (167, 0, 167)
    assert row.calculation_group == "AW25"


def test_blocked_and_young_rows_are_not_priced(spark):
    prods = builders.products(
        spark, {"sku": "ok"}, {"sku": "blocked", "brand": "Torvane Outlet"},
        {"sku": "restricted", "season_group": "4. Restricted"},
        {"sku": "young", "publishing_date": "2026-01-25T00:00:00"},
        {"sku": "edge15", "publishing_date": "2026-01-19"}, {"sku": "edge14", "publishing_date": "2026-01-20"},
        {"sku": "null-brand", "brand": None})
    skus = {r.sku for r in run_pricing(builders.inputs(spark, products=prods)).summary("current").collect()}
    assert skus == {"ok", "edge15", "null-brand"}


def test_pace_floor_and_ceiling_properties(spark):
    rows = [{"sku": f"s{i}", "net_whs_value": -float(i * 37 % 900), "pb_im": float(90 + i * 13 % 300),
             "subcat": ["Coats", "Hats", "Bags", None, "HATS"][i % 5],
             "season_group": ["3. Seasonal", "2. Seasonal no MD", "Other", None][i % 4]}
            for i in range(60)]
    df = run_pricing(builders.inputs(spark, products=builders.products(spark, *rows))).summary("current")
    for r in df.collect():
        assert r.new_margin >= r.eos_tm
        if r.actual_gm_im is not None:
            assert r.new_margin <= max(r.actual_gm_im, r.eos_tm) + 1e-12
        if r.new_pb_IM is not None:
            assert r.new_pb_IM <= 366.0 / 1.22 + 1e-9
    assert df.where(F.col("new_margin").isNull()).count() == 0


def test_burn_end_date_option(spark):
    from dataclasses import replace

    # Spreading the margin over 64.57 weeks instead of those left in the season lowers the burn from
    # the cap of 0.10 to 0.55 / 64.57 * 7.924.
    cfg = replace(RunConfig(), burn_end_date="2027-05-01")
    run = run_pricing(builders.inputs(spark, products=builders.products(spark, {})), cfg)
    row = run.summary("current").first()
    assert row.tm_reduction == pytest.approx(0.55 / (452 / 7) * 7.924, abs=1e-3)


def test_restricted_rows_take_the_margin_of_a_share_of_list_price(spark):
    """The catalogue filter keeps them from the policies, so here they are given to the policies directly."""
    from pricewright.operators.metrics import stock_coverage, stock_metrics
    from pricewright.operators.policies import revise_carryover, revise_seasonal_margins

    cfg, day = RunConfig(), F.lit("2025-09-15").cast("date")
    rows = [{"sku": f"{season}{i}", "season": season, "season_group": group, "pb_row1": row1, "eur_cost_price": 100.0}
            for season in ("SS26", "AW25", "SS25", "AW23")
            for i, (group, row1) in enumerate((("4. Restricted", 200.0), ("4. Restricted", 0.0), ("4. Restricted", None), ("3. Seasonal", 200.0)))]
    seasonal = builders.products(spark, *rows).withColumns({"publishing_day": day, "segment": F.create_map(
        *[F.lit(x) for x in ("SS26", "new", "AW25", "current", "SS25", "last", "AW23", "old")])[F.col("season")]})
    held = builders.carryovers(spark, *[r | {"season": "CO"} for r in rows[:4]]).withColumn("ops_day", F.lit("2026-01-20").cast("date"))
    for out in (revise_seasonal_margins(stock_metrics(seasonal, cfg), cfg),
                revise_carryover(stock_coverage(stock_metrics(held, cfg), cfg.calc_date), cfg)):
        got = {r.sku: (r.new_margin, r.margin_known if "margin_known" in out.columns else None) for r in out.collect()}
        for sku, (margin, known) in got.items():
            if sku.endswith("0"):
                assert margin == 1 - 100.0 / (200.0 * 0.8) == 0.375
            if sku.endswith("2"):  # no list price: the share of it is unknown, and so is the margin
                assert margin is None
            if sku.endswith("3"):
                assert margin is not None and margin != 0.375
            assert known in (None, margin is not None)
