"""Approximate monitors against exact brute-force answers, and the backfill's ratchet chain."""

import math

from pyspark.sql import functions as F

from pricewright.config import RunConfig
from pricewright.plans import backfill, queries
from pricewright.sources import load_inputs, read_dated
from tests.compare import duckdb_over


def exact_rank_ok(values, estimate, q, tolerance=0.01):
    """The estimate is one of the values and its rank is within tolerance * n of the exact
    q-quantile's rank (smallest value with at least q * n values at or below it)."""
    values = sorted(values)
    n = len(values)
    exact_rank = next(i for i, v in enumerate(values, 1) if i >= q * n)
    if estimate not in set(values):
        return False
    lo = next(i for i, v in enumerate(values, 1) if v == estimate)
    hi = max(i for i, v in enumerate(values, 1) if v == estimate)
    return lo - tolerance * n <= exact_rank <= hi + tolerance * n


def test_amount_quantiles(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.book: r for r in queries.approx_amount_quantiles(spark, folder).collect()}
    exact = queries.price_book_dedupe(spark, folder).where(F.col("amount").isNotNull())
    groups = {}
    for r in exact.collect():
        groups.setdefault(r.book, []).append(r.amount)
    assert set(got) == set(groups)
    for book, values in groups.items():
        assert got[book].n_values == len(values)
        assert exact_rank_ok(values, got[book].p50, 0.5)
        assert exact_rank_ok(values, got[book].p90, 0.9)


def test_distinct_skus_per_book(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.book: r.distinct_skus for r in queries.approx_distinct_skus_per_book(spark, folder).collect()}
    exact = dict(duckdb_over(folder).sql(
        "SELECT book, count(DISTINCT sku) FROM price_books WHERE book IS NOT NULL AND sku IS NOT NULL "
        "GROUP BY book").fetchall())
    assert set(got) == set(exact)
    for book, n in exact.items():
        assert math.isclose(got[book], n, rel_tol=0.05)


def test_backfill_chains_each_run_to_the_previous_archive(spark, data_root, scratch):
    inputs = load_inputs(spark, f"{data_root}/sf0.001")
    dates = ["2026-01-20", "2026-01-27"]
    out = backfill.weekly_backfill(inputs, dates, f"{scratch}/archive")
    written = {str(r.calc_date) for r in out.select("calc_date").distinct().collect()}
    assert written == set(dates)
    # The second run holds carry-over IM prices at the archive the first run wrote.
    from dataclasses import replace

    from pricewright.plans.backfill import one_row_per_sku
    from pricewright.plans.weekly_run import run_pricing

    first = read_dated(spark, f"{scratch}/archive").where(F.col("calc_date") == F.lit("2026-01-20").cast("date"))
    cfg = replace(RunConfig().with_calc_date("2026-01-27"), ratchet_carryovers=True)
    detail = run_pricing(inputs.replace(price_archive=first), cfg, "2026-01-20").carryover_detail
    arc = first.select(F.col("sku").alias("a_sku"), F.col("pb_im_arc").alias("arc"))
    used = F.col("pb_im_arc_used")
    matched = detail.join(arc, (F.col("sku") == F.col("a_sku")) & (used == F.col("arc")), "left_semi")
    assert detail.where(used != 100000.0).count() == matched.where(used != 100000.0).count()
    priced_skus = arc.where(F.col("arc").isNotNull()).select(F.col("a_sku").alias("sku")).distinct()
    assert detail.where(used == 100000.0).join(priced_skus, "sku", "left_semi").count() == 0
    assert detail.where(F.col("pb_im") > used).count() == 0
    second = out.where(F.col("calc_date") == F.lit("2026-01-27").cast("date")).count()
    assert second == run_pricing(inputs.replace(price_archive=one_row_per_sku(first)), cfg, "2026-01-20").archive.count()


def test_backfill_uses_the_lists_of_each_date(spark, data_root, scratch):
    from pricewright.plans.weekly_run import run_pricing
    from pricewright.sources.snapshots import inputs_as_of, save_snapshots

    inputs = load_inputs(spark, f"{data_root}/sf0.001")
    then = inputs.replace(promos=inputs.promos.limit(0))  # no promotions in that week
    save_snapshots(then, f"{scratch}/lists", "2026-01-13", ("promos",))
    save_snapshots(inputs, f"{scratch}/lists", "2026-01-27", ("promos",))
    promos = lambda date: inputs_as_of(inputs, f"{scratch}/lists", date).promos.count()
    assert promos("2026-01-20") == 0 and promos("2026-01-06") == promos("2026-01-27") == inputs.promos.count()
    out = backfill.weekly_backfill(inputs, ["2026-01-20"], f"{scratch}/archive", snapshots=f"{scratch}/lists")
    promoted = inputs.promos.select("sku").distinct()
    assert out.join(promoted, "sku", "left_semi").count() > 0
    now = run_pricing(inputs, RunConfig().with_calc_date("2026-01-20")).archive
    assert now.join(promoted, "sku", "left_semi").count() == 0
