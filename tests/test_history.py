"""Price history on worked examples, and what its plan reads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewright.operators.history import lowest_prior_price, markdown_history, price_history_periods, weekly_price_alerts
from pricewright.operators.reviews import reseller_market_gaps
from pricewright.config import MARKETS
from pricewright.sources import read_dated, write_archive
from tests import builders

ARCHIVE = "sku string, pb_im_arc double, pb_ce_arc double, pb_xsln1_arc double"


def day(text):
    return dt.date.fromisoformat(text)


def archive(spark, *rows):
    return builders.frame(spark, "price_archive", [
        {"sku": sku, "pb_im_arc": price, "pb_ce_arc": 1.0, "pb_xsln1_arc": None, "calc_date": day(run)} for sku, run, price in rows])


def test_lowest_prior_price(spark):
    past = archive(spark, ("A", "2026-01-03", 10.0), ("A", "2026-01-04", 50.0), ("A", "2026-01-20", 50.0), ("A", "2026-01-27", 60.0),
                   ("A", "2026-02-03", 5.0), ("B", "2026-01-20", 0.0), ("B", "2026-01-27", None), (None, "2026-01-27", 1.0))
    now = spark.createDataFrame([("A", 55.0), ("A", 49.0), ("A", 0.0), ("B", 3.0), ("C", 0.0), (None, 1.0)],
                                "sku string, new_pb_IM double")
    got = {r[0]: tuple(r)[1:] for r in lowest_prior_price(now, past, "2026-02-03").collect()}
    assert got == {"A": (49.0, 50.0, day("2026-01-20"), True), "B": (3.0, None, None, None), "C": (None, None, None, None)}


def test_only_the_span_of_the_archive_is_read(spark, scratch):
    for run in ("2025-12-30", "2026-01-13", "2026-01-27"):
        write_archive(spark.createDataFrame([("A", 9.0, 9.0, 9.0)], ARCHIVE), f"{scratch}/archive", run)
    now = spark.createDataFrame([("A", 5.0)], "sku string, new_pb_IM double")
    df = lowest_prior_price(now, read_dated(spark, f"{scratch}/archive"), "2026-02-03")
    assert df.first().prior_low_date == day("2026-01-27")
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PartitionFilters: [isnotnull(calc_date" in plan and "2026-01-04" in plan


def test_periods_end_with_a_change_or_a_missing_run(spark):
    runs = ["2026-01-06", "2026-01-13", "2026-01-20", "2026-01-27"]
    past = archive(spark, *[("A", r, p) for r, p in zip(runs, (5.0, 5.0, None, None))], ("A", runs[0], 4.0),
                   ("B", runs[0], 0.0), ("B", runs[2], 0.0))
    got = sorted((r.sku, str(r.valid_from), str(r.valid_to), r.runs, r.pb_im_arc) for r in price_history_periods(past).collect())
    assert got == [("A", runs[0], runs[2], 2, 5.0), ("A", runs[2], "None", 2, None),
                   ("B", runs[0], runs[1], 1, 0.0), ("B", runs[2], runs[3], 1, 0.0)]


def test_markdown_uses_the_list_price_of_the_day(spark):
    noon = dt.datetime(2026, 1, 13, 12)
    books = builders.frame(spark, "price_books", [
        {"book": "09ROW1", "sku": "A", "amount": 122.0, "updated_at": dt.datetime(2026, 1, 1)},
        {"book": "09ROW1", "sku": "A", "amount": 244.0, "updated_at": noon},
        {"book": "09ROW1", "sku": "A", "amount": None, "updated_at": noon},
        {"book": "09ROW", "sku": "A", "amount": 999.0, "updated_at": noon}])
    past = archive(spark, ("A", "2025-12-30", 50.0), ("A", "2026-01-06", 50.0), ("A", "2026-01-13", 50.0), ("A", "2026-01-20", 0.0))
    got = {str(r.calc_date): (r.list_price, r.markdown and round(r.markdown, 9)) for r in markdown_history(past, books).collect()}
    assert got == {"2025-12-30": (None, None), "2026-01-06": (122.0, 0.5), "2026-01-13": (244.0, 0.75)}


def test_market_gaps_name_the_first_of_equal_markets(spark):
    names = [f"{m.reseller_column}_new" for m in MARKETS]
    rows = [("A", 100.0, 100.0, 0.0, None, 200.0, 172.0, None, 33000.0, 200.0), ("B",) + (None,) * 9]
    df = spark.createDataFrame(rows, "sku string, " + ", ".join(f"{n} double" for n in names))
    got = {r.sku: tuple(r)[1:] for r in reseller_market_gaps(df, MARKETS).collect()}
    assert got == {"A": ("row1", 100.0, "cn", 200.0, 1.0), "B": (None,) * 5}


def test_price_alerts_are_moves_beyond_one_step(spark):
    past = archive(spark, ("A", "2026-01-20", 500.0), ("A", "2026-01-27", 100.0), ("B", "2026-01-27", 100.0), ("C", "2026-01-27", 2.0),
                   ("D", "2026-01-27", 0.0), (None, "2026-01-27", 9.0))
    now = spark.createDataFrame(
        [("A", 80.0, 2), ("A", 95.0, 3),  # a repeated SKU: half its price is cost, so 80 takes an eighth off its margin
         ("B", 90.0, 1), ("C", 1.5, 1), ("D", 50.0, 1), ("E", 50.0, 1), (None, 1.0, 1)], "sku string, new_pb_IM double, available_qty long",
    ).selectExpr("*", "'last' AS segment", "50D AS eur_cost_price", "-0.1D AS max_reduction")
    found = weekly_price_alerts(now, past, F.lit(day("2026-01-27"))).collect()
    assert [(r.sku, r.segment, r.pb_im_arc, r.new_pb_IM, r.stock_effect) for r in found] == [("A", "last", 100.0, 80.0, -100.0)]
    assert found[0].margin_change == pytest.approx(-0.125)
