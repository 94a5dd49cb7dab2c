"""Price history from the archive of weekly runs.

An archived price of 0 means that the channel was blocked.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions import null_divide
from pricewright.operators.joins import join_by_key

CHANNELS = ("pb_im_arc", "pb_ce_arc", "pb_xsln1_arc")


def lowest_price_before(archive: DataFrame, calc_date: str, days: int = 30) -> DataFrame:
    """Each SKU's lowest archived IM price above 0 in the ``days`` days before ``calc_date``.

    ``prior_low_date`` is the latest run with that price. The span is a filter on the archive's date, so only
    the runs inside it are read.
    """
    end = date.fromisoformat(calc_date)
    runs = archive.where(F.col("calc_date").between(F.lit(end - timedelta(days)), F.lit(end - timedelta(1))))
    priced = runs.where(F.col("sku").isNotNull() & (F.col("pb_im_arc") > 0))
    last_run = priced.groupBy("sku", "pb_im_arc").agg(F.max("calc_date").alias("last_run"))
    return last_run.groupBy("sku").agg(F.min("pb_im_arc").alias("prior_low"),
                                       F.min_by("last_run", "pb_im_arc").alias("prior_low_date"))


def lowest_prior_price(consolidated: DataFrame, archive: DataFrame, calc_date: str, days: int = 30) -> DataFrame:
    """This week's lowest IM price of each SKU beside its lowest price of the past ``days`` days."""
    new = (consolidated.where(F.col("sku").isNotNull()).groupBy("sku")
           .agg(F.min(F.when(F.col("new_pb_IM") > 0, F.col("new_pb_IM"))).alias("new_pb_IM")))
    return (new.join(lowest_price_before(archive, calc_date, days), "sku", "left")
            .select("sku", "new_pb_IM", "prior_low", "prior_low_date",
                    (F.col("new_pb_IM") < F.col("prior_low")).alias("is_reduction")))


def weekly_price_alerts(priced: DataFrame, archive: DataFrame, previous_run: Column) -> DataFrame:
    """SKUs whose IM price moved since ``previous_run`` by more margin than their policy's weekly step.

    Policies limit a step from the price that stands in the price book. The price that customers saw can still
    jump, for example if last week's prices were never loaded or the cost changed. Moves of up to 1 EUR come from
    rounding and don't count. ``stock_effect`` is what the move does to the sales value of the stock. A repeated SKU
    counts with its lowest price.
    """
    before = (archive.where((F.col("calc_date") == previous_run) & F.col("sku").isNotNull() & (F.col("pb_im_arc") > 0))
              .groupBy("sku").agg(F.min("pb_im_arc").alias("pb_im_arc")))
    # A condition inside the aggregate: as a filter, the price's whole formula would be repeated below the policies.
    usable = (F.col("new_pb_IM") > 0) & F.col("eur_cost_price").isNotNull() & F.col("max_reduction").isNotNull()
    row = F.struct("new_pb_IM", "segment", "eur_cost_price", F.abs("max_reduction").alias("max_step"))
    now = (priced.where(F.col("sku").isNotNull()).groupBy("sku")
           .agg(F.min(F.when(usable, row)).alias("_row"), F.sum("available_qty").alias("_stock")).select("sku", "_row.*", "_stock"))
    moved = F.col("eur_cost_price") / F.col("pb_im_arc") - F.col("eur_cost_price") / F.col("new_pb_IM")
    price_move = F.col("new_pb_IM") - F.col("pb_im_arc")
    return (now.join(before, "sku").withColumn("margin_change", moved)
            .where((F.abs("margin_change") > F.col("max_step")) & (F.abs(price_move) > 1))
            .select("sku", "segment", "pb_im_arc", "new_pb_IM", "margin_change", "max_step",
                    (price_move * F.coalesce("_stock", F.lit(0))).alias("stock_effect")))


def price_history_periods(archive: DataFrame) -> DataFrame:
    """One row for each longest series of runs in which a SKU was there and none of its prices changed.

    ``valid_to`` is the first run after the period, NULL if there is none; ``runs`` counts the period's runs. A SKU
    that a run holds repeatedly has its highest price in each channel there.
    """
    order = Window.orderBy("calc_date")  # one row for each weekly run
    runs = (archive.where(F.col("calc_date").isNotNull()).select("calc_date").distinct()
            .select("calc_date", F.row_number().over(order).alias("run"), F.lead("calc_date").over(order).alias("next_run")))
    prices = (archive.where(F.col("sku").isNotNull()).groupBy("sku", "calc_date")
              .agg(*[F.max(c).alias(c) for c in CHANNELS]).join(runs, "calc_date"))
    by_sku = Window.partitionBy("sku").orderBy("run")
    goes_on = F.lag("run").over(by_sku) == F.col("run") - 1
    for c in CHANNELS:
        goes_on = goes_on & F.lag(c).over(by_sku).eqNullSafe(F.col(c))
    started = prices.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("starts").over(by_sku))
    return (started.groupBy("sku", "period")
            .agg(F.min("calc_date").alias("valid_from"), F.max_by("next_run", "run").alias("valid_to"),
                 F.count(F.lit(1)).alias("runs"), *[F.max(c).alias(c) for c in CHANNELS])
            .drop("period"))


def markdown_history(archive: DataFrame, price_books: DataFrame, list_book: str = "09ROW1", vat: float = 1.22) -> DataFrame:
    """Each archived IM price above 0 beside the SKU's list price on that day, and how far it lies below it.

    The list price is the highest amount that the list book held by the end of the run's day. Revisions are
    first summed into one row per SKU and day, then into the highest amount up to each day; a run's day is
    matched to the latest such day.
    """
    rows = archive.where(F.col("sku").isNotNull() & (F.col("pb_im_arc") > 0)).select("sku", "calc_date", "pb_im_arc")
    revisions = (price_books.where((F.col("book") == list_book) & F.col("sku").isNotNull() & F.col("amount").isNotNull())
                 .groupBy("sku", F.to_date("updated_at").alias("calc_date")).agg(F.max("amount").alias("amount")))
    days = rows.select("sku", "calc_date").distinct().withColumn("amount", F.lit(None).cast("double"))
    so_far = Window.partitionBy("sku").orderBy("calc_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    listed = (revisions.withColumn("asked", F.lit(False)).unionByName(days.withColumn("asked", F.lit(True)))
              .withColumn("list_price", F.max("amount").over(so_far)).where("asked").select("sku", "calc_date", "list_price"))
    net = null_divide("list_price", F.lit(vat))
    return (rows.join(listed, ["sku", "calc_date"])
            .select("sku", "calc_date", "pb_im_arc", "list_price", (F.lit(1.0) - null_divide("pb_im_arc", net)).alias("markdown")))
